"""Streaming results are independent of micro-batch boundaries, input order and restarts."""

import random

import pytest

from switchboard.jobs import JOBS
from switchboard.streaming.runner import STATE_SETTINGS
from tests.samples import hours_after_start, inline_run, event_file, select_sorted

# Maps each stream to its input tables and its quarantine directory for invalid input.
STREAMS = {
    "stream_event_pairs": (["event_files"], "event_pairs/outcome=quarantined"),
    "stream_batch_pairs": (["event_batches"], "quarantine/batch_pairs"),
    "stream_event_lookup": (["event_files", "run_events"], None),
    "stream_event_hourly_counts": (["event_files"], None),
    "stream_unit_payloads": (["unit_files"], "quarantine/unit_payloads"),
    "stream_transcripts_ingest": (
        ["transcript_files"],
        "ingested_transcripts/status=unsound",
    ),
}


def drop_last_checkpoint_commit(area):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    latest_commit = max(
        area.output.glob("checkpoints/*/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    for path in [
        latest_commit,
        *latest_commit.parent.glob(f".{latest_commit.name}.crc"),
    ]:
        path.unlink()


def test_repeated_event_requests_are_deduplicated_in_join_state(spark, area, setting):
    for name, value in STATE_SETTINGS.items():
        setting(name, value)
    area.land("event_files", event_file(1, "unrequested", "call", "leg"))
    for hour in (5, 2):
        area.land(
            "run_events",
            inline_run(f"run{hour}", "transcript_events", hour, org_1=["late"]),
        )
        assert area.run(spark, JOBS["stream_event_lookup"]) == []
    area.land("event_files", event_file(1, "late", "call", "leg", hour=7))
    resolved_events = area.run(spark, JOBS["stream_event_lookup"])
    assert select_sorted(resolved_events, "event_id", "requested_at", "ready_at") == [
        ("late", hours_after_start(2), hours_after_start(7))
    ]
    state_reader = (
        spark.read.format("statestore")
        .option("operatorId", 0)
        .option("joinSide", "left")
    )
    assert (
        state_reader.load(str(area.output / "checkpoints" / "requested_events")).count()
        == 1
    )
