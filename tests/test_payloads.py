"""Tests for payload job outputs: files, manifests, reports and the payload store."""

import json

import pytest

from switchboard.errors import ParameterError
from switchboard.operators import payloads
from switchboard.plans import download_payloads, events, exports, runs, unserved
from tests.samples import (
    conversation_page,
    day_partition_key,
    file,
    hours_after_start,
    inline_run,
    event_file,
    select_sorted,
    transcript,
)

NEW_SERVER = {"region_id": "new", "relative_path": "org_id=4/"}


def conversations(organization, day, *ids, name="page.json"):
    return conversation_page(
        organization,
        day,
        [{"conversationId": conversation_id} for conversation_id in ids],
        name,
    )


def read_payload_documents(area):
    return {
        (row["run_key"], row["payload_location"]): json.loads(row["document"])
        for row in area.stored("payload_documents")
    }


def test_one_day_job_writes_to_fixed_locations_and_reports_failures(spark, area):
    malformed_file = file(
        day_partition_key("conversations_details", 1, 2, "cut.json"), '{"endpoint": ['
    )
    area.land(
        "conversation_files",
        conversations(1, 2, "b", "a", "b"),
        conversations(4, 2, "z"),
        conversations(1, 3, "c"),
        malformed_file,
    )
    area.run(spark, download_payloads.conversations_one_day_payloads, day="2026-03-02")
    assert area.payloads() == {
        "conversations/org-1.json": {
            "tag": "conversations",
            "date": "2026-03-02",
            "organization_id": "org-1",
            "ids": ["a", "b"],
            "failed_organizations": [
                {
                    "organization_id": "org-4",
                    "ids": ["z"],
                    "error": "no servers entry for org_4",
                }
            ],
            "request_context": {
                "base_url": "https://zone1.example.invalid",
                "url": "/calls/{conversationId}?of={conversationId}",
                "method": "GET",
                "type": "direct",
                "path": "saved",
                "result_data": "state",
                "params": {"n": 1},
                "headers": {
                    "Authorization": "Bearer TOKEN",
                    "X": "plain",
                    "X-Trace": "{access_token}/{trace}",
                },
                "base_path": "raw/calls",
                "server_path": "org_id=1/",
            },
        }
    }
    assert select_sorted(
        area.stored("reports", "id_counts"), "organization_id", "id_count", "error"
    ) == [
        ("org-1", 2, None),
        ("org-4", 1, "no servers entry for org_4"),
    ]
    assert area.stored("reports", "skipped_files") == [
        {"file_key": malformed_file[0], "reason": "unreadable"}
    ]
    assert select_sorted(
        area.stored("reports", "manifest"), "payload_location", "id_count", "ids"
    ) == [("conversations/org-1.json", 2, None)]


def test_rerun_overwrites_only_its_own_payloads(spark, area):
    area.land(
        "conversation_files",
        conversations(1, 2, "a"),
        conversations(2, 2, "b"),
        conversations(1, 3, "c"),
    )
    for day in ("2026-03-02", "2026-03-03", "2026-03-04"):
        area.run(spark, download_payloads.conversations_one_day_payloads, day=day)
    assert select_sorted(area.payloads().values(), "organization_id", "ids") == [
        ("org-1", ["c"]),
        ("org-2", ["b"]),
    ]


def test_large_payload_is_written_as_single_file_and_row(spark, area):
    def make_unit_file(organization, day, count):
        units = [
            {"id": f"u{number}", "businessUnit": {"id": "b"}} for number in range(count)
        ]
        return file(
            day_partition_key("management_unit_list", organization, day),
            {"endpoint": units},
        )

    area.land("unit_files", make_unit_file(1, 2, 100_001), make_unit_file(4, 2, 20_001))
    (row,) = area.run(spark, download_payloads.payload_documents)
    assert area.payloads() == {
        "2026-03-02/schedules/org-1.json": (document := json.loads(row["document"]))
    }
    (failure,) = document["failed_organizations"]
    for entry, count in ((document, 100_001), (failure, 20_001)):
        assert [pair["managementUnitId"] for pair in entry["ids"]] == sorted(
            f"u{number}" for number in range(count)
        )
    assert row["id_count"] == 100_001


def test_parts_are_concatenated_and_smaller_rerun_leaves_no_stale_data(
    spark, area, monkeypatch
):
    monkeypatch.setattr(payloads, "IDS_PER_PART", 2)
    area.land(
        "conversation_files",
        conversations(1, 2, *"gfedcba"),
        conversations(4, 2, *"hijkl"),
        conversations(5, 2, *"mn"),
    )
    outcomes = area.run(
        spark, unserved.failed_organizations_rerun, server_key="org_4", **NEW_SERVER
    )
    assert select_sorted(outcomes, "organization_id", "id_count", "outcome") == [
        ("org-1", 7, "first_pass"),
        ("org-4", 5, "second_pass"),
        ("org-5", 2, "waiting"),
    ]

    area.land("conversation_files", conversations(1, 3, "z"))
    area.run(spark, download_payloads.conversations_one_day_payloads, day="2026-03-02")
    document = area.payloads()["conversations/org-1.json"]
    assert document["ids"] == list("abcdefg")
    assert [
        (failure["organization_id"], "".join(failure["ids"]))
        for failure in document["failed_organizations"]
    ] == [
        ("org-4", "hijkl"),
        ("org-5", "mn"),
    ]
    area.run(spark, download_payloads.conversations_one_day_payloads, day="2026-03-03")
    assert [
        path.name for path in (area.output / "payloads/conversations").iterdir()
    ] == ["org-1.json"]
    assert area.payloads()["conversations/org-1.json"]["ids"] == ["z"]


def test_failed_organization_is_retried_from_last_written_fixed_location_payload(
    spark, area
):
    area.land(
        "conversation_files",
        *(conversations(n, day, f"c{day}") for day in (2, 3) for n in (day - 1, 4)),
    )
    for day in ("2026-03-03", "2026-03-02"):
        area.run(spark, download_payloads.conversations_one_day_payloads, day=day)
    area.configure({"api/servers.json": {"org_4": NEW_SERVER}})
    assert select_sorted(
        area.run(spark, unserved.serve_failed_organizations), "organization_id"
    ) == ["org-4"]
    assert area.payloads()["conversations/org-4.json"]["ids"] == ["c2"]


def test_second_pass_requires_only_payloads_and_is_idempotent(spark, area, tmp_path):
    area.land(
        "conversation_files",
        conversations(1, 2, "a"),
        conversations(2, 2, "b"),
        conversations(4, 2, "y", "x"),
    )
    area.run(
        spark, unserved.failed_organizations_rerun, server_key="org_99", **NEW_SERVER
    )
    first_pass_payloads = area.payloads()
    area_without_downloads = type(area)(tmp_path / "elsewhere")
    area_without_downloads.output = area.output
    area_without_downloads.configure({"api/servers.json": {"org_4": NEW_SERVER}})
    for _ in range(2):
        manifest = area_without_downloads.run(
            spark, unserved.serve_failed_organizations
        )
        assert select_sorted(manifest, "organization_id", "id_count") == [("org-4", 2)]
        written_payloads = area.payloads()
        assert written_payloads.pop("2026-03-02/conversations/org-4.json")["ids"] == [
            "x",
            "y",
        ]
        assert written_payloads == first_pass_payloads


def test_retry_rejects_failures_with_mixed_id_kinds(spark, area):
    survey_conversation = {"surveys": [{"surveyId": "s", "surveyStatus": "Finished"}]}
    area.land(
        "conversation_files",
        conversations(1, 2, "a"),
        conversation_page(4, 2, [survey_conversation]),
    )
    area.run(spark, download_payloads.all_flows_daily_payloads)
    with pytest.raises(ParameterError, match="several kinds"):
        area.run(spark, unserved.serve_failed_organizations)


def test_event_pairs_keep_duplicates_and_sort_by_conversation(spark, area):
    area.land(
        "event_files",
        event_file(1, "e1", "b", "1"),
        event_file(1, "e2", "a", "2"),
        event_file(1, "e3", "a", "2"),
    )
    area.land(
        "run_events",
        inline_run("r", "transcript_events", org_1=["e1", "e2", "e3", "e3", "absent"]),
    )
    area.run(spark, events.event_lookup_payloads)
    ids = read_payload_documents(area)["r", "transcript_events/org-1.json"]["ids"]
    assert ids == [
        {"conversationId": conversation_id, "communicationId": communication_id}
        for conversation_id, communication_id in ("a2", "a2", "b1")
    ]
    assert select_sorted(
        area.stored("reports", "skipped_events"), "event_id", "reason"
    ) == [("absent", "no_file")]


def test_inline_pairs_sort_by_second_id_and_invalid_runs_write_no_payloads(spark, area):
    pairs = [
        {"managementUnitId": "b", "businessUnitId": "1"},
        {"managementUnitId": "a", "businessUnitId": "2"},
    ]
    area.land(
        "run_events",
        inline_run("good", "schedules", org_1=pairs[::-1]),
        inline_run("no ids", "schedules", org_1=[]),
        inline_run("bad entry", "surveys", org_1=["a"], org_2=None),
        inline_run("bad flow", "paused", org_1=["a"]),
    )
    area.run(spark, runs.inline_ids_payloads)
    assert {
        key: document["ids"] for key, document in read_payload_documents(area).items()
    } == {("good", "schedules/org-1.json"): pairs}
    assert select_sorted(
        area.stored("reports", "rejected_runs"), "run_id", "reason"
    ) == [("bad entry", "invalid_list"), ("bad flow", "bad_flow")]


def test_export_is_split_by_use_case_or_fully_rejected_on_conflict(spark, area):
    header = "conversacion_id,Organizacion,caso_uso_nombre,bucket_nombre\n"
    area.land(
        "csv_exports",
        file(
            "exports/recordings/good.csv",
            header + "a,org-1,X/Y,n\na,org-1,Z,s\n,org-1,Z,s\nb,org-4,X,n\nc,org-4,Z,s",
        ),
        file(
            "exports/recordings/torn.csv",
            header + "a,org-1,X,n\nb,org-1,X,s\nc,org-2,X,n",
        ),
    )
    area.run(spark, exports.csv_use_case_payloads)
    ((key, document),) = read_payload_documents(area).items()
    assert key == ("exports/recordings/good.csv", "recordings/X-Y/org-1.json")
    assert select_sorted(
        [document], "ids", "caso_uso_nombre", "bucket_nombre", "prefix_nombre"
    ) == [(["a"], "X/Y", "n", "")]
    assert select_sorted(
        document["failed_organizations"], "organization_id", "ids"
    ) == [("org-4", ["b", "c"])]
    summary = area.stored("reports", "use_case_export_summary")
    assert select_sorted(summary, "file_key", "skipped_rows", "dropped_rows")[0] == (
        key[0],
        1,
        1,
    )
    assert select_sorted(
        area.stored("reports", "export_conflicts"), "bucket_nombre"
    ) == ["n", "s"]


def land_recordings(area, *use_cases):
    area.land(
        "call_sessions",
        *(
            (f"c{n}", True, hours_after_start(1), "ALB", "ATN", hours_after_start(99))
            for n, _ in enumerate(use_cases)
        ),
    )
    area.land(
        "call_segments",
        *((f"C{n}", f"q{n}", hours_after_start(1)) for n, _ in enumerate(use_cases)),
    )
    area.land(
        "queue_catalog",
        *(
            (f"Q{n}", ' a,"b"\n', "1", name, "north", None, "ORG_01")
            for n, name in enumerate(use_cases)
        ),
    )
