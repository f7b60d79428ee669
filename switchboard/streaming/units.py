"""Streaming job that updates business unit payloads as management unit files land."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from switchboard.operators.payloads import Payloads
from switchboard.operators.ranking import get_top_row_per_key
from switchboard.plans.download_payloads import (
    BUSINESS_UNIT_FLOWS,
    build_unit_file_requests,
    build_unit_file_runs,
)
from switchboard.session import stage
from switchboard.sinks.payload_store import PayloadStore
from switchboard.sources.landing import UNIT_FILES
from switchboard.streaming.runner import quarantine, run_stream
from switchboard.workspace import Workspace

# Files whose keys match this pattern trigger a run.
TRIGGER_KEY_PATTERN = r"(?s)\Amanagement_unit_list/org_id=[^/]+/.*\.json\z"


def stream_unit_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Replace an organization's forecast and planning group payloads whenever a newer unit file lands.

    Returns the payload contents after processing available data, or keeps running at the trigger interval ``every``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    flows = workspace.api.select(BUSINESS_UNIT_FLOWS, "business_unit")
    store = PayloadStore(workspace)
    quarantine_table = quarantine(workspace, "unit_payloads")

    def replace_payloads(batch_df: DataFrame, batch_id: int) -> None:
        runs_df = stage(batch_df)
        latest_df = stage(
            get_top_row_per_key(
                runs_df.where("status = 'written'"),
                ["organization_id"],
                [("landed_at", True), ("file_key", True)],
            )
        )
        payloads = Payloads.of(
            build_unit_file_requests(latest_df, flows), workspace.api
        )
        rejected_df = runs_df.where("status != 'written'").selectExpr(
            "file_key", "status as reason"
        )
        applied_df = latest_df.selectExpr(
            "file_key as run_id", "file_key as run_key", "landed_at as run_time"
        )
        workspace.write(
            partial(store.apply, payloads, applied_df),
            partial(quarantine_table.upsert, rejected_df, batch_id),
        )

    files_df = workspace.landing.file_stream(UNIT_FILES).where(
        col("file_key").rlike(TRIGGER_KEY_PATTERN)
    )
    run_stream(
        workspace,
        "unit_payloads",
        build_unit_file_runs(files_df, workspace.api).writeStream.foreachBatch(
            replace_payloads
        ),
        every,
    )
    # Each of these payloads is derived from a single file.
    return store.documents(
        store.payloads().where(col("tag").isin(*BUSINESS_UNIT_FLOWS))
    ).selectExpr(
        "tag",
        "organization_id",
        "run_id as file_key",
        "run_date",
        "from_json(document, 'ids array<string>').ids as business_unit_ids",
    )
