"""Writers for payload documents, their manifest and the run's reports."""

from __future__ import annotations

from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws

from switchboard.operators.payloads import Payloads, id_counts, assemble_documents
from switchboard.sinks.named_files import write_files
from switchboard.sinks.tables import append_rows
from switchboard.workspace import Workspace

PAYLOADS_FOLDER = "payloads"
PAYLOAD_TABLE = "payload_documents"


class DeliveryMode(Enum):
    """Output destination for payload documents.

    ``FIXED``
        JSON files at ``payloads/<location>``, overwritten by the next run of the flow.
    ``BY_DAY``
        JSON files at ``payloads/<run date>/<location>``, for one run per day.
    ``TABLE``
        Rows in the ``payload_documents`` table, for many small runs that are each triggered by one file or event.
    """

    FIXED = auto()
    BY_DAY = auto()
    TABLE = auto()


def write_parts(
    workspace: Workspace, parts: DataFrame, delivery_mode: DeliveryMode
) -> None:
    if delivery_mode is DeliveryMode.TABLE:
        append_rows(assemble_documents(parts), workspace.own_path(PAYLOAD_TABLE))
    else:
        prefix_columns = ["run_date"] if delivery_mode is DeliveryMode.BY_DAY else []
        write_files(
            parts,
            workspace.path(PAYLOADS_FOLDER),
            concat_ws("/", *prefix_columns, "payload_location"),
        )


def write_payloads(
    workspace: Workspace,
    payloads: Payloads,
    delivery_mode: DeliveryMode,
    manifest_name: str = "manifest",
) -> DataFrame:
    """Write the payloads, then write and return their manifest."""
    if not payloads.manifest.is_empty:
        write_parts(workspace, payloads.parts(), delivery_mode)
    return workspace.report(manifest_name, payloads.manifest.rows)


def publish_payloads(
    workspace: Workspace,
    ids: DataFrame,
    delivery_mode: DeliveryMode,
    **reports: DataFrame,
) -> DataFrame:
    """Write the payloads and counts for the requested ``ids``, along with ``reports``, and return the manifest.

    ``ids`` should already be staged.
    """
    api = workspace.api
    manifest, *_ = workspace.write(
        lambda: write_payloads(workspace, Payloads.of(ids, api), delivery_mode),
        id_counts=id_counts(ids, api),
        **reports,
    )
    return manifest
