"""Build the JSON payloads that downstream workers read from the requested ids.

Every id source produces the same long-format DataFrame, with one row per id:

``run_key``, ``run_date``
    the run that requests the id. Any number of runs are processed together.
``id_kind``, ``tags``
    the id's kind, and the tags of the run's flows that consume this kind.
``organization_id``, ``first_id``, ``second_id``
    the id itself; ``second_id`` is only set for id pairs.

The optional columns are listed in ``_COLUMN_DEFAULTS``.

A payload is one JSON document containing all sorted ids for one run, flow, organization and use case, plus all ids of
the run's unserved organizations. Its text is built in *parts* of bounded size, sorted and serialized in parallel.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from switchboard.config.api import ApiConfig, Flow
from switchboard.functions.json_values import merge_objects, strip_closing_brace
from switchboard.functions.keys import server_key
from switchboard.functions.literals import lookup
from switchboard.operators.frames import union_all
from switchboard.operators.joins import LookupTable
from switchboard.operators.ranking import assign_chunks

# Maximum number of ids per payload part. Does not affect the assembled JSON.
IDS_PER_PART = 20_000
# Columns that uniquely identify a payload within an execution.
PAYLOAD_KEY_COLUMNS = ["run_key", "payload_location", "caso_uso_nombre"]

_COLUMN_DEFAULTS = {
    "second_id": "cast(null as string)",
    # True for a (management unit, business unit) pair, false for a (conversation, communication) pair.
    "unit_pair": "id_kind = 'management_unit_schedule'",
    # Whether the second id is the primary sort key, as it is for pairs from lists and exports.
    "second_first": "false",
    # The use case (each gets its own payload), its recordings destination, and its folder in the payload location.
    "caso_uso_nombre": "cast(null as string)",
    "bucket_nombre": "cast(null as string)",
    "prefix_nombre": "cast(null as string)",
    "folder": "cast(null as string)",
}
_USE_CASE_COLUMNS = ("caso_uso_nombre", "bucket_nombre", "prefix_nombre")
_ITEM_EXPR = "struct(id_kind, if(second_first, second_id, null) as lead, first_id, second_id, unit_pair) as item"
_ITEM_JSON_EXPR = """case
    when item.second_id is null then btrim(to_json(array(item.first_id)), '[]')
    when item.unit_pair then to_json(named_struct('managementUnitId', item.first_id, 'businessUnitId', item.second_id))
    else to_json(named_struct('conversationId', item.first_id, 'communicationId', item.second_id))
end"""
_CHUNKS_PER_TASK = 32
_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}
# The sections of a payload's JSON text, in output order.
_HEADING, _FAILURES, _IDS = range(3)


def with_flow_tags(ids: DataFrame, flows: Iterable[Flow]) -> DataFrame:
    """Add a ``tags`` column listing the flows that consume each row's ``id_kind``."""
    tags_by_kind = {}
    for flow in flows:
        tags_by_kind.setdefault(flow.id_kind, []).append(flow.tag)
    return ids.withColumn("tags", lookup(tags_by_kind, col("id_kind"), "array<string>"))


def with_defaults(ids: DataFrame) -> DataFrame:
    """Add any optional columns missing from ``ids``, using their default values."""
    return ids.selectExpr(
        "*",
        *(
            f"{value} as {name}"
            for name, value in _COLUMN_DEFAULTS.items()
            if name not in ids.columns
        ),
    )


def unserved_error(organization_id: Column | str = "organization_id") -> Column:
    return concat(lit("no servers entry for "), server_key(organization_id))


def payload_location(
    tag: Column | str, name: Column | str, *folders: Column | str
) -> Column:
    return concat(concat_ws("/", tag, *folders, name), lit(".json"))


def _build_manifest(ids: DataFrame, api: ApiConfig) -> DataFrame:
    """Build manifest rows for all organizations, served or not. Windows run over aggregated counts, not raw ids."""
    grouped_ids = ids.groupBy(
        "run_key",
        "run_date",
        "organization_id",
        "id_kind",
        "tags",
        "folder",
        *_USE_CASE_COLUMNS,
    )
    is_unserved = ~api.is_served()
    run_window = Window.partitionBy("run_key")
    org_id_count = F.sum("id_count").over(
        Window.partitionBy("run_key", "organization_id")
    )
    failure = struct(
        "organization_id",
        col("of_organization").alias("id_count"),
        unserved_error().alias("error"),
    )
    failure_columns = {
        "failures": sort_array(
            collect_set(when(is_unserved, failure)).over(run_window)
        ),
        "failed_kinds": sort_array(
            collect_set(when(is_unserved, col("id_kind"))).over(run_window)
        ),
    }
    return (
        grouped_ids.agg(count("*").alias("id_count"))
        .repartition("run_key")
        .withColumn("of_organization", org_id_count)
        .withColumns(failure_columns)
        .withColumn("tag", explode("tags"))
        .select(
            "run_key",
            "run_date",
            "tag",
            "organization_id",
            *_USE_CASE_COLUMNS,
            payload_location("tag", "organization_id", "folder").alias(
                "payload_location"
            ),
            lookup(
                {flow.tag: ",".join(flow.stages) for flow in api.runnable}, col("tag")
            ).alias("stages"),
            "id_count",
            expr("cast(size(failures) as bigint) as failed_organizations"),
            expr(
                "aggregate(failures.id_count, 0L, (total, count) -> total + count) as failed_id_count"
            ),
            "failures",
            expr(
                "if(size(array_remove(failed_kinds, id_kind)) > 0, failed_kinds, null) as failed_id_kinds"
            ),
        )
    )


def _build_parts(rows: DataFrame, section: int, *texts: Column) -> DataFrame:
    sort_key = struct(lit(section).alias("section"), "organization_id", "chunk")
    return rows.select(
        *PAYLOAD_KEY_COLUMNS,
        "run_date",
        sort_key.alias("part"),
        concat_ws("", *texts).alias("text"),
    )


@dataclass(frozen=True)
class Payloads:
    """The payloads for a set of requested ids. Counts are computed eagerly; JSON is rendered on demand."""

    _ids: DataFrame
    _api: ApiConfig
    _most_ids: int
    manifest: LookupTable
    """One row per payload with its location, id count and a summary of the run's ``failures``, but not its ids."""
    _are_chosen: bool = False

    @classmethod
    def of(cls, ids: DataFrame, api: ApiConfig) -> Payloads:
        """Create payloads from ``ids``, which should be staged as they are read twice: to count and to render."""
        ids = with_defaults(ids)
        manifest, max_ids = LookupTable.measuring(
            _build_manifest(ids, api), F.max(greatest("id_count", "failed_id_count"))
        )
        return cls(ids, api, max_ids or 0, manifest.where(api.is_served()))

    def only(self, manifest_subset: LookupTable) -> Payloads:
        """Return a copy restricted to the payloads in ``manifest_subset``."""
        return replace(self, manifest=manifest_subset, _are_chosen=True)

    def parts(self) -> DataFrame:
        """Return each payload's JSON as ``text`` fragments, to be concatenated in ``part`` order."""
        chunks_df = self._chunks()
        is_first = col("chunk") == 1
        is_last = col("is_last")
        served_df = (
            chunks_df.where("payload is not null")
            .selectExpr("*", "payload.caso_uso_nombre", "explode(payload.tags) as tag")
            .withColumn(
                "payload_location",
                payload_location("tag", "organization_id", "payload.folder"),
            )
        )
        if self._are_chosen:
            served_df = served_df.join(
                self.manifest.side, ["run_key", "payload_location"], "left_semi"
            )
        payload_lookup = self.manifest.select(
            *PAYLOAD_KEY_COLUMNS,
            get("failures", 0)["organization_id"].alias("first_failure"),
        )
        unserved_df = payload_lookup.join_to(
            chunks_df.where("payload is null"),
            ["run_key"],
            rows_per_salt=_CHUNKS_PER_TASK,
        )
        failure_json = to_json(
            struct("organization_id", unserved_error().alias("error"))
        )
        failure_prefix = concat(strip_closing_brace(failure_json), lit(',"ids":['))
        is_subsequent_failure = col("organization_id") != col("first_failure")
        return union_all(
            [
                _build_parts(
                    self.manifest.rows.withColumn("chunk", lit(1)),
                    _HEADING,
                    self._heading(),
                ),
                _build_parts(
                    unserved_df,
                    _FAILURES,
                    when(is_subsequent_failure | ~is_first, ","),
                    when(is_first, failure_prefix),
                    col("ids"),
                    when(is_last, "]}"),
                ),
                _build_parts(
                    served_df,
                    _IDS,
                    when(is_first, '],"ids":[').otherwise(","),
                    col("ids"),
                    when(is_last, "]}"),
                ),
            ]
        )

    def _chunks(self) -> DataFrame:
        """Serialize each chunk's sorted ``ids`` as JSON elements. ``payload`` is null for unserved organizations."""
        payload = when(
            self._api.is_served(),
            struct("id_kind", "tags", "folder", "caso_uso_nombre"),
        )
        ids = (
            self.manifest.select("run_key").prefilter(self._ids)
            if self._are_chosen
            else self._ids
        )
        items_df = ids.select(
            "run_key",
            "run_date",
            "organization_id",
            payload.alias("payload"),
            expr(_ITEM_EXPR),
        )
        group_keys = ["run_key", "run_date", "organization_id", "payload"]
        sorted_ids_json = expr(
            f"array_join(transform(sort_array(collect_list(item)), item -> {_ITEM_JSON_EXPR}), ',') as ids"
        )
        chunked_df = assign_chunks(
            items_df, group_keys, ["item"], IDS_PER_PART, self._most_ids
        )
        return chunked_df.groupBy(*group_keys, "chunk", "is_last").agg(sorted_ids_json)

    def _heading(self) -> Column:
        """Build the payload's JSON header, up to the first failure entry. Null use case fields are omitted.

        ``failed_id_kinds`` is included only when some failed ids are of a different kind than the payload's.
        """
        templates = {
            flow.tag: {
                key: json.dumps(
                    self._api.request_templates(flow, server), separators=(",", ":")
                )
                for key, server in self._api.servers.items()
            }
            for flow in self._api.runnable
        }
        stages_json = try_element_at(
            lookup(templates, col("tag"), "map<string,string>"),
            server_key("organization_id"),
        )
        date = col("run_date").cast("string").alias("date")
        metadata_json = to_json(
            struct(
                "tag", date, "organization_id", *_USE_CASE_COLUMNS, "failed_id_kinds"
            ),
            _IGNORE_NULLS_OPTIONS,
        )
        return concat(
            strip_closing_brace(merge_objects(metadata_json, stages_json)),
            lit(',"failed_organizations":['),
        )


def assemble_documents(parts: DataFrame) -> DataFrame:
    """Concatenate each payload's parts into one ``document``. Only for payloads known to fit in a single row."""
    document = expr(
        "array_join(sort_array(collect_list(struct(part, text))).text, '') as document"
    )
    return parts.groupBy(*PAYLOAD_KEY_COLUMNS, "run_date").agg(document)


def id_counts(ids: DataFrame, api: ApiConfig) -> DataFrame:
    """Count ids per run, kind and organization, setting ``error`` for unserved organizations."""
    counts_df = ids.groupBy("run_key", "run_date", "id_kind", "organization_id").agg(
        count("*").alias("id_count")
    )
    return counts_df.withColumn("error", when(~api.is_served(), unserved_error()))


def id_lists(ids: DataFrame, api: ApiConfig) -> DataFrame:
    """Return one flow's staged non-pair ids as a sorted array per run and organization, with the payload location.

    The ids are sorted in chunks, which are merged into one row only in the final step. That row must fit in a task's
    memory, so this view is intended for inspecting a run; payload files have no such limit.
    """
    is_served = api.is_served()
    group_keys = ["run_key", "tags", "organization_id"]
    id_lists_df = (
        assign_chunks(ids, group_keys, ["first_id"], IDS_PER_PART)
        .groupBy(*group_keys, "chunk")
        .agg(sort_array(collect_list("first_id")).alias("ids"))
        .groupBy(*group_keys)
        .agg(expr("flatten(sort_array(collect_list(struct(chunk, ids))).ids) as ids"))
    )
    location = when(is_served, payload_location(get("tags", 0), "organization_id"))
    metadata_columns = {
        "id_count": size("ids").cast("bigint"),
        "served": is_served,
        "payload_location": location,
    }
    return id_lists_df.withColumns(metadata_columns).drop("tags")
