"""Configuration audit reports, for review before a change is deployed.

Pipeline runs fail fast on the first configuration error. These reports instead list the status of
every flow, endpoint and contract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    get_json_object,
    inline,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    parse_json,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from switchboard.config.api import (
    ACCESS_TOKEN_PLACEHOLDER,
    CATALOG_GROUPS,
    DEFAULT_ID_KIND,
    ID_KINDS_FOR_ALL_TAGS,
)
from switchboard.config.contracts import ATTRIBUTE_COLUMNS, OUTPUTS, STORED_TYPES
from switchboard.config.technical import NO_INPUT, TECHNICAL_TYPES
from switchboard.functions.json_values import (
    as_string,
    is_present,
    reshape,
    with_parsed_document,
)
from switchboard.functions.literals import is_in, lookup
from switchboard.functions.templates import render_column
from switchboard.functions.text import null_if_empty, strip_bom
from switchboard.operators.frames import constant_frame, union_all
from switchboard.session import stage_with_metrics
from switchboard.sources.landing import CONFIG_FILES
from switchboard.workspace import Workspace

_ENDPOINT_SCHEMA = """struct<tag:string, type:string, method:string, url:string, result_data:string,
    body_templante:variant, body_template:variant, params_template:variant>"""
_FLOWS_SCHEMA = """struct<domains:map<string, struct<output_base_path_key:string>>,
    flows:map<string, struct<enabled:boolean, domain:string, id_kind:string>>>"""
_STAGES_SCHEMA = "struct<order:array<string>, by_name:map<string,string>, by_type:map<string,string>>"
_CONTRACT_LAYOUT_SCHEMA = """struct<columns:array<struct<name:string, type:string, source_column:string>>,
    technical_columns:map<string,variant>, output:struct<iceberg:struct<partition_by:variant>>,
    output_core:struct<technical_col_keep:variant>, output_atts:struct<technical_col_keep:variant>>"""
_CONTRACT_COLUMN_KEY = ["contract_key", "column_name"]


def _read_config_documents(
    workspace: Workspace, file_keys: Sequence[str], schema: str
) -> DataFrame:
    return with_parsed_document(
        workspace.landing.files(CONFIG_FILES).where(col("file_key").isin(*file_keys)),
        schema,
    )


def _read_config_scalar(workspace: Workspace, file_key: str, schema: str) -> Column:
    return (
        _read_config_documents(workspace, [file_key], schema)
        .select("document")
        .scalar()
    )


def _merge_endpoints(workspace: Workspace, groups: Sequence[str] | None) -> DataFrame:
    """Return one row per endpoint name in the given groups. ``endpoint`` is null if its definitions conflict."""
    files = _read_config_documents(
        workspace, workspace.api.endpoint_files(groups), "map<string,variant>"
    )
    # Variants serialize with sorted keys, so equal JSON values produce identical strings.
    merged = (
        files.selectExpr("explode(document) as (endpoint_name, definition)")
        .groupBy("endpoint_name")
        .agg(
            count("*").alias("files"), collect_set(to_json("definition")).alias("texts")
        )
    )
    return merged.withColumn(
        "endpoint",
        when(
            size("texts") == 1, reshape(parse_json(get("texts", 0)), _ENDPOINT_SCHEMA)
        ),
    )


def endpoint_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge endpoint definitions by name and flag conflicts, for both the default groups and all groups."""
    workspace = Workspace(spark, data_dir)
    return union_all(
        _merge_endpoints(workspace, groups).selectExpr(
            f"'{selection}' as selection",
            "endpoint_name",
            "files",
            "cast(size(texts) as bigint) as definitions",
            "size(texts) > 1 as conflict",
            "endpoint.tag",
            "endpoint.type as endpoint_type",
            "endpoint.method",
            "endpoint.url",
        )
        for selection, groups in (("default", CATALOG_GROUPS), ("every", None))
    )


def _read_flows(workspace: Workspace) -> DataFrame:
    """Return each declared flow with its ``status`` and ``steps``, its endpoints sorted in stage order."""
    workspace.api.require("flows")
    steps = (
        _merge_endpoints(workspace, CATALOG_GROUPS)
        .withColumn(
            "rules", _read_config_scalar(workspace, "api/stages.json", _STAGES_SCHEMA)
        )
        .selectExpr(
            "*",
            "coalesce(rules.by_name[endpoint_name], rules.by_type[endpoint.type]) as stage",
        )
        .selectExpr("*", "coalesce(array_position(rules.order, stage), 0) as place")
        .groupBy("endpoint.tag")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, stage, endpoint_name, texts[0] as definition))) as steps"
            )
        )
    )
    declared_flows = (
        _read_config_documents(workspace, ["api/flows.json"], _FLOWS_SCHEMA)
        .selectExpr("document.domains", "explode(document.flows) as (tag, flow)")
        .withColumns(
            {
                "paths": _read_config_scalar(
                    workspace, "api/output.json", "map<string,string>"
                ),
                "in_all": col("flow.enabled")
                & is_in(col("flow.id_kind"), ID_KINDS_FOR_ALL_TAGS).eqNullSafe(True),
            }
        )
    )
    return declared_flows.join(steps, "tag", "left").selectExpr(
        "tag",
        "flow.enabled",
        "flow.domain",
        f"coalesce(flow.id_kind, '{DEFAULT_ID_KIND}') as id_kind",
        "paths[domains[flow.domain].output_base_path_key] as base_path",
        "in_all",
        """case when not flow.enabled then 'disabled'
                when steps is null then 'no_endpoints'
                when steps[0].place = 0 then 'unknown_stage'
                when size(array_distinct(steps.stage)) < size(steps) then 'duplicate_stage'
                else 'ok' end as status""",
        "steps",
    )


def flow_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which flows are runnable, with each flow's id kind, stages and output path."""
    flows = _read_flows(Workspace(spark, data_dir))
    return flows.withColumn(
        "stages", expr("if(status = 'ok', array_join(steps.stage, ','), null)")
    ).drop("steps")


def _coalesce_as_json(*column_names: str) -> Column:
    return coalesce(
        *(when(is_present(col(name)), to_json(name)) for name in column_names)
    )


def stage_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request template per runnable flow, stage and server, leaving per-id placeholders unresolved."""
    workspace = Workspace(spark, data_dir)
    workspace.api.require("servers", "connection")
    config_columns = {
        "servers": _read_config_scalar(
            workspace,
            "api/servers.json",
            "map<string, struct<region_id:string, relative_path:string>>",
        ),
        "connection": _read_config_scalar(
            workspace,
            "api/connection.json",
            "struct<base_url:string, header_template:map<string,string>>",
        ),
    }
    stages = (
        _read_flows(workspace)
        .where("status = 'ok'")
        .selectExpr("tag", "base_path", "posexplode(steps) as (index, step)")
        .withColumns(
            {
                **config_columns,
                "endpoint": reshape(parse_json("step.definition"), _ENDPOINT_SCHEMA),
            }
        )
        .selectExpr("*", "explode(servers) as (server_key, server)")
    )
    headers = transform(
        array_sort(map_entries("connection.header_template")),
        lambda header: concat_ws(
            ": ",
            header["key"],
            render_column(
                header["value"], "access_token", lit(ACCESS_TOKEN_PLACEHOLDER)
            ),
        ),
    )
    return stages.select(
        "tag",
        "server_key",
        "step.stage",
        expr("index + 1 as stage_no"),
        "step.endpoint_name",
        "endpoint.url",
        "endpoint.method",
        "endpoint.result_data",
        render_column(
            col("connection.base_url"), "region_id", col("server.region_id")
        ).alias("base_url"),
        headers.alias("headers"),
        "base_path",
        col("server.relative_path").alias("server_path"),
        _coalesce_as_json("endpoint.body_templante", "endpoint.body_template").alias(
            "payload"
        ),
        _coalesce_as_json("endpoint.params_template").alias("params"),
    )


def _parse_names(value: Column) -> Column:
    """Normalize a missing value, a single name or a list of names to an array of strings."""
    return coalesce(
        reshape(value, "array<string>"), array_compact(array(as_string(value)))
    )


def _build_column_candidate(
    output: str,
    precedence: int,
    name: Column,
    origin: Column,
    data_type: Column | None = None,
) -> Column:
    """Build a candidate definition for an output column. The lowest ``precedence`` value wins on a name conflict."""
    data_type = coalesce(
        lookup(TECHNICAL_TYPES, name) if data_type is None else data_type, lit("string")
    )
    candidate = struct(
        lit(precedence).alias("precedence"),
        origin.alias("origin"),
        data_type.alias("data_type"),
    )
    return struct(
        lit(output).alias("output"), name.alias("column_name"), candidate.alias("claim")
    )


def _get_retained_columns(output: str) -> Column:
    def build_technical_candidate(name: Column) -> Column:
        is_defined = array_contains(map_keys("document.technical_columns"), name)
        return _build_column_candidate(
            output, 1, name, when(is_defined, "technical").otherwise("undefined")
        )

    return transform(
        _parse_names(col(f"document.output_{output}.technical_col_keep")),
        build_technical_candidate,
    )


def contract_output_schemas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the schema and partitioning of each contract's two output tables, and report invalid contracts."""

    def build_business_candidate(column: Column) -> Column:
        origin = when(column["source_column"] != "", "source").otherwise("constant")
        return _build_column_candidate(
            "core", 2, column["name"], origin, lookup(STORED_TYPES, column["type"])
        )

    workspace = Workspace(spark, data_dir, output_dir)
    contract_errors = workspace.contracts().broken
    error_rows = (
        {"contract_key": key, "error": error} for key, error in contract_errors.items()
    )
    workspace.report(
        "failed_contracts",
        constant_frame(spark, error_rows, "contract_key string, error string"),
    )
    candidates = concat(
        array(
            *(
                _build_column_candidate("atts", 0, lit(name), lit("attribute"))
                for name in ATTRIBUTE_COLUMNS
            )
        ),
        *map(_get_retained_columns, OUTPUTS),
        transform("document.columns", build_business_candidate),
    )
    return (
        with_parsed_document(
            workspace.contract_files().where(
                ~is_in(col("contract_key"), contract_errors)
            ),
            _CONTRACT_LAYOUT_SCHEMA,
        )
        .withColumn(
            "partition_by", _parse_names(col("document.output.iceberg.partition_by"))
        )
        .select("contract_key", "partition_by", inline(candidates))
        .withColumn(
            "partition_no",
            expr("int(nullif(array_position(partition_by, column_name), 0))"),
        )
        .groupBy("contract_key", "output", "column_name", "partition_no")
        .agg(F.min("claim").alias("claim"))
        .select(
            "contract_key",
            "output",
            "column_name",
            "claim.origin",
            "claim.data_type",
            "partition_no",
        )
    )


def _read_technical_columns(workspace: Workspace) -> DataFrame:
    """Return each technical column with its ``calculus_type`` and direct technical column dependencies (``needs``)."""

    def is_technical(name: Column) -> Column:
        position = array_position("declared", name)
        is_declared_earlier = position < array_position("declared", col("column_name"))
        return (
            (name != NO_INPUT)
            & (position > 0)
            & (is_declared_earlier | ~array_contains("other_names", name))
        )

    document = col("document")
    business_columns = array_compact(
        reshape(document["columns"], "array<struct<name:string>>")["name"]
    )
    definitions = reshape(
        document["technical_columns"],
        "map<string, struct<calculus_type:string, columns:variant>>",
    )
    # Variants sort their keys, so read the declaration order from the raw JSON.
    declared_names = json_object_keys(
        get_json_object(strip_bom(col("body")), "$.technical_columns")
    )
    return (
        with_parsed_document(
            workspace.contract_files().withColumn("declared", declared_names),
            "map<string,variant>",
        )
        .withColumn(
            "other_names",
            concat(map_keys(document), coalesce(business_columns, array())),
        )
        .select(
            "contract_key",
            "declared",
            "other_names",
            explode(definitions).alias("column_name", "definition"),
        )
        .select(
            *_CONTRACT_COLUMN_KEY,
            null_if_empty(col("definition.calculus_type")).alias("calculus_type"),
            F.filter(_parse_names(col("definition.columns")), is_technical).alias(
                "needs"
            ),
            size("declared").alias("siblings"),
        )
    )


def _compute_longest_paths(columns: DataFrame, max_columns: int) -> DataFrame:
    """Compute the longest path length (``steps``) from each column to each transitive dependency (``reaches``).

    Path doubling stops once no path hits the current length limit. Cycles always do, so ``max_columns`` bounds the loop.
    """
    paths = columns.selectExpr(
        *_CONTRACT_COLUMN_KEY, "explode(needs) as reaches", "1 as steps"
    )
    length_limit = 1
    max_length = 1
    while max_length == length_limit < max_columns:
        suffixes = paths.toDF("contract_key", "reaches", "beyond", "further")
        extended = paths.join(suffixes, ["contract_key", "reaches"]).selectExpr(
            *_CONTRACT_COLUMN_KEY, "beyond", "steps + further"
        )
        longest_paths = (
            paths.union(extended)
            .groupBy(*_CONTRACT_COLUMN_KEY, "reaches")
            .agg(F.max("steps").alias("steps"))
        )
        (paths, max_length), length_limit = (
            stage_with_metrics(longest_paths, F.max("steps")),
            2 * length_limit,
        )
    return paths


def technical_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technical column's transitive dependencies and evaluation depth, and flag dependency cycles."""
    columns, max_columns = stage_with_metrics(
        _read_technical_columns(Workspace(spark, data_dir)), F.max("siblings")
    )
    paths = _compute_longest_paths(columns, max_columns or 0)
    cyclic_columns = paths.where("reaches = column_name").selectExpr(
        "contract_key", "reaches", "true as is_circular"
    )
    dependencies = (
        paths.join(cyclic_columns, ["contract_key", "reaches"], "left")
        .groupBy(*_CONTRACT_COLUMN_KEY)
        .agg(
            sort_array(collect_set("reaches")).alias("reached"),
            F.max("steps").alias("steps"),
            F.max("is_circular").alias("meets_circle"),
        )
    )
    return columns.join(dependencies, _CONTRACT_COLUMN_KEY, "left").selectExpr(
        *_CONTRACT_COLUMN_KEY,
        "calculus_type",
        "coalesce(reached, array()) as depends_on",
        "array_contains(reached, column_name) is true as in_cycle",
        "if(meets_circle, null, coalesce(steps, 0)) as depth",
    )
