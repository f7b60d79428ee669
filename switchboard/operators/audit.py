"""Build technical (audit) columns and the wide-format core and long-format attribute outputs that include them."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_format,
    expr,
    inline,
    lit,
    lower,
    map_from_entries,
    sha2,
    size,
    struct,
    to_json,
)

from switchboard.config.contracts import (
    ATTRIBUTE_COLUMNS,
    BusinessColumn,
    ContractSet,
    OutputColumn,
)
from switchboard.config.technical import Input, TechnicalColumn, evaluation_levels
from switchboard.functions.keys import file_name
from switchboard.functions.literals import lookup
from switchboard.functions.text import concat_sha256, null_string
from switchboard.functions.times import format_time, parse_time_parameter
from switchboard.operators.frames import (
    quoted,
    rebalance_for_write,
    estimate_row_bytes,
    estimate_num_partitions,
)
from switchboard.operators.records import (
    field_text,
    build_contract_case,
    get_field_as_text,
    get_field_value,
)
from switchboard.session import stage_with_metrics

# Both refined tables also record each row's source contract and file.
LINEAGE_COLUMNS = ["contract_key", "file_key"]
_ATTRIBUTES = "all attributes"


def resolve_run_metadata(
    run_id: str | None = None, run_time: datetime | str | None = None
) -> tuple[str, datetime]:
    """Return the run id and timestamp for audit columns, defaulting to a new UUID and the current time."""
    return run_id or str(uuid.uuid4()), (
        datetime.now(UTC) if run_time is None else parse_time_parameter(run_time)
    )


def _working_column_name(name: str) -> str:
    """Return a safe internal name for a technical column, whose configured name may contain any character."""
    return f"technical_{name.encode().hex()}"


def with_technical_columns(records: DataFrame, contracts: ContractSet) -> DataFrame:
    """Add every contract's technical columns as strings. ``records`` must have ``run_id`` and ``run_time``.

    Uses one projection per dependency level, so a value shared by several columns is computed once.
    """

    @cache
    def resolve_input(source: Input) -> Column:
        if source.origin == "technical":
            return col(_working_column_name(source.name))
        if source.origin == "business":
            return get_field_as_text(contracts, source.name)
        return lookup(
            {contract.key: contract.values.get(source.name) for contract in contracts},
            col("contract_key"),
        )

    def build_expression(column: TechnicalColumn) -> Column:
        inputs = [resolve_input(source) for source in column.inputs]
        match column.calculus_type:
            case "execution_id":
                return col("run_id")
            case "uniqe":
                # Use a deterministic id so that it is stable across task retries.
                id_parts = array(
                    "run_id",
                    format_time(col("run_time")),
                    *LINEAGE_COLUMNS,
                    lit(column.name),
                )
                return sha2(to_json(id_parts), 256)
            case "concatetation":
                return concat_sha256(*inputs, delimiter=column.delimiter)
            case "field_mapping":
                return coalesce(*inputs, null_string())
            case "file_name":
                return file_name(col("file_key"))
            case "file_landing_date" if column.name.endswith("_id"):
                return date_format("run_time", "yyyy-MM-dd")
            case "file_landing_date":
                return format_time(col("run_time"))
            case _:
                return null_string()

    definitions_by_depth = defaultdict(partial(defaultdict, dict))
    for contract in contracts:
        for depth, level in enumerate(evaluation_levels(contract.technical)):
            for column in level:
                definitions_by_depth[depth][_working_column_name(column.name)][
                    contract.key
                ] = column
    for level in definitions_by_depth.values():
        columns = {}
        for working_name, definitions in level.items():
            value = build_contract_case(
                contracts,
                lambda contract, by_key=definitions: by_key.get(contract.key),
                build_expression,
            )
            # Other contracts may have computed the same column at an earlier dependency level.
            columns[working_name] = (
                coalesce(value, working_name)
                if working_name in records.columns
                else value
            )
        records = records.withColumns(columns)
    return records


def _build_attribute_structs(contracts: ContractSet) -> Column:
    """Build an array of (name, type, position, value) structs, one per business column.

    The position is null if the column is not part of the row's contract.
    """

    def build_struct(column: BusinessColumn) -> Column:
        field = column.field
        positions = {
            contract.key: contract.fields[field].position
            for contract in contracts
            if field in contract.fields
        }
        position = build_contract_case(
            contracts, lambda contract: positions.get(contract.key), lit
        )
        return struct(
            lit(column.name),
            lit(column.type),
            position.cast("bigint"),
            field_text(column),
        )

    schema = "struct<{}:string, {}:string, {}:bigint, {}:string>".format(
        *ATTRIBUTE_COLUMNS
    )
    return array(
        *(build_struct(column).cast(schema) for column in contracts.fields.values())
    )


def _repartition_by_attribute_bytes(
    records: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Range-partition records in output partition order so that each writer can sort its attribute rows in memory."""
    exploded_bytes = estimate_row_bytes(*records.drop(_ATTRIBUTES).columns) * size(
        _ATTRIBUTES
    ) + estimate_row_bytes(_ATTRIBUTES)
    staged_df, total_bytes = stage_with_metrics(records, F.sum(exploded_bytes))
    record_columns = (
        quoted(name) for name in partition_columns if name not in ATTRIBUTE_COLUMNS
    )
    return staged_df.repartitionByRange(
        estimate_num_partitions(staged_df, total_bytes or 0),
        *record_columns,
        *LINEAGE_COLUMNS,
    )


def build_output_rows(
    df: DataFrame,
    contracts: ContractSet,
    output: str,
    partition_columns: Sequence[str] | None,
    *passthrough_columns: str,
) -> DataFrame:
    """Build the 'core' output (one row per record) or the 'atts' output (one row per record and business column).

    ``df`` must already have its technical columns. Records are repartitioned by ``partition_columns`` before their
    attributes are exploded; passing ``None`` skips the shuffle. All contracts must define the same column names
    and types for the output.
    """

    def build_expression(column: OutputColumn) -> Column:
        if column.origin in ("source", "constant"):
            return get_field_value(contracts, column.name)
        source_expr = (
            _working_column_name(column.name)
            if column.origin == "technical"
            else "null"
        )
        return expr(f"try_cast({source_expr} as {column.data_type})")

    output_columns = contracts.valid[0].outputs[output].columns
    record_columns = [
        build_contract_case(
            contracts,
            lambda contract, n=index: contract.outputs[output].columns[n],
            build_expression,
        ).alias(column.name)
        for index, column in enumerate(output_columns)
        if column.origin != "attribute"
    ]
    if output == "core":
        output_df = df.select(*LINEAGE_COLUMNS, *record_columns, *passthrough_columns)
        return (
            output_df
            if partition_columns is None
            else rebalance_for_write(output_df, partition_columns)
        )
    records = df.select(
        *LINEAGE_COLUMNS,
        *record_columns,
        *passthrough_columns,
        _build_attribute_structs(contracts).alias(_ATTRIBUTES),
    )
    partitioned_df = (
        records
        if partition_columns is None
        else _repartition_by_attribute_bytes(records, partition_columns)
    )
    output_df = partitioned_df.select("*", inline(_ATTRIBUTES)).where(
        "atributo_posicion is not null"
    )
    return output_df.selectExpr(
        *LINEAGE_COLUMNS,
        *(quoted(column.name) for column in output_columns),
        *passthrough_columns,
    )


def pivot_attributes(attributes: DataFrame, contracts: ContractSet) -> DataFrame:
    """Pivot attribute rows back into typed business columns, with total and null attribute counts per record."""
    value = col("atributo_valor")
    # Each group is a single record, so its size is bounded by the contract's column count.
    aggregated_df = attributes.groupBy(*LINEAGE_COLUMNS).agg(
        map_from_entries(collect_list(struct(lower("atributo_nombre"), value))).alias(
            "values"
        ),
        count("*").cast("int").alias("attributes"),
        count_if(value.isNull()).cast("int").alias("null_attributes"),
    )
    typed_columns = (
        f"cast(try_element_at(values, lower('{name}')) as {contracts.data_type(name)}) as `{name}`"
        for name in contracts.column_names
    )
    return aggregated_df.selectExpr(
        *LINEAGE_COLUMNS, *typed_columns, "attributes", "null_attributes"
    )
