"""Cast, transform and deduplicate source files according to their data contracts.

All contracts run in one query plan. Each step is a single expression that branches on ``contract_key`` only where
contracts differ, so files are scanned once and deduplicated in one shuffle regardless of the number of contracts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Hashable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    regexp_substr,
    struct,
    to_json,
    try_element_at,
    when,
)

from switchboard.config.contracts import BusinessColumn, Contract, ContractSet
from switchboard.functions.json_values import (
    as_string,
    as_text,
    cast_integer,
    is_present,
    with_parsed_document,
)
from switchboard.functions.literals import case_when, is_in, lookup
from switchboard.functions.text import apply_rules, null_string
from switchboard.functions.times import format_time, parse_time
from switchboard.operators.ranking import build_sort_key
from switchboard.session import stage

# Casts that can fail. All other types accept any value.
_STRICT_CASTS = {
    "integer": cast_integer,
    "timestamp": lambda value: parse_time(as_text(value)),
}
_FILE_ERROR_EXPR = """array(named_struct(
    'column_name', '', 'reason', coalesce(fault, 'not_object'), 'raw_value', cast(null as string)))"""
_STATUS_EXPR = "case when fault is not null then 'unreadable' when size(problems) > 0 then 'unsound' else 'sound' end"


def build_contract_case(
    contracts: ContractSet,
    get_case: Callable[[Contract], Hashable],
    build_expr: Callable[..., Column],
) -> Column:
    """Return ``build_expr(get_case(contract))`` for each row's contract, or null if the case is None."""
    cases = {
        contract.key: case
        for contract in contracts
        if (case := get_case(contract)) is not None
    }
    if len(cases) == len(contracts.valid) and len(set(cases.values())) == 1:
        return build_expr(next(iter(cases.values())))
    return case_when(col("contract_key"), cases, build_expr)


def get_record_type(contracts: ContractSet) -> str:
    """Return the DDL type of ``record``, the struct containing the business columns of all contracts."""
    return (
        "struct<"
        + ", ".join(
            f"`{field}`:{column.data_type}"
            for field, column in contracts.fields.items()
        )
        + ">"
    )


def field_value(column: BusinessColumn) -> Column:
    return col(f"record.`{column.field}`")


def field_text(column: BusinessColumn) -> Column:
    """Format a business value as the string used in hashes and attribute rows."""
    return (
        format_time(field_value(column))
        if column.type == "timestamp"
        else field_value(column).cast("string")
    )


def get_field_as_text(contracts: ContractSet, name: str) -> Column:
    """Return a business column as a string, formatted by its type in each row's contract, or null if undeclared."""
    return coalesce(*map(field_text, contracts.declared(name)), null_string())


def get_field_value(contracts: ContractSet, name: str) -> Column:
    """Return a business column from ``record``, with the type given by ``ContractSet.data_type``."""
    if contracts.data_type(name) == "string":
        return get_field_as_text(contracts, name)
    return coalesce(*map(field_value, contracts.declared(name)))


def get_field_values(contracts: ContractSet, *names: str) -> list[Column]:
    return [get_field_value(contracts, name).alias(name) for name in names]


def _get_raw_value(contracts: ContractSet, field: str) -> Column:
    """Return a field's raw JSON value from the file or the contract's constant, or null if the contract lacks the field."""
    columns_by_contract = {
        contract.key: contract.fields[field]
        for contract in contracts
        if field in contract.fields
    }
    source_columns = {
        key: column.source_column
        for key, column in columns_by_contract.items()
        if column.source_column
    }
    constants = {
        key: json.loads(column.default_json)
        for key, column in columns_by_contract.items()
        if key not in source_columns
    }
    candidates = []
    if source_columns:
        candidates.append(
            try_element_at(
                "document",
                build_contract_case(
                    contracts, lambda contract: source_columns.get(contract.key), lit
                ),
            )
        )
    if constants:
        candidates.append(lookup(constants, col("contract_key"), "variant"))
    return coalesce(*candidates)


def _cast_column(column: BusinessColumn) -> Column:
    """Cast a raw value to its declared type. For ``json`` columns, extract only bare strings, as rules affect nothing else."""
    return {**_STRICT_CASTS, "json": as_string}.get(column.type, as_text)(
        col(f"raw_{column.field}")
    )


def _apply_transforms(contracts: ContractSet, column: BusinessColumn) -> Column:
    field = column.field
    raw_value = col(f"raw_{field}")
    typed_value = col(f"typed_{field}")
    if column.type in _STRICT_CASTS:
        return typed_value
    transformed_value = build_contract_case(
        contracts,
        lambda contract: (
            contract.fields[field].rules if field in contract.fields else None
        ),
        partial(apply_rules, typed_value),
    )
    if column.type != "json":
        return transformed_value
    return when(
        is_present(raw_value),
        to_json(coalesce(transformed_value.cast("variant"), raw_value)),
    )


def _detect_cast_error(contracts: ContractSet, column: BusinessColumn) -> Column:
    """Return an error struct if a source value fails to cast. Invalid constants become null without an error."""
    field = column.field
    raw_value = col(f"raw_{field}")
    mapped_contract_keys = (
        contract.key
        for contract in contracts
        if field in contract.fields and contract.fields[field].source_column
    )
    display_value = coalesce(
        as_string(raw_value), regexp_substr(as_text(raw_value), lit(r"\A-?\d+\z"))
    )
    error = struct(
        lit(column.name).alias("column_name"),
        lit(f"bad_{column.type}").alias("reason"),
        display_value.alias("raw_value"),
    )
    return when(
        is_present(raw_value)
        & isnull(f"typed_{field}")
        & is_in(col("contract_key"), mapped_contract_keys),
        error,
    )


def parse_business_records(files_df: DataFrame, contracts: ContractSet) -> DataFrame:
    """Parse, cast and transform source files. ``files_df`` must include ``contract_key``.

    ``record`` holds the business columns. ``status`` is 'unreadable', 'unsound' (the file is not a JSON
    object or a value fails to cast) or 'sound' (valid). ``problems`` lists all errors found.
    """
    fields = contracts.fields
    cast_errors = [
        _detect_cast_error(contracts, column)
        for column in fields.values()
        if column.type in _STRICT_CASTS
    ]
    errors = when(isnull("document"), expr(_FILE_ERROR_EXPR)).otherwise(
        array_compact(array(*cast_errors))
    )
    record = struct(
        *(
            _apply_transforms(contracts, column).alias(field)
            for field, column in fields.items()
        )
    )
    return (
        with_parsed_document(files_df, "map<string,variant>")
        .select(
            "*",
            *(
                _get_raw_value(contracts, field).alias(f"raw_{field}")
                for field in fields
            ),
        )
        .select(
            "*",
            *(
                _cast_column(column).alias(f"typed_{field}")
                for field, column in fields.items()
            ),
        )
        .withColumn("problems", errors)
        .select(
            "contract_key",
            "file_key",
            "landed_at",
            expr(f"{_STATUS_EXPR} as status"),
            "problems",
            record.alias("record"),
        )
    )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    return records_df.where("status = 'sound'").drop("status", "problems")


def explode_errors(records_df: DataFrame) -> DataFrame:
    """Return one row per error. Unreadable or oversized files are skipped; any other error fails a strict load."""
    errors_df = records_df.select("contract_key", "file_key", inline("problems"))
    return errors_df.selectExpr(
        "*", "reason not in ('unreadable', 'too_large') as fails_contract"
    )


def record_key(contracts: ContractSet) -> Column:
    """Return the deduplication key shared by all versions of a record.

    Falls back to ``file_key`` if the file's contract does not deduplicate or is no longer in ``contracts``.
    """
    keys_by_contract = {
        contract.key: contract.deduplication.record_key
        for contract in contracts.deduplicating()
    }
    business_key = case_when(
        col("contract_key"),
        keys_by_contract,
        lambda names: array(*(get_field_as_text(contracts, name) for name in names)),
    )
    return coalesce(business_key, array("file_key"))


def build_version_sort_key(contracts: ContractSet) -> Column:
    """Build a sort key that puts a record's preferred version first. Ties are broken by the smallest file key."""

    def build_contract_sort_key(order_by: tuple[tuple[str, bool], ...]) -> Column:
        columns = (
            (contracts.fields[field], descending) for field, descending in order_by
        )
        return build_sort_key(
            (field_value(column), column.data_type, descending)
            for column, descending in columns
        )

    sort_orders = {
        contract.key: tuple(
            (contract.columns[name].field, descending)
            for name, descending in contract.deduplication.order
            if name in contract.columns
        )
        for contract in contracts
    }
    # Sort keys differ in type, so each sort order gets its own field, which is null for contracts that don't use it.
    fields = [
        case_when(
            col("contract_key"),
            {
                key: contract_order
                for key, contract_order in sort_orders.items()
                if contract_order == order_by
            },
            build_contract_sort_key,
        )
        for order_by in sorted(set(sort_orders.values()) - {()})
    ]
    return struct(*fields, "file_key")


def deduplicate_records(
    records_df: DataFrame,
    contracts: ContractSet,
    *aggregates: Column,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Keep each record's preferred version per contract and ``within`` columns, with ``aggregates`` over all versions.

    Partial aggregation shuffles only one version of a record per task, so keys shared by many files cause no skew.
    """
    group_columns = ["contract_key", *within]
    preferred_version = min_by(
        struct("file_key", "record"), build_version_sort_key(contracts)
    ).alias("best")
    deduplicated_df = records_df.groupBy(
        *group_columns, record_key(contracts).alias("record_key")
    ).agg(preferred_version, *aggregates)
    return deduplicated_df.select("*", "best.*").drop("record_key", "best")


def get_file_audit(records_df: DataFrame, contracts: ContractSet) -> DataFrame:
    """Return the audit row that a run reports for each source file: its status, errors and ``conversation``."""
    return records_df.withColumn(
        "conversation", get_field_as_text(contracts, "conversacion_id")
    ).drop("record")


def deduplicate_with_audit(
    records_df: DataFrame, contracts: ContractSet
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated valid records and the audit rows for all files, using one parse and one checkpoint.

    Combines ``deduplicate_records`` and ``get_file_audit``. Each audit row passes through the
    deduplication shuffle as its own group, without the record data.
    """
    enriched_df = records_df.withColumn(
        "conversation", get_field_as_text(contracts, "conversacion_id")
    )
    audit_struct = struct(
        *(
            name
            for name in enriched_df.columns
            if name not in ("contract_key", "record")
        )
    )
    is_candidate = col("competes")
    preferred_version = min_by(
        struct("file_key", "record"),
        when(is_candidate, build_version_sort_key(contracts)),
    )
    staged_df = stage(
        enriched_df.selectExpr(
            "*",
            "explode(if(status = 'sound', array(true, false), array(false))) as competes",
        )
        .withColumns(
            {
                "facts": when(~is_candidate, audit_struct),
                "record": when(is_candidate, col("record")),
            }
        )
        .groupBy(
            "contract_key",
            when(is_candidate, record_key(contracts)).alias("record_key"),
            "facts",
        )
        .agg(preferred_version.alias("best"))
        .drop("record_key")
    )
    return (
        staged_df.where("facts is null").select("contract_key", "best.*"),
        staged_df.where("facts is not null").select("contract_key", "facts.*"),
    )
