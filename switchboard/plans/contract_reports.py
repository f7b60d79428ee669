"""Data quality reports on transcription files, for providers and contract owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    map_entries,
    map_keys,
    min_by,
    struct,
    transform,
    transform_values,
    when,
)

from switchboard.config.contracts import ContractSet
from switchboard.functions.json_values import json_type, with_parsed_document
from switchboard.functions.literals import is_in, lookup
from switchboard.operators.audit import LINEAGE_COLUMNS
from switchboard.operators.frames import constant_frame
from switchboard.operators.joins import salted_join
from switchboard.operators.ranking import add_row_numbers
from switchboard.operators.records import (
    build_contract_case,
    explode_errors,
    record_key,
    filter_valid_records,
    get_field_as_text,
    build_version_sort_key,
)
from switchboard.plans.contract_loads import read_records
from switchboard.session import stage
from switchboard.sources.transcripts import read_source_files
from switchboard.workspace import Workspace

# Violation predicate for each row-level rule. Nulls only violate not_null.
_VALUE_RULES = {
    "not_null": lambda text: text.isNull(),
    "numeric": lambda text: ~text.rlike(r"\A[0-9]+\z"),
    "uuid": lambda text: ~text.rlike(
        r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
    ),
}
_UNIQUE_RULE = "unique"
_CHECK_KEY_COLUMNS = ["contract_key", "rule_type", "column_name"]


def transcript_cast_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every file and column that is skipped or fails contract validation, so that it can be repaired."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.report(
        "quarantined_files",
        explode_errors(read_records(workspace, workspace.contracts())),
    )


def _build_violation_candidates(contracts: ContractSet) -> Column:
    """Build an array of a record's row-level violations and the values to check for uniqueness within its contract."""
    candidates = []
    for rule, name in sorted(
        {check for contract in contracts for check in contract.quality_checks}
    ):
        if rule != _UNIQUE_RULE and rule not in _VALUE_RULES:
            continue
        text = get_field_as_text(contracts, name)
        rule_applies = is_in(
            col("contract_key"),
            (
                contract.key
                for contract in contracts
                if (rule, name) in contract.quality_checks
            ),
        )
        is_candidate, value = (
            (text.isNotNull(), text)
            if rule == _UNIQUE_RULE
            else (_VALUE_RULES[rule](text), lit(""))
        )
        candidates.append(
            when(rule_applies & is_candidate, array(lit(rule), lit(name), value))
        )
    return array_compact(array(*candidates)).cast("array<array<string>>")


def transcripts_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the violations of each contract's quality rules, and quarantine the offending files.

    Supports 'not_null', 'numeric', 'uuid' and 'unique'. Unsupported rules are reported with null ``violations``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    contracts = workspace.contracts()
    checked_records = stage(
        filter_valid_records(read_records(workspace, contracts)).select(
            *LINEAGE_COLUMNS, _build_violation_candidates(contracts).alias("suspects")
        )
    )
    candidates = checked_records.withColumn("suspect", explode("suspects")).selectExpr(
        *LINEAGE_COLUMNS,
        "suspect[0] as rule_type",
        "suspect[1] as column_name",
        "suspect[2] as value",
    )
    uniqueness_candidates = candidates.where(col("rule_type") == _UNIQUE_RULE)
    duplicate_values = (
        uniqueness_candidates.groupBy(*_CHECK_KEY_COLUMNS, "value")
        .count()
        .where("count > 1")
    )
    violations = candidates.where(col("rule_type") != _UNIQUE_RULE).unionByName(
        salted_join(
            uniqueness_candidates,
            duplicate_values,
            [*_CHECK_KEY_COLUMNS, "value"],
            "left_semi",
        )
    )
    violation_counts = (
        workspace.report("quality_violations", violations.drop("value"))
        .groupBy(*_CHECK_KEY_COLUMNS)
        .agg(count("*").alias("violations"), F.min("file_key").alias("first_file_key"))
    )
    declared_checks = [
        {
            "contract_key": contract.key,
            "rule_type": rule,
            "column_name": name,
            "known": rule == _UNIQUE_RULE or rule in _VALUE_RULES,
        }
        for contract in contracts
        for rule, name in contract.quality_checks
    ]
    return (
        constant_frame(
            spark,
            declared_checks,
            "contract_key string, rule_type string, column_name string, known boolean",
        )
        .join(checked_records.groupBy("contract_key").count(), "contract_key", "left")
        .join(violation_counts, _CHECK_KEY_COLUMNS, "left")
        .selectExpr(
            *_CHECK_KEY_COLUMNS,
            "coalesce(count, 0) as rows_checked",
            "if(known, coalesce(violations, 0), null) as violations",
            "first_file_key",
        )
    )


def transcript_superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file dropped by deduplication, with the superseding file, its own rank and the deciding column."""
    workspace = Workspace(spark, data_dir)
    contracts = workspace.contracts().deduplicating()

    def build_sort_criteria(sort_order: tuple[tuple[str, bool], ...]) -> Column:
        sort_fields = [
            *((name, get_field_as_text(contracts, name)) for name, _ in sort_order),
            ("file_key", col("file_key")),
        ]
        return array(
            *(
                struct(lit(name).alias("name"), text.alias("value"))
                for name, text in sort_fields
            )
        )

    dedup_keys = ["contract_key", "record_key"]
    versions = stage(
        filter_valid_records(read_records(workspace, contracts)).select(
            *LINEAGE_COLUMNS,
            record_key(contracts).alias("record_key"),
            build_version_sort_key(contracts).alias("rank"),
            build_contract_case(
                contracts,
                lambda contract: contract.deduplication.order,
                build_sort_criteria,
            ).alias("criteria"),
        )
    )
    retained_version = min_by(struct("file_key", "criteria"), "rank").alias("winner")
    duplicate_groups = (
        versions.groupBy(*dedup_keys)
        .agg(retained_version, count("*").alias("versions"))
        .where("versions > 1")
    )
    superseded_versions = stage(
        salted_join(versions, duplicate_groups, dedup_keys).where(
            "file_key != winner.file_key"
        )
    )
    return add_row_numbers(superseded_versions, dedup_keys, ["rank"]).selectExpr(
        *LINEAGE_COLUMNS,
        "winner.file_key as winner_file_key",
        "position + 1 as place",
        "array_except(criteria, winner.criteria)[0].name as decided_by",
    )


def source_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source fields with contract mappings to detect schema drift: new or missing fields and type changes."""
    workspace = Workspace(spark, data_dir)
    contracts = workspace.contracts()
    fields_by_contract = {
        contract.key: [
            column.source_column
            for column in contract.columns.values()
            if column.source_column
        ]
        for contract in contracts
    }
    expected_fields = lookup(fields_by_contract, col("contract_key"), "array<string>")
    actual_fields = map_entries(
        transform_values("document", lambda _, value: json_type(value))
    )
    missing_fields = transform(
        array_except(expected_fields, map_keys("document")),
        lambda name: struct(name.alias("key"), lit("absent").alias("value")),
    )
    fields = (
        with_parsed_document(
            read_source_files(workspace.landing, contracts), "map<string,variant>"
        )
        .where("document is not null")
        .select(
            "contract_key",
            "landed_at",
            inline(concat(actual_fields, missing_fields)).alias("field", "json_type"),
        )
        .withColumn("mapped", array_contains(expected_fields, col("field")))
    )
    return fields.groupBy("contract_key", "field", "json_type", "mapped").agg(
        count("*").alias("files"), F.min("landed_at").alias("first_landed_at")
    )
