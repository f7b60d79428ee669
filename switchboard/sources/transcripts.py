"""Readers for transcript files, each of which contains one voice-bot interaction."""

from __future__ import annotations

import os.path
from collections import defaultdict
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    map_filter,
    map_keys,
    struct,
    transform,
    when,
)

from switchboard.config.contracts import ContractSet
from switchboard.functions.json_values import as_string, with_parsed_document
from switchboard.functions.keys import has_suffix
from switchboard.functions.literals import literal
from switchboard.operators.frames import union_all
from switchboard.sources.landing import TRANSCRIPT_FILES, FileSource, LandingZone
from switchboard.storage import escape_glob

MESSAGES_FIELD = "messages:array<struct<role:variant, content:variant>>"


def read_interactions(landing: LandingZone, fields_ddl: str) -> DataFrame:
    """Read ``file_key``, ``landed_at`` and the given fields from every JSON file that parses as an object."""
    files_df = landing.files(TRANSCRIPT_FILES).where(
        has_suffix(col("file_key"), ".json")
    )
    parsed_df = with_parsed_document(files_df, f"struct<{fields_ddl}>")
    return parsed_df.where("document is not null").select(
        "file_key", "landed_at", "document.*"
    )


def extract_message_texts() -> Column:
    """Extract the string-valued role and content from ``messages``. Non-object elements stay null."""

    def extract_text_fields(message: Column) -> Column:
        return when(
            message.isNotNull(),
            struct(
                *(as_string(message[name]).alias(name) for name in ("role", "content"))
            ),
        )

    return transform("messages", extract_text_fields)


def _build_contract_source(contracts: ContractSet, bucket: str | None) -> FileSource:
    """Build a transcript source rooted at the top-level folders of the contracts' source prefixes."""
    prefix_parts = {contract.source_prefix.partition("/") for contract in contracts}
    roots = {
        escape_glob(folder) + ("" if slash else "*")
        for folder, slash, _ in prefix_parts
    }
    return replace(
        TRANSCRIPT_FILES,
        roots=tuple(sorted(roots)) or TRANSCRIPT_FILES.roots,
        bucket=bucket,
    )


def _assign_contracts(df: DataFrame, contracts: ContractSet) -> DataFrame:
    """Return one row per JSON file and ``contract_key``, matched by source prefix. Contracts may share files."""
    key = col("file_key")
    prefixes = {contract.key: contract.source_prefix for contract in contracts}
    matching_prefixes = map_filter(
        literal(prefixes, "map<string,string>"),
        lambda _, prefix: key.startswith(prefix),
    )
    candidates_df = df.where(
        key.startswith(os.path.commonprefix(list(prefixes.values())))
        & has_suffix(key, ".json")
    )
    return candidates_df.withColumn(
        "contract_key", explode(map_keys(matching_prefixes))
    )


def read_source_files(
    landing: LandingZone, contracts: ContractSet, as_stream: bool = False
) -> DataFrame:
    """Read each contract's source files. Contracts with the same bucket share one scan."""
    by_bucket = defaultdict(list)
    for contract in contracts:
        by_bucket[
            (
                contract.source_bucket
                if contract.source_bucket in landing.buckets
                else None
            )
        ].append(contract)
    read = landing.file_stream if as_stream else landing.files
    groups = {
        bucket: ContractSet(tuple(group), {}) for bucket, group in by_bucket.items()
    } or {None: contracts}
    return union_all(
        _assign_contracts(read(_build_contract_source(group, bucket)), group)
        for bucket, group in groups.items()
    )
