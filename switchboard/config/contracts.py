"""Data contracts, each of which maps a provider's transcription files to rows in the refined tables."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from switchboard.config.files import require_type, member, names, parse_json_object
from switchboard.config.technical import (
    ATTRIBUTE_CALCULUS_TYPES,
    RECORD_CALCULUS_TYPES,
    TECHNICAL_TYPES,
    TechnicalColumn,
    contract_values,
    evaluation_levels,
    parse_technical_columns,
)
from switchboard.errors import ConfigError

CONTRACTS_PREFIX = "contracts/"
# Contract types that are not stored as strings.
STORED_TYPES = {"integer": "bigint", "timestamp": "timestamp"}
TRANSFORMATIONS = ("trim", "uppercase", "remove_accents")
# An attribute row holds a business column's name, type, position and value.
ATTRIBUTE_COLUMNS = (
    "atributo_nombre",
    "atributo_tipo",
    "atributo_posicion",
    "atributo_valor",
)
OUTPUTS = ("core", "atts")
# Reserved for columns that the load jobs add to the refined tables.
RESERVED_NAMES = (
    "contract_key",
    "file_key",
    "run_id",
    "run_hour",
    "key_id",
    "year",
    "month",
    "day",
)


@dataclass(frozen=True)
class BusinessColumn:
    """A column read from a source field or, if it has none, set to the JSON constant in ``default_json``."""

    position: int
    name: str
    type: str
    required: bool
    source_column: str | None
    default_json: str
    rules: tuple[str, ...]

    @property
    def data_type(self) -> str:
        return STORED_TYPES.get(self.type, "string")

    @property
    def field(self) -> str:
        """This column's record field name. Contracts share a field only if name and type match exactly."""
        return f"{self.name}_{zlib.crc32(f'{self.name} {self.type}'.encode()):08x}"


@dataclass(frozen=True)
class Deduplication:
    """Deduplication key and the (column, descending) pairs that rank duplicates. With no key, all rows are kept."""

    record_key: tuple[str, ...] = ()
    order: tuple[tuple[str, bool], ...] = ()


@dataclass(frozen=True)
class OutputColumn:
    """An output column. ``origin`` is 'source', 'constant', 'technical', 'attribute' or 'undefined' (always null)."""

    name: str
    origin: str
    data_type: str


@dataclass(frozen=True)
class Output:
    bucket: str
    prefix: str
    columns: tuple[OutputColumn, ...]


@dataclass(frozen=True)
class Contract:
    key: str
    organization: str
    source_bucket: str
    source_prefix: str
    columns: Mapping[str, BusinessColumn]
    deduplication: Deduplication
    technical: Mapping[str, TechnicalColumn]
    values: Mapping[str, str | None]
    outputs: Mapping[str, Output]
    partition_by: tuple[str, ...]
    quality_checks: tuple[tuple[str, str], ...]
    encrypted: tuple[str, ...]

    @cached_property
    def fields(self) -> dict[str, BusinessColumn]:
        return {column.field: column for column in self.columns.values()}


@dataclass(frozen=True)
class ContractSet:
    """Valid contracts, plus the error message for each invalid one. Iteration yields only the valid contracts."""

    valid: tuple[Contract, ...]
    broken: Mapping[str, str]

    def __iter__(self) -> Iterator[Contract]:
        return iter(self.valid)

    @cached_property
    def fields(self) -> dict[str, BusinessColumn]:
        """Record fields across all contracts, each mapped to a representative business column."""
        return {
            field: column
            for contract in self
            for field, column in contract.fields.items()
        }

    @property
    def column_names(self) -> list[str]:
        """Business column names, deduplicated case-insensitively."""
        return list(
            {
                column.name.lower(): column.name for column in self.fields.values()
            }.values()
        )

    def declared(self, name: str) -> list[BusinessColumn]:
        """Return a column's distinct definitions across contracts, matching ``name`` case-insensitively."""
        return [
            column
            for column in self.fields.values()
            if column.name.lower() == name.lower()
        ]

    def data_type(self, name: str) -> str:
        """Return a column's common type across contracts, falling back to string if they disagree."""
        types = {column.data_type for column in self.declared(name)}
        return types.pop() if len(types) == 1 else "string"

    def not_empty(self) -> ContractSet:
        """Require at least one valid contract, for jobs that derive their output schema from the contracts."""
        if not self.valid:
            raise ConfigError(f"no data contract can run: {dict(self.broken)}")
        return self

    def deduplicating(self) -> ContractSet:
        return ContractSet(
            tuple(contract for contract in self if contract.deduplication.record_key),
            self.broken,
        )


def parse_contracts(files: Mapping[str, str | None]) -> ContractSet:
    """Parse and validate each contract independently, so an invalid one does not affect the others."""
    valid_contracts, errors = [], {}
    for key, text in files.items():
        try:
            valid_contracts.append(parse_contract(key, text))
        except ConfigError as error:
            errors[key] = str(error)
    return ContractSet(tuple(valid_contracts), errors)


def parse_contract(key: str, text: str | None) -> Contract:
    document = parse_json_object(text, key)
    columns = _parse_business_columns(document)
    values = contract_values(document)
    technical_columns = parse_technical_columns(
        member(document, "technical_columns", dict), columns, values
    )
    _validate_technical_columns(technical_columns)
    input_names = {
        source.name for column in technical_columns.values() for source in column.inputs
    }
    iceberg_config = member(member(document, "output", dict, {}), "iceberg", dict, {})
    return Contract(
        key=key,
        organization=member(document, "organization", str),
        source_bucket=member(member(document, "source", dict), "bucket_name", str, ""),
        source_prefix=member(member(document, "source", dict), "prefix_pattern", str),
        columns=columns,
        deduplication=parse_deduplication(member(document, "deduplication", dict, {})),
        technical=technical_columns,
        values={name: value for name, value in values.items() if name in input_names},
        outputs={
            output: _parse_output(output, document, columns, technical_columns)
            for output in OUTPUTS
        },
        partition_by=names(iceberg_config.get("partition_by"), "partition_by"),
        quality_checks=_parse_quality_checks(
            member(document, "quality", dict, {}), columns
        ),
        encrypted=names(
            member(document, "encryption", dict, {}).get("columns"), "encrypted columns"
        ),
    )


def parse_deduplication(config: dict) -> Deduplication:
    if not config.get("enabled"):
        return Deduplication()
    directions = dict(enumerate(names(config.get("order_type"), "order_type")))
    sort_order = tuple(
        (name, directions.get(index, "asc").lower() == "desc")
        for index, name in enumerate(names(config.get("order_by"), "order_by"))
    )
    return Deduplication(names(config.get("record_key"), "record_key"), sort_order)


def _get_object_list(parent: dict, name: str) -> list[dict]:
    return [
        require_type(element, dict, f"each of {name}")
        for element in member(parent, name, list, [])
    ]


def _validate_column_name(name: str) -> str:
    if not re.fullmatch(r"\w+", name):
        raise ConfigError(f"{name!r} is no plain column name")
    if name.lower() in RESERVED_NAMES:
        raise ConfigError(f"the column name {name} is reserved")
    return name


def _parse_business_columns(document: dict) -> dict[str, BusinessColumn]:
    rules = [
        rule
        for rule in _get_object_list(document, "transformations")
        if rule.get("type") in TRANSFORMATIONS
    ]
    columns = {}
    for definition in _get_object_list(document, "columns"):
        name = _validate_column_name(member(definition, "name", str))
        if name.lower() in map(str.lower, columns):
            raise ConfigError(f"column {name} is declared twice")
        columns[name] = BusinessColumn(
            position=member(definition, "position", int),
            name=name,
            type=member(definition, "type", str),
            required=definition.get("required") is True,
            source_column=member(definition, "source_column", str, "") or None,
            default_json=json.dumps(definition.get("default_value")),
            rules=tuple(
                rule["type"]
                for rule in rules
                if rule.get("selector") == "all-string"
                or name in names(rule.get("columns"), "columns")
            ),
        )
    if not columns:
        raise ConfigError("the contract declares no columns")
    return columns


def _validate_technical_columns(columns: Mapping[str, TechnicalColumn]) -> None:
    for column in columns.values():
        if column.calculus_type not in RECORD_CALCULUS_TYPES + ATTRIBUTE_CALCULUS_TYPES:
            raise ConfigError(
                f"{column.name} has the unknown calculus_type {column.calculus_type!r}"
            )
    unresolved = columns.keys() - {
        column.name for level in evaluation_levels(columns) for column in level
    }
    if unresolved:
        raise ConfigError(
            f"technical columns in or behind a circle: {sorted(unresolved)}"
        )


def _parse_output(
    output: str,
    document: dict,
    business_columns: Mapping[str, BusinessColumn],
    technical_columns: Mapping,
) -> Output:
    """Parse an output definition. A retained technical column overrides a business column with the same name."""
    config = member(document, f"output_{output}", dict)
    prefix = member(config, "prefix_pattern", str).strip("/")
    if not prefix or ".." in prefix.split("/"):
        raise ConfigError(
            f"output_{output} must name a folder inside the output folder"
        )
    origins = {
        _validate_column_name(name): (
            "technical" if name in technical_columns else "undefined"
        )
        for name in names(config.get("technical_col_keep"), "technical_col_keep")
    }
    columns = {}
    if output == "core":
        for name, column in business_columns.items():
            columns[name] = OutputColumn(
                name, "source" if column.source_column else "constant", column.data_type
            )
    else:
        origins |= dict.fromkeys(ATTRIBUTE_COLUMNS, "attribute")
    for name, origin in origins.items():
        columns[name] = OutputColumn(name, origin, TECHNICAL_TYPES.get(name, "string"))
    return Output(
        member(config, "bucket_name", str, ""), prefix, tuple(columns.values())
    )


def _parse_quality_checks(
    config: dict, columns: Mapping[str, BusinessColumn]
) -> tuple[tuple[str, str], ...]:
    required = [name for name, column in columns.items() if column.required]
    checks = {
        (member(rule, "rule_type", str), name)
        for rule in _get_object_list(config, "rules")
        for name in (
            required
            if rule.get("selector") == "all-required"
            else names(rule.get("columns"), "columns")
        )
    }
    return tuple(sorted(checks))
