"""Technical (audit) column definitions and dependency resolution."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from switchboard.config.files import member, names

# Record-level and attribute-level ``calculus_type`` values. The spellings match those used in the contracts.
RECORD_CALCULUS_TYPES = (
    "execution_id",
    "uniqe",
    "concatetation",
    "field_mapping",
    "file_name",
    "file_landing_date",
)
ATTRIBUTE_CALCULUS_TYPES = (
    "column_name",
    "column_type_data",
    "column_index_position_map",
    "column_value",
)
# Placeholder that contracts use in an input list when there is no input.
NO_INPUT = "No apply"
# Technical columns are strings, except for these.
TECHNICAL_TYPES = {
    "cargue_fecha": "timestamp",
    "archivo_fecha": "timestamp",
    "atributo_posicion": "bigint",
}


@dataclass(frozen=True)
class Input:
    """A named input to a technical column. ``origin`` is 'technical', 'business' or 'contract'."""

    origin: str
    name: str


@dataclass(frozen=True)
class TechnicalColumn:
    name: str
    calculus_type: str | None
    inputs: tuple[Input, ...] = ()
    delimiter: str = ""

    @property
    def dependencies(self) -> set[str]:
        return {source.name for source in self.inputs if source.origin == "technical"}


def contract_values(contract: Mapping) -> dict[str, str | None]:
    """Flatten a contract into string inputs, keyed by top-level name or by ``section[field]``."""
    nested_values = {
        f"{section}[{name}]": value
        for section, fields in contract.items()
        if isinstance(fields, dict)
        for name, value in fields.items()
    }
    return {
        name: (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, ensure_ascii=False)
        )
        for name, value in {**contract, **nested_values}.items()
    }


def parse_technical_columns(
    definitions: Mapping,
    business_columns: Collection[str],
    value_names: Collection[str] = (),
) -> dict[str, TechnicalColumn]:
    """Parse technical columns, resolving input names in order of precedence: earlier technical columns,
    business columns, contract values, then any other technical column. Unknown names evaluate to null.
    """
    origins = dict.fromkeys(definitions, "technical")
    origins |= dict.fromkeys(value_names, "contract") | dict.fromkeys(
        business_columns, "business"
    )
    columns = {}
    for name in definitions:
        definition = member(definitions, name, dict)
        inputs = tuple(
            Input(
                "contract" if source == NO_INPUT else origins.get(source, "contract"),
                source,
            )
            for source in names(definition.get("columns"), f"columns of {name}")
        )
        calculus_type = member(definition, "calculus_type", str, "") or None
        columns[name] = TechnicalColumn(
            name, calculus_type, inputs, member(definition, "delimiter", str, "")
        )
        origins[name] = "technical"
    return columns


def evaluation_levels(
    columns: Mapping[str, TechnicalColumn],
) -> list[list[TechnicalColumn]]:
    """Topologically sort columns into dependency levels, omitting any in or downstream of a cycle."""
    levels, resolved = [], set()
    while level := [
        c
        for c in columns.values()
        if c.name not in resolved and c.dependencies <= resolved
    ]:
        levels.append(level)
        resolved.update(column.name for column in level)
    return levels


def transitive_dependencies(
    columns: Mapping[str, TechnicalColumn], name: str
) -> set[str]:
    """Return all columns that ``name`` depends on, directly or indirectly."""
    visited, frontier = set(), {name}
    while (
        frontier := {
            dependency
            for source in frontier
            for dependency in columns[source].dependencies
        }
        - visited
    ):
        visited |= frontier
    return visited
