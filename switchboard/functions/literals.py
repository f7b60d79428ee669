"""Embed config values in the query plan as literals, so lookups don't need a join."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    expr,
    lit,
    try_element_at,
    when,
)


def literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of ``data_type``."""
    # Single quotes and dollar signs must not reach the SQL parser, so encode them as JSON Unicode escapes.
    escaped_json = json.dumps(value).replace("'", r"\u0027").replace("$", r"\u0024")
    return expr(f"from_json(r'{escaped_json}', '{data_type}')")


def lookup(
    mapping: Mapping[str, object], key: Column, value_type: str = "string"
) -> Column:
    """Return ``mapping[key]``, or null if the key is missing."""
    return try_element_at(literal(dict(mapping), f"map<string,{value_type}>"), key)


def is_in(text: Column, values: Iterable[str]) -> Column:
    return array_contains(literal(list(values), "array<string>"), text)


def case_when(
    key: Column, cases: Mapping[str, Hashable], build_expr: Callable[..., Column]
) -> Column:
    """Return ``build_expr(cases[key])`` per row, or null if unmatched. Keys with equal cases share a branch."""
    keys_by_case = defaultdict(list)
    for name, case in cases.items():
        keys_by_case[case].append(name)
    branches = [
        when(is_in(key, names), build_expr(case))
        for case, names in keys_by_case.items()
    ]
    return coalesce(*branches) if branches else lit(None)
