"""Render templates with ``{name}`` placeholders. Templates are never partially rendered."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    forall,
    lit,
    regexp_extract_all,
    replace,
    when,
)

_PLACEHOLDER = r"\{([A-Za-z0-9_]+)\}"


def can_render(template: Column, names: Collection[str]) -> Column:
    """Check whether every placeholder in the template is in ``names``."""
    return forall(
        regexp_extract_all(template, lit(_PLACEHOLDER), 1),
        lambda name: name.isin(*names),
    )


def render_column(template: Column, name: str, value: Column) -> Column:
    """Render a column of templates by substituting ``value`` for the ``name`` placeholder."""
    rendered = replace(template, lit(f"{{{name}}}"), value)
    return coalesce(when(can_render(template, [name]), rendered), template)


def render_per_row(template: str, values: Mapping[str, Column]) -> Column | None:
    """Render a constant template with per-row values, or return None if a placeholder is not in ``values``.

    The template is split first, so braces inside a value are never treated as a placeholder.
    """
    parts = re.split(_PLACEHOLDER, template)
    if not set(parts[1::2]) <= values.keys():
        return None
    return concat(
        *(values[part] if index % 2 else lit(part) for index, part in enumerate(parts))
    )


def render(template: str, **values: str) -> str:
    """Render a template string with constant values."""
    if not set(re.findall(_PLACEHOLDER, template)) <= values.keys():
        return template
    return re.sub(_PLACEHOLDER, lambda match: values[match[1]], template)
