"""Load the manually maintained config files. They are read up front because the query plans depend on them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from switchboard.errors import ConfigError
from switchboard.functions.text import BYTE_ORDER_MARK


def collect_config(files_df: DataFrame) -> dict[str, str | None]:
    """Collect config files to the driver as a mapping of file key to contents, sorted by key."""
    return dict(sorted(files_df.select("file_key", "body").collect()))


def _refuse_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_json_object(text: str | None, label: str) -> dict:
    """Parse ``text`` as a JSON object. ``label`` identifies it in error messages."""
    try:
        value = json.loads(
            (text or "").removeprefix(BYTE_ORDER_MARK), parse_constant=_refuse_constant
        )
    except ValueError as error:
        raise ConfigError(f"{label} is unreadable: {error}") from error
    return require_type(value, dict, label)


def require_type(value, expected_type: type, label: str):
    """Return ``value`` if its type is exactly ``expected_type``, otherwise raise ``ConfigError``."""
    if type(value) is not expected_type:
        raise ConfigError(
            f"{label} must be a {expected_type.__name__}, not {type(value).__name__}"
        )
    return value


def member(parent: dict, name: str, expected_type: type, default=None):
    """Return a type-checked field of a JSON object. The field is required unless ``default`` is given."""
    value = parent.get(name)
    return require_type(default if value is None else value, expected_type, name)


def names(value, label: str) -> tuple[str, ...]:
    """Normalize None, a single name or a list of names to a tuple of strings."""
    if value is None:
        return ()
    name_list = [value] if isinstance(value, str) else require_type(value, list, label)
    return tuple(require_type(name, str, f"each of {label}") for name in name_list)
