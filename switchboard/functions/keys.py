"""Parse and build landed file keys, and convert organization ids between system formats."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    lower,
    month,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    substr,
    substring_index,
    to_date,
    when,
    year,
)

from switchboard.functions.text import null_if_empty
from switchboard.functions.times import parse_date


def has_suffix(key: Column, suffix: str) -> Column:
    """Check case-insensitively whether the key ends with ``suffix``, which must be lowercase."""
    return lower(right(key, lit(len(suffix)))) == suffix


def file_name(key: Column) -> Column:
    return substring_index(key, "/", -1)


def organization_in_key(key: Column) -> Column:
    """Return ``org-N`` from the key's first ``org_id=N`` partition, or null if there is none."""
    return concat(
        lit("org-"), null_if_empty(regexp_extract(key, r"(?:\A|/)org_id=([^/]+)/", 1))
    )


def extract_partition_date(key: Column) -> Column:
    """Return the date from the key's first ``year=/month=/day=`` partition, or null if missing or invalid."""
    partition_path = regexp_extract(
        key, r"(?:\A|/)year=(\d{4}/month=\d{1,2}/day=\d{1,2})/", 1
    )
    return parse_date(regexp_replace(partition_path, "/[a-z]+=", "-"))


def run_date_of_file() -> Column:
    """Return the date of the run a file triggers: its partition date, falling back to its landing date."""
    return coalesce(extract_partition_date(col("file_key")), to_date("landed_at"))


def day_folders(day: date) -> str:
    return f"year={day.year:04}/month={day.month:02}/day={day.day:02}"


def daily_partition_prefix(root: str, organization_id: Column, day: Column) -> Column:
    """Build the key prefix for an organization's daily download, or null if its id is not of the form ``org-N``."""
    org_number = when(
        organization_id.startswith("org-"),
        substr(organization_id, lit(len("org-") + 1)),
    )
    date_path = format_string(
        "/year=%04d/month=%02d/day=%02d/", year(day), month(day), F.day(day)
    )
    return concat(lit(f"{root}/org_id="), org_number, date_path)


def event_file_key(organization_id: Column, event_id: Column) -> Column:
    org_number = substring_index(organization_id, "-", -1)
    return concat(lit("events/org_id="), org_number, lit("/"), event_id, lit(".json"))


def server_key(organization_id: Column) -> Column:
    """Convert an organization id to its key in the servers file, e.g. ``org-3`` to ``org_3``."""
    return replace(organization_id, lit("-"), lit("_"))


def catalog_organization(catalog_org_id: Column) -> Column:
    """Normalize a queue catalog id, e.g. ``ORG_03`` to ``org-3``. Ids without a leading zero keep the underscore."""
    return replace(lower(catalog_org_id), lit("_0"), lit("-"))
