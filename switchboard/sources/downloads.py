"""Readers for the daily conversation and management unit downloads, and extractors for their id kinds.

A *daily file* has the key ``<root>/org_id=N/year=YYYY/month=MM/day=DD/<name>.json``. It is *valid* if it is a
JSON object with an ``endpoint`` array, whose elements are its *entries*.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    expr,
    flatten,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from switchboard.errors import ParameterError
from switchboard.functions.json_values import as_id, is_true, with_parsed_document
from switchboard.functions.keys import (
    extract_partition_date,
    daily_partition_prefix,
    has_suffix,
    organization_in_key,
    run_date_of_file,
)
from switchboard.functions.literals import is_in
from switchboard.functions.text import null_string
from switchboard.sources.landing import (
    CONVERSATION_FILES,
    UNIT_FILES,
    FileSource,
    LandingZone,
)

CONVERSATION_ID_FIELD = "conversationId:variant"
SURVEYS_FIELD = "surveys:array<struct<surveyId:variant, surveyStatus:string>>"
SESSIONS_FIELD = "participants:array<struct<sessions:array<struct<sessionId:variant, mediaType:string, recording:variant>>>>"
UNIT_ID_FIELD = "id:variant"
BUSINESS_UNIT_FIELD = "businessUnit:struct<id:variant>"


def with_entries(files: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Replace ``body`` with its parsed ``entries``, pruned to ``fields``, and set ``problem`` for invalid files."""
    entry_schema = f"struct<{', '.join(dict.fromkeys(fields))}>"
    error_reason = expr(
        "coalesce(fault, if(document.endpoint is null, 'no_endpoint_list', null))"
    )
    return (
        with_parsed_document(files, f"struct<endpoint:array<{entry_schema}>>")
        .withColumns({"problem": error_reason, "entries": col("document.endpoint")})
        .drop("fault", "document")
    )


def entries(files: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Explode files into one row per ``entry`` and ``entry_no``. A file without entries yields one row with nulls."""
    exploded_entries = posexplode_outer("entries").alias("entry_no", "entry")
    return with_entries(files, fields).select("*", exploded_entries).drop("entries")


def extract_sessions(conversation: Column) -> Column:
    return flatten(array_compact(conversation["participants"]["sessions"]))


def has_transcript(session: Column) -> Column:
    """Check whether this is a recorded voice session, the only type that is transcribed."""
    return session["mediaType"].eqNullSafe("voice") & is_true(session["recording"])


def is_finished(survey: Column) -> Column:
    return survey["surveyStatus"].eqNullSafe("Finished")


def business_unit_of(unit: Column) -> Column:
    return as_id(unit["businessUnit"]["id"])


def _build_id_struct(first_id: Column, second_id: Column | None = None) -> Column:
    return struct(
        first_id.alias("first_id"),
        (null_string() if second_id is None else second_id).alias("second_id"),
    )


def _extract_conversation_ids(conversation: Column) -> Column:
    return array(_build_id_struct(as_id(conversation["conversationId"])))


def _extract_finished_survey_ids(conversation: Column) -> Column:
    return transform(
        F.filter(conversation["surveys"], is_finished),
        lambda survey: _build_id_struct(as_id(survey["surveyId"])),
    )


def _extract_recorded_conversation_ids(conversation: Column) -> Column:
    is_recorded = exists(extract_sessions(conversation)["recording"], is_true)
    return when(is_recorded, _extract_conversation_ids(conversation))


def _extract_transcribed_session_ids(conversation: Column) -> Column:
    return transform(
        F.filter(extract_sessions(conversation), has_transcript),
        lambda session: _build_id_struct(
            as_id(conversation["conversationId"]), as_id(session["sessionId"])
        ),
    )


def _extract_unit_ids(unit: Column) -> Column:
    return array(_build_id_struct(as_id(unit["id"])))


def _extract_unit_pairs(unit: Column) -> Column:
    return array(_build_id_struct(as_id(unit["id"]), business_unit_of(unit)))


def _extract_business_unit_ids(unit: Column) -> Column:
    return array(_build_id_struct(business_unit_of(unit)))


@dataclass(frozen=True)
class IdKind:
    """The extractor for one id kind and the entry fields it requires."""

    extract: Callable[[Column], Column]
    members: tuple[str, ...]
    paired: bool = False


@dataclass(frozen=True)
class Download:
    name: str
    source: FileSource
    kinds: Mapping[str, IdKind]

    def locate(self, files: DataFrame) -> DataFrame:
        """Add ``organization_id`` and ``file_date`` from the file key. Both are null unless it is a daily file."""
        file_key = col("file_key")
        partition_pattern = rf"\A{re.escape(self.source.roots[0])}/org_id=[^/]+/year=\d{{4}}/month=\d\d/day=\d\d/"
        dated_files = files.withColumn(
            "file_date",
            when(
                has_suffix(file_key, ".json") & file_key.rlike(partition_pattern),
                extract_partition_date(file_key),
            ),
        )
        return dated_files.withColumn(
            "organization_id",
            when(isnotnull("file_date"), organization_in_key(file_key)),
        )

    def day_files(
        self, landing: LandingZone, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the daily files for ``days``, or for all days if omitted."""
        folders = None if days is None else landing.day_folders(self.source, days)
        return self.locate(landing.files(self.source, folders)).where(
            "file_date is not null"
        )

    def files_of(
        self, landing: LandingZone, partitions: DataFrame, days: Collection[date]
    ) -> DataFrame:
        """Read the daily files for each ``organization_id`` and ``file_date`` in ``partitions``.

        ``days`` must list the dates that occur in ``partitions``.
        """
        partition_prefix = daily_partition_prefix(
            self.source.roots[0], col("organization_id"), col("file_date")
        )
        requested_folders = partitions.select(
            partition_prefix.alias("folder")
        ).distinct()
        existing_folders = requested_folders.where(
            is_in(col("folder"), landing.day_folders(self.source, days))
        )
        folders = [row.folder for row in existing_folders.collect()]
        return self.locate(landing.files(self.source, folders)).where(
            "file_date is not null"
        )

    def ids(
        self, files: DataFrame, kinds: Iterable[str], **extra_id_fields: str
    ) -> DataFrame:
        """Extract one row per id occurrence, with ``id_kind``, ``first_id`` and, for paired ids, ``second_id``.

        Each file is parsed once for all kinds and yields at least one row, even without ids; ``opens_file`` flags
        its first row. ``extra_id_fields`` maps additional column names to id fields in the same entry.
        """
        kinds = sorted(set(kinds))
        if unsupported_kinds := [name for name in kinds if name not in self.kinds]:
            raise ParameterError(
                f"the download of {self.name} holds no ids of the kinds {unsupported_kinds}"
            )
        required_fields = [
            field for name in kinds for field in self.kinds[name].members
        ]
        extracted_ids = flatten(array_compact(array(*map(self._labelled_ids, kinds))))
        exploded_df = (
            entries(
                files,
                [
                    *required_fields,
                    *(f"{field}:variant" for field in extra_id_fields.values()),
                ],
            )
            .select(
                "*",
                *(
                    as_id(col("entry")[field]).alias(name)
                    for name, field in extra_id_fields.items()
                ),
            )
            .select("*", posexplode_outer(extracted_ids).alias("id_no", "id"))
        )
        is_unpaired = is_in(
            col("id.id_kind"), (name for name in kinds if not self.kinds[name].paired)
        )
        return exploded_df.select(
            "*",
            "id.id_kind",
            when(is_unpaired | isnotnull("id.second_id"), col("id.first_id")).alias(
                "first_id"
            ),
            "id.second_id",
            expr("coalesce(entry_no, 0) = 0 and coalesce(id_no, 0) = 0 as opens_file"),
        ).drop("entry", "entry_no", "id", "id_no")

    def _labelled_ids(self, kind: str) -> Column:
        return transform(
            self.kinds[kind].extract(col("entry")),
            lambda id_struct: id_struct.withField("id_kind", lit(kind)),
        )


CONVERSATIONS = Download(
    "conversations",
    CONVERSATION_FILES,
    {
        "conversation": IdKind(_extract_conversation_ids, (CONVERSATION_ID_FIELD,)),
        "survey": IdKind(_extract_finished_survey_ids, (SURVEYS_FIELD,)),
        "recording": IdKind(
            _extract_recorded_conversation_ids, (CONVERSATION_ID_FIELD, SESSIONS_FIELD)
        ),
        "transcript_session": IdKind(
            _extract_transcribed_session_ids,
            (CONVERSATION_ID_FIELD, SESSIONS_FIELD),
            paired=True,
        ),
    },
)
UNITS = Download(
    "units",
    UNIT_FILES,
    {
        "management_unit": IdKind(_extract_unit_ids, (UNIT_ID_FIELD,)),
        "management_unit_schedule": IdKind(
            _extract_unit_pairs, (UNIT_ID_FIELD, BUSINESS_UNIT_FIELD), paired=True
        ),
        "business_unit": IdKind(_extract_business_unit_ids, (BUSINESS_UNIT_FIELD,)),
    },
)


def with_unit_file_metadata(files: DataFrame) -> DataFrame:
    """Add ``organization_id`` and ``file_date`` to individually processed unit files, regardless of path layout."""
    return files.withColumns(
        {
            "organization_id": organization_in_key(col("file_key")),
            "file_date": run_date_of_file(),
        }
    )


def extract_unit_file_ids(files: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Extract ids from individually processed unit files, flagging any file outside an organization folder."""
    error_reason = expr("if(organization_id is null, 'no_organization', problem)")
    return UNITS.ids(with_unit_file_metadata(files), kinds).withColumn(
        "problem", error_reason
    )
