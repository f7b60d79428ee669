"""Reference implementations of the transcript file jobs, with and without data contracts."""

import json
import re
import unicodedata
from collections import Counter, namedtuple
from datetime import UTC, datetime, timedelta

from tests.brute_force.basics import (
    UNREADABLE,
    as_time,
    get_nested,
    canonical,
    as_list,
    first_true,
    group_by_key,
    truncate_to_hour,
    least,
    nulls_last,
    parse_json,
    string,
)
from tests.brute_force.configuration import (
    ATTRIBUTES,
    load_contracts,
    get_direct_dependencies,
    get_valid_contracts,
)
from tests.brute_force.curated import load_sessions, digest

Record = namedtuple("Record", "key landed_at document status values uncastable")
RUN_TIME = datetime(2026, 3, 10, 6, tzinfo=UTC)
# Surrogate key values are unspecified, so tests check their properties instead of exact values.
SURROGATE_KEY_COLUMNS = ("registro_id", "registro_hash")
INTERACTION_COLUMNS = (
    "interaccion_id",
    "conversacion_id",
    "interaccion_fecha_fin",
    "interaccion_turnos",
)


def unaccented(text):
    return "".join(
        char
        for char in unicodedata.normalize("NFKD", text)
        if unicodedata.combining(char) == 0
    )


def as_integer(value):
    castable = type(value) in (int, float) or re.fullmatch(
        r"[+-]?[0-9]+", (string(value) or "").strip()
    )
    number = int(value.strip() if string(value) else value) if castable else None
    return number if castable and -(2**63) <= number < 2**63 else None


def as_text(value):
    if isinstance(value, datetime):
        return value.isoformat()
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)


CASTS = {
    "string": as_text,
    "integer": as_integer,
    "timestamp": as_time,
    "json": lambda value: value,
}
TEXT_TRANSFORMS = {
    "trim": str.strip,
    "uppercase": str.upper,
    "remove_accents": unaccented,
}


def _json_files(tables):
    files = sorted(tables.rows("transcript_files"))
    return [
        (key, landed_at, parse_json(body))
        for key, landed_at, body in files
        if key.lower().endswith(".json")
    ]


def parse_interactions(tables):
    return [file for file in _json_files(tables) if isinstance(file[2], dict)]


def _column_value(contract, column, document):
    source = column.get("source_column")
    value = (
        CASTS[column["type"]](get_nested(document, source))
        if source
        else column["default_value"]
    )
    for rule in contract["transformations"]:
        if isinstance(value, str) and column["name"] in rule.get(
            "columns", [column["name"]]
        ):
            value = TEXT_TRANSFORMS[rule["type"]](value)
    return value


def _build_record(contract, key, landed_at, document):
    values = {
        column["name"]: _column_value(contract, column, document)
        for column in contract["columns"]
    }
    uncastable = [
        c
        for c in contract["columns"]
        if values[c["name"]] is None
        and get_nested(document, c.get("source_column")) is not None
    ]
    status = first_true(
        unreadable=document is UNREADABLE,
        unsound=uncastable or not isinstance(document, dict),
        loaded=True,
    )
    return Record(key, landed_at, document, status, values, uncastable)


def contract_records(tables):
    """Yield (contract key, contract, records sorted by file key) for each valid contract."""
    files = _json_files(tables)
    for key, contract in get_valid_contracts(tables).items():
        yield key, contract, [
            _build_record(contract, *file)
            for file in files
            if file[0].startswith(contract["source"]["prefix_pattern"])
        ]


def _valid_records(records):
    return [record for record in records if record.status == "loaded"]


def _has_invalid_records(records):
    return any(record.status == "unsound" for record in records)


def _strict_mode_records(records):
    return [] if _has_invalid_records(records) else _valid_records(records)


def _rank_versions(contract, records):
    """Group records by deduplication key, ranking the version to keep first in each group."""
    dedup_config = contract["deduplication"]
    if not dedup_config["enabled"]:
        return [[record] for record in records]
    directions = (
        as_list(dedup_config["order_type"]) or [dedup_config["order_type"]]
    ) + ["asc"] * len(dedup_config["order_by"])
    for name, direction in reversed(
        list(zip(dedup_config["order_by"], directions, strict=False))
    ):
        records = sorted(
            records,
            key=lambda record, column=name: nulls_last(record.values[column]),
            reverse=direction.lower() == "desc",
        )
    return list(
        group_by_key(
            (tuple(map(record.values.get, dedup_config["record_key"])), record)
            for record in records
        ).values()
    )


def _deduplicate_records(contract, records):
    return [versions[0] for versions in _rank_versions(contract, records)]


def _technical_column_value(contract, record, name):
    def resolve_input(source):
        if source in get_direct_dependencies(contract, name):
            return _technical_column_value(contract, record, source)
        return as_text(
            record.values[source]
            if source in record.values
            else get_nested(contract, *source.rstrip("]").split("["))
        )

    definition = contract["technical_columns"].get(name, {})
    inputs = [resolve_input(source) for source in definition.get("columns", [])]
    return {
        "execution_id": "run-1",
        "file_name": record.key.split("/")[-1],
        "file_landing_date": RUN_TIME.isoformat()[
            : 10 if name.endswith("_id") else None
        ],
        "field_mapping": next((value for value in inputs if value is not None), None),
        "concatetation": digest(*inputs, delimiter=definition.get("delimiter", "")),
    }.get(definition.get("calculus_type"))


def _output_technical_values(contract, record, output):
    columns = [
        name
        for name in contract[output]["technical_col_keep"]
        if name not in SURROGATE_KEY_COLUMNS + ATTRIBUTES
    ]
    text_values = {
        name: _technical_column_value(contract, record, name) for name in columns
    }
    return {
        name: as_time(text) if name in ("cargue_fecha", "archivo_fecha") else text
        for name, text in text_values.items()
    }


def transcripts_core_load(tables):
    for key, contract, records in contract_records(tables):
        for record in _deduplicate_records(contract, _strict_mode_records(records)):
            row = (
                record.values
                | {"mensajes": canonical(record.values["mensajes"])}
                | _output_technical_values(contract, record, "output_core")
            )
            yield key, record.key, *row.values()


def transcripts_attribute_load(tables):
    for key, contract, records in contract_records(tables):
        for record in _deduplicate_records(contract, _strict_mode_records(records)):
            technical_values = _output_technical_values(
                contract, record, "output_atts"
            ).values()
            for column in contract["columns"]:
                value = record.values[column["name"]]
                serialized_values = (
                    (None, canonical(value))
                    if column["type"] == "json"
                    else (as_text(value), None)
                )
                yield key, record.key, column["name"], column["type"], column[
                    "position"
                ], *serialized_values, *technical_values


def _conversation_ids(records):
    return {
        record.values["conversacion_id"] for record in _strict_mode_records(records)
    } - {None, ""}


def contracts_run_summary(tables):
    rows = {key: ("failed", *[None] * 6) for key in load_contracts(tables)}
    for key, contract, records in contract_records(tables):
        if not _has_invalid_records(records):
            read_count = len(_valid_records(records))
            written_count = len(_deduplicate_records(contract, _valid_records(records)))
            counts = (
                read_count,
                len(records) - read_count,
                written_count,
                written_count * len(contract["columns"]),
                len(_conversation_ids(records)),
            )
            rows[key] = "processed", contract["organization"], *counts
    return [(key, *row) for key, row in rows.items()]


def contracts_hourly_payloads(tables):
    ids_by_org = group_by_key(
        (c["organization"], conversation_id)
        for _, c, records in contract_records(tables)
        for conversation_id in _conversation_ids(records)
    )
    for organization, conversation_ids in ids_by_org.items():
        for position, conversation_id in enumerate(sorted(set(conversation_ids)), 1):
            yield organization, conversation_id, position, tables.served(organization)


def refined_tables_repeated_append(tables):
    partitions = group_by_key(
        (
            (
                *(
                    _technical_column_value(contract, record, name)
                    for name in ("cliente_prefijo", "operacion_prefijo")
                ),
                *f"{run_time:%Y %m %d}".split(),
            ),
            len(contract["columns"]),
        )
        for _, contract, records in contract_records(tables)
        for run_time in (
            datetime(2026, 2, 27, tzinfo=UTC),
            datetime(2026, 3, 3, tzinfo=UTC),
            RUN_TIME,
        )
        for record in _deduplicate_records(
            contract,
            _strict_mode_records([r for r in records if r.landed_at < run_time]),
        )
    )
    for partition, column_counts in partitions.items():
        yield "core", *partition, len(column_counts), len(column_counts)
        yield "atts", *partition, len(column_counts), sum(column_counts)


def transcripts_incremental_load(tables):
    for key, contract, pending in contract_records(tables):
        for hour in sorted({truncate_to_hour(record.landed_at) for record in pending}):
            batch = _strict_mode_records(
                [
                    record
                    for record in pending
                    if truncate_to_hour(record.landed_at) <= hour
                ]
            )
            yield from (
                (key, record.key, hour, *map(record.values.get, INTERACTION_COLUMNS))
                for record in _deduplicate_records(contract, batch)
            )
            processed_keys = {record.key for record in batch}
            pending = [record for record in pending if record.key not in processed_keys]


def _deduplication_groups(tables):
    for key, contract, records in contract_records(tables):
        if contract["deduplication"]["enabled"]:
            yield from (
                (key, contract, versions)
                for versions in _rank_versions(contract, _valid_records(records))
            )


def transcripts_current_upsert(tables):
    for key, _, versions in _deduplication_groups(tables):
        values = map(
            versions[0].values.get, (*INTERACTION_COLUMNS, "interaccion_resultado")
        )
        yield key, versions[0].key, *values, len(versions), min(
            record.landed_at for record in versions
        )


def transcript_superseded_files(tables):
    for key, contract, (current, *superseded) in _deduplication_groups(tables):
        for rank, version in enumerate(superseded, 2):
            differing_columns = (
                name
                for name in contract["deduplication"]["order_by"]
                if version.values[name] != current.values[name]
            )
            yield key, version.key, current.key, rank, next(
                differing_columns, "file_key"
            )


def _violates_rule(rule, text, occurrences):
    if text is None or rule == "not_null":
        return text is None and rule == "not_null"
    if rule == "unique":
        return occurrences[text] > 1
    pattern = (
        "[0-9]+"
        if rule == "numeric"
        else "-".join(f"[0-9a-fA-F]{{{length}}}" for length in (8, 4, 4, 4, 12))
    )
    return not re.fullmatch(pattern, text)


def transcripts_quality_report(tables):
    for key, contract, records in contract_records(tables):
        required_columns = [
            column["name"] for column in contract["columns"] if column["required"]
        ]
        for rule, name in {
            (r["rule_type"], name)
            for r in contract["quality"]["rules"]
            for name in r.get("columns", required_columns)
        }:
            text_by_file = {
                record.key: as_text(record.values[name])
                for record in _valid_records(records)
            }
            occurrences = Counter(text_by_file.values())
            violating_files = [
                file
                for file, text in text_by_file.items()
                if _violates_rule(rule, text, occurrences)
            ]
            yield key, rule, name, len(text_by_file), len(violating_files), least(
                violating_files
            )


def transcript_cast_failures(tables):
    for key, _, records in contract_records(tables):
        for record in records:
            if not isinstance(record.document, dict):
                readable = record.document is not UNREADABLE
                yield key, record.key, "", (
                    "not_object" if readable else "unreadable"
                ), None, readable
            for column in record.uncastable:
                raw = record.document[column["source_column"]]
                yield key, record.key, column["name"], f"bad_{column['type']}", (
                    str(raw) if type(raw) in (str, int) else None
                ), True


def attributes_to_wide(tables):
    columns = """consumidor_id consumidor_nombre conversacion_id interaccion_resultado cliente_prefijo
        interaccion_turnos interaccion_fecha_inicio interaccion_fecha_fin""".split()
    for key, contract, records in contract_records(tables):
        for record in _deduplicate_records(contract, _valid_records(records)):
            values = list(record.values.values())
            yield key, record.key, *map(record.values.get, columns), len(
                values
            ), values.count(None)


def source_field_drift(tables):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    for key, contract, records in contract_records(tables):
        mapped_fields = {
            column["source_column"]
            for column in contract["columns"]
            if "source_column" in column
        }
        observations = group_by_key(
            (
                (
                    field,
                    (
                        json_types[type(record.document[field])]
                        if field in record.document
                        else "absent"
                    ),
                ),
                record.landed_at,
            )
            for record in records
            if isinstance(record.document, dict)
            for field in mapped_fields | record.document.keys()
        )
        yield from (
            (
                key,
                field,
                json_type,
                field in mapped_fields,
                len(timestamps),
                min(timestamps),
            )
            for (field, json_type), timestamps in observations.items()
        )


def stream_transcripts_ingest(tables):
    columns = (*INTERACTION_COLUMNS[:2], "consumidor_nombre", *INTERACTION_COLUMNS[2:])
    for key, _, records in contract_records(tables):
        for record in records:
            values = record.values if record.status == "loaded" else {}
            yield key, record.key, record.status, record.landed_at.date(), *map(
                values.get, columns
            )


def transcript_typed_fields(tables):
    casts = {"turns": as_integer, "started_at": as_time, "exported_at": as_time}
    for key, _, document in parse_interactions(tables):
        typed_fields = {name: cast(document.get(name)) for name, cast in casts.items()}
        cast_failure_count = sum(
            typed_fields[name] is None and document.get(name) is not None
            for name in casts
        )
        _, start, end = typed_fields.values()
        duration_ms = (
            int((end - start) / timedelta(milliseconds=1)) if start and end else None
        )
        yield key, *(
            as_text(document.get(name))
            for name in ("trace_id", "cloud_id", "client_dni")
        ), *typed_fields.values(), cast_failure_count, duration_ms


def transcript_text_cleanup(tables):
    for key, _, document in parse_interactions(tables):
        name_fields = [
            (name, 0, document.get(name))
            for name in ("client_name", "client_last_name")
        ]
        message_fields = [
            ("content", n, get_nested(message, "content"))
            for n, message in enumerate(as_list(document.get("messages")), 1)
        ]
        for field, position, text in name_fields + message_fields:
            if isinstance(text, str):
                cleaned = unaccented(text.strip() if position else text.strip().upper())
                yield key, field, position, cleaned, cleaned != text


def get_trimmed_field(document, name):
    return (string(document.get(name)) or "").strip()


def transcript_message_turns(tables):
    exports_by_trace = group_by_key(
        (get_trimmed_field(document, "trace_id"), (key, document))
        for key, _, document in parse_interactions(tables)
    )
    for trace_id in exports_by_trace.keys() - {""}:
        key, document = max(
            exports_by_trace[trace_id],
            key=lambda export: nulls_last(as_time(export[1].get("exported_at"))),
        )
        for turn_number, message in enumerate(as_list(document.get("messages")), 1):
            if isinstance(message, dict):
                content = string(message.get("content"))
                yield trace_id, turn_number, key, string(
                    message.get("role")
                ), content, (None if content is None else len(content))


def transcript_session_coverage(tables):
    landing_times = group_by_key(
        (get_trimmed_field(document, "cloud_id").lower(), landed_at)
        for _, landed_at, document in parse_interactions(tables)
    )
    sessions = group_by_key(
        ((session.conversation or "").strip().lower(), session)
        for session in load_sessions(tables)
    )
    for conversation_id in landing_times.keys() - {""}:
        rows = sessions[conversation_id]
        status = first_true(
            recorded=any(row.recorded for row in rows), not_recorded=rows, unknown=True
        )
        yield conversation_id, len(landing_times[conversation_id]), min(
            landing_times[conversation_id]
        ), len(rows), status, least(row.start for row in rows)


def linked_interactions(tables):
    links_by_file = {
        key: set(
            filter(
                all,
                [
                    ("trace", get_trimmed_field(document, "trace_id")),
                    ("cloud", get_trimmed_field(document, "cloud_id").lower()),
                ],
            )
        )
        for key, _, document in parse_interactions(tables)
    }
    files_by_link = group_by_key(
        (link, key) for key in links_by_file for link in links_by_file[key]
    )
    while links_by_file:
        component, visited_links, frontier = [], set(), [next(iter(links_by_file))]
        while frontier:
            if (key := frontier.pop()) in links_by_file:
                component.append(key)
                for link in links_by_file.pop(key) - visited_links:
                    visited_links.add(link)
                    frontier += files_by_link[link]
        link_counts = Counter(link_type for link_type, _ in visited_links)
        summary = (
            min(component),
            len(component),
            link_counts["trace"],
            link_counts["cloud"],
        )
        yield from ((key, *summary) for key in component)
