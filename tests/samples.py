"""Sample configurations and landing area helpers for tests. All names, IDs and messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from switchboard import jobs

START = datetime(2026, 3, 2, tzinfo=UTC)

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_FILE_SCHEMA = {"file_key": _TEXT, "landed_at": _TIME, "body": _TEXT}
_CATALOG_COLUMNS = "cola_id cola_nombre grabacion_estado caso_uso_nombre bucket_nombre prefix_nombre organizacion_id"
SCHEMAS = {
    **dict.fromkeys(
        ("run_events", "backfill_events"),
        {"run_id": _TEXT, "received_at": _TIME, "body": _TEXT},
    ),
    "call_sessions": {
        "conversacion_id": _TEXT,
        "interaccion_grabada": pa.bool_(),
        "conversacion_fecha_inicio": _TIME,
        "cliente_prefijo": _TEXT,
        "operacion_prefijo": _TEXT,
        "cargue_fecha": _TIME,
    },
    "call_segments": {
        "conversacion_id": _TEXT,
        "cola_atencion_id": _TEXT,
        "conversaciones_fecha_inicio": _TIME,
    },
    "queue_catalog": dict.fromkeys(_CATALOG_COLUMNS.split(), _TEXT),
}

# Business columns read from the source file, mapped to their JSON field and data type.
SOURCE_COLUMNS = {
    "consumidor_tipo_id": ("client_dni_type", "string"),
    "consumidor_id": ("client_dni", "string"),
    "consumidor_nombre": ("client_name", "string"),
    "consumidor_apellido": ("client_last_name", "string"),
    "consumidor_tipo_persona": ("person_type", "string"),
    "conversacion_id": ("cloud_id", "string"),
    "interaccion_id": ("trace_id", "string"),
    "interaccion_fecha_inicio": ("started_at", "timestamp"),
    "interaccion_fecha_fin": ("exported_at", "timestamp"),
    "interaccion_turnos": ("turns", "integer"),
    "interaccion_resultado": ("interaction_result", "string"),
    "tenant_id": ("tenant_id", "string"),
    "mensajes": ("messages", "json"),
}


def hours_after_start(hours):
    return START + timedelta(hours=hours)


def file(key, body, hour=0):
    """Build a file table row, serializing the body as JSON unless it is a string or None."""
    return (
        key,
        hours_after_start(hour),
        body if body is None or isinstance(body, str) else json.dumps(body),
    )


def day_partition_key(root, organization, day, name="page.json"):
    return f"{root}/org_id={organization}/year=2026/month=03/day={day:02}/{name}"


def conversation_page(organization, day, entries, name="page.json", hour=0):
    return file(
        day_partition_key("conversations_details", organization, day, name),
        {"endpoint": entries},
        hour,
    )


def unit_page(organization, day, business_units, name="page.json", hour=0):
    entries = [
        {"id": f"unit-of-{unit}", "businessUnit": {"id": unit}}
        for unit in business_units
    ]
    return file(
        day_partition_key("management_unit_list", organization, day, name),
        {"endpoint": entries},
        hour,
    )


def event_file(organization, event_id, conversation_id, session_id, hour=0):
    body = {
        "detail": {
            "eventBody": {"conversationId": conversation_id, "sessionId": session_id}
        }
    }
    return file(f"events/org_id={organization}/{event_id}.json", body, hour)


def transcript(name, hour=0, client="ALB", **overrides):
    defaults = {
        "trace_id": name,
        "cloud_id": f"call-{name}",
        "exported_at": "2026-03-02T10:00:00Z",
        "turns": 1,
    }
    return file(f"providers/{client}/atn/{name}.json", defaults | overrides, hour)


def inline_run(run_id, tag, hour=0, **ids_by_server):
    organizations = [
        {"organization_id": key.replace("_", "-"), "ids": ids}
        for key, ids in ids_by_server.items()
    ]
    return file(run_id, {"tag": tag, "organizations": organizations}, hour)


def _endpoint(tag, url, endpoint_type="direct", **overrides):
    return {
        "tag": tag,
        "url": url,
        "type": endpoint_type,
        "method": "GET",
        "path": "saved",
        "result_data": "state",
        **overrides,
    }


def api_files():
    id_kinds = {
        "conversations": "conversation",
        "surveys": "survey",
        "transcripts": "transcript_session",
        "recordings": "recording",
        "transcript_events": "transcript_event",
        "adherence": "management_unit",
        "schedules": "management_unit_schedule",
        "forecasts": "business_unit",
        "planning_groups": "business_unit",
        "without_endpoints": "recording",
        "unstaged": "recording",
        "doubled": "recording",
    }
    flows = {
        tag: {"enabled": True, "domain": "calls", "id_kind": id_kind}
        for tag, id_kind in id_kinds.items()
    }
    flows["planning_groups"]["domain"] = "staff"
    flows["notes"] = {"enabled": True, "domain": "calls"}
    flows["paused"] = {"enabled": False, "domain": "calls", "id_kind": "survey"}
    survey = _endpoint("surveys", "/surveys/{surveyId}")
    return {
        "api/flows.json": {
            "domains": {
                "calls": {"output_base_path_key": "a"},
                "staff": {"output_base_path_key": "b"},
            },
            "flows": flows,
        },
        "api/output.json": {"a": "raw/calls", "b": "raw/staff"},
        "api/core.json": {
            "direct": ["api/calls.json", "api/staff.json", "api/calls.json"],
            "status": "api/status.json",
            "jobs": ["api/jobs.json"],
        },
        "api/calls.json": {
            "call": _endpoint(
                "conversations",
                "/calls/{conversationId}?of={conversationId}",
                params_template={"n": 1},
            ),
            "survey": survey,
            "leg_link": _endpoint(
                "transcripts", "/calls/{conversationId}/{communicationId}", "url"
            ),
            "leg_call": _endpoint("transcripts", "/calls/{conversationId}"),
            "audio": _endpoint(
                "recordings", "/calls/{conversationId}/audio/{recordingId}", "url"
            ),
            "event_link": _endpoint(
                "transcript_events", "/calls/{conversationId}/{communicationId}", "url"
            ),
            "note": _endpoint("notes", "/notes"),
            "pause": _endpoint("paused", "/paused"),
            "odd_type": _endpoint("unstaged", "/pages", "result"),
            "twin_a": _endpoint("doubled", "/a"),
            "twin_b": _endpoint("doubled", "/b"),
        },
        "api/staff.json": {
            "survey": dict(reversed(survey.items())),
            "adherence_start": _endpoint(
                "adherence", "/jobs", "init", body_templante={"units": ["{mu_id}"]}
            ),
            "roster": _endpoint(
                "schedules",
                "/rosters/{id}",
                body_template={"unit": "{mu_id}", "note": None},
            ),
            "rosters": _endpoint("schedules", "/units/{businessUnitId}/rosters"),
            "forecast": _endpoint("forecasts", "/units/{businessUnitId}/forecasts"),
            "groups": _endpoint("planning_groups", "/units/{businessUnitId}/groups"),
        },
        "api/status.json": {
            "adherence_state": _endpoint("adherence", "/jobs/{jobId}", "status")
        },
        "api/jobs.json": {"survey": survey | {"method": "POST"}},
        "api/stages.json": {
            "order": [
                "request_context",
                "request_init",
                "request_status",
                "request_url",
            ],
            "by_type": {
                "direct": "request_context",
                "init": "request_init",
                "status": "request_status",
                "url": "request_url",
            },
            "by_name": {"roster": "request_status"},
        },
        "api/servers.json": {
            f"org_{n}": {"region_id": f"zone{n}", "relative_path": f"org_id={n}/"}
            for n in (1, 2, 10)
        },
        "api/connection.json": {
            "base_url": "https://{region_id}.example.invalid",
            "header_template": {
                "Authorization": "Bearer {access_token}",
                "X": "plain",
                "X-Trace": "{access_token}/{trace}",
            },
        },
        "api/aliases.json": {
            "platform-a": "org-1",
            "platform-b": "org-4",
            "org-7": "org-2",
        },
    }


def field_mapping_spec(*columns):
    return {"calculus_type": "field_mapping", "columns": list(columns)}


def hash_spec(*columns, delimiter="#"):
    return {
        "calculus_type": "concatetation",
        "delimiter": delimiter,
        "columns": list(columns),
    }


def contract(client="ALB", organization="org-1", technical=None, **overrides):
    constants = {
        "cliente_prefijo": f" {client.lower()} ",
        "operacion_prefijo": "ATN",
        "canal": "Teléfono",
    }
    columns = [
        {"name": name, "source_column": field, "type": dtype}
        for name, (field, dtype) in SOURCE_COLUMNS.items()
    ]
    columns += [
        {"name": name, "default_value": value, "type": "string"}
        for name, value in constants.items()
    ]
    shared_columns = [
        "ejecucion_id",
        "registro_id",
        "registro_hash",
        "cliente_prefijo",
        "operacion_prefijo",
        "cargue_id",
    ]
    return {
        "organization": organization,
        "client_prefix": client,
        "operation_prefix": "ATN",
        "segment": None,
        "source": {"prefix_pattern": f"providers/{client}/atn"},
        "columns": [
            {"position": n, "required": n % 2 == 0, **column}
            for n, column in enumerate(columns, 1)
        ],
        "transformations": [
            {"type": "trim", "selector": "all-string"},
            {"type": "uppercase", "columns": ["consumidor_nombre", "cliente_prefijo"]},
            {"type": "remove_accents", "selector": "all-string"},
        ],
        "deduplication": {
            "enabled": True,
            "record_key": ["interaccion_id"],
            "order_by": ["interaccion_fecha_fin"],
            "order_type": "desc",
        },
        "quality": {
            "rules": [
                {"rule_type": "not_null", "selector": "all-required"},
                {"rule_type": "not_null", "columns": ["consumidor_id", "mensajes"]},
                {
                    "rule_type": "numeric",
                    "columns": ["consumidor_id", "interaccion_turnos"],
                },
                {"rule_type": "uuid", "columns": ["conversacion_id"]},
                {
                    "rule_type": "unique",
                    "columns": ["interaccion_id", "interaccion_fecha_fin"],
                },
            ]
        },
        "encryption": {"columns": ["consumidor_id", "consumidor_nombre", "mensajes"]},
        "output": {
            "iceberg": {
                "partition_by": ["cliente_prefijo", "not_a_column", "operacion_prefijo"]
            }
        },
        "output_core": {
            "prefix_pattern": "refined/core",
            "output_name_file": "wide",
            "technical_col_keep": [
                *shared_columns,
                "base_nombre",
                "base_grupo",
                "cargue_fecha",
                "archivo_fecha",
                "never_defined",
            ],
        },
        "output_atts": {
            "prefix_pattern": "refined/atts",
            "technical_col_keep": [*shared_columns, "atributo_valor", "parquet_nombre"],
        },
        "technical_columns": {
            "ejecucion_id": {"calculus_type": "execution_id"},
            "registro_id": {"calculus_type": "uniqe"},
            "registro_hash": hash_spec("cargue_id", "registro_id"),
            "base_grupo": field_mapping_spec(
                "No apply", "unknown", "interaccion_resultado", "cliente_prefijo"
            ),
            "cliente_prefijo": field_mapping_spec("client_prefix"),
            "operacion_prefijo": field_mapping_spec("operation_prefix"),
            "cargue_id": hash_spec("cliente_prefijo", "segment", "cargue_fecha_id"),
            "base_nombre": {"calculus_type": "file_name"},
            "cargue_fecha": {"calculus_type": "file_landing_date"},
            "cargue_fecha_id": {"calculus_type": "file_landing_date"},
            "archivo_fecha": field_mapping_spec("cargue_fecha"),
            "parquet_nombre": field_mapping_spec(
                "output_atts[output_name_file]", "output_core[output_name_file]"
            ),
            "atributo_valor": {"calculus_type": "column_value"},
            **(technical or {}),
        },
        **overrides,
    }


class DataArea:
    """A test's input directory of Parquet tables and its sibling output directory."""

    def __init__(self, folder: Path):
        self.data = folder / "data"
        self.output = folder / "output"
        self.configure()

    def _write(self, table, rows, part_number):
        schema = pa.schema(SCHEMAS.get(table, _FILE_SCHEMA))
        (self.data / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(
            arrow_table, self.data / f"{table}.parquet" / f"part-{part_number}.parquet"
        )

    def land(self, table, *rows):
        """Append rows to a table as a new Parquet part file."""
        self._write(table, rows, len(list(self.data.glob(f"{table}.parquet/*"))))

    def configure(self, overrides=None):
        """Write the sample configuration, adding or replacing the files in `overrides`."""
        files = {**api_files(), "contracts/alb.json": contract(), **(overrides or {})}
        self._write("config_files", [file(key, body) for key, body in files.items()], 0)

    def run(self, spark, job, **parameters):
        return (
            job(spark, str(self.data), output_dir=str(self.output), **parameters)
            .toArrow()
            .to_pylist()
        )

    def stored(self, *path):
        """Read the rows of all Parquet files under an output directory, excluding partition columns."""
        files = sorted(self.output.joinpath(*path).rglob("*.parquet"))
        return [
            row
            for file_path in files
            for row in pq.ParquetFile(file_path).read().to_pylist()
        ]

    def payloads(self):
        root = self.output / "payloads"
        return {
            str(path.relative_to(root)): json.loads(path.read_bytes())
            for path in root.rglob("*.json")
        }


def select_sorted(rows, *columns):
    """Return the selected columns as sorted tuples, or as sorted scalars for a single column."""
    return sorted(
        (
            row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
            for row in rows
        ),
        key=repr,
    )
