"""DuckDB reference queries that independently verify the recordings jobs against the same tables."""

import re

from switchboard.functions.text import WHITE_SPACE

_WHITESPACE_PATTERN = re.sub(r"\\u(\w{4})", r"\\x{\1}", f"[{WHITE_SPACE}]+")


def _build_trim_sql(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


_FIRST_QUEUES_CTE = """
WITH first_queues AS (
    SELECT lower(s.conversacion_id) AS conversacion_id,
           s.conversaciones_fecha_inicio AT TIME ZONE 'UTC' AS segment_start,
           q.cola_nombre, q.caso_uso_nombre, q.bucket_nombre, q.prefix_nombre,
           replace(lower(q.organizacion_id), '_0', '-') AS organization_id
    FROM call_segments s
    JOIN queue_catalog q ON lower(q.cola_id) = lower(s.cola_atencion_id) AND q.grabacion_estado = '1'
    WHERE s.conversacion_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lower(s.conversacion_id)
        ORDER BY segment_start, q.caso_uso_nombre, q.cola_nombre, q.bucket_nombre, q.prefix_nombre, q.organizacion_id)
)"""

_QUEUED_CTE = f"""{_FIRST_QUEUES_CTE},
queued AS (
    SELECT DISTINCT CAST(s.conversacion_fecha_inicio AT TIME ZONE 'UTC' AS DATE) AS conversation_date,
           f.conversacion_id,
           {_build_trim_sql("f.conversacion_id")} AS conversation_id,
           {_build_trim_sql("f.organization_id")} AS organization_id,
           coalesce(nullif({_build_trim_sql("f.caso_uso_nombre")}, ''), 'CASO_USO_UNKNOWN') AS caso_uso_nombre,
           {_build_trim_sql("f.bucket_nombre")} AS bucket_nombre,
           {_build_trim_sql("f.prefix_nombre")} AS prefix_nombre
    FROM call_sessions s
    JOIN first_queues f ON f.conversacion_id = lower(s.conversacion_id)
    WHERE s.interaccion_grabada AND s.conversacion_fecha_inicio IS NOT NULL
)"""

FIRST_QUEUE_PER_CONVERSATION = f"{_FIRST_QUEUES_CTE} SELECT * FROM first_queues"

RECORDINGS_BY_DATE_PAYLOADS = f"""{_QUEUED_CTE},
kept AS (
    SELECT DISTINCT conversation_date AS run_date, organization_id, conversation_id,
           caso_uso_nombre, bucket_nombre, prefix_nombre
    FROM queued
    WHERE organization_id <> '' AND conversation_id <> ''
    QUALIFY caso_uso_nombre = min(caso_uso_nombre) OVER (PARTITION BY run_date, organization_id, conversation_id)
),
failed_days AS (
    SELECT run_date FROM kept
    GROUP BY run_date, organization_id, caso_uso_nombre
    HAVING count(DISTINCT (bucket_nombre, prefix_nombre)) > 1
),
servers AS (
    SELECT unnest(json_keys(ltrim(body, chr(65279)))) AS server_key
    FROM config_files WHERE file_key = 'api/servers.json'
)
SELECT *, replace(organization_id, '-', '_') IN (SELECT server_key FROM servers) AS served
FROM kept
WHERE run_date NOT IN (SELECT run_date FROM failed_days)"""

RECORDINGS_FILTERED_EXPORT = f"""{_FIRST_QUEUES_CTE}
SELECT DISTINCT f.conversacion_id, f.cola_nombre, f.bucket_nombre, f.prefix_nombre, s.cliente_prefijo,
       f.caso_uso_nombre, f.organization_id AS organizacion
FROM call_sessions s
JOIN first_queues f ON f.conversacion_id = lower(s.conversacion_id)
WHERE s.interaccion_grabada
  AND CAST(s.conversacion_fecha_inicio AT TIME ZONE 'UTC' AS DATE) = DATE '2026-02-17'
  AND s.cliente_prefijo = 'ALB' AND s.operacion_prefijo = 'ATN' AND f.organization_id = 'org-1'"""

RECORDINGS_VOLUME_ROLLUP = f"""{_QUEUED_CTE}
SELECT CASE grouping(organization_id, caso_uso_nombre, conversation_date)
           WHEN 0 THEN 'day' WHEN 1 THEN 'use_case' WHEN 3 THEN 'organization' ELSE 'total' END AS level,
       organization_id, caso_uso_nombre, conversation_date, count(DISTINCT conversacion_id) AS conversations
FROM queued
WHERE organization_id <> ''
GROUP BY ROLLUP (organization_id, caso_uso_nombre, conversation_date)
HAVING count(*) > 0"""

RECORDED_WITHOUT_QUEUE = """
WITH recorded AS (
    SELECT lower(conversacion_id) AS conversacion_id,
           min(conversacion_fecha_inicio) AT TIME ZONE 'UTC' AS conversation_start
    FROM call_sessions
    WHERE interaccion_grabada AND conversacion_id IS NOT NULL
    GROUP BY 1
)
SELECT r.conversacion_id, r.conversation_start, count(DISTINCT lower(s.cola_atencion_id)) AS queues,
       CASE WHEN count(s.conversacion_id) = 0 THEN 'no_segments'
            WHEN count(s.cola_atencion_id) = 0 THEN 'no_queue'
            WHEN count(q.cola_id) = 0 THEN 'not_in_catalog'
            ELSE 'recording_off' END AS reason
FROM recorded r
LEFT JOIN call_segments s ON lower(s.conversacion_id) = r.conversacion_id
LEFT JOIN queue_catalog q ON lower(q.cola_id) = lower(s.cola_atencion_id)
GROUP BY r.conversacion_id, r.conversation_start
HAVING count(*) FILTER (q.grabacion_estado = '1') = 0"""
