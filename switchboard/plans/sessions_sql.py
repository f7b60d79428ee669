"""DuckDB reference queries for the exact session jobs, run on the same table to validate results independently."""

SESSIONS_BEST_ROW = """
SELECT conversacion_id, cliente_prefijo, interaccion_grabada,
       conversacion_fecha_inicio AT TIME ZONE 'UTC' AS conversacion_fecha_inicio,
       operacion_prefijo,
       cargue_fecha AT TIME ZONE 'UTC' AS cargue_fecha,
       count(*) OVER (PARTITION BY conversacion_id, cliente_prefijo) AS row_count
FROM call_sessions s
QUALIFY 1 = row_number() OVER (
    PARTITION BY conversacion_id, cliente_prefijo
    ORDER BY s.cargue_fecha DESC NULLS FIRST, interaccion_grabada DESC NULLS FIRST,
             s.conversacion_fecha_inicio NULLS LAST, operacion_prefijo NULLS LAST)"""

LATE_SESSION_LOADS = """
WITH first_loads AS (
    SELECT CAST(conversacion_fecha_inicio AT TIME ZONE 'UTC' AS DATE) AS conversation_date,
           CAST(min(cargue_fecha) AT TIME ZONE 'UTC' AS DATE) AS load_date
    FROM call_sessions
    WHERE interaccion_grabada AND conversacion_id IS NOT NULL
      AND conversacion_fecha_inicio IS NOT NULL AND cargue_fecha IS NOT NULL
    GROUP BY lower(conversacion_id), conversation_date
)
SELECT conversation_date, load_date, CAST(load_date - conversation_date AS INTEGER) AS lag_days,
       count(*) AS conversations,
       sum(count(*)) OVER (PARTITION BY conversation_date ORDER BY load_date)
           / sum(count(*)) OVER (PARTITION BY conversation_date) AS cumulative_share
FROM first_loads
GROUP BY conversation_date, load_date"""
