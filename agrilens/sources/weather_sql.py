"""Reference SQL (DuckDB dialect) for decoding stored weather responses."""

from agrilens.functions.weather import WEATHER_CODES

_LABELS = " ".join(f"WHEN {code} THEN '{label}'" for code, (label, _) in WEATHER_CODES.items())
_ICONS = " ".join(f"WHEN {code} THEN '{icon}'" for code, (_, icon) in WEATHER_CODES.items())

DECODE_WEATHER_SQL = f"""
WITH j AS (
  SELECT reading_id,
         CASE WHEN try(json_valid(payload)) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.current_weather') = 'OBJECT'
              THEN json_extract(payload, '$.current_weather') END AS cw
  FROM weather_readings),
v AS (
  SELECT reading_id, cw,
         json_extract_string(cw, '$.temperature') AS t, json_type(cw, '$.temperature') AS tt,
         json_extract_string(cw, '$.windspeed') AS w, json_type(cw, '$.windspeed') AS wt,
         TRY_CAST(json_extract_string(cw, '$.weathercode') AS DOUBLE) AS code
  FROM j)
SELECT reading_id, cw IS NOT NULL AS available,
       CASE WHEN cw IS NOT NULL AND (tt IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            OR (tt = 'VARCHAR' AND regexp_matches(t, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')))
            THEN TRY_CAST(t AS DOUBLE) END AS temperature_c,
       CASE WHEN cw IS NOT NULL AND (wt IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            OR (wt = 'VARCHAR' AND regexp_matches(w, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')))
            THEN TRY_CAST(w AS DOUBLE) END AS wind_kmh,
       CASE WHEN cw IS NULL THEN NULL
            ELSE coalesce(CASE CAST(CASE WHEN code = floor(code) THEN code END AS INTEGER) {_LABELS} END, '—')
       END AS condition,
       CASE WHEN cw IS NULL THEN NULL
            ELSE coalesce(CASE CAST(CASE WHEN code = floor(code) THEN code END AS INTEGER) {_ICONS} END, '?')
       END AS icon
FROM v
"""
