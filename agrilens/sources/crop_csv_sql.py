"""Reference SQL (DuckDB dialect) for cleaning the raw crop drop ``crop_csv``."""

from __future__ import annotations

from agrilens.sources.crop_csv import CLEAN_COLUMNS, DEDUP_COLUMNS, INTEGER_COLUMNS, MISSING_TOKENS, TEXT_COLUMNS

# Unicode white space plus the ASCII separators, as a regular-expression class.
_WS = r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _parsed(name: str) -> str:
    src = "solar_radiation_mj_m2_day" if name == "solar_radiation" else name
    raw = f"CASE WHEN {src} IN ({_tokens()}) THEN NULL ELSE {src} END"
    dbl = f"TRY_CAST(trim({raw}) AS DOUBLE)"
    dbl = f"CASE WHEN isnan({dbl}) THEN NULL ELSE {dbl} END"
    if name in INTEGER_COLUMNS:
        typ = "INTEGER" if INTEGER_COLUMNS[name] == "int" else "BIGINT"
        return (f"CASE WHEN regexp_full_match(trim({raw}), '[+-]?[0-9]+') THEN TRY_CAST(trim({raw}) AS {typ}) "
                f"WHEN {dbl} = floor({dbl}) THEN TRY_CAST({dbl} AS {typ}) END")
    if name in TEXT_COLUMNS:
        stripped = f"regexp_replace({raw}, '^{_WS}+|{_WS}+$', '', 'g')"
        return f"lower({stripped})" if name == "crop" else stripped
    if name == "season":
        return raw
    return dbl


def clean_crop_csv_sql() -> str:
    parsed = ", ".join(f"{_parsed(n)} AS {n}" for n in DEDUP_COLUMNS)
    return f"""
SELECT {', '.join(CLEAN_COLUMNS)} FROM (
  SELECT DISTINCT * FROM (SELECT {parsed} FROM crop_csv)
  WHERE yield_kg_per_ha > 0 AND area_ha > 0 AND ph BETWEEN 0 AND 14)
"""


def cleaning_audit_sql() -> str:
    return f"""
SELECT (SELECT count(*) FROM crop_csv) AS rows_before, count(*) AS rows_after,
       (SELECT count(*) FROM crop_csv) - count(*) AS rows_dropped
FROM ({clean_crop_csv_sql()})
"""
