"""Reference SQL (DuckDB dialect) for the deterministic recommendation steps."""

from agrilens.operators.recommend import EXPLAIN_SPEC
from agrilens.schema import FEATURES, FORM_FIELDS

ENCODE_LABELS_SQL = """
WITH c AS (SELECT crop, CAST(row_number() OVER (ORDER BY crop) - 1 AS INTEGER) AS idx
           FROM (SELECT DISTINCT crop FROM crop_data WHERE crop IS NOT NULL))
SELECT d.id, d.crop, c.idx AS crop_index, c.crop AS crop_back
FROM crop_data d LEFT JOIN c ON d.crop = c.crop
"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT crop, count(*) AS n_rows FROM crop_data WHERE crop IS NOT NULL GROUP BY crop)
SELECT crop, n_rows, (SELECT sum(n_rows) FROM c) / ((SELECT count(*) FROM c) * n_rows) AS weight FROM c
"""

CROP_PROFILES_SQL = "\nUNION ALL\n".join(
    f"SELECT crop, '{f}' AS feature, avg({f}) AS mean, "
    f"CASE WHEN count({f}) >= 2 THEN coalesce(stddev_samp({f}), 0.0) WHEN count({f}) = 1 THEN 0.0 END AS std "
    f"FROM crop_data WHERE crop IS NOT NULL GROUP BY crop" for f in FEATURES)

_NUM = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_WS = r"'^[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$'"


def _parse(field: str) -> str:
    t = f"regexp_replace({field}, {_WS}, '', 'g')"
    return f"CASE WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END"


_PARSED = ", ".join(f"{_parse(field)} AS {feat}" for field, feat in zip(FORM_FIELDS, FEATURES))
_VALID = " AND ".join(f"{feat} IS NOT NULL" for feat in FEATURES)
_ERROR = "CASE " + " ".join(f"WHEN {feat} IS NULL THEN '{field}'" for field, feat in zip(FORM_FIELDS, FEATURES)) \
    + " END"

VALIDATE_INPUTS_SQL = f"""
SELECT request_id, {', '.join(FEATURES)}, {_VALID} AS valid,
       ({_VALID}) AND n_req_kg_per_ha >= 0 AND p_req_kg_per_ha >= 0 AND k_req_kg_per_ha >= 0
         AND rainfall_mm >= 0 AND ph BETWEEN 0 AND 14 AND humidity_pct BETWEEN 0 AND 100 AS in_range,
       {_ERROR} AS error
FROM (SELECT request_id, {_PARSED} FROM recommendation_requests)
"""


def explain_recommendation_sql(crop: str = "rice") -> str:
    """Checks of every valid request against one crop's profile (detail text left out)."""
    parts = []
    for i, (label, feat, tol) in enumerate(EXPLAIN_SPEC):
        parts.append(
            f"SELECT request_id, CAST({i + 1} AS INTEGER) AS position, '{label}' AS label, {feat} AS value, "
            f"p.m_{feat} AS typical, coalesce(p.m_{feat} <> 0 AND abs({feat} - p.m_{feat}) / abs(p.m_{feat}) "
            f"<= {tol}, false) AS matched FROM v LEFT JOIN p ON true")
    means = ", ".join(f"avg({f}) AS m_{f}" for f in FEATURES)
    return (f"WITH v AS (SELECT * FROM ({VALIDATE_INPUTS_SQL}) WHERE valid), "
            f"p AS (SELECT {means} FROM crop_data WHERE crop = '{crop}')\n" + "\nUNION ALL\n".join(parts))
