"""Reference SQL (DuckDB) for yield gaps, weather alerts, drift of forms and merged drops."""

from agrilens.operators.recommend_sql import VALIDATE_INPUTS_SQL
from agrilens.schema import CLEAN_COLUMNS, FEATURES
from agrilens.sources.crop_csv_sql import clean_crop_csv_sql

YIELD_GAP_SQL = """
WITH r AS (SELECT * FROM crop_data WHERE year IS NOT NULL AND crop IS NOT NULL),
g AS (SELECT year, crop, quantile_disc(yield_kg_per_ha, 0.9) AS good FROM r GROUP BY ALL),
s AS (SELECT state_name, dist_name, crop, sum(yield_kg_per_ha * area_ha) AS harvest_kg,
             sum(greatest(good - yield_kg_per_ha, 0) * area_ha) AS lost_kg
      FROM r JOIN g USING (year, crop) GROUP BY ALL)
SELECT *, lost_kg / nullif(harvest_kg + lost_kg, 0) AS lost_share FROM s
"""

WEATHER_RISK_ALERTS_SQL = f"""
WITH fresh AS ({clean_crop_csv_sql()}),
n AS (UNPIVOT (SELECT year, state_name, dist_name, crop, rainfall_mm, temperature_c FROM fresh WHERE crop IS NOT NULL)
      ON rainfall_mm, temperature_c INTO NAME measure VALUE value),
h AS (UNPIVOT (SELECT crop, rainfall_mm, temperature_c FROM crop_data WHERE crop IS NOT NULL)
      ON rainfall_mm, temperature_c INTO NAME measure VALUE value),
u AS (SELECT crop, measure, avg(value) AS typical, stddev_samp(value) AS spread, count(DISTINCT value) AS different
      FROM h GROUP BY ALL HAVING count(*) > 1)
SELECT year, state_name, dist_name, crop, measure, count(*) AS records, min(value) AS lowest, max(value) AS highest,
       min(typical) AS typical
FROM n JOIN u USING (crop, measure)
WHERE CASE WHEN different = 1 THEN value <> typical ELSE abs(value - typical) > 3 * spread END
GROUP BY year, state_name, dist_name, crop, measure
"""

RECOMMENDER_DRIFT_SQL = f"""
WITH valid AS (SELECT strftime(r.requested_at, '%Y-%m') AS month, v.*
               FROM ({VALIDATE_INPUTS_SQL}) v JOIN recommendation_requests r USING (request_id) WHERE v.valid),
f AS (UNPIVOT valid ON {", ".join(FEATURES)} INTO NAME feature VALUE value),
t AS (UNPIVOT (SELECT {", ".join(FEATURES)} FROM crop_data WHERE crop IS NOT NULL AND yield_kg_per_ha IS NOT NULL
               AND {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)})
      ON {", ".join(FEATURES)} INTO NAME feature VALUE value),
months AS (SELECT DISTINCT month FROM valid),
points AS (SELECT month, feature, value, sum(f) AS f, sum(t) AS t FROM (
               SELECT month, feature, value, 1 AS f, 0 AS t FROM f
               UNION ALL SELECT month, feature, value, 0, 1 FROM t CROSS JOIN months) GROUP BY ALL),
upto AS (SELECT *, sum(f) OVER up AS fs, sum(t) OVER up AS ts, sum(f) OVER g AS fn, sum(t) OVER g AS tn,
                min(CASE WHEN t > 0 THEN value END) OVER g AS lo, max(CASE WHEN t > 0 THEN value END) OVER g AS hi
         FROM points WINDOW up AS (PARTITION BY month, feature ORDER BY value), g AS (PARTITION BY month, feature))
SELECT month, feature, CAST(min(fn) AS BIGINT) AS forms, max(abs(fs / fn - ts / tn)) AS distance,
       sum(CASE WHEN value < lo OR value > hi THEN f ELSE 0 END) / min(fn) AS outside
FROM upto GROUP BY month, feature
"""

MERGE_CROP_CSV_SQL = f"""
WITH placed AS (SELECT * FROM ({clean_crop_csv_sql()}) WHERE year IS NOT NULL AND state_name IS NOT NULL
                AND dist_name IS NOT NULL AND crop IS NOT NULL)
SELECT {", ".join(CLEAN_COLUMNS)} FROM crop_data c WHERE NOT EXISTS (
    SELECT 1 FROM placed p WHERE p.year = c.year AND p.state_name = c.state_name AND p.dist_name = c.dist_name AND p.crop = c.crop)
UNION ALL SELECT {", ".join(CLEAN_COLUMNS)} FROM placed
"""
