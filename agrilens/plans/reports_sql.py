"""Reference SQL (DuckDB dialect) for the printable summary report over the whole table."""

SUMMARY_REPORT_SQL = """
WITH k AS (SELECT count(*) AS records, round(avg(yield_kg_per_ha) * 10) / 10 AS avg_yield,
                  count(DISTINCT state_name) AS states, round(avg(rainfall_mm)) AS avg_rainfall,
                  round(avg(ph) * 100) / 100 AS avg_ph FROM crop_data)
SELECT 'kpi' AS section, CAST(1 AS INTEGER) AS rank, 'records' AS label, CAST(records AS DOUBLE) AS value FROM k
UNION ALL SELECT 'kpi', 2, 'avg_yield', avg_yield FROM k
UNION ALL SELECT 'kpi', 3, 'states', CAST(states AS DOUBLE) FROM k
UNION ALL SELECT 'kpi', 4, 'avg_rainfall', avg_rainfall FROM k
UNION ALL SELECT 'kpi', 5, 'avg_ph', avg_ph FROM k
UNION ALL
SELECT 'crops', CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, crop ASC NULLS LAST) AS INTEGER),
       upper(crop[1]) || lower(crop[2:]), v
FROM (SELECT crop, round(avg(yield_kg_per_ha) * 10) / 10 AS v FROM crop_data GROUP BY crop)
UNION ALL
SELECT 'states', rank, state_name, v FROM (
  SELECT state_name, v, CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, state_name ASC NULLS LAST) AS INTEGER)
         AS rank
  FROM (SELECT state_name, round(avg(yield_kg_per_ha) * 10) / 10 AS v FROM crop_data GROUP BY state_name))
WHERE rank <= 5
"""
