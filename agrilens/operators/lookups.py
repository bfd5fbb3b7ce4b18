"""State map figures, the nutrient radar and crop comparisons.

These combine a few small aggregates. Rather than merging separate queries
in application code, each result here is one Spark plan:
two-level aggregates instead of joins where the figures nest, and joins of
aggregated rows (bounded by the number of states or map regions) elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilens.functions import capitalize_first, minmax_scale, round_half_away
from agrilens.operators.selection import Selection, as_selection, filter_selection

# Data state name -> map region name, for names spelled differently on the map.
DEFAULT_ALIASES = {"Orissa": "Odisha", "Kesaria": "Kesariya"}


def _mean(s: str, c: str):
    return F.try_divide(F.sum(s), F.sum(c))


def state_summary(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Per-state map figures with the best crop; the selection's state list is ignored.

    One aggregate to (state, crop) cells carrying sums and counts, then one
    to states: the state means come from the cell sums and the best crop is
    a ``min_by`` over the cells' ranking key, so no join is needed.
    """
    sel = as_selection(selection).without("state")
    cells = filter_selection(df, sel).groupBy("state_name", "crop").agg(
        F.sum("yield_kg_per_ha").alias("sy"), F.count("yield_kg_per_ha").alias("cy"),
        F.sum("rainfall_mm").alias("sr"), F.count("rainfall_mm").alias("cr"),
        F.sum("ph").alias("sp"), F.count("ph").alias("cp"),
        F.count(F.lit(1)).alias("n"))
    cell_yield = round_half_away(F.try_divide(F.col("sy"), F.col("cy")), 1)
    # Smallest key = best cell: higher rounded yield first, then crop ascending, nulls last.
    key = F.struct(cell_yield.isNull().alias("no_yield"), (-cell_yield).alias("neg_yield"),
                   F.col("crop").isNull().alias("no_crop"), F.col("crop").alias("crop"))
    return cells.groupBy("state_name").agg(
        round_half_away(_mean("sy", "cy"), 1).alias("avg_yield"),
        round_half_away(_mean("sr", "cr"), 0).alias("avg_rainfall"),
        round_half_away(_mean("sp", "cp"), 2).alias("avg_ph"),
        F.sum("n").alias("record_count"),
        F.min_by("crop", key).alias("best_crop"),
    ).select("state_name", "avg_yield", "avg_rainfall", "avg_ph", "record_count",
             capitalize_first("best_crop").alias("top_crop"))


STATE_SUMMARY_SQL = """
WITH c AS (SELECT state_name, crop, round(avg(yield_kg_per_ha) * 10) / 10 AS v FROM crop_data
           GROUP BY state_name, crop),
b AS (SELECT state_name, crop FROM (SELECT state_name, crop, row_number() OVER (PARTITION BY state_name
        ORDER BY v DESC NULLS LAST, crop ASC NULLS LAST) AS rn FROM c) WHERE rn = 1),
s AS (SELECT state_name, round(avg(yield_kg_per_ha) * 10) / 10 AS avg_yield,
             round(avg(rainfall_mm)) AS avg_rainfall, round(avg(ph) * 100) / 100 AS avg_ph,
             count(*) AS record_count FROM crop_data GROUP BY state_name)
SELECT s.state_name, s.avg_yield, s.avg_rainfall, s.avg_ph, s.record_count,
       upper(b.crop[1]) || lower(b.crop[2:]) AS top_crop
FROM s JOIN b ON s.state_name IS NOT DISTINCT FROM b.state_name
"""

# Radar axes: (label, column), in display order.
NUTRIENT_AXES = [
    ("Nitrogen", "n_req_kg_per_ha"),
    ("Phosphorus", "p_req_kg_per_ha"),
    ("Potassium", "k_req_kg_per_ha"),
    ("pH", "ph"),
    ("Humidity", "humidity_pct"),
]


def nutrient_profile(df: DataFrame, selection: Selection | dict | None = None,
                     by_crop: bool = False) -> DataFrame:
    """Mean N, P, K, pH and humidity of a selection scaled 0-100 against the whole table.

    One pass over the table computes both the unfiltered bounds and the
    selected means (``avg(when(selected, c))``). With ``by_crop`` the pass
    groups by crop and the bounds are the min and max over the groups.
    """
    pred = as_selection(selection).predicate()
    chosen = F.lit(True) if pred is None else F.coalesce(pred, F.lit(False))
    aggs = [F.sum(F.when(chosen, 1).otherwise(0)).alias("_n")]
    for i, (_, column) in enumerate(NUTRIENT_AXES):
        aggs += [F.avg(F.when(chosen, F.col(column))).alias(f"m{i}"),
                 F.min(column).alias(f"lo{i}"), F.max(column).alias(f"hi{i}")]
    if by_crop:
        grouped = df.groupBy("crop").agg(*aggs)
        w = Window.partitionBy()
        grouped = grouped.select("crop", "_n", *[c for i in range(len(NUTRIENT_AXES)) for c in (
            F.col(f"m{i}"), F.min(f"lo{i}").over(w).alias(f"lo{i}"), F.max(f"hi{i}").over(w).alias(f"hi{i}"))])
        grouped = grouped.where(F.col("crop").isNotNull() & (F.col("_n") > 0))
    else:
        grouped = df.agg(*aggs).withColumn("crop", F.lit(None).cast("string"))
    axes = F.array(*[F.struct(
        F.lit(label).alias("axis"), F.lit(i + 1).alias("position"),
        F.coalesce(round_half_away(
            F.when(F.col(f"hi{i}") != F.col(f"lo{i}"),
                   (F.col(f"m{i}") - F.col(f"lo{i}")) / (F.col(f"hi{i}") - F.col(f"lo{i}")) * F.lit(100.0)), 1),
            F.lit(0.0)).alias("score"))
        for i, (label, _) in enumerate(NUTRIENT_AXES)])
    return grouped.select("crop", F.inline(axes)).select(
        "crop", "axis", F.col("position").cast("int").alias("position"), "score")


NUTRIENT_PROFILE_SQL = """
WITH b AS (SELECT min(n_req_kg_per_ha) l0, max(n_req_kg_per_ha) h0, min(p_req_kg_per_ha) l1,
                  max(p_req_kg_per_ha) h1, min(k_req_kg_per_ha) l2, max(k_req_kg_per_ha) h2,
                  min(ph) l3, max(ph) h3, min(humidity_pct) l4, max(humidity_pct) h4,
                  avg(n_req_kg_per_ha) m0, avg(p_req_kg_per_ha) m1, avg(k_req_kg_per_ha) m2,
                  avg(ph) m3, avg(humidity_pct) m4 FROM crop_data)
SELECT CAST(NULL AS VARCHAR) AS crop, axis, CAST(position AS INTEGER) AS position,
       coalesce(CASE WHEN h <> l THEN round((m - l) / (h - l) * 100 * 10) / 10 END, 0.0) AS score
FROM (SELECT 'Nitrogen' AS axis, 1 AS position, m0 AS m, l0 AS l, h0 AS h FROM b
      UNION ALL SELECT 'Phosphorus', 2, m1, l1, h1 FROM b
      UNION ALL SELECT 'Potassium', 3, m2, l2, h2 FROM b
      UNION ALL SELECT 'pH', 4, m3, l3, h3 FROM b
      UNION ALL SELECT 'Humidity', 5, m4, l4, h4 FROM b)
"""


def region_features(region_maps: DataFrame) -> DataFrame:
    """One row per feature of every map: (map_id, position, name, code)."""
    return region_maps.select("map_id", F.posexplode("features").alias("position", "f")).select(
        "map_id", F.col("position").cast("int").alias("position"),
        F.col("f.properties.name").alias("name"), F.col("f.properties.code").alias("code"))


READ_REGION_NAMES_SQL = """
SELECT map_id, CAST(pos - 1 AS INTEGER) AS position, f.properties.name AS name, f.properties.code AS code
FROM (SELECT map_id, unnest(features) AS f, generate_subscripts(features, 1) AS pos FROM region_maps)
"""


def _aliased_states(df: DataFrame, selection, aliases: dict) -> DataFrame:
    sel = as_selection(selection).without("state")
    names = (filter_selection(df, sel).where(F.col("state_name").isNotNull())
             .select("state_name").distinct())
    renamed = F.col("state_name")
    if aliases:
        mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        renamed = F.coalesce(F.try_element_at(mapping, F.col("state_name")), F.col("state_name"))
    exact_first = F.struct(F.col("state_name") != F.col("map_name"), F.col("state_name"))
    return (names.select("state_name", renamed.alias("map_name"))
            .groupBy("map_name").agg(F.min_by("state_name", exact_first).alias("state_name")))


def region_coverage(region_maps: DataFrame, df: DataFrame, selection: Selection | dict | None = None,
                    map_id: int = 1, aliases: dict | None = None) -> DataFrame:
    """Each region of one map with the data state drawn on it, or flagged uncovered.

    Data states are renamed through ``aliases`` (exact names) and matched to
    region names exactly; states that match no region are not returned. Of
    several states with one map name, the one spelled like the map is drawn,
    else the first by name.
    """
    aliases = DEFAULT_ALIASES if aliases is None else aliases
    regions = region_features(region_maps.where(F.col("map_id") == map_id))
    states = _aliased_states(df, selection, aliases)
    joined = regions.join(states, regions["name"] == states["map_name"], "left")
    return joined.select("position", "name", "state_name",
                         F.col("state_name").isNotNull().alias("covered"))


REGION_COVERAGE_SQL = """
WITH r AS (SELECT CAST(pos - 1 AS INTEGER) AS position, f.properties.name AS name
           FROM (SELECT unnest(features) AS f, generate_subscripts(features, 1) AS pos
                 FROM region_maps WHERE map_id = 1)),
n AS (SELECT DISTINCT state_name, CASE state_name WHEN 'Orissa' THEN 'Odisha'
             WHEN 'Kesaria' THEN 'Kesariya' ELSE state_name END AS map_name
      FROM crop_data WHERE state_name IS NOT NULL),
s AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY map_name ORDER BY state_name <> map_name, state_name) = 1)
SELECT r.position, r.name, s.state_name, s.state_name IS NOT NULL AS covered
FROM r LEFT JOIN s ON r.name = s.map_name
"""


def state_map_panel(region_maps: DataFrame, df: DataFrame, selection: Selection | dict | None = None,
                    map_id: int = 1, aliases: dict | None = None) -> DataFrame:
    """Every region of one map with its state's figures, best crop and 0-1 colour index.

    The index scales each state's rounded mean yield between the lowest and
    highest over all states of the summary, covered or not (0.5 when flat).
    """
    coverage = region_coverage(region_maps, df, selection, map_id, aliases)
    summary = state_summary(df, selection)
    w = Window.partitionBy()
    indexed = summary.select("*", minmax_scale("avg_yield", F.min("avg_yield").over(w),
                                               F.max("avg_yield").over(w), 0.5).alias("t"))
    joined = coverage.join(indexed, "state_name", "left")
    return joined.select("position", "name", "state_name", "covered", "avg_yield", "avg_rainfall",
                         "avg_ph", "record_count", "top_crop", "t")


STATE_MAP_PANEL_SQL = """
WITH cov AS (""" + REGION_COVERAGE_SQL + """),
ss AS (""" + STATE_SUMMARY_SQL + """),
b AS (SELECT min(avg_yield) AS lo, max(avg_yield) AS hi FROM ss)
SELECT cov.position, cov.name, cov.state_name, cov.covered, ss.avg_yield, ss.avg_rainfall, ss.avg_ph,
       ss.record_count, ss.top_crop,
       CASE WHEN ss.avg_yield IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.5
            ELSE (ss.avg_yield - b.lo) / (b.hi - b.lo) END AS t
FROM cov LEFT JOIN ss ON cov.state_name = ss.state_name CROSS JOIN b
"""


def compare_trends(df: DataFrame, a: str, b: str) -> DataFrame:
    """Yearly rounded mean yield of crops a and b side by side, aligned by year.

    One pass: rows of either crop grouped by year with a conditional mean
    per crop, so there is no join to align the two series.
    """
    a, b = a.lower(), b.lower()
    rows = df.where(F.col("crop").isin(a, b))
    return rows.groupBy("year").agg(
        round_half_away(F.avg(F.when(F.col("crop") == a, F.col("yield_kg_per_ha"))), 1).alias("yield_a"),
        round_half_away(F.avg(F.when(F.col("crop") == b, F.col("yield_kg_per_ha"))), 1).alias("yield_b"),
    ).orderBy(F.col("year").asc_nulls_first())


def compare_trends_sql(a: str, b: str) -> str:
    a, b = a.lower().replace("'", "''"), b.lower().replace("'", "''")
    return f"""
SELECT year,
       round(avg(CASE WHEN crop = '{a}' THEN yield_kg_per_ha END) * 10) / 10 AS yield_a,
       round(avg(CASE WHEN crop = '{b}' THEN yield_kg_per_ha END) * 10) / 10 AS yield_b
FROM crop_data WHERE crop IN ('{a}', '{b}') GROUP BY year
"""


# Comparison metrics: (metric, column, decimals), in display order.
COMPARE_METRICS = [
    ("avg_yield", "yield_kg_per_ha", 1),
    ("avg_temperature", "temperature_c", 1),
    ("avg_humidity", "humidity_pct", 1),
    ("avg_rainfall", "rainfall_mm", 0),
    ("avg_ph", "ph", 2),
    ("avg_n", "n_req_kg_per_ha", 2),
    ("avg_p", "p_req_kg_per_ha", 2),
    ("avg_k", "k_req_kg_per_ha", 2),
]


class UnknownCropError(ValueError):
    """A compared crop does not occur in the table."""


def check_crops(df: DataFrame, *crops: str) -> None:
    """Fail with the sorted list of valid crops when a name is not a stored crop.

    Only the distinct matching names (at most len(crops)) reach the driver,
    and the full list only on failure.
    """
    wanted = sorted({c.lower() for c in crops})
    found = {r[0] for r in df.where(F.col("crop").isin(wanted)).select("crop").distinct().collect()}
    missing = [c for c in wanted if c not in found]
    if missing:
        valid = [r[0] for r in df.where(F.col("crop").isNotNull()).select("crop").distinct()
                 .orderBy("crop").collect()]
        raise UnknownCropError(f"unknown crop {', '.join(missing)}; valid crops: {', '.join(valid)}")


def compare_crops(df: DataFrame, a: str, b: str, validate: bool = True) -> DataFrame:
    """Eight metrics of crops a and b side by side; only yield names a winner.

    ``winner`` is 'a' or 'b' for the higher mean yield, null on a tie or a
    null value. Unknown crop names fail with the list of valid crops.
    """
    a, b = a.lower(), b.lower()
    if validate:
        check_crops(df, a, b)
    rows = df.where(F.col("crop").isin(a, b))
    aggs = []
    for i, (_, column, digits) in enumerate(COMPARE_METRICS):
        for side, name in (("a", a), ("b", b)):
            aggs.append(round_half_away(F.avg(F.when(F.col("crop") == name, F.col(column))), digits)
                        .alias(f"{side}{i}"))
    one = rows.agg(*aggs)
    metrics = F.array(*[F.struct(
        F.lit(metric).alias("metric"), F.lit(i + 1).alias("position"),
        F.col(f"a{i}").alias("value_a"), F.col(f"b{i}").alias("value_b"))
        for i, (metric, _, _) in enumerate(COMPARE_METRICS)])
    out = one.select(F.inline(metrics))
    winner = (F.when(F.col("metric") != "avg_yield", F.lit(None).cast("string"))
              .when(F.col("value_a") > F.col("value_b"), F.lit("a"))
              .when(F.col("value_a") < F.col("value_b"), F.lit("b")))
    return out.select("metric", F.col("position").cast("int").alias("position"), "value_a", "value_b",
                      winner.alias("winner"))


def compare_crops_sql(a: str, b: str) -> str:
    a, b = a.lower().replace("'", "''"), b.lower().replace("'", "''")
    parts = []
    for i, (metric, column, digits) in enumerate(COMPARE_METRICS):
        scale = 10 ** digits
        va = f"round(avg(CASE WHEN crop = '{a}' THEN {column} END) * {scale}) / {scale}"
        vb = f"round(avg(CASE WHEN crop = '{b}' THEN {column} END) * {scale}) / {scale}"
        parts.append(f"SELECT '{metric}' AS metric, CAST({i + 1} AS INTEGER) AS position, "
                     f"{va} AS value_a, {vb} AS value_b FROM crop_data WHERE crop IN ('{a}', '{b}')")
    body = "\nUNION ALL\n".join(parts)
    return f"""
SELECT metric, position, value_a, value_b,
       CASE WHEN metric <> 'avg_yield' THEN NULL WHEN value_a > value_b THEN 'a'
            WHEN value_a < value_b THEN 'b' END AS winner
FROM ({body})
"""
