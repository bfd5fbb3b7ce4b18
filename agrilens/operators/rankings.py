"""Rankings: top-k groups, per-group leaders, the heatmap grid and map index.

All rankings sort on the rounded mean yield (the heatmap's state choice uses
the unrounded mean), then by name ascending in code point order, nulls last.
They rank aggregated groups, so the sort sees at most one row per group.
Per-group top-k uses ``row_number`` over a partitioned window, which Spark
plans with a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilens.functions import capitalize_first, district_label, minmax_scale, round_half_away
from agrilens.operators.measures import avg_yield, top_k, top_k_per_group
from agrilens.operators.selection import Selection, as_selection, filter_selection


def top_states(df: DataFrame, selection: Selection | dict | None = None, k: int = 10) -> DataFrame:
    """The k states with the highest rounded mean yield in the selection."""
    grouped = filter_selection(df, selection).groupBy("state_name").agg(avg_yield())
    return top_k(grouped, "avg_yield", "state_name", k).select("rank", "state_name", "avg_yield")


TOP_STATES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, state_name ASC NULLS LAST) AS INTEGER) AS rank,
         state_name, v AS avg_yield
  FROM (SELECT state_name, round(avg(yield_kg_per_ha) * 10) / 10 AS v FROM crop_data GROUP BY state_name))
WHERE rank <= 10
"""


def top_districts(df: DataFrame, selection: Selection | dict | None = None, k: int = 10) -> DataFrame:
    """The k districts (grouped by name alone) with the highest mean yield.

    Same-named districts of different states merge; the label names the
    smallest state among the group's rows.
    """
    grouped = (filter_selection(df, selection).groupBy("dist_name")
               .agg(avg_yield(), F.min("state_name").alias("state_name")))
    return top_k(grouped, "avg_yield", "dist_name", k).select(
        "rank", "dist_name", "state_name",
        district_label("dist_name", "state_name").alias("label"), "avg_yield")


TOP_DISTRICTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, dist_name ASC NULLS LAST) AS INTEGER) AS rank,
         dist_name, st AS state_name, dist_name || ' (' || st || ')' AS label, v AS avg_yield
  FROM (SELECT dist_name, min(state_name) AS st, round(avg(yield_kg_per_ha) * 10) / 10 AS v
        FROM crop_data GROUP BY dist_name))
WHERE rank <= 10
"""


def top_crop_per_state(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """For each state of the selection, the crop with the highest rounded mean yield."""
    cells = filter_selection(df, selection).groupBy("state_name", "crop").agg(avg_yield())
    best = top_k_per_group(cells, "state_name", "avg_yield", "crop", 1)
    return best.select("state_name", "crop", capitalize_first("crop").alias("label"), "avg_yield")


TOP_CROP_PER_STATE_SQL = """
SELECT state_name, crop, upper(crop[1]) || lower(crop[2:]) AS label, v AS avg_yield FROM (
  SELECT state_name, crop, v, row_number() OVER (PARTITION BY state_name
           ORDER BY v DESC NULLS LAST, crop ASC NULLS LAST) AS rn
  FROM (SELECT state_name, crop, round(avg(yield_kg_per_ha) * 10) / 10 AS v
        FROM crop_data GROUP BY state_name, crop))
WHERE rn = 1
"""


def top_states_per_crop(df: DataFrame, k: int = 3) -> DataFrame:
    """The k best states of every non-null crop over the whole table."""
    cells = df.where(F.col("crop").isNotNull()).groupBy("crop", "state_name").agg(avg_yield())
    return top_k_per_group(cells, "crop", "avg_yield", "state_name", k).select(
        "crop", "rank", "state_name", "avg_yield")


TOP_STATES_PER_CROP_SQL = """
SELECT crop, rank, state_name, v AS avg_yield FROM (
  SELECT crop, state_name, v, CAST(row_number() OVER (PARTITION BY crop
           ORDER BY v DESC NULLS LAST, state_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT crop, state_name, round(avg(yield_kg_per_ha) * 10) / 10 AS v
        FROM crop_data WHERE crop IS NOT NULL GROUP BY crop, state_name))
WHERE rank <= 3
"""


def top_districts_per_crop(df: DataFrame, k: int = 3) -> DataFrame:
    """The k best districts of every non-null crop, districts grouped by name alone."""
    cells = df.where(F.col("crop").isNotNull()).groupBy("crop", "dist_name").agg(avg_yield())
    return top_k_per_group(cells, "crop", "avg_yield", "dist_name", k).select(
        "crop", "rank", "dist_name", "avg_yield")


TOP_DISTRICTS_PER_CROP_SQL = """
SELECT crop, rank, dist_name, v AS avg_yield FROM (
  SELECT crop, dist_name, v, CAST(row_number() OVER (PARTITION BY crop
           ORDER BY v DESC NULLS LAST, dist_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT crop, dist_name, round(avg(yield_kg_per_ha) * 10) / 10 AS v
        FROM crop_data WHERE crop IS NOT NULL GROUP BY crop, dist_name))
WHERE rank <= 3
"""


def best_locations(df: DataFrame) -> DataFrame:
    """Per crop: the best state and the best district, chosen independently."""
    crops = df.where(F.col("crop").isNotNull())
    states = top_k_per_group(crops.groupBy("crop", "state_name").agg(avg_yield()),
                             "crop", "avg_yield", "state_name", 1)
    dists = top_k_per_group(crops.groupBy("crop", "dist_name").agg(avg_yield()),
                            "crop", "avg_yield", "dist_name", 1)
    return states.select(
        "crop", F.col("state_name").alias("best_state"), F.col("avg_yield").alias("best_state_yield")
    ).join(dists.select("crop", F.col("dist_name").alias("best_district"),
                        F.col("avg_yield").alias("best_district_yield")), "crop", "full")


BEST_LOCATIONS_SQL = """
WITH s AS (SELECT crop, state_name, v FROM (
    SELECT crop, state_name, v, row_number() OVER (PARTITION BY crop
             ORDER BY v DESC NULLS LAST, state_name ASC NULLS LAST) AS rn
    FROM (SELECT crop, state_name, round(avg(yield_kg_per_ha) * 10) / 10 AS v
          FROM crop_data WHERE crop IS NOT NULL GROUP BY crop, state_name)) WHERE rn = 1),
d AS (SELECT crop, dist_name, v FROM (
    SELECT crop, dist_name, v, row_number() OVER (PARTITION BY crop
             ORDER BY v DESC NULLS LAST, dist_name ASC NULLS LAST) AS rn
    FROM (SELECT crop, dist_name, round(avg(yield_kg_per_ha) * 10) / 10 AS v
          FROM crop_data WHERE crop IS NOT NULL GROUP BY crop, dist_name)) WHERE rn = 1)
SELECT s.crop, s.state_name AS best_state, s.v AS best_state_yield,
       d.dist_name AS best_district, d.v AS best_district_yield
FROM s JOIN d ON s.crop = d.crop
"""


def overall_leaders(df: DataFrame) -> DataFrame:
    """The single best crop, state and district of the whole table."""
    def best(name, dimension, label, state):
        grouped = df.groupBy(name).agg(avg_yield(), F.min("state_name").alias("min_state"))
        one = grouped.orderBy(F.col("avg_yield").desc_nulls_last(), F.col(name).asc_nulls_last()).limit(1)
        return one.select(F.lit(dimension).alias("dimension"), label.alias("name"),
                          state.alias("state"), "avg_yield")

    null_state = F.lit(None).cast("string")
    return (best("crop", "crop", capitalize_first("crop"), null_state)
            .unionByName(best("state_name", "state", F.col("state_name"), null_state))
            .unionByName(best("dist_name", "district", F.col("dist_name"), F.col("min_state"))))


OVERALL_LEADERS_SQL = """
SELECT * FROM (SELECT 'crop' AS dimension, upper(crop[1]) || lower(crop[2:]) AS name,
       CAST(NULL AS VARCHAR) AS state, round(avg(yield_kg_per_ha) * 10) / 10 AS avg_yield
  FROM crop_data GROUP BY crop ORDER BY avg_yield DESC NULLS LAST, crop ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'state', state_name, CAST(NULL AS VARCHAR), round(avg(yield_kg_per_ha) * 10) / 10 AS v
  FROM crop_data GROUP BY state_name ORDER BY v DESC NULLS LAST, state_name ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'district', dist_name, min(state_name), round(avg(yield_kg_per_ha) * 10) / 10 AS v
  FROM crop_data GROUP BY dist_name ORDER BY v DESC NULLS LAST, dist_name ASC NULLS LAST LIMIT 1)
"""


def state_crop_grid(df: DataFrame, selection: Selection | dict | None = None, k: int = 12) -> DataFrame:
    """The k highest-yield states of the selection against every crop of the table.

    States rank by the unrounded mean. The crop list is the distinct crops
    of the whole table, attached to each chosen state as a scalar subquery
    and exploded, so the grid is k x (number of crops) rows by construction.
    """
    selected = filter_selection(df, selection)
    cells = selected.groupBy("state_name", "crop").agg(
        F.sum("yield_kg_per_ha").alias("s"), F.count("yield_kg_per_ha").alias("c"))
    states = (cells.groupBy("state_name")
              .agg(F.try_divide(F.sum("s"), F.sum("c")).alias("raw")))
    chosen = top_k(states, "raw", "state_name", k, rank="state_rank")
    all_crops = (df.where(F.col("crop").isNotNull()).select("crop").distinct()
                 .agg(F.sort_array(F.collect_list("crop")).alias("crops"))
                 .select("crops").scalar())
    grid = chosen.select("state_rank", "state_name", F.explode(all_crops).alias("crop"))
    values = cells.select("state_name", "crop",
                          round_half_away(F.try_divide("s", "c"), 1).alias("value"))
    return match_cells(grid, values).select("state_rank", "state_name", "crop", "value")


def match_cells(grid: DataFrame, values: DataFrame) -> DataFrame:
    """Attach each cell's ``value``; the null state is a state like any other."""
    values = values.select(F.col("state_name").alias("cell_state"), F.col("crop").alias("cell_crop"), "value")
    same = F.col("state_name").eqNullSafe(F.col("cell_state")) & (F.col("crop") == F.col("cell_crop"))
    return grid.join(values, same, "left").drop("cell_state", "cell_crop")


STATE_CROP_GRID_SQL = """
WITH st AS (SELECT state_name, avg(yield_kg_per_ha) AS raw FROM crop_data GROUP BY state_name),
ch AS (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY raw DESC NULLS LAST,
             state_name ASC NULLS LAST) AS INTEGER) AS state_rank, state_name FROM st)
       WHERE state_rank <= 12),
cr AS (SELECT DISTINCT crop FROM crop_data WHERE crop IS NOT NULL),
ce AS (SELECT state_name, crop, round(avg(yield_kg_per_ha) * 10) / 10 AS value
       FROM crop_data GROUP BY state_name, crop)
SELECT ch.state_rank, ch.state_name, cr.crop, ce.value
FROM ch CROSS JOIN cr LEFT JOIN ce ON ce.state_name IS NOT DISTINCT FROM ch.state_name AND ce.crop = cr.crop
"""


def yield_heatmap(df: DataFrame, selection: Selection | dict | None = None, k: int = 12) -> DataFrame:
    """The state-by-crop grid with each cell scaled 0-100 within its crop.

    Bounds are taken over the chosen states only; a null cell or a flat
    range gives 0.
    """
    grid = state_crop_grid(df, selection, k)
    w = Window.partitionBy("crop")
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    scaled = (F.col("value") - lo) / (hi - lo) * F.lit(100.0)
    intensity = F.when(F.col("value").isNotNull() & (hi > lo), round_half_away(scaled, 1)).otherwise(F.lit(0.0))
    return grid.select("state_rank", "state_name", "crop", capitalize_first("crop").alias("label"),
                       "value", intensity.alias("intensity"))


YIELD_HEATMAP_SQL = """
WITH g AS (""" + STATE_CROP_GRID_SQL + """),
b AS (SELECT crop, min(value) AS lo, max(value) AS hi FROM g GROUP BY crop)
SELECT g.state_rank, g.state_name, g.crop, upper(g.crop[1]) || lower(g.crop[2:]) AS label, g.value,
       CASE WHEN g.value IS NOT NULL AND b.hi > b.lo
            THEN round((g.value - b.lo) / (b.hi - b.lo) * 100 * 10) / 10 ELSE 0.0 END AS intensity
FROM g JOIN b ON g.crop = b.crop
"""


def state_yield_index(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Each state's rounded mean yield scaled 0-1 across states; the state list is ignored.

    0.5 for every state when the range is flat; null for a null mean.
    """
    sel = as_selection(selection).without("state")
    states = filter_selection(df, sel).groupBy("state_name").agg(avg_yield())
    w = Window.partitionBy()
    return states.select("state_name", "avg_yield", minmax_scale(
        "avg_yield", F.min("avg_yield").over(w), F.max("avg_yield").over(w), 0.5).alias("t"))


STATE_YIELD_INDEX_SQL = """
WITH s AS (SELECT state_name, round(avg(yield_kg_per_ha) * 10) / 10 AS avg_yield
           FROM crop_data GROUP BY state_name),
b AS (SELECT min(avg_yield) AS lo, max(avg_yield) AS hi FROM s)
SELECT state_name, avg_yield,
       CASE WHEN avg_yield IS NULL THEN NULL WHEN hi = lo THEN 0.5
            ELSE (avg_yield - lo) / (hi - lo) END AS t
FROM s, b
"""
