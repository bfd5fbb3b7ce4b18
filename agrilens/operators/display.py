"""Display transforms applied to whole tables: labels, rounding, scaling,
unit conversion, pH bands, compact totals, and the scatter-chart sample.

Per-row transforms are projections inside one whole-stage-codegen stage;
per-state ones aggregate first and format the few resulting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.functions import (
    capitalize_first,
    celsius_to_fahrenheit,
    compact_number,
    district_label,
    finite_or_null,
    kg_per_ha_to_q_per_ha,
    kg_per_ha_to_t_per_ha,
    minmax_scale,
    ph_band,
    round_half_away,
)
from agrilens.operators.measures import avg_r
from agrilens.operators.selection import Selection, filter_selection


def display_labels(df: DataFrame) -> DataFrame:
    """One row per distinct (crop, district, state) with its display labels."""
    return df.select("crop", "dist_name", "state_name").distinct().select(
        "crop", "dist_name", "state_name",
        capitalize_first("crop").alias("crop_label"),
        district_label("dist_name", "state_name").alias("district_label"))


DISPLAY_LABELS_SQL = """
SELECT crop, dist_name, state_name, upper(crop[1]) || lower(crop[2:]) AS crop_label,
       dist_name || ' (' || state_name || ')' AS district_label
FROM (SELECT DISTINCT crop, dist_name, state_name FROM crop_data)
"""


def round_measure(df: DataFrame, column: str = "yield_kg_per_ha", prefix: str = "yield") -> DataFrame:
    """The measure rounded to 0, 1 and 2 decimals, halves away from zero."""
    return df.select("id", *[round_half_away(column, d).alias(f"{prefix}_r{d}") for d in (0, 1, 2)])


ROUND_MEASURE_SQL = """
SELECT id, round(yield_kg_per_ha) AS yield_r0, round(yield_kg_per_ha * 10) / 10 AS yield_r1,
       round(yield_kg_per_ha * 100) / 100 AS yield_r2 FROM crop_data
"""


def scale_column(df: DataFrame, column: str = "rainfall_mm", flat: float = 0.0) -> DataFrame:
    """Each row's value scaled 0-1 between the table's min and max of the column.

    The bounds are one-row aggregates attached as scalar subqueries, so the
    rows stream through a projection without a join.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    return df.select("id", minmax_scale(column, lo, hi, flat).alias("scaled"))


MINMAX_SCALE_SQL = """
SELECT id, CASE WHEN rainfall_mm IS NULL THEN NULL WHEN hi = lo THEN 0.0
                ELSE (rainfall_mm - lo) / (hi - lo) END AS scaled
FROM crop_data, (SELECT min(rainfall_mm) AS lo, max(rainfall_mm) AS hi FROM crop_data)
"""


def finite_columns(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The key and the given columns with NaN and infinities turned into nulls."""
    return df.select(key, *[finite_or_null(c).alias(c) for c in columns])


FINITE_OR_NULL_SQL = """
SELECT survey_id,
       CASE WHEN isfinite(plot_area_ha) THEN plot_area_ha END AS plot_area_ha,
       CASE WHEN isfinite(ec_ds_m) THEN ec_ds_m END AS ec_ds_m,
       CASE WHEN isfinite(moisture_pct) THEN moisture_pct END AS moisture_pct
FROM field_survey
"""


def state_ph_bands(df: DataFrame) -> DataFrame:
    """Each state's rounded mean pH and its band: acidic, neutral or alkaline."""
    return df.groupBy("state_name").agg(avg_r("ph", 2, "avg_ph")).select(
        "state_name", "avg_ph", ph_band("avg_ph").alias("band"))


PH_BAND_SQL = """
SELECT state_name, avg_ph, CASE WHEN avg_ph < 6.0 THEN 'acidic' WHEN avg_ph > 7.5 THEN 'alkaline'
                                WHEN avg_ph IS NOT NULL THEN 'neutral' END AS band
FROM (SELECT state_name, round(avg(ph) * 100) / 100 AS avg_ph FROM crop_data GROUP BY state_name)
"""


def state_area_compact(df: DataFrame) -> DataFrame:
    """Each state's total area, rounded, with its compact display form."""
    return df.groupBy("state_name").agg(round_half_away(F.sum("area_ha"), 0).alias("total_area")).select(
        "state_name", "total_area", compact_number("total_area").alias("compact"))


def convert_units(df: DataFrame) -> DataFrame:
    """Yields in t/ha and q/ha, temperature in Fahrenheit; unrounded."""
    return df.select(
        "id",
        kg_per_ha_to_t_per_ha("yield_kg_per_ha").alias("yield_t_ha"),
        kg_per_ha_to_q_per_ha("yield_kg_per_ha").alias("yield_q_ha"),
        celsius_to_fahrenheit("temperature_c").alias("temperature_f"))


CONVERT_UNITS_SQL = """
SELECT id, yield_kg_per_ha / 1000 AS yield_t_ha, yield_kg_per_ha / 100 AS yield_q_ha,
       temperature_c * 9 / 5 + 32 AS temperature_f FROM crop_data
"""

SCATTER_MEASURES = ("rainfall_mm", "temperature_c", "humidity_pct")


def scatter_sample(df: DataFrame, selection: Selection | dict | None = None, x: str = "rainfall_mm",
                   n: int = 400, seed: int = 42) -> DataFrame:
    """Up to n selected records drawn uniformly without replacement, as (id, x, y).

    The same seed draws the same rows for every measure.
    """
    if x not in SCATTER_MEASURES:
        raise ValueError(f"x must be one of {SCATTER_MEASURES}, got {x!r}")
    return sample_rows(df, selection, [x, "yield_kg_per_ha"], n, seed).toDF("id", "x", "y")


def sample_rows(df: DataFrame, selection: Selection | dict | None, columns: list[str], n: int, seed: int) -> DataFrame:
    """``id`` and ``columns`` of up to n selected records, drawn uniformly.

    Rows are ranked by a seeded 64-bit hash of their unique id and the n
    smallest kept. The hash does not depend on partitioning, so the same
    seed gives the same rows, and ``orderBy + limit`` keeps only n rows per
    partition before the final merge: no full sort, no shuffle of the table.
    """
    draw = F.xxhash64(F.lit(int(seed)), F.col("id"))
    return (filter_selection(df, selection).select("id", *columns, draw.alias("_h"))
            .orderBy("_h", "id").limit(n).drop("_h"))
