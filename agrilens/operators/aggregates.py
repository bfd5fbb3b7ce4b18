"""Grouped measures over the crop table: KPIs, trends, breakdowns, lists.

Each operator filters with a selection, then aggregates. Spark runs every
``groupBy`` as a partial aggregate on each input partition followed by a
final aggregate after the shuffle, so only one row per group and partition
crosses the network however skewed a key is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilens.functions import capitalize_first, round_half_away
from agrilens.operators.measures import avg_r, avg_yield, rank_all, total_area
from agrilens.operators.selection import Selection, filter_selection, split_values
from agrilens.session import literal_frame

CROP_YEAR_STATE_VIEW = "crop_year_state"


def crop_year_state(df: DataFrame, view_name: str | None = CROP_YEAR_STATE_VIEW) -> DataFrame:
    """Roll records up to (year, state, crop) with unrounded means and area.

    The rollup is registered as a temporary view for later SQL. It stores
    means, so roll it up further only through its sums, never by averaging
    its means.
    """
    out = (df.groupBy("year", "state_name", "crop")
           .agg(F.avg("yield_kg_per_ha").alias("avg_yield"),
                F.avg("rainfall_mm").alias("avg_rainfall"),
                F.avg("temperature_c").alias("avg_temperature"),
                F.avg("humidity_pct").alias("avg_humidity"),
                F.avg("ph").alias("avg_ph"),
                F.sum("area_ha").alias("total_area")))
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


CROP_YEAR_STATE_SQL = """
SELECT year, state_name, crop,
       avg(yield_kg_per_ha) AS avg_yield, avg(rainfall_mm) AS avg_rainfall,
       avg(temperature_c) AS avg_temperature, avg(humidity_pct) AS avg_humidity,
       avg(ph) AS avg_ph, sum(area_ha) AS total_area
FROM crop_data GROUP BY year, state_name, crop
"""


def yield_delta(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Percent change of mean yield between the two latest years present.

    Years need not be adjacent. Always one row: with under two years the
    previous year (and the latest, if none) and the change are null; a zero
    or null base gives a null change.
    """
    yearly = (filter_selection(df, selection).where(F.col("year").isNotNull())
              .groupBy("year").agg(F.avg("yield_kg_per_ha").alias("m")))
    latest_two = F.slice(F.sort_array(F.collect_list(F.struct("year", "m")), asc=False), 1, 2)
    pair = yearly.agg(latest_two.alias("p"))
    latest, previous = F.get(F.col("p"), 0), F.get(F.col("p"), 1)
    change = F.try_divide(latest["m"] - previous["m"], previous["m"]) * F.lit(100.0)
    return pair.select(
        latest["year"].cast("int").alias("latest_year"),
        previous["year"].cast("int").alias("previous_year"),
        round_half_away(change, 1).alias("yield_delta_pct"),
    )


YIELD_DELTA_SQL = """
WITH y AS (SELECT year, avg(yield_kg_per_ha) AS m FROM crop_data
           WHERE year IS NOT NULL GROUP BY year),
r AS (SELECT year, m, row_number() OVER (ORDER BY year DESC) AS rn FROM y),
one AS (SELECT 1 AS k)
SELECT CAST(l.year AS INTEGER) AS latest_year, CAST(p.year AS INTEGER) AS previous_year,
       CASE WHEN p.m IS NULL OR p.m = 0 OR l.m IS NULL THEN NULL
            ELSE round((l.m - p.m) / p.m * 100 * 10) / 10 END AS yield_delta_pct
FROM one LEFT JOIN r l ON l.rn = 1 LEFT JOIN r p ON p.rn = 2
"""


def kpis(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Headline figures of a selection in one row.

    The latest year-over-year change joins as a scalar subquery, so both
    aggregates stay one-row plans without any join.
    """
    sel = filter_selection(df, selection)
    delta = yield_delta(df, selection).select("yield_delta_pct").scalar()
    return sel.agg(
        avg_yield(),
        F.count_distinct("state_name").alias("state_count"),
        F.count_distinct("dist_name").alias("district_count"),
        avg_r("rainfall_mm", 0, "avg_rainfall"),
        avg_r("ph", 2, "avg_ph"),
        total_area(),
        avg_r("temperature_c", 1, "avg_temp"),
        F.count(F.lit(1)).alias("record_count"),
    ).withColumn("yield_delta_pct", delta)


KPIS_SQL = """
WITH y AS (SELECT year, avg(yield_kg_per_ha) AS m FROM crop_data
           WHERE year IS NOT NULL GROUP BY year),
r AS (SELECT year, m, row_number() OVER (ORDER BY year DESC) AS rn FROM y),
d AS (SELECT CASE WHEN p.m IS NULL OR p.m = 0 OR l.m IS NULL THEN NULL
                  ELSE round((l.m - p.m) / p.m * 100 * 10) / 10 END AS yield_delta_pct
      FROM (SELECT 1 AS k) one LEFT JOIN r l ON l.rn = 1 LEFT JOIN r p ON p.rn = 2)
SELECT round(avg(yield_kg_per_ha) * 10) / 10 AS avg_yield,
       count(DISTINCT state_name) AS state_count,
       count(DISTINCT dist_name) AS district_count,
       round(avg(rainfall_mm)) AS avg_rainfall,
       round(avg(ph) * 100) / 100 AS avg_ph,
       round(sum(area_ha)) AS total_area,
       round(avg(temperature_c) * 10) / 10 AS avg_temp,
       count(*) AS record_count,
       (SELECT yield_delta_pct FROM d) AS yield_delta_pct
FROM crop_data
"""


def _leader(cells: DataFrame, name: str, with_state: bool = False) -> DataFrame:
    """The single best group of ``name`` by rounded mean yield (one row at most)."""
    aggs = [round_half_away(F.try_divide(F.sum("sy"), F.sum("cy")), 1).alias("avg_yield")]
    if with_state:
        aggs.append(F.min("state_name").alias("state"))
    grouped = cells.groupBy(name).agg(*aggs)
    return grouped.orderBy(F.col("avg_yield").desc_nulls_last(), F.col(name).asc_nulls_last()).limit(1)


def dataset_overview(df: DataFrame) -> DataFrame:
    """One-row overview of the whole table, leaders included.

    The records are rolled up once into (crop, state, district) cells of
    sums, counts and years; the counts, means and the three leaders all read
    those cells, and Spark reuses the one shuffle that builds them. When no
    year exists, counts and span are 0, years null, names 'N/A' and the
    yields and means 0.
    """
    cells = df.groupBy("crop", "state_name", "dist_name").agg(
        F.min("year").alias("from_year"), F.max("year").alias("to_year"),
        F.sum("yield_kg_per_ha").alias("sy"), F.count("yield_kg_per_ha").alias("cy"),
        F.sum("rainfall_mm").alias("sr"), F.count("rainfall_mm").alias("cr"),
        F.sum("ph").alias("sp"), F.count("ph").alias("cp"))
    crop_best = _leader(cells, "crop").select(F.struct(
        capitalize_first("crop").alias("name"), "avg_yield")).scalar()
    state_best = _leader(cells, "state_name").select(F.struct(
        F.col("state_name").alias("name"), "avg_yield")).scalar()
    dist_best = _leader(cells, "dist_name", with_state=True).select(F.struct(
        F.col("dist_name").alias("name"), "state", "avg_yield")).scalar()
    base = cells.agg(
        F.count_distinct("crop").alias("crop_count"),
        F.count_distinct("state_name").alias("state_count"),
        F.count_distinct("dist_name").alias("district_count"),
        F.min("from_year").alias("first_year"),
        F.max("to_year").alias("last_year"),
        round_half_away(F.try_divide(F.sum("sy"), F.sum("cy")), 1).alias("avg_yield"),
        round_half_away(F.try_divide(F.sum("sr"), F.sum("cr")), 0).alias("avg_rainfall"),
        round_half_away(F.try_divide(F.sum("sp"), F.sum("cp")), 2).alias("avg_ph"),
    )
    has = F.col("last_year").isNotNull()
    na = F.lit("N/A")

    def name_or_na(leader, field):
        return F.when(has, F.coalesce(leader[field], na)).otherwise(na)

    def zero_if_none(c):
        return F.when(has, c).otherwise(F.lit(0.0))

    return base.select(
        F.when(has, F.col("crop_count")).otherwise(F.lit(0)).cast("long").alias("crop_count"),
        F.when(has, F.col("state_count")).otherwise(F.lit(0)).cast("long").alias("state_count"),
        F.when(has, F.col("district_count")).otherwise(F.lit(0)).cast("long").alias("district_count"),
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
        F.when(has, F.col("last_year") - F.col("first_year") + 1).otherwise(F.lit(0)).cast("int")
        .alias("years_span"),
        zero_if_none(F.col("avg_yield")).alias("avg_yield"),
        zero_if_none(F.col("avg_rainfall")).alias("avg_rainfall"),
        zero_if_none(F.col("avg_ph")).alias("avg_ph"),
        name_or_na(crop_best, "name").alias("top_crop"),
        zero_if_none(crop_best["avg_yield"]).alias("top_crop_yield"),
        name_or_na(state_best, "name").alias("top_state"),
        zero_if_none(state_best["avg_yield"]).alias("top_state_yield"),
        name_or_na(dist_best, "name").alias("top_district"),
        F.when(has, dist_best["state"]).alias("top_district_state"),
        zero_if_none(dist_best["avg_yield"]).alias("top_district_yield"),
    )


DATASET_OVERVIEW_SQL = """
WITH c AS (SELECT crop AS name, round(avg(yield_kg_per_ha) * 10) / 10 AS v FROM crop_data
           GROUP BY crop ORDER BY v DESC NULLS LAST, name ASC NULLS LAST LIMIT 1),
s AS (SELECT state_name AS name, round(avg(yield_kg_per_ha) * 10) / 10 AS v FROM crop_data
      GROUP BY state_name ORDER BY v DESC NULLS LAST, name ASC NULLS LAST LIMIT 1),
d AS (SELECT dist_name AS name, min(state_name) AS st, round(avg(yield_kg_per_ha) * 10) / 10 AS v
      FROM crop_data GROUP BY dist_name ORDER BY v DESC NULLS LAST, name ASC NULLS LAST LIMIT 1),
b AS (SELECT count(DISTINCT crop) AS crop_count, count(DISTINCT state_name) AS state_count,
             count(DISTINCT dist_name) AS district_count, min(year) AS first_year,
             max(year) AS last_year, round(avg(yield_kg_per_ha) * 10) / 10 AS avg_yield,
             round(avg(rainfall_mm)) AS avg_rainfall, round(avg(ph) * 100) / 100 AS avg_ph
      FROM crop_data)
SELECT crop_count, state_count, district_count,
       CAST(first_year AS INTEGER) AS first_year, CAST(last_year AS INTEGER) AS last_year,
       CAST(last_year - first_year + 1 AS INTEGER) AS years_span,
       avg_yield, avg_rainfall, avg_ph,
       coalesce(upper(c.name[1]) || lower(c.name[2:]), 'N/A') AS top_crop, c.v AS top_crop_yield,
       coalesce(s.name, 'N/A') AS top_state, s.v AS top_state_yield,
       coalesce(d.name, 'N/A') AS top_district, d.st AS top_district_state, d.v AS top_district_yield
FROM b, c, s, d
"""


def _by_dimension(df: DataFrame, selection, name: str, measure) -> DataFrame:
    return filter_selection(df, selection).groupBy(name).agg(measure)


def yield_trend(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Mean yield per year present, years ascending; gaps are not filled."""
    return _by_dimension(df, selection, "year", avg_yield()).orderBy(F.col("year").asc_nulls_first())


YIELD_TREND_SQL = """
SELECT year, round(avg(yield_kg_per_ha) * 10) / 10 AS avg_yield FROM crop_data GROUP BY year
"""


def area_trend(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Total area per year present, years ascending; a level, not a growth rate."""
    return _by_dimension(df, selection, "year", total_area()).orderBy(F.col("year").asc_nulls_first())


AREA_TREND_SQL = """
SELECT year, round(sum(area_ha)) AS total_area FROM crop_data GROUP BY year
"""


def yield_by_crop(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Every crop of the selection by rounded mean yield, best first, labelled."""
    grouped = _by_dimension(df, selection, "crop", avg_yield())
    return rank_all(grouped, "avg_yield", "crop").select(
        "rank", "crop", capitalize_first("crop").alias("label"), "avg_yield")


YIELD_BY_CROP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, crop ASC NULLS LAST) AS INTEGER) AS rank,
       crop, upper(crop[1]) || lower(crop[2:]) AS label, v AS avg_yield
FROM (SELECT crop, round(avg(yield_kg_per_ha) * 10) / 10 AS v FROM crop_data GROUP BY crop)
"""


def yield_by_state(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Every state of the selection by rounded mean yield, best first."""
    grouped = _by_dimension(df, selection, "state_name", avg_yield())
    return rank_all(grouped, "avg_yield", "state_name").select("rank", "state_name", "avg_yield")


YIELD_BY_STATE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, state_name ASC NULLS LAST) AS INTEGER) AS rank,
       state_name, v AS avg_yield
FROM (SELECT state_name, round(avg(yield_kg_per_ha) * 10) / 10 AS v FROM crop_data GROUP BY state_name)
"""


def area_by_state(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Every state of the selection by total area, largest first."""
    grouped = _by_dimension(df, selection, "state_name", total_area())
    return rank_all(grouped, "total_area", "state_name").select("rank", "state_name", "total_area")


AREA_BY_STATE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, state_name ASC NULLS LAST) AS INTEGER) AS rank,
       state_name, v AS total_area
FROM (SELECT state_name, round(sum(area_ha)) AS v FROM crop_data GROUP BY state_name)
"""


def area_by_crop(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Every crop of the selection by absolute total area, largest first, labelled."""
    grouped = _by_dimension(df, selection, "crop", total_area())
    return rank_all(grouped, "total_area", "crop").select(
        "rank", "crop", capitalize_first("crop").alias("label"), "total_area")


AREA_BY_CROP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, crop ASC NULLS LAST) AS INTEGER) AS rank,
       crop, upper(crop[1]) || lower(crop[2:]) AS label, v AS total_area
FROM (SELECT crop, round(sum(area_ha)) AS v FROM crop_data GROUP BY crop)
"""


def ph_distribution(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Record count at each exact pH value, ascending; no binning."""
    return (filter_selection(df, selection).groupBy("ph").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("ph").asc_nulls_first()))


PH_DISTRIBUTION_SQL = "SELECT ph, count(*) AS n FROM crop_data GROUP BY ph"


def crop_summary(df: DataFrame, crops: Iterable[str] | str | None = None) -> DataFrame:
    """Per-crop comparison profile over all records; no selection applies.

    ``crops`` is lower-cased; empty means every (non-null) crop. A requested
    crop that does not occur gives no row.
    """
    wanted = [c.lower() for c in split_values(crops)]
    rows = df.where(F.col("crop").isin(wanted)) if wanted else df.where(F.col("crop").isNotNull())
    return rows.groupBy("crop").agg(
        avg_yield(),
        avg_r("temperature_c", 1, "avg_temperature"),
        avg_r("humidity_pct", 1, "avg_humidity"),
        avg_r("rainfall_mm", 0, "avg_rainfall"),
        avg_r("ph", 2, "avg_ph"),
        avg_r("n_req_kg_per_ha", 2, "avg_n"),
        avg_r("p_req_kg_per_ha", 2, "avg_p"),
        avg_r("k_req_kg_per_ha", 2, "avg_k"),
        F.count(F.lit(1)).alias("record_count"),
    ).select("crop", capitalize_first("crop").alias("label"), "avg_yield", "avg_temperature",
             "avg_humidity", "avg_rainfall", "avg_ph", "avg_n", "avg_p", "avg_k", "record_count")


CROP_SUMMARY_SQL = """
SELECT crop, upper(crop[1]) || lower(crop[2:]) AS label,
       round(avg(yield_kg_per_ha) * 10) / 10 AS avg_yield,
       round(avg(temperature_c) * 10) / 10 AS avg_temperature,
       round(avg(humidity_pct) * 10) / 10 AS avg_humidity,
       round(avg(rainfall_mm)) AS avg_rainfall,
       round(avg(ph) * 100) / 100 AS avg_ph,
       round(avg(n_req_kg_per_ha) * 100) / 100 AS avg_n,
       round(avg(p_req_kg_per_ha) * 100) / 100 AS avg_p,
       round(avg(k_req_kg_per_ha) * 100) / 100 AS avg_k,
       count(*) AS record_count
FROM crop_data WHERE crop IS NOT NULL GROUP BY crop
"""


def yield_by_state_crop(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Mean yield of every (state, crop) pair in the selection."""
    return (filter_selection(df, selection).groupBy("state_name", "crop")
            .agg(avg_yield(), F.avg("yield_kg_per_ha").alias("raw_avg_yield"),
                 F.count(F.lit(1)).alias("record_count")))


YIELD_BY_STATE_CROP_SQL = """
SELECT state_name, crop, round(avg(yield_kg_per_ha) * 10) / 10 AS avg_yield,
       avg(yield_kg_per_ha) AS raw_avg_yield, count(*) AS record_count
FROM crop_data GROUP BY state_name, crop
"""


def _numbered(values: DataFrame, order) -> DataFrame:
    return values.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def dimension_values(df: DataFrame, q: str = "") -> DataFrame:
    """Distinct years (descending), crops and states (ascending) for the filters.

    A non-empty ``q`` keeps values whose lower-cased text contains it,
    lower-cased; positions are renumbered without gaps.
    """
    needle = F.lower(F.lit(q or ""))

    def keep(text):
        return text.isNotNull() if not q else text.isNotNull() & (F.instr(F.lower(text), needle) > 0)

    years = (df.select(F.col("year")).distinct()
             .where(keep(F.col("year").cast("string"))))
    years = _numbered(years, [F.col("year").desc()]).select(
        F.lit("year").alias("dimension"), F.col("year").cast("string").alias("value"), "position")
    parts = [years]
    for dim, column in (("crop", "crop"), ("state", "state_name")):
        vals = df.select(F.col(column).alias("value")).distinct().where(keep(F.col("value")))
        parts.append(_numbered(vals, [F.col("value").asc()]).select(
            F.lit(dim).alias("dimension"), "value", "position"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


DIMENSION_VALUES_SQL = """
SELECT 'year' AS dimension, CAST(year AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT year FROM crop_data WHERE year IS NOT NULL)
UNION ALL
SELECT 'crop', crop, CAST(row_number() OVER (ORDER BY crop) AS INTEGER)
FROM (SELECT DISTINCT crop FROM crop_data WHERE crop IS NOT NULL)
UNION ALL
SELECT 'state', state_name, CAST(row_number() OVER (ORDER BY state_name) AS INTEGER)
FROM (SELECT DISTINCT state_name FROM crop_data WHERE state_name IS NOT NULL)
"""


def districts_for_states(df: DataFrame, states: Iterable[str] | str | None = None) -> DataFrame:
    """Sorted distinct district names, optionally within a list of states."""
    wanted = split_values(states)
    rows = df.where(F.col("state_name").isin(wanted)) if wanted else df
    names = rows.select("dist_name").where(F.col("dist_name").isNotNull()).distinct()
    return _numbered(names, [F.col("dist_name").asc()])


DISTRICTS_FOR_STATES_SQL = """
SELECT dist_name, CAST(row_number() OVER (ORDER BY dist_name) AS INTEGER) AS position
FROM (SELECT DISTINCT dist_name FROM crop_data WHERE dist_name IS NOT NULL)
"""


def search_dimensions(df: DataFrame, q: str, k: int = 5) -> DataFrame:
    """Literal, case-insensitive search of crop, state and district names.

    Up to ``k`` matches of each kind; a trimmed ``q`` under 2 characters
    gives no rows. Each kind is a distinct + take-ordered plan over the
    matching names only.
    """
    q = (q or "").strip()
    schema = "kind string, rank int, label string, value string, state string"
    if len(q) < 2:
        return literal_frame(df.sparkSession, [], schema)
    needle = F.lower(F.lit(q))

    def hits(column):
        return F.col(column).isNotNull() & (F.instr(F.lower(F.col(column)), needle) > 0)

    def numbered(frame, order):
        best = frame.orderBy(*order).limit(k)
        return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))

    crops = numbered(df.where(hits("crop")).select("crop").distinct(), [F.col("crop").asc()]).select(
        F.lit("crop").alias("kind"), "rank", capitalize_first("crop").alias("label"),
        F.col("crop").alias("value"), F.lit(None).cast("string").alias("state"))
    states = numbered(df.where(hits("state_name")).select("state_name").distinct(),
                      [F.col("state_name").asc()]).select(
        F.lit("state").alias("kind"), "rank", F.col("state_name").alias("label"),
        F.col("state_name").alias("value"), F.lit(None).cast("string").alias("state"))
    order = [F.col("dist_name").asc(), F.col("state_name").asc_nulls_last()]
    districts = numbered(df.where(hits("dist_name")).select("dist_name", "state_name").distinct(),
                         order).select(
        F.lit("district").alias("kind"), "rank",
        F.concat(F.col("dist_name"), F.lit(" ("), F.col("state_name"), F.lit(")")).alias("label"),
        F.col("dist_name").alias("value"), F.col("state_name").alias("state"))
    return crops.unionByName(states).unionByName(districts)


def search_dimensions_sql(q: str, k: int = 5) -> str:
    """Reference SQL for :func:`search_dimensions` with a fixed search text."""
    lit = (q or "").strip().lower().replace("'", "''")
    if len((q or "").strip()) < 2:
        return ("SELECT CAST(NULL AS VARCHAR) AS kind, CAST(NULL AS INTEGER) AS rank, "
                "CAST(NULL AS VARCHAR) AS label, CAST(NULL AS VARCHAR) AS value, "
                "CAST(NULL AS VARCHAR) AS state WHERE false")
    return f"""
SELECT * FROM (
SELECT 'crop' AS kind, CAST(row_number() OVER (ORDER BY crop) AS INTEGER) AS rank,
       upper(crop[1]) || lower(crop[2:]) AS label, crop AS value, CAST(NULL AS VARCHAR) AS state
FROM (SELECT DISTINCT crop FROM crop_data WHERE instr(lower(crop), '{lit}') > 0))
WHERE rank <= {k}
UNION ALL
SELECT * FROM (
SELECT 'state', CAST(row_number() OVER (ORDER BY state_name) AS INTEGER) AS rank,
       state_name, state_name, CAST(NULL AS VARCHAR)
FROM (SELECT DISTINCT state_name FROM crop_data WHERE instr(lower(state_name), '{lit}') > 0))
WHERE rank <= {k}
UNION ALL
SELECT * FROM (
SELECT 'district', CAST(row_number() OVER (ORDER BY dist_name, state_name NULLS LAST) AS INTEGER) AS rank,
       dist_name || ' (' || state_name || ')', dist_name, state_name
FROM (SELECT DISTINCT dist_name, state_name FROM crop_data WHERE instr(lower(dist_name), '{lit}') > 0))
WHERE rank <= {k}
"""
