"""Many dashboards and reports in one run over the crop records.

``dashboard_cells`` stores the sums that every panel can be rolled up from,
``state_dashboards`` publishes the drill-down panels of all states, and
``report_batch`` fills every requested report for its own selection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilens.functions import capitalize_first, round_half_away
from agrilens.operators.lookups import NUTRIENT_AXES
from agrilens.operators.measures import avg_r, avg_yield, ranking_order, top_k_per_group, total_area
from agrilens.schema import DIMENSIONS
from agrilens.session import ensure_checkpoint_dir, written

CELL_KEYS = ["year", "state_name", "dist_name", "crop"]
CLIMATE = ["yield_kg_per_ha", "rainfall_mm", "temperature_c"]
BOUNDED = ["humidity_pct", "ph", "n_req_kg_per_ha", "p_req_kg_per_ha", "k_req_kg_per_ha"]


def dashboard_cells(df: DataFrame) -> DataFrame:
    """Unrounded sums, counts and bounds per year, state, district and crop; nulls are values of their own."""
    aggs = [F.count(F.lit(1)).alias("record_count"), F.sum("area_ha").alias("total_area")]
    for m in [*CLIMATE, *BOUNDED]:
        aggs += [F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_count")]
    for m in BOUNDED:
        aggs += [F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
    return df.groupBy(*CELL_KEYS).agg(*aggs)


def merge_cells(cells: DataFrame) -> DataFrame:
    """One cell per year, state, district and crop from several, as if made from all their records."""
    merged = {"_min": F.min, "_max": F.max}
    values = [c for c in cells.columns if c not in CELL_KEYS]
    return cells.groupBy(*CELL_KEYS).agg(*[merged.get(c[-4:], F.sum)(c).alias(c) for c in values])


DASHBOARD_CELLS_SQL = f"""
SELECT {", ".join(CELL_KEYS)}, count(*) AS record_count, sum(area_ha) AS total_area,
       {", ".join(f"sum({m}) AS {m}_sum, count({m}) AS {m}_count" for m in [*CLIMATE, *BOUNDED])},
       {", ".join(f"min({m}) AS {m}_min, max({m}) AS {m}_max" for m in BOUNDED)}
FROM crop_data GROUP BY ALL
"""


# Dashboards of all states ---------------------------------------------------------

def _panel(df: DataFrame, panel: str, entry: Column | None, x: Column | None, value: str) -> DataFrame:
    null = F.lit(None)
    return df.select("state_name", F.lit(panel).alias("panel"),
                     (null if entry is None else entry).cast("string").alias("entry"),
                     (null if x is None else x).cast("double").alias("x"), F.col(value).cast("double").alias("value"))


def _entries(df: DataFrame, panel: str, columns: dict[str, str]) -> DataFrame:
    """One row per (entry name, column) of a table with one row per state."""
    pairs = F.array(*[F.struct(F.lit(name).alias("entry"), F.col(c).cast("double").alias("value"))
                      for name, c in columns.items()])
    return _panel(df.select("state_name", F.inline(pairs)), panel, F.col("entry"), None, "value")


def state_dashboards(df: DataFrame, k_districts: int = 10) -> DataFrame:
    """Every dashboard panel of every named state, as (state_name, panel, entry, x, value).

    Each panel is one aggregate over all states at once. Nutrient scores are
    scaled against the whole table, records without a state included.
    """
    rows = df.where(F.col("state_name").isNotNull())
    years = rows.groupBy("state_name", "year").agg(avg_yield(), total_area(), F.avg("yield_kg_per_ha").alias("mean"))
    crops = rows.groupBy("state_name", "crop").agg(avg_yield(), total_area())
    soil = rows.groupBy("state_name", "ph").agg(F.count(F.lit(1)).alias("n"))
    districts = top_k_per_group(rows.groupBy("state_name", "dist_name").agg(avg_yield()),
                                "state_name", "avg_yield", "dist_name", k_districts)

    latest = F.slice(F.sort_array(F.collect_list(F.struct("year", "mean")), asc=False), 1, 2)
    pair = years.where(F.col("year").isNotNull()).groupBy("state_name").agg(latest.alias("p"))
    now, before = F.get("p", F.lit(0))["mean"], F.get("p", F.lit(1))["mean"]
    change = pair.select("state_name", round_half_away(F.try_divide(now - before, before) * F.lit(100.0), 1)
                         .alias("yield_delta_pct"))
    figures = ["avg_yield", "state_count", "district_count", "avg_rainfall", "avg_ph", "total_area", "avg_temp",
               "record_count", "yield_delta_pct"]
    means = [F.avg(c).alias(f"mean_{c}") for _, c in NUTRIENT_AXES]
    states = rows.groupBy("state_name").agg(
        avg_yield(), F.lit(1).alias("state_count"), F.count_distinct("dist_name").alias("district_count"),
        avg_r("rainfall_mm", 0, "avg_rainfall"), avg_r("ph", 2, "avg_ph"), total_area(),
        avg_r("temperature_c", 1, "avg_temp"), F.count(F.lit(1)).alias("record_count"), *means)
    bounds = df.agg(F.struct(*[f(c).alias(f"{n}_{c}") for _, c in NUTRIENT_AXES
                               for n, f in (("lo", F.min), ("hi", F.max))]).alias("b")).scalar()
    states = states.join(change, "state_name", "left").withColumn("b", bounds)
    for axis, c in NUTRIENT_AXES:
        lo, hi = F.col("b")[f"lo_{c}"], F.col("b")[f"hi_{c}"]
        score = F.when(hi != lo, (F.col(f"mean_{c}") - lo) / (hi - lo) * F.lit(100.0))
        states = states.withColumn(f"score_{axis}", F.coalesce(round_half_away(score, 1), F.lit(0.0)))

    panels = [
        _panel(years, "yield_trend", None, F.col("year"), "avg_yield"),
        _panel(years, "area_trend", None, F.col("year"), "total_area"),
        _panel(soil, "ph_distribution", None, F.col("ph"), "n"),
        _panel(crops, "yield_by_crop", F.col("crop"), None, "avg_yield"),
        _panel(crops, "area_by_crop", F.col("crop"), None, "total_area"),
        _panel(districts, "top_districts", F.col("dist_name"), None, "avg_yield"),
        _entries(states, "nutrient_profile", {axis: f"score_{axis}" for axis, _ in NUTRIENT_AXES}),
        _entries(states, "kpis", {name: name for name in figures}),
    ]
    return reduce(DataFrame.unionByName, panels)


# Requested reports ----------------------------------------------------------------

REPORT_MEASURES = {"y": "yield_kg_per_ha", "r": "rainfall_mm", "p": "ph"}
FINEST_FIRST = ("district", "state", "crop", "year")
NO_SUCH_YEAR = 1 << 40  # stands for years too long for a number: a filter that nothing matches


def _items(text: str) -> Column:
    """A comma list's distinct items, trimmed and sorted, without blanks and 'all'."""
    trimmed = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), ","),
                          lambda v: F.regexp_replace(v, r"^\s+|\s+$", ""))
    return F.array_sort(F.array_distinct(F.filter(trimmed, lambda v: (v != "") & (F.lower(v) != "all"))))


def read_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's lists; ``bad_year`` marks years that aren't whole numbers in digits.

    ``selection`` is a text that equal selections share.
    """
    lists = requests.select("report_id", *[_items(d).alias(d) for d in DIMENSIONS])
    bad = F.exists("year", lambda v: ~v.rlike(r"^[0-9]+$"))
    years = F.transform("year", lambda v: F.coalesce(v.try_cast("bigint"), F.lit(NO_SUCH_YEAR)))
    lists = lists.withColumn("bad_year", bad).withColumns({
        "year": F.array_sort(F.array_distinct(years)),
        "crop": F.array_sort(F.array_distinct(F.transform("crop", F.lower)))})
    return lists.withColumn("selection", F.to_json(F.struct(*DIMENSIONS))).distinct()


def _add_up(df: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(c).alias(c) for m in REPORT_MEASURES for c in (f"s{m}", f"c{m}")]
    return df.groupBy(*keys).agg(F.sum("n").alias("n"), *sums)


def _mean(measure: str, digits: int) -> Column:
    return round_half_away(F.try_divide(F.col(f"s{measure}"), F.col(f"c{measure}")), digits)


def selected_cells(selections: DataFrame, df: DataFrame) -> DataFrame:
    """Sums per selection, crop and state.

    Selections that filter the same dimensions are joined together with the
    records rolled up to those dimensions. There are at most 16 such sets, but
    every rollup keeps crop and state, so they share four rollups. The
    join goes by the finest dimension's listed values and checks the other
    lists on the way, so a selection takes as many rows as that one list has
    items, and none is compared with every record.
    """
    records = df.groupBy(*DIMENSIONS.values()).agg(F.count(F.lit(1)).alias("n"), *[
        c for m, name in REPORT_MEASURES.items() for c in (F.sum(name).alias(f"s{m}"), F.count(name).alias(f"c{m}"))])
    records = records.checkpoint()
    filtered = F.array_compact(F.array(*[F.when(F.size(d) > 0, F.lit(d)) for d in DIMENSIONS]))
    selections = selections.withColumn("filtered", filtered)
    parts, rollups = [], {tuple(DIMENSIONS.values()): records}
    for filters, example in selections.groupBy("filtered").agg(F.min("selection")).collect():
        keys = tuple(c for d, c in DIMENSIONS.items() if d in (*filters, "crop", "state"))
        if keys not in rollups:
            rollups[keys] = _add_up(records, *keys).checkpoint()
        cells = rollups[keys]
        if not filters:  # one selection: everything
            parts.append(cells.withColumn("selection", F.lit(example)))
            continue
        wanted = selections.where(F.col("filtered") == F.array(*map(F.lit, filters)))
        finest = next(d for d in FINEST_FIRST if d in filters)
        wanted = wanted.select("selection", F.explode(finest).alias("want"), *[F.col(d).alias(f"any_{d}") for d in filters])
        match = reduce(Column.__and__, [F.array_contains(f"any_{d}", F.col(DIMENSIONS[d])) for d in filters if d != finest],
                       F.col("want") == F.col(DIMENSIONS[finest]))
        parts.append(_add_up(cells.join(wanted, match), "selection", "crop", "state_name"))
    if not parts:
        return _add_up(records.withColumn("selection", F.lit("")).where("false"), "selection", "crop", "state_name")
    return reduce(DataFrame.unionByName, parts)


def report_batch(requests: DataFrame, df: DataFrame, k_states: int = 5) -> DataFrame:
    """The summary report of every request's own selection, as (report_id, section, rank, label, value).

    A request with an unreadable year gives one 'error' row and leaves the
    others alone. Equal selections are worked out once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    asked = read_requests(requests).checkpoint()
    good = asked.where(~F.col("bad_year"))
    selections = written(good.select("selection", *DIMENSIONS).distinct(), "selections")  # joins are planned by their true size
    cells = selected_cells(selections, df).checkpoint()

    totals = _add_up(cells, "selection").join(
        cells.groupBy("selection").agg(F.count_distinct("state_name").alias("states")), "selection")
    totals = selections.select("selection").join(totals, "selection", "left")
    figures = [("records", F.coalesce("n", F.lit(0))), ("avg_yield", _mean("y", 1)),
               ("states", F.coalesce("states", F.lit(0))), ("avg_rainfall", _mean("r", 0)), ("avg_ph", _mean("p", 2))]
    kpi = totals.select("selection", F.lit("kpi").alias("section"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("rank"), F.lit(name).alias("label"), value.cast("double").alias("value"))
        for i, (name, value) in enumerate(figures, 1)])))
    crops = _add_up(cells, "selection", "crop").withColumn("value", _mean("y", 1))
    order = Window.partitionBy("selection").orderBy(*ranking_order("value", "crop"))
    crops = crops.select("selection", F.lit("crops").alias("section"), F.row_number().over(order).alias("rank"),
                         capitalize_first("crop").alias("label"), "value")
    states = top_k_per_group(_add_up(cells, "selection", "state_name").withColumn("value", _mean("y", 1)),
                             "selection", "value", "state_name", k_states)
    states = states.select("selection", F.lit("states").alias("section"), "rank",
                           F.col("state_name").alias("label"), "value")

    columns = ["report_id", "section", "rank", "label", "value"]
    filled = good.select("report_id", "selection").join(kpi.unionByName(crops).unionByName(states), "selection")
    refused = asked.where("bad_year").select(
        "report_id", F.lit("error").alias("section"), F.lit(1).alias("rank"), F.lit("year").alias("label"),
        F.lit(None).cast("double").alias("value"))
    return filled.select(*columns).unionByName(refused)
