"""The dashboard refresh: every panel of one selection from one shared pass.

The crop table is read once and rolled up into cells of
(year, state, district, crop) carrying sums, counts and bounds. The cells
are written to the shared folder (``DataFrame.checkpoint``), which cuts
the lineage and lets every panel read a table whose size is bounded by the
number of dimension combinations rather than by the number of records.
Each panel then applies its own filter, with the per-panel exclusions of
the dashboard: rankings of states ignore the state list, the district
ranking ignores the district list, the crop area chart ignores the crop
list and the state map ignores the state list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilens.functions import capitalize_first, district_label, round_half_away
from agrilens.operators.aggregates import ph_distribution
from agrilens.operators.display import SCATTER_MEASURES, sample_rows
from agrilens.operators.lookups import NUTRIENT_AXES
from agrilens.operators.measures import rank_all, top_k
from agrilens.operators.rankings import match_cells
from agrilens.operators.selection import Selection, as_selection
from agrilens.plans.reports import insights_from
from agrilens.session import ensure_checkpoint_dir

# Measures carried by every cell: (name, column).
CELL_MEASURES = [
    ("y", "yield_kg_per_ha"), ("r", "rainfall_mm"), ("p", "ph"), ("t", "temperature_c"),
    ("h", "humidity_pct"), ("n", "n_req_kg_per_ha"), ("pp", "p_req_kg_per_ha"), ("k", "k_req_kg_per_ha"),
]

PANEL_COLUMNS = ["panel", "position", "label", "detail", "value"]


def dashboard_cells(df: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Roll the records up to (year, state, district, crop) cells: sums, counts, bounds."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.sum("area_ha").alias("area")]
    for name, column in CELL_MEASURES:
        aggs += [F.sum(column).alias(f"s_{name}"), F.count(column).alias(f"c_{name}")]
    for _, column in NUTRIENT_AXES:
        aggs += [F.min(column).alias(f"lo_{column}"), F.max(column).alias(f"hi_{column}")]
    cells = df.groupBy("year", "state_name", "dist_name", "crop").agg(*aggs)
    if checkpoint:
        ensure_checkpoint_dir(df.sparkSession)
        cells = cells.checkpoint(eager=True)
    return cells


def _mean(name: str, digits: int):
    return round_half_away(F.try_divide(F.sum(f"s_{name}"), F.sum(f"c_{name}")), digits)


def _mean_of(s: str, c: str, digits: int):
    return round_half_away(F.try_divide(F.col(s), F.col(c)), digits)


def _in(frame: DataFrame, column: str, values: tuple) -> DataFrame:
    """Groups whose key is in the selection list (all groups for an empty list)."""
    return frame.where(F.col(column).isin(list(values))) if values else frame


def _where(cells: DataFrame, sel: Selection) -> DataFrame:
    cond = sel.predicate()
    return cells if cond is None else cells.where(cond)


def kpis_from_cells(cells: DataFrame, sel: Selection) -> DataFrame:
    """The KPI row of a selection, computed from cells (same columns as ``kpis``)."""
    chosen = _where(cells, sel)
    yearly = (chosen.where(F.col("year").isNotNull()).groupBy("year")
              .agg(F.try_divide(F.sum("s_y"), F.sum("c_y")).alias("m")))
    pair = yearly.agg(F.slice(F.sort_array(F.collect_list(F.struct("year", "m")), asc=False), 1, 2).alias("p"))
    latest, prev = F.get(F.col("p"), 0)["m"], F.get(F.col("p"), 1)["m"]
    delta = pair.select(round_half_away(F.try_divide(latest - prev, prev) * F.lit(100.0), 1)).scalar()
    return chosen.agg(
        _mean("y", 1).alias("avg_yield"),
        F.count_distinct("state_name").alias("state_count"),
        F.count_distinct("dist_name").alias("district_count"),
        _mean("r", 0).alias("avg_rainfall"), _mean("p", 2).alias("avg_ph"),
        round_half_away(F.sum("area"), 0).alias("total_area"), _mean("t", 1).alias("avg_temp"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("record_count"),
    ).withColumn("yield_delta_pct", delta)


def _panel(frame: DataFrame, panel: str, position, label, detail, value) -> DataFrame:
    return frame.select(F.lit(panel).alias("panel"), position.cast("int").alias("position"),
                        label.cast("string").alias("label"), detail.cast("string").alias("detail"),
                        value.cast("double").alias("value"))


def _figures(frame: DataFrame, panels: dict[str, str], position, label, detail) -> DataFrame:
    """Several figures of the same rows, each as a panel of its own."""
    values = F.array(*[F.struct(F.lit(panel).alias("panel"), F.col(column).cast("double").alias("value"))
                       for panel, column in panels.items()])
    return frame.select(position.cast("int").alias("position"), label.cast("string").alias("label"),
                        detail.cast("string").alias("detail"), F.inline(values)).select(*PANEL_COLUMNS)


def dashboard_panels(df: DataFrame, selection: Selection | dict | None = None, seed: int = 42,
                     checkpoint: bool = True) -> dict[str, DataFrame]:
    """Every panel of the dashboard for one selection, keyed by panel name."""
    sel = as_selection(selection)
    cells = dashboard_cells(df, checkpoint)
    chosen = _where(cells, sel)
    no_state, no_district, no_crop = sel.without("state"), sel.without("district"), sel.without("crop")
    panels: dict[str, DataFrame] = {}
    kpi = kpis_from_cells(cells, sel)
    panels["kpis"] = kpi
    # A state or crop filter keeps or drops whole groups of its own key, so each
    # family of panels reads one aggregate: groups outside the list are the
    # extra rows a panel that ignores that filter shows.
    crop_level = _where(cells, no_crop).groupBy("crop").agg(
        F.sum("s_y").alias("s_y"), F.sum("c_y").alias("c_y"), F.sum("area").alias("area"))
    crops = rank_all(_in(crop_level, "crop", sel.crop).select(
        "crop", _mean_of("s_y", "c_y", 1).alias("avg_yield")), "avg_yield", "crop") \
        .select("rank", "crop", capitalize_first("crop").alias("label"), "avg_yield")
    panels["yield_by_crop"] = crops
    panels["area_by_crop"] = rank_all(crop_level.select("crop", round_half_away("area", 0).alias("total_area")),
                                      "total_area", "crop")
    panels["insights"] = insights_from(kpi, crops)
    years = chosen.groupBy("year").agg(_mean("y", 1).alias("avg_yield"),
                                       round_half_away(F.sum("area"), 0).alias("total_area"))
    panels["yield_trend"] = years.select("year", "avg_yield")
    panels["area_trend"] = years.select("year", "total_area")
    state_level = _where(cells, no_state).groupBy("state_name").agg(
        F.sum("s_y").alias("s_y"), F.sum("c_y").alias("c_y"), F.sum("area").alias("area"))
    state_yield = state_level.select("state_name", _mean_of("s_y", "c_y", 1).alias("avg_yield"))
    panels["top_states"] = top_k(state_yield, "avg_yield", "state_name", 10)
    panels["yield_by_state"] = rank_all(state_yield, "avg_yield", "state_name")
    panels["area_by_state"] = rank_all(
        _in(state_level, "state_name", sel.state).select("state_name", round_half_away("area", 0).alias("total_area")),
        "total_area", "state_name")
    panels["top_districts"] = top_k(
        _where(cells, no_district).groupBy("dist_name").agg(_mean("y", 1).alias("avg_yield"),
                                                            F.min("state_name").alias("state_name")),
        "avg_yield", "dist_name", 10)
    # State map: per-state figures and best crop, the state list ignored.
    per_cell = _where(cells, no_state).groupBy("state_name", "crop").agg(
        *[F.sum(c).alias(c) for c in ("s_y", "c_y", "s_r", "c_r", "s_p", "c_p", "rows")])
    cell_yield = round_half_away(F.try_divide(F.col("s_y"), F.col("c_y")), 1)
    key = F.struct(cell_yield.isNull(), -cell_yield, F.col("crop").isNull(), F.col("crop"))
    panels["state_map"] = per_cell.groupBy("state_name").agg(
        _mean("y", 1).alias("avg_yield"), _mean("r", 0).alias("avg_rainfall"), _mean("p", 2).alias("avg_ph"),
        F.sum("rows").alias("record_count"), capitalize_first(F.min_by("crop", key)).alias("top_crop"))
    # Heatmap: top 12 states by unrounded mean against every crop of the table.
    states = _in(state_level, "state_name", sel.state).select(
        "state_name", F.try_divide(F.col("s_y"), F.col("c_y")).alias("raw"))
    top12 = top_k(states, "raw", "state_name", 12, rank="state_rank")
    all_crops = (cells.where(F.col("crop").isNotNull()).select("crop").distinct()
                 .agg(F.sort_array(F.collect_list("crop")).alias("c")).select("c").scalar())
    grid = top12.select("state_rank", "state_name", F.explode(all_crops).alias("crop"))
    values = _in(per_cell, "state_name", sel.state).select("state_name", "crop",
                                                           _mean_of("s_y", "c_y", 1).alias("value"))
    heat = match_cells(grid, values)
    w = Window.partitionBy("crop")
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    panels["heatmap"] = heat.select("state_rank", "state_name", "crop", "value", F.when(
        F.col("value").isNotNull() & (hi > lo),
        round_half_away((F.col("value") - lo) / (hi - lo) * F.lit(100.0), 1)).otherwise(F.lit(0.0)).alias("intensity"))
    panels["ph_distribution"] = ph_distribution(df, sel)
    # Nutrient radar: selected means scaled against the unfiltered bounds.
    bounds = cells.agg(*[x for _, c in NUTRIENT_AXES for x in (F.min(f"lo_{c}").alias(f"lo_{c}"),
                                                                F.max(f"hi_{c}").alias(f"hi_{c}"))])
    sums = {"n_req_kg_per_ha": "n", "p_req_kg_per_ha": "pp", "k_req_kg_per_ha": "k", "ph": "p", "humidity_pct": "h"}
    means = chosen.agg(*[F.try_divide(F.sum(f"s_{sums[c]}"), F.sum(f"c_{sums[c]}")).alias(f"m_{c}")
                         for _, c in NUTRIENT_AXES])
    b = bounds.select(F.struct(*bounds.columns)).scalar()
    with_bounds = means.select("*", b.alias("_b"))
    panels["nutrients"] = with_bounds.select(F.inline(F.array(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(label).alias("axis"),
        F.coalesce(round_half_away(F.when(
            F.col("_b")[f"hi_{c}"] != F.col("_b")[f"lo_{c}"],
            (F.col(f"m_{c}") - F.col("_b")[f"lo_{c}"]) / (F.col("_b")[f"hi_{c}"] - F.col("_b")[f"lo_{c}"])
            * F.lit(100.0)), 1), F.lit(0.0)).alias("score"))
        for i, (label, c) in enumerate(NUTRIENT_AXES)])))
    # The three scatter charts plot the same sampled rows (the draw depends
    # only on the seed and the row id), so one sample carries all measures.
    sample = sample_rows(df, sel, [*SCATTER_MEASURES, "yield_kg_per_ha"], 400, seed)
    panels["scatter"] = sample
    for x in SCATTER_MEASURES:
        panels[f"scatter_{x}"] = sample.select("id", F.col(x).alias("x"), F.col("yield_kg_per_ha").alias("y"))
    return panels


def dashboard_refresh(df: DataFrame, selection: Selection | dict | None = None, seed: int = 42,
                      checkpoint: bool = True) -> DataFrame:
    """Every panel flattened into one tidy table (panel, position, label, detail, value)."""
    p = dashboard_panels(df, selection, seed, checkpoint)
    k = p["kpis"]
    kpi_cols = ["avg_yield", "state_count", "district_count", "avg_rainfall", "avg_ph", "total_area", "avg_temp",
                "record_count", "yield_delta_pct"]
    parts = [
        k.select(F.inline(F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("label"),
                                             F.col(c).cast("double").alias("value"))
                                    for i, c in enumerate(kpi_cols)])))
        .transform(lambda f: _panel(f, "kpis", F.col("position"), F.col("label"), F.lit(None), F.col("value"))),
        _panel(p["insights"], "insights", F.col("position"), F.col("kind"), F.col("sentence"), F.col("value")),
        _panel(p["yield_by_crop"], "yield_by_crop", F.col("rank"), F.col("label"), F.col("crop"), F.col("avg_yield")),
        _panel(p["yield_trend"], "yield_trend", F.col("year"), F.col("year"), F.lit(None), F.col("avg_yield")),
        _panel(p["area_trend"], "area_trend", F.col("year"), F.col("year"), F.lit(None), F.col("total_area")),
        _panel(p["top_states"], "top_states", F.col("rank"), F.col("state_name"), F.lit(None), F.col("avg_yield")),
        _panel(p["yield_by_state"], "yield_by_state", F.col("rank"), F.col("state_name"), F.lit(None),
               F.col("avg_yield")),
        _panel(p["area_by_state"], "area_by_state", F.col("rank"), F.col("state_name"), F.lit(None),
               F.col("total_area")),
        _panel(p["area_by_crop"], "area_by_crop", F.col("rank"), capitalize_first("crop"), F.col("crop"),
               F.col("total_area")),
        _panel(p["top_districts"], "top_districts", F.col("rank"), district_label("dist_name", "state_name"),
               F.col("dist_name"), F.col("avg_yield")),
        _panel(p["ph_distribution"], "ph_distribution", F.lit(None), F.col("ph"), F.lit(None), F.col("n")),
        _figures(p["state_map"], {"state_map": "avg_yield", "state_map_rainfall": "avg_rainfall",
                                  "state_map_ph": "avg_ph", "state_map_records": "record_count"},
                 F.lit(None), F.col("state_name"), F.col("top_crop")),
        _figures(p["heatmap"], {"heatmap": "intensity", "heatmap_yield": "value"},
                 F.col("state_rank"), F.col("state_name"), F.col("crop")),
        _panel(p["nutrients"], "nutrients", F.col("position"), F.col("axis"), F.lit(None), F.col("score")),
    ]
    scatter = p["scatter"].select("id", "yield_kg_per_ha", F.inline(F.array(*[
        F.struct(F.lit(f"scatter_{x}").alias("panel"), F.col(x).alias("x")) for x in SCATTER_MEASURES])))
    parts.append(scatter.select(F.col("panel"), F.lit(None).cast("int").alias("position"),
                                F.col("id").cast("string").alias("label"), F.col("x").cast("string").alias("detail"),
                                F.col("yield_kg_per_ha").cast("double").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*PANEL_COLUMNS)
