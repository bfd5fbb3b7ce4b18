"""Reports, the dashboard refresh, the scatter sample and the map coverage."""

import json

import pytest
from pyspark.sql import functions as F

from agrilens.operators import aggregates as agg
from agrilens.operators import lookups as lk
from agrilens.operators import rankings as rk
from agrilens.operators.display import scatter_sample
from agrilens.operators.selection import Selection
from agrilens.plans import dashboard as db
from agrilens.plans import reports as rp
from agrilens.session import read_table


@pytest.fixture(scope="module")
def crops(spark, sf001):
    return read_table(spark, sf001, "crop_data")


def test_insight_lines(spark):
    rows = [(1, 2010, "Punjab", "Ludhiana", "rice", 100.0, 3000.0, 1200.0, 25.0, 5.5),
            (2, 2013, "Punjab", "Ludhiana", "rice", 100.0, 3300.0, 1000.0, 27.0, 5.7)]
    df = spark.createDataFrame(rows, "id long, year int, state_name string, dist_name string, crop string, "
                                     "area_ha double, yield_kg_per_ha double, rainfall_mm double, "
                                     "temperature_c double, ph double")
    lines = {r.kind: r for r in rp.filtered_insights(df).collect()}
    assert [lines[k].position for k in ("leading_crop", "momentum", "area", "climate", "ph")] == [1, 2, 3, 4, 5]
    assert (lines["leading_crop"].label, lines["leading_crop"].value) == ("Rice", 3150.0)
    assert (lines["momentum"].label, lines["momentum"].value) == ("up", 10.0)
    assert (lines["area"].value, lines["area"].value2, lines["area"].value3) == (200.0, 1.0, 1.0)
    assert (lines["ph"].label, lines["ph"].value) == ("acidic", 5.6)
    none = rp.filtered_insights(df, Selection.of(crop="wheat")).collect()
    assert none == []


def test_chart_series_document(spark, crops, scratch):
    doc = json.loads(rp.chart_series(crops).first().payload)
    trend = {r.year: r.avg_yield for r in agg.yield_trend(crops).collect()}
    assert doc["labels"][0] is None or doc["labels"] == sorted(doc["labels"])
    assert dict(zip(doc["labels"], doc["data"])) == trend
    empty = json.loads(rp.chart_series(crops, Selection.of(crop="no such crop")).first().payload)
    assert empty == {"labels": [], "data": []}
    rp.write_chart_series(rp.chart_series(crops), f"{scratch}/doc")
    written = spark.read.text(f"{scratch}/doc").collect()
    assert len(written) == 1 and json.loads(written[0][0]) == doc


def test_dashboard_agrees_with_operators(crops):
    sel = Selection.of(crop="rice, wheat", state="Varna Pradesh, Kesaria")
    panels = db.dashboard_panels(crops, sel)
    direct = agg.kpis(crops, sel).first().asDict()
    shared = panels["kpis"].first().asDict()
    for key in ("avg_yield", "state_count", "district_count", "avg_rainfall", "avg_ph", "total_area",
                "avg_temp", "record_count", "yield_delta_pct"):
        assert shared[key] == pytest.approx(direct[key]), key
    trend = {r.year: r.avg_yield for r in panels["yield_trend"].collect()}
    assert trend == {r.year: r.avg_yield for r in agg.yield_trend(crops, sel).collect()}
    state_map = {r.state_name: r.top_crop for r in panels["state_map"].collect()}
    assert state_map == {r.state_name: r.top_crop for r in lk.state_summary(crops, sel).collect()}

    def same(panel, direct, cols, unit=0.1):
        # Sums taken in another order may round one last digit differently.
        a = sorted(tuple(r[c] for c in cols) for r in panels[panel].collect())
        b = sorted(tuple(r[c] for c in cols) for r in direct.collect())
        assert [x[:-1] for x in a] == [x[:-1] for x in b], panel
        assert all(abs(x[-1] - y[-1]) <= unit + 1e-9 for x, y in zip(a, b) if x[-1] is not None), panel

    same("yield_by_crop", agg.yield_by_crop(crops, sel), ["rank", "crop", "avg_yield"])
    same("area_by_crop", agg.area_by_crop(crops, sel.without("crop")), ["rank", "crop", "total_area"], 1.0)
    same("area_by_state", agg.area_by_state(crops, sel), ["rank", "state_name", "total_area"], 1.0)
    same("yield_by_state", agg.yield_by_state(crops, sel.without("state")), ["rank", "state_name", "avg_yield"])
    same("top_states", rk.top_states(crops, sel.without("state")), ["rank", "state_name", "avg_yield"])
    same("top_districts", rk.top_districts(crops, sel.without("district")), ["rank", "dist_name", "avg_yield"])
    same("heatmap", rk.yield_heatmap(crops, sel), ["state_rank", "state_name", "crop", "value", "intensity"])


def test_scatter_sample_properties(crops):
    sel = Selection.of(crop="rice")
    a = scatter_sample(crops, sel, "rainfall_mm", 50, seed=7)
    rows = a.collect()
    assert len(rows) == 50 and len({r.id for r in rows}) == 50
    assert a.exceptAll(scatter_sample(crops.repartition(5), sel, "rainfall_mm", 50, seed=7)).count() == 0
    rice_ids = {r.id for r in crops.where("crop = 'rice'").select("id").collect()}
    assert {r.id for r in rows} <= rice_ids
    assert scatter_sample(crops, sel, "rainfall_mm", 50, seed=8).exceptAll(a).count() > 0
    small = scatter_sample(crops, Selection.of(crop="jute"), "humidity_pct", 10_000, seed=1).count()
    assert small == crops.where("crop = 'jute'").count()


def test_scatter_sample_is_uniform(spark):
    df = spark.range(0, 2000).select(F.col("id"), F.lit(1.0).alias("rainfall_mm"),
                                     F.lit(1.0).alias("yield_kg_per_ha"))
    hits = {}
    for seed in range(40):
        for r in scatter_sample(df, None, "rainfall_mm", 200, seed).collect():
            hits[r.id // 200] = hits.get(r.id // 200, 0) + 1
    assert min(hits.values()) > 500 and max(hits.values()) < 1100


def test_region_aliases_and_uncovered(spark):
    maps = spark.createDataFrame(
        [(1, [("Feature", ("Punjab", "PB"), None), ("Feature", ("Odisha", "OD"), None),
              ("Feature", ("Goa", None), None)])],
        "map_id long, features array<struct<type string, properties struct<name string, code string>, "
        "geometry struct<type string, coordinates array<array<array<double>>>>>>")
    data = spark.createDataFrame([(1, "Punjab", "rice", 1.0), (2, "Orissa", "rice", 2.0)],
                                 "id long, state_name string, crop string, yield_kg_per_ha double")
    cov = {r.name: (r.state_name, r.covered) for r in lk.region_coverage(maps, data).collect()}
    assert cov == {"Punjab": ("Punjab", True), "Odisha": ("Orissa", True), "Goa": (None, False)}


def test_one_state_is_drawn_on_a_region(spark):
    maps = spark.sql("SELECT 1L AS map_id, array(named_struct('properties', named_struct('name', 'Odisha', 'code', 'x')))"
                     " AS features")
    data = spark.createDataFrame([("Orissa",), ("Odisha",)], "state_name string")
    assert [(r.name, r.state_name) for r in lk.region_coverage(maps, data).collect()] == [("Odisha", "Odisha")]
