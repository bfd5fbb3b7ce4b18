"""Selections and the analytics operators on a small hand-checked table."""

import pytest

from agrilens.operators import aggregates as agg
from agrilens.operators import lookups as lk
from agrilens.operators import rankings as rk
from agrilens.operators.selection import Selection, filter_excluding, filter_selection

SMALL = [
    (1, 2010, "Punjab", "Ludhiana", "rice", 100.0, 3000.0),
    (2, 2013, "Punjab", "Ludhiana", "rice", 100.0, 4000.0),
    (3, 2010, "Bihar", "Aurangabad", "rice", 50.0, 1000.0),
    (4, 2013, "Bihar", "Aurangabad", "maize", 50.0, 1000.0),
    (5, 2013, "Maharashtra", "Aurangabad", "cotton", 200.0, 400.0),
]
SCHEMA = "id long, year int, state_name string, dist_name string, crop string, area_ha double, yield_kg_per_ha double"


@pytest.fixture(scope="module")
def small(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(SMALL, SCHEMA)
    for c in ["rainfall_mm", "temperature_c", "humidity_pct", "ph", "n_req_kg_per_ha", "p_req_kg_per_ha",
              "k_req_kg_per_ha"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    return df


@pytest.mark.parametrize("crop,n", [("all, RICE,", 3), ("ALL", 5), ("", 5), (None, 5)])
def test_crop_lists(small, crop, n):
    assert filter_selection(small, Selection.of(crop=crop)).count() == n


def test_state_is_exact(small):
    assert filter_selection(small, Selection.of(state="punjab")).count() == 0


def test_year_must_be_integer():
    with pytest.raises(ValueError):
        Selection.of(year="2010, twenty")


def test_excluding_never_shrinks(small):
    sel = Selection.of(crop="rice", state="Bihar")
    n0 = filter_excluding(small, sel, ()).count()
    n1 = filter_excluding(small, sel, ("state",)).count()
    n2 = filter_excluding(small, sel, ("state", "crop", "year", "district")).count()
    assert n0 == filter_selection(small, sel).count() == 1
    assert n0 <= n1 <= n2 == small.count()


def test_kpis(small):
    k = agg.kpis(small).first()
    assert (k.avg_yield, k.state_count, k.district_count, k.total_area, k.record_count) == (1880.0, 3, 2, 500.0, 5)
    assert k.yield_delta_pct == -10.0


def test_kpis_empty_selection(small):
    k = agg.kpis(small, Selection.of(crop="wheat")).first()
    assert (k.state_count, k.district_count, k.record_count) == (0, 0, 0)
    assert k.avg_yield is None and k.yield_delta_pct is None and k.total_area is None


def test_yield_delta_gap_and_single_year(small):
    d = agg.yield_delta(small).first()
    assert (d.latest_year, d.previous_year, d.yield_delta_pct) == (2013, 2010, -10.0)
    one = agg.yield_delta(small, Selection.of(year="2013")).first()
    assert (one.latest_year, one.previous_year, one.yield_delta_pct) == (2013, None, None)


def test_top_districts_merge_namesakes(small):
    rows = [(r.dist_name, r.state_name, r.avg_yield) for r in rk.top_districts(small).collect()]
    assert rows == [("Ludhiana", "Punjab", 3500.0), ("Aurangabad", "Bihar", 800.0)]


def test_top_crop_tie_goes_to_name(small):
    best = {r.state_name: r.crop for r in rk.top_crop_per_state(small).collect()}
    assert best["Bihar"] == "maize"


def test_heatmap(small):
    cells = rk.yield_heatmap(small).collect()
    assert len(cells) == 9
    assert sum(1 for c in cells if c.value is None) == 5
    hot = [c for c in cells if c.intensity == 100.0]
    assert [(c.state_name, c.crop) for c in hot] == [("Punjab", "rice")]
    assert all(c.intensity == 0.0 for c in cells if c not in hot)


def test_compare_trends_aligned_by_year(small):
    rows = {r.year: (r.yield_a, r.yield_b) for r in lk.compare_trends(small, "rice", "maize").collect()}
    assert rows == {2010: (2000.0, None), 2013: (4000.0, 1000.0)}


def test_compare_crops_rejects_unknown(small):
    with pytest.raises(lk.UnknownCropError, match="cotton, maize, rice"):
        lk.compare_crops(small, "rice", "wheat")


def test_compare_crops_winner(small):
    rows = {r.metric: r for r in lk.compare_crops(small, "Rice", "maize").collect()}
    assert rows["avg_yield"].winner == "a"
    assert rows["avg_ph"].winner is None


def test_report_captions(spark):
    import datetime as dt

    from agrilens.plans.reports import report_captions

    at = dt.datetime(2024, 3, 5, 14, 7, 59)
    rows = [(1, at, " 2010,all", "ALL", "Varna , X", None), (2, at, "", None, "all", "All")]
    got = report_captions(spark.createDataFrame(
        rows, "report_id long, requested_at timestamp, year string, crop string, state string, district string")).collect()
    assert got[0].filters == got[0].caption == "Year:  2010,all \u00b7 State: Varna , X"
    assert got[1].filters is None and got[1].caption
    assert {(r.file_stamp, r.generated) for r in got} == {("20240305", "05 Mar 2024, 14:07")}


def test_short_search_text_gives_no_rows(small):
    out = agg.search_dimensions(small, " a ")
    assert out.count() == 0
    assert out.columns == ["kind", "rank", "label", "value", "state"]
    hits = {(r.kind, r.value) for r in agg.search_dimensions(small, "AURANG").collect()}
    assert hits == {("district", "Aurangabad")}


def test_nutrient_profile_by_crop(spark, small):
    from pyspark.sql import functions as F

    df = small.withColumn("ph", F.when(F.col("crop") == "rice", 6.0).otherwise(8.0))
    rows = lk.nutrient_profile(df, Selection.of(state="Bihar"), by_crop=True).collect()
    assert sorted({r.crop for r in rows}) == ["maize", "rice"]
    assert all(len([r for r in rows if r.crop == c]) == 5 for c in ("maize", "rice"))
    ph = {r.crop: r.score for r in rows if r.axis == "pH"}
    assert ph == {"rice": 0.0, "maize": 100.0}
    assert all(r.score == 0.0 for r in rows if r.axis != "pH")
