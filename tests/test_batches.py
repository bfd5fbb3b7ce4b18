"""Batch reports and state dashboards equal the single queries for the same selection."""

import pytest
from pyspark.sql import functions as F

from agrilens.operators import aggregates as agg
from agrilens.operators import lookups, rankings
from agrilens.operators.selection import Selection
from agrilens.plans import batches, reports
from agrilens.schema import DIMENSIONS

COLUMNS = ("year int, state_name string, dist_name string, crop string, area_ha double, yield_kg_per_ha double, "
           "rainfall_mm double, temperature_c double, humidity_pct double, ph double, n_req_kg_per_ha double, "
           "p_req_kg_per_ha double, k_req_kg_per_ha double")


@pytest.fixture(scope="module")
def records(spark):
    rows = [(2019 + i % 3 if i % 11 else None, ["Varna", "Odra", None][i % 3], f"d{i % 13}" if i % 7 else None,
             ["rice", "maize", "cotton", None][i % 4], float(i), 100.0 * (i % 9) if i % 5 else None, 700.0 + i, 20.0,
             50.0 + i % 8, 6.0 + i % 4 / 2, 10.0 + i, 5.0, None) for i in range(60)]
    return spark.createDataFrame(rows, COLUMNS).checkpoint()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_equal_the_single_report(spark, records):
    asked = {1: (None, None, None, None), 2: ("2019, 2020", "RICE,all", " ", ""), 3: ("2020", "rice,Maize", "Varna", None),
             4: (None, "barley", None, None), 5: ("2020,2020", None, None, "d1,d2,d3"), 7: ("9" * 30, None, None, None)}
    requests = spark.createDataFrame([(k, *v) for k, v in asked.items()] + [(6, "20x9", None, None, None)],
                                     "report_id long, year string, crop string, state string, district string")
    got = batches.report_batch(requests, records).checkpoint()
    for key, (year, crop, state, district) in asked.items():
        selection = Selection.of(year if key != 7 else "1", crop, state, district)
        assert rows_of(got.where(f"report_id = {key}").drop("report_id")) == \
            rows_of(reports.summary_report(records, selection)), key
    assert rows_of(got.where("report_id = 6")) == [(6, "error", 1, "year", None)]


def test_long_lists_are_not_multiplied(spark, records):
    """A request that lists 100 items of every kind is one of 10^8 combinations."""
    lists = [",".join(map(str, range(1950, 2050))), *[",".join([first, *(f"{first}{i}" for i in range(99))]) for first in ("rice", "Varna", "d1")]]
    requests = spark.createDataFrame([(1, *lists)], "report_id long, year string, crop string, state string, district string")
    got = rows_of(batches.report_batch(requests, records).drop("report_id"))
    assert got == rows_of(reports.summary_report(records, Selection.of(*lists)))


def test_selections_of_all_dimensions_share_their_rollups(spark, records):
    """Every mix of filters counts the right records; what is left to do for each is to join a rollup and add up."""
    lists = {"year": "2019,2020", "crop": "rice,maize", "state": "Varna", "district": "d1,d2,d3,d4,d5"}
    mixes = [[d for i, d in enumerate(lists) if mix >> i & 1] for mix in range(16)]
    requests = spark.createDataFrame([(k, *[v if d in mix else None for d, v in lists.items()]) for k, mix in enumerate(mixes)],
                                     "report_id long, year string, crop string, state string, district string")
    asked = batches.read_requests(requests).checkpoint()
    cells = batches.selected_cells(asked.select("selection", *DIMENSIONS), records)
    assert cells._jdf.queryExecution().executedPlan().toString().count("functions=[partial_sum") == len(mixes) - 1
    found = {r.selection: r["sum(n)"] for r in cells.groupBy("selection").agg(F.sum("n")).collect()}
    rows = records.collect()
    for r in asked.collect():
        held = [all(str(row[DIMENSIONS[d]]) in lists[d].split(",") for d in mixes[r.report_id]) for row in rows]
        assert found.get(r.selection, 0) == sum(held), mixes[r.report_id]


def test_repeated_selections_are_found_once(spark, records, monkeypatch):
    """The joins of every mix of filters read stored selections, each of them one time."""
    seen, join = [], batches.selected_cells
    monkeypatch.setattr(batches, "selected_cells", lambda selections, df: seen.append(selections) or join(selections, df))
    requests = spark.createDataFrame([(1, None, "rice", None, None), (2, None, "RICE, rice", "all", ""), (3, None, None, None, None)],
                                     "report_id long, year string, crop string, state string, district string")
    got = batches.report_batch(requests, records)
    assert "Aggregate" not in seen[0]._jdf.queryExecution().optimizedPlan().toString() and seen[0].count() == 2
    one, two = (rows_of(got.where(f"report_id = {k}").drop("report_id")) for k in (1, 2))
    assert one and one == two


def test_no_requests_give_no_reports(spark, records):
    none = spark.createDataFrame([], "report_id long, year string, crop string, state string, district string")
    assert batches.report_batch(none, records).count() == 0


def test_state_dashboards_equal_the_single_panels(records):
    got = batches.state_dashboards(records).where("state_name = 'Varna'").checkpoint()
    one = Selection.of(state="Varna")

    def panel(name):
        return rows_of(got.where(F.col("panel") == name).select("entry", "x", "value"))

    def single(df, entry, x, value):
        return rows_of(df.select(F.expr(entry).cast("string"), F.expr(x).cast("double"), F.col(value).cast("double")))

    assert panel("yield_trend") == single(agg.yield_trend(records, one), "null", "year", "avg_yield")
    assert panel("area_trend") == single(agg.area_trend(records, one), "null", "year", "total_area")
    assert panel("ph_distribution") == single(agg.ph_distribution(records, one), "null", "ph", "n")
    assert panel("yield_by_crop") == single(agg.yield_by_crop(records, one), "crop", "null", "avg_yield")
    assert panel("area_by_crop") == single(agg.area_by_crop(records, one), "crop", "null", "total_area")
    assert panel("top_districts") == single(rankings.top_districts(records, one), "dist_name", "null", "avg_yield")
    assert panel("nutrient_profile") == single(lookups.nutrient_profile(records, one), "axis", "null", "score")
    figures = agg.kpis(records, one).first().asDict()
    assert {e: v for e, _, v in panel("kpis")} == figures
    assert got.where("state_name IS NULL").count() == 0


def test_cells_add_up_to_the_records(records):
    cells = batches.dashboard_cells(records)
    assert cells.agg(F.sum("record_count")).first()[0] == 60
    assert cells.where("k_req_kg_per_ha_count = 0 AND k_req_kg_per_ha_sum IS NULL").count() == cells.count()
