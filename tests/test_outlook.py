"""Backtests, merged drops and exact shares on small tables made up for the test."""

from pyspark.sql import functions as F
from agrilens.operators.outlook import recommender_drift, running_totals, weather_risk_alerts, yield_gap
from agrilens.schema import CROP_SCHEMA, FEATURES
from agrilens.session import read_table
from agrilens.sources.crop_merge import merge_crop_csv


def test_running_totals_follow_the_values(spark):
    values = [-3e5, -2.0, -1.999, -0.5, 0.0, 1e-9, 0.001, 1.0, 1.0001, 7e8]
    rows = spark.createDataFrame([("a", v, i + 1) for i, v in enumerate(values)] + [("b", 1.0, 5)], "k string, value double, n long")
    got = {(r.k, r.value): r.upto for r in running_totals(rows, ["k"]).collect()}
    assert got == {("b", 1.0): 5, **{("a", v): sum(range(1, i + 2)) for i, v in enumerate(values)}}


def test_yield_gap_shares_do_not_depend_on_the_unit(spark, sf0001):
    crops = read_table(spark, sf0001, "crop_data")
    scaled = crops.withColumn("yield_kg_per_ha", F.when(F.col("crop") == "rice", F.col("yield_kg_per_ha") * 8).otherwise(F.col("yield_kg_per_ha")))
    keys = ["state_name", "dist_name", "crop"]
    a, b = ({tuple(r[k] for k in keys): r.lost_share for r in yield_gap(t).collect()} for t in (crops, scaled))
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_good_yield_is_exact_and_moves_few_rows(spark):
    """Null yields count as the lowest; a crop and year without any yield has no good one and is left out."""
    yields = {(1, "rice"): [float(i * i % 997) for i in range(500)], (2, "rice"): [None] * 95 + [7.0, 3.0, 900.0, 5.0],
              (1, "teff"): [-2.0, -1.0, 0.0, 0.0], (2, "teff"): [4.0] * 30, (1, "rye"): [None, None]}
    rows = spark.createDataFrame([(y, c, "S", str(y), 1.0, v) for (y, c), values in yields.items() for v in values],
                                 "year int, crop string, state_name string, dist_name string, area_ha double, yield_kg_per_ha double")
    gaps = yield_gap(rows)
    plan = gaps._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan
    expected = {}
    for (year, crop), values in yields.items():
        ordered = sorted(values, key=lambda v: float("-inf") if v is None else v)
        known = [v for v in ordered[-(-len(ordered) * 9 // 10) - 1:] if v is not None]
        if known:
            expected[str(year), crop] = sum(max(known[0] - v, 0) if v is not None else 0 for v in values)
    assert {(r.dist_name, r.crop): r.lost_kg for r in gaps.collect()} == expected


def test_alerts_for_crops_with_little_history(spark):
    columns = "year int, state_name string, dist_name string, crop string, rainfall_mm double, temperature_c double"
    history = spark.createDataFrame([(1, "S", "D", "teff", 5.0, 1.0), (1, "S", "D", "teff", 5.0, None), (1, "S", "D", None, 9.0, 9.0)], columns)
    fresh = spark.createDataFrame([(2, None, "D", "teff", 5.5, 99.0), (2, None, "D", "teff", 5.0, None), (2, None, "D", None, 0.0, 0.0)], columns)
    assert [tuple(r) for r in weather_risk_alerts(fresh, history).collect()] == [(2, None, "D", "teff", "rainfall_mm", 1, 5.5, 5.5, 5.0)]


def test_drift_without_records_to_learn_from(spark, sf0001):
    requests, crops = read_table(spark, sf0001, "recommendation_requests"), read_table(spark, sf0001, "crop_data")
    rows = recommender_drift(requests, crops.limit(0)).collect()
    assert rows and all(r.distance is None and r.outside is None and r.forms > 0 for r in rows)


def test_drop_without_usable_rows_leaves_the_table(spark, scratch):
    crops = spark.createDataFrame([(7, 1, 2000, 1, None, "D", "teff", *[1.0] * 14)], CROP_SCHEMA)
    raw = spark.createDataFrame([("2000", None, "D", "teff", "1", "1", "7"), ("2000", "S", "D", "teff", "0", "1", "7")],
                                "year string, state_name string, dist_name string, crop string, area_ha string, yield_kg_per_ha string, ph string")
    merged = merge_crop_csv(crops, raw, f"{scratch}/table")
    assert merged.table.select("id").collect() == [(7,)] and [r.reason for r in merged.unplaced.collect()] == ["state_name"]


def test_features_are_all_reported(spark, sf0001):
    rows = recommender_drift(read_table(spark, sf0001, "recommendation_requests"), read_table(spark, sf0001, "crop_data")).collect()
    assert {r.feature for r in rows} == set(FEATURES)
    assert all(0 <= r.distance <= 1 and 0 <= r.outside <= 2 * r.distance for r in rows)
