"""Profiling a small mixed table with nulls, NaN, a flat column and an empty column."""

import datetime as dt
import math

import numpy as np
import pytest

from agrilens.operators import profiling as pf

NAN = float("nan")
ROWS = [
    (0.0, 0.0, 7, "a", "c1", dt.date(2024, 1, 1), None),
    (1.0, 2.0, 7, "a", "c2", dt.date(2024, 1, 2), None),
    (4.0, None, 7, "b", "c3", dt.date(2024, 1, 3), None),
    (10.0, 20.0, 7, "b", "c4", None, None),
    (NAN, 5.0, 7, "a", "c5", dt.date(2024, 1, 5), None),
]
SCHEMA = "x double, y double, flat int, grade string, code string, seen date, blank string"


@pytest.fixture(scope="module")
def mixed(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_drop_empty(mixed):
    assert pf.drop_empty_columns(mixed).columns == ["x", "y", "flat", "grade", "code", "seen"]


def test_summary(mixed):
    s = pf.table_summary(mixed).first()
    assert (s.row_count, s.column_count, s.missing_pct, s.numeric_column_count, s.categorical_column_count) == \
        (5, 6, 10.0, 3, 2)


def test_numeric(mixed):
    x = {r.name: r for r in pf.numeric_profile(mixed).collect()}["x"]
    assert (x.min, x.max, x.mean, x.median, x.std) == (0.0, 10.0, 3.75, 2.5, 4.5)


def test_histogram_of_x(mixed):
    h = pf.histograms(mixed)
    x = [r["count"] for r in h.where("name = 'x'").orderBy("bin").collect()]
    assert x == [1, 1, 0, 0, 1, 0, 0, 0, 0, 1]
    assert h.where("name = 'flat'").count() == 0


def test_correlation(mixed):
    c = {(r.col_a, r.col_b): r.corr for r in pf.correlation_matrix(mixed).collect()}
    assert c[("x", "y")] == 1.0 and c[("y", "x")] == 1.0
    assert c[("flat", "x")] is None and c[("flat", "flat")] is None


def test_category_counts(mixed):
    rows = [(r.name, r.value, r["count"]) for r in pf.category_counts(mixed).collect()]
    assert rows == [("grade", "a", 3), ("grade", "b", 2)]


def test_column_profile(mixed):
    p = {r.name: r for r in pf.column_profile(mixed).collect()}
    assert p["x"].missing_count == 1 and p["x"].unique_count == 4 and p["x"].kind == "numeric"
    assert p["seen"].kind == "datetime" and p["grade"].kind == "categorical"


def test_exact_medians_force_narrowing(spark):
    values = [(float(v),) for v in range(1, 2002)]
    long = spark.createDataFrame(values, "value double").selectExpr("'v' AS name", "value")
    got = pf.exact_medians(long, buckets=8)
    assert got["v"] == 1001.0
    even = long.where("value < 2001")
    assert pf.exact_medians(even, buckets=8)["v"] == 1000.5


def test_preview_nulls_non_finite(spark):
    df = spark.createDataFrame([(2, float("inf")), (1, NAN), (3, 1.5)], "k int, v double")
    rows = [tuple(r) for r in pf.preview_rows(df, "k", 2).collect()]
    assert rows == [(1, 1, None), (2, 2, None)]


def test_approx_profiles(mixed):
    a = {r.name: r for r in pf.approx_column_profile(mixed).collect()}
    assert a["code"].approx_unique == 5 and a["x"].missing_count == 1
    n = {r.name: r for r in pf.approx_numeric_profile(mixed).collect()}
    assert n["x"].mean == 3.75 and not math.isnan(n["x"].approx_median)


def test_empty_table_profiles(spark):
    empty = spark.createDataFrame([], "a double, b string, d date")
    assert pf.drop_empty_columns(empty).columns == []
    s = pf.table_summary(empty).first()
    assert (s.row_count, s.column_count, s.missing_pct) == (0, 0, 0.0)
    for op in (pf.column_profile, pf.numeric_profile, pf.datetime_profile, pf.top_values, pf.histograms,
               pf.category_counts, pf.correlation_matrix, pf.approx_column_profile, pf.approx_numeric_profile):
        assert op(empty).count() == 0
    assert pf.preview_rows(empty, "a").count() == 0


def test_many_columns_correlate_like_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 30)) + 1e6
    x[:, 1] = x[:, 0] * -2
    x[rng.random(x.shape) < 0.2] = np.nan
    table = spark.createDataFrame([[None if i % 7 == 0 and np.isnan(v) else float(v) for i, v in enumerate(r)] for r in x],
                                  ", ".join(f"c{i} double" for i in range(30))).repartition(3)
    got = {(r.col_a, r.col_b): r.corr for r in pf.correlation_matrix(table).collect()}
    assert len(got) == 900
    for i in range(30):
        for j in range(30):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            assert abs(got[f"c{i}", f"c{j}"] - np.corrcoef(x[both, i], x[both, j])[0, 1]) < 0.00501
