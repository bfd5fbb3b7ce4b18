"""Null states, gaps between values and odd spellings, on small hand-made rows."""

import statistics

import pytest
from pyspark.sql import functions as F

from agrilens.functions.numeric import decimal_text_to_double
from agrilens.operators.profiling import exact_medians, histograms
from agrilens.operators.rankings import state_crop_grid, yield_heatmap
from agrilens.sources.crop_csv import _as_double, _as_integer


def test_null_state_keeps_its_cells(spark):
    rows = [(None, "rice", 900.0), (None, "maize", 500.0), ("A", "rice", 100.0)]
    df = spark.createDataFrame([(2000, s, "D", c, y) for s, c, y in rows],
                               "year int, state_name string, dist_name string, crop string, yield_kg_per_ha double")
    cells = {(r.state_name, r.crop): r.value for r in state_crop_grid(df).collect()}
    assert cells == {(None, "rice"): 900.0, (None, "maize"): 500.0, ("A", "rice"): 100.0, ("A", "maize"): None}
    heat = {(r.state_name, r.crop): r.intensity for r in yield_heatmap(df).collect()}
    assert heat[None, "rice"] == 100.0 and heat["A", "rice"] == 0.0


@pytest.mark.parametrize("values", [
    [i / 100 for i in range(100)] + [1000 + i / 100 for i in range(100)],
    [0.0], [1e-300, 1e300], [-5.0, -5.0, 7.0], [-1.7e308, 0.0, 1.0, 1.7e308], [5e-324, 0.0, 1e-323, 1e-322]])
def test_exact_median_of_values_with_gaps(spark, values):
    long = spark.createDataFrame([("x", v) for v in values] + [("none", None)], "name string, value double")
    assert exact_medians(long, buckets=4) == {"x": pytest.approx(statistics.median(values)), "none": None}
    assert exact_medians(long, buckets=4, listed=1) == {"x": pytest.approx(statistics.median(values)), "none": None}


def test_only_plain_finite_numbers_parse(spark):
    df = spark.createDataFrame([("1e999",), ("10d",), ("10f",), ("0x1p3",), (" 1.2e+03 ",), ("-4",)], "t string")
    got = [tuple(r) for r in df.select(decimal_text_to_double("t"), _as_double(F.col("t"))).collect()]
    assert got == [(None, float("inf")), (None, None), (None, None), (None, None), (1200.0, 1200.0), (-4.0, -4.0)]


def test_long_codes_keep_every_digit(spark):
    df = spark.createDataFrame([("9007199254740993",), ("1200.00",), ("1.2e3",), ("12.5",), ("-7",)], "t string")
    assert [r[0] for r in df.select(_as_integer(F.col("t"), "bigint")).collect()] == [9007199254740993, 1200, 1200, None, -7]


def test_histogram_edges_are_whole_steps_from_the_lowest_value(spark):
    values = [0.1, 0.37, 6.83]
    bins = histograms(spark.createDataFrame([(v,) for v in values], "v double")).orderBy("bin").collect()
    step = (values[-1] - values[0]) / 10
    assert [(r.bin_lo, r.bin_hi) for r in bins] == [(values[0] + i * step, values[0] + (i + 1) * step) for i in range(10)]
