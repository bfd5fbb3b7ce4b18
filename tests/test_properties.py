"""Properties on generated tables: histogram totals, correlation symmetry,
idempotent cleaning and results that do not depend on partitioning."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from agrilens.operators import aggregates as agg
from agrilens.operators import profiling as pf
from agrilens.operators import rankings as rk
from agrilens.sources import crop_csv as csv

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=32),
                   st.integers(-1000, 1000).map(float))
rows = st.lists(st.tuples(values, values), min_size=1, max_size=40)


@SETTINGS
@given(rows)
def test_histogram_counts_sum_to_finite_values(spark, data):
    df = spark.createDataFrame(data, "a double, b double")
    finite = {c: sum(1 for r in data if r[i] is not None and math.isfinite(r[i])) for i, c in enumerate("ab")}
    hist = pf.histograms(df).collect()
    for name in {r.name for r in hist}:
        assert sum(r["count"] for r in hist if r.name == name) == finite[name]
        assert len([r for r in hist if r.name == name]) == 10


@SETTINGS
@given(rows)
def test_correlation_is_symmetric(spark, data):
    df = spark.createDataFrame(data, "a double, b double")
    cells = {(r.col_a, r.col_b): r.corr for r in pf.correlation_matrix(df).collect()}
    if cells:
        assert cells[("a", "b")] == cells[("b", "a")]
        for c in "ab":
            assert cells[(c, c)] in (1.0, None)


crop_rows = st.lists(st.tuples(
    st.sampled_from([" rice", "RICE\t", "maize", "", "NA", None]),
    st.sampled_from(["Punjab", " Punjab ", "punjab", "Bihar", None]),
    st.sampled_from(["10", "0", "-1", "1.0e1", "nan", None]),
    st.sampled_from(["2000", "900", "0", "NaN", "abc", None]),
    st.sampled_from(["6.5", "0", "14", "14.1", "-0.5", "", None]),
), min_size=1, max_size=30)


@SETTINGS
@given(crop_rows)
def test_cleaning_is_idempotent(spark, data):
    raw = spark.createDataFrame(data, "crop string, state_name string, area_ha string, "
                                      "yield_kg_per_ha string, ph string")
    once = csv.clean_crop_data(raw)
    again = csv.clean_crop_data(once.select(*[once[c].cast("string").alias(c) for c in once.columns]))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


group_rows = st.lists(st.tuples(
    st.sampled_from(["A", "B", "a", None]), st.sampled_from(["rice", "maize", None]),
    st.sampled_from([2010, 2011, None]), st.floats(0.5, 5000, width=32)), min_size=1, max_size=40)


@SETTINGS
@given(group_rows)
def test_results_do_not_depend_on_partitioning(spark, data):
    df = spark.createDataFrame([(i,) + r for i, r in enumerate(data)],
                               "id long, state_name string, crop string, year int, yield_kg_per_ha double")
    df = df.withColumn("dist_name", df.state_name).withColumn("area_ha", df.yield_kg_per_ha)
    for op in (agg.yield_by_state, agg.yield_trend, rk.top_crop_per_state, rk.top_districts):
        a, b = op(df), op(df.repartition(7))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
