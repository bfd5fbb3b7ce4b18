"""Physical plans keep their scale properties: pushdown, pruning, limits, broadcasts, no Python."""

import pytest

from agrilens import jobs
from agrilens.operators import rankings as rk
from agrilens.operators.selection import Selection
from agrilens.session import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def crops(spark, sf0001):
    return read_table(spark, sf0001, "crop_data")


def test_selection_reaches_the_scan(spark, sf0001):
    sel = Selection.of(year="2019, 2020", crop="rice")
    text = plan(jobs.kpis_job(spark, sf0001, selection=sel))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and all("In(year, [2019,2020])" in p and "EqualTo(crop,rice)" in p for p in pushed)


def test_projection_is_pruned(spark, sf0001):
    text = plan(jobs.yield_by_crop_job(spark, sf0001))
    scans = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scans and all("solar_radiation" not in s and "total_n_kg" not in s for s in scans)


def test_per_group_top_k_limits_before_shuffle(crops):
    text = plan(rk.top_states_per_crop(crops, 3))
    assert "WindowGroupLimit" in text


def test_top_k_takes_ordered(crops):
    assert "TakeOrderedAndProject" in plan(rk.top_states(crops, None, 10))


def test_scatter_sample_has_no_full_sort(spark, sf0001):
    text = plan(jobs.scatter_sample_job(spark, sf0001))
    assert "TakeOrderedAndProject" in text and "Sort [" not in text.split("TakeOrderedAndProject")[1][:10]


@pytest.mark.parametrize("name", ["kpis", "dashboard_refresh", "answer_messages", "column_profile", "load_crop_csv",
                                  "validate_inputs", "decode_weather", "state_map_panel"])
def test_no_python_in_core_plans(spark, sf0001, name):
    text = plan(getattr(jobs, f"{name}_job")(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text
