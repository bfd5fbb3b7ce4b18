"""Column expressions: rounding, labels, bands, compact numbers, parsing, weather decoding."""

import pytest
from pyspark.sql import functions as F

from agrilens.functions import (
    capitalize_first,
    compact_number,
    decimal_text_to_double,
    decode_payload,
    finite_or_null,
    minmax_scale,
    ph_band,
    round_half_away,
    strip_space,
)


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("x,d,want", [(0.25, 1, 0.3), (2.675, 2, 2.68), (-0.25, 1, -0.3), (2.5, 0, 3.0),
                                      (-2.5, 0, -3.0), (1234.44, 1, 1234.4), (None, 1, None)])
def test_round_half_away(spark, x, d, want):
    assert one(spark, lambda c: round_half_away(c, d), x, "double") == want


@pytest.mark.parametrize("text,want", [("pearl millet", "Pearl millet"), ("RICE", "Rice"), ("", ""), (None, None),
                                       ("éclair", "Éclair")])
def test_capitalize_first(spark, text, want):
    assert one(spark, capitalize_first, text, "string") == want


@pytest.mark.parametrize("n,want", [(2_500_000_000.0, "2.50B"), (3_000_000_000.0, "3B"), (1_000_000.0, "1M"),
                                    (1_250_000.0, "1.3M"), (12_345.0, "12k"), (950.0, "950"), (None, None)])
def test_compact_number(spark, n, want):
    assert one(spark, compact_number, n, "double") == want


@pytest.mark.parametrize("v,want", [(5.99, "acidic"), (6.0, "neutral"), (7.5, "neutral"), (7.51, "alkaline"),
                                    (None, None)])
def test_ph_band(spark, v, want):
    assert one(spark, ph_band, v, "double") == want


def test_finite_or_null(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "v double")
    assert [r[0] for r in df.select(finite_or_null("v")).collect()] == [1.5, None, None, None, None]


def test_strip_space_keeps_inner_spacing(spark):
    assert one(spark, strip_space, "  pearl  millet\t\n", "string") == "pearl  millet"


@pytest.mark.parametrize("text,want", [(" 47 ", 47.0), ("1.2e+03", 1200.0), (".5", 0.5), ("-34", -34.0),
                                       ("abc", None), ("1,200", None), ("12..5", None), ("nan", None),
                                       ("-inf", None), ("", None), (" ", None), (None, None)])
def test_decimal_text(spark, text, want):
    assert one(spark, decimal_text_to_double, text, "string") == want


def test_minmax_scale_flat_and_null(spark):
    df = spark.createDataFrame([(5.0, 0.0, 10.0), (None, 0.0, 10.0), (3.0, 3.0, 3.0)], "v double, lo double, hi double")
    got = [r[0] for r in df.select(minmax_scale("v", "lo", "hi", 0.5)).collect()]
    assert got == [0.5, None, 0.5]


def test_decode_weather_payloads(spark):
    # Service responses made up for the test, including broken ones.
    rows = [
        ('{"current_weather": {"temperature": 31.5, "windspeed": 8.0, "weathercode": 63}}',),
        ('{"current_weather": {"weathercode": 4}}',),
        ('{"current_weather": {"temperature": "19.8", "windspeed": 4.6, "weathercode": 55}}',),
        ("{}",), ("not json",), ("",), (None,), ('{"error": true}',),
    ]
    df = spark.createDataFrame(rows, "payload string").select(decode_payload("payload").alias("w")).select("w.*")
    got = [(r.available, r.temperature_c, r.wind_kmh, r.condition) for r in df.collect()]
    assert got[0] == (True, 31.5, 8.0, "Rain")
    assert got[1] == (True, None, None, "—")
    assert got[2] == (True, 19.8, 4.6, "Dense drizzle")
    for r in got[3:]:
        assert r == (False, None, None, None)


def test_weather_text_must_be_one_json_object(spark):
    # Made-up payloads: the first is sound, the others break the JSON syntax.
    rows = [('{"current_weather": {"temperature": 1}} ',), ("{'current_weather': {'temperature': 1}}",),
            ('{"current_weather": {"temperature": 1}} tail',), ('{"current_weather": {}}{}',), (None,)]
    df = spark.createDataFrame(rows, "payload string").select(decode_payload("payload")["available"].alias("a"))
    assert [r.a for r in df.collect()] == [True, False, False, False, False]
