"""Report plans: the insight lines, the printable summary and chart-ready JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.functions import ph_band
from agrilens.operators.aggregates import kpis, yield_by_crop, yield_trend
from agrilens.operators.rankings import top_states
from agrilens.operators.selection import Selection

INSIGHT_COLUMNS = ["position", "kind", "label", "value", "value2", "value3", "sentence"]


def _fmt(c, digits: int = 1):
    return F.regexp_replace(F.format_number(c, digits), r"\.0+$", "")


def insights_from(kpi_row: DataFrame, crops_ranked: DataFrame) -> DataFrame:
    """Up to five insight lines from a one-row KPI frame and the crop ranking.

    The leading crop arrives as a scalar subquery, so the result is one
    projection of the KPI row exploded into its applicable lines.
    """
    top_sub = crops_ranked.where(F.col("rank") == 1).select(F.struct("label", "avg_yield")).scalar()
    has_sub = crops_ranked.select((F.count(F.lit(1)) > 0).alias("x")).scalar()
    kpi_row = kpi_row.select("*", top_sub.alias("_top"), has_sub.alias("_has_top"))
    top, has_top = F.col("_top"), F.col("_has_top")
    d = F.col("yield_delta_pct")
    up = F.when(d >= 0, F.lit("up")).otherwise(F.lit("down"))
    band = ph_band(F.col("avg_ph"))
    null_d = F.lit(None).cast("double")
    lines = F.array(
        F.struct(has_top.alias("on"), F.lit("leading_crop").alias("kind"), top["label"].alias("label"),
                 top["avg_yield"].alias("value"), null_d.alias("value2"), null_d.alias("value3"),
                 F.concat_ws(" ", F.lit("Highest-yielding crop:"), top["label"], _fmt(top["avg_yield"]), F.lit("kg/ha"))
                 .alias("sentence")),
        F.struct(d.isNotNull().alias("on"), F.lit("momentum").alias("kind"), up.alias("label"), d.alias("value"),
                 null_d.alias("value2"), null_d.alias("value3"),
                 F.concat(F.lit("Yield against the year before: "), F.when(d >= 0, F.lit("+")).otherwise(F.lit("-")),
                          _fmt(F.abs(d)), F.lit(" %")).alias("sentence")),
        F.struct((F.col("total_area") > 0).alias("on"), F.lit("area").alias("kind"),
                 F.lit(None).cast("string").alias("label"), F.col("total_area").alias("value"),
                 F.col("district_count").cast("double").alias("value2"),
                 F.col("state_count").cast("double").alias("value3"),
                 F.concat(F.lit("Area "), _fmt(F.col("total_area"), 0), F.lit(" ha; districts: "),
                          F.col("district_count").cast("string"), F.lit("; states: "),
                          F.col("state_count").cast("string")).alias("sentence")),
        F.struct((F.col("avg_rainfall").isNotNull() | F.col("avg_temp").isNotNull()).alias("on"),
                 F.lit("climate").alias("kind"), F.lit(None).cast("string").alias("label"),
                 F.col("avg_rainfall").alias("value"), F.col("avg_temp").alias("value2"), null_d.alias("value3"),
                 F.concat_ws("; ", F.concat(F.lit("Mean rainfall "), F.col("avg_rainfall"), F.lit(" mm")),
                             F.concat(F.lit("mean temperature "), F.col("avg_temp"), F.lit(" °C"))).alias("sentence")),
        F.struct(F.col("avg_ph").isNotNull().alias("on"), F.lit("ph").alias("kind"), band.alias("label"),
                 F.col("avg_ph").alias("value"), null_d.alias("value2"), null_d.alias("value3"),
                 F.concat(F.lit("Soil "), band, F.lit(", mean pH "), F.col("avg_ph").cast("string")).alias("sentence")),
    )
    kept = kpi_row.select(F.filter(lines, lambda x: F.coalesce(x["on"], F.lit(False))).alias("l"))
    return kept.select(F.posexplode("l").alias("p", "x")).select(
        (F.col("p") + 1).cast("int").alias("position"), "x.kind", "x.label", "x.value", "x.value2", "x.value3",
        "x.sentence")


def filtered_insights(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Rule-based insight lines for a selection: leader, momentum, area, climate, pH band."""
    return insights_from(kpis(df, selection), yield_by_crop(df, selection))


def summary_report(df: DataFrame, selection: Selection | dict | None = None, k_states: int = 5) -> DataFrame:
    """Data of the printable report: five headline figures, yield by crop, top states."""
    k = kpis(df, selection)
    figures = F.array(*[F.struct(F.lit(i + 1).alias("rank"), F.lit(name).alias("label"),
                                 F.col(col).cast("double").alias("value"))
                        for i, (name, col) in enumerate([("records", "record_count"), ("avg_yield", "avg_yield"),
                                                         ("states", "state_count"), ("avg_rainfall", "avg_rainfall"),
                                                         ("avg_ph", "avg_ph")])])
    kpi_rows = k.select(F.inline(figures)).select(F.lit("kpi").alias("section"), "rank", "label", "value")
    crops = yield_by_crop(df, selection).select(F.lit("crops").alias("section"), "rank", "label",
                                                F.col("avg_yield").alias("value"))
    states = top_states(df, selection, k_states).select(F.lit("states").alias("section"), "rank",
                                                        F.col("state_name").alias("label"),
                                                        F.col("avg_yield").alias("value"))
    return kpi_rows.unionByName(crops).unionByName(states).select(
        "section", F.col("rank").cast("int").alias("rank"), "label", "value")


def chart_series(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """The yearly mean-yield series as one JSON document: {"labels": [...], "data": [...]}.

    A null year is one point and comes first. The per-year rows (bounded
    by the number of years) are folded into one row on the cluster.
    """
    trend = yield_trend(df, selection)
    points = F.array_sort(F.collect_list(F.struct(F.col("year").isNotNull().alias("k"), "year", "avg_yield")))
    folded = trend.agg(points.alias("p"))
    return folded.select(F.to_json(F.struct(
        F.transform("p", lambda x: x["year"]).alias("labels"),
        F.transform("p", lambda x: x["avg_yield"]).alias("data"))).alias("payload"))


def write_chart_series(payload: DataFrame, path: str) -> None:
    """Write the one-row JSON document as a text file."""
    payload.coalesce(1).write.mode("overwrite").text(path)


# Filter labels of a report caption, in display order.
CAPTION_LABELS = [("year", "Year"), ("crop", "Crop"), ("state", "State"), ("district", "District")]
NO_FILTER_CAPTION = "Every record"


def report_captions(requests: DataFrame) -> DataFrame:
    """The active filters of every requested report as text, with stamps for its caption and file name.

    A filter text is shown as it was sent; a null, empty or 'all' one is
    left out. ``filters`` is null when none remains, where ``caption`` says
    so in words. Both stamps are the request's own time in UTC, so a report
    that is made again gets the same ones.
    """
    shown = [F.when((F.col(d) != "") & (F.lower(d) != "all"), F.concat(F.lit(f"{label}: "), d)) for d, label in CAPTION_LABELS]
    filters = F.nullif(F.concat_ws(" \u00b7 ", *shown), F.lit(""))
    at = F.to_utc_timestamp("requested_at", F.current_timezone())
    return requests.select("report_id", filters.alias("filters"), F.coalesce(filters, F.lit(NO_FILTER_CAPTION)).alias("caption"),
                           F.date_format(at, "yyyyMMdd").alias("file_stamp"),
                           F.date_format(at, "dd MMM yyyy, HH:mm").alias("generated"))


REPORT_CAPTIONS_SQL = f"""
SELECT report_id, filters, coalesce(filters, '{NO_FILTER_CAPTION}') AS caption,
       strftime(requested_at, '%Y%m%d') AS file_stamp, strftime(requested_at, '%d %b %Y, %H:%M') AS generated
FROM (SELECT *, nullif(concat_ws(' \u00b7 ', {", ".join(
    f"CASE WHEN {d} <> '' AND lower({d}) <> 'all' THEN '{label}: ' || {d} END" for d, label in CAPTION_LABELS)}), '') AS filters
      FROM report_requests)
"""
