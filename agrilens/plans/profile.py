"""Profiling an uploaded table end to end, as one tidy result.

The upload is read with inferred types, empty columns are dropped once,
and every part of the profile is computed from the remaining table: the
summary, per-column completeness, numeric and datetime ranges, frequent
values, histograms, category counts, correlations and a preview. Each part
is its own Spark plan; the parts are stacked into rows of
(part, name, item, number, text) so one table carries the whole profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.operators import profiling as pf
from agrilens.sources.uploads import read_uploaded_table
from agrilens.session import literal_frame

PROFILE_COLUMNS = ["part", "name", "item", "number", "text"]


def _rows(df: DataFrame, part: str, name, item, number, text) -> DataFrame:
    return df.select(F.lit(part).alias("part"), name.cast("string").alias("name"), item.cast("string").alias("item"),
                     number.cast("double").alias("number"), text.cast("string").alias("text"))


def _wide(df: DataFrame, part: str, name_col: str | None, items: list[str], numeric: bool = True) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(i).alias("item"), F.col(i).cast("double" if numeric else "string").alias("v"))
                      for i in items])
    name = F.col(name_col) if name_col else F.lit(None)
    flat = df.select(name.alias("_name"), F.inline(pairs))
    if numeric:
        return _rows(flat, part, F.col("_name"), F.col("item"), F.col("v"), F.lit(None))
    return _rows(flat, part, F.col("_name"), F.col("item"), F.lit(None), F.col("v"))


def profile_table(table: DataFrame, order_by: str | list[str] | None = None, preview: int = 15) -> DataFrame:
    """Every profile part of a table, stacked as (part, name, item, number, text)."""
    kept = pf.drop_empty_columns(table)
    if not kept.columns:
        return literal_frame(table.sparkSession, [], "part string, name string, item string, number double, "
                                                      "text string")
    order = order_by or kept.columns[0]
    parts = [
        _wide(pf.table_summary(kept), "summary", None,
              ["row_count", "column_count", "missing_pct", "numeric_column_count", "categorical_column_count"]),
        _wide(pf.column_profile(kept, already_dropped=True), "columns", "name",
              ["position", "missing_count", "missing_pct", "unique_count"]),
        _wide(pf.column_profile(kept, already_dropped=True), "columns", "name", ["dtype", "kind"], numeric=False),
        _wide(pf.numeric_profile(kept, already_dropped=True), "numeric", "name",
              ["min", "max", "mean", "median", "std"]),
        _wide(pf.datetime_profile(kept), "datetime", "name", ["min_value", "max_value"], numeric=False),
        _rows(pf.top_values(kept), "top_values", F.col("name"), F.col("rank"), F.col("count"), F.col("value")),
        _rows(pf.histograms(kept), "histograms", F.col("name"), F.col("bin"), F.col("count"),
              F.concat_ws(" to ", F.col("bin_lo").cast("string"), F.col("bin_hi").cast("string"))),
        _rows(pf.category_counts(kept), "category_counts", F.col("name"), F.col("rank"), F.col("count"),
              F.col("value")),
        _rows(pf.correlation_matrix(kept), "correlation", F.col("col_a"), F.col("col_b"), F.col("corr"),
              F.lit(None)),
    ]
    shown = pf.preview_rows(kept, order, preview)
    parts.append(_rows(shown, "preview", F.lit(None), F.col("rank"), F.lit(None),
                       F.to_json(F.struct(*[F.col(f"`{c}`") for c in shown.columns if c != "rank"]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_upload(spark: SparkSession, path: str, order_by: str | list[str] | None = None) -> DataFrame:
    """Read an upload (checked and typed), then profile it."""
    return profile_table(read_uploaded_table(spark, path), order_by)
