"""Profiling of any table: completeness, distinct counts, statistics,
frequent values, histograms, correlations and a preview.

Column kinds: numeric = integer and floating types; datetime = date and
timestamp types; categorical = everything else, booleans included. A value
is missing when it is null or NaN. Empty columns (every value missing) are
dropped before any other figure is computed.

Only per-column figures (bounded by the number of columns, or columns x
bins) ever reach the driver. Wide per-value work is unpivoted into
``(name, value)`` rows and aggregated by Spark, so a column with billions of
distinct values is shuffled and counted like any other aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrilens.functions import is_finite, round_half_away
from agrilens.session import literal_frame

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def kind_of(dtype: T.DataType) -> str:
    if isinstance(dtype, INTEGER_TYPES + FLOAT_TYPES):
        return "numeric"
    if isinstance(dtype, DATETIME_TYPES):
        return "datetime"
    return "categorical"


def _present(field: T.StructField) -> Column:
    """True when the field's value is not missing (not null, not NaN)."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, FLOAT_TYPES):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def non_missing_counts(table: DataFrame) -> dict[str, int]:
    """Non-missing value count of every column, in one aggregate (one row)."""
    fields = table.schema.fields
    if not fields:
        return {}
    row = table.agg(*[F.count(F.when(_present(f), 1)).alias(f"c{i}") for i, f in enumerate(fields)]).first()
    return {f.name: row[f"c{i}"] for i, f in enumerate(fields)}


def drop_empty_columns(table: DataFrame) -> DataFrame:
    """The table without the columns whose every value is missing.

    A table with no rows keeps no column. Infinity is a value, not missing.
    """
    counts = non_missing_counts(table)
    keep = [f.name for f in table.schema.fields if counts.get(f.name, 0) > 0]
    return table.select(*[_q(c) for c in keep])


def _kinds(table: DataFrame) -> list[tuple[int, T.StructField, str]]:
    return [(i + 1, f, kind_of(f.dataType)) for i, f in enumerate(table.schema.fields)]


def column_profile(table: DataFrame, already_dropped: bool = False) -> DataFrame:
    """Per column: type, kind, missing count and share, exact distinct count."""
    table = table if already_dropped else drop_empty_columns(table)
    fields = table.schema.fields
    spark = table.sparkSession
    schema = ("position int, name string, dtype string, kind string, missing_count bigint, "
              "missing_pct double, unique_count bigint")
    if not fields:
        return literal_frame(spark, [], schema)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = _q(f.name)
        value = (c + F.lit(0.0)).cast(f.dataType) if isinstance(f.dataType, FLOAT_TYPES) else c
        aggs += [F.count(F.when(~_present(f), 1)).alias(f"m{i}"),
                 F.count_distinct(F.when(_present(f), value)).alias(f"u{i}")]
    one = table.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(i + 1).alias("position"), F.lit(f.name).alias("name"),
        F.lit(f.dataType.simpleString()).alias("dtype"), F.lit(kind_of(f.dataType)).alias("kind"),
        F.col(f"m{i}").alias("missing_count"), F.col(f"u{i}").alias("unique_count"))
        for i, f in enumerate(fields)])
    return one.select("_rows", F.inline(rows)).select(
        F.col("position").cast("int"), "name", "dtype", "kind", "missing_count",
        F.coalesce(round_half_away(F.try_divide(F.col("missing_count") * F.lit(100.0), F.col("_rows")), 1),
                   F.lit(0.0)).alias("missing_pct"),
        "unique_count")


def table_summary(table: DataFrame) -> DataFrame:
    """Rows, remaining columns, share of missing cells and column counts by kind."""
    table = drop_empty_columns(table)
    kinds = [k for _, _, k in _kinds(table)]
    fields = table.schema.fields
    missing = [F.count(F.when(~_present(f), 1)) for f in fields]
    total_missing = missing[0] if missing else F.lit(0)
    for m in missing[1:]:
        total_missing = total_missing + m
    ncols = len(fields)
    out = table.agg(F.count(F.lit(1)).alias("row_count"), total_missing.alias("_missing"))
    cells = F.col("row_count") * F.lit(ncols)
    pct = F.when(cells > 0, round_half_away(F.col("_missing") * F.lit(100.0) / cells, 1)).otherwise(F.lit(0.0))
    return out.select(
        F.col("row_count").cast("long"), F.lit(ncols).cast("int").alias("column_count"),
        pct.cast("double").alias("missing_pct"),
        F.lit(kinds.count("numeric")).cast("int").alias("numeric_column_count"),
        F.lit(kinds.count("categorical")).cast("int").alias("categorical_column_count"))


def _numeric_long(table: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Finite non-null values of the numeric columns as (name, value double) rows."""
    pairs = F.array(*[F.struct(F.lit(f.name).alias("name"), _q(f.name).cast("double").alias("value"))
                      for f in fields])
    return table.select(F.inline(pairs)).where(F.col("value").isNotNull() & is_finite("value"))


def exact_medians(long: DataFrame, buckets: int = 1000, listed: int = 100_000) -> dict[str, float | None]:
    """Exact median of every ``name`` over ``(name, value)`` rows, in a few passes whatever the values.

    A mergeable quantile sketch brackets each middle rank between two values
    of the column, about ``buckets`` / 3 times fewer than before. The next
    pass counts exactly what lies below, at and within the bracket, and
    sketches its inside again. Once at most ``listed`` values are left, they
    are counted one by one.
    """
    shares = [i / buckets for i in range(buckets + 1)]

    def sketch(value: Column) -> Column:
        return F.percentile_approx(value, shares, 10 * buckets).alias("q")

    def bracket(q: list[float], rank: int, n: int) -> tuple[float, float]:
        at = rank * buckets // max(1, n)
        return q[max(0, at - 1)], q[min(buckets, at + 2)]

    ranks: dict[str, list[int]] = {}
    open_: dict[tuple[str, int], tuple[float, float, float, float]] = {}  # bracket, and bounds that surely hold the rank
    found: dict[tuple[str, int], float] = {}
    for r in long.groupBy("name").agg(F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
                                      sketch(F.col("value"))).collect():
        ranks[r["name"]] = sorted({(r["n"] - 1) // 2, r["n"] // 2}) if r["n"] else []
        for k in ranks[r["name"]]:
            open_[r["name"], k] = (*bracket(r["q"], k, r["n"]), r["lo"], r["hi"])
    v, lo, hi = F.col("value"), F.col("at.lo"), F.col("at.hi")
    few: dict[tuple[str, int], tuple[float, float, int]] = {}

    def within(brackets: dict[tuple[str, int], tuple]) -> DataFrame:
        by_name: dict[str, list] = {}
        for (name, k), (low, high, *_) in brackets.items():
            by_name.setdefault(name, []).append(F.struct(F.lit(k).cast("bigint").alias("k"), F.lit(low).alias("lo"), F.lit(high).alias("hi")))
        known = F.create_map(*[c for name, at in by_name.items() for c in (F.lit(name), F.array(*at))])
        return long.where(F.col("name").isin(list(by_name)) & v.isNotNull()).select(
            "name", "value", F.explode(F.element_at(known, F.col("name"))).alias("at"))

    while open_:
        inside = (v > lo) & (v < hi)
        counts = within(open_).groupBy("name", "at.k").agg(
            F.count_if(v < lo).alias("below"), F.count_if(v == lo).alias("at_lo"), F.count_if(inside).alias("inside"),
            F.count_if((v == hi) & (lo != hi)).alias("at_hi"), sketch(F.when(inside, v))).collect()
        for r in counts:
            key = r["name"], r["k"]
            low, high, least, most = open_.pop(key)
            rank = r["k"] - r["below"]
            if rank < 0:
                open_[key] = least, low, least, low
            elif rank < r["at_lo"]:
                found[key] = low
            elif rank >= r["at_lo"] + r["inside"] + r["at_hi"]:
                open_[key] = high, most, high, most
            elif rank >= r["at_lo"] + r["inside"]:
                found[key] = high
            elif r["inside"] <= listed:
                few[key] = low, high, rank - r["at_lo"]
            else:
                open_[key] = (*bracket(r["q"], rank - r["at_lo"], r["inside"]), low, high)
    if few:
        passed = dict.fromkeys(few, 0)
        values = within(few).where((v > lo) & (v < hi)).groupBy("name", "at.k", "value").count().collect()
        for r in sorted(values, key=lambda r: r["value"]):
            key = r["name"], r["k"]
            if passed[key] <= few[key][2] < passed[key] + r["count"]:
                found[key] = r["value"]
            passed[key] += r["count"]
    return {name: (found[name, k[0]] + found[name, k[-1]]) / 2.0 if k else None for name, k in ranks.items()}


def numeric_profile(table: DataFrame, already_dropped: bool = False) -> DataFrame:
    """min, max, mean (3 dp), exact median and sample std (3 dp) of numeric columns.

    Statistics use finite non-null values only; floats widen to double.
    """
    table = table if already_dropped else drop_empty_columns(table)
    fields = [f for _, f, k in _kinds(table) if k == "numeric"]
    spark = table.sparkSession
    schema = "name string, min double, max double, mean double, median double, std double"
    if not fields:
        return literal_frame(spark, [], schema)
    long = _numeric_long(table, fields)
    medians = exact_medians(long)
    order = {f.name: i for i, f in enumerate(fields)}
    stats = long.groupBy("name").agg(
        F.min("value").alias("min"), F.max("value").alias("max"),
        round_half_away(F.avg("value"), 3).alias("mean"),
        round_half_away(F.stddev_samp("value"), 3).alias("std"),
        F.count("value").alias("n"))
    median_map = F.create_map(*[x for name, v in medians.items()
                                for x in (F.lit(name), F.lit(v).cast("double"))]) if medians else None
    names = literal_frame(spark, [(f.name, order[f.name]) for f in fields], "name string, pos int")
    out = names.join(stats, "name", "left")
    median = F.try_element_at(median_map, F.col("name")) if median_map is not None else F.lit(None)
    return out.orderBy("pos").select(
        "name", "min", "max", "mean", median.cast("double").alias("median"),
        F.when(F.col("n") >= 2, F.col("std")).alias("std"))


def approx_numeric_profile(table: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """min, max and exact mean with an approximate median (rank error <= n / accuracy)."""
    table = drop_empty_columns(table)
    fields = [f for _, f, k in _kinds(table) if k == "numeric"]
    spark = table.sparkSession
    schema = "name string, min double, max double, mean double, approx_median double"
    if not fields:
        return literal_frame(spark, [], schema)
    long = _numeric_long(table, fields)
    stats = long.groupBy("name").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"))
    names = literal_frame(spark, [(f.name,) for f in fields], "name string")
    return names.join(stats, "name", "left").select("name", "min", "max", "mean", "approx_median")


def approx_column_profile(table: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Exact missing counts and HyperLogLog distinct counts per column.

    Columns whose estimate is small are recounted exactly in a second,
    cheap pass (their few distinct values shrink map-side), so small
    cardinalities are exact and large ones carry the sketch's error only.
    """
    table = drop_empty_columns(table)
    fields = table.schema.fields
    spark = table.sparkSession
    if not fields:
        return literal_frame(spark, [], "name string, missing_count bigint, approx_unique bigint")

    def value(f):
        c = _q(f.name)
        c = (c + F.lit(0.0)).cast(f.dataType) if isinstance(f.dataType, FLOAT_TYPES) else c
        return F.when(_present(f), c)

    aggs = []
    for i, f in enumerate(fields):
        aggs += [F.count(F.when(~_present(f), 1)).alias(f"m{i}"),
                 F.approx_count_distinct(value(f), rsd).alias(f"u{i}")]
    row = table.agg(*aggs).first()
    small = [i for i, _ in enumerate(fields) if row[f"u{i}"] < exact_below]
    exact = {}
    if small:
        erow = table.agg(*[F.count_distinct(value(fields[i])).alias(f"e{i}") for i in small]).first()
        exact = {i: erow[f"e{i}"] for i in small}
    data = [(f.name, int(row[f"m{i}"]), int(exact.get(i, row[f"u{i}"]))) for i, f in enumerate(fields)]
    return literal_frame(spark, data, "name string, missing_count bigint, approx_unique bigint")


def datetime_profile(table: DataFrame) -> DataFrame:
    """Earliest and latest value of each date and timestamp column, as text.

    Dates print as YYYY-MM-DD; timestamps in UTC as YYYY-MM-DD HH:MM:SS.ffffff.
    """
    table = drop_empty_columns(table)
    fields = [f for _, f, k in _kinds(table) if k == "datetime"]
    spark = table.sparkSession
    if not fields:
        return literal_frame(spark, [], "name string, min_value string, max_value string")
    tz = spark.conf.get("spark.sql.session.timeZone")

    def text(c, dtype):
        if isinstance(dtype, T.DateType):
            return F.date_format(c, "yyyy-MM-dd")
        if isinstance(dtype, T.TimestampType):
            c = F.to_utc_timestamp(c, tz)
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")

    one = table.agg(*[x for i, f in enumerate(fields) for x in (
        F.min(_q(f.name)).alias(f"lo{i}"), F.max(_q(f.name)).alias(f"hi{i}"))])
    rows = F.array(*[F.struct(F.lit(f.name).alias("name"),
                              text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
                              text(F.col(f"hi{i}"), f.dataType).alias("max_value"))
                     for i, f in enumerate(fields)])
    return one.select(F.inline(rows))


def _as_text(f: T.StructField) -> Column:
    c = _q(f.name)
    if isinstance(f.dataType, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def _top_values_of(table: DataFrame, fields: list[T.StructField], k: int) -> DataFrame:
    spark = table.sparkSession
    if not fields:
        return literal_frame(spark, [], "name string, rank int, value string, count bigint")
    pairs = F.array(*[F.struct(F.lit(f.name).alias("name"), _as_text(f).alias("value")) for f in fields])
    counts = (table.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("name", "value").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("name").orderBy(F.col("count").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("name", "rank", "value", "count"))


def top_values(table: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent non-null values of every categorical column.

    Ties in count go to the smaller value. The per-column top-k is a
    partitioned ``row_number`` filter, which Spark limits per map partition
    before the shuffle.
    """
    table = drop_empty_columns(table)
    fields = [f for _, f, kd in _kinds(table) if kd == "categorical"]
    return _top_values_of(table, fields, k)


def category_counts(table: DataFrame, max_charts: int = 4, k: int = 10, min_distinct: int = 2,
                    max_distinct: int = 20, max_ratio: float = 0.8) -> DataFrame:
    """Top-k value counts of the first chartable categorical columns.

    A column is chartable with 2-20 distinct non-null values making up at
    most 80 % of the row count.
    """
    table = drop_empty_columns(table)
    fields = [f for _, f, kd in _kinds(table) if kd == "categorical"]
    if not fields:
        return _top_values_of(table, [], k)
    row = table.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_distinct(_as_text(f)).alias(f"d{i}") for i, f in enumerate(fields)]).first()
    rows = row["_rows"]
    chosen = []
    for i, f in enumerate(fields):
        d = row[f"d{i}"]
        if rows and min_distinct <= d <= max_distinct and d / rows <= max_ratio:
            chosen.append(f)
        if len(chosen) == max_charts:
            break
    return _top_values_of(table, chosen, k)


def histograms(table: DataFrame, bins: int = 10, max_columns: int = 6) -> DataFrame:
    """Equal-width histograms of the first numeric columns, empty bins included.

    A value v falls in the largest bin i with lo + i * step <= v (capped at
    the last bin, which is closed). Columns with under 2 distinct finite
    values get no histogram but still use one of the places.
    """
    table = drop_empty_columns(table)
    spark = table.sparkSession
    schema = "name string, bin int, bin_lo double, bin_hi double, count bigint"
    fields = [f for _, f, k in _kinds(table) if k == "numeric"][:max_columns]
    if not fields:
        return literal_frame(spark, [], schema)
    long = _numeric_long(table, fields)
    bounds = {r["name"]: (r["lo"], r["hi"]) for r in long.groupBy("name").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    charted = [f.name for f in fields if f.name in bounds and bounds[f.name][0] < bounds[f.name][1]]
    if not charted:
        return literal_frame(spark, [], schema)
    lo_map = F.create_map(*[x for n in charted for x in (F.lit(n), F.lit(bounds[n][0]))])
    step_map = F.create_map(*[x for n in charted for x in (F.lit(n), F.lit((bounds[n][1] - bounds[n][0]) / bins))])
    lo, step = F.element_at(lo_map, F.col("name")), F.element_at(step_map, F.col("name"))
    guess = F.least(F.greatest(F.floor((F.col("value") - lo) / step), F.lit(0)), F.lit(bins - 1))
    fixed = (F.when(lo + guess * step > F.col("value"), guess - 1)
             .when((guess < bins - 1) & (lo + (guess + 1) * step <= F.col("value")), guess + 1)
             .otherwise(guess))
    counts = (long.where(F.col("name").isin(charted))
              .groupBy("name", fixed.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    steps = {n: (bounds[n][1] - bounds[n][0]) / bins for n in charted}
    frame = literal_frame(
        spark,
        [(n, i, bounds[n][0] + i * steps[n], bounds[n][0] + (i + 1) * steps[n]) for n in charted for i in range(bins)],
        "name string, bin int, bin_lo double, bin_hi double")
    return (frame.join(counts, ["name", "bin"], "left")
            .select("name", "bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def pair_moments(table: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Co-moments of every pair of columns over the rows where both are finite: i, j (i <= j), n, x, y, xx, yy, xy.

    A batch of rows is one matrix with zeros for what is missing, and one
    more that tells what is there; their products hold the sums of all
    pairs at once. Values are taken from their column's mean, which keeps the sums
    exact for columns far from zero. A task gives one row per pair.
    """
    finite = [F.when(is_finite(_q(f.name).cast("double")), _q(f.name).cast("double")) for f in fields]
    means = np.array([m or 0.0 for m in table.agg(*[F.avg(c) for c in finite]).first()])
    upper = np.triu_indices(len(fields))
    names = ["n", "x", "y", "xx", "yy", "xy"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), len(upper[0])))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float) - means
            there = np.isfinite(x)
            x[~there] = 0
            there = there.astype(float)
            only, square = x.T @ there, (x * x).T @ there
            sums += [m[upper] for m in (there.T @ there, only, only.T, square, square.T, x.T @ x)]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*upper, *sums)], ["i", "j", *names])

    parts = table.select(*[c.alias(f"c{i}") for i, c in enumerate(finite)]).mapInArrow(
        add_up, "i bigint, j bigint, " + ", ".join(f"{n} double" for n in names))
    return parts.groupBy("i", "j").agg(*[F.sum(n).alias(n) for n in names])


def correlation_matrix(table: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns (2 dp), over the rows where both are finite.

    Null when fewer than 2 rows or a flat column leaves nothing to divide by.
    """
    table = drop_empty_columns(table)
    fields = [f for _, f, k in _kinds(table) if k == "numeric"]
    spark = table.sparkSession
    if len(fields) < 2:
        return literal_frame(spark, [], "col_a string, col_b string, corr double")

    def spread(a: str, b: str) -> Column:
        return F.col(a + b) - F.col(a) * F.col(b) / F.col("n")

    flat = F.greatest(*[(spread(c, c) <= F.col(c + c) * 1e-13).cast("int") for c in "xy"]) == 1  # rounding leaves that much
    r = F.when((F.col("n") >= 2) & ~flat, spread("x", "y") / F.sqrt(spread("x", "x") * spread("y", "y")))
    names = F.array(*[F.lit(f.name) for f in fields])
    pairs = pair_moments(table, fields).select("i", "j", round_half_away(r, 2).alias("corr"))
    both = pairs.unionByName(pairs.where("i != j").select(F.col("j").alias("i"), F.col("i").alias("j"), "corr"))
    return both.select(F.get(names, F.col("i").cast("int")).alias("col_a"), F.get(names, F.col("j").cast("int")).alias("col_b"), "corr")


def preview_rows(table: DataFrame, order_by: str | list[str], n: int = 15) -> DataFrame:
    """The first n rows in the given order, NaN and infinities shown as null.

    ``orderBy + limit`` keeps only n rows per partition before the merge.
    """
    table = drop_empty_columns(table)
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    keys = [k for k in keys if k in table.columns]
    if not table.columns:
        return literal_frame(table.sparkSession, [], "rank int")
    if not keys:
        keys = [table.columns[0]]
    cols = []
    for f in table.schema.fields:
        c = _q(f.name)
        if isinstance(f.dataType, FLOAT_TYPES):
            c = F.when(is_finite(c), c)
        cols.append(c.alias(f.name))
    first = table.orderBy(*[_q(k).asc_nulls_last() for k in keys]).limit(n)
    w = Window.orderBy(*[_q(k).asc_nulls_last() for k in keys])
    return first.select(F.row_number().over(w).cast("int").alias("rank"), *cols)
