"""Profile a folder of uploaded files, each with columns of its own, in one run.

All files are cut into cells of (file, column, value), so a single set of
aggregates serves them all, however many there are and however different
their columns. Equal values are counted before anything else, inside each
task first; every other figure comes from these counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrilens.functions.numeric import decimal_text_to_double
from agrilens.session import written
from agrilens.sources.crop_csv import MISSING_TOKENS
from agrilens.sources.csv_records import csv_records, data_records, fields, first_records, header_names
from agrilens.sources.workbooks import workbook_records

SUPPORTED = ("csv", "xlsx", "xls")
COLUMN = ["file_name", "position"]


def file_name(uri: str) -> Column:
    """The last part of a file's address, as people see it."""
    return F.url_decode(F.replace(F.regexp_extract(uri, "([^/]*)$", 1), F.lit("+"), F.lit("%2B")))


@dataclass
class FolderProfile:
    """``columns``: one row per usable file and column, or per unusable file with its error.

    ``details``: the rest of each column's profile, as (file_name,
    column_name, part, item, number, text).
    """

    columns: DataFrame
    details: DataFrame


def _csv_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Headers and rows of all CSV files as arrays, and the files with an open quote."""
    records, unclosed = csv_records(spark, folder, "*.[cC][sS][vV]", skip_unclosed=True)

    @F.pandas_udf("array<string>")
    def names(record: pd.Series) -> pd.Series:
        return record.map(header_names)

    headers = written(first_records(records).withColumn("names", names("record")), "csv-headers")
    width = headers.agg(F.coalesce(F.max(F.size("names")), F.lit(0))).first()[0]
    parsed = fields(width)
    rows = data_records(records, headers).withColumn("f", parsed).select(
        file_name("file").alias("file_name"), F.array(*[F.col(f"f.c{i}") for i in range(width + 1)]).alias("fields"))
    return headers.select(file_name("file").alias("file_name"), "names"), rows, [unquote(uri.rsplit("/", 1)[-1]) for uri in unclosed]


def profile_folder(spark: SparkSession, folder: str) -> FolderProfile:
    """Profile every file of ``folder``; the errors are 'unsupported', 'unreadable' and 'empty'.

    A CSV file is unreadable when a quote never closes or a record has more
    fields than the header; so are broken workbooks and the old ``.xls``
    format. Columns without any value are left out.
    """
    uris = spark.read.format("binaryFile").load(folder).inputFiles()  # names only; empty files are among them
    files = spark.createDataFrame([(unquote(uri.rsplit("/", 1)[-1]),) for uri in uris], "file_name string")
    headers, rows, unclosed = _csv_rows(spark, folder)
    sheets = written(workbook_records(spark, folder), "sheets").withColumn("file_name", file_name("file"))
    headers = headers.unionByName(sheets.where("row = 1").select("file_name", F.col("fields").alias("names")))
    rows = rows.unionByName(sheets.where("row > 1").select("file_name", "fields"))
    broken = sheets.where("row = 0").select("file_name")

    last = F.array_max(F.transform("fields", lambda v, i: F.when(v.isNotNull(), i + 1)))
    sizes = rows.groupBy("file_name").agg(F.count("*").alias("row_count"), F.max(last).alias("width"))
    extension = F.lower(F.regexp_extract("file_name", r"\.([^.]*)$", 1))
    unreadable = (extension == "xls") | F.col("file_name").isin(unclosed) | F.col("broken").isNotNull() | (F.col("width") > F.size("names"))
    state = (files.join(headers, "file_name", "left").join(sizes, "file_name", "left")
             .join(broken.withColumn("broken", F.lit(True)), "file_name", "left")
             .withColumn("error", F.when(~extension.isin(*SUPPORTED), "unsupported").when(unreadable, "unreadable")
                         .when(F.col("row_count").isNull(), "empty")))
    state = written(state.select("file_name", "names", "row_count", "error"), "upload-files")

    cells = rows.select("file_name", F.posexplode("fields").alias("position", "value")).where(~F.col("value").isin(MISSING_TOKENS))
    values = written(cells.groupBy(*COLUMN, "value").agg(F.count("*").alias("n")), "upload-values")
    names = state.where("error is null").select("file_name", "row_count", F.posexplode("names").alias("position", "column_name"))
    counts = values.groupBy(*COLUMN).agg(F.sum("n").alias("present"), F.count("*").alias("unique_count"))
    usable = names.join(counts, COLUMN).select("file_name", "column_name", F.lit(None).cast("string").alias("error"), "row_count",
                                               (F.col("row_count") - F.col("present")).alias("missing_count"), "unique_count")
    null = F.lit(None)
    refused = state.where("error is not null").select("file_name", null.cast("string").alias("column_name"), "error", *[
        null.cast("bigint").alias(c) for c in ("row_count", "missing_count", "unique_count")])
    details = column_details(values).join(names.select(*COLUMN, "column_name"), COLUMN)
    return FolderProfile(usable.unionByName(refused), details.select("file_name", "column_name", "part", "item", "number", "text"))


def column_details(values: DataFrame, top: int = 5) -> DataFrame:
    """Ranges, means and frequent values of every column, from the counts of its values.

    A column is numeric when all its values are numbers, else a column of
    times when all are dates or timestamps.
    """
    number, time = decimal_text_to_double("value"), F.trim("value").try_cast("timestamp")
    typed = values.withColumns({"v": number, "t": time})
    kinds = typed.groupBy(*COLUMN).agg(
        (F.count("v") == F.count("*")).alias("numeric"), (F.count("t") == F.count("*")).alias("temporal"),
        F.sum("n").alias("present"), F.try_divide(F.sum(F.col("v") * F.col("n")), F.sum("n")).alias("mean"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.min("t").alias("first"), F.max("t").alias("last"))
    square = F.col("n") * F.pow(F.col("v") - F.col("mean"), 2)
    spread = typed.join(kinds.where("numeric").select(*COLUMN, "mean"), COLUMN).groupBy(*COLUMN).agg(F.sum(square).alias("squares"))
    numeric = kinds.where("numeric").join(spread, COLUMN).withColumn("std", F.sqrt(F.try_divide("squares", F.col("present") - 1)))
    numbers = numeric.select(*COLUMN, F.lit("numeric").alias("part"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).alias("number")) for c in ("min", "max", "mean", "std")])))
    times = kinds.where("temporal and not numeric").select(*COLUMN, F.lit("datetime").alias("part"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("string").alias("text")) for c in ("first", "last")])))
    rank = F.row_number().over(Window.partitionBy(*COLUMN).orderBy(F.col("n").desc(), "value"))
    frequent = values.withColumn("rank", rank).where(F.col("rank") <= top).select(
        *COLUMN, F.lit("top_values").alias("part"), F.col("rank").cast("string").alias("item"),
        F.col("n").cast("double").alias("number"), F.col("value").alias("text"))
    return frequent.unionByName(numbers, allowMissingColumns=True).unionByName(times, allowMissingColumns=True)
