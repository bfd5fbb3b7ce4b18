"""Uploaded tables of unknown layout: checks, reading and type inference.

An upload is accepted by extension (csv, xlsx; the legacy binary xls
format has no reader here and is refused with a clear message), must be
readable and must hold at least one row. CSV fields are read as text,
the missing-value tokens become null, and each column then takes the
narrowest type that every non-null value parses as: bigint, double,
boolean, else string. The type decision is one aggregate over the table
(one row of counts per column), so inference scales with the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from agrilens.sources.crop_csv import MISSING_TOKENS
from agrilens.sources.csv_records import TooManyFields, UnclosedQuote, read_text_table
from agrilens.sources.workbooks import read_workbooks

SUPPORTED = ("csv", "xlsx")
KNOWN_BUT_UNREADABLE = ("xls",)


class UploadError(ValueError):
    """An upload that cannot be profiled: wrong type, unreadable or empty."""


def extension(path: str) -> str:
    return os.path.splitext(path.rstrip("/"))[1].lower().lstrip(".")


def _null_tokens(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(~F.col(f"`{c}`").isin(MISSING_TOKENS), F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def infer_types(text: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Cast each text column to bigint, double or boolean when all its values fit."""
    cols = [c for c in text.columns if c not in skip]
    if not cols:
        return text
    checks = []
    for i, c in enumerate(cols):
        v = F.trim(F.col(f"`{c}`"))
        checks += [F.count(v).alias(f"n{i}"),
                   F.count(v.try_cast("bigint")).alias(f"l{i}"),
                   F.count(F.when(v.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^(?i)[+-]?(nan|inf|infinity)$"),
                                  v.try_cast("double"))).alias(f"d{i}"),
                   F.count(F.when(F.lower(v).isin("true", "false"), 1)).alias(f"b{i}")]
    row = text.agg(*checks).first()
    out = []
    for i, c in enumerate(cols):
        n, col = row[f"n{i}"], F.trim(F.col(f"`{c}`"))
        if n and row[f"l{i}"] == n:
            out.append(col.try_cast("bigint").alias(c))
        elif n and row[f"d{i}"] == n:
            out.append(col.try_cast("double").alias(c))
        elif n and row[f"b{i}"] == n:
            out.append((F.lower(col) == "true").alias(c))
        else:
            out.append(F.col(f"`{c}`").alias(c))
    return text.select(*out, *[F.col(f"`{c}`") for c in skip if c in text.columns])


def read_uploaded_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one upload (a CSV file or folder, or a folder of workbooks) with inferred types.

    Rows of a CSV that end early lack their last fields. A row with more
    fields than the header, or a quote that never closes, makes the file
    unreadable.
    """
    ext = extension(path)
    if ext in KNOWN_BUT_UNREADABLE:
        raise UploadError(f"{path}: legacy .xls workbooks are not supported; save the file as .xlsx or .csv")
    if ext not in SUPPORTED:
        raise UploadError(f"{path}: unsupported file type {ext!r}; upload a .csv or .xlsx file")
    try:
        if ext == "csv":
            text = read_text_table(spark, path)
            skip: tuple[str, ...] = ()
        else:
            text = read_workbooks(spark, path).drop("source_file", "source_row")
            skip = ()
        text = _null_tokens(text)
        if not text.columns or text.isEmpty():
            raise UploadError(f"{path}: the table has no rows")
    except UploadError:
        raise
    except (UnclosedQuote, TooManyFields) as exc:
        raise UploadError(f"{path}: the file could not be read: {exc}") from exc
    except (AnalysisException, Exception) as exc:
        raise UploadError(f"{path}: the file could not be read ({type(exc).__name__})") from exc
    return infer_types(text, skip)
