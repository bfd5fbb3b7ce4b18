"""Records of CSV files of any size, split among tasks at their true ends.

A quoted field may hold line breaks, so a line is not always a record, and a
task that starts in the middle of a file can't see whether it starts inside
quotes. A first pass therefore notes for every block of a file how quotes
open and close on the way through, for both cases; one small row per block
then tells where each block really starts. A second pass joins lines to
records, and records that reach over the edge of a block are put together
from their parts.

Quotes are special only at the start of a field; within quotes, two stand
for one. Lines end with a line feed, with or without a carriage return.
"""

from __future__ import annotations

import csv
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrilens.session import written


class UnclosedQuote(ValueError):
    """Files whose last quote never closes; ``files`` names them."""

    def __init__(self, files: list[str]):
        super().__init__(f"a quote never closes in {', '.join(files)}")
        self.files = files


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a line ends within quotes, given whether it starts there."""
    at = 0
    while True:
        if inside or line.startswith('"', at):
            at += not inside
            inside = False
            while True:
                at = line.find('"', at) + 1
                if not at:
                    return True
                if not line.startswith('"', at):
                    break
                at += 1
        at = line.find(",", at) + 1
        if not at:
            return False


def text_lines(spark: SparkSession, paths: str | list[str], glob: str | None = None) -> DataFrame:
    """Every line with its file, the block of the file it starts in, and ``nth``, which ascends within a block."""
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(paths).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                     F.monotonically_increasing_id().alias("nth"), "value")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def quote_changes(lines: DataFrame) -> tuple[bool, dict[str, tuple[list[int], list[bool]]], list[str]]:
    """How quotes run through the files.

    Returns whether any line ends within quotes; for every file the blocks
    after which the text goes on within quotes, or no longer does; and the
    files that end there. Only blocks with quotes give a row.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, block), rows in groupby(_rows(batches), lambda r: r[:2]):
            after, other, any_inside = False, True, False
            for _, _, line in rows:
                after, other = ends_inside(line, after), ends_inside(line, other)
                any_inside |= after
            yield pa.RecordBatch.from_pydict({"file": [file], "block": [block], "after": [after], "other": [other], "any": [any_inside]})

    quoted = lines.where(F.contains("value", F.lit('"'))).select("file", "block", "value")
    blocks = quoted.mapInArrow(walk, "file string, block bigint, after boolean, other boolean, any boolean").collect()
    changes, unclosed = {}, []
    for file, rows in groupby(sorted(blocks), lambda r: r["file"]):
        inside, at, states = False, [], []
        for r in rows:
            after = r["other"] if inside else r["after"]
            if after != inside:
                at.append(r["block"])
                states.append(after)
            inside = after
        if at:
            changes[file] = at, states
        if inside:
            unclosed.append(file)
    return any(r["any"] for r in blocks), changes, unclosed


def csv_records(spark: SparkSession, paths: str | list[str], glob: str | None = None, skip_unclosed: bool = False
                ) -> tuple[DataFrame, list[str]]:
    """All records as text, with ``file``, ``block`` and ``nth`` for their order, and the files that can't be read.

    Blank lines are no records. A file that ends within quotes raises
    ``UnclosedQuote``, or is left out and named with ``skip_unclosed``. The
    records are written to the shared folder once.
    """
    lines = text_lines(spark, paths, glob)
    joined, changes, unclosed = quote_changes(lines)
    if unclosed:
        if not skip_unclosed:
            raise UnclosedQuote(unclosed)
        lines = lines.where(~F.col("file").isin(unclosed))
    records = lines.withColumnRenamed("value", "record")
    if joined:
        parts = written(lines.mapInArrow(_joined_lines(changes), "file string, block bigint, nth bigint, record string, "
                                                                 "continues boolean, unfinished boolean"), "csv-parts")
        broken = F.col("continues") | F.col("unfinished")
        records = parts.where(~broken).select("file", "block", "nth", "record")
        if changes:
            order = Window.partitionBy("file").orderBy("block", "nth")
            pieces = parts.where(broken).withColumn("number", F.count_if(~F.col("continues")).over(order))
            whole = pieces.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("block", "nth", "record"))).alias("p"))
            records = records.unionByName(whole.select("file", F.col("p")[0]["block"].alias("block"), F.col("p")[0]["nth"].alias("nth"),
                                                       F.array_join(F.col("p.record"), "\n").alias("record")))
    record = F.regexp_replace("record", r"\r\z", "")
    return written(records.withColumn("record", record).where(F.trim("record") != ""), "csv-records"), unclosed


def _joined_lines(changes: dict[str, tuple[list[int], list[bool]]]):
    def starts_inside(file: str, block: int) -> bool:
        at, states = changes.get(file, ([], []))
        before = bisect_left(at, block)
        return before > 0 and states[before - 1]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "block", "nth", "record", "continues", "unfinished"]
        out = []
        for (file, block), rows in groupby(_rows(batches), lambda r: r[:2]):
            inside = continues = starts_inside(file, block)
            held, first = [], None
            for _, _, nth, line in rows:
                first = nth if first is None else first
                held.append(line)
                inside = ends_inside(line, inside) if '"' in line else inside
                if not inside:
                    out.append((file, block, first, "\n".join(held), continues, False))
                    held, first, continues = [], None, False
                    if len(out) == 5000:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out))], names)
                        out = []
            if held:
                out.append((file, block, first, "\n".join(held), continues, True))
        if out:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*out))], names)

    return join


def header_names(record: str) -> list[str]:
    """Column names from a header line: blank ones are named by place, repeated ones numbered."""
    names: dict[str, None] = {}
    for i, cell in enumerate(next(csv.reader([record.removeprefix("﻿")], strict=False))):
        base = name = cell if cell.strip() else f"column_{i + 1}"
        n = 1
        while name in names:
            n += 1
            name = f"{base}_{n}"
        names[name] = None
    return list(names)


def first_records(records: DataFrame) -> DataFrame:
    """The header of every file, with its place."""
    return records.groupBy("file").agg(F.min_by(F.struct("block", "nth", "record"), F.struct("block", "nth")).alias("h")).select("file", "h.*")


def data_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    return records.join(headers.select("file", "block", "nth"), ["file", "block", "nth"], "left_anti")


def fields(width: int) -> Column:
    """The fields of ``record`` as a struct of texts ``c0``, ``c1``, ...; one more than ``width``, for what lies beyond."""
    schema = ", ".join(f"c{i} string" for i in range(width + 1))
    return F.from_csv("record", F.lit(schema), {"escape": '"', "multiLine": "true", "maxColumns": str(width + 2),
                                                "maxCharsPerColumn": "-1"})


class TooManyFields(ValueError):
    """A record has more fields than the header."""


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """One CSV file, or a folder of files with one header, as a table of texts.

    Records that end early lack their last fields; one with more fields
    than the header raises ``TooManyFields``. An empty field is null.
    """
    records, _ = csv_records(spark, path)
    headers = first_records(records)
    found = headers.groupBy("record").agg(F.min("file").alias("file")).orderBy("file").limit(2).collect()
    if not found:
        return spark.range(0).select()
    if len(found) > 1:
        raise ValueError(f"{found[0]['file']} and {found[1]['file']} have different headers")
    names = header_names(found[0]["record"])
    parsed = written(data_records(records, headers).select(fields(len(names)).alias("f")).select("f.*"), "csv-table")
    if not parsed.where(F.col(f"c{len(names)}").isNotNull()).isEmpty():
        raise TooManyFields(f"{path}: a record has more than {len(names)} fields")
    return parsed.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(names)])
