"""Workbook (.xlsx) export and import.

Export is a Spark data source. The selected rows are grouped by a key, every
group is split into parts of about ``rows_per_file`` rows, and each task
streams its sorted parts into files of a staging folder, row by row. When all
tasks are done, the finished files are moved into place and a report is
written last, so a failed or repeated task leaves no half-written workbook.
The folder is a path or URI (``s3://``, ``hdfs://``, ``gs://``), reached through
``pyarrow.fs``; no shared mount is needed.

Import reads a folder with the ``binaryFile`` source and streams each file's
first sheet into rows.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from xml.etree.ElementTree import ParseError

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from agrilens.operators.messages import join_small
from agrilens.operators.selection import Selection, filter_selection
from agrilens.session import written
from agrilens.sources.xlsx import MAX_SHEET_ROWS, first_sheet, write_workbook

# Export layout: stored column -> header, in sheet order.
EXPORT_COLUMNS = [
    ("year", "Year"), ("state_name", "State"), ("dist_name", "District"), ("crop", "Crop"),
    ("area_ha", "Area (ha)"), ("yield_kg_per_ha", "Yield (kg/ha)"), ("n_req_kg_per_ha", "N req (kg/ha)"),
    ("p_req_kg_per_ha", "P req (kg/ha)"), ("k_req_kg_per_ha", "K req (kg/ha)"), ("temperature_c", "Temp (C)"),
    ("humidity_pct", "Humidity (%)"), ("ph", "pH"), ("rainfall_mm", "Rainfall (mm)"),
]
SHEET_NAME = "Crop Data"
MIN_WIDTH, MAX_WIDTH = 12, 30
ROWS_AT_ONCE = 10_000
REPORT = "group string, part int, path string, rows bigint, widths array<int>"


def file_stem(key) -> str:
    """A file name for a group: its plain characters, and a digest that tells similar groups apart."""
    if key is None:
        return "none"
    plain = re.sub(r"[^A-Za-z0-9]+", "-", str(key))[:60].strip("-")
    return f"{plain or 'group'}-{hashlib.sha256(str(key).encode()).hexdigest()[:12]}"


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


@dataclass
class WrittenFiles(WriterCommitMessage):
    """What one task wrote: its staging folder and a report line for every file."""

    staged: str
    files: list[dict]


class WorkbookWriter(DataSourceWriter):
    """Writes rows of (group, part, widths, cells ...), sorted by group and part, as one workbook for each part."""

    def __init__(self, folder: str, run: str, header: list[str]):
        self.folder, self.run, self.header = folder.rstrip("/"), run, header

    def staging(self) -> tuple[fs.FileSystem, str, str]:
        files, root = file_system(self.folder)
        return files, root, f"{root}/_writing-{self.run}"

    def write(self, iterator: Iterator[Row]) -> WrittenFiles:
        files, _, staging = self.staging()
        staged = f"{staging}/{uuid.uuid4().hex}"  # of this attempt alone
        files.create_dir(staged)
        done = []
        for (group, part), rows in groupby(iterator, key=lambda r: (r[0], r[1])):
            first = next(rows)
            name = f"{file_stem(group)}-{part:04d}.xlsx"
            with files.open_output_stream(f"{staged}/{name}") as out:
                n = write_workbook(out, SHEET_NAME, self.header, first[2], (r[3:] for r in chain([first], rows)))
            done.append({"group": group, "part": part, "path": f"{self.folder}/{name}", "rows": n, "widths": first[2]})
        return WrittenFiles(staged, done)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        files, root, staging = self.staging()
        files.create_dir(root)
        done = []
        for message in filter(None, messages):
            for file in message.files:
                name = os.path.basename(file["path"])
                files.move(f"{message.staged}/{name}", f"{root}/{name}")
                done.append(json.dumps(file))
        with files.open_output_stream(f"{root}/export-{self.run}.jsonl") as out:
            out.write("\n".join(done).encode())
        self.clear(files, staging)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        files, _, staging = self.staging()
        self.clear(files, staging)

    def clear(self, files: fs.FileSystem, staging: str) -> None:
        """Remove the staging folder that this run made."""
        if files.get_file_info(staging).type == fs.FileType.Directory:
            files.delete_dir(staging)


class WorkbookSink(DataSource):
    """The data source ``workbooks``, for writing."""

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def writer(self, schema, overwrite: bool) -> WorkbookWriter:
        return WorkbookWriter(self.options["path"], self.options["run"], schema.names[3:])


def export_workbooks(df: DataFrame, out_dir: str, by: str = "state_name",
                     selection: Selection | dict | None = None, rows_per_file: int = 500_000) -> DataFrame:
    """Write the selected records as workbooks, one per group (more for big groups).

    Returns one row per file written: (group, part, path, rows, widths). The
    same rows lie in the folder as ``export-<run>.jsonl``, which is written
    last. Rows are ordered by year, state and district inside each file.
    Columns are as wide as the group's longest text in them, from 12 to 30.
    """
    if rows_per_file >= MAX_SHEET_ROWS:
        raise ValueError("rows_per_file must leave room for the header row")
    spark = df.sparkSession
    rows = filter_selection(df, selection)
    longest = [F.greatest(F.lit(len(label)), F.max(F.length(F.col(c).cast("string")))) for c, label in EXPORT_COLUMNS]
    widths = F.array(*[F.greatest(F.lit(MIN_WIDTH), F.least(F.lit(MAX_WIDTH), n + 2)) for n in longest])
    parts = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) * F.lit(1.3) / F.lit(rows_per_file))).cast("int")
    plan = rows.groupBy(F.col(by).alias("_key")).agg(parts.alias("_parts"), widths.alias("_widths"))
    keyed = join_small(rows, plan, rows[by].eqNullSafe(plan["_key"]), "inner")
    row_key = ["id"] if "id" in rows.columns else [c for c, _ in EXPORT_COLUMNS]
    keyed = keyed.withColumn("_part", F.pmod(F.xxhash64(*row_key), F.col("_parts")).cast("int"))
    order = [F.col(c).asc_nulls_last() for c in ("_key", "_part", "year", "state_name", "dist_name")]
    sheets = keyed.repartition("_key", "_part").sortWithinPartitions(*order).select(
        F.col("_key").cast("string"), "_part", "_widths", *[F.col(c).alias(label) for c, label in EXPORT_COLUMNS])

    run = uuid.uuid4().hex[:12]
    spark.dataSource.register(WorkbookSink)
    sheets.write.format("workbooks").option("run", run).mode("append").save(out_dir)
    return spark.read.schema(REPORT).json(f"{out_dir.rstrip('/')}/export-{run}.jsonl")


def sheet_header(rows: list[list]) -> list[str]:
    """Column names from a sheet's first row: blank ones are named by place, repeated ones numbered."""
    return header_names(rows[0] if rows else [], max(map(len, rows), default=0))


def header_names(first: list, width: int) -> list[str]:
    names: dict[str, None] = {}
    for i in range(width):
        cell = first[i] if i < len(first) else None
        base = name = str(cell) if cell is not None and str(cell).strip() else f"column_{i + 1}"
        n = 1
        while name in names:
            n += 1
            name = f"{base}_{n}"
        names[name] = None
    return list(names)


def sheet_records(path: str, content: bytes) -> Iterator[tuple[str, int, list | None]]:
    """(file, row, fields) of a workbook's first sheet; the header comes last, when the widest row is known."""
    try:
        _, rows = first_sheet(content)
        first = next(rows, None)
        if first is None:
            return
        width = len(first)
        for number, fields in enumerate(rows, 2):
            width = max(width, len(fields))
            yield path, number, fields
        yield path, 1, header_names(first, width)
    except (zipfile.BadZipFile, zlib.error, ParseError, KeyError, IndexError, AttributeError, StopIteration):
        yield path, 0, None


def workbook_records(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of every workbook of a folder as arrays of texts, the header at ``row`` 1; a broken file has a row 0."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(folder)

    def rows(batches):
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                records = sheet_records(path, bytes(content))
                while some := list(islice(records, ROWS_AT_ONCE)):
                    yield pd.DataFrame(some, columns=["file", "row", "fields"])

    return files.select(F.col("_metadata.file_path").alias("path"), "content").mapInPandas(rows, "file string, row int, fields array<string>")


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """All workbooks of a folder, first sheet each, first row as header, as text columns.

    Columns are the union of the headers (see ``sheet_header``); a file
    lacking a column gives nulls there. ``source_file`` names each row's file
    and ``source_row`` its sheet row. The files are parsed once, into the
    shared folder. Raises ValueError for a file that is no workbook.
    """
    records = written(workbook_records(spark, folder), "sheets")
    broken = records.where("row = 0").first()
    if broken:
        raise ValueError(f"{broken.file}: not a readable workbook")
    headers = records.where("row = 1").select("file", F.col("fields").alias("names"))
    layouts = headers.groupBy("names").agg(F.min("file").alias("file")).orderBy("file").collect()
    names = dict.fromkeys(name for layout in layouts for name in layout.names)
    cells = [F.get("fields", (F.array_position("names", n) - 1).cast("int")).alias(n) for n in names]
    return records.where("row > 1").join(headers, "file").select(
        *cells, F.col("file").alias("source_file"), F.col("row").alias("source_row"))


def export_rows(df: DataFrame, selection: Selection | dict | None = None) -> DataFrame:
    """Selected records with display headers, ordered by year, state, district.

    The remaining columns (and the key, when present) break ties so the
    order is total and the export is the same on every run.
    """
    cols = [c for c, _ in EXPORT_COLUMNS]
    rows = filter_selection(df, selection)
    order = ["year", "state_name", "dist_name"] + [c for c in cols if c not in ("year", "state_name", "dist_name")]
    if "id" in rows.columns:
        order.append("id")
    return rows.orderBy(*[F.col(c).asc_nulls_last() for c in order]).select(
        *[F.col(c).alias(label) for c, label in EXPORT_COLUMNS])


def export_csv(df: DataFrame, out_dir: str, selection: Selection | dict | None = None) -> DataFrame:
    """Write the selected records as headed CSV part files, range-ordered; returns the rows."""
    rows = export_rows(df, selection)
    rows.write.mode("overwrite").option("header", True).csv(out_dir)
    return rows
