"""Loading raw crop CSV drops into the stored crop table.

A drop is text: every field is a string, columns are bound by header name
in any order, and missing values are spelled in many ways. Cleaning keeps
the loader's rules:

1. missing-value tokens become null; numbers parse as doubles, year and
   codes as integers; unparsable text is missing;
2. crop is stripped of Unicode white space and lower-cased; state and
   district are stripped, their case kept;
3. rows need yield > 0, area > 0 and 0 <= pH <= 14, all three present;
4. rows equal in every parsed column (the extra ``season`` included) are
   kept once, then ``season`` is dropped.

Deduplication is an aggregate on all columns: Spark removes copies inside
each input partition before the shuffle, so even a group of copies holding
a third of the drop sends one row per partition.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from agrilens.functions import strip_space
from agrilens.schema import CLEAN_COLUMNS, CROP_SCHEMA
from agrilens.session import literal_frame
from agrilens.sources.csv_records import read_text_table

log = logging.getLogger(__name__)

# Field texts that mean "missing", matched exactly (the pandas CSV defaults).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Source header -> stored column. Headers already in stored form map to themselves.
SOURCE_HEADERS = {
    "Dist Code": "dist_code", "Year": "year", "State Code": "state_code", "State Name": "state_name",
    "Dist Name": "dist_name", "Crop": "crop", "Area_ha": "area_ha", "Yield_kg_per_ha": "yield_kg_per_ha",
    "N_req_kg_per_ha": "n_req_kg_per_ha", "P_req_kg_per_ha": "p_req_kg_per_ha",
    "K_req_kg_per_ha": "k_req_kg_per_ha", "Total_N_kg": "total_n_kg", "Total_P_kg": "total_p_kg",
    "Total_K_kg": "total_k_kg", "Temperature_C": "temperature_c", "Humidity_%": "humidity_pct",
    "pH": "ph", "Rainfall_mm": "rainfall_mm", "Wind_Speed_m_s": "wind_speed_m_s",
    "Solar_Radiation_MJ_m2_day": "solar_radiation", "solar_radiation_mj_m2_day": "solar_radiation",
}

INTEGER_COLUMNS = {"year": "int", "dist_code": "bigint", "state_code": "bigint"}
TEXT_COLUMNS = ("state_name", "dist_name", "crop")
# Columns compared when removing repeated rows: the stored record plus the extra season.
DEDUP_COLUMNS = CLEAN_COLUMNS + ["season"]


def read_crop_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV drop with every field as text (no type inference)."""
    return read_text_table(spark, path)


def bind_columns(raw: DataFrame) -> DataFrame:
    """Rename source headers to stored names; the stored columns plus season, all text.

    Columns are matched by name, so the drop's column order does not matter.
    A stored column the drop lacks becomes null.
    """
    renamed = {}
    for name in raw.columns:
        target = SOURCE_HEADERS.get(name, name)
        renamed.setdefault(target, name)
    cols = []
    for target in DEDUP_COLUMNS:
        if target in renamed:
            cols.append(F.col(f"`{renamed[target]}`").cast("string").alias(target))
        else:
            cols.append(F.lit(None).cast("string").alias(target))
    return raw.select(*cols)


def _present(c: Column) -> Column:
    return F.when(~c.isin(MISSING_TOKENS), c)


def _as_double(c: Column) -> Column:
    """Null for text that isn't a number, also where a cast takes it for a literal (``10d``, ``0x1p3``)."""
    text = F.trim(c)
    value = F.when(~text.rlike(r"(?i)^[+-]?(0x.*|[0-9.].*[df])$"), text.try_cast("double"))
    return F.when(~F.isnan(value), value)


def _as_integer(c: Column, dtype: str) -> Column:
    """Digits directly, so that long codes keep every one; other spellings of whole numbers (``1e3``) through a double."""
    value = _as_double(c)
    digits = F.when(F.trim(c).rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.regexp_replace(F.trim(c), r"\..*", "").try_cast(dtype))
    return F.coalesce(digits, F.when(value == F.floor(value), value.try_cast(dtype)))


def parse_fields(bound: DataFrame) -> DataFrame:
    """Tokens to null, numbers parsed, names normalised (steps 1 and 2)."""
    cols = []
    for name in DEDUP_COLUMNS:
        raw = _present(F.col(name))
        if name in INTEGER_COLUMNS:
            c = _as_integer(raw, INTEGER_COLUMNS[name])
        elif name == "crop":
            c = F.lower(strip_space(raw))
        elif name in TEXT_COLUMNS:
            c = strip_space(raw)
        elif name == "season":
            c = raw
        else:
            c = _as_double(raw)
        cols.append(c.alias(name))
    return bound.select(*cols)


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Yield > 0, area > 0 and 0 <= pH <= 14; a missing value drops the row."""
    return parsed.where((F.col("yield_kg_per_ha") > 0) & (F.col("area_ha") > 0)
                        & F.col("ph").between(0.0, 14.0))


def dedupe_rows(valid: DataFrame) -> DataFrame:
    """One row per group of rows equal in every parsed column, season dropped after."""
    return valid.dropDuplicates(DEDUP_COLUMNS).select(*CLEAN_COLUMNS)


def clean_crop_data(raw: DataFrame) -> DataFrame:
    """The whole cleaning chain on a raw drop: bind, parse, validate, dedupe."""
    return raw.transform(bind_columns).transform(parse_fields).transform(valid_rows).transform(dedupe_rows)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: raw rows, rows kept after cleaning, rows dropped."""
    before = raw.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return clean_crop_data(raw).agg(F.count(F.lit(1)).alias("rows_after")).select(
        before.alias("rows_before"), "rows_after", (before - F.col("rows_after")).alias("rows_dropped"))


@dataclass
class LoadReport:
    rows_before: int
    rows_after: int
    path: str


def with_ids(clean: DataFrame) -> DataFrame:
    """Attach a unique, stable ``id`` to distinct clean rows.

    Rows are range-sorted on every column (a total order, since they are
    distinct), so the id a row gets does not change when a task is retried.
    The year comes first, so each task writes files for few years only.
    """
    order = ["year", *[c for c in CLEAN_COLUMNS if c != "year"]]
    ordered = clean.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return ordered.select(F.monotonically_increasing_id().alias("id"), *CLEAN_COLUMNS)


def write_crop_table(stored: DataFrame, path: str) -> None:
    """Replace the stored table at ``path`` (static overwrite), partitioned by year."""
    stored.write.mode("overwrite").partitionBy("year").parquet(path)


def read_crop_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored crop table, columns in stored order with stored types."""
    return spark.read.schema(CROP_SCHEMA).parquet(path).select(*[f.name for f in CROP_SCHEMA.fields])


def load_crop_csv(raw: DataFrame, path: str) -> LoadReport:
    """Clean a raw drop and replace the stored table with it; report row counts.

    Counts are observed while the table is written, so the drop is read once.
    """
    before, after = Observation("raw_rows"), Observation("clean_rows")
    counted = raw.observe(before, F.count(F.lit(1)).alias("rows"))
    stored = with_ids(clean_crop_data(counted)).observe(after, F.count(F.lit(1)).alias("rows"))
    write_crop_table(stored, path)
    report = LoadReport(int(before.get["rows"]), int(after.get["rows"]), path)
    log.info("crop load: %d raw rows, %d kept, %d dropped -> %s", report.rows_before,
             report.rows_after, report.rows_before - report.rows_after, path)
    return report


def table_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when it does not exist."""
    try:
        return read_crop_table(spark, path)
    except AnalysisException:
        return None


def bootstrap_crop_table(spark: SparkSession, path: str, raw_reader) -> DataFrame:
    """Fill the stored table from the raw drop only when it is missing or empty.

    ``raw_reader()`` returns the raw drop, or raises ``FileNotFoundError``
    or ``AnalysisException`` when it is missing: that is a warning, and an
    empty table is returned. A table with rows is returned untouched.
    """
    stored = table_rows(spark, path)
    if stored is not None and not stored.isEmpty():
        return stored
    try:
        raw = raw_reader()
    except (FileNotFoundError, AnalysisException) as exc:
        log.warning("crop table at %s is empty and the raw drop is missing: %s", path, exc)
        return literal_frame(spark, [], CROP_SCHEMA)
    load_crop_csv(raw, path)
    return read_crop_table(spark, path)
