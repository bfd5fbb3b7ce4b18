"""Bring a corrected crop CSV drop into the stored crop table without loading everything anew."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.schema import CLEAN_COLUMNS
from agrilens.session import written
from agrilens.sources.crop_csv import clean_crop_data
from agrilens.versions import write_version

log = logging.getLogger(__name__)

CELL = ["year", "state_name", "dist_name", "crop"]


@dataclass
class MergeReport:
    """The merged table, the drop's rows that can't be placed (with the ``reason``), and row counts before and after."""

    table: DataFrame
    unplaced: DataFrame
    rows_before: int
    rows_after: int


def merge_crop_csv(stored: DataFrame, raw: DataFrame, path: str) -> MergeReport:
    """Replace what a drop restates, add what is new, keep the rest, and store the result at ``path``.

    The drop is cleaned like a full load. Its rows are the full statement of
    every year, state, district and crop that they name: all stored records
    of these give way. Rows without one of the four change nothing, and
    stored records without one stay. Kept records keep their id; new ones
    get ids above all others. Readers see the old table or the new one.
    """
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in CELL])
    drop = written(clean_crop_data(raw).withColumn("reason", F.nullif(missing, F.lit(""))), "merge-drop")
    placed = drop.where("reason is null").drop("reason")
    kept = stored.join(placed.select(*CELL).distinct(), CELL, "left_anti").select("id", *CLEAN_COLUMNS)
    before, last = stored.agg(F.count("*"), F.coalesce(F.max("id"), F.lit(-1))).first()
    ordered = placed.orderBy(*[F.col(c).asc_nulls_first() for c in [*CELL, *CLEAN_COLUMNS]])
    added = ordered.select((F.monotonically_increasing_id() + last + 1).alias("id"), *CLEAN_COLUMNS)
    table = write_version(kept.unionByName(added), path)
    report = MergeReport(table, drop.where("reason is not null"), before, table.count())
    log.info("crop merge: %d records before, %d after -> %s", report.rows_before, report.rows_after, path)
    return report
