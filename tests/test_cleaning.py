"""Cleaning a raw crop drop: tokens, normalisation, validation, duplicates, counts, reload."""

from agrilens.schema import CLEAN_COLUMNS
from agrilens.sources import crop_csv as csv

# Raw rows below are made up for the test, some deliberately malformed.
HEADER = ["Crop", "State Name", "Area_ha", "Yield_kg_per_ha", "pH", "Year"]
DIRTY = [
    ("rice", "Punjab", "10", "2000", "6.5"),
    (" RICE\t", " Punjab ", "10", "2000", "6.5"),
    ("rice", "punjab", "10", "2000", "6.5"),
    ("maize", "Bihar", "10", "0", "6.5"),
    ("maize", "Bihar", "-1", "900", "6.5"),
    ("maize", "Bihar", "10", "NaN", "6.5"),
    ("maize", "Bihar", "10", "900", ""),
    ("maize", "Bihar", "10", "900", "14.1"),
    ("maize", "Bihar", "10", "900", "14"),
    ("maize", "Bihar", "10", "900", "0"),
]


def raw_frame(spark):
    return spark.createDataFrame([r + ("2010",) for r in DIRTY], ", ".join(f"`{h}` string" for h in HEADER))


def test_clean_rows(spark):
    clean = csv.clean_crop_data(raw_frame(spark))
    assert clean.columns == CLEAN_COLUMNS
    got = sorted((r.crop, r.state_name, r.yield_kg_per_ha, r.ph) for r in clean.collect())
    assert got == [("maize", "Bihar", 900.0, 0.0), ("maize", "Bihar", 900.0, 14.0),
                   ("rice", "Punjab", 2000.0, 6.5), ("rice", "punjab", 2000.0, 6.5)]


def test_audit(spark):
    a = csv.cleaning_audit(raw_frame(spark)).first()
    assert (a.rows_before, a.rows_after, a.rows_dropped) == (10, 4, 6)


def test_load_is_idempotent_and_reports_counts(spark, scratch):
    path = f"{scratch}/crop_table"
    first = csv.load_crop_csv(raw_frame(spark), path)
    rows1 = sorted(tuple(r) for r in csv.read_crop_table(spark, path).drop("id").collect())
    second = csv.load_crop_csv(raw_frame(spark), path)
    stored = csv.read_crop_table(spark, path)
    rows2 = sorted(tuple(r) for r in stored.drop("id").collect())
    assert (first.rows_before, first.rows_after) == (second.rows_before, second.rows_after) == (10, 4)
    assert rows1 == rows2 and len(rows2) == 4
    assert stored.select("id").distinct().count() == 4


def test_csv_file_round_trip(spark, scratch):
    path = f"{scratch}/drop"
    raw_frame(spark).coalesce(1).write.option("header", True).csv(path)
    back = csv.read_crop_csv(spark, path)
    assert csv.clean_crop_data(back).count() == 4


def test_bootstrap_fills_only_missing_table(spark, scratch):
    path = f"{scratch}/boot"
    first = csv.bootstrap_crop_table(spark, path, lambda: raw_frame(spark))
    assert first.count() == 4
    again = csv.bootstrap_crop_table(spark, path, lambda: (_ for _ in ()).throw(AssertionError("reloaded")))
    assert again.count() == 4


def test_bootstrap_missing_drop_warns(spark, scratch):
    def missing():
        raise FileNotFoundError("no drop")

    assert csv.bootstrap_crop_table(spark, f"{scratch}/none", missing).count() == 0
