"""Streams: any batch split gives the batch result, and a restart neither loses nor repeats rows."""

import os

from pyspark.sql import functions as F
from agrilens.plans.batches import CELL_KEYS, dashboard_cells
from agrilens.schema import CLEAN_COLUMNS
from agrilens.session import read_table
from agrilens.sources import crop_csv as csv
from agrilens.sources.weather import decode_weather
from agrilens.streaming import jobs as st
from agrilens.streaming.merged import MergedTable


def _drop_files(df, folder, parts, key):
    """Write df as `parts` separate files, split on a hash of the key."""
    split = df.withColumn("_p", F.pmod(F.xxhash64(key), F.lit(parts)))
    for i in range(parts):
        split.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _move_in(src_parts, drop_dir):
    os.makedirs(drop_dir, exist_ok=True)
    for part in src_parts:
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.rename(os.path.join(part, f), os.path.join(drop_dir, f"{os.path.basename(part)}-{f}"))


def test_weather_stream_restart(spark, sf0001, scratch):
    readings = read_table(spark, sf0001, "weather_readings")
    parts = _drop_files(readings, f"{scratch}/staged", 4, "reading_id")
    drop, sink, ckpt = f"{scratch}/drop", f"{scratch}/sink", f"{scratch}/ckpt"
    _move_in(parts[:2], drop)
    st.weather_stream_decode(spark, drop, readings.schema, sink, ckpt, files_per_batch=1)
    _move_in(parts[2:], drop)
    out = st.weather_stream_decode(spark, drop, readings.schema, sink, ckpt, files_per_batch=1)
    want = decode_weather(readings)
    assert out.count() == readings.count() == out.select("reading_id").distinct().count()
    assert out.exceptAll(want.select(*out.columns)).count() == 0


def test_crop_csv_stream_matches_batch_load(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "crop_csv")
    schema = st.text_schema(raw.columns)
    parts = _drop_files(raw, f"{scratch}/staged", 3, "year")
    drop, sink, ckpt = f"{scratch}/drop", f"{scratch}/sink", f"{scratch}/ckpt"
    _move_in(parts[:1], drop)
    st.crop_csv_stream_ingest(spark, drop, schema, sink, ckpt, files_per_batch=1)
    _move_in(parts[1:], drop)
    out = st.crop_csv_stream_ingest(spark, drop, schema, sink, ckpt, files_per_batch=1)
    want = csv.clean_crop_data(raw).select(*CLEAN_COLUMNS)
    assert out.count() == want.count()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def _in_two_runs(spark, run, table, scratch, splits):
    """The results of a stream over the same rows in other batches, stopped and restarted halfway."""
    for parts, key in splits:
        base = f"{scratch}/{parts}"
        staged = _drop_files(table, f"{base}/staged", parts, key)
        _move_in(staged[:parts // 2], f"{base}/drop")
        run(f"{base}/drop", f"{base}/sink", f"{base}/ckpt")
        _move_in(staged[parts // 2:], f"{base}/drop")
        yield run(f"{base}/drop", f"{base}/sink", f"{base}/ckpt")


def _rounded(df, keys):
    return {tuple(r[k] for k in keys): tuple(float(f"{v:.9e}") if isinstance(v, float) else v for v in r)
            for r in df.select(*keys, *[c for c in df.columns if c not in keys]).collect()}


def test_cells_of_a_stream_equal_one_full_run(spark, sf0001, scratch):
    raw, crops = read_table(spark, sf0001, "crop_csv"), read_table(spark, sf0001, "crop_data")
    accepted = csv.clean_crop_data(raw)
    want = _rounded(dashboard_cells(crops.select(*CLEAN_COLUMNS).unionByName(accepted)), CELL_KEYS)

    def run(drop, sink, ckpt):
        return st.dashboard_cells_stream(spark, drop, st.text_schema(raw.columns), crops, sink, ckpt, files_per_batch=1)

    for cells in _in_two_runs(spark, run, raw, scratch, [(2, "year"), (5, "crop")]):
        assert _rounded(cells, CELL_KEYS) == want


def test_a_replayed_batch_adds_nothing(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame(rows, "month string, intent string, messages long, users long")

    table = MergedTable(spark, f"{scratch}/counts", st.add_usage, merge_every=2)
    table.start(lambda: batch(("2024-01", "help", 1, 1)))
    for n, rows in enumerate([("2024-01", "help", 2, 1), ("2024-02", "help", 5, 4), ("2024-01", "help", 3, 0)]):
        table.add(batch(rows), n)
        table.add(batch(rows), n)
    batch(("2024-01", "help", 100, 100)).write.parquet(f"{scratch}/counts/changes/3")  # a batch that crashed unpublished
    assert sorted(map(tuple, table.read().collect())) == [("2024-01", "help", 6, 2), ("2024-02", "help", 5, 4)]
    table.start(lambda: 1 / 0)
    table.add(batch(("2024-03", "help", 1, 1)), 3)
    assert table.read().agg({"messages": "sum"}).first()[0] == 12
