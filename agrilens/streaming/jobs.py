"""Incremental versions of the row-wise jobs, on Structured Streaming.

Every stream reads its source with a fixed schema, runs with a checkpoint
location and writes to a file table, so a stopped query restarted from the
same checkpoint neither loses nor repeats output:

* stateless decoders append through the file sink, whose commit log makes
  each micro-batch's files visible exactly once;
* jobs that call batch operators per micro-batch use ``foreachBatch`` and
  overwrite one folder per batch id, so a replayed batch replaces its own
  earlier attempt instead of adding to it;
* stored aggregates take each batch's changes once (see ``merged``);
* repeated rows are dropped with streaming ``dropDuplicates`` whose state
  (the keys seen so far) lives in the checkpoint; on a cluster use the
  RocksDB state store so that state spills to local disk.

``run_available`` drives a query over everything currently in the source
(``Trigger.AvailableNow``) and returns when it is done; in production the
same queries run with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrilens.operators import messages as msg
from agrilens.operators import recommend as rc
from agrilens.operators.rankings import best_locations
from agrilens.plans.batches import dashboard_cells, merge_cells
from agrilens.schema import CLEAN_COLUMNS
from agrilens.session import literal_frame
from agrilens.sources import crop_csv as csv
from agrilens.sources.weather import decode_weather
from agrilens.streaming.merged import MergedTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to disk) unless a provider is already chosen."""
    current = spark.conf.get(STATE_STORE_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def run_available(stream: DataFrame, sink: str, checkpoint: str, foreach=None, query_name: str | None = None):
    """Process everything available in the source, then stop; returns the finished query."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    if foreach is not None:
        query = writer.foreachBatch(foreach).start()
    else:
        query = writer.format("parquet").outputMode("append").start(sink)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _batch_writer(sink: str, build):
    """A foreachBatch function writing build(batch) to sink/batch_id=<id>, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))
    return write


def read_batches(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    """The rows a foreachBatch sink has written, all batches together."""
    return spark.read.parquet(sink).select(*columns)


# Weather ----------------------------------------------------------------------

def weather_stream_decode(spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Decode readings as they arrive and append them to the table at ``sink``."""
    decoded = decode_weather(read_stream(spark, source, schema, files_per_batch))
    run_available(decoded, sink, checkpoint)
    return spark.read.parquet(sink)


# Raw crop drops -----------------------------------------------------------------

def fresh_crop_rows(raw: DataFrame) -> DataFrame:
    """Cleaned rows of a stream of drops, each distinct row once across the whole stream.

    The state holds a SHA-256 of every row accepted so far (all parsed
    columns, season included), so a row equal to one of an earlier drop is
    dropped.
    """
    parsed = csv.valid_rows(csv.parse_fields(csv.bind_columns(raw)))
    fields = [F.col(f.name) + F.lit(0.0) if f.dataType == T.DoubleType() else F.col(f.name)  # -0.0 equals 0.0
              for f in parsed.schema.fields]
    content = F.to_json(F.struct(*[c.alias(name) for c, name in zip(fields, parsed.columns)]))
    return parsed.withColumn("content", F.unhex(F.sha2(content, 256))).dropDuplicates(["content"]).select(*CLEAN_COLUMNS)


def crop_csv_stream_ingest(spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
                           files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Clean rows as drops arrive, keep each distinct row once across the stream, append."""
    use_rocksdb_state(spark)
    run_available(fresh_crop_rows(read_stream(spark, source, schema, files_per_batch, fmt)), sink, checkpoint)
    return spark.read.parquet(sink).select(*CLEAN_COLUMNS)


def dashboard_cells_stream(spark: SparkSession, source: str, schema: T.StructType, crop_data: DataFrame, sink: str,
                           checkpoint: str, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Keep the dashboard cells at ``sink`` current while drops arrive.

    The records of ``crop_data`` are read once, when there are no cells yet;
    after that each batch adds its own cells.
    """
    use_rocksdb_state(spark)
    cells = MergedTable(spark, sink, merge_cells)
    cells.start(lambda: dashboard_cells(crop_data))
    fresh = fresh_crop_rows(read_stream(spark, source, schema, files_per_batch, fmt))
    run_available(fresh, sink, checkpoint, lambda batch, n: cells.add(dashboard_cells(batch), n))
    return cells.read()


# Assistant messages -----------------------------------------------------------------

def message_stream_answers(spark: SparkSession, source: str, schema: T.StructType, crop_data: DataFrame,
                           sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Answer each message once as messages arrive; repeated deliveries add nothing.

    Deliveries are deduplicated on ``message_id`` in streaming state; each
    micro-batch is answered by the batch operator against lookups computed
    once before the stream starts.
    """
    use_rocksdb_state(spark)
    lookups = msg.MessageLookups(crop_data)
    fresh = read_stream(spark, source, schema, files_per_batch).dropDuplicates(["message_id"])
    run_available(fresh, sink, checkpoint, _batch_writer(sink, lambda b: msg.answer_messages(b, lookups)))
    return read_batches(spark, sink, msg.ANSWER_COLUMNS)


def usage_events(messages: DataFrame, lookups: msg.MessageLookups) -> DataFrame:
    """Two events per delivery: the message, and its user in that month and intent.

    The ``event`` of a repeated delivery is one that came before, however
    late it is; so is that of a user's second message of the kind.
    """
    text, error = msg.checked_text("text")
    crops, states = lookups.vocab()
    checked = messages.select("message_id", "user_id", "sent_at", text.alias("text"), error.alias("error"),
                              crops.alias("_crops"), states.alias("_states"))
    found = checked.withColumns(dict(zip(("crops", "states"), msg.named_entities())))
    intent = F.when(F.col("error").isNull(), msg.intent_column(F.col("text"), F.col("crops"), F.col("states")))
    month = F.date_format(F.to_utc_timestamp("sent_at", F.current_timezone()), "yyyy-MM")
    kinds = found.select("message_id", "user_id", month.alias("month"), F.coalesce(intent, F.lit("rejected")).alias("intent"))
    return kinds.select("month", "intent", F.explode(F.array(
        F.struct(F.lit("message").alias("of"), F.col("message_id").cast("string").alias("event")),
        F.struct(F.lit("user").alias("of"), F.concat_ws("/", "month", "intent", "user_id").alias("event")))).alias("e")
    ).select("month", "intent", "e.*")


def count_usage(events: DataFrame) -> DataFrame:
    return events.groupBy("month", "intent").agg(F.count_if(F.col("of") == "message").alias("messages"),
                                                 F.count_if(F.col("of") == "user").alias("users"))


def add_usage(counts: DataFrame) -> DataFrame:
    return counts.groupBy("month", "intent").agg(F.sum("messages").alias("messages"), F.sum("users").alias("users"))


def assistant_usage_stream(spark: SparkSession, source: str, schema: T.StructType, crop_data: DataFrame, sink: str,
                           checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Count messages and their distinct users per month and intent while messages arrive.

    The state holds all messages and all users per month and intent seen so
    far, without an end, so that a delivery months later changes nothing.
    """
    use_rocksdb_state(spark)
    counts = MergedTable(spark, sink, add_usage)
    events = usage_events(read_stream(spark, source, schema, files_per_batch), msg.MessageLookups(crop_data))
    counts.start(lambda: literal_frame(spark, [], "month string, intent string, messages bigint, users bigint"))
    run_available(events.dropDuplicates(["of", "event"]), sink, checkpoint,
                  lambda batch, n: counts.add(count_usage(batch), n))
    return counts.read()


# Recommendation forms -------------------------------------------------------------

STREAM_SCORE_COLUMNS = ["request_id", "valid", "error", "crop", "confidence", "expected_yield", "best_state",
                        "best_district"]


def recommendation_stream(spark: SparkSession, source: str, schema: T.StructType, crop_data: DataFrame,
                          bundle_dir: str, sink: str, checkpoint: str, files_per_batch: int | None = None
                          ) -> DataFrame:
    """Score forms as they arrive with the saved models, loaded once.

    A missing bundle fails before the stream starts. Best places per crop
    are computed once and checkpointed; each micro-batch is scored by the
    batch scorer.
    """
    from agrilens.session import ensure_checkpoint_dir

    bundle = rc.load_bundle(spark, bundle_dir)
    ensure_checkpoint_dir(spark)
    places = best_locations(crop_data).checkpoint(eager=True)
    stream = read_stream(spark, source, schema, files_per_batch)

    def score(batch: DataFrame) -> DataFrame:
        return rc.score_requests(bundle, batch, crop_data, places).select(*STREAM_SCORE_COLUMNS)

    run_available(stream, sink, checkpoint, _batch_writer(sink, score))
    return read_batches(spark, sink, STREAM_SCORE_COLUMNS)


def as_stream_source(path: str) -> str:
    """A stream reads a folder of files or a glob; one stored file is read through a one-file glob."""
    if path.endswith("]") or os.path.isdir(path) or not path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of a stored Parquet table, fixed for a stream that reads new files of it."""
    return spark.read.parquet(path).schema


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])

