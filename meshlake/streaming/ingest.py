"""Continuous ingest of captured message events and telemetry responses.

Both streams read capture files with an explicit schema and call the batch
operators inside ``foreachBatch``.  Each micro-batch writes its rows under its
own ``load_id`` (the checkpoint's id and the batch's), whose folder is rewritten
as a whole, so a batch that is replayed after a failure replaces its earlier
output instead of adding copies; the checkpoint records which files were
consumed, so a restart neither loses nor repeats input.  A new checkpoint on an
old store begins loads of its own and leaves the earlier ones alone.  Channel slots, contacts and the repeater registry
are read afresh for every batch, as a radio's names change between polls.
A capture file always holds whole polls, so a poll is never split across
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meshlake.operators.ingest import message_ingest
from meshlake.operators.ordering import latest_per_key
from meshlake.operators.telemetry import telemetry_collect
from meshlake.session import new_work_dir, use_utc
from meshlake.sources.loads import MESSAGE_KEY
from meshlake.sources.tables import (MESSAGE_COLUMNS, SCHEMAS, TELEMETRY_COLUMNS, message_append,
                                     read_message_store, read_table, read_telemetry_store,
                                     telemetry_append)

MESSAGE_POLL_INTERVAL = "2 seconds"
TELEMETRY_POLL_INTERVAL = "600 seconds"


def capture_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream of the captures of one table: files or folders of files named ``<table>*.parquet``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{table}*.parquet")


def _batch_load(spark: SparkSession, kind: str, checkpoint: str, batch_id: int) -> str:
    """The load id of a micro-batch; the id in the checkpoint's metadata stays through restarts."""
    stream = spark.read.schema("id string").json(f"{checkpoint}/metadata").first().id
    return f"{kind}-{stream}-{batch_id:010d}"


def _trigger(writer, interval: str | None):
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def start_message_ingest(spark: SparkSession, capture_folder: str, dims_root: str, store: str,
                         checkpoint: str, interval: str | None = MESSAGE_POLL_INTERVAL,
                         max_files: int | None = None) -> StreamingQuery:
    """Start the message ingest stream; ``interval=None`` processes what is there and stops.

    ``max_files`` bounds the capture files per micro-batch (back-pressure).
    """
    events = capture_stream(spark, capture_folder, "message_events", max_files)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        slots = read_table(spark, dims_root, "channel_slots")
        contacts = read_table(spark, dims_root, "contacts")
        load_id = _batch_load(spark, "received", checkpoint, batch_id)
        message_append(message_ingest(batch, slots, contacts), store, load_id)

    writer = events.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval).start()


def read_ingested_messages(spark: SparkSession, store: str) -> DataFrame:
    """Stored messages, one row per event even if a replay reached two batches or checkpoints.

    Kinds of rows that share a store, such as received and sent ones, number their rows apart;
    load ids begin with the kind.  The copy from the greatest load id wins, so the choice does
    not depend on which task happens to see a row first.
    """
    stored = read_message_store(spark, store).withColumn("kind", F.substring_index("load_id", "-", 1))
    latest = latest_per_key(stored, ["kind", *MESSAGE_KEY], [F.col("load_id").desc()])
    return latest.select(*MESSAGE_COLUMNS)


def message_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the message ingest stream over the captures in ``root`` until caught up; return the store."""
    use_utc(spark)
    work = new_work_dir(spark, "message-ingest-stream")
    query = start_message_ingest(spark, root, root, f"{work}/store", f"{work}/checkpoint", interval=None)
    query.awaitTermination()
    return read_ingested_messages(spark, f"{work}/store")


def _as_source(df: DataFrame, source: str) -> DataFrame:
    """One row shape for both capture streams: the source name and one filled struct."""
    shapes = {"attempt": SCHEMAS["request_attempts"], "response": SCHEMAS["device_responses"]}
    return df.select(F.lit(source).alias("source"), *[
        (F.struct(*df.columns) if name == source else F.lit(None).cast(shape)).alias(name)
        for name, shape in shapes.items()])


def start_telemetry_ingest(spark: SparkSession, capture_folder: str, dims_root: str, store: str,
                           checkpoint: str, interval: str | None = TELEMETRY_POLL_INTERVAL,
                           max_files: int | None = None) -> StreamingQuery:
    """Start scheduled telemetry collection over captured attempts and responses.

    Both capture streams are merged into one stream so that a request and its
    responses that arrive together are collected in the same micro-batch.
    """
    attempts = capture_stream(spark, capture_folder, "request_attempts", max_files)
    responses = capture_stream(spark, capture_folder, "device_responses", max_files)
    merged = _as_source(attempts, "attempt").unionByName(_as_source(responses, "response"))

    def collect_batch(batch: DataFrame, batch_id: int) -> None:
        att = batch.filter(F.col("source") == "attempt").select("attempt.*")
        resp = batch.filter(F.col("source") == "response").select("response.*")
        rows = telemetry_collect(read_table(spark, dims_root, "repeaters"), read_table(spark, dims_root, "contacts"),
                                 att, resp)
        telemetry_append(rows, store, _batch_load(spark, "collected", checkpoint, batch_id))

    writer = merged.writeStream.foreachBatch(collect_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval).start()


def telemetry_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run one on-demand telemetry collection over the captures in ``root``; return the stored rows."""
    use_utc(spark)
    work = new_work_dir(spark, "telemetry-ingest-stream")
    query = start_telemetry_ingest(spark, root, root, f"{work}/store", f"{work}/checkpoint", interval=None)
    query.awaitTermination()
    return read_telemetry_store(spark, f"{work}/store").select(*TELEMETRY_COLUMNS)
