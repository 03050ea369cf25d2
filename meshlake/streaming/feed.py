"""The live message feed as streams: one event per message, and bursts per gateway.

The feed publishes every incoming and outgoing message, duplicates and direct
messages included.  It is stateless: a file sink with its own checkpoint per
consumer gives each consumer every row at least once and, once a batch is
committed, never again.

Bursts group a gateway's feed into sessions that close after more than one
second of silence (event time, ``received_at``), cut into bursts of at most 100
messages.  The stream numbers each row when the watermark passes it and keeps
only where the open session stands in checkpointed state.  Rows that arrive
behind the watermark are left out.  When a finite run stops, the rows that still
wait for the watermark are numbered from that state, because no later row will
come before them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meshlake.operators.messages import feed_event
from meshlake.operators.ordering import ranked_partitions
from meshlake.session import new_work_dir, use_utc
from meshlake.sources.tables import SCHEMAS, read_table

GAP = "1 second"
GAP_MICROS = 1_000_000
BURST = 100
DEFAULT_DELAY = "10 minutes"
_NUMBERED = "seq long, received long, session long, burst_no int, burst long, position int, gateway_id long"
_SESSION = "start long, burst_start long, last long, rows long, times array<bigint>, seqs array<bigint>"
BURST_COLUMNS = ["seq", "gateway_id", "received_at", "session_start", "burst_no", "burst_start", "position"]


class Session(NamedTuple):
    """Where an open session stands; times are microseconds since 1970."""

    start: int
    burst_start: int
    last: int
    rows: int


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS["messages"]).parquet(f"{folder}/messages*.parquet")


def start_message_feed(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                       interval: str | None = None) -> StreamingQuery:
    """Publish one JSON feed event per stored message row to a file sink."""
    events = feed_event(message_stream(spark, folder))
    writer = (events.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def message_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Publish the feed of every message in ``root`` and return what the sink committed."""
    use_utc(spark)
    work = new_work_dir(spark, "message-feed")
    start_message_feed(spark, root, f"{work}/sink", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/sink").select("seq", "gateway_id", "event")


def _bursts_of(rows: DataFrame) -> DataFrame:
    """From (gateway_id, session_start, sorted rows) to one row per message with its burst."""
    exploded = rows.select("gateway_id", "session_start", "_rows", F.posexplode("_rows").alias("_i", "_m"))
    return exploded.select(
        F.col("_m.seq").alias("seq"), "gateway_id", F.col("_m.received_at").alias("received_at"),
        "session_start",
        F.floor(F.col("_i") / BURST).cast("int").alias("burst_no"),
        F.element_at("_rows", (F.floor(F.col("_i") / BURST) * BURST + 1).cast("int"))["received_at"]
         .alias("burst_start"),
        F.pmod(F.col("_i"), F.lit(BURST)).cast("int").alias("position"))


def number_rows(session: Session | None, times: np.ndarray, seqs: np.ndarray) -> tuple[pd.DataFrame, Session]:
    """Bursts of rows that follow an open session (None for the first rows), and the session after them."""
    order = np.lexsort((seqs, times))
    times, seqs, at = times[order], seqs[order], np.arange(len(times))
    opens = np.diff(times, prepend=session.last if session else times[0] - GAP_MICROS - 1) > GAP_MICROS
    first = np.maximum.accumulate(np.where(opens, at, -1))
    held = session or Session(0, 0, 0, 0)
    count = np.where(first < 0, held.rows + at, at - first)
    # The first row of a burst can be an earlier one, whose time the session has kept.
    burst = at - count % BURST
    rows = pd.DataFrame({
        "seq": seqs, "received": times, "session": np.where(first < 0, held.start, times[first]),
        "burst_no": count // BURST, "burst": np.where(burst < 0, held.burst_start, times[np.maximum(burst, 0)]), "position": count % BURST})
    return rows, Session(*(int(x) for x in (rows["session"].iloc[-1], rows["burst"].iloc[-1], times[-1], count[-1] + 1)))


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number a gateway's rows up to the watermark; later ones wait, as others may still come before them."""
    *numbers, times, seqs = state.get if state.exists else (None,) * 4 + ([], [])
    session = Session(*numbers) if numbers[0] is not None else None
    new = [] if state.hasTimedOut else list(batches)
    times = np.concatenate([np.array(times, np.int64), *(b["received"] for b in new)]).astype(np.int64)
    seqs = np.concatenate([np.array(seqs, np.int64), *(b["seq"] for b in new)]).astype(np.int64)
    mark = state.getCurrentWatermarkMs() * 1000
    due = times <= mark
    if due.any():
        rows, session = number_rows(session, times[due], seqs[due])
        yield rows.assign(gateway_id=key[0])
    times, seqs = times[~due], seqs[~due]
    if not len(times) and (session is None or session.last + GAP_MICROS < mark):
        state.remove()
        return
    state.update((*(session or (None,) * 4), times.tolist(), seqs.tolist()))
    state.setTimeoutTimestamp((int(times.min()) if len(times) else session.last + GAP_MICROS) // 1000 + 1)


def _burst_columns(rows: DataFrame) -> DataFrame:
    times = {"received_at": "received", "session_start": "session", "burst_start": "burst"}
    return rows.withColumns({name: F.timestamp_micros(c) for name, c in times.items()}).select(*BURST_COLUMNS)


def debounce_stream(messages: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Streaming bursts per gateway behind an event-time watermark.

    A row comes out as soon as the watermark passes it, also while its session
    is open.  The state holds the session's start, last time and length, and
    the rows of the last ``delay``, however long a session lasts.
    """
    rows = messages.withWatermark("received_at", delay).select(
        "gateway_id", "seq", "received_at", F.unix_micros("received_at").alias("received"))
    return _burst_columns(rows.groupBy("gateway_id").applyInPandasWithState(
        _advance, _NUMBERED, _SESSION, "append", GroupStateTimeout.EventTimeTimeout))


def waiting_bursts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Bursts of the rows that a stopped stream still holds, going on from its open sessions."""

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for gateway_id, start, burst_start, last, rows, times, seqs in batch.itertuples(index=False):
                session = None if pd.isna(start) else Session(*map(int, (start, burst_start, last, rows)))
                if len(times):
                    yield number_rows(session, np.asarray(times), np.asarray(seqs))[0].assign(gateway_id=gateway_id)

    held = spark.read.format("statestore").load(checkpoint).select("key.gateway_id", "value.groupState.*")
    # Times as whole microseconds since 1970 lie well within what a double holds exactly.
    return _burst_columns(held.mapInPandas(finish, _NUMBERED))


def debounce_batch(messages: DataFrame) -> DataFrame:
    """The same bursts computed over a finite set of rows.

    A session starts where the gap to the gateway's previous row exceeds one
    second; a gap of exactly one second stays in the session.  Sessions are
    found with a window per gateway, so this form is meant for bounded sets.
    Whole histories use ``debounce_history``.
    """
    order = Window.partitionBy("gateway_id").orderBy("received_at", "seq")
    gap = F.unix_micros("received_at") - F.unix_micros(F.lag("received_at").over(order))
    m = messages.select("seq", "gateway_id", "received_at").withColumn(
        "_new", F.when(gap.isNull() | (gap > GAP_MICROS), 1).otherwise(0))
    m = m.withColumn("_sid", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = m.groupBy("gateway_id", "_sid").agg(
        F.min("received_at").alias("session_start"),
        F.array_sort(F.collect_list(F.struct("received_at", "seq"))).alias("_rows"))
    return _bursts_of(sessions)


def start_feed_debounce(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                        delay: str = DEFAULT_DELAY, interval: str | None = None) -> StreamingQuery:
    bursts = debounce_stream(message_stream(spark, folder), delay)
    writer = (bursts.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def feed_debounce_stream(spark: SparkSession, root: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Bursts of every gateway's feed: those the stream put out, and the rows that wait at its end."""
    use_utc(spark)
    work = new_work_dir(spark, "feed-debounce")
    start_feed_debounce(spark, root, f"{work}/sink", f"{work}/checkpoint", delay).awaitTermination()
    waiting_bursts(spark, f"{work}/checkpoint").write.parquet(f"{work}/waiting")
    return spark.read.parquet(f"{work}/sink").unionByName(spark.read.parquet(f"{work}/waiting"))


# Reference SQL (DuckDB) of the final bursts over the whole message table.
FEED_BURSTS_SQL = """
WITH m AS (
  SELECT seq, gateway_id, received_at,
         epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY gateway_id ORDER BY received_at, seq)
           AS gap
  FROM messages),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY gateway_id ORDER BY received_at, seq ROWS UNBOUNDED PRECEDING) AS sid
      FROM m),
p AS (SELECT *, min(received_at) OVER (PARTITION BY gateway_id, sid) AS session_start,
             row_number() OVER (PARTITION BY gateway_id, sid ORDER BY received_at, seq) - 1 AS i
      FROM s)
SELECT seq, gateway_id, received_at, session_start, CAST(i // 100 AS INTEGER) AS burst_no,
       first_value(received_at) OVER (PARTITION BY gateway_id, sid, i // 100 ORDER BY i) AS burst_start,
       CAST(i % 100 AS INTEGER) AS position
FROM p
"""


def debounce_history(messages: DataFrame) -> DataFrame:
    """The bursts of a whole history, with no gateway or session handled by one task.

    Rows get a global rank in (gateway, time, seq).  A row's predecessor is the
    row ranked one lower (an equi-join on the rank), which decides whether it
    opens a session.  The rank of the session's first row is a running maximum
    inside each balanced range partition, carried over from earlier
    partitions through a table with one row per partition.  Session and burst
    start times are then joins on rank as well.
    """
    order = [F.col("gateway_id").asc(), F.col("received_at").asc(), F.col("seq").asc()]
    r = ranked_partitions(messages.select("seq", "gateway_id", "received_at"), order)
    prev = r.select((F.col("_g") + 1).alias("_g"), F.col("gateway_id").alias("_pgw"),
                    F.col("received_at").alias("_pts"))
    x = r.join(prev, "_g", "left")
    gap = F.unix_micros("received_at") - F.unix_micros("_pts")
    opens = F.col("_pgw").isNull() | (F.col("_pgw") != F.col("gateway_id")) | (gap > GAP_MICROS)
    x = x.withColumn("_open", F.when(opens, F.col("_g")))
    scan = Window.partitionBy("_pid").orderBy("_g").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_local", F.max("_open").over(scan))
    per_part = x.groupBy("_pid").agg(F.max("_open").alias("_m"))
    carry = per_part.select("_pid", F.max("_m").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    # One row per range partition: a broadcast of bounded size.
    x = x.join(F.broadcast(carry), "_pid")
    x = x.withColumn("_sg", F.coalesce("_local", "_carry"))
    i = F.col("_g") - F.col("_sg")
    x = (x.withColumn("burst_no", F.floor(i / BURST).cast("int"))
          .withColumn("position", F.pmod(i, F.lit(BURST)).cast("int"))
          .withColumn("_bg", F.col("_sg") + F.col("burst_no") * BURST))
    times = r.select("_g", "received_at")
    x = (x.join(times.select(F.col("_g").alias("_sg"), F.col("received_at").alias("session_start")), "_sg")
          .join(times.select(F.col("_g").alias("_bg"), F.col("received_at").alias("burst_start")), "_bg"))
    return x.select(*BURST_COLUMNS)


def feed_bursts_history(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of every gateway's whole message history in one batch job, e.g. for a backfill."""
    use_utc(spark)
    return debounce_history(read_table(spark, root, "messages", ["seq", "gateway_id", "received_at"]))
