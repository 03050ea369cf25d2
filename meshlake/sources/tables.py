"""Schemas, typed scans and stores of the mesh radio tables.

Every table is read with an explicit schema (never inferred) and only the
columns a job needs, so that Parquet column pruning and filter pushdown apply.
The message and telemetry stores are Parquet folders partitioned by month
(``ym``) within each load (``load_id``); a load overwrites only its own folder, so
replaying a load replaces all its earlier output instead of adding copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, S, D, B, TS = (T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATUS_FIELDS = [
    "bat", "uptime", "noise_floor", "last_rssi", "tx_queue_len", "full_evts", "nb_sent",
    "sent_flood", "sent_direct", "nb_recv", "recv_flood", "recv_direct", "direct_dups",
    "flood_dups", "airtime", "rx_airtime",
]

STATUS_TYPE = _schema(*[(f, L) for f in STATUS_FIELDS], ("last_snr", D), ("pubkey_pre", S))
LPP_TYPE = T.ArrayType(_schema(("channel", I), ("type", S), ("value", S)))

SCHEMAS: dict[str, T.StructType] = {
    "message_events": _schema(
        ("seq", L), ("gateway_id", L), ("poll_id", L), ("received_at", TS), ("type", S),
        ("channel_idx", I), ("pubkey_prefix", S), ("sender_timestamp", L), ("path_len", I),
        ("snr", D), ("text", S), ("txt_type", I), ("signature", S)),
    "messages": _schema(
        ("seq", L), ("gateway_id", L), ("received_at", TS), ("msg_type", S), ("channel_idx", I),
        ("channel_name", S), ("sender_timestamp", L), ("sender_pubkey_prefix", S),
        ("sender_name", S), ("path_len", I), ("snr", T.FloatType()), ("text", S),
        ("txt_type", I), ("signature", S)),
    "channel_slots": _schema(
        ("gateway_id", L), ("slot", I), ("failed", B), ("channel_idx", I), ("channel_name", S),
        ("channel_secret", T.BinaryType())),
    "contacts": _schema(
        ("gateway_id", L), ("position", I), ("contact_id", S), ("public_key", S), ("adv_name", S),
        ("adv_lat", D), ("adv_lon", D), ("snr", D), ("last_seen", L)),
    "outbound_sends": _schema(
        ("seq", L), ("gateway_id", L), ("sent_at", TS), ("acked", B), ("channel", S),
        ("message", S), ("device_name", S)),
    "request_attempts": _schema(
        ("request_id", L), ("attempt", I), ("gateway_id", L), ("sent_at", TS), ("kind", S),
        ("public_key", S)),
    "device_responses": _schema(
        ("seq", L), ("gateway_id", L), ("received_at", TS), ("kind", S), ("pubkey_prefix", S),
        ("status", STATUS_TYPE), ("lpp", LPP_TYPE)),
    "repeater_telemetry": _schema(
        ("seq", L), ("recorded_at", TS), ("repeater_id", S), ("repeater_name", S),
        ("metric_key", S), ("metric_value", D)),
    "repeaters": _schema(
        ("seq", L), ("id", S), ("gateway_id", L), ("name", S), ("public_key", S), ("password", S),
        ("enabled", B), ("created_at", TS)),
    "users": _schema(
        ("seq", L), ("email", S), ("password_hash", S), ("username", S), ("active", B),
        ("access_rights", S), ("updated_at", TS)),
    "tokens": _schema(
        ("seq", L), ("token", S), ("email", S), ("created_at", TS), ("expires_at", TS)),
    "api_requests": _schema(
        ("seq", L), ("requested_at", TS), ("route", S), ("gateway_id", L), ("repeater_id", S),
        ("name", S), ("public_key", S), ("password", S), ("email", S), ("token", S),
        ("password_ok", B)),
}

MESSAGE_COLUMNS = [f.name for f in SCHEMAS["messages"].fields]
TELEMETRY_COLUMNS = ["recorded_at", "repeater_id", "repeater_name", "metric_key", "metric_value"]


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str,
               columns: list[str] | None = None) -> DataFrame:
    """Typed, column-pruned scan of one table below ``root``."""
    df = spark.read.schema(SCHEMAS[table]).parquet(table_path(root, table))
    return df.select(*columns) if columns else df


def month_key(ts: Column) -> Column:
    """``year * 100 + month`` of a UTC timestamp: the store's partition key."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


@contextmanager
def micros_timestamps(spark: SparkSession) -> Iterator[None]:
    """Write timestamps as ``TIMESTAMP_MICROS`` for the duration of one write.

    Spark's default, INT96, carries no usable min/max statistics, so Parquet
    could not skip row groups on time filters.
    """
    key = "spark.sql.parquet.outputTimestampType"
    previous = spark.conf.get(key)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _write_load(df: DataFrame, path: str, load_id: str, sort_cols: list[str]) -> None:
    # A rebalance on the month lets adaptive execution split a month that one
    # gateway or repeater dominates into several write tasks and merge small
    # ones, without the extra sampling pass of a range partitioning; files are
    # sorted by the key inside.  A load's folder is rewritten as a whole,
    # so a replay that yields fewer months leaves none of the old ones behind.
    with micros_timestamps(df.sparkSession):
        (df.hint("rebalance", "ym")
           .sortWithinPartitions("ym", *sort_cols)
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "static")
           .option("compression", "zstd")
           .partitionBy("ym")
           .parquet(f"{path}/load_id={load_id}"))


def message_append(df: DataFrame, store: str, load_id: str, time_col: str = "received_at") -> None:
    """Append message rows to the monthly store under one load id.

    Rows are clustered by month and sorted by message identity inside each
    file so that Parquet statistics skip row groups for gateway and channel
    filters.
    """
    out = df.select(*MESSAGE_COLUMNS).withColumn("ym", month_key(F.col(time_col)))
    _write_load(out, store, load_id, ["gateway_id", "msg_type", "channel_idx", "sender_timestamp", "received_at"])


def telemetry_append(df: DataFrame, store: str, load_id: str) -> None:
    """Append metric rows by month, clustered by repeater and time; duplicates are kept."""
    out = df.select(*TELEMETRY_COLUMNS).withColumn("ym", month_key(F.col("recorded_at")))
    _write_load(out, store, load_id, ["repeater_id", "recorded_at", "metric_key"])


def read_message_store(spark: SparkSession, store: str) -> DataFrame:
    """The message store with its partition columns ``ym`` and ``load_id``."""
    schema = T.StructType(SCHEMAS["messages"].fields + [
        T.StructField("ym", I), T.StructField("load_id", S)])
    return spark.read.schema(schema).parquet(store)


def read_telemetry_store(spark: SparkSession, store: str) -> DataFrame:
    schema = T.StructType([f for f in SCHEMAS["repeater_telemetry"].fields if f.name != "seq"] + [
        T.StructField("ym", I), T.StructField("load_id", S)])
    return spark.read.schema(schema).parquet(store)


def version_append(df: DataFrame, path: str) -> None:
    """Append new full rows of a versioned registry (repeaters, users, tokens)."""
    with micros_timestamps(df.sparkSession):
        df.write.mode("append").option("compression", "zstd").parquet(path)


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a rewritten table to a new folder; the input is never overwritten."""
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with micros_timestamps(df.sparkSession):
        writer.parquet(path)


def kept(df: DataFrame, path: str) -> DataFrame:
    """Write a result to a new folder and read it from there, so that no later use computes it again."""
    write_new(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
