"""Message jobs over a folder of tables: history reads, summaries, ingest and rewrites.

Each job takes the Spark session and the folder holding the tables, reads only
the columns it needs, and returns the result DataFrame.  Jobs that store data
write below the session's shared folder (``spark.checkpoint.dir``) and return
what they stored, read back from the store.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.operators import ingest, messages as ops, search
from meshlake.operators.channels import channel_list, channel_resolve
from meshlake.operators.ordering import latest_per_key
from meshlake.functions.text import is_blank, strip_ws, to_millis
from meshlake.session import new_work_dir, use_utc
from meshlake.sources.dumps import read_message_dumps
from meshlake.sources.loads import capture_id, load_messages
from meshlake.sources.tables import (MESSAGE_COLUMNS, kept, message_append, read_message_store, read_table,
                                     table_path)

UTC = timezone.utc
HISTORY_GATEWAY = 7
HISTORY_CHANNEL = "Public"
HISTORY_SINCE = datetime(2026, 1, 20, tzinfo=UTC)
CONFORM_AS_OF = datetime(2026, 1, 15, tzinfo=UTC)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, use_root(spark, root), "messages")


def use_root(spark: SparkSession, root: str) -> str:
    use_utc(spark)
    return root


def messages_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Latest received copy of every message identity."""
    return ops.messages_dedup(_messages(spark, root))


def messages_page(spark: SparkSession, root: str, gateway_id: int = HISTORY_GATEWAY,
                  channel: str = HISTORY_CHANNEL, offset: int = 0, limit: int = 100,
                  order: str = "desc") -> DataFrame:
    """One page of a channel's deduplicated history."""
    return ops.messages_page(_messages(spark, root), gateway_id, channel, offset, limit, order)


def messages_since(spark: SparkSession, root: str, gateway_id: int = HISTORY_GATEWAY,
                   channel: str = HISTORY_CHANNEL, since: datetime = HISTORY_SINCE,
                   order: str = "asc") -> DataFrame:
    """Every deduplicated message of a channel since a time, without limit."""
    return ops.messages_since(_messages(spark, root), gateway_id, channel, since, order)


def message_envelope(spark: SparkSession, root: str, gateway_id: int = HISTORY_GATEWAY,
                     channel: str = HISTORY_CHANNEL, offset: int = 0, limit: int = 100,
                     order: str = "desc") -> DataFrame:
    """A history page folded into its response envelope."""
    page = messages_page(spark, root, gateway_id, channel, offset, limit, order)
    return ops.message_envelope(page, channel)


def channel_latest_pages(spark: SparkSession, root: str) -> DataFrame:
    """Newest 100 messages of every named channel on every gateway."""
    return ops.channel_latest_pages(_messages(spark, root))


def message_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size and time range of every channel's deduplicated history."""
    return ops.message_channel_summary(_messages(spark, root))


def message_redelivery_stats(spark: SparkSession, root: str) -> DataFrame:
    """How often and how late messages are heard again, per gateway."""
    return ops.message_redelivery_stats(_messages(spark, root))


def identity_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Message identities whose copies name different senders."""
    return ops.identity_collisions(_messages(spark, root))


def approx_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct senders per gateway, channel and month."""
    return ops.approx_distinct_senders(_messages(spark, root))


def direct_sender_activity(spark: SparkSession, root: str) -> DataFrame:
    """Direct-message counts per sender prefix with the contact name."""
    return ops.direct_sender_activity(_messages(spark, root), read_table(spark, root, "contacts"))


def feed_event(spark: SparkSession, root: str) -> DataFrame:
    """Every stored message as its live-feed JSON event."""
    return ops.feed_event(_messages(spark, root)).select("seq", "event")


def messages_conform(spark: SparkSession, root: str, as_of: datetime = CONFORM_AS_OF) -> DataFrame:
    """Validate message rows; bad rows go to a quarantine folder, good rows to a monthly store."""
    checked = ops.messages_conform(_messages(spark, root), as_of)
    out = new_work_dir(spark, "messages-conform")
    bad = kept(checked.filter(~F.col("ok")), f"{out}/quarantine")
    message_append(checked.filter(F.col("ok")), f"{out}/messages",
                   "conformed-" + capture_id(spark, table_path(root, "messages")))
    good = read_message_store(spark, f"{out}/messages").withColumns(
        {"ok": F.lit(True), "problem": F.lit(None).cast("string")})
    columns = ["seq", "ok", "problem", "received_at", "channel_idx", "sender_timestamp", "path_len", "txt_type"]
    return good.select(*columns).unionByName(bad.select(*columns))


def messages_compact(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the message log without superseded copies, by month, into a new folder."""
    winners = ops.messages_dedup(_messages(spark, root))
    out = new_work_dir(spark, "messages-compact")
    message_append(winners, out, "compacted")
    return read_message_store(spark, out).select(*MESSAGE_COLUMNS)


def event_route(spark: SparkSession, root: str) -> DataFrame:
    """Route every captured event within its poll."""
    ev = read_table(spark, use_root(spark, root), "message_events", ["seq", "gateway_id", "poll_id", "type"])
    return ingest.event_route(ev).select("seq", "gateway_id", "poll_id", "position", "route", "deferred")


def message_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Captured message events to stored, enriched rows added to the monthly store.

    A store grows with every capture, also if all are delivered through one path;
    running the job again on the same capture adds nothing.  Returns what the
    capture's load holds.
    """
    use_utc(spark)
    store = store or new_work_dir(spark, "message-store")
    return _load_received(spark, root, store).select(*MESSAGE_COLUMNS)


def _load_received(spark: SparkSession, root: str, store: str) -> DataFrame:
    events = read_table(spark, root, "message_events")
    rows = ingest.message_ingest(events, read_table(spark, root, "channel_slots"), read_table(spark, root, "contacts"))
    capture = capture_id(spark, table_path(root, "message_events"))
    return load_messages(rows, store, "received", capture, events.select("received_at"))


def _load_sent(spark: SparkSession, root: str, store: str, rows: DataFrame) -> DataFrame:
    capture = capture_id(spark, table_path(root, "outbound_sends"))
    return load_messages(rows.filter(F.col("outcome") == "stored"), store, "sent", capture,
                         read_table(spark, root, "outbound_sends", ["sent_at"]))


def outbound_rows(sends: DataFrame, slots: DataFrame) -> DataFrame:
    """Sent channel messages with their outcome and, when stored, the message row and channel secret."""
    channel = strip_ws(F.col("channel"))
    message = strip_ws(F.col("message"))
    resolved = channel_resolve(sends.withColumn("_ch", channel), channel_list(slots), "_ch")
    outcome = (F.when(is_blank(F.col("channel")), F.lit("blank_channel"))
                .when(is_blank(F.col("message")), F.lit("blank_message"))
                .when(~F.col("found"), F.lit("unknown_channel"))
                .when(~F.coalesce(F.col("acked"), F.lit(False)), F.lit("not_acked"))
                .otherwise(F.lit("stored")))
    r = resolved.withColumn("outcome", outcome)
    ok = F.col("outcome") == "stored"

    def keep(c):
        return F.when(ok, c)

    return r.select(
        "seq", "gateway_id", "outcome",
        keep(to_millis(F.col("sent_at"))).alias("received_at"),
        keep(F.lit("CHAN")).alias("msg_type"),
        keep(F.col("channel_idx")).cast("int").alias("channel_idx"),
        keep(F.col("channel_name")).alias("channel_name"),
        keep(F.floor(F.unix_micros("sent_at") / 1_000_000)).cast("long").alias("sender_timestamp"),
        keep(F.lit("")).alias("sender_pubkey_prefix"),
        keep(F.coalesce("device_name", F.lit(""))).alias("sender_name"),
        keep(F.lit(0)).cast("int").alias("path_len"),
        keep(F.lit(0.0)).cast("float").alias("snr"),
        keep(message).alias("text"),
        keep(F.lit(0)).cast("int").alias("txt_type"),
        keep(F.lit("")).alias("signature"),
        keep(F.col("secret_hex")).alias("secret_hex"))


def outbound_message_record(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Record sent channel messages: store accepted ones, report every send's outcome."""
    use_utc(spark)
    rows = outbound_rows(read_table(spark, root, "outbound_sends"), read_table(spark, root, "channel_slots"))
    rows = kept(rows.drop("secret_hex"), new_work_dir(spark, "send-outcomes"))
    store = store or new_work_dir(spark, "message-store")
    _load_sent(spark, root, store, rows)
    return rows.select("seq", "gateway_id", "outcome", "received_at", "msg_type", "channel_idx",
                       "channel_name", "sender_timestamp", "sender_name", "path_len", "snr", "text",
                       "txt_type")


def message_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the word index of the channel history; returns each word with all its messages.

    Files are sorted by word, so a search reads only the parts that can hold it.
    """
    index = search.message_postings(_messages(spark, root)).sortWithinPartitions("word", "gateway_id", "channel_name")
    return search.whole_postings(kept(index, new_work_dir(spark, "message-words")))


def message_dump_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load text dumps of message databases into the monthly store; damaged lines go to a quarantine folder.

    Loading the same dumps again adds nothing.  Returns what the load holds.
    """
    out = new_work_dir(spark, "message-dumps")
    lines = read_message_dumps(use_utc(spark), folder)
    kept(lines.filter("NOT ok").select("gateway_id", "line"), f"{out}/quarantine")
    sound = lines.filter("ok")
    return load_messages(sound, store or f"{out}/messages", "dump", capture_id(spark, folder),
                         sound.select("received_at")).select(*MESSAGE_COLUMNS)


def message_history_merge(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Received and sent messages as one history, read back from the monthly store they share.

    Both kinds number their rows apart, so each is stored under loads of its
    own, whose ids begin with the kind.  A rerun adds nothing.
    """
    use_utc(spark)
    store = store or new_work_dir(spark, "message-history")
    _load_received(spark, root, store)
    _load_sent(spark, root, store, outbound_rows(read_table(spark, root, "outbound_sends"),
                                                 read_table(spark, root, "channel_slots")))
    history = read_message_store(spark, store).withColumn("source", F.substring_index("load_id", "-", 1))
    order = [F.col("received_at").desc(), (F.col("source") == "sent").desc(), F.col("seq").desc()]
    return latest_per_key(history, ops.IDENTITY, order).select("source", *MESSAGE_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their own names, UTC
# session).  Each states exactly what the job above returns and serves as its
# test oracle.

STRIP_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]"


def sql_strip(expr: str) -> str:
    """DuckDB expression removing leading and trailing Unicode white space."""
    return f"regexp_replace({expr}, '^{STRIP_CLASS}+|{STRIP_CLASS}+$', '', 'g')"


_IDENTITY = "gateway_id, msg_type, channel_idx, sender_timestamp, sender_pubkey_prefix, text"

LATEST_MESSAGE_COPIES_SQL = f"""
SELECT seq, gateway_id, received_at, msg_type, channel_idx, channel_name, sender_timestamp,
       sender_pubkey_prefix, sender_name, path_len, snr, text, txt_type, signature
FROM messages
QUALIFY row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY received_at DESC, seq DESC) = 1
"""

CHANNEL_PAGE_NEWEST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY received_at DESC, seq DESC) AS INTEGER) AS rank,
       received_at AS ts, sender_name AS sender, path_len AS hops, text
FROM ({LATEST_MESSAGE_COPIES_SQL}) w
WHERE gateway_id = 7 AND channel_name = 'Public'
ORDER BY rank LIMIT 100
"""

CHANNEL_SINCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY received_at, seq) AS INTEGER) AS rank,
       received_at AS ts, sender_name AS sender, path_len AS hops, text
FROM ({LATEST_MESSAGE_COPIES_SQL}) w
WHERE gateway_id = 7 AND channel_name = 'Public' AND received_at >= TIMESTAMPTZ '2026-01-20 00:00:00+00'
"""

PAGE_ENVELOPE_SQL = f"""
SELECT 'Public' AS channel, CAST(count(*) AS INTEGER) AS count,
       coalesce(list(struct_pack(ts := ts, sender := sender, hops := hops, text := text) ORDER BY rank),
                []) AS messages
FROM ({CHANNEL_PAGE_NEWEST_SQL}) p
"""

CHANNEL_LATEST_PAGES_SQL = f"""
SELECT gateway_id, channel_name, rank, seq, received_at AS ts, sender_name AS sender, path_len AS hops, text
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY gateway_id, channel_name
                                         ORDER BY received_at DESC, seq DESC) AS INTEGER) AS rank
      FROM ({LATEST_MESSAGE_COPIES_SQL}) w WHERE channel_name <> '')
WHERE rank <= 100
"""

CHANNEL_SUMMARY_SQL = f"""
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY {_IDENTITY}) AS copies,
         row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY received_at DESC, seq DESC) AS rn
  FROM messages)
SELECT gateway_id, msg_type, channel_idx, channel_name, count(*) AS messages,
       count(DISTINCT nullif(sender_name, '')) AS senders, min(received_at) AS first_at,
       max(received_at) AS last_at, sum(copies)::BIGINT AS copies
FROM r WHERE rn = 1
GROUP BY gateway_id, msg_type, channel_idx, channel_name
"""

REDELIVERY_STATS_SQL = f"""
WITH i AS (
  SELECT gateway_id, count(*) AS n, min(received_at) AS f, max(received_at) AS l,
         count(DISTINCT year(received_at) * 100 + month(received_at)) AS months
  FROM messages GROUP BY {_IDENTITY})
SELECT gateway_id, sum(n)::BIGINT AS rows, count(*) AS identities,
       count(*) FILTER (WHERE n > 1) AS repeated,
       coalesce(max((epoch_us(l) - epoch_us(f)) // 1000000), 0)::BIGINT AS max_delay_seconds,
       count(*) FILTER (WHERE months > 1) AS cross_month
FROM i GROUP BY gateway_id
"""

SENDER_COLLISIONS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY received_at DESC, seq DESC) AS rn
  FROM messages)
SELECT {_IDENTITY}, list_sort(list(DISTINCT sender_name)) AS names,
       max(CASE WHEN rn = 1 THEN sender_name END) AS kept_name, count(*) AS rows
FROM r GROUP BY {_IDENTITY}
HAVING count(DISTINCT sender_name) >= 2
"""

CONTACT_INDEX_SQL = """
SELECT gateway_id, lower(substr(public_key, 1, 12)) AS prefix, arg_max(adv_name, position) AS name
FROM (SELECT DISTINCT ON (gateway_id, position) * FROM contacts)
WHERE coalesce(public_key, '') <> '' AND coalesce(adv_name, '') <> ''
GROUP BY 1, 2
"""

DIRECT_SENDERS_SQL = f"""
SELECT w.gateway_id, w.sender_pubkey_prefix, count(*) AS messages, max(w.received_at) AS last_at,
       any_value(i.name) AS contact_name
FROM ({LATEST_MESSAGE_COPIES_SQL}) w
LEFT JOIN ({CONTACT_INDEX_SQL}) i ON i.gateway_id = w.gateway_id AND i.prefix = w.sender_pubkey_prefix
WHERE w.msg_type = 'PRIV'
GROUP BY 1, 2
"""

EVENT_ROUTES_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) seq, gateway_id, poll_id, type FROM message_events),
p AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY gateway_id, poll_id ORDER BY seq) AS INTEGER) AS position,
         min(CASE WHEN type IN ('NO_MORE_MSGS', 'ERROR') THEN seq END)
           OVER (PARTITION BY gateway_id, poll_id) AS stop
  FROM e)
SELECT seq, gateway_id, poll_id, position,
       CASE WHEN stop IS NOT NULL AND seq >= stop THEN 'after_stop'
            WHEN type = 'CHANNEL_MSG_RECV' THEN 'CHAN'
            WHEN type = 'CONTACT_MSG_RECV' THEN 'PRIV'
            ELSE 'ignored' END AS route,
       position > 200 AS deferred
FROM p
"""

LISTED_CHANNELS_SQL = """
WITH s AS (SELECT DISTINCT ON (gateway_id, slot) * FROM channel_slots),
ff AS (SELECT gateway_id, min(slot) AS f FROM s WHERE failed GROUP BY 1)
SELECT s.gateway_id, s.slot, coalesce(s.channel_idx, s.slot) AS channel_idx,
       coalesce(s.channel_name, '') AS name, coalesce(lower(hex(s.channel_secret)), '') AS secret_hex
FROM s LEFT JOIN ff USING (gateway_id)
WHERE s.slot BETWEEN 0 AND 7 AND (ff.f IS NULL OR s.slot < ff.f)
  AND NOT (coalesce(s.channel_name, '') = '' AND regexp_matches(coalesce(hex(s.channel_secret), ''), '^(00)*$'))
"""

INGESTED_MESSAGES_SQL = f"""
WITH e AS (SELECT DISTINCT ON (seq) * FROM message_events),
p AS (SELECT *, min(CASE WHEN type IN ('NO_MORE_MSGS', 'ERROR') THEN seq END)
                  OVER (PARTITION BY gateway_id, poll_id) AS stop FROM e),
m AS (SELECT * FROM p WHERE (stop IS NULL OR seq < stop)
                        AND type IN ('CHANNEL_MSG_RECV', 'CONTACT_MSG_RECV')),
cn AS (SELECT gateway_id, channel_idx, arg_min(name, slot) AS name
       FROM ({LISTED_CHANNELS_SQL}) GROUP BY 1, 2),
idx AS ({CONTACT_INDEX_SQL}),
t AS (SELECT *, coalesce(text, '') AS t0, strpos(coalesce(text, ''), ': ') AS sep FROM m)
SELECT seq, t.gateway_id, date_trunc('millisecond', received_at) AS received_at, 'CHAN' AS msg_type,
       coalesce(t.channel_idx, -1) AS channel_idx, coalesce(cn.name, '') AS channel_name,
       coalesce(sender_timestamp, 0) AS sender_timestamp, '' AS sender_pubkey_prefix,
       CASE WHEN sep > 0 THEN {sql_strip("substr(t0, 1, sep - 1)")} ELSE '' END AS sender_name,
       coalesce(path_len, 0) AS path_len, CAST(coalesce(snr, 0) AS FLOAT) AS snr,
       CASE WHEN sep > 0 THEN substr(t0, sep + 2) ELSE t0 END AS text,
       coalesce(txt_type, 0) AS txt_type, '' AS signature
FROM t LEFT JOIN cn ON cn.gateway_id = t.gateway_id AND cn.channel_idx = coalesce(t.channel_idx, -1)
WHERE type = 'CHANNEL_MSG_RECV'
UNION ALL
SELECT seq, m.gateway_id, date_trunc('millisecond', received_at), 'PRIV', -1, '',
       coalesce(sender_timestamp, 0), lower(coalesce(pubkey_prefix, '')), coalesce(idx.name, ''),
       coalesce(path_len, 0), CAST(coalesce(snr, 0) AS FLOAT), coalesce(text, ''),
       coalesce(txt_type, 0), coalesce(signature, '')
FROM m LEFT JOIN idx ON idx.gateway_id = m.gateway_id AND idx.prefix = lower(coalesce(m.pubkey_prefix, ''))
WHERE type = 'CONTACT_MSG_RECV'
"""

OUTBOUND_RECORDS_SQL = f"""
WITH cl AS ({LISTED_CHANNELS_SQL}),
s AS (SELECT *, {sql_strip("channel")} AS ch, {sql_strip("message")} AS msg FROM outbound_sends),
r AS (SELECT s.seq, arg_min(cl.channel_idx, cl.slot) AS idx, arg_min(cl.name, cl.slot) AS name
      FROM s JOIN cl ON cl.gateway_id = s.gateway_id AND lower(ltrim(cl.name, '#')) = lower(ltrim(s.ch, '#'))
      WHERE coalesce(s.ch, '') <> ''
      GROUP BY s.seq),
o AS (SELECT s.*, r.idx, r.name,
             CASE WHEN coalesce(ch, '') = '' THEN 'blank_channel'
                  WHEN coalesce(msg, '') = '' THEN 'blank_message'
                  WHEN r.seq IS NULL THEN 'unknown_channel'
                  WHEN acked IS NOT TRUE THEN 'not_acked'
                  ELSE 'stored' END AS outcome
      FROM s LEFT JOIN r USING (seq))
SELECT seq, gateway_id, outcome,
       CASE WHEN outcome = 'stored' THEN date_trunc('millisecond', sent_at) END AS received_at,
       CASE WHEN outcome = 'stored' THEN 'CHAN' END AS msg_type,
       CASE WHEN outcome = 'stored' THEN idx END AS channel_idx,
       CASE WHEN outcome = 'stored' THEN name END AS channel_name,
       CASE WHEN outcome = 'stored' THEN epoch_us(sent_at) // 1000000 END AS sender_timestamp,
       CASE WHEN outcome = 'stored' THEN coalesce(device_name, '') END AS sender_name,
       CASE WHEN outcome = 'stored' THEN 0 END AS path_len,
       CASE WHEN outcome = 'stored' THEN CAST(0 AS FLOAT) END AS snr,
       CASE WHEN outcome = 'stored' THEN msg END AS text,
       CASE WHEN outcome = 'stored' THEN 0 END AS txt_type
FROM o
"""

MERGED_HISTORY_SQL = f"""
WITH h AS (
  SELECT 'received' AS source, * FROM ({INGESTED_MESSAGES_SQL})
  UNION ALL
  SELECT 'sent', seq, gateway_id, received_at, msg_type, channel_idx, channel_name, sender_timestamp, '', sender_name,
         path_len, snr, text, txt_type, ''
  FROM ({OUTBOUND_RECORDS_SQL}) WHERE outcome = 'stored')
SELECT * FROM h
QUALIFY row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY received_at DESC, source = 'sent' DESC, seq DESC) = 1
"""

CONFORMED_MESSAGES_SQL = """
WITH f AS (
  SELECT seq, msg_type, text,
         date_trunc('millisecond', coalesce(received_at, TIMESTAMPTZ '2026-01-15 00:00:00+00')) AS received_at,
         coalesce(channel_idx, -1) AS channel_idx, coalesce(sender_timestamp, 0) AS sender_timestamp,
         coalesce(path_len, 0) AS path_len, coalesce(txt_type, 0) AS txt_type
  FROM messages)
SELECT seq, problem IS NULL AS ok, problem, received_at, channel_idx, sender_timestamp, path_len, txt_type
FROM (SELECT *, CASE WHEN coalesce(msg_type, '') = '' THEN 'missing_msg_type'
                     WHEN text IS NULL THEN 'missing_text'
                     WHEN channel_idx NOT BETWEEN -128 AND 127 THEN 'channel_idx_range'
                     WHEN sender_timestamp NOT BETWEEN 0 AND 4294967295 THEN 'sender_timestamp_range'
                     WHEN path_len NOT BETWEEN 0 AND 255 THEN 'path_len_range'
                     WHEN txt_type NOT BETWEEN 0 AND 255 THEN 'txt_type_range' END AS problem
      FROM f)
"""

_ISO_RECEIVED = ("strftime(received_at, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(received_at) % 1000000 = 0 "
                 "THEN '' ELSE '.' || lpad(CAST(microsecond(received_at) % 1000000 AS VARCHAR), 6, '0') END "
                 "|| '+00:00'")

PUBLISHED_FEED_SQL = f"""
SELECT seq, gateway_id, CAST(json_object('type', 'new_message', 'data', json_object(
         'msg_type', msg_type, 'channel_idx', channel_idx, 'channel_name', channel_name,
         'sender_name', sender_name, 'text', text, 'sender_timestamp', sender_timestamp, 'snr', CAST(snr AS DOUBLE),
         'received_at', {_ISO_RECEIVED})) AS VARCHAR) AS event
FROM messages
"""

FEED_EVENTS_SQL = f"SELECT seq, event FROM ({PUBLISHED_FEED_SQL})"

MESSAGE_WORDS_SQL = f"""
WITH w AS (SELECT gateway_id, channel_name, seq,
                  unnest(list_distinct(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{M}}\\p{{N}}]+'))) AS word
           FROM ({LATEST_MESSAGE_COPIES_SQL}) WHERE channel_name <> '')
SELECT gateway_id, channel_name, word, count(*) AS messages, list(seq ORDER BY seq) AS seqs FROM w GROUP BY 1, 2, 3
"""
