"""Channel-slot and contact-list jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.operators import channels as ch
from meshlake.operators import contacts as co
from meshlake.operators.registry import repeaters_current
from meshlake.plans.messages import CONTACT_INDEX_SQL, LISTED_CHANNELS_SQL, sql_strip
from meshlake.session import new_work_dir, use_utc
from meshlake.sources.tables import read_table, write_new


def _read(spark: SparkSession, root: str, table: str, columns: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, table, columns)


def channel_list(spark: SparkSession, root: str) -> DataFrame:
    """Configured channels of every gateway."""
    return ch.channel_list(_read(spark, root, "channel_slots"))


def channel_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the channel named by every outbound send to a slot."""
    sends = _read(spark, root, "outbound_sends", ["seq", "gateway_id", "channel"])
    listed = ch.channel_list(_read(spark, root, "channel_slots"))
    return (ch.channel_resolve(sends, listed, "channel")
              .select("seq", "found", "channel_idx", F.col("channel_name").alias("name")))


def channel_secret(spark: SparkSession, root: str) -> DataFrame:
    """Secret derived for every channel create request."""
    req = _read(spark, root, "api_requests", ["seq", "route", "name", "password"])
    return ch.channel_secret(req.filter(F.col("route") == "channel_create")).select("seq", "secret_hex")


def _requests(spark, root):
    return _read(spark, root, "api_requests", ["seq", "route", "gateway_id", "name", "password"])


def channel_allocate(spark: SparkSession, root: str) -> DataFrame:
    """Place new channels in free slots; writes the new slot snapshot."""
    slots = _read(spark, root, "channel_slots")
    out = new_work_dir(spark, "channel-allocate")
    write_new(ch.channel_allocate(_requests(spark, root), slots), f"{out}/outcomes")
    created = spark.read.parquet(f"{out}/outcomes")
    write_new(ch.snapshot_after(slots, created, None), f"{out}/slots")
    return created


def channel_release(spark: SparkSession, root: str) -> DataFrame:
    """Clear the slots of deleted channels; writes the new slot snapshot."""
    slots = _read(spark, root, "channel_slots")
    out = new_work_dir(spark, "channel-release")
    write_new(ch.channel_release(_requests(spark, root), slots), f"{out}/outcomes")
    deleted = spark.read.parquet(f"{out}/outcomes")
    write_new(ch.snapshot_after(slots, None, deleted), f"{out}/slots")
    return deleted


def channel_changes_apply(spark: SparkSession, root: str) -> DataFrame:
    """Apply all channel creates and deletes; writes the snapshot and the outcomes."""
    snapshot, outcomes = ch.channel_changes_apply(_requests(spark, root), _read(spark, root, "channel_slots"))
    out = new_work_dir(spark, "channel-changes")
    write_new(outcomes, f"{out}/outcomes")
    write_new(snapshot, f"{out}/slots")
    return spark.read.parquet(f"{out}/slots").select("gateway_id", "slot", "failed", "name", "secret_hex")


def contact_directory(spark: SparkSession, root: str) -> DataFrame:
    """Numbered contact directory of every gateway."""
    return co.contact_directory(_read(spark, root, "contacts"))


def contact_prefix_index(spark: SparkSession, root: str) -> DataFrame:
    """Sender-name index by key prefix."""
    return co.contact_prefix_index(_read(spark, root, "contacts"))


def contact_by_name(spark: SparkSession, root: str) -> DataFrame:
    """First contact containing each name search."""
    contacts = _read(spark, root, "contacts")
    return co.contact_by_name(co.name_searches(contacts), contacts)


def contact_by_key_prefix(spark: SparkSession, root: str) -> DataFrame:
    """First contact whose key starts with each requested key."""
    contacts = _read(spark, root, "contacts")
    searches = (_read(spark, root, "request_attempts", ["gateway_id", "public_key"])
                .filter(F.coalesce(F.col("public_key"), F.lit("")) != "").distinct())
    return co.contact_by_key_prefix(searches, contacts)


def contact_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Contact of every current repeater, by name then by key."""
    targets = repeaters_current(_read(spark, root, "repeaters"))
    return co.contact_resolve(targets, _read(spark, root, "contacts")).select("id", "outcome", "position")


def contact_prefix_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Key prefixes shared by several contacts of one gateway."""
    return co.contact_prefix_collisions(_read(spark, root, "contacts"))


def node_map(spark: SparkSession, root: str) -> DataFrame:
    """Every node of the mesh once, with its newest name and place and the gateway that hears it best."""
    return co.node_map(_read(spark, root, "contacts"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names, UTC session).

CHANNEL_LIST_SQL = LISTED_CHANNELS_SQL

SEND_CHANNEL_RESOLUTION_SQL = f"""
WITH cl AS ({LISTED_CHANNELS_SQL}),
k AS (SELECT gateway_id, lower(ltrim(name, '#')) AS key,
             arg_min(channel_idx, slot) AS idx, arg_min(name, slot) AS name
      FROM cl GROUP BY 1, 2),
s AS (SELECT seq, gateway_id, {sql_strip("channel")} AS ch FROM outbound_sends)
SELECT s.seq, k.key IS NOT NULL AS found, k.idx AS channel_idx, k.name AS name
FROM s LEFT JOIN k ON k.gateway_id = s.gateway_id AND coalesce(s.ch, '') <> ''
                  AND k.key = lower(ltrim(s.ch, '#'))
"""

CHANNEL_SECRETS_SQL = f"""
SELECT seq, substr(sha256(CASE WHEN coalesce(password, '') <> '' THEN password
                               ELSE {sql_strip("name")} END), 1, 32) AS secret_hex
FROM api_requests WHERE route = 'channel_create'
"""

CONTACT_DIRECTORY_SQL = """
SELECT gateway_id, position,
       CAST(row_number() OVER (PARTITION BY gateway_id ORDER BY position) AS INTEGER) AS number,
       CASE WHEN coalesce(adv_name, '') <> '' THEN adv_name ELSE 'Unknown' END AS name,
       CASE WHEN coalesce(public_key, '') <> '' THEN public_key ELSE contact_id END AS key,
       substr(CASE WHEN coalesce(public_key, '') <> '' THEN public_key ELSE contact_id END, 1, 12) AS prefix,
       CASE WHEN adv_lat IS NOT NULL AND adv_lon IS NOT NULL THEN adv_lat END AS lat,
       CASE WHEN adv_lat IS NOT NULL AND adv_lon IS NOT NULL THEN adv_lon END AS lon,
       snr, last_seen
FROM (SELECT DISTINCT ON (gateway_id, position) * FROM contacts)
"""

CONTACT_PREFIX_INDEX_SQL = CONTACT_INDEX_SQL

FIRST_CONTACT_BY_NAME_SQL = """
WITH c AS (SELECT DISTINCT ON (gateway_id, position) * FROM contacts),
s AS (SELECT DISTINCT gateway_id, lower(substr(adv_name, 1, 4)) AS search FROM c WHERE coalesce(adv_name, '') <> '')
SELECT s.gateway_id, s.search, min(c.position) AS position
FROM s LEFT JOIN c ON c.gateway_id = s.gateway_id AND coalesce(c.adv_name, '') <> ''
                  AND contains(lower(c.adv_name), s.search)
GROUP BY 1, 2
"""

FIRST_CONTACT_BY_KEY_SQL = """
WITH c AS (SELECT DISTINCT ON (gateway_id, position) * FROM contacts),
s AS (SELECT DISTINCT gateway_id, public_key FROM request_attempts WHERE coalesce(public_key, '') <> '')
SELECT s.gateway_id, s.public_key, min(c.position) AS position
FROM s LEFT JOIN c ON c.gateway_id = s.gateway_id AND starts_with(lower(c.public_key), lower(s.public_key))
GROUP BY 1, 2
"""

PREFIX_COLLISIONS_SQL = f"""
WITH c AS (SELECT DISTINCT ON (gateway_id, position) *, lower(substr(public_key, 1, 12)) AS prefix
           FROM contacts WHERE coalesce(public_key, '') <> ''),
g AS (SELECT gateway_id, prefix, count(*) AS contacts, list(coalesce(adv_name, '') ORDER BY position) AS names
      FROM c GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT g.gateway_id, g.prefix, g.contacts, g.names, i.name AS chosen
FROM g LEFT JOIN ({CONTACT_INDEX_SQL}) i USING (gateway_id, prefix)
"""

CHANNEL_ALLOCATION_SQL = f"""
WITH ff AS (SELECT gateway_id, min(slot) AS f FROM channel_slots WHERE failed GROUP BY 1),
v AS (SELECT s.*, (s.slot BETWEEN 0 AND 7 AND (ff.f IS NULL OR s.slot < ff.f)) AS readable,
             (coalesce(s.channel_name, '') = '' AND regexp_matches(coalesce(hex(s.channel_secret), ''), '^(00)*$'))
               AS empty
      FROM channel_slots s LEFT JOIN ff USING (gateway_id)),
listed AS (SELECT DISTINCT gateway_id, lower(coalesce(channel_name, '')) AS ln FROM v WHERE readable AND NOT empty),
free AS (SELECT gateway_id, slot, row_number() OVER (PARTITION BY gateway_id ORDER BY slot) AS k
         FROM v WHERE readable AND empty),
r AS (SELECT seq, gateway_id, {sql_strip("name")} AS nm, password,
             coalesce({sql_strip("name")}, '') = '' AS blank
      FROM api_requests WHERE route = 'channel_create'),
c AS (SELECT r.*, lower(r.nm) AS ln, l.ln IS NOT NULL AS listed
      FROM r LEFT JOIN listed l ON l.gateway_id = r.gateway_id AND l.ln = lower(r.nm)),
firsts AS (SELECT seq, gateway_id, ln, row_number() OVER (PARTITION BY gateway_id ORDER BY seq) AS k
           FROM c WHERE NOT blank AND NOT listed
           QUALIFY row_number() OVER (PARTITION BY gateway_id, ln ORDER BY seq) = 1),
alloc AS (SELECT f.seq, f.gateway_id, f.ln, fr.slot FROM firsts f
          LEFT JOIN free fr ON fr.gateway_id = f.gateway_id AND fr.k = f.k),
o AS (SELECT c.*, a.slot,
             CASE WHEN blank THEN 'blank_name' WHEN listed THEN 'duplicate'
                  WHEN a.slot IS NOT NULL THEN 'created'
                  WHEN a.seq IS NULL AND EXISTS (SELECT 1 FROM alloc a2 WHERE a2.gateway_id = c.gateway_id
                                                 AND a2.ln = c.ln AND a2.slot IS NOT NULL) THEN 'duplicate'
                  ELSE 'full' END AS outcome
      FROM c LEFT JOIN alloc a USING (seq))
SELECT seq, gateway_id, outcome, CASE WHEN outcome = 'created' THEN slot END AS slot, nm AS name,
       CASE WHEN outcome = 'created' THEN substr(sha256(CASE WHEN coalesce(password, '') <> '' THEN password
                                                             ELSE nm END), 1, 32) END AS secret_hex
FROM o
"""

CHANNEL_RELEASES_SQL = f"""
WITH cl AS ({LISTED_CHANNELS_SQL}),
t AS (SELECT gateway_id, lower(name) AS ln, min(slot) AS slot FROM cl GROUP BY 1, 2),
m AS (SELECT r.seq, r.gateway_id,
             CASE WHEN coalesce({sql_strip("r.name")}, '') <> '' THEN t.slot END AS slot
      FROM api_requests r LEFT JOIN t ON t.gateway_id = r.gateway_id AND t.ln = lower({sql_strip("r.name")})
      WHERE r.route = 'channel_delete'),
n AS (SELECT *, row_number() OVER (PARTITION BY gateway_id, slot ORDER BY seq) AS rn FROM m)
SELECT seq, gateway_id, CASE WHEN slot IS NOT NULL AND rn = 1 THEN 'deleted' ELSE 'not_found' END AS outcome,
       CASE WHEN slot IS NOT NULL AND rn = 1 THEN slot END AS slot
FROM n
"""

SLOTS_AFTER_CHANGES_SQL = f"""
WITH a AS ({CHANNEL_ALLOCATION_SQL}), d AS ({CHANNEL_RELEASES_SQL}),
ch AS (SELECT gateway_id, slot, name AS nn, secret_hex AS ns FROM a WHERE outcome = 'created'
       UNION ALL
       SELECT gateway_id, slot, '', '00000000000000000000000000000000' FROM d WHERE outcome = 'deleted')
SELECT s.gateway_id, s.slot, s.failed,
       CASE WHEN ch.ns IS NOT NULL THEN ch.nn ELSE s.channel_name END AS name,
       CASE WHEN ch.ns IS NOT NULL THEN ch.ns ELSE lower(hex(s.channel_secret)) END AS secret_hex
FROM channel_slots s LEFT JOIN ch USING (gateway_id, slot)
"""

_BLANK_NAME = f"coalesce({sql_strip('adv_name')}, '') = ''"

NODE_MAP_SQL = f"""
WITH c AS (SELECT *, lower(CASE WHEN coalesce(public_key, '') <> '' THEN public_key ELSE contact_id END) AS k,
                  row_number() OVER (ORDER BY last_seen NULLS FIRST, gateway_id DESC, position DESC) AS age FROM contacts)
SELECT k AS node_key, arg_max(adv_name, age) FILTER (WHERE NOT {_BLANK_NAME}) AS name,
       arg_max(adv_lat, age) FILTER (WHERE adv_lat IS NOT NULL AND adv_lon IS NOT NULL) AS lat,
       arg_max(adv_lon, age) FILTER (WHERE adv_lat IS NOT NULL AND adv_lon IS NOT NULL) AS lon,
       count(DISTINCT gateway_id) AS gateways, max(last_seen) AS last_seen,
       arg_max(gateway_id, (snr, -gateway_id)) FILTER (WHERE snr IS NOT NULL AND NOT isnan(snr)) AS best_gateway_id
FROM c WHERE k <> '' GROUP BY 1
"""
