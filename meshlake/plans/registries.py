"""Repeater, user and token registry jobs over a folder of tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.operators import registry as rg, replay
from meshlake.operators import sessions as ss
from meshlake.operators.registry import REPEATER_COLUMNS
from meshlake.plans.messages import sql_strip
from meshlake.session import new_work_dir, shared_dir, use_utc
from meshlake.sources.conform import version_conform
from meshlake.sources.tables import SCHEMAS, kept, read_table, version_append, write_new

UTC = timezone.utc
SESSIONS_AS_OF = datetime(2026, 1, 15, tzinfo=UTC)


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, table)


def repeaters_current(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every repeater."""
    return rg.repeaters_current(_read(spark, root, "repeaters"))


def repeaters_list(spark: SparkSession, root: str) -> DataFrame:
    """Current repeaters, most recently changed first."""
    return rg.repeaters_list(_read(spark, root, "repeaters"))


def enabled_repeaters(spark: SparkSession, root: str) -> DataFrame:
    """Collection targets: repeaters whose current version is enabled."""
    return rg.enabled_repeaters(_read(spark, root, "repeaters"))


def repeater_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Current row for every repeater id named by a change request."""
    return rg.repeater_lookup(_read(spark, root, "api_requests"), _read(spark, root, "repeaters"))


def repeater_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Add and patch requests whose key another current repeater holds."""
    return rg.repeater_key_conflicts(_read(spark, root, "api_requests"), _read(spark, root, "repeaters"))


def repeater_change_validate(spark: SparkSession, root: str) -> DataFrame:
    """First failing validation rule of every repeater request."""
    return rg.repeater_change_validate(_read(spark, root, "api_requests"))


def _log(spark: SparkSession, root: str, table: str, log: str | None) -> DataFrame:
    """The version log at ``log``, or that of ``root``."""
    return spark.read.schema(SCHEMAS[table]).parquet(log) if log else _read(spark, root, table)


def _append_versions(rows: DataFrame, table: str, existing: DataFrame, log: str | None) -> None:
    """Append versions, numbered above the existing ones, to ``log`` or else to a new folder.

    Versions that an earlier run appended to ``log`` are left out.
    """
    spark = rows.sparkSession
    if log:
        key = "id" if table == "repeaters" else "token"
        rows = rows.join(existing.select(key, "created_at"), [key, "created_at"], "left_anti")
    highest = F.coalesce(existing.select(F.max("seq")).scalar(), F.lit(0))
    version_append(rows.withColumn("seq", highest + F.col("seq")).select(*[f.name for f in SCHEMAS[table].fields]),
                   log or new_work_dir(spark, f"{table}-versions"))


def _change_repeaters(spark: SparkSession, root: str, log: str | None, change: Callable, routes: list[str],
                      accepted: str) -> DataFrame:
    """Judge the requests of ``root``, append the accepted versions, and return the outcomes."""
    use_utc(spark)
    requests, repeaters = _read(spark, root, "api_requests"), _log(spark, root, "repeaters", log)
    before = rg.versions_before(repeaters, requests.filter(F.col("route").isin(*routes))) if log else repeaters
    out = kept(change(requests, before), new_work_dir(spark, "repeater-outcomes"))
    _append_versions(out.filter(F.col("outcome") == accepted), "repeaters", repeaters, log)
    return out


def repeater_register(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Register repeaters from add requests; created versions are appended to a repeater log.

    ``log`` is the path of the log to judge by and to append to; a rerun adds nothing to it.
    Without it, the log of ``root`` is read and stays as it is, and the versions go to a new folder.
    """
    out = _change_repeaters(spark, root, log, rg.repeater_register, ["repeater_add"], "created")
    return out.select("seq", "outcome", "id", "name", "public_key", "password", "enabled", "created_at")


def repeater_patch(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Apply patches as new versions, appended to a repeater log (``log`` as in ``repeater_register``)."""
    out = _change_repeaters(spark, root, log, rg.repeater_patch, ["repeater_patch"], "updated")
    return out.select("seq", "outcome", "id", "name", "public_key", "password", "enabled", "created_at")


def repeater_set_enabled(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Enable or disable repeaters; every done request appends a version (``log`` as in ``repeater_register``)."""
    out = _change_repeaters(spark, root, log, rg.repeater_set_enabled, rg.ROUTES, "done")
    return out.select("seq", "outcome", "id", "name", "enabled", "created_at")


def repeater_delete(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the repeater log without deleted repeaters into a new folder."""
    kept = rg.repeater_delete(_read(spark, root, "api_requests"), _read(spark, root, "repeaters"))
    out = new_work_dir(spark, "repeaters")
    write_new(kept, out)
    return spark.read.parquet(out).select(*REPEATER_COLUMNS)


def repeater_changes_apply(spark: SparkSession, root: str) -> DataFrame:
    """Apply every repeater request as one batch; writes the new log to a new folder."""
    repeaters = _read(spark, root, "repeaters")
    judged = rg.judge_changes(_read(spark, root, "api_requests"), repeaters).persist()
    outcomes, log = rg.apply_judged(judged, repeaters)
    out = new_work_dir(spark, "repeater-changes")
    write_new(log, f"{out}/repeaters")
    write_new(outcomes, f"{out}/outcomes")
    judged.unpersist()
    return spark.read.parquet(f"{out}/outcomes").select("seq", "route", "outcome", "id")


def repeater_change_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay the whole repeater change history one request at a time; writes the final log."""
    shared_dir(spark)
    outcomes, log = replay.repeater_change_replay(_read(spark, root, "api_requests"), _read(spark, root, "repeaters"))
    out = new_work_dir(spark, "repeater-replay")
    write_new(log, f"{out}/repeaters")
    write_new(outcomes, f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes").select("seq", "route", "outcome", "id")


def version_log_compact(spark: SparkSession, root: str) -> DataFrame:
    """Keep only the current version of each repeater, user and token; one folder per log."""
    logs = {"repeaters": ("id", "created_at"), "users": ("email", "updated_at"),
            "tokens": ("token", "created_at")}
    out = new_work_dir(spark, "compacted-logs")
    parts = []
    for table, (key, version) in logs.items():
        current = rg.latest_versions(_read(spark, root, table), key, version)
        write_new(current, f"{out}/{table}")
        parts.append(spark.read.parquet(f"{out}/{table}")
                     .select(F.lit(table).alias("table"), F.col(key).alias("key"), "seq"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def version_logs_conform(spark: SparkSession, root: str, as_of: datetime = SESSIONS_AS_OF) -> DataFrame:
    """Conform the repeater, user and token logs; problem rows go to quarantine, the rest to new folders."""
    out = new_work_dir(spark, "version-logs-conform")
    parts = []
    for table, key in [("repeaters", "id"), ("users", "email"), ("tokens", "token")]:
        checked = version_conform(_read(spark, root, table), table, as_of)
        write_new(checked, f"{out}/{table}")
        done = spark.read.parquet(f"{out}/{table}")
        write_new(done.filter(~F.col("ok")), f"{out}/quarantine/{table}")
        parts.append(done.select(F.lit(table).alias("table"), "seq", F.col(key).alias("key"), "ok", "problem"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def login_failure_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of failed logins per account, and whether a success ended them."""
    return ss.login_failure_runs(_read(spark, root, "api_requests"), _read(spark, root, "users"))


def users_current(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every user."""
    return ss.users_current(_read(spark, root, "users"))


def tokens_current(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every session token."""
    return ss.tokens_current(_read(spark, root, "tokens"))


def valid_tokens(spark: SparkSession, root: str, as_of: datetime = SESSIONS_AS_OF) -> DataFrame:
    """Tokens valid at the reference time."""
    return ss.valid_tokens(_read(spark, root, "tokens"), _read(spark, root, "users"), as_of)


def token_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether each logged token use was authenticated."""
    return ss.token_audit(_read(spark, root, "api_requests"), _read(spark, root, "tokens"),
                          _read(spark, root, "users"))


def account_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Class of the account named by every login."""
    return ss.account_lookup(_read(spark, root, "api_requests"), _read(spark, root, "users"))


def session_record(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Token rows for successful logins, appended to a token log.

    ``log`` is the path of that log; a rerun adds nothing to it. Without it, the rows go to a new folder.
    """
    created = ss.session_record(_read(spark, root, "api_requests"), _read(spark, root, "users"))
    rows = kept(created, new_work_dir(spark, "sessions"))
    _append_versions(rows, "tokens", _log(spark, root, "tokens", log), log)
    return rows


def login_sessions_record(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """The whole login job: outcomes of every login; created sessions are appended as in ``session_record``."""
    outcomes = ss.login_outcomes(_read(spark, root, "api_requests"), _read(spark, root, "users"))
    out = kept(outcomes.select("seq", "outcome", "token", "email", "expires_at"), new_work_dir(spark, "logins"))
    created = out.filter(F.col("outcome") == "session_created").withColumn("created_at", F.col("expires_at"))
    _append_versions(created, "tokens", _log(spark, root, "tokens", log), log)
    return out.select("seq", "outcome", "expires_at")


def token_expire(spark: SparkSession, root: str, as_of: datetime = SESSIONS_AS_OF) -> DataFrame:
    """Retention: the token log without expired tokens, written to a new folder."""
    kept = ss.token_expire(_read(spark, root, "tokens"), as_of)
    out = new_work_dir(spark, "tokens")
    write_new(kept, out)
    return spark.read.parquet(out).select("seq", "token", "email", "created_at", "expires_at")


def active_sessions_per_user(spark: SparkSession, root: str, as_of: datetime = SESSIONS_AS_OF) -> DataFrame:
    """Valid sessions per active user."""
    return ss.active_sessions_per_user(_read(spark, root, "tokens"), _read(spark, root, "users"), as_of)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names, UTC session).

CURRENT_REPEATERS_SQL = """
SELECT id, seq, gateway_id, name, public_key, password, enabled, created_at
FROM repeaters QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, seq DESC) = 1
"""

REPEATER_LISTING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS rank, id, name, public_key, enabled,
       strftime(created_at, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(created_at) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(microsecond(created_at) % 1000000 AS VARCHAR), 6, '0') END
         || '+00:00' AS created_at_text
FROM ({CURRENT_REPEATERS_SQL})
"""

ENABLED_REPEATERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS rank,
       id, name, public_key, password, gateway_id
FROM ({CURRENT_REPEATERS_SQL}) WHERE enabled
"""

_UUID_HEX = (r"replace(regexp_replace(replace(replace(repeater_id, 'urn:', ''), 'uuid:', ''), "
             r"'^[{}]+|[{}]+$', '', 'g'), '-', '')")

REPEATER_LOOKUP_SQL = f"""
WITH r AS (
  SELECT seq, repeater_id,
         CASE WHEN regexp_full_match({_UUID_HEX}, '[0-9a-fA-F]{{32}}') THEN lower({_UUID_HEX}) END AS h
  FROM api_requests WHERE route IN ('repeater_patch', 'repeater_delete', 'repeater_enable', 'repeater_disable')),
k AS (SELECT *, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
                || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS rid FROM r)
SELECT k.seq, k.repeater_id,
       CASE WHEN k.h IS NULL THEN 'invalid' WHEN c.id IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
       c.name, c.enabled
FROM k LEFT JOIN ({CURRENT_REPEATERS_SQL}) c ON c.id = k.rid
"""

_BLANK = "coalesce({strip}, '') = ''"


def _blank(col: str) -> str:
    return _BLANK.format(strip=sql_strip(col))


REPEATER_VALIDATION_SQL = f"""
SELECT seq, route,
  CASE WHEN route = 'repeater_add' THEN
         CASE WHEN {_blank('name')} THEN 'blank_name' WHEN {_blank('public_key')} THEN 'blank_key' END
       WHEN route = 'repeater_patch' THEN
         CASE WHEN NOT coalesce(regexp_full_match({_UUID_HEX}, '[0-9a-fA-F]{{32}}'), false) THEN 'bad_id'
              WHEN name IS NULL AND public_key IS NULL AND password IS NULL THEN 'no_fields'
              WHEN name IS NOT NULL AND {_blank('name')} THEN 'blank_name'
              WHEN public_key IS NOT NULL AND {_blank('public_key')} THEN 'blank_key' END
       ELSE CASE WHEN NOT coalesce(regexp_full_match({_UUID_HEX}, '[0-9a-fA-F]{{32}}'), false) THEN 'bad_id' END
  END AS rule
FROM api_requests WHERE route LIKE 'repeater\\_%' ESCAPE '\\'
"""

REPEATER_LOG_AFTER_DELETES_SQL = f"""
WITH d AS (
  SELECT DISTINCT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
                  || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS id
  FROM (SELECT CASE WHEN regexp_full_match({_UUID_HEX}, '[0-9a-fA-F]{{32}}') THEN lower({_UUID_HEX}) END AS h
        FROM api_requests WHERE route = 'repeater_delete') WHERE h IS NOT NULL)
SELECT seq, id, gateway_id, name, public_key, password, enabled, created_at
FROM repeaters WHERE id NOT IN (SELECT id FROM d)
"""

COMPACTED_LOG_KEYS_SQL = """
SELECT 'repeaters' AS "table", id AS key, seq FROM repeaters
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC, seq DESC) = 1
UNION ALL
SELECT 'users', email, seq FROM users
QUALIFY row_number() OVER (PARTITION BY email ORDER BY updated_at DESC, seq DESC) = 1
UNION ALL
SELECT 'tokens', token, seq FROM tokens
QUALIFY row_number() OVER (PARTITION BY token ORDER BY created_at DESC, seq DESC) = 1
"""

CURRENT_USERS_SQL = """
SELECT email, seq, username, active, access_rights, updated_at FROM users
QUALIFY row_number() OVER (PARTITION BY email ORDER BY updated_at DESC, seq DESC) = 1
"""

CURRENT_TOKENS_SQL = """
SELECT token, seq, email, created_at, expires_at FROM tokens
QUALIFY row_number() OVER (PARTITION BY token ORDER BY created_at DESC, seq DESC) = 1
"""

VALID_TOKENS_SQL = f"""
SELECT t.token, t.email, t.expires_at
FROM ({CURRENT_TOKENS_SQL}) t JOIN ({CURRENT_USERS_SQL}) u ON u.email = t.email AND u.active
WHERE t.expires_at > TIMESTAMPTZ '2026-01-15 00:00:00+00'
"""

TOKEN_USE_AUDIT_SQL = f"""
SELECT r.seq, coalesce(coalesce(r.token, '') <> '' AND t.expires_at > r.requested_at AND u.active, false)
         AS authenticated
FROM api_requests r
LEFT JOIN ({CURRENT_TOKENS_SQL}) t ON t.token = r.token
LEFT JOIN ({CURRENT_USERS_SQL}) u ON u.email = t.email
WHERE r.route = 'token_use'
"""

LOGIN_ACCOUNTS_SQL = f"""
SELECT r.seq, CASE WHEN u.email IS NULL THEN 'unknown' WHEN NOT u.active THEN 'inactive' ELSE 'active' END AS class,
       u.username
FROM api_requests r LEFT JOIN ({CURRENT_USERS_SQL}) u ON u.email = r.email
WHERE r.route = 'login'
"""

LOGIN_OUTCOMES_SQL = f"""
WITH o AS (
  SELECT r.*, CASE WHEN u.email IS NULL THEN 'unknown_account'
                   WHEN NOT u.active THEN 'inactive_account'
                   WHEN r.password_ok IS NOT TRUE THEN 'bad_password'
                   WHEN coalesce(r.token, '') = '' THEN 'no_token'
                   ELSE 'session_created' END AS outcome
  FROM api_requests r LEFT JOIN ({CURRENT_USERS_SQL}) u ON u.email = r.email
  WHERE r.route = 'login')
SELECT seq, outcome, CASE WHEN outcome = 'session_created' THEN requested_at + INTERVAL 7 DAY END AS expires_at
FROM o
"""

RECORDED_SESSIONS_SQL = f"""
SELECT seq, token, email, expires_at AS created_at, expires_at
FROM (SELECT r.seq, r.token, r.email, r.requested_at + INTERVAL 7 DAY AS expires_at, o.outcome
      FROM api_requests r JOIN ({LOGIN_OUTCOMES_SQL}) o USING (seq))
WHERE outcome = 'session_created'
"""

KEPT_TOKENS_SQL = f"""
SELECT seq, token, email, created_at, expires_at FROM tokens
WHERE token NOT IN (SELECT token FROM ({CURRENT_TOKENS_SQL})
                    WHERE expires_at <= TIMESTAMPTZ '2026-01-15 00:00:00+00')
"""

SESSIONS_PER_USER_SQL = f"""
SELECT u.email, count(v.token) AS sessions, max(v.expires_at) AS latest_expiry
FROM ({CURRENT_USERS_SQL}) u LEFT JOIN ({VALID_TOKENS_SQL}) v ON v.email = u.email
WHERE u.active GROUP BY u.email
"""

_RID = (f"CASE WHEN regexp_full_match({_UUID_HEX}, '[0-9a-fA-F]{{32}}') THEN "
        f"substr(lower({_UUID_HEX}), 1, 8) || '-' || substr(lower({_UUID_HEX}), 9, 4) || '-' || "
        f"substr(lower({_UUID_HEX}), 13, 4) || '-' || substr(lower({_UUID_HEX}), 17, 4) || '-' || "
        f"substr(lower({_UUID_HEX}), 21, 12) END")

_REQUESTS = f"""
SELECT seq, route, requested_at, gateway_id, repeater_id, name, public_key, password,
       {sql_strip("name")} AS nm, {sql_strip("public_key")} AS k, {_RID} AS rid,
       CASE WHEN route = 'repeater_add' THEN
              CASE WHEN {_blank('name')} THEN 'blank_name' WHEN {_blank('public_key')} THEN 'blank_key' END
            WHEN route = 'repeater_patch' THEN
              CASE WHEN {_RID} IS NULL THEN 'bad_id'
                   WHEN name IS NULL AND public_key IS NULL AND password IS NULL THEN 'no_fields'
                   WHEN name IS NOT NULL AND {_blank('name')} THEN 'blank_name'
                   WHEN public_key IS NOT NULL AND {_blank('public_key')} THEN 'blank_key' END
            ELSE CASE WHEN {_RID} IS NULL THEN 'bad_id' END END AS rule
FROM api_requests WHERE route LIKE 'repeater\\_%' ESCAPE '\\'
"""

KEY_CONFLICTS_SQL = f"""
WITH cur AS ({CURRENT_REPEATERS_SQL}),
r AS (SELECT * FROM ({_REQUESTS}) WHERE route IN ('repeater_add', 'repeater_patch') AND coalesce(k, '') <> ''),
x AS (SELECT r.*, c.public_key AS own_key FROM r LEFT JOIN cur c ON c.id = r.rid AND r.route = 'repeater_patch')
SELECT seq, k AS public_key,
       CASE WHEN route = 'repeater_patch' AND own_key = k THEN false
            ELSE EXISTS (SELECT 1 FROM cur c2 WHERE c2.public_key = x.k
                         AND (x.route <> 'repeater_patch' OR x.rid IS NULL OR c2.id <> x.rid)) END AS conflict
FROM x
"""

CONTACT_RESOLUTION_SQL = f"""
WITH cur AS ({CURRENT_REPEATERS_SQL}),
t AS (SELECT id, gateway_id, {sql_strip("name")} AS nm, {sql_strip("public_key")} AS k FROM cur),
bn AS (SELECT t.id, min(c.position) AS p FROM t JOIN contacts c ON c.gateway_id = t.gateway_id
       AND coalesce(c.adv_name, '') <> '' AND coalesce(t.nm, '') <> '' AND contains(lower(c.adv_name), lower(t.nm))
       GROUP BY 1),
bk AS (SELECT t.id, min(c.position) AS p FROM t JOIN contacts c ON c.gateway_id = t.gateway_id
       AND coalesce(t.k, '') <> '' AND starts_with(lower(c.public_key), lower(t.k)) GROUP BY 1)
SELECT t.id,
       CASE WHEN coalesce(nm, '') = '' AND coalesce(k, '') = '' THEN 'invalid'
            WHEN bn.p IS NOT NULL THEN 'by_name' WHEN bk.p IS NOT NULL THEN 'by_key' ELSE 'not_found' END AS outcome,
       coalesce(bn.p, bk.p) AS position
FROM t LEFT JOIN bn USING (id) LEFT JOIN bk USING (id)
"""

REGISTERED_REPEATERS_SQL = f"""
WITH cur AS ({CURRENT_REPEATERS_SQL}),
v AS (SELECT r.*, EXISTS (SELECT 1 FROM cur WHERE cur.public_key = r.k) AS held
      FROM ({_REQUESTS}) r WHERE route = 'repeater_add'),
w AS (SELECT k, min(seq) AS first FROM v WHERE rule IS NULL AND NOT held GROUP BY k),
o AS (SELECT v.*, coalesce(rule, CASE WHEN held OR seq <> w.first THEN 'conflict' ELSE 'created' END) AS outcome
      FROM v LEFT JOIN w USING (k))
SELECT seq, outcome,
       CASE WHEN outcome = 'created' THEN nm END AS name,
       CASE WHEN outcome = 'created' THEN k END AS public_key,
       CASE WHEN outcome = 'created' THEN coalesce(password, '') END AS password,
       CASE WHEN outcome = 'created' THEN true END AS enabled,
       CASE WHEN outcome = 'created' THEN requested_at END AS created_at
FROM o
"""

_JUDGED = f"""
cur AS ({CURRENT_REPEATERS_SQL}),
v AS (SELECT r.*, c.id IS NOT NULL AS found, c.name AS cname, c.public_key AS ckey, c.password AS cpw,
             c.enabled AS cen,
             (r.k IS NOT NULL AND (c.public_key IS NULL OR c.public_key <> r.k)) AS changes,
             EXISTS (SELECT 1 FROM cur c2 WHERE c2.public_key = r.k
                     AND (r.route = 'repeater_add' OR c2.id <> r.rid)) AS held
      FROM ({{requests}}) r LEFT JOIN cur c ON c.id = r.rid),
comp AS (SELECT * FROM v WHERE rule IS NULL AND NOT held
                           AND (route = 'repeater_add' OR (route = 'repeater_patch' AND found AND changes))),
win AS (SELECT k, arg_min(seq, seq) AS wseq, arg_min(route, seq) AS wroute, arg_min(rid, seq) AS wrid
        FROM comp GROUP BY k),
o AS (SELECT v.*,
        CASE WHEN rule IS NOT NULL THEN rule
             WHEN route = 'repeater_add' THEN
               CASE WHEN held OR seq <> wseq THEN 'conflict' ELSE 'created' END
             WHEN NOT found THEN 'not_found'
             WHEN route = 'repeater_patch' THEN
               CASE WHEN changes AND (held OR NOT (wseq = seq OR (wroute = 'repeater_patch' AND wrid = rid)))
                    THEN 'conflict' ELSE 'updated' END
             WHEN route = 'repeater_delete' THEN 'deleted'
             ELSE 'done' END AS outcome
      FROM v LEFT JOIN win USING (k))
"""

PATCHED_REPEATERS_SQL = f"""
WITH {_JUDGED.replace("{requests}", f"SELECT * FROM ({_REQUESTS}) WHERE route = 'repeater_patch'")},
u AS (SELECT seq,
             coalesce(last_value(nm IGNORE NULLS) OVER w, cname) AS name,
             coalesce(last_value(k IGNORE NULLS) OVER w, ckey) AS public_key,
             coalesce(last_value(password IGNORE NULLS) OVER w, cpw) AS password,
             cen AS enabled, requested_at AS created_at
      FROM o WHERE outcome = 'updated'
      WINDOW w AS (PARTITION BY rid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT o.seq, o.outcome, o.rid AS id, u.name, u.public_key, u.password, u.enabled, u.created_at
FROM o LEFT JOIN u USING (seq)
"""

TOGGLED_REPEATERS_SQL = f"""
WITH {_JUDGED.replace("{requests}", _REQUESTS)},
u AS (SELECT seq, requested_at AS created_at, route = 'repeater_enable' AS enabled,
             coalesce(last_value(CASE WHEN route = 'repeater_patch' THEN nm END IGNORE NULLS) OVER w, cname) AS name
      FROM o WHERE outcome IN ('updated', 'done')
      WINDOW w AS (PARTITION BY rid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT o.seq, o.outcome, o.rid AS id, u.name, u.enabled, u.created_at
FROM o LEFT JOIN u USING (seq) WHERE o.route IN ('repeater_enable', 'repeater_disable')
"""

BATCH_CHANGE_OUTCOMES_SQL = f"""
WITH {_JUDGED.replace("{requests}", _REQUESTS)}
SELECT seq, route, outcome, CASE WHEN route <> 'repeater_add' THEN rid END AS id FROM o
"""

VERSION_LOG_PROBLEMS_SQL = """
SELECT 'repeaters' AS "table", seq, id AS key, problem IS NULL AS ok, problem
FROM (SELECT *, CASE WHEN coalesce(name, '') = '' THEN 'missing_name'
                     WHEN coalesce(public_key, '') = '' THEN 'missing_public_key' END AS problem FROM repeaters)
UNION ALL
SELECT 'users', seq, email, problem IS NULL, problem
FROM (SELECT *, CASE WHEN coalesce(email, '') = '' THEN 'missing_email'
                     WHEN coalesce(password_hash, '') = '' THEN 'missing_password_hash'
                     WHEN coalesce(username, '') = '' THEN 'missing_username' END AS problem FROM users)
UNION ALL
SELECT 'tokens', seq, token, problem IS NULL, problem
FROM (SELECT *, CASE WHEN coalesce(token, '') = '' THEN 'missing_token'
                     WHEN coalesce(email, '') = '' THEN 'missing_email'
                     WHEN expires_at IS NULL THEN 'missing_expires_at' END AS problem FROM tokens)
"""

_NEW_ID_HASH = ("sha256('repeater' || chr(31) || CAST(seq AS VARCHAR) || chr(31) || "
                "CAST(epoch_us(requested_at) AS VARCHAR) || chr(31) || k)")
_NEW_ID_HEX = (f"substr({_NEW_ID_HASH}, 1, 12) || '5' || substr({_NEW_ID_HASH}, 14, 3) || "
               f"substr('89ab', CAST(('0x' || substr({_NEW_ID_HASH}, 17, 1)) AS INTEGER) % 4 + 1, 1) || "
               f"substr({_NEW_ID_HASH}, 18, 15)")
_NEW_ID = (f"substr({_NEW_ID_HEX}, 1, 8) || '-' || substr({_NEW_ID_HEX}, 9, 4) || '-' || substr({_NEW_ID_HEX}, 13, 4)"
           f" || '-' || substr({_NEW_ID_HEX}, 17, 4) || '-' || substr({_NEW_ID_HEX}, 21, 12)")

REGISTERED_REPEATERS_WITH_IDS_SQL = f"""
SELECT r.seq, r.outcome, CASE WHEN r.outcome = 'created' THEN {_NEW_ID} END AS id,
       r.name, r.public_key, r.password, r.enabled, r.created_at
FROM ({REGISTERED_REPEATERS_SQL}) r JOIN ({_REQUESTS}) q USING (seq)
"""

BATCH_CHANGE_OUTCOMES_WITH_IDS_SQL = f"""
SELECT b.seq, b.route, b.outcome,
       CASE WHEN b.route = 'repeater_add' THEN CASE WHEN b.outcome = 'created' THEN {_NEW_ID} END ELSE b.id END AS id
FROM ({BATCH_CHANGE_OUTCOMES_SQL}) b JOIN ({_REQUESTS}) q USING (seq)
"""

LOGIN_FAILURE_RUNS_SQL = f"""
WITH l AS (SELECT r.seq, r.email, r.requested_at, a.class = 'active' AND r.password_ok IS TRUE AS good
           FROM api_requests r JOIN ({LOGIN_ACCOUNTS_SQL}) a USING (seq) WHERE r.email IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE good) OVER (PARTITION BY email ORDER BY seq) AS run,
             count(*) FILTER (WHERE good) OVER (PARTITION BY email) AS successes FROM l)
SELECT min(seq) AS first_seq, email, count(*) AS failures, arg_min(requested_at, seq) AS started_at,
       arg_max(requested_at, seq) AS ended_at, run < successes AS broken_by_success
FROM n WHERE NOT good GROUP BY email, run, successes
"""
