"""Users and session tokens: current versions, validity, logins and retention.

A token is valid at a time when its current version expires strictly later and
its email belongs to a user whose current version is active.  Both logs are
deduplicated before any filter, so an old active or unexpired version never
counts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshlake.operators.registry import latest_versions

SESSION_DAYS = 7
#: Request numbers in a slice of the login log.
LOGIN_SLICE = 1_000_000


def users_current(users: DataFrame) -> DataFrame:
    return latest_versions(users, "email", "updated_at").select(
        "email", "seq", "username", "active", "access_rights", "updated_at")


def tokens_current(tokens: DataFrame) -> DataFrame:
    return latest_versions(tokens, "token", "created_at").select(
        "token", "seq", "email", "created_at", "expires_at")


def _active_emails(users: DataFrame) -> DataFrame:
    return users_current(users).filter(F.col("active")).select("email")


def valid_tokens(tokens: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Tokens unexpired at ``as_of`` (strictly) whose user is currently active."""
    live = tokens_current(tokens).filter(F.col("expires_at") > F.lit(as_of))
    return live.join(_active_emails(users), "email").select("token", "email", "expires_at")


def token_audit(requests: DataFrame, tokens: DataFrame, users: DataFrame) -> DataFrame:
    """Was each token use authenticated at its own request time?"""
    uses = requests.filter(F.col("route") == "token_use").select("seq", "requested_at", "token")
    tok = tokens_current(tokens).select("token", F.col("email").alias("_email"), "expires_at")
    active = _active_emails(users).select(F.col("email").alias("_email"), F.lit(True).alias("_active"))
    j = uses.join(tok, "token", "left").join(active, "_email", "left")
    ok = (F.coalesce(F.col("token"), F.lit("")) != "") & (F.col("expires_at") > F.col("requested_at")) \
        & F.coalesce(F.col("_active"), F.lit(False))
    return j.select("seq", F.coalesce(ok, F.lit(False)).alias("authenticated"))


def account_class(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Login requests with the class of the account they name and its username."""
    logins = requests.filter(F.col("route") == "login")
    u = users_current(users).select("email", "username", F.col("active").alias("_active"))
    j = logins.join(u, "email", "left")
    cls = F.when(F.col("_active").isNull(), F.lit("unknown")) \
           .when(~F.col("_active"), F.lit("inactive")).otherwise(F.lit("active"))
    return j.withColumn("class", cls)


def account_lookup(requests: DataFrame, users: DataFrame) -> DataFrame:
    return account_class(requests, users).select("seq", "class", "username")


def _expiry(at: Column) -> Column:
    return at + F.make_dt_interval(F.lit(SESSION_DAYS))


def login_outcomes(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Outcome of every login and, for created sessions, the expiry."""
    j = account_class(requests, users)
    outcome = (F.when(F.col("class") == "unknown", F.lit("unknown_account"))
                .when(F.col("class") == "inactive", F.lit("inactive_account"))
                .when(~F.coalesce(F.col("password_ok"), F.lit(False)), F.lit("bad_password"))
                .when(F.coalesce(F.col("token"), F.lit("")) == "", F.lit("no_token"))
                .otherwise(F.lit("session_created")))
    return (j.withColumn("outcome", outcome)
             .withColumn("expires_at", F.when(F.col("outcome") == "session_created",
                                              _expiry(F.col("requested_at")))))


def session_record(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Token rows for successful logins.

    The stored log uses the expiry as the version time, so ``created_at``
    equals ``expires_at``; a session is never extended by later activity.
    """
    j = login_outcomes(requests, users).filter(F.col("outcome") == "session_created")
    return j.select("seq", "token", "email", F.col("expires_at").alias("created_at"), "expires_at")


def token_expire(tokens: DataFrame, as_of: datetime) -> DataFrame:
    """Every log row of the tokens whose current version is still unexpired at ``as_of``."""
    expired = tokens_current(tokens).filter(F.col("expires_at") <= F.lit(as_of)).select("token")
    return tokens.join(expired, "token", "left_anti").select("seq", "token", "email", "created_at",
                                                               "expires_at")


def active_sessions_per_user(tokens: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Valid sessions per currently active user (0 and null expiry when none)."""
    per_user = valid_tokens(tokens, users, as_of).groupBy("email").agg(
        F.count(F.lit(1)).alias("sessions"), F.max("expires_at").alias("latest_expiry"))
    return (_active_emails(users).join(per_user, "email", "left")
            .select("email", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"), "latest_expiry"))


def login_failure_runs(requests: DataFrame, users: DataFrame, slice_size: int = LOGIN_SLICE) -> DataFrame:
    """Series of failed logins of one email without a success between them, in log order.

    A run is told by the success before it.  That success is looked for in slices of the log, each
    of which takes over the last one of the slices before, so an email that is attacked all the
    time is spread over many tasks.  Logins without an email are left out.
    """
    succeeded = (F.col("class") == "active") & F.coalesce("password_ok", F.lit(False))
    logins = account_class(requests, users).filter(F.col("email").isNotNull()).select(
        "email", "seq", "requested_at", F.when(succeeded, F.col("seq")).alias("_success"),
        F.floor(F.col("seq") / slice_size).alias("_slice"))
    email = Window.partitionBy("email")
    slices = logins.groupBy("email", "_slice").agg(F.max("_success").alias("_last")).select(
        "email", "_slice", F.max("_last").over(email).alias("_newest"),
        F.max("_last").over(email.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    here = F.max("_success").over(Window.partitionBy("email", "_slice").orderBy("seq"))
    failed = (logins.withColumn("_before", here).filter(F.col("_success").isNull()).join(slices, ["email", "_slice"])
              .withColumn("_before", F.coalesce("_before", "_carried")))
    return failed.groupBy("email", "_before").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("failures"),
        F.min_by("requested_at", "seq").alias("started_at"), F.max_by("requested_at", "seq").alias("ended_at"),
        F.coalesce(F.max("_newest") > F.max("seq"), F.lit(False)).alias("broken_by_success"),
    ).select("first_seq", "email", "failures", "started_at", "ended_at", "broken_by_success")
