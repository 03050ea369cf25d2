"""Schema conformance of the version logs: fill stored defaults, flag rows that break the schema.

The stored logs have no nullable column; absence is a default.  Rows that miss
a required value are flagged with the first problem and kept apart, the others
come out with every default filled and timestamps cut to milliseconds.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshlake.functions.text import derived_uuid, to_millis

# Per log: (column, default) pairs filled when null, then the required columns.
VERSION_DEFAULTS = {
    "repeaters": ([("password", ""), ("enabled", True)], ["name", "public_key"]),
    "users": ([("active", True), ("access_rights", "")], ["email", "password_hash", "username"]),
    "tokens": ([], ["token", "email", "expires_at"]),
}
VERSION_TIME = {"repeaters": "created_at", "users": "updated_at", "tokens": "created_at"}


def _required_problem(required: list[str]) -> Column:
    problem = F.lit(None).cast("string")
    for name in reversed(required):
        missing = F.col(name).isNull()
        if name != "expires_at":
            missing = missing | (F.col(name).cast("string") == "")
        problem = F.when(missing, F.lit(f"missing_{name}")).otherwise(problem)
    return problem


def version_conform(df: DataFrame, table: str, as_of: datetime) -> DataFrame:
    """Conform rows of the ``repeaters``, ``users`` or ``tokens`` log; adds ``ok`` and ``problem``.

    A repeater row without an id gets a name-based UUID from its key and
    version time, so conforming the same row twice gives the same id.
    """
    defaults, required = VERSION_DEFAULTS[table]
    out = df
    for name, value in defaults:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    version = VERSION_TIME[table]
    out = out.withColumn(version, to_millis(F.coalesce(F.col(version), F.lit(as_of))))
    if table == "repeaters":
        out = out.withColumn("id", F.coalesce(F.col("id"), derived_uuid(F.lit("repeater"), F.col("public_key"),
                                                                        F.unix_micros(version))))
    if table == "tokens":
        out = out.withColumn("expires_at", to_millis(F.col("expires_at")))
    problem = _required_problem(required)
    return out.withColumn("problem", problem).withColumn("ok", F.col("problem").isNull())
