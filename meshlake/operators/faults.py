"""Why monitored repeaters deliver no data at present, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.operators.contacts import first_by_key_prefix, key_prefix
from meshlake.operators.joins import multiplied, shuffled
from meshlake.operators.registry import repeaters_current
from meshlake.operators.telemetry import ANY_SENDER, SENSOR_WINDOW_SECONDS, response_correlate


def _request_state(requests: DataFrame) -> DataFrame:
    """Per gateway and key: the last answered status request, those after it, and its sensor request.

    ``requests`` are correlated requests with ``_key``.  Both steps are plain aggregates, so a
    repeater that is asked far more often than others is combined before any shuffle.
    """
    device = ["gateway_id", "_key"]
    is_status, place = F.col("kind") == "STATUS", F.struct("first_sent_at", "request_id")
    answered = requests.filter(is_status & F.col("answered")).groupBy(*device).agg(
        F.max(place).alias("_last"), F.max_by("response_at", place).alias("last_answer_at"))
    failed = is_status & F.coalesce(place > F.col("_last"), F.lit(True))
    window = F.make_dt_interval(secs=F.lit(SENSOR_WINDOW_SECONDS))
    follows = (F.col("kind") == "TELEMETRY") & F.col("first_sent_at").between(
        F.col("last_answer_at"), F.col("last_answer_at") + window)
    return requests.join(answered, device, "left").groupBy(*device).agg(
        F.count_if(is_status).alias("_asked"), F.count_if(failed).alias("failed_requests"),
        F.min(F.when(failed, F.col("first_sent_at"))).alias("failing_since"),
        F.max("last_answer_at").alias("last_answer_at"),
        F.min_by("answered", F.when(follows, place)).alias("_sensors"))


def repeater_fault_report(repeaters: DataFrame, contacts: DataFrame, attempts: DataFrame,
                          responses: DataFrame) -> DataFrame:
    """Each enabled repeater with the first fault that applies, or null if it delivers all data.

    The faults are, in this order: ``no_contact`` (its gateway doesn't know it), ``never_asked``,
    ``too_late`` (it answers, but after the timeout), ``no_answer`` and ``no_sensors``.
    """
    device = ["gateway_id", "_key"]
    enabled = repeaters_current(repeaters).filter("enabled").withColumn("_key", F.lower(F.coalesce("public_key", F.lit(""))))
    enabled = first_by_key_prefix(enabled, contacts, "_key")
    requests = response_correlate(attempts, responses).withColumn("_key", F.lower(F.coalesce("public_key", F.lit(""))))
    state = _request_state(requests.join(shuffled(enabled.select(*device)), device, "left_semi"))
    # A repeater without a key takes answers from any sender, as its requests do.
    latest = (responses.filter(F.col("kind") == "STATUS")
              .select("gateway_id", "received_at", F.explode(F.array("pubkey_prefix", F.lit(ANY_SENDER))).alias("_sender"))
              .groupBy("gateway_id", "_sender").agg(F.max("received_at").alias("_latest")))
    found = (enabled.join(state, device, "left")
             .withColumn("_sender", F.when(F.col("_key") == "", F.lit(ANY_SENDER)).otherwise(key_prefix(F.col("_key"))))
             .join(multiplied(latest), ["gateway_id", "_sender"], "left"))
    failing = F.col("failed_requests") > 0
    fault = (F.when(F.col("position").isNull(), "no_contact")
              .when(F.coalesce("_asked", F.lit(0)) == 0, "never_asked")
              .when(failing & (F.col("_latest") >= F.col("failing_since")), "too_late")
              .when(failing, "no_answer")
              .when(~F.coalesce("_sensors", F.lit(False)), "no_sensors"))
    return found.select("id", "name", "gateway_id", fault.alias("fault"),
                        F.coalesce("failed_requests", F.lit(0)).cast("long").alias("failed_requests"),
                        "failing_since", "last_answer_at")
