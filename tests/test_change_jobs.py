"""Change jobs (channels and repeaters) against their reference SQL.

Ids of newly created repeaters are derived hashes that the SQL does not
recompute, so they are left out of the comparison.
"""

import pytest
from pyspark.sql import functions as F

from meshlake.plans import devices as D
from meshlake.plans import registries as R
from tests.oracle import assert_same


def same(df):
    return df


def without_id(df):
    return df.drop("id")


def without_new_ids(df):
    return df.withColumn("id", F.when(F.col("route") != "repeater_add", F.col("id")))


CASES = [
    (D.channel_allocate, D.CHANNEL_ALLOCATION_SQL, same),
    (D.channel_release, D.CHANNEL_RELEASES_SQL, same),
    (D.channel_changes_apply, D.SLOTS_AFTER_CHANGES_SQL, same),
    (D.contact_resolve, R.CONTACT_RESOLUTION_SQL, same),
    (R.repeater_key_conflicts, R.KEY_CONFLICTS_SQL, same),
    (R.repeater_register, R.REGISTERED_REPEATERS_SQL, without_id),
    (R.repeater_set_enabled, R.TOGGLED_REPEATERS_SQL, same),
    (R.repeater_patch, R.PATCHED_REPEATERS_SQL, same),
    (R.repeater_changes_apply, R.BATCH_CHANGE_OUTCOMES_SQL, without_new_ids),
    (R.repeater_register, R.REGISTERED_REPEATERS_WITH_IDS_SQL, same),
    (R.repeater_changes_apply, R.BATCH_CHANGE_OUTCOMES_WITH_IDS_SQL, same),
]


@pytest.mark.parametrize("job,sql,shape", CASES, ids=[c[0].__name__ for c in CASES])
def test_change_job_matches_reference_sql(spark, sf001, duck001, job, sql, shape):
    assert_same(shape(job(spark, sf001)), duck001, sql, job.__name__)


@pytest.mark.parametrize("job,sql,shape", CASES, ids=[c[0].__name__ for c in CASES])
def test_change_job_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql, shape):
    assert_same(shape(job(spark, odd)), duck_odd, sql, job.__name__)
