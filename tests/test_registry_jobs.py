"""Channel, contact, repeater and session jobs against their reference SQL."""

import pytest

from meshlake.plans import devices as D
from meshlake.plans import registries as R
from tests.oracle import assert_same

CASES = [
    (D.channel_list, D.CHANNEL_LIST_SQL),
    (D.channel_resolve, D.SEND_CHANNEL_RESOLUTION_SQL),
    (D.channel_secret, D.CHANNEL_SECRETS_SQL),
    (D.contact_directory, D.CONTACT_DIRECTORY_SQL),
    (D.contact_prefix_index, D.CONTACT_PREFIX_INDEX_SQL),
    (D.contact_by_name, D.FIRST_CONTACT_BY_NAME_SQL),
    (D.contact_by_key_prefix, D.FIRST_CONTACT_BY_KEY_SQL),
    (D.contact_prefix_collisions, D.PREFIX_COLLISIONS_SQL),
    (R.repeaters_current, R.CURRENT_REPEATERS_SQL),
    (R.repeaters_list, R.REPEATER_LISTING_SQL),
    (R.enabled_repeaters, R.ENABLED_REPEATERS_SQL),
    (R.repeater_lookup, R.REPEATER_LOOKUP_SQL),
    (R.repeater_change_validate, R.REPEATER_VALIDATION_SQL),
    (R.repeater_delete, R.REPEATER_LOG_AFTER_DELETES_SQL),
    (R.version_log_compact, R.COMPACTED_LOG_KEYS_SQL),
    (R.users_current, R.CURRENT_USERS_SQL),
    (R.tokens_current, R.CURRENT_TOKENS_SQL),
    (R.valid_tokens, R.VALID_TOKENS_SQL),
    (R.token_audit, R.TOKEN_USE_AUDIT_SQL),
    (R.account_lookup, R.LOGIN_ACCOUNTS_SQL),
    (R.login_sessions_record, R.LOGIN_OUTCOMES_SQL),
    (R.session_record, R.RECORDED_SESSIONS_SQL),
    (R.token_expire, R.KEPT_TOKENS_SQL),
    (R.active_sessions_per_user, R.SESSIONS_PER_USER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql, job.__name__)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql, job.__name__)


def test_version_logs_conform(spark, sf001, duck001, odd, duck_odd):
    assert_same(R.version_logs_conform(spark, sf001), duck001, R.VERSION_LOG_PROBLEMS_SQL, "conform")
    assert_same(R.version_logs_conform(spark, odd), duck_odd, R.VERSION_LOG_PROBLEMS_SQL, "conform odd")


def test_version_conform_fills_defaults(spark):
    from datetime import datetime, timezone
    from meshlake.sources.conform import version_conform
    from meshlake.sources.tables import SCHEMAS
    as_of = datetime(2026, 1, 15, tzinfo=timezone.utc)
    rows = spark.createDataFrame([(1, None, 1, "r", "k", None, None, None), (2, "x", 1, "", "k", "p", False, as_of)],
                                 SCHEMAS["repeaters"])
    got = {r.seq: r for r in version_conform(rows, "repeaters", as_of).collect()}
    assert got[1].ok and got[1].password == "" and got[1].enabled and got[1].id is not None
    assert got[1].created_at.replace(tzinfo=None) == as_of.replace(tzinfo=None)
    assert not got[2].ok and got[2].problem == "missing_name"
