"""Message jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from meshlake.plans import messages as M
from tests.oracle import assert_same

CASES = [
    (M.messages_dedup, M.LATEST_MESSAGE_COPIES_SQL),
    (M.messages_page, M.CHANNEL_PAGE_NEWEST_SQL),
    (M.messages_since, M.CHANNEL_SINCE_SQL),
    (M.message_envelope, M.PAGE_ENVELOPE_SQL),
    (M.channel_latest_pages, M.CHANNEL_LATEST_PAGES_SQL),
    (M.message_channel_summary, M.CHANNEL_SUMMARY_SQL),
    (M.message_redelivery_stats, M.REDELIVERY_STATS_SQL),
    (M.identity_collisions, M.SENDER_COLLISIONS_SQL),
    (M.direct_sender_activity, M.DIRECT_SENDERS_SQL),
    (M.event_route, M.EVENT_ROUTES_SQL),
    (M.message_ingest, M.INGESTED_MESSAGES_SQL),
    (M.outbound_message_record, M.OUTBOUND_RECORDS_SQL),
    (M.messages_conform, M.CONFORMED_MESSAGES_SQL),
    (M.messages_compact, M.LATEST_MESSAGE_COPIES_SQL),
    (M.feed_event, M.FEED_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql, job.__name__)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql, job.__name__)
