"""Properties checked on generated rows against plain-Python versions of the rules."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meshlake.functions.text import sender_split
from meshlake.operators import messages as mo
from meshlake.sources.tables import SCHEMAS

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
# Generated, made-up message texts and senders for the test.
TEXTS = st.sampled_from(["hi", "hi ", "Hi", "hé", "hé", "", "a: b", "😀", "x" * 300])

message = st.tuples(
    st.integers(0, 2),                      # gateway
    st.sampled_from(["CHAN", "PRIV"]),
    st.integers(-1, 2),                     # channel index
    st.integers(0, 3),                      # sender clock
    st.sampled_from(["", "abc", "ABC"]),    # key prefix
    TEXTS,
    st.sampled_from(["Public", "public", ""]),
    st.sampled_from(["ann", "bob", ""]),
    st.integers(0, 5),                      # receive time in seconds: ties happen
)


def to_rows(items):
    rows = []
    for seq, (g, t, idx, clock, prefix, text, chan, sender, sec) in enumerate(items):
        rows.append((seq, g, T0 + timedelta(seconds=sec), t, idx, chan, clock, prefix, sender, 0, 0.0, text, 0, ""))
    return rows


def brute_force_dedup(rows):
    best = {}
    for r in rows:
        key = (r[1], r[3], r[4], r[6], r[7], r[11])
        if key not in best or (r[2], r[0]) > (best[key][2], best[key][0]):
            best[key] = r
    return {r[0] for r in best.values()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=60))
def test_dedup_matches_brute_force(spark, items):
    rows = to_rows(items)
    df = spark.createDataFrame(rows, SCHEMAS["messages"])
    got = {r.seq for r in mo.messages_dedup(df).select("seq").collect()}
    assert got == brute_force_dedup(rows)
    page = [r.ts for r in mo.messages_page(df, 0, "Public", 0, 1000, "desc").collect()]
    assert page == sorted(page, reverse=True)


def python_sender_split(text):
    text = text or ""
    if ": " in text:
        sender, body = text.split(": ", 1)
        return sender.strip(), body
    return "", text


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab: \t é😀　\n")), max_size=12),
                min_size=1, max_size=40))
def test_sender_split_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    s, b = sender_split(F.col("t"))
    got = {r.i: (r.s, r.b) for r in df.select("i", s.alias("s"), b.alias("b")).collect()}
    assert got == {i: python_sender_split(t) for i, t in enumerate(texts)}
