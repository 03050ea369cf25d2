"""Rules of single operators on small rows built here, odd ones included."""

import json
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from meshlake.functions.text import canonical_uuid, secret_hex_of, sender_split, strip_ws
from meshlake.operators import channels as ch
from meshlake.operators import registry as rg
from meshlake.operators import telemetry as tm
from meshlake.sources.tables import LPP_TYPE, SCHEMAS

UTC = timezone.utc


def lpp_rows(spark, entries_list):
    rows = [(i, entries) for i, entries in enumerate(entries_list)]
    return spark.createDataFrame(rows, f"seq long, lpp {LPP_TYPE.simpleString()}")


def plain_reading(entries, kind):
    """The first entry of a type that holds a number, by Python's own JSON and number rules."""
    for _, name, value in entries or []:
        if name is not None and name.startswith("{"):
            name = json.loads(name).get("name")
        try:
            decoded = json.loads(value)
            if name == kind and not isinstance(decoded, list | dict):
                return round(float(decoded), 2)
        except (TypeError, ValueError):
            continue
    return None


def test_status_report_example(spark):
    status = {f: 0 for f in ["tx_queue_len", "full_evts", "direct_dups"]}
    status.update(bat=3450, uptime=93_784, noise_floor=-117, last_rssi=-84, last_snr=-2.25, nb_sent=41, sent_flood=29,
                  sent_direct=12, nb_recv=350, recv_flood=333, recv_direct=17, flood_dups=6, airtime=77, rx_airtime=610,
                  pubkey_pre="0f1e2d3c4b5a")
    row = Row(seq=1, gateway_id=1, received_at=datetime(2026, 1, 1, tzinfo=UTC), kind="STATUS",
              pubkey_prefix="0f1e2d3c4b5a", status=Row(**{f.name: status.get(f.name)
                                                          for f in SCHEMAS["device_responses"]["status"].dataType.fields}),
              lpp=None)
    df = spark.createDataFrame([row], SCHEMAS["device_responses"])
    r = tm.status_report(df).first()
    assert tuple(r.battery) == (3450, 3.45, 25.0)
    assert tuple(r.uptime) == (93_784, 1, 2, 3, 4)
    assert tuple(r.radio) == (-117, -84, -2.25, 0, 0)
    assert tuple(r.packets.sent) == (41, 29, 12) and tuple(r.packets.duplicates) == (0, 6)
    assert tuple(r.airtime) == (77, 610) and r.pubkey_prefix == "0f1e2d3c4b5a"
    label = tm.uptime_parts(df).first().label
    assert label == "1d 2h 3m 4s"


@pytest.mark.parametrize("text,sender,body", [
    ("a: b: c", "a", "b: c"), ("a:b", "", "a:b"), (": x", "", "x"), (" a :  x", "a", " x"),
    (" Zoë\t: hi ", "Zoë", "hi "), (None, "", ""), ("", "", "")])
def test_sender_split(spark, text, sender, body):
    df = spark.createDataFrame([(text,)], "t string")
    s, b = sender_split(F.col("t"))
    assert tuple(df.select(s, b).first()) == (sender, body)


def test_strip_matches_python(spark):
    samples = ["  x  ", "\t\nx　", " x ", "\x1cx\x1f", "​x", "x"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_ws(F.col("s"))).collect()]
    assert got == [s.strip() for s in samples]


def test_channel_secret_published_value(spark):
    df = spark.createDataFrame([("#public",)], "n string")
    assert df.select(secret_hex_of(F.col("n"))).first()[0] == "8b4b705b080c0d943b1c80f6b3ef6b6d"


@pytest.mark.parametrize("raw,ok", [("not-a-uuid", False), ("{E227CC33-D393-4990-90FD-DBC4960C98D1}", True),
                                    ("urn:uuid:e227cc33-d393-4990-90fd-dbc4960c98d1", True),
                                    ("e227cc33d393499090fddbc4960c98d1", True), (None, False), ("", False)])
def test_uuid_forms(spark, raw, ok):
    df = spark.createDataFrame([(raw,)], "r string")
    got = df.select(canonical_uuid(F.col("r"))).first()[0]
    assert (got == "e227cc33-d393-4990-90fd-dbc4960c98d1") if ok else got is None


def slots(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["channel_slots"])


def test_channel_rules(spark):
    # Made-up slot snapshots and requests for the test.
    zero = bytes(16)
    s = slots(spark, [(1, 0, False, None, "test", b"\x01" * 16), (1, 1, False, None, "general", b"\x02" * 16),
                      (2, 0, False, None, "general", b"\x03" * 16), (2, 1, False, None, "", zero),
                      (2, 2, True, None, "x", b"\x04" * 16), (3, 0, True, None, "ghost", b"\x05" * 16),
                      (4, 2, False, None, "test", b"\x06" * 16), (4, 3, False, None, "", b"")])
    listed = {(r.gateway_id, r.slot) for r in ch.channel_list(s).collect()}
    assert listed == {(1, 0), (1, 1), (2, 0), (4, 2)}
    sends = spark.createDataFrame([(1, 1, "#test"), (2, 3, "#ghost"), (3, 4, "#TEST"), (4, 1, "  ")],
                                  "seq long, gateway_id long, channel string")
    res = {r.seq: (r.found, r.channel_idx) for r in ch.channel_resolve(sends, ch.channel_list(s), "channel").collect()}
    assert res == {1: (True, 0), 2: (False, None), 3: (True, 2), 4: (False, None)}
    req = spark.createDataFrame(
        [(10, "channel_create", 2, "new-channel", None), (11, "channel_create", 2, "NEW-channel", None),
         (12, "channel_create", 2, "other", None), (13, "channel_create", 2, " ", None),
         (14, "channel_create", 2, "General", None), (15, "channel_delete", 1, "TEST", None),
         (16, "channel_delete", 1, "test", None), (17, "channel_delete", 1, "nope", None)],
        "seq long, route string, gateway_id long, name string, password string")
    alloc = {r.seq: (r.outcome, r.slot) for r in ch.channel_allocate(req, s).collect()}
    assert alloc == {10: ("created", 1), 11: ("duplicate", None), 12: ("full", None),
                     13: ("blank_name", None), 14: ("duplicate", None)}
    rel = {r.seq: (r.outcome, r.slot) for r in ch.channel_release(req, s).collect()}
    assert rel == {15: ("deleted", 0), 16: ("not_found", None), 17: ("not_found", None)}


def repeater_log(spark):
    # Made-up repeaters, keys and passwords for the test.
    t0 = datetime(2026, 1, 1, tzinfo=UTC)
    rows = [
        (1, "11111111-1111-4111-8111-111111111111", 1, "old-name", "old-key", "pw", True, t0),
        (2, "22222222-2222-4222-8222-222222222222", 1, "other", "other-key", "", True, t0),
        (3, "33333333-3333-4333-8333-333333333333", 1, "my-repeater", "k3", "", False, t0),
    ]
    return spark.createDataFrame(rows, SCHEMAS["repeaters"])


def requests(spark, rows):
    full = [(seq, datetime(2026, 1, 2, 0, 0, seq, tzinfo=UTC), route, 1, rid, name, key, pw, None, None, None)
            for seq, route, rid, name, key, pw in rows]
    return spark.createDataFrame(full, SCHEMAS["api_requests"])


def test_repeater_patch_rules(spark):
    r1, r2, r3 = ("11111111-1111-4111-8111-111111111111", "22222222-2222-4222-8222-222222222222",
                  "33333333-3333-4333-8333-333333333333")
    req = requests(spark, [
        (1, "repeater_patch", "not-a-uuid", "x", None, None),
        (2, "repeater_patch", r1, None, None, None),
        (3, "repeater_patch", r1, "  ", None, None),
        (4, "repeater_patch", "44444444-4444-4444-8444-444444444444", "n", None, None),
        (5, "repeater_patch", r1, None, "other-key", None),
        (6, "repeater_patch", r1, "  new-name  ", " old-key ", None),
        (7, "repeater_patch", r3, None, "fresh", None),
        (8, "repeater_patch", r2, None, "fresh", None),
        (9, "repeater_patch", r1, None, None, ""),
    ])
    out = {r.seq: r for r in rg.repeater_patch(req, repeater_log(spark)).collect()}
    assert [out[i].outcome for i in range(1, 10)] == [
        "bad_id", "no_fields", "blank_name", "not_found", "conflict", "updated", "updated", "conflict", "updated"]
    assert (out[6].name, out[6].public_key, out[6].enabled) == ("new-name", "old-key", True)
    assert (out[7].name, out[7].public_key, out[7].enabled) == ("my-repeater", "fresh", False)
    assert (out[9].name, out[9].password) == ("new-name", "")


def test_repeater_register_and_toggle(spark):
    r3 = "33333333-3333-4333-8333-333333333333"
    req = requests(spark, [
        (1, "repeater_add", None, "a", "other-key", None),
        (2, "repeater_add", None, "b", " new-key ", None),
        (3, "repeater_add", None, "c", "new-key", "pw"),
        (4, "repeater_add", None, " ", "k", None),
        (5, "repeater_enable", r3, None, None, None),
        (6, "repeater_disable", "bad", None, None, None),
    ])
    log = repeater_log(spark)
    reg = {r.seq: r for r in rg.repeater_register(req, log).collect()}
    assert [reg[i].outcome for i in (1, 2, 3, 4)] == ["conflict", "created", "conflict", "blank_name"]
    assert reg[2].public_key == "new-key" and reg[2].password == "" and reg[2].enabled
    again = {r.seq: r.id for r in rg.repeater_register(req, log).collect()}
    assert again[2] == reg[2].id
    tog = {r.seq: (r.outcome, r.enabled) for r in rg.repeater_set_enabled(req, log).collect()}
    assert tog == {5: ("done", True), 6: ("bad_id", None)}


def test_history_deduplicates_before_filtering(spark):
    # Made-up messages for the test: the older copy names the channel, the newer one does not.
    t1, t2 = datetime(2026, 1, 1, tzinfo=UTC), datetime(2026, 1, 2, tzinfo=UTC)
    rows = [(1, 7, t1, "CHAN", 0, "Public", 5, "", "ann", 1, 0.0, "hello", 0, ""),
            (2, 7, t2, "CHAN", 0, "Renamed", 5, "", "ann", 2, 0.0, "hello", 0, ""),
            (3, 7, t1, "CHAN", 0, "Public", 6, "", "bob", 1, 0.0, "kept", 0, ""),
            (4, 7, t1, "PRIV", -1, "", 6, "abc", "eve", 1, 0.0, "direct", 0, "")]
    from meshlake.operators import messages as mo
    df = spark.createDataFrame(rows, SCHEMAS["messages"])
    page = [r.text for r in mo.messages_page(df, 7, " Public ", 0, 100, "asc").collect()]
    assert page == ["kept"]
    assert mo.messages_page(df, 7, "public", 0, 100, "asc").count() == 0
    with pytest.raises(ValueError):
        mo.messages_page(df, 7, "   ", 0, 100, "asc")


def test_token_expiry_is_strict(spark):
    from meshlake.operators import sessions as ss
    as_of = datetime(2026, 1, 15, tzinfo=UTC)
    # Made-up accounts and tokens for the test.
    users = spark.createDataFrame([(1, "a@x", "h", "a", True, "", as_of), (2, "b@x", "h", "b", True, "", as_of),
                                   (3, "b@x", "h", "b", False, "", datetime(2026, 1, 16, tzinfo=UTC))],
                                  SCHEMAS["users"])
    tokens = spark.createDataFrame([(1, "t-at", "a@x", as_of, as_of),
                                    (2, "t-after", "a@x", as_of, datetime(2026, 1, 15, 0, 0, 1, tzinfo=UTC)),
                                    (3, "t-inactive", "b@x", as_of, datetime(2026, 2, 1, tzinfo=UTC))],
                                   SCHEMAS["tokens"])
    assert [r.token for r in ss.valid_tokens(tokens, users, as_of).collect()] == ["t-after"]
    kept = {r.token for r in ss.token_expire(tokens, as_of).collect()}
    assert kept == {"t-after", "t-inactive"}


def test_patch_keeps_password_unstripped(spark):
    r1 = "11111111-1111-4111-8111-111111111111"
    req = requests(spark, [(1, "repeater_patch", r1, None, None, "  secret  ")])
    row = rg.repeater_patch(req, repeater_log(spark)).first()
    assert (row.outcome, row.password, row.name) == ("updated", "  secret  ", "old-name")
