"""Stores that grow with each capture, and sensor captures in both payload forms; all rows are made up."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from meshlake.operators import telemetry as tm
from meshlake.plans import messages as M
from meshlake.plans import telemetry as T
from meshlake.sources.tables import SCHEMAS, read_message_store, read_telemetry_store
from meshlake.streaming import ingest

T0 = datetime(2026, 1, 31, 23, 59, tzinfo=timezone.utc)
KEY = "aabbccddeeff0011"


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def deliver(spark, root, table, rows):
    """Put rows, given as dicts, in place of the table delivered before."""
    fields = [f.name for f in SCHEMAS[table].fields]
    data = [tuple(row.get(name) for name in fields) for row in rows]
    spark.createDataFrame(data, SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(f"{root}/{table}.parquet")


def heard(*numbers):
    return [dict(seq=k, gateway_id=1, poll_id=k // 3, received_at=at(k), type="CHANNEL_MSG_RECV", channel_idx=0,
                 sender_timestamp=k, text=f"Ann: {k}") for k in numbers]


@pytest.fixture
def root(spark, tmp_path):
    folder = str(tmp_path / "in")
    deliver(spark, folder, "channel_slots", [dict(gateway_id=1, slot=0, failed=False, channel_name="Hills",
                                                  channel_secret=b"k" * 16)])
    deliver(spark, folder, "contacts", [dict(gateway_id=1, position=0, contact_id="c", public_key=KEY, adv_name="Top")])
    deliver(spark, folder, "repeaters", [dict(seq=1, id="r", gateway_id=1, name="Top", public_key=KEY, password="",
                                              enabled=True, created_at=T0)])
    return folder


def numbers(spark, store):
    return sorted(r.seq for r in read_message_store(spark, store).collect())


def test_message_store_keeps_every_capture(spark, root, tmp_path):
    store = str(tmp_path / "store")
    deliver(spark, root, "message_events", heard(0, 1, 2, 50, 51))
    assert M.message_ingest(spark, root, store).count() == 5
    assert M.message_ingest(spark, root, store).count() == 5
    deliver(spark, root, "message_events", heard(90, 91))
    for _ in range(2):
        assert sorted(r.seq for r in M.message_ingest(spark, root, store).collect()) == [90, 91]
    assert numbers(spark, store) == [0, 1, 2, 50, 51, 90, 91]
    # The first capture comes again, with one message more.
    deliver(spark, root, "message_events", heard(0, 1, 2, 50, 51, 52))
    M.message_ingest(spark, root, store)
    assert numbers(spark, store) == [0, 1, 2, 50, 51, 52, 90, 91]


def test_sent_messages_stay_beside_received_ones(spark, root, tmp_path):
    store = str(tmp_path / "store")
    send = dict(gateway_id=1, acked=True, channel="hills", message="hi", device_name="Base")
    for k in (0, 1, 1):
        deliver(spark, root, "message_events", heard(k))
        deliver(spark, root, "outbound_sends", [dict(seq=k, sent_at=at(k), **send)])
        history = M.message_history_merge(spark, root, store)
    assert numbers(spark, store) == [0, 0, 1, 1]
    assert sorted((r.source, r.seq) for r in history.collect()) == [("received", 0), ("received", 1), ("sent", 0), ("sent", 1)]


def answered(spark, root, k, received=None):
    deliver(spark, root, "request_attempts", [dict(request_id=k, attempt=1, gateway_id=1, sent_at=at(k), kind="STATUS",
                                                   public_key=KEY)])
    status = {f.name: None for f in SCHEMAS["device_responses"]["status"].dataType.fields} | {"bat": 3700}
    deliver(spark, root, "device_responses", [dict(seq=k, gateway_id=1, received_at=received or at(k + 1), kind="STATUS",
                                                   pubkey_prefix=KEY[:12], status=status)])


def test_telemetry_store_keeps_every_collection(spark, root, tmp_path):
    store = str(tmp_path / "store")
    for k in (0, 0, 100, 0):
        answered(spark, root, k)
        T.telemetry_collect(spark, root, store)
    rows = read_telemetry_store(spark, store).collect()
    assert sorted((r.recorded_at.replace(tzinfo=timezone.utc), r.metric_key) for r in rows) == [
        (at(k), metric) for k in (1, 101) for metric in ("battery_percentage", "battery_voltage")]


def test_reading_times_are_cut_to_milliseconds(spark, root):
    answered(spark, root, 0, at(1) + timedelta(microseconds=2999))
    assert {r.recorded_at.microsecond for r in T.telemetry_collect(spark, root).collect()} == {2000}


def test_new_checkpoint_leaves_earlier_batches(spark, root, tmp_path):
    store = str(tmp_path / "store")
    for k, checkpoint in [(0, "a"), (7, "b"), (7, "b")]:
        deliver(spark, root, "message_events", heard(k))
        ingest.start_message_ingest(spark, root, root, store, str(tmp_path / checkpoint), None).awaitTermination()
    assert sorted(r.seq for r in ingest.read_ingested_messages(spark, store).collect()) == [0, 7]


def test_both_payload_forms_give_the_same_readings(spark, tmp_path):
    lists = [
        [dict(channel=1, type="temperature", value=2.675), dict(channel=2, type={"name": "humidity"}, value="41")],
        [dict(type="humidity", value={"x": 1}), dict(type="humidity", value=True), dict(type="barometer", value="NaN")],
        [dict(channel=1), dict(type="temperature"), None, 7, dict(type="temperature", value="true")],
        [],
    ]
    folder = tmp_path / "captures"
    folder.mkdir()
    docs = [dict(seq=2 * k + form, payload={"lpp": x} if form else x) for k, x in enumerate(lists) for form in (0, 1)]
    docs += [dict(seq=100, payload={}), dict(seq=101), dict(payload=[])]
    for k in (0, 1):
        (folder / f"{k}.json").write_text("".join(json.dumps(d) + "\n" for d in docs[k::2]))
    found = {r.seq: repr(tuple(r)[1:]) for r in T.sensor_capture_load(spark, str(folder)).collect()}
    nothing = (None, None, None)
    expected = [(2, 2.67, 41.0, None), (3, None, 1.0, float("nan")), (5, *nothing), (0, *nothing)]
    assert found == {2 * k + form: repr(x) for k, x in enumerate(expected) for form in (0, 1)} | {
        seq: repr((0, *nothing)) for seq in (100, 101, None)}
    assert set(tm.sensor_values()) == {"temperature_c", "humidity_pct", "pressure_hpa"}
