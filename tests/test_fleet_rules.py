"""Rules of the fleet reports on small made-up rows: boundaries, restarts, missing counters, slot names."""

from datetime import date, datetime, timedelta, timezone

from meshlake.operators import fleet
from meshlake.sources.tables import SCHEMAS

T0 = datetime(2026, 1, 31, 23, 0, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def table(spark, name, rows):
    """Rows given as dicts; columns left out are null."""
    fields = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], SCHEMAS[name])


def version(seq, seconds, enabled, id="a"):
    return dict(seq=seq, id=id, created_at=at(seconds), enabled=enabled, name="", public_key="", password="", gateway_id=1)


def test_availability_counts_enabled_time_only(spark):
    versions = table(spark, "repeaters", [
        version(1, 0, True), version(3, 1200, False), version(2, 1200, True), version(4, 1800, True),
        version(5, 3600 + 600, False), version(6, 9000, True),
        # Enabled for less than a second, and never before the report's time.
        version(7, 0, True, "b"), version(8, 0.5, False, "b"), version(9, 7200, True, "c")])
    times = [-1, 0, 0, 600, 1199.999, 1200, 1500, 1800, 3599, 3600, 4199, 4200, 8000]
    readings = [dict(seq=k, recorded_at=at(t), repeater_id="a", repeater_name="", metric_key="battery_voltage",
                     metric_value=0.0) for k, t in enumerate(times)]
    readings += [readings[0] | {"recorded_at": at(60), "metric_key": "temperature_c"},
                 readings[0] | {"recorded_at": at(60), "repeater_id": "A"}]
    found = fleet.repeater_availability_monthly(versions, table(spark, "repeater_telemetry", readings), at(7200))
    assert sorted(map(tuple, found.collect())) == [
        ("a", date(2026, 1, 1), 3000, 5, 1.0), ("a", date(2026, 2, 1), 600, 2, 2.0), ("b", date(2026, 1, 1), 0, 0, None)]


def status(seq, seconds, uptime, sent=None, received=None, prefix="AB", gateway=1):
    fields = {f.name: None for f in SCHEMAS["device_responses"]["status"].dataType.fields}
    return dict(seq=seq, gateway_id=gateway, received_at=at(seconds), kind="STATUS", pubkey_prefix=prefix,
                status=fields | {"uptime": uptime, "nb_sent": sent, "nb_recv": received})


def test_traffic_across_restarts_gaps_and_midnight(spark):
    rows = [
        status(1, 0, 5000, 100, 7), status(2, 600, 5600, 130, None, "ab", 2), status(2, 600, 5600, 130, None, "ab", 2),
        # Started anew, and has already sent more than before.
        status(3, 1200, 300, 200, 4),
        # No uptime, so only the fallen counter shows a start.
        status(4, 1800, None, 20, 9),
        # After midnight: the last counter of each kind is from another response before.
        status(5, 3600, 10_000, None, 10), status(6, 4200, 10_600, 25, 10), status(7, 4200, 600, 30, 3),
        status(8, 0, 1, 5, 5, ""), status(9, 0, 1, 5, 5, None)]
    found = fleet.repeater_traffic_daily(table(spark, "device_responses", rows)).collect()
    assert sorted(tuple(r)[:6] for r in found) == [
        ("ab", date(2026, 1, 31), 4, 1, 30 + 200 + 20, 4 + 5), ("ab", date(2026, 2, 1), 3, 0, 5 + 5, 1 + 0 + 3)]
    assert {tuple(r)[6:] for r in found} == {(0, 0)}


def test_one_message_under_two_slot_names(spark):
    secret, other = b"s" * 16, b"o" * 16
    slots = table(spark, "channel_slots", [
        dict(gateway_id=g, slot=k, failed=False, channel_idx=idx, channel_name=name, channel_secret=key)
        for g, k, idx, name, key in [(1, 0, 0, "Hills", secret), (2, 3, 5, "hike", secret), (2, 1, 5, "old", other),
                                     (3, 0, 0, "Hills", other), (4, 0, 0, "open", b"\0" * 16)]])
    event = dict(poll_id=1, type="CHANNEL_MSG_RECV", channel_idx=0, sender_timestamp=9, text="Ann: hi")
    events = table(spark, "message_events", [event | row for row in [
        dict(seq=4, gateway_id=1, received_at=at(5), path_len=3), dict(seq=4, gateway_id=1, received_at=at(5), path_len=3),
        dict(seq=2, gateway_id=2, received_at=at(5), channel_idx=5), dict(seq=9, gateway_id=1, received_at=at(6), path_len=1),
        dict(seq=5, gateway_id=3, received_at=at(1)), dict(seq=6, gateway_id=4, received_at=at(1)),
        dict(seq=7, gateway_id=2, received_at=at(1), channel_idx=None), dict(seq=8, gateway_id=1, received_at=at(1), text=None),
        dict(seq=10, gateway_id=1, received_at=at(1), type="ERROR"), dict(seq=11, gateway_id=1, received_at=at(1))]])
    found = {r.first_seq: tuple(r)[1:] for r in fleet.message_reach(events, slots).collect()}
    naive = {k: at(k).replace(tzinfo=None) for k in (1, 5)}
    assert found == {
        2: (2, naive[5], "hike", 9, "Ann: hi", 2, 3, 1), 5: (3, naive[1], "Hills", 9, "Ann: hi", 1, 1, None),
        8: (1, naive[1], "Hills", 9, "", 1, 1, None)}
