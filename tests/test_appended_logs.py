"""Registry jobs that append to a log, replayed store loads, and the live report, on small made-up tables."""

from datetime import datetime, timedelta, timezone

import pytest

from meshlake.operators import registry as rg
from meshlake.plans import registries as R
from meshlake.plans import telemetry as T
from meshlake.sources.tables import SCHEMAS, read_telemetry_store, telemetry_append

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
A, B = "11111111-1111-4111-8111-111111111111", "22222222-2222-4222-8222-222222222222"


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def save(spark, root, table, rows):
    """Write rows given as dicts; columns left out are null."""
    fields = [f.name for f in SCHEMAS[table].fields]
    data = [tuple(row.get(name) for name in fields) for row in rows]
    spark.createDataFrame(data, SCHEMAS[table]).write.parquet(f"{root}/{table}.parquet")


@pytest.fixture
def registry(spark, tmp_path):
    root = str(tmp_path)
    save(spark, root, "repeaters", [
        dict(seq=5, id=A, gateway_id=1, name="alpha", public_key="ka", password="pa", enabled=True, created_at=T0),
        dict(seq=6, id=B, gateway_id=2, name="beta", public_key="kb", password="", enabled=True, created_at=T0)])
    save(spark, root, "api_requests", [
        dict(seq=1, requested_at=at(1), route="repeater_patch", repeater_id=A, name=" renamed "),
        dict(seq=2, requested_at=at(2), route="repeater_disable", repeater_id=A),
        dict(seq=3, requested_at=at(3), route="repeater_patch", repeater_id=A, password="new"),
        dict(seq=4, requested_at=at(4), route="repeater_add", gateway_id=3, name="gamma", public_key="kc"),
        dict(seq=5, requested_at=at(5), route="repeater_add", gateway_id=3, name="delta", public_key="kb"),
        dict(seq=6, requested_at=at(6), route="login", email="a@example.org", token="t1", password_ok=True)])
    save(spark, root, "users", [dict(seq=1, email="a@example.org", password_hash="h", username="a", active=True,
                                     access_rights="", updated_at=T0)])
    save(spark, root, "tokens", [dict(seq=9, token="t0", email="a@example.org", created_at=T0, expires_at=T0)])
    return root


def stored(spark, root, table):
    return spark.read.schema(SCHEMAS[table]).parquet(f"{root}/{table}.parquet")


def test_changes_reach_the_log_once(spark, registry):
    log = f"{registry}/repeaters.parquet"
    jobs = [R.repeater_register, R.repeater_set_enabled, R.repeater_patch]
    first = [sorted(map(tuple, job(spark, registry, log=log).collect())) for job in jobs]
    rows = stored(spark, registry, "repeaters").collect()
    assert len(rows) == 6 and len({r.seq for r in rows}) == 6
    assert all(r.seq > 6 for r in rows if r.created_at.replace(tzinfo=None) > T0.replace(tzinfo=None))
    current = {r.name: r for r in rg.repeaters_current(stored(spark, registry, "repeaters")).collect()}
    assert set(current) == {"renamed", "beta", "gamma"}
    assert current["renamed"].password == "new" and current["gamma"].gateway_id == 3
    again = [sorted(map(tuple, job(spark, registry, log=log).collect())) for job in jobs]
    assert again == first
    assert stored(spark, registry, "repeaters").count() == 6


def test_toggle_keeps_earlier_patches_of_the_batch(spark, registry):
    (row,) = R.repeater_set_enabled(spark, registry).collect()
    assert (row.seq, row.outcome, row.id, row.name, row.enabled) == (2, "done", A, "renamed", False)
    assert stored(spark, registry, "repeaters").count() == 2


@pytest.mark.parametrize("job", [R.session_record, R.login_sessions_record])
def test_sessions_reach_the_token_log_once(spark, registry, job):
    for _ in range(2):
        assert job(spark, registry, log=f"{registry}/tokens.parquet").count() == 1
        rows = {r.token: r for r in stored(spark, registry, "tokens").collect()}
        assert {t: r.seq for t, r in rows.items()} == {"t0": 9, "t1": 15}
        assert stored(spark, registry, "tokens").count() == 2
        assert rows["t1"].created_at == rows["t1"].expires_at


def test_replay_with_fewer_months_leaves_no_old_rows(spark, tmp_path):
    rows = spark.createDataFrame(
        [(T0, A, "alpha", "battery_voltage", 3.9), (at(40 * 86400), A, "alpha", "battery_voltage", 3.8)],
        "recorded_at timestamp, repeater_id string, repeater_name string, metric_key string, metric_value double")
    store = str(tmp_path / "telemetry")
    telemetry_append(rows, store, "other")
    telemetry_append(rows, store, "load")
    telemetry_append(rows.where("metric_value > 3.85"), store, "load")
    counts = {r.load_id: r["count"] for r in read_telemetry_store(spark, store).groupBy("load_id").count().collect()}
    assert counts == {"other": 2, "load": 1}


@pytest.fixture
def radio(spark, tmp_path):
    root = str(tmp_path)
    save(spark, root, "contacts", [
        dict(gateway_id=1, position=0, contact_id="c0", public_key="AABBCCDDEEFF0011", adv_name="Hill top"),
        dict(gateway_id=1, position=1, contact_id="c1", public_key="112233445566AABB", adv_name="Harbour")])
    save(spark, root, "request_attempts", [
        dict(request_id=1, attempt=1, gateway_id=1, sent_at=at(0), kind="STATUS", public_key="aabbccddeeff0011"),
        dict(request_id=2, attempt=1, gateway_id=1, sent_at=at(10), kind="TELEMETRY", public_key="aabbccddeeff0011"),
        dict(request_id=3, attempt=1, gateway_id=1, sent_at=at(100), kind="STATUS", public_key="112233445566aabb"),
        dict(request_id=4, attempt=1, gateway_id=1, sent_at=at(200), kind="STATUS", public_key="112233445566aabb")])
    status = {f.name: None for f in SCHEMAS["device_responses"]["status"].dataType.fields}
    save(spark, root, "device_responses", [
        dict(seq=1, gateway_id=1, received_at=at(2), kind="STATUS", pubkey_prefix="aabbccddeeff",
             status=status | {"bat": 3700, "uptime": 90061, "nb_sent": 12}),
        dict(seq=2, gateway_id=1, received_at=at(12), kind="TELEMETRY", pubkey_prefix="aabbccddeeff",
             lpp=[(1, "temperature", "7.25")]),
        dict(seq=3, gateway_id=1, received_at=at(103), kind="STATUS", pubkey_prefix="112233445566", status=status)])
    return root


def test_live_report_holds_contact_status_and_sensors(spark, radio):
    rows = {r.request_id: r for r in T.live_telemetry_report(spark, radio).collect()}
    assert set(rows) == {1, 3}
    hill = rows[1]
    assert (hill.contact_name, hill.public_key) == ("Hill top", "AABBCCDDEEFF0011")
    assert (hill.battery.mv, hill.battery.v, hill.battery.percentage) == (3700, 3.7, 50.0)
    assert (hill.uptime.days, hill.uptime.hours, hill.uptime.minutes, hill.uptime.seconds_rem) == (1, 1, 1, 1)
    assert hill.packets.sent.total == 12 and hill.sensors.temperature_c == 7.25 and hill.sensors.humidity_pct is None
    assert rows[3].contact_name == "Harbour" and rows[3].sensors is None and rows[3].battery.mv == 0


@pytest.mark.parametrize("name, key, found", [
    ("hill", None, {1}), (None, "1122", {3}), ("hill", "1122", {1}), ("nobody", "1122", {3}), ("nobody", None, set())])
def test_live_report_searches_by_name_then_by_key(spark, radio, name, key, found):
    assert {r.request_id for r in T.live_telemetry_report(spark, radio, name, key).collect()} == found
