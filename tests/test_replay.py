"""The sequential repeater replay against a one-request-at-a-time Python replay."""

import random
import uuid
from datetime import datetime, timedelta, timezone

from meshlake.operators.replay import repeater_change_replay
from meshlake.sources.tables import SCHEMAS, read_table

UTC = timezone.utc
ROUTES = {"repeater_add", "repeater_patch", "repeater_enable", "repeater_disable", "repeater_delete"}


def canonical(raw):
    if raw is None:
        return None
    s = raw.replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")
    if len(s) != 32 or any(c not in "0123456789abcdefABCDEF" for c in s):
        return None
    return str(uuid.UUID(s))


def blank(v):
    return v is None or v.strip() == ""


def rule_of(q, rid):
    if q.route == "repeater_add":
        return "blank_name" if blank(q.name) else "blank_key" if blank(q.public_key) else None
    if q.route == "repeater_patch":
        if rid is None:
            return "bad_id"
        if q.name is None and q.public_key is None and q.password is None:
            return "no_fields"
        if q.name is not None and blank(q.name):
            return "blank_name"
        if q.public_key is not None and blank(q.public_key):
            return "blank_key"
        return None
    return "bad_id" if rid is None else None


def brute_force_replay(log_rows, requests):
    """Apply each request in seq order to a version log; current = greatest (created_at, seq)."""
    versions = [dict(r.asDict()) for r in log_rows]
    base = max((v["seq"] for v in versions), default=0)

    def current():
        cur = {}
        for v in sorted(versions, key=lambda v: (v["created_at"], v["seq"])):
            cur[v["id"]] = v
        return cur

    out = {}
    for q in sorted(requests, key=lambda q: q.seq):
        if q.route not in ROUTES:
            continue
        rid = canonical(q.repeater_id)
        rule = rule_of(q, rid)
        if rule:
            out[q.seq] = rule
            continue
        cur = current()
        key = q.public_key.strip() if q.public_key is not None else None
        name = q.name.strip() if q.name is not None else None

        def held_by_other(k, own=None):
            return any(v["public_key"] == k and i != own for i, v in cur.items())

        new = None
        if q.route == "repeater_add":
            if held_by_other(key):
                out[q.seq] = "conflict"
            else:
                out[q.seq] = "created"
                new = dict(id=f"new-{q.seq}", gateway_id=q.gateway_id, name=name, public_key=key,
                           password=q.password or "", enabled=True)
        elif rid not in cur:
            out[q.seq] = "not_found"
        elif q.route == "repeater_patch":
            old = cur[rid]
            if key is not None and key != old["public_key"] and held_by_other(key, rid):
                out[q.seq] = "conflict"
            else:
                out[q.seq] = "updated"
                new = dict(old, name=name if name is not None else old["name"],
                           public_key=key if key is not None else old["public_key"],
                           password=q.password if q.password is not None else old["password"])
        elif q.route == "repeater_delete":
            out[q.seq] = "deleted"
            versions = [v for v in versions if v["id"] != rid]
        else:
            out[q.seq] = "done"
            new = dict(cur[rid], enabled=q.route == "repeater_enable")
        if new is not None:
            new.update(seq=base + q.seq, created_at=q.requested_at)
            versions.append(new)
    return out


def test_replay_matches_brute_force_on_request_log(spark, sf001):
    requests = read_table(spark, sf001, "api_requests")
    repeaters = read_table(spark, sf001, "repeaters")
    outcomes, _ = repeater_change_replay(requests, repeaters)
    got = {r.seq: r.outcome for r in outcomes.collect()}
    want = brute_force_replay(repeaters.collect(), requests.collect())
    assert got == want


def test_replay_on_hand_built_rows(spark):
    # Made-up repeaters and change requests for the test.
    t0 = datetime(2026, 1, 1, tzinfo=UTC)
    a, b = "11111111-1111-4111-8111-111111111111", "22222222-2222-4222-8222-222222222222"
    log = spark.createDataFrame([
        (1, a, 1, "alpha", "ka", "", True, t0), (2, b, 1, "beta", "kb", "", True, t0),
        (3, a, 1, "alpha-old", "ka-old", "", False, datetime(2025, 12, 1, tzinfo=UTC)),
    ], SCHEMAS["repeaters"])
    rows = [
        (10, "repeater_patch", a, None, "kb", None),        # conflict: b holds kb
        (11, "repeater_delete", b.upper(), None, None, None),  # deletes b, frees kb
        (12, "repeater_patch", "{" + a + "}", None, " kb ", None),  # now free: updated
        (13, "repeater_add", None, "n", "kb", None),       # conflict: a holds kb now
        (14, "repeater_add", None, "n", "ka", None),       # ka was freed by 12: created
        (15, "repeater_disable", b, None, None, None),     # b is gone: not_found
        (16, "repeater_enable", "nope", None, None, None),  # bad_id
        (17, "repeater_patch", a, "  ", None, None),       # blank_name
        (18, "channel_create", None, "x", None, None),     # not a repeater route
        (19, "repeater_add", None, "m", "ka", None),       # conflict with 14
    ]
    full = [(seq, datetime(2026, 1, 2, 0, 0, seq, tzinfo=UTC), route, 1, rid, name, key, pw, None, None, None)
            for seq, route, rid, name, key, pw in rows]
    requests = spark.createDataFrame(full, SCHEMAS["api_requests"])
    outcomes, final_log = repeater_change_replay(requests, log)
    got = {r.seq: r.outcome for r in outcomes.collect()}
    assert got == brute_force_replay(log.collect(), requests.collect())
    assert got == {10: "conflict", 11: "deleted", 12: "updated", 13: "conflict", 14: "created",
                   15: "not_found", 16: "bad_id", 17: "blank_name", 19: "conflict"}
    assert final_log.filter(f"id = '{b}'").count() == 0


def test_replay_of_long_chains(spark):
    # Made-up requests: five repeaters and three keys that all contest, and one left alone.
    chance = random.Random(8)
    start = datetime(2026, 1, 1, tzinfo=UTC)
    ids = [str(uuid.UUID(int=k)) for k in range(7)]
    log = spark.createDataFrame([(k, i, 1, "n", f"key {k}", "", True, start + timedelta(minutes=k)) for k, i in enumerate(ids[:6])],
                                SCHEMAS["repeaters"])
    routes = ["repeater_patch"] * 6 + ["repeater_add", "repeater_enable", "repeater_disable", "repeater_delete"]
    rows = [(k, start + timedelta(seconds=chance.randrange(600)), chance.choice(routes), 1, chance.choice(ids[:5] + ids[6:]),
             chance.choice(["a", None]), f"key {chance.randrange(8)}", chance.choice(["p", "", None]), None, None, None)
            for k in range(400)]
    requests = spark.createDataFrame(rows, SCHEMAS["api_requests"])
    outcomes, final_log = repeater_change_replay(requests, log)
    got = {r.seq: r.outcome for r in outcomes.collect()}
    assert got == brute_force_replay(log.collect(), requests.collect())
    assert {"created", "updated", "conflict", "deleted", "not_found", "done"} <= set(got.values())
    kept = final_log.collect()
    assert ids[5] in {r.id for r in kept} and None not in {r.created_at for r in kept}
    written = {r.seq for r in kept if r.seq > 5}
    assert written <= {5 + k for k, outcome in got.items() if outcome in ("created", "updated", "done")}
