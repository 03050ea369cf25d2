"""Node map, reach of sent messages, faults, failed logins, word index, dumps and name searches on made-up rows."""

import random
from datetime import datetime, timedelta, timezone

from meshlake.operators import contacts, faults, fleet, search, sessions
from meshlake.plans.messages import message_dump_load
from meshlake.sources.dumps import read_message_dumps
from tests.test_fleet_rules import table

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def naive(seconds):
    return at(seconds).replace(tzinfo=None)


def contact(gateway, position, key, name=None, seen=None, snr=None, lat=None, lon=None, id="id"):
    return dict(gateway_id=gateway, position=position, contact_id=id, public_key=key, adv_name=name, last_seen=seen,
                snr=snr, adv_lat=lat, adv_lon=lon)


def test_node_map_joins_the_gateways_lists(spark):
    rows = [
        contact(1, 0, "AB", "old", 5, 1.0, 1.0, 2.0), contact(2, 3, "ab", " \t", 9, float("nan"), 3.0, None),
        contact(3, 1, "Ab", "new ", 7, 4.0), contact(2, 1, "aB", "tied", 7, 4.0), contact(2, 2, "aB", "behind", 7, 4.0),
        contact(4, 1, "ab", "never seen", None, None, 8.0, 8.0),
        contact(1, 1, "", None, None, None, id="XY"), contact(1, 2, None, "nobody", 3, id="")]
    found = contacts.node_map(table(spark, "contacts", rows + rows[:3])).collect()
    assert sorted(map(tuple, found)) == [("ab", "tied", 1.0, 2.0, 4, 9, 2), ("xy", None, None, None, 1, None, None)]


def test_sent_messages_take_what_other_gateways_heard(spark):
    secret = "73" * 16
    slots = table(spark, "channel_slots", [dict(gateway_id=g, slot=0, failed=False, channel_name=f"name {g}",
                                                channel_secret=bytes.fromhex(secret)) for g in (1, 2, 3, 4)])
    sent = spark.createDataFrame(
        [(1, 1, secret, 100, "Ann", "hi"), (2, 2, secret, 100, "Ann", "hi"), (3, 3, secret, 100, "Ann", "hi"),
         (4, 1, secret, 105, "Ann", "hi"), (5, 1, secret, 100, "Ann", "hi: you"), (6, 1, "00" * 16, 100, "Ann", "hi")],
        "seq long, gateway_id long, secret_hex string, sender_timestamp long, sender_name string, text string")
    event = dict(poll_id=1, type="CHANNEL_MSG_RECV", channel_idx=0, text="Ann: hi")
    events = table(spark, "message_events", [event | dict(seq=k, gateway_id=g, sender_timestamp=t, received_at=at(k), path_len=hops)
                                             for k, (g, t, hops) in enumerate([
        (2, 100, 3), (2, 99, None), (4, 90, 2), (4, 89, 0),  # within ten seconds of the first send, and not
        (1, 100, 5),                                         # own message: heard from gateway 2
        (3, 101, 1), (3, 105, None), (3, 106, 0)])])         # of the later send, and after it
    found = {r.seq: tuple(r)[1:] for r in fleet.sent_message_reach(sent, events, slots).collect()}
    assert found == {1: (1, 2, naive(0), 2), 2: (2, 1, naive(4), 5), 3: (3, 0, None, None), 4: (1, 1, naive(5), 1),
                     5: (1, 0, None, None), 6: (1, 0, None, None)}


def test_each_fault(spark):
    names = ["no_contact", "never_asked", "too_late", "no_answer", "no_sensors", "fine"]
    keys = {name: f"{k}{'a' * 14}" for k, name in enumerate(names)}
    repeaters = table(spark, "repeaters", [dict(seq=k, id=n, gateway_id=1, name=n, public_key=keys[n].upper(), password="",
                                                enabled=True, created_at=T0) for k, n in enumerate(names)])
    known = table(spark, "contacts", [contact(1, k, keys[n]) for k, n in enumerate(names) if k])
    asked, answers = [], []

    def ask(name, seconds, kind="STATUS", answer=None):
        number = len(asked)
        asked.append(dict(request_id=number, attempt=1, gateway_id=1, sent_at=at(seconds), kind=kind, public_key=keys[name]))
        if answer is not None:
            answers.append(dict(seq=number, gateway_id=1, received_at=at(answer), kind=kind, pubkey_prefix=keys[name][:12]))

    ask("no_contact", 0)
    ask("never_asked", 0, "TELEMETRY", 1)
    for name in ("too_late", "no_answer", "no_sensors", "fine"):
        ask(name, 100, answer=105)
    ask("too_late", 200, answer=216)
    ask("no_answer", 200), ask("no_answer", 300)
    ask("no_sensors", 110, "TELEMETRY"), ask("no_sensors", 120, "TELEMETRY", 135)  # only the next request counts
    ask("fine", 165, "TELEMETRY", 170), ask("fine", 50)
    found = faults.repeater_fault_report(repeaters, known, table(spark, "request_attempts", asked),
                                         table(spark, "device_responses", answers + answers))
    assert {r.id: tuple(r)[3:] for r in found.collect()} == {
        "no_contact": ("no_contact", 1, naive(0), None), "never_asked": ("never_asked", 0, None, None),
        "too_late": ("too_late", 1, naive(200), naive(105)), "no_answer": ("no_answer", 2, naive(200), naive(105)),
        "no_sensors": ("no_sensors", 0, None, naive(105)), "fine": (None, 0, None, naive(105))}


def test_login_runs_across_slices_of_the_log(spark):
    users = table(spark, "users", [dict(seq=1, email="a", active=True, updated_at=T0), dict(seq=2, email="off", active=False, updated_at=T0)])
    chance = random.Random(5)
    logins = [(k, chance.choice(["a", "a", "off", "A", None]), chance.choice([True, False, False, None])) for k in range(200)]
    requests = table(spark, "api_requests", [dict(seq=k, route="login", email=e, password_ok=ok, requested_at=at(-k))
                                             for k, e, ok in logins])
    runs, is_open = [], {}
    for k, email, ok in logins:
        if email == "a" and ok:
            if email in is_open:
                is_open.pop(email)[-1] = True
        elif email is not None:
            if email not in is_open:
                is_open[email] = [k, email, 0, naive(-k), None, False]
                runs.append(is_open[email])
            is_open[email][2] += 1
            is_open[email][4] = naive(-k)
    for size in (7, 1000):
        found = sessions.login_failure_runs(requests, users, size).collect()
        assert sorted(map(list, found)) == runs


def message(seq, text, **fields):
    return dict(seq=seq, gateway_id=1, received_at=at(seq), msg_type="CHAN", channel_idx=0, channel_name="c", sender_timestamp=seq,
                sender_pubkey_prefix="", sender_name="Zed", path_len=0, snr=0.1, text=text, txt_type=0, signature="") | fields


def test_words_of_messages(spark):
    rows = [message(1, "Don't stop—STOP! ΟΔΟΣ 42"), message(12, "cafe\u0301 \U0001F600stop\u200bοδοσ"), message(23, "42x ½ İ"),
            message(25, "stop", channel_name=""), message(26, "..."), message(3, "stop"),
            message(27, "stop", sender_timestamp=3)]  # newest copy of 3
    index = search.message_postings(table(spark, "messages", rows), slice_size=10)
    assert index.filter("word = 'stop'").count() == 3
    found = {r.word: (r.messages, r.seqs) for r in search.whole_postings(index).collect()}
    assert found == {"don": (1, [1]), "t": (1, [1]), "stop": (3, [1, 12, 27]), "οδοσ": (2, [1, 12]), "42": (1, [1]),
                     "cafe\u0301": (1, [12]), "42x": (1, [23]), "½": (1, [23]), "i\u0307": (1, [23])}
    assert sorted(r.seq for r in search.messages_with_word(index, 1, "c", "Stop").collect()) == [1, 12, 27]


def test_dumps_with_escapes_and_damaged_lines(spark, tmp_path):
    line = "{}\t2026-01-01 00:00:0{}.250\tCHAN\t0\tc\t7\t\tAnn\t2\t0.1\t{}\t0\t"
    texts = {1: r" \\n\n\\\\t\t", 2: r"\"é\r\0'", 3: "", 4: "\\N"}
    for gateway, seqs in {5: (1, 2), 60: (3, 4)}.items():
        folder = tmp_path / "dumps" / f"gateway_id={gateway}"
        folder.mkdir(parents=True)
        lines = [line.format(k, k, texts[k]) for k in seqs]
        damaged = [lines[0].rsplit("\t", 2)[0], lines[0] + "\tmore", lines[0].replace("\t7\t", "\tseven\t"), ""]
        (folder / "part.txt").write_bytes("".join(x + "\n" for x in lines + damaged).encode())
    found = message_dump_load(spark, str(tmp_path / "dumps"), str(tmp_path / "store"))
    rows = {r.seq: r for r in found.collect()}
    assert {k: r.text for k, r in rows.items()} == {1: " \\n\n\\\\t\t", 2: "\\\"é\r\0'", 3: "", 4: None}
    assert {(r.gateway_id, r.signature, r.path_len) for r in rows.values()} == {(5, "", 2), (60, "", 2)}
    assert rows[2].received_at == naive(2.25)
    assert read_message_dumps(spark, str(tmp_path / "dumps")).filter("NOT ok").count() == 8
    assert message_dump_load(spark, str(tmp_path / "dumps"), str(tmp_path / "store")).count() == 4


def test_name_searches_among_names_with_one_beginning(spark):
    chance = random.Random(3)
    names = ["Repeater " + "".join(chance.choices("aBc ", k=chance.randrange(9))) for _ in range(300)] + ["", None, "é"]
    known = table(spark, "contacts", [contact(1 + k % 2, k, "k", n) for k, n in enumerate(names)])
    texts = {t for n in names[:60] for t in (n, n.upper()[3:], n[7:12], n[-2:])} - {""} | {"xyz", "repeater abcx", "É"}
    wanted = {(g, t): min((k for k, n in enumerate(names) if n and 1 + k % 2 == g and t.lower() in n.lower()), default=None)
              for t in texts for g in (1, 2)}
    searches = spark.createDataFrame(list(wanted) + [(1, ""), (1, None)], "gateway_id long, search string")
    found = {(r.gateway_id, r.search): r.position for r in contacts.contact_by_name(searches, known).collect()}
    assert found == wanted | {(1, ""): None, (1, None): None}
