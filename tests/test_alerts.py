"""Live alerts against a plain count over all events."""

import os
from collections import defaultdict
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.functions.time import text_epoch
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import alerts
from tables import login, transfer, write_source
from test_streaming import land


def plain_alerts(events, least, window):
    """``events`` are (user, kind, second), one for each event."""
    at = defaultdict(list)
    for user, kind, second in events:
        at[user, kind].append(second)
    found = []
    for (user, kind), seconds in at.items():
        last = None
        for t in sorted(set(seconds)):
            n = sum(t - window <= s <= t for s in seconds)
            if n >= least:
                if last is None or t - last > window:
                    found.append([user, kind, t, t, n])
                last = found[-1][3] = t
                found[-1][4] = max(found[-1][4], n)
    return sorted(map(tuple, found))


def events_of(spark, folder):
    sent = read_table(spark, folder, "transfers").dropDuplicates(["transaction_id"]) \
        .select("user_id", F.lit("transfers"), text_epoch("created_ts"))
    failed = read_table(spark, folder, "login_events").where("login_success = 0") \
        .select("user_id", F.lit("failed_logins"), text_epoch("login_ts"))
    return [tuple(r) for r in sent.union(failed).dropna().collect()]


def test_alerts_do_not_depend_on_arrival_order_or_restarts(spark, odd, scratch_dir):
    """The files hold rows from all over the time line, and arrive in three runs."""
    landing, home = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "home")
    tables = {"transfers": ("transaction_id", "created_ts"), "login_events": ("device_id", "login_ts")}
    told = []
    for run in range(3):
        for name, columns in tables.items():
            rows = read_table(spark, odd, name)
            land(rows.where(F.pmod(F.xxhash64(*columns), F.lit(3)) == run), landing, name, 1, F.col(columns[1]))
        alerts.start_payment_alerts(spark, landing, f"{home}/notices", f"{home}/checkpoint", least=3)
        told.append(spark.read.parquet(f"{home}/notices").count())
    want = plain_alerts(events_of(spark, odd), 3, 3600)
    got = alerts.alerts_of(spark.read.parquet(f"{home}/notices"))
    assert len(want) > 3 and sorted(map(tuple, got.collect())) == want
    assert 0 < told[0] < told[2]


def test_alerts_by_hand(spark, scratch_dir):
    """Made-up events: a burst across midnight, a copy of a transfer, and two bursts that touch."""
    day = 86400
    sent = [transfer(f"T{i}", "U1", day - 2 + i) for i in range(5)] + [transfer("T4", "U1", day + 2), transfer("T9", "U2", 5)]
    failed = [login("U2", 100, success=0)] * 5 + [login("U2", 3700 + i, success=0) for i in range(4)] \
        + [login("U2", 7300, success=0), login("U2", 100), login(None, 100, success=0)]
    source = write_source(spark, os.path.join(scratch_dir, "src"), transfers=sent, login_events=failed)
    assert sorted(map(tuple, alerts.live_payment_alerts(spark, source).collect())) == [
        ("U1", "transfers", day + 2, day + 2, 5), ("U2", "failed_logins", 100, 7300, 6)]
    assert alerts.live_payment_alerts(spark, source).count() == 2


def test_senders_of_a_day_share_one_state():
    """Made-up events: a call counts 1,000 senders apart, and a late one adds to a single sender."""
    kept = []
    value = SimpleNamespace(get=lambda: kept[-1] if kept else None, update=kept.append)
    counter = alerts.BurstCounter(3, 3600)
    counter.init(SimpleNamespace(getValueState=lambda *_: value))
    events = pd.DataFrame([(f"U{u}", "transfers", f"T{u}-{i}", i) for u in range(1000) for i in range(2 + u % 2)],
                          columns=alerts.EVENT)
    late = pd.DataFrame([("U0", "transfers", "T0-9", 9), ("U1", "transfers", "T1-0", 0)], columns=alerts.EVENT)
    told = [pd.concat(counter.handleInputRows((0, 5), iter([rows]), None)) for rows in (events, late)]
    assert sorted(told[0]["user_id"]) == sorted(f"U{u}" for u in range(1, 1000, 2)) and set(told[0]["events"]) == {3}
    assert told[1].to_numpy().tolist() == [["U0", "transfers", 9, 3]] and len(kept) == 2
