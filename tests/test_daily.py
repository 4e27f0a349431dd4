"""Forecasts, breaks in failure rates, and the load that sets broken rows apart."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from ledgerlens.plans import daily, ingest
from ledgerlens.session import store_root
from ledgerlens.sources.store import TableStore
from tables import transfer, write_source

DAY = 86400


def test_forecasts_use_earlier_days_only(spark, scratch_dir):
    rng = np.random.default_rng(2)
    rows = [transfer(f"T{d}", "U1", d * DAY + 5, amount=float(rng.integers(1, 100))) for d in range(50) if d % 9]
    rows += [rows[3], transfer("F", "U1", 30 * DAY, 1e6, status="failed"), transfer("N", "U1", None, 5.0)]
    source = write_source(spark, os.path.join(scratch_dir, "all"), transfers=rows)
    got = [tuple(r) for r in daily.expected_payouts(spark, source).orderBy("payout_date").collect()]
    paid = [0.0] * 50
    for r in {r[0]: r for r in rows if r[14] == "completed" and r[3]}.values():
        paid[(dt.datetime.fromisoformat(r[3]) - dt.datetime(1970, 1, 1)).days] += r[6]
    first = 1  # the first day with a payout
    assert [r[1] for r in got] == [dt.date(1970, 1, 1) + dt.timedelta(d) for d in range(first + 28, 51)]
    assert [r[2] for r in got] == paid[first + 28:] + [None]
    assert [r[3] for r in got] == pytest.approx([np.median(paid[d - 28:d]) for d in range(first + 28, 51)])
    assert all(r[4] <= r[3] <= r[5] for r in got)
    early = write_source(spark, os.path.join(scratch_dir, "early"), transfers=[r for r in rows if r[3] and r[3] < "1970-02-10"])
    before = {r["payout_date"]: r["expected_amount"] for r in daily.expected_payouts(spark, early).collect()}
    assert before.items() <= {r[1]: r[3] for r in got}.items() and len(before) > 5


def plain_periods(days, min_gain):
    """Straight from the definition: try each cut, then both parts."""
    def fit(part):
        n, f = sum(d[0] for d in part), sum(d[1] for d in part)
        return sum(x * math.log(x / n) for x in (f, n - f) if x)
    gains = [2 * (fit(days[:i]) + fit(days[i:]) - fit(days)) for i in range(1, len(days))]
    if not gains or max(gains) < min_gain:
        return [len(days)]
    cut = next(i for i, g in enumerate(gains, 1) if g >= max(gains) - 1e-9)
    return plain_periods(days[:cut], min_gain) + plain_periods(days[cut:], min_gain)


@pytest.mark.parametrize("min_gain", [10.83, 1.0])
def test_periods_equal_trying_every_cut(min_gain):
    rng = np.random.default_rng(4)
    for rates in ([0.05], [0.05, 0.4, 0.05], [0.0, 1.0], [0.0]):
        n = rng.integers(1, 40, 25 * len(rates))
        failed = rng.binomial(n, np.repeat(rates, 25))
        runs = daily.periods(n, failed, min_gain)
        assert [b - a + 1 for a, b in runs] == plain_periods(list(zip(n.tolist(), failed.tolist())), min_gain)
        assert [a for a, _ in runs[1:]] == [b + 1 for _, b in runs[:-1]]


def test_an_outage_is_a_period_of_its_own(spark, scratch_dir):
    rows = [transfer(f"T{d}-{i}", "U1", d * DAY + i, status="failed" if 10 <= d < 13 or i == 0 else "completed")
            for d in range(20) for i in range(10)]
    source = write_source(spark, os.path.join(scratch_dir, "src"), transfers=rows + rows[:30])
    got = [tuple(r) for r in daily.failure_rate_breaks(spark, source).orderBy("from_date").collect()]
    day = [dt.date(1970, 1, 1) + dt.timedelta(d) for d in range(20)]
    assert got == [("GBP", "KES", day[0], day[9], 100, 10, 0.1), ("GBP", "KES", day[10], day[12], 30, 30, 1.0),
                   ("GBP", "KES", day[13], day[19], 70, 7, 0.1)]


def test_broken_transfers_are_set_apart(spark, scratch_dir):
    user = ("U1", "1970-01-02 00:00:00", "GB", 1990, "full", None, "web", "GB")
    unreadable = ("T3", "U1", "R1", "soon", *transfer("T3", "U1", 5)[4:])
    rows = [transfer("T1", "U1", 2 * DAY), transfer("T1", "U1", 2 * DAY), transfer("T2", "U1", DAY - 1), unreadable,
            transfer("T4", None, 2 * DAY, None), transfer("T5", "U1", None, recipient="R9", status="failed")]
    source = write_source(spark, os.path.join(scratch_dir, "src"), transfers=rows, app_users=[user],
                          recipients=[("R1", "1970-01-09 00:00:00", "KE", "bank", "1")])
    got = {r["transaction_id"]: (r["quarantined"], r["reasons"]) for r in ingest.quarantine_transactions(spark, source).collect()}
    assert got == {
        "T1": (False, []), "T2": (True, ["transaction before user signup"]), "T3": (True, ["created_ts unreadable"]),
        "T4": (True, ["null send_amount", "null user_id", "transfers.user_id not in app_users"]),
        "T5": (True, ["failed txn with no decline_reason", "transfers.recipient_id not in recipients"])}
    store = TableStore(spark, store_root(spark))
    clean = write_source(spark, os.path.join(scratch_dir, "clean"), transfers=rows[:1])
    assert store.read("transactions").collect() == ingest.load_transactions(spark, clean).collect()
    assert {r["transaction_id"]: r["created_ts"] for r in store.read("quarantined_transfers").collect()}["T3"] == "soon"
