"""Fraud patterns and event orders against plain versions over all rows."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from ledgerlens.plans import features
from ledgerlens.plans.patterns import common_patterns, fraud_patterns, unusual_event_order


def plain_patterns(rows, min_share, min_lift):
    found = {True: Counter(), False: Counter()}
    for attributes, fraud in rows:
        for size in range(1, len(attributes) + 1):
            found[bool(fraud)].update(itertools.combinations(sorted(attributes), size))
    frauds, genuine = sum(f for _, f in rows), sum(1 - f for _, f in rows)
    out = {}
    for pattern, n in found[True].items():
        share, other = n / frauds, found[False][pattern] / max(genuine, 1)
        if share >= min_share and share >= min_lift * other:
            out[" & ".join(pattern)] = (n, found[False][pattern], share / other if other else None)
    return out


def test_patterns_equal_counting_every_subset(spark):
    rows = [([a for i, a in enumerate("abcdefg") if (n * n + 3 * n) >> i & 1], int(n % 7 == 0)) for n in range(210)]
    rows += [([], 1), ([], 0), (["only genuine"], 0), (["rare"], 1)]
    got = common_patterns(spark.createDataFrame(rows, "attributes array<string>, is_fraud int"), 0.05, 1.2)
    want = plain_patterns(rows, 0.05, 1.2)
    assert want and {r["pattern"]: (r["frauds"], r["genuine"], pytest.approx(r["lift"])) for r in got.collect()} == want


def test_no_frauds_no_patterns(spark):
    rows = spark.createDataFrame([(["a"], 0), (["a", "b"], 0)], "attributes array<string>, is_fraud int")
    assert common_patterns(rows).count() == common_patterns(rows.limit(0)).count() == 0


def test_patterns_use_the_feature_table(spark, odd):
    labels = {r["transaction_id"]: r["is_fraud"] for r in spark.read.parquet(f"{odd}/fraud_labels.parquet").collect()
              if r["is_fraud"] is not None}
    methods = {r["transaction_id"]: r for r in features.transactions(spark, odd).collect()}
    rows = []
    for r in features.fraud_feature_table(spark, odd).collect():
        if r["transaction_id"] in labels:
            held = [f"{c}={methods[r['transaction_id']][c]}" for c in
                    ("payment_method", "payout_method", "send_currency", "receive_currency")
                    if methods[r["transaction_id"]][c] is not None]
            held += [c for c in ("is_new_device", "ip_country_mismatch", "residence_mismatch", "is_night",
                                 "near_threshold", "is_failed") if r[c]]
            rows.append((held, labels[r["transaction_id"]]))
    got = {r["pattern"]: (r["frauds"], r["genuine"], pytest.approx(r["lift"])) for r in fraud_patterns(spark, odd).collect()}
    assert got == plain_patterns(rows, 0.05, 2.0)


@pytest.mark.parametrize("steps", [3, 1])
def test_event_order_equals_walking_each_time_line(spark, odd, steps):
    events, txns = defaultdict(list), features.transactions(spark, odd).collect()
    for t in txns:
        events[t["user_id"]].append((t["created_epoch"], "transfer", t["transaction_id"], t["device_id"]))
    for e in features.logins(spark, odd).collect():
        kind = "failed_login" if e["login_success"] == 0 else "login"
        events[e["user_id"]].append((e["login_epoch"], kind, "", e["device_id"]))
    lines, counts = {}, Counter()
    for user, found in events.items():
        found = [e for e in found if user is not None and e[0] is not None]
        first = {}
        for at, *_, device in found:
            first[device] = min(at, first.get(device, at))
        lines[user] = sorted((at, kind + "_new_device" * (d is not None and first[d] == at), t) for at, kind, t, d in found)
        counts.update((a[1], b[1]) for a, b in itertools.pairwise(lines[user]))
    starts = Counter()
    for (a, _), n in counts.items():
        starts[a] += n
    want = {t["transaction_id"]: (None, None) for t in txns}
    for line in lines.values():
        for i, (_, _, t) in enumerate(line):
            path = [e[1] for e in line[max(0, i - steps):i + 1]]
            if t and len(path) > 1:
                rare = [-math.log(counts[p] / starts[p[0]]) for p in itertools.pairwise(path)]
                want[t] = (pytest.approx(sum(rare) / len(rare)), " > ".join(path))
    rows = unusual_event_order(spark, odd, steps).collect()
    assert len(rows) == len(want)
    assert {r["transaction_id"]: (r["surprise"], r["path"]) for r in rows} == want
