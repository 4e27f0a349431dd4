"""Properties: bucket width and partitioning never change results, later rows
never change earlier features, and the split is a partition of the corpus."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import features
from ledgerlens.plans.spam import split_frame
from ledgerlens.plans.timelines import recipient_timeline, sender_timeline
from tables import login, transfer, write_source

DAY = 86400


def random_tables(seed, n_txn=400, n_login=500, users=5, recipients=4, span=20 * DAY):
    rnd = random.Random(seed)
    txns, logins = [], []
    for i in range(n_txn):
        user = rnd.choice([f"U{j}" for j in range(users)] + [None])
        t = rnd.randrange(0, span)
        if rnd.random() < 0.1 and i:
            t = prev  # same second as the previous transfer
        if rnd.random() < 0.03:
            t = None
        prev = t if t is not None else rnd.randrange(0, span)
        txns.append(transfer(f"T{i:05d}", user, t,
                             amount=rnd.choice([None, round(rnd.uniform(1, 500), 2)]),
                             recipient=rnd.choice([f"R{j}" for j in range(recipients)] + [None]),
                             device=rnd.choice(["D1", "D2", None])))
    for _ in range(n_login):
        logins.append(login(rnd.choice([f"U{j}" for j in range(users)]), rnd.randrange(-DAY, span),
                            success=rnd.choice([0, 1, 1, None]),
                            ip=rnd.choice(["GB.1", "US.2", None, "2001:db8::1"])))
    return txns, logins


def collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(cols).collect())


def collect_text(df, cols):
    return sorted(str(tuple(r)) for r in df.select(cols).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_bucket_width_does_not_change_results(spark, scratch_dir, seed):
    txns, logins = random_tables(seed)
    src = write_source(spark, os.path.join(scratch_dir, "src"), transfers=txns, login_events=logins)
    tx, lg = features.transactions(spark, src), features.logins(spark, src)
    cols = ["transaction_id", "txns_prior_1h", "amount_sent_prior_1h", "txns_prior_12h",
            "amount_sent_prior_12h", "prior_avg_amount", "failed_logins_prior_12h",
            "last_login_epoch", "last_login_ip_country", "seconds_since_success_login"]
    results = []
    for bucket in (43200, 2 * DAY, 1000 * DAY):
        out = sender_timeline(tx, lg, velocity_windows=(3600, 43200), failed_login_windows=(43200,),
                              prior_average=True, last_login=True, success_login=True,
                              bucket_seconds=bucket)
        results.append(collect(out, cols))
    assert results[0] == results[1] == results[2]
    rcols = ["transaction_id", "recipient_txns_prior_3d", "recipient_distinct_senders"]
    rres = [collect(recipient_timeline(tx, window_seconds=3 * DAY, bucket_seconds=b), rcols)
            for b in (3 * DAY, 5 * DAY, 1000 * DAY)]
    assert rres[0] == rres[1] == rres[2]


def test_later_rows_never_change_earlier_features(spark, scratch_dir):
    txns, logins = random_tables(3)
    early_t = [r for r in txns if r[3] is not None and r[3] < "1970-01-11"]
    # null-time transfers carry no history, so they stay in both tables
    early_t += [r for r in txns if r[3] is None]
    early_l = [r for r in logins if r[1] < "1970-01-11"]
    full = write_source(spark, os.path.join(scratch_dir, "full"), transfers=txns, login_events=logins)
    part = write_source(spark, os.path.join(scratch_dir, "part"), transfers=early_t, login_events=early_l)
    cols = features.FEATURE_TABLE_COLUMNS
    def table(src):
        return features.feature_table_frame(features.transactions(spark, src), features.logins(spark, src),
                                            features.users(spark, src), features.recipients(spark, src))
    ids = [r[0] for r in early_t]
    a = collect(table(full).where(F.col("transaction_id").isin(ids)), cols)
    b = collect(table(part), cols)
    assert a == b


@pytest.mark.parametrize("busy_rows", [0, 90, 10**6])
def test_busy_keys_get_the_same_features(spark, scratch_dir, busy_rows):
    """Whether a key counts as busy changes no feature, nor do exact copies of transfers."""
    txns, logins = random_tables(4)
    src = write_source(spark, os.path.join(scratch_dir, "src"), transfers=txns + txns[::3], login_events=logins)
    tx, lg = features.transactions(spark, src), features.logins(spark, src)
    out = features.feature_table_frame(tx, lg, features.users(spark, src), features.recipients(spark, src),
                                       features.transaction_rows(spark, src), busy_rows=busy_rows)
    groups = [features.amount_behavior_frame(tx).select("transaction_id", *features.AMOUNT_COLUMNS),
              features.device_login_frame(tx, lg, features.users(spark, src))
              .select("transaction_id", *features.DEVICE_COLUMNS),
              features.recipient_frame(tx, features.recipients(spark, src))
              .select("transaction_id", *features.RECIPIENT_COLUMNS)]
    for group in groups:
        assert collect_text(out, group.columns) == collect_text(group, group.columns)


def test_repartitioning_does_not_change_results(spark, odd):
    tx = features.transactions(spark, odd)
    cols = ["transaction_id", "txns_prior_12h", "amount_sent_prior_12h"]
    a = collect(sender_timeline(tx, velocity_windows=(43200,)), cols)
    b = collect(sender_timeline(tx.repartition(3), velocity_windows=(43200,)), cols)
    assert a == b


def test_split_is_disjoint_and_complete(spark):
    msgs = spark.range(1, 1001).select(F.col("id").alias("msg_id"), (F.col("id") % 7 == 0).alias("spam"),
                                       F.lit("x").alias("text"))
    split = split_frame(msgs, seed=5)
    rows = split.select("msg_id", "shuffle_rank", "split").collect()
    assert len({r["msg_id"] for r in rows}) == 1000
    assert sorted(r["shuffle_rank"] for r in rows) == list(range(1, 1001))
    assert sum(r["split"] == "train" for r in rows) == 700
    assert split_frame(msgs, seed=5).select("msg_id", "split").collect() == \
        split.select("msg_id", "split").collect()


def test_approximate_distinct_senders_within_bound(spark, odd):
    approx = {r["recipient_id"]: r["approx_distinct_senders"]
              for r in features.recipient_distinct_senders_approx(spark, odd).collect()}
    exact = {r["recipient_id"]: r["n"] for r in features.transactions(spark, odd)
             .groupBy("recipient_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.1 * n
