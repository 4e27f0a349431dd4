"""Month-by-month tests of the fraud model and the drift of its features."""

import random

import numpy as np
from pyspark.sql import functions as F

import support
from ledgerlens.operators import drift as drifts
from ledgerlens.operators.drift import drift
from ledgerlens.plans.fraud_model import fraud_model_backtest


def test_drift_equals_brute_force(spark):
    rng = random.Random(4)
    rows = [(rng.choice([True, False, None]), rng.choice([None, round(rng.gauss(0, 2), 1)]),
             rng.random() < 0.5, None) for _ in range(800)]
    df = spark.createDataFrame(rows, "later boolean, x double, flag boolean, nothing int")
    got = {r["feature"]: r for r in drift(df, ["x", "flag", "nothing"], F.col("later")).collect()}
    for i, name in ((1, "x"), (2, "flag")):
        parts = [[r[i] for r in rows if r[0] is later] for later in (False, True)]
        known = [np.array([float(v) for v in part if v is not None]) for part in parts]
        far = max(abs((known[0] <= v).mean() - (known[1] <= v).mean()) for v in np.concatenate(known))
        assert abs(got[name]["max_distance"] - far) < 1e-12
        assert abs(got[name]["null_share_after"] - (1 - len(known[1]) / len(parts[1]))) < 1e-12
    assert tuple(got["nothing"])[1:] == (1.0, 1.0, None)
    empty = drift(df.where("later"), ["x"], F.col("later")).first()
    assert empty["null_share_before"] is None and empty["max_distance"] is None


def test_drift_counts_values_without_text(spark, monkeypatch):
    """There is a row for each value of each column, so these rows must be small."""
    seen, keep = [], drifts.pinned
    monkeypatch.setattr(drifts, "pinned", lambda rows: seen.append(dict(rows.dtypes)) or keep(rows))
    df = spark.createDataFrame([(True, 1.0000004, 2**60), (False, 1.0, 2**60)], "later boolean, x double, n bigint")
    assert [tuple(r) for r in drift(df, ["x", "n"], F.col("later")).orderBy("feature").collect()] \
        == [("n", 0.0, 0.0, 0.0), ("x", 0.0, 0.0, 0.0)]
    assert [types["feature"] for types in seen] == ["int"]


def test_backtest_learns_only_what_was_known(spark, sf001):
    rows = fraud_model_backtest(spark, sf001).collect()
    _, want = support.duck_rows(sf001, """
        SELECT strftime(m, '%Y-%m'), count(DISTINCT transaction_id) FILTER (created_ts < m AND labelled_ts < m),
               count(DISTINCT transaction_id) FILTER (created_ts < m AND labelled_ts < m AND is_fraud = 1),
               count(DISTINCT transaction_id) FILTER (created_ts >= m AND created_ts < m + INTERVAL 1 MONTH)
        FROM (SELECT transaction_id, created_ts::TIMESTAMP AS created_ts, labelled_ts::TIMESTAMP AS labelled_ts,
                     is_fraud FROM transfers JOIN fraud_labels USING (transaction_id) WHERE is_fraud IS NOT NULL),
             (SELECT unnest(generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) AS m)
        GROUP BY m ORDER BY m""")
    assert [tuple(r)[:4] for r in rows] == want
    assert all(r["auc"] >= 0.7 for r in rows if min(r["n_train_fraud"], r["n_fraud"]) >= 100)
