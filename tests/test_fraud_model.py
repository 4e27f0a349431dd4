"""Fraud model: time cut respected, AUC recomputed independently, queue rules."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import fraud_model as fm
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table


def mann_whitney_auc(scores, labels):
    df = pd.DataFrame({"s": scores, "y": labels})
    ranks = df["s"].rank(method="average")
    pos = df["y"] == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_scores_and_metrics(spark, sf001):
    scores = fm.train_and_score(spark, sf001)
    assert scores.where(F.col("created_epoch") < fm.DEFAULT_CUT_EPOCH).count() == 0
    bounds = scores.agg(F.min("fraud_score"), F.max("fraud_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    labels = read_table(spark, sf001, "fraud_labels")
    metrics = fm.evaluate_scores(scores, labels).first()
    test = fm.labelled(scores, labels).select("fraud_score", "label").toPandas()
    assert metrics["n_test"] == len(test)
    assert abs(metrics["auc"] - mann_whitney_auc(test["fraud_score"], test["label"])) < 1e-9
    if metrics["n_fraud"] >= 100:
        assert metrics["auc"] >= 0.70
    assert fm.fraud_model_evaluate(spark, sf001, scores=scores).first() == metrics
    queue = fm.alert_queue(spark, sf001, k=20, min_score=0.1, scores=scores)
    assert queue.collect() == fm.alert_rows(scores, 20, 0.1).orderBy("alert_rank").collect()


def test_alert_queue_from_fixed_scores(spark):
    scores = spark.createDataFrame(
        [("T3", 0.9, "U1", "R1", 1.0), ("T1", 0.9, "U2", "R1", 2.0), ("T2", 0.4, "U3", "R2", None),
         ("T4", 0.5, None, None, 3.0), ("T5", 0.7, "U1", "R2", 4.0)],
        "transaction_id string, fraud_score double, user_id string, recipient_id string, send_amount double")
    got = [(r["alert_rank"], r["transaction_id"]) for r in fm.alert_rows(scores, k=3).collect()]
    assert got == [(1, "T1"), (2, "T3"), (3, "T5")]
    assert fm.alert_rows(scores, k=10, min_score=0.95).count() == 0


def test_a_failed_save_leaves_the_stored_model(spark, sf001, monkeypatch):
    class Broken:
        def write(self):
            return self

        def save(self, path):
            spark.range(1).write.parquet(f"{path}/metadata")
            raise OSError("the disk is full")

    fm.train_and_score(spark, sf001)
    before = fm.latest_model(spark).stages[-1].coefficients
    monkeypatch.setattr(fm, "fit", lambda *_: Broken())
    with pytest.raises(OSError):
        fm.train_and_score(spark, sf001)
    assert fm.latest_model(spark).stages[-1].coefficients == before


def test_training_ignores_rows_after_cut(spark, sf001):
    fm.train_and_score(spark, sf001)
    feats = TableStore.default(spark).read("fraud_features")
    labels = read_table(spark, sf001, "fraud_labels")
    model_a = fm.fit(feats, labels)
    flipped = labels.withColumn("is_fraud", F.lit(1) - F.col("is_fraud"))
    late_ids = feats.where(F.col("created_epoch") >= fm.DEFAULT_CUT_EPOCH).select("transaction_id")
    mixed = labels.join(late_ids, "transaction_id", "left_anti").unionByName(
        flipped.join(late_ids, "transaction_id", "left_semi"))
    model_b = fm.fit(feats, mixed)
    a = model_a.stages[-1].coefficients.toArray()
    b = model_b.stages[-1].coefficients.toArray()
    assert max(abs(x - y) for x, y in zip(a, b)) < 1e-9


def test_features_meet_labels_before_they_are_widened(spark, sf001, monkeypatch):
    """The inputs are twice as many numbers as the features, too many to shuffle."""
    seen, widen = [], fm.model_inputs
    monkeypatch.setattr(fm, "model_inputs", lambda rows: seen.append(rows.columns) or widen(rows))
    feats = fm.stored_features(spark, sf001)
    fm.fit(feats, read_table(spark, sf001, "fraud_labels"))
    assert [("label" in columns) for columns in seen] == [True]


def test_hold_out_scores_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def scored(i):
        computed.add(1)
        return i / 100

    scores = spark.range(100).select(F.col("id").cast("string").alias("transaction_id"), scored("id").alias("fraud_score"))
    labels = spark.range(100).select(F.col("id").cast("string").alias("transaction_id"), (F.col("id") % 2).alias("is_fraud"))
    assert fm.evaluate_scores(scores, labels).first()["n_test"] == 100
    assert computed.value == 100


def test_months_read_their_training_rows_without_a_shuffle(spark, sf001, monkeypatch):
    plans, fit = [], fm.fit_labelled
    monkeypatch.setattr(fm, "fit_labelled", lambda rows: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()) or fit(rows))
    assert fm.fraud_model_backtest(spark, sf001, "2026-05", months=1).count() == 1
    assert len(plans) == 1 and "Exchange" not in plans[0]
