"""Fraud model: train on labelled transactions before a time cut, score the rest.

Features are the point-in-time feature table's numeric and boolean columns
(no ids, no raw time, no label), each as a signed log1p value plus a
null indicator, so heavy-tailed counts and amounts share a scale and missing
history is a signal of its own.  A logistic regression is fitted with Spark
ML (distributed L-BFGS); scores are the fraud-class probability.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import text_epoch
from ledgerlens.operators.drift import drift
from ledgerlens.plans import features as fx
from ledgerlens.session import pinned, store_path
from ledgerlens.sources.store import TableStore, complete_version, complete_versions, new_version
from ledgerlens.sources.tables import read_table

# 2026-05-01 00:00:00 UTC: train before, score at or after.
DEFAULT_CUT_EPOCH = 1777593600

MODEL_FEATURES = [c for c in fx.FEATURE_TABLE_COLUMNS
                  if c not in ("transaction_id", "user_id", "recipient_id", "created_epoch",
                               "txn_ip_country", "last_login_ip_country")]


def model_inputs(features: DataFrame) -> DataFrame:
    """Signed log1p of each feature (0 when null) and a null indicator per feature."""
    cols = []
    for c in MODEL_FEATURES:
        v = F.col(c).cast("double")
        cols.append(F.coalesce(F.signum(v) * F.log1p(F.abs(v)), F.lit(0.0)).alias(f"_x_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"_n_{c}"))
    return features.select("*", *cols)


def _assembler() -> VectorAssembler:
    inputs = [f"_{k}_{c}" for c in MODEL_FEATURES for k in ("x", "n")]
    return VectorAssembler(inputCols=inputs, outputCol="_features")


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of transactions with a known outcome (label 1.0 fraud, 0.0 genuine)."""
    known = (labels.where(F.col("is_fraud").isNotNull())
             .dropDuplicates(["transaction_id"])
             .select("transaction_id", F.col("is_fraud").cast("double").alias("label")))
    return features.join(known, "transaction_id")


def fit(features: DataFrame, labels: DataFrame, cut_epoch: int = DEFAULT_CUT_EPOCH,
        reg_param: float = 0.01, max_iter: int = 100) -> PipelineModel:
    """Fit on labelled transactions with ``created_epoch < cut_epoch`` only."""
    return fit_labelled(labelled(features.where(F.col("created_epoch") < cut_epoch), labels), reg_param, max_iter)


def fit_labelled(train: DataFrame, reg_param: float = 0.01, max_iter: int = 100) -> PipelineModel:
    """Fit on all of ``train``: features with their ``label``.

    The model's inputs, twice as many numbers as there are features, are made here, after
    the join with the labels, so they are never shuffled.
    """
    lr = LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg_param,
                            maxIter=max_iter)
    return Pipeline(stages=[_assembler(), lr]).fit(model_inputs(train))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Rows of ``features`` with ``fraud_score`` (probability of fraud) added."""
    scored = model.transform(model_inputs(features))
    return scored.withColumn("fraud_score", vector_to_array(F.col("probability"))[1])


def stored_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the feature table and store it as ``fraud_features``."""
    return TableStore.default(spark).write(
        fx.feature_table_frame(fx.transactions(spark, source_dir), fx.logins(spark, source_dir),
                               fx.users(spark, source_dir), fx.recipients(spark, source_dir),
                               fx.transaction_rows(spark, source_dir)),
        "fraud_features")


def stored_model(spark: SparkSession, model: PipelineModel, name: str) -> PipelineModel:
    """Store a fitted model as the next version of ``name`` and return the stored one.

    It carries no training summary (which would drag the session into task closures).  A
    failed save leaves the earlier versions as they were.
    """
    folder = new_version(store_path(spark, name))
    model.write().save(folder)
    complete_version(spark, folder)
    return PipelineModel.load(folder)


def latest_model(spark: SparkSession, name: str = "fraud_model") -> PipelineModel:
    """The latest completely stored version of a model, to score new transactions with."""
    versions = complete_versions(spark, store_path(spark, name))
    if not versions:
        raise FileNotFoundError(f"no stored model {name}")
    return PipelineModel.load(versions[-1])


def train_and_score(spark: SparkSession, source_dir: str,
                    cut_epoch: int = DEFAULT_CUT_EPOCH) -> DataFrame:
    """Build features, fit and store the model, store and return the scores of
    every transaction at or after the cut (``fraud_scores``)."""
    feats = stored_features(spark, source_dir)
    model = stored_model(spark, fit(feats, read_table(spark, source_dir, "fraud_labels"), cut_epoch), "fraud_model")
    later = feats.where(F.col("created_epoch") >= cut_epoch)
    scores = score(model, later).select("transaction_id", "fraud_score", "user_id",
                                        "recipient_id", "send_amount", "created_epoch")
    return TableStore.default(spark).write(scores, "fraud_scores")


def fraud_model_train_score(spark: SparkSession, source_dir: str,
                            cut_epoch: int = DEFAULT_CUT_EPOCH) -> DataFrame:
    """``(transaction_id, fraud_score)`` for every transaction at or after the cut."""
    return train_and_score(spark, source_dir, cut_epoch).select("transaction_id", "fraud_score")


def evaluate_scores(scores: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Hold-out metrics over labelled scored transactions: n_test, n_fraud,
    exact ROC AUC (ties count half), recall and false-positive rate at ``threshold``.
    The metrics are null if the scores are."""
    return scores.sparkSession.createDataFrame(
        [hold_out_metrics(labelled(scores, labels).select("fraud_score", "label"), threshold)],
        "n_test bigint, n_fraud bigint, auc double, recall double, false_positive_rate double")


def hold_out_metrics(test: DataFrame, threshold: float = 0.5) -> tuple:
    """The metrics of ``evaluate_scores`` over scores with their ``label``, computed once."""
    test = pinned(test)
    pred = F.col("fraud_score") >= threshold
    fraud = F.col("label") == 1.0
    counts = test.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(fraud).alias("n_fraud"),
                      F.count("fraud_score").alias("n_scored"),
                      F.count_if(pred & fraud).alias("tp"), F.count_if(~pred & fraud).alias("fn"),
                      F.count_if(pred & ~fraud).alias("fp"), F.count_if(~pred & ~fraud).alias("tn")
                      ).first()
    auc = None
    if counts["n_scored"] and counts["n_fraud"] and counts["n_fraud"] < counts["n_test"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label",
                                                  metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(test))
    tp, fn, fp, tn = counts["tp"], counts["fn"], counts["fp"], counts["tn"]
    return (counts["n_test"], counts["n_fraud"], auc,
            tp / (tp + fn) if tp + fn else None, fp / (fp + tn) if fp + tn else None)


def fraud_model_evaluate(spark: SparkSession, source_dir: str,
                         cut_epoch: int = DEFAULT_CUT_EPOCH, threshold: float = 0.5,
                         scores: DataFrame | None = None) -> DataFrame:
    """Measure ``scores`` on labelled hold-out rows.  Without scores, train, score and store them first."""
    if scores is None:
        scores = train_and_score(spark, source_dir, cut_epoch)
    return evaluate_scores(scores, read_table(spark, source_dir, "fraud_labels"), threshold)


def fraud_model_backtest(spark: SparkSession, source_dir: str, first_month: str = "2026-02",
                         months: int = 5, threshold: float = 0.5) -> DataFrame:
    """For each month, how well a model does that learned only what was known when it began.

    A label counts as known from its ``labelled_ts`` on.  The features are built once and
    meet their labels once; the months then read the labelled transactions without a shuffle.
    """
    labels = read_table(spark, source_dir, "fraud_labels")
    known_from = labels.where(F.col("is_fraud").isNotNull()).dropDuplicates(["transaction_id"]) \
        .select("transaction_id", F.col("is_fraud").cast("double").alias("label"),
                text_epoch("labelled_ts", strict=False).alias("known_from"))
    feats = pinned(stored_features(spark, source_dir).select("transaction_id", "created_epoch", *MODEL_FEATURES)
                   .join(known_from, "transaction_id").drop("transaction_id"))
    start = datetime.strptime(first_month, "%Y-%m").replace(tzinfo=timezone.utc)
    rows = []
    for _ in range(months):
        end = (start + timedelta(days=31)).replace(day=1)
        begins, ends = int(start.timestamp()), int(end.timestamp())
        train = feats.where((F.col("created_epoch") < begins) & (F.col("known_from") < begins))
        n_train, n_train_fraud = train.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
        month = feats.where((F.col("created_epoch") >= begins) & (F.col("created_epoch") < ends))
        if n_train_fraud in (0, n_train):
            scores = month.withColumn("fraud_score", F.lit(None).cast("double"))
        else:
            scores = score(stored_model(spark, fit_labelled(train), f"fraud_model_backtest/{start:%Y-%m}"), month)
        metrics = hold_out_metrics(scores.select("fraud_score", "label"), threshold)
        rows.append((f"{start:%Y-%m}", n_train, n_train_fraud, *metrics))
        start = end
    return spark.createDataFrame(
        rows, "month string, n_train bigint, n_train_fraud bigint, n_test bigint, n_fraud bigint, "
              "auc double, recall double, false_positive_rate double")


def feature_drift(spark: SparkSession, source_dir: str, cut_epoch: int = DEFAULT_CUT_EPOCH) -> DataFrame:
    """How far each model feature moved between the training period and the time after it."""
    return drift(stored_features(spark, source_dir), MODEL_FEATURES, F.col("created_epoch") >= cut_epoch)


def alert_rows(scores: DataFrame, k: int = 100, min_score: float = 0.5) -> DataFrame:
    """The ``k`` highest scores at or above ``min_score`` (ties by transaction_id), ranked.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    best ``k``, so only ``k`` rows per task reach the final merge.
    """
    top = (scores.where(F.col("fraud_score") >= min_score)
           .orderBy(F.col("fraud_score").desc(), F.col("transaction_id")).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("fraud_score").desc(), F.col("transaction_id")))
    return top.select(rank.cast("int").alias("alert_rank"), "transaction_id", "fraud_score",
                      "user_id", "recipient_id", "send_amount")


def alert_queue(spark: SparkSession, source_dir: str, k: int = 100, min_score: float = 0.5,
                cut_epoch: int = DEFAULT_CUT_EPOCH, scores: DataFrame | None = None) -> DataFrame:
    """Store and return the review queue (``alert_queue``) of ``scores``.  Without scores,
    train, score and store them first."""
    if scores is None:
        scores = train_and_score(spark, source_dir, cut_epoch)
    return TableStore.default(spark).write(alert_rows(scores, k, min_score), "alert_queue") \
        .orderBy("alert_rank")
