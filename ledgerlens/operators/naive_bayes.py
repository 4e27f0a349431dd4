"""Word-rate Naive Bayes text classifier, built from DataFrame aggregates.

The model is deliberately simple and unsmoothed:

* prior = share of training messages that are spam;
* vocabulary = words seen in both spam and non-spam training messages;
* a word's rate in a class = its count / all training tokens of that class
  (empty tokens and words outside the vocabulary included in the total);
* class score = ln(prior) + sum of ln(rate) over the message's known tokens,
  repeats counted; a message is spam when its spam score is >= the other.

Training tokens split at single spaces, scoring tokens at white-space runs.
The model is a DataFrame ``(word, spam_prob, non_spam_prob)`` plus a one-row
table of class sizes, so it grows with the data like any table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import scoring_tokens, training_tokens


class OneClassTrainingError(ValueError):
    """Training data holds only one class, so one side of the model is empty."""


@dataclass
class WordRateModel:
    rates: DataFrame          # word, spam_prob, non_spam_prob
    prior: float | Column
    totals: Row | None        # n_train, n_train_spam, prior, spam_tokens, non_spam_tokens


def token_counts(train: DataFrame) -> DataFrame:
    """``(word, spam_count, non_spam_count)`` over the training tokens."""
    return (train.select("spam", F.explode(training_tokens(F.col("text"))).alias("word"))
            .groupBy("word")
            .agg(F.count_if(F.col("spam")).alias("spam_count"),
                 F.count_if(~F.col("spam")).alias("non_spam_count")))


def _class_sums() -> list[Column]:
    """Sizes and training tokens of both classes."""
    n_tok = F.size(training_tokens(F.col("text"))).cast("long")
    return [F.count(F.lit(1)).alias("n_train"), F.count_if(F.col("spam")).alias("n_train_spam"),
            F.coalesce(F.sum(F.when(F.col("spam"), n_tok)), F.lit(0)).cast("long").alias("spam_tokens"),
            F.coalesce(F.sum(F.when(~F.col("spam"), n_tok)), F.lit(0)).cast("long").alias("non_spam_tokens")]


def class_totals(train: DataFrame) -> DataFrame:
    """One row: n_train, n_train_spam, prior, spam_tokens, non_spam_tokens."""
    return (train.agg(*_class_sums())
            .withColumn("prior", F.col("n_train_spam") / F.col("n_train"))
            .select("n_train", "n_train_spam", "prior", "spam_tokens", "non_spam_tokens"))


def shared_vocabulary(counts: DataFrame) -> DataFrame:
    return counts.where((F.col("spam_count") > 0) & (F.col("non_spam_count") > 0))


def _require_both_classes(n_spam: int, n: int) -> None:
    if n_spam in (0, n):
        raise OneClassTrainingError(
            "training data holds only one class; the spam filter needs both spam and non-spam")


def fit(train: DataFrame) -> WordRateModel:
    """Fit on ``(spam boolean, text)`` training rows.

    Raises ``OneClassTrainingError`` when the rows hold a single class.
    """
    totals = class_totals(train).first()
    _require_both_classes(totals["n_train_spam"], totals["n_train"])
    rates = (shared_vocabulary(token_counts(train))
             .select("word",
                     (F.col("spam_count") / F.lit(totals["spam_tokens"])).alias("spam_prob"),
                     (F.col("non_spam_count") / F.lit(totals["non_spam_tokens"]))
                     .alias("non_spam_prob")))
    return WordRateModel(rates=rates, prior=float(totals["prior"]), totals=totals)


def _score_columns(prior: float | Column) -> tuple[Column, Column]:
    """ln(prior) and ln(1 - prior)."""
    if isinstance(prior, Column):
        return F.log(prior), F.log(1 - prior)
    return F.lit(math.log(prior)), F.lit(math.log(1.0 - prior))


def predict(model: WordRateModel, messages: DataFrame, id_col: str,
            text_col: str = "text", keep: list[str] | None = None,
            by: list[str] | None = None) -> DataFrame:
    """Score normalised messages: ``known_tokens, spam_score, non_spam_score, predicted_spam``.

    Tokens are exploded next to their message, looked up in the model and summed
    back per message; the partial aggregate runs before the
    shuffle, so one row per message crosses the network.  With ``by`` (some of the
    ``keep`` columns) the model holds rates for each of their values.
    """
    keep = keep or []
    tokens = messages.select(id_col, *keep,
                             F.explode_outer(scoring_tokens(F.col(text_col))).alias("word"))
    looked_up = tokens.join(model.rates, ["word", *(by or [])], "left")
    first_keep = [F.first(c).alias(c) for c in keep]
    sums = looked_up.groupBy(id_col).agg(
        *first_keep,
        F.count("spam_prob").alias("known_tokens"),
        F.coalesce(F.sum(F.log(F.col("spam_prob"))), F.lit(0.0)).alias("_s"),
        F.coalesce(F.sum(F.log(F.col("non_spam_prob"))), F.lit(0.0)).alias("_n"))
    log_spam, log_ham = _score_columns(model.prior)
    return (sums.withColumn("spam_score", log_spam + F.col("_s"))
            .withColumn("non_spam_score", log_ham + F.col("_n"))
            .withColumn("predicted_spam", F.col("spam_score") >= F.col("non_spam_score"))
            .select(id_col, *keep, "known_tokens", "spam_score", "non_spam_score", "predicted_spam"))


def explain(model: WordRateModel, messages: DataFrame, id_col: str,
            text_col: str = "text") -> DataFrame:
    """One row per known token of each message with both rates and their ratio,
    and the message's scores on every row; a message with no known token gives
    one row with null token columns."""
    tokens = messages.select(id_col, F.posexplode_outer(scoring_tokens(F.col(text_col)))
                             .alias("token_position", "word"))
    looked_up = tokens.join(model.rates, "word", "left")
    per_msg = Window.partitionBy(id_col)
    first = Window.partitionBy(id_col).orderBy(F.col("token_position").asc_nulls_first())
    log_spam, log_ham = _score_columns(model.prior)
    known = F.col("spam_prob").isNotNull()
    out = (looked_up
           .withColumn("_known", F.count("spam_prob").over(per_msg))
           .withColumn("spam_score",
                       log_spam + F.coalesce(F.sum(F.log("spam_prob")).over(per_msg), F.lit(0.0)))
           .withColumn("non_spam_score",
                       log_ham + F.coalesce(F.sum(F.log("non_spam_prob")).over(per_msg), F.lit(0.0)))
           .withColumn("_rn", F.row_number().over(first))
           .where(known | ((F.col("_known") == 0) & (F.col("_rn") == 1))))
    return out.select(
        id_col,
        F.when(known, F.col("token_position")).cast("int").alias("token_position"),
        F.when(known, F.col("word")).alias("word"),
        "spam_prob", "non_spam_prob",
        (F.col("spam_prob") / F.col("non_spam_prob")).alias("ratio"),
        "spam_score", "non_spam_score",
        (F.col("spam_score") >= F.col("non_spam_score")).alias("predicted_spam"))


def evaluate(predictions: DataFrame, predicted: str = "predicted_spam",
             actual: str = "actual_spam", by: list[str] | None = None) -> DataFrame:
    """Confusion counts, recall = TP/(TP+FN), false-positive rate = FP/(FP+TN);
    a ratio with a zero denominator is null.  One row, or one for each value of ``by``."""
    p, a = F.col(predicted), F.col(actual)
    counts = predictions.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(p & a).alias("true_positives"),
        F.count_if(~p & a).alias("false_negatives"),
        F.count_if(p & ~a).alias("false_positives"),
        F.count_if(~p & ~a).alias("true_negatives"))
    tp, fn, fp, tn = (F.col(c) for c in ["true_positives", "false_negatives",
                                         "false_positives", "true_negatives"])
    return (counts.withColumn("recall", F.when(tp + fn > 0, tp / (tp + fn)))
            .withColumn("false_positive_rate", F.when(fp + tn > 0, fp / (fp + tn))))


def cross_validate(messages: DataFrame, id_col: str, folds: int) -> DataFrame:
    """Metrics of each ``fold`` (0 to ``folds`` - 1) of ``messages`` for a model fitted on the
    other folds; one row per fold, also for one without messages.

    All models are fitted in one pass: each word is counted once for every model that
    may learn from it.  Raises ``OneClassTrainingError`` as ``fit`` does.
    """
    own = {r["fold"]: r for r in messages.groupBy("fold").agg(*_class_sums()).collect()}

    def learned(name: str) -> list[int]:
        """The sum of a total over all folds but one, for each fold."""
        return [sum(r[name] for f, r in own.items() if f != fold) for fold in range(folds)]

    n, n_spam, spam_tokens, other_tokens = map(
        learned, ("n_train", "n_train_spam", "spam_tokens", "non_spam_tokens"))
    for one, all_ in zip(n_spam, n):
        _require_both_classes(one, all_)
    tokens = messages.select("fold", "spam", F.explode(training_tokens(F.col("text"))).alias("word"))
    spam, fold = F.col("spam"), F.col("fold")
    counts = tokens.groupBy("word").agg(*[F.struct(
        F.lit(f).alias("fold"), (F.count_if(spam & (fold != f)) / spam_tokens[f]).alias("spam_prob"),
        (F.count_if(~spam & (fold != f)) / other_tokens[f]).alias("non_spam_prob")).alias(f"_{f}")
        for f in range(folds)])
    rates = counts.select("word", F.inline(F.array(*[f"_{f}" for f in range(folds)]))) \
        .where("spam_prob > 0 and non_spam_prob > 0")
    prior = F.element_at(F.array(*[F.lit(s / all_) for s, all_ in zip(n_spam, n)]), fold + 1)
    predicted = predict(WordRateModel(rates, prior, None), messages.withColumnRenamed("spam", "actual_spam"),
                        id_col, keep=["fold", "actual_spam"], by=["fold"])
    trained = messages.sparkSession.createDataFrame(list(enumerate(n)), "fold int, n_train bigint")
    found = trained.join(evaluate(predicted, by=["fold"]), "fold", "left")
    return found.fillna(0, ["n_test", "true_positives", "false_negatives", "false_positives", "true_negatives"])
