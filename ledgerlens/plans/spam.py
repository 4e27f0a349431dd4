"""Spam-filter jobs: clean, split, fit, score, explain and evaluate.

Messages are the labelled corpus with a boolean class and normalised text.
The split is a repeatable shuffle (MD5 of ``'<seed>:<msg_id>'``, ties by id)
cut at exactly ``floor(n * 0.7)`` training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalize_text, scoring_tokens
from ledgerlens.operators import naive_bayes as nb
from ledgerlens.operators.ranking import first_n_per_group, hash_first, hash_rank
from ledgerlens.plans.ingest import load_sms_corpus
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table

TRAIN_FRACTION = 0.7
SEED = 42


def split_frame(messages: DataFrame, seed: int = SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Messages with ``shuffle_rank`` and ``split`` ('train' / 'test')."""
    ranked = hash_rank(messages, "msg_id", seed)
    n_train = F.floor(F.col("_n").cast("double") * F.lit(float(fraction)))
    return (ranked.withColumn("split", F.when(F.col("shuffle_rank") <= n_train, "train")
                              .otherwise("test"))
            .drop("_n", "_h"))


def _split_messages(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    return split_frame(load_sms_corpus(spark, source_dir), seed)


def _parts(spark, source_dir, seed=SEED) -> tuple[DataFrame, DataFrame]:
    """Training and test messages, split without moving their texts."""
    messages = load_sms_corpus(spark, source_dir)
    first = hash_first(messages, "msg_id", seed, TRAIN_FRACTION)
    return messages.where(first), messages.where(~first)


def _train(spark, source_dir, seed=SEED) -> DataFrame:
    return _parts(spark, source_dir, seed)[0]


def train_model(spark: SparkSession, source_dir: str, seed: int = SEED) -> nb.WordRateModel:
    """Fit the model and store it; what scores with it reads the stored rates."""
    return store_model(spark, nb.fit(_train(spark, source_dir, seed)))


def sms_train_test_split(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """``(msg_id, shuffle_rank, split)`` for every message."""
    return _split_messages(spark, source_dir, seed).select("msg_id", "shuffle_rank", "split")


def sms_class_examples(spark: SparkSession, source_dir: str, n: int = 5, seed: int = SEED) -> DataFrame:
    """The first ``n`` messages of each class in shuffle order."""
    ranked = _split_messages(spark, source_dir, seed)
    top = first_n_per_group(ranked, "spam", [F.col("shuffle_rank")], n, split_col="_hp")
    return top.select("spam", F.col("example_rank").cast("int"), "msg_id", "text")


def sms_class_prior(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Training class sizes, prior and token totals."""
    return nb.class_totals(_train(spark, source_dir, seed))


def sms_token_counts(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Bag of words per class over the training messages."""
    return nb.token_counts(_train(spark, source_dir, seed))


def sms_shared_vocabulary(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Words seen in both classes."""
    return nb.shared_vocabulary(nb.token_counts(_train(spark, source_dir, seed))).select("word")


def store_model(spark: SparkSession, model: nb.WordRateModel) -> nb.WordRateModel:
    """Store rates and class totals as ``spam_model_rates`` / ``spam_model_prior``."""
    store = TableStore.default(spark)
    rates = store.write(model.rates, "spam_model_rates")
    store.write(spark.createDataFrame([model.totals]), "spam_model_prior")
    return nb.WordRateModel(rates=rates, prior=model.prior, totals=model.totals)


def sms_fit_model(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Fit and store the model; returns ``(word, spam_prob, non_spam_prob)``."""
    return train_model(spark, source_dir, seed).rates


def sms_scoring_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(msg_id, position, token)`` for every scoring token of every message."""
    messages = load_sms_corpus(spark, source_dir)
    return messages.select("msg_id", F.posexplode(scoring_tokens(F.col("text")))
                           .alias("position", "token"))


def predict_test_frame(model: nb.WordRateModel, test: DataFrame) -> DataFrame:
    return nb.predict(model, test.withColumnRenamed("spam", "actual_spam"), "msg_id", keep=["actual_spam"]).select(
        "msg_id", "known_tokens", "spam_score", "non_spam_score", "predicted_spam", "actual_spam")


def sms_predict_test(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Scores and predictions for every test message."""
    train, test = _parts(spark, source_dir, seed)
    return predict_test_frame(store_model(spark, nb.fit(train)), test)


def sms_evaluate(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Hold-out confusion counts, recall and false-positive rate."""
    return nb.evaluate(sms_predict_test(spark, source_dir, seed))


def sms_explain_probes(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Per known word of each ad hoc probe message: rates, ratio and both scores."""
    model = train_model(spark, source_dir, seed)
    probes = read_table(spark, source_dir, "probe_messages").select(
        "probe_id", normalize_text(F.col("text")).alias("text"))
    return nb.explain(model, probes, "probe_id").orderBy("probe_id", F.col("token_position").asc_nulls_first())


def sms_score_inbox(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Score the unlabelled inbox (one row per inbox_id) and store it as ``sms_inbox_scores``."""
    model = train_model(spark, source_dir, seed)
    inbox = (read_table(spark, source_dir, "sms_inbox").dropDuplicates(["inbox_id"])
             .select("inbox_id", normalize_text(F.col("text")).alias("text")))
    scored = nb.predict(model, inbox, "inbox_id")
    return TableStore.default(spark).write(scored, "sms_inbox_scores")


def spam_filter_train_evaluate(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Whole job: clean, split, fit and store the model, score and store the
    test split, report sizes, prior, vocabulary size, recall and false-positive rate."""
    train, test = _parts(spark, source_dir, seed)
    model = store_model(spark, nb.fit(train))
    predictions = TableStore.default(spark).write(predict_test_frame(model, test), "spam_test_predictions")
    metrics = nb.evaluate(predictions).first()
    n_train, n_test = model.totals["n_train"], metrics["n_test"]
    row = (n_train + n_test, n_train, n_test, model.prior,
           model.rates.count(), metrics["recall"], metrics["false_positive_rate"])
    return spark.createDataFrame(
        [row], "n_rows bigint, n_train bigint, n_test bigint, prior double, vocabulary_size bigint, "
               "recall double, false_positive_rate double")


def spam_filter_cross_validate(spark: SparkSession, source_dir: str, folds: int = 5,
                               seed: int = SEED) -> DataFrame:
    """Hold-out counts, recall and false-positive rate of each fold, for a filter fitted
    on the other folds.

    The fold comes from a digest of the text, so repeated messages are never on both sides.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("text")))
    fold = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % folds
    return nb.cross_validate(load_sms_corpus(spark, source_dir).withColumn("fold", fold.cast("int")),
                             "msg_id", folds)
