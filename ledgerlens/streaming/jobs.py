"""Streaming jobs over the payment and message tables."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.text import normalize_text
from ledgerlens.operators import naive_bayes as nb
from ledgerlens.plans import features as fx
from ledgerlens.plans.ingest import (derive_transaction_columns, merge_transactions_batch,
                                     read_transactions_table, transactions_schema,
                                     type_login_events, type_recipients, type_users)
from ledgerlens.plans.timelines import recipient_history
from ledgerlens.session import hadoop_path, store_root
from ledgerlens.sources.store import merge_by_key, read_merged
from ledgerlens.sources.tables import read_table


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` landing in ``folder`` (``<name>.parquet``
    files, or files below a ``<name>.parquet`` folder), with its raw schema."""
    reader = spark.readStream.schema(schemas.RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    files, full = hadoop_path(spark, path)
    if files.exists(full) and files.getFileStatus(full).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_home(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder of one streaming job's table(s) and progress for one landing folder."""
    full = hadoop_path(spark, source_dir)[1].toString()
    tag = hashlib.sha1(full.encode()).hexdigest()[:12]
    return f"{store_root(spark)}/streams/{job}-{tag}"


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# ---- logins: append-only -----------------------------------------------------

def start_login_ingest(spark: SparkSession, source_dir: str, table_path: str,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Type each login row and append it to the table at ``table_path``.

    The file sink commits each micro-batch exactly once against the
    checkpoint, so a restart neither loses nor repeats a row.
    """
    typed = type_login_events(table_stream(spark, source_dir, "login_events", max_files_per_trigger))
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return _run(writer, available_now)


def stream_login_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    home = stream_home(spark, "login-ingest", source_dir)
    start_login_ingest(spark, source_dir, f"{home}/login_events", f"{home}/checkpoint")
    return spark.read.parquet(f"{home}/login_events").select(schemas.LOGIN_COLUMNS)


# ---- transfers: merged by transaction_id --------------------------------------

def start_transfer_ingest(spark: SparkSession, source_dir: str, table_path: str,
                          checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Type each micro-batch of transfers and upsert it by transaction_id.

    The merge is idempotent, so a micro-batch replayed after a failure, a late
    row or a re-sent copy never stores a transaction twice.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_transactions_batch(batch.sparkSession, batch, table_path)
    writer = (table_stream(spark, source_dir, "transfers", max_files_per_trigger).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def stream_transfer_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    home = stream_home(spark, "transfer-ingest", source_dir)
    start_transfer_ingest(spark, source_dir, f"{home}/transactions", f"{home}/checkpoint")
    return read_transactions_table(spark, f"{home}/transactions")


# ---- inbox scoring -------------------------------------------------------------

SCORE_COLUMNS = ["inbox_id", "known_tokens", "spam_score", "non_spam_score", "predicted_spam"]


def start_inbox_scoring(spark: SparkSession, source_dir: str, model: nb.WordRateModel,
                        table_path: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Score each micro-batch of the inbox with ``model`` and upsert by inbox_id,
    so each message is stored once."""
    def score(batch: DataFrame, batch_id: int) -> None:
        msgs = (batch.dropDuplicates(["inbox_id"])
                .select("inbox_id", normalize_text(F.col("text")).alias("text")))
        merge_by_key(nb.predict(model, msgs, "inbox_id").select(SCORE_COLUMNS), table_path, "inbox_id")
    writer = (table_stream(spark, source_dir, "sms_inbox", max_files_per_trigger).writeStream
              .foreachBatch(score).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def stream_sms_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerlens.plans import spam
    model = spam.train_model(spark, source_dir)
    home = stream_home(spark, "sms-scoring", source_dir)
    start_inbox_scoring(spark, source_dir, model, f"{home}/scores", f"{home}/checkpoint")
    return read_merged(spark, f"{home}/scores", "inbox_id").select(SCORE_COLUMNS)


# ---- fraud features kept up to date ----------------------------------------------

SENDER_SIDE = [c for c in fx.FEATURE_TABLE_COLUMNS if c not in fx.RECIPIENT_COLUMNS]
# Stored logins are kept in so many parts by sender, so a refresh opens only those it needs.
LOGIN_PARTS = 64


def login_part(user_id: str) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(LOGIN_PARTS)).cast("int")


class FeatureUpkeep:
    """Keeps a stored feature table current while transfers and logins arrive.

    The table has two sides, merged by transaction id and joined when read: what
    depends on the sender and what depends on the recipient.  A batch of transfers
    refreshes the sender side of its senders' and the recipient side of its
    recipients' transactions, a batch of logins only the former.  Rows change from
    the earliest new time of a key on (a late row changes all later to-date values).
    So another sender's history is never read because both paid one recipient.
    """

    def __init__(self, spark: SparkSession, source_dir: str, home: str):
        self.spark = spark
        self.txn_path = f"{home}/transactions"
        self.login_path = f"{home}/login_events"
        self.sender_path = f"{home}/sender_features"
        self.recipient_path = f"{home}/recipient_features"
        self.users = type_users(read_table(spark, source_dir, "app_users"))
        self.recipients = type_recipients(read_table(spark, source_dir, "recipients"))

    def _history(self, batch: DataFrame, key: str, time: str, first: bool = False) -> DataFrame | None:
        """Stored transactions of the keys in ``batch``, with the key's earliest new time as
        ``_mark``.  They may hold exact copies.  The first batch is all there is."""
        try:
            txns = read_merged(self.spark, self.txn_path, None, transactions_schema(self.spark))
        except AnalysisException:
            return None
        if first:
            return txns.withColumn("_mark", F.lit(None).cast("long"))
        marks = batch.groupBy(F.col(key).alias("_key")).agg(F.min(time).alias("_mark"))
        return txns.join(marks, txns[key].eqNullSafe(marks["_key"])).drop("_key")

    def logins_of(self, users: DataFrame | None) -> DataFrame:
        """Stored logins of some senders, or of all.  Parts that hold none of them are not opened."""
        try:
            stored = self.spark.read.parquet(self.login_path)
        except AnalysisException:
            return type_login_events(self.spark.createDataFrame([], schemas.LOGIN_EVENTS))
        if users is None:
            return stored.select(schemas.LOGIN_COLUMNS)
        parts = [r[0] for r in users.select(login_part("user_id")).distinct().collect()]
        return stored.where(F.col("part").isin(parts)).select(schemas.LOGIN_COLUMNS) \
            .join(users.select("user_id"), "user_id", "left_semi").select(schemas.LOGIN_COLUMNS)

    def _store(self, rows: DataFrame, columns: list[str], path: str) -> None:
        """Store the rows that the batch may have changed: those from their key's mark on."""
        t = F.col("created_epoch")
        changed = rows.where(t.isNull() | F.col("_mark").isNull() | (t >= F.col("_mark")))
        merge_by_key(changed.select(columns), path, "transaction_id", unique=True)

    def _refresh_senders(self, batch: DataFrame, time: str, first: bool = False) -> None:
        if txns := self._history(batch, "user_id", time, first):
            rows = fx.sender_frame(txns, self.logins_of(None if first else batch), self.users)
            self._store(rows, SENDER_SIDE, self.sender_path)

    def on_transfers(self, batch: DataFrame, batch_id: int) -> None:
        typed, first = derive_transaction_columns(batch), batch_id == 0
        merge_by_key(typed, self.txn_path, "transaction_id", unique=True)
        self._refresh_senders(typed, "created_epoch", first)
        rows = recipient_history(self._history(typed, "recipient_id", "created_epoch", first), self.recipients)
        self._store(rows, ["transaction_id", *fx.RECIPIENT_COLUMNS], self.recipient_path)

    def on_logins(self, batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch owns one folder, so a replayed batch replaces its
        # own rows instead of adding them twice (logins carry no key).
        typed = type_login_events(batch)
        typed.withColumn("part", login_part("user_id")).write.mode("overwrite").partitionBy("part") \
            .parquet(f"{self.login_path}/batch={batch_id}")
        self._refresh_senders(typed.where(F.col("user_id").isNotNull()), "login_epoch")

    def features(self) -> DataFrame:
        sides = [read_merged(self.spark, path, "transaction_id") for path in (self.sender_path, self.recipient_path)]
        return sides[0].join(sides[1], "transaction_id").select(fx.FEATURE_TABLE_COLUMNS)


def stream_fraud_features(spark: SparkSession, source_dir: str, home: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the login and transfer streams to the end, keeping the stored
    feature table current after every micro-batch; returns the table.

    Logins go first, so new transfers find them and get their features once.
    """
    home = home or stream_home(spark, "fraud-features", source_dir)
    upkeep = FeatureUpkeep(spark, source_dir, home)
    _run(table_stream(spark, source_dir, "login_events", max_files_per_trigger).writeStream
         .foreachBatch(upkeep.on_logins).option("checkpointLocation", f"{home}/ck-logins"))
    _run(table_stream(spark, source_dir, "transfers", max_files_per_trigger).writeStream
         .foreachBatch(upkeep.on_transfers).option("checkpointLocation", f"{home}/ck-transfers"))
    return upkeep.features()
