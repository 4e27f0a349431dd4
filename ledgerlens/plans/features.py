"""Fraud signal and feature jobs over the raw payment tables.

Every job reads the raw tables of ``source_dir``, types them as the load does
(one row per transaction_id) and returns one row per transaction unless it is
a top-k report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.timeline import BUSY_ROWS, busy_keys
from ledgerlens.plans.ingest import (derive_transaction_columns, type_login_events, type_recipients,
                                     type_transactions, type_users)
from ledgerlens.plans.timelines import (context_flags as add_context_flags, last_login_mismatch,
                                        new_device_flags, recipient_age, recipient_history, recipient_timeline,
                                        residence_mismatch as add_residence_mismatch,
                                        sender_timeline)
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table

H1, H12, D30 = 3600, 43200, 30 * 86400


def transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed transactions, one row per id."""
    return type_transactions(read_table(spark, source_dir, "transfers"))


def transaction_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed transfer rows with exact copies kept (no shuffle).

    Good enough wherever copies cannot change a result: latest-login and
    first-payment carries, minima and maxima.
    """
    return derive_transaction_columns(read_table(spark, source_dir, "transfers"))


def logins(spark: SparkSession, source_dir: str) -> DataFrame:
    return type_login_events(read_table(spark, source_dir, "login_events"))


def users(spark: SparkSession, source_dir: str) -> DataFrame:
    return type_users(read_table(spark, source_dir, "app_users"))


def recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    return type_recipients(read_table(spark, source_dir, "recipients"))


# ---- the three coded signals -------------------------------------------------

def last_login_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transaction's latest login at or before it (backward as-of join) and
    whether the login's address country differs from the transaction's."""
    out = sender_timeline(transactions(spark, source_dir), logins(spark, source_dir),
                          last_login=True, base=transaction_rows(spark, source_dir))
    return last_login_mismatch(out).select(
        "transaction_id", "txn_ip_country", "last_login_ip_country", "last_login_ts",
        "ip_country_mismatch")


def earliest_login_checks(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` earliest transactions with their last-login country check.

    The transactions are picked first, so only their senders' logins are kept.
    At most ``k`` senders are broadcast.
    """
    first = transactions(spark, source_dir) \
        .orderBy(F.col("created_epoch").asc_nulls_last(), "transaction_id").limit(k)
    theirs = logins(spark, source_dir).join(F.broadcast(first.select("user_id")), "user_id", "left_semi")
    out = sender_timeline(first, theirs, last_login=True)
    return (last_login_mismatch(out)
            .orderBy(F.col("created_epoch").asc_nulls_last(), "transaction_id").limit(k)
            .select("transaction_id", "txn_ip_country", "last_login_ip_country",
                    "last_login_ts", "ip_country_mismatch"))


def velocity_prior_12h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sender's transaction count and amount in the prior 12 hours."""
    out = sender_timeline(transactions(spark, source_dir), velocity_windows=(H12,))
    return out.select("transaction_id", "user_id", "created_ts", "send_amount",
                      "txns_prior_12h", "amount_sent_prior_12h")


def top_velocity(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` transactions ending the biggest 12-hour bursts of a sender."""
    out = sender_timeline(transactions(spark, source_dir), velocity_windows=(H12,))
    return (out.orderBy(F.col("txns_prior_12h").desc(), F.col("created_epoch").asc_nulls_last(),
                        "transaction_id").limit(k)
            .select("transaction_id", "user_id", "created_ts", "send_amount",
                    "txns_prior_12h", "amount_sent_prior_12h"))


def failed_logins_prior_12h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sender's failed logins in the 12 hours before each transaction."""
    out = sender_timeline(transactions(spark, source_dir), logins(spark, source_dir),
                          failed_login_windows=(H12,))
    return out.select("transaction_id", "user_id", "created_ts", "send_amount",
                      "failed_logins_prior_12h")


def top_failed_logins(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` transactions preceded by the most failed logins, largest amounts first."""
    out = sender_timeline(transactions(spark, source_dir), logins(spark, source_dir),
                          failed_login_windows=(H12,))
    return (out.orderBy(F.col("failed_logins_prior_12h").desc(),
                        F.col("send_amount").desc_nulls_first(),
                        F.col("created_epoch").asc_nulls_last(), "transaction_id").limit(k)
            .select("transaction_id", "user_id", "created_ts", "send_amount",
                    "failed_logins_prior_12h"))


def point_in_time_signals_frame(txns: DataFrame, login_rows: DataFrame,
                                base: DataFrame | None = None) -> DataFrame:
    out = sender_timeline(txns, login_rows, velocity_windows=(H12,),
                          failed_login_windows=(H12,), last_login=True, base=base)
    return last_login_mismatch(out).select(
        "transaction_id", "user_id", "created_epoch", "send_amount", "txn_ip_country",
        "last_login_ip_country", "ip_country_mismatch", "txns_prior_12h",
        "amount_sent_prior_12h", "failed_logins_prior_12h")


def point_in_time_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three coded signals in one table, stored as ``point_in_time_signals``."""
    frame = point_in_time_signals_frame(transactions(spark, source_dir), logins(spark, source_dir),
                                        transaction_rows(spark, source_dir))
    return TableStore.default(spark).write(frame, "point_in_time_signals")


# ---- described features, one job each ----------------------------------------

def amount_vs_prior_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    out = sender_timeline(transactions(spark, source_dir), prior_average=True)
    return out.select("transaction_id", "user_id", "send_amount", "prior_avg_amount",
                      "amount_vs_prior_avg")


def velocity_prior_1h(spark: SparkSession, source_dir: str) -> DataFrame:
    out = sender_timeline(transactions(spark, source_dir), velocity_windows=(H1,))
    return out.select("transaction_id", "user_id", "txns_prior_1h", "amount_sent_prior_1h")


def new_device_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    out = new_device_flags(transactions(spark, source_dir), transaction_rows(spark, source_dir))
    return out.select("transaction_id", "user_id", "device_id", "is_new_device")


def failed_logins_prior_1h(spark: SparkSession, source_dir: str) -> DataFrame:
    out = sender_timeline(transactions(spark, source_dir), logins(spark, source_dir),
                          failed_login_windows=(H1,))
    return out.select("transaction_id", "user_id", "failed_logins_prior_1h")


def seconds_since_success_login(spark: SparkSession, source_dir: str) -> DataFrame:
    out = sender_timeline(transactions(spark, source_dir), logins(spark, source_dir),
                          success_login=True, base=transaction_rows(spark, source_dir))
    return out.select("transaction_id", "user_id", "seconds_since_success_login")


def residence_country_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    out = add_residence_mismatch(transactions(spark, source_dir), users(spark, source_dir))
    return out.select("transaction_id", "ip_country", "residence_country", "residence_mismatch")


def recipient_account_age(spark: SparkSession, source_dir: str) -> DataFrame:
    out = recipient_age(transactions(spark, source_dir), recipients(spark, source_dir))
    return out.select("transaction_id", "recipient_id", "recipient_age_seconds")


def recipient_txns_prior_30d(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    out = recipient_timeline(transactions(spark, source_dir), window_seconds=days * 86400,
                             distinct_senders=False)
    return out.select("transaction_id", "recipient_id",
                      F.col(f"recipient_txns_prior_{days}d").alias("recipient_txns_prior_30d"))


def recipient_distinct_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    out = recipient_timeline(transactions(spark, source_dir), window_seconds=None,
                             base=transaction_rows(spark, source_dir))  # copies never add a sender
    return out.select("transaction_id", "recipient_id", "recipient_distinct_senders")


def context_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    out = add_context_flags(transactions(spark, source_dir))
    return out.select("transaction_id", "created_hour", "is_night", "near_threshold", "is_failed")


def recipient_distinct_senders_approx(spark: SparkSession, source_dir: str,
                                      sketch_bits: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct senders per recipient over all time.

    Each recipient has a sketch of at most ``2**sketch_bits`` buckets, merged
    map-side, so a collecting account costs no more than any other.  Few senders
    are counted exactly; 12 bits keep estimates well inside 10% of the truth.
    """
    return approx_senders(transaction_rows(spark, source_dir), sketch_bits)


def approx_senders(txns: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Estimated distinct non-null senders of each recipient; copies change nothing."""
    sketch = F.hll_sketch_agg("user_id", sketch_bits)
    return txns.groupBy("recipient_id").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("approx_distinct_senders"))


# ---- feature groups and the whole table ----------------------------------------

AMOUNT_COLUMNS = ["amount_vs_prior_avg", "txns_prior_1h", "amount_sent_prior_1h",
                  "txns_prior_12h", "amount_sent_prior_12h"]
DEVICE_COLUMNS = ["is_new_device", "failed_logins_prior_1h", "failed_logins_prior_12h",
                  "seconds_since_success_login", "txn_ip_country", "last_login_ip_country",
                  "ip_country_mismatch", "residence_mismatch"]
RECIPIENT_COLUMNS = ["recipient_age_seconds", "recipient_txns_prior_30d",
                     "recipient_distinct_senders"]
FEATURE_TABLE_COLUMNS = [
    "transaction_id", "user_id", "recipient_id", "created_epoch", "created_hour", "send_amount",
    "txns_prior_1h", "amount_sent_prior_1h", "txns_prior_12h", "amount_sent_prior_12h",
    "amount_vs_prior_avg", "is_new_device", "failed_logins_prior_1h", "failed_logins_prior_12h",
    "seconds_since_success_login", "txn_ip_country", "last_login_ip_country",
    "ip_country_mismatch", "residence_mismatch", "recipient_age_seconds",
    "recipient_txns_prior_30d", "recipient_distinct_senders", "is_night", "near_threshold",
    "is_failed"]


def amount_behavior_frame(txns: DataFrame) -> DataFrame:
    return sender_timeline(txns, velocity_windows=(H1, H12), prior_average=True)


def device_login_frame(txns: DataFrame, login_rows: DataFrame, user_rows: DataFrame,
                       rows: DataFrame | None = None) -> DataFrame:
    out = sender_timeline(new_device_flags(txns, rows), login_rows,
                          failed_login_windows=(H1, H12), last_login=True, success_login=True,
                          base=rows if rows is not None else txns)
    return add_residence_mismatch(last_login_mismatch(out), user_rows)


def recipient_frame(txns: DataFrame, recipient_rows: DataFrame) -> DataFrame:
    return recipient_age(recipient_timeline(txns, window_seconds=D30), recipient_rows)


def sender_frame(rows: DataFrame, login_rows: DataFrame, user_rows: DataFrame,
                 busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Each transaction with all features but those of the recipient; needs the whole history
    of their senders only.  ``rows`` may hold exact copies.

    A task takes all rows of a sender, so they are shuffled once.  Only senders with more
    than ``busy_rows`` are spread over tasks by time.
    """
    wanted = dict(velocity_windows=(H1, H12), failed_login_windows=(H1, H12), prior_average=True,
                  last_login=True, success_login=True)
    login_rows = login_rows.where(F.col("user_id").isNotNull()) \
        .withColumn("login_ts", F.lit(None).cast("string"))  # no feature needs the text
    busy, n = busy_keys(rows.select("user_id").union(login_rows.select("user_id")), "user_id", busy_rows)
    is_busy = F.xxhash64("user_id").isin(busy)
    out = sender_timeline(rows.where(~is_busy), login_rows.where(~is_busy), whole=n, **wanted)
    out = add_residence_mismatch(last_login_mismatch(out), user_rows)
    if busy:
        txns = rows.where(is_busy).dropDuplicates(["transaction_id"])
        theirs = sender_timeline(new_device_flags(txns, rows.where(is_busy)), login_rows.where(is_busy), **wanted)
        out = out.unionByName(add_residence_mismatch(last_login_mismatch(theirs), user_rows))
    return add_context_flags(out)


def feature_table_frame(txns: DataFrame, login_rows: DataFrame, user_rows: DataFrame,
                        recipient_rows: DataFrame, rows: DataFrame | None = None,
                        busy_rows: int = BUSY_ROWS) -> DataFrame:
    """All features: the transactions go once to their senders' and once to their
    recipients' time lines.

    ``rows`` (default ``txns``) are the same transactions, exact copies allowed.  They need
    no shuffle to drop copies first, so they are read if given.
    """
    rows = txns if rows is None else rows
    out = sender_frame(rows, login_rows, user_rows, busy_rows)
    return recipient_history(out, recipient_rows, window_seconds=D30, base=rows, busy_rows=busy_rows) \
        .select(FEATURE_TABLE_COLUMNS)


def amount_behavior_features(spark: SparkSession, source_dir: str) -> DataFrame:
    out = amount_behavior_frame(transactions(spark, source_dir))
    return out.select("transaction_id", "user_id", "send_amount", *AMOUNT_COLUMNS)


def device_login_features(spark: SparkSession, source_dir: str) -> DataFrame:
    out = device_login_frame(transactions(spark, source_dir), logins(spark, source_dir),
                             users(spark, source_dir), transaction_rows(spark, source_dir))
    return out.select("transaction_id", "user_id", *DEVICE_COLUMNS)


def recipient_features(spark: SparkSession, source_dir: str) -> DataFrame:
    out = recipient_frame(transactions(spark, source_dir), recipients(spark, source_dir))
    return out.select("transaction_id", "recipient_id", *RECIPIENT_COLUMNS)


def fraud_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the point-in-time feature table (``fraud_features``)."""
    frame = feature_table_frame(transactions(spark, source_dir), logins(spark, source_dir),
                                users(spark, source_dir), recipients(spark, source_dir),
                                transaction_rows(spark, source_dir))
    return TableStore.default(spark).write(frame, "fraud_features")


def sender_risk_frame(feature_rows: DataFrame) -> DataFrame:
    """Per-sender rollup of the feature table, for analysts triaging accounts.

    One row per user_id (null is a group of its own): transaction count, total
    amount sent (no currency conversion), the largest 12-hour velocity and
    12-hour failed-login count seen before any of the sender's transactions,
    and how many transactions came from a new device, from an address country
    other than the last login's or the residence, or at night.  A
    partial aggregate per task keeps a busy sender cheap.
    """
    money = F.col("send_amount").cast("decimal(38,10)")
    return feature_rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(money).cast("double").alias("amount_sent"),
        F.max("txns_prior_12h").alias("max_txns_prior_12h"),
        F.max("failed_logins_prior_12h").alias("max_failed_logins_prior_12h"),
        F.count_if(F.col("is_new_device")).alias("new_device_txns"),
        F.count_if(F.col("ip_country_mismatch")).alias("login_country_mismatches"),
        F.count_if(F.col("residence_mismatch")).alias("residence_mismatches"),
        F.count_if(F.col("is_night")).alias("night_txns"))


def sender_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-sender risk rollup over the sender's point-in-time features."""
    txns = new_device_flags(transactions(spark, source_dir), transaction_rows(spark, source_dir))
    out = sender_timeline(txns, logins(spark, source_dir), velocity_windows=(H12,), failed_login_windows=(H12,),
                          last_login=True, base=transaction_rows(spark, source_dir))
    out = add_residence_mismatch(last_login_mismatch(out), users(spark, source_dir))
    return sender_risk_frame(add_context_flags(out))


def daily_label_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investigation outcomes per transaction day and send currency.

    For each (created_date, send_currency): transactions, labelled ones
    (known outcome), frauds and the fraud share among the labelled (null when
    none is labelled).  Label rows are de-duplicated by transaction_id (copies
    are identical) and labels of unknown transactions are ignored.
    """
    txns = transactions(spark, source_dir)
    labels = (read_table(spark, source_dir, "fraud_labels")
              .where(F.col("is_fraud").isNotNull())
              .dropDuplicates(["transaction_id"])
              .select("transaction_id", "is_fraud"))
    joined = txns.select("transaction_id", "created_date", "send_currency") \
        .join(labels, "transaction_id", "left")
    out = joined.groupBy("created_date", "send_currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("is_fraud").alias("labelled"),
        F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    return out.withColumn("fraud_share",
                          F.when(F.col("labelled") > 0, F.col("frauds") / F.col("labelled")))


# ---- amounts in one currency -----------------------------------------------------

def rates_by_day(rates: DataFrame, until) -> DataFrame:
    """``currency``, ``day`` and ``rate``: each rate holds until the day before the
    currency's next one, the last until ``until``."""
    known = rates.where(F.col("rate_to_gbp").isNotNull()).select(
        F.upper(F.trim("currency")).alias("currency"), F.to_date("rate_date").alias("first"),
        F.col("rate_to_gbp").alias("rate")).distinct()
    following = F.lead("first").over(Window.partitionBy("currency").orderBy("first"))
    last = F.greatest("first", F.coalesce(F.date_sub(following, 1), F.lit(until)))
    return known.withColumn("last", last).select(
        "currency", F.explode(F.sequence("first", "last")).alias("day"), "rate")


def velocity_by_currency_12h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transaction's amount in GBP, and the GBP its sender sent in the 12 hours before.

    The rate is the latest known one on or before the transaction's day.
    """
    txns = transactions(spark, source_dir).withColumn("_day", F.to_date("created_date"))
    until = transaction_rows(spark, source_dir).agg(F.max(F.to_date("created_date"))).first()[0]
    rates = rates_by_day(read_table(spark, source_dir, "fx_rates"), until).withColumnRenamed("day", "_day")
    rated = txns.withColumn("currency", F.upper(F.trim("send_currency"))).join(rates, ["currency", "_day"], "left")
    rated = rated.withColumn("_sent", F.col("send_amount")) \
        .withColumn("send_amount", F.col("send_amount") * F.col("rate"))
    out = sender_timeline(rated, velocity_windows=(H12,))
    return out.select("transaction_id", "user_id", "created_ts", F.col("_sent").alias("send_amount"), "send_currency",
                      F.col("send_amount").alias("send_amount_gbp"),
                      F.col("amount_sent_prior_12h").alias("amount_sent_gbp_prior_12h"))
