"""Transactions against their sender and recipient: enrichment and reference checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.time import epoch_seconds, parse_ts
from ledgerlens.plans.ingest import distinct_transactions
from ledgerlens.sources.tables import read_table

USER_ATTRIBUTES = [c for c in schemas.APP_USERS.fieldNames() if c != "user_id"]


def enrich(txns: DataFrame, users: DataFrame, recipients: DataFrame) -> DataFrame:
    """Each transaction with its sender's and recipient's attributes (inner joins).

    The recipient's ``created_ts`` and ``payout_method`` are renamed
    ``recipient_created_ts`` and ``recipient_payout_method``.
    """
    u = users.withColumnRenamed("user_id", "_u")
    r = (recipients.withColumnRenamed("recipient_id", "_r")
         .withColumnRenamed("created_ts", "recipient_created_ts")
         .withColumnRenamed("payout_method", "recipient_payout_method"))
    joined = (txns.join(u, txns["user_id"] == u["_u"])
              .join(r, F.col("recipient_id") == r["_r"]))
    return joined.select(
        *schemas.TRANSFERS.fieldNames(), *USER_ATTRIBUTES,
        "recipient_created_ts", "receive_country", "recipient_payout_method", "account_masked")


def orphans(txns: DataFrame, users: DataFrame, recipients: DataFrame) -> DataFrame:
    """Transactions whose sender or recipient does not exist, with which one is missing."""
    u = users.select(F.col("user_id").alias("_u")).where(F.col("_u").isNotNull()).distinct()
    r = (recipients.select(F.col("recipient_id").alias("_r"))
         .where(F.col("_r").isNotNull()).distinct())
    flagged = (txns.join(u, txns["user_id"] == u["_u"], "left")
               .join(r, F.col("recipient_id") == r["_r"], "left")
               .select("transaction_id", "user_id", "recipient_id",
                       F.col("_u").isNull().alias("missing_user"),
                       F.col("_r").isNull().alias("missing_recipient")))
    return flagged.where(F.col("missing_user") | F.col("missing_recipient"))


def before_recipient(txns: DataFrame, recipients: DataFrame) -> DataFrame:
    """Transactions created strictly before their recipient account (timestamps
    compared with fractions); ``age_seconds`` is the (negative) epoch difference."""
    r = recipients.select(F.col("recipient_id").alias("_r"),
                          F.col("created_ts").alias("recipient_created_ts"),
                          parse_ts("created_ts").alias("_r_ts"))
    t = txns.select("transaction_id", "recipient_id", "created_ts",
                    parse_ts("created_ts").alias("_t_ts"))
    joined = t.join(r, t["recipient_id"] == r["_r"]).where(F.col("_t_ts") < F.col("_r_ts"))
    return joined.select("transaction_id", "recipient_id", "created_ts", "recipient_created_ts",
                         (epoch_seconds(F.col("_t_ts")) - epoch_seconds(F.col("_r_ts")))
                         .alias("age_seconds"))


def _inputs(spark: SparkSession, source_dir: str):
    return (distinct_transactions(read_table(spark, source_dir, "transfers")),
            read_table(spark, source_dir, "app_users"),
            read_table(spark, source_dir, "recipients"))


def enriched_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    txns, users, recipients = _inputs(spark, source_dir)
    return enrich(txns, users, recipients)


def orphan_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    txns, users, recipients = _inputs(spark, source_dir)
    return orphans(txns, users, recipients)


def transactions_before_recipient(spark: SparkSession, source_dir: str) -> DataFrame:
    txns, _, recipients = _inputs(spark, source_dir)
    return before_recipient(txns, recipients)
