"""Audit job: profile and validate the raw payment tables before building features.

Counts cover the stored rows as they are (repeated rows included).  Each check
returns a fixed set of rows, so reports of different days line up.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import parse_ts
from ledgerlens.operators import quality as q
from ledgerlens.sources.tables import read_table

PAYMENT_TABLES = ["app_users", "recipients", "login_events", "transfers"]

# Columns that should always be filled, per table.
REQUIRED_COLUMNS = {
    "app_users": ["user_id", "signup_ts", "residence_country", "kyc_level"],
    "recipients": ["recipient_id", "created_ts", "receive_country"],
    "login_events": ["user_id", "login_ts", "device_id", "ip_address"],
    "transfers": ["transaction_id", "user_id", "recipient_id", "send_amount", "fx_rate", "status"],
}

# Categorical columns whose value frequencies are profiled, per table.
CATEGORY_COLUMNS = {
    "app_users": ["kyc_level", "signup_channel"],
    "recipients": ["payout_method"],
    "login_events": ["os", "auth_method", "login_success"],
    "transfers": ["status", "decline_reason", "payment_method", "payout_method",
                  "send_currency", "receive_currency"],
}

KEYS = {"app_users": "user_id", "recipients": "recipient_id", "transfers": "transaction_id"}


def _tables(spark: SparkSession, source_dir: str, names=PAYMENT_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def duplicate_keys_frame(t: dict[str, DataFrame]) -> DataFrame:
    return q.union_all([q.duplicate_keys(t[n], k, f"{n}.{k}") for n, k in KEYS.items()])


def category_profiles_frame(t: dict[str, DataFrame]) -> DataFrame:
    return q.union_all([q.value_counts(t[n], n, cols) for n, cols in CATEGORY_COLUMNS.items()])


def row_rules(table: str, as_of_year: int | None = None) -> dict[tuple[str, str], Column]:
    """The conditions that a row of ``table`` is tested for by itself, by (family, check)."""
    year = as_of_year or _dt.date.today().year
    rules = {("table_row_counts", table): F.lit(True)}
    rules |= {("null_counts", f"{table}.{c}"): F.col(c).isNull() for c in REQUIRED_COLUMNS[table]}
    if table == "app_users":
        birth = F.col("birth_year")
        rules |= {
            ("range_rule_counts", "birth_year out of plausible range"): (birth < 1930) | (birth > year - 13),
            ("time_order_counts", "kyc_verified_ts before signup_ts"):
                parse_ts("kyc_verified_ts", strict=False) < parse_ts("signup_ts", strict=False),
        }
    if table == "transfers":
        status, reason = F.col("status"), F.col("decline_reason")
        rules |= {
            ("range_rule_counts", "send_amount <= 0"): F.col("send_amount") <= 0,
            ("range_rule_counts", "receive_amount <= 0"): F.col("receive_amount") <= 0,
            ("range_rule_counts", "fx_rate <= 0"): F.col("fx_rate") <= 0,
            ("range_rule_counts", "fee_amount < 0"): F.col("fee_amount") < 0,
            ("status_consistency_counts", "completed txn with decline_reason set"):
                (status == "completed") & reason.isNotNull(),
            ("status_consistency_counts", "failed txn with no decline_reason"):
                (status == "failed") & reason.isNull(),
        }
    return rules


def row_rules_frame(t: dict[str, DataFrame], families: set[str] | None = None,
                    as_of_year: int | None = None) -> DataFrame:
    """``(family, check, count)`` of all row rules, or those of ``families``: one
    aggregate for each table."""
    parts = []
    for name in PAYMENT_TABLES:
        rules = {k: v for k, v in row_rules(name, as_of_year).items() if not families or k[0] in families}
        if rules:
            parts.append(q.rule_counts(t[name], rules))
    return q.union_all(parts)


# References between tables: child, key, parent, and the rule that the child's
# time must not be before the parent's (time column and name), if there is one.
REFERENCES = [
    ("transfers", "user_id", "app_users", ("signup_ts", "transaction before user signup")),
    ("transfers", "recipient_id", "recipients", ("created_ts", "transaction before recipient created")),
    ("login_events", "user_id", "app_users", None),
]


def references_frame(t: dict[str, DataFrame], families: set[str] | None = None) -> DataFrame:
    """``(family, check, count)``: rows without a parent row, and rows older than their
    parent, from one join for each reference.

    A null key has no parent.  A time that does not parse is in no order; the load
    refuses such rows and says which.
    """
    parts = []
    for child, key, parent, order in REFERENCES:
        rules = {("orphan_counts", f"{child}.{key} not in {parent}"): F.col("_key").isNull()}
        rows, parents = t[child].select(key), t[parent].select(F.col(key).alias("_key"))
        if order:
            since, check = order
            rules["time_order_counts", check] = F.col("_at") < F.col("_since")
            rows = t[child].select(key, parse_ts("created_ts", strict=False).alias("_at"))
            parents = t[parent].select(F.col(key).alias("_key"), parse_ts(since, strict=False).alias("_since"))
        rules = {k: v for k, v in rules.items() if not families or k[0] in families}
        if rules:
            parts.append(q.rule_counts(rows.join(parents, rows[key] == parents["_key"], "left"), rules))
    return q.union_all(parts)


def join_cardinality_frame(t: dict[str, DataFrame]) -> DataFrame:
    """Rows of transfers, and rows of their inner join to both parents.

    Parents are reduced to (key, rows) first, so the join never multiplies
    rows; a transfer contributes the product of its parents' row counts.
    """
    u = t["app_users"].groupBy(F.col("user_id").alias("_u")).agg(F.count(F.lit(1)).alias("_nu"))
    r = t["recipients"].groupBy(F.col("recipient_id").alias("_r")).agg(F.count(F.lit(1)).alias("_nr"))
    tr = t["transfers"].select("user_id", "recipient_id")
    joined = (tr.join(u, tr["user_id"] == u["_u"], "left")
              .join(r, F.col("recipient_id") == r["_r"], "left"))
    return (joined.agg(F.count(F.lit(1)).alias("transfer_rows"),
                       F.coalesce(F.sum(F.col("_nu") * F.col("_nr")), F.lit(0)).cast("long")
                       .alias("joined_rows"))
            .withColumn("preserved", F.col("transfer_rows") == F.col("joined_rows")))


# ---- jobs ---------------------------------------------------------------------

def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_rules_frame(_tables(spark, source_dir), {"table_row_counts"}).select(
        F.col("check").alias("table_name"), F.col("count").alias("row_count"))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_keys_frame(_tables(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    table = F.split("check", "[.]")
    return row_rules_frame(_tables(spark, source_dir), {"null_counts"}).select(
        table[0].alias("table_name"), table[1].alias("column_name"), F.col("count").alias("null_count"))


def orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return references_frame(_tables(spark, source_dir), {"orphan_counts"}).select(
        "check", F.col("count").alias("orphan_count"))


def category_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_profiles_frame(_tables(spark, source_dir)).orderBy(
        "column_name", F.col("count").desc(), F.col("value").asc_nulls_first())


def range_rule_counts(spark: SparkSession, source_dir: str, as_of_year: int | None = None) -> DataFrame:
    return row_rules_frame(_tables(spark, source_dir), {"range_rule_counts"}, as_of_year).select("check", "count")


def time_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t, family = _tables(spark, source_dir), {"time_order_counts"}
    return row_rules_frame(t, family).union(references_frame(t, family)).select("check", "count")


def status_consistency_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_rules_frame(_tables(spark, source_dir), {"status_consistency_counts"}).select("check", "count")


def join_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_cardinality_frame(_tables(spark, source_dir))


def audit_payments(spark: SparkSession, source_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Every audit in one ``(family, check, value, count)`` report.

    Each table is read once for all rules on single rows, once for its keys, once
    for its categories and once for each parent it refers to.
    """
    t = _tables(spark, source_dir)
    rules = row_rules_frame(t, as_of_year=as_of_year).union(references_frame(t)) \
        .select("family", "check", F.lit(None).cast("string").alias("value"), "count")
    keys = duplicate_keys_frame(t).select(F.lit("duplicate_keys").alias("family"), "check",
                                          F.col("key").alias("value"), "count")
    profiles = category_profiles_frame(t).select(F.lit("category_profiles").alias("family"),
                                                 F.col("column_name").alias("check"), "value", "count")
    return q.union_all([rules, keys, profiles])
