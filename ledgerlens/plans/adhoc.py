"""Ad hoc access: previews, key lookups and user SQL over the payment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_table

PAYMENT_TABLES = ["app_users", "recipients", "login_events", "transfers"]


def transfers_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """A few raw transfer rows, in no particular order (reads only what it shows)."""
    return read_table(spark, source_dir, "transfers").limit(n)


def transaction_lookup(spark: SparkSession, source_dir: str,
                       transaction_id: str = "T000000000042") -> DataFrame:
    """One transaction's amount by id; the filter is pushed into the Parquet scan."""
    return (read_table(spark, source_dir, "transfers")
            .where(F.col("transaction_id") == F.lit(transaction_id))
            .select("transaction_id", "send_amount")
            .dropDuplicates(["transaction_id"]))


def register_payment_views(spark: SparkSession, source_dir: str,
                           typed: bool = True) -> list[str]:
    """Register the payment tables as temporary views for SQL.

    With ``typed`` the views are the load job's typed tables (``users``,
    ``recipients``, ``login_events``, ``transactions``); the raw tables are
    always available under their own names.
    """
    from ledgerlens.plans.ingest import type_login_events, type_recipients, type_transactions, type_users
    names = []
    raw = {n: read_table(spark, source_dir, n) for n in PAYMENT_TABLES}
    for n, df in raw.items():
        df.createOrReplaceTempView(n)
        names.append(n)
    if typed:
        typed_views = {"users": type_users(raw["app_users"]),
                       "recipients_typed": type_recipients(raw["recipients"]),
                       "login_events_typed": type_login_events(raw["login_events"]),
                       "transactions": type_transactions(raw["transfers"])}
        for n, df in typed_views.items():
            df.createOrReplaceTempView(n)
            names.append(n)
    return names


def run_sql(spark: SparkSession, statements: str) -> DataFrame:
    """Run ``;``-separated SQL statements in order and return the last result.

    The statements run as one SQL script (``BEGIN ... END``), so Spark's own
    parser splits them and the script returns its last result set.
    """
    body = statements.strip().rstrip(";").strip()
    if not body:
        raise ValueError("no SQL statement given")
    return spark.sql(f"BEGIN\n{body};\nEND")


# A report as a user would write it in SQL: how many transactions a sender made,
# and the most on one day.  Transactions without a time count as one day.
EXAMPLE_SQL = """
CREATE OR REPLACE TEMP VIEW sender_days AS
SELECT user_id, created_date, count(*) AS transactions
FROM transactions GROUP BY user_id, created_date;
SELECT user_id, max(transactions) AS max_transactions_a_day, sum(transactions) AS transactions
FROM sender_days GROUP BY user_id
"""


def run_user_sql(spark: SparkSession, source_dir: str, statements: str = EXAMPLE_SQL) -> DataFrame:
    """Register the payment tables as views and run the user's statements."""
    register_payment_views(spark, source_dir)
    return run_sql(spark, statements)
