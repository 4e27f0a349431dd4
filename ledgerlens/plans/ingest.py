"""Load: type the raw payment exports, derive time and country columns, store.

The typed tables carry whole epoch seconds next to the original text, so all
later windows and intervals work on longs, and ``ip_country`` next to the
address.  Text that does not parse as a timestamp fails the load before any
stored table is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.predicates import ip_country
from ledgerlens.functions.time import event_date, event_hour, epoch_seconds, parse_ts
from ledgerlens.session import pinned
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table

# Timestamp text columns of each raw table, checked before a load replaces anything.
TIMESTAMP_COLUMNS = {
    "app_users": ["signup_ts", "kyc_verified_ts"],
    "recipients": ["created_ts"],
    "login_events": ["login_ts"],
    "transfers": ["created_ts"],
}


def type_users(app_users: DataFrame) -> DataFrame:
    """Raw senders plus ``signup_epoch``, values unchanged."""
    return (app_users.withColumn("signup_epoch", epoch_seconds(parse_ts("signup_ts")))
            .select(schemas.USERS_COLUMNS))


def type_recipients(recipients: DataFrame) -> DataFrame:
    """Raw recipients plus ``created_epoch``."""
    return (recipients.withColumn("created_epoch", epoch_seconds(parse_ts("created_ts")))
            .select(schemas.RECIPIENTS_COLUMNS))


def type_login_events(login_events: DataFrame) -> DataFrame:
    """Every login row (repeats kept) plus ``login_epoch`` and ``ip_country``."""
    return (login_events
            .withColumn("login_epoch", epoch_seconds(parse_ts("login_ts")))
            .withColumn("ip_country", ip_country("ip_address"))
            .select(schemas.LOGIN_COLUMNS))


def derive_transaction_columns(transfers: DataFrame) -> DataFrame:
    """Add epoch, date, hour and address country to raw transfer rows."""
    ts = parse_ts("created_ts")
    return (transfers
            .withColumn("_ts", ts)
            .withColumn("created_epoch", epoch_seconds(F.col("_ts")))
            .withColumn("created_date", event_date(F.col("_ts")))
            .withColumn("created_hour", event_hour(F.col("_ts")))
            .withColumn("ip_country", ip_country("ip_address"))
            .drop("_ts")
            .select(schemas.TRANSACTION_COLUMNS))


def distinct_transactions(transfers: DataFrame) -> DataFrame:
    """One row per transaction_id.  Rows repeating an id are exact copies, so
    any one represents it; the map-side aggregate drops copies before the shuffle."""
    return transfers.dropDuplicates(["transaction_id"])


def type_transactions(transfers: DataFrame) -> DataFrame:
    """One typed row per transaction_id."""
    return derive_transaction_columns(distinct_transactions(transfers))


TYPERS = {
    "users": ("app_users", type_users),
    "recipients": ("recipients", type_recipients),
    "login_events": ("login_events", type_login_events),
    "transactions": ("transfers", type_transactions),
}


def unparseable_timestamps(df: DataFrame, columns: list[str]) -> int:
    """Number of non-null timestamp texts that do not parse (one pass)."""
    bad = [F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("timestamp_ntz").isNull()).alias(c)
           for c in columns]
    row = df.agg(*bad).first()
    return sum(row[c] for c in columns)


def check_timestamps(raw: dict[str, DataFrame]) -> None:
    """Fail when any raw table holds timestamp text that does not parse."""
    for name, df in raw.items():
        n = unparseable_timestamps(df, TIMESTAMP_COLUMNS[name])
        if n:
            raise ValueError(f"{name}: {n} timestamp values do not parse; nothing was replaced")


def load_tables(spark: SparkSession, source_dir: str, names: list[str],
                store: TableStore | None = None) -> dict[str, DataFrame]:
    """Type and store the given typed tables; all switch to their new contents together."""
    store = store or TableStore.default(spark)
    raw = {TYPERS[n][0]: read_table(spark, source_dir, TYPERS[n][0]) for n in names}
    check_timestamps(raw)
    return store.write_all({name: TYPERS[name][1](raw[TYPERS[name][0]]) for name in names})


def load_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the typed ``users`` table; returns it as stored."""
    return load_tables(spark, source_dir, ["users"])["users"]


def load_recipients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the typed ``recipients`` table; returns it as stored."""
    return load_tables(spark, source_dir, ["recipients"])["recipients"]


def load_login_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the typed ``login_events`` table; returns it as stored."""
    return load_tables(spark, source_dir, ["login_events"])["login_events"]


def load_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the typed ``transactions`` table (one row per id); returns it as stored.

    Also checks that the stored table holds each transaction_id once.
    """
    stored = load_tables(spark, source_dir, ["transactions"])["transactions"]
    repeated = stored.groupBy("transaction_id").count().where("count > 1").limit(1).count()
    if repeated:
        raise ValueError("stored transactions repeat a transaction_id")
    return stored


def check_transactions(transfers: DataFrame, app_users: DataFrame, recipients: DataFrame) -> DataFrame:
    """Raw transfers, one row per transaction_id, with ``reasons``: the names of the rules
    that the row breaks, sorted.

    The rules are those that the audit counts, and that ``created_ts`` names a time.  Being
    older than the recipient's account is common and breaks none.
    """
    from ledgerlens.plans.audit import row_rules
    rules = {}
    for (family, check), broken in row_rules("transfers").items():
        if family == "null_counts":
            rules[f"null {check.partition('.')[2]}"] = broken
        elif family != "table_row_counts":
            rules[check] = broken
    at = parse_ts("created_ts", strict=False)
    rules |= {"created_ts unreadable": F.col("created_ts").isNotNull() & at.isNull(),
              "transfers.user_id not in app_users": F.col("_user").isNull(),
              "transfers.recipient_id not in recipients": F.col("_recipient").isNull(),
              "transaction before user signup": at < F.col("_signup")}
    users = app_users.groupBy(F.col("user_id").alias("_user")).agg(F.max(parse_ts("signup_ts", strict=False)).alias("_signup"))
    known = recipients.select(F.col("recipient_id").alias("_recipient")).distinct()
    rows = distinct_transactions(transfers)
    return (rows.join(users, rows["user_id"] == users["_user"], "left")
            .join(known, rows["recipient_id"] == known["_recipient"], "left")
            .withColumn("reasons", F.array_sort(F.array_compact(F.array(*[F.when(broken, name) for name, broken in rules.items()]))))
            .select(*transfers.columns, "reasons"))


def quarantine_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store clean transfers in the typed ``transactions`` table and the others, raw, with
    their reasons, in ``quarantined_transfers``.

    Returns ``transaction_id``, ``quarantined`` and ``reasons`` of every transaction.  Both
    tables switch to their new contents together, and no row can fail the load.
    """
    tested = pinned(check_transactions(*[read_table(spark, source_dir, t) for t in ("transfers", "app_users", "recipients")]))
    broken = F.size("reasons") > 0
    TableStore.default(spark).write_all({
        "transactions": derive_transaction_columns(tested.where(~broken)),
        "quarantined_transfers": tested.where(broken)})
    return tested.select("transaction_id", broken.alias("quarantined"), "reasons")


def load_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole load: type and store users, recipients, login_events, transactions.

    Returns ``(table_name, row_count)`` of the stored tables.  A rerun replaces
    the same four tables, so a stopped run is simply started again.
    """
    names = ["users", "recipients", "login_events", "transactions"]
    stored = load_tables(spark, source_dir, names)
    counts = [(name, stored[name].count()) for name in names]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_sms_corpus_frame(sms_corpus: DataFrame) -> DataFrame:
    """Labelled messages: boolean class and normalised text (see ``functions.text``)."""
    from ledgerlens.functions.text import binary_label, normalize_text
    return sms_corpus.select(
        "msg_id",
        binary_label(F.col("v1"), "spam").alias("spam"),
        normalize_text(F.col("v2")).alias("text"))


def load_sms_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the labelled SMS export into ``(msg_id, spam, text)``."""
    return load_sms_corpus_frame(read_table(spark, source_dir, "sms_corpus"))


def merge_transactions_batch(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Type a batch of raw transfer rows and upsert it by transaction_id into
    the transactions table at ``path``."""
    from ledgerlens.sources.store import merge_by_key
    typed = derive_transaction_columns(distinct_transactions(batch))
    merge_by_key(typed.select(schemas.TRANSACTION_COLUMNS), path, "transaction_id")


def transactions_schema(spark: SparkSession):
    """Schema of the typed transactions table."""
    from pyspark.sql.types import StructType
    empty = spark.createDataFrame([], schemas.TRANSFERS)
    return StructType(derive_transaction_columns(empty).schema.fields)


def read_transactions_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a merged transactions table back in the typed column order."""
    from ledgerlens.sources.store import read_merged
    return read_merged(spark, path, "transaction_id", transactions_schema(spark)).select(
        schemas.TRANSACTION_COLUMNS)


def append_login_rows(spark: SparkSession, login_events: DataFrame, path: str) -> DataFrame:
    """Type raw login rows and append them by column name to the table at
    ``path``; returns ``(table_name, appended_rows, total_rows)``."""
    from ledgerlens.sources.store import append_by_name
    appended = append_by_name(type_login_events(login_events), path)
    total = spark.read.parquet(path).count()
    return spark.createDataFrame([("login_events", appended, total)],
                                 "table_name string, appended_rows bigint, total_rows bigint")


def write_clustered_events(spark: SparkSession, source_dir: str, buckets: int | None = None) -> DataFrame:
    """Store logins clustered by (user_id, login_epoch), and transactions twice:
    by (user_id, created_epoch) and by (recipient_id, created_epoch).

    Bucketed, sorted tables let per-user and per-recipient time windows skip
    their shuffle.  Returns the stored user-clustered transactions.
    """
    from ledgerlens.sources.store import write_clustered
    store = TableStore.default(spark)
    raw_logins = read_table(spark, source_dir, "login_events")
    raw_transfers = read_table(spark, source_dir, "transfers")
    check_timestamps({"login_events": raw_logins, "transfers": raw_transfers})
    write_clustered(type_login_events(raw_logins), "login_events_by_user",
                    store.path("login_events_by_user"), "user_id", "login_epoch", buckets)
    by_user = write_clustered(type_transactions(raw_transfers), "transactions_by_user",
                              store.path("transactions_by_user"), "user_id", "created_epoch", buckets)
    write_clustered(by_user, "transactions_by_recipient", store.path("transactions_by_recipient"),
                    "recipient_id", "created_epoch", buckets)
    return by_user
