"""What sets frauds apart: attribute combinations, and the order of events before a payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.timeline import DAY
from ledgerlens.plans import features
from ledgerlens.plans.timelines import new_device_flags, sender_timeline
from ledgerlens.session import pinned
from ledgerlens.sources.tables import read_table

VALUE_ATTRIBUTES = ["payment_method", "payout_method", "send_currency", "receive_currency"]
FLAG_ATTRIBUTES = ["is_new_device", "ip_country_mismatch", "residence_mismatch", "is_night", "near_threshold", "is_failed"]


def common_patterns(rows: DataFrame, min_share: float = 0.05, min_lift: float = 2.0) -> DataFrame:
    """``pattern``, ``frauds``, ``genuine`` and ``lift`` of every set of attributes that at
    least ``min_share`` of frauds have, if that is ``min_lift`` times the share of genuine rows.

    ``rows`` hold ``attributes`` (an array) and ``is_fraud``.  An attribute that is too rare
    among frauds is in no pattern, so at most 1 / ``min_share`` values of a column stay.
    Rows are then counted by what they have left, and only these few combinations are
    taken apart into their subsets.
    """
    fraud = F.col("is_fraud") == 1
    rows = pinned(rows.groupBy("attributes").agg(F.count_if(fraud).alias("frauds"), F.count_if(~fraud).alias("genuine")))
    all_frauds, all_genuine = rows.agg(F.coalesce(F.sum("frauds"), F.lit(0)), F.coalesce(F.sum("genuine"), F.lit(0))).first()
    enough = F.col("frauds") / F.lit(max(all_frauds, 1)) >= min_share
    common = rows.select(F.explode("attributes").alias("attribute"), "frauds").groupBy("attribute") \
        .agg(F.sum("frauds").alias("frauds")).where(enough).collect()
    common = F.array(*[F.lit(a) for a in sorted(r["attribute"] for r in common)]).cast("array<string>")
    left = rows.groupBy(F.array_intersect(common, "attributes").alias("held")) \
        .agg(F.sum("frauds").alias("frauds"), F.sum("genuine").alias("genuine")).where(F.size("held") > 0)
    subset = F.filter("held", lambda _, i: F.expr("chosen").bitwiseAND(F.pow(F.lit(2), i).cast("long")) != 0)
    subsets = left.withColumn("chosen", F.explode(F.sequence(F.lit(1).cast("long"), F.pow(F.lit(2), F.size("held")).cast("long") - 1)))
    lift = (F.col("frauds") / F.lit(max(all_frauds, 1))) / (F.nullif("genuine", F.lit(0)) / F.lit(max(all_genuine, 1)))
    return subsets.groupBy(F.array_join(subset, " & ").alias("pattern")) \
        .agg(F.sum("frauds").alias("frauds"), F.sum("genuine").alias("genuine")) \
        .where(enough & (F.col("frauds") > 0)
               & (F.col("frauds") * F.lit(float(all_genuine)) >= min_lift * F.col("genuine") * F.lit(float(all_frauds)))) \
        .withColumn("lift", lift)


def fraud_patterns(spark: SparkSession, source_dir: str, min_share: float = 0.05, min_lift: float = 2.0) -> DataFrame:
    """Combinations of payment attributes and risk flags that are much more common among
    confirmed frauds than among genuine transactions, to write review rules from."""
    labels = read_table(spark, source_dir, "fraud_labels").where("is_fraud is not null") \
        .select("transaction_id", "is_fraud").dropDuplicates(["transaction_id"])
    rows = features.transaction_rows(spark, source_dir)
    txns = new_device_flags(features.transactions(spark, source_dir), rows)
    txns = sender_timeline(txns, features.logins(spark, source_dir), last_login=True, base=rows)
    txns = features.add_residence_mismatch(features.last_login_mismatch(txns), features.users(spark, source_dir))
    txns = features.add_context_flags(txns)
    attributes = [F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}="), F.col(c))) for c in VALUE_ATTRIBUTES]
    attributes += [F.when(F.col(c), F.lit(c)) for c in FLAG_ATTRIBUTES]
    labelled = txns.join(labels, "transaction_id").select(F.array_compact(F.array(*attributes)).alias("attributes"), "is_fraud")
    return common_patterns(labelled, min_share, min_lift)


def sender_events(txns: DataFrame, logins: DataFrame) -> DataFrame:
    """``user_id``, ``at`` (epoch seconds), ``type`` and ``transaction_id`` of transactions and
    logins with a known sender and time.

    A type ends in ``_new_device`` if the sender used the device in no earlier second.
    """
    kind = F.when(F.col("login_success") == 0, "failed_login").otherwise("login")
    events = txns.select("user_id", F.col("created_epoch").alias("at"), "device_id", F.lit("transfer").alias("type"), "transaction_id") \
        .union(logins.select("user_id", "login_epoch", "device_id", kind, F.lit(None).cast("string"))) \
        .where("user_id is not null and at is not null")
    first = events.where("device_id is not null").groupBy("user_id", "device_id").agg(F.min("at").alias("_first"))
    return events.join(first, ["user_id", "device_id"], "left").select(
        "user_id", "at", F.concat("type", F.when(F.col("at") == F.col("_first"), "_new_device").otherwise("")).alias("type"),
        "transaction_id")


def event_paths(events: DataFrame, steps: int) -> DataFrame:
    """Each event with ``path``: the types of up to ``steps`` events of its sender before it,
    then its own.

    A sender's time line is cut into days.  Each day starts with the last events of the
    days before, so a busy sender's days are separate tasks.
    """
    order = ["at", "type", "transaction_id"]
    days = events.withColumn("day", F.floor(F.col("at") / DAY))
    latest = Window.partitionBy("user_id", "day").orderBy(*[F.desc(c) for c in order])
    ends = days.withColumn("place", F.row_number().over(latest)).where(F.col("place") <= steps) \
        .groupBy("user_id", "day").agg(F.sort_array(F.collect_list(F.struct(*order))).alias("last"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    before = F.flatten(F.array(*[F.coalesce(F.lag("last", i).over(by_day), F.array().cast(ends.schema["last"].dataType))
                                 for i in range(steps, 0, -1)]))
    carried = ends.select("user_id", "day", before.alias("before")) \
        .select("user_id", "day", F.explode(F.slice("before", F.greatest(F.size("before") - steps + 1, F.lit(1)), steps)).alias("e")) \
        .select("user_id", "e.*", "day", F.lit(True).alias("carried"))
    together = Window.partitionBy("user_id", "day").orderBy(*order).rowsBetween(-steps, 0)
    return days.withColumn("carried", F.lit(False)).union(carried) \
        .withColumn("path", F.collect_list("type").over(together)).where("not carried") \
        .select("user_id", "transaction_id", "path")


def unusual_event_order(spark: SparkSession, source_dir: str, steps: int = 3) -> DataFrame:
    """How unusual the order of logins, devices and payments was that led to each transaction.

    ``surprise`` is the mean rarity of the sender's last ``steps`` steps from one event to
    the next.  A step is rare if few steps from the same type of event lead to its second.
    """
    txns = features.transactions(spark, source_dir)
    paths = pinned(event_paths(sender_events(txns, features.logins(spark, source_dir)), steps))
    # Six types of events make at most 36 kinds of steps.
    kinds = paths.where("size(path) > 1").groupBy(F.slice("path", -2, 2).alias("step")).count().collect()
    starts: dict[str, int] = {}
    for step, n in kinds:
        starts[step[0]] = starts.get(step[0], 0) + n
    rarity = F.create_map(*[x for step, n in kinds for x in
                            (F.lit(" > ".join(step)), -F.log(F.lit(n / starts[step[0]])))]) if kinds else F.lit(None).cast("map<string,double>")
    pairs = F.transform(F.sequence(F.lit(1), F.size("path") - 1), lambda i: rarity[F.array_join(F.slice("path", i, 2), " > ")])
    total = F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b)
    known = F.size("path") > 1
    rated = paths.where("transaction_id is not null").select(
        "transaction_id", "user_id", F.when(known, total / (F.size("path") - 1)).alias("surprise"),
        F.when(known, F.array_join("path", " > ")).alias("path"))
    apart = txns.where("user_id is null or created_epoch is null").select(
        "transaction_id", "user_id", F.lit(None).cast("double"), F.lit(None).cast("string"))
    return rated.union(apart)
