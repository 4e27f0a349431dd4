"""Groups of senders that act together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import text_epoch
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.timeline import DAY, GROUP, totals_before
from ledgerlens.session import pinned
from ledgerlens.sources.tables import read_table


def ring_peaks(payments: DataFrame, window_seconds: int) -> DataFrame:
    """``recipient_id``, ``distinct_senders`` and ``peak_epoch``: the most senders that paid
    a recipient within ``window_seconds``, and the first second that reached it.

    ``payments`` are distinct (recipient_id, user_id, at).  A sender counts from a
    payment on for the length of the window.  Where it starts and stops to count is
    summed along the recipient's time line, so no window holds a busy recipient whole.
    """
    own = Window.partitionBy("recipient_id", "user_id").orderBy("at")
    at, span = F.col("at"), F.lit(window_seconds)
    turns = payments.select("recipient_id", "at", F.lag("at").over(own).alias("last"), F.lead("at").over(own).alias("next"))
    starts = turns.where(F.col("last").isNull() | (at - F.col("last") >= span)).select("recipient_id", "at", F.lit(1).alias("n"))
    stops = turns.where(F.col("next").isNull() | (F.col("next") - at >= span)) \
        .select("recipient_id", (at + span).alias("at"), F.lit(-1).alias("n"))
    changes = starts.union(stops).groupBy(F.col("recipient_id").alias(GROUP), "at").agg(F.sum("n").alias("n"))
    counts = totals_before(changes, "at", ["n"]).withColumn("senders", F.col("before_n") + F.col("n"))
    peak = F.max(F.struct("senders", (-at).alias("early")))
    return counts.groupBy(F.col(GROUP).alias("recipient_id")).agg(peak.alias("peak")).select(
        "recipient_id", F.col("peak.senders").alias("distinct_senders"), (-F.col("peak.early")).alias("peak_epoch"))


def mule_ring_candidates(spark: SparkSession, source_dir: str, min_senders: int = 10,
                         window_seconds: int = 7 * DAY) -> DataFrame:
    """Recipients that ``min_senders`` or more senders paid within a week, and the devices
    that at least two of these senders used.

    Payments of both apps count, whatever their status.  A recipient whose senders
    share no device gives one row with a null device.
    """
    tables = [read_table(spark, source_dir, t) for t in ("transfers", "partner_transfers", "login_events")]
    payments = tables[0].select("recipient_id", "user_id", "created_ts") \
        .union(tables[1].select("recipient_id", "user_id", "created_ts")).dropna() \
        .select("recipient_id", "user_id", text_epoch("created_ts").alias("at")).distinct()
    rings = ring_peaks(payments, window_seconds).where(F.col("distinct_senders") >= min_senders)
    members = payments.join(rings, "recipient_id").where(
        F.col("at").between(F.col("peak_epoch") - window_seconds + 1, F.col("peak_epoch"))) \
        .select("recipient_id", "user_id").distinct()
    used = tables[0].select("user_id", "device_id")
    for table in tables[1:]:
        used = used.union(table.select("user_id", "device_id"))
    shared = members.join(used.dropna().distinct(), "user_id").groupBy("recipient_id", "device_id") \
        .agg(F.count(F.lit(1)).alias("device_senders")).where("device_senders > 1")
    return rings.join(shared, "recipient_id", "left").select(
        "recipient_id", "distinct_senders", "peak_epoch", "device_id",
        F.coalesce("device_senders", F.lit(0)).alias("device_senders"))


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``user_id``, ``group_id`` (the smallest id of its group) and ``group_size`` of every
    sender; a group is connected by devices that its members used.

    Each device links its users to the smallest of them, so a device that many
    share gives as many links as it has users.
    """
    used = [read_table(spark, source_dir, t).select("user_id", "device_id")
            for t in ("transfers", "partner_transfers", "login_events")]
    used = pinned(used[0].union(used[1]).union(used[2]).where(F.col("user_id").isNotNull()).distinct())
    devices = used.where(F.col("device_id").isNotNull())
    firsts = pinned(devices.groupBy("device_id").agg(F.min("user_id").alias("first")))
    roots = connected_components(devices.join(firsts, "device_id").select("user_id", "first"))
    members = pinned(used.select("user_id").distinct().join(roots, F.col("user_id") == F.col("node"), "left")
                     .select("user_id", F.coalesce("root", "user_id").alias("group_id")))
    sizes = pinned(members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")))
    return members.join(sizes, "group_id").select("user_id", "group_id", "group_size")
