"""How far the values of columns moved between two parts of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import pinned

WHOLE = ("boolean", "tinyint", "smallint", "int", "bigint")


def drift(df: DataFrame, columns: list[str], later: Column, digits: int = 6) -> DataFrame:
    """``feature``, ``null_share_before``, ``null_share_after`` and ``max_distance`` of each column.

    ``later`` says which part a row is in; rows where it is null are in neither.  The
    distance is the largest difference between the parts' shares of values up to any
    value (Kolmogorov-Smirnov), from 0 to 1.  False counts as 0, true as 1, and
    values are rounded to ``digits``.

    Equal values are counted first, under the number of their column.  The counts are then sorted by range over all
    tasks, and each range adds up its own, from the totals of the ranges before it.
    """
    types = dict(df.dtypes)
    # Rounding is slow, and whole numbers don't need it.
    values = [F.col(c).cast("double") if types[c] in WHOLE else F.round(F.col(c).cast("double"), digits) for c in columns]
    counts = (df.select(later.alias("later"), F.posexplode(F.array(*values)).alias("feature", "value"))
              .where(F.col("later").isNotNull())
              .groupBy("feature", "value").agg(F.count_if(~F.col("later")).alias("before"),
                                               F.count_if(F.col("later")).alias("after")))
    counts = pinned(counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()))

    known = F.col("value").isNotNull()
    parts = ("before", "after")
    ranges = counts.groupBy("feature", "range").agg(
        *[F.coalesce(F.sum(F.when(known, F.col(p))), F.lit(0)).alias(f"{p}_known") for p in parts],
        *[F.sum(p).alias(f"{p}_all") for p in parts])
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("feature")
    ranges = ranges.select(
        "feature", "range",
        *[F.coalesce(F.sum(f"{p}_known").over(earlier), F.lit(0)).alias(f"{p}_start") for p in parts],
        *[F.sum(f"{p}_{k}").over(every).alias(f"{p}_{k}") for p in parts for k in ("known", "all")])

    inside = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {p: (F.col(f"{p}_start") + F.sum(F.when(known, F.col(p)).otherwise(0)).over(inside))
             / F.nullif(f"{p}_known", F.lit(0)) for p in parts}
    found = counts.join(ranges, ["feature", "range"]) \
        .withColumn("distance", F.abs(share["before"] - share["after"])) \
        .groupBy("feature").agg(F.max("distance").alias("max_distance"), *[
            (1 - F.first(f"{p}_known") / F.nullif(F.first(f"{p}_all"), F.lit(0))).alias(f"null_share_{p}")
            for p in parts])
    names = df.sparkSession.createDataFrame([*enumerate(columns)], "feature int, name string")
    return names.join(found, "feature", "left").select(
        F.col("name").alias("feature"), "null_share_before", "null_share_after", "max_distance")
