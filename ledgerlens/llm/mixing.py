"""Mix sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import pinned

# Each source's rows are ordered by a seeded hash and summed in so many buckets,
# so no task sorts more than one bucket of a source.
BUCKET_BITS = 12


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``: the shares
    of ``total`` by weight, none above ``max_epochs`` times its source's size.

    Each round clamps the sources whose share exceeds their maximum and shares
    what is left among the others by weight, until none is above.  If every
    source is at its maximum, the targets add up to less than ``total``.
    """
    most = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        free = F.col("weight") * F.lit(level) <= most
        weight, clamped = sources.agg(
            F.sum(F.when(free, F.col("weight"))), F.sum(F.when(~free, most))).first()
        raised = (total - (clamped or 0.0)) / weight if weight else level
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), most))


def repetitions(rows: DataFrame, ident: Column, source: Column, size: Column,
                weight: Column, max_epochs: float = 3.0, total: float | None = None,
                seed: int = 17) -> DataFrame:
    """How often a mix takes each row: the row itself as the struct ``row``, with
    ``size``, ``source_size``, ``target`` (of its source) and ``repeats``.

    ``weight`` is an expression over ``source`` and ``place``, the source's place in
    code-point order from 0, null last.  ``total`` is the size of the mix, by
    default the size of all rows.  A source whose target is 2.4 times its size has
    every row twice, and 0.4 of its size once more: rows in the order of a hash of
    ``ident`` and ``seed`` until the target is met to within half a row.  The same
    rows and seed always give the same mix.

    A null source is a source of its own; a null size counts as 0.  Sources of
    size 0 are not taken.  Repeated rows are taken one by one.  An empty table
    gives an empty result.
    """
    rows = rows.select(F.struct("*").alias("row"), source.alias("source"),
                       F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                       F.xxhash64(F.lit(seed), ident).alias("draw")) \
        .withColumn("bucket", F.shiftrightunsigned("draw", 64 - BUCKET_BITS))
    # One row for each source and bucket; the buckets of a large source meet here only.
    buckets = pinned(rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    sources = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = pinned(sources.withColumn("place", place)
                     .withColumn("weight", weight.cast("double")).drop("place"))
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = water_fill(sources, float(total), max_epochs).drop("weight") \
        .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))) \
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("source", "bucket", F.coalesce(
        F.sum("bucket_size").over(before), F.lit(0)).alias("start"))
    starts = starts.join(targets.withColumnRenamed("source", "of"),
                         F.col("source").eqNullSafe(F.col("of"))).drop("of")
    starts = starts.withColumnsRenamed({"source": "of", "bucket": "in"})

    inside = Window.partitionBy("source", "bucket").orderBy("draw", "size") \
        .rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("start") + F.sum("size").over(inside) - F.col("size") / 2
    return (rows.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
            .withColumn("once_more", (middle < F.col("rest")).cast("long"))
            .select("row", "size", "source_size", "target",
                    (F.col("whole") + F.col("once_more")).alias("repeats")))
