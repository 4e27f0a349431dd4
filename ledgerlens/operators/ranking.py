"""Exact global ranks and top-k without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(id_col: Column, seed: int) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<id>'``: a repeatable shuffle order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))


def hash_rank(df: DataFrame, id_col: str, seed: int, prefix_chars: int = 4,
              rank_col: str = "shuffle_rank") -> DataFrame:
    """1-based rank of every row in (seeded hash, id) order, plus ``_n`` = row count.

    Rows are counted per hash prefix (at most 16**prefix_chars groups, a
    bounded table that is broadcast), then ranked inside their own prefix
    only.  The global rank is the prefix's offset plus the local rank, so no
    task ever sorts more than one prefix.
    """
    h = seeded_hash(F.col(id_col), seed)
    rows = df.withColumn("_h", h).withColumn("_hp", F.substring(F.col("_h"), 1, prefix_chars))
    counts = rows.groupBy("_hp").agg(F.count(F.lit(1)).alias("_cnt"))
    ordered = Window.orderBy("_hp").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select("_hp",
                            F.coalesce(F.sum("_cnt").over(ordered), F.lit(0)).alias("_offset"),
                            F.sum("_cnt").over(everything).alias("_n"))
    local = Window.partitionBy("_hp").orderBy("_h", id_col)
    ranked = rows.withColumn("_local", F.row_number().over(local))
    return (ranked.join(F.broadcast(offsets), "_hp")
            .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_offset", "_local"))


def hash_first(df: DataFrame, id_col: str, seed: int, fraction: float, prefix_chars: int = 4) -> Column:
    """Condition that holds for the first ``floor(n * fraction)`` rows of ``df`` in the order
    of ``hash_rank``.

    Only ids are read to find the last of these rows: counts per hash prefix say which
    prefix holds it.  Both parts of ``df`` then come from a plain filter, without
    a shuffle.
    """
    ids = df.select(id_col, seeded_hash(F.col(id_col), seed).alias("_h"))
    counts = ids.groupBy(F.substring("_h", 1, prefix_chars).alias("_hp")).agg(F.count(F.lit(1)).alias("_cnt"))
    ordered = Window.orderBy("_hp").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = F.floor(F.sum("_cnt").over(everything).cast("double") * F.lit(float(fraction)))
    cut = (counts.select("_hp", "_cnt", (wanted - F.coalesce(F.sum("_cnt").over(ordered), F.lit(0))).alias("_left"))
           .where("_left between 1 and _cnt").first())
    if cut is None:
        return F.lit(False)
    last = (ids.where(F.col("_h").startswith(cut["_hp"])).orderBy("_h", id_col)
            .offset(cut["_left"] - 1).first())
    h = seeded_hash(F.col(id_col), seed)
    return (h < last["_h"]) | ((h == last["_h"]) & (F.col(id_col) <= last[id_col]))


def first_n_per_group(df: DataFrame, group: str, order: list[Column], n: int,
                      split_col: str | None = None, rank_col: str = "example_rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, ranked 1..n.

    With ``split_col`` (a column that spreads each group over many values) the
    candidates are first cut to ``n`` per (group, split) and only those few
    survivors are ranked per group, so a huge group is never sorted in one task.
    """
    if split_col is not None:
        w0 = Window.partitionBy(group, split_col).orderBy(*order)
        df = df.withColumn("_rn0", F.row_number().over(w0)).where(F.col("_rn0") <= n).drop("_rn0")
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
