"""Per-key time lines split into time buckets.

Point-in-time features ask, for every event, what happened earlier on the same
key: in a trailing interval ("transactions in the prior 12 hours") or since
the beginning ("latest login at or before", "distinct senders so far").
Partitioning a window by the key alone puts a busy key (an attacked account,
a collecting recipient) into one task, and a sliding frame re-aggregates its
whole frame for every row.  This module avoids both:

* Each key's time line is cut into buckets of ``bucket_seconds``; the window
  partitions by (key, bucket), so a busy key spreads over many tasks.
* A row is also copied, as a *context* row, into the following buckets it can
  still reach within ``lookback_seconds``.  Every trailing interval of a
  primary row is then complete inside its own partition.
* A trailing interval is the difference of two growing frames
  (``UNBOUNDED PRECEDING .. hi`` minus ``UNBOUNDED PRECEDING .. lo-1``), which
  Spark evaluates incrementally, so the cost stays linear in the rows.
* To-date aggregates add a *carry*: the totals of all earlier buckets of the
  key, computed from one row per (key, bucket) and joined back.

All columns created here start with ``_tl_``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = "_tl_group"
BUCKET = "_tl_bucket"
PRIMARY = "_tl_primary"

DAY = 86400
# Rows of one key that a single task takes; only keys with more need buckets.
BUSY_ROWS = 200_000
# Rows of all its keys that a task can sort in memory.
TASK_ROWS = 500_000


def default_bucket_seconds(lookback_seconds: int) -> int:
    """Bucket width: a day, so that the busiest key fills many buckets, or the look-back if longer."""
    return max(DAY, int(lookback_seconds))


def group_key(key: Column) -> Column:
    """Non-null text that groups equal keys, with null as a group of its own."""
    return F.concat(F.when(key.isNull(), F.lit("0")).otherwise(F.lit("1")),
                    F.coalesce(key.cast("string"), F.lit("")))


def busy_keys(rows: DataFrame, key: str, most: int = BUSY_ROWS) -> tuple[list[int], int]:
    """Hashes (``xxhash64``) of the keys with more than ``most`` rows, and the number of all rows.

    A sketch of the 1,000 most frequent keys tells them, so a key near the limit may fall on
    either side.  Both ways of handling a key must give the same result.
    """
    found, n = rows.agg(F.expr(f"approx_top_k(xxhash64({key}), 1000, 10000)"), F.count(F.lit(1))).first()
    return [k["item"] for k in found or [] if k["count"] > most], n


def gather(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """``rows``, about ``n``, with those of equal ``keys`` in one task.

    Adaptive execution merges partitions by their compressed size, and a task that sorts
    millions of narrow rows spills them.  So many rows get a fixed number of partitions.
    """
    spark = rows.sparkSession
    if n <= TASK_ROWS * spark.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // TASK_ROWS)), *keys)


def spread(df: DataFrame, key: str, time: str, bucket_seconds: int,
           lookback_seconds: int = 0, replicate: Column | None = None) -> DataFrame:
    """Assign (group, bucket) and add context copies.

    ``time`` is whole seconds; a null time gets a null bucket, so such rows sit
    in partitions of their own and never enter another row's frame.  Rows for
    which ``replicate`` is false (default: all rows are copied) are never
    copied; use it for rows that are only ever looked up, not counted.
    """
    if bucket_seconds < lookback_seconds:
        raise ValueError("bucket_seconds must be at least lookback_seconds")
    t = F.col(time)
    bucket = F.floor(t / F.lit(bucket_seconds)).cast("long")
    if lookback_seconds > 0:
        reach = F.floor((t + F.lit(lookback_seconds)) / F.lit(bucket_seconds)).cast("long") - bucket
        offsets = F.sequence(F.lit(0).cast("long"), reach)
        keep_one = t.isNull() if replicate is None else (t.isNull() | ~F.coalesce(replicate, F.lit(False)))
        df = df.withColumn("_tl_offset",
                           F.explode(F.when(keep_one, F.array(F.lit(0).cast("long"))).otherwise(offsets)))
    else:
        df = df.withColumn("_tl_offset", F.lit(0).cast("long"))
    return (df.withColumn(GROUP, group_key(F.col(key)))
              .withColumn(BUCKET, bucket + F.col("_tl_offset"))
              .withColumn(PRIMARY, F.col("_tl_offset") == 0)
              .drop("_tl_offset"))


@dataclass
class Frames:
    """Window frames over a spread time line ordered by ``order``.

    ``order`` is a single long column derived from the time; offsets ``lo`` and
    ``hi`` are in its units and relative to the current row.

    Each running total is computed once, however many values are made from it: the
    methods return expressions over the columns ``totals``, to be added to the rows first.
    """

    order: str

    def __post_init__(self):
        self.window = Window.partitionBy(GROUP, BUCKET).orderBy(F.col(self.order))
        self._names: dict[tuple[str, int], str] = {}
        self.totals: dict[str, Column] = {}

    def prefix(self, agg: Column, upto: int) -> Column:
        """``agg`` over the rows with order <= current + ``upto`` (growing frame)."""
        name = self._names.setdefault((str(agg), upto), f"_tl_prefix_{len(self._names)}")
        self.totals[name] = agg.over(self.window.rangeBetween(Window.unboundedPreceding, upto))
        return F.col(name)

    def trailing_count(self, cond: Column, lo: int, hi: int) -> Column:
        """Rows matching ``cond`` with order in [current + lo, current + hi]."""
        counted = F.count(F.when(cond, F.lit(1)))
        return self.prefix(counted, hi) - self.prefix(counted, lo - 1)

    def trailing_sum(self, value: Column, cond: Column, lo: int, hi: int) -> Column:
        """Sum of non-null ``value`` where ``cond``, over the same interval; null if none.

        ``value`` should be exact (decimal) so that the difference of the two
        prefix sums equals the sum over the interval.
        """
        picked = F.when(cond, value)
        n_hi = self.prefix(F.count(picked), hi)
        n_lo = self.prefix(F.count(picked), lo - 1)
        s_hi = self.prefix(F.sum(picked), hi)
        s_lo = F.coalesce(self.prefix(F.sum(picked), lo - 1), F.lit(0))
        return F.when(n_hi - n_lo > 0, s_hi - s_lo)



@dataclass
class CarrySpec:
    """A to-date aggregate: ``kind`` is ``sum``, ``max`` or ``latest`` (the
    greatest value, where an in-bucket value always beats the carry because
    buckets are in time order); ``value`` is the per-row contribution (null
    for rows that do not contribute)."""

    name: str
    kind: str
    value: Column


def primary_only(value: Column) -> Column:
    """Contribution restricted to primary rows (context rows are counted by the carry)."""
    return F.when(F.col(PRIMARY), value)


def add_carry(rows: DataFrame, spread_rows: DataFrame, specs: list[CarrySpec]) -> DataFrame:
    """Join the totals of all earlier buckets of the same key to ``rows``.

    ``rows`` holds columns named after each spec with the in-bucket value;
    they are replaced by the value to date.  ``spread_rows`` is the spread time
    line the totals are taken from (primary rows only); it must hold a row in
    every (key, bucket) of ``rows``, contributing or not, so that each bucket
    gets its carry.
    """
    aggs = []
    for spec in specs:
        fn = F.sum if spec.kind == "sum" else F.max
        aggs.append(fn(spec.value).alias(f"_tl_total_{spec.name}"))
    totals = (spread_rows.where(F.col(PRIMARY) & F.col(BUCKET).isNotNull())
              .groupBy(GROUP, BUCKET).agg(*aggs))
    earlier = Window.partitionBy(GROUP).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for spec in specs:
        fn = F.sum if spec.kind == "sum" else F.max
        carried.append(fn(f"_tl_total_{spec.name}").over(earlier).alias(f"_tl_carry_{spec.name}"))
    carry = totals.select(GROUP, BUCKET, *carried)
    out = rows.join(carry, [GROUP, BUCKET], "left")
    merged = {}
    for spec in specs:
        inside, before = F.col(spec.name), F.col(f"_tl_carry_{spec.name}")
        if spec.kind == "sum":
            merged[spec.name] = F.when(inside.isNull() & before.isNull(), F.lit(None)) \
                .otherwise(F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0)))
        elif spec.kind == "latest":
            merged[spec.name] = F.coalesce(inside, before)
        else:
            merged[spec.name] = F.greatest(inside, before)
    return out.withColumns(merged).drop(*[f"_tl_carry_{spec.name}" for spec in specs])


def totals_before(points: DataFrame, time: str, values: list[str],
                  bucket_seconds: int = DAY) -> DataFrame:
    """``points`` with ``before_<value>``: the total of each value over strictly earlier
    times of the same ``GROUP``.

    A window sums within one bucket of a group and a carry adds the earlier
    buckets, so the bucket's width is free and a busy key spreads over as many
    tasks as it has buckets.  Rows need a time.
    """
    points = points.withColumn(BUCKET, F.floor(F.col(time) / bucket_seconds))
    earlier = Window.partitionBy(GROUP).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = points.groupBy(GROUP, BUCKET).agg(*[F.sum(v).alias(v) for v in values]) \
        .select(GROUP, BUCKET, *[F.sum(v).over(earlier).alias(f"_tl_carry_{v}") for v in values])
    inside = Window.partitionBy(GROUP, BUCKET).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    out = points.withColumns({f"before_{v}": F.coalesce(F.sum(v).over(inside), F.lit(0)) for v in values}) \
        .join(carry, [GROUP, BUCKET])
    return out.withColumns({f"before_{v}": F.col(f"before_{v}") + F.coalesce(f"_tl_carry_{v}", F.lit(0))
                            for v in values}).drop(BUCKET, *[f"_tl_carry_{v}" for v in values])


def sessions(points: DataFrame, time: str, gap_seconds: int, bucket_seconds: int = DAY) -> DataFrame:
    """``points`` with ``session``, a number that changes within a ``GROUP`` where more than
    ``gap_seconds`` lie between a point and the one before.  A group has a time once.

    The point before is looked up in the same bucket, else among the ends of earlier ones,
    so the points of a busy key are spread over tasks.
    """
    points = points.withColumn(BUCKET, F.floor(F.col(time) / bucket_seconds))
    inside = Window.partitionBy(GROUP, BUCKET).orderBy(time)
    ends = points.groupBy(GROUP, BUCKET).agg(F.max(time).alias("_tl_end")) \
        .select(GROUP, BUCKET, F.lag("_tl_end").over(Window.partitionBy(GROUP).orderBy(BUCKET)).alias("_tl_end"))
    before = F.coalesce("_tl_before", "_tl_end")
    starts = points.withColumn("_tl_before", F.lag(time).over(inside)).join(ends, [GROUP, BUCKET]) \
        .withColumn("_tl_start", (before.isNull() | (F.col(time) - before > gap_seconds)).cast("long"))
    return totals_before(starts, time, ["_tl_start"], bucket_seconds) \
        .withColumn("session", F.col("before__tl_start") + F.col("_tl_start")) \
        .drop("_tl_before", "_tl_end", "_tl_start", "before__tl_start")


def drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(GROUP, BUCKET, PRIMARY)
