"""Data-quality checks.  Each reports counts and never changes data.

Rule checks return one row per rule even when nothing breaks it, so a report
always has the same shape.  Checks over one table compute all their counts in
a single aggregate (one scan).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(df: DataFrame, key: str, check: str) -> DataFrame:
    """``(check, key, count)`` for key values stored on more than one row (null included)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1)
            .select(F.lit(check).alias("check"), F.col(key).cast("string").alias("key"), "count"))


def value_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``(column_name, value, count)`` per distinct value of each column, null included.

    The columns are unpivoted in one pass over the table, then counted with a
    map-side combining aggregate, so a hot value costs nothing extra.
    """
    pairs = [F.struct(F.lit(f"{table}.{c}").alias("column_name"),
                      F.col(c).cast("string").alias("value")) for c in columns]
    return (df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def rule_counts(df: DataFrame, rules: dict[tuple[str, str], Column]) -> DataFrame:
    """``(family, check, count)``: rows where each rule's condition is true (null is not
    a break), all in one pass.  ``rules`` is keyed by (family, check)."""
    counts = df.agg(*[F.count_if(rule).alias(f"_c{i}") for i, rule in enumerate(rules.values())])
    rows = [F.struct(F.lit(family).alias("family"), F.lit(check).alias("check"), F.col(f"_c{i}").alias("count"))
            for i, (family, check) in enumerate(rules)]
    return counts.select(F.inline(F.array(*rows)))
