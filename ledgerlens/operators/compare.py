"""Multiset comparison of two DataFrames with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """``forth`` and ``back``, 128 bits that tell rows apart, and ``n``: how many more times
    ``a`` holds the row than ``b``.  Only these are shuffled, however wide the rows are."""
    def counted(df: DataFrame, n: int) -> DataFrame:
        columns = [F.col(f.name).cast(f.dataType) for f in a.schema.fields]
        values = [v for c in columns for v in (c, c.isNull())]
        return df.select(F.xxhash64(*values).alias("forth"), F.xxhash64(*reversed(values)).alias("back"), F.lit(n).alias("n"))
    return counted(a, 1).union(counted(b, -1)).groupBy("forth", "back").agg(F.sum("n").alias("n")).where("n != 0")


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows, repeats counted."""
    return differences(a, b).isEmpty()
