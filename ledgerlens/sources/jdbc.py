"""External relational databases over JDBC.

Writes replace the target table's contents in batched inserts; reads push a
query down to the database, optionally split into parallel range reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                properties: dict[str, str] | None = None, partitions: int | None = None) -> int:
    """Replace ``table`` at ``url`` with the rows of ``df``; returns rows written.

    ``truncate`` keeps the table definition when the database allows it, and
    ``partitions`` bounds the number of concurrent connections.
    """
    if partitions:
        df = df.coalesce(partitions)
    (df.write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).option("truncate", "true")
     .options(**(properties or {}))
     .mode("overwrite").save())
    return df.count()


def read_query(spark: SparkSession, url: str, query: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of ``query`` (run by the database) as a DataFrame."""
    return (spark.read.format("jdbc").option("url", url).option("query", query)
            .options(**(properties or {})).load())


def read_table_parallel(spark: SparkSession, url: str, table: str, column: str,
                        lower: int, upper: int, partitions: int,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range scans over a numeric ``column``."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", partitions)
            .options(**(properties or {})).load())


def export_transactions(spark: SparkSession, source_dir: str, url: str, table: str,
                        batch_size: int = 10_000,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Write the typed transactions (one row per id) to ``table`` at ``url``;
    returns ``(table_name, rows_written)``."""
    from ledgerlens.plans.ingest import type_transactions
    from ledgerlens.sources.tables import read_table
    rows = type_transactions(read_table(spark, source_dir, "transfers"))
    n = write_table(rows, url, table, batch_size, properties)
    return spark.createDataFrame([(table, n)], "table_name string, rows_written bigint")
