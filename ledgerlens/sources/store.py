"""Stored tables: Parquet datasets below one root folder.

The root is a shared folder (see ``ledgerlens.session.store_root``), so every
executor and a restarted job see the same tables.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.session import hadoop_path, pinned, store_root

# Rows that a bucket of a clustered table holds on average.
ROWS_PER_BUCKET = 1_000_000
# Column of a keyed table that holds when a row was merged.
MERGED = "_merged_at"


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of the stored table at ``path``, oldest first."""
    files, pattern = hadoop_path(spark, f"{path}/version=*/{TableStore.CURRENT}")
    return sorted(str(f.getPath().getParent()) for f in files.globStatus(pattern) or [])


def new_version(path: str) -> str:
    """Folder for the next version of what is stored at ``path``."""
    return f"{path}/version={time.time_ns():020d}"


def complete_version(spark: SparkSession, folder: str) -> None:
    """Let readers see the version in ``folder``."""
    files, marker = hadoop_path(spark, f"{folder}/{TableStore.CURRENT}")
    files.create(marker).close()


class TableStore:
    """Named Parquet tables below ``root``.

    Each write makes a new version in its own folder, and readers see it once it is
    complete.  A failed write leaves the table as it was, and results that were read
    from an earlier version stay readable.  Earlier versions are kept; remove them
    when no job reads them any more.
    """

    CURRENT = "_CURRENT"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def default(cls, spark: SparkSession) -> "TableStore":
        return cls(spark, store_root(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write_all(self, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write each frame as the table of its name; switch to the new versions only
        after all of them are written.  Returns the stored tables."""
        folders = {name: new_version(self.path(name)) for name in frames}
        for name, df in frames.items():
            df.write.mode("errorifexists").parquet(folders[name])
        for folder in folders.values():
            complete_version(self.spark, folder)
        return {name: self.spark.read.parquet(folder) for name, folder in folders.items()}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return the stored table."""
        return self.write_all({name: df})[name]

    def read(self, name: str) -> DataFrame:
        """The latest complete version of table ``name``."""
        versions = complete_versions(self.spark, self.path(name))
        if not versions:
            raise FileNotFoundError(f"no stored table {self.path(name)}")
        return self.spark.read.parquet(versions[-1])


def table_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Columns of the Parquet table at ``path``, or None if there is no such folder yet."""
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _merge_folder(spark: SparkSession, path: str) -> str:
    """Where the rows of a keyed table are: its latest compacted version, or the first one."""
    return (complete_versions(spark, path) or [f"{path}/version=0"])[-1]


def _latest(rows: DataFrame, key: str) -> DataFrame:
    latest = Window.partitionBy(key).orderBy(F.desc(MERGED))
    return rows.withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place")


def merge_by_key(updates: DataFrame, path: str, key: str, unique: bool = False) -> None:
    """Upsert ``updates`` into the keyed table at ``path``.

    The batch is appended under the time of the merge, and ``read_merged`` takes the
    latest row of each key.  A batch thus writes its own rows only, whatever their
    dates.  A failed batch leaves nothing, and applying one again changes nothing.
    When many batches have gathered, ``compact_merged`` makes reading fast again.

    ``unique`` says that no key repeats in the batch, or only in equal rows; it is then
    stored without a shuffle.
    """
    (updates if unique else updates.dropDuplicates([key])).withColumn(MERGED, F.lit(time.time_ns())) \
        .write.mode("append").parquet(_merge_folder(updates.sparkSession, path))


def read_merged(spark: SparkSession, path: str, key: str | None, schema: StructType | None = None) -> DataFrame:
    """The latest row of each key of a table that ``merge_by_key`` wrote.

    Without a key, all rows as they were merged.  That needs no shuffle and will do where
    a repeated row is always a copy.
    """
    reader = spark.read.schema(StructType([*schema.fields, StructField(MERGED, LongType())])) if schema else spark.read
    rows = reader.parquet(_merge_folder(spark, path))
    return (_latest(rows, key) if key else rows).drop(MERGED)


def compact_merged(spark: SparkSession, path: str, key: str) -> None:
    """Store the latest row of each key of a merged table as its new version.

    Replaced rows and the small files of many batches are then no longer read.  Run it
    while no batch is being merged: later batches go to the new version.  A failed run
    changes nothing.  The earlier version stays until you remove it.
    """
    root, name = path.rstrip("/").rsplit("/", 1)
    TableStore(spark, root).write(_latest(spark.read.parquet(_merge_folder(spark, path)), key), name)


def append_by_name(df: DataFrame, path: str) -> int:
    """Append ``df`` to the Parquet table at ``path``, matching columns by name.

    The table's column order wins; a column of the table missing from ``df``
    fails the append.  Returns the number of rows appended, observed while
    writing (no second pass).
    """
    spark = df.sparkSession
    columns = table_columns(spark, path) or df.columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack table columns {missing}")
    observation = Observation("appended")
    observed = df.select(columns).observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("append").parquet(path)
    return int(observation.get["rows"])


def write_clustered(df: DataFrame, table: str, path: str, key: str, time_col: str,
                    buckets: int | None = None, file_rows: int = ROWS_PER_BUCKET) -> DataFrame:
    """Store ``df`` bucketed by ``key`` and sorted by (key, time) in each file.

    Windows and joins keyed on ``key`` then read the table without a shuffle
    (the bucketing satisfies their distribution), which replaces the
    (key, time) indexes of a row store.  ``buckets`` follows the number of rows
    unless given.  A key with more than ``file_rows`` rows is dealt by time to as many
    tasks as it needs, next to the one of its bucket.

    ``table`` is a view of the latest version.  It changes once the new one is written, so
    a failed write leaves the earlier contents; drop old versions when no job reads them.
    """
    spark = df.sparkSession
    sizes = pinned(df.groupBy(F.col(key).alias("_busy")).agg(F.count(F.lit(1)).alias("_rows")))
    if buckets is None:
        buckets = max(8, -(-(sizes.agg(F.sum("_rows")).first()[0] or 0) // ROWS_PER_BUCKET))
    # There is at most one such key in file_rows rows, so the rows need no shuffle to meet them.
    busy = F.broadcast(sizes.select("_busy", F.ceil(F.col("_rows") / file_rows).alias("_files")).where("_files > 1"))
    part = F.pmod(F.xxhash64(time_col), F.coalesce("_files", F.lit(1)))
    version = new_version(path)
    name = f"{table}_{version.rpartition('=')[2]}"
    (df.join(busy, df[key].eqNullSafe(busy["_busy"]), "left")
     .repartitionById(buckets, F.pmod(F.hash(key) + part, F.lit(buckets)).cast("int")).select(df.columns)
     .write.option("path", version).bucketBy(buckets, key).sortBy(key, time_col).saveAsTable(name))
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {name}")
    return spark.table(table)
