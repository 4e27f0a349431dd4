"""Read the raw tables of a source folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` and project it onto its known schema.

    Columns are taken by name and cast to the documented types, so a file
    written with a different column order or integer width still reads the
    same.  Catalyst prunes whatever the caller does not use.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.RAW.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
