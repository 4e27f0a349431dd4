"""CSV exports: read with a header, bind columns by name, cast to fixed schemas.

Only empty cells are null; text such as ``NA`` or ``null`` stays text.  Quoted
fields may hold commas, doubled quotes and line breaks (``multiLine``).  A
multi-line CSV file cannot be split, so large exports should arrive as many
files; each file is then one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens import schemas


def read_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8",
             multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header row into ``schema``, matching columns by header name.

    All cells are read as text first (so nothing is bound by position), then
    each schema column is cast from the header column of the same name.  A
    schema column missing from the header fails the read.
    """
    raw = (spark.read.option("header", True)
           .option("multiLine", multi_line)
           .option("quote", '"')
           .option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("encoding", encoding)
           .option("mode", "FAILFAST")
           .csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    return raw.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_payment_exports(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read the raw payment exports (``app_users``, ``recipients``,
    ``login_events``, ``transfers``) from their CSV folders."""
    return {name: read_csv(spark, path, schemas.RAW[name]) for name, path in paths.items()}


def read_messages(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read the labelled message export (``msg_id, v1..v4``), decoding ``encoding``;
    quoted line breaks, CR LF included, stay part of the text."""
    return read_csv(spark, path, schemas.SMS_CORPUS, encoding=encoding, multi_line=True)
