"""Timestamp text to typed values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_ts(text: Column | str, strict: bool = True) -> Column:
    """Zone-less timestamp text to ``TIMESTAMP_NTZ``.

    Null stays null.  With ``strict`` a non-null text that does not parse
    fails the query (whatever the ANSI setting), as a load must not store
    silently wrong times.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = text.try_cast("timestamp_ntz")
    if not strict:
        return parsed
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable timestamp: "), text))
                  ).otherwise(parsed)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a ``TIMESTAMP_NTZ``, floored.

    Built from the calendar fields, so it reads the wall clock as UTC in any
    session time zone and floors fractions also before 1970.
    """
    return (F.unix_date(ts.cast("date")).cast("long") * 86400
            + F.hour(ts).cast("long") * 3600
            + F.minute(ts).cast("long") * 60
            + F.second(ts).cast("long"))


def text_epoch(text: Column | str, strict: bool = True) -> Column:
    """Epoch seconds of timestamp text (null for null)."""
    return epoch_seconds(parse_ts(text, strict))


def event_date(ts: Column) -> Column:
    """Calendar date as ``yyyy-MM-dd`` text."""
    return F.date_format(ts.cast("date"), "yyyy-MM-dd")


def event_hour(ts: Column) -> Column:
    """Hour of day 0-23 of the wall clock."""
    return F.hour(ts)
