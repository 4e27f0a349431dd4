"""Small predicates and derivations used across the payment jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ip_country(address: Column | str) -> Column:
    """Country tag of an address: its text before the first dot.

    ``GB.12.34.56`` gives ``GB``; text without a dot (IPv6) is kept whole; null
    stays null.  This reads the tag the exporter writes, it is not a GeoIP
    lookup.
    """
    address = F.col(address) if isinstance(address, str) else address
    return F.substring_index(address, ".", 1)


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality: one null gives true, two nulls give false."""
    return ~a.eqNullSafe(b)


def is_exactly(c: Column, value: str) -> Column:
    """True only for exactly ``value``; null gives false."""
    return c.eqNullSafe(F.lit(value))
