"""Helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case letters A to Z and their lower-case forms; no other letter changes.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A word: any run of characters other than the space and the ASCII controls
# from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Null as empty text, A to Z in lower case."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
