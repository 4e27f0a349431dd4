"""Text normalisation and the two tokenisers of the spam filter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters, deleted by normalisation:
# !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PUNCTUATION_CLASS = "[" + "".join("\\" + ch for ch in ASCII_PUNCTUATION) + "]"

# White space that separates scoring tokens: Unicode White_Space plus the
# information separators U+001C to U+001F.
_SCORING_SPLIT = "(?U)[\\s\\x{1C}-\\x{1F}]+"


def binary_label(c: Column, positive: str) -> Column:
    """True only for exactly ``positive``; other text and null give false."""
    return c.eqNullSafe(F.lit(positive))


def normalize_text(c: Column) -> Column:
    """Lower-case (full Unicode mapping), then delete ASCII punctuation.

    Digits, non-ASCII letters and symbols such as ``£`` and all white space
    stay.  Null becomes the empty string.
    """
    return F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), _PUNCTUATION_CLASS, "")


def training_tokens(text: Column) -> Column:
    """Split at every single space: two spaces give an empty token, and an
    empty text gives one empty token; tabs and newlines do not split."""
    return F.split(text, " ", -1)


def scoring_tokens(text: Column) -> Column:
    """Split at runs of white space, dropping empty tokens."""
    return F.array_remove(F.split(text, _SCORING_SPLIT, -1), "")
