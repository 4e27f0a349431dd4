"""Secrets in text: strong patterns, and weak ones linked to their other parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import pinned

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_ID = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# Parts that mean little alone: a bare 40-character key, the address of a service, and
# identifiers that come with such a key: temporary and service ones of AWS, HMAC ones of Google.
BARE_KEY = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?"
IDENTIFIER = r"(?<![A-Za-z0-9+/=])(?:(?:ASIA|ABIA|ACCA)[A-Z0-9]{14,}|GOOG[A-Z0-9]{16,})(?![A-Za-z0-9+/=])"

KINDS = ("assign", "access", "hex", "key", "endpoint", "identifier")
SPAN = "struct<start:int,kind:int,end:int>"
# Matches whose spans are gathered in one list before it joins those of the text.
BLOCK = 256


def _spans(text: Column, pattern: str, kind: str, keep=Column.isNotNull) -> Column:
    """Spans of the non-overlapping matches, or of those for which ``keep(match)`` holds.

    Positions are code points: the text between matches and the matches
    themselves alternate, and their lengths add up.  Spans are gathered in blocks,
    as each step copies the list it adds to.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    code = F.lit(KINDS.index(kind))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), code.alias("kind"), end.alias("end"))
        found = F.when(F.coalesce(keep(piece["match"]), F.lit(False)),
                       F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(f"array<{SPAN}>")

    def block_step(state: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("found")), step, lambda inner: F.struct(
            inner["at"].alias("at"), F.concat(state["found"], F.array(inner["found"])).alias("found")))

    # The pieces are bound to a name first, so that they are found once and not for every block.
    blocks = F.flatten(F.transform(F.array(pieces), lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda i: F.slice(p, i, BLOCK))))
    found = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("found")),
                        block_step, lambda state: F.flatten(state["found"]))
    return F.when(F.exists(matches, keep), found).otherwise(none)


def _of(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin([KINDS.index(k) for k in kinds]))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """The rows of ``parts`` (``row_id``, ``span``) with a row of ``others`` that starts
    at most ``scope`` characters away in the same text.

    Both sides meet in stretches of ``scope`` characters.  Of the others in a
    stretch only the first and the last start matter, so many parts in one text
    never form pairs.
    """
    stretch = F.floor(F.col("span.start") / scope)
    ends = others.groupBy("row_id", stretch.alias("stretch")).agg(
        F.min("span.start").alias("first"), F.max("span.start").alias("last"))
    reach = parts.withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    at = F.col("span.start")
    close = (F.abs(at - F.col("first")) <= scope) | (F.abs(at - F.col("last")) <= scope)
    return reach.join(ends, ["row_id", "stretch"]).where(close).select("row_id", "span").distinct()


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scope: int = 400) -> DataFrame:
    """Secrets of each row of ``docs``: ``doc_id``, the number of spans of each base
    kind, and the base spans and all spans listed as ``kind:start:end``.

    Base spans stand on their own: values of 12 or more characters assigned to a
    name such as ``password``, access identifiers of 18 or more and runs of 16 or
    more hexadecimal digits.  A bare 40-character key is reported only with an
    access identifier within ``scope`` characters, and a service address only with
    both an access identifier and a secret.  Access identifiers of further kinds link
    in the same way, and are reported only with a secret.  The two halves of a leaked credential
    are thus found together, while checksums and ordinary links are left alone.

    Null text counts as empty.  Repeated rows give repeated results, null ids
    included.  Other columns are ignored; an empty table gives an empty result.
    """
    def value(match: Column) -> Column:
        return F.regexp_extract(match, ASSIGNMENT, 2)

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"),
                       F.col(id_col).alias("doc_id"), text.alias("text"))
    text = F.col("text")
    rows = rows.withColumn("base", F.concat(
        _spans(text, ASSIGNMENT, "assign", lambda m: F.length(value(m)) >= 12),
        _spans(text, ACCESS_ID, "access"), _spans(text, HEX, "hex")))
    rows = rows.withColumn("access", F.concat(_of(F.col("base"), "access"), _spans(text, IDENTIFIER, "identifier")))
    # Only texts with an access identifier can complete a weak part.
    weak = F.concat(_spans(text, BARE_KEY, "key"), _spans(text, ENDPOINT, "endpoint"),
                    _of(F.col("access"), "identifier"))
    apart = F.filter(weak, lambda w: ~F.exists("base", lambda b: (
        b["start"] < w["end"]) & (w["start"] < b["end"])))
    rows = pinned(rows.withColumn("weak", F.when(F.size("access") > 0, apart)
                                  .otherwise(F.array().cast(f"array<{SPAN}>"))).drop("text"))

    def parts(column: str, *kinds: str) -> DataFrame:
        return rows.where(F.size("weak") > 0).select(
            "row_id", F.explode(_of(F.col(column), *kinds)).alias("span"))

    access = parts("access", "access", "identifier")
    keys = _near(parts("weak", "key"), access, scope)
    found = parts("base", "assign").union(keys)
    endpoints = _near(_near(parts("weak", "endpoint"), access, scope), found, scope)
    identifiers = _near(parts("weak", "identifier"), found, scope)
    linked = keys.union(endpoints).union(identifiers).groupBy("row_id").agg(F.collect_list("span").alias("linked"))
    more = F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))
    return rows.join(linked, "row_id", "left").select(
        "doc_id", *[F.size(_of(F.col("base"), k)).cast("long").alias(f"n_{k}")
                    for k in ("assign", "access", "hex")],
        _listed(F.col("base")).alias("base_spans"),
        _listed(F.concat("base", more)).alias("spans"))
