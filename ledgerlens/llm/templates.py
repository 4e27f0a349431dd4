"""Line dedup by a tree of log templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import pinned

VARIABLE = "<*>"
# Of the words after the leading ones, one in so many may be a variable field.
WORDS_PER_FIELD = 3
# A word in at least one of so many lines of a template is no value of a variable field
# when it comes to what stays: each such word keeps a line of its own.
COMMON = 10
# Documents are picked by their digests in so many classes, which bounds the broadcast.
CLASSES = 1 << 18


def _masked(text: Column) -> Column:
    """Every token with a digit counts as a variable field."""
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, r"[^\s0-9]*[0-9]\S*", VARIABLE)).otherwise(text)


def _lines(rows: DataFrame) -> DataFrame:
    """The lines of ``rows`` that are not blank, with their tokens and a hash of them in 128 bits."""
    lines = rows.select("key", F.posexplode(F.split("text", "\n")).alias("line", "value"))
    return lines.where(F.col("value").rlike(r"\S")) \
        .select("key", "line", F.split(F.trim("value"), r"\s+").alias("tokens")) \
        .withColumn("form", F.struct(F.xxhash64("tokens").alias("a"), F.xxhash64(F.lit(1), "tokens").alias("b")))


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines whose numbers are ``dropped``: the stretches between them."""
    lines = F.split(text, "\n")
    ends = F.concat(F.array(F.lit(-1)), F.array_sort(dropped), F.array(F.size(lines)))
    # Both lists are bound to a name first, so that they are made once and not for every stretch.
    kept = F.transform(F.array(F.struct(lines.alias("lines"), ends.alias("ends"))), lambda x: F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(x["ends"]) - 1),
        lambda i: F.slice(x["lines"], F.get(x["ends"], i - 1) + 2, F.get(x["ends"], i) - F.get(x["ends"], i - 1) - 1))))
    return F.array_join(F.get(kept, F.lit(0)), "\n")


def _templates(rows: DataFrame, forms: DataFrame, depth: int, min_docs: int) -> DataFrame:
    """``form`` and ``keeper`` of the lines whose template recurs in ``min_docs`` documents."""
    # A leaf needs enough documents and two different lines; few lines are left after this.
    leaves = forms.where(F.col("leaf").isNotNull()).groupBy("leaf") \
        .agg(F.sum("n").alias("total"), F.count("form").alias("forms")) \
        .where((F.col("total") >= min_docs) & (F.col("forms") > 1)).select("leaf")
    forms = pinned(forms.join(pinned(leaves), "leaf"))

    # The words of each line come from one of the documents that hold it.
    def part(digest: str) -> Column:
        return F.pmod(F.col(digest), F.lit(CLASSES)).alias("part")

    holders = rows.select("*", part("key.digest")) \
        .join(F.broadcast(forms.select(part("holder")).distinct()), "part", "left_semi")
    found = _lines(holders).withColumn("holder", F.col("key.digest")).join(forms, ["form", "holder"])
    tokens = F.split(_masked(F.array_join("tokens", " ")), " ")
    found = found.dropDuplicates(["form"]).select("form", "leaf", "n", "first", tokens.alias("tokens")) \
        .where(F.size(F.array_remove("tokens", VARIABLE)) > 1)
    words = pinned(found.select("form", "leaf", "n", "first", F.posexplode(
        F.slice("tokens", depth + 1, F.size("tokens"))).alias("at", "word")))

    # Words that belong to a template are in all of its lines, values of a field in some.
    place = ["leaf", "at", "word"]
    counts = pinned(words.groupBy(place).agg(F.sum("n").alias("docs")))
    lines = words.join(counts, place).groupBy("form", "leaf", "n", "first") \
        .agg(F.array_sort(F.collect_list(F.struct("at", "word", "docs"))).alias("words"))
    ranks = F.sort_array(F.transform(F.filter("words", lambda w: w["word"] != VARIABLE), lambda w: w["docs"]), False)
    fixed = F.size("ranks") - F.floor(F.size("ranks") / WORDS_PER_FIELD).cast("int")
    lines = lines.withColumn("ranks", ranks) \
        .withColumn("level", F.coalesce(F.get("ranks", fixed - 1), F.lit(0)))

    def template(level: Column) -> Column:
        return F.xxhash64("leaf", F.transform("words", lambda w: F.when(w["docs"] >= level, w["word"])
                                              .otherwise(VARIABLE)))

    common = F.least("level", F.greatest(F.lit(min_docs), F.col("level") / COMMON))
    lines = pinned(lines.select("form", "n", "first", template(F.col("level")).alias("template"),
                                template(common).alias("variant")))
    recurring = pinned(lines.groupBy("template").agg(F.sum("n").alias("docs"))
                       .where(F.col("docs") >= min_docs).select("template"))
    keepers = pinned(lines.groupBy("template", "variant").agg(F.min("first").alias("keeper")))
    return lines.join(recurring, "template").join(keepers, ["template", "variant"]).select("form", "keeper")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         depth: int = 3, min_tokens: int = 5, min_docs: int = 10) -> DataFrame:
    """``docs`` without the lines that recur in other rows, except in the row of the
    smallest id: ``doc_id``, ``text``, ``n_lines`` and ``n_dropped``.

    A line recurs when a second row holds the same tokens.  Lines of fewer than
    ``min_tokens`` tokens are often the same by chance, so they need ``min_docs`` rows.
    So do templates: longer lines that differ in their variable fields only.

    The tree of templates has a fixed depth: the number of tokens, then the first
    ``depth`` tokens.  In a leaf, tokens with a digit are variable fields, and so are
    words that are rarer in their place than the fixed words of their line.  At least
    two thirds of the words after the leading ones are fixed.  A leaf can hold any
    number of templates.

    Lines end at a line feed; blank ones always stay.  The first document keeps its
    lines so that text shared by whole copies survives once.  Null text counts as
    empty and comes back empty.  Rows that repeat both id and text count once and are
    treated alike.  Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")) \
        .withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("digest")))

    size = F.size("tokens")
    leaf = F.when(size >= min_tokens, F.xxhash64(size, _masked(F.array_join(F.slice("tokens", 1, depth), " "))))
    lines = pinned(_lines(rows).select("key", "line", "form", leaf.alias("leaf")))

    # Each different line with its documents; a very common line is one row from here on.
    forms = pinned(lines.groupBy("key", "form", "leaf").agg(F.lit(1).alias("one")).groupBy("form", "leaf").agg(
        F.count("one").alias("n"), F.min("key.doc_id").alias("first"), F.min("key.digest").alias("holder")))
    same = forms.where(F.col("n") >= F.when(F.col("leaf").isNull(), min_docs).otherwise(2)) \
        .select("form", F.col("first").alias("keeper"))
    # What joins is stored first, so that adaptive execution can split a busy line.
    recurring = pinned(same.union(_templates(rows, forms, depth, min_docs))
                       .groupBy("form").agg(F.min("keeper").alias("keeper")))

    dropped = lines.join(recurring, "form").where(~F.col("key.doc_id").eqNullSafe(F.col("keeper"))) \
        .groupBy("key").agg(F.collect_set("line").alias("dropped"))
    return rows.join(dropped, "key", "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("dropped"))).alias("text"),
        F.size(F.split("text", "\n")).alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped"))
