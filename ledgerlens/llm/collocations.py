"""Phrases whose words belong together, mined from exact phrase counts."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.phrase_counts import Automaton, group_of, split_words
from ledgerlens.session import pinned

# Bytes of text that one automaton is built from, and that share one group of phrases.
SHARD_BYTES = 6 << 20
GROUP_BYTES = 12 << 20
# Arcs of received automata that wait to be joined.
WAITING = 1_500_000
# Copies of each group's automaton that look up parts, so that no task has all requests
# for a frequent part.
LOOKUPS = 16

UNKNOWN = "und"
PACKED = "lang string, part int, automaton binary"


def _shards(longest: int, groups: int, shard_bytes: int):
    """Build automata from the texts of a task and cut them into groups."""
    def build(batches):
        texts, held = defaultdict(list), 0

        def packed():
            for lang, found in texts.items():
                for group, part in Automaton.of_words(split_words(found), longest).split(groups):
                    yield pa.record_batch([pa.array([lang]), pa.array([group], pa.int32()),
                                           pa.array([part.pack()], pa.binary())], ["lang", "part", "automaton"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts[lang].append(text)
                held += len(text)
                if held >= shard_bytes:
                    yield from packed()
                    texts, held = defaultdict(list), 0
        yield from packed()
    return build


def _union(least: int):
    """Join the automata of each group, which arrive one group after the other."""
    def join(batches):
        key, whole, waiting = None, [], 0

        def done():
            found = Automaton.union(whole)
            return pa.record_batch([pa.array([key[0]]), pa.array([key[1]], pa.int32()),
                                    pa.array([int(found.arcs[0][2].sum())], pa.int64()),
                                    pa.array([found.frequent(least).pack()], pa.binary())],
                                   ["lang", "part", "words", "automaton"])

        for batch in batches:
            for lang, part, data in zip(*(c.to_pylist() for c in batch.columns)):
                if key != (lang, part):
                    if key:
                        yield done()
                    key, whole, waiting = (lang, part), [], 0
                whole.append(Automaton.unpack(data))
                waiting += whole[-1].size()
                if waiting > max(WAITING, whole[0].size()):
                    whole, waiting = [Automaton.union(whole)], 0
        if key:
            yield done()
    return join


def _requests(least: int, groups: int):
    """For each frequent phrase, what must be known of it: the counts of both parts of each
    cut, and for the phrases one word shorter within it, that it holds them."""
    def ask(batches):
        for batch in batches:
            for lang, data in zip(batch["lang"].to_pylist(), batch["automaton"].to_pylist()):
                rows = []
                for words, n in Automaton.unpack(data).phrases(least):
                    phrase = b" ".join(words)
                    for k in range(1, len(words)):
                        for first, part in ((True, words[:k]), (False, words[k:])):
                            rows.append((lang, phrase, n, None, k, first, b" ".join(part), group_of(part, groups)))
                    if len(words) > 2:
                        rows += [(lang, b" ".join(part), None, n, None, None, None, None) for part in (words[1:], words[:-1])]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.int32()))],
                        ["lang", "phrase", "a", "longer", "k", "first", "words", "part"])
    return ask


def _look_up(least: int):
    """Answer requests with the automaton that precedes them."""
    def answer(batches):
        counts = {}
        for batch in batches:
            found = []
            for data, words in zip(batch["automaton"].to_pylist(), batch["words"].to_pylist()):
                if data is not None:
                    counts = {b" ".join(p): n for p, n in Automaton.unpack(data).phrases(least)}
                found.append(None if data is not None else counts[words])
            yield pa.record_batch([*(batch[c] for c in ("lang", "phrase", "a", "k", "first")), pa.array(found, pa.int64())],
                                  ["lang", "phrase", "a", "k", "first", "n"])
    return answer


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, least: int = 30,
                 top: int = 2000, within: int = 80, shard_bytes: int = SHARD_BYTES, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most: ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, ``least`` or more, scores
    2,000,000 a / (l + r) for its weakest cut, whose parts occur ``l`` and ``r`` times.
    Phrases that mostly (``within`` per cent) occur inside one longer phrase are left out.
    ``n`` is the number of words of the language.  Counts are exact and cover all texts.

    Each task turns its texts into automata of phrase counts and cuts them into groups by
    the first words.  Automata of one group are joined, then answer how often the parts of
    phrases occur.  Null languages are ``und``, null texts are empty, repeated rows count
    again, other columns are ignored, and an empty table has no phrases.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups = int(size // group_bytes) + 1

    shards = rows.mapInArrow(_shards(longest, groups, shard_bytes), PACKED)
    joined = pinned(shards.repartition(groups, "lang", "part").sortWithinPartitions("lang", "part")
                    .mapInArrow(_union(least), "lang string, part int, words long, automaton binary"))

    asked = pinned(joined.select("lang", "automaton").repartition(groups).mapInArrow(
        _requests(least, groups), "lang string, phrase string, a long, longer long, k int, first boolean, words binary, part int"))
    copy = F.pmod(F.xxhash64("phrase"), F.lit(LOOKUPS)).cast("int")
    requests = asked.where("k is not null").select("lang", "part", copy.alias("copy"), "phrase", "a", "k", "first", "words")
    tables = joined.select("lang", "part", F.explode(F.sequence(F.lit(0), F.lit(LOOKUPS - 1))).alias("copy"), "automaton")
    answers = tables.unionByName(requests, allowMissingColumns=True).repartition("lang", "part", "copy") \
        .sortWithinPartitions("lang", "part", "copy", F.col("automaton").isNull()) \
        .select("lang", "phrase", "a", "k", "first", "words", "automaton") \
        .mapInArrow(_look_up(least), "lang string, phrase string, a long, k int, first boolean, n long").where("n is not null")

    facts = answers.unionByName(asked.where("k is null").select("lang", "phrase", "longer"), allowMissingColumns=True)
    cuts = [F.when(F.col(f"l{k}").isNotNull(), F.struct(
        F.expr(f"(cast(a as decimal(20, 0)) * 2000000) div (cast(l{k} as decimal(20, 0)) + r{k})").alias("score"),
        F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))) for k in range(1, longest)]
    weakest = F.array_min(F.array_compact(F.array(*cuts)))
    known = facts.groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), F.max("longer").alias("longer"),
        *[F.max(F.when((F.col("k") == k) & (F.col("first") == side), F.col("n"))).alias(f"{name}{k}")
          for k in range(1, longest) for name, side in (("l", True), ("r", False))])
    alone = F.expr(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {int(within)}")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = known.where(alone).select("lang", "phrase", "a", weakest.alias("cut")) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = joined.groupBy("lang").agg(F.sum("words").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                              "n", "cut.score")
