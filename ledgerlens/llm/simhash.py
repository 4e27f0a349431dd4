"""Near-duplicates by SimHash fingerprints in vantage-point trees."""

from __future__ import annotations

from itertools import accumulate, combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.session import pinned

# Fingerprints that a shard holds at most, unless none of its vantage points splits it.
SHARD_SIZE = 20_000
# One fingerprint in so many is counted to find the large shards.
SAMPLE_STEP = 64
# Fingerprints that a leaf of a tree holds at most, and a shard that needs no tree.
LEAF_SIZE = 250
SMALL = 32
# Shingles counted at once, and fingerprints compared at once, to bound memory.
CHUNK = 1 << 16
ROWS = 64

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if it is set in over half of the
    hashes of its shingles, repeats included.

    Words are split at ASCII white space after lower-casing A to Z.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[min(shingle, len(words)):]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j - 1], 42) for i, j in zip(starts, ends)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def agreeing_blocks(max_bits: int) -> list[int]:
    """Masks of two blocks each, out of ``max_bits`` + 2 blocks of a fingerprint.

    Two fingerprints that differ in at most ``max_bits`` bits agree under at least one mask.
    """
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(edges)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_leaf(prints: np.ndarray, guests: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``max_bits``, from comparing ``prints`` with
    each other and with ``guests``.

    Only links that join two groups are kept, so a large group gives as many links as
    it has members, not as many as it has pairs.
    """
    own, prints = len(prints), np.concatenate([prints, guests])
    group = np.arange(len(prints))
    for at in range(0, own, ROWS):
        rows = np.arange(at, min(at + ROWS, own))
        for part in range(0, len(prints), CHUNK):
            near = np.bitwise_count(prints[rows, None] ^ prints[None, part:part + CHUNK]) <= max_bits
            itself = (rows >= part) & (rows < part + CHUNK)
            for i in np.flatnonzero(near.sum(axis=1) > itself):
                met = np.unique(np.append(group[part:part + CHUNK][near[i]], group[rows[i]]))
                if len(met) > 1:
                    group[np.isin(group, met)] = met[0]
    linked = np.flatnonzero(group != np.arange(len(prints)))
    return prints[linked], prints[group[linked]]


def tree_leaves(prints: np.ndarray, guests: np.ndarray, max_bits: int):
    """Leaves of a vantage-point tree over ``prints``, each with the guests that may link
    to it.

    A branch holds the fingerprints on one side of a sphere around a vantage point.  By
    the triangle inequality only those within ``max_bits`` of the sphere can link across
    it, so only they visit the other side.  A branch that no sphere makes smaller by a
    tenth is a leaf.
    """
    todo = [(prints, guests)]
    while todo:
        own, visiting = todo.pop()
        if len(own) > LEAF_SIZE:
            away, visitors_away = (np.bitwise_count(x ^ own[0]).astype(int) for x in (own, visiting))
            far = np.cumsum(np.bincount(away, minlength=65 + max_bits))
            larger = np.maximum(far[max_bits:], len(own) - far[:len(far) - max_bits])
            radius = int(larger.argmin())
            if larger[radius] < 0.9 * len(own):
                crossing = own[(away > radius) & (away <= radius + max_bits)]
                todo.append((own[away <= radius],
                             np.concatenate([crossing, visiting[visitors_away <= radius + max_bits]])))
                todo.append((own[away > radius], visiting[visitors_away > radius - max_bits]))
                continue
        yield own, visiting


def link_shards(shard: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each of several whole shards, which lie one after the other."""
    first = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
    size = np.diff(np.append(first, len(shard)))
    small = np.repeat(size <= SMALL, size)
    key, value = shard[small], prints[small]
    found = []
    for step in range(1, int(size[size <= SMALL].max(initial=1))):
        near = (key[step:] == key[:-step]) & (np.bitwise_count(value[step:] ^ value[:-step]) <= max_bits)
        found.append((value[step:][near], value[:-step][near]))
    for start, many in zip(first[size > SMALL], size[size > SMALL]):
        held, own = prints[start:start + many], home[start:start + many]
        found += [link_leaf(*leaf, max_bits) for leaf in tree_leaves(held[own], held[~own], max_bits)]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (prints[:0], prints[:0])


def whole_shards(batches):
    """The rows of sorted batches as arrays, cut between shards only."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        cut = int(np.searchsorted(columns[0], columns[0][-1]))
        if cut or (held and held[-1][0][-1] != columns[0][0]):
            held.append([c[:cut] for c in columns])
            yield [np.concatenate(x) for x in zip(*held)]
            held = []
        held.append([c[cut:] for c in columns])
    if held:
        yield [np.concatenate(x) for x in zip(*held)]


def large_shards(rows: DataFrame, max_bits: int) -> DataFrame:
    """``shard``, estimated ``size``, a ``vantage`` point, and the ``radius`` around it that
    leaves the smallest larger side, with the size of that side (``left``).

    One print in ``SAMPLE_STEP`` is counted.  The estimate decides how a shard is dealt
    over tasks, never which fingerprints are compared.
    """
    counted = rows.where(F.pmod(F.xxhash64("print", F.lit("size")), F.lit(SAMPLE_STEP)) == 0)
    sizes = counted.groupBy("shard").agg((F.count(F.lit(1)) * SAMPLE_STEP).alias("size"),
                                         F.min_by("print", F.xxhash64("print", "shard")).alias("vantage")) \
        .where(F.col("size") > SHARD_SIZE)
    away = F.bit_count(F.col("print").bitwiseXOR(F.col("vantage")))
    spheres = counted.join(sizes, "shard").groupBy("shard", "size", "vantage", "home", away.alias("away")) \
        .agg((F.count(F.lit(1)) * SAMPLE_STEP).alias("n")).groupBy("shard", "size", "vantage") \
        .agg(F.collect_list(F.struct("away", "home", "n")).alias("spheres"))  # at most 65 distances each

    def total(which):
        return F.aggregate("spheres", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.when(which(s), s["n"]).otherwise(0))

    sides = F.transform("spheres", lambda at: F.struct(
        F.greatest(total(lambda s: s["away"] <= at["away"] + max_bits),
                   total(lambda s: s["away"] > at["away"] - F.when(s["home"], 0).otherwise(max_bits))).alias("left"),
        at["away"].alias("radius")))
    return spheres.withColumn("best", F.array_min(sides)).select("shard", "size", "vantage", "best.*")


def route_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each ``print`` with every ``shard`` that it visits, and whether it lives there.

    A shard holds the fingerprints that agree in two blocks.  A large one is split by
    distance to a vantage point, again and again, and only fingerprints near the boundary
    visit the other side.  What no vantage point splits is dealt over several shards
    that all its fingerprints visit.
    """
    keys = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask).cast("long")))
            for i, mask in enumerate(agreeing_blocks(max_bits))]
    rows = prints.select(F.explode(F.array(*keys)).alias("shard"), "print", F.lit(True).alias("home"))
    home, radius = F.col("home"), F.col("radius")
    away = F.bit_count(F.col("print").bitwiseXOR(F.col("vantage")))
    while True:
        large = pinned(large_shards(rows, max_bits))
        if large.isEmpty():
            return rows
        splits = large.where(F.col("left") < 0.9 * F.col("size"))
        last = splits.isEmpty()
        if last:
            parts = F.ceil(F.col("size") / SHARD_SIZE)
            mine = F.pmod(F.xxhash64("print", F.lit("part")), parts)
            moves = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda part: F.struct(
                F.xxhash64("shard", part).alias("shard"), (home & (mine == part)).alias("home")))
        else:
            near = F.struct(F.xxhash64("shard", F.lit("near")).alias("shard"), (home & (away <= radius)).alias("home"))
            far = F.struct(F.xxhash64("shard", F.lit("far")).alias("shard"), home.alias("home"))
            moves = F.array_compact(F.array(F.when(away <= radius + max_bits, near),
                                            F.when(away > F.when(home, radius).otherwise(radius - max_bits), far)))
        stays = F.array(F.struct("shard", "home"))
        rows = rows.join(large if last else splits, "shard", "left") \
            .select("print", F.explode(F.when(F.col("size").isNull(), stays).otherwise(moves)).alias("to")) \
            .select("to.shard", "print", "to.home")
        if last:
            return rows
        rows = pinned(rows)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``print`` values within ``max_bits``."""
    def link(batches):
        for rows in whole_shards(batches):
            a, b = link_shards(*rows, max_bits)
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return route_prints(prints, max_bits).repartition("shard").sortWithinPartitions("shard") \
        .mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each row.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; the
    component is the smallest id that links lead to, the document's own included.
    The search is exact.  Null, empty and blank texts have the fingerprint 0 and
    link like any other.  A null id counts only where a component has no other.
    Repeated rows are kept; other columns are ignored; an empty table gives an
    empty result.
    """
    @F.pandas_udf("long")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or b"", shingle) for t in text], dtype="int64")

    rows = pinned(docs.select(F.col(id_col).alias("doc_id"),
                              fingerprint(F.col(text_col).cast("binary")).alias("print")))
    prints = pinned(rows.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(prints.select("print"), max_bits))
    prints = prints.join(roots.withColumnRenamed("node", "print"), "print", "left") \
        .withColumn("root", F.coalesce("root", "print"))
    firsts = pinned(prints.groupBy("root").agg(F.min("first").alias("component_id")))
    prints = prints.join(firsts, "root").select("print", "component_id")
    return rows.join(prints, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id of each component, columns unchanged.

    Rows that share an id stay or go together.
    """
    found = near_duplicates(docs, shingle, max_bits, id_col, text_col)
    stay = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .select(F.struct("doc_id").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_col).alias("doc_id")).alias("key"))
    return rows.join(stay, "key", "left_semi").select("row.*")
