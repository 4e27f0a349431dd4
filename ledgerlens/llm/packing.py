"""Pack documents into sequences of a fixed length by exact complements."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import word_tokenizer
from ledgerlens.session import pinned

# Rows of one length are numbered in so many slices, so a length that a third of
# all pieces share is never sorted in one task.
SLICES = 256

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of each document: its token ids and ``end_id``, cut every ``capacity``.

    Null text counts as empty, which leaves ``end_id`` alone.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches):
        ids = word_tokenizer(tokenizer).ids
        for batch in batches:
            out = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = memoryview(ids(text.as_py() or b"") + end)
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at:at + 4 * capacity]
                    out.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*out) if out else [[]] * len(schema)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")) \
        .mapInArrow(cut, PIECES)


def fill_patterns(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each, using up ``counts``.

    First every length, longest first, takes the one, two or three shorter
    lengths that exactly fill its gap, as long as pieces of them are available.
    What is left is packed best-fit, longest first.  Pieces of one length are
    handled together, so the work depends on ``capacity``, not on their number.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns: list[tuple[tuple[int, ...], int]] = []

    def take(*lengths: int) -> bool:
        """As many sequences of these lengths as the pieces allow."""
        times = min(int(left[x]) // lengths.count(x) for x in set(lengths))
        if times:
            for x in lengths:
                left[x] -= times
            patterns.append((lengths, times))
        return times > 0

    def pairs(total: int) -> np.ndarray:
        """Lengths up to half of ``total`` whose complement to it is available too."""
        low = np.arange(1, total // 2 + 1)
        return low[(left[low] > 0) & (left[total - low] > 0)][::-1]

    take(capacity)
    for size in (1, 2, 3):
        for length in range(capacity - 1, 0, -1):
            gap = capacity - length
            if not left[length]:
                continue
            if size == 1:
                take(length, gap)
            elif size == 2:
                for low in pairs(gap):
                    take(length, int(gap - low), int(low))
                    if not left[length]:
                        break
            else:
                for high in np.flatnonzero(left[:gap - 1])[::-1]:
                    for low in pairs(int(gap - high)):
                        take(length, int(high), int(gap - high - low), int(low))
                        if not left[length] or not left[high]:
                            break
                    if not left[length]:
                        break

    open_: dict[int, list] = defaultdict(list)  # by gap: patterns with room, and their number
    for length in range(capacity - 1, 0, -1):
        count = int(left[length])
        while count:
            gap = next((g for g in range(length, capacity) if open_.get(g)), capacity)
            if gap == capacity:
                pattern, times = (), max(1, count // (capacity // length))
            else:
                pattern, times = open_[gap].pop()
            fit = min(gap // length, count)
            used = min(times, count // fit)
            if used < times and gap < capacity:
                open_[gap].append((pattern, times - used))
            count -= used * fit
            open_[gap - fit * length].append((pattern + (length,) * fit, used))
    return patterns + [x for group in open_.values() for x in group]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``)
    with ``sequence_id`` and ``offset``: their places in as few sequences as the
    method finds.  Sequences have no gaps and hold at most ``capacity``.

    Only the number of pieces of each length reaches the driver, at most
    ``capacity`` numbers.  Pieces are numbered within their length and look up
    their place by that number.
    """
    pieces = pinned(pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES))))
    counts = pinned(pieces.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n")))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # One slot for each place in a pattern: from which number of its length on,
    # in which sequence the first of these pieces goes, and at which offset.
    slots, taken, sequence = [], defaultdict(int), 0
    for pattern, times in fill_patterns(lengths, capacity):
        offset = 0
        for length in pattern:
            slots.append((length << 48 | taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    first, sequences, offsets = np.array(sorted(slots), dtype=np.int64).reshape(-1, 3).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() << 48 | number.to_numpy()
        slot = np.searchsorted(first, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + key - first[slot],
                             "offset": offsets[slot]})

    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    number = F.col("before") + F.row_number().over(inside) - 1
    return (pieces.join(starts, ["length", "slice"]).withColumn("number", number)
            .withColumn("place", place("length", "number"))
            .select(*[c for c in pieces.columns if c != "slice"], "place.*"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the token ids of all ``docs`` into sequences of at most ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset``.  Only documents longer than
    ``capacity`` are cut.  ``tokenizer`` is the path of a tokenizer file that all
    workers can read.  Null and empty texts give one piece that holds ``end_id``;
    repeated rows are packed one by one; other columns are ignored; an empty
    table gives an empty result.
    """
    return pack(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), capacity)
