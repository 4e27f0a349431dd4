"""Exact duplicates by a tree-merge of sorted digest runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import ascii_lower
from ledgerlens.session import pinned

# One round merges the runs of 2**ROUND_BITS partitions.  There are at least two
# rounds, and more for tables of over PART_ROWS rows a partition.
ROUND_BITS = 3
PART_ROWS = 4_000_000
# Entries of a stored block of a run.
BLOCK = 2048

# A different text in a run: its SHA-256 digest as four numbers, its length in bytes, the best id so
# far, whether that id is known (not null), and its rows so far.
ENTRY = np.dtype([("digest", "<u8", (4,)), ("bytes", "<i8"), ("best", "<i8"), ("known", "<i8"), ("rows", "<i8")])


def fold(entries: np.ndarray, largest: bool) -> np.ndarray:
    """``entries`` in order of their digests, equal texts as one entry with the best id.

    Texts are equal if both their whole digests and their lengths agree.
    """
    digest = entries["digest"]
    best = ~entries["best"] if largest else entries["best"]
    order = np.lexsort((best, -entries["known"], entries["bytes"], *digest.T[::-1]))
    entries, digest = entries[order], digest[order]
    new = np.ones(len(entries), dtype=bool)
    new[1:] = (digest[1:] != digest[:-1]).any(axis=1) | (entries["bytes"][1:] != entries["bytes"][:-1])
    first = np.flatnonzero(new)
    folded = entries[first]
    if len(first):
        folded["rows"] = np.add.reduceat(entries["rows"], first)
    return folded


def _digest_bytes(entries: np.ndarray) -> pa.Array:
    return pa.array([d.tobytes() for d in entries["digest"].astype(">u8")], pa.binary())


def merge(blocks: Iterable[np.ndarray], largest: bool) -> Iterator[np.ndarray]:
    """One sorted run from the blocks of several, which come in order of their first digests.

    What lies before the first digest of the newest block is complete and moves on.
    So only about one block of each run is held at a time.
    """
    held, size, rest = [], 0, 0
    for block in blocks:
        if size > 2 * rest + BLOCK:
            run = fold(np.concatenate(held), largest)
            done = np.searchsorted(run["digest"][:, 0], block["digest"][0, 0])
            yield run[:done]
            held, size, rest = [run[done:]], len(run) - done, len(run) - done
        held.append(block)
        size += len(block)
    if held:
        yield fold(np.concatenate(held), largest)


def _leaf_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Sorted rows (digest, bytes, doc_id) as blocks of a run."""
    for batch in batches:
        if batch.num_rows:
            digest, size, doc_id = batch.columns
            block = np.zeros(batch.num_rows, dtype=ENTRY)
            block["digest"] = np.frombuffer(b"".join(digest.to_pylist()), dtype=">u8").reshape(-1, 4)
            block["bytes"] = size.to_numpy()
            block["best"] = doc_id.fill_null(0).to_numpy()
            block["known"] = doc_id.is_valid().to_numpy(zero_copy_only=False)
            block["rows"] = 1
            yield block


def _stored_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for entries in batch.column("entries"):
            yield np.frombuffer(entries.as_buffer(), dtype=ENTRY)


def _merge_runs(rows: DataFrame, sources, bits: int, largest: bool) -> DataFrame:
    """Turn blocks of each partition into one run, stored in blocks that end where the
    next ``ROUND_BITS`` bits after the first ``bits`` of a digest change (``slice``)."""
    def step(batches):
        for run in merge(sources(batches), largest):
            place = (run["digest"][:, 0] >> np.uint64(64 - bits - ROUND_BITS)) % np.uint64(1 << ROUND_BITS)
            cuts = np.union1d(np.flatnonzero(np.diff(place)) + 1, np.arange(0, len(run), BLOCK)).astype(int)
            yield pa.record_batch({
                "slice": pa.array(place[cuts].astype(np.int32)),
                "first": _digest_bytes(run[cuts]),
                "entries": pa.array([run[i:j].tobytes() for i, j in zip(cuts, [*cuts[1:], len(run)])], pa.binary())})

    return rows.mapInArrow(step, "slice int, first binary, entries binary")


def merged_texts(rows: DataFrame, largest: bool = False, part_rows: int = PART_ROWS) -> DataFrame:
    """``digest``, ``bytes``, ``keep_id`` and ``group_size`` of each different text of
    ``rows`` (``digest``, ``bytes``, ``doc_id``).

    Each partition sorts its rows into a run with one entry for each text.  In each
    round, partitions whose numbers differ in one group of bits exchange slices of
    their runs by the same bits of the digests, and each merges what it gets in one
    pass.  After the last round a partition's number is the start of its digests, so
    all that is known of a text has met, and every partition holds a small range.
    """
    rounds = 2
    while part_rows << (ROUND_BITS * rounds) < rows.count():
        rounds += 1
    bits = ROUND_BITS * rounds
    runs = _merge_runs(rows.select("digest", "bytes", F.col("doc_id").cast("long")).sortWithinPartitions("digest"),
                       _leaf_blocks, 0, largest)
    for turn in range(rounds):
        # The bits of this round come from the digest, all others from the present partition.
        low = bits - ROUND_BITS * (turn + 1)
        here = F.spark_partition_id() % (1 << bits)
        target = here.bitwiseAND(~(((1 << ROUND_BITS) - 1) << low)) + F.shiftleft("slice", low)
        runs = runs.withColumn("target", target).repartitionById(1 << bits, "target") \
            .sortWithinPartitions("first").select("entries")
        if turn < rounds - 1:
            runs = _merge_runs(runs, _stored_blocks, ROUND_BITS * (turn + 1), largest)

    def texts(batches):
        for run in merge(_stored_blocks(batches), largest):
            yield pa.record_batch({
                "digest": _digest_bytes(run),
                "bytes": pa.array(run["bytes"]),
                "keep_id": pa.array(run["best"], mask=run["known"] == 0),
                "group_size": pa.array(run["rows"])})

    return runs.mapInArrow(texts, "digest binary, bytes long, keep_id long, group_size long")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: its id (``doc_id``), the id that stays for its
    text (``keep_id``), how many rows have the text (``group_size``), whether this
    row stays (``kept``) and the digest of the text (``text_sha256``).

    Sorted runs of digests merge in rounds (see ``merged_texts``).  Only the best id of
    equal digests moves on, so a text that fills a third of the table is one entry in
    each run.  Equality is verified at every level on the whole SHA-256 digest together
    with the text's length in bytes.

    Ids are whole numbers.  Texts are equal when they are identical after lower-casing
    A to Z.  Null counts as empty text.  ``keep`` is ``smallest`` or ``largest``; a null
    id stays only in a group that has no other.  Rows that repeat both id and text are
    all marked alike.  Other columns are ignored; an empty table gives an empty result.
    """
    largest = {"smallest": False, "largest": True}[keep]
    text = ascii_lower(F.col(text_col))
    rows = pinned(docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").cast("long").alias("bytes")))

    # As both sides are stored, adaptive execution can split the rows of a frequent
    # text over several tasks.
    return rows.join(pinned(merged_texts(rows, largest)), ["digest", "bytes"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "smallest") -> DataFrame:
    """``docs`` with one row for each different text, all columns unchanged.

    Rows that repeat both id and text count as copies too, so one of them stays.
    """
    groups = copy_groups(docs, id_col, text_col, keep)
    stay = groups.where("kept").select(
        F.struct("doc_id", "text_sha256").alias("key")).distinct()
    key = F.struct(F.col(id_col).alias("doc_id"),
                   F.sha2(ascii_lower(F.col(text_col)), 256).alias("text_sha256"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return (rows.join(stay, "key", "left_semi").dropDuplicates(["key"]).select("row.*"))
