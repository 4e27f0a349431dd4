"""Token-id files: the ids of a tokenized corpus, entropy-coded so that any block decodes alone.

A folder holds one table of token frequencies (``frequencies``, Parquet) and files of
blocks (``blocks``).  A block is whole documents in id order: a header, the documents'
ids and lengths, checkpoints, and the words of a range asymmetric numeral system (rANS)
that all blocks share the table of.  ``LANES`` coder states take the tokens in turn, so
numpy codes a step of all lanes at once.  Every ``STEPS`` steps the states are kept as a
checkpoint; decoding starts at all checkpoints of a block at the same time.
"""

from __future__ import annotations

import functools
import struct
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.tokens import _byte_of
from ledgerlens.session import pinned

LANES, STEPS = 1024, 256
SECTION = LANES * STEPS
# Frequencies add up to 2**SHARE_BITS, so as many different tokens at most can be coded.
SHARE_BITS = 20
LOW = np.uint64(1 << 31)
# A block is closed once it holds so many tokens, and a file has so many blocks at most.
BLOCK_TOKENS = 1 << 20
FILE_BLOCKS = 32
MARK = b"\nrANS-1\n"
HEADER = struct.Struct("<IqqqqI")
NO_ID = -(1 << 63)

# How byte-level tokenizers split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# ---- tokenizing ------------------------------------------------------------------

class ByteTokenizer:
    """Ids of a tokenizer file of the kind: bytes merged within words that take the space
    before them along.

    Texts within Latin-1 are merged by ``tiktoken``, which takes the same merges several
    times faster; all others go through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        byte, special = _byte_of(), {t.content for t in self.whole.get_added_tokens_decoder().values()}
        ranks = {bytes(byte[c] for c in token): i for token, i in self.whole.get_vocab().items() if token not in special}
        self.merges = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")
        return self.merges.encode_to_numpy(text, disallowed_special=())


@functools.cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for each file and Python worker."""
    return ByteTokenizer(path)


# ---- coding ----------------------------------------------------------------------

def shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to ``2**SHARE_BITS``, at least 1 where a token occurs."""
    seen, total = int((counts > 0).sum()), 1 << SHARE_BITS
    if seen > total:
        raise ValueError(f"{seen} different tokens are more than {total}")
    if not seen:
        return np.zeros(len(counts), np.uint64)
    scaled = (counts / counts.sum() * (total - seen)).astype(np.int64) + (counts > 0)
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return scaled.astype(np.uint64)


def encode(tokens: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code words, and for each section its first word and its coder states."""
    start = np.cumsum(share) - share
    steps = -(-len(tokens) // LANES)
    padded = np.full(steps * LANES, np.argmax(share), np.int64)
    padded[:len(tokens)] = tokens
    f, c = share[padded].reshape(steps, LANES), start[padded].reshape(steps, LANES)
    top, gap = f << np.uint64(63 - SHARE_BITS), np.uint64(1 << SHARE_BITS) - f
    state, words, sections = np.full(LANES, LOW), [], []
    for i in range(steps - 1, -1, -1):
        full = state >= top[i]
        out = state[full]
        words.append(out.astype("<u4"))
        state[full] = out >> np.uint64(32)
        # (state // f) * 2**SHARE_BITS + state % f + c, with a single division
        state = state + state // f[i] * gap[i] + c[i]
        if i % STEPS == 0:
            sections.append(state.copy())
    sizes = np.cumsum([0, *[len(w) for w in reversed(words)]])
    return np.concatenate(words[::-1]), sizes[:steps:STEPS].astype("<i8"), np.array(sections[::-1], "<u8")


def decode(words: np.ndarray, at: np.ndarray, states: np.ndarray, n: int, share: np.ndarray,
           symbols: np.ndarray) -> np.ndarray:
    """The ``n`` tokens from the first checkpoint on; ``symbols`` has the token of each share."""
    start = np.cumsum(share) - share
    state, at = states.copy(), at.copy()
    steps = min(STEPS, -(-n // LANES))
    out = np.empty((len(at), steps, LANES), "<u4")
    words = np.append(words, np.uint32(0)).astype(np.uint64)
    for i in range(steps):
        slot = state & np.uint64((1 << SHARE_BITS) - 1)
        token = symbols[slot]
        out[:, i] = token
        state = share[token] * (state >> np.uint64(SHARE_BITS)) + slot - start[token]
        low = state < LOW
        taken = np.cumsum(low, axis=1)
        # The last section may end before the others; what it reads from there on is not used.
        place = np.minimum(at[:, None] + taken - 1, len(words) - 1)
        state = np.where(low, (state << np.uint64(32)) | words[place], state)
        at += taken[:, -1]
    return out.reshape(-1)[:n]


def write_block(ids: list, tokens: list[np.ndarray], first: int, share: np.ndarray) -> bytes:
    """A block of documents, the first of whose tokens is number ``first`` of the corpus."""
    data = np.concatenate(tokens).astype("<u4")
    words, at, states = encode(data, share)
    docs = zlib.compress(np.array([NO_ID if i is None else i for i in ids], "<i8").tobytes()
                         + np.array([len(t) for t in tokens], "<i8").tobytes())
    body = docs + at.tobytes() + states.tobytes() + words.tobytes()
    return HEADER.pack(zlib.crc32(body), len(body), len(docs), len(data), first, zlib.crc32(data)) + body


def read_block(data: memoryview, at: int, share: np.ndarray, symbols: np.ndarray) -> tuple[int, list]:
    """Where the block at ``at`` ends, and (id, first token's number, ids) of its documents.

    Raises ValueError if a checksum differs.
    """
    crc, size, doc_bytes, n, first, ids_crc = HEADER.unpack_from(data, at)
    at += HEADER.size
    body = data[at:at + size]
    if zlib.crc32(body) != crc:
        raise ValueError("the block is damaged")
    doc_ids, lengths = np.frombuffer(zlib.decompress(body[:doc_bytes]), "<i8").reshape(2, -1)
    sections, p = -(-n // SECTION), doc_bytes
    places = np.frombuffer(body[p:p + 8 * sections], "<i8")
    p += 8 * sections
    states = np.frombuffer(body[p:p + 8 * sections * LANES], "<u8").reshape(-1, LANES)
    tokens = decode(np.frombuffer(body[p + 8 * sections * LANES:], "<u4"), places, states, n, share, symbols).tobytes()
    if zlib.crc32(tokens) != ids_crc:
        raise ValueError("the table of frequencies is not that of the block")
    ends = np.cumsum(lengths)
    return at + size, [(None if i == NO_ID else int(i), first + int(e - m), tokens[4 * (e - m):4 * e])
                       for i, m, e in zip(doc_ids, lengths, ends)]


# ---- files -----------------------------------------------------------------------

def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> None:
    """Tokenize every whole text, append ``end_id`` and write all ids to the new folder ``path``.

    Documents are written in ascending order of their id, null first and rows of one id in
    a fixed order of their texts.  Null texts count as empty, repeated rows are each
    written, other columns are ignored, and an empty table gives a folder without blocks.
    ``tokenizer`` is a file that all workers can read.

    The driver gets one number for each partition and each different token.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text"), "text"]
    # Between the steps, ids take two bytes each if all fit.
    size = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    end = np.array([end_id], kind).tobytes()

    def tokenize(batches):
        ids = byte_tokenizer(tokenizer).ids
        for batch in batches:
            found = [ids(t).astype(kind).tobytes() + end for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "ids"])

    coded = pinned(rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
                   .mapInArrow(tokenize, "doc_id long, ids binary"))

    def count(batches):
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                more = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(counts))
                more[:len(counts)] += counts
                counts = more
        seen = np.flatnonzero(counts)
        part = np.full(len(seen), TaskContext.get().partitionId())
        yield pa.record_batch([pa.array(part, pa.int32()), pa.array(seen, pa.int32()), pa.array(counts[seen])],
                              ["part", "token", "n"])

    counted = pinned(coded.mapInArrow(count, "part int, token int, n long"))
    totals = counted.groupBy("token").agg(F.sum("n").alias("n"))
    totals.write.parquet(f"{path}/frequencies")
    share = read_shares(spark, path)
    sizes = counted.groupBy("part").agg(F.sum("n").alias("n")).toPandas()
    first = np.zeros(coded.rdd.getNumPartitions() + 1, np.int64)
    first[sizes["part"] + 1] = sizes["n"]
    first = np.cumsum(first)

    def write(batches):
        at, ids, tokens, held = int(first[TaskContext.get().partitionId()]), [], [], 0

        def block():
            return pa.record_batch([pa.array([write_block(ids, tokens, at, share)], pa.binary())], ["block"])

        for batch in batches:
            for i, t in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                ids.append(i)
                tokens.append(np.frombuffer(t, kind))
                held += len(tokens[-1])
                if held >= block_tokens:
                    yield block()
                    at, ids, tokens, held = at + held, [], [], 0
        if ids:
            yield block()

    coded.mapInArrow(write, "block binary").select(F.col("block").cast("string").alias("value")).write \
        .option("encoding", "ISO-8859-1").option("lineSep", MARK.decode()) \
        .option("maxRecordsPerFile", FILE_BLOCKS).text(f"{path}/blocks")


def read_shares(spark: SparkSession, path: str) -> np.ndarray:
    """The share of each token in the table that all blocks of ``path`` were coded with."""
    rows = spark.read.parquet(f"{path}/frequencies").toPandas()
    counts = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["token"]] = rows["n"]
    return shares(counts)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (number of tokens before it) and ``ids`` (little-endian unsigned
    32-bit numbers) of every document written to ``path``.

    Checksums are compared; a damaged block fails the read.
    """
    share = read_shares(spark, path)

    def read(batches):
        symbols = np.repeat(np.arange(len(share), dtype=np.uint32), share.astype(np.int64))
        for batch in batches:
            for content in batch["content"]:
                data, at = memoryview(content.as_buffer()), 0
                while at < len(data):
                    at, rows = read_block(data, at, share, symbols)
                    if data[at:at + len(MARK)] != MARK:
                        raise ValueError("the block does not end where it says")
                    at += len(MARK)
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                                          ["doc_id", "start", "ids"])

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/blocks") \
        .select("content").mapInArrow(read, "doc_id long, start long, ids binary")
