"""Approximate nearest neighbours by randomly rotated one-bit codes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import pinned

# Queries and candidates that meet in one task, in blocks.
QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
# Half-width of the error bound in standard deviations: about one estimate in a
# thousand is lower than its bound allows.
BOUND = 3.0
# Bits of a code for each dimension of a vector.  Vectors are rotated in a space of so
# many more dimensions; each doubling makes the bounds narrower by a third.
BITS = 4


def rotation(size: int, seed: int, bits: int = BITS) -> np.ndarray:
    """A random rotation of vectors that are padded with zeros to ``bits`` times ``size``
    dimensions: the rows that the padding does not blot out."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits * size, bits * size)))
    return (q * np.sign(np.diag(r)))[:size]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The signs of the rotated vectors as packed bits, the vectors' norms, and how
    well each code is aligned with its vector (1 if their directions agree)."""
    norm = np.linalg.norm(vectors, axis=1)
    turned = vectors @ turn
    aligned = np.abs(turned).sum(axis=1) / (norm * math.sqrt(turn.shape[1]))
    return np.packbits(turned > 0, axis=1), norm, aligned


def estimate(codes: np.ndarray, norm: np.ndarray, aligned: np.ndarray,
             turned_queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of each query with each coded vector, and their
    error bounds."""
    size = turned_queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    scale = norm / (aligned * math.sqrt(size))
    products = (turned_queries.astype(np.float32) @ signs.T) * scale.astype(np.float32)
    spread = norm * np.sqrt(np.maximum(1 - aligned ** 2, 0)) / (aligned * math.sqrt(max(size - 1, 1)))
    lengths = np.linalg.norm(turned_queries, axis=1)
    return products, BOUND * lengths[:, None] * spread[None, :] + 1e-5 * lengths[:, None] * norm[None, :]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, size)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", seed: int = 11) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row: ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller id.

    Every vector is stored as the signs of its rotated dimensions with two correction
    numbers.  From them a task estimates all products of a block of queries with a
    block of vectors.  The exact products, in double precision, of the ``k`` best
    estimates set a floor, and every vector whose error bound reaches that floor is
    computed exactly too.

    A query is compared with every row of another id.  Rows take no part if their
    id is null, or if their vector is null, zero, holds a null or a number that is
    not finite, or has another length than most.  Repeated rows each count.  With
    ``k`` or fewer candidates all are returned; other columns are ignored.
    """
    value = F.col("vector")
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col)
                          .cast("array<double>").alias("vector"), is_query.alias("is_query")) \
        .where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    sizes = {r[0]: (r["n"], r["queries"]) for r in rows.groupBy(F.size("vector")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("queries")).collect()}
    size = max(sizes, key=lambda s: (sizes[s][0], s), default=1)
    n, queries = sizes.get(size, (0, 0))
    blocks, query_blocks = -(-n // VECTOR_BLOCK) or 1, -(-queries // QUERY_BLOCK) or 1
    turn = rotation(size, seed)

    def code(batches):
        for batch in batches:
            found = _matrix(pa.chunked_array([batch.column(1)]), size)
            bits, norm, aligned = encode(found, turn)
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(2),
                                   pa.array([b.tobytes() for b in bits], pa.binary()),
                                   pa.array(norm), pa.array(aligned)],
                                  ["vec_id", "vector", "is_query", "code", "norm", "aligned"])

    coded = pinned(rows.where(F.size("vector") == size).mapInArrow(
        code, "vec_id long, vector array<double>, is_query boolean, code binary, norm double, aligned double"))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and held.num_rows:
            ids, mine = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            found, wanted = _matrix(held["vector"], size), _matrix(asked["vector"], size)
            codes = np.frombuffer(b"".join(held["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            norm, aligned = held["norm"].to_numpy(), held["aligned"].to_numpy()
            for at in range(0, len(mine), 256):
                product, error = estimate(codes, norm, aligned, wanted[at:at + 256] @ turn)
                product[ids == mine[at:at + 256, None]] = -np.inf
                first = np.argpartition(product, -min(k, len(ids)), axis=1)[:, -k:]
                floor = np.einsum("qkd,qd->qk", found[first], wanted[at:at + 256]).min(axis=1)
                enough = np.take_along_axis(product, first, axis=1).min(axis=1) > -np.inf
                floor = np.where(enough & (len(ids) > k), floor, -np.inf)
                for i, maybe in enumerate(product + error >= floor[:, None]):
                    query = mine[at + i]
                    pick = np.flatnonzero(maybe & (ids != query))
                    score = (found[pick] * wanted[at + i]).sum(axis=1)
                    top = np.lexsort((ids[pick], -score))[:k]
                    out.append((np.full(len(top), query), ids[pick][top], score[top]))
        names = ("query_id", "vec_id", "score")
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 3
        return pa.table({n: pa.array(c, t) for n, c, t in
                         zip(names, columns, (pa.int64(), pa.int64(), pa.float64()))})

    asked = dealt(coded.where("is_query").select("vec_id", "vector"), "q", query_blocks, "v", blocks)
    held = dealt(coded.drop("is_query"), "v", blocks, "q", query_blocks)
    found = asked.groupBy("q", "v").cogroup(held.groupBy("q", "v")) \
        .applyInArrow(best, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
