import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, code string, norm int"


def test_recall_and_scores_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 300)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 30)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 48))
    vectors = (centres[rng.integers(0, 20, 1500)] + rng.standard_normal((1500, 48))).astype(np.float32)
    vectors[700:740] = vectors[0]  # ties
    frame = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)], SCHEMA)
    rows = neighbours.nearest(frame, F.col("vec_id") % 20 == 0).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    found = {(r["query_id"], r["rank"]): r for r in rows}
    assert len(found) == len(rows) == 75 * 20
    hits = 0
    for q in range(0, 1500, 20):
        order = np.lexsort((np.arange(1500), -np.round(exact[q], 9)))
        want = [i for i in order.tolist() if i != q][:20]
        got = [found[q, k]["vec_id"] for k in range(1, 21)]
        hits += len(set(want) & set(got))
        assert [found[q, k]["score"] for k in range(1, 21)] == pytest.approx([exact[q, i] for i in got])
    assert hits / len(rows) > 0.99


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]),
            (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0, 2.0, 3.0]), (None, [9.0, 9.0]), (20, [-1.0, 0.0]), (8, [])]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = [tuple(r) for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).collect()]
    assert sorted(got) == [(0, 1, 1, 0.5), (0, 2, 1, 0.5), (0, 3, 20, -1.0),
                           (20, 1, 1, -0.5), (20, 2, 1, -0.5), (20, 3, 0, -1.0)]
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0
