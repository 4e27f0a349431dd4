from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.frames import word_count
from ledgerlens.llm.mixing import repetitions, water_fill


def fill(sizes, weights, total, most):
    """Clamp and share again, source by source."""
    targets, free, left = {}, set(sizes), total
    while free:
        whole = sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / whole > most * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / whole for s in free}
        targets |= {s: most * sizes[s] for s in over}
        free -= over
        left = total - sum(targets.values())
    return targets


@pytest.mark.parametrize("most", [1.0, 1.5, 3.0])
def test_water_fill(spark, most):
    sizes = {"a": 10, "b": 1000, "c": 300, "d": 5, "e": 0}
    weights = {"a": 5, "b": 1, "c": 2, "d": 5, "e": 2}
    frame = spark.createDataFrame([(s, sizes[s], float(weights[s])) for s in sizes],
                                  "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in water_fill(frame, 1315.0, most).collect()}
    assert got == pytest.approx(fill(sizes, weights, 1315.0, most))


def mix(docs):
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("place") % 3 + 1).cast("int"))
    return repetitions(docs, F.col("doc_id"), F.col("source"), word_count(F.col("text")), weight)


def test_sources_come_near_their_targets(make_docs):
    docs = make_docs([(i, "w " * (i % 37 + 1), "en", None if i % 10 == 9 else f"s{min(i % 10, 4)}")
                      for i in range(3000)])
    rows = mix(docs).select("row.source", "row.doc_id", "size", "source_size", "target", "repeats").collect()
    assert len(rows) == 3000
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r["repeats"] <= 3
        taken[r["source"]] += r["size"] * r["repeats"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    for source in target:
        assert abs(taken[source] - target[source]) <= 37 / 2 + 1e-6
    again = {(r["doc_id"], r["repeats"]) for r in mix(docs.repartition(5)).select("row.doc_id", "repeats").collect()}
    assert again == {(r["doc_id"], r["repeats"]) for r in rows}


def test_source_without_words_is_not_taken(make_docs):
    docs = make_docs([(1, "one two", "en", "a"), (2, None, "en", "b"), (3, "", "en", "b"), (4, " ", "en", "b")])
    rows = mix(docs).select("row.doc_id", "target", "repeats").collect()
    assert {r["doc_id"]: (r["target"], r["repeats"]) for r in rows} == {1: (2, 1), 2: (0, 0), 3: (0, 0), 4: (0, 0)}


def test_odd_rows_and_empty_table(odd_docs, make_docs):
    rows = mix(odd_docs)
    assert rows.count() == odd_docs.count()
    assert rows.select("row.*").columns == odd_docs.columns
    assert rows.where("size = 0").agg(F.count("repeats")).first()[0] == 4
    assert mix(make_docs([])).count() == 0
