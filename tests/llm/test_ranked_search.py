"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

from ledgerlens.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, k):
    counts = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total, every = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in counts:
            m = 100 - 25 + (25 * c.total() * total) // every
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m)) for t in TERM.findall((text or "").translate(UPPER)))
            if score > 0:
                found.append((-score, math.inf if doc is None else doc))
        out += [(item, n + 1, None if d == math.inf else d, -s) for n, (s, d) in enumerate(sorted(found)[:k])]
    return sorted(out, key=str)


def check(spark, docs, items, k=5):
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = rs.search(docs, asked, k=k)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(rows, items, k)


def test_equals_scoring_every_document(spark, make_docs):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["Größe", "漢字", "THE", "x86"]
    texts = [" ".join(words[min(int(rng.expovariate(0.02)), 403)] for _ in range(rng.choice([3, 20, 200]))) for _ in range(900)]
    texts += texts[:60]  # ties
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(25)] + [(90, texts[5]), (91, "none such"), (92, None)]
    check(spark, make_docs([(i, t, "en", "a") for i, t in enumerate(texts)]).repartition(3), items)


def test_odd_rows(spark, odd_docs):
    check(spark, odd_docs, [(1, "The text WORD word 漢字"), (1, "text"), (None, "row"), (2, ""), (3, None)])


def test_empty_tables(spark, make_docs):
    check(spark, make_docs([]), [(1, "a")])
    check(spark, make_docs([(1, "a", "en", "a")]), [])


def test_several_passes_give_the_same(spark, make_docs, monkeypatch):
    monkeypatch.setattr(rs, "PASS_TERMS", 2)
    check(spark, make_docs([(i, f"a b c d{i}", "en", "a") for i in range(9)]), [(1, "a d1"), (2, "b c d3"), (3, "d4")])


def test_bounds_save_most_exact_scores():
    rng = random.Random(1)
    words = [f"w{i}".encode() for i in range(3000)]
    docs = [Counter(rng.choices(words, k=80)) for _ in range(500)]
    weights = {w: 1000 for w in words}
    searcher = rs.Searcher([Counter(docs[i].keys()) for i in range(10)], weights, k=1)
    searcher.add(list(range(500)), docs, [100] * 500)
    assert [best[0][1] for best in searcher.best] == list(range(10)) and searcher.rescored < 10 * 50
