import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import ENTRY, copy_groups, drop_copies, fold, merge, merged_texts

from .conftest import ODD


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_groups_match_brute_force(odd_docs, keep, best):
    groups = defaultdict(list)
    for doc_id, text, *_ in ODD:
        groups[lower(text)].append(doc_id)
    want = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        stays = best(known) if known else None
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, stays, len(ids), i == stays, digest) for i in ids]
    got = [tuple(r) for r in copy_groups(odd_docs, keep=keep).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_drop_copies_keeps_one_row_for_each_text(odd_docs):
    kept = drop_copies(odd_docs, keep="largest")
    assert kept.columns == odd_docs.columns
    texts = [lower(r["text"]) for r in kept.collect()]
    assert sorted(texts) == sorted({lower(r[1]) for r in ODD})
    assert {r["doc_id"] for r in kept.where("text = 'The SAME text here'").collect()} == {2}


def test_a_text_on_a_third_of_the_rows(make_docs):
    docs = make_docs([(i, "copied" if i % 3 == 0 else f"text {i}", "en", "a") for i in range(3000)])
    rows = copy_groups(docs).where("group_size > 1").collect()
    assert len(rows) == 1000 and {r["keep_id"] for r in rows} == {0}


def test_empty_table(make_docs):
    assert copy_groups(make_docs([])).count() == 0
    assert drop_copies(make_docs([])).count() == 0


def test_runs_merge_in_one_pass_with_few_blocks_held():
    rng = np.random.default_rng(5)
    runs = []
    for _ in range(6):
        run = np.zeros(20_000, dtype=ENTRY)
        run["digest"] = rng.integers(0, 2**64, (50_000, 4), dtype=np.uint64)[:20_000]
        run["digest"][:5000, 0] = 2**63  # one text in a quarter of every run
        run["digest"][:5000, 1:] = 7
        run["best"], run["known"], run["rows"] = rng.integers(0, 10**9, 20_000), 1, 1
        runs.append(fold(run, largest=False))
        assert len(runs[-1]) == 15_001
    blocks = sorted((r[i:i + 500] for r in runs for i in range(0, len(r), 500)), key=lambda b: b["digest"][0].tolist())
    parts = list(merge(blocks, largest=False))
    assert len(parts) > 5 and max(map(len, parts)) < 20_000
    assert np.array_equal(np.concatenate(parts), fold(np.concatenate(runs), largest=False))
    assert np.concatenate(parts)["rows"].max() == 30_000


@pytest.mark.parametrize("part_rows", [10**6, 5])
def test_more_rounds_give_the_same_texts(spark, part_rows):
    rows = spark.range(0, 4000, numPartitions=7).selectExpr(
        "unhex(sha2(string(if(id % 3 = 0, 0, id % 1000)), 256)) as digest", "1L as bytes", "id as doc_id")
    want = rows.groupBy("digest", "bytes").agg(F.max("doc_id"), F.count("doc_id"))
    found = merged_texts(rows, largest=True, part_rows=part_rows)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
