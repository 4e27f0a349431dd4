import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import simhash as simhash_module
from ledgerlens.llm.simhash import (drop_near_duplicates, near_duplicates, near_links, route_prints, simhash,
                                    tree_leaves)
from ledgerlens.operators.components import connected_components

from .conftest import ODD


def plain_simhash(text, n=4):
    """Bit by bit, straight from the definition."""
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_matches_definition():
    for _, text, *_ in ODD:
        if len(text or "") < 1000:
            assert simhash((text or "").encode(), 4) % 2**64 == plain_simhash(text)


def family_and_strangers(rng, strangers):
    prints = {rng.getrandbits(64) for _ in range(strangers)}
    for p in list(prints)[:300]:  # chains of prints up to 4 bits apart, and some 5 bits apart
        for _ in range(3):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                p ^= 1 << b
            prints.add(p)
    centre = rng.getrandbits(64)
    prints |= {centre ^ rng.getrandbits(12) << 50 for _ in range(900)}
    return np.array(sorted(prints), dtype=np.uint64).view(np.int64)


@pytest.mark.parametrize("shard_size", [simhash_module.SHARD_SIZE, 200])
def test_search_finds_every_link(spark, monkeypatch, shard_size):
    for name, value in {"SHARD_SIZE": shard_size, "SAMPLE_STEP": 1, "LEAF_SIZE": 20, "SMALL": 8}.items():
        monkeypatch.setattr(simhash_module, name, value)
    values = family_and_strangers(random.Random(3), 1500)
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
    want = components(values.tolist(), [(int(values[a]), int(values[b])) for a, b in near if a < b])
    links = near_links(spark.createDataFrame([(v,) for v in values.tolist()], "print long"), 4)
    got = components(values.tolist(), [tuple(r) for r in links.collect()])
    assert got == want
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {v: roots.get(v, v) for v in values.tolist()} == want


def groups_far_apart(rng, groups, members):
    """Groups whose members differ in the lowest 10 bits, with the highest 22 bits shared by all."""
    centres = [rng.getrandbits(42) for _ in range(groups)]
    return np.array([c ^ v for c in centres for v in rng.sample(range(1024), members)], dtype=np.int64)


def test_triangle_bound_keeps_leaves_small():
    prints = groups_far_apart(random.Random(5), 12, 300)
    leaves = list(tree_leaves(prints, prints[:0], 4))
    compared = sum(len(own) * (len(own) + len(guests)) for own, guests in leaves)
    assert sorted(np.concatenate([own for own, _ in leaves])) == sorted(prints)
    assert compared < len(prints) ** 2 / 4


def test_large_shards_are_split_at_vantage_points(spark, monkeypatch):
    monkeypatch.setattr(simhash_module, "SHARD_SIZE", 1000)
    monkeypatch.setattr(simhash_module, "SAMPLE_STEP", 1)
    centres = [0, 0x0000FFFF, 0x00FF00FF, 0x0F0F0F0F]  # 16 bits apart
    prints = [(c << 10 | v,) for c in centres for v in range(900)]
    rows = route_prints(spark.createDataFrame(prints, "print long"), 4)
    sizes = rows.groupBy("shard").agg(F.count_if("home").alias("home"), F.count(F.lit(1)).alias("all")).collect()
    assert max(r["all"] for r in sizes) <= 1000
    assert sum(r["home"] for r in sizes) == 15 * len(prints)
    # Without the triangle bound every split would send all fingerprints to both sides.
    assert sum(r["all"] for r in sizes) < 1.2 * 15 * len(prints)


def test_a_dense_family_is_dealt_over_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash_module, "SHARD_SIZE", 1000)
    family = spark.range(4096).selectExpr("id as print")
    homes = [r["count"] for r in route_prints(family, 4).where("home").groupBy("shard").count().collect()]
    assert sum(homes) == 15 * 4096 and max(homes) < 1500


def test_components_of_a_long_path(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])), "x long, y long")
    assert {(r["node"], r["root"]) for r in connected_components(links).collect()} == \
        {(i, 0) for i in range(1, 300)}


def test_documents_with_odd_rows(odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(str(r[0]) for r in ODD)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[2]["component_id"] == 1 and by_id[1]["fingerprint"] == f"{plain_simhash(ODD[0][1]):016x}"
    assert by_id[3]["fingerprint"] == "0" * 16 and by_id[4]["component_id"] == by_id[5]["component_id"] == 3
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 1 in ids and 2 not in ids and 4 not in ids


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
    assert drop_near_duplicates(make_docs([])).count() == 0
