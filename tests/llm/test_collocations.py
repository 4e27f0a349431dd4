"""Phrase counts and collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm.collocations import collocations
from ledgerlens.llm.phrase_counts import Automaton, group_of, split_words

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(texts, longest=4):
    found = Counter()
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                found.update(zip(*[words[i:] for i in range(n)]))
    return found


def plain_collocations(rows, least, top):
    texts = defaultdict(list)
    for lang, text in rows:
        texts[lang or "und"].append(text)
    out = []
    for lang, own in texts.items():
        f = plain_counts(own)
        frequent = {p: n for p, n in f.items() if n >= least and len(p) > 1}
        inside = {p: max((m for q, m in frequent.items() if len(q) > len(p)
                          and any(q[i:i + len(p)] == p for i in range(len(q)))), default=0) for p in frequent}
        ranked = []
        for p, a in frequent.items():
            if 100 * inside[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(n for p, n in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, total, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["New", "york", "of", "the", "It's", "été", "漢字", "\x1c\x00", *(f"w{i}" for i in range(60))]
    ends = [" ", "  ", "\t", ". ", ",", "\r\n", " "]
    return ["".join(words[min(int(rng.expovariate(0.15)), 67)] + rng.choice(ends) for _ in range(rng.choice([0, 5, 120])))
            + rng.choice(["", "as a matter of fact "]) for _ in range(150)]


def counts(automaton):
    return {tuple(w.decode() for w in p): n for p, n in automaton.phrases()}


def test_automata_count_join_and_split(texts):
    first, second = (Automaton.of_words(split_words(t), 4) for t in (texts[:60], texts[60:]))
    assert counts(first) == plain_counts(texts[:60])
    whole = Automaton.union([first, Automaton.unpack(second.pack())])
    assert counts(whole) == plain_counts(texts)
    parts = list(whole.split(5))
    assert counts(Automaton.union([a for _, a in parts])) == plain_counts(texts)
    assert all(group_of(p, 5) == g for g, a in parts for p, _ in a.phrases())
    assert counts(whole.frequent(9)) == {p: n for p, n in plain_counts(texts).items() if n >= 9}


def test_equal_ends_are_shared():
    alone = Automaton.of_words(split_words([f"x{i} y{i} same end" for i in range(5000)]), 4)
    ends = random.Random(5).sample(range(5000), 5000)
    other = Automaton.of_words(split_words([f"x{i} y{i} x{k} y{ends[k]}" for i, k in enumerate(ends)]), 4)
    assert len(alone.pack()) < len(other.pack()) / 2 and counts(Automaton.unpack(alone.pack())) == counts(alone)


@pytest.mark.parametrize("texts", [[], [""], ["...\n"], ["one"]])
def test_hardly_any_words(texts):
    found = Automaton.of_words(split_words(texts), 4)
    assert counts(Automaton.unpack(found.pack())) == plain_counts(texts)
    assert sum(len(a.phrases()) for _, a in found.split(3)) == len(plain_counts(texts))


@pytest.mark.parametrize("sizes", [(1 << 24, 1 << 25), (2000, 1500)])
def test_equals_plain_counting(spark, make_docs, texts, sizes):
    langs = ["en", "en", "en", "de", None]
    rows = [(langs[i % 5], t) for i, t in enumerate(texts)] + [("de", None)]
    docs = make_docs([(i, t, lang, "a") for i, (lang, t) in enumerate(rows)]).repartition(3)
    got = collocations(docs, least=5, top=40, shard_bytes=sizes[0], group_bytes=sizes[1])
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 5, 40)


def test_odd_rows(spark, odd_docs):
    rows = [(r["lang"], r["text"]) for r in odd_docs.collect()]
    assert sorted(map(tuple, collocations(odd_docs, least=2).collect())) == plain_collocations(rows, 2, 2000)


def test_empty_table(spark, make_docs):
    assert collocations(make_docs([])).count() == 0
