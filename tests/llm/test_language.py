import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.language import drop_unidentified, hash_limit, identify, learn_languages

from .conftest import ODD

WORDS = {"en": "the of and that with from this which would there people through".split(),
         "de": "der die und nicht mit sich auch über können straße müssen zwischen".split(),
         "fr": "les des que dans pour être après même très français où élève".split(),
         "ru": "это как что для они или когда человек время".split()}


def text(lang, rng, n=40):
    return " ".join(rng.choices(WORDS[lang], k=n))


def model_and_docs(make_docs):
    rng = random.Random(4)
    docs = make_docs([(i, text(lang, rng), lang, "a") for i, lang in enumerate(list(WORDS) * 40)])
    return learn_languages(docs), rng


def test_held_out_texts(make_docs):
    model, rng = model_and_docs(make_docs)
    docs = make_docs([(i, text(lang, rng, 8), lang, "a") for i, lang in enumerate(list(WORDS) * 50)])
    found = docs.withColumn("found", identify(model, F.col("text")))
    assert found.where("found.lang != lang").count() == 0
    assert found.where("found.score between 0 and 1").count() == 200


def test_spans_of_mixed_text(make_docs):
    model, rng = model_and_docs(make_docs)
    first, second = text("en", rng, 30), text("de", rng, 20)
    row = make_docs([(1, f"{first}. {second}", None, "a")]).select(identify(model, F.col("text")).alias("f")).first()["f"]
    assert row["lang"] == "en" and 0.4 < row["score"] < 0.8
    assert row["spans"] == f"0:{len(first)}:en,{len(first) + 2}:{len(first) + 2 + len(second)}:de"


def test_spans_count_characters_of_the_original(make_docs):
    model, rng = model_and_docs(make_docs)
    words = "\u0130 \u0130 " + text("en", rng, 30)
    assert model.label([words])[0][2] == f"0:{len(words)}:en"


def test_best_path_matches_brute_force(make_docs):
    model, rng = model_and_docs(make_docs)
    from itertools import product

    from ledgerlens.llm.language import Words
    texts = [" ".join(rng.choice(WORDS[rng.choice("en de fr".split())]) for _ in range(5)) for _ in range(20)]
    model.switch = 2.0
    words = Words(texts)
    chosen = model.path(words)
    import numpy as np
    scores = np.add.reduceat(model.score[words.grams], words.first, axis=0) + model.barred[words.script]

    def value(path, own):
        return sum(own[i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
    for i in range(20):
        own, got = scores[words.text == i], chosen[words.text == i]
        best = max(value(p, own) for p in product(range(4), repeat=5))
        assert abs(value(got, own) - best) < 1e-3


def test_odd_rows_and_empty_table(odd_docs, make_docs):
    model, _ = model_and_docs(make_docs)
    rows = odd_docs.select("text", identify(model, F.col("text")).alias("f")).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert (r["f"]["lang"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))
    kept = drop_unidentified(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(ODD) - 4
    assert drop_unidentified(make_docs([])).count() == 0
    unlabelled = make_docs([(1, "text", None, None), (2, "12", None, None)])
    assert [r["doc_id"] for r in drop_unidentified(unlabelled).collect()] == [1]


@pytest.mark.parametrize("rows", [1, 20_000, 40_000, 10**9, 10**12, 10**15])
def test_the_share_to_learn_from_stays_above_zero(rows):
    drawn = (hash_limit(20_000, rows) + (1 << 63) + 1) / (1 << 64) * rows
    assert drawn == pytest.approx(min(rows, 20_000), rel=1e-3)
