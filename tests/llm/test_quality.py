import random

from pyspark.sql import functions as F

from ledgerlens.llm.quality import fit_rules, text_statistics


def scored(docs, label):
    statistics = text_statistics(F.col("text"))
    rows = docs.select("doc_id", F.expr(label).alias("label"), *[c.alias(n) for n, c in statistics.items()])
    model = fit_rules(rows.where("doc_id % 4 != 0 or doc_id is null"), list(statistics), "label")
    return model, rows.withColumn("score", model.score())


def test_held_out_accuracy(make_docs):
    rng = random.Random(6)

    def text(good):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 80))]
        return " ".join(words).capitalize() + "." if good else \
            rng.choice([" | ".join(words), " ".join(words).upper() + "!!", " ".join(words[:1] * 60)])
    docs = make_docs([(i, text(i % 3 > 0), "en", "a") for i in range(600)])
    model, rows = scored(docs, "cast(doc_id % 3 > 0 as int)")
    assert model.rules
    held_out = rows.where("doc_id % 4 = 0")
    assert held_out.where("(score >= 0.5) = (label = 1)").count() >= 0.95 * held_out.count()


def test_odd_rows_and_labels(odd_docs, make_docs):
    _, rows = scored(odd_docs, "cast(doc_id % 2 as int)")
    assert rows.where("score between 0 and 1").count() == odd_docs.count()
    _, rows = scored(odd_docs, "cast(null as int)")
    assert {r["score"] for r in rows.collect()} == {0.5}
    _, rows = scored(odd_docs, "1")
    assert all(r["score"] > 0.99 for r in rows.collect())
    assert scored(make_docs([]), "1")[1].count() == 0
