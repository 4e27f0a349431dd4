import os

import pytest

import corpus_pipeline

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no tokenizer")


def stored(frame, folder, name):
    path = os.path.join(folder, f"{name}.parquet")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


@needs_tokenizer
def test_odd_rows_pass_every_stage(spark, odd_docs, scratch_dir):
    docs = stored(odd_docs, scratch_dir, "documents")
    columns, counts = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert docs.columns == columns
        docs = stored(stage(spark, docs, scratch_dir), scratch_dir, f"stage{number}")
        counts.append(docs.count())
    # Four texts have no letter; one of them is blank, two are null and one is empty.
    # Of the eight others, two pairs are equal but for the case of A to Z.
    assert counts[:2] == [8, 6]
    assert docs.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0


@needs_tokenizer
def test_run_packs_what_the_stages_leave(spark, make_docs, scratch_dir):
    rows = [(i, f"text number {'abcdefghij'[i]} " * (i + 3), "en", "a") for i in range(10)]
    stored(make_docs(rows + [(10 + i, rows[i][1].upper(), "en", "a") for i in range(5)]), scratch_dir, "documents")
    packed = corpus_pipeline.run(spark, scratch_dir)
    found = {r["doc_id"] for r in packed.select("doc_id").collect()}
    assert found == {*range(5, 15)}


@needs_tokenizer
def test_run_on_an_empty_table(spark, make_docs, scratch_dir):
    stored(make_docs([]), scratch_dir, "documents")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
