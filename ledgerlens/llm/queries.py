"""The operators applied to the tables of a source folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (collocations, exact_dedup, language, mixing, neighbours, packing, quality, ranked_search,
                            secrets, simhash, templates, token_files, warc)
from ledgerlens.llm.frames import word_count
from ledgerlens.session import checkpoint_root, pinned
from ledgerlens.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _share(doc_id: str, parts: int):
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def recurring_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    return templates.drop_recurring_lines(read_table(spark, sf_dir, "documents"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are copies, and which one of each group stays: the latest id."""
    return exact_dedup.copy_groups(read_table(spark, sf_dir, "documents"), keep="largest")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    statistics = quality.text_statistics(F.col("text"))
    rows = pinned(docs.select("doc_id", *[c.alias(name) for name, c in statistics.items()])) \
        .withColumn("held_out", F.coalesce(_share("doc_id", 5) == 0, F.lit(False)))
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    model = quality.fit_rules(rows.where("not held_out").join(labels, "doc_id"), list(statistics), "quality")
    return rows.select("doc_id", "held_out", model.score().alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", F.coalesce(_share("doc_id", 4) == 2, F.lit(False)))
    model = language.learn_languages(docs.where("not held_out"))
    return docs.withColumn("found", language.identify(model, F.col("text"))).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where documents hold secrets, with a digest of the base spans."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pages as read back from archives written for them."""
    path = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_pages(read_table(spark, sf_dir, "pages"), path)
    found = warc.read_archives(spark, path).where("type in ('response', 'revisit')")
    return found.select(warc.page_number(F.col("record_id")).alias("page_id"), "payload_bytes",
                        "payload_digest", F.col("type").alias("record_type"),
                        warc.page_number(F.col("refers_to")).alias("refers_to"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=4, max_bits=4)


def source_weight():
    """Weights 5, 2 and 1 in turn, by a source's place."""
    return F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("place") % 3 + 1).cast("int"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, at most three epochs each."""
    docs = read_table(spark, sf_dir, "documents")
    sizes = pinned(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")))
    mix = mixing.repetitions(sizes, F.col("doc_id"), F.col("source"), F.col("words"), source_weight())
    return mix.select("row.doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("repeats")).alias("taken"), "row.source")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of all documents as read back from the files written for them."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path,
                                  os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def matching_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=20)


def frequent_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, sf_dir, "documents"), least=30, top=2000)
