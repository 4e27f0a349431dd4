"""Token-id files: exact round trips, document order, damage."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import token_files as tf
from ledgerlens.llm.queries import stored_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(text):
    whole = Tokenizer.from_file(PATH)
    whole.encode_special_tokens = True
    return [*whole.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("text", [
    "", " ", "a  b", "a   b", " a\n b \n\n c", "x \x1c y \xa0 z", "it's  'twas <|endoftext|> ok", "漢字 😀 ß\t q ",
    "  wide  spaces 　x", "end  ", "1 22  333 ,.; - a" * 40])
def test_ids_are_those_of_the_tokenizers_library(text):
    assert tf.byte_tokenizer(PATH).ids(text).tolist() == ids_of(text)[:-1]


def test_ids_of_random_latin_texts():
    rng = np.random.default_rng(3)
    for _ in range(300):
        text = "".join(map(chr, rng.choice([*range(256), 32, 32, 32, 39, *range(97, 123)], 60)))
        assert tf.byte_tokenizer(PATH).ids(text).tolist() == ids_of(text)[:-1], repr(text)


@pytest.mark.parametrize("n", [1, tf.LANES - 1, tf.LANES, tf.SECTION, tf.SECTION + 1, 3 * tf.SECTION - 7])
def test_coder_round_trip(n):
    tokens = (np.random.default_rng(n).zipf(1.3, n) % 5000).astype("<u4")
    share = tf.shares(np.bincount(tokens, minlength=5000))
    symbols = np.repeat(np.arange(len(share), dtype=np.uint32), share.astype(int))
    words, at, states = tf.encode(tokens, share)
    assert (tf.decode(words, at, states, n, share, symbols) == tokens).all()
    if n > tf.SECTION:  # from the second checkpoint alone
        later = tf.decode(words, at[1:], states[1:], n - tf.SECTION, share, symbols)
        assert (later == tokens[tf.SECTION:]).all()


def test_files_give_all_documents_in_order(spark, odd_docs, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    tf.write_token_files(odd_docs, path, PATH, end_id=2, block_tokens=50)
    rows = sorted(tf.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    want = [(r["doc_id"], ids_of(r["text"])) for r in odd_docs.collect()]
    assert [i for i, _ in got] == sorted([i for i, _ in want], key=lambda i: -1 if i is None else i)
    assert sorted(got, key=str) == sorted(want, key=str)
    assert [r["start"] for r in rows] == np.cumsum([0, *[len(t) for _, t in got]])[:-1].tolist()


def test_empty_table(spark, make_docs, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    tf.write_token_files(make_docs([]), path, PATH, end_id=2)
    assert tf.read_token_files(spark, path).count() == 0


def test_damage_is_noticed():
    share = tf.shares(np.array([3, 2, 1]))
    symbols = np.repeat(np.arange(3, dtype=np.uint32), share.astype(int))
    block = bytearray(tf.write_block([7, None], [np.array([0, 1, 0]), np.array([2])],
                                     10, share))
    end, rows = tf.read_block(memoryview(block), 0, share, symbols)
    assert end == len(block) and [r[:2] for r in rows] == [(7, 10), (None, 13)]
    block[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        tf.read_block(memoryview(block), 0, share, symbols)


def test_stored_tokens_of_a_folder(spark, make_docs, scratch_dir):
    make_docs([(5, "a b", "en", "x"), (3, None, "en", "x")]).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    rows = stored_tokens(spark, scratch_dir)
    assert rows.columns[:4] == ["doc_id", "start", "n_tokens", "ids_crc32"]
    import zlib
    crc = [zlib.crc32(np.array(ids_of(t), "<u4").tobytes()) for t in ("", "a b")]
    assert sorted(map(tuple, rows.collect())) == [(3, 0, 1, crc[0]), (5, 1, 3, crc[1])]
