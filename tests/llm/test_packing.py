import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.packing import fill_patterns, pack_documents
from ledgerlens.llm.tokens import WordTokenizer

from .conftest import ODD

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no tokenizer")


@needs_tokenizer
def test_token_ids_match_the_tokenizer():
    ours, whole = WordTokenizer(PATH), Tokenizer.from_file(PATH)
    rng = random.Random(5)
    letters = "abcdeE ÄÖÜßéèñ'stTreLl0123½²ª.,!?-_|#\n\t\x00\x1c\x1f\x85\xa0\xad漢字Σςσ İıſK😀éx"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)] + [t or "" for _, t, *_ in ODD]
    for text in texts:
        got = np.frombuffer(ours.ids(text.encode()), "<u4").tolist()
        assert got == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("lengths", [
    [3] * 100 + [7] * 100, [4] * 10, [9, 8, 7, 6, 5, 4, 3, 2, 1], [10] * 5, [1] * 35, [6] * 7, [],
    [random.Random(i).randint(1, 10) for i in range(500)]])
def test_patterns_use_every_piece_once(lengths):
    patterns = fill_patterns(Counter(lengths), 10)
    used = Counter()
    for pattern, times in patterns:
        assert sum(pattern) <= 10 and times > 0
        for x in pattern:
            used[x] += times
    assert used == Counter(lengths)


def test_patterns_need_few_sequences():
    rng = random.Random(2)
    lengths = [min(2048, int(rng.expovariate(1 / 600)) + 1) for _ in range(20_000)]
    sequences = sum(times for _, times in fill_patterns(Counter(lengths), 2048))
    assert sequences <= -(-sum(lengths) // 2048) + 1


@needs_tokenizer
def test_documents_fill_sequences_without_gaps(odd_docs, make_docs):
    whole = Tokenizer.from_file(PATH)
    rows = pack_documents(odd_docs, PATH, capacity=64).collect()
    want = Counter()
    for doc_id, text, *_ in ODD:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[at:at + 64], "<u4")
            want[doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == want
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(make_docs([]), PATH).count() == 0
