"""Counts of phrases as weighted acyclic automata.

A path from the start spells a phrase, word by word, and the weight of its last arc is how
often the phrase occurs.  Arcs of one length are held in arrays sorted by phrase, so whole
automata are built, joined and cut with a few numpy steps.  Packed automata share equal
ends: arcs behind which the same single continuation follows lead to one common state.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Phrases are dealt to groups by so many of their first words.
PREFIX = 3

# Between pieces of text; no UTF-8 text has this byte.
BREAK = b"\xff"
_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\v\f\r" else b for b in range(256))


def split_words(texts: list[str]) -> pa.Array:
    """Words of all texts in order, A to Z in lower case, with ``BREAK`` between pieces."""
    data = b"\n".join([t.encode() for t in texts]).translate(_BYTES).replace(b"\n", b" " + BREAK + b" ")
    ends = pa.py_buffer(np.array([0, len(data)], "<i8").tobytes())
    words = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), 1, [None, ends, pa.py_buffer(data)]))
    words = words.values.cast(pa.large_binary())
    return words.filter(pc.greater(pc.binary_length(words), 0))


def _sorted_ids(words: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The different words in order of their bytes, and each word's place among them."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return coded.dictionary.take(pa.array(order)).to_pylist(), place[coded.indices.to_numpy()]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values, each once.  Faster here than ``np.unique``, which hashes them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def _mix(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (prefix ^ word) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(7)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.array([zlib.crc32(w) for w in words], np.uint64)


def group_of(phrase: list[bytes], groups: int) -> int:
    """The group that holds the count of a phrase."""
    found = np.zeros(1, np.uint64)
    for word in _hashes(phrase[:PREFIX]):
        found = _mix(found, word)
    return int(found[0] % np.uint64(groups))


@dataclass
class Automaton:
    """``arcs[d]`` has the phrases of ``d + 1`` words: the place of the phrase without its
    last word in ``arcs[d - 1]``, the last word's place in ``words``, and the count."""

    words: list[bytes]
    arcs: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of_words(cls, words: pa.Array, longest: int) -> "Automaton":
        """Counts of all phrases of up to ``longest`` words that ``BREAK`` does not cut."""
        vocabulary, ids = _sorted_ids(words)
        v = len(vocabulary)
        cut = v - 1 if v and vocabulary[-1] == BREAK else v
        starts, nodes, arcs = np.arange(len(ids)), np.zeros(len(ids), np.int64), []
        for length in range(longest):
            inside = starts + length < len(ids)
            starts, nodes = starts[inside], nodes[inside]
            last = ids[starts + length]
            whole = last != cut
            starts = starts[whole]
            keys, nodes, counts = np.unique(nodes[whole] * v + last[whole], return_inverse=True, return_counts=True)
            arcs.append((keys // max(v, 1), keys % max(v, 1), counts))
        return cls(vocabulary[:cut], arcs)

    @classmethod
    def union(cls, parts: list["Automaton"]) -> "Automaton":
        """One automaton with the summed counts of all ``parts``."""
        vocabulary, ids = _sorted_ids(pa.array([w for p in parts for w in p.words], pa.large_binary()))
        label = np.split(ids, np.cumsum([len(p.words) for p in parts])[:-1])
        node = [np.zeros(1, np.int64)] * len(parts)
        arcs = []
        for level in zip(*(p.arcs for p in parts)):
            keys = np.concatenate([n[a[0]] * len(vocabulary) + w[a[1]] for n, w, a in zip(node, label, level)])
            keys, places = np.unique(keys, return_inverse=True)
            counts = np.zeros(len(keys), np.int64)
            np.add.at(counts, places, np.concatenate([a[2] for a in level]))
            node = np.split(places, np.cumsum([len(a[2]) for a in level])[:-1])
            arcs.append((keys // max(len(vocabulary), 1), keys % max(len(vocabulary), 1), counts))
        return cls(vocabulary, arcs)

    def size(self) -> int:
        return sum(len(a[2]) for a in self.arcs)

    def _keep(self, kept: list[np.ndarray]) -> "Automaton":
        """The arcs marked in ``kept``, which has the start of every marked phrase too."""
        arcs, place = [], np.zeros(1, np.int64)
        used = _distinct(np.concatenate([a[1][k] for a, k in zip(self.arcs, kept)]))
        for (parent, label, count), keep in zip(self.arcs, kept):
            arcs.append((place[parent[keep]], np.searchsorted(used, label[keep]), count[keep]))
            place = np.cumsum(keep) - 1
        return Automaton([self.words[i] for i in used], arcs)

    def frequent(self, least: int) -> "Automaton":
        """The phrases that occur ``least`` times or more."""
        kept = [a[2] >= least for a in self.arcs]
        for d in range(len(kept) - 1, 0, -1):
            kept[d - 1][self.arcs[d][0][kept[d]]] = True
        return self._keep(kept)

    def split(self, groups: int) -> Iterator[tuple[int, "Automaton"]]:
        """One automaton for each group that has phrases, one after the other.  The starts of phrases whose own
        count is in another group have count 0."""
        v, word = len(self.words), _hashes(self.words)
        own, above = [], np.zeros(1, np.uint64)
        for d, (parent, label, _) in enumerate(self.arcs):
            above = _mix(above[parent], word[label]) if d < PREFIX else above[parent]
            own.append((above % np.uint64(groups)).astype(np.int64))
        # An arc goes to its own group and to those of the arcs behind it, which from PREFIX
        # words on are the same.
        went: list[tuple[np.ndarray, np.ndarray]] = []
        for d in range(len(self.arcs) - 1, -1, -1):
            n = len(own[d])
            if d >= PREFIX - 1 or d == len(self.arcs) - 1:
                node = np.argsort(own[d].astype(np.min_scalar_type(groups)), kind="stable")
                went.append((own[d][node], node))
            else:
                group, node = went[-1]
                keys = _distinct(np.concatenate([own[d] * n + np.arange(n), group * n + self.arcs[d + 1][0][node]]))
                went.append((keys // max(n, 1), keys % max(n, 1)))
        went.reverse()
        place = [np.empty(n, np.int64) for n in (1, *map(len, own), len(self.words))]
        place[0][:] = 0
        for g in np.unique(went[0][0]):
            nodes = [node[slice(*np.searchsorted(group, [g, g + 1]))] for group, node in went]
            used = _distinct(np.concatenate([a[1][at] for a, at in zip(self.arcs, nodes)]))
            place[-1][used] = np.arange(len(used))
            arcs = []
            for d, ((parent, label, count), at) in enumerate(zip(self.arcs, nodes)):
                place[d + 1][at] = np.arange(len(at))
                arcs.append((place[d][parent[at]], place[-1][label[at]], np.where(own[d][at] == g, count[at], 0)))
            yield int(g), Automaton([self.words[i] for i in used], arcs)

    def phrases(self, least: int = 1) -> list[tuple[list[bytes], int]]:
        """Phrases as lists of words, with their counts."""
        found, above = [], [[]]
        for parent, label, count in self.arcs:
            above = [above[p] + [self.words[w]] for p, w in zip(parent.tolist(), label.tolist())]
            found += [(p, n) for p, n in zip(above, count.tolist()) if n >= least]
        return found

    def pack(self) -> bytes:
        """Bytes for sending, with equal ends shared."""
        levels, state = [], np.zeros(len(self.arcs[-1][0]), np.int64)
        for d in range(len(self.arcs) - 1, 0, -1):
            parent, label, count = self.arcs[d]
            before = len(self.arcs[d - 1][0])
            arcs = np.bincount(parent, minlength=before)
            # A single small arc is known by its word, count and state; others stay as they are.
            alone = (arcs[parent] == 1) & (count < 256) & (state < 1 << 30) & (label < 1 << 24)
            keys, first, same = np.unique((state << 32 | label << 8 | count)[alone], return_index=True, return_inverse=True)
            others = np.flatnonzero(np.bincount(parent[~alone], minlength=before))
            rows = np.concatenate([np.flatnonzero(alone)[first], np.flatnonzero(~alone)])
            follows = np.zeros(before, np.int64)  # 0: the phrase goes no further
            follows[parent[alone]] = same + 1
            follows[others] = np.arange(len(others)) + len(keys) + 1
            levels.append((np.concatenate([np.zeros(1, np.int64), np.ones(len(keys), np.int64), arcs[others]]),
                           label[rows], count[rows], state[rows]))
            state = follows
        levels.append((np.zeros(0), self.arcs[0][1], self.arcs[0][2], state))
        small = [[c.astype(np.min_scalar_type(int(c.max(initial=0)))) for c in level] for level in levels]
        data = pickle.dumps((b" ".join(self.words), small), protocol=5)
        return len(data).to_bytes(8) + pa.compress(data, codec="zstd", asbytes=True)

    @classmethod
    def unpack(cls, data: bytes) -> "Automaton":
        words, levels = pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8]), codec="zstd"))
        _, label, count, state = [c.astype(np.int64) for c in levels.pop()]
        arcs = [(np.zeros(len(label), np.int64), label, count)]
        while levels:
            size, label, count, follows = [c.astype(np.int64) for c in levels.pop()]
            first, n = np.cumsum(size) - size, size[state]
            rows = np.repeat(first[state] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            arcs.append((np.repeat(np.arange(len(state)), n), label[rows], count[rows]))
            state = follows[rows]
        return cls(words.split(b" ") if words else [], arcs)
