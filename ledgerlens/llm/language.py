"""Language of texts, word by word: script ranges, then the best path over words."""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# First and last code point of the letters that tell scripts apart.  Everything
# outside is one more script of its own.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3134F)],
}
UNKNOWN = "und"

GRAM_BITS = 16
GRAMS = 1 << GRAM_BITS
# Characters scored at once, to bound memory.
CHUNK = 2_000_000


@functools.cache
def _alphabet() -> np.ndarray:
    """For every code point, 0 if it is no letter, else 1 + the number of its script."""
    kind = np.array([chr(i).isalpha() for i in range(0x110000)]).astype(np.uint8) * (len(SCRIPTS) + 1)
    for i, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            kind[first:last + 1] = np.minimum(kind[first:last + 1], i + 1)
    return kind


class Words:
    """The words (runs of letters) of some texts, as arrays."""

    def __init__(self, texts: list[str]):
        # The one letter whose lower case is two characters would shift all later places.
        texts = [text.replace("\u0130", "i").lower() for text in texts]
        joined = "\n".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        kind = _alphabet()[points]
        letter = kind > 0
        at = np.flatnonzero(letter)
        begins = at[~letter[at - 1] | (at == 0)]
        self.first = np.searchsorted(at, begins)  # of each word, among all letters
        self.letters = np.diff(np.append(self.first, len(at)))
        self.script = kind[begins] - 1
        # Each letter with its neighbours, or 0 beyond the word.
        inside = np.where(letter, points, 0).astype(np.uint32)
        gram = np.roll(inside, 1)[at] * np.uint32(0x9E3779B1) + inside[at] * np.uint32(0x85EBCA77) \
            + np.roll(inside, -1)[at] * np.uint32(0xC2B2AE3D)
        self.grams = (gram ^ gram >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(32 - GRAM_BITS)
        lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
        self.text_start = np.cumsum(lengths) - lengths
        self.text = np.searchsorted(self.text_start, begins, side="right") - 1
        self.begins = begins - self.text_start[self.text]


def chunks(texts: list[str]):
    """The texts, in order, in lists of about ``CHUNK`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


class LanguageModel:
    """Log-likelihood of each letter in its surroundings, by language, and the
    languages that write each script."""

    def __init__(self, languages: list[str], grams: np.ndarray, scripts: np.ndarray, switch: float):
        self.languages, self.switch = languages, switch
        smooth = grams + 0.5
        self.score = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
        writes = scripts >= 0.01 * scripts.sum(axis=0)
        writes[~writes.any(axis=1)] = True  # a script never seen narrows nothing
        self.barred = np.where(writes, 0, -1e6).astype(np.float32)

    def path(self, words: Words) -> np.ndarray:
        """The language of each word on the best path of each text: the sum of its
        words' scores, less ``switch`` for every change of language."""
        scores = np.add.reduceat(self.score[words.grams], words.first, axis=0) + self.barred[words.script]
        many = np.bincount(words.text)
        order = np.argsort(-many, kind="stable")
        start, many = (np.cumsum(many) - many)[order], many[order]
        came = np.zeros(scores.shape, dtype=np.int16)
        own = np.arange(scores.shape[1], dtype=np.int16)
        best = np.zeros((len(many), scores.shape[1]), dtype=np.float32)
        longest = int(many[0])
        active = np.searchsorted(-many, -np.arange(longest), side="left")
        # All texts step from word to word together, longest first.
        for step, n in enumerate(active):
            now = best[:n]
            leader = now.argmax(axis=1)
            changed = now[np.arange(n), leader] - self.switch
            jumps = now < changed[:, None]
            at = start[:n] + step
            came[at] = np.where(jumps, leader[:, None], own)
            best[:n] = np.where(jumps, changed[:, None], now) + scores[at]
        language = best.argmax(axis=1)
        chosen = np.zeros(len(scores), dtype=np.int64)
        for step in range(longest - 1, -1, -1):
            n = active[step]
            at = start[:n] + step
            chosen[at] = language[:n]
            language[:n] = came[at, language[:n]]
        return chosen

    def label(self, texts: list[str]) -> list[tuple[str, float, str]]:
        """For each text its main language, the share of letters in it, and the
        spans of each language as ``start:end:language``, joined by commas."""
        out = [(UNKNOWN, 0.0, "")] * len(texts)
        words = Words(texts)
        if not len(words.first) or not self.languages:
            return out
        chosen = self.path(words)
        k = len(self.languages)
        share = np.bincount(words.text * k + chosen, words.letters, len(texts) * k).reshape(-1, k)
        turns = np.flatnonzero(np.diff(words.text * k + chosen, prepend=-1))
        spans: list[list[str]] = [[] for _ in texts]
        last = np.append(turns[1:], len(chosen)) - 1
        for text, start, end, language in zip(words.text[turns], words.begins[turns],
                                              words.begins[last] + words.letters[last], chosen[turns]):
            spans[text].append(f"{start}:{end}:{self.languages[language]}")
        for i in np.flatnonzero(share.sum(axis=1)):
            main = int(share[i].argmax())
            out[i] = self.languages[main], float(share[i, main] / share[i].sum()), ",".join(spans[i])
        return out


def hash_limit(sample: int, rows: int) -> int:
    """The largest 64-bit hash of the rows to draw, for about ``sample`` of ``rows`` rows."""
    rows = max(rows, 1)
    return (min(sample, rows) << 64) // rows - (1 << 63) - 1


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample: int = 20_000, switch: float = 12.0) -> LanguageModel:
    """Fit the word scores on about ``sample`` labelled rows, drawn by a hash of their
    text.  Rows with a null text or language teach nothing."""
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text is not null and lang is not null")
    n = docs.where(F.col(lang_col).isNotNull()).count()
    drawn = labelled.where(F.xxhash64("text") <= hash_limit(sample, n))

    def count(batches):
        for batch in batches:
            texts, langs = (c.to_pylist() for c in batch.columns)
            for lang in sorted(set(langs)):
                grams = np.zeros(GRAMS + len(SCRIPTS) + 1, dtype=np.int64)
                for part in chunks([t for t, x in zip(texts, langs) if x == lang]):
                    words = Words(part)
                    grams[:GRAMS] += np.bincount(words.grams, minlength=GRAMS)
                    grams[GRAMS:] += np.bincount(words.script, words.letters, len(SCRIPTS) + 1).astype(np.int64)
                seen = np.flatnonzero(grams)
                yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()),
                                       pa.array(grams[seen])], ["lang", "gram", "n"])

    counts = drawn.mapInArrow(count, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((GRAMS + len(SCRIPTS) + 1, len(languages)))
    table[counts["gram"].to_numpy(dtype=int), np.searchsorted(languages, counts["lang"].to_numpy(dtype=str))
          if len(languages) else []] = counts["n"]
    return LanguageModel(languages, table[:GRAMS], table[GRAMS:], switch)


def identify(model: LanguageModel, text: Column) -> Column:
    """``lang``, ``score`` (0 to 1) and ``spans`` of a text, as a struct.

    The language is ``und`` and the score 0 for null and for text without a letter.
    Texts of any length are read whole.
    """
    @F.pandas_udf("lang string, score double, spans string")
    def label(text: pd.Series) -> pd.DataFrame:
        rows = [row for part in chunks([t or "" for t in text]) for row in model.label(part)]
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])

    return label(text)


def drop_unidentified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the rows whose text has no language, columns unchanged.

    The scores are learned from the table's own labels.  Without any label nothing
    can be told apart, so only texts without a letter go.
    """
    model = learn_languages(docs, text_col, lang_col)
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), identify(model, F.col(text_col)).alias("found"))
    return rows.where(F.col("found.lang") != UNKNOWN).select("row.*")
