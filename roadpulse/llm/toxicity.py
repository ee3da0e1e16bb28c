"""Toxic sentences learned from labels of whole documents.

Multiple-instance learning: a document is a bag of sentences.  Each sentence
gets a probability from its terms, and the document's score is the noisy-or
of them: one toxic sentence is enough.  The terms' weights are fitted so that
these document scores match the document labels, which also tells which
sentences gave offence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SENTENCE_END = re.compile(r"[.!?\n]")
# Sentence ends become line breaks, everything else in ASCII but letters a space.
FOLD = bytes(10 if b in b".!?\n" else b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
PREFIXES = (4, 5, 6)
MAX_TERMS = 5_000
LEAST_DOCUMENTS = 3
CACHED_WORDS = 200_000
KIND = pa.struct(
    [
        ("score", pa.float64()),
        ("sentences", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))),
    ]
)
SQL_KIND = "struct<score:double,sentences:array<struct<start:bigint,end:bigint,score:double>>>"


def sentences_of(text: str | None) -> list[list[bytes]]:
    """The lower-case words of each sentence, as UTF-8."""
    return [s.split(b" ") for s in (text or "").lower().encode("utf-8", "surrogatepass").translate(FOLD).split(b"\n")]


def terms_of(word: bytes) -> list[bytes]:
    """A word and its beginnings, marked by a hyphen, which inflected forms share."""
    return [word, *(word[:n] + b"-" for n in PREFIXES if len(word) >= n)] if word else []


@dataclass
class ToxicityModel:
    """``weights`` of terms, the sentence ``bias`` and the score ``floor`` of documents without any known term."""

    weights: dict[bytes, float]
    bias: float = 0.0
    floor: float = 0.0
    _words: dict[bytes, tuple[bytes, ...]] = field(default_factory=dict)

    def known_terms(self, word: bytes) -> tuple[bytes, ...]:
        found = self._words.get(word)
        if found is None:
            if len(self._words) >= CACHED_WORDS:
                self._words.clear()
            found = self._words[word] = tuple(t for t in terms_of(word) if t in self.weights)
        return found

    def score(self, text: str | None) -> tuple[float, list[tuple[int, float]]]:
        """The document's score; number and score of each sentence with known terms."""
        known, clean, found = self.known_terms, 1.0 - self.floor, []
        for i, words in enumerate(sentences_of(text)):
            terms = {*chain.from_iterable(map(known, {*words}))}  # each counts once, as in training
            if terms:
                total = sum(map(self.weights.get, sorted(terms)))
                p = float(1 / (1 + np.exp(-np.clip(self.bias + total, -30, 30))))
                clean *= 1 - p
                found.append((i, p))
        return 1 - clean, found


def _fit(labels: np.ndarray, sentence_doc: np.ndarray, entry_sentence: np.ndarray, entry_term: np.ndarray, terms: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the noisy-or likelihood of document labels, by Adam."""
    params, mean, square = np.zeros(terms + 1), np.zeros(terms + 1), np.zeros(terms + 1)
    params[-1] = -2.0
    n, positive = len(labels), labels[sentence_doc] == 1
    for step in range(1, steps + 1):
        z = np.bincount(entry_sentence, params[entry_term], len(sentence_doc)) + params[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(-np.bincount(sentence_doc, np.logaddexp(0, z), n))
        pull = np.where(positive, (clean / np.maximum(1 - clean, 1e-9))[sentence_doc], -1.0) * p
        gradient = np.append(np.bincount(entry_term, pull[entry_sentence], terms), pull.sum()) / n - 1e-5 * params
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        params = params + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return params[:-1], float(params[-1])


def telling_terms(sample: DataFrame) -> list[bytes]:
    """Up to ``MAX_TERMS`` terms that occur in toxic documents far more often than in others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, label in zip(batch.column(0), batch.column(1)):
                words = {w for s in sentences_of(text.as_py()) for w in s}
                seen[label.as_py() > 0].update({t for w in words for t in terms_of(w)})
            terms = [*{*seen[0], *seen[1]}]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), *(pa.array([c[t] for t in terms], pa.int64()) for c in seen)], ["term", "clean", "toxic"])

    n = {r["label"] > 0: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        return []
    counts = sample.select("text", "label").mapInArrow(count, "term binary, clean bigint, toxic bigint").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / n[True]) - F.log((F.col("clean") + 0.5) / n[False])
    strength = odds / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (odds > 1)).orderBy(strength.desc(), "term").limit(MAX_TERMS)
    return [bytes(r["term"]) for r in best.select("term").collect()]


def train_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit the model to a bounded sample (text, label), label 1 for toxic.

    Only the known terms of each sentence reach the driver.  Without labels of
    both kinds the model knows no terms and scores every text alike.
    """
    number = {t: i for i, t in enumerate(telling_terms(sample))}
    known = sample.sparkSession.sparkContext.broadcast(number)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[sorted({known.value[t] for w in s for t in terms_of(w) if t in known.value}) for s in sentences_of(x.as_py())] for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([[s for s in r if s] for r in rows], pa.list_(pa.list_(pa.int32())))], ["label", "found"])

    rows = sample.select("text", "label").mapInArrow(find, "label int, found array<array<int>>").collect()
    labels = np.array([int(r["label"] > 0) for r in rows], dtype=np.int64)
    sentences = [(d, s) for d, r in enumerate(rows) for s in r["found"]]
    silent = np.array([not r["found"] for r in rows], dtype=bool)
    floor = min(0.49, (labels[silent].sum() + 0.1) / (silent.sum() + 1)) if len(rows) else 0.0
    if not sentences:
        return ToxicityModel({}, 0.0, float(floor))
    entry_sentence = np.repeat(np.arange(len(sentences)), [len(s) for _, s in sentences])
    entry_term = np.concatenate([s for _, s in sentences]).astype(np.int64)
    weights, bias = _fit(labels, np.array([d for d, _ in sentences]), entry_sentence, entry_term, len(number))
    return ToxicityModel({t: float(weights[i]) for t, i in number.items()}, bias, float(floor))


def toxicity(text: Column, model) -> Column:
    """Struct ``(score, sentences)`` of each text; ``model`` is a broadcast ``ToxicityModel``.

    ``sentences`` holds character range and score of every sentence that
    scores 0.5 or more.  Null and empty texts get the floor score.
    """

    @F.arrow_udf(SQL_KIND)
    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            text = text.as_py()
            score, found = model.value.score(text)
            worst = [(i, p) for i, p in found if p >= 0.5]
            if worst:
                ends = [-1, *(m.start() for m in SENTENCE_END.finditer(text)), len(text)]
                worst = [{"start": ends[i] + 1, "end": ends[i + 1], "score": p} for i, p in worst]
            out.append({"score": score, "sentences": worst})
        return pa.array(out, KIND)

    return judge(text)
