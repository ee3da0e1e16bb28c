"""Text quality by a generalised additive model with pairwise interactions.

Each text is described by a few measures of its form.  Cyclic boosting visits
one measure after the other and adds a shallow tree over its bins to that
measure's lookup table; then the pairs of measures that explain most of the
rest get small tables of their own.  A score is the sum of table entries, so
every measure's effect can be read from its table.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = (
    "log_chars", "log_words", "word_length", "distinct_words", "top_word", "repeated_lines", "repeated_triples", "log_words_per_line",
    "bars", "symbols", "digits", "capitals", "non_ascii", "short_words", "ended_words", "log_longest_word",
)
# Classes of ASCII characters, one byte each: white space, digit, capital, small letter, sentence mark, bar, other.
CLASSES = bytes(
    ord("w") if b in b" \t\n\r\x0b\x0c" else ord("d") if 48 <= b < 58 else ord("C") if 65 <= b < 91 else ord("s") if 97 <= b < 123 or b > 127
    else ord("e") if b in b".,;:!?" else ord("|") if b == 124 else ord("o")
    for b in range(256)
)
BINS, PAIR_BINS, PAIRS = 64, 12, 12
ROUNDS, PAIR_ROUNDS, RATE, SMOOTHING = 250, 80, 0.1, 5.0


def measures(text: str | None) -> list[float]:
    """The values of ``MEASURES``; all zero for a null or blank text."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(MEASURES)
    raw = text.encode("utf-8", "surrogatepass")
    kinds, lines = raw.translate(CLASSES), [x for x in text.split("\n") if x]
    n, chars, counts = len(words), len(raw), Counter(words)
    triples = max(1, n - 2)
    lengths = [*map(len, words)]
    return [
        np.log1p(len(text)), np.log1p(n), sum(lengths) / n, len(counts) / n, max(counts.values()) / n, 1 - len({*lines}) / len(lines),
        1 - len({*zip(words, words[1:], words[2:])}) / triples if n > 2 else 0.0, np.log1p(n / len(lines)),
        kinds.count(b"|") / n, kinds.count(b"o") / chars, kinds.count(b"d") / chars, kinds.count(b"C") / chars, 1 - len(text) / chars,
        sum(x <= 3 for x in lengths) / n, kinds.count(b"ew") / n, np.log1p(max(lengths)),
    ]


@dataclass
class QualityModel:
    """Bin edges and lookup table of each measure, and a table for each chosen pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of measures."""
        bins = self.bins(values)
        total = self.intercept + sum(t[b] for t, b in zip(self.tables, bins))
        coarse = _coarse(bins, self.edges)
        for (i, j), table in self.pairs.items():
            total = total + table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _coarse(bins: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([b * PAIR_BINS // (len(e) + 1) for b, e in zip(bins, edges)])


def _cut(pull: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins in two."""
    g, h = np.cumsum(pull), np.cumsum(weight)
    fit = lambda g, h: g * g / (h + SMOOTHING)
    gain = fit(g[:-1], h[:-1]) + fit(g[-1] - g[:-1], h[-1] - h[:-1]) - fit(g[-1], h[-1])
    at = int(np.argmax(gain)) if len(gain) else -1
    return (float(gain[at]), at + 1) if at >= 0 else (0.0, 0)


def _leaf(pull: np.ndarray, weight: np.ndarray) -> float:
    return RATE * pull.sum() / (weight.sum() + SMOOTHING)


def _tree(pull: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of up to four leaves over one measure's bins."""
    out, middle = np.zeros(len(pull)), _cut(pull, weight)[1]
    for a, b in ((0, middle), (middle, len(pull))):
        at = a + _cut(pull[a:b], weight[a:b])[1] if b > a else a
        for x, y in ((a, at), (at, b)):
            if y > x:
                out[x:y] = _leaf(pull[x:y], weight[x:y])
    return out


def _pair_tree(pull: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree over two measures' bins that cuts the first, then each side by the second; with its gain."""
    out, halves = np.zeros(pull.shape), lambda m: (slice(0, m), slice(m, None))
    above, weights = np.cumsum(pull, axis=0), np.cumsum(weight, axis=0)
    gain, middle = max((_cut(above[m - 1], weights[m - 1])[0] + _cut(above[-1] - above[m - 1], weights[-1] - weights[m - 1])[0], m) for m in range(1, len(pull)))
    for rows in halves(middle):
        for columns in halves(_cut(pull[rows].sum(0), weight[rows].sum(0))[1]):
            out[rows, columns] = _leaf(pull[rows, columns], weight[rows, columns])
    return gain, out


def fit_quality(values: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Boost the tables on rows of measures and their 0/1 labels.

    Without labels of both kinds the tables stay empty and all texts score alike.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.zeros(0) for v in values.T]
    model = QualityModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(values)
    total = np.full(len(labels), model.intercept)

    def pulls() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for b, table in zip(bins, model.tables):
            g, h = pulls()
            step = _tree(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)))
            table += step
            total = total + step[b]
    coarse = _coarse(bins, edges)
    grid = lambda i, j, x: np.bincount(coarse[i] * PAIR_BINS + coarse[j], x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)
    g, h = pulls()
    gains = {(i, j): _pair_tree(grid(i, j, g), grid(i, j, h))[0] for i, j in combinations(range(len(edges)), 2)}
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            g, h = pulls()
            step = _pair_tree(grid(i, j, g), grid(i, j, h))[1]
            table += step
            total = total + step[coarse[i], coarse[j]]
    return model


def text_measures(text: Column) -> Column:
    """``MEASURES`` of a text column as an array of doubles."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measure(text)


def train_quality(sample: DataFrame) -> QualityModel:
    """Fit the model to a bounded sample (text, label); only measures reach the driver."""
    rows = sample.select(text_measures(F.col("text")).alias("m"), "label").collect()
    values = np.array([r["m"] for r in rows], dtype=float).reshape(-1, len(MEASURES))
    return fit_quality(values, np.array([int(r["label"] > 0) for r in rows], dtype=float))


def quality(text: Column, model) -> Column:
    """Probability that a text is of good quality; ``model`` is a broadcast ``QualityModel``."""

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        values = np.array([measures(t.as_py()) for t in texts], dtype=float).reshape(-1, len(MEASURES))
        return pa.array(model.value.score(values))

    return judge(text)
