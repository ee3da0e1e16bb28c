"""Credentials in texts: fixed patterns, and strings that look random.

Two Markov models over characters, one of random strings and one of ordinary
identifiers, judge every long run of key characters: a run is reported when it
is far likelier under the first.  Both learn from the corpus itself.  What the
fixed patterns find is the sample of random strings.  The sample of identifiers
is made of the words around it, joined in the usual styles of names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns of known credentials, with the least length of the group that holds the value.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
OTHER = len(ALPHABET)
CODES = bytes(ALPHABET.index(b) if b in ALPHABET else OTHER for b in range(256))
RUNS = bytes(b if b in ALPHABET else 32 for b in range(256))
LEAST_RUN = 20
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_RUN},}}")
# Least log-likelihood ratio of a reported run: in all, and for each character.
LEAST_RATIO, LEAST_MEAN = 12.0, 1.2
KIND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _has_run(text: str) -> bool:
    return max(map(len, text.encode("utf-8", "surrogatepass").translate(RUNS).split()), default=0) >= LEAST_RUN


def known_secrets(text: str) -> list[tuple[str, re.Match]]:
    """Matches of the fixed patterns, leftmost first and not overlapping within a kind."""
    lower, long = text.lower(), _has_run(text)
    kinds = ["assign"] * any(k in lower for k in KEYWORDS) + ["access", "hex"] * long
    found = []
    for kind in kinds:
        pattern, group, least = PATTERNS[kind]
        found += [(kind, m) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def _pairs(raw: bytes) -> np.ndarray:
    """Counts of neighbouring characters of the alphabet."""
    codes = np.frombuffer(raw.translate(CODES), dtype=np.uint8).astype(np.int64)
    return np.bincount(codes[:-1] * (OTHER + 1) + codes[1:], minlength=(OTHER + 1) ** 2)


def identifier_pairs(text: np.ndarray) -> np.ndarray:
    """Pair counts of names made of a text's words, from the pair counts of the text.

    Every two neighbouring words are joined once as ``snake_case``,
    ``kebab-case``, ``camelCase`` and ``UPPER_CASE``.
    """
    inside, ends, starts = text[:OTHER, :OTHER], text[:OTHER, OTHER], text[OTHER, :OTHER]
    line, dash = ALPHABET.index(b"_"), ALPHABET.index(b"-")
    capital = np.array([ALPHABET.index(bytes([b]).upper()) for b in ALPHABET])
    names = 3.0 * inside
    np.add.at(names, (capital[:, None], capital[None]), inside)
    for joiner in (line, dash):
        names[:, joiner] += ends
        names[joiner] += starts
    np.add.at(names[:, line], capital, ends)
    np.add.at(names[line], capital, starts)
    np.add.at(names, (slice(None), capital), np.outer(ends, starts) / max(starts.sum(), 1))
    np.add.at(names, capital, inside * (starts / np.maximum(inside.sum(axis=1), 1))[:, None])  # after a capital as after its small letter
    return names


def ratio_table(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each character after each other one.

    Half of the random model is even over the alphabet, for keys made of
    characters that no sample had.
    """
    chance = lambda counts: (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    r, o = chance(random), chance(ordinary)
    return np.log(0.5 * r + 0.5 / OTHER) - np.log(o)


def train_ratio(docs: DataFrame) -> np.ndarray:
    """Count character pairs inside and outside known credentials over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.zeros((OTHER + 1) ** 2, dtype=np.int64)
        ordinary = random.copy()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                ordinary += _pairs(text.encode("utf-8", "surrogatepass"))
                for kind, m in known_secrets(text):
                    own = _pairs(m[PATTERNS[kind][1]].encode())
                    random += own
                    ordinary -= own
        at = np.flatnonzero(random | ordinary)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(random[at]), pa.array(ordinary[at])], ["pair", "random", "ordinary"])

    rows = docs.select("text").mapInArrow(count, "pair bigint, random bigint, ordinary bigint").groupBy("pair").agg(F.sum("random").alias("random"), F.sum("ordinary").alias("ordinary")).collect()
    counts = np.zeros((2, (OTHER + 1) ** 2))
    for r in rows:
        counts[:, r["pair"]] = r["random"], r["ordinary"]
    # A value that two patterns find is taken off twice.
    random, ordinary = np.maximum(counts, 0).reshape(2, OTHER + 1, OTHER + 1)
    return ratio_table(random[:OTHER, :OTHER], identifier_pairs(ordinary))


def secrets_in(text: str | None, ratios: np.ndarray) -> list[dict]:
    """Credentials of one text, by start and then kind: assign, access, hex, random."""
    text = text or ""
    found = [(m.start(), [*PATTERNS].index(kind), kind, m.end()) for kind, m in known_secrets(text)]
    if _has_run(text):
        at = 0
        # Runs between known credentials, also if they touch one.
        for start, end in [*sorted((start, end) for start, _, _, end in found), (len(text), len(text))]:
            for m in RUN.finditer(text, at, max(at, start)):
                codes = np.frombuffer(m[0].encode().translate(CODES), dtype=np.uint8)
                if ratios[codes[:-1], codes[1:]].sum() >= max(LEAST_RATIO, LEAST_MEAN * len(codes)):
                    found.append((m.start(), len(PATTERNS), "random", m.end()))
            at = max(at, end)
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def find_secrets(text: Column, ratios) -> Column:
    """Array of ``(kind, start, end)`` in characters, end exclusive; ``ratios`` is a broadcast table.  None for null."""

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([secrets_in(t.as_py(), ratios.value) for t in texts], KIND)

    return find(text)
