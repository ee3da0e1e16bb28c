"""Quality rules on how much of a text repeats itself.

Menus, templates and machine-made pages say the same thing again and again.
Rolling hashes of word runs of several lengths find the runs that a text holds
more than once; the characters inside them, and those of repeated lines, are
set against all of the text's characters.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words end at ASCII white space only.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = b"#*$%&|<>"
# The largest share of a text's characters that may lie in repeated runs of so many words.  A short page
# may well say one sentence twice, so only texts pass their limits that go on repeating themselves.
MOST_REPEATED = {3: 0.50, 4: 0.45, 5: 0.40, 6: 0.38, 8: 0.35}
MOST_IN_LINES = 0.30
# Shorter texts, and those with a larger share of words in repeated runs of eight, fail before any other rule.
LEAST_WORDS, BASE_RUN, MOST_BASE_WORDS = 20, 8, 30
ODD = np.uint64(0x9E3779B97F4A7C15)

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "line_share", "run_shares")
KIND = pa.struct([*((f, pa.int64()) for f in FIELDS[:5]), *((f, pa.bool_()) for f in FIELDS[5:7]), ("line_share", pa.float64()), ("run_shares", pa.list_(pa.float64()))])
SQL_KIND = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean,line_share:double,run_shares:array<double>>"


def repeated_words(hashes: np.ndarray, run: int) -> np.ndarray | None:
    """Which words lie in a run of ``run`` words that occurs twice or more; None if there is no such run.

    The hash of a run is a polynomial of its words' hashes, built by doubling:
    a run is its first half followed by its second.
    """
    if len(hashes) <= run:
        return None
    total, size = hashes, 1
    for digit in bin(run)[3:]:
        total, size = total[: len(total) - size] * ODD ** np.uint64(size) + total[size:], 2 * size
        if digit == "1":
            total, size = total[:-1] * ODD + hashes[size:], size + 1
    total = total ^ total >> np.uint64(32)
    order = np.argsort(total)
    same = total[order[1:]] == total[order[:-1]]
    if not same.any():
        return None
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.bincount(starts, minlength=len(hashes) + 1) - np.bincount(starts + run, minlength=len(hashes) + 1)
    return np.cumsum(edges)[:-1] > 0


def repetition(text: str | None) -> tuple:
    """The values of ``FIELDS`` for one text; a null counts as a text without words."""
    text = text or ""
    words = WORD.findall(text)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    chars = int(sizes.sum())
    raw = text.encode("utf-8", "surrogatepass")
    seen, n_lines, line_chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            n_lines += 1
            line_chars += len(line)
        elif WORD.search(line):
            seen.add(line)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    found = {}
    for run in sorted({*MOST_REPEATED, BASE_RUN}):
        found[run] = repeated_words(hashes, run)
        if found[run] is None:
            break  # nor does any longer run repeat
    base = found.get(BASE_RUN)
    n_repeated = int(base.sum()) if base is not None else 0
    failed = len(words) < LEAST_WORDS or 100 * n_repeated > MOST_BASE_WORDS * len(words)
    shares = [float(sizes[found[run]].sum() / chars) if found.get(run) is not None else 0.0 for run in MOST_REPEATED]
    line_share = line_chars / len(text) if text else 0.0
    kept = not failed and line_share <= MOST_IN_LINES and all(s <= most for s, most in zip(shares, MOST_REPEATED.values()))
    return len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), n_lines, n_repeated, failed, kept, line_share, shares


def measure_repetition(text: Column) -> Column:
    """``FIELDS`` of a text column as a struct.

    ``n_dup_lines`` counts lines with a word that equal an earlier one,
    ``n_repeat_words`` words in repeated runs of eight, the first occurrence
    included, and ``run_shares`` has the share of characters in repeated runs
    of each length in ``MOST_REPEATED``.  ``kept`` is the verdict over all
    rules.  Null, empty and blank texts have no words and fail.
    """

    @F.arrow_udf(SQL_KIND)
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(FIELDS, repetition(t.as_py()))) for t in texts], KIND)

    return measure(text)
