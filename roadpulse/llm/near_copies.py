"""Groups of nearly equal documents by SimHash fingerprints and Golay-code keys.

A fingerprint's 64 bits form three segments.  The binary Golay code puts a
codeword within three bits of every 23-bit word, so a segment decodes to the
index of its nearest codeword; a segment at the edge of that codeword's
region also gets the five others within four bits.  Two segments that differ
in one bit then share the nearest codeword of either of them.  If two
fingerprints differ in at most three bits, at least two of their three
segments differ in at most one bit each, so the fingerprints meet under a key
made of two codeword indices.  Every meeting is verified by the bit distance.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.links import close_links
from roadpulse.llm.storage import saved, small
from roadpulse.operators.graph import connected_components

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the binary Golay code of length 23.
GENERATOR = 0b110001110101
# First bit and width of each fingerprint segment; the last two leave code bits unused.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 3


def simhash(text: str | None, shingle: int) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    of fewer words than ``shingle`` has them all as one shingle; one without
    words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 100_000):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """``simhash`` of a text column as a signed 64-bit column."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For each remainder, the bit errors that lead to the nearest codeword and to the others within four bits.

    Rows have one or six entries; the rest is -1.
    """
    errors = np.array([sum(1 << b for b in bits) for weight in range(5) for bits in combinations(range(23), weight)])
    table, filled = np.full((2048, 6), -1), np.zeros(2048, dtype=int)
    for error, at in zip(errors, _remainders(errors)):
        table[at, filled[at]] = error
        filled[at] += 1
    return table


def codewords(segment: np.ndarray) -> np.ndarray:
    """Indices of the nearest codeword and of the others within four bits; -1 where there are fewer than six."""
    errors = _errors()[_remainders(segment)]
    return np.where(errors >= 0, (segment[:, None] ^ errors) >> 11, -1)


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of unsigned fingerprints, one row each; -1 where a row has fewer."""
    near = [codewords((fingerprints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)) for at, width in SEGMENTS]
    keys = []
    for pair, (a, b) in enumerate(combinations(near, 2)):
        one = np.where(b >= 0, pair << 24 | a[:, :1] << 12 | b, -1)
        other = np.where(a >= 0, pair << 24 | a << 12 | b[:, :1], -1)[:, 1:]
        keys += [one, other]
    return np.concatenate(keys, axis=1)


def _keys(fp: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def of(fps: pa.Array) -> pa.Array:
        keys = golay_keys(fps.to_numpy(zero_copy_only=False).view(np.uint64))
        ends = np.concatenate([[0], np.cumsum((keys >= 0).sum(axis=1))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[keys >= 0]))

    return of(fp)


def near_copy_groups(docs: DataFrame, shingle: int, bits: int = MOST_BITS) -> DataFrame:
    """Every row's doc_id, fingerprint ``fp``, ``group`` and ``component_id``, and ``row``, a hash of id and text.

    A group is all that is reachable over fingerprints at most ``bits`` apart,
    named by its least fingerprint; ``component_id`` is its smallest doc_id.
    Equal fingerprints are grouped first, so copies add no comparisons.  Null
    and blank texts share fingerprint zero; null ids never name a component
    unless it has no other.
    """
    if bits > MOST_BITS:
        raise ValueError(f"the keys find distances up to {MOST_BITS} bits")
    row = F.xxhash64("doc_id", "text").alias("row")
    prints = saved(docs.select("doc_id", row, fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    keyed = groups.select(F.explode(_keys(F.col("fp"))).alias("key"), "fp")
    links = saved(close_links(keyed, bits).select("a", "b").distinct(), "fingerprint-links")
    ends = links.select(F.col("a").alias("node")).union(links.select("b"))
    # Only linked fingerprints need a lookup; every other one is a group of its own.
    parts = connected_components(ends, links).select(F.col("node").alias("fp"), F.col("component").alias("group"))
    least = groups.join(parts, "fp").groupBy("group").agg(F.min("first_id").alias("least_id"))
    names = groups.join(parts.join(least, "group"), "fp", "left")
    names = names.select("fp", F.coalesce("group", "fp").alias("group"), F.coalesce("least_id", "first_id").alias("component_id"))
    return prints.join(names, "fp").select("doc_id", "row", "fp", "group", "component_id")


def first_of_groups(docs: DataFrame, shingle: int, bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row for each group of near copies: the one with the smallest id.

    A row without id stays only if no other in its group has one.
    """
    found = near_copy_groups(docs, shingle, bits).groupBy("group", "doc_id", "row").agg(F.count("*").alias("n"))
    best = found.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row", "n")).alias("best"))
    best = saved(best.select("best.row", "best.n"), "kept-documents")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row")).join(small(best.select("row")), "row", "left_semi")
    if not best.where("n > 1").isEmpty():  # rows that repeat id and text
        rows = rows.dropDuplicates(["row"])
    return rows.select("doc.*")
