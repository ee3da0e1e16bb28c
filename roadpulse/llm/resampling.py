"""Draw the documents that look most like a target corpus.

Word runs fall into a fixed number of buckets by their checksum.  How much
more often a bucket is hit in the target than in the documents is its gain, a
document's weight is the mean gain of its runs, and Gumbel noise on the weights
turns taking the highest into drawing without replacement.

Each distinct word is hashed once: an Aho-Corasick automaton over the words of
many texts, each between two delimiters, carries their checksums and lengths,
and reading the texts gives those in order.  The checksum of a run follows from
those of its words, so no run is ever put together as text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadpulse.llm.benchmarks import FOLD
from roadpulse.llm.storage import saved

# Bytes of text that share one automaton; a longer text has its own.
TEXT_AT_ONCE = 4_000_000
# The reversed polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320


def _after(columns: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The linear map with these images of single bits, applied to checksums."""
    out = np.zeros_like(sums)
    for bit, image in enumerate(columns):
        out ^= (sums >> np.uint32(bit) & np.uint32(1)) * image
    return out


def _one_byte() -> np.ndarray:
    columns = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        columns = columns >> np.uint32(1) ^ (columns & np.uint32(1)) * np.uint32(POLYNOMIAL)
    return columns


def joined_sums(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Checksums of texts put together from two parts; ``sizes``: bytes of the second."""
    columns, left = _one_byte(), sizes.copy()
    while left.any():
        odd = (left & 1).astype(bool)
        first = np.where(odd, _after(columns, first), first)
        columns, left = _after(columns, columns), left >> 1
    return first ^ second


def word_sums(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Checksum and length of every word of texts whose words are one space apart, in order."""
    line = b" ".join([b"", *texts, b""]).decode("latin-1")
    automaton = ahocorasick.Automaton()
    for word in {*line.split(" ")} - {""}:
        raw = word.encode("latin-1")
        automaton.add_word(f" {word} ", len(raw) << 32 | crc32(raw))
    if not len(automaton):
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
    automaton.make_automaton()
    found = np.fromiter(map(itemgetter(1), automaton.iter(line)), np.int64)
    return found.astype(np.uint32), found >> 32


def run_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all runs of up to ``longest`` words the place of their text and their bucket; and each text's words."""
    n_words = np.array([t.count(b" ") + 1 if t else 0 for t in texts], dtype=np.int64)
    words, sizes = word_sums(t for t in texts if t)
    place, left = np.repeat(np.arange(len(texts)), n_words), np.zeros(len(words), dtype=np.int64)
    left = np.repeat(np.cumsum(n_words), n_words) - np.arange(len(words))  # words from here to the text's end
    places, found, runs, at = [place], [words % buckets], words, np.arange(len(words))
    spaced = joined_sums(np.full(len(words), crc32(b" "), dtype=np.uint32), words, sizes) if longest > 1 else words
    for size in range(2, longest + 1):
        more = left[at] >= size
        at, runs = at[more], runs[more]
        last = at + size - 1
        runs = joined_sums(runs, spaced[last], sizes[last] + 1)
        places.append(place[at])
        found.append(runs % buckets)
    return np.concatenate(places), np.concatenate(found).astype(np.int64), n_words


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Texts with their words one space apart, in lists of bounded size."""
    block, size = [], 0
    for text in texts:
        words = b" ".join((text.as_py() or "").encode("utf-8", "surrogatepass").translate(FOLD).split())
        if block and size + len(words) > TEXT_AT_ONCE:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for block in _blocks(batch.column(0)):
                total += np.bincount(run_buckets(block, longest, buckets)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, dtype=np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents."""
    seen, wanted, buckets = float(docs.sum()), float(target.sum()), len(docs)
    ratio = lambda s, t: (t + 1.0) * (seen + buckets) / ((s + 1.0) * (wanted + buckets))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(docs.tolist(), target.tolist())], dtype=np.int64)


def text_weights(text: Column, gains, longest: int) -> Column:
    """Struct (n_words, n_features, weight) of a text column; ``gains``: broadcast gains of the buckets."""
    fields = ("n_words", "n_features", "weight")

    @F.arrow_udf("struct<n_words:bigint,n_features:bigint,weight:bigint>")
    def weigh(texts: pa.Array) -> pa.Array:
        out = [np.zeros((3, 0), dtype=np.int64)]
        for block in _blocks(texts):
            place, found, n_words = run_buckets(block, longest, len(gains.value))
            runs, total = np.bincount(place, minlength=len(block)), np.zeros(len(block), dtype=np.int64)
            np.add.at(total, place, gains.value[found])
            out.append(np.stack([n_words, runs, total // np.maximum(runs, 1)]))
        return pa.StructArray.from_arrays([*map(pa.array, np.concatenate(out, axis=1))], names=fields)

    return weigh(text)


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: str, longest: int = 2, buckets: int = 10_000, least_words: int = 20) -> DataFrame:
    """Weight, noisy score and rank of every document: (doc_id, n_words, n_features, weight, score, rank).

    Draws ``percent`` of the documents that have ``least_words`` words; ``rank``
    counts the drawn ones from 1 by falling score, then rising id, and is null
    for all others.  The noise depends on ``seed`` and the id alone.  Texts that
    are null or have no words weigh 0.  A null id counts as an empty one and
    ranks first among equals; rows that repeat an id are ranked one by one.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))
    key = F.concat_ws(":", F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    part = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((part + 0.5) / 4294967296.0)))
    weighed = docs.select("doc_id", text_weights(F.col("text"), gains, longest).alias("w")).select("doc_id", "w.*")
    scored = saved(weighed.withColumn("score", F.col("weight") + noise), "document-scores")
    able = F.col("n_words") >= least_words
    # Scores are whole and lie within some 130,000 values at any number of documents.
    times = scored.where(able).groupBy("score").count().toArrow().sort_by([("score", "descending")])
    n = times["count"].to_numpy()
    above, most = np.cumsum(n) - n, percent * int(n.sum()) // 100
    drawn = pa.table({"score": times["score"], "above": pa.array(above, pa.int64())}).filter(pa.array(above < most))
    places = F.broadcast(docs.sparkSession.createDataFrame(drawn, "score bigint, above bigint"))
    order = W.partitionBy("score").orderBy((~able).cast("int"), "doc_id", "weight", "n_features")
    rank = F.when(able, F.col("above") + F.row_number().over(order))
    ranked = scored.join(places, "score", "left").withColumn("rank", rank)
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= most, F.col("rank")).alias("rank"))
