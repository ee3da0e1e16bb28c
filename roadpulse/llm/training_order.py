"""Token sequences in a fixed random order, as binary shards of equal records.

The order is a keyed Feistel permutation of 0..n-1, so each sequence works out
its own place in the training order: nothing is sorted globally at random and
no list of places is kept.  Shard ``s`` holds the places from ``s`` times the
shard size on, and every record has the same number of bytes, so a reader
that stopped at any place goes on from there with one seek.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.links import group_bounds
from roadpulse.llm.storage import saved
from roadpulse.llm.tokens import END_ID, load_encoding, text_ids

FEISTEL_ROUNDS = 6
ROWS_PER_BATCH = 256
ZSTD_LEVEL = 9


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A hash of 64-bit numbers, different for every key."""
    x = x + np.uint64(key * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Places of ``index`` in a permutation of 0..n-1 that ``key`` selects.

    The Feistel network permutes the next power of four; a result outside
    0..n-1 goes through it again until it falls inside.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for r in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (_mix(right, key * FEISTEL_ROUNDS + r + 1) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _place(index: Column, n: int, key: int) -> Column:
    @F.arrow_udf("bigint")
    def place(values: pa.Array) -> pa.Array:
        return pa.array(permute(values.to_numpy(zero_copy_only=False), n, key))

    return place(index)


def token_sequences(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """All documents' ids end to end, cut into sequences of ``length``.

    Each input task makes its own sequences and fills up its last one with
    ``END_ID``.  Columns: part, nth (the sequence within the part), n_tokens
    (without the filling), doc_ids and ids, unsigned 16-bit little-endian if
    the vocabulary allows, else 32-bit.
    """
    width = id_width(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = load_encoding(vocabulary), TaskContext.get().partitionId()
        rows, nth = [], 0
        held, held_ids, size = [], [], 0

        def flush(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "nth", "n_tokens", "doc_ids", "ids"])

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids = text_ids(encoding, text.as_py()).astype(f"<u{width}")
                while len(ids):
                    take = ids[: length - size]
                    held.append(take)
                    held_ids.append(doc_id.as_py())
                    size, ids = size + len(take), ids[len(take) :]
                    if size == length:
                        rows.append((part, nth, size, held_ids, np.concatenate(held).tobytes()))
                        held, held_ids, size, nth = [], [], 0, nth + 1
                        if len(rows) == ROWS_PER_BATCH:
                            yield flush(rows)
                            rows = []
        if size:
            filling = np.full(length - size, END_ID, dtype=f"<u{width}")
            rows.append((part, nth, size, held_ids, np.concatenate([*held, filling]).tobytes()))
        if rows:
            yield flush(rows)

    return docs.select("doc_id", "text").mapInArrow(cut, "part int, nth bigint, n_tokens int, doc_ids array<bigint>, ids binary")


def id_width(vocabulary: str) -> int:
    """Bytes that hold any id of the vocabulary: 2 or 4."""
    return 2 if load_encoding(vocabulary).n_vocab <= 2**16 else 4


def packed_by_shard(placed: DataFrame) -> DataFrame:
    """Sequences (shard, slot, ids) as rows (shard, slots, packed), so that less is shuffled.

    Those of one shard are compressed together; alone, each is too short to
    compress well.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=ZSTD_LEVEL)
        for batch in filter(len, batches):
            shard, slot, ids = batch.columns
            order = np.argsort(shard, kind="stable")
            for start, n in zip(*group_bounds(np.asarray(shard)[order])):
                at = pa.array(order[start : start + n])
                packed = codec.compress(b"".join(ids.take(at).to_pylist()), asbytes=True)
                yield pa.RecordBatch.from_arrays([shard.take(at[:1]), pa.array([slot.take(at).to_pylist()]), pa.array([packed])], ["shard", "slots", "packed"])

    return placed.select("shard", "slot", "ids").mapInArrow(pack, "shard int, slots array<bigint>, packed binary")


def unpacked(packed: DataFrame, size: int) -> DataFrame:
    """The sequences of ``packed_by_shard``; each has ``size`` bytes."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            for shard, slots, packed in zip(*batch.columns):
                ids = codec.decompress(packed.as_buffer(), len(slots) * size, asbytes=True)
                rows = [ids[a : a + size] for a in range(0, len(ids), size)]
                yield pa.RecordBatch.from_arrays([pa.array([shard.as_py()] * len(rows), pa.int32()), slots.values, pa.array(rows)], ["shard", "slot", "ids"])

    return packed.mapInArrow(unpack, "shard int, slot bigint, ids binary")


def write_training_order(docs: DataFrame, folder: str, vocabulary: str, length: int, per_shard: int, key: int) -> DataFrame:
    """Write all documents as shards under ``folder``; return where each sequence went.

    A record is ``length`` ids and a closing ``END_ID``.  Output: slot (place
    in the training order), shard, byte_offset, n_tokens, doc_ids.  Null texts
    count as empty; an empty table writes nothing.
    """
    width = id_width(vocabulary)
    sequences = saved(token_sequences(docs, vocabulary, length), "token-sequences")
    parts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    # One row for each input task, so small beside the data it describes.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    n = sequences.count()
    slot = _place(F.col("start") + F.col("nth"), n, key)
    placed = sequences.join(F.broadcast(starts), "part").withColumn("slot", slot)
    placed = placed.withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
    dealt = packed_by_shard(placed).repartitionById(max(1, -(-n // per_shard)), F.col("shard"))
    ordered = unpacked(dealt, length * width).select("shard", "slot", F.col("ids").cast("string").alias("value")).sortWithinPartitions("shard", "slot")
    # The text writer copies bytes as they are; its separator is the closing id.
    ordered.select("shard", "value").write.partitionBy("shard").option("lineSep", "\0" * width).text(folder)
    stride = (length + 1) * width
    return placed.select("slot", "shard", (F.col("slot") % per_shard * stride).alias("byte_offset"), "n_tokens", "doc_ids")


def read_from(spark: SparkSession, folder: str, slot: int, length: int, per_shard: int, width: int) -> DataFrame:
    """The written sequences from place ``slot`` on: (slot, ids), for a reader that resumes."""
    stride = (length + 1) * width
    shards = spark.read.format("binaryFile").load(folder).where(F.col("shard") >= slot // per_shard)
    records = shards.select("shard", "content", F.explode(F.sequence(F.lit(0), (F.col("length") / stride).cast("int") - 1)).alias("at"))
    ids = F.expr(f"substring(content, at * {stride} + 1, {length * width})")
    return records.select((F.col("shard").cast("long") * per_shard + F.col("at")).alias("slot"), ids.alias("ids")).where(F.col("slot") >= slot)
