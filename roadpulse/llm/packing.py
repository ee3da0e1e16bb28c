"""Best-two-fit packing of documents into fixed-size training sequences.

How well documents fill sequences depends on their lengths alone, and a
length is an integer of at most ``capacity``.  So the plan is made from the
histogram of lengths (at most ``capacity`` numbers, whatever the corpus
holds): a pattern of lengths that fills one sequence is repeated as often as
the histogram allows.  Spark then numbers the pieces of each length and gives
each its place by that number.  One plan covers the whole corpus, so no
partition leaves sequences half full.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.storage import saved
from roadpulse.llm.tokens import token_pieces

# Pieces of one length that a single task numbers, on average.
ROWS_PER_GROUP = 100_000


def _best_pair(left: dict[int, int], sizes: list[int], used: Counter, low: int, high: int) -> tuple[int, int] | None:
    """Two free sizes with the largest sum in (low, high]."""
    free = np.array([s for s in sizes if s < high and left[s] > used[s]], dtype=np.int64)
    if not len(free):
        return None
    spare = np.array([left[int(s)] - used[int(s)] for s in free])
    at = np.searchsorted(free, high - free, side="right") - 1
    alone = (at == np.arange(len(free))) & (spare < 2)
    at = np.where(alone, at - 1, at)
    total = np.where(at >= 0, free + free[at], -1)
    best = int(np.argmax(total))
    return (int(free[best]), int(free[at[best]])) if total[best] > low else None


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of piece lengths with the number of sequences that take each.

    A sequence is filled greedily, largest piece first.  Then its smallest
    piece gives way to the two free pieces that fill the widened gap best, if
    they fill it better.  Each pattern is used until one of its lengths runs
    short, so the work does not grow with the number of pieces.
    """
    left = {s: n for s, n in counts.items() if n}
    sizes, plan = sorted(left), []
    while sizes:
        gap, pattern, used = capacity, [], Counter()
        i = len(sizes) - 1
        while i >= 0:
            size = sizes[i]
            fit = min(gap // size, left[size])
            pattern += [size] * fit
            used[size] += fit
            gap -= fit * size
            i = min(i, bisect_right(sizes, gap)) - 1
        if gap and len(pattern) > 1:
            smallest = pattern[-1]
            used[smallest] -= 1
            pair = _best_pair(left, sizes, used, smallest, gap + smallest)
            if pair:
                pattern = [*pattern[:-1], *pair]
                used.update(pair)
            else:
                used[smallest] += 1
        times = min(left[s] // n for s, n in used.items() if n)
        plan.append((pattern, times))
        for s, n in used.items():
            left[s] -= n * times
        sizes = [s for s in sizes if left[s]]
    return plan


def place_table(plan: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For each length, runs of piece numbers with the sequence and offset of the run's first piece."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for size in pattern:
            rows.append((size, taken[size], sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    size, first, sequences, offsets = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T
    return {"key": (size << 40) + first, "first": first, "sequence": sequences, "offset": offsets}


def _place(length: Column, number: Column, table) -> Column:
    kind = [pa.field("sequence_id", pa.int64()), pa.field("offset", pa.int64())]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def look_up(length: pa.Array, number: pa.Array) -> pa.Array:
        t, n = table.value, number.to_numpy(zero_copy_only=False)
        at = np.searchsorted(t["key"], (length.to_numpy(zero_copy_only=False) << 40) + n, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(t["sequence"][at] + n - t["first"][at]), pa.array(t["offset"][at])], fields=kind)

    return look_up(length, number)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` its ``sequence_id`` and ``offset``.

    ``pieces`` has a column ``length`` (1 to ``capacity``) and any others,
    which stay; rows may repeat.  It is evaluated twice, so pass a stored
    table.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    keys = [c for c in pieces.columns if c != "length"]
    groups = 1 + pieces.count() // ROWS_PER_GROUP
    rows = pieces.select(F.struct(*keys).alias("row"), F.col("length").cast("long").alias("length"))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    # A length that many pieces share is numbered in groups; each group starts where the one before it ends.
    sizes = saved(rows.groupBy("length", "group").agg(F.count("*").alias("n")), "piece-lengths")
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = spark.sparkContext.broadcast(place_table(plan_patterns(histogram, capacity)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = rows.withColumn("nth", F.row_number().over(Window.partitionBy("length", "group").orderBy("row")) - 1)
    placed = numbered.join(starts, ["length", "group"]).withColumn("place", _place(F.col("length"), F.col("start") + F.col("nth"), table))
    return placed.select("row.*", "length", "place.sequence_id", "place.offset")


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Documents as token pieces: doc_id, piece, start, length, ids.

    A document's ids end with id 0.  Only documents over ``capacity`` are cut,
    and only the first piece may then be shorter.  A null text counts as
    empty; repeated rows each keep their own pieces.
    """
    pieces = docs.select("doc_id", F.posexplode(token_pieces(F.col("text"), vocabulary, capacity)).alias("piece", "p"))
    return pieces.select("doc_id", "piece", "p.start", "p.length", "p.ids")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its ids as binary and its documents, both in order.

    ``packed``: the result of ``pack`` on pieces that kept ``ids``.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
    )
