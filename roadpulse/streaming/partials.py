"""Streaming aggregates as per-batch partial results merged on read.

Each micro-batch aggregates only its own rows and writes the partial result
under ``batch=<id>``, overwriting that folder so a replayed batch after a
failure leaves one copy.  Readers merge the partials with the aggregate's
combine step (sum of counts, max of times).  The final result over the
whole stream is therefore complete as soon as the last batch commits --
no window waits for a later watermark -- and state never grows with the
key count, because it lives in the partial tables rather than in memory.
Redelivered copies are removed upstream with watermark-bounded dedup.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.streaming.runner import run_micro_batches


def partials_writer(root: str, partial: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return write


def run_partials(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], root: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    return run_micro_batches(stream, partials_writer(root, partial), checkpoint, every)


def read_partials(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed partials; empty when no batch has run yet."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_counts(partials: DataFrame, keys, count_cols=(), max_cols=()) -> DataFrame:
    keys = list(keys)
    aggs = [F.sum(c).alias(c) for c in count_cols] + [F.max(c).alias(c) for c in max_cols]
    return partials.groupBy(*keys).agg(*aggs)
