"""Labelled rows for fitting classifiers on bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.storage import saved


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents outside the held-out fold: (text, label).

    Ids are drawn in hash order, so the same tables give the same sample
    however they are partitioned.  Rows without id or label are left out; of
    several labels for one id the largest counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
    chosen = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), f"labelled-{label}")
