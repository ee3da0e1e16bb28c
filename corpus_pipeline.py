"""From raw documents to packed training sequences.

Five stages: toxic documents go, repeated lines go, one document of each group
of near copies stays, documents that hold benchmark passages go, and the rest
is packed into sequences.  Every stage is a function of ``(spark, docs,
tables_dir)`` that works on all rows the stage before it kept; ``tables_dir``
holds ``labels`` and ``benchmark``.  All but the last keep the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import benchmarks, lines, near_copies, packing, toxicity
from roadpulse.llm.labelled import labelled_sample
from roadpulse.llm.storage import saved
from roadpulse.llm.tokens import default_vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score under 0.5 by a model of at most 20,000 labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    sample = labelled_sample(docs, labels, "toxic", folds=5, fold=0, rows=20_000)
    model = spark.sparkContext.broadcast(toxicity.train_toxicity(sample))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each line only where it occurs first; ``n_chars`` follows the text."""
    out = lines.drop_repeated_lines(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, by three-word shingles and three bits."""
    return near_copies.first_of_groups(docs, shingle=3, bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item."""
    return benchmarks.without_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens with the documents in them."""
    pieces = saved(packing.document_pieces(docs, default_vocabulary(), 2048), "pieces")
    return packing.packed_sequences(packing.pack(pieces, 2048))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
