"""The text operators applied to the tables of one folder.

Every function takes a session and the folder that holds ``documents``,
``labels`` and ``benchmark`` as ``<name>.parquet``, works on the whole table
and returns one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import benchmarks, lines, near_copies, packing, quality, repetition, resampling, search, secret_scan, toxicity, training_order
from roadpulse.llm.labelled import held_out, labelled_sample
from roadpulse.llm.storage import saved, small
from roadpulse.llm.tokens import default_vocabulary
from roadpulse.session import run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    capacity = 2048
    pieces = packing.document_pieces(_table(spark, tables_dir, "documents"), default_vocabulary(), capacity)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    packed = packing.pack(saved(digests, "pieces"), capacity)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_copy_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint of three-word shingles and its group of near copies."""
    found = near_copies.near_copy_groups(_table(spark, tables_dir, "documents"), shingle=3, bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each document's words repeat passages of test items, and which items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmarks.find_passages(docs, _table(spark, tables_dir, "benchmark"), window=10)
    ids = F.col("found.item_ids")
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.spans",
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and its offending sentences.

    Learns from at most 20,000 labelled documents, none of them of the
    held-out fifth.
    """
    docs = _table(spark, tables_dir, "documents")
    sample = labelled_sample(docs, _table(spark, tables_dir, "labels"), "toxic", folds=5, fold=0, rows=20_000)
    model = spark.sparkContext.broadcast(toxicity.train_toxicity(sample))
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        "t.score",
        (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
        "t.sentences",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score.

    Learns from at most 20,000 labelled documents, none of them of the
    held-out third.
    """
    docs = _table(spark, tables_dir, "documents")
    sample = labelled_sample(docs, _table(spark, tables_dir, "labels"), "quality", folds=3, fold=1, rows=20_000)
    model = spark.sparkContext.broadcast(quality.train_quality(sample))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known kinds, and all spans as text."""
    docs = _table(spark, tables_dir, "documents")
    ratios = spark.sparkContext.broadcast(secret_scan.train_ratio(docs))
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text"), ratios).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *map(of_kind, secret_scan.PATTERNS),
        F.sha2(written(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shuffled training shards; where each sequence of 2048 tokens went."""
    docs = _table(spark, tables_dir, "documents")
    return training_order.write_training_order(docs, run_dir(spark, "training-shards"), default_vocabulary(), length=2048, per_shard=8192, key=1)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document has in equal or similar form."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def most_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each document whose id is divisible by 50."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return search.top_documents(docs, docs.where("doc_id % 50 = 0"), k=10)


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats itself, and whether it is kept."""
    docs = _table(spark, tables_dir, "documents")
    return docs.select("doc_id", repetition.measure_repetition(F.col("text")).alias("m")).select("doc_id", "m.*")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A draw of ten percent of the documents, those whose words are as in the test items first."""
    docs, target = (_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return resampling.resample(docs, target, percent=10, seed="2024", longest=1).select("doc_id", "n_features", "weight", "score", "rank")
