"""The chain of stages on documents with planted cases, which are made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    """The stored documents and, after them, an original, its copy and one that quotes a test item."""
    source, folder = f"{data_root}/sf0.01", tmp_path_factory.mktemp("tables")
    docs, items = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("documents", "benchmark"))
    item = next(r["text"] for r in items.collect() if len(r["text"].split()) > 20)
    own = " ".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300))
    other = " ".join(f"term{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300))
    rows = [(1_000_001, own), (1_000_002, own), (1_000_003, f"{other} {item}"), (1_000_004, None), (1_000_005, "")]
    extra = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    docs.unionByName(extra, allowMissingColumns=True).write.parquet(str(folder / "documents.parquet"))
    items.write.parquet(str(folder / "benchmark.parquet"))
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns = docs.columns
    toxic = {r["doc_id"] for r in spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 1").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tables), name.replace(" ", "-"))
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    assert len(toxic & {*kept["toxicity"]}) < 0.1 * len(toxic)
    assert kept["repeated lines"].keys() == kept["toxicity"].keys() and {1_000_001, 1_000_003} <= {*kept["repeated lines"]}
    assert kept["repeated lines"][1_000_001] and not kept["repeated lines"][1_000_002]
    assert 1_000_001 in kept["near copies"] and 1_000_002 not in kept["near copies"]
    assert kept["near copies"].keys() - kept["benchmark passages"].keys() >= {1_000_003} and 1_000_001 in kept["benchmark passages"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.count() > 0
