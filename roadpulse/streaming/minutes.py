"""Counts by arrival minute on a live feed, and a report of each finished minute.

Every batch stores the counts of its own messages, so a message counts however
late it is read.  A minute is finished once the feed has a later one; it is then
reported with all its counts, and again if late messages change them.  Only the
counts of the minutes to report are read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.times import minute_key
from roadpulse.operators import flow as flowops
from roadpulse.operators.records import passage_fields
from roadpulse.streaming.partials import merge_counts, read_partials

KEYS = ("minute", "area_id", "road_id")
COUNTS = "minute string, area_id string, road_id string, flow_count bigint"


def _hour() -> Column:
    """The part of the stored counts that a minute is in."""
    return F.substring("minute", 1, 10).alias("hour")


def stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """What the batches so far counted; several rows for one key add up."""
    return read_partials(spark, f"{root}/counts", f"{COUNTS}, hour string")


def minute_counts(counts: DataFrame) -> DataFrame:
    return merge_counts(counts, KEYS, ("flow_count",))


def latest_minute(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """The latest minute of the feed, as seen by the batches before ``before`` or by all."""
    seen = read_partials(spark, f"{root}/latest", "latest string, batch bigint")
    return seen.where(F.lit(True) if before is None else F.col("batch") < before).agg(F.max("latest")).first()[0]


def finished_minutes(root: str, report: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that counts messages and hands on the counts of finished minutes.

    A batch that is run again after a failure stores and reports the same.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, f"{root}/counts/batch={batch_id}"
        fields = batch.select(*passage_fields("value"), minute_key("ingest_ts").alias("minute"))
        flowops.road_flow(fields, KEYS).select("*", _hour()).write.mode("overwrite").partitionBy("hour").parquet(path)
        touched = spark.read.schema(COUNTS).parquet(path).select("minute").distinct()
        before, newest = latest_minute(spark, root, batch_id), touched.agg(F.max("minute")).first()[0]
        latest = max(before or "", newest or "")
        spark.range(1).select(F.lit(latest).alias("latest")).write.mode("overwrite").parquet(f"{root}/latest/batch={batch_id}")
        if not newest:
            return
        done = touched.union(spark.range(1).select(F.lit(before))).where(F.col("minute") < latest).distinct()
        counts = stored_counts(spark, root).join(done.select("minute", _hour()), ["hour", "minute"], "left_semi")
        report(minute_counts(counts), batch_id)

    return run
