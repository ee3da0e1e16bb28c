"""Staging: raw feed lines in ``time=yyyyMMddHHmmss`` folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAGING_SCHEMA = T.StructType([T.StructField("line", T.StringType()), T.StructField("time", T.StringType())])


def read_staging(spark: SparkSession, root: str, skip_missing: bool = False) -> DataFrame:
    """Every committed staged line with its folder time, ``time`` a string.

    ``skip_missing`` leaves out files that were deleted since.

    Reading the root (not a glob) lets Spark use the streaming sink's commit
    log, so files of unfinished batches are never picked up.
    """
    return spark.read.schema(STAGING_SCHEMA).option("lineSep", "\n").option("ignoreMissingFiles", skip_missing).text(root)


def read_staged_minute(spark: SparkSession, root: str, minute: str) -> DataFrame:
    """All staged lines of one minute as one dataset (a union of its second
    folders).  The prefix test on the partition column prunes folders."""
    return read_staging(spark, root).where(F.col("time").startswith(F.lit(minute)))
