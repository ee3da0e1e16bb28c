"""Keyed and versioned result tables on plain Parquet.

There is no MERGE on plain files, so a keyed table is rewritten: partitions
(minutes) touched by a write are replaced with dynamic partition overwrite,
others are left as they are.  A versioned table keeps the latest ``n``
writes per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert_keyed(current: DataFrame, writes: DataFrame, keys=("row_key",)) -> DataFrame:
    """The table after an upsert: the last write per key wins, other keys
    survive.  Applying the same writes twice gives the same table."""
    keys = list(keys)
    tagged = current.withColumn("_w", F.lit(0)).unionByName(writes.withColumn("_w", F.lit(1)))
    w = Window.partitionBy(*keys).orderBy(F.col("_w").desc())
    return tagged.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_w")


def replace_minutes(current: DataFrame, fresh: DataFrame, minutes: DataFrame) -> DataFrame:
    """The table with all rows of ``minutes`` (time) replaced by ``fresh``; a
    minute without fresh rows is left empty, all others stay."""
    return current.join(minutes, "time", "left_anti").select(current.columns).unionByName(fresh)


def keep_versions(versions: DataFrame, keys=("road_id",), order=("written_at",), n: int = 60) -> DataFrame:
    """Keep the ``n`` latest writes per key (by ``order``, descending)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return versions.withColumn("_v", F.row_number().over(w)).where(F.col("_v") <= n).drop("_v")


def write_keyed(df: DataFrame, root: str, partition_col: str = "time") -> None:
    """Write or replace the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(root)
    )


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a complete new snapshot of a table to ``path``."""
    df.write.mode("errorifexists").parquet(path)
