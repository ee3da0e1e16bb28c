"""File sinks for the fact table: compaction and partition registration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.records import passage_fields
from roadpulse.schema import FLOW_COLUMNS, FLOW_DATA_SCHEMA
from roadpulse.sources.staging import read_staged_minute, read_staging
from roadpulse.sources.tables import flow_table_to_text


def previous_minute_key(now: dt.datetime | None = None, minutes: int = 1) -> str:
    """The minute before ``now`` (UTC), or so many before it, as ``yyyyMMddHHmm``."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return (now - dt.timedelta(minutes=minutes)).strftime("%Y%m%d%H%M")


def staged_rows(lines: DataFrame, minute_col) -> DataFrame:
    """Fact-table rows from staged lines: the eight fields plus ``time``."""
    return lines.select(*passage_fields("line"), minute_col.alias("time"))


def _file_slot(max_files: int):
    # A deterministic slot per row, so a retried task writes the same rows.
    return F.pmod(F.xxhash64(F.col("line"), F.col("time")), F.lit(max_files))


def write_partitions(rows: DataFrame, table_root: str, fmt: str = "parquet") -> None:
    """Overwrite only the ``time`` partitions present in ``rows``."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("time")
        .format(fmt)
        .save(table_root)
    )


def compact_partition(spark: SparkSession, staging_root: str, table_root: str, minute: str | None = None, max_files: int = 6) -> str:
    """Replace one minute's partition with its staged lines, in at most
    ``max_files`` files.  No dedup or sort.  A minute without staged lines
    leaves the partition as it was.  Returns the minute compacted."""
    minute = minute or previous_minute_key()
    lines = read_staged_minute(spark, staging_root, minute)
    rows = staged_rows(lines.withColumn("_slot", _file_slot(max_files)).repartition(max_files, "_slot"), F.lit(minute))
    write_partitions(rows, table_root)
    return minute


def compact_all(spark: SparkSession, staging_root: str, table_root: str, max_files: int = 6) -> None:
    """Compact every minute found in staging into its own partition, at most
    ``max_files`` files each; minutes absent from staging are untouched."""
    lines = read_staging(spark, staging_root).withColumn("minute", F.substring("time", 1, 12))
    slot = F.pmod(F.xxhash64(F.col("line"), F.col("time")), F.lit(max_files))
    spread = lines.repartition("minute", slot)
    rows = staged_rows(spread, F.col("minute"))
    write_partitions(rows, table_root)


def write_flow_table(df: DataFrame, table_root: str, fmt: str = "parquet", max_files: int = 6) -> None:
    """Write fact-table rows under ``time=`` folders, Parquet or the
    tab-separated text interchange form (null as ``\\N``), with at most
    ``max_files`` files per minute."""
    rows = df.select(*FLOW_COLUMNS)
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in FLOW_COLUMNS]), F.lit(max_files))
    rows = rows.repartition("time", slot)
    if fmt == "parquet":
        rows.write.mode("overwrite").partitionBy("time").parquet(table_root)
    elif fmt == "text":
        flow_table_to_text(rows).write.mode("overwrite").option("lineSep", "\n").partitionBy("time").text(table_root)
    else:
        raise ValueError(f"unknown fact-table format {fmt!r}")


def _ddl_columns() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FLOW_DATA_SCHEMA.fields)


def sync_partitions(spark: SparkSession, table: str, path: str, minute: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Declare the external fact table over ``path`` (``time`` a string
    partition column), add one partition if asked, discover the rest, and
    return ``SHOW PARTITIONS``."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl_columns()}, `time` string) "
        f"USING {fmt} PARTITIONED BY (`time`) LOCATION '{path}'"
    )
    if minute is not None:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (`time` = '{minute}')")
    spark.catalog.recoverPartitions(table)
    return spark.sql(f"SHOW PARTITIONS {table}")


def partition_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows per registered partition, as ``time=<minute>``."""
    return (
        spark.table(table)
        .groupBy("time")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.concat(F.lit("time="), F.col("time")).alias("partition"), "rows")
    )


def register_sink_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> None:
    """Register the output folder of a streaming file sink as a table.

    The sink's commit log lists the files (and so the ``time`` partitions)
    of committed batches only; Spark reads through it, so new partitions are
    visible as soon as their batch commits and no partition is added by hand.
    A table of an earlier run is refreshed, so it lists what was added since.
    The columns are declared, so an empty sink is a table without rows.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl_columns()}, `time` string) USING {fmt} LOCATION '{path}'")
    spark.catalog.refreshTable(table)
