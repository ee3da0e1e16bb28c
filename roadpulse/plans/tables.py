"""Jobs that maintain the keyed result tables.

The stored tables are brought into the working layout once (the top-roads
table partitioned by minute) for upserts, which rewrite that minute's partition
only; jobs that replace whole minutes write a complete new snapshot.  Every job
returns the table as read back after its write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import flow as flowops
from roadpulse.operators.records import row_key
from roadpulse.plans.batch import DEFAULT_MINUTE
from roadpulse.schema import RANK_STORE_SCHEMA, ROAD_STATE_SCHEMA
from roadpulse.session import apply_job_conf, run_dir
from roadpulse.sinks.keyed import keep_versions, replace_minutes, upsert_keyed, write_keyed, write_snapshot
from roadpulse.sources.tables import read_table

RANK_COLUMNS = [f.name for f in RANK_STORE_SCHEMA.fields]
STATE_COLUMNS = [f.name for f in ROAD_STATE_SCHEMA.fields]


def rank_writes(flow: DataFrame, time: str, k: int = 3) -> DataFrame:
    """One minute's top roads as keyed-table rows, stamped with the write time."""
    top = flowops.area_top_roads(flow, time, k)
    return top.select(
        row_key("area_id", F.lit(time), "road_id").alias("row_key"),
        F.lit(time).alias("time"),
        "area_id",
        "road_id",
        "flow_count",
        F.current_timestamp().alias("written_at"),
    )


def open_rank_store(spark: SparkSession, tables_dir: str) -> str:
    """Copy the stored top-roads table into a minute-partitioned working
    table; returns its path."""
    path = run_dir(spark, "road-rank-store") + "/table"
    write_keyed(read_table(spark, tables_dir, "road_rank_store").select(*RANK_COLUMNS), path)
    return path


def read_rank_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RANK_STORE_SCHEMA).parquet(path).select(*RANK_COLUMNS)


def _replaced(spark: SparkSession, tables_dir: str, fresh: DataFrame, minutes: DataFrame) -> DataFrame:
    """The stored top-roads table with the rows of ``minutes`` replaced by ``fresh``, as a new snapshot."""
    stored = read_table(spark, tables_dir, "road_rank_store").select(*RANK_COLUMNS)
    table = replace_minutes(stored, fresh.select(*RANK_COLUMNS), minutes)
    path = run_dir(spark, "road-rank-store") + "/snapshot"
    write_snapshot(table, path)
    return spark.read.schema(RANK_STORE_SCHEMA).parquet(path)


def area_top_roads_job(spark: SparkSession, tables_dir: str, time: str = DEFAULT_MINUTE, k: int = 3) -> DataFrame:
    """Recompute one minute's top roads and replace that minute's stored
    rows, even of roads that left the top or if no road is left.  An unknown
    minute changes nothing."""
    apply_job_conf(spark)
    flow = read_table(spark, tables_dir, "car_flow")
    known = flow.where(F.col("time") == time).select("time").limit(1)
    return _replaced(spark, tables_dir, rank_writes(flow, time, k), known)


def upsert_rank_rows(spark: SparkSession, tables_dir: str, time: str = DEFAULT_MINUTE, k: int = 3) -> DataFrame:
    """Upsert one minute's top roads: the last write per row key wins and
    other keys, even of the same minute, survive.  Only that minute's
    partition is rewritten."""
    apply_job_conf(spark)
    store = open_rank_store(spark, tables_dir)
    writes = rank_writes(read_table(spark, tables_dir, "car_flow"), time, k)
    minute_rows = read_rank_store(spark, store).where(F.col("time") == F.lit(time))
    merged = upsert_keyed(minute_rows, writes, ("row_key",)).checkpoint(eager=True)
    write_keyed(merged, store)
    return read_rank_store(spark, store)


def rank_store_backfill(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Replace the stored rows of every minute present in the fact table by
    that minute's top roads; other minutes stay.  Written as a complete new
    snapshot."""
    apply_job_conf(spark)
    flow = read_table(spark, tables_dir, "car_flow")
    fresh = flowops.top_roads_every_minute(flow, k).withColumn("written_at", F.current_timestamp())
    return _replaced(spark, tables_dir, fresh, flow.select("time").distinct())


def prune_road_state_versions(spark: SparkSession, tables_dir: str, n: int = 60) -> DataFrame:
    """Keep the latest ``n`` writes per road, written as the new table."""
    apply_job_conf(spark)
    pruned = keep_versions(read_table(spark, tables_dir, "road_state_store"), ("road_id",), ("written_at",), n)
    path = run_dir(spark, "road-state-store") + "/snapshot"
    write_snapshot(pruned.select(*STATE_COLUMNS), path)
    return spark.read.schema(ROAD_STATE_SCHEMA).parquet(path)


PRUNE_ROAD_STATE_VERSIONS_SQL = """
SELECT road_id, window_end, sum_speed, sum_num, avg_speed, written_at FROM road_state_store
QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY written_at DESC) <= 60
"""
