"""Aggregations and rankings over the fact table.

All aggregates are associative (count, sum, min, max), so Spark combines
them map-side before the shuffle and a hot road or camera never lands whole
in one task.  Per-group top-k uses ``row_number`` with a limit filter, which
Spark plans as a group limit ahead of the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.text import is_present
from roadpulse.operators.records import row_key, select_partition


def road_flow(df: DataFrame, keys=("area_id", "road_id"), drop_null_keys: bool = True) -> DataFrame:
    """Passages (not distinct vehicles) per key; repeated rows count each time."""
    keys = list(keys)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("flow_count"))


def road_speed(df: DataFrame, keys=("road_id",)) -> DataFrame:
    """Speed sum, passage count and the truncating integer mean per key.

    Rows with a null speed or a null key are left out; sums are 64-bit.
    """
    keys = list(keys)
    cond = F.col("speed").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.sum(F.col("speed").cast("long")).alias("sum_speed"), F.count(F.lit(1)).alias("sum_num"))
        .withColumn("avg_speed", F.expr("sum_speed div sum_num"))
    )


def rank_roads(counts: DataFrame, within=("area_id",)) -> DataFrame:
    """Number roads within each group by falling count; ties by road id as a
    string.  Ranks are distinct."""
    w = Window.partitionBy(*within).orderBy(F.col("flow_count").desc(), F.col("road_id").asc())
    return counts.withColumn("rank", F.row_number().over(w))


def top_roads(df: DataFrame, within=("area_id",), k: int = 3) -> DataFrame:
    """The ``k`` busiest roads of each group of ``within``."""
    counts = road_flow(df, tuple(within) + ("road_id",))
    return rank_roads(counts, within).where(F.col("rank") <= k).drop("rank")


def area_top_roads(flow: DataFrame, time: str, k: int = 3) -> DataFrame:
    """The ``k`` busiest roads of each area in one minute partition."""
    return top_roads(select_partition(flow, time), ("area_id",), k).select("area_id", "road_id", "flow_count")


def top_roads_every_minute(flow: DataFrame, k: int = 3) -> DataFrame:
    """Top roads of each area for every minute partition, with row keys."""
    top = top_roads(flow, ("time", "area_id"), k)
    return top.select(row_key().alias("row_key"), "time", "area_id", "road_id", "flow_count")


def distinct_vehicles(df: DataFrame, keys) -> DataFrame:
    """Exact distinct plates (non-null, non-empty) and passages per key."""
    keys = list(keys)
    car = F.when(is_present("car"), F.col("car"))
    return df.groupBy(*keys).agg(
        F.count_distinct(car).alias("distinct_cars"),
        F.count(F.lit(1)).alias("passages"),
    )


def peak_minute(flow: DataFrame) -> DataFrame:
    """Each road's busiest minute (ties to the earliest) and its total.

    One aggregation: the least ``(-count, minute)`` is the busiest, earliest
    minute, and ``min`` on a struct combines map-side like any aggregate.
    """
    per_minute = road_flow(flow, ("road_id", "time"))
    best = F.min(F.struct((-F.col("flow_count")).alias("neg"), F.col("time").alias("time")))
    return per_minute.groupBy("road_id").agg(best.alias("b"), F.sum("flow_count").alias("total")).select(
        "road_id",
        F.col("b.time").alias("peak_time"),
        (-F.col("b.neg")).alias("peak_count"),
        "total",
    )


def flow_against_day_before(today: DataFrame, earlier: DataFrame, minutes: int = 5) -> DataFrame:
    """Each road's passages by time range, beside those of the same range a day before.

    Both inputs have (road_id, at); rows with a null in either are left out.
    Both days are counted as one set of rows, the earlier one moved by a day, so
    a road seen on only one of them has a zero for the other.  Ranges without
    any passage today are left out.
    """
    size = minutes * 60

    def counted(rows: DataFrame, later_s: int, name: str, other: str) -> DataFrame:
        start = (F.floor(F.unix_seconds("at") / size) * size + later_s).alias("start")
        return rows.dropna(subset=["road_id", "at"]).groupBy(start, "road_id").agg(F.count(F.lit(1)).alias(name)).withColumn(other, F.lit(0).cast("long"))

    now = counted(today, 0, "today", "yesterday")
    both = now.unionByName(counted(earlier, 86_400, "yesterday", "today"))
    flow = both.groupBy("start", "road_id").agg(F.sum("today").alias("today"), F.sum("yesterday").alias("yesterday"))
    busy = Window.partitionBy("start")
    flow = flow.withColumn("all_today", F.sum("today").over(busy)).where("all_today > 0")
    return flow.select(F.timestamp_seconds("start").alias("range_start"), "road_id", "today", "yesterday", (F.col("today") - F.col("yesterday")).alias("change"))
