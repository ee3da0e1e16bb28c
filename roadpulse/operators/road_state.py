"""Road speed state over sliding windows.

A window is half-open, ``size`` long and ends on every whole ``slide``; a row
at time ``t`` lies in the windows ending at ``floor(t) + 1 s`` up to
``floor(t) + size``.  Rows are first combined into one-second panes per road,
so the windows are made from a few rows per (road, second) instead of from all
passages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Seconds of windows that are summed up in one run; longer than a window.
BLOCK_S = 600


def speed_panes(df: DataFrame, time_col: str, keys=("road_id",)) -> DataFrame:
    """Per key and whole second of ``time_col``: speed sum and count.

    Rows with a null speed, key or time are left out.
    """
    keys = list(keys)
    cond = F.col("speed").isNotNull() & F.col(time_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        df.where(cond)
        .groupBy(*keys, F.floor(F.unix_micros(F.col(time_col)) / F.lit(1_000_000)).alias("pane"))
        .agg(F.sum(F.col("speed").cast("long")).alias("sum_speed"), F.count(F.lit(1)).alias("sum_num"))
    )


def windows_from_panes(panes: DataFrame, size_s: int = 30, keys=("road_id",)) -> DataFrame:
    """Combine one-second panes into windows of ``size_s`` seconds sliding by
    one second; one row per key and window end holding at least one row.

    A pane enters the windows at one second and leaves them at another.  Running
    sums of these changes, in blocks of time, give every window, so two or three
    rows per pane are moved instead of one for each window that it is in.
    """
    keys = list(keys)
    block = lambda e: F.expr(f"{e} div {BLOCK_S}")
    change = lambda at, of, sign: F.struct(of.alias("block"), at.alias("end_s"), (F.col("sum_speed") * sign).alias("speed"), (F.col("sum_num") * sign).alias("n"))
    timed = panes.select(*keys, "sum_speed", "sum_num", (F.col("pane") + 1).alias("enters"), (F.col("pane") + 1 + size_s).alias("leaves"))
    enters, leaves = change(F.col("enters"), block("enters"), 1), change(F.col("leaves"), block("leaves"), -1)
    # A pane that stays beyond its block enters the next one at its start.
    again = change(block("leaves") * BLOCK_S, block("leaves"), 1)
    changes = F.when(block("enters") == block("leaves"), F.array(enters, leaves)).otherwise(F.array(enters, again, leaves))
    moved = timed.select(*keys, F.explode(changes).alias("c")).select(*keys, "c.*").repartition(*keys, "block")
    sums = moved.groupBy(*keys, "block", "end_s").agg(F.sum("speed").alias("speed"), F.sum("n").alias("n"))
    in_order = Window.partitionBy(*keys, "block").orderBy("end_s")
    until = F.coalesce(F.lead("end_s").over(in_order), (F.col("block") + 1) * BLOCK_S) - 1
    running = sums.select(*keys, "end_s", until.alias("until"), F.sum("speed").over(in_order).alias("sum_speed"), F.sum("n").over(in_order).alias("sum_num"))
    ends = running.where("sum_num > 0").withColumn("end_s", F.explode(F.sequence("end_s", "until")))
    return ends.select(*keys, F.timestamp_seconds("end_s").alias("window_end"), "sum_speed", "sum_num", F.expr("sum_speed div sum_num").alias("avg_speed"))


def road_state(df: DataFrame, time_col: str = "ingest_ts", size_s: int = 30) -> DataFrame:
    """Speed sum, count and truncating mean per road over sliding windows."""
    return windows_from_panes(speed_panes(df, time_col), size_s)


def latest_versions(versions: DataFrame, keys=("road_id",), order=("written_at",), n: int = 1) -> DataFrame:
    """The ``n`` latest rows per key by ``order`` (all descending)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return versions.withColumn("_v", F.row_number().over(w)).where(F.col("_v") <= n).drop("_v")
