"""Road jams on a live feed.

A road is jammed at a second when the mean speed of the passages in the window
before it is low.  Every road and hour has a small state with the speed sums of
its seconds.  New passages, late ones too, change these sums, and whenever the
hour's jams then look different they are reported anew: a jam appears with its
first second, and later reports move its end and its worst speed.  Each batch
reads and writes only the hours that its own passages touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpulse.operators.records import passage_fields

HOUR_S = 3600
REPORT = "road_id string, hour bigint, starts array<bigint>, ends array<bigint>, lowest array<bigint>"
SUMS = "road_id string, hour bigint, second bigint, speed bigint, n bigint, at timestamp"


def jammed_runs(speed: np.ndarray, n: np.ndarray, size_s: int, below: int) -> list[np.ndarray]:
    """First and last place and least mean of each run of jammed seconds.

    ``speed`` and ``n`` are sums and counts by second; place 0 is the second
    after the first ``size_s`` of them.
    """
    speed, n = (np.concatenate([[0], np.cumsum(x)]) for x in (speed, n))
    speed, n = speed[size_s:-1] - speed[: -size_s - 1], n[size_s:-1] - n[: -size_s - 1]
    mean = np.sign(speed) * (np.abs(speed) // np.maximum(n, 1))
    edges = np.diff(np.concatenate([[0], (n > 0) & (mean < below), [0]]).astype(np.int8))
    first, after = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return [first, after - 1, np.array([mean[a:b].min() for a, b in zip(first, after)], dtype=np.int64)]


def second_sums(messages: DataFrame, size_s: int) -> DataFrame:
    """Speed sums by road and second, for each hour whose windows they are in.

    Every task adds up its own rows first, so a busy road sends few of them on.
    """
    hours = F.array_distinct(F.array(*(F.floor((F.col("second") + i) / HOUR_S) for i in (1, size_s))))
    rows = messages.select(*passage_fields("value"), F.unix_seconds("ingest_ts").alias("second"))
    rows = rows.select("road_id", F.col("speed").cast("long"), "second").dropna()
    rows = rows.select("road_id", F.explode(hours).alias("hour"), "second", "speed")

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = batch.groupby(["road_id", "hour", "second"], as_index=False).agg(speed=("speed", "sum"), n=("speed", "size"))
            yield sums.assign(at=pd.to_datetime(sums["second"], unit="s"))

    return rows.mapInPandas(add, SUMS)


def jam_reports(messages: DataFrame, below: int = 20, size_s: int = 30, keep_days: int = 7) -> DataFrame:
    """Stream of each road's jams by hour, whenever they change: ``REPORT``.

    A report replaces the one before it of the same road and hour.  A timer
    ends an hour's state when the feed is ``keep_days`` past it; messages that
    are read later still change nothing.
    """

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        hour_s = int(key[1]) * HOUR_S
        at, speeds, ns, known = state.get if state.exists else ([], [], [], [])
        total = np.zeros((2, HOUR_S + size_s), dtype=np.int64)
        total[:, at] = speeds, ns
        for rows in batches:
            places = rows["second"].to_numpy() - hour_s + size_s
            np.add.at(total[0], places, rows["speed"].to_numpy())
            np.add.at(total[1], places, rows["n"].to_numpy())
        start, end, lowest = jammed_runs(*total, size_s, below)
        found = [*(start + hour_s).tolist(), *(end + hour_s).tolist(), *lowest.tolist()]
        at = np.flatnonzero(total[1])
        state.update((at.tolist(), *total[:, at].tolist(), found))
        state.setTimeoutTimestamp((hour_s + HOUR_S) * 1000)
        if found != [*known]:
            starts, ends, least = (found[i * len(start) : (i + 1) * len(start)] for i in range(3))
            yield pd.DataFrame({"road_id": [key[0]], "hour": [key[1]], "starts": [starts], "ends": [ends], "lowest": [least]})

    kept = "seconds array<bigint>, speeds array<bigint>, ns array<bigint>, known array<bigint>"
    keyed = second_sums(messages, size_s).withWatermark("at", f"{keep_days} days").groupBy("road_id", "hour")
    return keyed.applyInPandasWithState(watch, REPORT, kept, "append", GroupStateTimeout.EventTimeTimeout)


def current_jams(spark: SparkSession, reports: str) -> DataFrame:
    """All jams by the latest reports, open ones with their end so far: (road_id, jam_start, jam_end, lowest_avg).

    ``reports``: folder with a subfolder ``batch=<id>`` for each batch.  Parts
    of a jam that goes on over full hours are put together.
    """
    logged = spark.read.schema(f"{REPORT}, batch bigint").parquet(reports)
    last = logged.groupBy("road_id", "hour").agg(F.max_by(F.arrays_zip("starts", "ends", "lowest"), "batch").alias("parts"))
    parts = last.select("road_id", F.explode("parts").alias("p")).select("road_id", "p.*")
    in_order = W.partitionBy("road_id").orderBy("starts")
    begins = F.coalesce(F.col("starts") > F.lag("ends").over(in_order) + 1, F.lit(True)).cast("int")
    jams = parts.withColumn("begins", begins).withColumn("jam", F.sum("begins").over(in_order)).groupBy("road_id", "jam")
    second = lambda c: F.timestamp_seconds(c)
    return jams.agg(F.min("starts").alias("s"), F.max("ends").alias("e"), F.min("lowest").alias("lowest_avg")).select(
        "road_id", second("s").alias("jam_start"), second("e").alias("jam_end"), "lowest_avg"
    )
