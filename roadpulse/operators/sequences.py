"""Per-vehicle sequences of sightings: trajectories, camera transitions,
cloned-plate suspects, trips.

A vehicle's sequence is its rows with a valid event time and a plate that is
neither null nor empty, ordered by event time, then camera, area, road and
speed (nulls first).  Repeated rows stay as separate, adjacent entries.

Adjacent pairs are found without sorting a whole vehicle in one task: rows
are windowed per (plate, time bucket), and a second window over only the first
and last row of each bucket pairs neighbouring buckets.  Both use one shuffle
of the rows.  A plate that holds a large share of all rows (an
unread-plate marker, say) is therefore spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.text import is_present
from roadpulse.functions.times import event_time

ORDER = ("event_ts", "camera_id", "area_id", "road_id", "speed")


def sightings(flow: DataFrame) -> DataFrame:
    """Rows of the fact table that belong to some vehicle's sequence."""
    return flow.withColumn("event_ts", event_time("action_time")).where(
        F.col("event_ts").isNotNull() & is_present("car")
    )


def adjacent_pairs(seq: DataFrame, payload=("event_ts", "camera_id", "area_id", "road_id", "speed"), key: str = "car", bucket_s: int = 900) -> DataFrame:
    """Each entry with the entry before it in its vehicle's sequence.

    Output: ``key`` and, for both entries, the ``payload`` columns as
    ``prev_<c>`` and ``<c>``.  The first entry of a sequence has no row.
    """
    cols = list(dict.fromkeys(list(ORDER) + list(payload)))
    entry = F.struct(*[F.col(c) for c in cols])
    df = seq.select(key, *cols).withColumn("_b", F.floor(F.unix_seconds("event_ts") / bucket_s))
    df = df.repartition(key, "_b")  # with the same columns for both uses below, so that Spark shuffles once
    within = Window.partitionBy(key, "_b").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
    df = df.select(key, "_b", F.lag(entry).over(within).alias("_prev"), entry.alias("_cur"), F.lead(entry).over(within).isNull().alias("_last"))

    # A bucket's first entry follows the last one of the plate's bucket before.
    across = Window.partitionBy(key).orderBy("_b", F.col("_prev").isNotNull())
    edges = df.where(F.col("_prev").isNull() | F.col("_last")).withColumn("_carry", F.lag("_cur").over(across))
    firsts = edges.where(F.col("_prev").isNull() & F.col("_carry").isNotNull()).select(key, F.col("_carry").alias("_prev"), "_cur")
    pairs = df.where(F.col("_prev").isNotNull()).select(key, "_prev", "_cur").unionByName(firsts)
    return pairs.select(
        key,
        *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in payload],
        *[F.col(f"_cur.{c}").alias(c) for c in payload],
    )


def camera_transition_gaps(flow: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """Every direct move of a vehicle between two cameras within
    ``max_gap_s`` seconds: (car, from_camera, to_camera, gap_s)."""
    pairs = adjacent_pairs(sightings(flow))
    gap = F.unix_seconds("event_ts") - F.unix_seconds("prev_event_ts")
    return pairs.where(
        F.col("prev_camera_id").isNotNull() & F.col("camera_id").isNotNull() & (gap <= max_gap_s)
    ).select(
        "car",
        F.col("prev_camera_id").alias("from_camera"),
        F.col("camera_id").alias("to_camera"),
        gap.cast("long").alias("gap_s"),
    )


def camera_transitions(flow: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """Count of direct camera-to-camera moves and of distinct vehicles making them."""
    return (
        camera_transition_gaps(flow, max_gap_s)
        .groupBy("from_camera", "to_camera")
        .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("car").alias("vehicles"))
    )


def cloned_plate_suspects(flow: DataFrame, max_gap_s: int = 60) -> DataFrame:
    """Adjacent sightings of one plate in two different areas within
    ``max_gap_s`` seconds."""
    pairs = adjacent_pairs(sightings(flow))
    gap = F.unix_seconds("event_ts") - F.unix_seconds("prev_event_ts")
    return pairs.where(
        F.col("prev_area_id").isNotNull()
        & F.col("area_id").isNotNull()
        & (F.col("prev_area_id") != F.col("area_id"))
        & (gap <= max_gap_s)
    ).select(
        "car",
        F.col("prev_event_ts").alias("first_ts"),
        F.col("prev_area_id").alias("first_area"),
        F.col("event_ts").alias("second_ts"),
        F.col("area_id").alias("second_area"),
        gap.cast("long").alias("gap_s"),
    )


def vehicle_trajectories(flow: DataFrame) -> DataFrame:
    """Each vehicle's time-ordered list of sightings as one array.

    ``collect_list`` combines partially per task before the shuffle; the
    array is sorted once per vehicle with the sequence order.
    """
    seq = sightings(flow)
    entry = F.struct(*[F.col(c) for c in ORDER])
    return (
        seq.groupBy("car")
        .agg(F.sort_array(F.collect_list(entry)).alias("_s"))
        .select(
            "car",
            F.transform(
                "_s",
                lambda x: F.struct(
                    x["event_ts"].alias("event_ts"),
                    x["camera_id"].alias("camera_id"),
                    x["road_id"].alias("road_id"),
                    x["area_id"].alias("area_id"),
                ),
            ).alias("sightings"),
            F.size("_s").alias("n_sightings"),
            F.size(F.array_distinct(F.filter(F.transform("_s", lambda x: x["road_id"]), lambda r: r.isNotNull()))).alias("n_roads"),
        )
    )
