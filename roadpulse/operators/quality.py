"""Data-quality reports over the feed and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.text import is_blank, is_present
from roadpulse.functions.times import event_time, parse_minute_key, whole_seconds_between
from roadpulse.operators.records import n_fields, passage_fields, reject_reason
from roadpulse.schema import FLOW_COLUMNS
from roadpulse.sources.feed import dedup_messages


def feed_quality(feed: DataFrame) -> DataFrame:
    """Messages per topic and validation outcome (a rule name or ``ok``);
    redelivered copies count once."""
    ids = ["topic", "topic_partition", "msg_offset"]
    f = feed.select(*ids, *passage_fields("value"), n_fields("value").alias("n_fields"))
    reason = F.coalesce(reject_reason("n_fields", "speed", "action_time"), F.lit("ok"))
    # Only identity and outcome are shuffled, not the text.
    return dedup_messages(f.select(*ids, reason.alias("reason"))).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))


def duplicate_rows(flow: DataFrame) -> DataFrame:
    """Rows occurring more than once (nulls equal to nulls), with copies."""
    cols = list(FLOW_COLUMNS)
    return flow.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def late_arrivals(flow: DataFrame) -> DataFrame:
    """Per minute partition: rows, rows older than the partition start,
    rows without a usable event time, and the longest delay in seconds."""
    t = event_time("action_time")
    start = parse_minute_key("time")
    late = t < start
    return flow.groupBy("time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(t.isNull(), 1)).alias("bad_time_rows"),
        F.max(F.when(late, whole_seconds_between(start, t))).alias("max_delay_s"),
    )


def flow_quality(flow: DataFrame) -> DataFrame:
    """Per minute partition, counts of each kind of bad value.

    Equal rows are counted first, and the table is read once; ``copies`` is
    rows minus distinct rows.
    """
    rows = flow.groupBy(*FLOW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    number = lambda bad: F.sum(F.when(bad, F.col("n")).otherwise(0))
    return rows.groupBy("time").agg(
        F.sum("n").alias("rows"),
        number(F.col("speed").isNull()).alias("null_speed"),
        number(~F.col("speed").between(0, 259)).alias("bad_speed"),
        number(event_time("action_time").isNull()).alias("bad_time"),
        number(is_blank("car")).alias("blank_car"),
        number(F.col("area_id").isNull()).alias("short_rows"),
        F.sum(F.col("n") - 1).alias("copies"),
    )


UNREAD_PLATE = "未识别"  # marker a camera writes when it cannot read a plate


def plate_read_rate(flow: DataFrame) -> DataFrame:
    """Per camera: passages, unread plates and their share."""
    unread = is_blank("car") | (F.col("car") == F.lit(UNREAD_PLATE))
    return (
        flow.where(F.col("camera_id").isNotNull())
        .groupBy("camera_id")
        .agg(F.count(F.lit(1)).alias("passages"), F.count(F.when(unread, 1)).alias("unread"))
        .withColumn("unread_share", F.col("unread") / F.col("passages"))
    )


def camera_activity(flow: DataFrame) -> DataFrame:
    """Per camera: passages, distinct plates, first and last event time and
    rows without a usable event time."""
    t = event_time("action_time")
    return (
        flow.where(F.col("camera_id").isNotNull())
        .groupBy("camera_id")
        .agg(
            F.count(F.lit(1)).alias("passages"),
            F.count_distinct(F.when(is_present("car"), F.col("car"))).alias("distinct_cars"),
            F.min(t).alias("first_event"),
            F.max(t).alias("last_event"),
            F.count(F.when(t.isNull(), 1)).alias("bad_time_rows"),
        )
    )


def camera_calibration(flow: DataFrame) -> DataFrame:
    """Each camera's mean speed beside that of the other cameras on its roads in the same hours.

    ``flow``: (camera_id, road_id, hour, speed) without nulls.  Passages of
    hours in which no other camera measured on the road are left out.  Output:
    camera_id, passages, own_speed, expected_speed and their ratio, null if
    nothing but standstill is expected.  What the others measured is the road's
    sum less the camera's own, so no passages are compared with each other.
    """
    own = flow.groupBy("camera_id", "road_id", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("speed").alias("total"))
    on_road = Window.partitionBy("road_id", "hour")
    others, their_total = F.sum("n").over(on_road) - F.col("n"), F.sum("total").over(on_road) - F.col("total")
    both = own.select("camera_id", "n", "total", others.alias("others"), their_total.alias("their_total")).where("others > 0")
    sums = both.groupBy("camera_id").agg(
        F.sum("n").alias("passages"), F.sum("total").alias("total"), F.sum(F.col("n") * F.col("their_total") / F.col("others")).alias("expected")
    )
    mean = lambda c: F.col(c) / F.col("passages")
    ratio = F.when(F.col("expected") != 0, F.col("total") / F.col("expected"))
    return sums.select("camera_id", "passages", mean("total").alias("own_speed"), mean("expected").alias("expected_speed"), ratio.alias("ratio"))
