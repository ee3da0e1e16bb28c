"""Checkpoint configuration: packed settings and camera lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.text import (
    attribute,
    attribute_map,
    set_attribute,
    split_list,
    trim_one_comma,
)

SETTING_FIELDS = ("lane", "dir", "limit", "road")


def extract_attributes(df: DataFrame, col: str = "settings", fields=SETTING_FIELDS, sep: str = "|", key: str = "monitor_id") -> DataFrame:
    """Named columns for ``fields`` (first valid pair wins) and a map of all
    keys (last valid pair wins)."""
    return df.select(
        key,
        *[attribute(col, f, sep).alias(f) for f in fields],
        attribute_map(col, sep).alias("attrs"),
    )


def update_attribute(df: DataFrame, field: str = "limit", value: str = "80", col: str = "settings", sep: str = "|", key: str = "monitor_id") -> DataFrame:
    """Rewrite the first ``field`` token of every packed string."""
    return df.select(key, set_attribute(col, field, value, sep).alias("new_settings"))


def reshape_lists(df: DataFrame, camera: str = "00417", col: str = "camera_list", key: str = "monitor_id") -> DataFrame:
    """Split a comma list, test membership of ``camera``, and pack it again."""
    pieces = split_list(col, ",")
    distinct_ids = F.array_sort(F.array_distinct(F.filter(pieces, lambda x: x != "")))
    return df.select(
        key,
        trim_one_comma(col).alias("trimmed"),
        pieces.alias("cameras"),
        distinct_ids.alias("distinct_ids"),
        F.coalesce(F.array_contains(pieces, F.lit(camera)), F.lit(False)).alias("has_camera"),
        F.array_join(distinct_ids, ",").alias("packed"),
    )


def speed_limits(monitors: DataFrame) -> DataFrame:
    """Per checkpoint, its ``limit`` setting as an int when ASCII digits."""
    raw = attribute("settings", "limit")
    limit = F.when(raw.rlike(r"^[0-9]+\z"), raw.try_cast("int"))
    return monitors.select("monitor_id", limit.alias("limit")).where(F.col("limit").isNotNull())


def configured_cameras(monitors: DataFrame) -> DataFrame:
    """(monitor_id, camera_id) per distinct non-empty piece of camera_list."""
    cams = F.explode(F.array_distinct(F.filter(F.split(F.col("camera_list"), ",", -1), lambda x: x != "")))
    return monitors.select("monitor_id", cams.alias("camera_id"))


def speeding(flow: DataFrame, monitors: DataFrame) -> DataFrame:
    """Passages faster than their checkpoint's limit.

    The limits table has one row per checkpoint; the join is an equi-join on
    ``monitor_id`` that the adaptive planner broadcasts when it is small.
    """
    limits = speed_limits(monitors)
    return (
        flow.where(F.col("speed").isNotNull())
        .join(limits, "monitor_id")
        .where(F.col("speed") > F.col("limit"))
        .select(*[c for c in flow.columns], "limit", (F.col("speed") - F.col("limit")).alias("over_by"))
    )
