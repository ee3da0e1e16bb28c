"""Passage records: decode lines, validate them, select partitions, build keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.text import as_col, strict_int
from roadpulse.functions.times import event_time
from roadpulse.schema import PASSAGE_FIELDS


def passage_fields(value, date_name: str = "day", typed_speed: bool = True) -> list[Column]:
    """The eight fields of a tab-separated passage line as columns.

    A missing field is null, extra fields are ignored, nothing is trimmed.
    ``speed`` is a strict int (or the raw text when ``typed_speed`` is off).
    """
    parts = F.split(as_col(value), "\t", -1)
    cols = []
    for i, name in enumerate(PASSAGE_FIELDS):
        piece = F.get(parts, i)
        if name == "speed" and typed_speed:
            piece = strict_int(piece)
        cols.append(piece.alias(date_name if i == 0 else name))
    return cols


def n_fields(value) -> Column:
    """Number of tab-separated pieces (an empty line has one)."""
    return F.size(F.split(as_col(value), "\t", -1))


def decode_passages(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed passage columns from raw lines, never failing on a bad line.

    Output: the eight fields, ``n_fields``, ``raw`` (the line unchanged) and
    the ``keep`` columns copied from the input.  Works on batch and stream.
    """
    return lines.select(
        *passage_fields(value_col),
        n_fields(value_col).cast("int").alias("n_fields"),
        F.col(value_col).alias("raw"),
        *[F.col(c) for c in keep],
    )


# Validation rules in the order they are checked; the first failure names
# the rejected row.  Speeds are valid from 0 to 259.
RULES = ("fields", "speed", "time")
SPEED_MIN, SPEED_MAX = 0, 259


def reject_reason(n_fields_col, speed_col, action_time_col, rules=RULES) -> Column:
    """The first broken rule as a string, or null for a kept row."""
    checks = {
        "fields": as_col(n_fields_col) < 8,
        "speed": as_col(speed_col).isNull() | ~as_col(speed_col).between(SPEED_MIN, SPEED_MAX),
        "time": event_time(action_time_col).isNull(),
    }
    reason = None
    for rule in rules:
        if reason is None:
            reason = F.when(checks[rule], F.lit(rule))
        else:
            reason = reason.when(checks[rule], F.lit(rule))
    return reason if reason is not None else F.lit(None).cast("string")


def filter_valid(decoded: DataFrame, rules=RULES) -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into (kept, rejected); rejected rows carry
    ``reject_reason``.  With no rules every row is kept."""
    tagged = decoded.withColumn("reject_reason", reject_reason("n_fields", "speed", "action_time", rules))
    kept = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return kept, rejected


def validate_passages(feed: DataFrame, rules=RULES) -> DataFrame:
    """Every feed row with its first broken rule (null when kept)."""
    decoded = decode_passages(feed, keep=("topic_partition", "msg_offset"))
    return decoded.select(
        "topic_partition",
        "msg_offset",
        "raw",
        "speed",
        reject_reason("n_fields", "speed", "action_time", rules).alias("reject_reason"),
    )


def select_partition(flow: DataFrame, time: str) -> DataFrame:
    """Rows of one minute partition; a string comparison, so pruned at scan."""
    return flow.where(F.col("time") == F.lit(str(time)))


def row_key(area_id="area_id", time="time", road_id="road_id") -> Column:
    """``area_id + '_' + time + road_id``: no separator before the road."""
    return F.concat(as_col(area_id), F.lit("_"), as_col(time), as_col(road_id))


def with_row_key(df: DataFrame, time_col: str = "time") -> DataFrame:
    return df.withColumn("row_key", row_key("area_id", time_col, "road_id"))


def with_event_time(df: DataFrame, source: str = "action_time", name: str = "event_ts") -> DataFrame:
    return df.withColumn(name, event_time(source))
