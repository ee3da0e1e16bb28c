"""Declared schemas.  Nothing is inferred: ``time`` would otherwise be read as
a number, and streams need a schema up front."""

from pyspark.sql import types as T

# The eight tab-separated fields of one passage line, in line order.
PASSAGE_FIELDS = (
    "day",
    "monitor_id",
    "camera_id",
    "car",
    "action_time",
    "speed",
    "road_id",
    "area_id",
)

# Alert rows carry the same eight fields as text; the first is named ``date``.
ALERT_FIELDS = ("date",) + PASSAGE_FIELDS[1:]

FLOW_COLUMNS = PASSAGE_FIELDS + ("time",)

FLOW_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("monitor_id", T.StringType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("car", T.StringType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("speed", T.IntegerType()),
        T.StructField("road_id", T.StringType()),
        T.StructField("area_id", T.StringType()),
        T.StructField("time", T.StringType()),
    ]
)

# Fact-table columns without the partition column.
FLOW_DATA_SCHEMA = T.StructType(FLOW_SCHEMA.fields[:-1])

FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

# A message is identified by these columns; copies agree on every column.
MESSAGE_ID = ("topic", "topic_partition", "msg_offset")

ALERT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ALERT_FIELDS])

WATCHLIST_SCHEMA = T.StructType([T.StructField("car", T.StringType())])

EDITS_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("car", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("edit_ts", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

RANK_STORE_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("area_id", T.StringType()),
        T.StructField("road_id", T.StringType()),
        T.StructField("flow_count", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

ROAD_STATE_SCHEMA = T.StructType(
    [
        T.StructField("road_id", T.StringType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("sum_speed", T.LongType()),
        T.StructField("sum_num", T.LongType()),
        T.StructField("avg_speed", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("monitor_id", T.StringType()),
        T.StructField("camera_list", T.StringType()),
        T.StructField("settings", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "camera_feed": FEED_SCHEMA,
    "car_flow": FLOW_SCHEMA,
    "control_cars": WATCHLIST_SCHEMA,
    "watchlist_edits": EDITS_SCHEMA,
    "road_rank_store": RANK_STORE_SCHEMA,
    "road_state_store": ROAD_STATE_SCHEMA,
    "monitor_settings": MONITOR_SCHEMA,
}
