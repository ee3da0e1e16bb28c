"""Streaming jobs over the message feed of a tables folder.

Each job streams ``camera_feed`` from its Parquet file with a declared
schema, drains what is available (``availableNow``; pass ``every`` to run on
a processing-time trigger instead), and returns what its sink holds.
Checkpoint and outputs live in the folder ``state``: a job called again with
the same one goes on where it stopped.  Without it, the job starts anew in a
folder under the session's checkpoint root.  Redelivered copies of a message
are dropped by the ranges of offsets already read, so no message is too late.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.text import is_present
from roadpulse.functions.times import event_time, minute_key
from roadpulse.operators import flow as flowops
from roadpulse.operators.records import decode_passages, filter_valid, row_key
from roadpulse.operators.road_state import road_state
from roadpulse.plans import sql as q
from roadpulse.schema import FEED_SCHEMA, FLOW_COLUMNS
from roadpulse.session import apply_job_conf, run_dir
from roadpulse.sinks.files import compact_all, compact_partition, register_sink_table, sync_partitions
from roadpulse.sinks.keyed import write_keyed
from roadpulse.sources.feed import dedup_messages_stream, each_message_once, read_feed_stream, topic_messages
from roadpulse.sources.staging import read_staging
from roadpulse.sources.tables import read_table, table_path
from roadpulse.streaming import road_state as rs
from roadpulse.streaming.jams import current_jams, jam_reports
from roadpulse.streaming.landing import land_stream
from roadpulse.streaming.minutes import COUNTS, finished_minutes, latest_minute, minute_counts, stored_counts
from roadpulse.streaming.partials import merge_counts, read_partials, run_partials
from roadpulse.streaming.runner import drain, run_micro_batches, with_trigger
from roadpulse.streaming.watchlist import (
    batch_files,
    edited_watchlist_alerts,
    hit_partial,
    watchlist_alerts,
)

# Default minute for compaction: one arrival minute of the feed.
DEFAULT_FEED_MINUTE = "202603020800"


def feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_feed_stream(spark, table_path(tables_dir, "camera_feed"))


def messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with each message once, in whatever order it is read."""
    return each_message_once(feed_stream(spark, tables_dir))


def stored_messages(spark: SparkSession, tables_dir: str, folder: str, every: str | None = None) -> DataFrame:
    """A stream of the messages that a query of its own reads once each and stores in ``folder``.

    For jobs that keep state themselves: a query can hold one such state only."""
    path = f"{folder}/messages"
    spark.createDataFrame([], FEED_SCHEMA).write.mode("ignore").parquet(path)  # so that it can be read at once
    writer = messages_stream(spark, tables_dir).writeStream.format("parquet").option("path", path)
    query = with_trigger(writer.option("checkpointLocation", f"{folder}/reading"), every).start()
    if every is None:
        drain(query)
    return read_feed_stream(spark, path)


def _table_name(folder: str, base: str) -> str:
    """One catalog name for each folder."""
    return f"{base}_{zlib.crc32(folder.encode()):08x}"


# ---------------------------------------------------------------- landing


def land(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> str:
    """Land the feed into a new staging root; returns the root."""
    run = state or run_dir(spark, "landing")
    drain(land_stream(feed_stream(spark, tables_dir), f"{run}/staging", f"{run}/checkpoint", "second", every))
    return f"{run}/staging"


def land_camera_feed(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> DataFrame:
    """Every message's raw line under its arrival second, as landed."""
    return read_staging(spark, land(spark, tables_dir, every, state)).select("time", "line")


def compact_staged_minute(spark: SparkSession, tables_dir: str, minute: str | None = DEFAULT_FEED_MINUTE, staging: str | None = None, table_root: str | None = None) -> DataFrame:
    """Compact one staged minute into the fact table (at most six files),
    register the partition, and return that partition's rows.  Without a
    ``minute`` it is the one before now.

    ``staging`` and ``table_root`` are the folders of both; without them the
    feed is landed first, and the table is a new one."""
    staging = staging or land(spark, tables_dir)
    table_root = table_root or run_dir(spark, "flow-table") + "/car_flow"
    minute = compact_partition(spark, staging, table_root, minute)
    table = _table_name(table_root, "car_flow")
    sync_partitions(spark, table, table_root, minute)
    return spark.table(table).where(F.col("time") == F.lit(minute)).select(*FLOW_COLUMNS)


def compact_staging_backfill(spark: SparkSession, tables_dir: str, staging: str | None = None, table_root: str | None = None) -> DataFrame:
    """Compact every staged minute into its own partition, register them all,
    and return the table; folders as for one minute."""
    staging = staging or land(spark, tables_dir)
    table_root = table_root or run_dir(spark, "flow-table") + "/car_flow"
    compact_all(spark, staging, table_root)
    table = _table_name(table_root, "car_flow")
    sync_partitions(spark, table, table_root)
    return spark.table(table).select(*FLOW_COLUMNS)


def stream_feed_to_flow_table(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> DataFrame:
    """Write the live feed straight into the minute-partitioned, typed fact
    table (Parquet) and register its partitions."""
    run = state or run_dir(spark, "feed-to-flow")
    rows = decode_passages(messages_stream(spark, tables_dir), keep=("ingest_ts",)).select(
        *FLOW_COLUMNS[:-1], minute_key("ingest_ts").alias("time")
    )
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("time")
        .option("path", f"{run}/car_flow")
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    drain(with_trigger(writer, every).start())
    table = _table_name(run, "car_flow")
    register_sink_table(spark, table, f"{run}/car_flow")
    # The sink's log gives minutes as numbers, whatever the table declares.
    return spark.table(table).select(*FLOW_COLUMNS[:-1], F.col("time").cast("string"))


def store_topics(records: DataFrame, topics: str = "road-passages,road-passages-retry", every: str | None = None, state: str | None = None) -> DataFrame:
    """Store the messages of comma-separated topics, each once, as one table.

    ``records``: a stream of a topic source's rows (``sources.read_topic``
    gives such a feed directly)."""
    messages = topic_messages(records, topics).select("topic", "topic_partition", "msg_offset", "value", "ingest_ts")
    return _append(messages, state or run_dir(records.sparkSession, "topics"), every)


def stream_dedup_messages(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> DataFrame:
    """The live feed without redelivered copies, first arrival kept.

    Its state is bounded by a watermark: it forgets messages after ten minutes
    of feed time, and drops those that are read later than that."""
    run = state or run_dir(spark, "dedup")
    writer = (
        dedup_messages_stream(feed_stream(spark, tables_dir))
        .writeStream.format("parquet")
        .option("path", f"{run}/messages")
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    drain(with_trigger(writer, every).start())
    return spark.read.parquet(f"{run}/messages")


_VALIDATED = ["day", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id", "event_ts", "ingest_ts"]


def stream_validated_passages(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> DataFrame:
    """Decode and validate the live feed: good passages to a typed table,
    rejected lines with their first broken rule to quarantine."""
    run = state or run_dir(spark, "validated")

    def route(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_passages(batch, keep=("ingest_ts",)).persist()
        kept, rejected = filter_valid(decoded)
        kept.withColumn("event_ts", event_time("action_time")).select(*_VALIDATED).write.mode("overwrite").parquet(
            f"{run}/passages/batch={batch_id}"
        )
        rejected.select("raw", "reject_reason", "ingest_ts").write.mode("overwrite").parquet(
            f"{run}/quarantine/batch={batch_id}"
        )
        decoded.unpersist()

    drain(run_micro_batches(messages_stream(spark, tables_dir), route, f"{run}/checkpoint", every))
    return spark.read.parquet(f"{run}/passages").select(*_VALIDATED)


# ---------------------------------------------------------------- road state


def run_road_state(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> str:
    """Run the road-state stream against the stored versions; returns its folder."""
    run = state or run_dir(spark, "road-state")
    rs.init_store(read_table(spark, tables_dir, "road_state_store"), run)
    stream = messages_stream(spark, tables_dir)
    drain(run_micro_batches(stream, rs.road_state_batch(run), f"{run}/checkpoint", every))
    return run


def road_state_stream(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> DataFrame:
    """Per road and window end (30 s windows sliding by 1 s of arrival
    time): speed sum, passages and truncating mean, over the whole stream."""
    run = run_road_state(spark, tables_dir, every, state)
    return rs.latest_windows(rs.read_windows(spark, run)).drop("written_at")


def road_state_store_after_stream(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> DataFrame:
    """The versioned road-state table after the stream wrote every window."""
    run = run_road_state(spark, tables_dir, every, state)
    return rs.store_after(spark, run)[1]


def stream_road_jams(spark: SparkSession, tables_dir: str, below: int = 20, every: str | None = None, state: str | None = None) -> DataFrame:
    """Every road's jams: runs of seconds whose 30 s mean speed is under ``below``.

    Each batch reports the jams that began or changed in it; the result has
    their latest form, those still open included."""
    run = state or run_dir(spark, "road-jams")
    reports = jam_reports(stored_messages(spark, tables_dir, run, every), below)
    drain(run_micro_batches(reports, batch_files(f"{run}/reports"), f"{run}/checkpoint", every))
    return current_jams(spark, f"{run}/reports")


def _in_time(fields: DataFrame, lateness: str) -> DataFrame:
    """Rows with an event time at most ``lateness`` before their own arrival."""
    return fields.where(F.col("event_ts") >= F.col("ingest_ts") - F.expr(f"INTERVAL {lateness}"))


def _append(stream: DataFrame, run: str, every: str | None) -> DataFrame:
    """Append a stream to a table, exactly once, and return what it holds."""
    writer = stream.writeStream.format("parquet").option("path", f"{run}/rows").option("checkpointLocation", f"{run}/checkpoint")
    drain(with_trigger(writer, every).start())
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{run}/rows")


def stream_event_time_road_state(spark: SparkSession, tables_dir: str, lateness: str = "30 minutes", every: str | None = None, state: str | None = None) -> DataFrame:
    """Sliding 30 s / 1 s road state on event time.

    The stream stores each passage's road, speed and event time; windows are
    combined from one-second sums when the result is read, so passages up to
    ``lateness`` behind land in their own windows and the latest windows are
    there too."""
    decoded = decode_passages(messages_stream(spark, tables_dir), keep=("ingest_ts",)).withColumn("event_ts", event_time("action_time"))
    rows = _in_time(decoded, lateness).select("road_id", "speed", "event_ts")
    return road_state(_append(rows, state or run_dir(spark, "event-road-state"), every), "event_ts")


def watchlist_alert_stream(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> DataFrame:
    """Alerts for every message whose plate is on the list, reloading the
    list for each batch; alerts are appended by batch."""
    run = state or run_dir(spark, "alerts")

    def load():
        return read_table(spark, tables_dir, "control_cars")

    fn = watchlist_alerts(load, batch_files(f"{run}/alerts"))
    drain(run_micro_batches(messages_stream(spark, tables_dir), fn, f"{run}/checkpoint", every))
    return spark.read.parquet(f"{run}/alerts").drop("batch")


def watchlist_alerts_as_edited(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> DataFrame:
    """Alerts for messages whose plate is listed at their arrival time, the
    list following its timed edits."""
    run = state or run_dir(spark, "alerts-edited")

    def load():
        return read_table(spark, tables_dir, "watchlist_edits")

    fn = edited_watchlist_alerts(load, batch_files(f"{run}/alerts"))
    drain(run_micro_batches(messages_stream(spark, tables_dir), fn, f"{run}/checkpoint", every))
    return spark.read.parquet(f"{run}/alerts").drop("batch")


_HITS = T.StructType(
    [T.StructField("car", T.StringType()), T.StructField("hits", T.LongType()), T.StructField("last_seen", T.TimestampType())]
)


def stream_watchlist_hit_counts(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> DataFrame:
    """Running hits and last sighting per listed plate."""
    run = state or run_dir(spark, "hit-counts")

    def load():
        return read_table(spark, tables_dir, "control_cars")

    drain(run_partials(messages_stream(spark, tables_dir), hit_partial(load), f"{run}/partials", f"{run}/checkpoint", every))
    return merge_counts(read_partials(spark, f"{run}/partials", _HITS), ("car",), ("hits",), ("last_seen",))


# ---------------------------------------------------------------- counts


def stream_minute_road_flow(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> DataFrame:
    """Passages per arrival minute, area and road, over the whole stream.

    The counts of each finished minute are reported under ``finished`` in the
    state folder; the result has those of open minutes too."""
    run = state or run_dir(spark, "minute-flow")
    step = finished_minutes(run, batch_files(f"{run}/finished"))
    drain(run_micro_batches(messages_stream(spark, tables_dir), step, f"{run}/checkpoint", every))
    return minute_counts(stored_counts(spark, run))


def stream_area_top_roads(spark: SparkSession, tables_dir: str, k: int = 3, every: str | None = None, state: str | None = None) -> DataFrame:
    """Each area's top roads for every arrival minute as the feed flows.

    A minute's top roads are put into the keyed table when it is finished, and
    again if late messages change it; the result has those of open minutes too."""
    run = state or run_dir(spark, "stream-top-roads")
    columns = ["row_key", "minute", "area_id", "road_id", "flow_count"]

    def top(counts: DataFrame) -> DataFrame:
        best = flowops.rank_roads(counts, ("minute", "area_id")).where(F.col("rank") <= k)
        return best.select(row_key("area_id", "minute", "road_id").alias("row_key"), *columns[1:])

    step = finished_minutes(run, lambda counts, batch_id: write_keyed(top(counts).repartition("minute"), f"{run}/top_roads", "minute"))
    drain(run_micro_batches(messages_stream(spark, tables_dir), step, f"{run}/checkpoint", every))
    still_open = stored_counts(spark, run).where(F.col("minute") >= F.lit(latest_minute(spark, run)))
    table = read_partials(spark, f"{run}/top_roads", f"row_key string, {COUNTS}")
    return table.select(columns).union(top(minute_counts(still_open)))


_CAMERA = T.StructType(
    [T.StructField("camera_id", T.StringType()), T.StructField("messages", T.LongType()), T.StructField("last_seen", T.TimestampType())]
)


def _camera_partial(batch: DataFrame) -> DataFrame:
    f = batch.select(F.get(F.split("value", "\t", -1), 2).alias("camera_id"), "ingest_ts")
    return f.where(F.col("camera_id").isNotNull()).groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("messages"), F.max("ingest_ts").alias("last_seen")
    )


def stream_camera_last_seen(spark: SparkSession, tables_dir: str, every: str | None = None, state: str | None = None) -> DataFrame:
    """Per camera: messages so far and when it was last heard from."""
    run = state or run_dir(spark, "camera-last-seen")
    drain(run_partials(messages_stream(spark, tables_dir), _camera_partial, f"{run}/partials", f"{run}/checkpoint", every))
    return merge_counts(read_partials(spark, f"{run}/partials", _CAMERA), ("camera_id",), ("messages",), ("last_seen",))


def stream_vehicle_sessions(spark: SparkSession, tables_dir: str, gap: str = "5 minutes", lateness: str = "30 minutes", every: str | None = None, state: str | None = None) -> DataFrame:
    """Trips per plate: runs of passages with gaps under ``gap`` of event time.

    The stream stores each plate's event times, without those over
    ``lateness`` behind their arrival; sessions are formed when the result is
    read, so a late passage joins its session and open sessions are there too."""
    part = lambda i: F.get(F.split("value", "\t", -1), i)
    fields = messages_stream(spark, tables_dir).select(part(3).alias("car"), event_time(part(4)).alias("event_ts"), "ingest_ts")
    rows = _in_time(fields, lateness).where(is_present("car")).select("car", "event_ts")
    sessions = _append(rows, state or run_dir(spark, "sessions"), every).groupBy("car", F.session_window("event_ts", gap).alias("s"))
    return sessions.agg(F.count(F.lit(1)).alias("passages")).select("car", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "passages")


# ---------------------------------------------------------------- reference SQL
# Final results over the whole feed, in DuckDB over the stored tables.

_MSGS = "m AS (SELECT DISTINCT msg_offset, topic_partition, topic, msg_key, value, ingest_ts FROM camera_feed)"
_UTC_INGEST = "timezone('UTC', ingest_ts)"

LAND_CAMERA_FEED_SQL = f"""
WITH {_MSGS}
SELECT strftime({_UTC_INGEST}, '%Y%m%d%H%M%S') AS time, value AS line FROM m
"""

COMPACT_STAGED_MINUTE_SQL = f"""
WITH {_MSGS}
SELECT {q.fields('value')}, '{DEFAULT_FEED_MINUTE}' AS time FROM m
WHERE strftime({_UTC_INGEST}, '%Y%m%d%H%M') = '{DEFAULT_FEED_MINUTE}'
"""

COMPACT_STAGING_BACKFILL_SQL = f"""
WITH {_MSGS}
SELECT {q.fields('value')}, strftime({_UTC_INGEST}, '%Y%m%d%H%M') AS time FROM m
"""

STREAM_FEED_TO_FLOW_TABLE_SQL = COMPACT_STAGING_BACKFILL_SQL

STREAM_DEDUP_MESSAGES_SQL = """
SELECT DISTINCT msg_offset, topic_partition, topic, msg_key, value, ingest_ts FROM camera_feed
"""

ROAD_STATE_STREAM_SQL = f"""
WITH {_MSGS},
p AS (SELECT {q.field('value', 6)} AS road_id, {q.strict_int(q.field('value', 5))} AS speed,
             floor(epoch_us(ingest_ts) / 1000000)::BIGINT AS sec FROM m)
SELECT road_id, to_timestamp(sec + i) AS window_end, sum(speed)::BIGINT AS sum_speed,
       count(*)::BIGINT AS sum_num, trunc(sum(speed)::DOUBLE / count(*))::BIGINT AS avg_speed
FROM p, range(1, 31) r(i) WHERE road_id IS NOT NULL AND speed IS NOT NULL
GROUP BY road_id, sec + i
"""

STREAM_ROAD_JAMS_SQL = f"""
WITH s AS ({ROAD_STATE_STREAM_SQL}),
j AS (SELECT road_id, window_end, avg_speed, epoch_us(window_end) // 1000000
             - row_number() OVER (PARTITION BY road_id ORDER BY window_end) AS run FROM s WHERE avg_speed < 20)
SELECT road_id, min(window_end) AS jam_start, max(window_end) AS jam_end, min(avg_speed) AS lowest_avg
FROM j GROUP BY road_id, run
"""

WATCHLIST_ALERT_STREAM_SQL = f"""
WITH {_MSGS}
SELECT {q.fields('value', date_name='date', typed_speed=False)} FROM m
WHERE {q.field('value', 3)} IN (SELECT car FROM control_cars WHERE car IS NOT NULL)
"""

WATCHLIST_ALERTS_AS_EDITED_SQL = f"""
WITH {_MSGS},
e AS (SELECT edit_id, car, lower(trim(action)) AS action, edit_ts FROM watchlist_edits WHERE car IS NOT NULL),
a AS (SELECT m.*, {q.field('m.value', 3)} AS plate FROM m),
d AS (SELECT a.msg_offset, a.topic_partition, a.topic, arg_max(e.action, (e.edit_ts, e.edit_id)) AS action
      FROM a JOIN e ON e.car = a.plate AND e.edit_ts <= a.ingest_ts
      GROUP BY a.msg_offset, a.topic_partition, a.topic)
SELECT {q.fields('a.value', date_name='date', typed_speed=False)}, a.ingest_ts
FROM a JOIN d USING (msg_offset, topic_partition, topic) WHERE d.action = 'add'
"""

STREAM_WATCHLIST_HIT_COUNTS_SQL = f"""
WITH {_MSGS}
SELECT {q.field('value', 3)} AS car, count(*) AS hits, max(ingest_ts) AS last_seen FROM m
WHERE {q.field('value', 3)} IN (SELECT car FROM control_cars WHERE car IS NOT NULL) GROUP BY 1
"""

STREAM_MINUTE_ROAD_FLOW_SQL = f"""
WITH {_MSGS}
SELECT strftime({_UTC_INGEST}, '%Y%m%d%H%M') AS minute, {q.field('value', 7)} AS area_id,
       {q.field('value', 6)} AS road_id, count(*) AS flow_count
FROM m WHERE {q.field('value', 7)} IS NOT NULL AND {q.field('value', 6)} IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_AREA_TOP_ROADS_SQL = f"""
WITH c AS ({STREAM_MINUTE_ROAD_FLOW_SQL})
SELECT area_id || '_' || minute || road_id AS row_key, minute, area_id, road_id, flow_count FROM c
QUALIFY row_number() OVER (PARTITION BY minute, area_id ORDER BY flow_count DESC, road_id) <= 3
"""

STREAM_CAMERA_LAST_SEEN_SQL = f"""
WITH {_MSGS}
SELECT {q.field('value', 2)} AS camera_id, count(*) AS messages, max(ingest_ts) AS last_seen
FROM m WHERE {q.field('value', 2)} IS NOT NULL GROUP BY 1
"""

STREAM_VALIDATED_PASSAGES_SQL = f"""
WITH {_MSGS}
SELECT {q.fields('value')}, {q.utc(q.event_time_naive(q.field('value', 4)))} AS event_ts, ingest_ts
FROM m WHERE ({q.reject_reason('value')}) IS NULL
"""
