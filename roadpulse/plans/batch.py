"""Batch jobs over a folder of stored tables.

Every job takes ``(spark, tables_dir)`` plus its parameters, reads the
tables it needs with their declared schemas, and returns a DataFrame.
Where a job's result can be stated in SQL, a constant beside it holds that
statement in DuckDB's dialect over the same tables; the tests run both and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.text import (
    is_blank,
    is_present,
    pad_left,
    strict_int,
)
from roadpulse.functions.arrays import array_maximum, array_minimum, total, weighted_mean
from roadpulse.functions.times import (
    day_key,
    event_time,
    hour_key,
    minute_key,
    previous_minute,
    range5,
    second_key,
    whole_seconds_between,
)
from roadpulse.operators import flow as flowops
from roadpulse.operators import quality, sequences, settings, sketches, watchlist
from roadpulse.operators.graph import connected_components, page_rank
from roadpulse.operators.records import decode_passages, validate_passages as _validate
from roadpulse.operators.road_state import latest_versions, road_state
from roadpulse.plans import sql as q
from roadpulse.schema import FLOW_COLUMNS
from roadpulse.session import apply_job_conf, run_dir
from roadpulse.sinks.keyed import write_snapshot
from roadpulse.sources.feed import dedup_messages
from roadpulse.sources.tables import read_table

# The minute partition the single-minute jobs use when none is given.
DEFAULT_MINUTE = "202603010800"
# The default slice of event time: start and end are both excluded.
DEFAULT_SLICE = ("2026-03-01 07:30:00", "2026-03-01 08:30:00")


def _flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "car_flow")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- counts


def road_flow_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages per minute partition, area and road; null ids form groups."""
    return flowops.road_flow(_flow(spark, tables_dir), ("time", "area_id", "road_id"), drop_null_keys=False)


ROAD_FLOW_COUNTS_SQL = """
SELECT time, area_id, road_id, count(*) AS flow_count
FROM car_flow GROUP BY time, area_id, road_id
"""


def road_speed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per road: speed sum, passages and truncating integer mean."""
    return flowops.road_speed(_flow(spark, tables_dir), ("road_id",)).select(
        "road_id", "sum_speed", "sum_num", "avg_speed"
    )


ROAD_SPEED_SUMMARY_SQL = """
SELECT road_id, sum(speed)::BIGINT AS sum_speed, count(*)::BIGINT AS sum_num,
       trunc(sum(speed)::DOUBLE / count(*))::BIGINT AS avg_speed
FROM car_flow WHERE speed IS NOT NULL AND road_id IS NOT NULL GROUP BY road_id
"""


def minute_road_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute partition and road: speed sum, passages, truncating mean."""
    return flowops.road_speed(_flow(spark, tables_dir), ("time", "road_id")).select(
        "time", "road_id", "sum_speed", "sum_num", "avg_speed"
    )


MINUTE_ROAD_SPEED_SQL = """
SELECT time, road_id, sum(speed)::BIGINT AS sum_speed, count(*)::BIGINT AS sum_num,
       trunc(sum(speed)::DOUBLE / count(*))::BIGINT AS avg_speed
FROM car_flow WHERE speed IS NOT NULL AND road_id IS NOT NULL GROUP BY time, road_id
"""


def monitor_minute_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages and truncating mean speed per checkpoint and arrival minute.

    Passages without a speed count too; the mean is null where none has one.
    """
    rows = _flow(spark, tables_dir).where(F.col("monitor_id").isNotNull())
    return rows.groupBy("time", "monitor_id").agg(F.count(F.lit(1)).alias("passages"), F.expr("sum(speed) div count(speed)").alias("avg_speed"))


MONITOR_MINUTE_FLOW_SQL = """
SELECT time, monitor_id, count(*) AS passages,
       trunc(sum(speed)::DOUBLE / nullif(count(speed), 0))::BIGINT AS avg_speed
FROM car_flow WHERE monitor_id IS NOT NULL GROUP BY time, monitor_id
"""


def rank_roads_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every road numbered within its minute and area by falling count."""
    counts = flowops.road_flow(_flow(spark, tables_dir), ("time", "area_id", "road_id"))
    return flowops.rank_roads(counts, ("time", "area_id")).select(
        "time", "area_id", "road_id", "flow_count", F.col("rank").cast("int").alias("rank")
    )


RANK_ROADS_PER_MINUTE_SQL = """
SELECT time, area_id, road_id, count(*) AS flow_count,
       (row_number() OVER (PARTITION BY time, area_id ORDER BY count(*) DESC, road_id))::INTEGER AS rank
FROM car_flow WHERE area_id IS NOT NULL AND road_id IS NOT NULL
GROUP BY time, area_id, road_id
"""


def area_top_roads(spark: SparkSession, tables_dir: str, time: str = DEFAULT_MINUTE, k: int = 3) -> DataFrame:
    """The ``k`` busiest roads of each area in one minute partition."""
    return flowops.area_top_roads(_flow(spark, tables_dir), time, k)


AREA_TOP_ROADS_SQL = f"""
SELECT area_id, road_id, count(*) AS flow_count
FROM car_flow WHERE time = '{DEFAULT_MINUTE}' AND area_id IS NOT NULL AND road_id IS NOT NULL
GROUP BY area_id, road_id
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY count(*) DESC, road_id) <= 3
"""


def top_roads_every_minute(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top roads of each area for every minute, written as a new snapshot of the keyed table."""
    top = flowops.top_roads_every_minute(_flow(spark, tables_dir), k)
    path = run_dir(spark, "top-roads")
    write_snapshot(top, path)
    return spark.read.schema(top.schema).parquet(path)


TOP_ROADS_EVERY_MINUTE_SQL = """
SELECT area_id || '_' || time || road_id AS row_key, time, area_id, road_id, count(*) AS flow_count
FROM car_flow WHERE area_id IS NOT NULL AND road_id IS NOT NULL
GROUP BY time, area_id, road_id
QUALIFY row_number() OVER (PARTITION BY time, area_id ORDER BY count(*) DESC, road_id) <= 3
"""


def top_roads_per_hour(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top roads of each area in every arrival hour."""
    df = _flow(spark, tables_dir).withColumn("hour", F.substring("time", 1, 10))
    return flowops.top_roads(df, ("hour", "area_id"), k).select("hour", "area_id", "road_id", "flow_count")


TOP_ROADS_PER_HOUR_SQL = """
SELECT substr(time, 1, 10) AS hour, area_id, road_id, count(*) AS flow_count
FROM car_flow WHERE area_id IS NOT NULL AND road_id IS NOT NULL
GROUP BY 1, area_id, road_id
QUALIFY row_number() OVER (PARTITION BY substr(time, 1, 10), area_id ORDER BY count(*) DESC, road_id) <= 3
"""


def hourly_area_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages and distinct plates per area and arrival hour."""
    df = _flow(spark, tables_dir).where(F.col("area_id").isNotNull()).withColumn("hour", F.substring("time", 1, 10))
    car = F.when(is_present("car"), F.col("car"))
    return df.groupBy("hour", "area_id").agg(
        F.count(F.lit(1)).alias("passages"), F.count_distinct(car).alias("distinct_cars")
    )


HOURLY_AREA_FLOW_SQL = """
SELECT substr(time, 1, 10) AS hour, area_id, count(*) AS passages,
       count(DISTINCT CASE WHEN car <> '' THEN car END) AS distinct_cars
FROM car_flow WHERE area_id IS NOT NULL GROUP BY 1, 2
"""


def distinct_vehicles_per_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct plates and passages per road."""
    df = _flow(spark, tables_dir).where(F.col("road_id").isNotNull())
    return flowops.distinct_vehicles(df, ("road_id",)).select("road_id", "distinct_cars", "passages")


DISTINCT_VEHICLES_PER_ROAD_SQL = """
SELECT road_id, count(DISTINCT CASE WHEN car <> '' THEN car END) AS distinct_cars, count(*) AS passages
FROM car_flow WHERE road_id IS NOT NULL GROUP BY road_id
"""


def road_area_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas each road crosses, passages per area and the road's area count."""
    from pyspark.sql import Window

    pairs = flowops.road_flow(_flow(spark, tables_dir), ("road_id", "area_id")).withColumnRenamed("flow_count", "passages")
    return pairs.withColumn("n_areas", F.count(F.lit(1)).over(Window.partitionBy("road_id")))


ROAD_AREA_COVERAGE_SQL = """
SELECT road_id, area_id, count(*) AS passages, count(*) OVER (PARTITION BY road_id) AS n_areas
FROM car_flow WHERE road_id IS NOT NULL AND area_id IS NOT NULL GROUP BY road_id, area_id
"""


def peak_minute_per_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each road's busiest arrival minute (earliest on ties) and its total."""
    return flowops.peak_minute(_flow(spark, tables_dir))


PEAK_MINUTE_PER_ROAD_SQL = """
WITH m AS (SELECT road_id, time, count(*) AS n FROM car_flow WHERE road_id IS NOT NULL GROUP BY 1, 2)
SELECT road_id, arg_min(time, (-n, time)) AS peak_time, max(n) AS peak_count, sum(n)::BIGINT AS total
FROM m GROUP BY road_id
"""


def camera_plate_read_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera, the share of passages with an unread plate."""
    return quality.plate_read_rate(_flow(spark, tables_dir))


CAMERA_PLATE_READ_RATE_SQL = """
SELECT camera_id, count(*) AS passages,
       count(*) FILTER (WHERE car IS NULL OR car = '' OR car = '未识别') AS unread,
       (count(*) FILTER (WHERE car IS NULL OR car = '' OR car = '未识别'))::DOUBLE / count(*) AS unread_share
FROM car_flow WHERE camera_id IS NOT NULL GROUP BY camera_id
"""

_ET = q.event_time_naive("action_time")


def camera_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per camera: passages, distinct plates, first and last event time."""
    return quality.camera_activity(_flow(spark, tables_dir))


CAMERA_ACTIVITY_SQL = f"""
WITH f AS (SELECT *, {_ET} AS et FROM car_flow WHERE camera_id IS NOT NULL)
SELECT camera_id, count(*) AS passages, count(DISTINCT CASE WHEN car <> '' THEN car END) AS distinct_cars,
       {q.utc('min(et)')} AS first_event, {q.utc('max(et)')} AS last_event,
       count(*) FILTER (WHERE et IS NULL) AS bad_time_rows
FROM f GROUP BY camera_id
"""


def vehicle_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate: its speeds as an array, with their mean, max and min.

    The array holds each distinct speed once with its number of passages, so
    it stays short for plates that hold a large share of all rows."""
    df = _flow(spark, tables_dir).where(is_present("car"))
    speeds = df.groupBy("car", "speed").agg(F.count("speed").alias("n"))
    known = F.when(F.col("speed").isNotNull(), F.struct("speed", "n"))
    speeds = speeds.groupBy("car").agg(F.collect_list(known).alias("speeds"))
    return speeds.select(
        "car",
        total("speeds.n").cast("int").alias("n_speeds"),
        weighted_mean("speeds", "speed", "n").alias("mean_speed"),
        array_maximum("speeds.speed").alias("max_speed"),
        array_minimum("speeds.speed").alias("min_speed"),
    )


VEHICLE_SPEED_STATS_SQL = """
SELECT car, count(speed)::INTEGER AS n_speeds, avg(speed)::DOUBLE AS mean_speed,
       max(speed)::DOUBLE AS max_speed, min(speed)::DOUBLE AS min_speed
FROM car_flow WHERE car <> '' GROUP BY car
"""


# ---------------------------------------------------------------- time labels


def normalize_passage_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event time plus canonical date, time and day-key columns."""
    df = _flow(spark, tables_dir).withColumn("event_ts", event_time("action_time"))
    return df.select(
        *FLOW_COLUMNS,
        "event_ts",
        F.to_date("event_ts").alias("event_date"),
        F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss").alias("event_time"),
        day_key("event_ts").alias("day_key"),
    )


NORMALIZE_PASSAGE_TIMES_SQL = f"""
WITH f AS (SELECT *, {_ET} AS et FROM car_flow)
SELECT {q.FLOW_COLS}, {q.utc('et')} AS event_ts, et::DATE AS event_date,
       strftime(et, '%Y-%m-%d %H:%M:%S') AS event_time, strftime(et, '%Y%m%d') AS day_key
FROM f
"""


def bucket_passage_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second, minute, hour and five-minute labels of the event time, and
    the partition's previous minute."""
    df = _flow(spark, tables_dir).withColumn("_t", event_time("action_time"))
    return df.select(
        *FLOW_COLUMNS,
        second_key("_t").alias("second_key"),
        minute_key("_t").alias("minute_key"),
        hour_key("_t").alias("hour_key"),
        range5("_t").alias("range5"),
        previous_minute("time").alias("prev_minute"),
    )


def _range5_sql(t: str) -> str:
    start = f"time_bucket(INTERVAL 5 MINUTE, {t})"
    return (
        f"strftime({start}, '%Y-%m-%d %H:%M') || '~' || CASE WHEN strftime({start}, '%H:%M') = '23:55' "
        f"THEN strftime({start}, '%Y-%m-%d') || ' 24:00' ELSE strftime({start} + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M') END"
    )


BUCKET_PASSAGE_TIMES_SQL = f"""
WITH f AS (SELECT *, {_ET} AS et,
                  CASE WHEN regexp_full_match(time, '[0-9]{{12}}') THEN try_strptime(time, '%Y%m%d%H%M') END AS pt
           FROM car_flow)
SELECT {q.FLOW_COLS}, strftime(et, '%Y%m%d%H%M%S') AS second_key, strftime(et, '%Y%m%d%H%M') AS minute_key,
       strftime(et, '%Y-%m-%d_%H') AS hour_key, {_range5_sql('et')} AS range5,
       strftime(pt - INTERVAL 1 MINUTE, '%Y%m%d%H%M') AS prev_minute
FROM f
"""


def slice_passages_by_time(spark: SparkSession, tables_dir: str, start: str = DEFAULT_SLICE[0], end: str = DEFAULT_SLICE[1], day: str | None = None) -> DataFrame:
    """Rows with event time strictly between ``start`` and ``end`` (UTC), or
    strictly inside calendar ``day``, with seconds since the start."""
    if day is not None:
        start = f"{day} 00:00:00"
        end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp")
    start_c = F.lit(start).cast("timestamp")
    end_c = end if not isinstance(end, str) else F.lit(end).cast("timestamp")
    df = _flow(spark, tables_dir).withColumn("event_ts", event_time("action_time"))
    return df.where((F.col("event_ts") > start_c) & (F.col("event_ts") < end_c)).select(
        *FLOW_COLUMNS, "event_ts", whole_seconds_between("event_ts", start_c).alias("seconds_from_start")
    )


SLICE_PASSAGES_BY_TIME_SQL = f"""
WITH f AS (SELECT *, {_ET} AS et FROM car_flow)
SELECT {q.FLOW_COLS}, {q.utc('et')} AS event_ts,
       (epoch(et) - epoch(TIMESTAMP '{DEFAULT_SLICE[0]}'))::BIGINT AS seconds_from_start
FROM f WHERE et > TIMESTAMP '{DEFAULT_SLICE[0]}' AND et < TIMESTAMP '{DEFAULT_SLICE[1]}'
"""


def five_minute_road_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages and truncating mean speed per road and five-minute range."""
    df = _flow(spark, tables_dir).withColumn("_t", event_time("action_time"))
    df = df.where(F.col("_t").isNotNull() & F.col("road_id").isNotNull()).withColumn("range5", range5("_t"))
    agg = df.groupBy("range5", "road_id").agg(
        F.count(F.lit(1)).alias("flow_count"),
        F.sum(F.col("speed").cast("long")).alias("_s"),
        F.count("speed").alias("_n"),
    )
    return agg.select("range5", "road_id", "flow_count", F.expr("_s div nullif(_n, 0)").alias("avg_speed"))


FIVE_MINUTE_ROAD_FLOW_SQL = f"""
WITH f AS (SELECT *, {_ET} AS et FROM car_flow)
SELECT {_range5_sql('et')} AS range5, road_id, count(*) AS flow_count,
       trunc(sum(speed)::DOUBLE / count(speed))::BIGINT AS avg_speed
FROM f WHERE et IS NOT NULL AND road_id IS NOT NULL GROUP BY 1, 2
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute partition: rows, late rows, rows without event time, and
    the longest delay in seconds."""
    return quality.late_arrivals(_flow(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH f AS (SELECT *, {_ET} AS et,
                  CASE WHEN regexp_full_match(time, '[0-9]{{12}}') THEN try_strptime(time, '%Y%m%d%H%M') END AS pt
           FROM car_flow)
SELECT time, count(*) AS rows, count(*) FILTER (WHERE et < pt) AS late_rows,
       count(*) FILTER (WHERE et IS NULL) AS bad_time_rows,
       max(CASE WHEN et < pt THEN floor(epoch(pt) - epoch(et)) END)::BIGINT AS max_delay_s
FROM f GROUP BY time
"""


def road_state_by_event_time(spark: SparkSession, tables_dir: str, size_s: int = 30) -> DataFrame:
    """Sliding 30 s / 1 s windows of event time per road."""
    df = _flow(spark, tables_dir).withColumn("event_ts", event_time("action_time"))
    return road_state(df, "event_ts", size_s)


ROAD_STATE_BY_EVENT_TIME_SQL = f"""
WITH f AS (SELECT road_id, speed, {_ET} AS et FROM car_flow)
SELECT road_id, {q.utc("et + to_seconds(i)")} AS window_end,
       sum(speed)::BIGINT AS sum_speed, count(*)::BIGINT AS sum_num,
       trunc(sum(speed)::DOUBLE / count(*))::BIGINT AS avg_speed
FROM f, range(1, 31) r(i)
WHERE speed IS NOT NULL AND road_id IS NOT NULL AND et IS NOT NULL
GROUP BY road_id, et + to_seconds(i)
"""


# ---------------------------------------------------------------- cleaning


def clean_passage_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank-plate flag, zero-padded ids (never truncated), integer road ids."""
    df = _flow(spark, tables_dir)
    return df.select(
        *FLOW_COLUMNS,
        is_blank("car").alias("car_blank"),
        pad_left("monitor_id", 4).alias("monitor_4"),
        pad_left("camera_id", 5).alias("camera_5"),
        pad_left("area_id", 2).alias("area_2"),
        strict_int("road_id").alias("road_no"),
    )


def _pad_sql(c: str, n: int) -> str:
    return f"CASE WHEN length({c}) >= {n} THEN {c} ELSE lpad({c}, {n}, '0') END"


CLEAN_PASSAGE_FIELDS_SQL = f"""
SELECT {q.FLOW_COLS}, (car IS NULL OR car = '') AS car_blank,
       {_pad_sql('monitor_id', 4)} AS monitor_4, {_pad_sql('camera_id', 5)} AS camera_5,
       {_pad_sql('area_id', 2)} AS area_2, {q.strict_int('road_id')} AS road_no
FROM car_flow
"""


def duplicate_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows occurring more than once, with their number of copies."""
    return quality.duplicate_rows(_flow(spark, tables_dir))


DUPLICATE_PASSAGE_REPORT_SQL = f"""
SELECT {q.FLOW_COLS}, count(*) AS copies FROM car_flow GROUP BY ALL HAVING count(*) > 1
"""


def flow_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute partition, counts of each kind of bad value."""
    return quality.flow_quality(_flow(spark, tables_dir))


FLOW_QUALITY_PROFILE_SQL = f"""
WITH f AS (SELECT *, {_ET} AS et FROM car_flow),
d AS (SELECT time, count(*) AS n FROM (SELECT DISTINCT {q.FLOW_COLS} FROM car_flow) GROUP BY time)
SELECT f.time, count(*) AS rows, count(*) FILTER (WHERE speed IS NULL) AS null_speed,
       count(*) FILTER (WHERE speed NOT BETWEEN 0 AND 259) AS bad_speed,
       count(*) FILTER (WHERE et IS NULL) AS bad_time,
       count(*) FILTER (WHERE car IS NULL OR car = '') AS blank_car,
       count(*) FILTER (WHERE area_id IS NULL) AS short_rows,
       count(*) - any_value(d.n) AS copies
FROM f JOIN d ON f.time = d.time GROUP BY f.time
"""


# ---------------------------------------------------------------- feed


def decode_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row decoded into typed passage columns, never failing."""
    feed = _table(spark, tables_dir, "camera_feed")
    return decode_passages(feed, keep=("topic", "topic_partition", "msg_offset", "ingest_ts"))


DECODE_PASSAGES_SQL = f"""
SELECT {q.fields('value')}, {q.n_fields('value')}::INTEGER AS n_fields, value AS raw,
       topic, topic_partition, msg_offset, ingest_ts
FROM camera_feed
"""


def validate_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with the first validation rule it breaks (null if kept).

    Kept rows and rejected ones are written, in one pass, to the folders
    ``outcome=kept`` and ``outcome=quarantine`` of a new table."""
    rows = _validate(_table(spark, tables_dir, "camera_feed"))
    path = run_dir(spark, "validated")
    outcome = F.when(F.col("reject_reason").isNull(), "kept").otherwise("quarantine")
    rows.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


VALIDATE_PASSAGES_SQL = f"""
SELECT topic_partition, msg_offset, value AS raw, {q.strict_int(q.field('value', 5))} AS speed,
       {q.reject_reason('value')} AS reject_reason
FROM camera_feed
"""


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and validation outcome; copies count once."""
    return quality.feed_quality(_table(spark, tables_dir, "camera_feed"))


FEED_QUALITY_REPORT_SQL = f"""
WITH m AS (SELECT DISTINCT topic, topic_partition, msg_offset, value FROM camera_feed)
SELECT topic, coalesce({q.reject_reason('value')}, 'ok') AS reason, count(*) AS messages
FROM m GROUP BY 1, 2
"""


def dedup_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message identity; redelivered copies dropped."""
    return dedup_messages(_table(spark, tables_dir, "camera_feed"))


DEDUP_FEED_MESSAGES_SQL = """
SELECT DISTINCT msg_offset, topic_partition, topic, msg_key, value, ingest_ts FROM camera_feed
"""


# ---------------------------------------------------------------- watchlist


def match_watchlist_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage whose plate is on the current watchlist."""
    return watchlist.match_watchlist(_flow(spark, tables_dir), _table(spark, tables_dir, "control_cars"))


MATCH_WATCHLIST_FLOW_SQL = f"""
SELECT {q.FLOW_COLS} FROM car_flow WHERE car IN (SELECT car FROM control_cars WHERE car IS NOT NULL)
"""


def watchlist_hit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed plate that passed: passages, first and last sighting,
    cameras and areas."""
    hits = watchlist.match_watchlist(_flow(spark, tables_dir), _table(spark, tables_dir, "control_cars"))
    t = event_time("action_time")
    return hits.groupBy("car").agg(
        F.count(F.lit(1)).alias("passages"),
        F.min(t).alias("first_seen"),
        F.max(t).alias("last_seen"),
        F.count_distinct("camera_id").alias("n_cameras"),
        F.count_distinct("area_id").alias("n_areas"),
    )


WATCHLIST_HIT_SUMMARY_SQL = f"""
WITH f AS (SELECT *, {_ET} AS et FROM car_flow
           WHERE car IN (SELECT car FROM control_cars WHERE car IS NOT NULL))
SELECT car, count(*) AS passages, {q.utc('min(et)')} AS first_seen, {q.utc('max(et)')} AS last_seen,
       count(DISTINCT camera_id) AS n_cameras, count(DISTINCT area_id) AS n_areas
FROM f GROUP BY car
"""


def watchlist_as_of(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The watchlist at ``as_of`` (default: the last edit), from the edits."""
    return watchlist.watchlist_as_of(_table(spark, tables_dir, "watchlist_edits"), as_of)


_EDITS_SQL = """
e AS (SELECT edit_id, car, lower(trim(action)) AS action, edit_ts FROM watchlist_edits
      WHERE car IS NOT NULL AND edit_ts <= (SELECT max(edit_ts) FROM watchlist_edits)),
d AS (SELECT car, arg_max(action, (edit_ts, edit_id)) AS action, arg_max(edit_id, (edit_ts, edit_id)) AS edit_id
      FROM e GROUP BY car),
r AS (SELECT car, max((edit_ts, edit_id)) AS lr FROM e WHERE action = 'remove' GROUP BY car),
s AS (SELECT e.car, min(e.edit_ts) AS listed_since FROM e LEFT JOIN r ON e.car = r.car
      WHERE e.action = 'add' AND (r.lr IS NULL OR (e.edit_ts, e.edit_id) > r.lr) GROUP BY e.car)
"""

WATCHLIST_AS_OF_SQL = f"""
WITH {_EDITS_SQL}
SELECT d.car, s.listed_since, d.edit_id FROM d LEFT JOIN s ON d.car = s.car WHERE d.action = 'add'
"""


def watchlist_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates on which the list table and the replayed edits disagree."""
    return watchlist.watchlist_reconcile(
        _table(spark, tables_dir, "control_cars"), _table(spark, tables_dir, "watchlist_edits")
    )


WATCHLIST_RECONCILE_SQL = f"""
WITH {_EDITS_SQL},
t AS (SELECT DISTINCT car FROM control_cars WHERE car IS NOT NULL),
h AS (SELECT car FROM d WHERE action = 'add')
SELECT coalesce(t.car, h.car) AS car, t.car IS NOT NULL AS in_table, h.car IS NOT NULL AS in_history
FROM t FULL OUTER JOIN h ON t.car = h.car WHERE (t.car IS NULL) <> (h.car IS NULL)
"""


# ---------------------------------------------------------------- settings


def extract_monitor_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named setting columns and a map of all settings per checkpoint."""
    return settings.extract_attributes(_table(spark, tables_dir, "monitor_settings"))


def update_monitor_setting(spark: SparkSession, tables_dir: str, field: str = "limit", value: str = "80") -> DataFrame:
    """Rewrite the first ``field`` setting of every checkpoint."""
    return settings.update_attribute(_table(spark, tables_dir, "monitor_settings"), field, value)


def reshape_camera_lists(spark: SparkSession, tables_dir: str, camera: str = "00417") -> DataFrame:
    """Split, test and repack each checkpoint's camera list."""
    return settings.reshape_lists(_table(spark, tables_dir, "monitor_settings"), camera)


def speeding_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages faster than their checkpoint's configured limit."""
    return settings.speeding(_flow(spark, tables_dir), _table(spark, tables_dir, "monitor_settings"))


_LIMITS_SQL = f"l AS (SELECT monitor_id, {q.limit_of('settings')} AS lim FROM monitor_settings)"

SPEEDING_PASSAGES_SQL = f"""
WITH {_LIMITS_SQL}
SELECT {', '.join('f.' + c for c in FLOW_COLUMNS)}, l.lim AS "limit", f.speed - l.lim AS over_by
FROM car_flow f JOIN l ON f.monitor_id = l.monitor_id
WHERE l.lim IS NOT NULL AND f.speed IS NOT NULL AND f.speed > l.lim
"""


def frequent_speeders(spark: SparkSession, tables_dir: str, min_times: int = 3) -> DataFrame:
    """Plates over their checkpoint's limit at least ``min_times`` times."""
    sp = settings.speeding(_flow(spark, tables_dir), _table(spark, tables_dir, "monitor_settings"))
    return (
        sp.where(is_present("car"))
        .groupBy("car")
        .agg(
            F.count(F.lit(1)).alias("speeding"),
            F.max("over_by").alias("worst_over_by"),
            F.count_distinct("monitor_id").alias("n_monitors"),
        )
        .where(F.col("speeding") >= min_times)
    )


FREQUENT_SPEEDERS_SQL = f"""
WITH {_LIMITS_SQL}
SELECT f.car, count(*) AS speeding, max(f.speed - l.lim)::INTEGER AS worst_over_by,
       count(DISTINCT f.monitor_id) AS n_monitors
FROM car_flow f JOIN l ON f.monitor_id = l.monitor_id
WHERE l.lim IS NOT NULL AND f.speed > l.lim AND f.car <> ''
GROUP BY f.car HAVING count(*) >= 3
"""


def silent_cameras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured cameras without any passage in the fact table."""
    cams = settings.configured_cameras(_table(spark, tables_dir, "monitor_settings"))
    seen = _flow(spark, tables_dir).select("camera_id").where(F.col("camera_id").isNotNull()).distinct()
    return cams.join(seen, "camera_id", "left_anti").select("monitor_id", "camera_id")


SILENT_CAMERAS_SQL = """
WITH c AS (SELECT DISTINCT monitor_id, unnest(string_split(camera_list, ',')) AS camera_id
           FROM monitor_settings WHERE camera_list IS NOT NULL)
SELECT monitor_id, camera_id FROM c
WHERE camera_id <> '' AND camera_id NOT IN (SELECT camera_id FROM car_flow WHERE camera_id IS NOT NULL)
"""


# ---------------------------------------------------------------- sequences


def vehicle_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plate's time-ordered sightings as one array."""
    return sequences.vehicle_trajectories(_flow(spark, tables_dir))


def camera_transitions(spark: SparkSession, tables_dir: str, max_gap_s: int = 1800) -> DataFrame:
    """Direct camera-to-camera moves within ``max_gap_s`` seconds."""
    return sequences.camera_transitions(_flow(spark, tables_dir), max_gap_s)


_SEQ_SQL = f"""
s AS (SELECT car, camera_id, area_id, road_id, speed, {_ET} AS et FROM car_flow WHERE car <> ''),
p AS (SELECT *, lag(camera_id) OVER w AS pcam, lag(area_id) OVER w AS parea, lag(et) OVER w AS pet
      FROM s WHERE et IS NOT NULL
      WINDOW w AS (PARTITION BY car ORDER BY et, camera_id NULLS FIRST, area_id NULLS FIRST,
                   road_id NULLS FIRST, speed NULLS FIRST))
"""

CAMERA_TRANSITIONS_SQL = f"""
WITH {_SEQ_SQL}
SELECT pcam AS from_camera, camera_id AS to_camera, count(*) AS transitions, count(DISTINCT car) AS vehicles
FROM p WHERE pet IS NOT NULL AND pcam IS NOT NULL AND camera_id IS NOT NULL AND epoch(et) - epoch(pet) <= 1800
GROUP BY 1, 2
"""


def cloned_plate_suspects(spark: SparkSession, tables_dir: str, max_gap_s: int = 60) -> DataFrame:
    """Adjacent sightings of one plate in different areas within a minute."""
    return sequences.cloned_plate_suspects(_flow(spark, tables_dir), max_gap_s)


CLONED_PLATE_SUSPECTS_SQL = f"""
WITH {_SEQ_SQL}
SELECT car, {q.utc('pet')} AS first_ts, parea AS first_area, {q.utc('et')} AS second_ts, area_id AS second_area,
       (epoch(et) - epoch(pet))::BIGINT AS gap_s
FROM p WHERE pet IS NOT NULL AND parea IS NOT NULL AND area_id IS NOT NULL AND parea <> area_id
  AND epoch(et) - epoch(pet) <= 60
"""


def travel_time_quantiles(spark: SparkSession, tables_dir: str, min_count: int = 10) -> DataFrame:
    """Approximate median and 90th-percentile travel time per camera pair."""
    gaps = sequences.camera_transition_gaps(_flow(spark, tables_dir))
    return sketches.gap_quantiles(gaps, ("from_camera", "to_camera"), "gap_s", min_count)


def camera_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """Camera importance as the visit share of a damped random walk over
    vehicle moves between different cameras."""
    tr = sequences.camera_transitions(_flow(spark, tables_dir))
    edges = tr.where(F.col("from_camera") != F.col("to_camera")).select(
        F.col("from_camera").alias("src"), F.col("to_camera").alias("dst"), F.col("transitions").alias("weight")
    )
    return page_rank(edges, damping).select(F.col("node").alias("camera_id"), "rank")


def camera_network_components(spark: SparkSession, tables_dir: str, min_links: int = 5) -> DataFrame:
    """Connected parts of the camera network; links need ``min_links``
    moves in either direction."""
    tr = sequences.camera_transitions(_flow(spark, tables_dir)).cache()
    nodes = tr.select(F.col("from_camera").alias("node")).union(tr.select(F.col("to_camera").alias("node"))).distinct()
    und = tr.where(F.col("from_camera") != F.col("to_camera")).select(
        F.least("from_camera", "to_camera").alias("a"), F.greatest("from_camera", "to_camera").alias("b"), "transitions"
    )
    links = und.groupBy("a", "b").agg(F.sum("transitions").alias("n")).where(F.col("n") >= min_links).select("a", "b")
    comp = connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("camera_id"), "component", "size")


# ---------------------------------------------------------------- road state store


def current_road_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored road-state version of every road."""
    return latest_versions(_table(spark, tables_dir, "road_state_store"), ("road_id",), ("written_at",), 1)


CURRENT_ROAD_STATE_SQL = """
SELECT road_id, window_end, sum_speed, sum_num, avg_speed, written_at FROM road_state_store
QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY written_at DESC) = 1
"""

def road_congestion_levels(spark: SparkSession, tables_dir: str, jammed: int = 20, slow: int = 40) -> DataFrame:
    """Every stored road-state version with its congestion level.

    Mean speeds below ``jammed`` are 'jammed', below ``slow`` 'slow', others
    'free'; a version without a mean has no level.
    """
    speed = F.col("avg_speed")
    level = F.when(speed < jammed, "jammed").when(speed < slow, "slow").when(speed >= slow, "free")
    return _table(spark, tables_dir, "road_state_store").withColumn("level", level)


ROAD_CONGESTION_LEVELS_SQL = """
SELECT road_id, window_end, sum_speed, sum_num, avg_speed, written_at,
       CASE WHEN avg_speed < 20 THEN 'jammed' WHEN avg_speed < 40 THEN 'slow' WHEN avg_speed >= 40 THEN 'free' END AS level
FROM road_state_store
"""


# ---------------------------------------------------------------- statistics


def approx_distinct_vehicles_per_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct plates per road."""
    return sketches.approx_distinct_vehicles(_flow(spark, tables_dir))


def approx_speed_quantiles_per_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 85th and 95th percentile speed per road."""
    return sketches.approx_speed_quantiles(_flow(spark, tables_dir))


def frequent_plates_approx(spark: SparkSession, tables_dir: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Plates with a large share of all passages, from mergeable summaries."""
    return sketches.frequent_plates(_flow(spark, tables_dir), support, error)


def sample_passages_per_road(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of every road's passages, reproducible by seed."""
    return sketches.sample_per_stratum(_flow(spark, tables_dir), fraction, seed)


def speed_outlier_passages(spark: SparkSession, tables_dir: str, z_max: float = 3.0) -> DataFrame:
    """Passages more than ``z_max`` population deviations from their road's
    mean speed.  Per-road statistics are one aggregation joined back."""
    df = _flow(spark, tables_dir).where(F.col("speed").isNotNull() & F.col("road_id").isNotNull())
    stats = df.groupBy("road_id").agg(
        F.avg("speed").alias("road_mean"), F.stddev_pop("speed").alias("road_std")
    )
    j = df.join(stats, "road_id").where(
        (F.col("road_std") > 0) & (F.abs(F.col("speed") - F.col("road_mean")) > F.lit(z_max) * F.col("road_std"))
    )
    return j.select(*FLOW_COLUMNS, "road_mean", "road_std", ((F.col("speed") - F.col("road_mean")) / F.col("road_std")).alias("z"))


SPEED_OUTLIER_PASSAGES_SQL = f"""
WITH f AS (SELECT * FROM car_flow WHERE speed IS NOT NULL AND road_id IS NOT NULL),
s AS (SELECT road_id, avg(speed) AS road_mean, stddev_pop(speed) AS road_std FROM f GROUP BY road_id)
SELECT {', '.join('f.' + c for c in FLOW_COLUMNS)}, s.road_mean, s.road_std, (f.speed - s.road_mean) / s.road_std AS z
FROM f JOIN s ON f.road_id = s.road_id
WHERE s.road_std > 0 AND abs(f.speed - s.road_mean) > 3 * s.road_std
"""


def forecast_road_flow(spark: SparkSession, tables_dir: str, horizon: int = 60) -> DataFrame:
    """Per-road passages per minute over the next hour, from the present level and trend of all roads."""
    from roadpulse.operators.forecast import forecast_flow

    return forecast_flow(_flow(spark, tables_dir), horizon)


def camera_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Cameras clustered by the shape of their hourly flow."""
    from roadpulse.operators.clusters import camera_clusters

    return camera_clusters(_flow(spark, tables_dir), k)
