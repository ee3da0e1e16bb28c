"""Reports for traffic planners and the people who watch over the roads.

Same form as ``batch``: each job takes ``(spark, tables_dir)``, and a constant
beside it states its result in DuckDB's SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.times import event_time, hour_key, parse_minute_key
from roadpulse.operators import watchlist
from roadpulse.operators.flow import flow_against_day_before
from roadpulse.operators.quality import UNREAD_PLATE, camera_calibration
from roadpulse.operators.records import passage_fields
from roadpulse.operators.trips import vehicle_trips
from roadpulse.plans import sql as q
from roadpulse.session import apply_job_conf
from roadpulse.sources.feed import dedup_messages
from roadpulse.sources.tables import read_table


def watchlist_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing plates that are probably misread watchlist plates, for a person to review."""
    apply_job_conf(spark)
    return watchlist.near_misses(read_table(spark, tables_dir, "car_flow"), read_table(spark, tables_dir, "control_cars"))


def area_trip_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips from area to area by starting hour, with their mean duration."""
    apply_job_conf(spark)
    flow = read_table(spark, tables_dir, "car_flow").where(~F.col("car").isin("", UNREAD_PLATE))
    trips = vehicle_trips(flow.select("car", "area_id", F.unix_seconds(event_time("action_time")).alias("second")).dropna())
    hour = hour_key(F.timestamp_seconds("first_s")).alias("start_hour")
    return trips.groupBy("from_area", "to_area", hour).agg(F.count(F.lit(1)).alias("trips"), F.avg(F.col("last_s") - F.col("first_s")).alias("mean_seconds"))


def road_flow_against_yesterday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each road's passages in the feed beside those stored for the same five minutes of the day before."""
    apply_job_conf(spark)
    feed = dedup_messages(read_table(spark, tables_dir, "camera_feed"))
    today = feed.select(*passage_fields("value"), "ingest_ts").select("road_id", F.col("ingest_ts").alias("at"))
    earlier = read_table(spark, tables_dir, "car_flow").select("road_id", parse_minute_key("time").alias("at"))
    return flow_against_day_before(today, earlier)


def camera_speed_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cameras whose speeds differ from those of others on the same road and hour, to find ones to recalibrate."""
    apply_job_conf(spark)
    flow = read_table(spark, tables_dir, "car_flow").where("speed BETWEEN 0 AND 259")
    return camera_calibration(flow.select("camera_id", "road_id", F.substring("time", 1, 10).alias("hour"), "speed").dropna())


def listed_plate_last_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each plate had last been seen when it was put on the watchlist."""
    apply_job_conf(spark)
    place = ["camera_id", "road_id", "area_id"]
    seen = read_table(spark, tables_dir, "car_flow").select("car", event_time("action_time").alias("seen_at"), *place)
    return watchlist.last_sightings(read_table(spark, tables_dir, "watchlist_edits"), seen, place)


def _folded(c: str) -> str:
    full, narrow = "".join(chr(0xFF01 + i) for i in range(94)), "".join(chr(0x21 + i) for i in range(94)).replace("'", "''")
    return f"translate(trim(translate({c}, '{full}', '{narrow}'), ' ' || chr(12288)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


WATCHLIST_NEAR_MISSES_SQL = f"""
WITH l AS (SELECT DISTINCT {_folded('car')} AS listed_car FROM control_cars WHERE car IS NOT NULL),
c AS (SELECT car, {_folded('car')} AS folded, count(*) AS passages FROM car_flow
      WHERE car IS NOT NULL AND car NOT IN (SELECT car FROM control_cars WHERE car IS NOT NULL) GROUP BY 1, 2),
d AS (SELECT c.car, listed_car, passages,
             len(list_filter(range(1, length(folded) + 1), lambda i: substr(folded, i, 1) != substr(listed_car, i, 1)))::INT AS differences
      FROM c JOIN l ON length(folded) = length(listed_car) WHERE listed_car != '')
SELECT car, listed_car, differences, passages FROM d WHERE differences <= 1
"""

AREA_TRIP_MATRIX_SQL = f"""
WITH s AS (SELECT car, area_id, {q.event_time_naive('action_time')} AS t FROM car_flow
           WHERE car IS NOT NULL AND car NOT IN ('', '{UNREAD_PLATE}') AND area_id IS NOT NULL),
p AS (SELECT car, t, min(area_id) AS low, max(area_id) AS high FROM s WHERE t IS NOT NULL GROUP BY car, t),
g AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 1800 SECONDS, true)::INT AS begins FROM p WINDOW w AS (PARTITION BY car ORDER BY t)),
n AS (SELECT *, sum(begins) OVER (PARTITION BY car ORDER BY t) AS trip FROM g),
r AS (SELECT arg_min(low, t) AS from_area, arg_max(high, t) AS to_area, min(t) AS a, max(t) AS b FROM n GROUP BY car, trip)
SELECT from_area, to_area, strftime(a, '%Y-%m-%d_%H') AS start_hour, count(*) AS trips, avg(epoch(b) - epoch(a)) AS mean_seconds
FROM r WHERE a < b GROUP BY 1, 2, 3
"""

ROAD_FLOW_AGAINST_YESTERDAY_SQL = f"""
WITH m AS (SELECT DISTINCT topic, topic_partition, msg_offset, {q.field('value', 6)} AS road_id, timezone('UTC', ingest_ts) AS ts FROM camera_feed),
a AS (SELECT time_bucket(INTERVAL 5 MINUTES, ts) AS begins, road_id, count(*) AS n FROM m WHERE road_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT time_bucket(INTERVAL 5 MINUTES, try_strptime(time, '%Y%m%d%H%M')) + INTERVAL 1 DAY AS begins, road_id, count(*) AS n
      FROM car_flow WHERE road_id IS NOT NULL AND regexp_full_match(time, '[0-9]{{12}}') GROUP BY 1, 2)
SELECT timezone('UTC', begins) AS range_start, road_id, coalesce(a.n, 0) AS today, coalesce(b.n, 0) AS yesterday, coalesce(a.n, 0) - coalesce(b.n, 0) AS change
FROM a FULL JOIN b USING (begins, road_id) WHERE begins IN (SELECT begins FROM a)
"""

CAMERA_SPEED_CALIBRATION_SQL = """
WITH f AS (SELECT camera_id, road_id, substr(time, 1, 10) AS hour, count(*) AS n, sum(speed) AS s FROM car_flow
           WHERE camera_id IS NOT NULL AND road_id IS NOT NULL AND speed BETWEEN 0 AND 259 GROUP BY 1, 2, 3),
o AS (SELECT a.camera_id, a.n, a.s, sum(b.s) / sum(b.n) AS expected FROM f a JOIN f b USING (road_id, hour)
      WHERE a.camera_id != b.camera_id GROUP BY a.camera_id, road_id, hour, a.n, a.s)
SELECT camera_id, sum(n)::BIGINT AS passages, sum(s)::DOUBLE / sum(n) AS own_speed, sum(n * expected) / sum(n) AS expected_speed,
       sum(s)::DOUBLE / nullif(sum(n * expected), 0) AS ratio
FROM o GROUP BY camera_id
"""

LISTED_PLATE_LAST_SIGHTINGS_SQL = f"""
WITH a AS (SELECT edit_id, car, edit_ts FROM watchlist_edits WHERE lower(trim(action)) = 'add' AND car != ''),
f AS (SELECT car, {q.utc(q.event_time_naive('action_time'))} AS seen_at, camera_id, road_id, area_id FROM car_flow WHERE car IN (SELECT car FROM a))
SELECT edit_id, a.car, edit_ts, seen_at, camera_id, road_id, area_id FROM a LEFT JOIN f ON a.car = f.car AND seen_at <= edit_ts
QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY seen_at DESC NULLS LAST, camera_id DESC NULLS LAST, road_id DESC NULLS LAST, area_id DESC NULLS LAST) = 1
"""
