"""A stream job that stops and is called again with the same state folder ends
with the rows of one run over the whole feed, also if one partition of the feed
is read to its end before the others."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.functions.times import minute_key
from roadpulse.plans import streams
from roadpulse.schema import FEED_SCHEMA
from roadpulse.sinks.files import previous_minute_key
from roadpulse.sources.feed import covered, dedup_messages, with_offsets
from roadpulse.streaming import road_state

JOBS = [
    streams.road_state_store_after_stream,
    streams.road_state_stream,
    streams.stream_area_top_roads,
    streams.stream_camera_last_seen,
    streams.stream_dedup_messages,
    streams.stream_event_time_road_state,
    streams.stream_feed_to_flow_table,
    streams.stream_minute_road_flow,
    streams.stream_road_jams,
    streams.stream_validated_passages,
    streams.stream_vehicle_sessions,
    streams.stream_watchlist_hit_counts,
    streams.watchlist_alert_stream,
    streams.land_camera_feed,
]


def _rows(df):
    # When a version was written differs between runs.
    return sorted(map(str, df.drop("written_at").collect()))


def feed_parts(feed, job):
    """One topic partition of the feed, then the others in two parts by arrival, cut within a second window."""
    first = "topic_partition = 1"
    # One forgets messages after ten minutes of feed time, the other keeps what it wrote last.
    if job in (streams.stream_dedup_messages, streams.road_state_store_after_stream):
        first = "unix_micros(ingest_ts) <= 0"
    rest = feed.where(f"NOT {first}")
    middle = rest.selectExpr("percentile_approx(unix_micros(ingest_ts), 0.5)").first()[0]
    return [feed.where(first), *(rest.where(f"unix_micros(ingest_ts) {sign} {middle}") for sign in ("<=", ">"))]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_goes_on_where_it_stopped(spark, data_root, tmp_path, job):
    whole, growing, state = f"{data_root}/sf0.001", tmp_path / "tables", str(tmp_path / "state")
    growing.mkdir()
    for name in os.listdir(whole):
        if name != "camera_feed.parquet":
            os.symlink(f"{whole}/{name}", growing / name)
    for part in feed_parts(spark.read.parquet(f"{whole}/camera_feed.parquet"), job):
        part.coalesce(1).write.mode("append").parquet(str(growing / "camera_feed.parquet"))
        got = job(spark, str(growing), state=state)
    assert _rows(got) == _rows(job(spark, whole))


def test_an_empty_feed_gives_an_empty_table(spark, data_root, tmp_path):
    spark.read.parquet(f"{data_root}/sf0.001/camera_feed.parquet").limit(0).write.parquet(str(tmp_path / "camera_feed.parquet"))
    for job in (streams.stream_feed_to_flow_table, streams.stream_road_jams):
        assert job(spark, str(tmp_path)).isEmpty()


def test_offset_ranges_join_and_cover():
    ranges = (np.array([2, 9]), np.array([4, 10]))
    starts, ends = with_offsets(np.array([5, 4, 12]), *ranges)
    assert (starts.tolist(), ends.tolist()) == ([2, 9, 12], [6, 10, 13])
    assert covered(np.array([1, 2, 5, 6, 9, 10, 12, 99]), starts, ends).tolist() == [False, True, True, False, True, False, True, False]


def test_compaction_replaces_one_minute_of_an_existing_table(spark, data_root, tmp_path):
    folder, table = f"{data_root}/sf0.001", str(tmp_path / "car_flow")
    staging = streams.land(spark, folder)
    full = streams.compact_staging_backfill(spark, folder, staging, table)
    everything = _rows(full)
    minute = streams.DEFAULT_FEED_MINUTE
    assert streams.compact_staged_minute(spark, folder, minute, staging, table).count()
    assert streams.compact_staged_minute(spark, folder, "209901010000", staging, table).count() == 0
    late = spark.createDataFrame([("a line of now", f"{m}{s}") for m in (previous_minute_key(), previous_minute_key(None, 0)) for s in ("01", "59")], "line string, time string")
    late.write.partitionBy("time").text(str(tmp_path / "now"))
    assert streams.compact_staged_minute(spark, folder, None, str(tmp_path / "now"), str(tmp_path / "new")).count() == 2
    files = [f for f in os.listdir(f"{table}/time={minute}") if f.endswith(".parquet")]
    assert 1 <= len(files) <= 6
    assert _rows(spark.read.schema(full.schema).parquet(table)) == everything


def test_minutes_are_reported_when_the_feed_has_passed_them(spark, data_root, tmp_path):
    whole, state = f"{data_root}/sf0.001", str(tmp_path / "state")
    feed = spark.read.parquet(f"{whole}/camera_feed.parquet").withColumn("m", minute_key("ingest_ts"))
    middle = feed.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY m)").first()[0]
    for part in (feed.where(F.col("m") <= middle), feed.where(F.col("m") > middle)):
        part.drop("m").coalesce(1).write.mode("append").parquet(str(tmp_path / "camera_feed.parquet"))
        counts = streams.stream_minute_road_flow(spark, str(tmp_path), state=state)
        reported, latest = spark.read.parquet(f"{state}/finished"), counts.agg(F.max("minute")).first()[0]
        assert _rows(reported.drop("batch").select(counts.columns)) == _rows(counts.where(F.col("minute") < latest))


def test_snapshots_of_the_road_state_table_change_nothing_and_replace_each_other(spark, data_root, tmp_path):
    tables, feed = f"{data_root}/sf0.001", f"{data_root}/sf0.001/camera_feed.parquet"
    stored, rows = spark.read.parquet(f"{tables}/road_state_store.parquet"), spark.read.parquet(feed)
    cuts = rows.selectExpr("percentile_approx(unix_micros(ingest_ts), array(0.3, 0.5, 0.8))").first()[0]
    batches = [rows.where(f"unix_micros(ingest_ts) > {a} AND unix_micros(ingest_ts) <= {b}") for a, b in zip([0, *cuts], [*cuts, 2**62])]
    results = []
    for every in (1, 100):
        root = str(tmp_path / str(every))
        road_state.init_store(stored, root)
        step = road_state.road_state_batch(root, snapshot_every=every)
        for i, batch in enumerate(batches):
            step(dedup_messages(batch), i)
            if i == 1:
                step(dedup_messages(batch), i)  # a batch that is run again
        results.append(_rows(road_state.store_after(spark, root)[1]))
    assert results[0] == results[1] and len(results[0]) > 60
    assert sorted(os.listdir(tmp_path / "1" / "store")) == ["v=0", "v=4"]


def test_a_changed_watchlist_counts_from_the_next_batch(spark, tmp_path):
    at = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)
    line = "2026-03-02\t0001\t00001\t{}\t2026-03-02 08:00:00\t50\t1\t00"
    alerts = []
    for batch, listed in enumerate((["A1", "B2"], ["B2", "C3"])):
        rows = [(10 * batch + i, 0, "t", None, line.format(car), at) for i, car in enumerate(("A1", "B2", "C3"))]
        spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(str(tmp_path / "camera_feed.parquet"))
        spark.createDataFrame([(c,) for c in listed], "car string").write.mode("overwrite").parquet(str(tmp_path / "control_cars.parquet"))
        got = streams.watchlist_alert_stream(spark, str(tmp_path), state=str(tmp_path / "state"))
        alerts.append(sorted(r["car"] for r in got.collect()))
    assert alerts == [["A1", "B2"], ["A1", "B2", "B2", "C3"]]
