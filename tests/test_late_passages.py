"""Streams on event time keep late passages and what is still open at the end;
samples, forecasts and patterns hold to what they promise."""

from datetime import timedelta

from pyspark.sql import functions as F

from roadpulse.functions.text import strict_int
from roadpulse.functions.times import event_time
from roadpulse.operators.forecast import forecast_flow
from roadpulse.plans import batch, streams


def _passages(spark, folder):
    """Distinct messages at most 30 minutes behind, with plate, road, speed and event time."""
    feed = spark.read.parquet(f"{folder}/camera_feed.parquet").dropDuplicates(["topic", "topic_partition", "msg_offset"])
    part = F.split("value", "\t", -1)
    rows = feed.select(F.get(part, 3).alias("car"), event_time(F.get(part, 4)).alias("at"), "ingest_ts")
    return [r for r in rows.collect() if r["at"] and r["at"] >= r["ingest_ts"] - timedelta(minutes=30)]


def test_sessions_match_a_walk_over_each_plate(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want, last = {}, {}
    for r in sorted((r for r in _passages(spark, folder) if r["car"]), key=lambda r: (r["car"], r["at"])):
        start = last.get(r["car"])
        if start is None or r["at"] >= want[start][0]:
            start = last[r["car"]] = (r["car"], r["at"])
            want[start] = (None, 0)
        want[start] = (r["at"] + timedelta(minutes=5), want[start][1] + 1)
    got = streams.stream_vehicle_sessions(spark, folder).collect()
    assert {(r["car"], r["session_start"]): (r["session_end"], r["passages"]) for r in got} == want
    assert len(got) == len(want)


def test_event_time_windows_reach_the_end_of_the_feed(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = streams.stream_event_time_road_state(spark, folder).agg(F.max("window_end").alias("end"), F.sum("sum_num").alias("n")).first()
    assert got["end"] > max(r["at"] for r in _passages(spark, folder))
    assert got["n"] % 30 == 0  # each passage is in thirty windows


def test_sample_does_not_depend_on_the_file_splits(spark, data_root):
    found = []
    for size in ("16m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(str, batch.sample_passages_per_road(spark, f"{data_root}/sf0.01").collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and found[0]


def test_forecast_beats_the_mean_and_the_last_hour_on_later_hours(spark, data_root):
    minute = F.substring("time", 9, 2).cast("int") * 60 + F.substring("time", 11, 2).cast("int")
    flow = spark.read.parquet(f"{data_root}/sf0.01/car_flow.parquet").where("road_id IS NOT NULL").select("road_id", "time", minute.alias("m")).cache()
    counts = {(r["road_id"], r["m"]): r["count"] for r in flow.groupBy("road_id", "m").count().collect()}
    errors = [0.0, 0.0, 0.0]
    for start in range(13 * 60, 23 * 60, 180):
        known = flow.where(F.col("m") < start)
        roads = {r["road_id"] for r in known.select("road_id").distinct().collect()}
        found = forecast_flow(known).collect()
        assert len(found) == 60 * len(roads)
        mean, last = ({road: sum(counts.get((road, m), 0) for m in range(a, start)) / (start - a) for road in roads} for a in (0, start - 60))
        for r in found:
            real = counts.get((r["road_id"], start + r["step"] - 1), 0)
            for i, guess in enumerate((r["predicted_flow"], mean[r["road_id"]], last[r["road_id"]])):
                errors[i] += (guess - real) ** 2
    assert errors[0] < 0.97 * min(errors[1:])


def test_trailing_line_breaks_are_not_valid(spark):
    row = spark.createDataFrame([("12\n", "2026-03-01 08:00:00\n")], ["n", "t"]).select(strict_int("n"), event_time("t")).first()
    assert tuple(row) == (None, None)

