"""Edge cases of the column functions and operators on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from roadpulse import functions as rf
from roadpulse.operators import flow as flowops
from roadpulse.operators.records import decode_passages, row_key, validate_passages
from roadpulse.operators.road_state import road_state
from roadpulse.operators.settings import extract_attributes, reshape_lists, update_attribute
from roadpulse.operators.watchlist import match_watchlist
from roadpulse.plans import tables
from roadpulse.schema import FLOW_SCHEMA
from roadpulse.sinks.keyed import keep_versions, upsert_keyed

UTC = dt.timezone.utc


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_event_time_rolls_hour_24_and_rejects_bad_dates(spark):
    assert one(spark, rf.event_time("s"), "2019-01-17 24:10:05") == dt.datetime(2019, 1, 18, 0, 10, 5, tzinfo=UTC).astimezone().replace(tzinfo=None)
    for bad in ["0000-00-00 00:00:00", "2019-02-30 10:00:00", "2019-01-17 25:00:00", "2019-01-17 10:60:00", "2019-1-17 10:00:00", "", None]:
        assert one(spark, rf.event_time("s"), bad) is None
    assert one(spark, rf.parse_day_key("s"), "20190230") is None


def test_time_labels(spark):
    assert one(spark, rf.previous_minute("s"), "201901010000") == "201812312359"
    ts = rf.event_time("s")
    assert one(spark, rf.range5(ts), "2019-01-17 16:57:00") == "2019-01-17 16:55~2019-01-17 17:00"
    assert one(spark, rf.range5(ts), "2019-01-17 23:57:00") == "2019-01-17 23:55~2019-01-17 24:00"
    assert one(spark, rf.minute_key(ts), "2019-01-17 16:57:09") == "201901171657"
    assert one(spark, rf.hour_key(ts), "2019-01-17 16:57:09") == "2019-01-17_16"


def test_text_cleaning(spark):
    assert one(spark, rf.trim_one_comma("s"), ",,a,,") == ",a,"
    assert one(spark, rf.pad_left("s", 4), "7") == "0007"
    assert one(spark, rf.pad_left("s", 2), "123") == "123"
    assert [one(spark, rf.strict_int("s"), v) for v in ["+7", " 12 ", "1.5", "2147483648", "１２"]] == [7, None, None, None, None]
    assert one(spark, rf.is_blank("s"), " ") is False
    assert one(spark, rf.split_list("s"), "a,b,,") == ["a", "b"]
    assert one(spark, rf.split_list("s"), ",,") == []
    assert one(spark, rf.split_list("s"), "") == [""]


def test_packed_attributes(spark):
    assert one(spark, rf.attribute("s", "a", ";"), "a=1;b=;c=1=2;a=3") == "1"
    assert one(spark, rf.attribute("s", "b", ";"), "a=1;b=;c=1=2;a=3") is None
    assert one(spark, rf.attribute("s", "c", ";"), "a=1;b=;c=1=2;a=3") is None
    assert one(spark, rf.attribute_map("s", ";"), "a=1;b=;c=1=2;a=3") == {"a": "3"}
    assert one(spark, rf.set_attribute("s", "a", "9", sep=","), "a=1,b=2,a=3") == "a=9|b=2|a=3"


def test_array_stats(spark):
    df = spark.createDataFrame([([1, 2, 6],), ([],)], "a array<int>")
    rows = df.select(rf.array_mean("a"), rf.array_maximum("a"), rf.array_minimum("a")).collect()
    assert tuple(rows[0]) == (3.0, 6.0, 1.0)
    assert tuple(rows[1]) == (None, None, None)
    assert one(spark, rf.join_values("s"), ["a", None], "s array<string>") == "a,null"


def test_decode_never_fails(spark):
    # Made-up feed lines: short, non-numeric speed, empty.
    lines = spark.createDataFrame([("a\tb\tc",), ("d\tm\tc\tcar\tt\tfast\t1\t01",), ("",)], "value string")
    rows = decode_passages(lines).collect()
    assert rows[0]["car"] is None and rows[0]["n_fields"] == 3
    assert rows[1]["speed"] is None and rows[1]["area_id"] == "01"
    assert rows[2]["day"] == "" and rows[2]["n_fields"] == 1


def test_validation_order(spark):
    # A made-up passage line and plate.
    good = "2026-03-02\t0001\t00001\t京A00001\t2026-03-02 07:00:00\t40\t1\t01"
    cases = [good, good.replace("\t40\t", "\t300\t"), good.replace("07:00:00", "07:61:00"), "x\ty"]
    feed = spark.createDataFrame([(0, i, v) for i, v in enumerate(cases)], "topic_partition int, msg_offset long, value string")
    got = [r["reject_reason"] for r in validate_passages(feed).orderBy("msg_offset").collect()]
    assert got == [None, "speed", "time", "fields"]


def test_row_key_has_no_second_separator(spark):
    df = spark.createDataFrame([("03", "201901171635", "7")], "area_id string, time string, road_id string")
    assert df.select(row_key()).first()[0] == "03_2019011716357"


def _flow(spark, rows):
    return spark.createDataFrame(rows, FLOW_SCHEMA)


def test_top_roads_ties_break_by_road_string(spark):
    counts = {"1": 3, "2": 2, "10": 2, "9": 2}
    rows = [(None, None, None, None, None, 1, r, "00", "t") for r, n in counts.items() for _ in range(n)]
    top = flowops.area_top_roads(_flow(spark, rows), "t").orderBy(F.desc("flow_count"), "road_id").collect()
    assert [r["road_id"] for r in top] == ["1", "10", "2"]
    assert flowops.area_top_roads(_flow(spark, rows), "unknown").count() == 0


def test_speed_mean_truncates(spark):
    rows = [(None, None, None, None, None, s, "1", "00", "t") for s in (60, 61)]
    r = flowops.road_speed(_flow(spark, rows)).first()
    assert (r["sum_speed"], r["sum_num"], r["avg_speed"]) == (121, 2, 60)


def test_sliding_windows_edges(spark):
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    df = spark.createDataFrame([("1", 60, t0), ("1", 61, t0 + dt.timedelta(seconds=29))], "road_id string, speed int, ingest_ts timestamp")
    out = {r["window_end"]: r["sum_speed"] for r in road_state(df).collect()}
    assert len(out) == 59
    assert out[t0 + dt.timedelta(seconds=1)] == 60
    assert out[t0 + dt.timedelta(seconds=30)] == 121
    assert out[t0 + dt.timedelta(seconds=59)] == 61


def test_watchlist_semi_join(spark):
    # Made-up plates: one listed twice, a lower-case copy and a null.
    flow = _flow(spark, [(None, None, None, c, None, None, None, None, "t") for c in ["京A00001", "京A00001", "京a00001", None]])
    wl = spark.createDataFrame([("京A00001",), ("京A00001",), (None,)], "car string")
    assert match_watchlist(flow, wl).count() == 2


def test_upsert_and_versions(spark):
    cur = spark.createDataFrame([("a", 1), ("b", 1)], "row_key string, v int")
    new = spark.createDataFrame([("a", 2)], "row_key string, v int")
    assert sorted(map(tuple, upsert_keyed(cur, new).collect())) == [("a", 2), ("b", 1)]
    rows = [("r1", i) for i in range(1, 62)] + [("r2", 0)]
    kept = keep_versions(spark.createDataFrame(rows, "road_id string, written_at int"), n=60)
    assert sorted(r["written_at"] for r in kept.where("road_id = 'r1'").collect()) == list(range(2, 62))
    assert kept.where("road_id = 'r2'").count() == 1


def test_settings_reshaping(spark):
    df = spark.createDataFrame([("0001", ",,a,b,,a,,", "limit=60|dir=W|limit=80|x|lane=")], "monitor_id string, camera_list string, settings string")
    e = extract_attributes(df).first()
    assert (e["limit"], e["dir"], e["lane"], e["attrs"]) == ("60", "W", None, {"limit": "80", "dir": "W"})
    assert update_attribute(df, "limit", "90").first()["new_settings"] == "limit=90|dir=W|limit=80|x|lane="
    r = reshape_lists(df, "b").first()
    assert (r["trimmed"], r["cameras"], r["distinct_ids"], r["has_camera"], r["packed"]) == (
        ",a,b,,a,", ["", "", "a", "b", "", "a"], ["a", "b"], True, "a,b")


def test_a_minute_whose_rows_lack_ids_loses_its_stored_roads(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    stored = spark.read.parquet(f"{folder}/road_rank_store.parquet")
    minute = stored.agg(F.min("time")).first()[0]
    flow = spark.read.parquet(f"{folder}/car_flow.parquet").where(F.col("time") == minute)
    flow.withColumn("road_id", F.lit(None).cast("string")).write.parquet(str(tmp_path / "car_flow.parquet"))
    stored.write.parquet(str(tmp_path / "road_rank_store.parquet"))
    left = tables.area_top_roads_job(spark, str(tmp_path), minute)
    assert left.count() == stored.where(F.col("time") != minute).count() < stored.count()
    assert tables.area_top_roads_job(spark, str(tmp_path), "209901010000").count() == stored.count()
