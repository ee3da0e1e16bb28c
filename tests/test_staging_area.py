"""Clearing staging: only minutes that the fact table has in full go, and landing can go on."""

import datetime as dt

from roadpulse.schema import FEED_SCHEMA
from roadpulse.sinks.staging_area import StagingArea
from roadpulse.sources.feed import read_feed_stream

DAY = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)


def add_messages(spark, folder, first, seconds):
    rows = [(first + i, 0, "t", None, f"line {first + i}", DAY + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(folder)


def test_only_full_minutes_are_cleared(spark, tmp_path):
    feed, area = str(tmp_path / "feed"), StagingArea(spark)
    add_messages(spark, feed, 0, [1, 1, 59, 60, 70, 130])
    area.land(read_feed_stream(spark, feed))
    table = spark.createDataFrame([("202603020800",)] * 3 + [("202603020801",)], "time string")
    report = lambda: sorted(map(tuple, area.clear_compacted(table).collect()))
    left = lambda: sorted(r["line"] for r in area.lines().collect())
    kept = [("202603020801", 2, 1, False), ("202603020802", 1, 0, False)]
    assert report() == [("202603020800", 3, 3, True), *kept]
    assert left() == ["line 3", "line 4", "line 5"]
    assert report() == kept and left() == ["line 3", "line 4", "line 5"]
    add_messages(spark, feed, 6, [2, 200])
    area.land(read_feed_stream(spark, feed))
    assert left() == ["line 3", "line 4", "line 5", "line 6", "line 7"]
    assert report()[0] == ("202603020800", 1, 3, False)
    assert table.count() == 4 and left() == ["line 3", "line 4", "line 5", "line 6", "line 7"]
