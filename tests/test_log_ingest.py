"""Log lines become feed messages that keep every line, repeated ones too, across restarts.

The log lines are made up for the test.
"""

from pyspark.sql import functions as F

from roadpulse.schema import FEED_SCHEMA
from roadpulse.sources.feed import dedup_messages, each_message_once, read_feed_stream
from roadpulse.streaming.logs import ingest_logs, log_lines
from roadpulse.streaming.runner import drain


def test_log_lines_survive_a_restart_and_the_feed_s_own_dedup(spark, tmp_path):
    logs, feed = tmp_path / "logs", str(tmp_path / "feed")
    logs.mkdir()
    files = {"a.log": "one\n\none\r\n", "b.log": "", "c.log": "one\nno break at the end", "d.log": "\n"}
    for names in (["a.log", "b.log"], ["c.log", "d.log"]):
        for name in names:
            (logs / name).write_bytes(files[name].encode())
        drain(ingest_logs(spark, str(logs), feed, str(tmp_path / "checkpoint")))
    want = sorted(["one", "", "one\r", "one", "no break at the end", ""])
    stored = spark.read.parquet(feed)
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in FEED_SCHEMA]
    assert sorted(r["value"] for r in dedup_messages(stored).collect()) == want
    query = each_message_once(read_feed_stream(spark, feed)).writeStream.format("parquet").option("path", str(tmp_path / "again"))
    drain(query.option("checkpointLocation", str(tmp_path / "again-checkpoint")).trigger(availableNow=True).start())
    assert sorted(r["value"] for r in spark.read.parquet(str(tmp_path / "again")).collect()) == want


def test_a_large_log_file_is_read_in_parts(spark, tmp_path):
    logs, feed = tmp_path / "logs", str(tmp_path / "feed")
    logs.mkdir()
    lines = [f"line {i}" if i % 7 else "" for i in range(20_000)]
    (logs / "a.log").write_text("\n".join(lines) + "\n")
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in zip(names, ("10000", "300")):
            spark.conf.set(name, value)
        writer = log_lines(spark, str(logs)).withColumn("part", F.spark_partition_id()).writeStream.format("parquet")
        drain(writer.option("path", feed).option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    stored = sorted(spark.read.parquet(feed).select("msg_offset", "value", "part").collect())
    assert [r["value"] for r in stored] == lines
    assert len({r["msg_offset"] for r in stored}) == len(lines)
    assert len({r["part"] for r in stored}) > 1
