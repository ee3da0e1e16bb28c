"""Landing: raw feed lines into staging folders named by arrival time.

A file sink with a checkpoint is exactly-once: after a stop, the query
resumes from its committed offsets and the sink's commit log hides files of
unfinished batches, so no line is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.times import minute_key, second_key
from roadpulse.operators.records import filter_valid, decode_passages
from roadpulse.sources.feed import each_message_once
from roadpulse.streaming.runner import with_trigger

GRAINS = {"second": second_key, "minute": minute_key}


def staged_lines(feed: DataFrame, grain: str = "second", tasks: int = 1) -> DataFrame:
    """(time, line) per message: the arrival time label and the raw line.

    Nothing is decoded, trimmed or filtered: the validity filter is the
    pass-through one (no rules), so every line lands.  The lines of one label
    come together in ``tasks`` tasks.
    """
    decoded = decode_passages(each_message_once(feed), keep=("ingest_ts",))
    kept, _ = filter_valid(decoded, rules=())
    lines = kept.select(GRAINS[grain]("ingest_ts").alias("time"), F.col("raw").alias("line"))
    return lines.repartition("time", F.pmod(F.xxhash64("line"), F.lit(tasks)))


def land_stream(feed: DataFrame, root: str, checkpoint: str, grain: str = "second", every: str | None = None, tasks: int = 1) -> StreamingQuery:
    """Write raw lines under ``time=<arrival label>`` folders as text.

    ``tasks`` share each folder's lines: every folder gets up to so many files
    per batch, and a busy second as many writers.  A feed with more lines in a
    second than one task can write needs more than one.
    """
    writer = (
        staged_lines(feed, grain, tasks)
        .writeStream.format("text")
        .option("lineSep", "\n")
        .partitionBy("time")
        .option("checkpointLocation", checkpoint)
        .option("path", root)
        .outputMode("append")
    )
    return with_trigger(writer, every).start()


def resume_landing(feed: DataFrame, root: str, checkpoint: str, grain: str = "second", every: str | None = None, tasks: int = 1) -> StreamingQuery:
    """Restart landing from its checkpoint; identical to :func:`land_stream`,
    which is what makes a restart lossless and duplicate-free."""
    return land_stream(feed, root, checkpoint, grain, every, tasks)
