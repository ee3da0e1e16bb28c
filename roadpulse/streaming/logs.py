"""Camera log files into the message feed.

The file source picks up each new (rotated, complete) log file once and
records it in the checkpoint, so a restart neither skips nor repeats a
file.  Each line becomes one message, byte for byte, with an identity of its
own: the file is its topic, and offsets grow from line to line in it.  Jobs that
read the feed can so tell a line that repeats from one that is delivered twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.streaming.runner import with_trigger


def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An offset for each line (topic, start, value), where ``start`` is the first byte of the line's part of the file.

    A part's lines arrive together and in order.  It holds those that begin
    after its first byte, or at it if that is the file's, so counting on from
    ``start`` never reaches the offsets of the next part.
    """
    last, done = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        topic, start = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
        names, file = topic.dictionary, topic.indices.to_numpy()
        begins = np.flatnonzero(np.concatenate([[True], (file[1:] != file[:-1]) | (start[1:] != start[:-1])]))
        sizes = np.diff(begins, append=len(start))
        place = np.arange(len(start)) - np.repeat(begins, sizes)
        if (names[file[0]].as_py(), start[0]) == last:
            place[: sizes[0]] += done
        last, done = (names[file[-1]].as_py(), start[-1]), int(place[-1]) + 1
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(start + (start > 0) + place), batch.column(2)], ["topic", "msg_offset", "value"])


def log_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of feed messages, one for each line of each file in ``folder``.

    Several tasks may read a file, each line by line, so files can have any
    size.  A byte order mark at the start of a file is not part of its first line.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder).select(F.col("_metadata.file_path").alias("topic"), F.col("_metadata.file_block_start").alias("start"), "value")
    return lines.mapInArrow(number_lines, "topic string, msg_offset bigint, value string").select(
        "msg_offset",
        F.lit(0).alias("topic_partition"),
        "topic",
        F.lit(None).cast("string").alias("msg_key"),
        "value",
        F.current_timestamp().alias("ingest_ts"),
    )


def ingest_logs(spark: SparkSession, folder: str, sink_path: str, checkpoint: str, every: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish every log line to the feed, here a Parquet folder; with the
    Kafka connector, ``writeStream.format("kafka")`` takes the same rows."""
    writer = (
        log_lines(spark, folder, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, every).start()
