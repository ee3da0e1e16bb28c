"""The message feed: Kafka topics in production, Parquet or files in tests.

Every reader yields the feed columns ``msg_offset, topic_partition, topic,
msg_key, value, ingest_ts``, where ``ingest_ts`` is the broker arrival time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpulse.schema import FEED_SCHEMA
from roadpulse.sources.tables import stream_path

# Neighbouring offsets of a topic partition that one task looks after.
OFFSETS_TOGETHER = 100_000


def kafka_options(servers: str, topics: str, starting_offsets: str = "latest", **extra: str) -> dict[str, str]:
    """Options for the Kafka source: comma-separated servers and topics."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    opts.update(extra)
    return opts


def kafka_to_feed(messages: DataFrame) -> DataFrame:
    """Project Kafka-shaped rows (binary key and value) to the feed columns."""
    return messages.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("topic"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ingest_ts"),
    )


def read_topic(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "latest", **extra: str) -> DataFrame:
    """Stream message values from comma-separated Kafka topics.

    Needs the Kafka connector on the classpath.  The message key is kept as
    ``msg_key`` but no job uses it.
    """
    stream = spark.readStream.format("kafka").options(**kafka_options(servers, topics, starting_offsets, **extra)).load()
    return kafka_to_feed(stream)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of feed messages stored as Parquet."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed messages stored as Parquet files as they appear in ``path``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def dedup_messages(feed: DataFrame) -> DataFrame:
    """One row per message identity; redelivered copies are dropped.

    Copies agree in every column, so which copy survives does not matter.
    A retried send under a new offset is a different message and stays.
    """
    return feed.dropDuplicates(["topic", "topic_partition", "msg_offset"])


def topic_messages(records: DataFrame, topics: str) -> DataFrame:
    """The feed of comma-separated topics, each message once.

    ``records`` is a stream shaped like the Kafka source's rows.  Names compare
    exactly and may repeat; every line is kept as it is.
    """
    names = sorted({*topics.split(",")})
    return each_message_once(kafka_to_feed(records.where(F.col("topic").isin(names))))


def covered(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which offsets lie in one of the sorted, half-open ranges."""
    at = np.searchsorted(starts, offsets, side="right") - 1
    return (at >= 0) & (offsets < np.append(ends, 0)[at])


def with_offsets(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges that also hold ``offsets``; those that touch are joined."""
    first, after = np.concatenate([starts, offsets]), np.concatenate([ends, offsets + 1])
    order = np.argsort(first, kind="stable")
    first, after = first[order], np.maximum.accumulate(after[order])
    apart = first[1:] > after[:-1]
    return first[np.append(True, apart)], after[np.append(apart, True)]


def each_message_once(feed: DataFrame) -> DataFrame:
    """Streaming form of :func:`dedup_messages` without a time limit.

    State holds the ranges of offsets that were read, so a copy is dropped and
    a message is kept however late it is read, in any order of partitions and
    across restarts.  A partition read without gaps needs one range for every
    ``OFFSETS_TOGETHER`` of its offsets.
    """

    def unread(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, dtype=np.int64) for x in (state.get if state.exists else ([], [])))
        for rows in batches:
            rows = rows.drop_duplicates("msg_offset")
            offsets = rows["msg_offset"].to_numpy()
            new = ~covered(offsets, starts, ends)
            if new.any():
                starts, ends = with_offsets(offsets[new], starts, ends)
                yield rows[FEED_SCHEMA.names][new]
        state.update((starts.tolist(), ends.tolist()))

    keyed = feed.withColumn("_part", F.expr(f"msg_offset div {OFFSETS_TOGETHER}"))
    return keyed.groupBy("topic", "topic_partition", "_part").applyInPandasWithState(
        unread, FEED_SCHEMA, "starts array<bigint>, ends array<bigint>", "append", GroupStateTimeout.NoTimeout
    )


def dedup_messages_stream(feed: DataFrame, horizon: str = "10 minutes") -> DataFrame:
    """Streaming form of :func:`dedup_messages`.

    State is bounded by a watermark on ``ingest_ts``: copies arriving within
    ``horizon`` of the first one are dropped, older state is evicted.
    """
    return feed.withWatermark("ingest_ts", horizon).dropDuplicatesWithinWatermark(
        ["topic", "topic_partition", "msg_offset"]
    )
