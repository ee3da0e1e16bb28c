"""Readers: feed topics and files, the fact table, staging, JDBC tables."""

from roadpulse.sources.feed import (
    dedup_messages,
    dedup_messages_stream,
    kafka_options,
    kafka_to_feed,
    read_feed,
    read_feed_stream,
    read_topic,
)
from roadpulse.sources.staging import read_staged_minute, read_staging
from roadpulse.sources.tables import flow_table_to_text, read_flow_table, read_table, stream_path, table_path

__all__ = [
    "dedup_messages",
    "dedup_messages_stream",
    "flow_table_to_text",
    "kafka_options",
    "kafka_to_feed",
    "read_feed",
    "read_feed_stream",
    "read_flow_table",
    "read_staged_minute",
    "read_staging",
    "read_table",
    "read_topic",
    "stream_path",
    "table_path",
]
