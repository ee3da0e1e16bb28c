"""Watchlist alerts on a live feed.

The list is loaded again for every micro-batch (a file- or JDBC-backed
DataFrame built once would keep its first listing), so list edits take
effect from the next batch and never change earlier alerts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.records import passage_fields
from roadpulse.operators.watchlist import alerts_as_edited, match_watchlist
from roadpulse.schema import ALERT_FIELDS


def alert_fields(feed: DataFrame, keep=()) -> DataFrame:
    """The eight fields of each message as text (``date`` first), as written."""
    return feed.select(*passage_fields("value", date_name="date", typed_speed=False), *keep)


def watchlist_alerts(load_watchlist: Callable[[], DataFrame], write: Callable[[DataFrame, int], None]):
    """``foreachBatch`` function: reload the list, semi-join, write alerts."""

    def run(batch: DataFrame, batch_id: int) -> None:
        alerts = match_watchlist(alert_fields(batch), load_watchlist())
        write(alerts.select(*ALERT_FIELDS), batch_id)

    return run


def edited_watchlist_alerts(load_edits: Callable[[], DataFrame], write: Callable[[DataFrame, int], None]):
    """``foreachBatch`` function: alerts on plates listed at each message's
    arrival, from the edit history as loaded for this batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        msgs = alert_fields(batch, keep=("ingest_ts",))
        alerts = alerts_as_edited(msgs, load_edits(), plate_col="car", time_col="ingest_ts")
        write(alerts.select(*ALERT_FIELDS, "ingest_ts"), batch_id)

    return run


def hit_partial(load_watchlist: Callable[[], DataFrame]):
    """Per-batch partial of running hit counts per listed plate."""

    def partial(batch: DataFrame) -> DataFrame:
        msgs = alert_fields(batch, keep=("ingest_ts",))
        return match_watchlist(msgs, load_watchlist()).groupBy("car").agg(
            F.count(F.lit(1)).alias("hits"), F.max("ingest_ts").alias("last_seen")
        )

    return partial


def batch_files(root: str) -> Callable[[DataFrame, int], None]:
    """Write each batch's rows under ``batch=<id>``; a replay overwrites."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return write
