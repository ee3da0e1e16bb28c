"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.session import run_dir

# Rows of a table that goes to every executor; larger ones are joined by a shuffle.
MOST_BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as read back.

    Cuts lineage, so that later steps neither repeat expensive Python work nor
    depend on any single executor staying alive.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(stored: DataFrame, items: Column | None = None) -> DataFrame:
    """A stored table, marked for broadcast if it is small enough.

    ``items``: how many rows' worth a row holds, for tables with lists.
    """
    rows = stored.count() if items is None else stored.agg(F.sum(items)).first()[0] or 0
    return F.broadcast(stored) if rows <= MOST_BROADCAST_ROWS else stored
