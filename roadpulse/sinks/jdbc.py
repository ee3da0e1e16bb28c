"""Relational database tables over JDBC: load the watchlist, append alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.schema import ALERT_FIELDS


def read_jdbc(spark: SparkSession, url: str, table: str, where: str | None = None, columns=("car",), properties: dict | None = None) -> DataFrame:
    """Load a table and project ``columns``; ``where`` is pushed to the
    database as part of the query."""
    reader = spark.read.format("jdbc").option("url", url)
    if where:
        # The database evaluates the condition; only matching rows travel.
        reader = reader.option("query", f"SELECT * FROM {table} WHERE {where}")
    else:
        reader = reader.option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*columns)


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict | None = None) -> None:
    """Append alert rows as eight text columns, matched by name.  A write
    error raises, failing the batch instead of dropping rows."""
    writer = (
        df.select(*[df[c].cast("string").alias(c) for c in ALERT_FIELDS])
        .write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
