"""Readers for the stored tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.schema import FLOW_COLUMNS, FLOW_SCHEMA, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def stream_path(path: str) -> str:
    """A path the streaming file source accepts.

    The streaming source lists a folder or a glob; a single file is turned
    into a glob that matches exactly that file.
    """
    if path.startswith("/") and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_flow_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of the minute-partitioned fact table.

    ``fmt="parquet"`` reads a Parquet table or folder (``time`` as a string
    partition column).  ``fmt="text"`` reads the interchange form: one
    tab-separated line per row in ``time=yyyyMMddHHmm`` folders, no header,
    quoting or escaping, null written as ``\\N``.  An empty field stays an
    empty string.
    """
    if fmt == "parquet":
        return spark.read.schema(FLOW_SCHEMA).parquet(path).select(*FLOW_COLUMNS)
    if fmt == "text":
        raw = (
            spark.read.schema(T.StructType([T.StructField("value", T.StringType()), T.StructField("time", T.StringType())]))
            .option("lineSep", "\n")
            .text(path)
        )
        parts = F.split(F.col("value"), "\t", -1)

        def field(i: int):
            v = F.get(parts, i)
            return F.when(v != F.lit("\\N"), v)

        cols = [field(i).alias(name) for i, name in enumerate(FLOW_COLUMNS[:-1])]
        cols[5] = field(5).try_cast("int").alias("speed")
        return raw.select(*cols, F.col("time"))
    raise ValueError(f"unknown fact-table format {fmt!r}")


def flow_table_to_text(df: DataFrame) -> DataFrame:
    """Encode fact-table rows as tab-separated lines, null as ``\\N``."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in FLOW_COLUMNS[:-1]]
    return df.select(F.concat_ws("\t", *fields).alias("value"), F.col("time"))
