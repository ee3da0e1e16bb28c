"""Road state on a live feed, kept as versions.

Each micro-batch turns its passages into one-second speed panes per road and
stores them by hour (``panes/batch=<id>/hour=<n>``).  The windows that the
batch can affect are computed again from the panes around it, which are all
in the last hours, and appended as new versions (``windows/batch=<id>``); no
other road or window is written.

The table of the latest ``n`` writes per road is a snapshot (``store/v=<id>``)
and the versions appended since.  Every so many batches they are put together
as the next snapshot and the one before it is deleted, so the table does not
grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.operators.records import decode_passages
from roadpulse.operators.road_state import speed_panes, windows_from_panes
from roadpulse.schema import ROAD_STATE_SCHEMA
from roadpulse.session import delete_folder
from roadpulse.sinks.keyed import keep_versions, upsert_keyed
from roadpulse.streaming.partials import read_partials

PANE_SCHEMA = T.StructType(
    [
        T.StructField("road_id", T.StringType()),
        T.StructField("pane", T.LongType()),
        T.StructField("sum_speed", T.LongType()),
        T.StructField("sum_num", T.LongType()),
    ]
)
STATE_COLUMNS = [f.name for f in ROAD_STATE_SCHEMA.fields]


def write_panes(panes: DataFrame, path: str) -> None:
    panes.withColumn("hour", F.expr("pane div 3600")).write.mode("overwrite").partitionBy("hour").parquet(path)


def read_panes(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Stored panes, of all time or from second ``first`` to ``last``."""
    panes = spark.read.schema(T.StructType([*PANE_SCHEMA.fields, T.StructField("hour", T.LongType())])).parquet(path)
    if first is not None:
        panes = panes.where(F.col("hour").between(first // 3600, last // 3600) & F.col("pane").between(first, last))
    return panes.select(*PANE_SCHEMA.names)


def read_windows(spark: SparkSession, root: str) -> DataFrame:
    """All versions appended so far, with the batch that wrote them."""
    return read_partials(spark, f"{root}/windows", T.StructType([*ROAD_STATE_SCHEMA.fields, T.StructField("batch", T.LongType())]))


def store_after(spark: SparkSession, root: str, batches: int | None = None, keep: int = 60) -> tuple[int, DataFrame]:
    """The latest ``keep`` writes per road after so many batches, or all, and the snapshot that they rest on."""
    snapshots, windows = spark.read.parquet(f"{root}/store"), read_windows(spark, root)
    if batches is not None:
        snapshots, windows = snapshots.where(F.col("v") < batches), windows.where(F.col("batch") < batches)
    v = snapshots.agg(F.max("v")).first()[0]
    writes = latest_windows(windows.where(F.col("batch") >= v))
    store = upsert_keyed(snapshots.where(F.col("v") == v).select(*STATE_COLUMNS), writes, ("road_id", "window_end"))
    return v, keep_versions(store, ("road_id",), ("written_at", "window_end"), keep)


def init_store(stored: DataFrame, root: str) -> None:
    """Snapshot ``v=0``: the versions stored before the stream first starts."""
    stored.select(*STATE_COLUMNS).write.mode("ignore").parquet(f"{root}/store/v=0")


def latest_windows(windows: DataFrame) -> DataFrame:
    """The last version of each road and window end."""
    last = windows.groupBy("road_id", "window_end").agg(F.max_by(F.struct(*STATE_COLUMNS[2:]), "batch").alias("w"))
    return last.select("road_id", "window_end", "w.*").select(*STATE_COLUMNS)


def road_state_batch(root: str, size_s: int = 30, keep: int = 60, snapshot_every: int = 100):
    """The ``foreachBatch`` function of the road-state stream."""
    made: list[int] = []  # snapshots of this run

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, panes = batch.sparkSession, f"{root}/panes"
        write_panes(speed_panes(decode_passages(batch, keep=("ingest_ts",)), "ingest_ts"), f"{panes}/batch={batch_id}")
        mine = read_panes(spark, f"{panes}/batch={batch_id}")
        lo, hi = mine.agg(F.min("pane"), F.max("pane")).first()
        if lo is not None:
            around = windows_from_panes(read_panes(spark, panes, lo - size_s + 1, hi + size_s - 1), size_s)
            ends = mine.select("road_id", F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + size_s)).alias("end_s")).distinct()
            ends = ends.select("road_id", F.timestamp_seconds("end_s").alias("window_end"))
            versions = around.join(ends, ["road_id", "window_end"], "left_semi").withColumn("written_at", F.current_timestamp())
            versions.select(*STATE_COLUMNS).write.mode("overwrite").parquet(f"{root}/windows/batch={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            before, store = store_after(spark, root, batch_id + 1, keep)
            store.write.mode("overwrite").parquet(f"{root}/store/v={batch_id + 1}")
            if before in made:
                delete_folder(spark, f"{root}/store/v={before}")
            made.append(batch_id + 1)

    return run
