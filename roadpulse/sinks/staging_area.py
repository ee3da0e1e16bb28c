"""A staging area that one process fills, compacts from and clears again.

Staging would grow for ever if nothing cleared it.  A minute's folders may go
once the fact table has every line in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import delete_folder, run_dir
from roadpulse.sources.staging import read_staging
from roadpulse.streaming.landing import land_stream
from roadpulse.streaming.runner import drain


class StagingArea:
    """Staging folders under a new root of their own, which nobody else writes to."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._run = run_dir(spark, "staging")
        self.root = f"{self._run}/lines"

    def land(self, feed: DataFrame) -> None:
        """Land what a feed stream has to offer; called again, go on where that ended."""
        drain(land_stream(feed, self.root, f"{self._run}/checkpoint"))

    def lines(self) -> DataFrame:
        """All staged lines (line, time) that were not cleared."""
        # The sink's commit log goes on listing the files that were cleared.
        return read_staging(self.spark, self.root, skip_missing=True)

    def clear_compacted(self, flow: DataFrame) -> DataFrame:
        """Delete the folders of all minutes whose lines are in the fact table ``flow``.

        Returns each staged minute with its lines, the rows of its partition and
        whether it was cleared, which takes equal numbers: (minute, staged_lines,
        table_rows, cleared).  Lines that land in a cleared minute later stay
        until they are in the table too.
        """
        folders = self.lines().groupBy("time").count()
        staged = folders.groupBy(F.substring("time", 1, 12).alias("minute")).agg(F.sum("count").alias("staged_lines"), F.collect_list("time").alias("folders"))
        stored = flow.groupBy(F.col("time").alias("minute")).agg(F.count(F.lit(1)).alias("table_rows"))
        report = staged.join(stored, "minute", "left").withColumn("table_rows", F.coalesce("table_rows", F.lit(0)))
        report = report.withColumn("cleared", F.col("table_rows") == F.col("staged_lines")).checkpoint()
        for row in report.where("cleared").select(F.explode("folders").alias("time")).toLocalIterator():
            delete_folder(self.spark, f"{self.root}/time={row['time']}")
        return report.select("minute", "staged_lines", "table_rows", "cleared")
