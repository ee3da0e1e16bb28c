"""Vehicle trips: runs of sightings without a long gap.

A plate's sightings are first summed up by pieces of time as long as the
longest gap.  All sightings in one piece belong together, so its first and last
one say all that is needed, and no task ever sorts or holds a whole plate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def vehicle_trips(sightings: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Trips (car, first_s, from_area, last_s, to_area) with gaps of at most ``gap_s`` seconds.

    ``sightings``: (car, area_id, second) without nulls; repeated rows change
    nothing.  Of several areas at the first second the least counts, at the
    last one the greatest.  A single moment is no trip.
    """
    seen = F.struct("second", "area_id")
    pieces = sightings.groupBy("car", F.floor(F.col("second") / gap_s).alias("piece")).agg(F.min(seen).alias("first"), F.max(seen).alias("last"))
    in_order = W.partitionBy("car").orderBy("piece")
    begins = F.coalesce(F.col("first.second") - F.lag("last.second").over(in_order) > gap_s, F.lit(True)).cast("int")
    trips = pieces.withColumn("begins", begins).withColumn("trip", F.sum("begins").over(in_order))
    trips = trips.groupBy("car", "trip").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first.second < last.second")
    return trips.select(
        "car", F.col("first.second").alias("first_s"), F.col("first.area_id").alias("from_area"),
        F.col("last.second").alias("last_s"), F.col("last.area_id").alias("to_area"),
    )
