"""Short-term flow forecast per road.

Roads fill and empty together, and a single road's recent minutes are few.  So
the flow of all roads is carried on from its last half hours, with a damped
trend, and each road gets its usual share of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.times import minute_key, parse_minute_key

# Minutes over which the present level is taken; the trend is its change since the same time before.
RECENT = 30
# How much of the trend goes on.
DAMPING = 0.8


def forecast_flow(flow: DataFrame, horizon: int = 60) -> DataFrame:
    """One row per road and minute of the ``horizon`` after the table's last minute; every road has all of them."""
    timed = flow.where(F.col("road_id").isNotNull()).withColumn("t", F.unix_seconds(parse_minute_key("time")) / 60).where(F.col("t").isNotNull())
    first, last, total = timed.agg(F.min("t"), F.max("t"), F.count(F.lit(1))).first()
    last = last or 0
    ago = F.lit(last) - F.col("t")
    now, before = timed.where(ago < 2 * RECENT).agg(F.count_if(ago < RECENT), F.count_if(ago >= RECENT)).first()
    level = now / RECENT if total else 0.0
    # A table shorter than both half hours has no trend.
    change = (now - before) / RECENT**2 * DAMPING if total and last - first + 1 >= 2 * RECENT else 0.0
    share = timed.groupBy("road_id").agg((F.count(F.lit(1)) / F.lit(total)).alias("share"))
    ahead = share.select("road_id", "share", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    expected = F.greatest(F.lit(level) + F.lit(change) * (RECENT / 2 + F.col("step")), F.lit(0.0))
    return ahead.select(
        "road_id", minute_key(F.timestamp_seconds((F.lit(last) + F.col("step")) * 60)).alias("minute"), "step", (F.col("share") * expected).alias("predicted_flow")
    )
