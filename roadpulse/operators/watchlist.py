"""Watchlist matching and the list's edit history.

Plates compare exactly: case, spaces and Unicode form all matter, and a
null plate never matches.  Matching is a left-semi join, so a plate listed
twice never repeats a passage.  The list side is joined by hash; Spark's
adaptive planner broadcasts it when its measured size is small and keeps a
shuffle join otherwise, with skewed plates split by the skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def listed_plates(watchlist: DataFrame, col: str = "car") -> DataFrame:
    """Distinct non-null plates of a watchlist table."""
    return watchlist.select(F.col(col).alias("car")).where(F.col("car").isNotNull()).distinct()


def match_watchlist(flow: DataFrame, watchlist: DataFrame, car_col: str = "car") -> DataFrame:
    """Every passage whose plate is listed; all passage columns unchanged."""
    plates = listed_plates(watchlist)
    cond = flow[car_col] == plates["car"]
    return flow.join(plates, cond, "left_semi")


def normalized_edits(edits: DataFrame) -> DataFrame:
    """Edits with a null plate dropped and ``action`` trimmed and lower-cased."""
    return edits.where(F.col("car").isNotNull()).select(
        "edit_id", "car", F.lower(F.trim(F.col("action"))).alias("action"), "edit_ts"
    )


def listing_intervals(edits: DataFrame) -> DataFrame:
    """Per plate, the half-open intervals ``[valid_from, valid_to)`` during
    which it is listed.

    Edits are ordered by ``(edit_ts, edit_id)``; at one instant the larger
    edit id decides.  An interval opens at the first add after a remove (or
    the first add) and closes at the next remove; ``valid_to`` is null while
    still open.  Work is per plate over the (much smaller) edit table.
    """
    e = normalized_edits(edits).where(F.col("action").isin("add", "remove"))
    # The edit in force at an instant is the last one with that edit_ts.
    last_at = Window.partitionBy("car", "edit_ts").orderBy(F.col("edit_id").desc())
    e = e.withColumn("_r", F.row_number().over(last_at)).where(F.col("_r") == 1).drop("_r")
    seq = Window.partitionBy("car").orderBy("edit_ts", "edit_id")
    e = e.withColumn("_prev", F.lag("action").over(seq))
    # Keep only state changes: an add after no add, a remove after an add.
    changes = e.where(
        ((F.col("action") == "add") & (F.col("_prev").isNull() | (F.col("_prev") == "remove")))
        | ((F.col("action") == "remove") & (F.col("_prev") == "add"))
    )
    # ``_prev`` above is the previous edit, not the previous state change;
    # re-derive the next change so an interval ends at the next remove.
    nxt = Window.partitionBy("car").orderBy("edit_ts", "edit_id")
    changes = changes.withColumn("_next_ts", F.lead("edit_ts").over(nxt))
    return changes.where(F.col("action") == "add").select(
        "car",
        F.col("edit_ts").alias("valid_from"),
        F.col("_next_ts").alias("valid_to"),
        "edit_id",
    )


def watchlist_as_of(edits: DataFrame, as_of=None) -> DataFrame:
    """The list at instant ``as_of`` (default: the last edit), with the edit
    id of the deciding add and the start of the current listing."""
    e = normalized_edits(edits)
    if as_of is None:
        # One scalar (the last edit time) comes back to the driver.
        as_of = e.agg(F.max("edit_ts")).first()[0]
    if as_of is None:
        return e.select("car", F.col("edit_ts").alias("listed_since"), "edit_id").limit(0)
    e = e.where(F.col("edit_ts") <= F.lit(as_of).cast("timestamp"))
    seq = Window.partitionBy("car").orderBy("edit_ts", "edit_id")
    e = (
        e.withColumn("_last_remove", F.max(F.when(F.col("action") == "remove", F.struct("edit_ts", "edit_id"))).over(
            seq.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    latest = e.groupBy("car").agg(F.max_by(F.struct("action", "edit_id"), F.struct("edit_ts", "edit_id")).alias("d"))
    adds_after = (
        e.where(
            (F.col("action") == "add")
            & (F.col("_last_remove").isNull() | (F.struct("edit_ts", "edit_id") > F.col("_last_remove")))
        )
        .groupBy("car")
        .agg(F.min("edit_ts").alias("listed_since"))
    )
    return (
        latest.where(F.col("d.action") == "add")
        .join(adds_after, "car", "left")
        .select("car", "listed_since", F.col("d.edit_id").alias("edit_id"))
    )


def alerts_as_edited(messages: DataFrame, edits: DataFrame, plate_col: str = "car", time_col: str = "ingest_ts") -> DataFrame:
    """Messages whose plate is listed at their own arrival time.

    A range join of messages to listing intervals on the plate: the equi
    part (plate) drives a hash or sort-merge join, the interval test is a
    filter on the matched pairs.  Each message matches at most one interval,
    because a plate's intervals do not overlap.
    """
    iv = listing_intervals(edits)
    m = messages.alias("m")
    i = iv.alias("i")
    cond = (
        (F.col(f"m.{plate_col}") == F.col("i.car"))
        & (F.col(f"m.{time_col}") >= F.col("i.valid_from"))
        & (F.col("i.valid_to").isNull() | (F.col(f"m.{time_col}") < F.col("i.valid_to")))
    )
    return m.join(i, cond, "left_semi")


def watchlist_reconcile(watchlist: DataFrame, edits: DataFrame) -> DataFrame:
    """Plates on which the list table and the replayed edit history disagree."""
    table = listed_plates(watchlist).withColumn("in_table", F.lit(True))
    history = watchlist_as_of(edits).select("car").distinct().withColumn("in_history", F.lit(True))
    both = table.join(history, "car", "full_outer")
    return both.select(
        "car",
        F.coalesce("in_table", F.lit(False)).alias("in_table"),
        F.coalesce("in_history", F.lit(False)).alias("in_history"),
    ).where(F.col("in_table") != F.col("in_history"))


# Full-width characters and the ASCII ones that they stand for.
_FULL_WIDTH = "".join(chr(0xFF01 + i) for i in range(94))
_ASCII = "".join(chr(0x21 + i) for i in range(94))
_SMALL, _CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded_plate(c) -> Column:
    """A plate without differences of typing: full width, edge spaces and small letters."""
    return F.translate(F.btrim(F.translate(c, _FULL_WIDTH, _ASCII), F.lit(" 　")), _SMALL, _CAPITAL)


def _but_one(plate: str) -> Column:
    """A row for each place of a plate: the place and the text without that character."""
    rest = lambda i: F.concat(F.substring(plate, F.lit(1), i - 1), F.substring(plate, i + 1, F.length(plate)))
    return F.explode(F.transform(F.sequence(F.lit(1), F.length(plate)), lambda i: F.struct(i.alias("place"), rest(i).alias("rest"))))


def near_misses(flow: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Passing plates that are not listed but look like a listed one: (car, listed_car, differences, passages).

    Folded plates of equal length that differ in at most one character agree
    once that character is left out, so plates meet only under such keys and
    every pair that meets is a result.  Each distinct plate is looked at once.
    """
    listed = watchlist.select(folded_plate("car").alias("listed_car")).where("listed_car != ''").distinct()
    cars = flow.where(F.col("car").isNotNull()).groupBy("car").agg(F.count(F.lit(1)).alias("passages"))
    cars = cars.join(listed_plates(watchlist), "car", "left_anti").withColumn("folded", folded_plate("car")).where("folded != ''")
    met = cars.select("*", _but_one("folded").alias("key")).join(listed.select("*", _but_one("listed_car").alias("key")), "key")
    same = F.col("folded") == F.col("listed_car")
    # Equal plates meet at every place; the first one counts.
    once = met.where(~same | (F.col("key.place") == 1))
    return once.select("car", "listed_car", F.when(same, 0).otherwise(1).alias("differences"), "passages")


def last_sightings(edits: DataFrame, sightings: DataFrame, place: list[str]) -> DataFrame:
    """Each addition to the list with where the plate had last been seen by then: (edit_id, car, edit_ts, seen_at, *place).

    ``sightings``: (car, seen_at, *place).  Of several sightings at one moment
    the greatest place counts.  Every sighting belongs to the first addition of
    its plate that follows it, so a plate's rows are summed up where they are,
    and only one sighting per addition is put in order of time.
    """
    added = normalized_edits(edits).where("action = 'add' AND car != ''").drop("action")
    moments = added.groupBy("car").agg(F.collect_set("edit_ts").alias("moments"))
    known = sightings.dropna(subset=["seen_at"]).join(moments, "car")
    following = F.array_min(F.filter("moments", lambda m: m >= F.col("seen_at"))).alias("edit_ts")
    latest = known.select("car", following, F.struct("seen_at", *place).alias("seen")).where("edit_ts IS NOT NULL").groupBy("car", "edit_ts").agg(F.max("seen").alias("seen"))
    so_far = Window.partitionBy("car").orderBy("edit_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = added.join(latest, ["car", "edit_ts"], "left").withColumn("seen", F.max("seen").over(so_far))
    return found.select("edit_id", "car", "edit_ts", "seen.*")
