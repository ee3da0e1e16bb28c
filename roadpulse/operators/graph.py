"""Graph analytics over the camera network seen through vehicle moves.

Both algorithms iterate DataFrame joins and aggregations over the edge
table; the only values brought to the driver per iteration are scalars
(a total and a convergence measure).  Lineage is cut with reliable
checkpoints every few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checkpointed(df: DataFrame, i: int, every: int) -> DataFrame:
    return df.checkpoint(eager=True) if i % every == 0 else df.cache()


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-5, max_iter: int = 200, checkpoint_every: int = 1, check_every: int = 5) -> DataFrame:
    """Stationary visit share of a damped random walk.

    ``edges``: (src, dst, weight).  Nodes are the endpoints of any edge;
    dangling nodes spread their rank evenly.  Iterates until the largest
    relative change of a node between iterations (checked every
    ``check_every`` iterations) falls below ``tol``; raises if ``max_iter``
    iterations do not get there.  Output (node, rank).
    """
    e = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_weight"))
    e = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")).cache()
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct().cache()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    rank = nodes.withColumn("rank", F.lit(1.0 / n))
    for i in range(1, max_iter + 1):
        contrib = (
            rank.join(e, rank["node"] == e["src"])
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        x = nodes.join(contrib, nodes["node"] == contrib["dst"], "left").select(
            "node", (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x")
        ).cache()
        # Dangling mass makes the ranks fall short of 1; it is spread evenly.
        short = 1.0 - (x.agg(F.sum("x")).first()[0] or 0.0)
        new = x.select("node", (F.col("x") + F.lit(short / n)).alias("rank"))
        new = _checkpointed(new, i, checkpoint_every)
        x.unpersist()
        if i % check_every == 0:
            change = (
                new.alias("a").join(rank.alias("b"), "node")
                .agg(F.max(F.abs(F.col("a.rank") - F.col("b.rank")) / F.col("a.rank")))
                .first()[0]
            )
            if change is not None and change < tol:
                return new
        rank = new
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} iterations")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Component of every node: the least node id reachable over ``links``.

    ``nodes``: (node), with all ends of links; ``links``: undirected (a, b).
    In each round every node joins the first of its neighbours, in an order by
    hash, and links are drawn anew between the joined nodes.  Those within one
    go, so dense groups shrink to a point at once and each round has less to
    move.  Ends when no link is left.  Output (node, component).
    """
    names = nodes.select("node", F.col("node").alias("at")).distinct()
    left = links.select("a", "b").where("a != b").distinct().checkpoint()
    joined = 0
    while not left.isEmpty():
        # The order stays for two rounds, so that all ends of a star meet in the second.
        place = lambda node: F.struct(F.xxhash64(node, F.lit(joined // 2)).alias("place"), F.col(node).alias("to"))
        ends = left.select(F.col("a").alias("at"), place("b").alias("other")).union(left.select(F.col("b").alias("at"), place("a").alias("other")))
        moves = ends.groupBy("at").agg(F.min("other").alias("other"))
        moves = moves.select("at", F.least("other", place("at"))["to"].alias("to")).checkpoint()
        names = names.join(moves, "at", "left").select("node", F.coalesce("to", "at").alias("at")).checkpoint()
        for end in ("a", "b"):
            left = left.withColumnRenamed(end, "at").join(moves, "at").drop("at").withColumnRenamed("to", end)
        left = left.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
        joined += 1
    least = names.groupBy("at").agg(F.min("node").alias("component"))
    return names.join(least, "at", "left").select("node", "component")
