"""Algorithms on the route network flown by enriched flights, as iterative DataFrame jobs.

Nodes are airport codes; a usable flight has two known, different codes and adds an edge from its
origin to its destination. Each algorithm iterates joins and aggregations over the (distinct) edge
table, which is bounded by the number of routes, not by the number of flights. Iterates are written
with ``DataFrame.checkpoint()`` into the session's shared checkpoint folder so lineage stays short and
a lost executor only recomputes the last iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import is_known_code
from skytrace.functions.lookups import broadcast_if_small
from skytrace.session import new_work_folder
from skytrace.sources.snapshots import _Files


def route_edges(enriched: DataFrame) -> DataFrame:
    """Directed edges ``src, dst, flights`` of usable flights (both codes known and different)."""
    o, d = F.col("origin_airport_iata"), F.col("destination_airport_iata")
    return (
        enriched.where(is_known_code(o) & is_known_code(d) & (o != d))
        .groupBy(o.alias("src"), d.alias("dst"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


class _Iterates:
    """Writes iterates as Parquet tables under a fresh folder of the shared checkpoint directory.

    Reading a written table back cuts lineage with a single job (a reliable RDD checkpoint computes
    its plan twice). The folder belongs to this run and is removed when the algorithm finishes.
    """

    def __init__(self, spark):
        self.spark = spark
        self.folder = new_work_folder(spark, "graph")
        self.n = 0

    def __call__(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.folder}/it{self.n:05d}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def finish(self, result: DataFrame) -> DataFrame:
        path = f"{self.folder}/result"
        result.write.parquet(path)
        files = _Files(self.spark)
        for i in range(1, self.n + 1):
            files.delete(f"{self.folder}/it{i:05d}")
        return self.spark.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected connected components: ``airport_iata, component`` (the smallest code in it).

    Min-label propagation with pointer jumping: each round a node takes the smallest label among
    itself and its neighbours, then the label of its label. Rounds repeat until no label changes.
    """
    _checkpoint = _Iterates(edges.sparkSession)
    und = _checkpoint(
        edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    )
    labels = _checkpoint(_nodes(edges).select("node", F.col("node").alias("label")))
    while True:
        from_neighbours = und.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        best = _checkpoint(labels.union(from_neighbours).groupBy("node").agg(F.min("label").alias("label")))
        of_label = best.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        jumped = best.join(of_label, best["label"] == of_label["_n"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_l"), F.col("label"))).alias("label")
        )
        new = _checkpoint(jumped)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old")).count()
        labels = new
        if changed == 0:
            break
    result = labels.select(F.col("node").alias("airport_iata"), F.col("label").alias("component"))
    return _detach(result, _checkpoint)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, block: int = 10, max_steps: int = 10_000) -> DataFrame:
    """PageRank with flight-count weights; mass of nodes without outgoing edges spreads uniformly.

    Iterates y <- (1 - d)/N + d * P^T y with P the weight-normalised adjacency, in which rows of
    nodes without outgoing edges are zero. That substochastic iteration needs no global sum per
    step, so ``block`` steps chain lazily between checkpoints; since the uniform dangling
    redistribution equals the uniform teleport vector, the PageRank vector is y / sum(y). The loop
    stops when one step changes the normalised vector by less than ``tol`` in total.
    """
    _checkpoint = _Iterates(edges.sparkSession)
    w = edges.select("src", "dst", F.col("flights").cast("double").alias("w"))
    out_w = w.groupBy("src").agg(F.sum("w").alias("_out"))
    p = _checkpoint(w.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("p")))
    nodes = _checkpoint(_nodes(edges))
    n = nodes.count()
    if n == 0:
        return _detach(nodes.select(F.col("node").alias("airport_iata"), F.lit(0.0).alias("pagerank")), _checkpoint)
    base = (1.0 - damping) / n
    # Nodes without incoming edges keep the constant value (1 - d)/N, so each step only aggregates
    # the contributions into nodes that have incoming edges and appends the constant rows.
    sources_only = _checkpoint(
        nodes.join(p.select(F.col("dst").alias("node")).distinct(), "node", "left_anti").select(
            "node", F.lit(base).alias("y")
        )
    )

    # Each step is a plain equi-join and one aggregation, so a block of steps runs as one job of
    # pipelined stages; broadcasting the rank vector would launch a separate job per step.
    def step(y: DataFrame) -> DataFrame:
        into = p.join(y.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("p") * F.col("y"))).alias("y")
        )
        return into.unionByName(sources_only)

    y = _checkpoint(nodes.select("node", F.lit(1.0 / n).alias("y")))
    steps = 0
    while True:
        nxt = _checkpoint(step(y))
        steps += 1
        stats = nxt.join(y.withColumnRenamed("y", "_prev"), "node").agg(
            F.sum("y").alias("s1"), F.sum("_prev").alias("s0")
        ).first()
        s1, s0 = stats["s1"], stats["s0"]
        delta = (
            nxt.join(y.withColumnRenamed("y", "_prev"), "node")
            .agg(F.sum(F.abs(F.col("y") / F.lit(s1) - F.col("_prev") / F.lit(s0))).alias("d"))
            .first()["d"]
        )
        y = nxt
        if delta < tol or steps >= max_steps:
            break
        chained = y
        for _ in range(block - 1):
            chained = step(chained)
        y = _checkpoint(chained)
        steps += block - 1
    total = y.agg(F.sum("y")).first()[0]
    return _detach(y.select(F.col("node").alias("airport_iata"), (F.col("y") / F.lit(total)).alias("pagerank")), _checkpoint)


def min_hops_from_hub(edges: DataFrame) -> DataFrame:
    """Breadth-first search from the hub (most outgoing flights, ties by smallest code).

    Returns ``airport_iata, hops`` for every node reachable along directed edges; the hub has 0.
    Each level expands the frontier with one join and removes visited nodes with an anti-join.
    """
    hub_row = (
        edges.groupBy("src").agg(F.sum("flights").alias("_out")).orderBy(F.desc("_out"), F.asc("src")).limit(1).first()
    )
    spark = edges.sparkSession
    if hub_row is None:
        return spark.createDataFrame([], "airport_iata string, hops int")
    _checkpoint = _Iterates(spark)
    adj = _checkpoint(edges.select("src", "dst").distinct())
    visited = _checkpoint(spark.createDataFrame([(hub_row["src"], 0)], "node string, hops int"))
    frontier = visited.select("node")
    depth = 0
    while True:
        depth += 1
        reached = (
            broadcast_if_small(frontier).join(adj, frontier["node"] == adj["src"]).select(F.col("dst").alias("node")).distinct()
        )
        new = _checkpoint(reached.join(visited.select("node"), "node", "left_anti"))
        if new.isEmpty():
            break
        visited = _checkpoint(visited.union(new.select("node", F.lit(depth).alias("hops"))))
        frontier = new
    return _detach(visited.select(F.col("node").alias("airport_iata"), F.col("hops").cast("int")), _checkpoint)


def _detach(result: DataFrame, iterates: _Iterates) -> DataFrame:
    """Write the result next to the iterates, drop the iterates of this run, read the result back."""
    return iterates.finish(result)
