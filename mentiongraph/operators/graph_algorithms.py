"""Iterative graph algorithms as DataFrame loops.

Each iteration is a join and a grouped aggregation over the edge table. Lineage is cut every
few iterations with ``DataFrame.checkpoint()``, which writes to the session's checkpoint
directory (a shared folder that survives executor loss), so plans stay small and a lost
executor never forces a recomputation from the first iteration. Convergence is checked with
one small aggregate per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import materialize

CHECKPOINT_EVERY = 10


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df)


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """(vertex, component) where component is the smallest vertex id of its component.

    ``vertices`` has a column ``vertex``; ``links`` has ``src`` and ``dst`` (undirected, ends never
    null). Links are moved towards the smallest vertex near them, in turn for the larger and the
    smaller neighbours of each vertex, until every vertex is linked to the smallest of its
    component alone. The rounds grow with the logarithm of the component size, not with its
    diameter, and go on until nothing changes.
    """
    ends = links.where("src != dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    edges = _checkpoint(ends.distinct())
    before = None
    while (now := _content(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _checkpoint(small.unionByName(least.withColumnRenamed("m", "b")).distinct())
    roots = edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return vertices.select("vertex").distinct().join(roots, "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component")
    )


def _content(edges: DataFrame) -> tuple:
    """A row that tells two sets of edges apart."""
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.sum(hashed % 1_000_003)).first())


def weighted_pagerank(links: DataFrame, damping: float = 0.85, rel_error: float = 1e-7,
                      max_iter: int = 2000) -> DataFrame:
    """PageRank of an undirected weighted graph: (vertex, score), scores summing to 1.

    ``links`` has ``src``, ``dst`` and ``weight``; each link is used in both directions.
    s(v) = (1 - d) / N + d * sum_u s(u) * w(u, v) / W(u). Power iteration until every score is
    within ``rel_error`` of the exact solution: the L1 error after a round is at most
    d / (1 - d) times the L1 change of that round, and no score is below (1 - d) / N, so the
    rounds stop once the change is below rel_error * (1 - d)^2 / (d * N).
    """
    arcs = links.select("src", "dst", "weight").unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    out_weight = arcs.groupBy("src").agg(F.sum("weight").alias("_W"))
    arcs = _checkpoint(
        arcs.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_W")).alias("p"))
    )
    n = arcs.select("src").distinct().count()
    if not n:
        return arcs.select(F.col("src").alias("vertex"), F.col("p").alias("score"))
    scores = _checkpoint(arcs.select(F.col("src").alias("vertex")).distinct().withColumn("score", F.lit(1.0 / n)))
    teleport = (1.0 - damping) / n
    tol = rel_error * (1.0 - damping) ** 2 / (damping * n)
    # Links are undirected, so every vertex receives flow: no outer join to the vertex list.
    for i in range(1, max_iter + 1):
        new = arcs.join(scores.withColumnRenamed("vertex", "src"), "src").groupBy(
            F.col("dst").alias("vertex")
        ).agg((F.lit(teleport) + F.lit(damping) * F.sum(F.col("score") * F.col("p"))).alias("score"))
        if i % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
            # the next round is compared with this one, so both are stored
            new = _checkpoint(new)
        if i % CHECKPOINT_EVERY == 0:
            new = _checkpoint(new)
            delta = new.join(scores.withColumnRenamed("score", "_old"), "vertex").agg(
                F.sum(F.abs(F.col("score") - F.col("_old")))
            ).first()[0]
            if delta < tol:
                return new
        scores = new
    raise RuntimeError(f"PageRank has not converged after {max_iter} rounds")
