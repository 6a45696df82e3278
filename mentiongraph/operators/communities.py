"""Communities of a weighted graph by modularity.

Vertices move between groups as long as that raises the modularity. Then each group becomes one vertex of a
smaller graph, and its groups are merged in the same way, level by level.

Every round is a few joins and grouped sums over the links. In a round, a random half of the vertices may move,
as neighbours that swap places at the same time would gain nothing. Chance decides which of the good
partitions is reached, so several runs share the same jobs, apart by a column, and the best one wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import new_run_folder

RUNS = 8
#: Rounds in which vertices move, for each level, at most.
MOST_ROUNDS = 30
#: A level ends when three rounds have not raised the modularity of any run by this.
LEAST_GAIN = 1e-3


def _stored(df: DataFrame) -> DataFrame:
    """``df`` from a table of its own. A checkpoint would carry what the planner knows of its columns from round to round."""
    folder = new_run_folder(df.sparkSession, "communities")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def modularity_communities(links: DataFrame, runs: int = RUNS) -> DataFrame:
    """(vertex, community) for each end of ``links`` (src, dst, weight); communities bear their smallest vertex.

    ``links`` are undirected, and each stands once. A link from a vertex to itself and one without a positive weight
    don't count.
    """
    sound = links.where("src != dst and weight > 0").select("src", "dst", F.col("weight").cast("double").alias("weight"))
    both = sound.unionByName(sound.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    numbers = F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run")
    arcs = _stored(both.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).select(numbers, "src", "dst", "weight"))
    whole = arcs.where("run = 1").agg(F.sum("weight")).first()[0]
    placed = arcs.select("run", F.col("src").alias("vertex"), F.col("src").alias("group")).distinct()
    best = 1
    if whole:
        placed, scores = _climb(arcs, placed, whole)
        best = max(scores, key=lambda run: (scores[run], -run))
    best = placed.where(F.col("run") == best)
    named = best.groupBy("group").agg(F.min("vertex").alias("community"))
    return best.join(named, "group").select("vertex", "community")


def _climb(arcs: DataFrame, placed: DataFrame, whole: float) -> tuple[DataFrame, dict[int, float]]:
    """``placed`` (run, vertex, group) after moves of single vertices and then of ever larger groups, and each run's modularity."""
    groups, before = placed.withColumnRenamed("vertex", "node"), None
    while True:
        moved, scores, count = _move(arcs, groups, whole)
        placed = moved.withColumnRenamed("node", "vertex") if before is None else placed.withColumnRenamed("group", "node").join(
            moved, ["run", "node"]
        ).select("run", "vertex", "group")
        placed = _stored(placed)
        if count == before:
            return placed, scores
        before = count
        # each group is a vertex now; what linked its members links it to itself
        ends = [moved.select("run", F.col("node").alias(end), F.col("group").alias(f"{end}_group")) for end in ("src", "dst")]
        arcs = arcs.join(ends[0], ["run", "src"]).join(ends[1], ["run", "dst"])
        arcs = _stored(arcs.groupBy("run", F.col("src_group").alias("src"), F.col("dst_group").alias("dst")).agg(F.sum("weight").alias("weight")))
        groups = moved.select("run", F.col("group").alias("node"), "group").distinct()


def _move(arcs: DataFrame, groups: DataFrame, whole: float) -> tuple[DataFrame, dict[int, float], int]:
    """``groups`` (run, node, group) after moves, with the modularity of each run and the number of all groups."""
    degrees = arcs.groupBy("run", F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree"), F.sum(F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0.0)).alias("own")
    )
    nodes = _stored(groups.join(degrees, ["run", "node"]))
    apart = _stored(arcs.where("src != dst"))
    reached: list[dict[int, float]] = []
    for turn in range(MOST_ROUNDS):
        sums = nodes.groupBy("run", "group").agg(F.sum("degree").alias("total"))
        there = nodes.select("run", F.col("node").alias("dst"), "group")
        near = apart.join(there, ["run", "dst"]).select("run", F.col("src").alias("node"), "group", "weight")
        near = near.unionByName(nodes.select("run", "node", "group", F.lit(0.0).alias("weight")))  # to stay is always possible
        near = near.groupBy("run", "node", "group").agg(F.sum("weight").alias("links"))
        options = near.join(sums, ["run", "group"]).withColumnRenamed("group", "to").join(nodes, ["run", "node"])
        home = F.col("to") == F.col("group")
        others = F.col("total") - F.when(home, F.col("degree")).otherwise(0.0)
        value = F.col("links") - F.col("degree") * others / whole
        choices = _stored(options.groupBy("run", "node", "group", "degree", "own").agg(
            F.max(F.when(home, F.struct(value.alias("value"), F.col("links").alias("links"), F.col("total").alias("total")))).alias("home"),
            F.max(F.struct(value.alias("value"), F.col("to").alias("to"))).alias("best"),
        ).withColumn("gains", F.col("best.value") > F.col("home.value") + 1e-9 * whole))
        # the squares of the groups' sums, shared out among their members
        score = F.sum(F.col("home.links") + F.col("own") - F.col("degree") * F.col("home.total") / whole) / whole
        state = choices.groupBy("run").agg(score.alias("score"), F.count_if("gains").alias("gains"), F.count_distinct("group").alias("groups")).collect()
        reached.append({r.run: r.score for r in state})
        still = turn > 2 and all(max(r[run] for r in reached[-3:]) < max(r[run] for r in reached[:-3]) + LEAST_GAIN for run in reached[0])
        if still or turn == MOST_ROUNDS - 1 or not any(r.gains for r in state):
            return nodes.select("run", "node", "group"), reached[-1], sum(r.groups for r in state)
        may = F.pmod(F.xxhash64(F.lit(turn), "run", "node"), F.lit(2)) == 0
        nodes = choices.withColumn("group", F.when(F.col("gains") & may, F.col("best.to")).otherwise(F.col("group"))).select(
            "run", "node", "group", "degree", "own"
        )
    raise AssertionError("unreachable")
