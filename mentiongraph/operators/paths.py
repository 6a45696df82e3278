"""Shortest paths between many pairs of vertices at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import new_run_folder

PAIR = ["src", "dst"]


def shortest_paths(links: DataFrame, questions: DataFrame) -> DataFrame:
    """``questions`` (src, dst) with ``path``, the vertices on one shortest way between them; null if there is none.

    ``links`` (src, dst) are undirected. Each question is searched from both ends. A round first looks for a link between
    the vertices that the two ends reached last, then widens the end whose vertices have fewer neighbours. So a vertex
    that is linked with most others is met, but its neighbours are not listed for every question near it. A search ends
    when the ends meet or one of them finds nothing new. Of several shortest ways, the first by name is returned.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "paths")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    ends = links.where("src != dst").select("src", "dst")
    arcs = stored(ends.unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().withColumnsRenamed({"src": "at", "dst": "to"}), "arcs")
    degrees = stored(arcs.groupBy("at").agg(F.count("*").alias("degree")), "degrees")
    asked = stored(questions.select(*PAIR).distinct(), "questions")
    stored(asked.where("src = dst").select(*PAIR, F.array("src").alias("path")), "found/round=0")
    start = lambda end: asked.where("src != dst").select(*PAIR, F.lit(end).alias("end"), F.col(end).alias("at"), F.array(end).alias("path"))
    last = stored(start("src").unionByName(start("dst")).join(degrees, "at"), "reached/round=0")
    turn = 0
    while not last.isEmpty():
        turn += 1
        weights = [F.sum(F.when(F.col("end") == end, value)).alias(name)
                   for end in PAIR for value, name in ((F.lit(1), f"_{end}"), (F.col("degree"), f"_{end}_near"))]
        # an end that found nothing new has no rows, and the question has no answer
        sizes = last.groupBy(*PAIR).agg(*weights).where("_src > 0 and _dst > 0")
        sizes = sizes.select(*PAIR, F.when(F.col("_src_near") <= F.col("_dst_near"), "src").otherwise("dst").alias("_next"),
                             (F.col("_src") * F.col("_dst") <= F.least("_src_near", "_dst_near")).alias("_few"))
        fronts = stored(last.join(sizes, PAIR), f"fronts/round={turn}")
        stored(_meetings(fronts, arcs), f"found/round={turn}")
        found = spark.read.parquet(f"{folder}/found/round={turn}").select(*PAIR)
        open_ = fronts.join(found, PAIR, "left_anti")
        reached = spark.read.schema(last.schema).parquet(*(f"{folder}/reached/round={n}" for n in range(turn)))
        fresh = _widened(open_.where("end = _next"), arcs).join(reached.select(*PAIR, "end", "at"), [*PAIR, "end", "at"], "left_anti")
        waiting = open_.where("end != _next").select(last.columns)
        last = stored(fresh.join(degrees, "at").select(last.columns), f"reached/round={turn}").unionByName(waiting)
    found = spark.read.parquet(*(f"{folder}/found/round={n}" for n in range(turn + 1)))
    same = F.col("q.src").eqNullSafe(F.col("f.src")) & F.col("q.dst").eqNullSafe(F.col("f.dst"))
    return questions.alias("q").join(found.alias("f"), same, "left").select("q.*", "f.path")


def _widened(fronts: DataFrame, arcs: DataFrame) -> DataFrame:
    """The neighbours of ``fronts``, each with its first path by name; paths run from ``src`` to ``dst`` at both ends."""
    path = F.when(F.col("end") == "src", F.array_append("path", F.col("to"))).otherwise(F.array_prepend("path", F.col("to")))
    return fronts.join(arcs, "at").groupBy(*PAIR, "end", F.col("to").alias("at")).agg(F.min(path).alias("path"))


def _meetings(fronts: DataFrame, arcs: DataFrame) -> DataFrame:
    """(src, dst, path) for each question with a link between its two ends.

    Where the ends have few vertices, their pairs are looked up among the links; else the neighbours of one end are.
    """
    side = lambda rows, end: rows.where(F.col("end") == end)
    few = fronts.where("_few")
    pairs = side(few, "src").select(*PAIR, "at", F.col("path").alias("_way")).join(
        side(few, "dst").select(*PAIR, F.col("at").alias("to"), F.col("path").alias("_rest")), PAIR
    ).join(arcs, ["at", "to"], "left_semi").select(*PAIR, F.concat("_way", "_rest").alias("path"))
    many = fronts.where("not _few")
    near = _widened(many.where("end = _next"), arcs).withColumnsRenamed({"path": "_path", "end": "_end"})
    other = many.where("end != _next").select(*PAIR, "at", "path")
    # the vertex where they meet stands in both paths
    whole = F.when(F.col("_end") == "src", F.concat("_path", F.slice("path", F.lit(2), F.size("path")))).otherwise(
        F.concat("path", F.slice("_path", F.lit(2), F.size("_path"))))
    met = near.join(other, [*PAIR, "at"]).select(*PAIR, whole.alias("path"))
    return pairs.unionByName(met).groupBy(*PAIR).agg(F.min("path").alias("path"))
