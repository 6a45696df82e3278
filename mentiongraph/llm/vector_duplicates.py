"""Embeddings that point nearly the same way.

Iterative quantisation learns a rotation from a bounded sample, so that the signs of a rotated vector
make a balanced binary code. Several tables index the codes, each by bits of its own choice. Vectors of one
label that share a key in some table are compared by their cosine. Two vectors at that cosine share none of
the keys with a chance of 1 % at most; closer ones are missed less often. The number of tables follows from
the sample: the more of their length all vectors have in common, the more bits differ between near ones.

Equal vectors are folded beforehand. Large groups are compared in blocks of bounded size, and each block
returns a row per vector, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph_algorithms import connected_components
from ..operators.joins import join_reference
from ..sources.tables import read_table
from ..workspace import materialize
from .blocks import in_blocks

COSINE = 0.98
#: Vectors that the rotation is learned from, at most.
SAMPLE_ROWS = 10_000
ROUNDS = 30
CODE_BITS = 64
#: Tables at least and at most. Keys have fewer bits than ``KEY_BITS`` where the most tables would miss too much.
TABLES, MOST_TABLES = 14, 64
KEY_BITS = 16
#: Share of the pairs just near enough that may have no key in common.
MISSED = 0.01
#: Groups up to this number, about 100 MB, are sent to every task.
MOST_BROADCAST = 1_000_000
#: Vectors of one side that are compared in one task.
BLOCK = 1000


class Codes:
    """Binary codes of unit vectors, and their keys in each table."""

    def __init__(self, sample: np.ndarray, cosine: float = COSINE, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        bits = min(CODE_BITS, centred.shape[1])
        _, _, axes = np.linalg.svd(centred.T @ centred / len(sample))
        axes = axes[:bits].T
        projected = centred @ axes
        rotation = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
        for _ in range(ROUNDS):
            # the best rotation for the present codes, then the codes of that rotation
            u, _, v = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
            rotation = (u @ v).T
        self.projection = axes @ rotation
        # near vectors can differ in any direction, or as the vectors of the sample do
        turned = [_turn(sample, towards, cosine) for towards in (rng.normal(size=sample.shape), np.roll(sample, 1, axis=0))]
        tables, width = _key_tables([(self.bits(a) != self.bits(b)).sum(axis=1) for a, b in turned if len(a)], bits)
        self.chosen = np.array([rng.choice(bits, width, replace=False) for _ in range(tables)])

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """The binary code of each unit vector."""
        return (vectors - self.mean) @ self.projection >= 0

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One key per table for each unit vector."""
        return self.bits(vectors)[:, self.chosen] @ (1 << np.arange(self.chosen.shape[1]))


def _turn(vectors: np.ndarray, towards: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and copies of them at ``cosine``, turned ``towards`` others; without those that point there already."""
    aside = towards - (towards * vectors).sum(axis=1, keepdims=True) * vectors
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    some = length[:, 0] > 1e-6
    return vectors[some], cosine * vectors[some] + np.sqrt(max(0.0, 1 - cosine**2)) * aside[some] / length[some]


def _key_tables(differing: list[np.ndarray], bits: int) -> tuple[int, int]:
    """Tables and bits of a key with which pairs of codes rarely miss each other; ``differing`` counts their unequal bits."""
    for width in range(min(KEY_BITS, bits), 0, -1):
        # the chance that none of the chosen bits is one of the unequal ones
        equal = [np.prod([np.maximum(0, bits - n - i) / (bits - i) for i in range(width)], axis=0) for n in differing]
        for tables in range(TABLES, MOST_TABLES + 1):
            if all(((1 - e) ** tables).mean() <= MISSED for e in equal):
                return tables, width
    return MOST_TABLES, 1


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Arrays of one length as the rows of a matrix, scaled to length 1 in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat /= np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite values, not all zero."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """The links within each bucket of ``table``, summed by vector; ``root`` is the least number that they reach."""
    buckets, own, ids, copies = (table.column(c).to_numpy() for c in ("bucket", "own", "number", "copies"))
    keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    places = table.column("place").to_numpy()
    between = table.column("i")[0] != table.column("j")[0]
    lengths = table.column("embedding").combine_chunks().value_lengths().to_numpy()
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    order = np.lexsort((lengths, buckets))
    edges = np.flatnonzero(np.diff(buckets[order]) | np.diff(lengths[order])) + 1
    for rows in np.split(order, edges):
        if len(rows) < 2:
            continue
        vectors = unit_vectors(table.column("embedding").take(pa.array(rows)))
        linked = vectors @ vectors.T >= cosine
        np.fill_diagonal(linked, False)
        if between:
            linked &= own[rows][:, None] != own[rows]
        if not linked.any():
            continue
        # a pair that shares several keys counts in the first of these tables
        new = linked.copy()
        for k in range(places[rows[0]]):
            new &= keys[rows, k][:, None] != keys[rows, k]
        roots = ids[rows]
        while True:
            least = np.minimum(roots, np.where(linked, roots, np.iinfo(np.int64).max).min(axis=1))
            if (least == roots).all():
                break
            roots = least
        some = linked.any(axis=1)
        out.append((ids[rows][some], (new @ copies[rows])[some], roots[some]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, dtype=np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["number", "links", "root"])


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    ``n_links`` counts the other vectors of the label with at least this ``cosine``, ``component_id`` is
    the least id that links reach, and ``kept`` tells whether it is the row's own. A vector that is null,
    zero, without label, or holds null or non-finite values has no links. Vectors of different lengths
    are never linked. Repeated rows are vectors of their own that link to each other.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding", "label")
    copies = _usable(vectors).groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    # ids can be null or repeated, so distinct vectors are told apart by a number of their own
    copies = materialize(copies.withColumn("number", F.monotonically_increasing_id()))
    # one vector length in most tables
    lengths = copies.groupBy(F.size("embedding").alias("n")).count().orderBy("n").collect()
    found = None
    for length in [r.n for r in lengths]:
        part = _linked(copies.where(F.size("embedding") == length), cosine)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "number long, links long, root long")
    found = materialize(found)
    links = found.groupBy("number").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("number").alias("vertex")), found.select(F.col("number").alias("src"), F.col("root").alias("dst")))
    classes = materialize(copies.join(links, "number", "left").join(groups.withColumnRenamed("vertex", "number"), "number", "left").select(
        "label", "embedding", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "number").alias("component")
    ))
    least = materialize(classes.groupBy("component").agg(F.min("first").alias("least")))
    classes = join_reference(classes, least, "component", max_broadcast_rows=MOST_BROADCAST).select("label", "embedding", "links", "least")
    component = F.coalesce("least", "vec_id")
    return vectors.join(classes, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"),
    )


def _linked(distinct: DataFrame, cosine: float) -> DataFrame:
    """(number, links, root) of distinct vectors of one length, a row for each block in which they have links."""
    sample = distinct.orderBy(F.xxhash64("first"), "first").limit(SAMPLE_ROWS).select("embedding").toArrow()
    codes = Codes(unit_vectors(sample.column("embedding")), cosine)

    @F.arrow_udf("array<int>")
    def keys(embeddings: pa.Array) -> pa.Array:
        return pa.array([*codes.keys(unit_vectors(embeddings)).astype(np.int32)], pa.list_(pa.int32()))

    keyed = materialize(distinct.select("number", "label", "copies", "embedding", keys("embedding").alias("keys")))
    entries = keyed.select("number", "label", F.posexplode("keys").alias("place", "key"))
    entries = entries.withColumn("bucket", F.xxhash64("label", "place", "key"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    rows = in_blocks(entries.join(shared, "bucket").select("number", "place", "bucket", "size"), "bucket", "number", BLOCK)
    # small buckets share a task, a large one has tasks of its own
    tasks = max(1, keyed.count() * len(codes.chosen) // (4 * BLOCK))
    task = F.when(F.col("size") > BLOCK, F.col("bucket")).otherwise(F.pmod("bucket", F.lit(tasks)))
    rows = rows.withColumn("task", task).join(keyed.select("number", "copies", "embedding", "keys"), "number")
    return rows.groupBy("task", "i", "j").applyInArrow(lambda t: _compare(t, cosine), "number long, links long, root long")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of every embedding."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
