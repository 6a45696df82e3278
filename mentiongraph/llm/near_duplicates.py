"""Groups of documents with nearly the same text.

Two documents are linked when the weighted Jaccard similarity of their windows of five words is 0.8 or
more; a group is what links connect. Documents that agree in one of the bands of their BagMinHash
signatures are candidates. Large groups make this quadratic if all pairs are compared, so it takes two steps:

1. Each bucket of a band has a leader: of its documents, the one that shares most buckets. The others are
   compared with it, word for word. That connects nearly all groups.
2. Around one leader, only documents that are still in different groups can bring anything new. Those are
   compared with each other in blocks of bounded size.

Documents with the same windows are folded beforehand and take part once. Rows are told apart by a number of
their own, as ids can be null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph_algorithms import connected_components
from ..operators.joins import join_reference
from ..sources.tables import read_table
from ..workspace import materialize
from .arrow import short_batches, text_udf
from .blocks import in_blocks
from .weighted_minhash import signature, window_hashes
from .words import hashed_words, mix

WINDOW = 5
SIMILARITY = 0.8
#: A pair with a similarity of 0.8 agrees in none of the bands with a chance of 0.04 %.
BANDS, BAND_PLACES = 20, 5
#: Documents of one side that are compared in one task, or fewer if they have more characters than that many shares.
BLOCK = 1000
CHARACTER_SHARE = 2000
#: Ids up to this number, about 100 MB, are sent to every task to pick documents out.
MOST_BROADCAST = 1_000_000


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct windows of each text and how often it has them; none for a text without words."""
    for hashes, bounds in hashed_words(texts):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(window_hashes(hashes[a:b], WINDOW), return_counts=True) if b > a else (hashes[:0], bounds[:0])


def signatures(documents: DataFrame) -> DataFrame:
    """(_row, doc_id, content, bands) of ``documents`` (_row, doc_id, text): a hash of all windows, and one for each band.

    Texts without words have no bands. Their content is the same only for rows with the same id and text.
    """
    short_batches()
    schema = pa.schema([("_row", pa.int64()), ("doc_id", pa.int64()), ("content", pa.binary()), ("bands", pa.list_(pa.int64()))])
    numbers = np.arange(BANDS, dtype=np.uint64)[:, None]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            keys = zip(batch.column("_row").to_pylist(), batch.column("doc_id").to_pylist(), strict=True)
            for k, ((row, doc_id), (windows, counts)) in enumerate(zip(keys, _windows(batch.column("text")), strict=True)):
                if len(windows):
                    counted = mix(windows + counts.astype(np.uint64))
                    places = signature(windows, counts, BANDS * BAND_PLACES).reshape(BANDS, BAND_PLACES)
                    bands = window_hashes(np.hstack([numbers, places]).ravel(), BAND_PLACES + 1)[:: BAND_PLACES + 1]
                    rows.append((row, doc_id, counted.sum().tobytes() + mix(counted).sum().tobytes(), bands.view(np.int64)))
                else:
                    # without an id, nothing tells that two such rows are the same document
                    same = (row,) if doc_id is None else (doc_id, batch.column("text")[k].as_py())
                    rows.append((row, doc_id, sha256(repr(same).encode()).digest(), []))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return documents.select("_row", "doc_id", "text").mapInArrow(sign, "_row long, doc_id long, content binary, bands array<long>")


def similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of the windows of two texts; 0 if one has no words."""

    @text_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_overlap(x, y) for x, y in zip(_windows(a), _windows(b), strict=True)], pa.float64())

    return compare(left, right)


def _overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][i], b[1][j]).sum())
    return common / max(1, int(a[1].sum() + b[1].sum()) - common)


def _candidates(signed: DataFrame) -> DataFrame:
    """(leader, member) for each bucket of a band; ``signed`` has one row per distinct content."""
    entries = signed.select("_row", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    entries = materialize(entries.join(shared, "bucket"))
    central = entries.groupBy("_row").agg(F.sum("size").alias("weight"))
    entries = entries.select("bucket", "_row").join(central, "_row")
    leaders = entries.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("_row")).alias("minus"))).alias("top"))
    led = entries.join(leaders, "bucket").select((-F.col("top.minus")).alias("leader"), F.col("_row").alias("member"))
    return led.where("leader != member").distinct()


def _between_groups(pairs: DataFrame, texts: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Links (src, dst) between members of one leader that are in different groups so far."""
    cells = pairs.select("leader", F.col("member").alias("vertex")).join(groups, "vertex")
    lengths = texts.select(F.col("_row").alias("vertex"), F.length("text").alias("length"))
    cells = materialize(cells.join(lengths, "vertex"))
    shares = F.ceil(F.sum("length") / CHARACTER_SHARE)
    sizes = materialize(cells.groupBy("leader").agg(
        F.greatest(F.count("*"), shares).alias("size"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low != high").select("leader", "size"))
    # every two members of a cell meet in one pair of blocks
    cells = join_reference(cells.drop("length"), sizes, "leader", max_broadcast_rows=MOST_BROADCAST)
    rows = in_blocks(cells, "leader", "vertex", BLOCK)
    rows = rows.join(texts.select(F.col("_row").alias("vertex"), "text"), "vertex")
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        vertex, component, own = (table.column(c).to_numpy() for c in ("vertex", "component", "own"))
        between = table.column("i")[0] != table.column("j")[0]
        windows = [w for chunk in table.column("text").chunks for w in _windows(chunk)]
        found, inverse = np.unique(np.concatenate([w for w, _ in windows]), return_inverse=True)
        counts = np.concatenate([c for _, c in windows])
        begins = np.cumsum([0, *(len(c) for _, c in windows)])
        totals = np.add.reduceat(counts, begins[:-1])
        names, members = np.unique(component, return_counts=True)
        links = []
        weights = np.zeros(len(found), dtype=np.int64)
        # of two groups, one is not the largest
        for x in np.flatnonzero(component != names[members.argmax()]):
            here = slice(begins[x], begins[x + 1])
            weights[inverse[here]] = counts[here]
            common = np.add.reduceat(np.minimum(weights[inverse], counts), begins[:-1])
            weights[inverse[here]] = 0
            near = (common >= threshold * (totals + totals[x] - common)) & (component != component[x])
            near &= (own != own[x]) | (not between)
            links += [(vertex[x], v) for v in vertex[near]]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*links, strict=True) if links else ((), ()))], schema=schema)

    return rows.groupBy("leader", "i", "j").applyInArrow(compare, "src long, dst long")


def _numbered(documents: DataFrame, name: str = "_row") -> DataFrame:
    """``documents`` with a number of its own for each row, written once so that it stays the same."""
    return materialize(documents.withColumn(name, F.monotonically_increasing_id()))


def near_duplicates(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, kept) for each row: the least id of its group, and whether the row stands for the group.

    One row of each group is kept, also where ids are null or repeated. Null and empty texts and those
    without letters or digits are linked to nothing but the same row loaded again. Texts of fewer than
    five words are linked when all their words are equal.
    """
    return _grouped(_numbered(documents.select("doc_id", "text")), threshold).drop("_row")


def _grouped(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(_row, doc_id, class_id, kept) for each of the ``_numbered`` documents."""
    signed = materialize(signatures(documents))
    # the row with the least id stands for its content; rows without id come last
    top = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    copies = materialize(signed.groupBy("content").agg(F.min(top).alias("top")).withColumn("first", F.col("top._row")))
    distinct = signed.join(copies.select(F.col("first").alias("_row")), "_row")
    pairs = materialize(_candidates(distinct))
    involved = materialize(pairs.select(F.explode(F.array("leader", "member")).alias("_row")).distinct())
    texts = materialize(join_reference(documents.select("_row", "text"), involved, "_row", max_broadcast_rows=MOST_BROADCAST))
    side = lambda name: texts.select(F.col("_row").alias(name), F.col("text").alias(f"{name}_text"))
    compared = pairs.join(side("member"), "member").join(side("leader"), "leader")
    links = compared.where(similarity(F.col("leader_text"), F.col("member_text")) >= threshold)
    links = materialize(links.select(F.col("leader").alias("src"), F.col("member").alias("dst")))
    vertices = involved.select(F.col("_row").alias("vertex"))
    groups = materialize(connected_components(vertices, links))
    more = materialize(_between_groups(pairs, texts, groups, threshold))
    if not more.isEmpty():
        groups = connected_components(vertices, links.unionByName(more))
    # the first of each content stands for its copies; the first of all contents for the group
    classes = materialize(copies.join(groups.withColumnRenamed("vertex", "first"), "first", "left").select(
        "content", "top", F.coalesce("component", "first").alias("component")
    ))
    tops = materialize(classes.groupBy("component").agg(F.min("top").alias("top")))
    classes = join_reference(classes.select("content", "component"), tops, "component", max_broadcast_rows=MOST_BROADCAST)
    return signed.select("_row", "doc_id", "content").join(classes, "content").select(
        "_row", "doc_id", F.col("top.doc_id").alias("class_id"), (F.col("top._row") == F.col("_row")).alias("kept")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents that stand for their near-duplicate group, with their own columns, whatever their names."""
    row = "_row" + "_" * max(map(len, documents.columns))
    numbered = _numbered(documents, row)
    kept = _grouped(numbered.select(F.col(row).alias("_row"), "doc_id", "text")).where("kept")
    return numbered.join(kept.select(F.col("_row").alias(row)), row, "left_semi").drop(row)
