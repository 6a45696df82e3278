"""The documents that match each query text best, ranked by the terms that they share.

Only terms of the queries count, so each document shrinks to the few that it holds and how often. Documents
with the same terms, counts and length factor score alike, as copies and short texts do. They form one class,
found by grouping on a hash and the terms themselves. Each class is scored once, against all queries
at a time, and the best classes are opened again by rising document id.

All numbers are integers. Scores are sums of whole products below 2^53, so matrices of doubles hold them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import materialize
from .arrow import text_udf
from .words import hashed_words

BEST = 20
#: Query texts that are scored together; more of them take further passes over the documents.
QUERIES_PER_PASS = 1000
#: Parts of 100 of the length factor that follow the document's length.
BY_LENGTH = 25
#: Classes that a task scores together.
_ROWS = 512
_NO_ID = np.iinfo(np.int64).max
_ENTRY = np.dtype([("term", "<u4"), ("count", "<u4")])


def term_bags(texts: Column, vocabulary: np.ndarray) -> Column:
    """Of each text: ``n``, its terms, and ``bag``, which of the sorted hashes in ``vocabulary`` it holds how often.

    A term is a run of ASCII letters and digits, in either case, and of any characters beyond ASCII. Terms are
    told apart by 64-bit hashes. A null text has none.
    """

    @text_udf("struct<n:long,bag:binary>")
    def bags(column: pa.Array) -> pa.Array:
        sizes, ends, entries = [], [], []
        for hashes, bounds in hashed_words(column):
            sizes.append(np.diff(bounds))
            place = np.searchsorted(vocabulary, hashes)
            known = np.flatnonzero(vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[known]
            pairs, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
            found = np.empty(len(pairs), _ENTRY)
            found["term"], found["count"] = pairs % len(vocabulary), counts
            entries.append(found)
            ends.append(np.bincount(pairs // len(vocabulary), minlength=len(bounds) - 1))
        offsets = np.concatenate([[0], *ends]).cumsum() * _ENTRY.itemsize
        data = np.concatenate([np.empty(0, _ENTRY), *entries]).tobytes()
        bag = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        n = pa.array(np.concatenate([np.empty(0, np.int64), *sizes]), pa.int64())
        return pa.StructArray.from_arrays([n, bag.cast(pa.binary())], ["n", "bag"])

    return bags(texts)


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of all entries of ``bags``."""
    entries = np.frombuffer(b"".join(bags.to_pylist()), _ENTRY)
    sizes = [len(b) // _ENTRY.itemsize for b in bags.to_pylist()]
    return np.repeat(np.arange(len(bags)), sizes), entries["term"].astype(np.int64), entries["count"].astype(np.int64)


def _documents_by_term(classes: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            row, term, _ = _entries(batch.column("bag"))
            np.add.at(total, term, batch.column("members").to_numpy()[row])
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["term", "documents"])

    found = classes.select("bag", "members").mapInArrow(count, "term long, documents long")
    found = found.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    out = np.zeros(terms, np.int64)
    out[found.column("term").to_numpy()] = found.column("documents").to_numpy()
    return out


def _score(classes: DataFrame, weights: np.ndarray, best: int) -> DataFrame:
    """(query, class, first, score): in each task, the ``best`` classes for each column of ``weights`` (terms by queries)."""
    # the second factor of a product stays below 10^6
    exact = weights.astype(np.float64) if weights.sum(axis=0).max() * 1e6 < 2**53 else weights

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty((3, 0), np.int64)] * exact.shape[1]
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                row, term, count = _entries(part.column("bag"))
                values = np.zeros((part.num_rows, len(exact)), exact.dtype)
                values[row, term] = 1_000_000_000 * count // (1000 * count + 12 * part.column("m").to_numpy()[row])
                scores = (values @ exact).astype(np.int64)
                firsts = part.column("first").fill_null(_NO_ID).to_numpy()
                keys = part.column("class").to_numpy()
                for query, before in enumerate(kept):
                    least = before[0, -1] if before.shape[1] == best else 1
                    new = np.flatnonzero(scores[:, query] >= least)
                    if len(new):
                        both = np.hstack([before, [scores[new, query], firsts[new], keys[new]]])
                        kept[query] = both[:, np.lexsort((both[2], both[1], -both[0]))[:best]]
        sizes = [k.shape[1] for k in kept]
        score, first, key = np.hstack(kept)
        columns = [pa.array(np.repeat(np.arange(len(kept)), sizes)), pa.array(key), pa.array(first, mask=first == _NO_ID), pa.array(score)]
        yield pa.record_batch(columns, names=["query", "class", "first", "score"])

    return classes.select("bag", "m", "first", "class").mapInArrow(top, "query long, class long, first long, score long")


def _first_rows(rows: DataFrame, group: str | list[str], order: list[Column], most: int, number: str = "_number") -> DataFrame:
    """The first ``most`` rows of each group; Spark cuts groups down in each task before it brings them together."""
    return rows.withColumn(number, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col(number) <= most)


def best_documents(documents: DataFrame, queries: list[str | None], best: int = BEST) -> DataFrame:
    """(query, rank, doc_id, score): the ``best`` of ``documents`` (doc_id, text) for each text of ``queries``, by its place there.

    With N documents that have terms, L terms in all of them, df documents that hold a term, and a document of n
    terms, the term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and the document's length factor m is
    ``75 + 25nN div L``. The score sums weight times ``10^9 tf div (1000tf + 12m)`` over the query's terms, repeats
    included. Documents without a score are left out, and equal scores go by rising ``doc_id``, null last. Repeated
    rows rank each.
    """
    spark = documents.sparkSession
    terms = [np.concatenate([np.empty(0, np.uint64), *(h for h, _ in hashed_words(pa.array([q], pa.string())))]) for q in queries]
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *terms]))
    if not len(vocabulary):
        return spark.createDataFrame([], "query long, rank int, doc_id long, score long")
    bags = materialize(documents.select("doc_id", term_bags(F.col("text"), vocabulary).alias("t")).select("doc_id", "t.n", "t.bag"))
    total = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()

    m = F.expr(f"{100 - BY_LENGTH} + {BY_LENGTH} * n * {total.documents}L div {max(1, total.terms)}L")
    members = bags.where(F.octet_length("bag") > 0).select("doc_id", "bag", m.alias("m")).withColumn("class", F.xxhash64("bag", "m"))
    classes = materialize(members.groupBy("class", "bag", "m").agg(F.min("doc_id").alias("first"), F.count("*").alias("members")))

    held = _documents_by_term(classes, len(vocabulary))
    weights = np.floor(1000 * np.log((2 * total.documents + 2) / (2 * held + 1))).astype(np.int64)
    table = np.zeros((len(vocabulary), len(queries)), np.int64)
    for query, own in enumerate(terms):
        np.add.at(table[:, query], np.searchsorted(vocabulary, own), 1)
    # a class outside the best has as many documents before it as there are better classes
    by_score = [F.desc("score"), F.asc_nulls_last("first"), F.asc("class")]
    chosen = materialize(_first_rows(_score(classes, table * weights[:, None], best), "query", by_score, best))

    # two classes can share a hash, so each is looked up with its first document, and members by the terms themselves
    wanted = F.broadcast(chosen.select("class", "first").distinct())  # at most ``best`` for each query
    opened = classes.alias("c").join(wanted.alias("w"), F.expr("c.class = w.class and c.first <=> w.first"), "left_semi")
    opened = materialize(opened.select("class", "bag", "m", "first"))
    found = members.join(F.broadcast(opened), ["class", "bag", "m"]).select("class", "first", "doc_id")
    found = _first_rows(found, ["class", "first"], [F.asc_nulls_last("doc_id")], best)
    ranked = found.alias("f").join(F.broadcast(chosen).alias("c"), F.expr("f.class = c.class and f.first <=> c.first"))
    ranked = ranked.select("c.query", "f.doc_id", "c.score")
    ranked = _first_rows(ranked, "query", [F.desc("score"), F.asc_nulls_last("doc_id")], best, "rank")
    return ranked.select("query", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best_documents`` for the text of each of ``items`` (item_id, text).

    Items are a set of queries that someone wrote, so they pass through the driver, ``QUERIES_PER_PASS`` at a time.
    Repeated items are answered once. Texts that share an id are ranked each.
    """
    numbered = materialize(items.select("item_id", "text").distinct().withColumn("query", F.row_number().over(Window.orderBy("item_id", "text")) - 1))
    out = None
    for start in range(0, max(1, numbered.count()), QUERIES_PER_PASS):
        some = numbered.where(F.col("query").between(start, start + QUERIES_PER_PASS - 1))
        found = best_documents(documents, [r.text for r in some.orderBy("query").collect()], best)
        found = found.withColumn("query", F.col("query") + start).join(F.broadcast(some.select("query", "item_id")), "query")
        out = found if out is None else out.unionByName(found)
    return out.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
