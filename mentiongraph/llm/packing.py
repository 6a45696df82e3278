"""Packing tokenised documents into training sequences of one length.

The packing is planned over a histogram of lengths instead of over documents. Best fit, longest
first, puts all pieces of one length at once: into the sequences whose remaining room suits them
best, several to a sequence where they fit. The histogram has at most one row per length up to the
sequence length, and the plan a few rows for each of those, whatever the size of the corpus. A
document then takes the slot that its rank among the pieces of its length names.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import materialize
from . import bpe
from .arrow import short_batches

SEQUENCE_LENGTH = 2048
#: Id that ends each document in a sequence.
DOCUMENT_END = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, split int, nth long"


class Slots(NamedTuple):
    """Places for the pieces of one length with ranks from ``first_rank`` to below ``end_rank``.

    Each sequence from ``first_sequence`` on takes ``per_sequence`` of them, from ``offset`` on.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_slots(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[Slots]:
    """Best-fit places for ``counts[length]`` pieces of each length."""
    plan: list[Slots] = []
    rooms: list[int] = []  # the rooms that some open sequence has, ascending
    open_: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, sequences) of each run
    sequences = 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_:
                open_[room] = []
                insort(rooms, room)
            open_[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            per = room // length
            # full sequences take ``per`` pieces each, and one more takes what is left
            for count, take in ((min(n, left // per), per), (1, left % per)):
                if count and n and take and left and take <= left:
                    plan.append(Slots(length, rank, rank + count * take, first, take, capacity - room))
                    leave(room - take * length, first, count)
                    rank, left, first, n = rank + count * take, left - count * take, first + count, n - count
                if left >= per:
                    break
            leave(room, first, n)
    return plan


def cut_documents(documents: DataFrame, capacity: int = SEQUENCE_LENGTH, vocabulary: str | None = None) -> DataFrame:
    """The pieces of each document's ids, with the id that ends it; only longer ones are cut.

    ``split`` and ``nth`` number the pieces of one length: ``nth`` counts them within a split.
    Null and empty texts have one piece of length 1. Needs ``doc_id`` and ``text``.
    """
    short_batches()
    path = bpe.vocabulary_path(vocabulary)
    end = DOCUMENT_END.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, split = bpe.load(path), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, crc32(own), split, seen[length]))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], PIECE_SCHEMA.names).cast(PIECE_SCHEMA)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


PIECE_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
    + [("ids_crc32", pa.int64()), ("split", pa.int32()), ("nth", pa.int64())]
)


def pack(documents: DataFrame, capacity: int = SEQUENCE_LENGTH, vocabulary: str | None = None) -> DataFrame:
    """Place every document in as few sequences of ``capacity`` ids as best fit finds.

    One row per piece: its document and place there (``piece``, ``start``, ``length``), the CRC-32 of
    its ids, and its place in a sequence (``sequence_id``, ``offset``), which leaves no gaps.
    """
    spark = documents.sparkSession
    pieces = materialize(cut_documents(documents, capacity, vocabulary))
    per_split = materialize(pieces.groupBy("length", "split").agg(F.count("*").alias("n")))
    # at most one row per length: no more than ``capacity`` of them
    counts = {r.length: r.n for r in per_split.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_slots(counts, capacity),
        "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long",
    )
    before = Window.partitionBy("length").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_split.select("length", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["length", "split"]).withColumn("rank", F.col("base") + F.col("nth"))
    in_slots = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    place = F.col("rank") - F.col("first_rank")
    return (
        # the plan's size depends on the sequence length alone
        ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & in_slots)
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.expr("(rank - first_rank) div per_sequence")).alias("sequence_id"),
            (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 2,048 ids."""
    return pack(read_table(spark, data_dir, "documents"))
