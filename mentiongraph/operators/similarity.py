"""Exact top-k Jaccard similarity between sets, computed block by block.

Each set (``entity``) holds distinct ``member`` values. Listing the pairs of entities that
share a member would emit, for a member held by m entities, m^2 rows in one group; a member
held by most entities makes that quadratic inside a single task. Instead:

1. members are numbered, and each entity becomes one row with the numbers of its members; entities are
   hashed into ``n`` blocks of about ``block_entities`` each;
2. every ordered pair of blocks (x, y) is one group: block x's rows as the left side, block
   y's as the right side. Each row is therefore sent to ``2n`` groups, a bounded replication,
   and every group holds at most two blocks;
3. inside a group, the shared counts of all left/right entity pairs are one dense product of
   two 0/1 matrices (left entities x members, members x right entities), done by numpy;
4. per left entity, the group keeps its ``k`` most similar right entities with ties at the
   k-th value; a final per-entity rank over the kept rows gives the exact top k.

The last step is exact: an entity whose global rank is at most k has at most k - 1 entities
above it, so it is within the top k of its own block and is kept; and every entity kept with a
global rank above k still sees the k best entities (all kept) above it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import materialize
from .joins import join_reference
from .ranking import global_rank, rank_within

DEFAULT_BLOCK_ENTITIES = 2048
_PARTIAL = "entity string, other string, similarity double, shared bigint"


_EMPTY_PARTIAL = pd.DataFrame({
    "entity": pd.Series([], dtype=object), "other": pd.Series([], dtype=object),
    "similarity": pd.Series([], dtype="float64"), "shared": pd.Series([], dtype="int64"),
})


def _matrix(sets: pd.Series, members: np.ndarray) -> np.ndarray:
    """One row per set, with 1 for each of the sorted ``members`` that it holds."""
    out = np.zeros((len(sets), len(members)), dtype=np.float32)
    for row, held in zip(out, sets, strict=True):
        row[np.isin(members, held)] = 1.0
    return out


def _block_top_k(k: int):
    def top(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["_left"]]
        right = pdf[~pdf["_left"]]
        if left.empty or right.empty:
            return _EMPTY_PARTIAL
        left_names, right_names = left["entity"].to_numpy(), right["entity"].to_numpy()
        # a member that only one side has adds to the sizes, not to the shared counts
        common = np.intersect1d(np.concatenate(left["members"].to_list()), np.concatenate(right["members"].to_list()))
        a, b = _matrix(left["members"], common), _matrix(right["members"], common)
        # Counts stay far below 2^24, so float32 products are exact integers.
        shared = (a @ b.T).astype(np.int64)
        size_a, size_b = left["members"].map(len).to_numpy(), right["members"].map(len).to_numpy()
        sim = shared / (size_a[:, None] + size_b[None, :] - shared)
        sim[left_names[:, None] == right_names[None, :]] = 0.0
        if sim.shape[1] > k:
            kth = -np.partition(-sim, k - 1, axis=1)[:, k - 1]
        else:
            kth = np.zeros(sim.shape[0])
        keep = (sim > 0) & (sim >= kth[:, None])
        rows, cols = np.nonzero(keep)
        return pd.DataFrame({
            "entity": left_names[rows], "other": right_names[cols],
            "similarity": sim[rows, cols], "shared": shared[rows, cols],
        })

    return top


def top_k_jaccard(sets: DataFrame, entity: str, member: str, k: int,
                  block_entities: int = DEFAULT_BLOCK_ENTITIES) -> DataFrame:
    """Per entity, the other entities whose member sets have the highest Jaccard similarity
    (above 0), ranked, ties at the k-th place kept: (entity, other, similarity, shared, rank).

    ``sets`` holds one row per (entity, member) pair; repeats are removed here. One count of the
    distinct entities sizes the blocks.
    """
    pairs = sets.select(F.col(entity).alias("entity"), F.col(member).alias("member")).where(
        F.col("entity").isNotNull() & F.col("member").isNotNull()
    ).distinct()
    numbers = global_rank(pairs.select("member").distinct(), "member", rank_col="number")
    numbered = join_reference(pairs, numbers, "member").select("entity", F.col("number").cast("int").alias("number"))
    sets = materialize(numbered.groupBy("entity").agg(F.collect_list("number").alias("members")))
    n_entities = sets.count()
    n_blocks = max(1, math.ceil(n_entities / block_entities))
    block = F.pmod(F.xxhash64("entity"), F.lit(n_blocks))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    as_left = sets.select(block.alias("_lb"), every_block.alias("_rb"), "entity", "members", F.lit(True).alias("_left"))
    as_right = sets.select(every_block.alias("_lb"), block.alias("_rb"), "entity", "members", F.lit(False).alias("_left"))
    partial = as_left.unionByName(as_right).groupBy("_lb", "_rb").applyInPandas(_block_top_k(k), _PARTIAL)
    return rank_within(partial, ["entity"], "similarity", k)
