"""Block-wise top-k Jaccard similarity against a brute-force computation."""

import random

from mentiongraph.operators.similarity import top_k_jaccard


def _brute(sets, k):
    out = set()
    for a in sets:
        sims = {}
        for b in sets:
            if a != b:
                shared = len(sets[a] & sets[b])
                if shared:
                    sims[b] = (shared / len(sets[a] | sets[b]), shared)
        for b, (sim, shared) in sims.items():
            rank = 1 + sum(1 for s, _ in sims.values() if s > sim)
            if rank <= k:
                out.add((a, b, round(sim, 12), shared, rank))
    return out


def test_matches_brute_force_with_ties_and_a_hub_member(spark):
    rng = random.Random(3)
    members = [f"m{i}" for i in range(12)]
    sets = {f"e{i}": set(rng.sample(members, rng.randint(1, 5))) | {"hub"} for i in range(40)}
    sets["twin"] = set(sets["e1"])
    sets["lonely"] = {"nobody-else"}
    rows = [(e, m) for e, ms in sets.items() for m in ms] + [("e1", "m0"), ("e1", "m0"), (None, "m1"), ("e2", None)]
    df = spark.createDataFrame(rows, "entity string, member string")
    sets["e1"].add("m0")
    want = _brute(sets, 3)
    for block in (1000, 6, 1):
        got = {
            (r.entity, r.other, round(r.similarity, 12), r.shared, r.rank)
            for r in top_k_jaccard(df, "entity", "member", 3, block_entities=block).collect()
        }
        assert got == want, block


def test_no_rows_without_shared_members(spark):
    df = spark.createDataFrame([(f"e{i}", f"m{i}") for i in range(5)], "entity string, member string")
    assert top_k_jaccard(df, "entity", "member", 2, block_entities=2).count() == 0
