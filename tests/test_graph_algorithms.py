"""Graph algorithms against exact small-graph computations."""

import random

import numpy as np

from mentiongraph.operators.graph_algorithms import connected_components, weighted_pagerank


def test_pagerank_matches_exact_solution(spark):
    rng = random.Random(5)
    links = [(f"d{rng.randrange(12)}", f"j{rng.randrange(30)}", float(rng.randint(1, 9))) for _ in range(80)]
    links += [("d_lonely", "j_lonely", 2.0)]
    df = spark.createDataFrame(links, "src string, dst string, weight double")
    got = {r.vertex: r.score for r in weighted_pagerank(df).collect()}
    verts = sorted({s for s, _, _ in links} | {d for _, d, _ in links})
    idx = {v: i for i, v in enumerate(verts)}
    w = np.zeros((len(verts), len(verts)))
    for s, d, x in links:
        w[idx[s], idx[d]] += x
        w[idx[d], idx[s]] += x
    p = w / w.sum(axis=1, keepdims=True)
    n = len(verts)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    assert set(got) == set(verts)
    assert max(abs(got[v] - exact[idx[v]]) / exact[idx[v]] for v in verts) < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark):
    rng = random.Random(11)
    names = [f"v{i:02d}" for i in range(40)]
    pairs = [(rng.choice(names), rng.choice(names)) for _ in range(25)] + [("v00", "v00")]
    parent = {v: v for v in names}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in names:
        members.setdefault(find(v), []).append(v)
    want = {v: min(members[find(v)]) for v in names}
    vertices = spark.createDataFrame([(v,) for v in names], "vertex string")
    links = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(vertices, links).collect()}
    assert got == want
