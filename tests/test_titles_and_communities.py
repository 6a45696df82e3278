"""Communities, misspelled names, title search and follow-up articles against plain brute-force versions."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest

from mentiongraph.operators.communities import modularity_communities
from mentiongraph.plans import spelling, title_search

WORD = re.compile(r"[^\W_]+")


def partitions(items):
    if not items:
        yield []
        return
    for rest in partitions(items[1:]):
        for i in range(len(rest)):
            yield [*rest[:i], [items[0], *rest[i]], *rest[i + 1 :]]
        yield [[items[0]], *rest]


def modularity(groups, links):
    whole, out = sum(w for *_, w in links), 0.0
    for group in map(set, groups):
        inside = sum(w for a, b, w in links if a in group and b in group)
        ends = sum(w * ((a in group) + (b in group)) for a, b, w in links)
        out += inside / whole - (ends / (2 * whole)) ** 2
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_communities_reach_the_best_modularity(spark, seed):
    rng = random.Random(seed)
    names = "abcdefgh"
    links = [(a, b, rng.randint(1, 9)) for i, a in enumerate(names) for b in names[i + 1 :] if rng.random() < 0.5]
    frame = spark.createDataFrame([*links, ("a", "a", 5), ("z", "a", 0)], "src string, dst string, weight long")
    groups = defaultdict(list)
    for r in modularity_communities(frame).collect():
        groups[r.community].append(r.vertex)
    ends = sorted({v for a, b, _ in links for v in (a, b)})
    assert sorted(v for g in groups.values() for v in g) == ends and all(name == min(g) for name, g in groups.items())
    assert modularity(groups.values(), links) >= 0.9 * max(modularity(p, links) for p in partitions(ends))
    assert modularity_communities(frame.limit(0)).count() == 0


def distance(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelled_names_equal_all_comparisons(spark):
    rng = random.Random(3)
    names = ["tetracycline", "isoprenaline", "beta-carotene", "éthanol", "ethanol", "abcd", None, "ethanols", " aspirin ", ""]
    titles = [None, "", "beta carotine and beta  carotene", "ethanol, ethanil; ethanal", "an aspirn, aspirins or aspi", "beta caroten 5"]
    for _ in range(200):  # made-up typing errors
        words = [rng.choice(["study", "of", "ethano", *filter(None, names)]) for _ in range(4)]
        at = rng.randrange(4)
        cut = rng.randrange(len(words[at]) + 1)
        words[at] = words[at][:cut] + rng.choice(["", "x", "é"]) + words[at][cut + rng.randint(0, 1) :]
        titles.append(rng.choice(" ,-").join(words))
    rows = [("pubmed", str(i % 150), t) for i, t in enumerate(titles)]
    reduced = {" ".join(WORD.findall(n or "")) for n in names}
    expected = Counter()
    for kind, number, title in rows:
        words = WORD.findall(title or "")
        for name in reduced:
            size = name.count(" ") + 1
            spellings = {" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}
            if len(name) >= 5 and name not in " ".join(words):
                expected.update((name, s, kind, number, title) for s in spellings - reduced if distance(name, s) == 1)
    dictionary = spark.createDataFrame([("A", n) for n in names], "atccode string, drug string")
    publications = spark.createDataFrame(rows, "type string, id string, title string")
    found = Counter(map(tuple, spelling.misspelled_mentions(dictionary, publications).collect()))
    assert found == expected and len(found) > 20
    assert spelling.misspelled_mentions(dictionary.limit(0), publications).count() == 0


def best_titles(titles, phrase, best):
    wanted, hits = WORD.findall(phrase.lower()), []
    for title, copies in titles.items():
        words = WORD.findall(title)
        stretches = [(b - a, words[a:b]) for a in range(len(words)) for b in range(a + 1, len(words) + 1) if {*wanted} <= {*words[a:b]}]
        if not wanted or not stretches:
            continue
        span = min(n for n, _ in stretches)

        def ordered(words):
            rest = iter(words)
            return all(w in rest for w in wanted)

        hits.append((span, not any(ordered(w) for n, w in stretches if n == span), len(words), title, copies))
    return [(phrase, k, t, span, not apart, copies) for k, (span, apart, _, t, copies) in enumerate(sorted(hits)[:best], 1)]


def test_search_equals_scoring_every_title(spark, scratch):
    rng = random.Random(4)
    titles = [None, "", "...", *(rng.choice([" ", "-", ", "]).join(rng.choices(["pain", "in", "children", "risk", "é"], k=rng.randint(1, 9))) for _ in range(400))]
    frame = spark.createDataFrame([(t,) for t in titles * 2], "title string")
    title_search.build_index(frame, scratch)
    phrases = ["Pain in children", "é risk", "risk", "in in", "absent pain", "!"]
    found = title_search.search(spark, scratch, phrases, 15).collect()
    counts = Counter(t for t in titles * 2 if t is not None)
    assert sorted(map(tuple, found)) == sorted(row for p in phrases for row in best_titles(counts, p, 15))
