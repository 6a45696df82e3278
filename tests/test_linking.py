from hypothesis import given, settings
from hypothesis import strategies as st

from mentiongraph.operators.linking import link_mentions, link_mentions_nested_loop

from .helpers import bag


def _link(spark, names, titles, **kw):
    d = spark.createDataFrame([(f"C{i}", n) for i, n in enumerate(names)], "atccode string, drug string")
    p = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "id string, title string")
    return d, p, link_mentions(d, p, **kw)


def test_substring_semantics(spark):
    names = ["ethanol", "a%", "", None, "ab", "ethanol", "é"]
    titles = ["methanol", "ethanol or ethanol", "abc", None, "café", "x"]
    d, p, got = _link(spark, names, titles)
    pairs = bag(got.collect(), ["drug", "title"])
    # 'ethanol' twice in the dictionary: two edges per matching title; one per title however often
    assert pairs[("ethanol", "methanol")] == 2
    assert pairs[("ethanol", "ethanol or ethanol")] == 2
    assert ("a%", "abc") not in pairs
    assert pairs[("ab", "abc")] == 1
    assert pairs[("é", "café")] == 1
    # the empty name links to every non-null title
    assert sum(v for (n, _), v in pairs.items() if n == "") == 5
    assert not any(t is None for _, t in pairs)
    assert pairs == bag(link_mentions_nested_loop(d, p).collect(), ["drug", "title"])


def test_shuffle_path_matches_broadcast(spark):
    names = ["abc", "abcd", "bcde", "cd", "zzzzzz", "abcdefgh"]
    titles = ["abcdefgh", "xxabcdxx bcde", "cdcdcd", "", "zzzzz"]
    d, p, got = _link(spark, names, titles, max_broadcast_anchors=0)
    assert bag(got.collect()) == bag(link_mentions_nested_loop(d, p).collect())


@settings(max_examples=15, deadline=None)
@given(
    names=st.lists(st.text(alphabet="abc é", max_size=6), min_size=1, max_size=6),
    titles=st.lists(st.one_of(st.none(), st.text(alphabet="abc é\n", max_size=14)), min_size=1, max_size=6),
)
def test_anchor_join_equals_nested_loop(spark, names, titles):
    d, p, got = _link(spark, names, titles)
    assert bag(got.collect()) == bag(link_mentions_nested_loop(d, p).collect())


def test_titles_are_looked_up_by_word(spark):
    names = ["ros", "vitamin b", "b", " ", "a b", "min b12"]
    titles = ["rosa rosab ros", "vitamin b12 and b", "vitamin c", "xb a b", " ros  ros"]
    d, p, got = _link(spark, names, titles)
    # a name that several words hold, or that spans words, is found once
    assert bag(got.collect()) == bag(link_mentions_nested_loop(d, p).collect())
    # titles are not cut into pieces at every character: only their distinct words are
    _, _, worded = _link(spark, ["ros", "vitamin b"], titles)
    assert "regexp_extract_all" not in worded._jdf.queryExecution().optimizedPlan().toString()
