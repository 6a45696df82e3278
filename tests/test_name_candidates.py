"""Unknown title words: exact counts, and names that are withheld from the dictionary must score high."""

import re
from collections import Counter

from pyspark.sql import functions as F

from mentiongraph.plans import name_candidates, publication_mart
from mentiongraph.sources import tables


def _words(text):
    return {*re.findall(r"[^\W\d_]+", (text or "").lower())}


def test_withheld_names_score_above_ordinary_words(spark, sf01):
    titles = publication_mart.read_all_feeds(spark, sf01)
    drugs = tables.read_drugs(spark, sf01)
    synonyms = tables.read_table(spark, sf01, "drug_synonyms").select(F.col("synonym").alias("name"))
    run = lambda d: name_candidates.unknown_words(titles, d.select(F.col("drug").alias("name")).unionByName(synonyms)).collect()
    everything, less = run(drugs), run(drugs.where(~F.col("atccode").rlike("[AC]$")))

    known = {w for r in drugs.collect() for w in _words(r.drug)} | {w for r in synonyms.collect() for w in _words(r.name)}
    counts = Counter(w for r in titles.select("title").collect() for w in _words(r.title))
    assert {r.word: r.titles for r in everything} == {w: n for w, n in counts.items() if w not in known}

    ordinary = {r.word for r in everything}
    enough = titles.count() / 10_000
    withheld = [r.score for r in less if r.word not in ordinary and r.titles >= enough]
    others = [r.score for r in less if r.word in ordinary and r.titles >= enough]
    assert len(withheld) >= 5 and all(0 <= s <= 1 for s in withheld + others)
    assert sum(w > o for w in withheld for o in others) >= 0.95 * len(withheld) * len(others)


def test_odd_titles(spark):
    titles = spark.createDataFrame([(None,), ("",), ("a A-b 12",), ("é" * 100_000,), ("known b",)], "title string")
    names = spark.createDataFrame([("Known one",), (None,)], "name string")
    found = {r.word[:3]: r.titles for r in name_candidates.unknown_words(titles, names).collect()}
    assert found == {"a": 1, "b": 2, "ééé": 1}
    assert name_candidates.unknown_words(titles.limit(0), names.limit(0)).isEmpty()
