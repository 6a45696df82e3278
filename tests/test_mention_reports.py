"""The cleaning, mention and ranking jobs against SQL that states the same results directly
over the raw tables (cleaning rules, a nested-loop substring join and plain aggregates)."""

import unicodedata
from collections import Counter

import pytest

from mentiongraph.plans import cleaning, graph, mentions, network, rankings

from .helpers import assert_same_rows, duck

TABLES = ["drugs", "pubmed_csv", "pubmed_json", "clinical_trials"]

CASES = [
    (cleaning.clean_drugs, cleaning.CLEAN_DRUGS_SQL),
    (cleaning.clean_clinical_trials, cleaning.CLEAN_CLINICAL_TRIALS_SQL),
    (rankings.best_journals, rankings.BEST_JOURNALS_SQL),
    (mentions.journal_drug_counts, mentions.JOURNAL_DRUG_COUNTS_SQL),
    (mentions.drug_mention_counts, mentions.DRUG_MENTION_COUNTS_SQL),
    (mentions.word_bounded_mentions, mentions.WORD_BOUNDED_MENTIONS_SQL),
    (mentions.trial_to_article_lag, mentions.TRIAL_TO_ARTICLE_LAG_SQL),
    (mentions.journal_drug_trend, mentions.JOURNAL_DRUG_TREND_SQL),
    (mentions.drug_monthly_mentions, mentions.DRUG_MONTHLY_MENTIONS_SQL),
    (mentions.journal_top_drugs, mentions.JOURNAL_TOP_DRUGS_SQL),
    (mentions.drug_first_mention, mentions.DRUG_FIRST_MENTION_SQL),
    (mentions.unmentioned_drugs, mentions.UNMENTIONED_DRUGS_SQL),
    (mentions.drug_cooccurrence, mentions.DRUG_COOCCURRENCE_SQL),
    (mentions.mention_coverage_by_month, mentions.MENTION_COVERAGE_BY_MONTH_SQL),
    (mentions.drug_journal_edges, mentions.DRUG_JOURNAL_EDGES_SQL),
    (mentions.cross_feed_drugs, mentions.CROSS_FEED_DRUGS_SQL),
    (mentions.journal_drug_diversity_yearly, mentions.JOURNAL_DRUG_DIVERSITY_YEARLY_SQL),
    (mentions.drug_mention_spikes, mentions.DRUG_MENTION_SPIKES_SQL),
    (mentions.mention_counts_large_dictionary, mentions.MENTION_COUNTS_LARGE_DICTIONARY_SQL),
    (network.similar_journals, network.SIMILAR_JOURNALS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_mention_report_matches_sql(spark, data_root, scale, query, sql):
    folder = f"{data_root}/{scale}"
    got = query(spark, folder).collect()
    assert_same_rows(got, duck(folder, TABLES, sql))


def _word_char(c):
    return unicodedata.category(c)[0] in "LN"


def _whole_word(title, name):
    """Some occurrence of ``name`` in ``title`` with no letter or digit right beside it."""
    n = len(name)
    return n > 0 and any(
        title.startswith(name, i)
        and (i == 0 or not _word_char(title[i - 1]))
        and (i + n == len(title) or not _word_char(title[i + n]))
        for i in range(len(title) - n + 1)
    )


def test_word_bounded_mentions_against_brute_force(spark):
    # Made-up names and titles: regex metacharacters, a quote terminator inside a name, a
    # fragment before a whole word, digits and accents beside the name, repeated rows.
    names = [("A1", "amine"), ("A1", "amine"), ("B2", "c++"), ("C3", "a.b"), ("D4", "x\\Ey"),
             (None, "ol"), ("E5", "zinc"), ("F6", "never")]
    titles = ["vitamine and amine", "vitamine", "amine", "2amine", "amine2", "é amine", "aminé",
              "c++ in trials", "xc++", "xc++ cc", "a.b test", "axb test", "xa.b axb", "path x\\Ey here", "xx\\Ey",
              "ol", "alcohol", "ol-ol", "zinc", "zinc", None, ""]
    dictionary = spark.createDataFrame(names, "atccode string, drug string")
    pubs = spark.createDataFrame(
        [(str(i), t, None, "j", "pubmed") for i, t in enumerate(titles)],
        "id string, title string, date date, journal string, type string",
    )
    got = {(r.atccode, r.drug): (r.links, r.word_links, r.fragment_links, r.fragment_share)
           for r in mentions.word_bounded_mentions_report(dictionary, pubs).collect()}
    want = {}
    for code, name in set(names):
        linked = [t for t in titles if t is not None and name in t]
        words = sum(_whole_word(t, name) for t in linked)
        share = (len(linked) - words) / len(linked) if linked else None
        want[(code, name)] = (len(linked), words, len(linked) - words, share)
    assert got == want
    assert got[("A1", "amine")] == (6, 3, 3, 0.5)
    assert got[(None, "ol")] == (3, 2, 1, 1 / 3)
    assert got[("D4", "x\\Ey")] == (2, 1, 1, 0.5)
    # Unquoted, "a.b" and "c++" would match "axb" and "cc" as whole words.
    assert got[("C3", "a.b")] == (2, 1, 1, 0.5)
    assert got[("B2", "c++")] == (3, 1, 2, 2 / 3)


def test_trial_to_article_lag_hand_computed(spark):
    import datetime as dt

    d = dt.date
    rows = [
        # journal j1: trials on day 1 and day 11; articles on days 0 (before any trial), 1, 11, 21 (twice)
        ("c", d(2020, 1, 1), "j1", "clinical_trials"),
        ("c", d(2020, 1, 11), "j1", "clinical_trials"),
        ("a", d(2019, 12, 31), "j1", "pubmed"),
        ("a", d(2020, 1, 1), "j1", "pubmed"),
        ("a", d(2020, 1, 11), "j1", "pubmed"),
        ("a", d(2020, 1, 21), "j1", "pubmed"),
        ("a", d(2020, 1, 21), "j1", "pubmed"),
        # journal j2 has articles only, so its trial-less articles are left out
        ("a", d(2020, 3, 1), "j2", "pubmed"),
        # undated and journal-less mentions are left out
        ("a", None, "j1", "pubmed"),
        ("c", d(2020, 1, 5), None, "clinical_trials"),
    ]
    pubs = spark.createDataFrame(
        [(str(i), f"zinc {t}", day, j, kind) for i, (t, day, j, kind) in enumerate(rows)],
        "id string, title string, date date, journal string, type string",
    )
    dictionary = spark.createDataFrame([("A1", "zinc"), ("A1", "zinc"), ("B2", "iron")], "atccode string, drug string")
    got = [r.asDict() for r in mentions.trial_to_article_lag_report(dictionary, pubs).collect()]
    # lags 0 (day 1), 0 (day 11), 10, 10 (day 21): median 5, 90th percentile 10
    assert got == [{"atccode": "A1", "drug": "zinc", "articles": 4, "median_lag_days": 5.0, "p90_lag_days": 10.0}]


def test_journal_drug_trend_hand_computed(spark):
    import datetime as dt

    d = dt.date
    rows = [
        ("beta", d(2020, 1, 5), "j"), ("beta", d(2020, 1, 9), "j"),
        ("alpha", d(2020, 2, 1), "j"), ("beta", d(2020, 2, 2), "j"),
        ("alpha", d(2020, 3, 1), "j"), ("alpha", d(2020, 3, 2), "j"), ("alpha", d(2020, 3, 3), "j"),
        ("beta", d(2020, 3, 4), "j"),
        ("alpha", d(2018, 6, 1), "j"),  # before the twelve-month window
        ("alpha", d(2020, 3, 9), "k"),  # journal k is active in one month only
        ("alpha", None, "j"), ("alpha", d(2020, 2, 1), None),
    ]
    pubs = spark.createDataFrame(
        [(str(i), f"{name} study", day, j, "pubmed") for i, (name, day, j) in enumerate(rows)],
        "id string, title string, date date, journal string, type string",
    )
    dictionary = spark.createDataFrame([("A1", "alpha"), ("B2", "beta"), ("B2", "beta")], "atccode string, drug string")
    got = [r.asDict() for r in mentions.journal_drug_trend_report(dictionary, pubs).collect()]
    # shares of alpha in j over January to March: 0, 1/2, 3/4 (slope 0.375); beta falls
    assert got == [{"journal": "j", "drug": "alpha", "months": 3, "mentions": 4, "share_slope": 0.375, "rank": 1}]


def test_most_mentioned_names_are_within_their_bounds(spark, sf01):
    edges = graph.build_edges(spark, sf01).select("source_name")
    exact = Counter(r.source_name for r in edges.collect())
    # many names that are mentioned once
    rare = spark.range(60_000).selectExpr("concat('rare ', id) AS source_name")
    for rows, total in ((edges, exact.total()), (edges.unionByName(rare), exact.total() + 60_000)):
        got = {r.drug: r.approx_edges for r in mentions.approx_top_drugs_report(rows).collect()}
        assert {d for d, n in exact.items() if n >= 0.01 * total} <= set(got)
        assert all(exact[d] >= 0.005 * total and exact[d] <= n <= exact[d] + 0.001 * total for d, n in got.items())


def test_distinct_names_per_journal_are_within_their_bounds(spark, sf01):
    edges = graph.build_edges(spark, sf01)
    exact = {(r.journal, r.date): r.drug_codes for r in mentions.journal_drug_counts_report(edges).collect()}
    got = {(r.journal, r.date): r.approx_drug_codes for r in mentions.approx_distinct_drugs_per_journal_report(edges).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= (1 if n < 10 else 0.15 * n) for k, n in exact.items())
