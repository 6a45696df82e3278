"""Analytics over the drug mention edges.

Every report here starts from the edges of the granular graph (or, where it says so, from the
cleaned dictionary and publications), and is a plain DataFrame aggregation: grouped counts and
distinct counts with map-side partial aggregation, per-group ranks over already-aggregated
rows, and joins against tables bounded by the dictionary's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import whole_word_pattern
from ..operators.linking import link_mentions
from ..operators.ranking import global_rank, rank_within
from ..sources import tables
from ..sources.tables import CLINICAL_TRIALS, PUBMED
from ..workspace import materialize
from . import cleaning, graph


def _count_type(label: str) -> F.Column:
    return F.count(F.when(F.col("edge_type") == label, 1))


def journal_drug_counts_report(edges: DataFrame) -> DataFrame:
    counts = edges.groupBy("journal", "date").agg(
        F.count("*").alias("edges"),
        _count_type(PUBMED).alias("pubmed_edges"),
        _count_type(CLINICAL_TRIALS).alias("trial_edges"),
        F.count_distinct("source_id").alias("drug_codes"),
        F.count_distinct("source_name").alias("drug_names"),
    )
    return global_rank(counts, "drug_codes", rank_col="code_rank")


def drug_mention_counts_report(dictionary: DataFrame, publications: DataFrame) -> DataFrame:
    """Counts per distinct dictionary pair; repeated dictionary rows are linked once."""
    pairs = dictionary.where(F.col("drug").isNotNull()).select("atccode", "drug").distinct()
    edges = graph.link_publications(pairs, publications)
    stats = edges.groupBy(F.col("source_id").alias("atccode"), F.col("source_name").alias("drug")).agg(
        _count_type(PUBMED).alias("pubmed_edges"),
        _count_type(CLINICAL_TRIALS).alias("trial_edges"),
        F.count_distinct("journal").alias("journals"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    out = pairs.join(stats, ["atccode", "drug"], "left")
    return out.select(
        "atccode", "drug",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pubmed_edges", "trial_edges", "journals")],
        "first_date", "last_date",
    )


def word_bounded_mentions_report(dictionary: DataFrame, publications: DataFrame) -> DataFrame:
    """Per distinct dictionary pair: its title links, how many of them are whole-word mentions
    (some occurrence of the name has no letter or digit right before or after it), and how many
    only occur inside longer words (``amine`` in ``vitamine``). The share of fragment links
    tells how far the literal-substring rule over-links a name.

    The word check runs on the linked edges only, as a JVM regex per edge; the counts aggregate
    map-side, so a name linked to a third of all titles adds one row per map task to the shuffle.
    """
    pairs = dictionary.where(F.col("drug").isNotNull()).select("atccode", "drug").distinct()
    edges = graph.link_publications(pairs, publications)
    whole = (F.length("source_name") > 0) & F.regexp_like("title", whole_word_pattern("source_name"))
    stats = edges.groupBy(F.col("source_id").alias("_code"), F.col("source_name").alias("_name")).agg(
        F.count("*").alias("_links"), F.count(F.when(whole, 1)).alias("_words")
    )
    out = pairs.join(stats, pairs["atccode"].eqNullSafe(stats["_code"]) & (pairs["drug"] == stats["_name"]), "left")
    links = F.coalesce("_links", F.lit(0)).cast("bigint")
    words = F.coalesce("_words", F.lit(0)).cast("bigint")
    return out.select(
        "atccode", "drug", links.alias("links"), words.alias("word_links"),
        (links - words).alias("fragment_links"),
        F.when(links > 0, (links - words) / links).alias("fragment_share"),
    )


def trial_to_article_lag_report(dictionary: DataFrame, publications: DataFrame) -> DataFrame:
    """Per distinct dictionary pair: how long articles follow trials. For each dated article
    mention of the name in a journal, the lag is the days since the latest trial mention of the
    name in the same journal on or before the article's date; articles with no such trial are
    left out. Returns the number of articles with a lag, and the exact median and 90th
    percentile of the lags (interpolated between neighbouring values).

    This is an as-of lookup, not a pairing of trials with articles: mentions are first folded
    to one row per (name, journal, day), so a window over one (name, journal) sees at most one
    row per calendar day however many mentions fall on it, and a running maximum of the trial
    days carries the latest trial forward. The percentiles weight each day's lag by its article
    count; the aggregation keeps one counter per distinct lag, combined map-side.
    """
    pairs = dictionary.where(F.col("drug").isNotNull()).select("atccode", "drug").distinct()
    edges = graph.link_publications(pairs, publications)
    dated = edges.where(F.col("journal").isNotNull() & F.col("date").isNotNull())
    key = [F.col("source_id").alias("atccode"), F.col("source_name").alias("drug"), "journal"]
    per_day = dated.groupBy(*key, "date").agg(
        _count_type(PUBMED).alias("_articles"),
        F.max(F.col("edge_type") == CLINICAL_TRIALS).alias("_trial"),
    )
    so_far = Window.partitionBy("atccode", "drug", "journal").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_trial = F.max(F.when(F.col("_trial"), F.col("date"))).over(so_far)
    lags = per_day.withColumn("_lag", F.datediff("date", last_trial)).where(
        (F.col("_articles") > 0) & F.col("_lag").isNotNull()
    )
    return lags.groupBy("atccode", "drug").agg(
        F.sum("_articles").alias("articles"),
        F.percentile("_lag", F.lit(0.5), F.col("_articles")).alias("median_lag_days"),
        F.percentile("_lag", F.lit(0.9), F.col("_articles")).alias("p90_lag_days"),
    )


def journal_drug_trend_report(dictionary: DataFrame, publications: DataFrame, k: int = 3,
                              months: int = 12) -> DataFrame:
    """Per journal, the ``k`` names (ties kept) whose share of the journal's links rises the
    fastest over the last ``months`` calendar months of the data (ending at the latest month
    with a dated, journal-bearing link anywhere).

    A name's share in a month is its links in the journal that month over all the journal's
    links that month. The trend is the least-squares slope of share against month number,
    over the months in which the journal has any link; a month where the journal is active but
    the name is absent counts as share 0. Only rising names (slope > 0) of journals active in
    at least two months are kept. The slope is rounded to 1e-10 so that floating-point
    summation order cannot split a tie.

    The zero months are never listed: the slope is n*Sxy - Sx*Sy over n*Sxx - Sx^2, where n,
    Sx and Sxx are sums over the journal's active months and Sy, Sxy are sums over the months
    in which the name appears (the zero months add nothing to them). All sums aggregate
    map-side; the rank runs over one row per (journal, name).
    """
    pairs = dictionary.where(F.col("drug").isNotNull()).select("atccode", "drug").distinct()
    edges = graph.link_publications(pairs, publications)
    dated = edges.where(F.col("journal").isNotNull() & F.col("date").isNotNull())
    # Links folded per (journal, name, month) and written once: both the latest month and the
    # fit read this table, so the cleaning and linking upstream run once.
    monthly = materialize(dated.groupBy(
        "journal", F.col("source_name").alias("drug"), F.trunc("date", "month").alias("month")
    ).agg(F.count("*").alias("_c")))
    start = F.add_months(F.lit(monthly.agg(F.max("month")).scalar()), 1 - months)
    per_name = monthly.where(F.col("month") >= start).withColumn("_x", F.months_between("month", start).cast("int"))
    per_month = per_name.groupBy("journal", "_x").agg(F.sum("_c").alias("_total"))
    journal_fit = per_month.groupBy("journal").agg(
        F.count("*").alias("months"), F.sum("_x").alias("_sx"), F.sum(F.col("_x") * F.col("_x")).alias("_sxx")
    )
    shares = per_name.join(per_month, ["journal", "_x"]).withColumn("_y", F.col("_c") / F.col("_total"))
    name_fit = shares.groupBy("journal", "drug").agg(
        F.sum("_c").alias("mentions"), F.sum("_y").alias("_sy"), F.sum(F.col("_x") * F.col("_y")).alias("_sxy")
    )
    n, sx, sxx = F.col("months"), F.col("_sx"), F.col("_sxx")
    slope = (n * F.col("_sxy") - sx * F.col("_sy")) / (n * sxx - sx * sx)
    fit = name_fit.join(journal_fit, "journal").where(n >= 2).withColumn("share_slope", F.round(slope, 10))
    rising = fit.where(F.col("share_slope") > 0)
    return rank_within(rising, ["journal"], "share_slope", k).select(
        "journal", "drug", "months", "mentions", "share_slope", "rank"
    )


def drug_monthly_mentions_report(edges: DataFrame) -> DataFrame:
    dated = edges.where(F.col("date").isNotNull())
    return dated.groupBy(F.col("source_name").alias("drug"), F.trunc("date", "month").alias("month")).agg(
        _count_type(PUBMED).alias("pubmed_edges"),
        _count_type(CLINICAL_TRIALS).alias("trial_edges"),
        F.count_distinct("journal").alias("journals"),
    )


def journal_top_drugs_report(edges: DataFrame, k: int = 3) -> DataFrame:
    per = edges.where(F.col("journal").isNotNull()).groupBy("journal", F.col("source_name").alias("drug")).agg(
        F.count("*").alias("edges")
    )
    return rank_within(per, ["journal"], "edges", k).select("journal", "drug", "edges", "rank")


def drug_first_mention_report(edges: DataFrame) -> DataFrame:
    dated = edges.where(F.col("date").isNotNull()).select(
        F.col("source_name").alias("drug"), "date", "journal", "edge_type"
    )
    days = dated.groupBy("drug", "date").agg(
        F.count_if(F.col("edge_type") == PUBMED).alias("articles"),
        F.count_if(F.col("edge_type") == CLINICAL_TRIALS).alias("trials"),
        F.min("journal").alias("journal"), F.count("*").alias("edges"),
    )
    return days.groupBy("drug").agg(
        F.min(F.when(F.col("articles") > 0, F.col("date"))).alias("first_pubmed"),
        F.min(F.when(F.col("trials") > 0, F.col("date"))).alias("first_trial"),
        F.min("date").alias("first_date"),
        F.min_by("journal", "date").alias("first_journal"),
        F.min_by("edges", "date").alias("edges_on_first_date"),
    )


def unmentioned_drugs_report(dictionary: DataFrame, publications: DataFrame) -> DataFrame:
    pairs = dictionary.groupBy("atccode", "drug").agg(F.count("*").alias("dictionary_rows"))
    named = pairs.where(F.col("drug").isNotNull()).select("atccode", "drug")
    linked = link_mentions(named, publications.select("title")).select("atccode", "drug").distinct()
    return pairs.join(linked, ["atccode", "drug"], "left_anti")


def names_by_publication(edges: DataFrame) -> DataFrame:
    """The distinct sets of names that publications are linked to, with how many publications and articles have each."""
    pub = ["edge_type", "destination_id", "title", "date", "journal"]
    sets = edges.groupBy(*pub).agg(F.sort_array(F.collect_set("source_name")).alias("names"))
    return sets.groupBy("names").agg(
        F.count("*").alias("_w"), F.count(F.when(F.col("edge_type") == PUBMED, 1)).alias("_wp")
    )


def drug_cooccurrence_report(edges: DataFrame) -> DataFrame:
    """Pairs of names linked to a common publication."""
    return cooccurring_pairs(names_by_publication(edges))


def cooccurring_pairs(sets: DataFrame) -> DataFrame:
    """Pairs of names in the ``sets`` of ``names_by_publication``.

    Each publication's distinct names are collected (a title holds few names), identical
    name sets are counted once with a weight, and pairs are generated per distinct set.
    """
    weighted = sets.where(F.size("names") >= 2)
    pairs = weighted.select(
        F.explode(
            F.expr(
                "flatten(transform(names, (a, i) -> "
                "transform(slice(names, i + 2, size(names)), b -> named_struct('drug_a', a, 'drug_b', b))))"
            )
        ).alias("p"),
        "_w", "_wp",
    )
    return pairs.groupBy(F.col("p.drug_a").alias("drug_a"), F.col("p.drug_b").alias("drug_b")).agg(
        F.sum("_w").alias("publications"), F.sum("_wp").alias("pubmed_publications")
    )


def mention_coverage_by_month_report(dictionary: DataFrame, raw_feeds: DataFrame) -> DataFrame:
    """Coverage per (type, month); each publication row is identified by a scan-order key."""
    cleaned = cleaning.clean_raw_feeds_without_ids(raw_feeds).withColumn("_rk", F.monotonically_increasing_id())
    cleaned = cleaned.withColumn("month", F.trunc("date", "month"))
    totals = cleaned.groupBy("type", "month").agg(
        F.count("*").alias("publications"), F.count("title").alias("with_title")
    )
    names = dictionary.where(F.col("drug").isNotNull()).select("drug").distinct()
    matched = link_mentions(names, cleaned.select("_rk", "title", "type", "month")).select("_rk", "type", "month").distinct()
    hits = matched.groupBy(F.col("type").alias("_type"), F.col("month").alias("_month")).agg(
        F.count("*").alias("mentioning")
    )
    # A null date is its own month, so the months are matched null-safely.
    same_group = (F.col("type") == F.col("_type")) & F.col("month").eqNullSafe(F.col("_month"))
    out = totals.join(hits, same_group, "left").withColumn("mentioning", F.coalesce("mentioning", F.lit(0)))
    share = F.when(F.col("with_title") > 0, F.col("mentioning") / F.col("with_title"))
    return out.select("type", "month", "publications", "with_title",
                      F.col("mentioning").cast("bigint").alias("mentioning"), share.alias("share"))


def cross_feed_drugs_report(edges: DataFrame) -> DataFrame:
    per = edges.groupBy(F.col("source_name").alias("drug")).agg(
        F.min(F.when(F.col("edge_type") == CLINICAL_TRIALS, F.col("date"))).alias("first_trial"),
        F.min(F.when(F.col("edge_type") == PUBMED, F.col("date"))).alias("first_pubmed"),
        _count_type(CLINICAL_TRIALS).alias("trial_edges"),
        _count_type(PUBMED).alias("pubmed_edges"),
    )
    per = per.where(F.col("first_trial").isNotNull() & F.col("first_pubmed").isNotNull())
    return per.select("drug", "first_trial", "first_pubmed",
                      F.datediff("first_pubmed", "first_trial").alias("lead_days"), "trial_edges", "pubmed_edges")


def drug_journal_edges_report(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("journal").isNotNull()).groupBy(F.col("source_name").alias("drug"), "journal").agg(
        F.count("*").alias("weight"),
        F.count_distinct("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def journal_drug_diversity_yearly_report(edges: DataFrame) -> DataFrame:
    dated = edges.where(F.col("journal").isNotNull() & F.col("date").isNotNull())
    per_year = dated.select("journal", F.year("date").alias("year"), F.col("source_name").alias("drug")).distinct()
    first = per_year.groupBy("journal", "drug").agg(F.min("year").alias("_first"))
    marked = per_year.join(first, ["journal", "drug"])
    yearly = marked.groupBy("journal", "year").agg(
        F.count("*").alias("drugs"), F.count(F.when(F.col("year") == F.col("_first"), 1)).alias("new_drugs")
    )
    # One row per journal and year here, so the running total is a small per-journal window.
    running = Window.partitionBy("journal").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return yearly.withColumn("cumulative_drugs", F.sum("new_drugs").over(running).cast("bigint"))


def drug_mention_spikes_report(monthly: DataFrame, history: int = 6, min_mentions: int = 10,
                               factor: float = 3.0) -> DataFrame:
    """Months where a drug's mentions reach ``min_mentions`` and ``factor`` x the mean of its
    ``history`` preceding calendar months (missing months count as 0).

    Each month's count is sent to the ``history`` months that follow it and summed there, so
    months without mentions need no rows and no window is needed.
    """
    m = monthly.select("drug", "month", (F.col("pubmed_edges") + F.col("trial_edges")).alias("m"))
    first = m.groupBy("drug").agg(F.min("month").alias("_first"))
    ahead = F.transform(F.sequence(F.lit(1), F.lit(history)), lambda k: F.add_months(F.col("month"), k))
    spread = m.select("drug", F.explode(ahead).alias("month"), F.col("m").alias("_m"))
    sums = spread.groupBy("drug", "month").agg(F.sum("_m").alias("_s"))
    cand = m.where(F.col("m") >= min_mentions).join(first, "drug").join(sums, ["drug", "month"], "left")
    cand = cand.where(F.add_months("month", -history) >= F.col("_first"))
    baseline = F.coalesce(F.col("_s"), F.lit(0)) / F.lit(float(history))
    cand = cand.withColumn("baseline", baseline).where(F.col("m") >= F.lit(factor) * F.col("baseline"))
    return cand.select("drug", "month", F.col("m").cast("bigint").alias("mentions"), "baseline")


#: Names that the frequent-items summary tracks: counts are then over by less than 0.1 % of all edges.
TRACKED_NAMES = 8192


def approx_top_drugs_report(edges: DataFrame, share: float = 0.01, tracked: int = TRACKED_NAMES) -> DataFrame:
    """Names with at least ``share`` of the edges, by summaries of fixed size that are merged across tasks."""
    most = int(2 / share)  # more names than can have that share
    top = edges.select(F.expr(f"approx_top_k(source_name, {most}, {tracked})").alias("top"), F.count("source_name").alias("total")) \
        .select("total", F.inline("top"))
    return top.where(F.col("count") >= share * F.col("total")).select(F.col("item").alias("drug"), F.col("count").alias("approx_edges"))


def approx_distinct_drugs_per_journal_report(edges: DataFrame, log_size: int = 14) -> DataFrame:
    return edges.groupBy("journal", "date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source_id", log_size)).cast("double").alias("approx_drug_codes")
    )


def mention_counts_large_dictionary_report(word_source: DataFrame, publications: DataFrame,
                                           min_len: int = 6, max_len: int = 8) -> DataFrame:
    """For every word of ``min_len``..``max_len`` letters a-z found in ``word_source`` titles,
    the number of publication rows whose title contains it.

    A word of letters can only occur inside a run of letters, so each title contributes the
    distinct letter substrings of those lengths it holds; they are counted per substring with
    map-side partial aggregation and then matched to the dictionary by equality. The
    dictionary grows with the data, so nothing here is broadcast or compared pairwise.
    """
    words = word_source.select(
        F.explode(F.regexp_extract_all(F.col("title"), F.lit("[a-z]+"), F.lit(0))).alias("word")
    ).where(F.char_length("word").between(min_len, max_len)).distinct()
    lengths = ", ".join(str(k) for k in range(min_len, max_len + 1))
    subs = F.expr(
        f"array_distinct(flatten(transform(regexp_extract_all(title, '[a-z]{{{min_len},}}', 0), r -> "
        f"flatten(transform(array({lengths}), k -> "
        f"IF(char_length(r) >= k, transform(sequence(1, char_length(r) - k + 1), i -> substring(r, i, k)), array()))))))"
    )
    per_title = publications.where(F.col("title").isNotNull()).select(F.explode(subs).alias("word"))
    counts = per_title.groupBy("word").agg(F.count("*").alias("titles"))
    return words.join(counts, "word")


# --- jobs over a data folder -------------------------------------------------------------


def _edges(spark, data_dir):
    return graph.build_edges(spark, data_dir)


def journal_drug_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal_drug_counts_report(_edges(spark, data_dir))


def drug_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_mention_counts_report(
        cleaning.load_clean_dictionary(spark, data_dir), cleaning.load_publications(spark, data_dir)
    )


def word_bounded_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_bounded_mentions_report(
        cleaning.load_clean_dictionary(spark, data_dir), cleaning.load_publications(spark, data_dir)
    )


def trial_to_article_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return trial_to_article_lag_report(
        cleaning.load_clean_dictionary(spark, data_dir), cleaning.load_publications(spark, data_dir)
    )


def journal_drug_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal_drug_trend_report(
        cleaning.load_clean_dictionary(spark, data_dir), cleaning.load_publications(spark, data_dir)
    )


def drug_monthly_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_monthly_mentions_report(_edges(spark, data_dir))


def journal_top_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal_top_drugs_report(_edges(spark, data_dir))


def drug_first_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_first_mention_report(_edges(spark, data_dir))


def unmentioned_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmentioned_drugs_report(
        cleaning.load_clean_dictionary(spark, data_dir),
        cleaning.clean_raw_feeds_without_ids(tables.read_raw_feeds(spark, data_dir)),
    )


def drug_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_cooccurrence_report(_edges(spark, data_dir))


def mention_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_coverage_by_month_report(
        cleaning.load_clean_dictionary(spark, data_dir), tables.read_raw_feeds(spark, data_dir)
    )


def cross_feed_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_feed_drugs_report(_edges(spark, data_dir))


def drug_journal_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_journal_edges_report(_edges(spark, data_dir))


def journal_drug_diversity_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal_drug_diversity_yearly_report(_edges(spark, data_dir))


def drug_mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_mention_spikes_report(drug_monthly_mentions_report(_edges(spark, data_dir)))


def approx_top_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_drugs_report(_edges(spark, data_dir))


def approx_distinct_drugs_per_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_drugs_per_journal_report(_edges(spark, data_dir))


def mention_counts_large_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_raw_feeds(spark, data_dir)
    cleaned = cleaning.clean_raw_feeds_without_ids(raw)
    json_titles = cleaning.clean_raw_feeds_without_ids(raw.where(F.col("feed") == "pubmed_json"))
    return mention_counts_large_dictionary_report(json_titles, cleaned)


# --- reference SQL (DuckDB) over the raw tables, for tests ----------------------------------

# Cleaned tables plus ``edges``: every (dictionary row, publication row) whose title contains
# the name.
MENTION_EDGES_SQL = f"""{cleaning.CLEANED_TABLES_SQL},
edges AS (
  SELECT d.atccode AS source_id, d.drug AS source_name, p.pub_key, p.date, p.journal, p.title, p.type AS edge_type
  FROM dictionary d JOIN publications p ON contains(p.title, d.drug))
"""

JOURNAL_DRUG_COUNTS_SQL = f"""
WITH {MENTION_EDGES_SQL}
SELECT journal, date, count(*) AS edges,
       count(*) FILTER (WHERE edge_type = 'pubmed') AS pubmed_edges,
       count(*) FILTER (WHERE edge_type = 'clinical_trials') AS trial_edges,
       count(DISTINCT source_id) AS drug_codes, count(DISTINCT source_name) AS drug_names,
       rank() OVER (ORDER BY count(DISTINCT source_id) DESC) AS code_rank
FROM edges GROUP BY journal, date
"""

DRUG_MENTION_COUNTS_SQL = f"""
WITH {cleaning.CLEANED_TABLES_SQL},
pairs AS (SELECT DISTINCT atccode, drug FROM dictionary WHERE drug IS NOT NULL)
SELECT p.atccode, p.drug,
       count(*) FILTER (WHERE pub.type = 'pubmed') AS pubmed_edges,
       count(*) FILTER (WHERE pub.type = 'clinical_trials') AS trial_edges,
       count(DISTINCT pub.journal) AS journals, min(pub.date) AS first_date, max(pub.date) AS last_date
FROM pairs p LEFT JOIN publications pub ON contains(pub.title, p.drug)
GROUP BY p.atccode, p.drug
"""

# Whole-word links stated as a scan over every start position of the name in the title, with
# RE2's letter and digit classes for the characters on either side.
WORD_BOUNDED_MENTIONS_SQL = f"""
WITH {cleaning.CLEANED_TABLES_SQL},
pairs AS (SELECT DISTINCT atccode, drug FROM dictionary WHERE drug IS NOT NULL),
links AS (
  SELECT p.atccode, p.drug,
         length(p.drug) > 0 AND len(list_filter(range(1, length(pub.title) - length(p.drug) + 2),
           lambda i: substr(pub.title, i, length(p.drug)) = p.drug
             AND (i = 1 OR NOT regexp_matches(substr(pub.title, i - 1, 1), '[\\p{{L}}\\p{{N}}]'))
             AND (i + length(p.drug) > length(pub.title)
                  OR NOT regexp_matches(substr(pub.title, i + length(p.drug), 1), '[\\p{{L}}\\p{{N}}]')))) > 0 AS whole
  FROM pairs p JOIN publications pub ON contains(pub.title, p.drug)),
stats AS (SELECT atccode, drug, count(*) AS links, count(*) FILTER (WHERE whole) AS word_links
          FROM links GROUP BY atccode, drug)
SELECT p.atccode, p.drug, coalesce(s.links, 0) AS links, coalesce(s.word_links, 0) AS word_links,
       coalesce(s.links, 0) - coalesce(s.word_links, 0) AS fragment_links,
       CASE WHEN s.links > 0 THEN (s.links - s.word_links) / s.links END AS fragment_share
FROM pairs p LEFT JOIN stats s ON p.atccode IS NOT DISTINCT FROM s.atccode AND p.drug = s.drug
"""

# Trial-to-article lags with a correlated lookup of the latest trial day for each article.
TRIAL_TO_ARTICLE_LAG_SQL = f"""
WITH {cleaning.CLEANED_TABLES_SQL},
pairs AS (SELECT DISTINCT atccode, drug FROM dictionary WHERE drug IS NOT NULL),
m AS (SELECT p.atccode, p.drug, pub.journal, pub.date, pub.type
      FROM pairs p JOIN publications pub ON contains(pub.title, p.drug)
      WHERE pub.journal IS NOT NULL AND pub.date IS NOT NULL),
lags AS (
  SELECT a.atccode, a.drug,
         a.date - (SELECT max(t.date) FROM m t
                   WHERE t.type = 'clinical_trials' AND t.atccode IS NOT DISTINCT FROM a.atccode
                     AND t.drug = a.drug AND t.journal = a.journal AND t.date <= a.date) AS lag
  FROM m a WHERE a.type = 'pubmed')
SELECT atccode, drug, count(*) AS articles,
       quantile_cont(lag, 0.5) AS median_lag_days, quantile_cont(lag, 0.9) AS p90_lag_days
FROM lags WHERE lag IS NOT NULL GROUP BY atccode, drug
"""

# Share trends with the zero months listed explicitly and DuckDB's own regression slope.
JOURNAL_DRUG_TREND_SQL = f"""
WITH {cleaning.CLEANED_TABLES_SQL},
pairs AS (SELECT DISTINCT atccode, drug FROM dictionary WHERE drug IS NOT NULL),
e AS (SELECT p.drug, pub.journal, CAST(date_trunc('month', pub.date) AS DATE) AS month
      FROM pairs p JOIN publications pub ON contains(pub.title, p.drug)
      WHERE pub.journal IS NOT NULL AND pub.date IS NOT NULL),
ref AS (SELECT CAST(max(month) - INTERVAL 11 MONTH AS DATE) AS start FROM e),
w AS (SELECT e.*, CAST(datediff('month', ref.start, e.month) AS INTEGER) AS x FROM e, ref WHERE e.month >= ref.start),
jm AS (SELECT journal, x, count(*) AS total FROM w GROUP BY journal, x),
dm AS (SELECT journal, drug, x, count(*) AS c FROM w GROUP BY journal, drug, x),
names AS (SELECT DISTINCT journal, drug FROM dm),
grid AS (
  SELECT n.journal, n.drug, jm.x, CAST(coalesce(dm.c, 0) AS DOUBLE) / jm.total AS share, coalesce(dm.c, 0) AS c
  FROM names n JOIN jm ON n.journal = jm.journal
  LEFT JOIN dm ON dm.journal = n.journal AND dm.drug = n.drug AND dm.x = jm.x),
fit AS (
  SELECT journal, drug, count(*) AS months, sum(c) AS mentions, round(regr_slope(share, x), 10) AS share_slope
  FROM grid GROUP BY journal, drug HAVING count(*) >= 2),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY journal ORDER BY share_slope DESC) AS rank
  FROM fit WHERE share_slope > 0)
SELECT journal, drug, months, mentions, share_slope, rank FROM ranked WHERE rank <= 3
"""

DRUG_MONTHLY_MENTIONS_SQL = f"""
WITH {MENTION_EDGES_SQL}
SELECT source_name AS drug, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) FILTER (WHERE edge_type = 'pubmed') AS pubmed_edges,
       count(*) FILTER (WHERE edge_type = 'clinical_trials') AS trial_edges,
       count(DISTINCT journal) AS journals
FROM edges WHERE date IS NOT NULL GROUP BY 1, 2
"""

JOURNAL_TOP_DRUGS_SQL = f"""
WITH {MENTION_EDGES_SQL},
per AS (SELECT journal, source_name AS drug, count(*) AS edges FROM edges WHERE journal IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY journal ORDER BY edges DESC) AS rank FROM per)
SELECT journal, drug, edges, rank FROM ranked WHERE rank <= 3
"""

DRUG_FIRST_MENTION_SQL = f"""
WITH {MENTION_EDGES_SQL},
dated AS (SELECT * FROM edges WHERE date IS NOT NULL),
firsts AS (
  SELECT source_name AS drug,
         min(date) FILTER (WHERE edge_type = 'pubmed') AS first_pubmed,
         min(date) FILTER (WHERE edge_type = 'clinical_trials') AS first_trial,
         min(date) AS first_date
  FROM dated GROUP BY 1)
SELECT f.drug, f.first_pubmed, f.first_trial, f.first_date,
       min(e.journal) AS first_journal, count(*) AS edges_on_first_date
FROM firsts f JOIN dated e ON e.source_name = f.drug AND e.date = f.first_date
GROUP BY f.drug, f.first_pubmed, f.first_trial, f.first_date
"""

UNMENTIONED_DRUGS_SQL = f"""
WITH {cleaning.CLEANED_TABLES_SQL}
SELECT atccode, drug, count(*) AS dictionary_rows FROM dictionary d
WHERE drug IS NULL OR NOT EXISTS (SELECT 1 FROM publications p WHERE contains(p.title, d.drug))
GROUP BY atccode, drug
"""

DRUG_COOCCURRENCE_SQL = f"""
WITH {MENTION_EDGES_SQL},
named AS (SELECT DISTINCT edge_type, pub_key, title, date, journal, source_name FROM edges)
SELECT a.source_name AS drug_a, b.source_name AS drug_b, count(*) AS publications,
       count(*) FILTER (WHERE a.edge_type = 'pubmed') AS pubmed_publications
FROM named a JOIN named b
  ON a.edge_type = b.edge_type AND a.pub_key IS NOT DISTINCT FROM b.pub_key AND a.title = b.title
 AND a.date IS NOT DISTINCT FROM b.date AND a.journal IS NOT DISTINCT FROM b.journal
 AND a.source_name < b.source_name
GROUP BY 1, 2
"""

MENTION_COVERAGE_BY_MONTH_SQL = f"""
WITH {cleaning.CLEANED_TABLES_SQL},
flagged AS (
  SELECT p.type, CAST(date_trunc('month', p.date) AS DATE) AS month, p.title,
         EXISTS (SELECT 1 FROM dictionary d WHERE d.drug IS NOT NULL AND contains(p.title, d.drug)) AS hit
  FROM publications p)
SELECT type, month, count(*) AS publications, count(title) AS with_title,
       count(*) FILTER (WHERE hit) AS mentioning,
       CASE WHEN count(title) = 0 THEN NULL ELSE (count(*) FILTER (WHERE hit)) / count(title) END AS share
FROM flagged GROUP BY type, month
"""

DRUG_JOURNAL_EDGES_SQL = f"""
WITH {MENTION_EDGES_SQL}
SELECT source_name AS drug, journal, count(*) AS weight, count(DISTINCT date) AS days,
       min(date) AS first_date, max(date) AS last_date
FROM edges WHERE journal IS NOT NULL GROUP BY 1, 2
"""

CROSS_FEED_DRUGS_SQL = f"""
WITH {MENTION_EDGES_SQL},
per AS (
  SELECT source_name AS drug,
         min(date) FILTER (WHERE edge_type = 'clinical_trials') AS first_trial,
         min(date) FILTER (WHERE edge_type = 'pubmed') AS first_pubmed,
         count(*) FILTER (WHERE edge_type = 'clinical_trials') AS trial_edges,
         count(*) FILTER (WHERE edge_type = 'pubmed') AS pubmed_edges
  FROM edges GROUP BY source_name)
SELECT drug, first_trial, first_pubmed, first_pubmed - first_trial AS lead_days, trial_edges, pubmed_edges
FROM per WHERE first_trial IS NOT NULL AND first_pubmed IS NOT NULL
"""

JOURNAL_DRUG_DIVERSITY_YEARLY_SQL = f"""
WITH {MENTION_EDGES_SQL},
named AS (SELECT DISTINCT journal, year(date) AS year, source_name FROM edges
          WHERE journal IS NOT NULL AND date IS NOT NULL),
firsts AS (SELECT journal, source_name, min(year) AS first_year FROM named GROUP BY 1, 2),
years AS (SELECT journal, year, count(*) AS drugs FROM named GROUP BY 1, 2),
news AS (SELECT journal, first_year AS year, count(*) AS new_drugs FROM firsts GROUP BY 1, 2),
cumulative AS (SELECT y.journal, y.year, count(*) AS cumulative_drugs FROM years y
               JOIN firsts f ON f.journal = y.journal AND f.first_year <= y.year GROUP BY 1, 2)
SELECT y.journal, y.year, y.drugs, coalesce(n.new_drugs, 0) AS new_drugs, c.cumulative_drugs
FROM years y LEFT JOIN news n USING (journal, year) JOIN cumulative c USING (journal, year)
"""

DRUG_MENTION_SPIKES_SQL = f"""
WITH {MENTION_EDGES_SQL},
monthly AS (SELECT source_name AS drug, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS m
            FROM edges WHERE date IS NOT NULL GROUP BY 1, 2),
firsts AS (SELECT drug, min(month) AS first_month FROM monthly GROUP BY drug),
scored AS (
  SELECT a.drug, a.month, a.m AS mentions,
         (SELECT coalesce(sum(b.m), 0) FROM monthly b
          WHERE b.drug = a.drug AND b.month >= a.month - INTERVAL 6 MONTH AND b.month < a.month) / 6.0 AS baseline
  FROM monthly a JOIN firsts f USING (drug)
  WHERE a.month - INTERVAL 6 MONTH >= f.first_month)
SELECT drug, month, mentions, baseline FROM scored WHERE mentions >= 10 AND mentions >= 3 * baseline
"""

MENTION_COUNTS_LARGE_DICTIONARY_SQL = f"""
WITH {cleaning.CLEANED_TABLES_SQL},
_json_titles AS (SELECT lower(regexp_replace(title, '\\\\x[0-9a-fA-F]+', '', 'g')) AS title FROM pubmed_json),
words AS (SELECT DISTINCT w AS word FROM (SELECT unnest(regexp_extract_all(title, '[a-z]+')) AS w FROM _json_titles)
          WHERE length(w) BETWEEN 6 AND 8)
SELECT w.word, count(*) AS titles FROM words w JOIN publications p ON contains(p.title, w.word) GROUP BY w.word
"""
