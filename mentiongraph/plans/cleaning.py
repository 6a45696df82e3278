"""Cleaning of the dictionary and of the publication feeds.

The feeds are cleaned differently, as the study defined them:

* dictionary: names lower-cased, nothing else (padding, repeats and nulls stay);
* articles (both feeds): dates parsed, escape text deleted from title and journal, both
  lower-cased, tagged ``pubmed``, and a missing id (null or empty) replaced by a generated one;
* trials: dates parsed, escape text deleted, whitespace runs collapsed, lower-cased, tagged
  ``clinical_trials``; ids are kept as they are.

Cleaning never drops, adds or deduplicates rows. Every step is a built-in expression, so a
cleaner is one projection fused into the scan's whole-stage-codegen pipeline. Only the id fill
shuffles, and only the rows that lack an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import collapse_whitespace, parse_publication_date, strip_hex_escapes
from ..sources import tables
from ..sources.tables import CLINICAL_TRIALS, PUBMED

PUBLICATION_COLUMNS = ["id", "title", "date", "journal", "type"]
GENERATED_ID_PREFIX = "gen-"
# Copies of one id-less row are generated back in chunks of this many rows, one task per chunk.
GENERATED_ID_CHUNK = 1_000_000


def clean_dictionary(drugs: DataFrame) -> DataFrame:
    """Lower-case drug names (Unicode rules; accents and padding stay); codes untouched."""
    return drugs.select("atccode", F.lower("drug").alias("drug"))


def _missing_id(c: str = "id"):
    return F.col(c).isNull() | (F.col(c) == "")


def assign_generated_ids(raw: DataFrame, raw_columns=("feed", "id", "title", "date", "journal", "ingested_at"),
                         chunk_rows: int = GENERATED_ID_CHUNK) -> DataFrame:
    """Replace a null or empty ``id`` by ``gen-<md5>-<n>``; other ids stay exactly as they are.

    ``<md5>`` hashes the row's raw fields (feed, title, date, journal, arrival time, and whether
    the id was null or empty); ``<n>`` numbers rows with the same hash, so exact repeats still
    get distinct ids. The id depends only on the row's own content, never on partitioning or
    on which other rows are present: reruns, incremental runs and restarted streams give every
    row the same id. The prefix keeps generated ids apart from the feeds' numeric ids.

    Rows with an id pass through untouched. Rows without one are counted per distinct row
    (map-side partial aggregation, so one row repeated a billion times is one row in the
    shuffle); each distinct row's numbers then start after those of the distinct rows before it
    with the same hash, and its copies are generated back in chunks of ``chunk_rows``, each
    chunk in its own task, so a hot repeated row is never numbered by one task.
    """
    cols = list(raw.columns)
    present = [c for c in raw_columns if c in cols]
    keyed = raw.where(~_missing_id())
    fields = [
        F.unix_micros(F.col(c)).alias(c) if c == "ingested_at" else F.col(c) for c in present
    ]
    digest = F.md5(F.to_json(F.struct(*fields)))
    order = [F.col(c).asc_nulls_first() for c in cols]
    distinct_rows = raw.where(_missing_id()).groupBy(*cols).agg(F.count("*").alias("_copies"))
    distinct_rows = distinct_rows.withColumn("_h", digest)
    before = Window.partitionBy("_h").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = distinct_rows.withColumn("_first", F.coalesce(F.sum("_copies").over(before), F.lit(0)) + 1)
    chunks = offsets.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk_rows).cast("long")))
    ).repartition("_h", "_chunk")
    chunk_start = F.col("_first") + F.col("_chunk") * chunk_rows
    chunk_end = F.col("_first") + F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk_rows) - 1
    numbered = chunks.withColumn("_n", F.explode(F.sequence(chunk_start, chunk_end))).withColumn(
        "id", F.concat(F.lit(GENERATED_ID_PREFIX), F.col("_h"), F.lit("-"), F.col("_n").cast("string"))
    )
    return keyed.unionByName(numbered.select(cols))


def clean_article_rows(raw: DataFrame, extra=()) -> DataFrame:
    """Clean raw article rows (ids already filled); keeps the ``extra`` raw columns after the five."""
    return raw.select(
        F.col("id"),
        F.lower(strip_hex_escapes("title")).alias("title"),
        parse_publication_date("date").alias("date"),
        F.lower(strip_hex_escapes("journal")).alias("journal"),
        F.lit(PUBMED).alias("type"),
        *extra,
    )


def clean_trial_rows(raw: DataFrame, extra=()) -> DataFrame:
    """Clean raw trial rows (``scientific_title`` or ``title``); ids are kept as they are."""
    title = "scientific_title" if "scientific_title" in raw.columns else "title"
    return raw.select(
        F.col("id"),
        F.lower(collapse_whitespace(strip_hex_escapes(title))).alias("title"),
        parse_publication_date("date").alias("date"),
        F.lower(collapse_whitespace(strip_hex_escapes("journal"))).alias("journal"),
        F.lit(CLINICAL_TRIALS).alias("type"),
        *extra,
    )


def clean_raw_feeds(raw: DataFrame, extra=()) -> DataFrame:
    """Clean rows of the combined raw feed shape (feed, id, title, date, journal, ...).

    Article rows get generated ids; trial rows are cleaned with whitespace collapsing.
    """
    is_trial = F.col("feed").isin(*tables.TRIAL_FEEDS)
    articles = assign_generated_ids(raw.where(~is_trial))
    return clean_article_rows(articles, extra).unionByName(clean_trial_rows(raw.where(is_trial), extra))


def unparsed_dates(raw: DataFrame) -> DataFrame:
    """Raw rows whose date is not null yet matches no accepted form."""
    return raw.where(F.col("date").isNotNull() & parse_publication_date("date").isNull())


# --- jobs over a data folder -------------------------------------------------------------


def load_clean_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_dictionary(tables.read_drugs(spark, data_dir))


def load_clean_articles(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    raw = tables.read_article_feeds(spark, data_dir)
    return clean_article_rows(assign_generated_ids(raw), extra)


def load_clean_trials(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return clean_trial_rows(tables.read_trial_feed(spark, data_dir), extra)


def load_publications(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """All cleaned publications of the three feeds, in the shared shape (plus ``extra``)."""
    return load_clean_articles(spark, data_dir, extra).unionByName(
        load_clean_trials(spark, data_dir, extra)
    )


def _report_unparsed(raw: DataFrame, report_dir: str | None) -> None:
    if report_dir:
        unparsed_dates(raw).write.mode("overwrite").parquet(report_dir)


def clean_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned dictionary, one row per input row."""
    return load_clean_dictionary(spark, data_dir)


def clean_pubmed(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Both article feeds cleaned into the publication shape; unparsed dates are reported."""
    from ..workspace import new_run_folder

    raw = tables.read_article_feeds(spark, data_dir)
    _report_unparsed(raw, report_dir or new_run_folder(spark, "clean_pubmed") + "/unparsed_dates")
    return clean_article_rows(assign_generated_ids(raw))


def clean_clinical_trials(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The trial feed cleaned into the publication shape; unparsed dates are reported."""
    from ..workspace import new_run_folder

    raw = tables.read_trial_feed(spark, data_dir)
    _report_unparsed(raw, report_dir or new_run_folder(spark, "clean_clinical_trials") + "/unparsed_dates")
    return clean_trial_rows(raw)


def clean_raw_feeds_without_ids(raw: DataFrame, extra=("feed", "ingested_at")) -> DataFrame:
    """Clean rows of the combined raw feed shape without generating ids.

    Raw ids are kept, with an empty id read as null. This needs no shuffle, so reports that
    do not use generated ids stay a single scan-and-project stage.
    """
    is_trial = F.col("feed").isin(*tables.TRIAL_FEEDS)
    keep = [c for c in extra if c in raw.columns]
    articles = clean_article_rows(raw.where(~is_trial), keep)
    trials = clean_trial_rows(raw.where(is_trial), keep)
    both = articles.unionByName(trials)
    return both.withColumn("id", F.when(F.col("id") != "", F.col("id")))


# --- reference SQL (DuckDB) over the raw tables, for tests ----------------------------------

# The cleaning rules restated in SQL, as common table expressions ``dictionary`` and
# ``publications``. Article rows without an id get a distinct placeholder key in ``pub_key``
# (their generated ids are distinct too); other rows keep their raw id. ``raw_id`` is the raw id
# with an empty id read as null, and ``ingested_at`` the arrival time.
_SQL_DATE = r"""COALESCE(
      CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(t, '%Y-%m-%d')::DATE END,
      CASE WHEN regexp_full_match(t, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}') THEN try_strptime(t, '%d %B %Y')::DATE END,
      CASE WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(t, '%d/%m/%Y')::DATE END)"""
_SQL_NO_ESCAPES = r"regexp_replace({c}, '\\x[0-9a-fA-F]+', '', 'g')"
_SQL_COLLAPSED = r"regexp_replace(" + _SQL_NO_ESCAPES + r", '[ \t\n\r\f\v]{{2,}}', ' ', 'g')"

CLEANED_TABLES_SQL = f"""
dictionary AS (SELECT atccode, lower(drug) AS drug FROM drugs),
_articles AS (
  SELECT id, title, date, journal, ingested_at FROM pubmed_csv
  UNION ALL SELECT id, title, date, journal, ingested_at FROM pubmed_json),
_articles_keyed AS (
  SELECT *, trim(regexp_replace(date, '[ \\t\\n\\r\\f\\v]+', ' ', 'g')) AS t,
         CASE WHEN id IS NULL OR id = '' THEN 'missing-id:' || row_number() OVER () ELSE id END AS pub_key
  FROM _articles),
_trials AS (
  SELECT id, scientific_title AS title, date, journal, ingested_at,
         trim(regexp_replace(date, '[ \\t\\n\\r\\f\\v]+', ' ', 'g')) AS t
  FROM clinical_trials),
publications AS (
  SELECT pub_key, lower({_SQL_NO_ESCAPES.format(c="title")}) AS title, {_SQL_DATE} AS date,
         lower({_SQL_NO_ESCAPES.format(c="journal")}) AS journal, 'pubmed' AS type,
         nullif(id, '') AS raw_id, ingested_at
  FROM _articles_keyed
  UNION ALL
  SELECT id AS pub_key, lower({_SQL_COLLAPSED.format(c="title")}) AS title, {_SQL_DATE} AS date,
         lower({_SQL_COLLAPSED.format(c="journal")}) AS journal, 'clinical_trials' AS type,
         nullif(id, '') AS raw_id, ingested_at
  FROM _trials)
"""

CLEAN_DRUGS_SQL = "SELECT atccode, lower(drug) AS drug FROM drugs"

CLEAN_CLINICAL_TRIALS_SQL = f"""
WITH {CLEANED_TABLES_SQL}
SELECT pub_key AS id, title, date, journal, type FROM publications WHERE type = 'clinical_trials'
"""
