"""Fixed schemas. Raw text fields are always read as text: no type inference anywhere."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


DRUGS = StructType(_strings("atccode", "drug"))

# Raw article feed rows as landed (both the CSV and the JSON feed).
ARTICLE_FEED = StructType(
    _strings("id", "title", "date", "journal") + [StructField("ingested_at", TimestampType(), True)]
)

# Raw trial feed rows as landed.
TRIAL_FEED = StructType(
    _strings("id", "scientific_title", "date", "journal")
    + [StructField("ingested_at", TimestampType(), True)]
)

# Raw dataset files (CSV / JSON) hold the same four text columns, without arrival time.
ARTICLE_FILE = StructType(_strings("id", "title", "date", "journal"))
TRIAL_FILE = StructType(_strings("id", "scientific_title", "date", "journal"))

PUBLICATION = StructType(
    [
        StructField("id", StringType(), True),
        StructField("title", StringType(), True),
        StructField("date", DateType(), True),
        StructField("journal", StringType(), True),
        StructField("type", StringType(), True),
    ]
)

EDGE = StructType(
    [
        StructField("source_id", StringType(), True),
        StructField("source_name", StringType(), True),
        StructField("destination_id", StringType(), True),
        StructField("date", DateType(), True),
        StructField("journal", StringType(), True),
        StructField("title", StringType(), True),
        StructField("edge_type", StringType(), True),
    ]
)

ARTICLE_ENTRY = StructType(
    [
        StructField("id", StringType(), True),
        StructField("title", StringType(), True),
        StructField("date", DateType(), True),
    ]
)

JOURNAL_ENTRY = StructType(
    [
        StructField("title", StringType(), True),
        StructField("date", DateType(), True),
    ]
)

COMPACT = StructType(
    [
        StructField("atccode", StringType(), True),
        StructField("drug", StringType(), True),
        StructField("pubmed", ArrayType(ARTICLE_ENTRY, True), True),
        StructField("clinical_trials", ArrayType(ARTICLE_ENTRY, True), True),
        StructField("journal", ArrayType(JOURNAL_ENTRY, True), True),
    ]
)

TRANSACTIONS = StructType(
    [
        StructField("date", DateType(), True),
        StructField("client_id", LongType(), True),
        StructField("prod_id", LongType(), True),
        StructField("prod_price", DecimalType(12, 2), True),
        StructField("prod_qty", IntegerType(), True),
        StructField("recorded_at", TimestampType(), True),
    ]
)

PRODUCTS = StructType(
    [
        StructField("prod_id", LongType(), True),
        StructField("prod_type", StringType(), True),
    ]
)
