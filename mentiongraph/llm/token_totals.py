"""Token counts by source, language and tokenizer version, kept current by changes.

Totals are sums, so a change is added to them: a new document adds its count, a removed one takes
it away, and a revised one does both. Each batch of changes is summed into a few rows and written
to a folder of its own under the store. To commit a batch again overwrites that folder, so a batch
that was stopped or repeated counts once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import new_run_folder
from . import bpe

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(documents: DataFrame, tokenizer: str, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, source, lang, tokenizer, n_tokens) of each document; a null text has no tokens."""
    return documents.select(
        "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"),
        (F.octet_length(bpe.encode_text(F.col("text"), vocabulary)) / 4).cast("long").alias("n_tokens"),
    )


def changes_between(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Signed rows that lead from the counts ``before`` to those ``after``.

    A document that is only in one of them gives one row, a revised or moved one gives two, and an
    unchanged one none. ``before`` is None for a new store. Equal rows cancel out one by one, so
    repeated rows keep their number.
    """
    columns = ["doc_id", *KEYS, "n_tokens"]
    signed = after.select(*columns, F.lit(1).alias("sign"))
    if before is None:
        return signed
    both = signed.unionByName(before.select(*columns, F.lit(-1).alias("sign")))
    return both.groupBy(columns).agg(F.sum("sign").alias("sign")).where("sign != 0")


def commit(changes: DataFrame, store: str, batch: int) -> None:
    """Add signed ``changes`` to ``store`` as ``batch``, in place of an earlier try of that batch."""
    sums = changes.groupBy(KEYS).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens")
    )
    sums.coalesce(1).write.mode("overwrite").parquet(f"{store}/batch={int(batch)}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all batches; groups without documents are left out."""
    sums = "source string, lang string, tokenizer string, documents long, tokens long"
    try:
        batches = spark.read.schema(f"{sums}, batch int").parquet(store)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], sums)
    summed = batches.groupBy(KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents != 0")


def document_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every document into a new store as its first batch, and read the totals."""
    store = new_run_folder(spark, "token_totals")
    counts = count_tokens(read_table(spark, data_dir, "documents"), bpe.VOCABULARY_FILE.partition(".")[0])
    commit(changes_between(None, counts), store, batch=1)
    return totals(spark, store)
