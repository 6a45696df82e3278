"""Functions of whole texts in Python workers, with bounded memory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Rows that a Python worker holds at a time. Spark's own setting of 10,000 suits numbers, not long texts.
ROWS_PER_BATCH = 500


def short_batches() -> None:
    """Send at most ``ROWS_PER_BATCH`` rows at a time to Python workers of this session; a lower setting stays."""
    spark, name = SparkSession.active(), "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= ROWS_PER_BATCH:
        spark.conf.set(name, str(ROWS_PER_BATCH))


def text_udf(result: str):
    """``arrow_udf`` for columns of texts."""
    short_batches()
    return F.arrow_udf(result)
