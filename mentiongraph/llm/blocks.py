"""Comparing the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """``rows`` cut into blocks of about ``block`` members, repeated so that every two blocks of a group meet.

    ``rows`` has the ``size`` of each row's group. Added are ``own``, the block of the member, and ``i``
    and ``j``, the two blocks that meet. Members of different blocks meet once, where ``i < j``; those of
    one block where ``i = j``.
    """
    rows = rows.withColumn("_blocks", F.ceil(F.col("size") / block).cast("int"))
    rows = rows.withColumn("own", F.pmod(F.xxhash64(group, member), F.col("_blocks")).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return rows.withColumns({"i": F.least("own", "_other"), "j": F.greatest("own", "_other")}).drop("_blocks", "_other")
