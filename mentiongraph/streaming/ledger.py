"""Streaming jobs over the till stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from ..functions import utc_midnight
from ..plans.sales import MONEY, line_amount
from ..workspace import materialize
from .common import previous_state, read_batches, run_to_end, till_stream, write_batch

DAY_ROW = StructType([
    StructField("date", DateType(), True), StructField("ventes", DecimalType(38, 2), True),
    StructField("on_time_lines", LongType(), True), StructField("late_lines", LongType(), True),
    StructField("newest", TimestampType(), True),
])


def closes_at(close_days: int = 3) -> F.Column:
    """Midnight UTC that ends the day ``date + close_days``; a line recorded before it is on time."""
    return utc_midnight(F.date_add("date", close_days + 1))


def daily_sales_stream(spark: SparkSession, landing_dir: str, out_dir: str, close_days: int = 3) -> DataFrame:
    """Daily revenue from on-time lines; returns the totals so far.

    ``out_dir/closed_days`` gets the revenue of each day once, in the batch whose arrivals pass the
    day's close, and ``out_dir/late_lines`` the lines recorded after it. Each batch writes one partial row
    per day with the newest arrival it has seen, so a repeated batch emits the same days again in
    place of its first try. Lines come in the order of their recording, as a till log is written.
    """
    partials, late, closed = f"{out_dir}/day_partials", f"{out_dir}/late_lines", f"{out_dir}/closed_days"

    def each(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_on_time", F.col("recorded_at") < closes_at(close_days))
        write_batch(flagged.where(~F.col("_on_time")).drop("_on_time"), late, batch_id)
        write_batch(flagged.groupBy("date").agg(
            F.sum(F.when(F.col("_on_time"), line_amount())).cast(MONEY).alias("ventes"),
            F.count(F.when(F.col("_on_time"), 1)).alias("on_time_lines"),
            F.count(F.when(~F.col("_on_time"), 1)).alias("late_lines"),
            F.max("recorded_at").alias("newest"),
        ), partials, batch_id)
        seen = spark.read.parquet(partials).where(F.col("batch_id") <= batch_id)
        before = seen.where(F.col("batch_id") < batch_id).agg(F.max("newest")).scalar()
        passed = closes_at(close_days) <= seen.agg(F.max("newest")).scalar()
        earlier = F.coalesce(closes_at(close_days) <= before, F.lit(False))
        write_batch(_day_totals(seen.where(passed & ~earlier)).select("date", "ventes", "on_time_lines"), closed, batch_id)

    run_to_end(till_stream(spark, landing_dir).writeStream.foreachBatch(each), f"{out_dir}/_checkpoint")
    return _day_totals(read_batches(spark, partials, DAY_ROW))


def _day_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("date").agg(
        F.sum("ventes").cast(MONEY).alias("ventes"),
        F.sum("on_time_lines").cast("bigint").alias("on_time_lines"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
    )


HOUR_ROW = StructType([
    StructField("hour_start", TimestampType(), True), StructField("client_id", LongType(), True),
    StructField("lines", LongType(), True), StructField("revenue", DecimalType(38, 2), True),
])


def hourly_sales_stream(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Lines, revenue and distinct clients per UTC hour of arrival.

    Batches write per (hour, client) partial totals, so distinct clients stay exact when an
    hour spans batches."""
    partials = f"{out_dir}/hour_partials"
    # whole hours since the epoch are UTC hours in every session time zone
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("recorded_at") / 3600) * 3600)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(hour.alias("hour_start"), "client_id").agg(
            F.count("*").alias("lines"), F.sum(line_amount()).cast(MONEY).alias("revenue")
        ), partials, batch_id)

    run_to_end(till_stream(spark, landing_dir).writeStream.foreachBatch(each), f"{out_dir}/_checkpoint")
    return read_batches(spark, partials, HOUR_ROW).groupBy("hour_start").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count_distinct("client_id").alias("clients"),
    )


SESSION_ROW = StructType([
    StructField("client_id", LongType(), True), StructField("session_start", TimestampType(), True),
    StructField("session_end", TimestampType(), True), StructField("lines", LongType(), True),
    StructField("revenue", DecimalType(38, 2), True), StructField("_has_amount", LongType(), True),
])


def client_sessions_stream(spark: SparkSession, landing_dir: str, out_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits: a client's lines with no gap of more than ``gap_minutes`` between them.

    The state table holds the sessions that a later line can still extend: those that ended within the gap
    before the newest line. A batch merges its lines with them and writes the next version of the state.
    Batches come in the order of recording, so the state is as large as the latest visits, not as all clients. Lines are first summed by client and fixed slot of
    ``gap_minutes``: those of one slot always share a session. That sum starts before the shuffle,
    so a busy client brings at most one row per slot into the window that finds the gaps.
    """
    closed_dir, state_dir = f"{out_dir}/closed", f"{out_dir}/open_state"
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def sessions_of(pieces: DataFrame) -> DataFrame:
        """Merge (client, start, end, lines, revenue) pieces into sessions."""
        w = Window.partitionBy("client_id").orderBy("session_start", "session_end")
        prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
        marked = pieces.withColumn("_new", F.when(prev_end.isNull() | (F.col("session_start") > prev_end + gap), 1).otherwise(0))
        marked = marked.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        return marked.groupBy("client_id", "_sid").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("lines").alias("lines"), F.sum("revenue").cast(MONEY).alias("revenue"),
            F.sum("_has_amount").alias("_has_amount"),
        ).drop("_sid")

    def each(batch: DataFrame, batch_id: int) -> None:
        slot = F.floor(F.unix_seconds("recorded_at") / (60 * gap_minutes))
        pieces = batch.groupBy("client_id", slot.alias("_slot")).agg(
            F.min("recorded_at").alias("session_start"), F.max("recorded_at").alias("session_end"),
            F.count("*").alias("lines"), F.sum(line_amount()).cast(MONEY).alias("revenue"),
            F.count(line_amount()).alias("_has_amount"),
        ).drop("_slot")
        state = previous_state(spark, state_dir, batch_id, SESSION_ROW)
        merged = materialize(sessions_of(pieces.unionByName(state)))
        newest = merged.agg(F.max("session_end")).first()[0]
        still_open = F.coalesce(F.col("session_end") + gap >= F.lit(newest), F.lit(False))
        write_batch(merged.where(~still_open), closed_dir, batch_id)
        write_batch(merged.where(still_open), state_dir, batch_id)

    run_to_end(till_stream(spark, landing_dir).writeStream.foreachBatch(each), f"{out_dir}/_checkpoint")
    closed = read_batches(spark, closed_dir, SESSION_ROW)
    open_now = _latest_state(spark, state_dir)
    both = closed.unionByName(open_now)
    return both.select(
        "client_id", "session_start", "session_end", "lines",
        F.when(F.col("_has_amount") > 0, F.col("revenue")).alias("revenue"),
    )


def _latest_state(spark: SparkSession, state_dir: str) -> DataFrame:
    versions = read_batches_with_id(spark, state_dir)
    if versions is None:
        return spark.createDataFrame([], SESSION_ROW)
    latest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == latest).drop("batch_id")


def read_batches_with_id(spark: SparkSession, sink_dir: str):
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(sink_dir)
    except AnalysisException:
        return None
