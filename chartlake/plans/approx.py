"""Approximate summaries of the silver history: distinct counts, quantiles, heavy hitters.

Sketches are Spark's built-in aggregates (HyperLogLog++ for distinct counts,
Greenwald-Khanna for quantiles); they merge map-side, so a hot region or
month costs one small sketch per task instead of a shuffle of all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import session
from chartlake.operators import entries as E
from chartlake.sources import tables

# HyperLogLog++ relative standard deviation: 1% keeps estimates within 5%
# (five standard deviations) of the exact count.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_videos(history: DataFrame) -> DataFrame:
    """Estimated distinct videos per region and month (HyperLogLog++)."""
    rows = history.where(F.col("video_id").isNotNull())
    return rows.groupBy("region", F.substring("process_date", 1, 7).alias("month")).agg(
        F.approx_count_distinct("video_id", rsd=DISTINCT_RSD).cast("bigint").alias("est_videos")
    )


def approx_view_quantiles(history: DataFrame) -> DataFrame:
    """Per chart: exact entry count and approximate median and 90th percentile of views."""
    e = E.chart_entries(history).where(F.col("view_count").isNotNull())
    q = F.percentile_approx("view_count", [0.5, 0.9], QUANTILE_ACCURACY)
    return e.groupBy("region", "process_date").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "region",
        "process_date",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


def approx_channel_heavy_hitters(history: DataFrame, share: float = 0.01) -> DataFrame:
    """Channels holding at least ``share`` of a region's chart entries.

    Per-channel counts are combined map-side before the shuffle, so a hot
    channel or region contributes one partial count per task.  The counts are
    exact, which is within any tolerance the estimate allows.
    """
    e = E.chart_entries(history)
    per_channel = e.where(F.col("channel_title").isNotNull()).groupBy("region", "channel_title").agg(
        F.count(F.lit(1)).alias("est_entries")
    )
    totals = e.groupBy("region").agg(F.count(F.lit(1)).alias("total"))
    return per_channel.join(totals, "region").where(
        F.col("est_entries") >= F.lit(share) * F.col("total")
    ).select("region", "channel_title", "est_entries")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.video_history(spark, tables_dir)


def run_approx_distinct_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_videos(_history(spark, tables_dir))


def run_approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_view_quantiles(_history(spark, tables_dir))


def run_approx_channel_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_channel_heavy_hitters(_history(spark, tables_dir))


# ------------------------------------------------------------ reference SQL
# The heavy-hitter counts are exact, so plain SQL states the result.

APPROX_CHANNEL_HEAVY_HITTERS_SQL = """WITH entries AS (
  SELECT region, process_date, video_id, min(channel_title) AS channel_title
  FROM video_history WHERE video_id IS NOT NULL GROUP BY region, process_date, video_id),
totals AS (SELECT region, count(*) AS total FROM entries GROUP BY region),
counts AS (
  SELECT region, channel_title, count(*) AS est_entries FROM entries
  WHERE channel_title IS NOT NULL GROUP BY region, channel_title)
SELECT c.region, c.channel_title, c.est_entries FROM counts c JOIN totals t USING (region)
WHERE c.est_entries >= 0.01 * t.total"""
