"""The video dimension kept current by upserts as new chart days arrive.

Each video's row holds its latest chart day, the largest view count seen that
day, its peak view count and the set of regions it charted in.  All four merge
with max / union, so folding in a new batch of history rows is idempotent: a
rerun of the same days changes nothing, and days may arrive in any order.
The region set is bounded by the number of regions, so it stays small.

Stored layout: partitioned by a hash bucket of ``video_id``; an upsert
rewrites only the buckets of the videos in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators import entries as E
from chartlake.sources import zones

DIMENSION_DDL = (
    "video_id STRING, last_day DATE, latest_views BIGINT, max_views BIGINT, region_set ARRAY<STRING>, "
    "video_bucket INT"
)
BUCKETS = 16


def video_stats(history: DataFrame) -> DataFrame:
    """Mergeable per-video statistics of a batch of silver rows."""
    e = E.chart_entries(history)
    latest = F.max(F.struct("day", "view_count"))
    return e.groupBy("video_id").agg(
        latest.alias("latest"),
        F.max("view_count").alias("max_views"),
        F.array_sort(F.collect_set("region")).alias("region_set"),
    ).select(
        "video_id",
        F.col("latest.day").alias("last_day"),
        F.col("latest.view_count").alias("latest_views"),
        "max_views",
        "region_set",
    )


def merge_video_stats(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fold ``new`` statistics into ``old`` (both one row per video)."""
    both = old.unionByName(new.select(*old.columns))
    latest = F.max(F.struct("last_day", "latest_views"))
    return both.groupBy("video_id").agg(
        latest.alias("latest"),
        F.max("max_views").alias("max_views"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("region_set")))).alias("region_set"),
    ).select(
        "video_id",
        F.col("latest.last_day").alias("last_day"),
        F.col("latest.latest_views").alias("latest_views"),
        "max_views",
        "region_set",
    )


def as_report(stats: DataFrame) -> DataFrame:
    """The dimension as reported: last_seen text, latest and peak views, number of regions."""
    return stats.select(
        "video_id",
        F.date_format("last_day", "yyyy-MM-dd").alias("last_seen"),
        "latest_views",
        "max_views",
        F.size("region_set").cast("bigint").alias("regions"),
    )


def upsert_video_latest_stats(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """Fold a batch of silver rows into the stored dimension under ``root``; return the dimension."""
    bucket = F.pmod(F.xxhash64("video_id"), F.lit(BUCKETS)).cast("int")
    new = zones.frozen(video_stats(history).withColumn("video_bucket", bucket))
    buckets = [str(r[0]) for r in new.select("video_bucket").distinct().collect()]
    old = zones.read_partitions(spark, root, DIMENSION_DDL, "video_bucket", buckets)
    merged = merge_video_stats(old.drop("video_bucket"), new.drop("video_bucket")).withColumn("video_bucket", bucket)
    zones.replace_partitions(spark, zones.frozen(merged), root, "video_bucket", buckets, DIMENSION_DDL)
    return as_report(spark.read.schema(DIMENSION_DDL).parquet(root))

