"""The gold zone for dashboards: chart-entry facts next to stored video and region dimensions.

Facts are partitioned by snapshot key, so refreshing some days replaces just those.  The video dimension has one row
per video and is kept by upserts: what it stores merges with minimum and maximum, so a rerun over the same history
changes nothing and days may arrive in any order.  It is partitioned by a hash of the video id, and an upsert
rewrites only the buckets that the new rows touch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.plans import ingest
from chartlake.sources import tables, zones

FACTS_DDL = "video_id STRING, view_count BIGINT, like_count BIGINT, comment_count BIGINT, process_date STRING, region STRING"
VIDEOS_DDL = (
    "video_id STRING, title STRING, title_date STRING, channel_title STRING, channel_date STRING, first_charted STRING, "
    "video_bucket INT"
)
BUCKETS = 16


def entry_facts(history: DataFrame) -> DataFrame:
    """One row per chart entry; each counter is the largest known value among its rows."""
    rows = history.where(F.col("video_id").isNotNull()).groupBy("video_id", *schemas.KEY)
    facts = rows.agg(*(F.max(c).alias(c) for c in ("view_count", "like_count", "comment_count")))
    return facts.select("video_id", "view_count", "like_count", "comment_count", *schemas.KEY)


def merge_videos(dated: DataFrame) -> DataFrame:
    """Fold dated titles and channel names into one row per video: the latest known of each, the smallest of one day."""

    def latest(value: str, date: str) -> DataFrame:
        known = dated.where(F.col(value).isNotNull()).groupBy("video_id", date).agg(F.min(value).alias(value))
        return known.groupBy("video_id").agg(F.max_by(value, date).alias(value), F.max(date).alias(date))

    first = dated.groupBy("video_id").agg(F.min("first_charted").alias("first_charted"))
    titles, channels = latest("title", "title_date"), latest("channel_title", "channel_date")
    return first.join(titles, "video_id", "left").join(channels, "video_id", "left")


def dated_videos(history: DataFrame) -> DataFrame:
    rows = history.where(F.col("video_id").isNotNull())
    day = F.col("process_date")
    return rows.select(
        "video_id", "title", day.alias("title_date"), "channel_title", day.alias("channel_date"), day.alias("first_charted")
    ).distinct()


def upsert_videos(spark: SparkSession, history: DataFrame, root: str) -> None:
    """Merge the videos of ``history`` into the stored dimension, rewriting only the buckets they fall into."""
    bucket = F.pmod(F.xxhash64("video_id"), F.lit(BUCKETS)).cast("int")
    new = zones.frozen(merge_videos(dated_videos(history)).withColumn("video_bucket", bucket))
    buckets = [str(row[0]) for row in new.select("video_bucket").distinct().collect()]
    old = zones.read_partitions(spark, root, VIDEOS_DDL, "video_bucket", buckets)
    merged = zones.frozen(merge_videos(old.unionByName(new)).withColumn("video_bucket", bucket))
    zones.overwrite_partitions(merged, root, "video_bucket")


def refresh_gold(spark: SparkSession, history: DataFrame, regions: DataFrame, root: str) -> DataFrame:
    """Bring the gold zone up to date with rows of the silver history; return every stored fact with its dimensions.

    A fact whose region is not in ``regions`` keeps a null ``region_name``.  A title that a correction removed from a
    past day stays in the dimension until a later day brings another.
    """
    facts, videos, names = (os.path.join(root, name) for name in ("chart_entries", "videos", "regions"))
    zones.write_partitioned(entry_facts(history), facts)
    upsert_videos(spark, history, videos)
    regions.write.mode("overwrite").parquet(names)
    stored = zones.read_partitioned(spark, facts, FACTS_DDL)
    wide = stored.join(spark.read.schema(VIDEOS_DDL).parquet(videos), "video_id")
    wide = wide.join(spark.read.schema(regions.schema).parquet(names).select("region", "region_name"), "region", "left")
    return wide.select(
        "process_date", "region", "region_name", "video_id", "title", "channel_title", "first_charted",
        "view_count", "like_count", "comment_count",
    )


def run_silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = ingest.run_lake(spark, "gold")
    return refresh_gold(spark, tables.video_history(spark, tables_dir), tables.tracked_regions(spark, tables_dir), lake.gold)


SILVER_TO_GOLD_SQL = """WITH seen AS (SELECT * FROM video_history WHERE video_id IS NOT NULL),
titles AS (
  SELECT video_id, min(title) AS title FROM seen s WHERE title IS NOT NULL
    AND process_date = (SELECT max(process_date) FROM seen t WHERE t.video_id = s.video_id AND t.title IS NOT NULL)
  GROUP BY video_id),
channels AS (
  SELECT video_id, min(channel_title) AS channel_title FROM seen s WHERE channel_title IS NOT NULL
    AND process_date = (SELECT max(process_date) FROM seen t WHERE t.video_id = s.video_id AND t.channel_title IS NOT NULL)
  GROUP BY video_id),
firsts AS (SELECT video_id, min(process_date) AS first_charted FROM seen GROUP BY video_id),
facts AS (
  SELECT process_date, region, video_id, max(view_count) AS view_count, max(like_count) AS like_count,
         max(comment_count) AS comment_count
  FROM seen GROUP BY ALL)
SELECT f.process_date, f.region, r.region_name, f.video_id, t.title, c.channel_title, d.first_charted,
       f.view_count, f.like_count, f.comment_count
FROM facts f JOIN firsts d USING (video_id) LEFT JOIN titles t USING (video_id) LEFT JOIN channels c USING (video_id)
LEFT JOIN tracked_regions r ON r.region = f.region"""
