"""Chart entries: the silver history collapsed to one row per video per chart.

Stored silver can hold exact repeats, the same video twice in one snapshot and
rows from several source roots for one key.  An *entry* is one
``(region, process_date, video_id)`` with non-null id; its counters are the
largest non-null values among its rows, its channel, title and publish time
the smallest non-null ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions import columns as C

ENTRY_KEY = ["region", "process_date", "video_id"]


def chart_entries(history: DataFrame) -> DataFrame:
    """One row per chart entry with collapsed counters and a calendar ``day``.

    The collapse is an ordinary aggregate, so repeated rows fold map-side
    before the shuffle: even a group of copies holding a large share of the
    history never reaches one task whole.  Per-video windows that follow
    shuffle the collapsed entries, not the raw rows.
    """
    rows = history.where(F.col("video_id").isNotNull())
    return rows.groupBy(*ENTRY_KEY).agg(
        F.max("view_count").alias("view_count"),
        F.max("like_count").alias("like_count"),
        F.max("comment_count").alias("comment_count"),
        F.min("channel_title").alias("channel_title"),
        F.min("published_at").alias("published_at"),
        F.min("title").alias("title"),
    ).withColumn("day", C.calendar_date("process_date"))


def day_text(day: str | Column) -> Column:
    """A DATE as ``yyyy-MM-dd`` text, the form snapshot dates are stored in."""
    return F.date_format(C.col(day), "yyyy-MM-dd")


def with_neighbours(entries: DataFrame) -> DataFrame:
    """Each entry with the previous and next charted day (and counts) of its region and video."""
    w = Window.partitionBy("region", "video_id").orderBy("day")
    return entries.select(
        "*",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("view_count").over(w).alias("prev_view_count"),
        F.lead("day").over(w).alias("next_day"),
    )


def previous_day_pairs(entries: DataFrame) -> DataFrame:
    """Entries whose region and video also charted on the previous calendar day."""
    return with_neighbours(entries).where(F.col("prev_day") == F.date_sub("day", 1))


def chart_days(entries: DataFrame) -> DataFrame:
    """Distinct (region, day) charts that have at least one entry: small, bounded by regions x days."""
    return entries.select("region", "day").distinct()
