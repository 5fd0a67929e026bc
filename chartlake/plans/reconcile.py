"""Reconciling the lake's zones: which videos got lost between landed pages, raw files and the stored history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas, session
from chartlake.functions import columns as C
from chartlake.operators import assemble as A
from chartlake.operators import snapshots as snap
from chartlake.plans import collector
from chartlake.sources import tables

LANDED, RAW, STORED = 1, 2, 4


def landed_videos(responses: DataFrame) -> DataFrame:
    """Videos of each winning fetch, by snapshot key; a null id stands for the key itself."""
    winning = A.winners(collector.fetch_outcomes(responses))
    items = A.page_item_rows(A.chart_pages(responses, winning), keep_empty_markers=True)
    return items.select(*schemas.KEY, C.variant_text("item", "$.id").alias("video_id"))


def raw_videos(files: DataFrame) -> DataFrame:
    """Videos of each readable raw file, by snapshot key; a null id stands for the key itself."""
    readable = snap.parse_snapshot_files(files).where("readable")
    items = readable.select(*schemas.KEY, F.explode_outer("items").alias("item"))
    return items.select(*schemas.KEY, C.variant_text("item", "$.id").alias("video_id"))


def zone_reconciliation(responses: DataFrame, files: DataFrame, history: DataFrame) -> DataFrame:
    """Per snapshot key: distinct videos in each zone and how many the next zone lacks.

    Every video of a key gets one bit for each zone that has it, so one grouping by video and one by key compare all
    three zones.  A zone without the key gives null, a zone that has the key but no video 0.
    """
    zones = {LANDED: landed_videos(responses), RAW: raw_videos(files), STORED: history.select(*schemas.KEY, "video_id")}
    rows = reduce(DataFrame.unionByName, (df.withColumn("zone", F.lit(bit)) for bit, df in zones.items()))
    videos = rows.groupBy(*schemas.KEY, "video_id").agg(F.bit_or("zone").alias("zones"))

    def seen(bit: int) -> Column:
        return F.col("video_id").isNotNull() & (F.col("zones").bitwiseAND(bit) > 0)

    def count(zone: int, condition: Column) -> Column:
        return F.when(F.bit_or("zones").bitwiseAND(zone) > 0, F.count_if(condition))

    return videos.groupBy(*schemas.KEY).agg(
        count(LANDED, seen(LANDED)).alias("landed_videos"),
        count(RAW, seen(RAW)).alias("raw_videos"),
        count(STORED, seen(STORED)).alias("stored_videos"),
        count(LANDED, seen(LANDED) & ~seen(RAW)).alias("lost_in_raw"),
        count(RAW, seen(RAW) & ~seen(STORED)).alias("lost_in_stored"),
    )


def run_zone_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    read = (tables.responses, tables.snapshot_files, tables.video_history)
    return zone_reconciliation(*(table(spark, tables_dir) for table in read))
