"""Scheduled refinement: open the raw files that dates and tracked regions name, and account for every one of them.

The collector saves one file ``{root}/{REGION}/{yyyy-MM-dd}.json`` per region and day.  The job builds the keys it
wants from the tracked regions, finds their files by listing the folders of those regions, and opens no other file.
A missing or damaged snapshot stops no other.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.plans import ingest
from chartlake.sources import zones

REFINED, DAMAGED, MISSING = "refined", "damaged", "missing"


def requested_keys(tracked: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``region, process_date`` of each day from ``first`` to ``last`` on which an active region is tracked."""
    since = F.greatest(F.lit(first), "tracked_from")
    until = F.least(F.lit(last), "tracked_until")  # a null bound sets no limit
    days = tracked.where("active").select("region", since.alias("since"), until.alias("until")).where("since <= until")
    days = days.select("region", F.explode(F.sequence("since", "until")).alias("day"))
    return days.select("region", F.date_format("day", "yyyy-MM-dd").alias("process_date")).distinct()


def find_files(spark: SparkSession, roots: str, keys: list[tuple[str, str]]) -> dict[str, tuple[str, str]]:
    """Paths of the files of ``keys`` (day, region) with their keys; ``roots`` is a folder or a pattern of folders.

    Only names are read: one listing per region.
    """
    days: dict[str, set[str]] = {}
    for day, region in keys:
        days.setdefault(region, set()).add(day)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = path(roots).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for region in sorted(days):
        for status in system.globStatus(path(os.path.join(roots, region, "*.json"))) or []:
            day = status.getPath().getName().removesuffix(".json")
            if day in days[region]:
                found[status.getPath().toString()] = (day, region)
    return found


def refine_tracked_days(
    spark: SparkSession, roots: str, tracked: DataFrame, first: dt.date, last: dt.date, lake: ingest.Lake
) -> DataFrame:
    """Refine the snapshots of all tracked regions and days into bronze and silver; one row per requested key.

    ``status`` is ``refined`` if at least one of the key's files is readable, ``damaged`` if it has files but none is,
    and ``missing`` if it has none.  ``silver_rows`` counts the key's new silver rows and ``total_views`` adds up their
    known view counts.  Only keys with a new chart are replaced in storage.
    """
    keys = [(r["process_date"], r["region"]) for r in requested_keys(tracked, first, last).collect()]
    found = find_files(spark, roots, keys)
    stored = ingest.StoredSnapshots([], [], None)
    if found:
        stored = ingest.store_snapshots(spark, zones.read_landed_files(spark, sorted(found)), lake)
    readable, present = set(stored.readable), set(found.values())
    outcomes = [(r, d, REFINED if (d, r) in readable else DAMAGED if (d, r) in present else MISSING) for d, r in keys]
    outcomes = spark.createDataFrame(outcomes, "region STRING, process_date STRING, status STRING")
    views = F.sum(F.col("view_count").cast("decimal(38,0)")).cast("decimal(38,0)")
    rows = ingest.read_silver(spark, lake, stored.keys).groupBy(*schemas.KEY).agg(F.count(F.lit(1)).alias("n"), views.alias("total_views"))
    return outcomes.join(rows, schemas.KEY, "left").select(
        "region", "process_date", "status", F.coalesce("n", F.lit(0)).cast("long").alias("silver_rows"), "total_views"
    )
