"""Structured Streaming versions of the ingest and its running reports.

Every job takes a streaming DataFrame shaped like a landed table (raw chart
files or API pages, from any source: a file drop, Kafka, ...), writes with a
checkpoint location, and is safe to stop and restart:

* raw files -> bronze -> silver uses file sinks, whose commit log makes each
  micro-batch land exactly once; silver is a second stream reading bronze.
* running counts keep their state in the checkpointed state store and, in
  update mode, rewrite only the day partitions of the keys a batch changed,
  so a replayed batch changes nothing.
* page assembly is incremental (:mod:`chartlake.streaming.assembly`): each
  batch re-decides only the snapshot keys its fetches can change and upserts
  the raw store, its report and the latest-count dimension by key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake import schemas
from chartlake.operators import snapshots as snap
from chartlake.plans.ingest import Lake
from chartlake.sources import zones
from chartlake.streaming.assembly import PageAssembly


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _writer(df: DataFrame, checkpoint: str, trigger: dict):
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


# ------------------------------------------------------------- raw to silver


def bronze_stream(files: DataFrame) -> DataFrame:
    """Bronze rows of each arriving raw file (no state; damaged files add nothing)."""
    return snap.explode_items(snap.parse_snapshot_files(files))


def start_raw_to_bronze(
    files: DataFrame, lake: Lake, checkpoint_root: str, trigger: dict | None = None, wait: bool = False
) -> StreamingQuery:
    """Append each arriving file's items to the bronze zone (file sink, exactly once)."""
    q = (
        _writer(bronze_stream(files), os.path.join(checkpoint_root, "bronze"), trigger or {"availableNow": True})
        .format("parquet")
        .partitionBy(*schemas.KEY)
        .outputMode("append")
        .start(lake.bronze)
    )
    return _run(q, wait)


def start_bronze_to_silver(
    spark: SparkSession, lake: Lake, checkpoint_root: str, trigger: dict | None = None, wait: bool = False
) -> StreamingQuery:
    """Refine bronze files into silver as they are committed (bronze read as a stream)."""
    bronze = spark.readStream.schema(schemas.BRONZE_DDL).parquet(lake.bronze)
    q = (
        _writer(snap.refine_to_silver(bronze), os.path.join(checkpoint_root, "silver"), trigger or {"availableNow": True})
        .format("parquet")
        .partitionBy(*schemas.KEY)
        .outputMode("append")
        .start(lake.silver)
    )
    return _run(q, wait)


def streaming_raw_to_silver(
    spark: SparkSession, files: DataFrame, lake: Lake, checkpoint_root: str, trigger: dict | None = None
) -> DataFrame:
    """Run raw files -> bronze -> silver until the available input is processed; return silver."""
    start_raw_to_bronze(files, lake, checkpoint_root, trigger, wait=True)
    start_bronze_to_silver(spark, lake, checkpoint_root, trigger, wait=True)
    return spark.read.schema(schemas.SILVER_DDL).parquet(lake.silver)


# ------------------------------------------------------ running region counts


def region_day_counts(files: DataFrame) -> DataFrame:
    """Running count of readable files and chart items per (process_date, region)."""
    parsed = snap.parse_snapshot_files(files).where("readable")
    return parsed.groupBy(*schemas.KEY).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.coalesce(F.size("items"), F.lit(0))).cast("bigint").alias("n_items"),
    )


COUNTS_DDL = "region STRING, n_files BIGINT, n_items BIGINT, process_date STRING"


def streaming_region_day_counts(
    spark: SparkSession, files: DataFrame, out_root: str, checkpoint_root: str, trigger: dict | None = None
) -> DataFrame:
    """Keep running counts in the state store; upsert changed keys into a table partitioned by day.

    In update mode each micro-batch carries the full counts of the keys it
    changed; only the day partitions of those keys are rewritten.
    """

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        dates = [r[0] for r in changed.select("process_date").distinct().collect()]
        if not dates:
            return
        kept = zones.read_partitions(spark, out_root, COUNTS_DDL, "process_date", dates).join(
            changed.select(*schemas.KEY), schemas.KEY, "left_anti"
        )
        merged = zones.frozen(kept.unionByName(changed.select(*kept.columns)))
        zones.replace_partitions(spark, merged, out_root, "process_date", dates, COUNTS_DDL)
        changed.unpersist()

    q = (
        _writer(region_day_counts(files), os.path.join(checkpoint_root, "region_day_counts"),
                trigger or {"availableNow": True})
        .outputMode("update")
        .foreachBatch(publish)
        .start()
    )
    _run(q, True)
    return spark.read.schema(COUNTS_DDL).parquet(out_root).select(*schemas.KEY, "n_files", "n_items")


# ------------------------------------------------------ page assembly stream


def start_page_assembly(
    spark: SparkSession, pages: DataFrame, lake: Lake, checkpoint_root: str, trigger: dict | None = None,
    wait: bool = False, documents: bool = True, latest_counts: bool = True,
) -> tuple[StreamingQuery, PageAssembly]:
    """Start the incremental page assembly over a stream of landed pages."""
    handler = PageAssembly(spark, lake, documents=documents, latest_counts=latest_counts)
    q = (
        _writer(pages, os.path.join(checkpoint_root, "page_assembly"), trigger or {"availableNow": True})
        .foreachBatch(handler)
        .start()
    )
    return _run(q, wait), handler


def streaming_responses_to_raw(
    spark: SparkSession, pages: DataFrame, lake: Lake, checkpoint_root: str, trigger: dict | None = None
) -> DataFrame:
    """Assemble arriving pages into raw snapshots; return the snapshot report."""
    _, handler = start_page_assembly(spark, pages, lake, checkpoint_root, trigger, wait=True, latest_counts=False)
    return handler.report()


def streaming_video_latest_counts(
    spark: SparkSession, pages: DataFrame, lake: Lake, checkpoint_root: str, trigger: dict | None = None
) -> DataFrame:
    """Keep each video's latest view count current as pages arrive; return the dimension."""
    _, handler = start_page_assembly(spark, pages, lake, checkpoint_root, trigger, wait=True, documents=False)
    return handler.latest_counts()
