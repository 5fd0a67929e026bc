"""Incremental page assembly for streams of landed API pages.

Each micro-batch of pages is handled in ``foreachBatch`` and touches only what
it can change:

1. Pages are appended to a page store partitioned by ``fetch_day`` (UTC day
   of ``fetched_at``).  A replayed batch appends exact repeats, which the
   fetch checks collapse, so replays change nothing.
2. The fetches named in the batch are re-checked from all their stored pages
   (read from the day partitions recorded for them, never the whole store).
3. A fetch-summary store (partitioned by ``process_date``) is upserted; the
   snapshot keys whose candidate fetches changed are re-decided, latest good
   fetch winning, rejected fetches never winning.
4. The raw documents, the snapshot report and the winning items of exactly
   those keys are rewritten (dynamic partition overwrite by key); a key that
   lost its only good fetch is cleared.
5. The latest-count dimension is recomputed for the videos of the old and
   new winning items of those keys only, and upserted by video bucket.

Work per batch grows with the batch and the keys it touches, not with the
history.  Before a store is rewritten from its own rows, the new rows are
written as a staged table in the shared checkpoint folder, cutting lineage;
staged tables are deleted when their batch ends.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas, session
from chartlake.functions import columns as C
from chartlake.operators import assemble as A
from chartlake.plans import collector
from chartlake.plans.ingest import Lake
from chartlake.sources import zones

# Buckets of the latest-count dimension.  A batch touches videos in nearly
# every bucket, so the bucket count sets file size, not rewrite volume: size
# it so a bucket holds a few hundred MB (16 suits ~100M videos).
VIDEO_BUCKETS = 16

SUMMARY_DDL = (
    "fetch_id STRING, region STRING, fetched_at_max TIMESTAMP, utc_saved_at STRING, accepted BOOLEAN, "
    "n_items INT, fetch_days ARRAY<STRING>, process_date STRING"
)
REPORT_DDL = (
    "fetch_id STRING, utc_saved_at STRING, n_items INT, item_ids ARRAY<STRING>, process_date STRING, region STRING"
)
REPORT_DDL_COLUMNS = ["fetch_id", "utc_saved_at", "n_items", "item_ids"]
ITEMS_DDL = "video_id STRING, views BIGINT, utc_saved_at STRING, process_date STRING, region STRING"
LATEST_DDL = "video_id STRING, process_date STRING, region STRING, views BIGINT, video_bucket INT"


def _exists(spark: SparkSession, path: str) -> bool:
    return zones.path_exists(spark, path)


class PageAssembly:
    """``foreachBatch`` handler keeping the raw store and its reports current."""

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        documents: bool = True,
        latest_counts: bool = True,
        video_buckets: int = VIDEO_BUCKETS,
    ):
        """``documents``: keep raw documents and their report; ``latest_counts``:
        keep the winning items and the latest-count dimension in
        ``video_buckets`` buckets."""
        self.spark = spark
        self.video_buckets = video_buckets
        self.lake = lake
        self.documents = documents
        self.latest_counts_on = latest_counts
        self._held: list[DataFrame] = []
        self._staged: list[str] = []
        self.pages_root = os.path.join(lake.root, "landed_pages")
        self.summary_root = os.path.join(lake.root, "fetch_summaries")
        self.report_root = os.path.join(lake.root, "raw_report")
        self.items_root = os.path.join(lake.root, "winning_items")
        self.latest_root = os.path.join(lake.root, "video_latest_counts")

    def _keep(self, df: DataFrame) -> DataFrame:
        df = zones.cached(df)
        self._held.append(df)
        return df

    def _freeze(self, df: DataFrame) -> DataFrame:
        path = session.scratch_root(self.spark, "stage")
        self._staged.append(path)
        return zones.frozen(df, path)

    # ------------------------------------------------------------ stores

    def pages_of(self, fetch_days: list[str], fetch_ids: DataFrame) -> DataFrame:
        pages = zones.read_partitions(
            self.spark, self.pages_root, schemas.RESPONSES_DDL + ", fetch_day STRING", "fetch_day", fetch_days
        )
        return pages.join(fetch_ids, "fetch_id", "left_semi").drop("fetch_day")

    def report(self) -> DataFrame:
        if not _exists(self.spark, self.report_root):
            return self.spark.createDataFrame([], REPORT_DDL).select(*schemas.KEY, *REPORT_DDL_COLUMNS)
        df = self.spark.read.schema(REPORT_DDL).parquet(self.report_root)
        return df.select(*schemas.KEY, *REPORT_DDL_COLUMNS)

    def latest_counts(self) -> DataFrame:
        if not _exists(self.spark, self.latest_root):
            return self.spark.createDataFrame([], LATEST_DDL).drop("video_bucket")
        return self.spark.read.schema(LATEST_DDL).parquet(self.latest_root).drop("video_bucket")

    # ------------------------------------------------------------ batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        try:
            self._handle(batch)
        finally:
            for df in self._held:
                df.unpersist()
            self._held.clear()
            for path in self._staged:
                zones.delete_staged(self.spark, path)
            self._staged.clear()

    def _handle(self, batch: DataFrame) -> None:
        spark = self.spark
        landed = batch.withColumn("fetch_day", F.date_format("fetched_at", "yyyy-MM-dd"))
        landed.write.mode("append").partitionBy("fetch_day").parquet(self.pages_root)

        touched = self._keep(A.in_scope(batch).select("fetch_id").distinct())
        days = [r[0] for r in landed.join(touched, "fetch_id", "left_semi").select("fetch_day").distinct().collect()]
        if not days:
            return
        # earlier pages of the touched fetches may sit in other day partitions
        old = self._summaries_of(touched)
        days = sorted(set(days) | {d for r in old.select("fetch_days").collect() for d in (r[0] or [])})
        fresh = self._keep(self._summarize(self.pages_of(days, touched)))

        keys = {(r[0], r[1]) for r in fresh.select(*schemas.KEY).union(old.select(*schemas.KEY)).distinct().collect()}
        dates = sorted({d for d, _ in keys})
        merged = self._merge_summaries(dates, touched, fresh)
        zones.replace_partitions(spark, merged, self.summary_root, "process_date", dates, SUMMARY_DDL)

        candidates = zones.restrict_to_keys(merged, sorted(keys))
        winning = self._keep(A.winners(candidates))
        self._publish(sorted(keys), winning)

    def _summaries_of(self, touched: DataFrame) -> DataFrame:
        if not _exists(self.spark, self.summary_root):
            return self.spark.createDataFrame([], SUMMARY_DDL)
        store = self.spark.read.schema(SUMMARY_DDL).parquet(self.summary_root)
        return self._keep(store.join(touched, "fetch_id", "left_semi"))

    def _summarize(self, pages: DataFrame) -> DataFrame:
        days = pages.groupBy("fetch_id").agg(
            F.array_sort(F.collect_set(F.date_format("fetched_at", "yyyy-MM-dd"))).alias("fetch_days")
        )
        summary = collector.fetch_outcomes(pages)
        return summary.join(days, "fetch_id").select(
            "fetch_id", "region", "fetched_at_max", "utc_saved_at", "accepted", "n_items", "fetch_days", "process_date"
        )

    def _merge_summaries(self, dates: list[str], touched: DataFrame, fresh: DataFrame) -> DataFrame:
        kept_rows = zones.read_partitions(self.spark, self.summary_root, SUMMARY_DDL, "process_date", dates).join(
            touched, "fetch_id", "left_anti"
        )
        return self._freeze(kept_rows.unionByName(fresh.where(F.col("process_date").isin(dates))))

    def _publish(self, keys: list[tuple[str, str]], winning: DataFrame) -> None:
        spark = self.spark
        win_rows = winning.select(*schemas.KEY, "fetch_days").collect()
        won = {(r["process_date"], r["region"]) for r in win_rows}
        lost = sorted(set(keys) - won)
        affected_videos = self._videos_of(keys) if self.latest_counts_on else None
        if won:
            days = sorted({d for r in win_rows for d in r["fetch_days"]})
            win_pages = self._keep(A.chart_pages(self.pages_of(days, winning.select("fetch_id")), winning))
            if self.documents:
                docs = self._keep(A.build_documents(A.snapshot_items(win_pages)))
                zones.write_raw_documents(docs, self.lake.raw)
                zones.overwrite_partitions(collector.raw_report(docs), self.report_root, *schemas.KEY)
            if self.latest_counts_on:
                items = A.page_item_rows(win_pages).join(winning.select("fetch_id", "utc_saved_at"), "fetch_id")
                per_snapshot = items.select(
                    C.variant_text("item", "$.id").alias("video_id"),
                    C.parse_counter(C.variant_text("item", "$.statistics.viewCount")).alias("views"),
                    "utc_saved_at",
                    *schemas.KEY,
                ).where(F.col("video_id").isNotNull()).groupBy("video_id", "utc_saved_at", *schemas.KEY).agg(
                    F.max("views").alias("views")
                )
                new_items = self._keep(per_snapshot.select("video_id", "views", "utc_saved_at", *schemas.KEY))
                affected_videos = affected_videos.union(new_items.select("video_id"))
                zones.overwrite_partitions(new_items, self.items_root, *schemas.KEY)
                # the overwrite leaves keys alone whose winning chart has no items
                filled = {(r["process_date"], r["region"]) for r in new_items.select(*schemas.KEY).distinct().collect()}
                stale = [k for k in sorted(won - filled) if _exists(spark, zones.key_path(self.items_root, *k))]
                zones.clear_keys(spark, self.items_root, ITEMS_DDL, stale)
        self._clear(lost)
        if self.latest_counts_on:
            self._refresh_latest(affected_videos)

    def _clear(self, lost: list[tuple[str, str]]) -> None:
        """Empty the stored partitions of keys that no longer have a winning fetch."""
        spark = self.spark
        stores = [
            (self.lake.raw, None),
            (self.report_root, "fetch_id STRING, utc_saved_at STRING, n_items INT, item_ids ARRAY<STRING>"),
            (self.items_root, "video_id STRING, views BIGINT, utc_saved_at STRING"),
        ]
        for d, r in lost:
            for root, ddl in stores:
                path = zones.key_path(root, d, r)
                if not _exists(spark, path):
                    continue
                if ddl is None:
                    spark.createDataFrame([], "value STRING").write.mode("overwrite").text(path)
                else:
                    spark.createDataFrame([], ddl).write.mode("overwrite").parquet(path)

    def _videos_of(self, keys: list[tuple[str, str]]) -> DataFrame:
        """Videos in the currently stored winning items of ``keys`` (materialised before rewriting)."""
        if not _exists(self.spark, self.items_root):
            return self.spark.createDataFrame([], "video_id STRING")
        stored = zones.read_keys(self.spark, self.items_root, ITEMS_DDL, [k for k in keys if _exists(
            self.spark, zones.key_path(self.items_root, *k))])
        return self._freeze(stored.select("video_id").distinct())

    def _refresh_latest(self, videos: DataFrame) -> None:
        """Recompute the latest winning snapshot of each affected video and upsert by bucket."""
        spark = self.spark
        videos = self._keep(videos.distinct())
        bucket = F.pmod(F.xxhash64("video_id"), F.lit(self.video_buckets)).cast("int")
        buckets = sorted(r[0] for r in videos.select(bucket.alias("b")).distinct().collect())
        if not buckets:
            return
        items = spark.read.schema(ITEMS_DDL).parquet(self.items_root).join(videos, "video_id", "left_semi")
        latest = items.groupBy("video_id").agg(
            F.max(F.struct("utc_saved_at", "region", "process_date", "views")).alias("l")
        ).select(
            "video_id", F.col("l.process_date").alias("process_date"), F.col("l.region").alias("region"),
            F.col("l.views").alias("views"), bucket.alias("video_bucket"),
        )
        others = zones.read_partitions(spark, self.latest_root, LATEST_DDL, "video_bucket", [str(b) for b in buckets]).join(
            videos, "video_id", "left_anti"
        )
        merged = self._freeze(others.unionByName(latest))
        zones.replace_partitions(spark, merged, self.latest_root, "video_bucket", [str(b) for b in buckets], LATEST_DDL)

