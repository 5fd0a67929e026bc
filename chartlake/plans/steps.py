"""Single steps of the ingest, each applied on its own to the landed tables.

The jobs in :mod:`chartlake.plans.ingest` and :mod:`chartlake.plans.collector`
chain these steps; exposing each one separately lets a data team inspect an
intermediate result (what the scan sees, which pages a fetch kept, which
fetch won a day) and test every rule in isolation.  Sinks write to a fresh
lake folder and return what they read back, so every sink is a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas, session
from chartlake.functions import columns as C
from chartlake.operators import assemble as A
from chartlake.operators import snapshots as snap
from chartlake.plans import collector, ingest
from chartlake.sources import tables, zones

# ------------------------------------------------------------ raw documents


def snapshot_json_scan(files: DataFrame) -> DataFrame:
    """Each raw file as one parsed row: key from the path, envelope fields, chart size."""
    s = snap.parse_snapshot_files(files)
    return s.select(
        "file_path",
        "process_date",
        "region",
        "readable",
        C.variant_text("doc", "$.metadata.source").alias("source"),
        C.variant_text("doc", "$.metadata.region").alias("metadata_region"),
        F.try_variant_get("doc", "$.metadata.videoCategoryId", "bigint").alias("video_category_id"),
        C.variant_text("doc", "$.metadata.chart").alias("chart"),
        C.variant_text("doc", "$.metadata.utc_saved_at").alias("utc_saved_at"),
        F.size("items").cast("int").alias("n_items"),
    )


def snapshot_select(files: DataFrame, dates: list[str] | None = None, regions: list[str] | None = None) -> DataFrame:
    """Files naming the requested dates and regions (all when not given), chosen by path only."""
    keyed = files.select(
        "file_path",
        F.regexp_extract("file_path", C.SNAPSHOT_PATH_PATTERN, 3).alias("process_date"),
        F.regexp_extract("file_path", C.SNAPSHOT_PATH_PATTERN, 2).alias("region"),
        "size_bytes",
    )
    if dates is not None:
        keyed = keyed.where(F.col("process_date").isin(dates))
    if regions is not None:
        keyed = keyed.where(F.col("region").isin(regions))
    return keyed


def explode_items(files: DataFrame) -> DataFrame:
    """One bronze row per chart item, duplicates kept, item JSON whole."""
    return snap.bronze_view(snap.explode_items(snap.parse_snapshot_files(files)))


def flatten_video_fields(files: DataFrame) -> DataFrame:
    """The seven named leaves of every item as stored text, with chart position and key."""
    return snap.explode_items(snap.parse_snapshot_files(files)).select(
        "file_path", "item_pos", "video_id", "title", "channel_title", "published_at",
        "view_text", "like_text", "comment_text", "process_date", "region",
    )


def cast_counters(files: DataFrame) -> DataFrame:
    """Counter text next to its 64-bit reading (null when unreadable)."""
    rows = snap.explode_items(snap.parse_snapshot_files(files))
    return rows.select(
        "file_path", "item_pos", "view_text", C.parse_counter("view_text").alias("view_count"),
        "like_text", C.parse_counter("like_text").alias("like_count"),
        "comment_text", C.parse_counter("comment_text").alias("comment_count"),
    )


def stamp_process_date(files: DataFrame) -> DataFrame:
    """Silver rows stamped with the snapshot date of their file name (never the save time)."""
    return snap.refine_to_silver(snap.explode_items(snap.parse_snapshot_files(files)))


# ------------------------------------------------------------- page steps


def normalize_region(responses: DataFrame) -> DataFrame:
    """Per fetch: the region as typed on its first page and its normalised form."""
    first = responses.groupBy("fetch_id").agg(
        F.min(F.struct("page_no", C.normalize_region("region").alias("normalized"), "region")).alias("f")
    )
    return first.select("fetch_id", F.col("f.region").alias("region_typed"), F.col("f.normalized").alias("region"))


def chart_scope_filter(responses: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """Pages of the requested chart, category and (optionally) normalised regions."""
    pages = A.in_scope(responses, regions=regions)
    return pages.select("fetch_id", "page_no", C.normalize_region("region").alias("region"), "chart", "category_id", "status")


def page_status_check(responses: DataFrame) -> DataFrame:
    """Per in-scope fetch: pages, whether every status is 200, and the first failing status."""
    pages = A.collapse_repeats(A.in_scope(responses))
    failing = F.coalesce(F.col("status") != 200, F.lit(True))
    agg = pages.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min(F.when(failing, F.struct("page_no", "status"))).alias("first_failure"),
    )
    return agg.select(
        "fetch_id",
        "pages",
        F.col("first_failure").isNull().alias("status_ok"),
        F.col("first_failure.page_no").alias("first_failed_page"),
        F.col("first_failure.status").alias("first_failed_status"),
    )


def parse_page_body(responses: DataFrame) -> DataFrame:
    """Per distinct in-scope page: body validity, item count and next-page token."""
    pages = collector.checked_pages(responses)
    return pages.select("fetch_id", "page_no", "body_ok", "n_items", "next_token")


def page_chain(responses: DataFrame) -> DataFrame:
    """Per in-scope fetch: pages and whether they form one unbroken token chain."""
    return collector.page_chain_audit(A.in_scope(responses))


def concat_page_items(responses: DataFrame) -> DataFrame:
    """Per accepted fetch: its items concatenated in page order (ids shown), duplicates kept."""
    accepted = collector.fetch_outcomes(responses).where("accepted")
    items = A.snapshot_items(A.chart_pages(responses, accepted))
    return items.select(
        "fetch_id",
        F.size("items").cast("int").alias("n_items"),
        F.transform("items", lambda v: C.variant_text(v, "$.id")).alias("item_ids"),
    )


def utc_snapshot_stamp(responses: DataFrame) -> DataFrame:
    """Per in-scope fetch: the UTC snapshot date and ISO save time taken after its last page."""
    return collector.fetch_outcomes(responses).select("fetch_id", "process_date", "utc_saved_at")


def build_envelope(responses: DataFrame) -> DataFrame:
    """The raw document of each winning fetch: envelope and items as JSON text."""
    return A.build_documents(collector.responses_to_raw_frame(responses)).select(
        *schemas.KEY, "fetch_id", "n_items", "document"
    )


def latest_snapshot_wins(responses: DataFrame) -> DataFrame:
    """Per snapshot key: the winning accepted fetch and how many accepted fetches competed."""
    ranked = A.rank_accepted(collector.fetch_outcomes(responses))
    return ranked.groupBy(*schemas.KEY).agg(
        F.first("winner_fetch_id").alias("fetch_id"),
        F.count(F.lit(1)).alias("accepted_fetches"),
    )


# --------------------------------------------------------------- sinks


def raw_snapshot_sink(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Write one JSON document per key and read the files back: key, items and bytes per document."""
    docs = A.build_documents(collector.responses_to_raw_frame(responses))
    zones.write_raw_documents(docs, root)
    back = zones.read_raw_documents(spark, root)
    parsed = back.select("process_date", "region", "size_bytes", C.json_object("content").alias("doc"))
    return parsed.select(
        "process_date",
        "region",
        F.size(C.variant_array("doc", "$.items")).cast("int").alias("n_items"),
        C.variant_text("doc", "$.metadata.utc_saved_at").alias("utc_saved_at"),
        F.col("size_bytes").alias("document_bytes"),
    )


def bronze_parquet_sink(spark: SparkSession, files: DataFrame, lake: ingest.Lake) -> DataFrame:
    """Store bronze partitioned by key and read the stored rows back."""
    return ingest.raw_to_bronze(spark, files, lake)


def silver_parquet_sink(spark: SparkSession, files: DataFrame, lake: ingest.Lake) -> DataFrame:
    """Store silver partitioned by key and read the stored rows back."""
    return ingest.raw_to_silver(spark, files, lake)


def snapshot_overwrite(spark: SparkSession, files: DataFrame, lake: ingest.Lake) -> DataFrame:
    """Refine the same raw files twice into one lake: the second run replaces, never duplicates."""
    ingest.raw_to_silver(spark, files, lake)
    ingest.raw_to_silver(spark, files, lake)
    return ingest.read_silver(spark, lake)


# ---------------------------------------------------------------- table runners


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.snapshot_files(spark, tables_dir)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.responses(spark, tables_dir)


def run_snapshot_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_json_scan(_files(spark, tables_dir))


def run_snapshot_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_select(_files(spark, tables_dir))


def run_explode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_items(_files(spark, tables_dir))


def run_flatten_video_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_video_fields(_files(spark, tables_dir))


def run_cast_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast_counters(_files(spark, tables_dir))


def run_stamp_process_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stamp_process_date(_files(spark, tables_dir))


def run_normalize_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_region(_responses(spark, tables_dir))


def run_chart_scope_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_scope_filter(_responses(spark, tables_dir))


def run_page_status_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_status_check(_responses(spark, tables_dir))


def run_parse_page_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_page_body(_responses(spark, tables_dir))


def run_page_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_chain(_responses(spark, tables_dir))


def run_concat_page_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concat_page_items(_responses(spark, tables_dir))


def run_utc_snapshot_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return utc_snapshot_stamp(_responses(spark, tables_dir))


def run_build_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_envelope(_responses(spark, tables_dir))


def run_latest_snapshot_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot_wins(_responses(spark, tables_dir))


def run_raw_snapshot_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = session.scratch_root(spark, "raw-sink")
    return raw_snapshot_sink(spark, _responses(spark, tables_dir), root)


def run_bronze_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_parquet_sink(spark, _files(spark, tables_dir), ingest.Lake(session.scratch_root(spark, "bronze-sink")))


def run_silver_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_parquet_sink(spark, _files(spark, tables_dir), ingest.Lake(session.scratch_root(spark, "silver-sink")))


def run_snapshot_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_overwrite(spark, _files(spark, tables_dir), ingest.Lake(session.scratch_root(spark, "overwrite")))
