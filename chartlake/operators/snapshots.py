"""Raw chart documents: parse, classify, explode into bronze and refine into silver.

A raw document is one JSON object ``{metadata, items}`` per region and UTC day.
Parsing happens once per file into a VARIANT, so unknown item fields survive
into bronze and absent ones simply read as null.  Everything here is narrow
(no shuffle): files are independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import columns as C


def parse_snapshot_files(files: DataFrame) -> DataFrame:
    """One row per raw file with its snapshot key and parsed document.

    Input columns: ``file_path, content`` (``size_bytes, modified_at`` are kept
    when present).  The key comes from the path ``{root}/{REGION}/{date}.json``,
    whatever the metadata says.

    Output adds ``root, region, process_date, doc`` (VARIANT), ``readable`` (the
    content is one complete JSON object), ``items`` (ARRAY<VARIANT>, null when
    absent, null or not an array) and ``n_items``.
    """
    path = F.col("file_path")
    doc = C.json_object("content")
    extra = [c for c in ("size_bytes", "modified_at") if c in files.columns]
    parsed = files.select(
        "file_path",
        *extra,
        F.regexp_extract(path, C.SNAPSHOT_PATH_PATTERN, 1).alias("root"),
        F.regexp_extract(path, C.SNAPSHOT_PATH_PATTERN, 2).alias("region"),
        F.regexp_extract(path, C.SNAPSHOT_PATH_PATTERN, 3).alias("process_date"),
        F.length("content").alias("content_length"),
        doc.alias("doc"),
    )
    return parsed.select(
        "*",
        F.col("doc").isNotNull().alias("readable"),
        C.variant_array("doc", "$.items").alias("items"),
    ).withColumn("n_items", F.size("items"))


def usable(snapshots: DataFrame) -> DataFrame:
    """Readable files whose ``items`` is an array: real charts, possibly empty."""
    return snapshots.where(F.col("readable") & F.col("items").isNotNull())


def file_checks(snapshots: DataFrame) -> DataFrame:
    """Every file with the reason why it cannot serve as a chart document, null if it can.

    ``empty``: zero-length content; ``invalid``: not one JSON object;
    ``no_items``: an object whose ``items`` is absent, null or not an array.
    A file with ``"items": []`` is a real, empty chart and is not listed.
    """
    reason = (
        F.when(F.col("content_length") == 0, F.lit("empty"))
        .when(~F.col("readable"), F.lit("invalid"))
        .when(F.col("items").isNull(), F.lit("no_items"))
    )
    return snapshots.select("file_path", "size_bytes", reason.alias("reason"))


def damaged_files(snapshots: DataFrame) -> DataFrame:
    """Files that cannot serve as chart documents, with the reason (see :func:`file_checks`)."""
    return file_checks(snapshots).where(F.col("reason").isNotNull())


def item_leaves(item: str) -> list:
    """The seven named leaves of a chart item VARIANT as text columns."""
    v = F.col(item)
    return [
        C.variant_text(v, "$.id").alias("video_id"),
        C.variant_text(v, "$.snippet.title").alias("title"),
        C.variant_text(v, "$.snippet.channelTitle").alias("channel_title"),
        C.variant_text(v, "$.snippet.publishedAt").alias("published_at"),
        C.variant_text(v, "$.statistics.viewCount").alias("view_text"),
        C.variant_text(v, "$.statistics.likeCount").alias("like_text"),
        C.variant_text(v, "$.statistics.commentCount").alias("comment_text"),
    ]


def explode_items(snapshots: DataFrame, keep_empty_markers: bool = False) -> DataFrame:
    """Bronze rows: one per element of ``items`` of each usable file, duplicates kept.

    ``item_pos`` is the 0-based position in the chart.  With
    ``keep_empty_markers`` a file with an empty chart yields one marker row whose
    ``item_pos`` and ``item`` are null, so that storing it replaces the old rows
    of that snapshot key.
    """
    src = usable(snapshots)
    gen = F.posexplode_outer("items") if keep_empty_markers else F.posexplode("items")
    exploded = src.select("file_path", "process_date", "region", gen.alias("item_pos", "item"))
    return exploded.select(
        "file_path",
        F.col("item_pos").cast("int").alias("item_pos"),
        *item_leaves("item"),
        "item",
        "process_date",
        "region",
    )


def bronze_view(bronze: DataFrame) -> DataFrame:
    """Bronze rows as a flat report: the item as JSON text instead of a VARIANT."""
    return bronze.where(F.col("item_pos").isNotNull()).select(
        *[c for c in schemas.BRONZE_COLUMNS if c != "item_json"],
        F.to_json("item").alias("item_json"),
    )


def refine_to_silver(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Silver rows from bronze: the eight documented columns, then ``region``.

    Counters are read as signed 64-bit integers; unreadable text becomes null,
    or raises with ``strict=True``.
    """
    return silver_to_store(bronze.where(F.col("item_pos").isNotNull()), strict).drop("empty_chart")


def silver_to_store(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Silver rows as stored: with a marked row for each chart that bronze marks as empty."""
    def cast(c: str):
        return F.trim(F.col(c)).cast("bigint") if strict else C.parse_counter(c)

    return bronze.select(
        "video_id",
        "title",
        "channel_title",
        "published_at",
        cast("view_text").alias("view_count"),
        cast("like_text").alias("like_count"),
        cast("comment_text").alias("comment_count"),
        "process_date",
        "region",
        F.when(F.col("item_pos").isNull(), F.lit(True)).alias("empty_chart"),
    )
