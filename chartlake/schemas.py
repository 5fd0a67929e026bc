"""Declared schemas of the lake's tables.

Every read declares its schema: no inference pass over the data, and a
partition value such as ``2024-01-01`` stays a string instead of turning
into a DATE.
"""

from __future__ import annotations

# Landed API response pages: one row per page of a pagination run (a fetch).
RESPONSES_DDL = (
    "fetch_id STRING, region STRING, chart STRING, category_id STRING, page_no INT, "
    "page_token STRING, status INT, body STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP"
)

# Raw chart documents as landed files: .../{REGION}/{YYYY-MM-DD}.json under some root.
SNAPSHOT_FILES_DDL = "file_path STRING, content STRING, size_bytes BIGINT, modified_at TIMESTAMP"

# The silver table: the eight documented columns in order, then the region.
SILVER_COLUMNS = [
    "video_id",
    "title",
    "channel_title",
    "published_at",
    "view_count",
    "like_count",
    "comment_count",
    "process_date",
    "region",
]
SILVER_DDL = (
    "video_id STRING, title STRING, channel_title STRING, published_at STRING, "
    "view_count BIGINT, like_count BIGINT, comment_count BIGINT, process_date STRING, region STRING"
)

# Silver as stored: the row of an empty chart holds nothing but its key and the mark, so that a rerun
# that finds a chart empty replaces that day's partition.  Readers leave such rows out.
STORED_SILVER_DDL = SILVER_DDL + ", empty_chart BOOLEAN"

# Regions the collector is meant to fetch, with their tracking window.
TRACKED_REGIONS_DDL = (
    "region STRING, region_name STRING, tracked_from DATE, tracked_until DATE, active BOOLEAN"
)

# Bronze: one row per chart item, the seven named leaves as stored text plus the
# whole item as a VARIANT so unknown fields survive.  A readable file whose chart
# is empty leaves one marker row with a null item_pos, so that a rerun of an
# empty day still replaces that day's partition.
BRONZE_DDL = (
    "file_path STRING, item_pos INT, video_id STRING, title STRING, channel_title STRING, "
    "published_at STRING, view_text STRING, like_text STRING, comment_text STRING, item VARIANT, "
    "process_date STRING, region STRING"
)
BRONZE_COLUMNS = [
    "file_path",
    "item_pos",
    "process_date",
    "region",
    "video_id",
    "title",
    "channel_title",
    "published_at",
    "view_text",
    "like_text",
    "comment_text",
    "item_json",
]

# Snapshot key of every stored zone.
KEY = ["process_date", "region"]

# Fixed envelope values of a raw chart document, as the downloader writes them.
RAW_SOURCE = "youtube_v3_videos"
RAW_CHART = "mostPopular"
RAW_CATEGORY_ID = 10
DEFAULT_REGION = "US"

TABLE_DDL = {
    "responses": RESPONSES_DDL,
    "snapshot_files": SNAPSHOT_FILES_DDL,
    "video_history": SILVER_DDL,
    "tracked_regions": TRACKED_REGIONS_DDL,
}
