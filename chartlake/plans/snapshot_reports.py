"""Reports over landed raw chart files: counts, damage, drift, positions, gaps.

Each file is one row holding a whole chart document; parsing is per file and
narrow.  Comparisons between consecutive days join files on ``(root, region,
day)`` — one partner per file, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import session
from chartlake.functions import columns as C
from chartlake.operators import snapshots as snap
from chartlake.sources import tables


def readable_snapshots(files: DataFrame) -> DataFrame:
    """Readable raw files (one complete JSON object each) with their snapshot key."""
    return snap.parse_snapshot_files(files).where("readable")


def snapshot_item_counts(files: DataFrame) -> DataFrame:
    """Per readable file: items in the chart (duplicates included) and distinct non-null video ids."""
    s = readable_snapshots(files)
    ids = F.filter(F.transform("items", lambda v: C.variant_text(v, "$.id")), lambda x: x.isNotNull())
    return s.select(
        "file_path",
        "process_date",
        "region",
        F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("n_items"),
        F.coalesce(F.size(F.array_distinct(ids)), F.lit(0)).cast("int").alias("n_videos"),
    )


def damaged_snapshot_files(files: DataFrame) -> DataFrame:
    """Files that cannot be used as chart documents: empty, invalid JSON, or no items array."""
    return snap.damaged_files(snap.parse_snapshot_files(files))


def counter_cast_rejects(files: DataFrame) -> DataFrame:
    """Quarantine of present counter values that do not read as signed 64-bit integers."""
    items = snap.usable(snap.parse_snapshot_files(files)).select(
        "file_path", F.posexplode("items").alias("item_pos", "item")
    )
    counters = F.array(
        *[
            F.struct(F.lit(name).alias("counter"), C.variant_text("item", f"$.statistics.{name}").alias("raw_value"))
            for name in ("viewCount", "likeCount", "commentCount")
        ]
    )
    exploded = items.select(
        "file_path",
        F.col("item_pos").cast("int").alias("item_pos"),
        C.variant_text("item", "$.id").alias("video_id"),
        F.inline(counters),
    )
    return exploded.where(
        F.col("raw_value").isNotNull() & C.parse_counter("raw_value").isNull()
    ).select("file_path", "item_pos", "counter", "raw_value", "video_id")


def saved_at_date_mismatch(files: DataFrame) -> DataFrame:
    """Readable files whose file-name date differs from the UTC date of ``metadata.utc_saved_at``."""
    s = readable_snapshots(files).select(
        "file_path", "process_date", C.variant_text("doc", "$.metadata.utc_saved_at").alias("utc_saved_at")
    )
    differs = F.col("utc_saved_at").isNull() | (F.substring("utc_saved_at", 1, 10) != F.col("process_date"))
    return s.where(differs)


FIELD_PATHS_SQL = """
WITH RECURSIVE fields (process_date, field_path, v) AS (
  SELECT i.process_date, e.key, e.value
  FROM {items} i, LATERAL variant_explode(i.item) e
  UNION ALL
  SELECT f.process_date, f.field_path || '.' || e.key, e.value
  FROM fields f, LATERAL variant_explode(f.v) e
  WHERE e.key IS NOT NULL
)
SELECT process_date, field_path, count(1) AS n_items
FROM fields
WHERE NOT (coalesce(schema_of_variant(v), '') LIKE 'OBJECT<%' AND schema_of_variant(v) <> 'OBJECT<>')
GROUP BY process_date, field_path
"""


def bronze_field_inventory(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Schema drift report: per day, how many raw items carry each leaf field path.

    Leaves are values that are not non-empty objects; arrays are not descended.
    A recursive CTE walks object levels to any depth, all items at once.
    """
    session.allow_unbounded_recursion(spark)
    items = snap.usable(snap.parse_snapshot_files(files)).select(
        "process_date", F.explode("items").alias("item")
    )
    return spark.sql(FIELD_PATHS_SQL, items=items)


def chart_positions(files: DataFrame) -> DataFrame:
    """Rank of each video in each readable file: items without id skipped, first appearance kept.

    A file's chart is one row, so ranks are computed with array functions on
    that row: no shuffle.
    """
    s = snap.usable(snap.parse_snapshot_files(files)).select(
        "file_path", "root", "process_date", "region",
        F.transform("items", lambda v: C.variant_text(v, "$.id")).alias("ids"),
    )
    kept = F.filter(
        "ids", lambda x, i: x.isNotNull() & (F.array_position(F.col("ids"), x) == i + 1)
    )
    return s.select(
        "file_path", "root", "process_date", "region", F.posexplode(kept).alias("pos", "video_id")
    ).select(
        "file_path", "root", "process_date", "region", (F.col("pos") + 1).cast("int").alias("rank"), "video_id"
    )


def rank_movement(files: DataFrame) -> DataFrame:
    """Places each video moved since the previous calendar day's file of the same root and region."""
    ranks = chart_positions(files).withColumn("day", C.calendar_date("process_date"))
    prev = ranks.select(
        "root", "region", "video_id",
        F.date_add("day", 1).alias("day"), F.col("rank").alias("prev_rank"),
    )
    return ranks.join(prev, ["root", "region", "day", "video_id"]).select(
        "root", "region", "process_date", "video_id", "rank", "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("movement"),
    )


def stale_snapshot_detection(files: DataFrame) -> DataFrame:
    """Readable files whose ordered list of item ids equals the previous day's file (same root and region)."""
    s = readable_snapshots(files).where(F.size("items") > 0)
    charts = s.select(
        "file_path", "root", "process_date", "region",
        C.calendar_date("process_date").alias("day"),
        F.size("items").cast("int").alias("n_items"),
        F.to_json(F.transform("items", lambda v: C.variant_text(v, "$.id"))).alias("chart"),
    )
    prev = readable_snapshots(files).select(
        "root", "region",
        F.date_add(C.calendar_date("process_date"), 1).alias("day"),
        F.to_json(F.transform("items", lambda v: C.variant_text(v, "$.id"))).alias("chart"),
    )
    return charts.join(prev, ["root", "region", "day", "chart"], "left_semi").select(
        "file_path", "process_date", "region", "n_items"
    )


def duration_by_region(files: DataFrame) -> DataFrame:
    """Track length per region from ``contentDetails.duration`` of every item occurrence."""
    items = snap.usable(snap.parse_snapshot_files(files)).select("region", F.explode("items").alias("item"))
    secs = items.select(
        "region", C.duration_seconds(C.variant_text("item", "$.contentDetails.duration")).alias("seconds")
    ).where(F.col("seconds").isNotNull())
    return secs.groupBy("region").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("seconds").cast("double").alias("avg_seconds"),
        F.max("seconds").cast("bigint").alias("max_seconds"),
    )


def snapshot_gap_report(tracked: DataFrame, files: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """Region-days an active tracked region should have a snapshot for but no readable file exists.

    Expected keys run from the later of ``first_date`` and ``tracked_from`` to
    the earlier of ``last_date`` and ``tracked_until`` (open when null); they
    are generated per region with ``sequence`` (regions x days, small) and
    anti-joined with the keys of readable files.  A file with an empty chart
    counts as present.
    """
    present = readable_snapshots(files).select("region", "process_date").distinct()
    lo, hi = F.lit(first_date).cast("date"), F.lit(last_date).cast("date")
    start = F.greatest(lo, F.col("tracked_from"))
    end = F.when(F.col("tracked_until").isNull(), hi).otherwise(F.least(hi, F.col("tracked_until")))
    expected = tracked.where("active").select("region", F.explode(F.when(start <= end, F.sequence(start, end))).alias("day"))
    return expected.select(
        "region", F.date_format("day", "yyyy-MM-dd").alias("process_date")
    ).join(present, ["region", "process_date"], "left_anti")


def file_date_span(files: DataFrame) -> tuple[str | None, str | None]:
    """First and last day named by raw file paths (one small aggregate)."""
    day = C.calendar_date(F.regexp_extract("file_path", C.SNAPSHOT_PATH_PATTERN, 3))
    row = files.select(day.alias("day")).agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    fmt = "%Y-%m-%d"
    return (
        row["lo"].strftime(fmt) if row["lo"] else None,
        row["hi"].strftime(fmt) if row["hi"] else None,
    )


# ---------------------------------------------------------------- table runners


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.snapshot_files(spark, tables_dir)


def run_snapshot_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_item_counts(_files(spark, tables_dir))


def run_damaged_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return damaged_snapshot_files(_files(spark, tables_dir))


def run_counter_cast_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counter_cast_rejects(_files(spark, tables_dir))


def run_saved_at_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved_at_date_mismatch(_files(spark, tables_dir))


def run_bronze_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_field_inventory(spark, _files(spark, tables_dir))


def run_chart_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_positions(_files(spark, tables_dir)).drop("root")


def run_rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_movement(_files(spark, tables_dir))


def run_stale_snapshot_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_snapshot_detection(_files(spark, tables_dir))


def run_duration_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_by_region(_files(spark, tables_dir))


def run_snapshot_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap report over the span of days the raw files name."""
    files = _files(spark, tables_dir)
    first, last = file_date_span(files)
    return snapshot_gap_report(tables.tracked_regions(spark, tables_dir), files, first, last)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the landed tables that state what each report returns.

_PATH = "'^(.*)/([^/]+)/([^/]+)\\.json$'"
_READABLE = "coalesce(CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT', false)"
_ITEMS_TYPE = "CASE WHEN json_valid(content) THEN json_type(content, '$.items') END"
_HAS_ITEMS = f"{_READABLE} AND coalesce({_ITEMS_TYPE} = 'ARRAY', false)"

SNAPSHOT_ITEM_COUNTS_SQL = f"""SELECT file_path, regexp_extract(file_path, {_PATH}, 3) AS process_date,
       regexp_extract(file_path, {_PATH}, 2) AS region,
       CAST(coalesce(json_array_length(content, '$.items'), 0) AS INT) AS n_items,
       CAST(coalesce(len(list_distinct(list_filter(
         list_transform(CAST(json_extract(content, '$.items') AS JSON[]), lambda x: json_extract_string(x, '$.id')),
         lambda x: x IS NOT NULL))), 0) AS INT) AS n_videos
FROM snapshot_files WHERE {_READABLE}"""

DAMAGED_SNAPSHOT_FILES_SQL = f"""SELECT * FROM (
  SELECT file_path, size_bytes,
         CASE WHEN length(content) = 0 THEN 'empty'
              WHEN NOT ({_READABLE}) THEN 'invalid'
              WHEN {_ITEMS_TYPE} IS DISTINCT FROM 'ARRAY' THEN 'no_items' END AS reason
  FROM snapshot_files)
WHERE reason IS NOT NULL"""

SAVED_AT_DATE_MISMATCH_SQL = f"""SELECT * FROM (
  SELECT file_path, regexp_extract(file_path, {_PATH}, 3) AS process_date,
         CASE WHEN {_READABLE} THEN json_extract_string(content, '$.metadata.utc_saved_at') END AS utc_saved_at
  FROM snapshot_files WHERE {_READABLE})
WHERE utc_saved_at IS NULL OR substr(utc_saved_at, 1, 10) <> process_date"""

_ITEMS_CTE = f"""items AS (
  SELECT file_path, regexp_extract(file_path, {_PATH}, 1) AS root,
         regexp_extract(file_path, {_PATH}, 2) AS region,
         regexp_extract(file_path, {_PATH}, 3) AS process_date,
         unnest(CAST(json_extract(content, '$.items') AS JSON[])) AS item,
         generate_subscripts(CAST(json_extract(content, '$.items') AS JSON[]), 1) - 1 AS item_pos
  FROM snapshot_files WHERE {_HAS_ITEMS})"""

COUNTER_CAST_REJECTS_SQL = f"""WITH {_ITEMS_CTE},
counters AS (
  SELECT file_path, item_pos, 'viewCount' AS counter,
         json_extract_string(item, '$.statistics.viewCount') AS raw_value, json_extract_string(item, '$.id') AS video_id
  FROM items
  UNION ALL
  SELECT file_path, item_pos, 'likeCount', json_extract_string(item, '$.statistics.likeCount'),
         json_extract_string(item, '$.id') FROM items
  UNION ALL
  SELECT file_path, item_pos, 'commentCount', json_extract_string(item, '$.statistics.commentCount'),
         json_extract_string(item, '$.id') FROM items)
SELECT file_path, CAST(item_pos AS INT) AS item_pos, counter, raw_value, video_id FROM counters
WHERE raw_value IS NOT NULL
  AND NOT (regexp_full_match(raw_value, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(trim(raw_value) AS BIGINT) IS NOT NULL)"""

CHART_POSITIONS_SQL = f"""WITH {_ITEMS_CTE},
firsts AS (
  SELECT file_path, process_date, region, json_extract_string(item, '$.id') AS video_id, min(item_pos) AS pos
  FROM items WHERE json_extract_string(item, '$.id') IS NOT NULL GROUP BY ALL)
SELECT file_path, process_date, region,
       CAST(row_number() OVER (PARTITION BY file_path ORDER BY pos) AS INT) AS rank, video_id
FROM firsts"""

RANK_MOVEMENT_SQL = f"""WITH {_ITEMS_CTE},
firsts AS (
  SELECT file_path, root, process_date, region, json_extract_string(item, '$.id') AS video_id, min(item_pos) AS pos
  FROM items WHERE json_extract_string(item, '$.id') IS NOT NULL GROUP BY ALL),
ranks AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_path ORDER BY pos) AS INT) AS rank,
         CAST(process_date AS DATE) AS day FROM firsts)
SELECT t.root, t.region, t.process_date, t.video_id, t.rank, p.rank AS prev_rank,
       CAST(p.rank - t.rank AS INT) AS movement
FROM ranks t JOIN ranks p ON p.root = t.root AND p.region = t.region AND p.video_id = t.video_id AND p.day = t.day - 1"""

STALE_SNAPSHOT_DETECTION_SQL = f"""WITH charts AS (
  SELECT file_path, regexp_extract(file_path, {_PATH}, 1) AS root, regexp_extract(file_path, {_PATH}, 2) AS region,
         regexp_extract(file_path, {_PATH}, 3) AS process_date,
         TRY_CAST(regexp_extract(file_path, {_PATH}, 3) AS DATE) AS day,
         list_transform(CAST(json_extract(content, '$.items') AS JSON[]), lambda x: json_extract_string(x, '$.id')) AS ids
  FROM snapshot_files WHERE {_HAS_ITEMS})
SELECT t.file_path, t.process_date, t.region, CAST(len(t.ids) AS INT) AS n_items
FROM charts t
WHERE len(t.ids) > 0 AND EXISTS (
  SELECT 1 FROM charts p WHERE p.root = t.root AND p.region = t.region AND p.day = t.day - 1
    AND to_json(p.ids) = to_json(t.ids))"""

DURATION_BY_REGION_SQL = f"""WITH {_ITEMS_CTE},
d AS (SELECT region, json_extract_string(item, '$.contentDetails.duration') AS duration FROM items),
s AS (
  SELECT region, CASE
    WHEN duration = 'P0D' THEN 0
    WHEN regexp_full_match(duration, 'P(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?') THEN
      coalesce(TRY_CAST(regexp_extract(duration, '^P(?:([0-9]+)D)?', 1) AS BIGINT), 0) * 86400
      + coalesce(TRY_CAST(regexp_extract(duration, 'T(?:([0-9]+)H)', 1) AS BIGINT), 0) * 3600
      + coalesce(TRY_CAST(regexp_extract(duration, 'T(?:[0-9]+H)?([0-9]+)M', 1) AS BIGINT), 0) * 60
      + coalesce(TRY_CAST(regexp_extract(duration, '([0-9]+)S$', 1) AS BIGINT), 0)
    END AS seconds
  FROM d)
SELECT region, count(*) AS items, avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
FROM s WHERE seconds IS NOT NULL GROUP BY region"""

SNAPSHOT_GAP_REPORT_SQL = f"""WITH span AS (
  SELECT min(TRY_CAST(regexp_extract(file_path, {_PATH}, 3) AS DATE)) AS lo,
         max(TRY_CAST(regexp_extract(file_path, {_PATH}, 3) AS DATE)) AS hi FROM snapshot_files),
present AS (
  SELECT DISTINCT regexp_extract(file_path, {_PATH}, 2) AS region, regexp_extract(file_path, {_PATH}, 3) AS process_date
  FROM snapshot_files WHERE {_READABLE}),
expected AS (
  SELECT t.region, CAST(unnest(generate_series(greatest(span.lo, t.tracked_from),
         CASE WHEN t.tracked_until IS NULL THEN span.hi ELSE least(span.hi, t.tracked_until) END,
         INTERVAL 1 DAY)) AS DATE) AS day
  FROM tracked_regions t, span WHERE t.active)
SELECT e.region, strftime(e.day, '%Y-%m-%d') AS process_date FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.region = e.region AND p.process_date = strftime(e.day, '%Y-%m-%d'))"""

BRONZE_FIELD_INVENTORY_SQL = f"""WITH RECURSIVE {_ITEMS_CTE},
walk (process_date, field_path, v) AS (
  SELECT process_date, k, json_extract(item, '$."' || k || '"') FROM (
    SELECT process_date, item, unnest(json_keys(item)) AS k FROM items WHERE json_type(item) = 'OBJECT')
  UNION ALL
  SELECT process_date, field_path || '.' || k, json_extract(v, '$."' || k || '"') FROM (
    SELECT process_date, field_path, v, unnest(json_keys(v)) AS k FROM walk WHERE json_type(v) = 'OBJECT'))
SELECT process_date, field_path, count(*) AS n_items FROM walk
WHERE NOT (json_type(v) = 'OBJECT' AND len(json_keys(v)) > 0)
GROUP BY process_date, field_path"""
