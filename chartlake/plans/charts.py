"""Chart analytics over the silver history (one row per video per chart and day).

All queries start from :func:`chartlake.operators.entries.chart_entries`,
whose collapse folds repeated rows map-side before any shuffle.  Per-video
series (growth, runs, gaps) then shuffle the collapsed entries once by
``(region, video_id)``.  Per-chart rankings use a window filtered to the top
ranks, which Spark turns into a partial top-k before the shuffle, so a hot
chart never sends all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake import session
from chartlake.functions import columns as C
from chartlake.functions import text
from chartlake.operators import entries as E
from chartlake.sources import tables

PER_VIDEO = ["region", "video_id"]


def top_videos_by_views(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos of each region's chart each day (ties by video id)."""
    e = E.chart_entries(history).where(F.col("view_count").isNotNull())
    w = Window.partitionBy("process_date", "region").orderBy(F.desc("view_count"), "video_id")
    return (
        e.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("process_date", "region", F.col("rank").cast("int"), "video_id", "view_count")
    )


def video_chart_summary(history: DataFrame) -> DataFrame:
    """Per region and video: first and last chart day, days charted, peak views."""
    e = E.chart_entries(history)
    return e.groupBy(*PER_VIDEO).agg(
        E.day_text(F.min("day")).alias("first_date"),
        E.day_text(F.max("day")).alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.max("view_count").alias("max_views"),
    )


def video_chart_runs(history: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days a video spends on a region's chart."""
    e = E.chart_entries(history)
    w = Window.partitionBy(*PER_VIDEO).orderBy("day")
    islands = e.withColumn("island", F.date_sub("day", F.row_number().over(w).cast("int")))
    return islands.groupBy(*PER_VIDEO, "island").agg(
        F.min("day").alias("start"), F.max("day").alias("end"), F.count(F.lit(1)).alias("n")
    ).select(
        *PER_VIDEO,
        E.day_text("start").alias("run_start"),
        E.day_text("end").alias("run_end"),
        F.col("n").cast("int").alias("run_days"),
    )


def daily_view_growth(history: DataFrame) -> DataFrame:
    """Day-over-day view growth of each video charting on consecutive days in a region."""
    pairs = E.previous_day_pairs(E.chart_entries(history))
    return pairs.select(
        *PER_VIDEO,
        "process_date",
        "view_count",
        "prev_view_count",
        (F.col("view_count") - F.col("prev_view_count")).alias("views_delta"),
    )


def counter_regressions(history: DataFrame) -> DataFrame:
    """Data-quality check: videos whose view count fell since the previous calendar day."""
    pairs = E.previous_day_pairs(E.chart_entries(history))
    return pairs.where(F.col("view_count") < F.col("prev_view_count")).select(
        *PER_VIDEO, "process_date", "prev_view_count", "view_count"
    )


def chart_new_entries(history: DataFrame) -> DataFrame:
    """Entries that are a video's first appearance on a region's chart."""
    e = E.chart_entries(history)
    first = F.min("day").over(Window.partitionBy(*PER_VIDEO))
    return (
        e.withColumn("first_day", first)
        .where(F.col("day") == F.col("first_day"))
        .select("region", "process_date", "video_id")
    )


def chart_dropouts(history: DataFrame) -> DataFrame:
    """Videos present one day and absent the next although the region's chart exists then."""
    e = E.chart_entries(history)
    candidates = E.with_neighbours(e).where(
        F.col("next_day").isNull() | (F.col("next_day") != F.date_add("day", 1))
    ).select("region", "process_date", "video_id", F.date_add("day", 1).alias("next_chart_day"))
    charts = E.chart_days(e).select("region", F.col("day").alias("next_chart_day"))
    return candidates.join(charts, ["region", "next_chart_day"], "left_semi").select(
        "region", "process_date", "video_id"
    )


def engagement_ratios(history: DataFrame) -> DataFrame:
    """Likes and comments per view for each chart entry (null without views)."""
    e = E.chart_entries(history)
    views = F.col("view_count").cast("double")

    def ratio(c: str) -> F.Column:
        return F.when(F.col("view_count") != 0, F.col(c).cast("double") / views)

    return e.select(
        "region", "process_date", "video_id",
        ratio("like_count").alias("like_ratio"), ratio("comment_count").alias("comment_ratio"),
    )


def video_view_series_filled(history: DataFrame) -> DataFrame:
    """Gap-free daily view series per region and video, carrying the last known count.

    Each entry emits itself plus the missing days up to the next entry, filled
    with the latest non-null count so far: one window, no join.
    """
    e = E.chart_entries(history)
    w = Window.partitionBy(*PER_VIDEO).orderBy("day")
    carried = F.last("view_count", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    series = e.select(*PER_VIDEO, "day", "view_count", carried.alias("carry"), F.lead("day").over(w).alias("next_day"))
    gaps = F.when(
        F.col("next_day") > F.date_add("day", 1),
        F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1)),
    )
    own = series.select(*PER_VIDEO, "day", F.col("view_count").alias("views"), F.lit(False).alias("filled"))
    filled = series.select(
        *PER_VIDEO, F.explode(gaps).alias("day"), F.col("carry").alias("views"), F.lit(True).alias("filled")
    )
    return own.unionByName(filled).select(
        *PER_VIDEO, E.day_text("day").alias("process_date"), "views", "filled"
    )


def first_chart_lag(history: DataFrame) -> DataFrame:
    """Days between a video's publication and its first day on any chart."""
    e = E.chart_entries(history)
    per_video = e.groupBy("video_id").agg(
        F.min("day").alias("first_day"), F.min("published_at").alias("published_at")
    )
    lag = F.datediff("first_day", C.utc_date_of_iso("published_at"))
    return per_video.select(
        "video_id", E.day_text("first_day").alias("first_date"), "published_at", lag.cast("int").alias("lag_days")
    )


def published_age_at_entry(history: DataFrame) -> DataFrame:
    """How many days after publication each video is on each chart (negative allowed)."""
    e = E.chart_entries(history)
    age = F.datediff("day", C.utc_date_of_iso("published_at"))
    return e.select("region", "process_date", "video_id", age.cast("int").alias("age_days"))


def cross_region_reach(history: DataFrame) -> DataFrame:
    """In how many regions each video charts each day."""
    e = E.chart_entries(history)
    return e.groupBy("process_date", "video_id").agg(F.count(F.lit(1)).alias("regions"))


def region_overlap_jaccard(history: DataFrame) -> DataFrame:
    """Daily Jaccard similarity of the video sets of every pair of regions charting that day.

    Shared counts come from pairing the regions of each (day, video), at most
    regions-squared per video and day; pairs without a shared video are added
    from the per-day region lists with zero.
    """
    e = E.chart_entries(history).select("process_date", "region", "video_id")
    sizes = e.groupBy("process_date", "region").agg(F.count(F.lit(1)).alias("n"))
    a = e.select("process_date", "video_id", F.col("region").alias("region_a"))
    b = e.select("process_date", "video_id", F.col("region").alias("region_b"))
    shared = (
        a.join(b, ["process_date", "video_id"])
        .where(F.col("region_a") < F.col("region_b"))
        .groupBy("process_date", "region_a", "region_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sa = sizes.select("process_date", F.col("region").alias("region_a"), F.col("n").alias("n_a"))
    sb = sizes.select("process_date", F.col("region").alias("region_b"), F.col("n").alias("n_b"))
    grid = sa.join(sb, "process_date").where(F.col("region_a") < F.col("region_b"))
    joined = grid.join(shared, ["process_date", "region_a", "region_b"], "left").fillna(0, ["shared"])
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    return joined.select(
        "process_date", "region_a", "region_b", F.col("shared").cast("bigint").alias("shared"),
        (F.col("shared") / union).cast("double").alias("jaccard"),
    )


def channel_entries(history: DataFrame) -> DataFrame:
    """Chart entries that have a channel (the smallest non-null channel title of the entry)."""
    return E.chart_entries(history).where(F.col("channel_title").isNotNull())


def channel_daily_share(history: DataFrame) -> DataFrame:
    """Each channel's share of a region's chart entries per day."""
    counts = channel_entries(history).groupBy("process_date", "region", "channel_title").agg(
        F.count(F.lit(1)).alias("entries")
    )
    total = F.sum("entries").over(Window.partitionBy("process_date", "region"))
    return counts.select(
        "process_date", "region", "channel_title", "entries", (F.col("entries") / total).cast("double").alias("share")
    )


def channel_leaderboard(history: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` channels by chart entries per region and month (ties by channel name)."""
    month = F.substring("process_date", 1, 7)
    counts = channel_entries(history).groupBy("region", month.alias("month"), "channel_title").agg(
        F.count(F.lit(1)).alias("entries")
    )
    w = Window.partitionBy("region", "month").orderBy(F.desc("entries"), "channel_title")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region", "month", F.col("rank").cast("int"), "channel_title", "entries")
    )


def weekly_region_rollup(history: DataFrame) -> DataFrame:
    """Weekly chart volume per region, per week and overall (grouping levels 0, 1, 2)."""
    e = E.chart_entries(history).withColumn("week_start", F.date_trunc("week", "day").cast("date"))
    rolled = e.rollup("week_start", "region").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("video_id").alias("videos"),
        F.sum("view_count").alias("total_views"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(
        level.cast("int").alias("grouping_level"), "week_start", "region", "entries", "videos", "total_views"
    )


def video_latest_stats(history: DataFrame) -> DataFrame:
    """Video dimension: latest chart day, views that day, peak views and regions ever."""
    e = E.chart_entries(history)
    latest = F.max(F.struct("day", "view_count"))
    return e.groupBy("video_id").agg(
        latest.alias("latest"),
        F.max("view_count").alias("max_views"),
        F.count_distinct("region").alias("regions"),
    ).select(
        "video_id",
        E.day_text("latest.day").alias("last_seen"),
        F.col("latest.view_count").alias("latest_views"),
        "max_views",
        "regions",
    )


def video_title_history(history: DataFrame) -> DataFrame:
    """Title versions per video: runs of consecutive observed dates with the same title."""
    rows = history.where(F.col("video_id").isNotNull() & F.col("title").isNotNull())
    daily = rows.groupBy("video_id", "process_date").agg(F.min("title").alias("title"))
    daily = daily.withColumn("day", C.calendar_date("process_date"))
    w = Window.partitionBy("video_id").orderBy("day")
    changed = F.coalesce(F.lag("title").over(w) != F.col("title"), F.lit(True))
    versioned = daily.withColumn("changed", changed.cast("int")).withColumn(
        "version", F.sum("changed").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = versioned.groupBy("video_id", "version").agg(
        F.min("day").alias("from_day"), F.max("day").alias("to_day"), F.first("title").alias("title")
    )
    last = F.max("version").over(Window.partitionBy("video_id"))
    return versions.select(
        "video_id",
        E.day_text("from_day").alias("valid_from"),
        E.day_text("to_day").alias("valid_to"),
        "title",
        (F.col("version") == last).alias("is_current"),
    )


def reupload_candidates(history: DataFrame) -> DataFrame:
    """Groups of different videos whose titles match after normalising case, spacing and Unicode form."""
    rows = history.where(F.col("video_id").isNotNull() & F.col("title").isNotNull())
    distinct_titles = rows.select("video_id", "title").distinct()
    keyed = distinct_titles.select(text.normalized_title("title").alias("normalized_title"), "video_id").distinct()
    return (
        keyed.groupBy("normalized_title")
        .agg(F.count(F.lit(1)).alias("n_videos"), F.sort_array(F.collect_list("video_id")).alias("video_ids"))
        .where(F.col("n_videos") >= 2)
    )


def title_hashtag_trends(history: DataFrame) -> DataFrame:
    """Daily count of distinct charting videos per lower-cased title hashtag, over all regions."""
    rows = history.where(F.col("video_id").isNotNull() & F.col("title").isNotNull())
    tags = rows.select(
        "process_date", "video_id", F.explode(F.regexp_extract_all("title", F.lit(C.HASHTAG_PATTERN), 0)).alias("tag")
    ).select("process_date", F.lower("tag").alias("hashtag"), "video_id")
    return tags.groupBy("process_date", "hashtag").agg(F.count_distinct("video_id").alias("videos"))


def chart_turnover(history: DataFrame) -> DataFrame:
    """Per region and day whose previous calendar day also has a chart: how much of it is new.

    ``carried_over`` counts entries also on the previous day's chart of the
    region; ``turnover`` is the share of entries that were not.
    """
    e = E.chart_entries(history).select("region", "process_date", "video_id", "day")
    previous = e.select("region", "video_id", F.date_add("day", 1).alias("day"))
    flagged = e.join(previous.withColumn("carried", F.lit(1)), ["region", "video_id", "day"], "left")
    charts = E.chart_days(e).select("region", F.date_add("day", 1).alias("day"))
    counts = flagged.join(charts, ["region", "day"], "left_semi").groupBy("region", "process_date").agg(
        F.count(F.lit(1)).alias("entries"), F.count("carried").alias("carried_over")
    )
    return counts.select(
        "region", "process_date", "entries", "carried_over",
        (1.0 - F.col("carried_over") / F.col("entries")).cast("double").alias("turnover"),
    )


def channel_momentum(history: DataFrame) -> DataFrame:
    """Week-over-week chart entries per channel and region, to surface rising channels.

    One row per (region, channel, week) with entries; ``prev_entries`` is the
    previous week's count (0 when the channel had none) and ``change`` the
    difference.  Weeks start on Monday; channels are taken per entry as the
    smallest non-null channel title.
    """
    weekly = (
        channel_entries(history)
        .withColumn("week_start", F.date_trunc("week", "day").cast("date"))
        .groupBy("region", "channel_title", "week_start")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    previous = weekly.select(
        "region", "channel_title", F.date_add("week_start", 7).alias("week_start"),
        F.col("entries").alias("prev_entries"),
    )
    joined = weekly.join(previous, ["region", "channel_title", "week_start"], "left").fillna(0, ["prev_entries"])
    return joined.select(
        "region", "channel_title", "week_start", "entries", "prev_entries",
        (F.col("entries") - F.col("prev_entries")).alias("change"),
    )


# ---------------------------------------------------------------- table runners


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.video_history(spark, tables_dir)


def run_top_videos_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_videos_by_views(_history(spark, tables_dir))


def run_video_chart_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_chart_summary(_history(spark, tables_dir))


def run_video_chart_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_chart_runs(_history(spark, tables_dir))


def run_daily_view_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_view_growth(_history(spark, tables_dir))


def run_counter_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counter_regressions(_history(spark, tables_dir))


def run_chart_new_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_new_entries(_history(spark, tables_dir))


def run_chart_dropouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_dropouts(_history(spark, tables_dir))


def run_engagement_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement_ratios(_history(spark, tables_dir))


def run_video_view_series_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_view_series_filled(_history(spark, tables_dir))


def run_first_chart_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_chart_lag(_history(spark, tables_dir))


def run_published_age_at_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_age_at_entry(_history(spark, tables_dir))


def run_cross_region_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_region_reach(_history(spark, tables_dir))


def run_region_overlap_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_overlap_jaccard(_history(spark, tables_dir))


def run_channel_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_daily_share(_history(spark, tables_dir))


def run_channel_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_leaderboard(_history(spark, tables_dir))


def run_weekly_region_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_region_rollup(_history(spark, tables_dir))


def run_video_latest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_latest_stats(_history(spark, tables_dir))


def run_video_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_title_history(_history(spark, tables_dir))


def run_reupload_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reupload_candidates(_history(spark, tables_dir))


def run_title_hashtag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_hashtag_trends(_history(spark, tables_dir))


def run_chart_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_turnover(_history(spark, tables_dir))


def run_channel_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_momentum(_history(spark, tables_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the landed tables (registered as views under their
# names) that state what each query returns; the tests compare against them.

ENTRIES_CTE = """
entries AS (
  SELECT region, process_date, video_id,
         max(view_count) AS view_count, max(like_count) AS like_count,
         max(comment_count) AS comment_count, min(channel_title) AS channel_title,
         min(published_at) AS published_at, min(title) AS title,
         TRY_CAST(process_date AS DATE) AS day
  FROM video_history WHERE video_id IS NOT NULL
  GROUP BY region, process_date, video_id
)"""

PUBLISHED_DATE = (
    "CASE WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z')"
    " THEN TRY_CAST(substr(published_at, 1, 10) AS DATE) END"
)

TOP_VIDEOS_BY_VIEWS_SQL = f"""WITH {ENTRIES_CTE}
SELECT process_date, region, CAST(rank AS INT) AS rank, video_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY process_date, region ORDER BY view_count DESC, video_id) AS rank
  FROM entries WHERE view_count IS NOT NULL)
WHERE rank <= 10"""

VIDEO_CHART_SUMMARY_SQL = f"""WITH {ENTRIES_CTE}
SELECT region, video_id, strftime(min(day), '%Y-%m-%d') AS first_date, strftime(max(day), '%Y-%m-%d') AS last_date,
       count(DISTINCT process_date) AS days, max(view_count) AS max_views
FROM entries GROUP BY region, video_id"""

VIDEO_CHART_RUNS_SQL = f"""WITH {ENTRIES_CTE},
islands AS (
  SELECT region, video_id, day,
         day - CAST(row_number() OVER (PARTITION BY region, video_id ORDER BY day) AS INT) AS island
  FROM entries)
SELECT region, video_id, strftime(min(day), '%Y-%m-%d') AS run_start, strftime(max(day), '%Y-%m-%d') AS run_end,
       CAST(count(*) AS INT) AS run_days
FROM islands GROUP BY region, video_id, island"""

DAILY_VIEW_GROWTH_SQL = f"""WITH {ENTRIES_CTE}
SELECT t.region, t.video_id, t.process_date, t.view_count, p.view_count AS prev_view_count,
       t.view_count - p.view_count AS views_delta
FROM entries t JOIN entries p ON t.region = p.region AND t.video_id = p.video_id AND p.day = t.day - 1"""

COUNTER_REGRESSIONS_SQL = f"""WITH {ENTRIES_CTE}
SELECT t.region, t.video_id, t.process_date, p.view_count AS prev_view_count, t.view_count
FROM entries t JOIN entries p ON t.region = p.region AND t.video_id = p.video_id AND p.day = t.day - 1
WHERE t.view_count < p.view_count"""

CHART_NEW_ENTRIES_SQL = f"""WITH {ENTRIES_CTE}
SELECT region, process_date, video_id FROM entries t
WHERE NOT EXISTS (SELECT 1 FROM entries p WHERE p.region = t.region AND p.video_id = t.video_id AND p.day < t.day)"""

CHART_DROPOUTS_SQL = f"""WITH {ENTRIES_CTE}
SELECT region, process_date, video_id FROM entries t
WHERE EXISTS (SELECT 1 FROM entries c WHERE c.region = t.region AND c.day = t.day + 1)
  AND NOT EXISTS (SELECT 1 FROM entries n WHERE n.region = t.region AND n.video_id = t.video_id AND n.day = t.day + 1)"""

ENGAGEMENT_RATIOS_SQL = f"""WITH {ENTRIES_CTE}
SELECT region, process_date, video_id,
       CASE WHEN view_count <> 0 THEN CAST(like_count AS DOUBLE) / view_count END AS like_ratio,
       CASE WHEN view_count <> 0 THEN CAST(comment_count AS DOUBLE) / view_count END AS comment_ratio
FROM entries"""

VIDEO_VIEW_SERIES_FILLED_SQL = f"""WITH {ENTRIES_CTE},
spans AS (SELECT region, video_id, min(day) AS lo, max(day) AS hi FROM entries GROUP BY region, video_id),
days AS (SELECT region, video_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
joined AS (
  SELECT d.region, d.video_id, d.day, e.view_count, e.video_id IS NOT NULL AS present
  FROM days d LEFT JOIN entries e ON e.region = d.region AND e.video_id = d.video_id AND e.day = d.day)
SELECT region, video_id, strftime(day, '%Y-%m-%d') AS process_date,
       CASE WHEN present THEN view_count ELSE last_value(view_count IGNORE NULLS) OVER (
         PARTITION BY region, video_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS views,
       NOT present AS filled
FROM joined"""

FIRST_CHART_LAG_SQL = f"""WITH {ENTRIES_CTE},
per_video AS (SELECT video_id, min(day) AS first_day, min(published_at) AS published_at FROM entries GROUP BY video_id)
SELECT video_id, strftime(first_day, '%Y-%m-%d') AS first_date, published_at,
       CAST(first_day - ({PUBLISHED_DATE}) AS INT) AS lag_days
FROM per_video"""

PUBLISHED_AGE_AT_ENTRY_SQL = f"""WITH {ENTRIES_CTE}
SELECT region, process_date, video_id, CAST(day - ({PUBLISHED_DATE}) AS INT) AS age_days FROM entries"""

CROSS_REGION_REACH_SQL = f"""WITH {ENTRIES_CTE}
SELECT process_date, video_id, count(DISTINCT region) AS regions FROM entries GROUP BY process_date, video_id"""

REGION_OVERLAP_JACCARD_SQL = f"""WITH {ENTRIES_CTE},
sizes AS (SELECT process_date, region, count(*) AS n FROM entries GROUP BY process_date, region),
pairs AS (
  SELECT a.process_date, a.region AS region_a, b.region AS region_b, a.n AS n_a, b.n AS n_b
  FROM sizes a JOIN sizes b ON a.process_date = b.process_date AND a.region < b.region),
shared AS (
  SELECT a.process_date, a.region AS region_a, b.region AS region_b, count(*) AS shared
  FROM entries a JOIN entries b ON a.process_date = b.process_date AND a.video_id = b.video_id AND a.region < b.region
  GROUP BY ALL)
SELECT p.process_date, p.region_a, p.region_b, coalesce(s.shared, 0) AS shared,
       CAST(coalesce(s.shared, 0) AS DOUBLE) / (p.n_a + p.n_b - coalesce(s.shared, 0)) AS jaccard
FROM pairs p LEFT JOIN shared s USING (process_date, region_a, region_b)"""

CHANNEL_DAILY_SHARE_SQL = f"""WITH {ENTRIES_CTE},
counts AS (
  SELECT process_date, region, channel_title, count(*) AS entries
  FROM entries WHERE channel_title IS NOT NULL GROUP BY ALL)
SELECT process_date, region, channel_title, entries,
       CAST(entries AS DOUBLE) / sum(entries) OVER (PARTITION BY process_date, region) AS share
FROM counts"""

CHANNEL_LEADERBOARD_SQL = f"""WITH {ENTRIES_CTE},
counts AS (
  SELECT region, substr(process_date, 1, 7) AS month, channel_title, count(*) AS entries
  FROM entries WHERE channel_title IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region, month ORDER BY entries DESC, channel_title) AS rank FROM counts)
SELECT region, month, CAST(rank AS INT) AS rank, channel_title, entries FROM ranked WHERE rank <= 5"""

WEEKLY_REGION_ROLLUP_SQL = f"""WITH {ENTRIES_CTE},
weekly AS (SELECT *, CAST(date_trunc('week', day) AS DATE) AS week_start FROM entries)
SELECT CAST(CASE grouping(week_start, region) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INT) AS grouping_level,
       week_start, region, count(*) AS entries, count(DISTINCT video_id) AS videos, CAST(sum(view_count) AS BIGINT) AS total_views
FROM weekly GROUP BY GROUPING SETS ((week_start, region), (week_start), ())"""

VIDEO_LATEST_STATS_SQL = f"""WITH {ENTRIES_CTE},
last AS (SELECT video_id, max(day) AS last_day FROM entries GROUP BY video_id)
SELECT e.video_id, strftime(l.last_day, '%Y-%m-%d') AS last_seen,
       max(e.view_count) FILTER (WHERE e.day = l.last_day) AS latest_views,
       max(e.view_count) AS max_views, count(DISTINCT e.region) AS regions
FROM entries e JOIN last l USING (video_id) GROUP BY e.video_id, l.last_day"""

VIDEO_TITLE_HISTORY_SQL = """WITH daily AS (
  SELECT video_id, TRY_CAST(process_date AS DATE) AS day, min(title) AS title
  FROM video_history WHERE video_id IS NOT NULL AND title IS NOT NULL GROUP BY video_id, process_date),
marked AS (
  SELECT *, CASE WHEN lag(title) OVER (PARTITION BY video_id ORDER BY day) = title THEN 0 ELSE 1 END AS changed
  FROM daily),
versioned AS (
  SELECT *, sum(changed) OVER (PARTITION BY video_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM marked),
versions AS (
  SELECT video_id, version, min(day) AS from_day, max(day) AS to_day, min(title) AS title
  FROM versioned GROUP BY video_id, version)
SELECT video_id, strftime(from_day, '%Y-%m-%d') AS valid_from, strftime(to_day, '%Y-%m-%d') AS valid_to, title,
       version = max(version) OVER (PARTITION BY video_id) AS is_current
FROM versions"""

TITLE_HASHTAG_TRENDS_SQL = """WITH tags AS (
  SELECT process_date, video_id, lower(unnest(regexp_extract_all(title, '#[\\p{L}\\p{M}\\p{Nd}_]+'))) AS hashtag
  FROM video_history WHERE video_id IS NOT NULL AND title IS NOT NULL)
SELECT process_date, hashtag, count(DISTINCT video_id) AS videos FROM tags GROUP BY process_date, hashtag"""

CHART_TURNOVER_SQL = f"""WITH {ENTRIES_CTE}
SELECT t.region, t.process_date, count(*) AS entries,
       count(p.video_id) AS carried_over,
       1.0 - CAST(count(p.video_id) AS DOUBLE) / count(*) AS turnover
FROM entries t
LEFT JOIN entries p ON p.region = t.region AND p.video_id = t.video_id AND p.day = t.day - 1
WHERE EXISTS (SELECT 1 FROM entries c WHERE c.region = t.region AND c.day = t.day - 1)
GROUP BY t.region, t.process_date"""

CHANNEL_MOMENTUM_SQL = f"""WITH {ENTRIES_CTE},
weekly AS (
  SELECT region, channel_title, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS entries
  FROM entries WHERE channel_title IS NOT NULL GROUP BY ALL)
SELECT w.region, w.channel_title, w.week_start, w.entries, coalesce(p.entries, 0) AS prev_entries,
       w.entries - coalesce(p.entries, 0) AS change
FROM weekly w LEFT JOIN weekly p
  ON p.region = w.region AND p.channel_title = w.channel_title AND p.week_start = w.week_start - INTERVAL 7 DAY"""
