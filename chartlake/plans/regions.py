"""How regions influence each other: who charts a video first, how long entries last, and what to recommend next.

All three start from the first day on which each region charts each video.  Work per video is bounded by the number of
regions and work per region by the number of days, so nothing here grows with the square of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.functions import columns as C
from chartlake.operators import entries as E
from chartlake.sources import tables


def entry_days(history: DataFrame) -> DataFrame:
    """Distinct ``region, video_id, day`` of the history."""
    rows = history.where(F.col("video_id").isNotNull())
    return rows.select("region", "video_id", C.calendar_date("process_date").alias("day")).distinct()


def first_days(entries: DataFrame) -> DataFrame:
    """``region, video_id, start``: the first day on which a region charts a video."""
    return entries.groupBy("region", "video_id").agg(F.min("day").alias("start"))


def known_starts(starts: DataFrame) -> DataFrame:
    """Starts after the region's first chart; videos on that one may have charted before the history begins."""
    opening = starts.groupBy("region").agg(F.min("start").alias("opening"))
    return starts.join(opening, "region").where("start > opening").drop("opening")


def region_pairs(starts: DataFrame) -> DataFrame:
    """``a, b`` (region and start) for every two regions that chart a video, ``a`` before ``b`` by name."""
    regions = starts.groupBy("video_id").agg(F.array_sort(F.collect_list(F.struct("region", "start"))).alias("regions"))
    firsts = regions.select("regions", F.posexplode("regions").alias("at", "a"))
    return firsts.select("a", F.explode(F.expr("slice(regions, at + 2, size(regions))")).alias("b"))


def region_lead_lag(history: DataFrame) -> DataFrame:
    """Per pair of regions: videos that both chart, how often each was first, and the mean lead of the first in days."""
    pairs = region_pairs(known_starts(first_days(entry_days(history))))
    return pairs.groupBy(F.col("a.region").alias("region_a"), F.col("b.region").alias("region_b")).agg(
        F.count(F.lit(1)).alias("shared"),
        F.count_if(F.col("a.start") < F.col("b.start")).alias("a_first"),
        F.count_if(F.col("b.start") < F.col("a.start")).alias("b_first"),
        F.avg(F.date_diff("b.start", "a.start")).alias("avg_lead_days"),
    )


def entry_cohort_retention(history: DataFrame) -> DataFrame:
    """Per region and week of entry: the share of new videos that chart some days later.

    A day counts only for videos whose region has a chart on it, so a missing chart lowers no share.
    """
    entries = entry_days(history)
    starts = known_starts(first_days(entries))
    week = F.trunc("start", "week").alias("entry_week")
    number = F.date_diff("day", "start").alias("day_no")
    sizes = starts.groupBy("region", "start").agg(F.count(F.lit(1)).alias("videos"))
    observed = sizes.join(entries.select("region", "day").distinct(), "region").where("day >= start")
    observed = observed.groupBy("region", week, number).agg(F.sum("videos").alias("observed"))
    charting = entries.join(starts, ["region", "video_id"]).groupBy("region", week, number).agg(F.count(F.lit(1)).alias("charting"))
    both = observed.join(charting, ["region", "entry_week", "day_no"], "left")
    share = F.coalesce("charting", F.lit(0)).cast("long")
    return both.select("region", "entry_week", "day_no", "observed", share.alias("charting"), (share / F.col("observed")).alias("retention"))


def running_counts(changes: DataFrame, key: list[str], last: dt.date | None) -> DataFrame:
    """``n`` of ``changes`` (``day, n`` for each ``key``) summed up to every calendar day from the first change to ``last``."""
    order = Window.partitionBy(*key).orderBy("day")
    steps = changes.withColumn("n", F.sum("n").over(order)).withColumn("until", F.date_sub(F.lead("day").over(order), 1))
    days = F.sequence("day", F.coalesce("until", F.lit(last).cast("date")))
    return steps.select(*key, "n", F.explode(days).alias("day"))


def region_recommendations(history: DataFrame, top: int = 10) -> DataFrame:
    """Per region and chart day: videos that similar regions chart and this one never has, best first.

    Two regions are as similar as the sets of videos that they have charted up to that day.  A video's score is the sum
    of the region's similarity to the regions that chart it that day, and ``days_to_chart`` tells when it arrived after
    all, null if it never did.  Similarities come from running counts of first days, one row for each pair and day.
    """
    entries = entry_days(history)
    starts = first_days(entries)
    last = entries.agg(F.max("day")).first()[0]
    sizes = starts.groupBy("region", F.col("start").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    sizes = running_counts(sizes, ["region"], last)
    pairs = region_pairs(starts)
    shared = pairs.groupBy(
        F.col("a.region").alias("region"), F.col("b.region").alias("other"), F.greatest("a.start", "b.start").alias("day")
    ).agg(F.count(F.lit(1)).alias("n"))
    shared = running_counts(shared, ["region", "other"], last).withColumnRenamed("n", "both")
    similar = shared.join(sizes.withColumnRenamed("n", "own"), ["region", "day"])
    similar = similar.join(sizes.select(F.col("region").alias("other"), "day", F.col("n").alias("theirs")), ["other", "day"])
    similar = similar.select("region", "other", "day", (F.col("both") / (F.col("own") + F.col("theirs") - F.col("both"))).alias("similarity"))
    similar = similar.unionByName(similar.select(F.col("other").alias("region"), F.col("region").alias("other"), "day", "similarity"))
    similar = similar.join(entries.select("region", "day").distinct(), ["region", "day"])

    found = similar.join(entries.withColumnRenamed("region", "other"), ["other", "day"])
    scores = found.groupBy("region", "day", "video_id").agg(F.round(F.sum("similarity"), 9).alias("score"))
    scores = scores.join(starts, ["region", "video_id"], "left").where("(start IS NULL OR start > day) AND score > 0")
    order = Window.partitionBy("region", "day").orderBy(F.desc("score"), "video_id")
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        E.day_text("day").alias("process_date"), "region", "rank", "video_id", "score", F.date_diff("start", "day").alias("days_to_chart")
    )


def run_region_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_lead_lag(tables.video_history(spark, tables_dir))


def run_entry_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entry_cohort_retention(tables.video_history(spark, tables_dir))


def run_region_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_recommendations(tables.video_history(spark, tables_dir))


_STARTS = """entries AS (
  SELECT DISTINCT region, video_id, CAST(process_date AS DATE) AS day FROM video_history WHERE video_id IS NOT NULL),
firsts AS (SELECT region, video_id, min(day) AS start FROM entries GROUP BY ALL),
known AS (SELECT * FROM firsts f WHERE start > (SELECT min(day) FROM entries e WHERE e.region = f.region))"""

REGION_LEAD_LAG_SQL = f"""WITH {_STARTS}
SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared, count(*) FILTER (a.start < b.start) AS a_first,
       count(*) FILTER (b.start < a.start) AS b_first, avg(b.start - a.start) AS avg_lead_days
FROM known a JOIN known b ON a.video_id = b.video_id AND a.region < b.region GROUP BY ALL"""

ENTRY_COHORT_RETENTION_SQL = f"""WITH {_STARTS}
SELECT k.region, CAST(date_trunc('week', k.start) AS DATE) AS entry_week, CAST(d.day - k.start AS INT) AS day_no,
       count(*) AS observed, count(e.video_id) AS charting, count(e.video_id) / count(*) AS retention
FROM known k JOIN (SELECT DISTINCT region, day FROM entries) d ON d.region = k.region AND d.day >= k.start
LEFT JOIN entries e ON e.region = k.region AND e.day = d.day AND e.video_id = k.video_id GROUP BY ALL"""

REGION_RECOMMENDATIONS_SQL = f"""WITH {_STARTS},
days AS (SELECT DISTINCT region, day FROM entries),
sizes AS (
  SELECT d.day, f.region, count(*) AS n FROM (SELECT DISTINCT day FROM days) d JOIN firsts f ON f.start <= d.day GROUP BY ALL),
shared AS (
  SELECT d.day, d.region, b.region AS other, count(*) AS n
  FROM days d JOIN firsts a ON a.region = d.region AND a.start <= d.day
  JOIN firsts b ON b.video_id = a.video_id AND b.region <> a.region AND b.start <= d.day GROUP BY ALL),
alike AS (
  SELECT s.day, s.region, s.other, s.n / (a.n + b.n - s.n) AS similarity
  FROM shared s JOIN sizes a ON a.day = s.day AND a.region = s.region JOIN sizes b ON b.day = s.day AND b.region = s.other),
scores AS (
  SELECT s.region, s.day, e.video_id, round(sum(s.similarity), 9) AS score
  FROM alike s JOIN entries e ON e.region = s.other AND e.day = s.day GROUP BY ALL),
ranked AS (
  SELECT c.*, f.start, CAST(row_number() OVER (PARTITION BY c.region, c.day ORDER BY score DESC, c.video_id) AS INT) AS rank
  FROM scores c LEFT JOIN firsts f ON f.region = c.region AND f.video_id = c.video_id
  WHERE score > 0 AND (f.start IS NULL OR f.start > c.day))
SELECT strftime(day, '%Y-%m-%d') AS process_date, region, rank, video_id, score, CAST(start - day AS INT) AS days_to_chart
FROM ranked WHERE rank <= 10"""
