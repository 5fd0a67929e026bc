"""Co-charting analytics and recommendations over the silver history.

Two videos *co-chart* on a snapshot key when both have entries there.  Pairs
are counted exactly by :mod:`chartlake.operators.overlap`, which shuffles the
videos' charts and never their pairs.
On top of the pairs sit related-video recommendations, channel communities,
a next-day chart-stay classifier and a view-count forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake import session
from chartlake.functions import columns as C
from chartlake.operators import components, overlap
from chartlake.operators import entries as E
from chartlake.sources import tables


def _video_keys(history: DataFrame) -> DataFrame:
    """Membership rows (video, snapshot key) of chart entries."""
    e = history.where(F.col("video_id").isNotNull()).select("video_id", "process_date", "region")
    return e.select(F.col("video_id").alias("set_id"), F.concat_ws("|", "process_date", "region").alias("element"))


def co_chart_pairs(history: DataFrame, min_shared: int = 5) -> DataFrame:
    """Pairs of videos (``video_a < video_b``) co-charting on at least ``min_shared`` snapshot keys."""
    pairs = overlap.overlap_pairs(_video_keys(history), min_shared)
    return pairs.select(F.col("a").alias("video_a"), F.col("b").alias("video_b"), F.col("shared").cast("bigint"))


def related_videos(history: DataFrame, k: int = 10, min_shared: int = 5) -> DataFrame:
    """Top ``k`` related videos per video by co-charting (cosine of their chart-key sets).

    score = shared / sqrt(|keys a| * |keys b|); ties by more shared keys, then id.
    """
    found = overlap.closest_sets(_video_keys(history), k, min_shared)
    return found.select(
        F.col("set_id").alias("video_id"),
        F.col("rank").cast("int"),
        F.col("other_id").alias("related_video_id"),
        F.col("shared").cast("bigint"),
        "score",
    )


def channel_co_chart_components(history: DataFrame, min_shared: int = 10) -> DataFrame:
    """Communities of channels linked by charting on at least ``min_shared`` common snapshot keys."""
    rows = history.where(F.col("video_id").isNotNull() & F.col("channel_title").isNotNull())
    members = rows.select(
        F.col("channel_title").alias("set_id"), F.concat_ws("|", "process_date", "region").alias("element")
    )
    comps = components.connected_components(overlap.overlap_links(members, min_shared))
    return comps.select(F.col("node").alias("channel_title"), "component")


def approx_co_chart_similarity(history: DataFrame, threshold: float = 0.6, min_keys: int = 5) -> DataFrame:
    """Video pairs whose chart-key sets have Jaccard similarity at least ``threshold``.

    Every qualifying pair is reported with its exact similarity.
    """
    pairs = overlap.jaccard_pairs(_video_keys(history), threshold, min_size=min_keys)
    return pairs.select(F.col("a").alias("video_a"), F.col("b").alias("video_b"), "jaccard")


# ------------------------------------------------------------------ chart stay

STAY_FEATURES = ["log_views", "log_likes", "log_comments", "age_days", "rank", "days_on_chart", "log_growth"]


def chart_stay_examples(history: DataFrame) -> DataFrame:
    """One example per entry whose region has a chart the next day.

    Features: log counters, age since publication, rank by views in the
    chart, days charted so far in the region, and log view growth since the
    previous entry.  Label: the video charts in the region the next day.
    """
    e = E.chart_entries(history)
    w = Window.partitionBy("region", "video_id").orderBy("day")
    series = e.select(
        "*",
        F.lead("day").over(w).alias("next_day"),
        F.lag("view_count").over(w).alias("prev_views"),
        F.row_number().over(w).alias("days_on_chart"),
    )
    rank = F.rank().over(Window.partitionBy("process_date", "region").orderBy(F.desc_nulls_last("view_count")))
    charts = E.chart_days(e).select("region", F.col("day").alias("next_chart_day"))
    labelled = series.withColumn("next_chart_day", F.date_add("day", 1)).join(
        charts, ["region", "next_chart_day"], "left_semi"
    )

    def log1p(c: str) -> F.Column:
        return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("double"))

    age = F.datediff("day", C.utc_date_of_iso("published_at"))
    growth = F.greatest(F.coalesce(F.col("view_count") - F.col("prev_views"), F.lit(0)), F.lit(0))
    return labelled.select(
        "region",
        "process_date",
        "video_id",
        log1p("view_count").alias("log_views"),
        log1p("like_count").alias("log_likes"),
        log1p("comment_count").alias("log_comments"),
        F.coalesce(age, F.lit(0)).cast("double").alias("age_days"),
        rank.cast("double").alias("rank"),
        F.col("days_on_chart").cast("double").alias("days_on_chart"),
        F.log1p(growth.cast("double")).alias("log_growth"),
        F.coalesce(F.col("next_day") == F.date_add("day", 1), F.lit(False)).cast("double").alias("label"),
    )


def chart_stay_classifier(history: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Train a logistic regression on earlier days and score every example.

    Days in the last ``holdout_days`` of the history are held out from
    training; ``split`` marks them so accuracy can be measured on unseen
    days.  Returns ``region, process_date, video_id, label, probability,
    prediction, split``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    examples = chart_stay_examples(history)
    cutoff = examples.agg(F.max("process_date")).first()[0]
    cutoff_day = F.date_sub(F.lit(cutoff).cast("date"), holdout_days)
    examples = examples.withColumn(
        "split", F.when(F.col("process_date").cast("date") > cutoff_day, "test").otherwise("train")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=STAY_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(examples.where(F.col("split") == "train"))
    scored = model.transform(examples)
    return scored.select(
        "region",
        "process_date",
        "video_id",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
        "split",
    )


# ------------------------------------------------------------------- forecast


def view_count_forecast(
    history: DataFrame, horizon_days: int = 7, window_days: int = 7, damping: float = 0.9
) -> DataFrame:
    """Forecast each video's views ``horizon_days`` after its last chart day, per region.

    Damped additive trend anchored on the last count: the daily slope is a
    least-squares fit of views against day over the video's entries in the
    last ``window_days`` (closed form from grouped sums, no UDF), and day ``i``
    ahead adds ``slope * damping**i``, so growth fades as charting videos age
    (Gardner and McKenzie, "Forecasting Trends in Time Series", 1985).  The
    forecast never falls below the last count; a single point carries it
    forward.
    """
    e = E.chart_entries(history).where(F.col("view_count").isNotNull())
    w = Window.partitionBy("region", "video_id")
    recent = e.withColumn("last_day", F.max("day").over(w)).where(
        F.col("day") > F.date_sub("last_day", window_days)
    )
    x = F.datediff("day", "last_day").cast("double")
    y = F.col("view_count").cast("double")
    fit = recent.groupBy("region", "video_id", "last_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
        F.max_by("view_count", "day").alias("last_views"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    steps = sum(damping**i for i in range(1, horizon_days + 1))
    forecast = F.greatest(F.col("last_views") + slope * F.lit(steps), F.col("last_views").cast("double"))
    return fit.select(
        "region",
        "video_id",
        F.date_format("last_day", "yyyy-MM-dd").alias("last_date"),
        "last_views",
        F.lit(horizon_days).alias("horizon_days"),
        F.date_format(F.date_add("last_day", horizon_days), "yyyy-MM-dd").alias("forecast_date"),
        F.round(forecast).cast("bigint").alias("forecast_views"),
        F.col("n").cast("int").alias("points"),
    )


# ---------------------------------------------------------------- table runners


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    session.checkpoint_dir(spark)
    return tables.video_history(spark, tables_dir)


def run_co_chart_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co_chart_pairs(_history(spark, tables_dir))


def run_related_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_videos(_history(spark, tables_dir))


def run_channel_co_chart_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_co_chart_components(_history(spark, tables_dir))


def run_approx_co_chart_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_co_chart_similarity(_history(spark, tables_dir))


def run_chart_stay_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_stay_classifier(_history(spark, tables_dir))


def run_view_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view_count_forecast(_history(spark, tables_dir))


# ------------------------------------------------------------ reference SQL
# Brute-force DuckDB statements (all pairs per snapshot key) for the exact
# pair queries; fine for small tables, they state what the joins return.

CHART_KEYS_CTE = """keys AS (
  SELECT DISTINCT video_id, process_date, region FROM video_history WHERE video_id IS NOT NULL)"""

CO_CHART_PAIRS_SQL = f"""WITH {CHART_KEYS_CTE}
SELECT a.video_id AS video_a, b.video_id AS video_b, count(*) AS shared
FROM keys a JOIN keys b ON a.process_date = b.process_date AND a.region = b.region AND a.video_id < b.video_id
GROUP BY a.video_id, b.video_id HAVING count(*) >= 5"""

APPROX_CO_CHART_SIMILARITY_SQL = f"""WITH {CHART_KEYS_CTE},
sizes AS (SELECT video_id, count(*) AS n FROM keys GROUP BY video_id HAVING count(*) >= 5),
kept AS (SELECT keys.* FROM keys JOIN sizes USING (video_id)),
shared AS (
  SELECT a.video_id AS video_a, b.video_id AS video_b, count(*) AS s
  FROM kept a JOIN kept b ON a.process_date = b.process_date AND a.region = b.region AND a.video_id < b.video_id
  GROUP BY ALL)
SELECT video_a, video_b, jaccard FROM (
  SELECT video_a, video_b, CAST(s AS DOUBLE) / (sa.n + sb.n - s) AS jaccard
  FROM shared JOIN sizes sa ON sa.video_id = video_a JOIN sizes sb ON sb.video_id = video_b)
WHERE jaccard >= 0.6"""

CHANNEL_CO_CHART_COMPONENTS_SQL = """WITH RECURSIVE keys AS (
  SELECT DISTINCT channel_title AS c, process_date, region FROM video_history
  WHERE video_id IS NOT NULL AND channel_title IS NOT NULL),
links AS (
  SELECT a.c AS x, b.c AS y FROM keys a JOIN keys b
    ON a.process_date = b.process_date AND a.region = b.region AND a.c <> b.c
  GROUP BY a.c, b.c HAVING count(*) >= 10),
reach (node, comp) AS (
  SELECT x, x FROM links
  UNION
  SELECT r.node, l.y FROM reach r JOIN links l ON r.comp = l.x)
SELECT node AS channel_title, min(comp) AS component FROM reach GROUP BY node"""
