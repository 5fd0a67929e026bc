"""Similar videos by their tags, which only raw items keep: recommendations for videos too new to have charted much.

Videos are compared by the cosine of their tags, each weighted by how rare it is.  Tags such as "music" are shared by so
many videos that most pairs have something in common.  So pairs are scored where two buckets of videos meet
(:mod:`chartlake.operators.overlap`), and only the best matches of each video leave there.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import session
from chartlake.functions import columns as C
from chartlake.operators import overlap
from chartlake.operators import snapshots as snap
from chartlake.sources import tables, zones

TOP = 10
#: A tag that more videos have is not rare.
COMMON = 100
EDGES = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def video_tags(files: DataFrame) -> DataFrame:
    """Distinct ``video_id, tag`` over all items of readable files; case and outer white space do not matter."""
    items = snap.explode_items(snap.parse_snapshot_files(files))
    tags = items.select("video_id", F.explode(C.variant_array("item", "$.snippet.tags")).alias("tag"))
    texts = tags.where((F.schema_of_variant("tag") == "STRING") & F.col("video_id").isNotNull())
    tag = F.regexp_replace(F.lower(F.col("tag").try_cast("string")), EDGES, "")
    return texts.select("video_id", tag.alias("tag")).where("tag <> ''").distinct()


def weigh(tags: DataFrame, common: int) -> DataFrame:
    """Adds ``weight`` (squared) and ``rare`` to ``video_id, tag``; tags that every video has weigh nothing and go."""
    videos = tags.select("video_id").distinct().count()
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < videos)
    weight = F.pow(F.log(F.lit(float(videos)) / F.col("n")), F.lit(2.0))
    return tags.join(counts.select("tag", weight.alias("weight"), (F.col("n") <= common).alias("rare")), "tag")


def rare_tag_pairs(weighted: DataFrame) -> DataFrame:
    """``video_id, related_id, rare``: every two videos that share a rare tag, with the weight of the rare tags shared."""
    rare = weighted.where("rare").select("tag", "weight", "video_id")
    other = rare.select("tag", F.col("video_id").alias("related_id"))
    pairs = rare.join(other, "tag").where("video_id <> related_id")
    return pairs.groupBy("video_id", "related_id").agg(F.sum("weight").alias("rare"))


def tag_related_videos(files: DataFrame, top: int = TOP, common: int = COMMON) -> DataFrame:
    """``video_id, rank, related_id, similarity``: up to ``top`` other videos with the most similar tags.

    Ties go to the smaller id.  Videos without tags, or with none that tells them apart, get no rows.  Which tags count as
    ``common`` does not change the result.
    """
    weighted = weigh(zones.frozen(video_tags(files)), common)
    members = weighted.select(F.col("video_id").alias("set_id"), F.col("tag").alias("element"), "weight")
    found = overlap.closest_sets(members, top).where("score > 0")
    return found.select(F.col("set_id").alias("video_id"), "rank", F.col("other_id").alias("related_id"), F.col("score").alias("similarity"))


def run_tag_related_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return tag_related_videos(tables.snapshot_files(spark, tables_dir))
