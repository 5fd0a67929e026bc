"""Collector jobs over landed API pages: assembly into raw snapshots and health reports.

``responses_to_raw`` is the table form of the downloader: pages of one fetch
are checked and concatenated in page order into one raw chart document per
region and UTC day, the latest good fetch winning.  The reports around it
explain what happened to every fetch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake import schemas, session
from chartlake.functions import columns as C
from chartlake.operators import assemble as A
from chartlake.operators import snapshots as snap
from chartlake.plans.ingest import Lake, read_silver, run_lake
from chartlake.sources import tables, zones


def checked_pages(responses: DataFrame) -> DataFrame:
    """Distinct in-scope pages with the facts of their bodies: the input of every fetch check."""
    return A.page_facts(A.in_scope(responses))


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """One row per in-scope fetch with its checks, acceptance and snapshot key."""
    return A.fetch_summary(checked_pages(responses))


def fetch_rejections(responses: DataFrame) -> DataFrame:
    """Every rejected in-scope fetch with the first failed check and its page count."""
    return fetch_outcomes(responses).where(~F.col("accepted")).select(
        "fetch_id", "region", "reason", F.col("pages").cast("bigint").alias("pages")
    )


def fetch_outcome_summary(responses: DataFrame) -> DataFrame:
    """Daily collector health per region: fetches seen, accepted, rejected, and whether a snapshot exists."""
    return (
        fetch_outcomes(responses)
        .groupBy(*schemas.KEY)
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if("accepted").alias("accepted"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        )
        .select(*schemas.KEY, "fetches", "accepted", "rejected", (F.col("accepted") > 0).alias("has_snapshot"))
    )


def superseded_fetches(responses: DataFrame) -> DataFrame:
    """Accepted fetches replaced by a later accepted fetch of the same region and day."""
    return (
        A.rank_accepted(fetch_outcomes(responses))
        .where(F.col("rank") > 1)
        .select("fetch_id", *schemas.KEY, "winner_fetch_id")
    )


def responses_to_raw_frame(responses: DataFrame) -> DataFrame:
    """One raw snapshot per (process_date, region): winner, save time, items in order."""
    return A.snapshot_items(A.chart_pages(responses, A.winners(fetch_outcomes(responses))))


def raw_report(snapshots: DataFrame) -> DataFrame:
    """The assembled snapshot as reported: item count and item ids in chart order."""
    return snapshots.select(
        *schemas.KEY,
        "fetch_id",
        "utc_saved_at",
        F.size("items").cast("int").alias("n_items"),
        F.transform("items", lambda v: C.variant_text(v, "$.id")).alias("item_ids"),
    )


def responses_to_raw(spark: SparkSession, responses: DataFrame, lake: Lake) -> DataFrame:
    """Assemble pages into raw documents, store them (one per key) and report them.

    Failed fetches are rejected before the winner is chosen.  Each stored
    document has the envelope ``{metadata: {source, region, videoCategoryId,
    chart, utc_saved_at}, items}``; the report gives its item count.
    """
    docs = A.build_documents(responses_to_raw_frame(responses)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        zones.write_raw_documents(docs, lake.raw)
        report = raw_report(docs).persist(StorageLevel.MEMORY_AND_DISK)
        report.count()
    finally:
        docs.unpersist()
    return report


def responses_to_silver(spark: SparkSession, responses: DataFrame, lake: Lake) -> DataFrame:
    """Whole ingest: landed pages through raw, bronze and silver in one run.

    The checks of all fetches are cached and logged (see :func:`known_rejections`)
    before winners are chosen.  The winning pages feed the raw
    documents and, exploded with their chart position across pages, bronze
    and silver directly, so no zone is read back except the silver result.
    """
    outcomes = fetch_outcomes(responses).persist(StorageLevel.MEMORY_AND_DISK)
    win_pages = None
    try:
        zones.append_checks(outcomes, lake.rejected_fetches)
        winning = A.winners(outcomes)
        win_pages = A.chart_pages(responses, winning).persist(StorageLevel.MEMORY_AND_DISK)
        keys = sorted((r["process_date"], r["region"]) for r in winning.select(*schemas.KEY).collect())
        if keys:
            zones.write_raw_documents(A.build_documents(A.snapshot_items(win_pages)), lake.raw)
            items = A.page_item_rows(win_pages, keep_empty_markers=True)
            source = F.concat_ws(
                "/", F.lit(lake.raw), F.concat(F.lit("process_date="), "process_date"),
                F.concat(F.lit("region="), "region"),
            )
            bronze = items.select(
                source.alias("file_path"), "item_pos", *snap.item_leaves("item"), "item", *schemas.KEY
            )
            zones.write_partitioned(bronze, lake.bronze, cluster=False)
            zones.write_partitioned(snap.silver_to_store(bronze), lake.silver, cluster=False)
    finally:
        if win_pages is not None:
            win_pages.unpersist()
        outcomes.unpersist()
    if not keys:
        return spark.createDataFrame([], schemas.SILVER_DDL)
    return read_silver(spark, lake, keys)


def known_rejections(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rejected fetches over all runs: a fetch stays listed until a later run, with pages that came late, accepts it."""
    return zones.latest_checks(spark, lake.rejected_fetches, "fetch_id").where(~F.col("accepted"))


def page_chain_audit(responses: DataFrame) -> DataFrame:
    """Per fetch (any chart, any status): pages and whether they form one unbroken token chain."""
    linked = A.page_links(A.page_facts(responses))
    agg = linked.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("page_no").alias("n_pages"),
        F.min("page_no").alias("min_page"),
        F.max("page_no").alias("max_page"),
        F.bool_and("link_ok").alias("links_ok"),
        F.bool_and(F.col("is_last") | F.col("next_token").isNotNull()).alias("inner_ok"),
        F.bool_and(~F.col("is_last") | F.col("next_token").isNull()).alias("last_ok"),
    )
    complete = (
        (F.col("rows") == F.col("n_pages"))
        & (F.col("min_page") == 0)
        & (F.col("max_page") == F.col("n_pages") - 1)
        & F.col("links_ok")
        & F.col("inner_ok")
        & F.col("last_ok")
    )
    return agg.select("fetch_id", F.col("n_pages").cast("bigint").alias("n_pages"), complete.alias("complete"))


TOKEN_CHAIN_SQL = """
WITH RECURSIVE chain (fetch_id, row_id, chain_pos, page_no, next_token, visited) AS (
  SELECT fetch_id, row_id, 0, page_no, next_token, array(row_id)
  FROM {starts}
  UNION ALL
  SELECT c.fetch_id, s.succ_id, c.chain_pos + 1, s.succ_page_no, s.succ_next_token,
         array_append(c.visited, s.succ_id)
  FROM chain c JOIN {links} s ON c.fetch_id = s.fetch_id AND c.row_id = s.row_id
  WHERE NOT array_contains(c.visited, s.succ_id)
)
SELECT fetch_id, CAST(chain_pos AS INT) AS chain_pos, page_no FROM chain
"""


def token_chain_order(spark: SparkSession, responses: DataFrame) -> DataFrame:
    """Order each fetch's pages by following next-page tokens from the first page.

    The walk starts at the single page sent without a token and moves to the
    single page whose token equals the current body's next token; it stops at
    a missing or empty token, an unparseable body, zero or several matches, or
    a page already visited.  A recursive CTE walks all fetches at once, one
    join per step, so the work is spread by ``fetch_id``.
    """
    session.allow_unbounded_recursion(spark)
    facts = A.page_facts(responses)
    # Rows are distinct; two independent hashes over every column name a row.
    row_id = F.concat_ws(
        ":",
        F.col("page_no").cast("string"),
        F.xxhash64(*facts.columns).cast("string"),
        F.sha2(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in facts.columns]), 256),
    )
    pages = zones.frozen(facts.select("fetch_id", row_id.alias("row_id"), "page_no", "token", "next_token"))
    starts = (
        pages.where(F.col("token").isNull())
        .withColumn("n_starts", F.count(F.lit(1)).over(Window.partitionBy("fetch_id")))
        .where(F.col("n_starts") == 1)
        .select("fetch_id", "row_id", "page_no", "next_token")
    )
    targets = pages.where(F.col("token").isNotNull()).select(
        F.col("fetch_id").alias("t_fetch_id"),
        F.col("token").alias("want"),
        F.col("row_id").alias("succ_id"),
        F.col("page_no").alias("succ_page_no"),
        F.col("next_token").alias("succ_next_token"),
    )
    sources = pages.where(F.col("next_token").isNotNull()).select("fetch_id", "row_id", "next_token")
    matched = sources.join(
        targets, (F.col("fetch_id") == F.col("t_fetch_id")) & (F.col("next_token") == F.col("want"))
    ).select("fetch_id", "row_id", "succ_id", "succ_page_no", "succ_next_token")
    links = matched.withColumn(
        "n_matches", F.count(F.lit(1)).over(Window.partitionBy("fetch_id", "row_id"))
    ).where(F.col("n_matches") == 1).drop("n_matches")
    # Both inputs are one small row per page, written as tables in the shared
    # checkpoint folder: every step of the walk reads them instead of parsing
    # page bodies again, and lineage stays short.
    return spark.sql(TOKEN_CHAIN_SQL, starts=zones.frozen(starts), links=zones.frozen(links))


def late_landed_pages(responses: DataFrame, hours: float = 24.0) -> DataFrame:
    """Distinct pages that reached the table more than ``hours`` after they were fetched."""
    delay_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    delay = delay_us / F.lit(3_600_000_000.0)
    return (
        A.collapse_repeats(responses.where(delay_us > F.lit(int(hours * 3_600_000_000))))
        .select("fetch_id", "page_no", "fetched_at", "landed_at", delay.alias("delay_hours"))
    )


# ---------------------------------------------------------------- table runners


def run_responses_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses_to_raw(spark, tables.responses(spark, tables_dir), run_lake(spark, "responses-to-raw"))


def run_responses_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses_to_silver(spark, tables.responses(spark, tables_dir), run_lake(spark, "responses-to-silver"))


def run_fetch_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return fetch_rejections(tables.responses(spark, tables_dir))


def run_fetch_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return fetch_outcome_summary(tables.responses(spark, tables_dir))


def run_superseded_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return superseded_fetches(tables.responses(spark, tables_dir))


def run_page_chain_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return page_chain_audit(tables.responses(spark, tables_dir))


def run_token_chain_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    session.checkpoint_dir(spark)
    return token_chain_order(spark, tables.responses(spark, tables_dir))


def run_late_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_landed_pages(tables.responses(spark, tables_dir))


# ------------------------------------------------------------ reference SQL

LATE_LANDED_PAGES_SQL = """SELECT fetch_id, page_no, timezone('UTC', fetched_at) AS fetched_at,
       timezone('UTC', landed_at) AS landed_at,
       (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS delay_hours
FROM (SELECT DISTINCT * FROM responses)
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 24 * 3600000000"""
