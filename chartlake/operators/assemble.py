"""Snapshot assembly from landed API pages.

A fetch is one pagination run of the chart API, landed as rows of
``responses``.  These operators collapse repeated landings, check every page,
follow the page-token chain, and pick one winning fetch per snapshot key
(UTC day, region).  A fetch is all or nothing: one failed page rejects it,
and rejection happens before the winner is chosen, so a failed retry never
replaces a good snapshot.

Shuffle plan: each body is reduced in the scan to the few facts that the
checks need and a hash, so no check moves page bodies.  Repeats of these slim
rows fold map-side, then they are shuffled by ``fetch_id`` for the per-fetch
window, and the per-fetch aggregate reuses that partitioning.  The small
per-fetch summary is shuffled again, by snapshot key, to choose winners.  Only
the assembly of charts reads bodies again, for the fetches chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import columns as C

# Rejection reasons in the order the checks apply.
REASON_STATUS = "status"
REASON_BODY = "body"
REASON_CHAIN = "chain"


def in_scope(
    responses: DataFrame,
    chart: str = schemas.RAW_CHART,
    category_id: str = "10",
    regions: list[str] | None = None,
) -> DataFrame:
    """Pages of the requested chart and category (exact match; pushed to the scan),
    optionally only of the given regions after normalisation."""
    pages = responses.where((F.col("chart") == chart) & (F.col("category_id") == category_id))
    if regions is not None:
        pages = pages.where(C.normalize_region("region").isin(regions))
    return pages


def collapse_repeats(responses: DataFrame) -> DataFrame:
    """Collapse exactly repeated page rows; a hash stands for the body from here on."""
    return responses.withColumn("body", F.sha2("body", 256)).dropDuplicates()


def page_facts(pages: DataFrame) -> DataFrame:
    """Distinct pages, each with a hash and the facts of its body instead of the body.

    Adds ``body_ok`` (a JSON object whose ``items`` is absent or an array),
    ``n_items``, ``next_token`` (null when absent, empty, or the body is not an
    object) and ``token`` (the page token sent, empty counted as none).
    """
    parsed = pages.select("*", C.json_object("body").alias("doc"))
    items_any = F.try_variant_get("doc", "$.items", "variant")
    items_arr = C.variant_array("doc", "$.items")
    facts = parsed.select(
        *pages.columns,
        (F.col("doc").isNotNull() & (items_any.isNull() | items_arr.isNotNull())).alias("body_ok"),
        F.coalesce(F.size(items_arr), F.lit(0)).alias("n_items"),
        F.nullif(C.variant_text("doc", "$.nextPageToken"), F.lit("")).alias("next_token"),
        F.nullif(F.col("page_token"), F.lit("")).alias("token"),
    )
    return collapse_repeats(facts)


def page_links(facts: DataFrame) -> DataFrame:
    """Per page: whether it links to the previous page, and whether it is the last."""
    w = Window.partitionBy("fetch_id").orderBy("page_no", "token", "next_token")
    whole = Window.partitionBy("fetch_id")
    prev_next = F.lag("next_token").over(w)
    link_ok = F.when(F.col("page_no") == 0, F.col("token").isNull()).otherwise(
        F.coalesce(F.col("token") == prev_next, F.lit(False))
    )
    return facts.select(
        "*",
        link_ok.alias("link_ok"),
        (F.col("page_no") == F.max("page_no").over(whole)).alias("is_last"),
    )


def fetch_summary(facts: DataFrame) -> DataFrame:
    """One row per fetch: region, save time, checks, acceptance and first failed check.

    Columns: ``fetch_id, region, fetched_at_max, process_date, utc_saved_at,
    pages, n_items, status_ok, body_ok, chain_ok, accepted, reason``.
    """
    linked = page_links(facts)
    agg = linked.groupBy("fetch_id").agg(
        F.min(F.struct("page_no", C.normalize_region("region").alias("r")))["r"].alias("region"),
        F.max("fetched_at").alias("fetched_at_max"),
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct("page_no").alias("n_pages"),
        F.min("page_no").alias("min_page"),
        F.max("page_no").alias("max_page"),
        F.bool_and(F.coalesce(F.col("status") == 200, F.lit(False))).alias("status_ok"),
        F.bool_and("body_ok").alias("body_ok"),
        F.bool_and("link_ok").alias("links_ok"),
        F.bool_and(F.col("is_last") | F.col("next_token").isNotNull()).alias("inner_ok"),
        F.bool_and(~F.col("is_last") | F.col("next_token").isNull()).alias("last_ok"),
        F.sum("n_items").cast("int").alias("n_items"),
    )
    chain_ok = (
        (F.col("pages") == F.col("n_pages"))
        & (F.col("min_page") == 0)
        & (F.col("max_page") == F.col("n_pages") - 1)
        & F.col("links_ok")
        & F.col("inner_ok")
        & F.col("last_ok")
    )
    reason = (
        F.when(~F.col("status_ok"), F.lit(REASON_STATUS))
        .when(~F.col("body_ok"), F.lit(REASON_BODY))
        .when(~F.col("chain_ok"), F.lit(REASON_CHAIN))
    )
    return (
        agg.withColumn("chain_ok", chain_ok)
        .withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("process_date", F.date_format("fetched_at_max", "yyyy-MM-dd"))
        .withColumn("utc_saved_at", C.iso_saved_at("fetched_at_max"))
        .select(
            "fetch_id",
            "region",
            "process_date",
            "fetched_at_max",
            "utc_saved_at",
            "pages",
            "n_items",
            "status_ok",
            "body_ok",
            "chain_ok",
            "accepted",
            "reason",
        )
    )


def rank_accepted(summary: DataFrame) -> DataFrame:
    """Accepted fetches ranked within their snapshot key: latest save wins, ties by larger id.

    Adds ``rank`` (1 for the winner) and ``winner_fetch_id``.
    """
    w = Window.partitionBy(*schemas.KEY).orderBy(F.desc("fetched_at_max"), F.desc("fetch_id"))
    return (
        summary.where("accepted")
        .withColumn("rank", F.row_number().over(w))
        .withColumn("winner_fetch_id", F.first("fetch_id").over(w))
    )


def winners(summary: DataFrame) -> DataFrame:
    return rank_accepted(summary).where(F.col("rank") == 1).drop("rank", "winner_fetch_id")


def chart_pages(responses: DataFrame, fetches: DataFrame) -> DataFrame:
    """Items of each page of the given accepted fetches, with the snapshot key and the page's item offset.

    An accepted fetch has one distinct page for each number, so any of its repeats stands for all.
    """
    w = Window.partitionBy("fetch_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    # joined first: repeats then fold where the join has dealt the pages, and bodies are shuffled once
    pages = in_scope(responses).select("fetch_id", "page_no", "body")
    chosen = pages.join(fetches.select("fetch_id", *schemas.KEY, "utc_saved_at"), "fetch_id")
    chosen = chosen.groupBy("fetch_id", "page_no", *schemas.KEY, "utc_saved_at").agg(F.first("body").alias("body"))
    items = C.variant_array(C.json_object("body"), "$.items")
    pages = chosen.select(
        "fetch_id", "page_no", F.coalesce(items, F.array().cast("array<variant>")).alias("items"), *schemas.KEY, "utc_saved_at"
    )
    return pages.withColumn("item_offset", F.coalesce(F.sum(F.size("items")).over(w), F.lit(0)))


def snapshot_items(pages: DataFrame) -> DataFrame:
    """Concatenate each fetch's items in page order, duplicates kept (one row per snapshot)."""
    ordered = F.array_sort(
        F.collect_list(F.struct("page_no", "items")),
        lambda a, b: F.when(a["page_no"] < b["page_no"], -1).when(a["page_no"] > b["page_no"], 1).otherwise(0),
    )
    return pages.groupBy("fetch_id", *schemas.KEY, "utc_saved_at").agg(
        F.flatten(F.transform(ordered, lambda p: p["items"])).alias("items")
    )


def build_documents(snapshots: DataFrame) -> DataFrame:
    """Wrap each snapshot's items in the raw envelope and serialise it as JSON text."""
    metadata = F.struct(
        F.lit(schemas.RAW_SOURCE).alias("source"),
        F.col("region").alias("region"),
        F.lit(schemas.RAW_CATEGORY_ID).cast("bigint").alias("videoCategoryId"),
        F.lit(schemas.RAW_CHART).alias("chart"),
        F.col("utc_saved_at").alias("utc_saved_at"),
    )
    return snapshots.select(
        "*",
        F.to_json(F.struct(metadata.alias("metadata"), F.col("items").alias("items"))).alias("document"),
        F.size("items").cast("int").alias("n_items"),
    )


def page_item_rows(pages: DataFrame, keep_empty_markers: bool = False) -> DataFrame:
    """Bronze-shaped rows straight from winning pages: chart position across pages.

    With ``keep_empty_markers`` a page without items yields a row whose ``item_pos`` and ``item`` are null.
    """
    gen = F.posexplode_outer("items") if keep_empty_markers else F.posexplode("items")
    exploded = pages.select("fetch_id", *schemas.KEY, "item_offset", gen.alias("pos", "item"))
    return exploded.select(
        "fetch_id",
        (F.col("item_offset") + F.col("pos")).cast("int").alias("item_pos"),
        "item",
        *schemas.KEY,
    )
