"""Physical plans: no cross joins or row-at-a-time Python, pushdown and pruning where expected."""

from __future__ import annotations

import pytest

from chartlake.operators import snapshots as snap
from chartlake.plans import approx, charts, collector, recommend, snapshot_reports
from chartlake.sources import tables
from conftest import tables_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]

HISTORY_QUERIES = [
    charts.top_videos_by_views, charts.video_chart_runs, charts.daily_view_growth, charts.chart_dropouts,
    charts.video_view_series_filled, charts.region_overlap_jaccard, charts.channel_daily_share,
    charts.weekly_region_rollup, charts.video_latest_stats, charts.video_title_history,
    charts.reupload_candidates, charts.title_hashtag_trends,
    approx.approx_distinct_videos, approx.approx_view_quantiles, recommend.co_chart_pairs,
    recommend.approx_co_chart_similarity, recommend.view_count_forecast,
]

PAGE_REPORTS = [collector.fetch_rejections, collector.fetch_outcome_summary, collector.superseded_fetches, collector.page_chain_audit]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", HISTORY_QUERIES, ids=[q.__name__ for q in HISTORY_QUERIES])
def test_no_pairwise_or_row_python(spark, query):
    plan = plan_of(query(tables.video_history(spark, tables_dir("sf0.01"))))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_scan_prunes_columns(spark):
    df = charts.cross_region_reach(tables.video_history(spark, tables_dir("sf0.01")))
    plan = plan_of(df)
    assert "ReadSchema: struct<video_id:string,process_date:string,region:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    df = charts.top_videos_by_views(tables.video_history(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in plan_of(df)


def test_raw_parse_has_no_shuffle(spark):
    files = tables.read_table(spark, tables_dir("sf0.01"), "snapshot_files")
    plan = plan_of(snap.refine_to_silver(snap.explode_items(snap.parse_snapshot_files(files))))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


def test_chart_positions_has_no_shuffle(spark):
    files = tables.read_table(spark, tables_dir("sf0.01"), "snapshot_files")
    assert "Exchange" not in plan_of(snapshot_reports.chart_positions(files))


@pytest.mark.parametrize("report", PAGE_REPORTS, ids=[q.__name__ for q in PAGE_REPORTS])
def test_page_reports_shuffle_no_bodies(spark, report):
    """The body column is read and reduced to facts before the first exchange, never passed on."""
    plan = plan_of(report(tables.responses(spark, tables_dir("sf0.01"))))
    above_scan = [line for line in plan.splitlines() if "Exchange" in line or "HashAggregate" in line or "Sort" in line]
    assert above_scan
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    body = next(part for part in scan.split("[", 1)[1].split("]")[0].split(",") if part.startswith("body#"))
    assert not any(f"{body}," in line or f"{body}]" in line for line in above_scan)
