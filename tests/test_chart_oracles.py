"""Chart analytics over the silver history match their reference SQL."""

from __future__ import annotations

import pytest

from chartlake.plans import charts
from chartlake.sources import tables
from compare import assert_same_rows
from conftest import tables_dir

CASES = [
    (charts.top_videos_by_views, charts.TOP_VIDEOS_BY_VIEWS_SQL),
    (charts.video_chart_summary, charts.VIDEO_CHART_SUMMARY_SQL),
    (charts.video_chart_runs, charts.VIDEO_CHART_RUNS_SQL),
    (charts.daily_view_growth, charts.DAILY_VIEW_GROWTH_SQL),
    (charts.counter_regressions, charts.COUNTER_REGRESSIONS_SQL),
    (charts.chart_new_entries, charts.CHART_NEW_ENTRIES_SQL),
    (charts.chart_dropouts, charts.CHART_DROPOUTS_SQL),
    (charts.engagement_ratios, charts.ENGAGEMENT_RATIOS_SQL),
    (charts.video_view_series_filled, charts.VIDEO_VIEW_SERIES_FILLED_SQL),
    (charts.first_chart_lag, charts.FIRST_CHART_LAG_SQL),
    (charts.published_age_at_entry, charts.PUBLISHED_AGE_AT_ENTRY_SQL),
    (charts.cross_region_reach, charts.CROSS_REGION_REACH_SQL),
    (charts.region_overlap_jaccard, charts.REGION_OVERLAP_JACCARD_SQL),
    (charts.channel_daily_share, charts.CHANNEL_DAILY_SHARE_SQL),
    (charts.channel_leaderboard, charts.CHANNEL_LEADERBOARD_SQL),
    (charts.weekly_region_rollup, charts.WEEKLY_REGION_ROLLUP_SQL),
    (charts.video_latest_stats, charts.VIDEO_LATEST_STATS_SQL),
    (charts.video_title_history, charts.VIDEO_TITLE_HISTORY_SQL),
    (charts.title_hashtag_trends, charts.TITLE_HASHTAG_TRENDS_SQL),
    (charts.chart_turnover, charts.CHART_TURNOVER_SQL),
    (charts.channel_momentum, charts.CHANNEL_MOMENTUM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = tables_dir(scale)
    history = tables.video_history(spark, folder)
    assert_same_rows(query(history), folder, sql)
