"""Quality checks, raw-file reports and exact pair queries match their reference SQL."""

from __future__ import annotations

import pytest

from chartlake.plans import approx, collector, snapshot_reports
from chartlake.sources import tables
from compare import assert_same_rows
from conftest import tables_dir

FILE_CASES = [
    (snapshot_reports.snapshot_item_counts, snapshot_reports.SNAPSHOT_ITEM_COUNTS_SQL),
    (snapshot_reports.damaged_snapshot_files, snapshot_reports.DAMAGED_SNAPSHOT_FILES_SQL),
    (snapshot_reports.saved_at_date_mismatch, snapshot_reports.SAVED_AT_DATE_MISMATCH_SQL),
    (snapshot_reports.counter_cast_rejects, snapshot_reports.COUNTER_CAST_REJECTS_SQL),
    (lambda f: snapshot_reports.chart_positions(f).drop("root"), snapshot_reports.CHART_POSITIONS_SQL),
    (snapshot_reports.rank_movement, snapshot_reports.RANK_MOVEMENT_SQL),
    (snapshot_reports.stale_snapshot_detection, snapshot_reports.STALE_SNAPSHOT_DETECTION_SQL),
    (snapshot_reports.duration_by_region, snapshot_reports.DURATION_BY_REGION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("query,sql", FILE_CASES, ids=[str(i) for i in range(len(FILE_CASES))])
def test_file_reports(spark, scale, query, sql):
    folder = tables_dir(scale)
    assert_same_rows(query(tables.snapshot_files(spark, folder)), folder, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bronze_field_inventory(spark, scale):
    folder = tables_dir(scale)
    df = snapshot_reports.bronze_field_inventory(spark, tables.snapshot_files(spark, folder))
    assert_same_rows(df, folder, snapshot_reports.BRONZE_FIELD_INVENTORY_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_gap_report(spark, scale):
    folder = tables_dir(scale)
    files = tables.snapshot_files(spark, folder)
    first, last = snapshot_reports.file_date_span(files)
    df = snapshot_reports.snapshot_gap_report(tables.tracked_regions(spark, folder), files, first, last)
    assert_same_rows(df, folder, snapshot_reports.SNAPSHOT_GAP_REPORT_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_landed_pages(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(collector.late_landed_pages(tables.responses(spark, folder)), folder,
                     collector.LATE_LANDED_PAGES_SQL)
