"""Properties of the ingest: counter reading, conservation, pagination and partitioning independence."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from chartlake.functions import columns as C
from chartlake.plans import charts, collector, snapshot_reports
from chartlake.plans.ingest import Lake, raw_to_silver
from chartlake.sources import tables
from compare import canonical
from conftest import tables_dir

COUNTER_TEXT = st.text(alphabet="0123456789+- .,ae\t", max_size=24) | st.integers(-(2**64), 2**64).map(str)


@settings(max_examples=15, deadline=None)
@given(st.lists(COUNTER_TEXT, min_size=1, max_size=200))
def test_counter_reading_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(C.parse_counter("t")).collect()]
    assert got == [brute.parse_counter(t) for t in texts]


def test_item_count_is_conserved_into_silver(spark, scratch):
    folder = tables_dir("sf0.01")
    files = tables.snapshot_files(spark, folder)
    counts = snapshot_reports.snapshot_item_counts(files).collect()
    usable = {p for p, *_ in brute.snapshot_docs(folder)}
    expected = sum(r.n_items for r in counts if r.file_path in usable)
    assert raw_to_silver(spark, files, Lake(scratch)).count() == expected


def _pages(fetch_id, region, items, size, start):
    """Made-up pages for the test: one fetch of ``items`` split into pages of ``size``."""
    chunks = [items[i:i + size] for i in range(0, len(items), size)] or [[]]
    rows = []
    for n, chunk in enumerate(chunks):
        body = {"items": chunk}
        if n < len(chunks) - 1:
            body["nextPageToken"] = f"{fetch_id}:{n + 1}"
        rows.append((fetch_id, region, "mostPopular", "10", n, None if n == 0 else f"{fetch_id}:{n}", 200,
                     json.dumps(body, ensure_ascii=False), start, start))
    return rows


def test_page_size_does_not_change_the_snapshot(spark):
    import datetime as dt

    items = [{"id": f"vid{i:08d}", "statistics": {"viewCount": str(i)}} for i in range(23)]
    when = dt.datetime(2024, 1, 5, 12, 0, 0)
    ddl = ("fetch_id STRING, region STRING, chart STRING, category_id STRING, page_no INT, page_token STRING, "
           "status INT, body STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP")
    reports = []
    for size in (50, 7, 1):
        pages = spark.createDataFrame(_pages(f"f{size}", "us", items, size, when), ddl)
        frame = collector.raw_report(collector.responses_to_raw_frame(pages)).collect()
        reports.append([(r.process_date, r.region, r.n_items, list(r.item_ids)) for r in frame])
    assert reports[0] == reports[1] == reports[2]
    assert reports[0][0][2] == 23 and reports[0][0][1] == "US"


def test_results_do_not_depend_on_input_partitioning(spark):
    history = tables.video_history(spark, tables_dir("odd"))
    for query in (charts.video_chart_runs, charts.channel_leaderboard, charts.video_view_series_filled):
        one = canonical(query(history.coalesce(1)).collect())
        many = canonical(query(history.repartition(13)).collect())
        assert one == many
