"""Single ingest steps agree with the plain-Python statements of their rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import brute
from chartlake import schemas, session
from chartlake.operators import snapshots
from chartlake.plans import steps
from chartlake.plans.ingest import Lake
from chartlake.sources import tables
from compare import canonical
from conftest import tables_dir

SCALES = ["sf0.01", "odd"]


def same(rows, expected):
    assert canonical(rows) == canonical(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_raw_snapshot_sink_round_trip(spark, scratch, scale):
    folder = tables_dir(scale)
    back = steps.raw_snapshot_sink(spark, tables.responses(spark, folder), scratch)
    same([(r.process_date, r.region, r.n_items, r.utc_saved_at) for r in back.collect()],
         [(d, r, n, saved) for d, r, _, saved, n, _ in brute.responses_to_raw(folder)])


@pytest.mark.parametrize("scale", SCALES)
def test_latest_snapshot_wins(spark, scale):
    folder = tables_dir(scale)
    got = [(r.process_date, r.region, r.fetch_id) for r in steps.latest_snapshot_wins(tables.responses(spark, folder)).collect()]
    same(got, [(d, r, f) for d, r, f, *_ in brute.responses_to_raw(folder)])


@pytest.mark.parametrize("scale", SCALES)
def test_page_status_check(spark, scale):
    folder = tables_dir(scale)
    got = {r.fetch_id: r.status_ok for r in steps.page_status_check(tables.responses(spark, folder)).collect()}
    outcomes = brute.fetch_outcomes(folder)
    assert got == {f: o["reason"] != "status" for f, o in outcomes.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_explode_items_and_overwrite(spark, scratch, scale):
    folder = tables_dir(scale)
    files = tables.snapshot_files(spark, folder)
    assert steps.explode_items(files).count() == len(brute.raw_to_bronze(folder))
    same(steps.snapshot_overwrite(spark, files, Lake(scratch)).collect(), brute.raw_to_silver(folder))


def test_normalize_region(spark):
    # made-up pages for the test: a lower-case region, a missing one, and a later page typed differently
    ddl = "fetch_id STRING, region STRING, page_no INT"
    pages = spark.createDataFrame([("a", "gb", 0), ("a", "FR", 1), ("b", None, 0), ("c", "Jp", 1)], ddl)
    got = {r.fetch_id: r.region for r in steps.normalize_region(pages).collect()}
    assert got == {"a": "GB", "b": "US", "c": "JP"}


# pages and files made up for the tests below
FILE = '{"metadata": {"source": "s", "region": "gb", "videoCategoryId": 10, "chart": "c", "utc_saved_at": "2024-01-02T00:00:01+00:00"}, "items": [%s]}'
ITEMS = (
    '{"id": "a", "snippet": {"title": " T ", "channelTitle": "C", "publishedAt": "P"}, "statistics": {"viewCount": " 7 ", "likeCount": "12.7"}}, '
    '{"id": "b", "statistics": {"viewCount": "9223372036854775808", "commentCount": "-1"}}'
)
PAGES = "fetch_id STRING, region STRING, chart STRING, category_id STRING, page_no INT, page_token STRING, status INT, body STRING, fetched_at STRING, landed_at STRING"


@pytest.fixture(scope="module")
def made_up_files(spark):
    rows = [("r/GB/2024-01-01.json", FILE % ITEMS, 1, None), ("r/US/2024-01-02.json", "[]", 1, None)]
    return spark.createDataFrame(rows, schemas.SNAPSHOT_FILES_DDL)


@pytest.fixture(scope="module")
def made_up_pages(spark):
    page = lambda fetch, no, token, body, minute, chart="mostPopular", status=200, region="gb": (
        fetch, region, chart, "10", no, token, status, body, f"2024-01-01 23:{minute}:00", "2024-01-03 00:00:00")
    rows = [
        page("f", 0, None, '{"items": [{"id": "a"}, {"id": "b"}], "nextPageToken": "t"}', 58),
        page("f", 1, "t", '{"items": [{"id": "a"}], "nextPageToken": ""}', 59),
        page("f", 1, "t", '{"items": [{"id": "a"}], "nextPageToken": ""}', 59),
        page("g", 0, None, '{"items": null}', 10, region=None),
        page("h", 0, None, '{"nextPageToken": "t"}', 20, region="fr"),
        page("h", 2, "t", "{}", 21, region="fr"),
        page("i", 0, None, "{}", 30, chart="other"),
    ]
    times = {"fetched_at": F.to_timestamp("fetched_at"), "landed_at": F.to_timestamp("landed_at")}
    return session.prepare(spark).createDataFrame(rows, PAGES).withColumns(times)


def test_scan_and_selection_of_raw_files(made_up_files):
    scanned = {r.region: r for r in steps.snapshot_json_scan(made_up_files).collect()}
    assert (scanned["GB"].readable, scanned["GB"].metadata_region, scanned["GB"].video_category_id, scanned["GB"].n_items) == (True, "gb", 10, 2)
    assert (scanned["US"].readable, scanned["US"].n_items) == (False, None)
    pick = lambda **by: [r.region for r in steps.snapshot_select(made_up_files, **by).orderBy("region").collect()]
    assert pick() == ["GB", "US"] and pick(dates=["2024-01-02"]) == ["US"] and pick(dates=["2024-01-02"], regions=["GB"]) == []


def test_item_fields_counters_and_date(made_up_files):
    first, second = steps.flatten_video_fields(made_up_files).orderBy("item_pos").collect()
    assert (first.video_id, first.title, first.view_text, first.comment_text) == ("a", " T ", " 7 ", None)
    assert (second.title, second.published_at) == (None, None)
    counts = steps.cast_counters(made_up_files).orderBy("item_pos").collect()
    assert [(r.view_count, r.like_count, r.comment_count) for r in counts] == [(7, None, None), (None, None, -1)]
    assert {r.process_date for r in steps.stamp_process_date(made_up_files).collect()} == {"2024-01-01"}
    with pytest.raises(Exception, match="CAST"):
        snapshots.refine_to_silver(snapshots.explode_items(snapshots.parse_snapshot_files(made_up_files)), strict=True).collect()


def test_page_steps(made_up_pages):
    assert {r.fetch_id for r in steps.chart_scope_filter(made_up_pages).collect()} == {"f", "g", "h"}
    assert [r.region for r in steps.chart_scope_filter(made_up_pages, regions=["US"]).collect()] == ["US"]
    bodies = {(r.fetch_id, r.page_no): (r.body_ok, r.n_items, r.next_token) for r in steps.parse_page_body(made_up_pages).collect()}
    assert bodies == {("f", 0): (True, 2, "t"), ("f", 1): (True, 1, None), ("g", 0): (False, 0, None), ("h", 0): (True, 0, "t"), ("h", 2): (True, 0, None)}
    assert {r.fetch_id: (r.n_pages, r.complete) for r in steps.page_chain(made_up_pages).collect()} == {"f": (2, True), "g": (1, True), "h": (2, False)}
    stamps = {r.fetch_id: (r.process_date, r.utc_saved_at) for r in steps.utc_snapshot_stamp(made_up_pages).collect()}
    assert stamps["f"] == ("2024-01-01", "2024-01-01T23:59:00.000000+00:00")


def test_charts_assembled_from_pages(made_up_pages):
    assert [(r.fetch_id, r.n_items, r.item_ids) for r in steps.concat_page_items(made_up_pages).collect()] == [("f", 3, ["a", "b", "a"])]
    document, = steps.build_envelope(made_up_pages).collect()
    assert (document.process_date, document.region, document.n_items) == ("2024-01-01", "GB", 3)
    assert json.loads(document.document) == {
        "metadata": {"source": "youtube_v3_videos", "region": "GB", "videoCategoryId": 10, "chart": "mostPopular", "utc_saved_at": "2024-01-01T23:59:00.000000+00:00"},
        "items": [{"id": "a"}, {"id": "b"}, {"id": "a"}],
    }
