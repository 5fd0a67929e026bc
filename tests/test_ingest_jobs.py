"""Ingest and collector jobs against plain-Python statements of their rules."""

from __future__ import annotations

import json
import os

import pytest

import brute
from chartlake import schemas
from chartlake.plans import collector, ingest
from chartlake.plans.ingest import Lake
from chartlake.sources import tables, zones
from compare import canonical
from conftest import tables_dir

SCALES = ["sf0.01", "odd"]


def same(df_rows, expected):
    got, want = canonical(df_rows), canonical(expected)
    if got != want:
        extra = [r for r in got if r not in want][:3]
        missing = [r for r in want if r not in got][:3]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}")


@pytest.mark.parametrize("scale", SCALES)
def test_raw_to_silver(spark, scratch, scale):
    folder = tables_dir(scale)
    silver = ingest.raw_to_silver(spark, tables.snapshot_files(spark, folder), Lake(scratch))
    assert silver.columns == schemas.SILVER_COLUMNS
    same(silver.collect(), brute.raw_to_silver(folder))


@pytest.mark.parametrize("scale", SCALES)
def test_raw_to_bronze_keeps_every_field(spark, scratch, scale):
    folder = tables_dir(scale)
    bronze = ingest.raw_to_bronze(spark, tables.snapshot_files(spark, folder), Lake(scratch))
    assert bronze.columns == schemas.BRONZE_COLUMNS
    rows = [tuple(r[:-1]) + (json.dumps(json.loads(r[-1]), sort_keys=True),) for r in bronze.collect()]
    same(rows, brute.raw_to_bronze(folder))


def test_bronze_to_silver_equals_raw_to_silver(spark, scratch):
    folder = tables_dir("sf0.01")
    lake = Lake(scratch)
    stored = ingest.store_bronze(spark, tables.snapshot_files(spark, folder), lake)
    silver = ingest.bronze_to_silver(spark, lake, stored.keys)
    same(silver.collect(), brute.raw_to_silver(folder))
    assert os.path.isdir(os.path.join(scratch, "silver"))


def test_rerun_replaces_only_requested_keys(spark, scratch):
    folder = tables_dir("sf0.01")
    files = tables.snapshot_files(spark, folder)
    lake = Lake(scratch)
    ingest.raw_to_silver(spark, files, lake)
    before = {tuple(r) for r in ingest.read_silver(spark, lake).where("region <> 'SG'").collect()}
    rerun = ingest.rerun_snapshot_days(spark, files, lake, dates=["2024-02-10", "2024-02-11"], regions=["SG"])
    expected = [r for r in brute.raw_to_silver(folder) if r[-1] == "SG"]
    same(rerun.collect(), expected)
    after = {tuple(r) for r in ingest.read_silver(spark, lake).where("region <> 'SG'").collect()}
    assert before == after
    with pytest.raises(FileNotFoundError, match="US/2024-01-01"):
        ingest.rerun_snapshot_days(spark, files, lake, dates=["2024-01-01"])


def test_empty_chart_clears_old_rows(spark, scratch):
    """A rerun whose chart is now empty removes the snapshot's old silver rows."""
    lake = Lake(scratch)
    full = '{"metadata": {}, "items": [{"id": "aaaaaaaaaaa"}, {"id": "bbbbbbbbbbb"}]}'
    empty = '{"metadata": {}, "items": []}'
    other = '{"metadata": {}, "items": [{"id": "ccccccccccc"}]}'
    ddl = "file_path STRING, content STRING, size_bytes BIGINT, modified_at TIMESTAMP"
    first = spark.createDataFrame(
        [("r/raw/US/2024-01-01.json", full, 1, None), ("r/raw/GB/2024-01-01.json", other, 1, None)], ddl)
    ingest.raw_to_silver(spark, first, lake)
    again = spark.createDataFrame([("r/raw/US/2024-01-01.json", empty, 1, None)], ddl)
    assert ingest.raw_to_silver(spark, again, lake).count() == 0
    left = ingest.read_silver(spark, lake).collect()
    assert [(r.video_id, r.region) for r in left] == [("ccccccccccc", "GB")]


def test_damaged_file_is_not_an_empty_chart(spark, scratch):
    """A truncated rerun leaves the earlier good snapshot in place and is reported."""
    lake = Lake(scratch)
    ddl = "file_path STRING, content STRING, size_bytes BIGINT, modified_at TIMESTAMP"
    good = spark.createDataFrame([("r/raw/US/2024-01-01.json", '{"items": [{"id": "aaaaaaaaaaa"}]}', 1, None)], ddl)
    ingest.raw_to_silver(spark, good, lake)
    broken = spark.createDataFrame([("r/raw/US/2024-01-01.json", '{"items": [{"id": "aaa', 1, None)], ddl)
    stored = ingest.store_bronze(spark, broken, lake)
    assert stored.keys == []
    assert [r.reason for r in stored.damaged.collect()] == ["invalid"]
    assert ingest.read_silver(spark, lake).count() == 1


@pytest.mark.parametrize("scale", SCALES)
def test_silver_history_merge(spark, scratch, scale):
    folder = tables_dir(scale)
    history = tables.video_history(spark, folder)
    files = tables.snapshot_files(spark, folder)
    merged = ingest.silver_history_merge(spark, history, files, Lake(scratch))
    new_rows = brute.raw_to_silver(folder)
    refreshed = {(d, r) for _, d, r, _ in brute.snapshot_docs(folder)}
    kept = [tuple(r) for r in history.collect() if (r.process_date, r.region) not in refreshed]
    same(merged.collect(), kept + new_rows)
    again = ingest.silver_history_merge(spark, ingest.read_silver(spark, Lake(scratch)), files, Lake(scratch))
    same(again.collect(), kept + new_rows)


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_responses_to_raw(spark, scratch, scale):
    folder = tables_dir(scale)
    report = collector.responses_to_raw(spark, tables.responses(spark, folder), Lake(scratch))
    same(report.collect(), brute.responses_to_raw(folder))
    docs = zones.read_raw_documents(spark, Lake(scratch).raw).collect()
    assert len(docs) == report.count()
    doc = json.loads(docs[0].content)
    assert list(doc["metadata"]) == ["source", "region", "videoCategoryId", "chart", "utc_saved_at"]
    assert doc["metadata"]["source"] == schemas.RAW_SOURCE and doc["metadata"]["videoCategoryId"] == 10
    assert any(ord(ch) > 127 for d in docs for ch in d.content), "non-ASCII text must stay unescaped"


@pytest.mark.parametrize("scale", SCALES)
def test_responses_to_silver(spark, scratch, scale):
    folder = tables_dir(scale)
    silver = collector.responses_to_silver(spark, tables.responses(spark, folder), Lake(scratch))
    same(silver.collect(), brute.responses_to_silver(folder))


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_fetch_reports(spark, scale):
    folder = tables_dir(scale)
    responses = tables.responses(spark, folder)
    same(collector.fetch_rejections(responses).collect(), brute.fetch_rejections(folder))
    same(collector.superseded_fetches(responses).collect(), brute.superseded_fetches(folder))
    same(collector.fetch_outcome_summary(responses).collect(), brute.fetch_outcome_summary(folder))
    same(collector.page_chain_audit(responses).collect(), brute.page_chain_audit(folder))


@pytest.mark.parametrize("scale", SCALES)
def test_token_chain_order(spark, scale):
    folder = tables_dir(scale)
    same(collector.token_chain_order(spark, tables.responses(spark, folder)).collect(),
         brute.token_chain_order(folder))


def test_landed_files_in_downloader_layout(spark, scratch):
    """Raw files saved as {root}/{REGION}/{date}.json refine to the expected silver rows."""
    # made-up chart document for the test
    doc = {
        "metadata": {"source": "youtube_v3_videos", "region": "US", "videoCategoryId": 10,
                     "chart": "mostPopular", "utc_saved_at": "2024-01-15T06:00:00.123456+00:00"},
        "items": [
            {"id": "v1", "snippet": {"title": "Café 音", "channelTitle": "North", "publishedAt": "2024-01-10T04:00:00Z"},
             "statistics": {"viewCount": "5000000000", "likeCount": "120", "commentCount": "7"},
             "contentDetails": {"duration": "PT3M20S"}},
            {"id": "v2", "snippet": {"title": "Quiet", "channelTitle": "South", "publishedAt": "2024-01-14T23:59:59Z"},
             "statistics": {"viewCount": "0"}},
        ],
    }
    root = os.path.join(scratch, "raw", "yt", "videos")
    os.makedirs(os.path.join(root, "US"))
    with open(os.path.join(root, "US", "2024-01-15.json"), "w", encoding="utf-8") as f:
        json.dump(doc, f, ensure_ascii=False, indent=2)
    files = zones.read_landed_files(spark, os.path.join(root, "*", "2024-01-15.json"))
    silver = ingest.raw_to_silver(spark, files, Lake(os.path.join(scratch, "lake")))
    assert sorted(map(tuple, silver.collect())) == [
        ("v1", "Café 音", "North", "2024-01-10T04:00:00Z", 5000000000, 120, 7, "2024-01-15", "US"),
        ("v2", "Quiet", "South", "2024-01-14T23:59:59Z", 0, None, None, "2024-01-15", "US"),
    ]
    bronze = ingest.read_bronze(spark, Lake(os.path.join(scratch, "lake"))).where("item_pos = 0").first()
    assert json.loads(bronze.item.toJson())["contentDetails"] == {"duration": "PT3M20S"}


def test_long_token_chains_are_walked_to_the_end(spark):
    """A made-up fetch of 150 pages: the walk follows every token, past any default depth limit."""
    import datetime as dt

    when = dt.datetime(2024, 1, 1)
    rows = []
    for n in range(150):
        body = json.dumps({"items": [], **({"nextPageToken": f"t{n + 1}"} if n < 149 else {})})
        rows.append(("long", "US", "mostPopular", "10", n, None if n == 0 else f"t{n}", 200, body, when, when))
    ddl = ("fetch_id STRING, region STRING, chart STRING, category_id STRING, page_no INT, page_token STRING, "
           "status INT, body STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP")
    got = collector.token_chain_order(spark, spark.createDataFrame(rows, ddl)).collect()
    assert sorted((r.chain_pos, r.page_no) for r in got) == [(n, n) for n in range(150)]
