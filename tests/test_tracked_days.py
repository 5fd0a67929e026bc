"""Refinement driven by tracked regions and days, and typed bronze, on small files made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from chartlake import schemas
from chartlake.plans import ingest, tracked, typed_bronze
from chartlake.sources import zones

DAY = dt.date(2024, 1, 2)


def chart(*ids: str, views: str = "5") -> str:
    items = ", ".join(f'{{"id": "{i}", "statistics": {{"viewCount": "{views}"}}}}' for i in ids)
    return f'{{"metadata": {{}}, "items": [{items}]}}'


def land(root: str, region: str, day: str, content: str) -> None:
    os.makedirs(os.path.join(root, region), exist_ok=True)
    with open(os.path.join(root, region, f"{day}.json"), "w") as out:
        out.write(content)


@pytest.fixture()
def regions(spark):
    rows = [
        ("US", "a", dt.date(2023, 1, 1), None, True),
        ("GB", "b", dt.date(2024, 1, 2), dt.date(2024, 1, 2), True),
        ("FR", "c", dt.date(2023, 1, 1), None, False),
        ("DE", "d", dt.date(2024, 2, 1), None, True),
        ("JP", "e", dt.date(2023, 1, 1), None, True),
    ]
    return spark.createDataFrame(rows, schemas.TRACKED_REGIONS_DDL)


def test_only_requested_files_are_opened_and_every_key_is_accounted_for(spark, scratch, regions):
    one, two, lake = os.path.join(scratch, "lake1"), os.path.join(scratch, "lake2"), ingest.Lake(os.path.join(scratch, "zones"))
    land(one, "US", "2024-01-01", chart("a", "b"))
    land(two, "US", "2024-01-01", chart("c", views="7"))
    land(one, "US", "2024-01-02", chart())
    land(one, "US", "2024-01-03", chart("late"))  # after the last day
    land(one, "GB", "2024-01-01", chart("early"))  # before the region is tracked
    land(one, "GB", "2024-01-02", '{"items": [{"id": "cut of')
    land(one, "FR", "2024-01-01", chart("paused"))
    land(one, "JP", "2024-01-01", "")
    got = tracked.refine_tracked_days(spark, f"{scratch}/lake*", regions, dt.date(2024, 1, 1), DAY, lake).collect()
    assert sorted((r.region, r.process_date, r.status, r.silver_rows, r.total_views) for r in got) == [
        ("GB", "2024-01-02", "damaged", 0, None),
        ("JP", "2024-01-01", "damaged", 0, None),
        ("JP", "2024-01-02", "missing", 0, None),
        ("US", "2024-01-01", "refined", 3, 17),
        ("US", "2024-01-02", "refined", 0, None),
    ]
    opened = {r.file_path.partition("/lake")[2] for r in zones.latest_checks(spark, lake.damaged, "file_path").collect()}
    assert opened - {"1/JP/2024-01-01.json"} == {"1/US/2024-01-01.json", "2/US/2024-01-01.json", "1/US/2024-01-02.json", "1/GB/2024-01-02.json"}


def test_later_runs_replace_only_their_keys_and_keep_the_damage_list(spark, scratch, regions):
    root, lake = os.path.join(scratch, "landed"), ingest.Lake(os.path.join(scratch, "zones"))
    refine = lambda day: tracked.refine_tracked_days(spark, root, regions.where("region = 'US'"), day, day, lake).collect()
    land(root, "US", "2024-01-01", "{")
    land(root, "US", "2024-01-02", chart("a"))
    refine(dt.date(2024, 1, 1))
    refine(DAY)
    assert [r.file_path[-15:] for r in ingest.known_damage(spark, lake).collect()] == ["2024-01-01.json"]
    land(root, "US", "2024-01-01", chart("b"))
    refine(dt.date(2024, 1, 1))
    assert ingest.known_damage(spark, lake).count() == 0
    land(root, "US", "2024-01-02", chart())  # the chart turns out to be empty
    refine(DAY)
    assert [(r.process_date, r.video_id) for r in ingest.read_silver(spark, lake).collect()] == [("2024-01-01", "b")]


def test_rerun_accepts_a_readable_file_without_items(spark, scratch):
    files = spark.createDataFrame([("r/US/2024-01-01.json", '{"metadata": {}}', 1, None)], schemas.SNAPSHOT_FILES_DDL)
    assert ingest.rerun_snapshot_days(spark, files, ingest.Lake(scratch), dates=["2024-01-01"]).count() == 0
    with pytest.raises(FileNotFoundError, match="US/2024-01-02"):
        ingest.rerun_snapshot_days(spark, files, ingest.Lake(scratch), dates=["2024-01-02"])


def test_typed_bronze_merges_the_fields_of_all_days(spark, scratch):
    days = [
        '{"items": [{"id": "a", "n": 1, "x": 1, "Id": true, "o": {}, "l": [], "odd name.`": {"k": "v"}}, 7]}',
        '{"items": [{"id": "b", "n": 2.5, "x": "t", "s": {"new": 9223372036854775808, "deep": {"f": false}}, "l": [1, "a"], "z": null}]}',
        '{"items": "none"}',
        '{"items": [{"id": "c"',
    ]
    rows = [(f"r/US/2024-01-0{k}.json", text, 1, None) for k, text in enumerate(days, 1)]
    got = typed_bronze.store_typed_bronze(spark, spark.createDataFrame(rows, schemas.SNAPSHOT_FILES_DDL), scratch)
    assert {r.field_path: (r.data_type, r.filled) for r in got.collect()} == {
        "id": ("STRING", 2), "Id": ("BOOLEAN", 1), "n": ("DOUBLE", 2), "x": ("STRING", 2), "l": ("ARRAY", 2), "z": ("STRING", 0),
        "s.new": ("DOUBLE", 1), "s.deep.f": ("BOOLEAN", 1), "odd name.`.k": ("STRING", 1),
    }
    assert spark.read.schema("process_date STRING, region STRING").parquet(scratch).count() == 3
    assert typed_bronze.store_typed_bronze(spark, spark.createDataFrame([], schemas.SNAPSHOT_FILES_DDL), scratch).count() == 0
