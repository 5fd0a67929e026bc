"""Page assembly over micro-batches: what a later fetch takes back, and what a batch leaves behind."""

from __future__ import annotations

import json
import os
from datetime import datetime

from chartlake import schemas, session
from chartlake.plans.ingest import Lake
from chartlake.streaming.assembly import PageAssembly


def page(fetch: str, hour: int, items: list[dict]) -> tuple:
    """A fetch of one page, made up for the test."""
    at = datetime(2024, 1, 15, hour)
    return (fetch, "US", schemas.RAW_CHART, "10", 0, None, 200, json.dumps({"items": items}), at, at)


def staged_folders(spark) -> set[str]:
    folder = os.path.join(session.checkpoint_dir(spark).removeprefix("file:"), "chartlake")
    return {name for name in os.listdir(folder) if name.startswith("stage-")} if os.path.isdir(folder) else set()


def test_a_later_empty_chart_takes_its_videos_back(spark, scratch):
    session.prepare(spark)
    assembly = PageAssembly(spark, Lake(scratch))
    before = staged_folders(spark)
    full = page("first", 1, [{"id": "abcdefghijk", "statistics": {"viewCount": "5"}}])
    assembly(spark.createDataFrame([full], schemas.RESPONSES_DDL), 0)
    assert [(r.video_id, r.views) for r in assembly.latest_counts().collect()] == [("abcdefghijk", 5)]
    assembly(spark.createDataFrame([page("second", 2, [])], schemas.RESPONSES_DDL), 1)
    assert assembly.latest_counts().collect() == []
    assert [(r.fetch_id, r.n_items) for r in assembly.report().collect()] == [("second", 0)]
    assert staged_folders(spark) == before
