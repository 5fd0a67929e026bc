"""Gold zone, region comparisons, related tags and zone reconciliation against SQL or plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

import brute
from chartlake.plans import gold, reconcile, regions, tags
from chartlake.sources import tables
from compare import assert_same_rows, canonical
from conftest import tables_dir

CASES = [
    (regions.region_lead_lag, regions.REGION_LEAD_LAG_SQL),
    (regions.entry_cohort_retention, regions.ENTRY_COHORT_RETENTION_SQL),
    (regions.region_recommendations, regions.REGION_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_region_queries(spark, scale, query, sql):
    folder = tables_dir(scale)
    assert_same_rows(query(tables.video_history(spark, folder)), folder, sql)


def test_gold_zone_merges_days_in_any_order_and_reruns(spark, scratch):
    folder = tables_dir("odd")
    history, names = tables.video_history(spark, folder), tables.tracked_regions(spark, folder)
    gold.refresh_gold(spark, history.where("process_date >= '2024-02-15'"), names, scratch)
    gold.refresh_gold(spark, history.where("process_date < '2024-02-15'"), names, scratch)
    assert_same_rows(gold.refresh_gold(spark, history.where("process_date = '2024-02-15'"), names, scratch), folder, gold.SILVER_TO_GOLD_SQL)


def related_by_brute_force(folder: str) -> list[tuple]:
    tagged = defaultdict(set)
    for _, _, _, items in brute.snapshot_docs(folder):
        for item in items:
            found = brute.dig(item, "snippet", "tags")
            for tag in found if isinstance(found, list) else []:
                if isinstance(tag, str) and tag.strip() and brute.dig(item, "id") is not None:
                    tagged[brute.as_text(item["id"])].add(tag.strip().lower())
    count = defaultdict(int)
    for own in tagged.values():
        for tag in own:
            count[tag] += 1
    weight = {tag: math.log(len(tagged) / n) ** 2 for tag, n in count.items()}
    length = {video: math.sqrt(sum(weight[tag] for tag in own)) for video, own in tagged.items()}
    out = []
    for video, own in tagged.items():
        scored = []
        for other, theirs in tagged.items():
            shared = sum(weight[tag] for tag in own & theirs)
            if other != video and shared:
                scored.append((-round(shared / (length[video] * length[other]), 9), other))
        out += [(video, rank, other, -score) for rank, (score, other) in enumerate(sorted(scored)[:10], 1)]
    return out


@pytest.mark.parametrize("common", [0, 4, 100])
def test_tag_related_videos(spark, common):
    """Equal whether few or many tags count as common; common tags alone propose no pairs."""
    folder = tables_dir("odd")
    files = tables.snapshot_files(spark, folder)
    assert canonical(tags.tag_related_videos(files, common=common).collect()) == canonical(related_by_brute_force(folder))
    weighted = tags.weigh(tags.video_tags(files), common)
    assert tags.rare_tag_pairs(weighted).count() <= weighted.where("rare").count() * max(0, common - 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_zone_reconciliation(spark, scale):
    folder = tables_dir(scale)
    landed, raw, stored = defaultdict(set), defaultdict(set), defaultdict(set)
    for day, region, *_, ids in brute.responses_to_raw(folder):
        landed[day, region] |= {*ids} - {None}
    for row in brute.load(folder, "snapshot_files"):
        if (doc := brute.parse_object(row["content"])) is not None:
            items = doc.get("items") if isinstance(doc.get("items"), list) else []
            path = brute.PATH_RE.match(row["file_path"])
            raw[path.group(3), path.group(2)] |= {brute.as_text(brute.dig(item, "id")) for item in items} - {None}
    for row in brute.load(folder, "video_history"):
        stored[row["process_date"], row["region"]] |= {row["video_id"]} - {None}
    want = []
    for key in {*landed, *raw, *stored}:
        a, b, c = (zone.get(key) for zone in (landed, raw, stored))
        size = lambda ids: None if ids is None else len(ids)
        lost = lambda ids, later: None if ids is None else len(ids - (later or set()))
        want.append((*key, size(a), size(b), size(c), lost(a, b), lost(b, c)))
    tables_read = (tables.responses(spark, folder), tables.snapshot_files(spark, folder), tables.video_history(spark, folder))
    assert canonical(reconcile.zone_reconciliation(*tables_read).collect()) == canonical(want)
    assert {row[2] for row in want} >= {None} and {row[3] for row in want} >= {None}
