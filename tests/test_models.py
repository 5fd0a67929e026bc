"""Sketches, title normalisation and the learned queries: tolerance, rule and held-out checks."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chartlake.functions.text import normalize_title_text
from chartlake.plans import approx, charts, recommend
from chartlake.sources import tables
from conftest import tables_dir


def history(spark, scale):
    return tables.video_history(spark, tables_dir(scale))


def entries(spark, scale):
    rows = history(spark, scale).where("video_id IS NOT NULL").collect()
    out = defaultdict(lambda: {"views": None})
    for r in rows:
        e = out[(r.region, r.process_date, r.video_id)]
        if r.view_count is not None and (e["views"] is None or r.view_count > e["views"]):
            e["views"] = r.view_count
    return out


def test_approx_distinct_within_five_percent(spark):
    exact = defaultdict(set)
    for r in history(spark, "sf0.1").where("video_id IS NOT NULL").collect():
        exact[(r.region, r.process_date[:7])].add(r.video_id)
    got = {(r.region, r.month): r.est_videos for r in approx.approx_distinct_videos(history(spark, "sf0.1")).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        assert abs(got[key] - len(ids)) <= 0.05 * len(ids), key


def test_approx_quantiles_rank_tolerance(spark):
    views = defaultdict(list)
    for (region, day, _), e in entries(spark, "sf0.01").items():
        if e["views"] is not None:
            views[(region, day)].append(e["views"])
    got = approx.approx_view_quantiles(history(spark, "sf0.01")).collect()
    assert len(got) == len(views)
    for r in got:
        vals = sorted(views[(r.region, r.process_date)])
        n = len(vals)
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_title_normalisation_rules():
    # made-up titles for the test
    assert normalize_title_text("  Ｃafé　 Del  MAR ") == "café del mar"
    assert normalize_title_text("STRASSE") == normalize_title_text("straße")
    assert normalize_title_text("é") == unicodedata.normalize("NFKC", "é")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reupload_candidates_match_rules(spark, scale):
    groups = defaultdict(set)
    for r in history(spark, scale).where("video_id IS NOT NULL AND title IS NOT NULL").collect():
        groups[normalize_title_text(r.title)].add(r.video_id)
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.normalized_title: (r.n_videos, list(r.video_ids))
           for r in charts.reupload_candidates(history(spark, scale)).collect()}
    assert got == {k: (len(v), v) for k, v in want.items()}


def test_reupload_candidates_ignore_case_and_spacing(spark):
    h = history(spark, "sf0.01")
    shouted = h.withColumn("title", F.concat(F.lit("  "), F.upper("title"), F.lit("   ")))
    a = sorted(map(tuple, charts.reupload_candidates(h).collect()))
    b = sorted(map(tuple, charts.reupload_candidates(shouted).collect()))
    assert a == b


def test_related_videos_come_from_co_chart_pairs(spark):
    h = history(spark, "sf0.1")
    pairs = {(r.video_a, r.video_b): r.shared for r in recommend.co_chart_pairs(h).collect()}
    rel = recommend.related_videos(h).collect()
    assert rel
    per_video = defaultdict(list)
    for r in rel:
        a, b = sorted((r.video_id, r.related_video_id))
        assert pairs[(a, b)] == r.shared
        per_video[r.video_id].append((r.rank, r.score))
    for ranks in per_video.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
        assert all(x[1] >= y[1] for x, y in zip(ranks, ranks[1:]))


def test_chart_stay_classifier_beats_majority_on_held_out_days(spark):
    scored = recommend.chart_stay_classifier(history(spark, "sf0.1")).where("split = 'test'").collect()
    assert len(scored) > 100
    positives = sum(r.label for r in scored)
    majority = max(positives, len(scored) - positives) / len(scored)
    accuracy = sum(r.label == r.prediction for r in scored) / len(scored)
    assert accuracy >= majority


@pytest.mark.parametrize("cutoff", ["2024-02-15", "2024-03-01", "2024-03-16"])
def test_view_count_forecast_beats_last_value_on_held_out_week(spark, cutoff):
    h = history(spark, "sf0.1")
    fc = recommend.view_count_forecast(h.where(F.col("process_date") <= cutoff), horizon_days=7)
    fc = fc.where(F.col("last_date") == cutoff)
    actual = {(region, day, vid): e["views"] for (region, day, vid), e in entries(spark, "sf0.1").items()}
    model_err = naive_err = 0.0
    n = 0
    for r in fc.collect():
        truth = actual.get((r.region, r.forecast_date, r.video_id))
        if truth is None:
            continue
        model_err += abs(r.forecast_views - truth)
        naive_err += abs(r.last_views - truth)
        n += 1
    assert n > 20
    assert model_err <= naive_err


def test_video_dimension_upserts_match_batch(spark, scratch):
    from chartlake.plans import dimensions

    h = history(spark, "sf0.01")
    batch = sorted(map(tuple, charts.video_latest_stats(h).collect()))
    root = f"{scratch}/dimension"
    dimensions.upsert_video_latest_stats(spark, h.where("process_date >= '2024-02-15'"), root)
    dimensions.upsert_video_latest_stats(spark, h.where("process_date < '2024-02-15'"), root)
    upserted = sorted(map(tuple, dimensions.upsert_video_latest_stats(spark, h, root).collect()))
    assert upserted == batch
