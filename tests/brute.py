"""Plain-Python statements of the ingest and collector rules, used as test references.

They read the landed tables with pyarrow and follow the rules row by row, with
no Spark involved, so a Spark plan can be checked against them.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

PATH_RE = re.compile(r"^(.*)/([^/]+)/([^/]+)\.json$")
COUNTER_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
PAGE_COLUMNS = ["fetch_id", "region", "chart", "category_id", "page_no", "page_token", "status", "body",
                "fetched_at", "landed_at"]


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def dig(obj, *keys):
    for k in keys:
        if not isinstance(obj, dict) or k not in obj:
            return None
        obj = obj[k]
    return obj


def parse_counter(text):
    if text is None or not COUNTER_RE.match(text):
        return None
    value = int(text.strip())
    return value if -(2**63) <= value < 2**63 else None


def parse_object(text):
    try:
        doc = json.loads(text)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, dict) else None


def silver_row(item, process_date, region):
    return (
        as_text(dig(item, "id")),
        as_text(dig(item, "snippet", "title")),
        as_text(dig(item, "snippet", "channelTitle")),
        as_text(dig(item, "snippet", "publishedAt")),
        parse_counter(as_text(dig(item, "statistics", "viewCount"))),
        parse_counter(as_text(dig(item, "statistics", "likeCount"))),
        parse_counter(as_text(dig(item, "statistics", "commentCount"))),
        process_date,
        region,
    )


def snapshot_docs(tables_dir: str):
    """(file_path, process_date, region, items) for each readable file with an items array."""
    for row in load(tables_dir, "snapshot_files"):
        doc = parse_object(row["content"])
        m = PATH_RE.match(row["file_path"])
        if doc is None or not isinstance(doc.get("items"), list) or not m:
            continue
        yield row["file_path"], m.group(3), m.group(2), doc["items"]


def raw_to_silver(tables_dir: str) -> list[tuple]:
    return [silver_row(item, d, r) for _, d, r, items in snapshot_docs(tables_dir) for item in items]


def raw_to_bronze(tables_dir: str) -> list[tuple]:
    out = []
    for path, d, r, items in snapshot_docs(tables_dir):
        for pos, item in enumerate(items):
            out.append((
                path, pos, d, r,
                as_text(dig(item, "id")), as_text(dig(item, "snippet", "title")),
                as_text(dig(item, "snippet", "channelTitle")), as_text(dig(item, "snippet", "publishedAt")),
                as_text(dig(item, "statistics", "viewCount")), as_text(dig(item, "statistics", "likeCount")),
                as_text(dig(item, "statistics", "commentCount")), json.dumps(item, sort_keys=True),
            ))
    return out


# ------------------------------------------------------------------ fetches


def _distinct_pages(tables_dir: str, scoped: bool):
    seen = set()
    pages = []
    for row in load(tables_dir, "responses"):
        key = tuple(row[c] for c in PAGE_COLUMNS)
        if key in seen:
            continue
        seen.add(key)
        if scoped and not (row["chart"] == "mostPopular" and row["category_id"] == "10"):
            continue
        pages.append(row)
    by_fetch = defaultdict(list)
    for p in pages:
        by_fetch[p["fetch_id"]].append(p)
    return by_fetch


def _next_token(page):
    doc = parse_object(page["body"])
    tok = doc.get("nextPageToken") if doc is not None else None
    tok = as_text(tok)
    return tok or None


def _chain_complete(pages) -> bool:
    nos = [p["page_no"] for p in pages]
    n = len(set(nos))
    if len(nos) != n or sorted(nos) != list(range(n)):
        return False
    ordered = sorted(pages, key=lambda p: p["page_no"])
    for i, p in enumerate(ordered):
        token = p["page_token"] or None
        if i == 0:
            if token is not None:
                return False
        elif token is None or token != _next_token(ordered[i - 1]):
            return False
        nxt = _next_token(p)
        if i < len(ordered) - 1 and nxt is None:
            return False
        if i == len(ordered) - 1 and nxt is not None:
            return False
    return True


def _body_ok(page) -> bool:
    doc = parse_object(page["body"])
    return doc is not None and ("items" not in doc or isinstance(doc["items"], list))


def _utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def fetch_outcomes(tables_dir: str) -> dict:
    out = {}
    for fid, pages in _distinct_pages(tables_dir, scoped=True).items():
        lowest = min(p["page_no"] for p in pages)
        region = min((p["region"] or "US").upper() for p in pages if p["page_no"] == lowest)
        if not all(p["status"] == 200 for p in pages):
            reason = "status"
        elif not all(_body_ok(p) for p in pages):
            reason = "body"
        elif not _chain_complete(pages):
            reason = "chain"
        else:
            reason = None
        saved = max(_utc(p["fetched_at"]) for p in pages)
        items = []
        if reason is None:
            for p in sorted(pages, key=lambda p: p["page_no"]):
                items.extend(parse_object(p["body"]).get("items") or [])
        out[fid] = {
            "fetch_id": fid, "region": region, "reason": reason, "pages": len(pages), "saved": saved,
            "process_date": saved.strftime("%Y-%m-%d"),
            "utc_saved_at": saved.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00", "items": items,
        }
    return out


def winners(outcomes: dict) -> dict:
    best = {}
    for f in outcomes.values():
        if f["reason"] is not None:
            continue
        key = (f["process_date"], f["region"])
        if key not in best or (f["saved"], f["fetch_id"]) > (best[key]["saved"], best[key]["fetch_id"]):
            best[key] = f
    return best


def responses_to_raw(tables_dir: str) -> list[tuple]:
    return [
        (d, r, f["fetch_id"], f["utc_saved_at"], len(f["items"]), [as_text(dig(i, "id")) for i in f["items"]])
        for (d, r), f in winners(fetch_outcomes(tables_dir)).items()
    ]


def responses_to_silver(tables_dir: str) -> list[tuple]:
    return [
        silver_row(item, d, r)
        for (d, r), f in winners(fetch_outcomes(tables_dir)).items()
        for item in f["items"]
    ]


def fetch_rejections(tables_dir: str) -> list[tuple]:
    return [(f["fetch_id"], f["region"], f["reason"], f["pages"])
            for f in fetch_outcomes(tables_dir).values() if f["reason"]]


def superseded_fetches(tables_dir: str) -> list[tuple]:
    outcomes = fetch_outcomes(tables_dir)
    win = winners(outcomes)
    return [
        (f["fetch_id"], f["process_date"], f["region"], win[(f["process_date"], f["region"])]["fetch_id"])
        for f in outcomes.values()
        if f["reason"] is None and win[(f["process_date"], f["region"])]["fetch_id"] != f["fetch_id"]
    ]


def fetch_outcome_summary(tables_dir: str) -> list[tuple]:
    groups = defaultdict(lambda: [0, 0, 0])
    for f in fetch_outcomes(tables_dir).values():
        g = groups[(f["process_date"], f["region"])]
        g[0] += 1
        g[1 if f["reason"] is None else 2] += 1
    return [(d, r, n, a, j, a > 0) for (d, r), (n, a, j) in groups.items()]


def page_chain_audit(tables_dir: str) -> list[tuple]:
    return [
        (fid, len({p["page_no"] for p in pages}), _chain_complete(pages))
        for fid, pages in _distinct_pages(tables_dir, scoped=False).items()
    ]


def token_chain_order(tables_dir: str) -> list[tuple]:
    out = []
    for fid, pages in _distinct_pages(tables_dir, scoped=False).items():
        starts = [p for p in pages if not p["page_token"]]
        if len(starts) != 1:
            continue
        current, seen, pos = starts[0], set(), 0
        while True:
            seen.add(id(current))
            out.append((fid, pos, current["page_no"]))
            nxt = _next_token(current)
            if nxt is None:
                break
            matches = [p for p in pages if p["page_token"] == nxt]
            if len(matches) != 1 or id(matches[0]) in seen:
                break
            current, pos = matches[0], pos + 1
    return out


def video_latest_counts(tables_dir: str) -> list[tuple]:
    best = {}
    for (d, r), f in winners(fetch_outcomes(tables_dir)).items():
        views = defaultdict(lambda: None)
        ids = set()
        for item in f["items"]:
            vid = as_text(dig(item, "id"))
            if vid is None:
                continue
            ids.add(vid)
            v = parse_counter(as_text(dig(item, "statistics", "viewCount")))
            if v is not None and (views[vid] is None or v > views[vid]):
                views[vid] = v
        for vid in ids:
            rank = (f["utc_saved_at"], r, d)
            if vid not in best or rank > best[vid][0]:
                best[vid] = (rank, (vid, d, r, views[vid]))
    return [v for _, v in best.values()]
