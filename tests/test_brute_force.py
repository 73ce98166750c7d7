"""Queries without reference SQL, checked against plain-Python versions of their rules."""

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from newsflow.plans import ingest_jobs, stories, topic_reports
from newsflow.streaming import reports as streaming


def _reject_constant(text):
    raise ValueError(text)


def classify(value):
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "not_an_object", None
    return "landed", obj


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(abs(a), abs(b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b and type(a) is type(b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_drain_matches_python_json(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    want = defaultdict(list)
    for r in pq.read_table(f"{path}/topic_messages.parquet").to_pylist():
        want[(r["topic"], r["partition"], r["offset"])].append(classify(r["value"]))
    got = defaultdict(list)
    for r in ingest_jobs.topic_drain_job(spark, path).collect():
        got[(r.topic, r.partition, r.offset)].append((r.status, json.loads(r.doc) if r.doc else None))
    assert want.keys() == got.keys()
    for k in want:
        w = sorted(want[k], key=repr)
        g = sorted(got[k], key=repr)
        assert len(w) == len(g)
        assert all(x[0] == y[0] and _same(x[1], y[1]) for x, y in zip(w, g)), k


def _first_copies(rows):
    best, kept = {}, []
    for r in rows:
        if r["id"] is None:
            kept.append(r)
        elif r["id"] not in best or (r["ingested_at"], r["_id"]) < best[r["id"]][0]:
            best[r["id"]] = ((r["ingested_at"], r["_id"]), r)
    return kept + [v[1] for v in best.values()]


def test_near_duplicates_match_all_pairs(spark, odd):
    def shingles(h):
        t = re.findall("[a-z]+", (h or "").lower())
        return {" ".join(t[i:i + 3]) for i in range(len(t) - 2)}

    docs = [(r["_id"], shingles(r["headline"])) for r in _first_copies(pq.read_table(f"{odd}/news_docs.parquet").to_pylist())]
    docs = [d for d in docs if d[1]]
    want = set()
    for i, (a, sa) in enumerate(docs):
        for b, sb in docs[i + 1:]:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                want.add((min(a, b), max(a, b), round(j, 9)))
    got = {(r._id_a, r._id_b, round(r.similarity, 9)) for r in stories.near_duplicate_headlines(spark, odd).collect()}
    assert want <= got  # every pair at or above 0.8 was found here
    assert all(s >= 0.8 for _, _, s in got)


def test_story_clusters_match_union_find(spark, odd):
    rows = pq.read_table(f"{odd}/news_docs.parquet").to_pylist()
    parent = {r["_id"]: r["_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in rows:
        if r["id"] is not None:
            groups[("i", r["id"])].append(r["_id"])
        if r["url"]:
            groups[("u", r["url"])].append(r["_id"])
        if r["headline"] is not None:
            h = re.sub("[ \t\r\n]+", " ", r["headline"].lower()).strip()
            if len(h) >= 20:
                groups[("h", h)].append(r["_id"])
    for ids in groups.values():
        for x in ids[1:]:
            ra, rb = find(ids[0]), find(x)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {x: find(x) for x in parent}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    want = {(x, comp[x], size[comp[x]]) for x in comp}
    got = {(r._id, r.story, r.story_size) for r in stories.story_clusters(spark, odd).collect()}
    assert got == want


def test_streaming_symbol_counts_match_python(spark, odd):
    want_n, want_ids = defaultdict(int), defaultdict(set)
    for r in pq.read_table(f"{odd}/topic_messages.parquet").to_pylist():
        if r["topic"] != "news":
            continue
        status, doc = classify(r["value"])
        if status != "landed":
            continue
        d, rel = doc.get("datetime"), doc.get("related")
        if type(d) is not int or d <= 0 or not isinstance(rel, str) or not rel.strip(" \t\r\n"):
            continue
        key = (rel.strip(" \t\r\n").upper(), d - d % 3600)
        want_n[key] += 1
        if type(doc.get("id")) is int:
            want_ids[key].add(doc["id"])
    got = {(r.symbol, int(r.window_start.timestamp())): (r.n_messages, r.n_articles)
           for r in streaming.streaming_symbol_counts(spark, odd).collect()}
    assert got == {k: (want_n[k], len(want_ids[k])) for k in want_n}


def test_partition_report_counts(spark, odd):
    rows = pq.read_table(f"{odd}/topic_messages.parquet").to_pylist()
    per = defaultdict(list)
    for r in rows:
        per[(r["topic"], r["partition"])].append(r)
    got = {(r.topic, r.partition): r for r in topic_reports.topic_partition_report(spark, odd).collect()}
    assert got.keys() == per.keys()
    for k, rs in per.items():
        offsets = sorted({r["offset"] for r in rs})
        ts_at = {r["offset"]: r["ts"] for r in rs}
        late = sum(1 for r in rs if offsets.index(r["offset"]) > 0
                   and r["ts"] < ts_at[offsets[offsets.index(r["offset"]) - 1]])
        g = got[k]
        assert g.n_messages == len(rs)
        assert g.n_missing == offsets[-1] - offsets[0] + 1 - len(offsets)
        assert g.n_out_of_order == late
