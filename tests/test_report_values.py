"""Screener, feed and label reports, compared row by row with plain-Python versions of their rules."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from newsflow.plans import fetch_reports, labels, screener_reports, sketches
from newsflow.streaming import reports as streaming


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def _result(df):
    """Rows as tuples; times as UTC, whatever zone this process runs in."""
    plain = lambda v: v.astimezone(timezone.utc) if isinstance(v, datetime) else tuple(v) if isinstance(v, list) else v
    return Counter(tuple(plain(v) for v in r) for r in df.collect())


def _json(text):
    def reject(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject)
    except (TypeError, ValueError):
        return None


def _polls(tables):
    found = ((p, _json(p["body"])) for p in _rows(tables, "screener_polls") if p["status"] == 200)
    return [(p, body) for p, body in found if isinstance(body, dict)]


def _listed(body):
    listed = body.get("quotes")
    return [(i, q) for i, q in enumerate(listed, 1) if isinstance(q, dict)] if isinstance(listed, list) else []


def _typed(value, *types):
    return value if type(value) in types else None


def _gainers(tables):
    """``symbol, fetched_at, change`` of every quote with a symbol on the list of gainers."""
    quotes = ((p, q) for p, body in _polls(tables) if p["list"] == "day_gainers" for _, q in _listed(body))
    return [(q["symbol"], p["fetched_at"], _typed(q.get("regularMarketChangePercent"), int, float)) for p, q in quotes if isinstance(q.get("symbol"), str)]


def test_screener_quotes(spark, tables):
    want = Counter(
        (
            p["poll_id"], p["list"], p["fetched_at"], i, _typed(q.get("symbol"), str),
            _typed(q.get("regularMarketPrice"), int, float), _typed(q.get("regularMarketChangePercent"), int, float),
            _typed(q.get("regularMarketVolume"), int), _typed(q.get("marketCap"), int),
        )
        for p, body in _polls(tables)
        for i, q in _listed(body)
    )
    assert want and _result(screener_reports.screener_quotes(spark, tables)) == want


def test_gainer_streaks(spark, tables):
    days = defaultdict(set)
    for symbol, at, _ in _gainers(tables):
        days[symbol].add(at.date())
    want, day = Counter(), timedelta(days=1)
    for symbol, seen in days.items():
        for start in (d for d in seen if d - day not in seen):
            end = start
            while end + day in seen:
                end += day
            want[symbol, start, end, (end - start).days + 1] += 1
    assert want and _result(screener_reports.gainer_streaks(spark, tables)) == want


def test_new_gainers_daily(spark, tables):
    first = {}
    for symbol, at, change in _gainers(tables):
        if symbol not in first or at < first[symbol][0]:
            first[symbol] = (at, {change})
        elif at == first[symbol][0]:
            first[symbol][1].add(change)
    got = screener_reports.new_gainers_daily(spark, tables).collect()
    assert got and sorted(r.symbol for r in got) == sorted(first)
    for r in got:
        at, changes = first[r.symbol]
        assert (r.day, r.first_seen.astimezone(timezone.utc)) == (at.date(), at) and r.first_change in changes


def test_latest_snapshot_per_list(spark, tables):
    latest = {}
    for p, body in _polls(tables):
        key = (p["fetched_at"], p["poll_id"])
        if p["fetched_at"] <= datetime(2024, 2, 1, tzinfo=timezone.utc) and (p["list"] not in latest or key > latest[p["list"]][0]):
            latest[p["list"]] = (key, body.get("quotes"))
    want = Counter()
    for name, ((at, poll), listed) in latest.items():
        listed = _typed(listed, list)
        top = listed[0] if listed else None
        want[name, poll, at, None if listed is None else len(listed), _typed(top.get("symbol"), str) if isinstance(top, dict) else None] += 1
    assert want and _result(screener_reports.latest_snapshot_per_list(spark, tables)) == want


def test_unchanged_snapshots_are_dropped(spark, small, tmp_path):
    kept, last = [], {}
    for p, body in sorted(_polls(small), key=lambda x: (x[0]["fetched_at"], x[0]["poll_id"])):
        run = last.get(p["list"])
        if run and run["body"] == body:
            run["repeats"] += 1
        else:
            last[p["list"]] = {"key": (p["poll_id"], p["list"], p["fetched_at"]), "body": body, "repeats": 0}
            kept.append(last[p["list"]])
    got = _result(screener_reports.unchanged_snapshot_drop(spark, small, str(tmp_path)))
    assert got == Counter((*k["key"], k["repeats"]) for k in kept)
    stored = spark.read.parquet(f"{tmp_path}/market_screen_dedup").select("poll_id", "body").collect()
    assert {r.poll_id: _json(r.body) for r in stored} == {k["key"][0]: k["body"] for k in kept}


def _fetched(tables):
    """Each successful response with its articles by integer id."""
    for r in _rows(tables, "news_fetches"):
        body = _json(r["body"]) if r["status"] == 200 else None
        articles = defaultdict(list)
        for a in body if isinstance(body, list) else []:
            if isinstance(a, dict) and type(a.get("id")) is int:
                articles[a["id"]].append(a)
        yield r, articles


def test_cross_symbol_articles(spark, odd):
    symbols, responses, related = defaultdict(set), defaultdict(set), defaultdict(set)
    for r, articles in _fetched(odd):
        for i, found in articles.items():
            symbols[i].add(r["symbol"])
            responses[i].add(r["fetch_id"])
            related[i] |= {a["related"] for a in found if isinstance(a.get("related"), str)}
    want = Counter((i, tuple(sorted(s)), len(responses[i]), tuple(sorted(related[i]))) for i, s in symbols.items() if len(s) > 1)
    assert want and _result(fetch_reports.cross_symbol_articles(spark, odd)) == want


def test_refetch_overlap(spark, odd):
    ends, responses = defaultdict(set), defaultdict(set)
    for r, articles in _fetched(odd):
        for i in articles:
            ends[r["symbol"], i].add(r["date_to"])
            responses[r["symbol"], i].add(r["fetch_id"])
    want = Counter((*k, len(d), len(responses[k]), min(d), max(d)) for k, d in ends.items() if len(d) > 1)
    assert want and _result(fetch_reports.refetch_overlap(spark, odd)) == want


def test_annotator_agreement(spark, tables):
    last = {}
    for r in _rows(tables, "article_labels"):
        label = (r["label"] or "").strip().lower()
        if label in ("negative", "neutral", "positive"):
            key = (r["annotator"], r["article_id"])
            last[key] = max(last.get(key, (r["labeled_at"], label)), (r["labeled_at"], label))
    by_article = defaultdict(list)
    for (annotator, article), (_, label) in last.items():
        by_article[article].append((annotator, label))
    pairs, agreed = Counter(), Counter()
    for given in by_article.values():
        for annotator, label in given:
            others = [x for a, x in given if a != annotator]
            pairs[annotator] += len(others)
            agreed[annotator] += others.count(label)
    labelled = Counter(annotator for annotator, _ in last)
    got = {r.annotator: (r.n_articles, r.n_pairs, r.agreement) for r in labels.annotator_agreement(spark, tables).collect()}
    assert got == {a: (labelled[a], n, pytest.approx(agreed[a] / n)) for a, n in pairs.items() if n}


def test_streaming_gainer_counts(spark, tables):
    want = Counter()
    for r in _rows(tables, "topic_messages"):
        if r["topic"] == "market_screen" and r["value"] is not None:
            body = _json(r["value"])
            symbols = {q.get("symbol") for _, q in _listed(body)} if isinstance(body, dict) else ()
            want.update((s, r["ts"].date()) for s in symbols if isinstance(s, str))
    assert want and _result(streaming.streaming_gainer_counts(spark, tables)) == Counter({(*k, n): 1 for k, n in want.items()})


def test_approx_distinct_articles(spark, tables):
    ids = defaultdict(list)
    for r in _rows(tables, "news_docs"):
        symbol = (r["related"] or "").strip().upper()
        if r["id"] is not None and (r["datetime"] or 0) > 0 and symbol:
            ids[symbol, datetime.fromtimestamp(r["datetime"], timezone.utc).date()].append(r["id"])
    got = {(r.symbol, r.day): r for r in sketches.approx_distinct_articles(spark, tables).collect()}
    assert got.keys() == ids.keys()
    near = 0
    for key, found in ids.items():
        exact = len(set(found))
        assert got[key].n_rows == len(found) >= got[key].approx_articles
        near += abs(got[key].approx_articles - exact) <= round(0.05 * exact)
    assert near >= 0.99 * len(ids)
