"""Nearest events, price reactions and streamed matches against plain Python."""

import bisect
import datetime as dt
import json
import random

from pyspark.sql import functions as F

from newsflow.operators.nearest import with_nearest_events
from newsflow.plans.common import deduped_news
from newsflow.plans.price_reports import news_price_reaction
from newsflow.plans.screener_reports import screener_quotes
from newsflow.streaming.matches import streaming_news_gainer_match


def test_nearest_events_across_slots(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "b", None]), rng.choice([None, *range(60)])) for i in range(400)]
    events = [(rng.choice(["a", "a", "c", None]), rng.randrange(-5, 70), i) for i in range(60)]
    left = spark.createDataFrame(rows, "n int, k string, at long")
    right = spark.createDataFrame(events, "k string, at long, tie int")
    for also_after in (False, True):
        got = with_nearest_events(left, right, "k", F.struct("at", "tie"), slot=7, same_time_is_after=also_after).collect()
        assert len(got) == len(rows)
        for r in got:
            same = [(at, tie) for k, at, tie in events if k == r.k and k is not None and r.at is not None]
            before = [e for e in same if e[0] <= r.at]
            after = [e for e in same if e[0] > r.at or (also_after and e[0] == r.at)]
            assert r.before == (max(before) if before else None) and r.after == (min(after) if after else None)


def test_price_reaction(spark, odd):
    prices = {}
    for q in screener_quotes(spark, odd).where("symbol is not null and price is not null").collect():
        prices.setdefault(q.symbol, []).append((q.fetched_at.timestamp(), q.poll_id, q.position, q.fetched_at, q.price))
    prices = {s: sorted(p) for s, p in prices.items()}
    expected = {}
    for a in deduped_news(spark, odd, ["datetime", "related"]).collect():
        symbol = (a.related or "").strip(" \t\r\n").upper()
        if (a.datetime or 0) > 0 and symbol:
            line = prices.get(symbol, [])
            cut = bisect.bisect_right(line, (a.datetime, float("inf")))
            before, after = (line[cut - 1] if cut else None), (line[cut] if cut < len(line) else None)
            change = (after[4] - before[4]) / before[4] if before and after and before[4] else None
            expected[a["_id"]] = (symbol, *(before or [None] * 5)[3:], *(after or [None] * 5)[3:], change)
    got = {r["_id"]: (r.symbol, r.before_at, r.price_before, r.after_at, r.price_after, r.change) for r in news_price_reaction(spark, odd).collect()}
    assert got == expected and any(v[-1] for v in got.values())


def _messages():
    """Made-up messages of both topics: ``topic, partition, offset, ts, value``."""
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    rows = []
    for offset in range(240):
        ts = start + dt.timedelta(seconds=rng.randrange(0, 6 * 3600, 60))
        if offset % 3:
            doc = {"related": rng.choice([" aapl", "TSLA", "", None, 5, "XYZ"])}
            rows.append(("news", offset % 2, offset, ts, json.dumps(doc)))
        else:
            doc = {"quotes": [{"symbol": s} for s in rng.choices(["AAPL", "TSLA", "tsla", 7], k=2)] + ["AAPL"]}
            rows.append(("market_screen", 0, offset, ts, json.dumps(doc if offset % 9 else {"quotes": "AAPL"})))
    return rows + [("news", 0, 999, start, "{broken"), ("market_screen", 0, 999, start, None)]


def _expected(rows, within):
    listed = [(q["symbol"], ts) for topic, _, _, ts, v in rows if topic == "market_screen" and v for q in json.loads(v)["quotes"] if isinstance(q, dict)]
    out = set()
    for topic, partition, offset, ts, value in rows:
        related = json.loads(value).get("related") if topic == "news" and offset != 999 else None
        symbol = related.strip().upper() if isinstance(related, str) else ""
        times = [t for s, t in listed if s == symbol and symbol and ts <= t <= ts + dt.timedelta(seconds=within)]
        if times:
            out.add((partition, offset, symbol, ts.replace(tzinfo=None), min(times).replace(tzinfo=None)))
    return out


def test_matches_do_not_depend_on_reading_order_or_restarts(spark, tmp_path):
    rows = _messages()
    schema = "topic string, partition int, offset long, ts timestamp, value string"

    def add(folder, part):
        made = spark.createDataFrame(part, schema).withColumn("value", F.col("value").cast("binary"))
        made.coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")

    def result(folder, store, within=3600):
        got = streaming_news_gainer_match(spark, str(folder), within, str(store), batch_bytes=1).collect()
        assert len(got) == len({(r.partition, r.offset) for r in got})
        return {tuple(r) for r in got}

    news, screens = [r for r in rows if r[0] == "news"], [r for r in rows if r[0] != "news"]
    add(tmp_path / "a", news[::-1])
    assert result(tmp_path / "a", tmp_path / "store-a") == set()
    for i in range(3):  # snapshots arrive later, over two more runs
        add(tmp_path / "a", screens[i::3])
        if i != 1:
            result(tmp_path / "a", tmp_path / "store-a")
    assert result(tmp_path / "a", tmp_path / "store-a") == _expected(rows, 3600) != set()
    for part in (screens, news[1::2], news[::2]):
        add(tmp_path / "b", part)
    assert result(tmp_path / "b", tmp_path / "store-b", 9000) == _expected(rows, 9000)
