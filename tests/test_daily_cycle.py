"""The daily cycle over made-up responses, run by run, against plain Python."""

import datetime as dt
import json

from newsflow.plans.common import lexicon_model
from newsflow.plans.daily_cycle import daily_news_cycle, land_day, score_day
from newsflow.sources import collections

DAY = dt.datetime(2024, 1, 10)


def _responses():
    at = lambda days, hours=0: int((DAY + dt.timedelta(days=days, hours=hours)).replace(tzinfo=dt.timezone.utc).timestamp())
    article = lambda published, **more: {"headline": "profit", "summary": None, "related": "AAPL", "datetime": published, **more}
    bodies = [
        # day of the request, symbol, status, body
        (0, "AAPL", 200, [article(at(0)), "not an article", article(at(-2)), article(at(-2) - 1), article(None), {"datetime": at(0), "related": 5}]),
        (0, "OTHER", 200, [article(at(0))]),
        (0, "MSFT", 500, [article(at(0))]),
        (2, "MSFT", 200, [article(at(2), headline="loss"), article(at(40), headline=None)]),
        (2, "MSFT", 200, []),
        (3, "OTHER", 404, None),
    ]
    return [(i, s, DAY + dt.timedelta(days=d, hours=23, minutes=59), status, json.dumps(b) if b is not None else None) for i, (d, s, status, b) in enumerate(bodies)]


def _expected():
    out = set()
    for run in range(4):
        end = (DAY + dt.timedelta(days=run + 1)).replace(tzinfo=dt.timezone.utc).timestamp()
        for fetch_id, symbol, asked, status, body in _responses():
            if symbol != "OTHER" and status == 200 and (asked - DAY).days <= run:
                for place, a in enumerate(json.loads(body), 1):
                    if isinstance(a, dict) and a["datetime"] is not None and a["datetime"] >= end - 259_200:
                        out.add(((DAY + dt.timedelta(days=run)).date(), fetch_id, place, None if a["related"] is None else str(a["related"]), a["datetime"]))
    return out


def test_runs_of_a_growing_collection(spark, small, tmp_path):
    spark.createDataFrame(_responses(), "fetch_id long, symbol string, requested_at timestamp, status int, body string").write.parquet(str(tmp_path / "news_fetches.parquet"))
    spark.read.parquet(f"{small}/sentiment_lexicon.parquet").write.parquet(str(tmp_path / "sentiment_lexicon.parquet"))
    store = str(tmp_path / "store")
    first = sorted(map(tuple, daily_news_cycle(spark, str(tmp_path), store_root=store).collect()))
    assert {row[:5] for row in first} == _expected() and len(first) == len(_expected())
    assert all(row[5] in ("negative", "neutral", "positive") and 1 / 3 <= row[6] <= 1 for row in first)
    # The first day again, after later days have landed: nothing changes.
    land_day(spark, spark.read.parquet(str(tmp_path / "news_fetches.parquet")), store, DAY.date())
    score_day(spark, store, DAY.date(), lexicon_model(spark, str(tmp_path)))
    assert sorted(map(tuple, collections.read(spark, store, "sentimental_score").collect())) == first
    assert collections.read(spark, store, "news").count() == 7
