"""News requests and screener polls against made-up services: plain functions, no server."""

import datetime as dt
import json

from newsflow.plans.live_jobs import FAILURES, SCREENER_ANSWERS, poll_screener, request_news
from newsflow.sources import collections
from newsflow.sources.services import Answer, is_article_list
from newsflow.sources.topics import read_topic

DAYS = [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]


def test_requests_are_repeated_and_failures_reported(spark, tmp_path):
    log = tmp_path / "asked"
    log.mkdir()

    def fetch(symbol, first, last, attempt):
        assert last - first == dt.timedelta(days=1)
        (log / f"{symbol}-{last}-{attempt}").touch()
        if symbol == "GONE":
            return None
        if symbol == "DOWN":
            raise ConnectionError("no route")
        if symbol == "BUSY":
            return Answer(429, "[]")
        if attempt < 3:
            return (Answer(500, None), Answer(200, '{"not": "a list"}'))[attempt - 1]
        return Answer(200, json.dumps([{"id": 1, "x": {"y": None}}, "text", {"id": last.day}]), 70 + attempt)

    store = str(tmp_path / "store")
    run = lambda: request_news(spark, fetch, store, ("OK", "GONE", "DOWN", "BUSY"), DAYS, "one", most_attempts=4, pause=0).collect()
    got = sorted(tuple(r)[:5] + (json.loads(r.doc)["id"],) for r in run())
    assert got == sorted(("OK", day, place, 3, 73, i) for day in DAYS for place, i in ((1, 1), (3, day.day)))
    failed = {(r.symbol, r.date_to, r.attempt, r.status, (r.error or "")[:15]) for r in collections.read(spark, store, FAILURES).collect()}
    assert failed == {f for day in DAYS for f in (("GONE", day, 0, None, ""), ("DOWN", day, 4, None, "ConnectionError"), ("BUSY", day, 4, 429, ""))}
    asked = len(list(log.iterdir()))
    assert asked == 2 * (3 + 1 + 4 + 4)
    # Under the same name, nothing is asked, stored or published again.
    (log / "OK-2024-01-02-1").unlink()
    assert len(run()) == 4 and len(list(log.iterdir())) == asked - 1
    assert read_topic(spark, f"{store}/topics/news", "news").count() == 4


def test_success_is_one_json_array():
    good = ["[]", ' [{"a": 1, "a": 2}]\n']
    assert all(is_article_list(Answer(200, body)) for body in good)
    assert not any(is_article_list(Answer(200, body)) for body in (None, "", "[] x", "[NaN]", "{}", "['a']", "<html>"))
    assert not is_article_list(Answer(500, "[]"))


def test_restarted_polls_go_on_with_the_next_number(spark, tmp_path):
    count = tmp_path / "due"

    def poll(name, number):
        if number == 3:
            raise TimeoutError
        return Answer(503 if number == 5 else 200, json.dumps({"list": name, "n": number}) if number != 6 else "<html>")

    def run(due):
        count.write_text(str(due))
        rows = poll_screener(spark, poll, str(tmp_path / "store"), ("day_gainers", "day_losers"), pause=0, polls_per_task=3, due=lambda: int(count.read_text()))
        return sorted((r.key, json.loads(r.value)["n"]) for r in rows.collect())

    expected = lambda last: sorted((f"{name}:{n}", n) for name in ("day_gainers", "day_losers") for n in range(1, last + 1) if n not in (3, 5, 6))
    assert run(4) == expected(4)
    assert run(4) == expected(4)
    assert run(9) == expected(9)
    answers = collections.read(spark, str(tmp_path / "store"), SCREENER_ANSWERS)
    assert sorted((r.list, r.poll) for r in answers.collect()) == [(name, n) for name in ("day_gainers", "day_losers") for n in range(1, 10)]


def test_a_live_list_is_polled_once_per_batch(spark, tmp_path):
    rows = poll_screener(spark, lambda name, number: Answer(200, "{}"), str(tmp_path), interval=60, pause=0).collect()
    assert len(rows) == 1
