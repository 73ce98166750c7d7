"""Jobs that run again over a store they have written before, and screener edge cases.

All articles and polls here are made up for the tests.
"""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from newsflow.functions.json import content_digest
from newsflow.operators.screener import first_quote_symbol, valid_polls
from newsflow.operators.sentiment import LexiconModel
from newsflow.plans.screener_reports import unchanged_snapshot_drop
from newsflow.plans.sentiment_jobs import incremental_sentiment, news_sentiment_job
from newsflow.sources import collections

NEWS = (
    "_id string, id long, category string, datetime long, headline string, summary string, related string, source string, "
    "url string, image string, extra string, ingested_at timestamp"
)


@pytest.fixture
def feed(spark, tmp_path):
    """A data folder whose news collection holds ten documents per given day."""
    folder = tmp_path / "data"
    spark.createDataFrame(
        [("lex-a", "good", "positive", 2.0), ("lex-a", "good", "neutral", 1.0), ("lex-a", None, "neutral", 0.5)],
        "model string, term string, label string, weight double",
    ).write.parquet(str(folder / "sentiment_lexicon.parquet"))

    def write(*days):
        noon = [dt.datetime(2024, 1, d, 12, tzinfo=dt.timezone.utc) for d in days]
        rows = [(f"{t.day}-{i}", i, None, int(t.timestamp()), "good news", None, "AAPL", None, None, None, None, t) for t in noon for i in range(10)]
        spark.createDataFrame(rows, NEWS).write.mode("overwrite").parquet(str(folder / "news_docs.parquet"))
        return str(folder)

    return write


def _stored(spark, store):
    return sorted(r._id for r in collections.read(spark, store, "sentiment_incremental").collect())


def test_incremental_run_without_news_loses_nothing_later(spark, feed, tmp_path):
    store = str(tmp_path / "store")
    assert incremental_sentiment(spark, feed(1), "2024-01-01T00:00:00Z", store_root=store).count() == 10
    assert incremental_sentiment(spark, feed(1), None, store_root=store).count() == 0
    assert incremental_sentiment(spark, feed(1, 2), None, store_root=store).count() == 10
    assert len(_stored(spark, store)) == len(set(_stored(spark, store))) == 20


def test_rerun_from_an_old_mark_covers_later_runs(spark, feed, tmp_path):
    store = str(tmp_path / "store")
    incremental_sentiment(spark, feed(1), "2024-01-01T00:00:00Z", store_root=store)
    incremental_sentiment(spark, feed(1, 2), None, store_root=store)
    assert incremental_sentiment(spark, feed(1, 2, 3), "2024-01-01T00:00:00Z", store_root=store).count() == 30
    assert len(_stored(spark, store)) == 30


def test_mark_does_not_depend_on_the_time_zone(spark, feed, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        incremental_sentiment(spark, feed(1), "2024-01-01T00:00:00Z", store_root=store)
        assert incremental_sentiment(spark, feed(1), None, store_root=store).count() == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_retried_sentiment_job_replaces_its_rows(spark, feed, tmp_path):
    store = str(tmp_path / "store")
    for days in ((30,), (30, 31)):
        rows = news_sentiment_job(spark, feed(*days), store_root=store, write_id="daily").collect()
        assert len(rows) == 10 * len(days)
    assert {r.sentiment for r in rows} == {"positive"}


def test_a_term_counts_for_each_of_its_labels(spark, feed):
    lexicon = spark.read.parquet(feed(1) + "/sentiment_lexicon.parquet")
    model = LexiconModel.from_table(lexicon)
    logits = spark.range(1).select(model.logits(F.lit("good, Good bad"))).first()[0]
    assert logits == [0.0, 2.5, 4.0]


def test_many_terms_score_about_as_fast_as_few(spark):
    texts = spark.range(2000).select(F.lit("some plain words about nothing " * 40).alias("t"))
    took = []
    for n in (30, 30, 5000):
        model = LexiconModel("m", terms={"".join(chr(97 + int(d)) for d in str(i)): (1.0, 0.0, 0.0) for i in range(n)})
        start = time.time()
        texts.select(F.sum(model.logits(F.col("t"))[0])).collect()
        took.append(time.time() - start)
    assert took[2] < 10 * took[1] + 5


def _polls(spark, bodies, folder):
    start = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    rows = [(i, "day_gainers", start + dt.timedelta(minutes=i), 200, "application/json", b) for i, b in enumerate(bodies)]
    polls = spark.createDataFrame(rows, "poll_id long, list string, fetched_at timestamp, status int, content_type string, body string")
    polls.write.parquet(f"{folder}/screener_polls.parquet")
    return polls


def test_same_numbers_in_another_spelling_are_unchanged(spark, tmp_path):
    bodies = ['{"a":100,"s":"1e2"}', '{"s":"1e2","a":1e2}', '{"s":"1e2","a":100.0}', '{"s":"100","a":100}', '{"s":"100","a":-0.5}', '{"s":"100","a":-5e-1}']
    _polls(spark, bodies, tmp_path)
    kept = unchanged_snapshot_drop(spark, str(tmp_path), str(tmp_path / "store")).orderBy("poll_id").collect()
    assert [(r.poll_id, r.n_repeats) for r in kept] == [(0, 2), (3, 0), (4, 1)]
    escaped = spark.sql(r"""select parse_json('{"a\\"1":2}') a, parse_json('{"a\\"1":2.0}') b""").select(content_digest(F.col("a")), content_digest(F.col("b"))).first()
    assert escaped[0] == escaped[1]


def test_a_poll_without_quotes_has_no_top_symbol(spark, tmp_path):
    polls = _polls(spark, ['{"quotes":[]}', '{"quotes":[{"symbol":"A"}]}'], tmp_path)
    assert [r[0] for r in valid_polls(polls).orderBy("poll_id").select(first_quote_symbol()).collect()] == [None, "A"]


def test_digests_tell_close_numbers_apart(spark):
    pairs = [("1.00000000000001", "1.00000000000002", False), ("1e-13", "0", False), ("1e2", "100", True), ("1.50", "1.5", True), ("-0.5", "-5e-1", True),
             ("9007199254740993", "9007199254740992", False), ("123456789012345678901", "123456789012345678902", False), ("0.1", "0.10000000000000001", True)]
    rows = spark.createDataFrame(pairs, "a string, b string, same boolean")
    digests = [content_digest(F.parse_json(F.concat(F.lit('{"x": ['), c, F.lit("]}")))) for c in ("a", "b")]
    assert all((r[0] == r[1]) == r[2] for r in rows.select(*digests, "same").collect())
