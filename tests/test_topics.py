"""Publishing to topics, draining them in batches and jobs repeated over one store.

All messages, polls and articles here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from newsflow.plans.ingest_jobs import collection_to_topic, news_ingest_job, screener_ingest_job
from newsflow.plans.topic_reports import topic_read_from_time
from newsflow.sources import collections
from newsflow.sources.topics import publish, read_topic
from newsflow.streaming.drain import landed, start_drain
from newsflow.streaming import reports
from newsflow.streaming.reports import streaming_screener_latest

NOON = dt.datetime(2024, 1, 25, 12, tzinfo=dt.timezone.utc)
MESSAGES = "topic string, partition int, offset long, ts timestamp, key string, value binary"


def _offsets(log):
    found = {}
    for r in log.collect():
        found.setdefault(r.partition, []).append(r.offset)
    return {p: sorted(o) for p, o in found.items()}


def test_offsets_have_no_gaps_over_many_tasks_and_publishes(spark, tmp_path):
    path = str(tmp_path / "topic")
    rows = spark.range(0, 1000, 1, 7).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).cast("string").alias("value"))
    for _ in range(2):
        report = publish(rows, path, "t", n_partitions=3)
        assert report.agg(F.sum("n_messages")).first()[0] == 1000
    offsets = _offsets(read_topic(spark, path, "t"))
    assert sum(map(len, offsets.values())) == 2000
    assert all(o == list(range(len(o))) for o in offsets.values())


def test_a_retried_publish_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "topic")
    rows = spark.createDataFrame([("a",), ("b",), ("b",)], "value string")
    reports = [sorted(map(tuple, publish(rows, path, "t", publish_id=i).collect())) for i in ("one", "one", "two")]
    assert reports[0] == reports[1]
    assert read_topic(spark, path, "t").count() == 6
    assert publish(rows.limit(0), path, "t", publish_id="none").count() == 0


def test_a_backlog_is_drained_in_several_batches(spark, tmp_path):
    path, store = str(tmp_path / "topic"), str(tmp_path / "store")
    for start in (0, 20, 40):
        publish(spark.range(start, start + 20).select(F.format_string('{"n":%d}', "id").alias("value")), path, "t")
    query = start_drain(spark, path, "t", store, f"{store}/_checkpoints", batch_bytes=1)
    query.awaitTermination()
    docs = collections.read(spark, store, "t", keep_write_id=True)
    assert docs.select("write_id").distinct().count() > 1
    assert sorted(json.loads(r.doc)["n"] for r in landed(spark, store, "t").collect()) == list(range(60))


@pytest.mark.parametrize("job", [news_ingest_job, collection_to_topic, screener_ingest_job])
def test_ingest_jobs_return_their_own_run(spark, small, tmp_path, job):
    store = str(tmp_path / "store")
    rows = lambda **args: sorted(r.doc for r in job(spark, small, store_root=store, **args).collect())
    first = rows(run_id="a")
    assert first and rows(run_id="a") == first and rows() == first
    topic = "market_screen" if job is screener_ingest_job else "news"
    assert read_topic(spark, f"{store}/topics/{topic}", topic).count() == 2 * len(first)


def test_two_screener_lists_share_a_store(spark, small, tmp_path):
    store = str(tmp_path / "store")
    ids = {}
    for name in ("day_gainers", "most_actives"):
        ids[name] = {r.poll_id for r in screener_ingest_job(spark, small, name, store_root=store).collect()}
    polls = spark.read.parquet(f"{small}/screener_polls.parquet")
    for name, found in ids.items():
        assert found and found <= {r.poll_id for r in polls.where(F.col("list") == name).collect()}


def _write_log(spark, folder, topic, messages):
    rows = [(topic, p, o, NOON + dt.timedelta(minutes=m), None, json.dumps(doc).encode()) for p, o, m, doc in messages]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")


def test_a_reread_continues_from_its_progress(spark, tmp_path):
    data, store = str(tmp_path / "data"), str(tmp_path / "store")
    read = lambda **args: sorted((r.partition, r.offset) for r in topic_read_from_time(spark, data, store_root=store, **args).collect())
    _write_log(spark, data, "news", [(0, 0, -99999, {}), (0, 1, 0, {}), (0, 2, -99999, {})])
    assert read() == [(0, 1), (0, 2)]
    assert read() == []
    _write_log(spark, data, "news", [(0, 3, 1, {}), (1, 0, -99999, {}), (1, 1, 1, {})])
    assert read() == [(0, 3), (1, 1)]
    assert read() == []
    assert read(start="2024-01-20T00:00:00Z") == [(0, 1), (0, 2), (0, 3), (1, 1)]


def test_latest_snapshots_are_kept_in_an_updated_table(spark, tmp_path):
    data, store = str(tmp_path / "data"), str(tmp_path / "store")
    latest = lambda: {r.list: (r.partition, r.offset, r.n_quotes) for r in streaming_screener_latest(spark, data, store).collect()}
    poll = lambda name, *quotes: {"meta": {"list": name}, "quotes": list(quotes)}
    _write_log(spark, data, "market_screen", [(0, 0, 5, poll("a", 1)), (1, 0, 5, poll("a", 1, 2)), (0, 1, 1, poll("b"))])
    assert latest() == {"a": (1, 0, 2), "b": (0, 1, 0)}
    _write_log(spark, data, "market_screen", [(0, 2, 4, poll("a")), (0, 3, 2, {"meta": {"list": "b"}}), (0, 4, 9, {"meta": 1})])
    assert latest() == {"a": (1, 0, 2), "b": (0, 3, None)}
    assert latest() == {"a": (1, 0, 2), "b": (0, 3, None)}


def test_messages_without_a_list_leave_the_latest_snapshots_alone(spark, tmp_path):
    data, store = str(tmp_path / "data"), str(tmp_path / "store")
    odd = [[1], "a", None, {}, {"meta": None}, {"meta": [{"list": "a"}]}, {"meta": {"list": 1}}, {"meta": {"list": None}}, {"meta": {}}]
    _write_log(spark, data, "market_screen", [(0, i, 9, doc) for i, doc in enumerate(odd)])
    assert streaming_screener_latest(spark, data, store).count() == 0
    found = [(1, 0, 5, {"meta": {"list": ""}, "quotes": "none"}), (1, 1, 5, {"meta": {"list": "a"}, "quotes": [None]})]
    _write_log(spark, data, "market_screen", [*found, (1, 2, 9, {"meta": "a"})])
    latest = streaming_screener_latest(spark, data, store).collect()
    assert sorted((r.list, r.offset, r.n_quotes) for r in latest) == [("", 0, None), ("a", 1, 1)]


def test_no_filter_parses_screener_messages(spark, tmp_path, monkeypatch):
    data, plans = str(tmp_path / "data"), []
    _write_log(spark, data, "market_screen", [(0, 0, 5, {"meta": {"list": "a"}})])

    def planned(spark, stream, name, handle, root):
        merged = reports._latest_per_list(stream)
        plans.append(spark._jvm.PythonSQLUtils.explainString(merged._jdf.queryExecution(), "simple"))

    monkeypatch.setattr(reports, "topic_stream", lambda spark, path, topic: read_topic(spark, path, topic))
    monkeypatch.setattr(reports, "run_stream", planned)
    streaming_screener_latest(spark, data, str(tmp_path / "store"))
    filters = [line for line in plans[0].splitlines() if "Filter" in line]
    assert "parseJson" in plans[0] and filters and not any("parseJson" in line for line in filters)
