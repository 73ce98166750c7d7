"""Restores, replays, other formats and revisions against plain Python. Damaged messages are made up for the tests."""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from newsflow.functions.json import leading_object
from newsflow.functions.time import archive_name
from newsflow.plans.backup import archive_collection
from newsflow.plans.recovery import article_revisions, collection_format_job, quarantine_replay_job, replay_quarantine, restore_collection
from newsflow.session import prepare
from newsflow.sources import collections
from newsflow.sources.formats import append_as
from newsflow.streaming.drain import landed, quarantined


def _first_object(value):
    """The object that a message begins with, found by trying every end."""
    if value is None or value.lstrip(b" \t\r\n")[:1] != b"{":
        return None

    def refuse(name):
        raise ValueError(name)

    for end in (i + 1 for i, byte in enumerate(value) if byte == ord("}")):
        try:
            return json.loads(value[:end].decode(), parse_constant=refuse)
        except ValueError:
            continue
    return None


def test_objects_before_junk(spark):
    prepare(spark)
    values = [
        b'{"a": 1} x', b'{"a": "}"}{', b' \n{"a": "\\"}", "b": {"c": [{}]}}}}', b'{"a": 1}\xff\xfe', b'{"a": "\xff"} x', b'{"a"\xff: 1}', b'{"a": "\\\\"}"',
        b'{"a": 1', b'{"a": "}', b"{'a': 1}", b'{"a": NaN} x', b'[{"a": 1}]', b'"x" {"a": 1}', b"", None, b"{}", b'{"a": 1, "a": 2}!',
        '{"a": "\ufffd\ue000 é🙂"} \ufffd'.encode(), '{"a": "\ufffd"}'.encode() + b"\xf0\x9f", b'{"a": "\\ufffd"}\x00', b'{"a": "\xed\xa0\x80"}', b"\xef\xbb\xbf{}", b'{"a": "x\ny"} z',
    ]
    rows = spark.createDataFrame(list(enumerate(values)), "n int, value binary").select("n", F.to_json(leading_object("value")).alias("doc"))
    got = {r.n: json.loads(r.doc) if r.doc else None for r in rows.collect()}
    assert got == {i: _first_object(v) for i, v in enumerate(values)}


def test_replay_lands_once(spark, odd, tmp_path):
    store = str(tmp_path)
    got = quarantine_replay_job(spark, odd, store).collect()
    source = {(t, p, o): v for t, p, o, v in duckdb.sql(f'select topic, partition, "offset", value from \'{odd}/topic_messages.parquet\'').fetchall()}
    assert got and len(got) == sum(quarantined(spark, store, topic).count() for topic in ("news", "market_screen"))
    recovered = {}
    for r in got:
        expected = _first_object(source[r.topic, r.partition, r.offset])
        assert (json.loads(r.doc) if r.doc else None) == expected and r.recovered == (expected is not None)
        if r.recovered:
            recovered[r.topic] = recovered.get(r.topic, 0) + 1
    counts = lambda: {t: landed(spark, store, t).where("status = 'recovered'").count() for t in recovered}
    assert counts() == recovered
    assert len(replay_quarantine(spark, store).collect()) == len(got) and counts() == recovered


def test_restore_takes_the_right_archive_or_changes_nothing(spark, tmp_path):
    archives, store = str(tmp_path / "archives"), str(tmp_path / "store")
    frame = lambda *texts: spark.createDataFrame([(t, dt.datetime(2024, 1, 1, 0, 0, 0, 123456)) for t in texts], "text string, at timestamp")
    for day, texts in ((10, ["a", None]), (20, ["a", "", None]), (30, ["late"])):
        archive_collection(frame(*texts), archives, archive_name("db", "news", f"2024-01-{day}T00:00:00Z"))
    archive_collection(frame("other"), archives, archive_name("db", "news_old", "2024-01-21T00:00:00Z"))
    unfinished = tmp_path / "archives" / archive_name("db", "news", "2024-01-22T00:00:00Z")
    unfinished.mkdir()
    collections.append(frame("before"), store, "news", "w1")
    now = lambda: sorted(str(r.text) for r in collections.read(spark, store, "news").collect())
    with pytest.raises(FileNotFoundError):
        restore_collection(spark, archives, store, "news", "2024-01-09T23:59:59Z", "db")
    with pytest.raises(RuntimeError):
        collections.swap(frame("x"), store, "news", "w", n_rows=2)
    assert now() == ["before"]
    for _ in range(2):
        assert restore_collection(spark, archives, store, "news", "2024-01-25T00:00:00Z", "db").count() == 3
        assert now() == ["", "None", "a"]
    collections.append(frame("after"), store, "news", "w1")
    assert now() == ["", "None", "a", "after"]
    restore_collection(spark, archives, store, "news", "2024-01-10T00:00:00Z", "db")
    assert now() == ["None", "a"]


@pytest.mark.parametrize("kind, options", [("json", None), ("orc", {"compression": "zlib"}), ("parquet", {})])
def test_formats_give_back_every_value(spark, odd, tmp_path, kind, options):
    for _ in range(2):  # the second run adds nothing
        back = collection_format_job(spark, odd, kind, options, store_root=str(tmp_path))
    stored = spark.read.parquet(f"{odd}/news_docs.parquet")
    assert back.schema.simpleString() == stored.schema.simpleString()
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    with pytest.raises(ValueError):
        append_as(stored.drop("extra"), str(tmp_path), "news", "third", kind, options)


def test_text_keeps_line_breaks_and_empty_values(spark, tmp_path):
    rows = [(" a\r\n\t\"b\" \\ ,é🙂\u2028\x07", "", None), ("", None, dt.datetime(1969, 12, 31, 23, 59, 59, 999999)), (None, "null", dt.datetime(2024, 1, 1))]
    frame = spark.createDataFrame(rows, "a string, b string, at timestamp")
    from newsflow.sources.formats import load_as

    append_as(frame, str(tmp_path), "c", "1", "json")
    assert {tuple(r) for r in load_as(spark, str(tmp_path), "c", "json").collect()} == set(rows)


def test_revisions_of_stored_and_made_copies(spark, odd, tmp_path):
    def expected(folder):
        table = duckdb.sql(f"select * from '{folder}/news_docs.parquet/*.parquet'" if folder != odd else f"select * from '{folder}/news_docs.parquet'")
        rows = [dict(zip(table.columns, r)) for r in table.fetchall()]
        out, last = {}, {}
        for row in sorted((r for r in rows if r["id"] is not None), key=lambda r: (r["ingested_at"], r["_id"])):
            content = {k: v for k, v in row.items() if k not in ("_id", "id", "ingested_at")}
            before = last.get(row["id"])
            if before is None or before[1] != content:
                changed = sorted(k for k in content if before and content[k] != before[1][k])
                version = before[0] + 1 if before else 1
                if before:
                    out[row["id"], before[0]][2] = row["ingested_at"].replace(tzinfo=None)
                out[row["id"], version] = [row["_id"], row["ingested_at"].replace(tzinfo=None), None, changed, 0]
                last[row["id"]] = (version, content)
            out[row["id"], last[row["id"]][0]][4] += 1
        return out

    texts = ["a", "a", None, "a", "", "", "b", "a"]  # one article that changes back and forth over days
    made = [(f"{i:02}", 7, t, dt.datetime(2024, 1, 1) + dt.timedelta(hours=9 * i)) for i, t in enumerate(texts)] + [("x", None, "n", dt.datetime(2024, 1, 1))]
    spark.createDataFrame(made, "_id string, id long, headline string, ingested_at timestamp").write.parquet(str(tmp_path / "news_docs.parquet"))
    for folder in (str(tmp_path), odd):
        got = {(r.id, r.version): [r["_id"], r.valid_from, r.valid_to, r.changed, r.n_copies] for r in article_revisions(spark, folder).collect()}
        assert got == expected(folder)


def test_rejects_of_every_run_are_kept(spark, odd, tmp_path):
    from newsflow.plans.ingest_jobs import news_ingest_job, screener_ingest_job

    store, symbols = str(tmp_path), ("AAPL", "TSLA")
    lists = ("day_gainers", "day_losers", "day_losers")
    for name in lists:  # the last run is a retry of the second one
        screener_ingest_job(spark, odd, name, store, run_id=name)
    for symbol in symbols:
        news_ingest_job(spark, odd, (symbol,), store, run_id=symbol)
    count = lambda query: duckdb.sql(query).fetchall()[0][0]
    rejects = collections.read(spark, store, "screener_rejects")
    assert rejects.select("poll_id").distinct().count() == rejects.count() >= count(f"select count(*) from '{odd}/screener_polls.parquet' where status != 200 and list in {lists[:2]}") > 0
    kept = {r.symbol for r in collections.read(spark, store, "news_fetch_rejects").collect()}
    assert kept == {s for (s,) in duckdb.sql(f"select symbol from '{odd}/news_fetches.parquet' where status != 200 and symbol in {symbols}").fetchall()}
