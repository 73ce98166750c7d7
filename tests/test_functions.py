"""Column functions and small operators on rows built here, including odd ones."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from newsflow.functions.json import decode_messages, encode_record
from newsflow.functions.scoring import argmax_label, softmax_score
from newsflow.functions.text import concat_text, url_domain
from newsflow.functions.time import archive_name, date_bounds, epoch_cutoff
from newsflow.operators.news import recent_filter
from newsflow.operators.sentiment import LexiconModel, score_news

LABELS = ["negative", "neutral", "positive"]


def test_concat_text_skips_nulls_and_keeps_empties(spark):
    rows = [("a", "b"), (None, "b"), ("a", None), (None, None), ("a", ""), ("", "")]
    df = spark.createDataFrame(rows, "h string, s string")
    got = [r[0] for r in df.select(concat_text("h", "s")).collect()]
    assert got == ["a b", "b", "a", "", "a ", " "]


@pytest.mark.parametrize(
    "logits,label,score",
    [
        ([-1.0, 0.0, 2.0], "positive", 0.843795),
        ([0.0, 0.0, 0.0], "negative", 0.333333),
        ([0.0, 2.0, 2.0], "neutral", 0.468311),
        ([1000.0, 999.0, 0.0], "negative", 0.731059),
    ],
)
def test_argmax_and_softmax(spark, logits, label, score):
    df = spark.createDataFrame([(logits,)], "l array<double>")
    row = df.select(argmax_label("l", LABELS).alias("a"), softmax_score("l").alias("s")).collect()[0]
    assert row.a == label
    assert round(row.s, 6) == score


def _decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    return [(r.status, json.loads(r.doc) if r.doc else None) for r in decode_messages(df).select(
        "status", F.to_json("doc").alias("doc")).collect()]


def test_strict_json_accepts_objects_and_repeated_keys(spark):
    got = _decode(spark, [b"{}", b'{"a":1,"a":2}', b' {"a": [1, {"b": null}]}\n'])
    assert got == [("landed", {}), ("landed", {"a": 2}), ("landed", {"a": [1, {"b": None}]})]


def test_strict_json_rejects_in_order(spark):
    # Deliberately damaged messages, made up for the test.
    bad = [b"", b'{"a":', b"{'a':1}", b'{"a":1,}', b'{"a":NaN}', b'{"a":1} x', b'{"a":1}]',
           b'{"a":1}{"a":2}', b'{"a":1},{"a":2}']
    assert {s for s, _ in _decode(spark, bad)} == {"malformed_json"}
    assert {s for s, _ in _decode(spark, [b"[1,2]", b"42", b"null"])} == {"not_an_object"}
    assert _decode(spark, [b'{"a":1}\xff'])[0][0] == "invalid_utf8"
    assert _decode(spark, [None])[0][0] == "null_value"


def test_json_encode_round_trip_keeps_nulls_and_unicode(spark):
    df = spark.createDataFrame([("Zürich 📈", None)], "t string, n string")
    raw = df.select(encode_record(F.struct("t", "n")).alias("v")).collect()[0].v
    assert json.loads(bytes(raw).decode("utf-8")) == {"t": "Zürich 📈", "n": None}


def test_recent_filter_bounds(spark):
    as_of = "2024-01-31T00:00:00Z"
    cut = epoch_cutoff(as_of)
    assert cut == 1706400000
    df = spark.createDataFrame([(cut - 1,), (None,), (cut,), (1706659200 + 5,)], "datetime bigint")
    got = sorted(r[0] for r in recent_filter(df, as_of).collect())
    assert got == [cut, 1706659200 + 5]


def test_date_bounds_and_archive_name():
    assert date_bounds(dt.date(2024, 3, 1)) == ("2024-02-29", "2024-03-01")
    assert archive_name("testdb", "news", "2024-01-31T00:00:00Z") == "testdb_news_backup_20240131_000000"


def test_url_domain(spark):
    rows = [("https://www.Example.com:443/a?b",), ("http://news.site.org#x",), ("no-scheme.com/a",), (None,),
            ("ftp://WWW.www.x.io",)]
    df = spark.createDataFrame(rows, "u string")
    assert [r[0] for r in df.select(url_domain("u")).collect()] == [
        "example.com", "news.site.org", None, None, "www.x.io"]


def _model():
    return LexiconModel(name="t", bias=(0.0, 0.5, 0.0), terms={"loss": (1.0, 0.0, 0.0), "gain": (0.0, 0.0, 1.0)})


def test_lexicon_scoring_counts_only_first_512_tokens(spark):
    text_513 = " ".join(["word"] * 512 + ["loss"])
    rows = [(text_513,), ("gain gain loss",), ("",), (None,)]
    df = spark.createDataFrame(rows, "headline_summary string")
    got = [(r.sentiment, round(r.score, 6)) for r in score_news(df, _model()).collect()]
    assert got[0][0] == "neutral"
    assert got[1][0] == "positive"
    assert got[2] == ("neutral", round(1 / (2 * __import__("math").exp(-0.5) + 1), 6))
    assert got[3][0] == "neutral"


def test_lexicon_scoring_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], "headline_summary string, related string")
    out = score_news(df, _model())
    assert out.columns == ["headline_summary", "related", "sentiment", "score"]
    assert out.count() == 0


def test_missing_model_fails(spark):
    lex = spark.createDataFrame([("lex-a", None, "neutral", 0.5)], "model string, term string, label string, weight double")
    with pytest.raises(ValueError):
        LexiconModel.from_table(lex, "no-such-model")
