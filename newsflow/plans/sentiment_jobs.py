"""Sentiment jobs: score stored news and write the sentiment collection.

All of them score with the same lexicon model on the executors; they differ in
which documents they read and how they write:

* ``news_sentiment_job``: the last 72 hours, appended under a new write id.
* ``sentiment_backfill``: every document, replacing the previous backfill.
* ``incremental_sentiment``: documents stored after a high-water mark.
* ``sentiment_upsert``: one current row per article id, merged into a keyed table.
* ``score_text``: text, label and single-precision score only.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.time import to_utc
from newsflow.operators.news import latest_copy_per_article, project_news, recent_filter
from newsflow.operators.sentiment import DEFAULT_MODEL, score_news, with_headline_summary
from newsflow.operators.sentiment import score_text as score_text_op
from newsflow.operators.transformer import OnnxModel, score_with_model
from newsflow.plans.common import DEFAULT_AS_OF, lexicon_model, news, write_counted
from newsflow.session import read_text, work_dir, write_text
from newsflow.sources import collections
from newsflow.sources.tables import read_table

log = logging.getLogger("newsflow")

SENTIMENT_COLLECTION = "sentimental_score"
PREVIEW_ROWS = 5


def _store(spark: SparkSession, store_root: str | None) -> str:
    return store_root or work_dir(spark, "store")


def score_recent_news(
    spark: SparkSession,
    data_dir: str,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    model: str = DEFAULT_MODEL,
    seconds: int | None = 259_200,
) -> DataFrame:
    """Scored rows of the last ``seconds`` before ``as_of`` (every stored copy counts).

    Columns: headline_summary, related, datetime, sentiment, score. The time filter
    is applied to the scan, before scoring.
    """
    lex = lexicon_model(spark, data_dir, model)
    recent = recent_filter(news(spark, data_dir), as_of, seconds)
    return score_news(project_news(recent), lex)


def news_sentiment_job(
    spark: SparkSession,
    data_dir: str,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    model: str = DEFAULT_MODEL,
    store_root: str | None = None,
    write_id: str | None = None,
) -> DataFrame:
    """Score the last 72 hours of stored news and append them to the sentiment collection.

    Writes under a new write id (or ``write_id``, so a retried run replaces only
    itself), logs the number of rows written and a five-row preview, and returns
    the rows of this write as read back from the collection.
    """
    root = _store(spark, store_root)
    wid = write_id or uuid.uuid4().hex
    scored = score_recent_news(spark, data_dir, as_of, model)
    write_counted(scored, lambda d: collections.append(d, root, SENTIMENT_COLLECTION, wid, replace_write=True), SENTIMENT_COLLECTION)
    written = collections.read(spark, root, SENTIMENT_COLLECTION, keep_write_id=True)
    written = written.where(F.col(collections.WRITE_ID) == wid).drop(collections.WRITE_ID)
    for row in written.limit(PREVIEW_ROWS).collect():
        log.info("preview: %s", row.asDict())
    return written.select("headline_summary", "related", "datetime", "sentiment", "score")


def score_text(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Every stored document's text with its label and single-precision score."""
    lex = lexicon_model(spark, data_dir, model)
    return score_text_op(with_headline_summary(news(spark, data_dir).select("headline", "summary")), lex)


def sentiment_backfill(
    spark: SparkSession,
    data_dir: str,
    model: str = DEFAULT_MODEL,
    store_root: str | None = None,
) -> DataFrame:
    """Score every stored document, whatever its age, and replace the backfill table."""
    root = _store(spark, store_root)
    scored = score_recent_news(spark, data_dir, model=model, seconds=None)
    write_counted(scored, lambda d: collections.replace(d, root, "sentiment_backfill"), "sentiment_backfill")
    return collections.read(spark, root, "sentiment_backfill")


def incremental_sentiment(
    spark: SparkSession,
    data_dir: str,
    mark: str | _dt.datetime | None = "2024-01-25T00:00:00Z",
    model: str = DEFAULT_MODEL,
    store_root: str | None = None,
) -> DataFrame:
    """Score documents stored after the high-water mark, append them, advance the mark.

    ``mark=None`` resumes from the mark stored by the previous run. The write id is
    derived from the mark: a rerun from the same mark replaces its own rows, and those of
    runs from later marks, which it covers. The new mark (the largest ``ingested_at``
    read, in microseconds) is stored only after the write has committed.
    """
    root = _store(spark, store_root)
    name, mark_file = "sentiment_incremental", f"{root}/_marks/incremental_sentiment"
    if mark is None:
        micros = int(read_text(spark, mark_file) or 0)
    else:
        micros = round(to_utc(mark).timestamp() * 1_000_000)
    lex = lexicon_model(spark, data_dir, model)
    batch = news(spark, data_dir).where(F.col("ingested_at") > F.timestamp_micros(F.lit(micros)))
    scored = score_news(with_headline_summary(batch), lex).select(
        "_id", "headline_summary", "related", "datetime", "sentiment", "score", "ingested_at"
    )
    wid = f"after-{micros}"
    collections.append(scored, root, name, wid, replace_write=True)
    stored = collections.read(spark, root, name, schema=scored.schema, keep_write_id=True)
    for (other,) in stored.select(collections.WRITE_ID).distinct().collect():
        if int(other.removeprefix("after-")) > micros:
            collections.append(scored.limit(0), root, name, other, replace_write=True)
    written = stored.where(F.col(collections.WRITE_ID) == wid)
    top = written.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
    if top is not None:
        write_text(spark, mark_file, str(top))
    return written.drop(collections.WRITE_ID, "ingested_at")


def sentiment_upsert(
    spark: SparkSession,
    data_dir: str,
    model: str = DEFAULT_MODEL,
    store_root: str | None = None,
) -> DataFrame:
    """Merge the latest copy of each article, scored, into a keyed sentiment table.

    Each merge writes a new version of the table (current rows left-joined with the
    incoming ones, newest copy wins) and then moves the ``current`` pointer to it,
    so readers never see a half-written table. Merging the same input twice gives
    the same rows.
    """
    root = _store(spark, store_root)
    table = f"{root}/sentiment_by_article"
    pointer = f"{table}/_current"
    lex = lexicon_model(spark, data_dir, model)
    incoming = latest_copy_per_article(
        news(spark, data_dir).select("_id", "id", "headline", "summary", "related", "datetime", "ingested_at")
    )
    incoming = score_news(with_headline_summary(incoming), lex).select(
        "id", "_id", "headline_summary", "related", "datetime", "sentiment", "score", "n_copies", "ingested_at",
        F.lit(1).alias("_prio"),
    )
    current = read_text(spark, pointer)
    merged = incoming
    if current:
        old = spark.read.parquet(current.strip()).withColumn("_prio", F.lit(0))
        cols = [c for c in incoming.columns if c not in ("id",)]
        both = incoming.unionByName(old)
        order = ["ingested_at", "_id", "_prio"] + [c for c in cols if c not in ("ingested_at", "_id", "_prio")]
        merged = both.groupBy("id").agg(F.max(F.struct(*order)).alias("w")).select(
            "id", *[F.col("w." + c).alias(c) for c in cols]
        )
    version = f"{table}/v={uuid.uuid4().hex}"
    merged.drop("_prio").write.mode("errorifexists").parquet(version)
    write_text(spark, pointer, version)
    return spark.read.parquet(version).select(
        "id", "_id", "headline_summary", "related", "datetime", "sentiment", "score", "n_copies"
    )


def model_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored document with the exported classifier of table ``sentiment_classifier``.

    Texts are cut at 512 tokens. Returns headline_summary, related, datetime, sentiment and score; the last two
    are null where the classifier fails on a text.
    """
    model = OnnxModel.from_table(read_table(spark, data_dir, "sentiment_classifier"))
    return score_with_model(project_news(news(spark, data_dir)), model)
