"""Continuous reports over the topics, run with Structured Streaming.

Each report streams its topic from the earliest offset, decodes messages with the
drain's rules, and handles every micro-batch in ``foreachBatch``:

* row outputs (scored articles, late articles) are appended as they are;
* counted outputs append the micro-batch's *partial aggregate* (a few rows per
  key) to a log under the batch's replay-safe write id. The current result is
  the log reduced once more by key (``sum``, ``min``, ``max``), which is exact
  whatever the batch boundaries, keeps late messages, and needs no watermark
  or state store. Compaction is rewriting the reduced log.

Stopping and restarting with the same checkpoint resumes after the last
committed batch; a replayed batch finds its write id committed and adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.json import LANDED, array_field, decode_messages, field, int_field, string_field, variant_kind
from newsflow.functions.text import concat_text, trim_ws
from newsflow.functions.time import epoch_seconds, utc_day_of_ts, utc_hour_of_epoch
from newsflow.operators.sentiment import DEFAULT_MODEL, score_news
from newsflow.plans.common import lexicon_model
from newsflow.session import prepare, read_text, work_dir, write_text
from newsflow.sources import collections
from newsflow.sources.tables import table_path
from newsflow.sources.topics import topic_stream
from newsflow.streaming.drain import QUARANTINE_SUFFIX, batch_writer


def run_stream(
    spark: SparkSession,
    stream: DataFrame,
    name: str,
    handle: Callable[[DataFrame, str], None],
    root: str,
    available_now: bool = True,
) -> None:
    """Run one streaming query whose micro-batches go to ``handle(batch, write_id)``."""
    prepare(spark)
    checkpoint = f"{root}/_checkpoints/{name}"
    writer = stream.writeStream.foreachBatch(batch_writer(spark, checkpoint, handle)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming report {name} failed: {q.exception()}")


def decoded_stream(spark: SparkSession, source: str, topic: str) -> DataFrame:
    """Decoded messages of one topic: partition, offset, ts, status, doc (VARIANT)."""
    return decode_messages(topic_stream(spark, source, topic)).select("partition", "offset", "ts", "status", "doc")


def article_fields(doc: Column) -> list[Column]:
    """Typed fields of a landed article: id, datetime (JSON integers), related (JSON string)."""
    return [int_field(doc, "id").alias("id"), int_field(doc, "datetime").alias("datetime"),
            string_field(doc, "related").alias("related")]


def article_text(doc: Column) -> Column:
    """Headline and summary strings joined by one space; nulls and non-strings skipped."""
    return concat_text(string_field(doc, "headline"), string_field(doc, "summary"))


def _symbol_hour(df: DataFrame) -> DataFrame:
    """Articles with a positive integer datetime and a non-blank string related."""
    sym = F.upper(trim_ws("related"))
    return (
        df.where((F.col("datetime") > 0) & F.col("related").isNotNull() & (trim_ws("related") != ""))
        .withColumn("symbol", sym)
        .withColumn("window_start", utc_hour_of_epoch("datetime"))
    )


def _partials(root: str, name: str, agg: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, str], None]:
    def write(batch: DataFrame, write_id: str) -> None:
        collections.append(agg(batch), root, name, write_id)

    return write


def _root(spark: SparkSession, store_root: str | None) -> str:
    return store_root or work_dir(spark, "streams")


def streaming_news_sentiment(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL, store_root: str | None = None
) -> DataFrame:
    """Score news messages as they arrive and append them to the sentiment collection.

    Bad messages go to the quarantine with their reason.
    """
    root = _root(spark, store_root)
    lex = lexicon_model(spark, data_dir, model)
    stream = decoded_stream(spark, table_path(data_dir, "topic_messages"), "news")

    def handle(batch: DataFrame, write_id: str) -> None:
        batch.persist()
        try:
            landed = batch.where(F.col("status") == LANDED).select(
                "partition", "offset", *article_fields(F.col("doc")), article_text(F.col("doc")).alias("headline_summary")
            )
            collections.append(score_news(landed, lex), root, "sentimental_score", write_id)
            rejects = batch.where(F.col("status") != LANDED).select("partition", "offset", F.col("status").alias("reason"))
            collections.append(rejects, root, "news" + QUARANTINE_SUFFIX, write_id)
        finally:
            batch.unpersist()

    run_stream(spark, stream, "news_sentiment", handle, root)
    return collections.read(spark, root, "sentimental_score").select(
        "partition", "offset", "id", "related", "datetime", "headline_summary", "sentiment", "score"
    )


def streaming_symbol_counts(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Messages and distinct articles per symbol and one-hour event-time window."""
    root = _root(spark, store_root)
    stream = decoded_stream(spark, table_path(data_dir, "topic_messages"), "news").where(F.col("status") == LANDED)
    stream = _symbol_hour(stream.select(*article_fields(F.col("doc"))))

    def agg(batch: DataFrame) -> DataFrame:
        return batch.groupBy("symbol", "window_start", "id").agg(F.count(F.lit(1)).alias("n"))

    run_stream(spark, stream, "symbol_counts", _partials(root, "symbol_counts", agg), root)
    log = collections.read(spark, root, "symbol_counts")
    per_id = log.groupBy("symbol", "window_start", "id").agg(F.sum("n").alias("n"))
    return per_id.groupBy("symbol", "window_start").agg(
        F.sum("n").cast("long").alias("n_messages"), F.count("id").alias("n_articles")
    )


def streaming_article_dedup(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Land each article id once, and count its messages and first broker time.

    Landing uses streaming ``dropDuplicates`` on the id, whose state (kept in the
    checkpoint) remembers ids across restarts. The counts come from a second query
    over the same topic appending per-batch partial aggregates.
    """
    root = _root(spark, store_root)
    source = table_path(data_dir, "topic_messages")
    with_id = (
        decoded_stream(spark, source, "news")
        .where(F.col("status") == LANDED)
        .withColumn("id", int_field(F.col("doc"), "id"))
        .where(F.col("id").isNotNull())
    )
    firsts = with_id.dropDuplicates(["id"]).select("id", "partition", "offset", "ts", F.to_json("doc").alias("doc"))

    def land(batch: DataFrame, write_id: str) -> None:
        collections.append(batch, root, "news_unique", write_id)

    run_stream(spark, firsts, "article_dedup_land", land, root)

    def agg(batch: DataFrame) -> DataFrame:
        return batch.groupBy("id").agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"))

    counts = with_id.select("id", "ts")
    run_stream(spark, counts, "article_dedup_counts", _partials(root, "article_counts", agg), root)
    log = collections.read(spark, root, "article_counts")
    return log.groupBy("id").agg(F.min("first_ts").alias("first_ts"), F.sum("n").cast("long").alias("n_messages"))


def streaming_late_articles(
    spark: SparkSession, data_dir: str, max_lag: int = 86_400, store_root: str | None = None
) -> DataFrame:
    """News messages that reached the topic more than ``max_lag`` seconds after publication."""
    root = _root(spark, store_root)
    stream = decoded_stream(spark, table_path(data_dir, "topic_messages"), "news").where(F.col("status") == LANDED)
    rows = stream.select("partition", "offset", "ts", *article_fields(F.col("doc"))).where(F.col("datetime") > 0)
    rows = rows.withColumn("lag", epoch_seconds("ts") - F.col("datetime")).where(F.col("lag") > max_lag)
    rows = rows.select("partition", "offset", "id", "related", "datetime", "lag")

    def land(batch: DataFrame, write_id: str) -> None:
        collections.append(batch, root, "late_articles", write_id)

    run_stream(spark, rows, "late_articles", land, root)
    return collections.read(spark, root, "late_articles")


def streaming_negative_alerts(
    spark: SparkSession,
    data_dir: str,
    min_messages: int = 3,
    share: float = 0.5,
    model: str = DEFAULT_MODEL,
    store_root: str | None = None,
) -> DataFrame:
    """Symbol-hours (by publication time) where negative news dominates."""
    root = _root(spark, store_root)
    lex = lexicon_model(spark, data_dir, model)
    stream = decoded_stream(spark, table_path(data_dir, "topic_messages"), "news").where(F.col("status") == LANDED)
    stream = _symbol_hour(
        stream.select(*article_fields(F.col("doc")), article_text(F.col("doc")).alias("headline_summary"))
    )
    scored = score_news(stream, lex)

    def agg(batch: DataFrame) -> DataFrame:
        return batch.groupBy("symbol", "window_start").agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("sentiment") == "negative", 1)).alias("neg")
        )

    run_stream(spark, scored, "negative_alerts", _partials(root, "negative_counts", agg), root)
    log = collections.read(spark, root, "negative_counts")
    totals = log.groupBy("symbol", "window_start").agg(
        F.sum("n").cast("long").alias("n_messages"), F.sum("neg").cast("long").alias("n_negative")
    )
    return totals.where(
        (F.col("n_messages") >= min_messages) & (F.col("n_negative") >= F.lit(share) * F.col("n_messages"))
    )


def streaming_gainer_counts(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Per symbol and UTC day of the message, the screener snapshots listing it."""
    root = _root(spark, store_root)
    stream = decoded_stream(spark, table_path(data_dir, "topic_messages"), "market_screen").where(
        F.col("status") == LANDED
    )
    quotes = array_field(F.col("doc"), "quotes")
    symbols = F.array_distinct(
        F.filter(
            F.transform(quotes, lambda q: F.when(variant_kind(q) == "object", string_field(q, "symbol"))),
            lambda s: s.isNotNull(),
        )
    )
    rows = stream.select(utc_day_of_ts("ts").alias("day"), F.explode(symbols).alias("symbol"))

    def agg(batch: DataFrame) -> DataFrame:
        return batch.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("n"))

    run_stream(spark, rows, "gainer_counts", _partials(root, "gainer_counts", agg), root)
    log = collections.read(spark, root, "gainer_counts")
    return log.groupBy("symbol", "day").agg(F.sum("n").cast("long").alias("n_messages"))


def _listed_snapshots(messages: DataFrame) -> DataFrame:
    """Decoded screener messages: ``list, partition, offset, ts, n_quotes``. ``list`` is null when a message names none."""
    meta = field(F.col("doc"), "meta")
    lst = F.when(variant_kind(meta) == "object", string_field(meta, "list"))
    n_quotes = F.size(array_field(F.col("doc"), "quotes")).cast("int")
    return messages.select(lst.alias("list"), "partition", "offset", "ts", n_quotes.alias("n_quotes"))


def _latest_per_list(snapshots: DataFrame) -> DataFrame:
    """The snapshot of each list with the greatest ts, partition and offset.

    Rows without a list go after the aggregation. Spark would move a filter on ``list`` down to the
    scan and parse each message there again for every mention of it.
    """
    row = F.struct("ts", "partition", "offset", "n_quotes")
    latest = snapshots.groupBy("list").agg(F.max(F.when(F.col("list").isNotNull(), row)).alias("w")).where("w is not null")
    return latest.select("list", *[F.col(f"w.{c}").alias(c) for c in snapshots.columns[1:]])


def streaming_screener_latest(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The latest snapshot per screener list on the market_screen topic.

    Every micro-batch is merged into the table ``screener_latest``, one row per list: a new
    version is written, then the pointer ``_current`` moves to it. Merging a replayed batch
    again changes nothing.
    """
    root = _root(spark, store_root)
    # Messages that don't land have no document, so they name no list either.
    rows = _listed_snapshots(decoded_stream(spark, table_path(data_dir, "topic_messages"), "market_screen"))
    table = f"{root}/screener_latest"

    def current() -> DataFrame:
        version = read_text(spark, f"{table}/_current")
        return spark.read.parquet(version) if version else spark.createDataFrame([], rows.schema)

    def merge(batch: DataFrame, write_id: str) -> None:
        version = f"{table}/v={uuid.uuid4().hex}"
        _latest_per_list(batch.unionByName(current())).write.parquet(version)
        write_text(spark, f"{table}/_current", version)

    run_stream(spark, rows, "screener_latest", merge, root)
    return current()


__all__ = [
    "streaming_news_sentiment",
    "streaming_symbol_counts",
    "streaming_article_dedup",
    "streaming_late_articles",
    "streaming_negative_alerts",
    "streaming_gainer_counts",
    "streaming_screener_latest",
]
