"""Ingestion jobs: feed responses -> topics -> collections, and collections -> topics.

The news feed and the screener are replayed from their recorded responses
(``news_fetches``, ``screener_polls``); live HTTP polling belongs in a Python data
source in front of the same steps. Every job publishes to a topic first and lands
documents only by draining that topic, so the topic is the single record of what
was fetched.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.json import (
    field,
    int_field,
    is_object_text,
    parse_strict,
    variant_kind,
)
from newsflow.operators.feeds import explode_articles, with_article_array
from newsflow.operators.news import ARTICLE_FIELDS
from newsflow.operators.screener import poll_reject_reason
from newsflow.plans.common import WATCHED_SYMBOLS
from newsflow.session import work_dir
from newsflow.sources import collections
from newsflow.sources.tables import read_table, table_path
from newsflow.sources.topics import PUBLISH_ID, publish, read_topic
from newsflow.streaming.drain import drain_topics, drained, landed

log = logging.getLogger("newsflow")

TOPICS = ("news", "market_screen")


def topic_drain_job(
    spark: SparkSession,
    data_dir: str,
    topics: tuple[str, ...] = TOPICS,
    store_root: str | None = None,
    checkpoint_root: str | None = None,
) -> DataFrame:
    """Drain the recorded topic log from its earliest offset into same-named collections.

    Returns one row per message drained: topic, partition, offset, status (landed
    or the reject reason) and doc (the landed object as JSON text).
    """
    root = store_root or work_dir(spark, "store")
    checkpoints = checkpoint_root or f"{root}/_checkpoints"
    drain_topics(spark, table_path(data_dir, "topic_messages"), list(topics), root, checkpoints)
    out = drained(spark, root, topics[0])
    for t in topics[1:]:
        out = out.unionByName(drained(spark, root, t))
    return out


def _new_run() -> str:
    return f"run-{uuid.uuid4().hex}"


def _publish_reported(messages: DataFrame, path: str, topic: str, run: str, **columns: str) -> None:
    """Publish under the run's name and log what each partition received."""
    for r in publish(messages, path, topic, publish_id=run, **columns).collect():
        log.info("delivered %s messages to %s[%s]", r["n_messages"], r["topic"], r["partition"])


def _string_or_text(v, name: str):
    """A field as text: strings as they are, other non-null JSON values as JSON text."""
    f = field(v, name)
    kind = variant_kind(f)
    return F.when(kind == "string", F.try_variant_get(f, "$", "string")).when(
        kind.isNotNull() & (kind != "null"), F.to_json(f)
    )


def article_columns(doc_col: str = "doc") -> list:
    """Typed article columns from a landed JSON document (text)."""
    v = F.parse_json(F.col(doc_col))
    cols = [int_field(v, "id").alias("id"), int_field(v, "datetime").alias("datetime")]
    for name in ("headline", "summary", "related", "source", "url", "image", "category"):
        cols.append(_string_or_text(v, name).alias(name))
    return cols


def news_ingest_job(
    spark: SparkSession,
    data_dir: str,
    symbols: tuple[str, ...] = WATCHED_SYMBOLS,
    store_root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Replay recorded news responses for the watched symbols into the news collection.

    Successful responses (status 200, body one JSON array) are exploded into one
    message per object element, published to topic ``news`` as UTF-8 JSON, and
    the topic is drained into the ``news`` collection. Other responses are added
    to collection ``news_fetch_rejects`` with their status. Returns the landed documents.

    ``run_id`` names this run: a retry under the same name publishes nothing twice. The result
    holds this run's documents only, whatever else the store holds.
    """
    root = store_root or work_dir(spark, "store")
    fetched = with_article_array(read_table(spark, data_dir, "news_fetches").where(F.col("symbol").isin(list(symbols))))
    run = run_id or _new_run()
    rejects = fetched.where(F.col("articles").isNull()).select("fetch_id", "symbol", "date_to", "status")
    collections.append(rejects, root, "news_fetch_rejects", run, replace_write=True)
    arts = explode_articles(fetched.where(F.col("articles").isNotNull()), ["fetch_id", "requested_at"])
    messages = arts.select(F.encode(F.to_json("article"), "UTF-8").alias("value"), F.col("requested_at").alias("ts"))
    _publish_reported(messages, f"{root}/topics/news", "news", run, ts_col="ts")
    drain_topics(spark, f"{root}/topics/news", ["news"], root, f"{root}/_checkpoints")
    return landed(spark, root, "news", run).select(*article_columns(), "doc")


def screener_ingest_job(
    spark: SparkSession,
    data_dir: str,
    list_name: str = "day_gainers",
    store_root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Land every successful poll of one screener list via topic ``market_screen``.

    Unchanged snapshots are landed again. The poll id travels as the message key
    and the poll time as its timestamp. Rejected polls of the list are added to
    collection ``screener_rejects`` with status and reason (``bad_status`` or ``not_json``).
    Returns poll_id, fetched_at, doc and n_quotes of the landed documents.

    ``run_id`` names this run: a retry under the same name publishes nothing twice. The result
    holds this run's documents only, whatever else the store holds.
    """
    root = store_root or work_dir(spark, "store")
    polls = poll_reject_reason(
        read_table(spark, data_dir, "screener_polls").where(F.col("list") == list_name), code_style="plain"
    )
    run = run_id or _new_run()
    rejects = polls.where(F.col("reason").isNotNull()).select("poll_id", "status", "reason")
    collections.append(rejects, root, "screener_rejects", run, replace_write=True)
    kept = polls.where(F.col("reason").isNull()).select(
        F.col("poll_id").cast("string").alias("key"), F.encode("body", "UTF-8").alias("value"), "fetched_at"
    )
    _publish_reported(kept, f"{root}/topics/market_screen", "market_screen", run, key_col="key", ts_col="fetched_at")
    drain_topics(spark, f"{root}/topics/market_screen", ["market_screen"], root, f"{root}/_checkpoints")
    v = F.parse_json(F.col("doc"))
    quotes = field(v, "quotes")
    n_quotes = F.when(F.schema_of_variant(quotes).startswith("ARRAY"), F.size(F.try_variant_get(quotes, "$", "array<variant>")))
    return landed(spark, root, "market_screen", run).select(
        F.col("key").cast("long").alias("poll_id"), F.col("ts").alias("fetched_at"), "doc", n_quotes.cast("int").alias("n_quotes")
    )


def _json_key(k):
    """A string as a quoted, escaped JSON key."""
    return F.regexp_replace(F.to_json(F.array(k)), r"^\[|\]$", "")


def document_message(df: DataFrame) -> DataFrame:
    """Add ``doc``: JSON text of each stored document.

    The article fields are written with nulls as JSON null, followed by the fields
    of ``extra`` when it is one JSON object; a known field wins over an extra field
    of the same name.
    """
    known = F.to_json(F.struct(*[F.col(c) for c in ARTICLE_FIELDS]), {"ignoreNullFields": "false"})
    extra_v = parse_strict("extra")
    extra_map = F.when(is_object_text("extra"), F.try_variant_get(extra_v, "$", "map<string,variant>"))
    known_names = F.array(*[F.lit(c) for c in ARTICLE_FIELDS])
    rest = F.map_entries(F.map_filter(extra_map, lambda k, _: ~F.array_contains(known_names, k)))
    extra_text = F.array_join(
        F.transform(rest, lambda e: F.concat(_json_key(e["key"]), F.lit(":"), F.to_json(e["value"]))), ","
    )
    with_known = df.withColumn("__known", known).withColumn("__extra", extra_text)
    merged = F.when(
        F.coalesce(F.length("__extra"), F.lit(0)) > 0,
        F.concat(F.expr("substring(__known, 1, length(__known) - 1)"), F.lit(","), F.col("__extra"), F.lit("}")),
    ).otherwise(F.col("__known"))
    return with_known.withColumn("doc", merged).drop("__known", "__extra")


def collection_to_topic(spark: SparkSession, data_dir: str, store_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Republish every stored news document to topic ``news`` (one message per row).

    The document id travels as the message key. Logs the delivery report per
    partition; a failed write fails the job. Returns _id and doc as read back from
    the topic.

    ``run_id`` names this run: a retry under the same name publishes nothing twice. The result
    holds this run's documents only, whatever else the store holds.
    """
    root = store_root or work_dir(spark, "store")
    docs = document_message(read_table(spark, data_dir, "news_docs"))
    msgs = docs.select(F.col("_id").alias("key"), F.encode("doc", "UTF-8").alias("value"))
    run = run_id or _new_run()
    _publish_reported(msgs, f"{root}/topics/news", "news", run, key_col="key")
    back = read_topic(spark, f"{root}/topics/news", "news").where(F.col(PUBLISH_ID) == run)
    return back.select(F.col("key").alias("_id"), F.col("value").cast("string").alias("doc"))
