"""Jobs that ask the feed services themselves: company news per symbol and day, and screener polls.

Each stores the service's answers before anything reads them, then publishes what succeeded to
its topic. A retry under the same name asks only for what wasn't stored.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.json import parse_strict, variant_kind
from newsflow.operators.screener import valid_polls
from newsflow.plans.common import WATCHED_SYMBOLS
from newsflow.session import prepare
from newsflow.sources import collections
from newsflow.sources.services import Fetch, Poll, news_requests, screener_polls
from newsflow.sources.topics import publish, read_topic
from newsflow.streaming.reports import run_stream

log = logging.getLogger("newsflow")

ANSWERS, FAILURES, SCREENER_ANSWERS = "news_answers", "news_request_failures", "screener_answers"


def _of_write(spark: SparkSession, store_root: str, collection: str, write_id: str) -> DataFrame:
    rows = collections.read(spark, store_root, collection, keep_write_id=True)
    return rows.where(F.col(collections.WRITE_ID) == write_id).drop(collections.WRITE_ID)


def request_news(
    spark: SparkSession,
    fetch: Fetch,
    store_root: str,
    symbols: tuple[str, ...] = WATCHED_SYMBOLS,
    days: list[dt.date] | None = None,
    run_id: str | None = None,
    **retries: float | None,
) -> DataFrame:
    """Request company news once per symbol and day and publish every article to topic ``news``.

    ``days`` is today (UTC) by default; ``retries`` are ``most_attempts`` and ``pause`` of ``news_requests``. Requests
    without success are stored in ``news_request_failures`` with their last status and logged. Returns one row per
    article: ``symbol, date_to, position`` (in the answer, from 1), ``attempt, number`` (the service's, of the answer) and
    ``doc``, the article as JSON text.
    """
    prepare(spark)
    run = run_id or f"run-{uuid.uuid4().hex}"
    days = days or [dt.datetime.now(dt.timezone.utc).date()]
    collections.append(news_requests(spark, fetch, symbols, days, **retries), store_root, ANSWERS, run)
    answers = _of_write(spark, store_root, ANSWERS, run)
    failed = answers.where("not succeeded").select("symbol", "date_to", "attempt", "status", "error")
    collections.append(failed, store_root, FAILURES, run)
    for row in _of_write(spark, store_root, FAILURES, run).groupBy("status").count().collect():
        log.warning("%d news requests failed, last status %s", row["count"], row["status"])
    elements = F.try_variant_get(parse_strict("body"), "$", "array<variant>")
    articles = (
        answers.where("succeeded")
        .select("symbol", "date_to", "attempt", "number", F.posexplode(elements).alias("position", "article"))
        .where(variant_kind(F.col("article")) == "object")
        .select("symbol", "date_to", (F.col("position") + 1).alias("position"), "attempt", "number", F.to_json("article").alias("doc"))
    )
    for row in publish(articles, f"{store_root}/topics/news", "news", "doc", publish_id=run).collect():
        log.info("delivered %s messages to %s[%s]", row["n_messages"], row["topic"], row["partition"])
    return articles


def poll_screener(
    spark: SparkSession,
    poll: Poll,
    store_root: str,
    lists: tuple[str, ...] = ("day_gainers",),
    available_now: bool = True,
    **pace: object,
) -> DataFrame:
    """Poll screener lists as a stream and publish every successful snapshot to topic ``market_screen``.

    ``pace`` are the options of ``screener_polls``. With ``available_now`` the polls due are made and the stream
    stops; otherwise it goes on until it is stopped. All answers are stored in ``screener_answers``, failed ones
    too. Returns the topic's messages, keyed by list and poll number.
    """

    def land(batch: DataFrame, write_id: str) -> None:
        # A replayed batch finds its answers stored, so no poll is made or published twice.
        collections.append(batch, store_root, SCREENER_ANSWERS, write_id)
        good = valid_polls(_of_write(spark, store_root, SCREENER_ANSWERS, write_id)).select(F.concat_ws(":", "list", "poll").alias("key"), "body", "polled_at")
        publish(good, f"{store_root}/topics/market_screen", "market_screen", "body", "key", "polled_at", publish_id=write_id)

    run_stream(spark, screener_polls(spark, poll, lists, **pace), "screener_polls", land, store_root, available_now)
    return read_topic(spark, f"{store_root}/topics/market_screen", "market_screen")
