"""The daily cycle: land the day's news, then score what is recent, one dated run after another.

Each run is named for its day, and so is all that it writes. Running a day again, now or after later days,
publishes nothing twice and gives the same scores. Landed articles are also kept by publication date, so
a run reads the few dates it scores, however large the collection has grown.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.json import variant_kind
from newsflow.functions.text import concat_text
from newsflow.functions.time import RECENT_WINDOW_SECONDS, epoch_cutoff, timestamp_literal, utc_day_of_epoch
from newsflow.operators.feeds import with_article_array
from newsflow.operators.news import recent_filter
from newsflow.operators.sentiment import DEFAULT_MODEL, LexiconModel, score_news
from newsflow.plans.common import WATCHED_SYMBOLS, lexicon_model
from newsflow.plans.ingest_jobs import article_columns
from newsflow.plans.sentiment_jobs import SENTIMENT_COLLECTION
from newsflow.session import work_dir
from newsflow.sources import collections
from newsflow.sources.tables import read_table
from newsflow.sources.topics import publish
from newsflow.streaming.drain import drain_topics, landed

log = logging.getLogger("newsflow")

BY_DATE = "news_by_date"
_RECENT = "fetch_id long, position int, headline_summary string, related string, datetime long, event_date date"


def _run_name(day: dt.date) -> str:
    return f"day-{day.isoformat()}"


def land_day(spark: SparkSession, fetches: DataFrame, store_root: str, day: dt.date, symbols: tuple[str, ...] = WATCHED_SYMBOLS) -> None:
    """Land the articles of the responses requested on ``day`` in collection ``news``, by way of topic ``news``.

    Messages are keyed by response and place in it.
    """
    run = _run_name(day)
    start, end = (timestamp_literal(dt.datetime.combine(day + dt.timedelta(days=i), dt.time())) for i in (0, 1))
    responses = fetches.where(F.col("symbol").isin(*symbols) & (F.col("requested_at") >= start) & (F.col("requested_at") < end))
    articles = with_article_array(responses).select("fetch_id", "requested_at", F.posexplode("articles").alias("place", "article"))
    messages = articles.where(variant_kind(F.col("article")) == "object").select(
        F.concat_ws(":", "fetch_id", F.col("place") + 1).alias("key"), F.encode(F.to_json("article"), "UTF-8").alias("value"), "requested_at"
    )
    publish(messages, f"{store_root}/topics/news", "news", key_col="key", ts_col="requested_at", publish_id=run)
    drain_topics(spark, f"{store_root}/topics/news", ["news"], store_root, f"{store_root}/_checkpoints")
    key = F.split("key", ":")
    dated = (
        landed(spark, store_root, "news", run)
        .select(key[0].cast("long").alias("fetch_id"), key[1].cast("int").alias("position"), *article_columns())
        .where("datetime is not null")
        .select("fetch_id", "position", concat_text("headline", "summary").alias("headline_summary"), "related", "datetime", utc_day_of_epoch("datetime").alias("event_date"))
    )
    collections.append(dated.hint("rebalance", "event_date"), store_root, BY_DATE, run, partition_by=["event_date"])


def score_day(spark: SparkSession, store_root: str, day: dt.date, model: LexiconModel, seconds: int = RECENT_WINDOW_SECONDS) -> None:
    """Score what the runs up to ``day`` landed and the ``seconds`` before its end published, and append it to the scores."""
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    first_date = dt.datetime.fromtimestamp(epoch_cutoff(end, seconds), dt.timezone.utc).date()
    known = collections.read(spark, store_root, BY_DATE, spark.createDataFrame([], _RECENT).schema, keep_write_id=True)
    known = known.where((F.col("event_date") >= F.lit(first_date)) & (F.col(collections.WRITE_ID) <= _run_name(day)))
    scored = score_news(recent_filter(known, end, seconds), model)
    scored = scored.select(F.lit(day).alias("run_day"), "fetch_id", "position", "related", "datetime", "sentiment", "score")
    collections.append(scored, store_root, SENTIMENT_COLLECTION, _run_name(day), replace_write=True)


def daily_news_cycle(
    spark: SparkSession,
    data_dir: str,
    symbols: tuple[str, ...] = WATCHED_SYMBOLS,
    model: str = DEFAULT_MODEL,
    store_root: str | None = None,
) -> DataFrame:
    """Run the cycle for every day of the recorded responses, in order, and return the scores of all runs.

    One row per run and article scored in it: ``run_day, fetch_id, position`` (in the response, from 1), ``related, datetime,
    sentiment, score``. An article is scored by each run it is recent for.
    """
    root = store_root or work_dir(spark, "store")
    fetches = read_table(spark, data_dir, "news_fetches")
    lexicon = lexicon_model(spark, data_dir, model)
    first, last = fetches.agg(*[F.unix_micros(f("requested_at")) for f in (F.min, F.max)]).first()
    if first is not None:
        first, last = (dt.datetime.fromtimestamp(micros // 1_000_000, dt.timezone.utc).date() for micros in (first, last))
        for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
            land_day(spark, fetches, root, day, symbols)
            score_day(spark, root, day, lexicon)
            log.info("daily run of %s is done", day)
    schema = "run_day date, fetch_id long, position int, related string, datetime long, sentiment string, score double"
    return collections.read(spark, root, SENTIMENT_COLLECTION, spark.createDataFrame([], schema).schema)
