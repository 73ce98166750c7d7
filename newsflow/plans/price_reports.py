"""Reports that set news beside the prices around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators.nearest import with_nearest_events
from newsflow.operators.sentiment import DEFAULT_MODEL
from newsflow.plans.common import scored_deduped_news
from newsflow.plans.screener_reports import screener_quotes

# Publication times beyond this many seconds don't fit a time in microseconds; no quote is that late.
LAST_SECOND = 9_000_000_000_000


def news_price_reaction(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """How the price of an article's stock moved around its publication, next to its sentiment.

    One row per article with a publication time and a symbol. ``price_before`` is the symbol's last
    screener price up to the publication, ``price_after`` the first one later, from whichever list and however
    far away. ``change`` is relative to the price before.
    """
    articles = scored_deduped_news(spark, data_dir, ["datetime", "related"], model).select(
        "_id", "symbol", "sentiment", (F.least("datetime", F.lit(LAST_SECOND)) * 1_000_000).alias("at")
    )
    quotes = screener_quotes(spark, data_dir).where("symbol is not null and price is not null")
    quotes = quotes.withColumn("at", F.unix_micros("fetched_at"))
    near = with_nearest_events(articles, quotes, "symbol", F.struct("at", "poll_id", "position", "fetched_at", "price"))
    before, after = F.col("before.price"), F.col("after.price")
    return near.select(
        "_id", "symbol", "sentiment",
        F.col("before.fetched_at").alias("before_at"), before.alias("price_before"),
        F.col("after.fetched_at").alias("after_at"), after.alias("price_after"),
        F.when(before != 0, (after - before) / before).alias("change"),
    )
