"""Reports over stock-screener polls: quotes, gainers, prices, gaps and rejects."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.functions.json import content_digest
from newsflow.functions.time import timestamp_literal, utc_day_of_ts, utc_hour_of_ts
from newsflow.operators.ranking import top_k_per_group
from newsflow.operators.screener import first_quote_symbol, poll_reject_reason, quote_count, quotes, valid_polls
from newsflow.operators.sequence import with_previous, with_running_count
from newsflow.plans.common import DEFAULT_AS_OF
from newsflow.plans.news_reports import daily_symbol_sentiment
from newsflow.session import work_dir
from newsflow.sources.tables import read_table

GAINERS = "day_gainers"


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screener_polls")


def screener_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful poll flattened into one row per listed quote."""
    return quotes(valid_polls(polls(spark, data_dir)))


def gainer_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes of ``day_gainers`` polls that carry a symbol, with the UTC day of the poll."""
    p = polls(spark, data_dir).where(F.col("list") == GAINERS)
    return quotes(valid_polls(p)).where(F.col("symbol").isNotNull()).withColumn("day", utc_day_of_ts("fetched_at"))


def screener_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed polls per list, UTC hour and reason (``status_<code>`` or ``not_json``)."""
    failed = poll_reject_reason(polls(spark, data_dir)).where(F.col("reason").isNotNull())
    return failed.groupBy("list", utc_hour_of_ts("fetched_at").alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("n_polls")
    )


def unchanged_snapshot_drop(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Drop snapshots equal (as parsed JSON) to the previous valid snapshot of their list.

    Bodies are compared by a digest of their content, so key order and number
    spelling do not matter, and only digests are sorted by time. Each kept poll reports ``n_repeats``, the
    dropped polls that follow it. The kept snapshots are written as the
    deduplicated ``market_screen`` collection.
    """
    root = store_root or work_dir(spark, "store")
    valid = valid_polls(polls(spark, data_dir))
    v = valid.select("poll_id", "list", "fetched_at", content_digest(F.col("doc")).alias("canon"))
    day = utc_day_of_ts("fetched_at")
    with_prev = with_previous(v, ["list"], ["fetched_at", "poll_id"], day, ["canon"])
    flagged = with_prev.withColumn(
        "kept", F.col("prev_canon").isNull() | (F.col("canon") != F.col("prev_canon"))
    )
    numbered = with_running_count(flagged, ["list"], ["fetched_at", "poll_id"], day, F.col("kept"), "run")
    repeats = numbered.where(~F.col("kept")).groupBy("list", "run").agg(F.count(F.lit(1)).alias("n_repeats"))
    kept = numbered.where("kept").join(repeats, ["list", "run"], "left")
    out = kept.select("poll_id", "list", "fetched_at", F.coalesce("n_repeats", F.lit(0)).alias("n_repeats"))
    out = out.join(valid.select("poll_id", "body"), "poll_id")
    out.write.mode("overwrite").parquet(f"{root}/market_screen_dedup")
    return spark.read.parquet(f"{root}/market_screen_dedup").select("poll_id", "list", "fetched_at", "n_repeats")


def gainer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each symbol is on the day_gainers list, first and last seen, best change."""
    q = gainer_quotes(spark, data_dir)
    return q.groupBy("symbol").agg(
        F.countDistinct("poll_id").alias("n_polls"),
        F.countDistinct("day").alias("n_days"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.max("change_pct").alias("best_change"),
    )


def top_gainers_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the highest peak change per UTC day on day_gainers."""
    q = gainer_quotes(spark, data_dir).where(F.col("change_pct").isNotNull())
    per = q.groupBy("day", "symbol").agg(
        F.max("change_pct").alias("peak"), F.countDistinct("poll_id").alias("n_polls")
    )
    top = top_k_per_group(per, ["day"], [F.col("peak").desc(), F.col("symbol").asc()], k, F.col("symbol"))
    return top.select("day", F.col("rank").cast("int").alias("rank"), "symbol", "peak", "n_polls")


def gainer_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive UTC days on which a symbol was on the day_gainers list.

    Days are first reduced to distinct (symbol, day) pairs; consecutive days share
    ``day - row_number``, the usual gaps-and-islands key.
    """
    days = gainer_quotes(spark, data_dir).select("symbol", "day").distinct()
    w = Window.partitionBy("symbol").orderBy("day")
    keyed = days.withColumn("grp", F.date_sub("day", F.row_number().over(w)))
    runs = keyed.groupBy("symbol", "grp").agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"))
    return runs.select(
        "symbol", "start_day", "end_day", (F.datediff("end_day", "start_day") + 1).cast("int").alias("n_days")
    )


def poll_gap_report(spark: SparkSession, data_dir: str, threshold: float = 3600.0) -> DataFrame:
    """Neighbouring polls of a list (any status) more than ``threshold`` seconds apart."""
    p = polls(spark, data_dir).select("poll_id", "list", "fetched_at")
    prev = with_previous(p, ["list"], ["fetched_at", "poll_id"], utc_day_of_ts("fetched_at"), ["poll_id", "fetched_at"])
    gap = (F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")) / F.lit(1_000_000.0)
    return prev.where(F.col("prev_poll_id").isNotNull()).select(
        "list",
        F.col("prev_poll_id"),
        F.col("poll_id").alias("next_poll_id"),
        F.col("prev_fetched_at").alias("gap_start"),
        F.col("fetched_at").alias("gap_end"),
        gap.alias("gap_seconds"),
    ).where(F.col("gap_seconds") > F.lit(float(threshold)))


def new_gainers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol on the UTC day it first appears on day_gainers, with that first poll's change."""
    q = gainer_quotes(spark, data_dir)
    first = q.groupBy("symbol").agg(F.min(F.struct("fetched_at", "poll_id", "change_pct")).alias("f"))
    return first.select(
        utc_day_of_ts("f.fetched_at").alias("day"),
        "symbol",
        F.col("f.fetched_at").alias("first_seen"),
        F.col("f.change_pct").alias("first_change"),
    )


def latest_snapshot_per_list(
    spark: SparkSession, data_dir: str, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The latest valid snapshot of each list at or before ``as_of``."""
    v = valid_polls(polls(spark, data_dir).where(F.col("fetched_at") <= timestamp_literal(as_of)))
    v = v.select("list", "poll_id", "fetched_at", quote_count().alias("n_quotes"), first_quote_symbol().alias("top"))
    latest = v.groupBy("list").agg(F.max(F.struct("fetched_at", "poll_id", "n_quotes", "top")).alias("w"))
    return latest.select(
        "list",
        F.col("w.poll_id").alias("poll_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.n_quotes").alias("n_quotes"),
        F.col("w.top").alias("top_symbol"),
    )


def symbol_price_range_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily low, high, open and close screener price per symbol, over every list."""
    q = screener_quotes(spark, data_dir).where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
    q = q.withColumn("day", utc_day_of_ts("fetched_at"))
    first = F.min(F.struct("fetched_at", "poll_id", "position", "price"))
    last = F.max(F.struct("fetched_at", "poll_id", "position", "price"))
    return q.groupBy("symbol", "day").agg(
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        first.getField("price").alias("open_price"),
        last.getField("price").alias("close_price"),
        F.count(F.lit(1)).alias("n_quotes"),
    )


def gainer_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's gainers joined with that day's news sentiment for the same symbol."""
    gainers = gainer_quotes(spark, data_dir).groupBy("day", "symbol").agg(F.max("change_pct").alias("peak_change"))
    news = daily_symbol_sentiment(spark, data_dir).select("symbol", "day", "n_articles", "net")
    joined = gainers.join(news, ["symbol", "day"], "left")
    return joined.select(
        "day", "symbol", "peak_change", F.coalesce("n_articles", F.lit(0)).alias("n_articles"), "net"
    )


def sentiment_price_correlation(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Pearson correlation of daily news sentiment and daily price move, per symbol."""
    sentiment = daily_symbol_sentiment(spark, data_dir).select("symbol", "day", "net")
    prices = symbol_price_range_daily(spark, data_dir).select(
        "symbol",
        "day",
        F.when(F.col("open_price") != 0, (F.col("close_price") - F.col("open_price")) / F.col("open_price")).alias(
            "move"
        ),
    )
    pairs = sentiment.join(prices, ["symbol", "day"]).where(F.col("net").isNotNull() & F.col("move").isNotNull())
    out = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.stddev_pop("net").alias("sd_net"),
        F.stddev_pop("move").alias("sd_move"),
        F.covar_pop("net", "move").alias("cov"),
    )
    corr = F.when(
        (F.col("sd_net") > 0) & (F.col("sd_move") > 0), F.col("cov") / (F.col("sd_net") * F.col("sd_move"))
    )
    return out.where(F.col("n_days") >= min_days).select("symbol", "n_days", corr.alias("correlation"))

