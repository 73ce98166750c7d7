"""Audits of recorded news-feed requests: statuses, retries, overlaps and cross-listing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.operators.feeds import article_related, explode_articles, ok_responses, with_article_array
from newsflow.functions.json import variant_kind
from newsflow.functions.time import utc_day_of_ts
from newsflow.plans.common import WATCHED_SYMBOLS
from newsflow.sources.tables import read_table


def fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_fetches")


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested symbol and day: requests, successes, failures, articles, empty answers."""
    r = with_article_array(fetches(spark, data_dir))
    ok = F.col("articles").isNotNull()
    n_obj = F.size(F.filter("articles", lambda e: variant_kind(e) == "object"))
    per_request = r.select(
        "fetch_id", "symbol", "date_to", "requested_at", ok.alias("ok"),
        F.when(ok, n_obj).otherwise(0).alias("n_obj"),
        (ok & (F.size("articles") == 0)).alias("empty"),
    )
    summary = per_request.groupBy("symbol", "date_to").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("ok"), 1)).alias("n_ok"),
        F.sum("n_obj").cast("long").alias("n_articles"),
        F.count(F.when(F.col("empty"), 1)).alias("n_empty"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
    )
    ids = explode_articles(r.where(ok), ["symbol", "date_to"]).groupBy("symbol", "date_to").agg(
        F.countDistinct("article_id").alias("distinct_articles")
    )
    out = summary.join(ids, ["symbol", "date_to"], "left")
    return out.select(
        "symbol", "date_to", "n_requests", "n_ok", (F.col("n_requests") - F.col("n_ok")).alias("n_failed"),
        "n_articles", "n_empty", F.coalesce("distinct_articles", F.lit(0)).alias("distinct_articles"),
        "first_request", "last_request",
    )


def _id_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    arts = explode_articles(ok_responses(fetches(spark, data_dir)), ["fetch_id", "symbol", "date_to"])
    return arts.where(F.col("article_id").isNotNull()).withColumn("related", article_related())


def cross_symbol_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles the feed returned under two or more requested symbols."""
    e = _id_elements(spark, data_dir)
    out = e.groupBy(F.col("article_id").alias("id")).agg(
        F.sort_array(F.collect_set("symbol")).alias("symbols"),
        F.countDistinct("fetch_id").alias("n_responses"),
        F.sort_array(F.collect_set("related")).alias("related"),
    )
    return out.where(F.size("symbols") >= 2)


def refetch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """(symbol, article) pairs returned again by requests for different days."""
    e = _id_elements(spark, data_dir)
    out = e.groupBy("symbol", F.col("article_id").alias("id")).agg(
        F.countDistinct("date_to").alias("n_windows"),
        F.countDistinct("fetch_id").alias("n_responses"),
        F.min("date_to").alias("first_date_to"),
        F.max("date_to").alias("last_date_to"),
    )
    return out.where(F.col("n_windows") >= 2)


def missing_news_ranges(
    spark: SparkSession,
    data_dir: str,
    symbols: tuple[str, ...] = WATCHED_SYMBOLS,
    first_day: _dt.date = _dt.date(2024, 1, 1),
    last_day: _dt.date = _dt.date(2024, 1, 31),
) -> DataFrame:
    """Days without a complete answer per watched symbol, as ranges ``date_from, date_to`` to request again.

    An answer completes the days of its range that had ended (in UTC) when it was requested; an
    earlier one may lack a day's last articles. An empty answer counts.
    """
    first, last = F.lit(first_day), F.lit(last_day)
    answers = ok_responses(fetches(spark, data_dir).where(F.col("symbol").isin(*symbols)))
    start = F.greatest(F.col("date_from").cast("date"), first)
    end = F.least(F.col("date_to").cast("date"), last, F.date_sub(utc_day_of_ts("requested_at"), 1))
    spans = answers.select("symbol", start.alias("start"), end.alias("end")).where("start <= end").distinct()
    covered = spans.select("symbol", F.explode(F.sequence("start", "end")).alias("day")).distinct()
    wanted = spark.range(1).select(F.explode(F.array(*map(F.lit, symbols))).alias("symbol"), F.sequence(first, last).alias("days"))
    missing = wanted.select("symbol", F.explode("days").alias("day")).distinct().join(covered, ["symbol", "day"], "left_anti")
    # Days in a row keep the same distance to their number.
    nth = F.row_number().over(Window.partitionBy("symbol").orderBy("day"))
    ranges = missing.withColumn("run", F.date_sub("day", nth)).groupBy("symbol", "run")
    return ranges.agg(F.min("day").alias("date_from"), F.max("day").alias("date_to")).drop("run")
