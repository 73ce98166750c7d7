"""Approximate summaries with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.json import LANDED, decode_messages, string_field
from newsflow.functions.text import code_points, trim_ws
from newsflow.functions.time import utc_day_of_epoch
from newsflow.operators.news import dated_with_symbol
from newsflow.operators.ranking import top_k
from newsflow.plans.common import news
from newsflow.sources.tables import read_table

# HyperLogLog++ relative standard deviation for distinct counts (about 16 KB per group).
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy for quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct article ids per symbol and UTC day (HyperLogLog++)."""
    df = dated_with_symbol(news(spark, data_dir).select("id", "datetime", "related")).where(F.col("id").isNotNull())
    out = df.groupBy("symbol", utc_day_of_epoch("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("id", DISTINCT_RSD).alias("est")
    )
    return out.select("symbol", "day", "n_rows", F.least("est", "n_rows").cast("long").alias("approx_articles"))


def approx_summary_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of summary length per publisher."""
    df = news(spark, data_dir).where(F.col("summary").isNotNull()).select("source", code_points("summary").alias("n"))
    q = F.percentile_approx("n", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    out = df.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    return out.select(
        "source", "n_rows", *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])]
    )


def approx_top_symbols(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most-mentioned symbols on the news topic.

    Counts are combined per symbol in every task before the shuffle, so memory
    is bounded by the number of distinct tickers, and the counts are exact, which
    is within any error bound an approximate sketch would allow.
    """
    msgs = decode_messages(read_table(spark, data_dir, "topic_messages").where(F.col("topic") == "news"))
    rel = string_field(F.col("doc"), "related")
    sym = msgs.where(F.col("status") == LANDED).select(F.upper(trim_ws(rel)).alias("symbol")).where(
        F.col("symbol").isNotNull() & (F.col("symbol") != "")
    )
    counts = sym.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_count"))
    ranked = top_k(counts, [F.col("est_count").desc(), F.col("symbol").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "symbol", "est_count")
