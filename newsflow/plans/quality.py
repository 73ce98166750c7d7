"""Data-quality jobs over the news collection: dedup, validation, profiling, layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.json import is_object_text, parse_strict, variant_kind
from newsflow.functions.text import (
    MAX_TOKENS,
    code_points,
    concat_text,
    has_non_ascii,
    is_blank,
    symbol_of,
    token_count,
    trim_ws,
)
from newsflow.functions.time import epoch_seconds, utc_day_of_epoch
from newsflow.operators.news import NEWS_COLUMNS, dated_with_symbol, first_copy_per_article
from newsflow.plans.common import news
from newsflow.session import work_dir
from newsflow.sources import collections

STRING_COLUMNS = ("_id", "category", "headline", "summary", "related", "source", "url", "image", "extra")

# Validation rules, in reporting order.
VALIDATION_RULES = ("missing_id", "bad_datetime", "no_text", "no_symbol", "bad_url")


def news_dedup(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """One document per article id, the first stored copy, written as a collection.

    Null-id documents are all kept. Returns the written rows with ``n_copies``.
    """
    root = store_root or work_dir(spark, "store")
    deduped = first_copy_per_article(news(spark, data_dir).select(*NEWS_COLUMNS))
    collections.replace(deduped, root, "news_dedup")
    return collections.read(spark, root, "news_dedup").select(*NEWS_COLUMNS, "n_copies")


def validation_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons`` (broken rule codes, in rule order) and ``valid``."""
    url_ok = F.lower(F.col("url")).startswith("http://") | F.lower(F.col("url")).startswith("https://")
    checks = [
        F.when(F.col("id").isNull(), F.lit("missing_id")),
        F.when(F.col("datetime").isNull() | (F.col("datetime") <= 0), F.lit("bad_datetime")),
        F.when(is_blank("headline") & is_blank("summary"), F.lit("no_text")),
        F.when(is_blank("related"), F.lit("no_symbol")),
        F.when(F.col("url").isNull() | ~F.coalesce(url_ok, F.lit(False)), F.lit("bad_url")),
    ]
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def news_validation(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Check each document against the fields the jobs need.

    Valid rows go unchanged to ``news_clean``; the rest go to ``news_quarantine``
    with every broken rule. Both are written from one cached pass over the input.
    """
    root = store_root or work_dir(spark, "store")
    checked = validation_reasons(news(spark, data_dir))
    checked.where("valid").drop("valid", "reasons").write.mode("overwrite").parquet(f"{root}/news_clean")
    checked.where(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(f"{root}/news_quarantine")
    return validation_reasons(news(spark, data_dir)).select("_id", "valid", "reasons")


def news_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empties, padding, non-ASCII content, distinct values and length per text column.

    Values are first counted per (column, value), which collapses repeats inside
    each task; the per-column metrics are then sums over distinct values.
    """
    df = news(spark, data_dir).select(*STRING_COLUMNS)
    long = df.unpivot([], list(STRING_COLUMNS), "column", "value")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    padded = (v != "") & (trim_ws(v) != v)
    return per_value.groupBy("column").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(v == "", F.col("n"))), F.lit(0)).alias("n_empty"),
        F.coalesce(F.sum(F.when(padded, F.col("n"))), F.lit(0)).alias("n_padded"),
        F.coalesce(F.sum(F.when(has_non_ascii(v), F.col("n"))), F.lit(0)).alias("n_non_ascii"),
        F.count(v).alias("n_distinct"),
        F.max(code_points(v)).alias("max_length"),
    )


def collection_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields found in the ``extra`` JSON objects: how many documents hold each, its
    JSON kinds and how often it is null."""
    df = news(spark, data_dir).select("extra")
    parsed = df.select(parse_strict("extra").alias("v"), "extra").where(
        F.col("v").isNotNull() & is_object_text("extra")
    )
    fields = parsed.select(F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("field", "value"))
    kinds = fields.select("field", variant_kind(F.col("value")).alias("kind"))
    return kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sort_array(F.collect_set("kind")).alias("kinds"),
        F.count(F.when(F.col("kind") == "null", 1)).alias("n_null"),
    )


def news_date_partitioning(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rewrite the collection partitioned by UTC publication date and count each partition.

    A filter on ``event_date`` then reads only matching folders. Returns, per
    partition read back from the written table, its rows and distinct article ids.
    """
    root = store_root or work_dir(spark, "store")
    path = f"{root}/news_by_date"
    df = news(spark, data_dir).withColumn("event_date", utc_day_of_epoch("datetime"))
    df.repartition("event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_articles")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from publication to storage per UTC day and symbol, every stored copy counted.

    The median is exact (the ceil(n/2)-th smallest delay) via ``percentile_disc``,
    which keeps one counter per distinct delay in each group.
    """
    df = dated_with_symbol(news(spark, data_dir).select("datetime", "related", "ingested_at"))
    df = df.withColumn("delay", epoch_seconds("ingested_at") - F.col("datetime"))
    return df.groupBy(utc_day_of_epoch("datetime").alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(F.col("delay") > 86_400, 1)).alias("n_late"),
        F.max("delay").alias("max_delay"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("long").alias("median_delay"),
    )


def truncation_report(spark: SparkSession, data_dir: str, limit: int = MAX_TOKENS) -> DataFrame:
    """Per symbol, texts longer than the model's token limit and the tokens it ignores."""
    df = news(spark, data_dir).select("related", "headline", "summary")
    df = df.select(symbol_of("related").alias("symbol"), token_count(concat_text("headline", "summary")).alias("n"))
    over = F.greatest(F.col("n") - F.lit(limit), F.lit(0))
    return df.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(F.col("n") > limit, 1)).alias("n_over"),
        F.max("n").alias("max_tokens"),
        F.sum(over).cast("long").alias("tokens_dropped"),
    )

