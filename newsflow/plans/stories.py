"""Story-level views of the news collection: near-duplicate headlines and story clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators.components import connected_components
from newsflow.operators.similarity import shingles, similar_pairs
from newsflow.plans.common import deduped_news, news

# Normalised headlines shorter than this are too generic to link stories.
MIN_HEADLINE_LINK = 20


def near_duplicate_headlines(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of deduplicated articles whose headline 3-word shingles have Jaccard >= threshold."""
    df = deduped_news(spark, data_dir, ["headline"]).select("_id", shingles(F.col("headline"), 3).alias("sh"))
    return similar_pairs(df, "_id", "sh", threshold)


def normalised_headline(col: str = "headline") -> F.Column:
    """Lower-cased, runs of space, tab, carriage return and newline collapsed to one
    space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(F.col(col)), "[ \t\r\n]+", " "))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stories: documents linked transitively by a shared article id, link or headline.

    Returns every document with its story (the smallest ``_id`` in it) and the
    story's size.
    """
    docs = news(spark, data_dir).select("_id", "id", "url", "headline")
    head = normalised_headline()
    edges = (
        docs.select(
            F.col("_id").alias("node"),
            F.array(
                F.when(F.col("id").isNotNull(), F.concat(F.lit("i:"), F.col("id").cast("string"))),
                F.when(F.col("url").isNotNull() & (F.col("url") != ""), F.concat(F.lit("u:"), F.col("url"))),
                F.when(F.char_length(head) >= MIN_HEADLINE_LINK, F.concat(F.lit("h:"), head)),
            ).alias("keys"),
        )
        .select("node", F.explode("keys").alias("key"))
        .where(F.col("key").isNotNull())
    )
    labels = connected_components(edges, docs.select(F.col("_id").alias("node")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("story_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("_id"), F.col("component").alias("story"), "story_size"
    )
