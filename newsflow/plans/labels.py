"""Human sentiment labels: model evaluation, annotator agreement, a trained classifier
and stratified review samples."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.text import trim_ws
from newsflow.operators.news import dated_with_symbol, recent_filter
from newsflow.operators.ranking import top_k_per_group
from newsflow.operators.sentiment import DEFAULT_MODEL, LABELS, score_news, with_headline_summary
from newsflow.plans.common import DEFAULT_AS_OF, deduped_news, lexicon_model
from newsflow.session import work_dir
from newsflow.sources.tables import read_table

log = logging.getLogger("newsflow")


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human labels: exact repeats once, trimmed and lower-cased, known labels only."""
    raw = read_table(spark, data_dir, "article_labels").distinct()
    norm = F.lower(trim_ws("label"))
    return raw.withColumn("label", norm).where(F.col("label").isin(list(LABELS)))


def majority_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article, the most frequent human label; ties go to negative, neutral, positive order."""
    labels = clean_labels(spark, data_dir)
    counts = labels.groupBy("article_id", "label").agg(F.count(F.lit(1)).alias("n"))
    rank = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("label"))
    best = counts.groupBy("article_id").agg(F.max(F.struct(F.col("n"), (-rank).alias("r"), F.col("label"))).alias("b"))
    return best.select("article_id", F.col("b.label").alias("human_label"))


def _labelled_articles(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    lex = lexicon_model(spark, data_dir, model)
    docs = deduped_news(spark, data_dir, ["headline", "summary"]).where(F.col("id").isNotNull())
    joined = majority_labels(spark, data_dir).join(docs, F.col("article_id") == F.col("id"))
    return score_news(with_headline_summary(joined), lex, label_col="model_label")


def sentiment_model_eval(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Confusion counts of majority human label by model label."""
    scored = _labelled_articles(spark, data_dir, model)
    return scored.groupBy("human_label", "model_label").agg(F.count(F.lit(1)).alias("n_articles"))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each annotator agrees with the other annotators of the same articles.

    Pairs are counted, not built: an annotator on an article with ``c`` annotators,
    ``c_l`` of them choosing the same label, is in ``c - 1`` pairs and agrees in
    ``c_l - 1`` of them.
    """
    labels = clean_labels(spark, data_dir)
    last = labels.groupBy("annotator", "article_id").agg(F.max(F.struct("labeled_at", "label")).alias("w")).select(
        "annotator", "article_id", F.col("w.label").alias("label")
    )
    per_article = last.groupBy("article_id").agg(F.count(F.lit(1)).alias("c"))
    per_label = last.groupBy("article_id", "label").agg(F.count(F.lit(1)).alias("cl"))
    joined = last.join(per_article, "article_id").join(per_label, ["article_id", "label"])
    out = joined.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.sum(F.col("c") - 1).cast("long").alias("n_pairs"),
        F.sum(F.col("cl") - 1).cast("long").alias("n_agree"),
    )
    return out.where(F.col("n_pairs") > 0).select(
        "annotator", "n_articles", "n_pairs", (F.col("n_agree") / F.col("n_pairs")).alias("agreement")
    )


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, holdout_mod: int = 5
) -> DataFrame:
    """Train a multinomial logistic regression on human-labelled articles and predict
    the held-out ones (``id % holdout_mod == 0``).

    Features are both lexicon models' per-label logits, so the classifier learns how
    far to trust each lexicon. The fitted pipeline is saved under ``model_dir`` for
    scoring jobs, and held-out accuracy is logged.
    """
    a = lexicon_model(spark, data_dir, "lex-a")
    b = lexicon_model(spark, data_dir, "lex-b")
    docs = deduped_news(spark, data_dir, ["headline", "summary"]).where(F.col("id").isNotNull())
    ex = with_headline_summary(majority_labels(spark, data_dir).join(docs, F.col("article_id") == F.col("id")))
    ex = ex.withColumn("la", a.logits(F.col("headline_summary"))).withColumn("lb", b.logits(F.col("headline_summary")))
    feats = [F.col("la")[i].alias(f"a{i}") for i in range(3)] + [F.col("lb")[i].alias(f"b{i}") for i in range(3)]
    label_idx = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("human_label")) - 1
    ex = ex.select("id", "human_label", label_idx.cast("double").alias("y"), *feats)
    train = ex.where(F.pmod("id", F.lit(holdout_mod)) != 0)
    test = ex.where(F.pmod("id", F.lit(holdout_mod)) == 0)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"a{i}" for i in range(3)] + [f"b{i}" for i in range(3)], outputCol="x"),
            LogisticRegression(featuresCol="x", labelCol="y", family="multinomial", regParam=0.01, maxIter=200),
        ]
    )
    fitted = pipe.fit(train)
    fitted.write().overwrite().save(model_dir or work_dir(spark, "models") + "/sentiment_lr")
    pred = fitted.transform(test).select(
        "id",
        "human_label",
        F.element_at(F.array(*[F.lit(x) for x in LABELS]), (F.col("prediction") + 1).cast("int")).alias("predicted"),
    )
    acc = pred.agg(F.avg((F.col("predicted") == F.col("human_label")).cast("double"))).collect()[0][0]
    log.info("held-out accuracy: %s", acc)
    return pred


def review_sample(
    spark: SparkSession,
    data_dir: str,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    per_stratum: int = 5,
    seed: int = 17,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """A uniform random sample of recent scored articles, ``per_stratum`` per (symbol, sentiment).

    Each row gets a seeded hash as its random key and every stratum keeps its
    smallest keys, so each stratum yields exactly ``min(per_stratum, size)`` rows.
    """
    lex = lexicon_model(spark, data_dir, model)
    df = dated_with_symbol(recent_filter(deduped_news(spark, data_dir, ["datetime", "related", "headline", "summary"]), as_of))
    scored = score_news(with_headline_summary(df), lex).withColumn("rk", F.xxhash64(F.lit(seed), F.col("_id")))
    picked = top_k_per_group(scored, ["symbol", "sentiment"], [F.col("rk"), F.col("_id")], per_stratum, F.col("_id"))
    return picked.select("symbol", "sentiment", "_id")
