"""Inputs shared by the jobs: the lexicon model and the deduplicated news collection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsflow.operators.news import dated_with_symbol, first_copy_per_article
from newsflow.operators.sentiment import DEFAULT_MODEL, LexiconModel, score_news, with_headline_summary
from newsflow.sources.tables import read_table

log = logging.getLogger("newsflow")

DEFAULT_AS_OF = "2024-02-01T00:00:00Z"
WATCHED_SYMBOLS = ("AAPL", "TSLA", "MSFT", "AMZN", "GOOG", "META", "NVDA")


def news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_docs")


def lexicon_model(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> LexiconModel:
    return LexiconModel.from_table(read_table(spark, data_dir, "sentiment_lexicon"), model)


def deduped_news(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The news collection with one row per article id (earliest stored copy)."""
    df = news(spark, data_dir)
    if columns is not None:
        needed = list(dict.fromkeys(["_id", "id", "ingested_at", *columns]))
        df = df.select(*needed)
    return first_copy_per_article(df)


def scored_deduped_news(
    spark: SparkSession,
    data_dir: str,
    columns: list[str],
    model: str = DEFAULT_MODEL,
    dated_symbols: bool = True,
) -> DataFrame:
    """Deduplicated news, optionally restricted to dated rows with a symbol, scored.

    Scoring is per row, so every stored copy is scored where it is read and the
    deduplication then moves only the narrow result (label, score, keys) through
    the shuffle instead of the article text. The winner per article is the same
    as when deduplicating first.
    """
    lex = lexicon_model(spark, data_dir, model)
    wanted = list(dict.fromkeys([*columns, "datetime", "related"]))
    base = news(spark, data_dir).select(*dict.fromkeys(["_id", "id", "ingested_at", *wanted, "headline", "summary"]))
    scored = score_news(with_headline_summary(base), lex)
    narrow = scored.select(*dict.fromkeys(["_id", "id", "ingested_at", *wanted, "sentiment", "score"]))
    df = first_copy_per_article(narrow)
    if dated_symbols:
        df = dated_with_symbol(df)
    return df


def write_counted(df: DataFrame, write, name: str) -> int:
    """Run ``write(df_observed)`` and return the number of rows it wrote.

    The count is taken with ``observe`` during the write itself, so the input is
    not computed twice. ``write`` returns False if it wrote nothing.
    """
    obs = Observation(name)
    skipped = write(df.observe(obs, F.count(F.lit(1)).alias("rows"))) is False
    rows = 0 if skipped else int(obs.get["rows"])
    log.info("%s: wrote %d rows", name, rows)
    return rows
