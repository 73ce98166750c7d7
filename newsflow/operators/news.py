"""DataFrame operators over stored news documents."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import concat_text, symbol_of
from newsflow.functions.time import RECENT_WINDOW_SECONDS, epoch_cutoff

# Columns of a stored news document, in storage order.
NEWS_COLUMNS = (
    "_id", "id", "category", "datetime", "headline", "summary", "related",
    "source", "url", "image", "extra", "ingested_at",
)

# Article fields the feed returns; the rest of a document is bookkeeping.
ARTICLE_FIELDS = ("category", "datetime", "headline", "id", "image", "related", "source", "summary", "url")


def recent_filter(
    df: DataFrame,
    as_of: str | _dt.datetime,
    seconds: int | None = RECENT_WINDOW_SECONDS,
    time_col: str = "datetime",
) -> DataFrame:
    """Keep rows published at or after ``as_of - seconds``; no upper bound.

    The cutoff is a literal, so the predicate reaches the Parquet scan. Null times
    drop out. ``seconds=None`` keeps everything.
    """
    if seconds is None:
        return df
    return df.where(F.col(time_col) >= F.lit(epoch_cutoff(as_of, seconds)))


def date_range_filter(df: DataFrame, date_from: _dt.date, date_to: _dt.date, time_col: str = "datetime") -> DataFrame:
    """Keep rows published on the UTC dates ``date_from`` through ``date_to``."""
    start = int(_dt.datetime.combine(date_from, _dt.time(), _dt.timezone.utc).timestamp())
    end = int(_dt.datetime.combine(date_to + _dt.timedelta(days=1), _dt.time(), _dt.timezone.utc).timestamp())
    return df.where((F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end)))


def project_news(df: DataFrame) -> DataFrame:
    """The scoring input: ``headline_summary, related, datetime``, in that order."""
    return df.select(concat_text("headline", "summary").alias("headline_summary"), "related", "datetime")


def with_symbol(df: DataFrame, out: str = "symbol") -> DataFrame:
    """Add the normalised ticker (``related`` trimmed, upper-cased; null when empty)."""
    return df.withColumn(out, symbol_of("related"))


def dated_with_symbol(df: DataFrame) -> DataFrame:
    """Rows with a positive publication time and a non-empty symbol, plus ``symbol``."""
    return with_symbol(df.where(F.col("datetime") > 0)).where(F.col("symbol").isNotNull())


def first_copy_per_article(df: DataFrame, keep_columns: list[str] | None = None) -> DataFrame:
    """One row per article id: the earliest stored copy, ties to the smaller ``_id``.

    Rows with a null id are all kept. Adds ``n_copies``, the number of stored rows
    with that id (1 for a null id).

    The winner is picked with ``min`` over a struct that leads with
    ``(ingested_at, _id)``: an aggregate, so each task combines its own copies
    before the shuffle, and an article stored millions of times costs one row per
    task instead of one giant window partition.
    """
    cols = list(keep_columns or df.columns)
    rest = [c for c in cols if c not in ("ingested_at", "_id", "id")]
    packed = F.struct(*[F.col(c) for c in ["ingested_at", "_id", *rest]])
    keyed = (
        df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(packed).alias("w"), F.count(F.lit(1)).alias("n_copies"))
        .select(*[F.col("w." + c).alias(c) if c != "id" else F.col("id") for c in cols], "n_copies")
    )
    loose = df.where(F.col("id").isNull()).select(*cols, F.lit(1).cast("long").alias("n_copies"))
    return keyed.unionByName(loose)


def latest_copy_per_article(df: DataFrame, keep_columns: list[str] | None = None) -> DataFrame:
    """One row per non-null article id: the latest stored copy, ties to the greater ``_id``.

    Adds ``n_copies``. Same aggregate-based pick as ``first_copy_per_article``.
    """
    cols = list(keep_columns or df.columns)
    rest = [c for c in cols if c not in ("ingested_at", "_id", "id")]
    packed = F.struct(*[F.col(c) for c in ["ingested_at", "_id", *rest]])
    return (
        df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(packed).alias("w"), F.count(F.lit(1)).alias("n_copies"))
        .select(*[F.col("w." + c).alias(c) if c != "id" else F.col("id") for c in cols], "n_copies")
    )
