"""Operators over recorded news-feed responses: success checks and article explode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.json import int_field, is_array_text, parse_strict, string_field, variant_kind

OK_STATUS = 200


def with_article_array(df: DataFrame, body_col: str = "body", out: str = "articles") -> DataFrame:
    """Add ``out``: the body as ARRAY<VARIANT> when status is 200 and the body is
    exactly one JSON array; null otherwise."""
    parsed = parse_strict(body_col)
    ok = (F.col("status") == OK_STATUS) & parsed.isNotNull() & is_array_text(body_col)
    return df.withColumn(out, F.when(ok, F.try_variant_get(parsed, "$", "array<variant>")))


def ok_responses(df: DataFrame) -> DataFrame:
    """Successful responses (status 200, body one JSON array), with ``articles``."""
    return with_article_array(df).where(F.col("articles").isNotNull())


def explode_articles(responses: DataFrame, keep: list[str]) -> DataFrame:
    """One row per JSON-object element of ``articles``; an empty array yields none.

    Adds ``article`` (VARIANT) and ``article_id``, the element's ``id`` when it is a
    JSON integer.
    """
    elems = responses.select(*keep, F.explode("articles").alias("article"))
    elems = elems.where(variant_kind(F.col("article")) == "object")
    return elems.withColumn("article_id", int_field(F.col("article"), "id"))


def article_related(article: str = "article") -> F.Column:
    return string_field(F.col(article), "related")
