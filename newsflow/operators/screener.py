"""Operators over stock-screener polls: validity, rejects and flattened quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.json import (
    array_field,
    int_field,
    is_object_text,
    number_field,
    parse_strict,
    string_field,
    variant_kind,
)

OK_STATUS = 200


def with_body_object(df: DataFrame, body_col: str = "body", out: str = "doc") -> DataFrame:
    """Add ``out``: the body as VARIANT when it is exactly one JSON object, else null."""
    parsed = parse_strict(body_col)
    return df.withColumn(out, F.when(parsed.isNotNull() & is_object_text(body_col), parsed))


def valid_polls(df: DataFrame) -> DataFrame:
    """Polls with status 200 whose body is exactly one JSON object, plus ``doc``."""
    return with_body_object(df.where(F.col("status") == OK_STATUS)).where(F.col("doc").isNotNull())


def poll_reject_reason(df: DataFrame, code_style: str = "status_code") -> DataFrame:
    """Add ``reason`` for failed polls (null for good ones).

    ``status_<code>`` (or ``bad_status`` with ``code_style="plain"``) when the status
    is not 200; ``not_json`` when the body is null or not exactly one JSON object.
    """
    with_doc = with_body_object(df)
    bad_status = (
        F.concat(F.lit("status_"), F.col("status").cast("string")) if code_style == "status_code" else F.lit("bad_status")
    )
    reason = F.when(F.col("status").isNull() | (F.col("status") != OK_STATUS), bad_status).when(
        F.col("doc").isNull(), F.lit("not_json")
    )
    return with_doc.withColumn("reason", reason)


def quote_count(doc: str = "doc") -> F.Column:
    """Number of elements of the body's ``quotes`` array; null when absent or not an array."""
    return F.size(array_field(F.col(doc), "quotes")).cast("int")


def first_quote_symbol(doc: str = "doc") -> F.Column:
    """Symbol string of the first element of ``quotes``, else null."""
    first = F.try_element_at(array_field(F.col(doc), "quotes"), F.lit(1))
    return string_field(first, "symbol")


def quotes(valid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per object element of each valid poll's ``quotes`` array.

    ``position`` is the element's 1-based index in the array. Numbers are typed
    strictly: prices are doubles when JSON numbers, volume and market cap bigints
    when JSON integers, anything else null.
    """
    keep = keep if keep is not None else ["poll_id", "list", "fetched_at"]
    elems = valid.select(*keep, F.posexplode(array_field(F.col("doc"), "quotes")).alias("pos", "q"))
    elems = elems.where(variant_kind(F.col("q")) == "object")
    q = F.col("q")
    return elems.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("position"),
        string_field(q, "symbol").alias("symbol"),
        number_field(q, "regularMarketPrice").alias("price"),
        number_field(q, "regularMarketChangePercent").alias("change_pct"),
        int_field(q, "regularMarketVolume").alias("volume"),
        int_field(q, "marketCap").alias("market_cap"),
    )
