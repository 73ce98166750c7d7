"""Strict JSON decoding and encoding as Column expressions.

Spark's ``try_parse_json`` ignores trailing text (``{"a":1} x`` parses as ``{"a":1}``).
Python's ``json.loads`` rejects it, and so do the jobs. To reject trailing text on
the executors without a Python UDF, the text is wrapped as ``[<text>,<hash>]``: the
wrapper parses, and its second element equals the text's hash, only when the text
is exactly one JSON value with nothing but white space around it.

Duplicate keys need ``spark.sql.variant.allowDuplicateKeys=true`` (see
``newsflow.session.prepare``); the last one wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import WHITE_SPACE

# Reasons a message or response is not landed, in the order they are checked.
NULL_VALUE = "null_value"
INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
NOT_AN_OBJECT = "not_an_object"
LANDED = "landed"

# JSON kinds reported for values, as named by the JSON standard.
JSON_KINDS = ("array", "boolean", "null", "number", "object", "string")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_strict(text: Column | str) -> Column:
    """VARIANT of the text when it is exactly one JSON value, else null."""
    t = _c(text)
    h = F.xxhash64(t)
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), h.cast("string"), F.lit("]")))
    ok = F.try_variant_get(wrapped, "$[1]", "bigint") == h
    return F.when(ok, F.variant_get(wrapped, "$[0]", "variant"))


def leading_object(value: Column | str) -> Column:
    """VARIANT of the JSON object that binary ``value`` begins with, whatever follows it; else null.

    The parser stops behind the first value of a text, so it finds the object's end. It would
    replace bad bytes inside the object, though. So they are first turned into a control character, which
    JSON allows nowhere; to tell them from replacement characters that the text holds rightly, those step aside.
    """
    text = _c(value).cast("string")
    replacement, aside, forbidden = (F.lit(c) for c in ("\ufffd", "\ue000", "\x01"))
    checked = F.replace(F.make_valid_utf8(F.replace(text, replacement, aside)), replacement, forbidden)
    whole = F.try_parse_json(checked).isNotNull() & is_object_text(checked)
    return F.when(whole, F.try_parse_json(F.make_valid_utf8(text)))


def first_char(text: Column | str) -> Column:
    """First character after leading JSON white space."""
    return F.substring(F.ltrim(_c(text), F.lit(WHITE_SPACE)), 1, 1)


def is_object_text(text: Column | str) -> Column:
    """For text that parsed: true when the value is an object."""
    return first_char(text) == "{"


def is_array_text(text: Column | str) -> Column:
    """For text that parsed: true when the value is an array."""
    return first_char(text) == "["


def bytes_to_text(value: Column | str) -> Column:
    """Binary value as a string; the bytes are kept, so check ``is_valid_utf8`` first."""
    return _c(value).cast("string")


def message_status(value: Column | str, text: Column, parsed: Column) -> Column:
    """Landing status of a raw message: ``landed`` or the first failing check's reason.

    ``text`` is the value decoded as UTF-8 (null when the bytes are not valid UTF-8)
    and ``parsed`` its strict parse. Checks in order: null value, invalid UTF-8, not
    exactly one JSON value, not an object.
    """
    return (
        F.when(_c(value).isNull(), F.lit(NULL_VALUE))
        .when(text.isNull(), F.lit(INVALID_UTF8))
        .when(parsed.isNull(), F.lit(MALFORMED_JSON))
        .when(~is_object_text(text), F.lit(NOT_AN_OBJECT))
        .otherwise(F.lit(LANDED))
    )


def valid_utf8_text(value: Column | str) -> Column:
    """The bytes as a string when they are valid UTF-8, else null."""
    text = bytes_to_text(value)
    return F.when(F.is_valid_utf8(text), text)


def decode_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status`` and ``doc`` (VARIANT, landed objects only) to raw messages."""
    return (
        df.withColumn("_text", valid_utf8_text(value_col))
        .withColumn("_parsed", parse_strict("_text"))
        .withColumn("status", message_status(value_col, F.col("_text"), F.col("_parsed")))
        .withColumn("doc", F.when(F.col("status") == LANDED, F.col("_parsed")))
        .drop("_text", "_parsed")
    )


def variant_kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: array, boolean, null, number, object or string.

    Null when the value itself is absent (SQL null).
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def field(v: Column, name: str) -> Column:
    """The VARIANT of a top-level field, SQL null when absent."""
    path = "$." + name if name.isidentifier() else "$['" + name.replace("'", "\\'") + "']"
    return F.variant_get(v, path, "variant")


def int_field(v: Column, name: str) -> Column:
    """A field as BIGINT when it is a JSON integer in range, else null.

    ``try_variant_get`` alone would turn ``"5"``, ``5.9`` and ``true`` into numbers.
    """
    f = field(v, name)
    return F.when(F.schema_of_variant(f) == "BIGINT", F.try_variant_get(f, "$", "bigint"))


def number_field(v: Column, name: str) -> Column:
    """A field as DOUBLE when it is a JSON number, else null."""
    f = field(v, name)
    s = F.schema_of_variant(f)
    is_num = (s == "BIGINT") | (s == "DOUBLE") | (s == "FLOAT") | s.startswith("DECIMAL")
    return F.when(is_num, F.try_variant_get(f, "$", "double"))


def string_field(v: Column, name: str) -> Column:
    """A field as STRING when it is a JSON string, else null."""
    f = field(v, name)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def array_field(v: Column, name: str) -> Column:
    """A field as ARRAY<VARIANT> when it is a JSON array, else null."""
    f = field(v, name)
    return F.when(F.schema_of_variant(f).startswith("ARRAY"), F.try_variant_get(f, "$", "array<variant>"))


def content_digest(v: Column) -> Column:
    """SHA-256 of a VARIANT value; equal for equal values, whatever their key order or number spelling."""
    parts = F.regexp_extract_all(F.to_json(v), F.lit(r'"(?:[^"\\]|\\.)*"|-?[0-9][-+.eE0-9]*|[^"0-9-]+'), F.lit(0))
    def number(t: Column) -> Column:
        double = t.try_cast("double")
        # Up to here, a double without fraction is a whole number of type BIGINT.
        whole = F.when((double == F.floor(double)) & (F.abs(double) < 2.0**63), double.cast("long").cast("string"))
        return F.when(t.rlike("^-?[0-9]+$"), F.coalesce(t.try_cast("decimal(38,0)").cast("string"), t)).otherwise(F.coalesce(whole, double.cast("string"), t))

    return F.sha2(F.array_join(F.transform(parts, lambda t: F.when(t.rlike("^[-0-9]"), number(t)).otherwise(t)), ""), 256)


def encode_record(struct_col: Column) -> Column:
    """UTF-8 JSON bytes of a record, null fields written as JSON null."""
    return F.encode(F.to_json(struct_col, {"ignoreNullFields": "false"}), "UTF-8")
