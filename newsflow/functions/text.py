"""Text helpers as Column expressions (JVM-side, inside whole-stage codegen where possible)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that the jobs trim: space, tab, carriage return, newline.
WHITE_SPACE = " \t\r\n"

# Tokens are maximal runs of ASCII letters after lower-casing.
TOKEN_PATTERN = "[a-z]+"

# The sentiment model reads at most this many tokens of a text.
MAX_TOKENS = 512


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def concat_text(headline: Column | str, summary: Column | str) -> Column:
    """Headline and summary joined by one space; nulls are skipped, nothing is trimmed.

    Two nulls give the empty string, and empty strings are kept as they are.
    """
    return F.concat_ws(" ", _c(headline), _c(summary))


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing space, tab, carriage return and newline."""
    return F.trim(_c(col), F.lit(WHITE_SPACE))


def symbol_of(related: Column | str) -> Column:
    """Normalised ticker: trimmed and upper-cased; null when null or empty after trimming."""
    s = F.upper(trim_ws(related))
    return F.when(s != "", s)


def is_blank(col: Column | str) -> Column:
    """True when the value is null or empty after trimming white space."""
    c = _c(col)
    return c.isNull() | (trim_ws(c) == "")


def all_tokens(text: Column | str) -> Column:
    """Every token of the lower-cased text: maximal runs of the letters a-z."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(TOKEN_PATTERN), F.lit(0))


def model_tokens(text: Column | str, limit: int = MAX_TOKENS) -> Column:
    """The tokens the model sees: the first ``limit`` tokens of the text."""
    return F.slice(all_tokens(text), 1, limit)


def token_count(text: Column | str) -> Column:
    """Number of tokens in the text (0 for empty or null text)."""
    return F.coalesce(F.size(all_tokens(text)), F.lit(0)).cast("long")


def code_points(col: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(_c(col))


def has_non_ascii(col: Column | str) -> Column:
    """True when the value holds a character above U+007F."""
    return F.regexp_like(_c(col), F.lit("[^\\x00-\\x7F]"))


def url_domain(url: Column | str) -> Column:
    """Host of a link: the text after the first '://' up to the next '/', ':', '?' or '#'.

    Lower-cased, with one leading ``www.`` removed; null when the link is null or has
    no '://'.
    """
    u = _c(url)
    pos = F.instr(u, "://")
    rest = F.substring(u, pos + 3, 1 << 30)
    host = F.lower(F.regexp_extract(rest, "^([^/:?#]*)", 1))
    host = F.regexp_replace(host, "^www\\.", "")
    return F.when(u.isNotNull() & (pos > 0), host)
