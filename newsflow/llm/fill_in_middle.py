"""Rearrange documents so that a left-to-right model learns to fill in the middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the end
behind markers. Cuts are chosen in units a reader would choose, lines or characters, but the
work is done on the UTF-8 bytes. The two numberings differ only behind characters of several
bytes, so just those are indexed, by place and by the bytes they have beyond one; a cut is
converted by a binary search in that index, and in plain ASCII text by nothing at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.session import ship_package
from newsflow.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class WideCharacters(NamedTuple):
    """Where a UTF-8 text departs from one byte per character."""

    places: np.ndarray  # byte at which each character of several bytes starts
    excess: np.ndarray  # bytes beyond one per character, summed over the first 0, 1, 2... of them

    @classmethod
    def of(cls, raw: np.ndarray) -> WideCharacters:
        places = np.flatnonzero(raw >= 0xC0)
        lead = raw[places]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        return cls(places, np.concatenate([[0], np.cumsum(extra)]))

    def characters(self, cut: int) -> int:
        """Characters before a cut that is given in bytes."""
        return int(cut - self.excess[np.searchsorted(self.places, cut)])

    def bytes(self, cut: int) -> int:
        """Bytes before a cut that is given in characters."""
        return int(cut + self.excess[np.searchsorted(self.places - self.excess[:-1], cut)])


def _check_markers(markers: tuple[str, str, str]) -> None:
    """Markers must not overlap each other, or one could arise where text meets a marker."""
    ends = {m[i:] for m in markers for i in range(1, len(m))}
    if any(m[:i] in ends for m in markers for i in range(1, len(m))) or len(set(markers)) < 3 or not all(markers):
        raise ValueError(f"markers must be three different texts of which none ends as another begins: {markers}")


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    share: int = 100,
    suffix_first: int = 50,
    seed: str = "7",
    markers: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE),
) -> DataFrame:
    """Every document in one of three forms: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``psm`` is prefix, suffix, middle, each behind its marker; ``spm`` is suffix, prefix, middle, for
    ``suffix_first`` percent of the documents; ``plain`` is the text as it was, for empty texts, texts
    that hold a marker, and all but ``share`` percent of the documents. ``n`` counts the units
    (``line`` or ``character``), between any two of which a cut may fall. The draws depend on ``seed``
    and ``doc_id`` alone.

    Null text is empty. Invalid UTF-8 is replaced by U+FFFD. Repeated rows give equal rows, and rows
    without a ``doc_id`` share one draw.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit {unit!r}: line or character")
    _check_markers(markers)
    ship_package(docs.sparkSession)
    first, second, third = (m.encode() for m in markers)

    def rearranged(draws: str, text: bytes) -> tuple[int, str, int | None, int | None, bytes]:
        raw = np.frombuffer(text, np.uint8)
        wide = WideCharacters.of(raw)
        if unit == "line":
            ends = np.flatnonzero(raw == 10) + 1
            if len(raw) and raw[-1] != 10:
                ends = np.append(ends, len(raw))
            n = len(ends)
        else:
            n = wide.characters(len(raw))
        one, two, keep, order = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
        if not text or keep % 100 >= share or first in text or second in text or third in text:
            return n, "plain", None, None, text
        low, high = sorted((one % (n + 1), two % (n + 1)))
        if unit == "line":
            low, high = (int(ends[k - 1]) if k else 0 for k in (low, high))
        else:
            low, high = wide.bytes(low), wide.bytes(high)
        before = wide.characters(low)
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        if order % 100 < suffix_first:
            form, output = "spm", second + suffix + first + prefix + third + middle
        else:
            form, output = "psm", first + prefix + second + suffix + third + middle
        return n, form, before, wide.characters(high) - before, output

    def rearrange(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [rearranged(draws, text) for draws, text in zip(batch["draws"], batch["text"])]
            out = pd.DataFrame(made, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"}).assign(key=batch["key"])

    # Ids travel as text, so that a null among them does not turn whole numbers into fractions.
    key = F.col("doc_id").cast("string")
    rows = docs.select(
        key.alias("key"),
        F.sha2(F.concat_ws(":", F.lit(seed), key), 256).alias("draws"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).cast("binary").alias("text"),
    )
    made = rows.mapInPandas(rearrange, "key string, n long, form string, prefix_chars long, middle_chars long, output binary")
    doc_id = F.col("key").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return made.select(doc_id, "n", "form", "prefix_chars", "middle_chars", F.col("output").cast("string").alias("output"))


def original_text(form: Column, output: Column, markers: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its form and output alone."""
    first, second, third = markers
    part = lambda text, marker, i: F.split_part(text, F.lit(marker), F.lit(i))
    # Behind the leading marker: one part, a marker, another part, the middle's marker, the middle.
    psm, spm = part(output, second, 2), part(output, first, 2)
    return (
        F.when(form == "psm", F.concat(part(part(output, second, 1), first, 2), part(psm, third, 2), part(psm, third, 1)))
        .when(form == "spm", F.concat(part(spm, third, 1), part(spm, third, 2), part(part(output, first, 1), second, 2)))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` with its middles moved to the end, by lines; digests stand for the texts."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
