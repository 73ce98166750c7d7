"""Token counts of whole texts, huge ones by overlapping chunks.

A text longer than one chunk is encoded chunk by chunk, each chunk starting before the
last one ends. A place at which both encodings cut the text is a stable boundary: what
follows it doesn't depend on what precedes it. The count changes over from one chunk
to the next at such a place. Where an overlap holds none, it is widened until it does.
Memory per text is so bounded by the chunk, not by the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.packing import default_tokenizer
from newsflow.llm.tokens import PieceEncoder, encoder, piece_starts, token_counts
from newsflow.session import ship_package
from newsflow.sources.tables import read_table

CHUNK_BYTES = 1 << 16
OVERLAP_BYTES = 1 << 9
MODEL_LIMIT = 1024


def _character(raw: np.ndarray, at: int) -> int:
    """The start of the character that byte ``at`` belongs to."""
    while 0 < at < len(raw) and raw[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _pieces(raw: np.ndarray, start: int, end: int, enc: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """Offsets in the text and token counts of the pieces of ``raw[start:end]``."""
    part = raw[start:end]
    starts = piece_starts(part)
    return starts + start, enc.encode(part, starts)[1]


def spliced_count(raw: np.ndarray, enc: PieceEncoder, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> int:
    """Number of tokens of a UTF-8 text, never encoding much more than ``chunk`` bytes at once."""
    end = _character(raw, min(chunk, len(raw)))
    at, counts = _pieces(raw, 0, end, enc)
    total = 0
    while end < len(raw):
        next_end, back = _character(raw, min(end + chunk, len(raw))), overlap
        while True:
            start = max(int(at[0]), _character(raw, max(0, end - back)))
            next_at, next_counts = _pieces(raw, start, next_end, enc)
            # A chunk's own first byte is a true boundary only where the earlier chunk cuts too.
            common = np.intersect1d(at, next_at, assume_unique=True)
            if len(common):
                break
            back *= 2
        splice = common[0]
        total += int(counts[at < splice].sum())
        at, counts, end = next_at[next_at >= splice], next_counts[next_at >= splice], next_end
    return total + int(counts.sum())


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = MODEL_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id, text``).

    Counts are those of the tokenizer over the whole text, without added special tokens.
    Null text counts as empty: no bytes, no tokens.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            huge = texts.str.len().fillna(0) > CHUNK_BYTES // 4
            counts = np.zeros(len(texts), np.int64)
            counts[~huge] = token_counts(texts[~huge].tolist(), tokenizer_file)
            counts[huge] = [spliced_count(np.frombuffer(t.encode("utf-8"), np.uint8), encoder(tokenizer_file)) for t in texts[huge]]
            yield pd.Series(counts)

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it is too long for the model."""
    return count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer())
