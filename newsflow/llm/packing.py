"""Best-fit packing of documents into training sequences by hierarchical residuals.

Every document becomes one or more pieces of at most ``capacity`` tokens. Tasks pack
their own pieces by best fit, longest first. Full sequences are then done; those with
room left are merged into fewer tasks and packed again as if each were one piece, until
one task has seen all that is left or a round no longer saves sequences. A task never
holds more than a fixed number of pieces, so the number of tasks follows the input.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.tables import stored
from newsflow.llm.tokens import token_ids
from newsflow.session import ship_package
from newsflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
PIECES_PER_TASK = 150_000
# A further round must save at least this share of the sequences it packs again.
LEAST_SAVING = 0.001


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Token pieces: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids are its text's, then ``end_id``; null text counts as empty. Longer
    documents are cut so that all pieces but the first are full.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], token_ids(batch["text"].tolist(), tokenizer_file)):
                ids = np.concatenate([ids.astype("<u4"), last])
                at, n = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, at, n, zlib.crc32(ids[at : at + n].tobytes())))
                    at, n = at + n, capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": batch["doc_id"].dtype})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, keys: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best fit, longest first: each item's bin (the key of the bin's first item) and offset."""
    order = np.lexsort((keys, -lengths))
    bins, offsets = np.empty(len(keys), np.int64), np.zeros(len(keys), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by room left
    rooms = 0  # bit r: a bin with room r is open
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            own = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, int(keys[i])
        bins[i], offsets[i] = own, capacity - room
        left = room - n
        if left:
            if not open_bins[left]:
                rooms |= 1 << left
            open_bins[left].append(own)
    return bins, offsets


def _packed(items: DataFrame, tasks: int, capacity: int) -> DataFrame:
    """Add ``_bin`` and ``_at`` (offset in the bin) to items with ``_key, length``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [b for b in batches if len(b)]
        if own:
            whole = pd.concat(own, ignore_index=True)
            bins, offsets = best_fit(whole["length"].to_numpy(np.int64), whole["_key"].to_numpy(np.int64), capacity)
            yield whole.assign(_bin=bins, _at=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return items.repartition(tasks, "_key").mapInPandas(pack, f"{schema}, _bin long, _at long")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, whose ``length`` is 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0. Repeated rows are
    packed as often as they occur. Columns of the added names are replaced; names with a
    leading underscore are for internal use.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    items = stored(pieces.withColumn("_key", F.monotonically_increasing_id()), "pieces-to-pack")
    left = items.count()
    packed = stored(_packed(items, -(-left // PIECES_PER_TASK) or 1, capacity), "packed-pieces")
    result = packed.select(*pieces.columns, F.col("_bin").alias("sequence_id"), F.col("_at").alias("offset"))
    filled = packed.groupBy("_bin").agg(F.sum("length").alias("length"))
    while left > PIECES_PER_TASK:
        open_bins = stored(filled.where(F.col("length") < capacity).select(F.col("_bin").alias("_key"), "length"), "open-sequences")
        left = open_bins.count()
        merged = stored(_packed(open_bins, -(-left // PIECES_PER_TASK) or 1, capacity), "merged-sequences")
        moves = merged.select(F.col("_key").alias("sequence_id"), "_bin", "_at")
        result = result.join(moves, "sequence_id", "left").select(
            *pieces.columns, F.coalesce("_bin", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("_at", F.lit(0))).alias("offset")
        )
        filled = merged.groupBy("_bin").agg(F.sum("length").alias("length"))
        if left - filled.count() < LEAST_SAVING * left:
            break
    return result


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the table ``documents``, packed into sequences of 2048 tokens."""
    return pack_pieces(document_pieces(read_table(spark, data_dir, "documents"), default_tokenizer()))
