"""MinHash fingerprints of documents.

A text is the set of its five-word shingles. Each of 128 random permutations of the hash
space keeps the smallest shingle hash; two texts agree in a permutation with the
probability of their Jaccard similarity. The fingerprint string holds eight bits of each
minimum, and likeness is corrected for the minima that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.words import mix, shingle_hashes, word_hashes
from newsflow.session import ship_package
from newsflow.sources.tables import read_table

PERMUTATIONS = 128
WIDTH = 5
# Bands of so many permutations: a pair at similarity 0.8 misses all with probability 0.002.
BANDS, ROWS = 21, 6
CHARS_PER_TASK = 24_000_000

_RNG = np.random.default_rng(7)
_MULTIPLY = _RNG.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ADD = _RNG.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)


def signature(text: str | None) -> np.ndarray:
    """The smallest permuted shingle hash per permutation; all ones for a text without words."""
    hashes = (shingle_hashes(word_hashes(text), WIDTH) >> np.uint64(32)).astype(np.uint32)
    least = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), 1024):  # slices that fit the cache
        part = hashes[start : start + 1024][None, :] * _MULTIPLY[:, None] + _ADD[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def fingerprint(text: str | None) -> bytes:
    """One byte per permutation."""
    return (signature(text) >> np.uint32(8)).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity of two fingerprints' texts, 0 to 1."""
    same = np.count_nonzero(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) / len(a)
    return max(0.0, (same - 1 / 256) / (1 - 1 / 256))


def _beside_next(docs: DataFrame) -> DataFrame:
    """Rows ``part, borrowed, doc_id, text`` so that in every part, in order of ``borrowed`` and then
    falling ``doc_id``, each document is followed by the next one of the whole table.

    The table is cut into parts by ``doc_id``; each part borrows a copy of the first document
    of the part that follows it, and the last part borrows the first part's.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-size // CHARS_PER_TASK))
    borders = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    numbered = docs.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)))
    if borders:
        numbered = Bucketizer(splits=[-float("inf"), *borders, float("inf")], inputCol="place", outputCol="part").transform(numbered)
    else:
        numbered = numbered.withColumn("part", F.lit(0.0))
    firsts = [(r["part"], r["first"]) for r in numbered.groupBy("part").agg(F.max("place").alias("first")).orderBy(F.desc("part")).collect()]
    lent = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    lent = docs.sparkSession.createDataFrame(lent, "place double, to double")
    places = F.array_compact(F.array(F.struct("part", F.lit(0).alias("borrowed")), F.when(F.col("to").isNotNull(), F.struct(F.col("to").alias("part"), F.lit(1).alias("borrowed")))))
    return (
        numbered.join(F.broadcast(lent), "place", "left")
        .select("doc_id", "text", F.explode(places).alias("at"))
        .select("at.part", "at.borrowed", "doc_id", "text")
        .repartition(len(borders) + 1, "part")
        .sortWithinPartitions("part", "borrowed", F.desc_nulls_last("doc_id"), "text")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it.

    In the edited version, the last third of the characters is replaced by the first as
    many of the next document's, by falling ``doc_id`` (numeric; null comes last, rows with one
    id follow by text); the last document is followed by the first. Null text is empty. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the document whose next one is still to come
        for batch in batches:
            rows = []
            for part, borrowed, doc_id, text in batch.itertuples(index=False):
                own = fingerprint(text)
                if held is not None and held[0] == part:
                    _, at, before, mark = held
                    cut = len(before) // 3
                    edited = before[: len(before) - cut] + text[:cut]
                    other = fingerprint(edited)
                    rows.append((at, len(before), hashlib.sha256(edited.encode()).hexdigest(), mark.hex(), other.hex(), likeness(mark, other), likeness(mark, own)))
                held = None if borrowed else (part, doc_id, text, own)
            yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _beside_next(docs).mapInPandas(
        compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def similar_documents(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs ``doc_id, like, jaccard``: a document and the smallest id of a bucket it shares.

    Signatures are cut into bands; documents with an equal band meet in a bucket, and each is
    compared with the bucket's first document only, by the exact Jaccard similarity of their
    shingles. Texts without words match nothing.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<long>")
    def bands(texts: pd.Series) -> pd.Series:
        def keys(text: str) -> list[int]:
            rows = signature(text)[: BANDS * ROWS].astype(np.uint64).reshape(BANDS, ROWS)
            key = np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                key = mix(key * np.uint64(5) + rows[:, i])
            return key.view(np.int64).tolist() if len(word_hashes(text)) else []

        return texts.map(keys)

    @F.pandas_udf("double")
    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        sets = lambda texts: [np.unique(shingle_hashes(word_hashes(t), WIDTH)) for t in texts]
        both = [(a, b, len(np.intersect1d(a, b, assume_unique=True))) for a, b in zip(sets(left), sets(right))]
        return pd.Series([n / (len(a) + len(b) - n) for a, b, n in both])

    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null").dropDuplicates(["doc_id"])
    members = docs.select("doc_id", F.explode(bands("text")).alias("bucket"))
    firsts = members.groupBy("bucket").agg(F.min("doc_id").alias("like"))
    pairs = members.join(firsts, "bucket").where("doc_id != like").select("doc_id", "like").distinct()
    others = docs.select(F.col("doc_id").alias("like"), F.col("text").alias("other"))
    return pairs.join(docs, "doc_id").join(others, "like").select("doc_id", "like", jaccard("text", "other").alias("jaccard")).where(F.col("jaccard") >= similarity)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))
