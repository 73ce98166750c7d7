"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A text is a sequence of five-word shingles, each labelled with how often it occurred
before. A sketch takes the two labelled shingles with the smallest hashes under one
random permutation and keeps them in text order, so that two texts share a sketch when
they share content in the same order. Two sketches form a band; texts with an equal
band meet in a bucket. At a similarity of 0.8 a pair misses all 20 bands less than once in
10,000 times.

Large groups of near copies don't produce all their pairs: members of a bucket are compared
with its leader first, and then with each other only where they are in different classes and
differ from the leader in much the same way. A pair is a link when the shingles that both texts hold in the same order make up at least
``similarity`` of all their shingles. Classes are the connected components of links.

Equal texts share one digest; only one of them is compared with other texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.bucket_links import bucket_links
from newsflow.llm.tables import stored
from newsflow.llm.words import mix, occurrence_labelled, shingle_hashes, word_hashes
from newsflow.operators.components import linked_components
from newsflow.session import ship_package
from newsflow.sources.tables import read_table

WIDTH, SIMILARITY = 5, 0.8
BANDS, SKETCHES_PER_BAND = 20, 2

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_RNG = np.random.default_rng(2)
_MULTIPLY = _RNG.integers(0, 2**31, BANDS * SKETCHES_PER_BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ADD = _RNG.integers(0, 2**32, BANDS * SKETCHES_PER_BAND, dtype=np.uint32)


def order_sketches(labelled: np.ndarray) -> np.ndarray:
    """One 64-bit value per permutation: its two smallest labelled shingles, in text order."""
    if len(labelled) < 2:
        return np.repeat(labelled, len(_ADD))
    short = (labelled >> np.uint64(32)).astype(np.uint32)
    each = np.arange(len(_ADD))
    parts = []
    for start in range(0, len(short), 8192):  # long texts in slices that fit the cache
        piece = short[start : start + 8192][None, :] * _MULTIPLY[:, None] + _ADD[:, None]
        for _ in range(min(2, piece.shape[1])):
            at = piece.argmin(axis=1)
            parts.append((piece[each, at], at + start))
            piece[each, at] = np.uint32(2**32 - 1)
    values = np.stack([v for v, _ in parts], axis=1)
    places = np.stack([p for _, p in parts], axis=1)
    best = np.take_along_axis(places, np.lexsort((places, values), axis=1)[:, :2], axis=1)
    best.sort(axis=1)
    return mix(labelled[best[:, 0]] * np.uint64(3) + mix(labelled[best[:, 1]]))


def band_keys(labelled: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band."""
    sketches = order_sketches(labelled).reshape(BANDS, SKETCHES_PER_BAND)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(SKETCHES_PER_BAND):
        key = mix(key * np.uint64(5) + sketches[:, i])
    return key


def common_in_order(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence of two sequences whose matched places lie at
    most ``band`` apart. Rows of the alignment are the bits of one integer."""
    same = 0
    short = min(len(a), len(b))
    if short:
        differ = np.flatnonzero(a[:short] != b[:short])
        head = int(differ[0]) if len(differ) else short
        a, b, same = a[head:], b[head:], head
    if not len(a) or not len(b):
        return same
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[::-1][:short] != b[::-1][:short])
    tail = int(differ[0]) if len(differ) else short
    a, b, same = a[: len(a) - tail], b[: len(b) - tail], same + tail
    places: dict[int, list[int]] = {}
    for j in np.flatnonzero(np.isin(b, a)).tolist():
        places.setdefault(int(b[j]), []).append(j)
    # ``free`` holds the places from ``low`` to ``high``; those before are final, those behind all still free.
    free, low, high = 0, 0, 0
    for i in np.flatnonzero(np.isin(a, b)).tolist():
        start, end = min(max(i - band, 0), len(b)), min(i + band + 1, len(b))
        if end > high:
            free |= ((1 << (end - high)) - 1) << (high - low)
            high = end
        if start > low:
            same += start - low - (free & ((1 << (start - low)) - 1)).bit_count()
            free, low = free >> (start - low), start
        hit = 0
        for j in places[int(a[i])]:
            if low <= j < high:
                hit |= 1 << (j - low)
        hit &= free
        if hit:
            free = ((free + hit) | (free - hit)) & ((1 << (high - low)) - 1)
    return same + high - low - free.bit_count()


def ordered_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles common to both texts in the same order, over all their shingles (0 to 1).
    Exact from ``least`` on; a pair below it may get any smaller value."""
    total = len(a) + len(b)
    if not total:
        return 1.0
    needed = int(np.ceil(least / (1 + least) * total - 1e-9))
    if needed > min(len(a), len(b)):
        return 0.0
    common = common_in_order(a, b, max(len(a), len(b)) - needed)
    return common / (total - common)


def are_similar(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether ``ordered_similarity`` reaches ``least``. Tries narrow bands first, which settle close copies of any
    length in time that grows with their length."""
    total = len(a) + len(b)
    needed = int(np.ceil(least / (1 + least) * total - 1e-9))
    # Most pairs have too little in common in any order, which is quick to see.
    if needed > min(len(a), len(b)) or min(np.isin(a, b).sum(), np.isin(b, a).sum()) < needed:
        return False
    widest = max(len(a), len(b)) - needed
    band = 64 + abs(len(a) - len(b))
    while band < widest:
        if common_in_order(a, b, band) >= needed:
            return True
        band *= 8
    return common_in_order(a, b, widest) >= needed


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of every document: ``doc_id, class_id, links``.

    ``docs`` needs ``doc_id, text``. ``class_id`` is the smallest ``doc_id`` of the class; a
    document without duplicates is its own class. ``links`` counts the texts that its text was
    compared with and found similar to; texts already in one class are not all compared. Null texts count as empty, texts without any word are duplicates
    only of equal texts, repeated rows give one row, and rows without a ``doc_id`` give none.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bands, tags = [], []
            for text in batch["text"]:
                shingles = shingle_hashes(word_hashes(text), WIDTH)
                bands.append(band_keys(occurrence_labelled(shingles)).view(np.int64) if len(shingles) else None)
                tags.append((shingles >> np.uint64(40)).astype("<u4").tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": batch["digest"], "bands": bands, "tags": tags})

    digest = F.unhex(F.sha2("text", 256))
    sketched = stored(
        docs.select("doc_id", "text", digest.alias("digest")).mapInPandas(sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest binary, bands array<long>, tags binary"),
        "near-duplicate-sketches",
    )
    # One document stands for all with its digest; the smallest id does.
    texts = sketched.groupBy("digest").agg(F.min("doc_id").alias("id"))
    distinct = sketched.join(texts.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(F.col("doc_id").alias("id"), "bands").distinct()
    members = distinct.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("id").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "near-duplicate-buckets")
    links = stored(bucket_links(members, *_comparer(sketched, members, similarity), similarity, "near-duplicate"), "near-duplicate-links")
    classes = linked_components(links)
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("node").alias("links"))
    linked = classes.join(ends, "node", "left").withColumnRenamed("node", "id")
    by_text = texts.join(linked, "id", "left").select("digest", F.coalesce("component", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    return sketched.select("doc_id", "digest").join(by_text, "digest").groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("links").alias("links"))


def _comparer(sketched: DataFrame, members: DataFrame, similarity: float) -> tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]:
    """Two functions: one keeps the pairs ``a, b`` of members whose texts are similar enough, one gives
    the shingles in which members differ from their leader."""
    read = lambda x: np.frombuffer(x, "<u4")

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([are_similar(read(a), read(b), similarity) for a, b in zip(left, right)])

    @F.pandas_udf("array<long>")
    def missing(left: pd.Series, right: pd.Series) -> pd.Series:
        labelled = lambda x: occurrence_labelled(mix(read(x) * _SPREAD))
        return pd.Series([np.setdiff1d(labelled(a), labelled(b), assume_unique=True).view(np.int64) for a, b in zip(left, right)])

    # One plan at every size: shingles are dealt by document, never joined to a broadcast list.
    wanted = members.select(F.col("id").alias("doc_id")).distinct().hint("merge")
    tags = stored(sketched.select("doc_id", "tags").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near-duplicate-shingles")
    of = lambda name, column: tags.select(F.col("doc_id").alias(name), F.col("tags").alias(column))
    compare = lambda pairs: pairs.join(of("a", "left"), "a").join(of("b", "right"), "b").where(similar("left", "right")).select("a", "b")

    def differences(led: DataFrame) -> DataFrame:
        both = led.join(of("id", "own"), "id").join(of("leader", "lead"), "leader")
        size = lambda column: (F.length(column) / 4).cast("long")
        sized = both.select("leader", "id", "class", "outside", size("own").alias("size"), size("lead").alias("lead"), missing("own", "lead").alias("new"), missing("lead", "own").alias("gone"))
        sized = sized.withColumn("differ", F.size("new") + F.size("gone"))
        row = lambda kind, part: F.struct(F.lit(kind).alias("kind"), part.cast("long").alias("part"))
        close = F.col("differ") <= (1 - similarity) / (1 + similarity) * (F.col("size") + F.col("lead")) + 1e-6
        mark = F.when(close, F.array(row(2, F.lit(0)))).otherwise(F.array().cast("array<struct<kind:int,part:bigint>>"))
        parts = F.concat(F.transform("new", lambda x: row(0, x)), F.transform("gone", lambda x: row(1, x)), mark)
        return sized.select("leader", "id", "class", "outside", "size", "differ", F.explode(parts).alias("row")).select("*", "row.*").drop("row")

    return compare, differences


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document of the table ``documents``."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
