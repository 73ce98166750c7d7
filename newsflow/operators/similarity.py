"""Near-duplicate detection with MinHash and banded locality-sensitive hashing.

Each text becomes a set of word shingles; ``n_hashes = bands * rows`` MinHash
values summarise the set. Two sets collide in a band with probability
``J ** rows`` (J their Jaccard similarity), so a pair shares at least one of the
``bands`` bands with probability ``1 - (1 - J ** rows) ** bands``. With 10 bands of
5 rows that is above 0.999 at J = 0.9 and about 0.98 at J = 0.8, while pairs with
no common shingle never collide. Candidates are then checked with their exact
Jaccard similarity, so no pair below the threshold is reported.

Everything runs as Column expressions plus one self-join on (band, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import all_tokens

DEFAULT_BANDS = 10
DEFAULT_ROWS = 5


def shingles(text: Column, width: int = 3) -> Column:
    """Distinct runs of ``width`` consecutive tokens, each joined by one space."""
    toks = all_tokens(text)
    n = F.size(toks)
    starts = F.when(n >= width, F.sequence(F.lit(1), n - F.lit(width - 1))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(toks, i, width), " ")))


def minhashes(sh: Column, n_hashes: int) -> Column:
    """ARRAY<BIGINT> of MinHash values: per hash function, the smallest shingle hash."""
    return F.array(*[F.array_min(F.transform(sh, _seeded_hash(j))) for j in range(n_hashes)])


def _seeded_hash(seed: int):
    def h(s: Column) -> Column:
        return F.xxhash64(F.lit(seed), s)

    return h


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two sets held as distinct arrays."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_pairs(
    df: DataFrame,
    id_col: str,
    set_col: str,
    threshold: float,
    bands: int = DEFAULT_BANDS,
    rows: int = DEFAULT_ROWS,
) -> DataFrame:
    """Pairs ``(<id>_a < <id>_b, similarity)`` of rows whose sets have Jaccard >= threshold.

    ``set_col`` holds distinct, non-empty arrays. Pairs at or above the threshold
    are found with the banding probability above; none below it are returned.
    """
    n = bands * rows
    base = df.select(F.col(id_col).alias("id"), F.col(set_col).alias("s")).where(F.size("s") > 0)
    sig = base.select("id", minhashes(F.col("s"), n).alias("mh"))
    buckets = sig.select(
        "id",
        F.posexplode(
            F.array(*[F.xxhash64(F.lit(b), F.slice("mh", b * rows + 1, rows)) for b in range(bands)])
        ).alias("band", "bucket"),
    )
    a = buckets.alias("a")
    b = buckets.alias("b")
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where(F.col("a.id") < F.col("b.id"))
        .select(F.col("a.id").alias("ia"), F.col("b.id").alias("ib"))
        .distinct()
    )
    sets_a = base.select(F.col("id").alias("ia"), F.col("s").alias("sa"))
    sets_b = base.select(F.col("id").alias("ib"), F.col("s").alias("sb"))
    scored = cand.join(sets_a, "ia").join(sets_b, "ib").select(
        F.col("ia").alias(id_col + "_a"), F.col("ib").alias(id_col + "_b"), jaccard(F.col("sa"), F.col("sb")).alias("similarity")
    )
    return scored.where(F.col("similarity") >= F.lit(threshold))
