"""Top-k per group that holds up when one group is huge.

A plain ``row_number() over (partition by g order by ...)`` sends every row of a
group to one task. Here each group is first split into ``salts`` sub-groups by a
hash of a row key; each sub-group keeps its own top ``k`` and only those
candidates (at most ``salts * k`` per group) meet in the final ranking. The result
is exact: a row in the group's top k is in its sub-group's top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    salt_key: Column,
    rank_col: str = "rank",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered from 1.

    ``order`` must be a total order (end it with a unique column) so that ranks
    are deterministic.
    """
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(salt_key), F.lit(salts)))
    w1 = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    candidates = salted.withColumn("__rn", F.row_number().over(w1)).where(F.col("__rn") <= k).drop("__rn", "__salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole input, numbered from 1.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one small
    merge, so only ``k`` rows per partition move.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
