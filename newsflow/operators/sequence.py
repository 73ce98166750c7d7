"""Ordered-sequence steps (previous row, running count) that stay parallel inside a key.

``lag(...) over (partition by list order by time)`` puts every row of a key in one
task; with a handful of keys (three screener lists, a few topic partitions) that
is a handful of tasks for the whole table. Here each key's sequence is cut into
buckets of a monotone bucket column (a day, an offset range). The window runs per
(key, bucket), and only one row per bucket (its last row, its total) crosses
bucket borders through a small window over the buckets. Results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    bucket: Column,
    value_cols: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><c>`` for each value column: its value in the previous row of the key.

    ``bucket`` must not decrease along ``order_cols`` within a key, and
    ``order_cols`` must be a total order within a key.
    """
    b = df.withColumn("__bucket", bucket)
    w = Window.partitionBy(*key_cols, "__bucket").orderBy(*order_cols)
    local = b.withColumn("__rn", F.row_number().over(w))
    for c in value_cols:
        local = local.withColumn(prefix + c, F.lag(c).over(w))
    last = b.groupBy(*key_cols, "__bucket").agg(
        F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias("v_" + c) for c in value_cols])).alias(
            "__last"
        )
    )
    wb = Window.partitionBy(*key_cols).orderBy("__bucket")
    carry = last.select(*key_cols, "__bucket", F.lag("__last").over(wb).alias("__carry"))
    joined = local.join(carry, [*key_cols, "__bucket"], "left")
    for c in value_cols:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("__rn") == 1, F.col("__carry.v_" + c)).otherwise(F.col(prefix + c))
        )
    return joined.drop("__bucket", "__rn", "__carry")


def with_running_count(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    bucket: Column,
    flag: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the number of rows up to and including this one (in key order)
    whose ``flag`` is true. Same bucket rules as ``with_previous``."""
    b = df.withColumn("__bucket", bucket).withColumn("__flag", F.when(flag, 1).otherwise(0))
    w = Window.partitionBy(*key_cols, "__bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = b.withColumn("__local", F.sum("__flag").over(w))
    totals = b.groupBy(*key_cols, "__bucket").agg(F.sum("__flag").alias("__total"))
    wb = Window.partitionBy(*key_cols).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key_cols, "__bucket", F.coalesce(F.sum("__total").over(wb), F.lit(0)).alias("__before"))
    joined = local.join(offsets, [*key_cols, "__bucket"], "left")
    return joined.withColumn(out, (F.col("__local") + F.col("__before")).cast("long")).drop(
        "__bucket", "__flag", "__local", "__before"
    )
