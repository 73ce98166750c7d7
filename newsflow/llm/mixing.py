"""Mix sources to target weights by Pareto order sampling.

A source whose target is ``f`` times its size takes every document ``floor(f)`` times for
certain; the rest of the target, ``left``, is a sample with the share ``p = f - floor(f)``. Every
document has inclusion odds of its own: ``p / (1 - p)``, less the more of ``left`` it would fill, so that
one long document doesn't take over a small source. It draws a fixed random number ``u`` from its id
and ranks by its random odds over its inclusion odds. Lowest ranks are taken until their words
reach ``left``, so the size of the sample is fixed and not a matter of luck.

The cut in a source's ranking comes from sums over rank intervals, never from a sort of the
source's documents. Documents that hold more than a 64th of their source, 63 at most, are decided
one by one before the cut. Last, up to three documents, long ones or near the cut, change
sides where that brings the source closest to its target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.llm.tables import stored
from newsflow.session import ship_package
from newsflow.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
# Rank intervals: so many coarse ones, each with so many fine ones.
INTERVALS = 256
# Documents that hold more than this part of their source's words are long; as many short ones may change sides.
LONG = 64
# Documents of one source are joined to its target in so many parts, so a hot source fills no single task.
PARTS = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than space and ASCII control white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from rows with ``source, size``.

    Sources in code point order, null last, weigh ``weights``, repeating. Together the
    targets are all words. No target exceeds ``most`` times its source's size; what a source
    can't take is shared by the others by weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = by_source.withColumn("weight", F.array(*map(F.lit, weights))[rank % len(weights)]).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # In order of limit per weight, the sources that stop at their limit come first. The share
    # per weight, had all earlier ones stopped, is largest where the last of them has.
    ordered = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("limit").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    share = weighed.withColumn("share", (F.sum("source_size").over(everything) - stopped) / open_weight)
    return share.select("source", "source_size", F.least("limit", F.max("share").over(everything) * F.col("weight")).alias("target"))


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where a missing source equals a missing source."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _with_own_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join documents with ``doc_id, source`` to rows of their source, each source dealt into ``PARTS`` parts."""
    dealt = docs.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    repeated = sources.withColumnRenamed("source", "_source").withColumn("_of", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(repeated, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of"))).drop("_source", "_part", "_of")


def _draw(seed: int) -> Column:
    """A fixed random number between 0 and 1 for each ``doc_id``."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("string")), 11) + F.lit(0.5)) / F.lit(2.0**53)


def _place(seed: int) -> Column:
    """Place of a document in its source's ranking, from 0 to ``INTERVALS**2``; a document more likely in than
    out lies in the lower half. Needs ``doc_id, size, factor, source_size``."""
    u, p = _draw(seed), F.col("factor") - F.floor("factor")
    left = p * F.col("source_size")
    rank = (u / (1 - u)) / (p / (1 - p) * left / (left + F.col("size")))
    return F.when(left > 0, F.least(rank / (1 + rank) * INTERVALS**2, F.lit(INTERVALS**2 - 0.5))).otherwise(INTERVALS**2 - 0.5)


def _closest_changes(changes: np.ndarray, gap: float) -> list[int]:
    """Which three or fewer of ``changes`` add up closest to ``gap``; none if that is no better."""
    if not len(changes) or not gap:
        return []
    steps = np.append(changes, 0)  # the last one stands for no change
    none = len(changes)
    order = np.argsort(steps, kind="stable")
    i, j = np.triu_indices(len(steps))
    i, j = i[(i < j) | (i == none)], j[(i < j) | (i == none)]
    missing = gap - steps[i] - steps[j]
    above = np.searchsorted(steps[order], missing)
    best = (abs(gap), [])
    for near in (above - 1, above):
        k = order[np.clip(near, 0, none)]
        off = np.where((k != none) & ((k == i) | (k == j)), np.inf, np.abs(missing - steps[k]))
        at = int(off.argmin())
        if off[at] < best[0]:
            best = (off[at], [int(x) for x in (i[at], j[at], k[at]) if x != none])
    return best[1]


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents of one source that the cut decides wrongly: ``source, exchanged``.

    ``rows`` are its long documents and short ones near the cut.
    """
    rows = rows.sort_values(["place", "doc_id"], kind="stable")
    size, is_long = rows["size"].to_numpy(float), rows["long"].to_numpy(bool)
    by_cut = np.floor(rows["place"].to_numpy()) < rows["cut"].to_numpy()
    free = ~rows["doc_id"].duplicated(keep=False).to_numpy()  # an id is exchanged as a whole
    taken = by_cut & ~(is_long & free)
    gap = rows["left"].iloc[0] - rows["reached"].iloc[0] - size[taken & is_long].sum()
    for at in np.flatnonzero(is_long & free):  # in order of rank
        if size[at] <= gap:
            taken[at], gap = True, gap - size[at]
    able = np.flatnonzero(free)
    for at in _closest_changes(np.where(taken, -size, size)[able], gap):
        taken[able[at]] ^= True
    return pd.DataFrame({"source": [rows["source"].iloc[0]], "exchanged": [rows["doc_id"][taken != by_cut].tolist()]})


def sampling_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """One row per source: ``source, source_size, target, factor`` (target over size), ``cut`` (rank
    intervals below it are taken) and ``exchanged`` (ids for which the opposite holds). ``docs`` has ``doc_id, source, size``."""
    ship_package(docs.sparkSession)
    targets = source_targets(docs, weights, most).withColumn("factor", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    targets = stored(targets, "mix-targets")
    left = (F.col("factor") - F.floor("factor")) * F.col("source_size")
    ranked = _with_own_source(docs, targets).where("size > 0").select("source", "doc_id", "size", left.alias("left"), _place(seed).alias("place"), (F.col("doc_id").isNotNull() & (F.col("size") * LONG > F.col("source_size"))).alias("long"))

    # Long documents more likely in than out are taken in order of rank, as far as they fit.
    likely = F.array_sort(F.collect_list(F.when(F.col("place") < INTERVALS**2 / 2, F.struct("place", "size"))))
    add = lambda words, doc: words + F.when(words + doc["size"] <= F.col("left"), doc["size"]).otherwise(0)
    long = ranked.where("long").groupBy("source").agg(likely.alias("likely"), F.first("left").alias("left")).select("source", F.aggregate("likely", F.lit(0).cast("long"), add).alias("long_words"))

    fine = ranked.where("not long").groupBy("source", F.floor("place").cast("int").alias("interval")).agg(F.sum("size").alias("words"), F.first("left").alias("left"))
    fine = fine.withColumn("coarse", F.floor(F.col("interval") / INTERVALS))
    coarse = fine.groupBy("source", "coarse").agg(F.sum("words").alias("words"))
    earlier = Window.partitionBy("source").orderBy("coarse").rowsBetween(Window.unboundedPreceding, -1)
    coarse = coarse.select("source", F.col("coarse").alias("c"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "coarse").orderBy("interval").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = _with_source(fine, coarse).where("coarse = c").select("source", "interval", "left", (F.col("before") + F.sum("words").over(inside)).alias("reached"))
    fits = F.col("reached") <= F.col("left") - F.coalesce("long_words", F.lit(0))
    cuts = _with_source(reached, long, "left").groupBy("source").agg(
        F.coalesce(F.max(F.when(fits, F.col("interval"))) + 1, F.lit(0)).alias("cut"), F.coalesce(F.max(F.when(fits, F.col("reached"))), F.lit(0)).alias("reached")
    )
    cuts = _with_source(targets, cuts, "left").select(*targets.columns, F.coalesce("cut", F.lit(0)).alias("cut"), F.coalesce("reached", F.lit(0)).alias("reached"))
    cuts = stored(cuts, "mix-cuts")

    beside = _with_own_source(ranked, cuts.select("source", "cut", "reached")).where("left > 0 and doc_id is not null")
    nearest = Window.partitionBy("source", "long").orderBy(F.abs(F.col("place") - F.col("cut")), "doc_id")
    beside = beside.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= LONG).drop("nth")
    ids = docs.schema["doc_id"].dataType.simpleString()
    exchanged = beside.groupBy("source").applyInPandas(_settle, f"source string, exchanged array<{ids}>")
    return _with_source(cuts, exchanged, "left").select("source", "source_size", "target", "factor", "cut", "exchanged")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to rows with ``doc_id, source, size``."""
    exchanged = F.coalesce(F.array_contains("exchanged", F.col("doc_id")), F.lit(False))
    sampled = (F.floor(_place(seed)) < F.col("cut")) != exchanged
    copies = F.floor("factor") + F.when(sampled & (F.col("factor") > F.floor("factor")), 1).otherwise(0)
    return _with_own_source(docs, plan).select(*docs.columns, copies.cast("int").alias("copies"), "source_size", "target")


def _sizes(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its columns.

    Needs ``doc_id, text, source``. Null and empty texts have no words and don't count towards a target. Repeated rows
    are taken alike. Reruns agree.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    counted = with_copies(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row), stored(sampling_plan(_sizes(docs)), "mix"))
    return counted.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document of the table ``documents``."""
    sizes = _sizes(read_table(spark, data_dir, "documents"))
    taken = with_copies(sizes, stored(sampling_plan(sizes), "mix"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
