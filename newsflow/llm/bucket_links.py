"""Links between similar texts that meet in buckets, complete up to connected components.

Comparing all members of a bucket is too much for large groups, and not needed: two texts of
one class need no comparison of their own. Every member is first compared with the leader of its
bucket, which unites an original with its copies; members left outside the leader's class are
compared with a few others of them. What is still apart is judged by how it differs from the leader:
two texts are as alike as their differences from a third text are. So only members that share enough of
these differences can be similar, and only they are compared. Members that differ from the leader each in its own way
never meet, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.tables import stored
from newsflow.operators.components import linked_components

OTHERS = 3


def _pairs(df: DataFrame, one: str, other: str) -> DataFrame:
    """Each pair ``a, b`` of two different ids once."""
    return df.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).where("a != b").distinct()


def _open_groups(led: DataFrame, links: DataFrame) -> DataFrame:
    """Members ``leader, id, class, outside`` of the leaders whose members are still in several classes.
    ``outside`` tells that a member isn't in its leader's class."""
    classes = linked_components(links)
    of = lambda name: classes.select(F.col("node").alias(name), F.col("component").alias(f"{name}_class"))
    classed = (
        led.join(of("id"), "id", "left")
        .join(of("leader"), "leader", "left")
        .select("leader", "id", F.coalesce("id_class", "id").alias("class"), F.coalesce("leader_class", "leader").alias("home"))
        .select("leader", "id", "class", (F.col("class") != F.col("home")).alias("outside"))
    )
    mixed = classed.groupBy("leader").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    return classed.join(mixed.select("leader"), "leader")


def _with_others(groups: DataFrame) -> DataFrame:
    """Every member outside its leader's class beside a few others of them."""
    outside = groups.where("outside")
    picks = [F.max_by(F.struct("id", "class"), F.xxhash64("id", F.lit(k))) for k in range(OTHERS)]
    others = outside.groupBy("leader").agg(F.array_distinct(F.array(*picks)).alias("others"))
    beside = outside.join(others, "leader").select("id", "class", F.explode("others").alias("other"))
    return _pairs(beside.where("class != other.class").select("id", F.col("other.id").alias("other")), "id", "other")


def _alike_differences(parts: DataFrame, least: float, purpose: str) -> DataFrame:
    """Every pair ``a, b`` of members of one leader, but of different classes, that could reach the similarity ``least``.

    ``parts`` has a row for each part in which a member differs from its leader: ``leader, id, class, outside, size, differ, kind,
    part``, with the sizes of the text and of its difference; ``kind`` is 0 for parts that only the member has, 1 for those
    that only the leader has. A row of kind 2 marks members that hardly differ.

    Of two similar texts, the differences have at least ``(differ_a + differ_b - apart * (size_a + size_b)) / 2`` parts in
    common. In an order that is the same for both, rarest first, the first common part must have that many behind it.
    """
    apart = (1 - least) / (1 + least)
    keys = ["leader", "kind", "part"]
    # One of two members in different classes is outside the leader's class, so their common parts occur there.
    shared = parts.groupBy(*keys).agg(F.count("id").alias("n"), F.max("outside").alias("met")).where("n > 1 and met").drop("met")
    behind = Window.partitionBy("leader", "id").orderBy(F.desc("n"), "part", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = [F.sum((F.col("kind") == k).cast("int")).over(behind).alias(f"rest{k}") for k in (0, 1)]
    enough = F.col("rest0") + F.col("rest1") >= F.col("differ") - (1 - least) / least * F.col("size") - 1e-6
    ranked = stored(parts.join(shared, keys).select("*", *rest).where((F.col("kind") == 2) | enough).drop("n"), f"{purpose}-differences")
    side = lambda df, end: df.select(*keys, *[F.col(c).alias(f"{c}_{end}") for c in ("id", "class", "size", "differ", "rest0", "rest1")])
    common = F.when(F.col("kind") == 2, 0).otherwise(F.least("rest0_a", "rest0_b") + F.least("rest1_a", "rest1_b"))
    needed = (F.col("differ_a") + F.col("differ_b") - apart * (F.col("size_a") + F.col("size_b"))) / 2
    met = side(ranked.where("outside"), "a").join(side(ranked, "b"), keys).where((F.col("class_a") != F.col("class_b")) & (common >= needed - 1e-6))
    return _pairs(met, "id_a", "id_b")


def bucket_links(
    members: DataFrame, similar: Callable[[DataFrame], DataFrame], differences: Callable[[DataFrame], DataFrame], least: float, purpose: str
) -> DataFrame:
    """Pairs ``a, b`` of similar texts. Any two similar texts that share a bucket are connected by them.

    ``members`` has ``id, bucket, n``, the size of the bucket; ``similar`` keeps the pairs ``a, b`` whose common part is at
    least ``least`` of both texts together; ``differences`` gives the parts in which members ``leader, id, class, outside``
    differ from their leader, as ``_alike_differences`` takes them. ``purpose`` names the intermediate tables.
    """
    # The member whose buckets are largest is, in a group of edited copies, the original.
    spread = members.groupBy("id").agg(F.sum("n").alias("spread"))
    leaders = members.join(spread, "id").groupBy("bucket").agg(F.max(F.struct("spread", "id"))["id"].alias("leader"))
    led = stored(members.join(leaders, "bucket").where("id != leader").select("leader", "id").distinct(), f"{purpose}-led")
    links = stored(similar(_pairs(led, "leader", "id")), f"{purpose}-links")

    others = stored(_with_others(_open_groups(led, links)), f"{purpose}-pairs")
    links = links.unionByName(stored(similar(others), f"{purpose}-links")).distinct()

    parts = stored(differences(_open_groups(led, links)), f"{purpose}-parts")
    pairs = stored(_alike_differences(parts, least, purpose), f"{purpose}-pairs")
    return links.unionByName(stored(similar(pairs), f"{purpose}-links"))
