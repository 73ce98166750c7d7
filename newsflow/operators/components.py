"""Connected components of linked nodes, in a number of rounds logarithmic in the longest chain.

Links are rewritten until every node points straight at the smallest node of its
component. Each round does two rewrites: a node hands its larger neighbours to the
smallest node it knows, then does the same for its smaller neighbours. Long chains
so shrink by a factor per round instead of one link per round.

Both rewrites are one aggregation (combined inside each task) and one equi-join, so
a node with a third of all links is combined before the shuffle and split by
adaptive skew handling in the join. Links are checkpointed every round to the shared
checkpoint folder: lineage stays short and a lost executor repeats one round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.session import checkpoint_dir

log = logging.getLogger("newsflow")


def _to_smallest(links: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them; ``links`` have a > b."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """Component (its smallest node) of every node that occurs in ``links``.

    ``links`` has two columns of one type, the ends of a link; direction, repeats
    and links of a node to itself do not matter; rows with a null end are ignored.
    Returns ``node, component``.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    ends = links.select(a.alias("a"), b.alias("b")).where("a is not null and b is not null").checkpoint()
    now = ends.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, round_no = None, 0
    while True:
        now = _smaller_to_smallest(_to_smallest(now)).checkpoint()
        state = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        round_no += 1
        log.info("components round %d: %d links", round_no, state[0])
        if state == before:
            break
        before = state
    alone = ends.select(F.explode(F.array("a", "b")).alias("node"))
    found = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (
        alone.select("node", F.col("node").alias("component"))
        .unionByName(found)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label (smallest node id in the component) for every node.

    ``edges`` has columns ``node, key``: nodes with a common key are linked.
    ``nodes`` has column ``node`` (every node, including those without edges).
    Returns ``node, component``.
    """
    edges = edges.select("node", "key").where("key is not null")
    first = edges.groupBy("key").agg(F.min("node").alias("first"))
    labels = linked_components(edges.join(first, "key").select("node", "first"))
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
