"""Drain topics into collections with Structured Streaming.

Each topic runs as its own streaming query with its own checkpoint, so topics
progress independently and a rerun resumes after the last committed micro-batch.
``availableNow`` drains the backlog present at start and stops; messages that
arrive during the run wait for the next run. Use a processing-time trigger to
follow a live topic instead.

Every micro-batch is written with ``foreachBatch`` under the write id
``<query id>-<batch id>``: a replayed batch finds its write id committed and adds
nothing, and a fresh checkpoint (new query id) cannot collide with old batches.
Landed documents go to the collection named after the topic; rejected messages
go to ``<topic>_quarantine`` with their reason and bytes, so they can be looked at again.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from newsflow.functions.json import LANDED, decode_messages
from newsflow.session import prepare, read_text
from newsflow.sources import collections
from newsflow.sources.topics import BATCH_BYTES, PUBLISH_ID, topic_stream

log = logging.getLogger("newsflow")

QUARANTINE_SUFFIX = "_quarantine"
_DRAINED = f"topic string, partition int, offset long, ts timestamp, key string, {PUBLISH_ID} string, {{}} string, doc string"
RECOVERED = "recovered"


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The stable id of the streaming query owning ``checkpoint``."""
    meta = read_text(spark, f"{checkpoint}/metadata")
    if not meta:
        raise RuntimeError(f"no streaming metadata under {checkpoint}")
    return json.loads(meta.splitlines()[0])["id"]


def batch_writer(
    spark: SparkSession, checkpoint: str, write: Callable[[DataFrame, str], None]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function calling ``write(batch, write_id)`` with replay-safe ids."""
    ids: dict[str, str] = {}

    def run(batch: DataFrame, batch_id: int) -> None:
        if "qid" not in ids:
            ids["qid"] = query_id(spark, checkpoint)
        write(batch, f"{ids['qid']}-{batch_id}")

    return run


def decoded_topic(stream: DataFrame) -> DataFrame:
    """Status, landed document (JSON text) and rejected bytes for a stream of raw messages."""
    keep = [c for c in ("topic", "partition", "offset", "ts", "key") if c in stream.columns]
    publish_id = F.col(PUBLISH_ID).cast("string") if PUBLISH_ID in stream.columns else F.lit(None).cast("string")
    return decode_messages(stream).select(*keep, publish_id.alias(PUBLISH_ID), "status", F.to_json("doc").alias("doc"), F.when(F.col("status") != LANDED, F.col("value")).alias("value"))


def land_batch(store_root: str, collection: str) -> Callable[[DataFrame, str], None]:
    """Write a decoded batch: landed rows to ``collection``, the rest to its quarantine."""

    def write(batch: DataFrame, write_id: str) -> None:
        batch.persist()
        try:
            collections.append(batch.where(F.col("status") == LANDED).drop("value"), store_root, collection, write_id)
            collections.append(
                batch.where(F.col("status") != LANDED).withColumnRenamed("status", "reason"),
                store_root,
                collection + QUARANTINE_SUFFIX,
                write_id,
            )
        finally:
            batch.unpersist()

    return write


def start_drain(
    spark: SparkSession,
    source: str,
    topic: str,
    store_root: str,
    checkpoint_root: str,
    collection: str | None = None,
    stream: DataFrame | None = None,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start draining one topic of a file-backed log (or a given stream) into a collection."""
    prepare(spark)
    checkpoint = f"{checkpoint_root}/{topic}"
    raw = stream if stream is not None else topic_stream(spark, source, topic, batch_bytes)
    writer = decoded_topic(raw).writeStream.foreachBatch(
        batch_writer(spark, checkpoint, land_batch(store_root, collection or topic))
    ).option("checkpointLocation", checkpoint).queryName(f"drain_{topic}_{abs(hash(checkpoint)) % 10**8}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def drain_topics(
    spark: SparkSession,
    source: str,
    topics: list[str],
    store_root: str,
    checkpoint_root: str,
) -> None:
    """Drain several topics at once, one independent query each, and wait for all."""
    queries = [start_drain(spark, source, t, store_root, checkpoint_root) for t in topics]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"drain of {q.name} failed") from None


def landed(spark: SparkSession, store_root: str, topic: str, publish_id: str | None = None) -> DataFrame:
    """Documents landed from a topic: all so far, or those of one publish.

    Columns: topic, partition, offset, ts, key, publish_id, status, doc (JSON text).
    """
    rows = collections.read(spark, store_root, topic, schema=StructType.fromDDL(_DRAINED.format("status")))
    return rows if publish_id is None else rows.where(F.col(PUBLISH_ID) == publish_id)


def quarantined(spark: SparkSession, store_root: str, topic: str) -> DataFrame:
    """Rejected messages of a topic: topic, partition, offset, ts, key, publish_id, reason, doc (null), value."""
    return collections.read(spark, store_root, topic + QUARANTINE_SUFFIX, schema=StructType.fromDDL(_DRAINED.format("reason") + ", value binary"))


def drained(spark: SparkSession, store_root: str, topic: str) -> DataFrame:
    """Every message drained from a topic so far: landed and quarantined, one row each.

    Columns: topic, partition, offset, status, doc (JSON text, landed rows only).
    """
    rejects = quarantined(spark, store_root, topic)
    return landed(spark, store_root, topic).where(F.col("status") == LANDED).select("topic", "partition", "offset", "status", "doc").unionByName(
        rejects.select("topic", "partition", "offset", F.col("reason").alias("status"), "doc")
    )
