"""Reports over the raw topic log: rejects, partition health and re-reads from a time."""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.json import LANDED, decode_messages
from newsflow.functions.time import timestamp_literal
from newsflow.operators.sequence import with_previous
from newsflow.session import read_text, work_dir, write_text
from newsflow.sources import collections
from newsflow.sources.tables import read_table

# Offsets per bucket when walking a partition's log in order.
OFFSET_BUCKET = 100_000
DEFAULT_START = "2024-01-20T00:00:00Z"


def topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def topic_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per topic, partition and reason, with their offset range."""
    decoded = decode_messages(topic_log(spark, data_dir))
    rejected = decoded.where(F.col("status") != LANDED)
    return rejected.groupBy("topic", "partition", F.col("status").alias("reason")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def topic_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets, time span and
    messages older than the message at the next lower offset.

    Copies of one message share its offset, so offsets are reduced to one row each
    (with their copy count) before the ordered walk, which runs per offset bucket.
    """
    log = topic_log(spark, data_dir)
    per_offset = log.groupBy("topic", "partition", "offset").agg(
        F.min("ts").alias("ts"), F.count(F.lit(1)).alias("copies")
    )
    bucket = (F.col("offset") - F.pmod("offset", F.lit(OFFSET_BUCKET))) / F.lit(OFFSET_BUCKET)
    walked = with_previous(per_offset, ["topic", "partition"], ["offset"], bucket.cast("long"), ["ts"])
    late = F.when(F.col("prev_ts").isNotNull() & (F.col("ts") < F.col("prev_ts")), F.col("copies")).otherwise(0)
    out = walked.groupBy("topic", "partition").agg(
        F.sum("copies").alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("n_offsets"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(late).cast("long").alias("n_out_of_order"),
    )
    return out.select(
        "topic", "partition", F.col("n_messages").cast("long").alias("n_messages"), "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")).alias("n_missing"),
        "first_ts", "last_ts", "n_out_of_order",
    )


def messages_from_time(log: DataFrame, start: str | _dt.datetime, progress: dict[int, int] | None = None) -> DataFrame:
    """Messages at or after each partition's first offset whose time is >= ``start``.

    Like a consumer that seeks by timestamp: everything after the seek point is
    read, even messages with earlier times. Partitions with no such message give
    nothing. A partition in ``progress`` is read from the offset given there instead.
    """
    starts = log.where(F.col("ts") >= timestamp_literal(start)).groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset")
    )
    if progress:
        saved = log.sparkSession.createDataFrame(list(progress.items()), "partition int, saved long")
        starts = log.select("topic", "partition").distinct().join(starts, ["topic", "partition"], "left").join(saved, "partition", "left")
        starts = starts.select("topic", "partition", F.coalesce("saved", "start_offset").alias("start_offset"))
    return log.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("start_offset")).drop(
        "start_offset"
    )


def topic_read_from_time(
    spark: SparkSession,
    data_dir: str,
    start: str | _dt.datetime | None = None,
    topic: str = "news",
    store_root: str | None = None,
) -> DataFrame:
    """Re-read one topic from a point in time and land its valid objects.

    Landed rows go to the collection named after the topic, and the next offset of each
    partition is saved in the store. Without ``start``, a run continues from the saved
    offsets; partitions without one are read from ``DEFAULT_START``.
    """
    root = store_root or work_dir(spark, "store")
    progress_file = f"{root}/_progress/{topic}_reread.json"
    saved = {int(k): v for k, v in json.loads(read_text(spark, progress_file) or "{}").items()}
    resumed = saved if start is None else {}
    start = start or DEFAULT_START
    log = topic_log(spark, data_dir).where(F.col("topic") == topic)
    decoded = decode_messages(messages_from_time(log, start, resumed))
    out = decoded.select("partition", "offset", "status", F.to_json("doc").alias("doc"))
    # A retry starts from the same offsets, so it replaces its own rows.
    wid = f"after-{sum(resumed.values())}" if resumed else f"from-{int(timestamp_to_micros(start))}"
    collections.append(out, root, f"{topic}_reread", wid, replace_write=True)
    back = collections.read(spark, root, f"{topic}_reread", keep_write_id=True).where(
        F.col(collections.WRITE_ID) == wid
    )
    back.where(F.col("status") == LANDED).select("partition", "offset", "doc").write.mode("overwrite").parquet(
        f"{root}/{topic}/{collections.WRITE_ID}={wid}"
    )
    ends = {r["partition"]: r["next"] for r in back.groupBy("partition").agg((F.max("offset") + 1).alias("next")).collect()}
    write_text(spark, progress_file, json.dumps(saved | ends))
    return back.drop(collections.WRITE_ID)


def timestamp_to_micros(value: str | _dt.datetime) -> int:
    from newsflow.functions.time import to_utc

    return int(to_utc(value).timestamp() * 1_000_000)
