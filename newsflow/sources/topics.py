"""Topics: an append-only log of messages ``(topic, partition, offset, ts, key, value)``.

Two back ends with the same columns:

* Kafka, through Spark's own ``kafka`` source and sink (``kafka_stream``,
  ``publish(..., kafka_servers=...)``); needs the Kafka connector on the classpath.
* A folder of Parquet files, the offline default. Each publish adds a folder named for
  its publish id; streaming reads them with the file source, which records the files it
  has processed in the query checkpoint, so a restarted drain continues after the last
  file it committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.session import path_exists, work_dir

DEFAULT_PARTITIONS = 8
PUBLISH_ID = "publish_id"
# A drain takes a backlog in micro-batches of about this many bytes of files.
BATCH_BYTES = 64 << 30

_LOG = f"topic string, partition int, offset long, ts timestamp, key string, value binary, {PUBLISH_ID} string"


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for a path that may name a single Parquet file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None


def read_topic(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """The whole log of a file-backed topic as a batch DataFrame."""
    df = spark.read.parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def topic_stream(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream a file-backed topic from its earliest message.

    ``path`` is the topic folder, or a single Parquet file holding a recorded log. A micro-batch
    takes whole files of about ``batch_bytes`` together, at least one.
    """
    folder, name = _split_file(spark, path)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if name:
        reader = reader.option("pathGlobFilter", name)
    df = reader.parquet(folder)
    return df.where(F.col("topic") == topic) if topic else df


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Stream Kafka topics with the columns of the file-backed log."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), F.col("key").cast("string").alias("key"), "value"
    )


def publish(
    df: DataFrame,
    path: str | None,
    topic: str,
    value_col: str = "value",
    key_col: str | None = None,
    ts_col: str | None = None,
    n_partitions: int = DEFAULT_PARTITIONS,
    kafka_servers: str | None = None,
    publish_id: str | None = None,
) -> DataFrame:
    """Publish one message per row and return the delivery report.

    The report has one row per (topic, partition) with the number of messages
    delivered. A message's partition is a hash of its key (or of its value when there is
    no key). With ``kafka_servers`` the rows go to Kafka, which assigns offsets; otherwise
    they are added to the topic folder ``path``, where offsets continue each partition's
    log without gaps. A publish that is retried under the same ``publish_id`` adds nothing
    to the folder and returns the first report. One publisher writes to a folder at a time.
    """
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    ts = F.col(ts_col).cast("timestamp") if ts_col else F.current_timestamp()
    msgs = df.select(key.alias("key"), F.col(value_col).cast("binary").alias("value"), ts.alias("ts"))
    part = F.pmod(F.xxhash64(F.coalesce(F.col("key").cast("binary"), F.col("value"))), F.lit(n_partitions)).cast("int")
    msgs = msgs.withColumn("partition", part)
    if kafka_servers:
        return _publish_to_kafka(msgs, topic, n_partitions, kafka_servers)
    if path is None:
        raise ValueError("publish needs a topic folder or Kafka servers")
    spark = df.sparkSession
    publish_id = publish_id or f"p{uuid.uuid4().hex}"
    target = f"{path}/{PUBLISH_ID}={publish_id}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        numbered = _with_offsets(msgs, _next_offsets(spark, path, topic, publish_id))
        numbered.select(F.lit(topic).alias("topic"), "partition", "offset", "ts", "key", "value").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n_messages"))


def _publish_to_kafka(msgs: DataFrame, topic: str, n_partitions: int, servers: str) -> DataFrame:
    """Write to Kafka, counting each partition's messages during the write."""
    delivered = Observation()
    counts = [F.count_if(F.col("partition") == i).alias(str(i)) for i in range(n_partitions)]
    (
        msgs.observe(delivered, *counts)
        .select("key", "value", "partition")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
    rows = [(topic, int(i), n) for i, n in delivered.get.items() if n]
    return msgs.sparkSession.createDataFrame(rows, "topic string, partition int, n_messages long")


def _next_offsets(spark: SparkSession, path: str, topic: str, publish_id: str) -> DataFrame:
    """``partition, base``: where the log goes on after all publishes but ``publish_id``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "partition int, base long")
    log = spark.read.schema(_LOG).parquet(path).where((F.col("topic") == topic) & (F.col(PUBLISH_ID) != publish_id))
    return log.groupBy("partition").agg((F.max("offset") + 1).alias("base"))


def _with_offsets(msgs: DataFrame, base: DataFrame) -> DataFrame:
    """Add ``offset``, gapless in each partition from its ``base`` on.

    Messages are first written as they come, each task's in order of partition and time. A row's
    place in its file, plus the messages of earlier files, is its offset, so no partition's
    messages are ever sorted or counted in one task.
    """
    spark = msgs.sparkSession
    staged = work_dir(spark, "messages")
    msgs.sortWithinPartitions("partition", "ts").write.parquet(staged)
    placed = spark.read.parquet(staged).select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    runs = placed.groupBy("partition", "file").agg(F.min("row").alias("first"), F.count("row").alias("n"))
    earlier = Window.partitionBy("partition").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(base, "partition", "left")
    shift = (F.coalesce("base", F.lit(0)) + F.col("before") - F.col("first")).alias("shift")
    return placed.join(runs.select("partition", "file", shift), ["partition", "file"]).withColumn("offset", F.col("row") + F.col("shift"))
