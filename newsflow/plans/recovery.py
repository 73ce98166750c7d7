"""Jobs that keep, restore and recover collections: restore from an archive, replay of damaged messages, other
storage formats, and the history of each article."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.json import leading_object
from newsflow.functions.time import archive_name, archive_stamp, timestamp_literal, utc_day_of_ts
from newsflow.operators.sequence import with_previous, with_running_count
from newsflow.plans.ingest_jobs import TOPICS, topic_drain_job
from newsflow.session import list_folder, path_exists, work_dir
from newsflow.sources import collections
from newsflow.sources.formats import append_as, load_as
from newsflow.sources.tables import read_table
from newsflow.streaming.drain import RECOVERED, landed, quarantined

log = logging.getLogger("newsflow")

VERSIONS_PER_TASK = 100_000


def restore_collection(
    spark: SparkSession, archives: str, store_root: str, collection: str, restore_time: str | dt.datetime, database: str = "market_screener"
) -> DataFrame:
    """Replace a collection by its newest archive taken at or before ``restore_time``, and return it.

    ``archives`` is the folder that ``collection_backup_job`` writes to. Unfinished archives don't count. Readers
    see the old collection until the whole archive is written and counted. Nothing changes if no archive is old enough.
    """
    stem = archive_name(database, collection, restore_time).removesuffix(archive_stamp(restore_time))
    stamps = [name.removeprefix(stem) for name in list_folder(spark, archives) if name.startswith(stem)]
    stamps = [s for s in stamps if s <= archive_stamp(restore_time) and path_exists(spark, f"{archives}/{stem}{s}/_SUCCESS")]
    if not stamps:
        raise FileNotFoundError(f"no archive of {collection!r} from {restore_time} or before in {archives}")
    archive = spark.read.parquet(f"{archives}/{stem}{max(stamps)}")
    collections.swap(archive, store_root, collection, f"restored-{max(stamps)}", archive.count())
    log.info("restored %s from %s%s", collection, stem, max(stamps))
    return collections.read(spark, store_root, collection)


def replay_quarantine(spark: SparkSession, store_root: str, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Land the rejected messages that begin with a whole JSON object, without what follows it.

    Recovered objects are appended to the topic's collection with status ``recovered``, unless an earlier run did so;
    all messages stay in quarantine with their reason. Returns one row per rejected message:
    ``topic, partition, offset, reason, recovered, doc``.
    """
    results = []
    for topic in topics:
        doc = F.to_json(leading_object("value"))
        rejects = quarantined(spark, store_root, topic).withColumn("doc", doc)
        before = landed(spark, store_root, topic).where(F.col("status") == RECOVERED).select("partition", "offset")
        found = rejects.where("doc is not null").join(before, ["partition", "offset"], "left_anti")
        found = found.withColumn("status", F.lit(RECOVERED)).select(*landed(spark, store_root, topic).columns)
        collections.append(found, store_root, topic, f"replay-{uuid.uuid4().hex}")
        results.append(rejects.select("topic", "partition", "offset", "reason", F.col("doc").isNotNull().alias("recovered"), "doc"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def quarantine_replay_job(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Drain the recorded topics, then recover what can be from the messages they rejected."""
    root = store_root or work_dir(spark, "store")
    topic_drain_job(spark, data_dir, store_root=root)
    return replay_quarantine(spark, root)


def collection_format_job(
    spark: SparkSession,
    data_dir: str,
    kind: str = "json",
    options: dict[str, str] | None = None,
    split_at: str | dt.datetime = "2024-01-16T00:00:00Z",
    store_root: str | None = None,
) -> DataFrame:
    """Copy the news collection to a store in another format, in two appends, and load it back.

    Documents stored before ``split_at`` are appended first. ``options`` are the format's own, used for writing and
    reading alike; text is compressed with gzip by default. A retry over the same ``store_root`` adds nothing.
    """
    root = store_root or work_dir(spark, "store")
    options = {"compression": "gzip"} if options is None and kind == "json" else options
    news = read_table(spark, data_dir, "news_docs")
    early = F.col("ingested_at") < timestamp_literal(split_at)
    for name, part in (("early", news.where(early)), ("late", news.where(~early))):
        append_as(part, root, "news", name, kind, options)
    return load_as(spark, root, "news", kind, options)


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every article's content, and when it was valid.

    An article's stored copies are read in order of ``ingested_at`` and ``_id``; a version starts where the content, which is
    every column but ``_id``, ``id`` and ``ingested_at``, differs from the copy before. Returns ``id, version, _id`` (of the
    first copy), ``valid_from, valid_to`` (null for the last), ``changed`` (names of columns) and ``n_copies``. Only digests
    of the content are compared, in parts by day, so an article stored very often is spread over tasks.
    """
    news = read_table(spark, data_dir, "news_docs").where("id is not null")
    names = sorted(c for c in news.columns if c not in ("_id", "id", "ingested_at"))
    content = F.array(*[F.unhex(F.md5(F.col(c).cast("string"))) for c in names])
    copies = news.select("id", "_id", "ingested_at", content.alias("content"))
    order, day = ["ingested_at", "_id"], utc_day_of_ts("ingested_at")
    beside = with_previous(copies, ["id"], order, day, ["content"])
    differs = lambda name, i: ~F.get("content", i).eqNullSafe(F.get("prev_content", i))
    changed = F.when(F.col("prev_content").isNull(), F.array().cast("array<string>")).otherwise(F.filter(F.array(*map(F.lit, names)), differs))
    marked = beside.select("id", *order, changed.alias("changed"), (F.col("prev_content").isNull() | (F.size(changed) > 0)).alias("new"))
    numbered = with_running_count(marked, ["id"], order, day, F.col("new"), "version")
    versions = numbered.groupBy("id", "version").agg(F.min(F.struct(*order, "changed")).alias("first"), F.count("version").alias("n_copies"))
    backwards = versions.withColumns({"valid_from": F.col("first.ingested_at"), "back": -F.col("version")})
    ended = with_previous(backwards, ["id"], ["back"], F.floor(F.col("back") / VERSIONS_PER_TASK), ["valid_from"])
    return ended.select(
        "id", F.col("version").cast("int").alias("version"), "first._id", "valid_from", F.col("prev_valid_from").alias("valid_to"), "first.changed", "n_copies"
    )
