"""Match two topics over time: news messages wait for a screener snapshot that lists their stock.

Both topics are streamed by one query. What a micro-batch brings, news and listings alike, is
kept in a table cut by the hour; the batch then looks at its own hours and those within reach.
Whenever news or listing is new, the pair is written to a log of matches, whose earliest listing
per message is the result. So it doesn't matter which topic or partition is read first, how the
messages fall into batches, or where a stopped run goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsflow.functions.json import LANDED, array_field, decode_messages, string_field, variant_kind
from newsflow.functions.text import symbol_of
from newsflow.functions.time import SECONDS_PER_HOUR, floor_div
from newsflow.operators.nearest import with_nearest_events
from newsflow.session import work_dir
from newsflow.sources import collections
from newsflow.sources.tables import table_path
from newsflow.sources.topics import BATCH_BYTES, topic_stream
from newsflow.streaming.reports import run_stream

HOUR = SECONDS_PER_HOUR * 1_000_000
SEEN, MATCHES = "news_and_listings", "news_gainer_matches"
_SEEN = "partition int, offset long, symbol string, at long, hour long"
_MATCH = "partition int, offset long, symbol string, at long, listed_at long"


def listed_symbols(doc: str = "doc") -> F.Column:
    """The distinct symbols that a landed screener snapshot lists."""
    quotes = F.filter(array_field(F.col(doc), "quotes"), lambda q: variant_kind(q) == "object")
    return F.array_distinct(F.array_compact(F.transform(quotes, lambda q: string_field(q, "symbol"))))


def _news_and_listings(news: DataFrame, screens: DataFrame) -> DataFrame:
    """Both topics in one shape: symbol and time; only news have ``partition`` and ``offset``."""
    at = F.unix_micros("ts").alias("at")
    news = decode_messages(news).where(F.col("status") == LANDED)
    news = news.select("partition", "offset", symbol_of(string_field(F.col("doc"), "related")).alias("symbol"), at).where("symbol is not null")
    screens = decode_messages(screens).where(F.col("status") == LANDED)
    none = F.lit(None)
    listings = screens.select(none.cast("int").alias("partition"), none.cast("long").alias("offset"), F.explode(listed_symbols()).alias("symbol"), at)
    return news.unionByName(listings).withColumn("hour", floor_div(F.col("at"), HOUR))


def match_news_to_listings(spark: SparkSession, news: DataFrame, screens: DataFrame, store_root: str, within: int) -> DataFrame:
    """Stream raw messages of both topics and return all matches under ``store_root`` so far.

    One row per news message whose symbol is listed from its own time to ``within`` seconds later:
    ``partition, offset, symbol, news_ts, listed_ts`` (the earliest such listing).
    """
    reach = -(-within // SECONDS_PER_HOUR)

    def match(batch: DataFrame, write_id: str) -> None:
        collections.append(batch.hint("rebalance", "hour"), store_root, SEEN, write_id, partition_by=["hour"])
        seen = collections.read(spark, store_root, SEEN, StructType.fromDDL(_SEEN), keep_write_id=True)
        new = F.col(collections.WRITE_ID) == write_id
        # As many rows as the batch has hours, whatever its size.
        hours = [r.hour for r in seen.where(new).select("hour").distinct().collect()]
        near = seen.where(F.col("hour").isin(sorted({h + k for h in hours for k in range(-reach, reach + 1)})))
        near = near.select("partition", "offset", "symbol", "at", new.alias("new"))
        listings = near.where("offset is null")
        pairs = with_nearest_events(near.where("offset is not null"), listings, "symbol", F.struct("at", "new"), HOUR, same_time_is_after=True)
        found = pairs.where(F.col("after.at") <= F.col("at") + within * 1_000_000).where(F.col("new") | F.col("after.new"))
        collections.append(found.select("partition", "offset", "symbol", "at", F.col("after.at").alias("listed_at")), store_root, MATCHES, write_id)

    run_stream(spark, _news_and_listings(news, screens), MATCHES, match, store_root)
    matches = collections.read(spark, store_root, MATCHES, StructType.fromDDL(_MATCH))
    first = matches.groupBy("partition", "offset", "symbol", "at").agg(F.min("listed_at").alias("listed_at"))
    return first.select("partition", "offset", "symbol", F.timestamp_micros("at").alias("news_ts"), F.timestamp_micros("listed_at").alias("listed_ts"))


def streaming_news_gainer_match(
    spark: SparkSession, data_dir: str, within: int = SECONDS_PER_HOUR, store_root: str | None = None, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """News messages whose stock appears on a screener list within the next hour, and when it does."""
    source = table_path(data_dir, "topic_messages")
    news, screens = (topic_stream(spark, source, topic, batch_bytes) for topic in ("news", "market_screen"))
    return match_news_to_listings(spark, news, screens, store_root or work_dir(spark, "streams"), within)
