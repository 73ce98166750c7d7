"""Collection backups: compressed, timestamped snapshots written straight to storage.

Each collection is written once under ``<destination>/<archive name>`` with gzip
compression and mode ``errorifexists``, so an existing archive is never
overwritten. The archive is read back and its row count compared with the count
observed while writing; any mismatch or failure fails the run. ``destination``
can be any Hadoop URI (``file://``, ``hdfs://``, ``s3a://``).
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from newsflow.functions.time import archive_name
from newsflow.plans.common import write_counted
from newsflow.session import work_dir
from newsflow.sources.tables import read_table

log = logging.getLogger("newsflow")

# Collection name -> table it is stored in.
DEFAULT_COLLECTIONS = {"news": "news_docs", "screener_polls": "screener_polls", "article_labels": "article_labels"}

MANIFEST_SCHEMA = StructType(
    [
        StructField("collection", StringType(), False),
        StructField("archive_name", StringType(), False),
        StructField("n_rows", LongType(), False),
    ]
)


def archive_collection(df: DataFrame, destination: str, name: str) -> int:
    """Write one gzip-compressed snapshot; fail if it exists or reads back short."""
    path = f"{destination.rstrip('/')}/{name}"
    written = write_counted(
        df, lambda d: d.write.mode("errorifexists").option("compression", "gzip").parquet(path), name
    )
    back = df.sparkSession.read.parquet(path).count()
    if back != written:
        raise RuntimeError(f"archive {name}: wrote {written} rows but read back {back}")
    return back


def collection_backup_job(
    spark: SparkSession,
    data_dir: str,
    database: str = "market_screener",
    run_time: str | _dt.datetime = "2024-02-01T00:00:00Z",
    collections: dict[str, str] | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Snapshot each listed collection under one shared run timestamp; return the manifest."""
    dest = destination or work_dir(spark, "backups")
    rows = []
    for collection, table in (collections or DEFAULT_COLLECTIONS).items():
        name = archive_name(database, collection, run_time)
        n = archive_collection(read_table(spark, data_dir, table), dest, name)
        log.info("archived %s as %s (%d rows)", collection, name, n)
        rows.append((collection, name, n))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
