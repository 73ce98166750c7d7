"""Collections on files: an append-only bag of rows per collection.

Layout: ``<root>/<collection>/write_id=<id>/part-*.parquet``. Each write goes under
its own write id; a new id appends. A streaming micro-batch that is replayed finds its id
committed and adds nothing. A batch job that runs again replaces what it wrote under its
id. Readers see the union of all committed writes.

A whole collection can be swapped for another at once: the new one is written beside it, then a
pointer file, ``<root>/_current/<collection>``, moves. Later reads and appends follow the pointer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from newsflow.session import path_exists, read_text, replace_text

WRITE_ID = "write_id"


def collection_path(root: str, collection: str) -> str:
    return f"{root.rstrip('/')}/{collection}"


def live_path(spark: SparkSession, root: str, collection: str) -> str:
    """The folder that holds the collection now."""
    return read_text(spark, f"{root.rstrip('/')}/_current/{collection}") or collection_path(root, collection)


def append(
    df: DataFrame,
    root: str,
    collection: str,
    write_id: str,
    partition_by: list[str] | None = None,
    compression: str = "snappy",
    replace_write: bool = False,
) -> bool:
    """Append ``df`` to a collection under ``write_id``.

    When that write id has already committed, ``replace_write`` puts ``df`` in its place;
    otherwise nothing is written and the result is False.
    """
    spark = df.sparkSession
    target = f"{live_path(spark, root, collection)}/{WRITE_ID}={write_id}"
    if not replace_write and path_exists(spark, f"{target}/_SUCCESS"):
        return False
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return True


def read(
    spark: SparkSession,
    root: str,
    collection: str,
    schema: StructType | None = None,
    keep_write_id: bool = False,
) -> DataFrame:
    """Read every committed write of a collection.

    An empty collection has no file to infer a schema from, so pass ``schema`` when
    the collection may be empty.
    """
    path = live_path(spark, root, collection)
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(f"collection {collection!r} does not exist under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(StructType(list(schema.fields) + [StructField(WRITE_ID, StringType(), True)]))
    df = reader.parquet(path)
    return df if keep_write_id else df.drop(WRITE_ID)


def replace(df: DataFrame, root: str, collection: str, compression: str = "snappy") -> None:
    """Replace a whole collection with ``df`` in one write (a full rebuild).

    Rows from earlier backfills under the same name are removed by Spark's
    overwrite mode; appends under other write ids are left alone.
    """
    df.write.mode("overwrite").option("compression", compression).parquet(
        f"{live_path(df.sparkSession, root, collection)}/{WRITE_ID}=full"
    )


def swap(df: DataFrame, root: str, collection: str, write_id: str, n_rows: int) -> None:
    """Put ``df`` in place of the whole collection, appends included, once it is written with ``n_rows`` rows.

    Until then, and after a failure, readers see the collection as it was. The old files stay where they are.
    """
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/_versions/{collection}/{uuid.uuid4().hex}"
    df.write.parquet(f"{version}/{WRITE_ID}={write_id}")
    written = spark.read.parquet(f"{version}/{WRITE_ID}={write_id}").count()
    if written != n_rows:
        raise RuntimeError(f"collection {collection!r} is unchanged: {written} rows were written instead of {n_rows}")
    replace_text(spark, f"{root.rstrip('/')}/_current/{collection}", version)
