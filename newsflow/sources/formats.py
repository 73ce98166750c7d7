"""Collections in any format that Spark can write, chosen by name and options.

Text formats hold no types, so the schema is stored beside the rows, and options that keep
values whole, such as microseconds, are set unless the caller chooses otherwise. Appends go under write
ids, as in ``newsflow.sources.collections``: a retried append adds nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from newsflow.session import path_exists, read_text, replace_text
from newsflow.sources.collections import WRITE_ID, collection_path

# Options without which a format would lose part of a value, or lose a bad row in silence.
WHOLE_VALUES = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "mode": "FAILFAST"},
}


def _options(kind: str, options: dict[str, str] | None) -> dict[str, str]:
    return WHOLE_VALUES.get(kind, {}) | (options or {})


def _schema_file(root: str, collection: str) -> str:
    return f"{collection_path(root, collection)}/_schema"


def append_as(df: DataFrame, root: str, collection: str, write_id: str, kind: str, options: dict[str, str] | None = None) -> bool:
    """Append ``df`` in format ``kind``; False if ``write_id`` is there already.

    All appends need the columns and types of the first one, in any order.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{collection_path(root, collection)}/{WRITE_ID}={write_id}/_SUCCESS"):
        return False
    known = read_text(spark, _schema_file(root, collection))
    if known is None:
        replace_text(spark, _schema_file(root, collection), df.schema.json())
    else:
        types = lambda schema: {f.name: f.dataType for f in schema}
        if types(StructType.fromJson(json.loads(known))) != types(df.schema):
            raise ValueError(f"collection {collection!r} has other columns or types: {df.schema.simpleString()}")
    df.write.mode("overwrite").format(kind).options(**_options(kind, options)).save(f"{collection_path(root, collection)}/{WRITE_ID}={write_id}")
    return True


def load_as(spark: SparkSession, root: str, collection: str, kind: str, options: dict[str, str] | None = None) -> DataFrame:
    """All rows of a collection that was appended with the same ``kind`` and ``options``."""
    path = collection_path(root, collection)
    known = read_text(spark, _schema_file(root, collection))
    if known is None:
        raise FileNotFoundError(f"collection {collection!r} does not exist under {root}")
    schema = StructType.fromJson(json.loads(known)).add(WRITE_ID, StringType())
    return spark.read.format(kind).options(**_options(kind, options)).option("basePath", path).schema(schema).load(path).drop(WRITE_ID)
