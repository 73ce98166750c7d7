"""Parquet tables of a data folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.session import prepare


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Scans are lazy: filters and projections applied later reach
    the Parquet reader as pushed filters and a pruned read schema."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))
