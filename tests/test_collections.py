"""Collection writes, backups and topics on a scratch folder."""

import pytest
from pyspark.sql import functions as F

from newsflow.plans.backup import archive_collection
from newsflow.sources import collections
from newsflow.sources.topics import publish, read_topic


def test_write_ids_append_and_replay(spark, tmp_path):
    root = str(tmp_path)
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert collections.append(df, root, "c", "w1")
    assert collections.append(df, root, "c", "w2")
    assert not collections.append(df, root, "c", "w2")
    assert collections.read(spark, root, "c").count() == 4


def test_archive_refuses_to_overwrite(spark, tmp_path):
    df = spark.createDataFrame([(1,), (1,)], "k int")
    assert archive_collection(df, str(tmp_path), "db_c_backup_20240101_000000") == 2
    back = spark.read.parquet(str(tmp_path / "db_c_backup_20240101_000000"))
    assert back.count() == 2
    with pytest.raises(Exception):
        archive_collection(df, str(tmp_path), "db_c_backup_20240101_000000")


def test_publish_assigns_gapless_offsets(spark, tmp_path):
    path = str(tmp_path / "topic")
    msgs = spark.range(50).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("value"))
    first = publish(msgs, path, "t", n_partitions=3)
    publish(msgs, path, "t", n_partitions=3)
    assert sum(r.n_messages for r in first.collect()) == 50
    log = read_topic(spark, path, "t")
    per = log.groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("lo"),
                                       F.max("offset").alias("hi"), F.countDistinct("offset").alias("d"))
    for r in per.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.d == r.n
