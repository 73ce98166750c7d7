"""newsflow: a Spark-native pipeline for financial news and stock-screener feeds.

The package lands feed responses and topic messages as collections, scores news
for sentiment on the executors, archives collections, and answers the reporting
questions a data team asks of those tables. Every job is a plan of DataFrame
operations; nothing is collected to the driver except small, size-checked models.

Layout:

* ``functions``  Column -> Column helpers (text, strict JSON, time, scoring math).
* ``sources``    table, collection, topic and feed readers and writers.
* ``operators``  DataFrame -> DataFrame building blocks (dedup, scoring, sketches...).
* ``plans``      end-to-end batch jobs and reports, each ``(spark, data_dir, ...)``.
* ``streaming``  Structured Streaming drains and continuous reports over topics.
"""

from newsflow.session import prepare, work_dir

__all__ = ["prepare", "work_dir"]
