"""Documents to training sequences: drop toxic texts, keep one of each group of near
copies, mix the sources to their weights, pack the rest into sequences.

Each stage takes the documents that the one before it kept, and is written as Parquet
before the next one starts, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.llm.mixing import mix_documents
from newsflow.llm.near_duplicates import near_duplicate_classes
from newsflow.llm.packing import default_tokenizer, document_pieces, pack_pieces
from newsflow.llm.tables import stored
from newsflow.llm.toxicity import fit_toxicity, score_toxicity
from newsflow.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't flag."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs.select(*COLUMNS), model).where("predicted = 0").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of rows that repeat an id, one stays; rows without an id stay.
    """
    docs = docs.select(*COLUMNS)
    kept = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(*COLUMNS).unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs.select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_pieces(document_pieces(docs, default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns what the last one makes."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
