"""Sentiment scoring with a user-supplied exported classifier (ONNX) and tokenizer.

The model and tokenizer files are shipped to the executors with ``addFile`` and
loaded once per Python worker. Texts arrive in Arrow batches through an iterator
pandas UDF, are tokenised with truncation at ``max_tokens`` and padding, and run
through the model in mini-batches. The top label and its softmax probability are
returned per row.

A mini-batch that raises is retried row by row; a row the model still raises on
gets a null label and score while the rest are scored. A model that cannot be
loaded fails the job.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from newsflow.functions.text import MAX_TOKENS
from newsflow.operators.sentiment import LABELS
from newsflow.session import ship_package

MODEL_FILES = ("config.json", "model.onnx", "tokenizer.json")
_CACHE: dict[tuple[str, str], tuple[object, object]] = {}


@dataclass(frozen=True)
class OnnxModel:
    """An exported sequence classifier: ``input_ids`` and ``attention_mask`` in, logits out."""

    model_path: str
    tokenizer_path: str
    labels: tuple[str, ...] = LABELS
    max_tokens: int = MAX_TOKENS
    batch_size: int = 64

    @classmethod
    def from_table(cls, files: DataFrame) -> OnnxModel:
        """The classifier whose ``config.json``, ``model.onnx`` and ``tokenizer.json`` are the rows of ``files``
        (``file, content``). One model's files, so they fit the driver; ``addFile`` takes them to the executors."""
        content = {r["file"]: bytes(r["content"]) for r in files.where(F.col("file").isin(*MODEL_FILES)).collect()}
        config = json.loads(content["config.json"])
        folder, paths = tempfile.mkdtemp(prefix="newsflow-model-"), {}
        for name in MODEL_FILES[1:]:
            # Executors keep files by name, so different models need different names.
            paths[name] = os.path.join(folder, f"{hashlib.sha256(content[name]).hexdigest()[:16]}-{name}")
            with open(paths[name], "wb") as file:
                file.write(content[name])
        labels = config["id2label"]
        return cls(paths["model.onnx"], paths["tokenizer.json"], tuple(labels[str(i)] for i in range(len(labels))))


def _load(model_file: str, tokenizer_file: str):
    key = (model_file, tokenizer_file)
    if key not in _CACHE:
        import onnxruntime
        from tokenizers import Tokenizer

        opts = onnxruntime.SessionOptions()
        opts.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(model_file, opts, providers=["CPUExecutionProvider"])
        _CACHE[key] = (session, Tokenizer.from_file(tokenizer_file))
    return _CACHE[key]


def _score_texts(session, tokenizer, texts: list[str], max_tokens: int):
    import numpy as np

    encs = tokenizer.encode_batch(texts)
    width = max(1, min(max_tokens, max((len(e.ids) for e in encs), default=1)))
    ids = np.zeros((len(texts), width), dtype=np.int64)
    mask = np.zeros((len(texts), width), dtype=np.int64)
    for i, e in enumerate(encs):
        n = min(len(e.ids), width)
        ids[i, :n] = e.ids[:n]
        mask[i, :n] = 1
    names = {i.name for i in session.get_inputs()}
    feed = {"input_ids": ids}
    if "attention_mask" in names:
        feed["attention_mask"] = mask
    logits = session.run(None, feed)[0].astype(np.float64)
    best = logits.argmax(axis=1)
    top = logits.max(axis=1, keepdims=True)
    prob = 1.0 / np.exp(logits - top).sum(axis=1)
    return best, prob


def score_with_model(
    df: DataFrame,
    model: OnnxModel,
    text_col: str = "headline_summary",
    label_col: str = "sentiment",
    score_col: str = "score",
) -> DataFrame:
    """Add the model's top label and its probability; every input column is kept."""
    ship_package(df.sparkSession)
    sc = df.sparkSession.sparkContext
    sc.addFile(model.model_path)
    sc.addFile(model.tokenizer_path)
    model_name = os.path.basename(model.model_path)
    tok_name = os.path.basename(model.tokenizer_path)
    labels = list(model.labels)
    max_tokens, batch_size = model.max_tokens, model.batch_size

    @pandas_udf("label string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        session, tokenizer = _load(SparkFiles.get(model_name), SparkFiles.get(tok_name))
        tokenizer.enable_truncation(max_tokens)
        for texts in batches:
            values = texts.fillna("").astype(str).tolist()
            out_label: list[str | None] = [None] * len(values)
            out_score: list[float | None] = [None] * len(values)
            for start in range(0, len(values), batch_size):
                chunk = values[start:start + batch_size]
                try:
                    best, prob = _score_texts(session, tokenizer, chunk, max_tokens)
                    pairs = list(zip(best.tolist(), prob.tolist()))
                except Exception:
                    pairs = []
                    for text in chunk:
                        try:
                            b, p = _score_texts(session, tokenizer, [text], max_tokens)
                            pairs.append((int(b[0]), float(p[0])))
                        except Exception:
                            pairs.append((None, None))
                for i, (b, p) in enumerate(pairs):
                    out_label[start + i] = labels[b] if b is not None else None
                    out_score[start + i] = p
            yield pd.DataFrame({"label": out_label, "score": out_score})

    tmp = "__prediction"
    # Non-deterministic, so the optimizer never evaluates the model twice per row.
    scored = df.withColumn(tmp, classify.asNondeterministic()(F.col(text_col)))
    return scored.withColumn(label_col, F.col(f"{tmp}.label")).withColumn(score_col, F.col(f"{tmp}.score")).drop(tmp)

