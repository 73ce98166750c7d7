"""News scored on the executors against direct calls of the classifier, text by text."""

import collections
import json

import duckdb
import numpy as np
import onnxruntime
from tokenizers import Tokenizer

from newsflow.plans.sentiment_jobs import model_sentiment_scoring


def test_scores_equal_direct_calls(spark, small):
    files = {name: bytes(content) for name, content in duckdb.sql(f"select file, content from '{small}/sentiment_classifier.parquet'").fetchall()}
    labels = json.loads(files["config.json"])["id2label"]
    tokenizer = Tokenizer.from_str(files["tokenizer.json"].decode())
    tokenizer.enable_truncation(512)
    session = onnxruntime.InferenceSession(files["model.onnx"], providers=["CPUExecutionProvider"])

    def direct(text):
        ids = np.array([tokenizer.encode(text).ids], np.int64)
        try:
            logits = session.run(None, {"input_ids": ids, "attention_mask": np.ones_like(ids)})[0][0].astype(float)
        except Exception:
            return None, None
        return labels[str(int(logits.argmax()))], round(float(1 / np.exp(logits - logits.max()).sum()), 9)

    got = model_sentiment_scoring(spark, small).collect()
    texts = [" ".join(t for t in row if t is not None) for row in duckdb.sql(f"select headline, summary from '{small}/news_docs.parquet'").fetchall()]
    assert collections.Counter(r.headline_summary for r in got) == collections.Counter(texts)
    expected = {text: direct(text) for text in set(texts)}
    assert all((r.sentiment, None if r.score is None else round(r.score, 9)) == expected[r.headline_summary] for r in got)
    assert any(r.sentiment is None for r in got) and any(r.sentiment for r in got)
