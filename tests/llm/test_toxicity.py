"""Toxicity on made-up texts, with made-up insults that only labels reveal."""

import random
import zlib

import numpy as np

from newsflow.llm.toxicity import fit_toxicity, label_model, score_toxicity


def test_held_out_accuracy(spark, docs):
    rng = random.Random(8)
    texts, toxic = [], []
    for _ in range(900):
        words = [f"w{rng.randrange(800)}" for _ in range(60)]
        bad = rng.random() < 0.2
        if bad:
            words[5:8] = rng.sample(["idrot", "scurn", "zorbat", "glimfen", "trukka", "pelvost"], 3)
        texts.append(" ".join(words))
        toxic.append(int(bad))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    table = docs(texts)
    scored = score_toxicity(table, fit_toxicity(table, labels)).collect()
    held = [r for r in scored if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert np.mean([r.predicted == toxic[r.doc_id] for r in held]) > 0.97


def test_odd_rows_and_missing_labels(spark, docs, odd_texts):
    table = docs(odd_texts)
    for rows in ([], [(0, None), (1, 1), (1, 0), (99, 1)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        scored = score_toxicity(table, fit_toxicity(table, labels)).collect()
        assert len(scored) == len(odd_texts)
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
        assert score_toxicity(table.limit(0), fit_toxicity(table.limit(0), labels)).collect() == []


def test_unlabelled_texts_take_part_in_fitting(spark, docs):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(1600):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        if i % 5 == 0:
            words[3:6] = rng.sample(["zorbat", "glimfen", "trukka", "pelvost"], 3)
        if i < 800:
            labels.append((i, int(i % 5 == 0)))
        texts.append(" ".join(words))
    table, votes = docs(texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    alone, both = (fit_toxicity(table, votes, max_unlabelled=n) for n in (0, 25_000))
    probe = docs(["zorbat glimfen w1 w2 w3", "w4 w5 w6 w7"])
    for model in (alone, both):
        assert [r.predicted for r in score_toxicity(probe, model).orderBy("doc_id").collect()] == [1, 0]
    assert not np.array_equal(alone.weights, both.weights)


def test_label_model_weighs_repeated_opinions_once():
    rng = np.random.default_rng(3)
    label = rng.random(4000) < 0.3
    voter = lambda hit, wrong: np.where(label, rng.random(4000) < hit, rng.random(4000) < wrong).astype(int)
    good = [voter(0.85, 0.05) for _ in range(4)]
    poor = voter(0.4, 0.3)
    posterior, share = label_model(np.stack([*good, *[poor] * 6], axis=1), 0.3)
    assert np.mean((posterior >= 0.5) == label) > 0.93
    assert share[-1] < 0.3 < share[0]
