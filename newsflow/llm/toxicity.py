"""Toxicity scores from weak supervision.

Many cheap voters look at each text: lists of words that human labels tie to toxic texts, and
patterns (such a word aimed at the reader, or spelt with symbols). A generative label
model, fitted by expectation maximisation over the voters' answers, estimates how often each
voter fires on toxic and on clean texts. Voters that agree beyond what the label explains are
discounted, so that ten copies of one opinion don't count ten times. The model's posterior
labels train a linear classifier over the vocabulary's words, and the classifier scores
every text from its words alone.

A human label is one more voter, which has no answer for most texts; the others label those.
At most ``max_labelled`` labelled and ``max_unlabelled`` other documents are used for fitting, chosen
by a hash of their id; every document is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.words import word_hashes
from newsflow.session import ship_package
from newsflow.sources.tables import read_table

# Words that address the reader: English, German, French, Spanish.
ADDRESS = "you your u ur du dich dir dein deine ihr tu toi te ton ta vous eres ti tus"
NEAR = 3  # words between a listed word and the one that it is aimed at, at most

# Letters written as digits or symbols.
LEET = str.maketrans("013457@$!", "oieastasi")

PREFIX_BYTES = 7
VOTER_GROUPS = 8
SIZE_MARKS = np.arange(16, dtype=np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, a weight for each, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def held_out(doc_id: Column) -> Column:
    """The fifth of the ids whose labels are never used for fitting."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _pattern_votes(text: str, listed: np.ndarray) -> list[bool]:
    """Whether a listed word is aimed at the reader, and whether one is spelt with digits or symbols."""
    words = word_hashes(text)
    bad, reader = (np.flatnonzero(np.isin(words, some)) for some in (listed, word_hashes(ADDRESS)))
    aimed = len(bad) and np.any(np.searchsorted(reader, bad - NEAR) < np.searchsorted(reader, bad + NEAR, side="right"))
    disguised = " ".join(w.translate(LEET) for w in re.findall(r"(?=\w*[\d@$!])[\w@$!]{4,}", text.lower()))
    return [bool(aimed), bool(np.isin(word_hashes(disguised), listed).any())]


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashes of a text's words and word beginnings, and marks of its size.

    Long texts hold more suspicious word beginnings by chance. There is a mark for each power of
    two that the number of hashes reaches, so the classifier can weigh that.
    """
    words, starts = word_hashes(text, PREFIX_BYTES)
    found = np.unique(np.concatenate([words, starts]))
    return np.concatenate([SIZE_MARKS[: max(0, len(found).bit_length() - 6)], found])


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probability of label 1 for each row, and each voter's weight.

    ``votes`` has a row per text and a column per voter: 1 fires, 0 doesn't, -1 abstains.
    Each voter fires with one probability on label 1 and another on label 0; both are
    estimated together with the labels. A voter's evidence is divided by one plus its
    correlation, given the label, with the other voters.
    """
    fires, says = votes == 1, votes >= 0
    # Voters that are nearly copies of each other start with one voice together.
    rest = fires - fires.mean(axis=0)
    size = np.sqrt((rest**2).sum(axis=0)) + 1e-9
    share = 1 / np.maximum(1, (np.clip((rest.T @ rest) / np.outer(size, size), 0, 1) ** 8).sum(axis=0))
    # Start from the voters' agreement, so that the share of label 1 is near the prior.
    voices = fires @ share
    middle = max(np.quantile(voices, 1 - prior), 0.5 * share.min())
    p = voices**2 / (voices**2 + middle**2)
    for step in range(rounds):
        rates = []
        for q, base in ((p, 0.6), (1 - p, 0.02)):
            mass = q @ says
            rates.append((q @ fires + 2 * base) / (mass + 2))
        on, off = (np.clip(r, 1e-4, 1 - 1e-4) for r in rates)
        if step in (5, 20):
            expected = np.outer(p, on) + np.outer(1 - p, off)
            rest = np.where(says, fires - expected, 0)
            size = np.sqrt((rest**2).sum(axis=0)) + 1e-9
            alike = np.clip((rest.T @ rest) / np.outer(size, size), 0, 1)
            np.fill_diagonal(alike, 0)
            share = 1 / (1 + alike.sum(axis=0))
        odds = np.log(prior / (1 - prior)) + np.where(fires, np.log(on / off), 0) @ share
        odds += np.where(says & ~fires, np.log((1 - on) / (1 - off)), 0) @ share
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - p).max() < 1e-5:
            break
        p = new
    return p, share


def _fit_linear(rows: np.ndarray, cols: np.ndarray, n: int, width: int, target: np.ndarray, penalty: float = 0.3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels over 0/1 features given as (row, column) pairs,
    by accelerated gradient descent with a ridge penalty."""
    bias = float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    w = seen_w = np.zeros(width)
    seen_b = bias
    # Step per feature: the bound on the curvature that its rows' feature counts give.
    load = np.bincount(rows, minlength=n) + 1
    rate_w = 1 / (np.bincount(cols, load[rows], minlength=width) / 4 + penalty)
    rate_b = 4 / load.sum()
    for k in range(steps):
        z = bias + np.bincount(rows, w[cols], minlength=n)
        gap = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - target
        new_w = w - rate_w * (np.bincount(cols, gap[rows], minlength=width) + penalty * w)
        new_b = bias - rate_b * gap.sum()
        keep = k / (k + 3)
        w, bias, seen_w, seen_b = new_w + keep * (new_w - seen_w), new_b + keep * (new_b - seen_b), new_w, new_b
    return seen_w, float(seen_b)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 25_000, max_unlabelled: int = 25_000) -> ToxicityModel:
    """Fit the label model and the classifier.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic`` (0 or 1; null rows are
    ignored, of several labels of a document the highest counts). Rows of ``held_out`` ids are not
    used, neither label nor text. The vocabulary is every word tied to the label beyond chance. Without any labelled
    document, all texts get one low score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    others = docs.select("doc_id").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(max_unlabelled)
    others = others.distinct().join(chosen, "doc_id", "left_anti").withColumn("toxic", F.lit(-1))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.unionByName(others)), "doc_id")

    def count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_features(t) for t in batch["text"]]
            sizes = [len(x) for x in found]
            hashes, place = np.unique(np.concatenate(found), return_inverse=True)
            toxic = np.repeat(batch["toxic"].to_numpy(float), sizes)
            yield pd.DataFrame({"feature": hashes.view(np.int64), "toxic": np.bincount(place, toxic, len(hashes)).astype(np.int64), "n": np.bincount(place, minlength=len(hashes))})

    total = chosen.agg(F.count("toxic").alias("n"), F.sum("toxic").alias("toxic")).first()
    n, toxic = total["n"] or 0, total["toxic"] or 0
    base = (toxic + 1) / (n + 2)
    lift = (F.col("toxic") + base) / (F.col("n") + 1)
    z = (F.col("toxic") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base) + 0.25)
    vocabulary = (
        labelled.mapInPandas(count_features, "feature long, toxic long, n long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .where(F.col("toxic") >= 2)
        .select("feature", lift.alias("lift"), z.alias("z"))
        .where(F.col("z") >= 3)
        .toPandas()
    )
    if vocabulary.empty:
        return ToxicityModel(SIZE_MARKS, np.zeros(len(SIZE_MARKS)), -3.0)
    features = np.unique(np.concatenate([vocabulary["feature"].to_numpy(np.int64).view(np.uint64), SIZE_MARKS]))
    # Words seen often, and nearly only in toxic texts, become voters, dealt out to several lists.
    sure = np.sort(vocabulary.loc[vocabulary["lift"] >= 0.8, "feature"].to_numpy(np.int64).view(np.uint64))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, label in zip(batch["text"], batch["toxic"]):
                own = text_features(text)
                induced = np.bincount((own[np.isin(own, sure)] % np.uint64(VOTER_GROUPS)).astype(int), minlength=VOTER_GROUPS) > 0
                out.append(([int(label), *map(int, _pattern_votes(text or "", sure)), *map(int, induced)], np.flatnonzero(np.isin(features, own)).astype(np.int32).tobytes()))
            yield pd.DataFrame(out, columns=["votes", "features"])

    seen = sample.orderBy("doc_id").mapInPandas(vote, "votes array<int>, features binary").toPandas()
    posterior, _ = label_model(np.array(seen["votes"].tolist()), base)
    rows = np.repeat(np.arange(len(seen), dtype=np.int32), [len(x) // 4 for x in seen["features"]])
    cols = np.frombuffer(b"".join(seen["features"]), np.int32)
    weights, bias = _fit_linear(rows, cols, len(seen), len(features), posterior)
    return ToxicityModel(features, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to every row of ``docs``,
    from its ``text`` alone. Null and empty texts get the score of a text without any
    known word. Columns of the same names are replaced."""
    ship_package(docs.sparkSession)
    features, weights, bias = model.features, model.weights, model.bias

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = np.empty(len(batch))
            for i, text in enumerate(batch):
                own = text_features(text)
                at = np.minimum(np.searchsorted(features, own), len(features) - 1)
                out[i] = bias + weights[at[features[at] == own]].sum()
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return docs.withColumn("score", F.pandas_udf(score, "double")("text")).withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document, with whether its label was held out from fitting."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")
