"""Sentiment scoring on the executors.

A sentiment model is a label list plus a way to turn a batch of texts into logits;
``argmax_label`` and ``softmax_score`` do the rest. Two kinds are provided:

* ``LexiconModel``: word-count logits from a lexicon table. A label's logit is its
  bias (the row with a null term) plus, for each of its terms, weight times the
  term's occurrences among the first 512 tokens. It runs entirely as Column
  expressions, so scoring adds no Python worker, no shuffle and no join.
* ``OnnxModel`` (``newsflow.operators.transformer``): a user-supplied exported
  classifier and tokenizer, run batch-wise in an iterator pandas UDF.

``score`` is the probability of the winning label, not a signed polarity.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.scoring import argmax_label, softmax_score
from newsflow.functions.text import MAX_TOKENS, concat_text, model_tokens

# Output labels in tie-break order: the first of equal logits wins.
LABELS = ("negative", "neutral", "positive")

# The lexicon is inlined in the plan as a literal map shipped with every task.
# Past this size, scoring would bloat every task; such models belong in the
# transformer path instead.
MAX_LEXICON_TERMS = 100_000

DEFAULT_MODEL = "lex-a"


@dataclass(frozen=True)
class LexiconModel:
    """A word-count sentiment model: a bias per label, and a weight per label for each term."""

    name: str
    labels: tuple[str, ...] = LABELS
    bias: tuple[float, ...] = (0.0, 0.0, 0.0)
    terms: dict[str, tuple[float, ...]] = field(default_factory=dict)
    max_tokens: int = MAX_TOKENS

    @classmethod
    def from_table(
        cls,
        lexicon: DataFrame,
        name: str = DEFAULT_MODEL,
        labels: tuple[str, ...] = LABELS,
        max_terms: int = MAX_LEXICON_TERMS,
    ) -> "LexiconModel":
        """Load one model from a lexicon table ``(model, term, label, weight)``.

        Exact repeated rows count once. The row count is checked before anything
        reaches the driver; a missing model is an error.
        """
        rows = (
            lexicon.where(F.col("model") == F.lit(name))
            .select("term", "label", "weight")
            .distinct()
            .limit(max_terms + len(labels) + 1)
            .collect()
        )
        if not rows:
            raise ValueError(f"sentiment model {name!r} is not in the lexicon table")
        if len(rows) > max_terms + len(labels):
            raise ValueError(
                f"sentiment model {name!r} has more than {max_terms} terms; "
                "use a transformer model for vocabularies of this size"
            )
        index = {label: i for i, label in enumerate(labels)}
        bias = [0.0] * len(labels)
        terms: dict[str, list[float]] = {}
        for r in rows:
            if r["label"] not in index or r["weight"] is None:
                continue
            i = index[r["label"]]
            if r["term"] is None:
                bias[i] = float(r["weight"])
            else:
                terms.setdefault(r["term"], [0.0] * len(labels))[i] = float(r["weight"])
        return cls(name=name, labels=tuple(labels), bias=tuple(bias), terms={t: tuple(w) for t, w in terms.items()})

    def _hits(self, tokens: Column) -> Column:
        """The tokens that are terms, by a hash lookup."""
        return F.filter(tokens, lambda t: t.isin(sorted(self.terms)))

    def logits(self, text: Column) -> Column:
        """ARRAY<DOUBLE> of per-label logits for a text column (null text scores as empty).

        Few tokens are terms, so only those reach the slower search for their weights.
        """
        if not self.terms:
            return F.array(*[F.lit(float(b)) for b in self.bias])
        hits = self._hits(model_tokens(F.coalesce(text, F.lit("")), self.max_tokens))
        # One literal for all weights: the optimizer turns it into a map once, not term by term.
        weights = F.from_json(F.lit(json.dumps(self.terms)), "map<string, array<double>>")
        found = F.transform(hits, lambda t: F.element_at(weights, t))
        return F.array(*[F.lit(float(b)) + F.aggregate(found, F.lit(0.0), _label_adder(i)) for i, b in enumerate(self.bias)])

    def hit_terms(self, text: Column) -> Column:
        """ARRAY<STRING> of the lexicon terms among the model's tokens, repeats kept."""
        if not self.terms:
            return F.array().cast("array<string>")
        return self._hits(model_tokens(text, self.max_tokens))

    def term_label(self) -> dict[str, str]:
        """The label that each term speaks for most."""
        return {t: self.labels[w.index(max(w, key=abs))] for t, w in self.terms.items()}


def _label_adder(i: int):
    return lambda total, weights: total + weights[i]


def score_columns(model: LexiconModel, text: Column) -> tuple[Column, Column]:
    """(label, score) Columns for a text column."""
    logits = model.logits(text)
    return argmax_label(logits, list(model.labels)), softmax_score(logits)


def score_news(
    df: DataFrame,
    model: LexiconModel,
    text_col: str = "headline_summary",
    label_col: str = "sentiment",
    score_col: str = "score",
) -> DataFrame:
    """Add the top label and its probability to every row; all input columns are kept.

    Logits are computed once per row into a helper column, then the label and score
    are read from it.
    """
    tmp = "__logits"
    labels = list(model.labels)
    return (
        df.withColumn(tmp, model.logits(F.col(text_col)))
        .withColumn(label_col, argmax_label(tmp, labels))
        .withColumn(score_col, softmax_score(tmp))
        .drop(tmp)
    )


def with_headline_summary(df: DataFrame, out: str = "headline_summary") -> DataFrame:
    """Add the scoring text: headline and summary joined by one space."""
    return df.withColumn(out, concat_text("headline", "summary"))


def score_text(df: DataFrame, model: LexiconModel, text_col: str = "headline_summary") -> DataFrame:
    """Text, label and single-precision score only; other columns are dropped."""
    scored = score_news(df.select(text_col), model, text_col, "label", "score")
    return scored.select(text_col, "label", F.col("score").cast("float").alias("score"))
