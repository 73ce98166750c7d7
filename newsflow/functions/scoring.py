"""Classifier output math on logit arrays, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def argmax_label(logits: Column | str, labels: list[str]) -> Column:
    """Label of the largest logit; ties go to the first label in ``labels`` order."""
    lg = _c(logits)
    pos = F.array_position(lg, F.array_max(lg))
    return F.element_at(F.array(*[F.lit(x) for x in labels]), pos.cast("int"))


def softmax_score(logits: Column | str) -> Column:
    """Softmax probability of the winning class: ``1 / sum(exp(l - max(l)))``.

    Subtracting the maximum keeps ``exp`` from overflowing on large logits.
    """
    lg = _c(logits)
    top = F.array_max(lg)
    total = F.aggregate(lg, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - top))
    return F.lit(1.0) / total
