"""Bounded samples of labelled documents, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold for each id: CRC-32 of its text form, modulo ``folds``. A missing id is in fold 0."""
    return F.coalesce(F.crc32(F.col(f"`{doc_id}`").cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int,
                    doc_id: str = "doc_id") -> DataFrame:
    """``docs`` beside ``_label`` (double), for at most ``rows`` labelled ids in the order of a hash.

    ``usable`` is a condition on the labels' columns. A null label is no label; of an id that is
    labelled more than once the largest label counts. Only the ids are sampled and broadcast,
    at most ``rows`` of them. A column of ``docs`` with the name ``_label`` gives way.
    """
    ids = (labels.where(usable & F.col(f"`{label}`").isNotNull() & F.col(f"`{doc_id}`").isNotNull())
           .groupBy(doc_id).agg(F.max(F.col(f"`{label}`").cast("double")).alias("_label"))
           .orderBy(F.xxhash64(doc_id), doc_id).limit(rows))
    return docs.drop("_label").join(F.broadcast(ids), doc_id)


class Adam:
    """Adam steps for a list of NumPy arrays, changed in place."""

    def __init__(self, values, rate: float):
        self.values, self.rate, self.steps = values, rate, 0
        self.mean = [v * 0 for v in values]
        self.square = [v * 0 for v in values]

    def step(self, gradients) -> None:
        self.steps += 1
        for value, gradient, mean, square in zip(self.values, gradients, self.mean, self.square):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            value -= self.rate * (mean / (1 - 0.9**self.steps)) / ((square / (1 - 0.999**self.steps)) ** 0.5 + 1e-8)
