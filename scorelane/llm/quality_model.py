"""Quality of documents by a factorisation machine.

Features are hashed words, structure statistics of the text and its metadata. The model adds
to a linear score the interaction of every pair of features, as the product of two short
vectors. The sum over all pairs equals half of the squared sum less the sum of squares in each
dimension, so a text is scored in time proportional to its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.labelled import Adam, fold, labelled_sample
from scorelane.llm.texts import per_row, plain_words, text_bytes
from scorelane.sources.tables import read_table

WORD_BITS = 16
BINS = 16
FACTORS = 8
# Most labelled documents that a model is fitted to.
SAMPLE_ROWS = 8_000
FOLDS = 5
ACCEPTED = 0.3
EPOCHS = 15
BATCH = 128
# Fewest steps, however few documents there are.
STEPS = 300

_UPPER, _LOWER, _DIGITS = (bytes(range(a, b + 1)) for a, b in ((65, 90), (97, 122), (48, 57)))
_SYMBOLS = b"#*$%&|<>@^~{}[]\\/=+_"
_MARKS = b".,;:!?'\"()-"
# Upper ends of the bins of shares; other statistics are binned by powers of two.
_SHARES = np.array([0.001, 0.005, 0.01, 0.02, 0.04, 0.08, 0.12, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.95])


def features(text: bytes, metadata: tuple[float | None, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features: its distinct words, then one bin for each statistic."""
    words = plain_words(text)
    distinct = set(words)
    hashed = np.fromiter(map(crc32, distinct), np.int64, len(distinct)) & ((1 << WORD_BITS) - 1)
    count = lambda chars: len(text) - len(text.translate(None, chars))
    lines = [line for line in text.split(b"\n") if line.strip()]
    size, tokens = max(1, len(text)), max(1, len(text.split()))
    upper = count(_UPPER)
    shares = [upper / max(1, upper + count(_LOWER)), count(_DIGITS) / size, count(_SYMBOLS) / size, count(_MARKS) / size,
              count(b"!") / tokens, count(b"|") / tokens, len(distinct) / max(1, len(words)),
              1 - len(set(lines)) / max(1, len(lines)), sum(line.rstrip()[-1:] in b".!?" for line in lines) / max(1, len(lines))]
    amounts = [len(words), len(lines), size / tokens, *metadata]
    bins = [*np.searchsorted(_SHARES, shares), *(0 if a is None else min(BINS - 1, int(a).bit_length()) for a in amounts)]
    index = np.concatenate([hashed, (1 << WORD_BITS) + BINS * np.arange(len(bins)) + bins])
    values = np.ones(len(index), np.float32)
    values[: len(hashed)] = 1 / np.sqrt(max(1, len(hashed)))
    return index.astype(np.int32), values


@dataclass
class FactorisationMachine:
    """``weights`` and ``factors`` of the features, and a constant."""

    constant: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, index: np.ndarray, values: np.ndarray) -> float:
        """Probability of the label 1."""
        each = self.factors[index] * values[:, None]
        total = each.sum(axis=0)
        z = self.constant[0] + self.weights[index] @ values + 0.5 * (total @ total - (each * each).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(index: np.ndarray, values: np.ndarray, sizes: np.ndarray, labels: np.ndarray, metadata: int = 0,
        epochs: int = EPOCHS) -> FactorisationMachine:
    """A model fitted to documents given as their features, one after another, and the number of each."""
    rng = np.random.default_rng(0)
    width = (1 << WORD_BITS) + BINS * (12 + metadata)
    share = min(0.99, max(0.01, labels.mean())) if len(labels) else 0.5
    model = FactorisationMachine(np.array([np.log(share / (1 - share))]), np.zeros(width),
                                 rng.normal(0, 0.02, (width, FACTORS)))
    ends = np.cumsum(sizes)
    adam = Adam([model.constant, model.weights, model.factors], 0.01)
    rounds = max(epochs, STEPS // -(-len(sizes) // BATCH)) if len(sizes) else 0
    for _ in range(rounds):
        order = rng.permutation(len(sizes))
        for start in range(0, len(order), BATCH):
            rows = order[start : start + BATCH]
            at = np.concatenate([np.arange(ends[r] - sizes[r], ends[r]) for r in rows])
            i, x, row = index[at], values[at].astype(float), np.repeat(np.arange(len(rows)), sizes[rows])
            first = np.concatenate([[0], np.cumsum(sizes[rows])[:-1]])
            each = model.factors[i] * x[:, None]
            total = np.add.reduceat(each, first)
            z = (model.constant[0] + np.add.reduceat(model.weights[i] * x, first)
                 + 0.5 * ((total * total).sum(axis=1) - np.add.reduceat((each * each).sum(axis=1), first)))
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[rows]) / len(rows)
            pull = (error[row] * x)[:, None] * (total[row] - each)
            adam.step([np.array([error.sum()]),
                       np.bincount(i, error[row] * x, width) + 1e-5 * model.weights,
                       np.stack([np.bincount(i, p, width) for p in pull.T], axis=1) + 1e-5 * model.factors])
    return model


def _metadata(columns: tuple[str, ...]):
    return F.array(*[F.greatest(F.col(f"`{c}`").cast("double"), F.lit(0.0)) for c in columns]).cast("array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                metadata: tuple[str, ...] = ("n_chars",), folds: int = FOLDS, rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """A model of ``label`` from at most ``rows`` labelled documents outside fold 0 of ``folds``.

    Only their features leave the executors. Without any labelled document the model gives all
    texts the same score.
    """
    make = per_row(lambda: lambda t, m: tuple(a.tolist() for a in features(t, tuple(m))), "index array<int>, values array<float>")
    sample = labelled_sample(docs, labels, label, fold(doc_id, folds) != 0, rows, doc_id)
    found = sample.select("_label", make(text_bytes(text), _metadata(metadata)).alias("f")).select(
        "_label", "f.index", "f.values").toArrow().combine_chunks()
    index, values = (found[c].combine_chunks() for c in ("index", "values"))
    return fit(np.asarray(index.flatten()), np.asarray(values.flatten()), np.asarray(index.value_lengths()),
               np.asarray(found["_label"]), len(metadata))


def quality_scores(docs: DataFrame, model: FactorisationMachine, text: str = "text",
                   metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``score``, from 0 to 1. Null texts are scored as empty ones."""
    score = per_row(lambda: lambda t, m: (model.score(*features(t, tuple(m))),), "score double")
    return docs.select(F.struct("*").alias("row"), score(text_bytes(text), _metadata(metadata))["score"].alias("score"))


def accepted_documents(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED, **options) -> DataFrame:
    """The rows of ``docs`` that score at least ``accepted`` under a model fitted to the labelled ones."""
    return quality_scores(docs, fit_quality(docs, labels, **options)).where(F.col("score") >= accepted).select("row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; fold 0 took no part in the fitting."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "n_chars")
    scored = quality_scores(docs, fit_quality(docs, read_table(spark, tables, "labels"))).select("row.doc_id", "score")
    return scored.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
