"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Labels are known for documents only. Every sentence gets a probability from its hashed words
and word beginnings, which inflected forms share, and a document is toxic if any sentence is: its probability is the noisy-or of theirs.
Fitting this to the documents' labels teaches the model which sentences offend.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.labelled import Adam, fold, labelled_sample
from scorelane.llm.texts import PLAIN, per_row, text_bytes
from scorelane.sources.tables import read_table

WORD_BITS = 18
# Most labelled documents that a model is fitted to.
SAMPLE_ROWS = 8_000
FOLDS = 3
HELD_OUT = 1
TOXIC = 0.7
STEPS = 120
BEGINNING = 6
# Fewest labelled documents that a word must occur in to get a weight.
LEAST_DOCUMENTS = 4

# Words as in plain_words; marks that end a sentence become line ends.
_SENTENCES = bytes(0x0A if c in b".!?\n" else PLAIN[c] for c in range(256))


def sentence_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings of a text, and the number of them in each of its sentences."""
    hashed, sizes = [], []
    for sentence in text.translate(_SENTENCES).split(b"\n"):
        words = sentence.split()
        before = len(hashed)
        hashed += map(crc32, words)
        hashed += [crc32(w[:BEGINNING], 1) for w in words if len(w) > BEGINNING]
        sizes.append(len(hashed) - before)
    return np.array(hashed, np.int64) & ((1 << WORD_BITS) - 1), np.array(sizes, np.int64)


@dataclass
class SentenceModel:
    """Weights of hashed words and a constant."""

    weights: np.ndarray
    constant: float

    def sentences(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds and size of each sentence; one without words has odds of nought."""
        words, sizes = sentence_words(text)
        totals = np.concatenate([[0.0], np.cumsum(self.weights[words])])
        ends = np.cumsum(sizes)
        return np.where(sizes > 0, self.constant + totals[ends] - totals[ends - sizes], -np.inf), sizes

    def score(self, odds: np.ndarray) -> float:
        """Noisy-or of the sentences' probabilities."""
        return float(-np.expm1(-np.logaddexp(0, odds).sum()))


def fit(words: np.ndarray, sizes: np.ndarray, documents: np.ndarray, labels: np.ndarray,
        steps: int = STEPS, penalty: float = 1e-4) -> SentenceModel:
    """A model fitted to sentences, given as their words one after another, and the document of each.

    A penalty on the size of the weights first selects the words that speak for label 1; their
    weights are then fitted again without it. All other words have weight nought.
    """
    documents, sizes = documents[sizes > 0], sizes[sizes > 0]
    model, constant = SentenceModel(np.zeros(1 << WORD_BITS), -5.0), np.array([-5.0])
    if not len(sizes):
        return model
    known, words = np.unique(words, return_inverse=True)
    pairs = np.unique(words * np.int64(len(labels)) + np.repeat(documents, sizes))
    usable = np.bincount(pairs // len(labels), minlength=len(known)) >= LEAST_DOCUMENTS
    weights, first = np.zeros(len(known)), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    for size in (penalty, 0):
        adam = Adam([weights, constant], 0.3)
        for _ in range(steps):
            z = constant[0] + np.add.reduceat(weights[words], first)
            total = np.bincount(documents, np.logaddexp(0, z), len(labels))
            pull = np.where(labels > 0.5, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0) / len(labels)
            each = pull[documents] / (1 + np.exp(-np.clip(z, -50, 50)))
            slope = np.bincount(words, np.repeat(each, sizes), len(known))
            slope = np.where(weights != 0, slope + size * np.sign(weights), np.sign(slope) * np.maximum(np.abs(slope) - size, 0))
            before = weights.copy()
            adam.step([slope * usable, np.array([each.sum()])])
            weights[before * weights < 0] = 0
        usable &= weights > 0.5
        weights *= usable
    model.weights[known], model.constant = weights, float(constant[0])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                 folds: int = FOLDS, held_out: int = HELD_OUT, rows: int = SAMPLE_ROWS) -> SentenceModel:
    """A model of ``label`` from at most ``rows`` labelled documents outside the fold ``held_out``."""
    make = per_row(lambda: lambda t: tuple(a.tolist() for a in sentence_words(t)), "words array<int>, sizes array<int>")
    sample = labelled_sample(docs, labels, label, fold(doc_id, folds) != held_out, rows, doc_id)
    found = sample.select("_label", make(text_bytes(text)).alias("f")).select("_label", "f.words", "f.sizes").toArrow()
    words, sizes = (found[c].combine_chunks() for c in ("words", "sizes"))
    return fit(np.asarray(words.flatten()), np.asarray(sizes.flatten()),
               np.repeat(np.arange(len(sizes)), np.asarray(sizes.value_lengths())), np.asarray(found["_label"]))


def _score(model: SentenceModel):
    def each(text: bytes) -> tuple[float, list[dict]]:
        odds, _ = model.sentences(text)
        offending, spans = np.flatnonzero(odds > 0), []
        if len(offending):
            ends = np.cumsum([len(s) + 1 for s in text.translate(_SENTENCES).split(b"\n")])
            for i in offending.tolist():
                start = int(ends[i - 1]) if i else 0
                spans.append({"start": start, "end": int(ends[i]) - 1, "score": float(1 / (1 + np.exp(-odds[i]))),
                              "text": text[start : int(ends[i]) - 1].decode("utf-8", "replace").strip()})
        return model.score(odds), spans

    return each


def toxicity(docs: DataFrame, model: SentenceModel, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``score`` from 0 to 1, and the offending ``sentences``.

    These are the sentences that are more likely toxic than not: byte positions in the UTF-8 text,
    score and text. A null or empty text has score 0 and no sentences.
    """
    score = per_row(lambda: _score(model), "score double, sentences array<struct<start:long,end:long,score:double,text:string>>")
    return docs.select(F.struct("*").alias("row"), score(text_bytes(text)).alias("found")).select("row", "found.*")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; the held-out fold took no part in the fitting."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = toxicity(docs, fit_toxicity(docs, read_table(spark, tables, "labels")))
    return scored.select("row.doc_id", (fold("row`.`doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"),
                         F.size("sentences").cast("long").alias("n_offending"))
