"""Content and boilerplate lines by a linear-chain conditional random field.

Every line is described by a few binned statistics of its form. The model scores the bins and
which label follows which, and Viterbi decoding finds the best labels for all lines of a document
together. Plain counts of the text (repeated lines, repeated passages, symbols) go with them.
"""

from __future__ import annotations

from bisect import bisect
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.labelled import Adam, labelled_sample
from scorelane.llm.texts import per_row, text_bytes
from scorelane.sources.tables import read_table

# Most labelled documents that the model is fitted to.
SAMPLE_ROWS = 4_000
STEPS = 150
# Passes in which the lines of poor documents are labelled anew.
PASSES = 3
CONTENT_SHARE = 0.5
FEWEST_WORDS = 20
REPEATED_PERCENT = 30
WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_MARKS = b".,;:!?'\"()-@^~{}[]\\/=+_" + _SYMBOLS
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_SPACE_OR_LATER_BYTE = b"\x20\t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_SHARES = (0.005, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
_AMOUNTS = (1, 2, 4, 8, 16, 32, 64, 128)
BINS = 9
STATISTICS = 8
# Odd multipliers that tell the places of a window apart.
_PLACES = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(64)], np.uint64)


def line_bins(lines: list[bytes]) -> np.ndarray:
    """For each line, the bins of its statistics, numbered through."""
    rows = []
    for line in lines:
        words = line.split()
        n, size = max(1, len(words)), max(1, len(line))
        left = lambda chars: len(line.translate(None, chars))
        upper = len(line) - left(_UPPER)
        rows.append((bisect(_AMOUNTS, len(words)), bisect(_SHARES, (len(line) - left(_SYMBOLS)) / n),
                     bisect(_SHARES, (len(line) - left(_MARKS)) / size), bisect(_SHARES, upper / max(1, upper + len(line) - left(_LOWER))),
                     bisect(_SHARES, len(set(words)) / n), bisect(_AMOUNTS, size / n), line.rstrip()[-1:] in b".!?",
                     bisect(_SHARES, line.count(b"!") / n)))
    return np.array(rows, np.int64).reshape(-1, STATISTICS) + BINS * np.arange(STATISTICS)


@dataclass
class LineModel:
    """Scores in favour of content: of each bin, and of each pair of labels that follow one another."""

    weights: np.ndarray
    follows: np.ndarray

    def decode(self, bins: np.ndarray) -> np.ndarray:
        """The best labels of a document's lines (1: content)."""
        scores = self.weights[bins].sum(axis=1).tolist()
        if not scores:
            return np.zeros(0, np.int64)
        (a, b), (c, d) = self.follows.tolist()
        back, poor, good = [], 0.0, scores[0]
        for score in scores[1:]:
            back.append((poor + a < good + c, poor + b < good + d))
            poor, good = max(poor + a, good + c), max(poor + b, good + d) + score
        labels = [int(good >= poor)]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return np.array(labels[::-1])


def _gradient(scores: np.ndarray, real: np.ndarray, follows: np.ndarray, labels: np.ndarray):
    """Gradients of the negative log-likelihood by line and by pair of labels (forward-backward)."""
    rows, length = scores.shape
    emit = np.stack([np.zeros_like(scores), scores], axis=2)
    ahead, behind = np.zeros((rows, length, 2)), np.zeros((rows, length, 2))
    ahead[:, 0] = emit[:, 0]
    for t in range(1, length):
        step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + follows, axis=1) + emit[:, t]
        ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        step = np.logaddexp.reduce(follows + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        behind[:, t] = np.where(real[:, t + 1, None], step, 0)
    norm = np.logaddexp.reduce(ahead[:, -1], axis=1)
    line = (np.exp(ahead[:, :, 1] + behind[:, :, 1] - norm[:, None]) - labels) * real
    pair = np.exp(ahead[:, :-1, :, None] + follows + (emit[:, 1:] + behind[:, 1:])[:, :, None, :] - norm[:, None, None, None])
    joined = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[:, :-1][joined], labels[:, 1:][joined]), 1)
    return line, (pair * joined[:, :, None, None]).sum(axis=(0, 1)) - seen


def fit(bins: list[np.ndarray], good: np.ndarray, steps: int = STEPS, passes: int = PASSES) -> LineModel:
    """A model fitted to documents of which only the quality is known.

    Lines of good documents are content. Those of poor ones start as boilerplate and are labelled
    anew by the model of each pass, so that ordinary lines between them count as content.
    """
    model = LineModel(np.zeros(BINS * STATISTICS), np.zeros((2, 2)))
    labels = [np.full(len(b), int(g)) for b, g in zip(bins, good)]
    used = [i for i, b in enumerate(bins) if len(b)]
    if not used or good.min() == good.max():
        return LineModel(model.weights + 1.0, model.follows)
    for _ in range(passes):
        parts = [(i, a) for i in used for a in range(0, len(bins[i]), 64)]
        length = max(len(bins[i][a : a + 64]) for i, a in parts)
        inside = np.zeros((len(parts), length), bool)
        y, x = np.zeros((len(parts), length), int), np.zeros((len(parts), length, STATISTICS), int)
        for row, (i, a) in enumerate(parts):
            n = len(bins[i][a : a + 64])
            inside[row, :n], y[row, :n], x[row, :n] = True, labels[i][a : a + 64], bins[i][a : a + 64]
        lines, flat = inside.sum(), x[inside]
        adam = Adam([model.weights, model.follows], 0.1)
        for _ in range(steps):
            line, pair = _gradient(model.weights[x].sum(axis=2), inside, model.follows, y)
            slope = np.bincount(flat.ravel(), np.repeat(line[inside], STATISTICS), len(model.weights))
            adam.step([slope / lines + 1e-4 * model.weights, pair / lines + 1e-4 * model.follows])
        labels = [np.ones(len(b), int) if g else model.decode(b) for b, g in zip(bins, good)]
    return model


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words that occurs more than once, the first one included.

    Windows are compared by 64-bit hashes.
    """
    total = len(words) - window + 1
    if total < 2 or len(set(words)) == len(words):
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    ids = np.zeros(total, np.uint64)
    for i in range(window):
        ids += hashes[i : i + total] * _PLACES[i % 64]
    order = np.argsort(ids)
    same = ids[order[1:]] == ids[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    return int(window + np.minimum(np.diff(starts), window).sum())


def _measures(model: LineModel | None):
    def each(text: bytes) -> tuple[int, int, int, int, int, int, str]:
        words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
        labels = model.decode(line_bins(lines)).tolist()
        content = [line for line, label in zip(lines, labels) if label]
        return (len(words), len(text.translate(None, _SPACE_OR_LATER_BYTE)), len(text) - len(text.translate(None, _SYMBOLS)),
                len(lines) - len(set(lines)), repeated_words(words), sum(len(line.split()) for line in content),
                b"\n".join(content).decode("utf-8", "replace"))

    return each


def fit_lines(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
              rows: int = SAMPLE_ROWS) -> LineModel:
    """A model of content lines from at most ``rows`` labelled documents; only line statistics leave the executors."""
    make = per_row(lambda: lambda t: (line_bins([x for x in t.split(b"\n") if x.strip()]).ravel().tolist(),), "bins array<int>")
    sample = labelled_sample(docs, labels, label, F.lit(True), rows, doc_id)
    found = sample.select("_label", make(text_bytes(text))["bins"].alias("bins")).toArrow()
    return fit([np.array(b.as_py(), int).reshape(-1, STATISTICS) for b in found["bins"]], np.asarray(found["_label"]) > 0.5)


def labelled_lines(docs: DataFrame, model: LineModel, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and counts of its text, with the words and the text of its content lines.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: any of ``#*$%&|<>``;
    ``n_dup_lines``: lines equal to an earlier one, blank ones apart; ``n_repeat_words``: words in
    windows of eight that occur again; ``content_words`` and ``content``. A null text has none.
    """
    measure = per_row(lambda: _measures(model), "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                                "n_repeat_words long, content_words long, content string")
    return docs.select(F.struct("*").alias("row"), measure(text_bytes(text)).alias("found")).select("row", "found.*")


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document and whether it is kept: enough words, few repeats, and mostly content."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = labelled_lines(docs, fit_lines(docs, read_table(spark, tables, "labels")))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"),
                        (~failed & (F.col("content_words") >= CONTENT_SHARE * F.col("n_words"))).alias("kept"),
                        "content_words")
