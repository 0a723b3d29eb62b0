"""Groups spelling variants: rare words that are one letter away from a much more frequent one.

Comparing all words, or looking up every one-letter change of every word over the whole
alphabet, costs too much for a large vocabulary. Words are therefore reduced first: each
letter becomes one of a few symbols. Two words that differ by one inserted, deleted or
replaced letter reduce to strings that are equal or differ by one such change, so

1. every reduced word is spread to the strings one change away from it,
2. these meet the reduced vocabulary in a join, which leaves few pairs, and
3. the pairs are verified on the original words.

Texts are only read to count their words; everything after that grows with the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelane.llm.texts import ROWS, per_row, text_bytes
from scorelane.session import cut_lineage

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "012345"
MIN_LETTERS = 6
MIN_COUNT = 5
# A variant's form is at least so many times as frequent.
RATIO = 5
# Different words that a task counts before it passes them on.
WORDS = 200_000


def _count(min_letters: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    letters = re.compile("[a-zÀ-ÿ]{%d,}" % min_letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                for text in batch.column(0).slice(start, ROWS).to_pylist():
                    counts.update(letters.findall(text.lower().decode("utf-8", "replace")))
                    if len(counts) > most:
                        yield pa.RecordBatch.from_arrays([pa.array(counts), pa.array(counts.values(), pa.int64())], ["word", "n"])
                        counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return run


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n): runs of at least ``min_letters`` letters a-z and U+00C0 to U+00FF, with their number in all texts.

    Only A-Z is lower-cased. A null text has no words; repeated rows count each time.
    """
    found = docs.select(text_bytes(text).alias("text")).mapInArrow(_count(min_letters, WORDS), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def one_change_away(word: str, symbols: str) -> set[str]:
    """``word`` and the strings that differ from it by one deleted symbol, or one replaced by a later one.

    These are the changes of one direction. The others lead back from the changed strings, so of any
    two words that are one change apart exactly one has the other in its list.
    """
    parts = [(word[:i], word[i], word[i + 1:]) for i in range(len(word))]
    return {word, *(a + b for a, _, b in parts), *(a + s + b for a, old, b in parts for s in symbols if s > old)}


def near_words(words: DataFrame, symbols: str = SYMBOLS) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``words`` (word, n) that are exactly one letter apart, in both directions.

    ``symbols`` are what letters are reduced to: more of them mean longer lists of changes and
    fewer pairs to verify, which pays off for vocabularies of many millions.
    """
    reduced = F.translate("word", LETTERS, "".join(symbols[i % len(symbols)] for i in range(len(LETTERS))))
    words = cut_lineage(words.select("word", "n", reduced.alias("reduced")))
    # The list is short but grows many times over when it is spread, so many tasks share it.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vocabulary = words.select("reduced").distinct().repartition(tasks)
    changes = per_row(lambda: lambda word: (list(one_change_away(word, symbols)),), "near array<string>")
    met = (vocabulary.select("reduced", F.explode(changes("reduced")["near"]).alias("near_reduced"))
           .join(vocabulary.select(F.col("reduced").alias("near_reduced")), "near_reduced"))
    others = words.select(F.col("reduced").alias("near_reduced"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = (words.join(met, "reduced").join(others, "near_reduced")
             .where((F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)))
    # Words of one reduced form meet from both sides already.
    back = F.array(F.struct("word", "n", "near", "near_n"), F.when(
        F.col("reduced") != F.col("near_reduced"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                                            F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(F.explode(F.filter(back, lambda pair: pair.isNotNull())).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends. Every pass doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO, symbols: str = SYMBOLS) -> DataFrame:
    """One row per word of at least ``min_letters`` letters that occurs ``min_count`` times in all texts.

    * ``n``: its occurrences; ``n_near``: how many other such words are one letter away;
    * ``form``, ``form_n``: the most frequent of those, the first in code-point order among equals,
      if it occurs at least ``ratio`` times as often as the word; otherwise null;
    * ``root``: where following the forms ends; the word itself if it has no form.

    ``ratio`` must be above 1, so that forms cannot lead back to a word. Without texts the result is empty.
    """
    words = cut_lineage(word_counts(docs, text, min_letters).where(F.col("n") >= min_count))
    near = near_words(words, symbols).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    clear = -F.col("best.minus") >= ratio * F.col("n")
    found = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(clear, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, -F.col("best.minus")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
