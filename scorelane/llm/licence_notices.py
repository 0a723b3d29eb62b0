"""Licence notices in documents, exact or with a few typing errors.

A notice with at most ``k`` errors contains at least one of ``k + 1`` parts of its phrase
unchanged. These parts are looked up as plain strings, which is fast; only around them the
``regex`` library matches the phrase with a bounded number of errors and reports the span.
A place consists of whole words: letters in them beyond the phrase count as errors.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.texts import per_row, plain_words, text_bytes
from scorelane.sources.tables import read_table


@dataclass(frozen=True)
class Notice:
    """A label and its phrase. Words in ``fixed`` tell licences apart and must stand unchanged."""

    label: str
    phrase: str
    errors: int = 2
    fixed: tuple[str, ...] = ()


NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("apache-2", "apache license version 2", 2, ("2",)),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("gpl", "gnu general public license", 3),
    Notice("bsd", "under the bsd license", 2, ("bsd",)),
    Notice("mpl-2", "mozilla public license version 2", 3, ("2",)),
    Notice("cc-by-sa", "cc by sa", 0),
)


class Search:
    """Finds the notices in texts of lower-cased words."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.notices = []
        for notice in notices:
            phrase, parts = notice.phrase.encode(), notice.errors + 1
            cuts = [len(phrase) * i // parts for i in range(parts + 1)]
            fuzzy = regex.compile(b"(?b) ((?:" + regex.escape(phrase) + b"){e<=%d}) " % notice.errors)
            fixed = {w.encode() for w in notice.fixed}
            self.notices.append((notice, phrase, [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])], fuzzy, fixed))

    def find(self, words: list[bytes]) -> list[dict]:
        """Label, first word, number of words, errors and text of each place, in order of notices and places."""
        text, found = b" " + b" ".join(words) + b" ", []
        begins: list[int] = []
        for notice, phrase, parts, fuzzy, fixed in self.notices:
            taken = []
            at = text.find(b" " + phrase + b" ")
            while at >= 0:
                taken.append((at + 1, at + 1 + len(phrase), 0))
                at = text.find(b" " + phrase + b" ", at + 1)
            covered = bytearray(len(text)) if notice.errors else bytearray()
            for start, end, _ in taken if notice.errors else ():
                covered[start:end] = b"\1" * (end - start)
            for offset, part in parts if notice.errors else ():
                at = text.find(part)
                while at >= 0:
                    start = max(0, at - offset - notice.errors - 1)
                    if not covered[at]:
                        match = fuzzy.search(text, start, at - offset + len(phrase) + notice.errors + 1)
                        # Places without errors are known already.
                        if match and any(match.fuzzy_counts) and fixed <= {*match[1].split()}:
                            taken.append((*match.span(1), sum(match.fuzzy_counts)))
                            covered[match.start(1) : match.end(1)] = b"\1" * (match.end(1) - match.start(1))
                    at = text.find(part, at + 1)
            if taken and not begins:
                begins = list(accumulate((len(w) + 1 for w in words), initial=1))
            for start, end, errors in taken:
                span = text[start:end].strip()
                found.append({"label": notice.label, "first_word": bisect_right(begins, text.index(span, start)) - 1,
                              "n_words": len(span.split()), "errors": errors,
                              "confidence": 1 - errors / len(phrase), "text": span.decode("utf-8", "replace")})
        return found


def licence_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_words`` and ``notices``: label, first_word, n_words, errors, confidence, text.

    Places are counted in words from 0. A phrase without errors stands as whole words. Null texts
    have no words.
    """
    def make():
        search = Search(notices)

        def each(value: bytes) -> tuple[int, list[dict]]:
            words = plain_words(value)
            return len(words), search.find(words)

        return each

    find = per_row(make, "n_words long, notices array<struct<label:string,first_word:long,n_words:long,errors:long,"
                         "confidence:double,text:string>>")
    return docs.select(F.struct("*").alias("row"), find(text_bytes(text)).alias("found")).select("row", "found.*")


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named in every document: places of the plain phrases, and labels with and without errors."""
    found = licence_notices(read_table(spark, tables, "documents").select("doc_id", "text"))
    base = F.filter("notices", lambda n: (n["errors"] == 0) & n["label"].isin("mit", "apache-2", "cc-by-nc"))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    starts = F.transform(base, lambda n: n["first_word"])
    return found.select("row.doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("notices", lambda n: n["confidence"])), F.lit(0.0)).alias("score"))
