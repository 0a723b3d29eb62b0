"""Benchmark passages in documents, by Wu-Manber search over words.

Patterns are all windows of ``window`` consecutive words of the benchmark's items. A window
position in a document is judged by its last two words (the block): a shift table says how
far the next possible end of a pattern is, so most words are never looked at. Where the
shift is zero, patterns with this ending are looked up by ending and beginning, and compared
with the document word by word.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.texts import per_row, plain_words, text_bytes
from scorelane.session import cut_lineage
from scorelane.sources.tables import read_table

WINDOW = 10
# Bytes of benchmark texts searched for in one pass over the documents.
PATTERN_BYTES = 8 * 1024 * 1024

Words = tuple[bytes, ...]


class Patterns:
    """Shift table and buckets for patterns of one length."""

    def __init__(self, size: int, patterns: dict[Words, list[str]]):
        self.size = size
        self.block = block = min(2, size)
        self.far = size - block + 1
        self.shift: dict[Words, int] = {}
        self.buckets: dict[Words, dict[Words, list[tuple[list[bytes], list[str]]]]] = defaultdict(lambda: defaultdict(list))
        for words, items in patterns.items():
            for end in range(block, size + 1):
                ending = words[end - block : end]
                self.shift[ending] = min(self.shift.get(ending, self.far), size - end)
            self.buckets[words[-block:]][words[:block]].append((list(words), items))

    def search(self, words: list[bytes]):
        """(start, items) of each place where a pattern stands."""
        size, block, far, shift, buckets = self.size, self.block, self.far, self.shift.get, self.buckets
        end, total = size, len(words)
        while end <= total:
            ending = tuple(words[end - block : end])
            step = shift(ending, far)
            if step == 0:
                start, step = end - size, 1
                for pattern, items in buckets[ending].get(tuple(words[start : start + block]), ()):
                    if words[start:end] == pattern:
                        yield start, items
            end += step


def pattern_tables(items: list[tuple[str | None, bytes]], window: int = WINDOW) -> list[Patterns]:
    """Tables for all windows of the items; an item of fewer words, but not none, is one window."""
    by_size: dict[int, dict[Words, list[str]]] = defaultdict(lambda: defaultdict(list))
    for item, text in items:
        words = tuple(plain_words(text))
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            found = by_size[size][words[start : start + size]]
            if item is not None and item not in found:
                found.append(item)
    return [Patterns(size, patterns) for size, patterns in by_size.items()]


def _search(items: list[tuple[str | None, bytes]], window: int):
    def make():
        tables = pattern_tables(items, window)

        def each(text: bytes, before: dict | None) -> tuple[int, list[dict], list[str]]:
            words = plain_words(text)
            found = set(before["items"]) if before else set()
            places = [(s["start"], s["end"]) for s in before["spans"]] if before else []
            for table in tables:
                for start, names in table.search(words):
                    found.update(names)
                    places.append((start, start + table.size))
            spans: list[dict] = []
            for start, end in sorted(places):
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": start, "end": end})
            return len(words), spans, sorted(found)

        return each

    return make


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", window: int = WINDOW, pattern_bytes: int = PATTERN_BYTES) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found``: n_words, spans, items.

    ``spans`` are the word positions [start, end) that lie in any occurrence of a benchmark
    window, ``items`` the sorted ids (as text) of the items whose windows occur. Null texts have
    no words; an item without an id marks words but is not listed.

    The benchmark is searched for in parts of at most about ``pattern_bytes`` of text, one pass
    over the documents for each, so the tables in an executor's memory stay of that size.
    """
    schema = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("id"), text_bytes(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // pattern_bytes + 1
    rows = docs.select(F.struct("*").alias("row"), F.lit(None).cast(f"struct<{schema}>").alias("found"))
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) if parts > 1 else items
        search = per_row(_search([(r.id, bytes(r.text)) for r in some.collect()], window), schema)
        value = F.coalesce(F.col("row").getField(text).cast("binary"), F.lit(b""))
        rows = rows.select("row", search(value, F.col("found")).alias("found"))
        if part < parts - 1:
            rows = cut_lineage(rows)
    return rows


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in which no window of the benchmark occurs."""
    return benchmark_overlap(docs, benchmark, **options).where(F.size("found.spans") == 0).select("row.*")


def document_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = benchmark_overlap(read_table(spark, tables, "documents").select("doc_id", "text"),
                              read_table(spark, tables, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("row.doc_id", "found.n_words", hit.alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
