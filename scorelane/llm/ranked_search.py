"""Ranks all documents for each item of a query set by the terms they share (integer BM25).

The terms of the items are dealt to a few owners, rare terms first. Documents are held in
parts of bounded size, and items travel in bundles: for every part, a bundle carries the
scores that its items have collected so far, as sparse accumulators, from one owner to the
next. An owner meets the bundles in a cogroup and adds the contributions of its terms.

Each owner's greatest possible contributions are known, so a document is dropped from an
item's accumulators once it can no longer reach the item's ten best partial scores, and no
document is taken up late that could not. Frequent terms, whose owners come last, are thus
only looked up for the few documents left. Nothing that could be in the result is dropped.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from scorelane.llm.texts import ROWS, per_row, plain_words, text_bytes
from scorelane.session import cut_lineage, staged
from scorelane.sources.tables import read_table

TOP = 10
OWNERS = 6
# Items whose scores travel together, and the most bytes of item texts that are searched for at once.
BUNDLE = 64
ITEM_BYTES = 4 << 20
# A part is closed after so many documents or postings.
PART_DOCS = 8192
PART_POSTINGS = 2_000_000

POSTINGS = "part long, size int, terms binary, docs binary, units binary"
CARRIED = "part long, bundle int, items binary, docs binary, scores binary, best array<struct<item:int,score:long>>"


def _index(vocabulary: dict[bytes, int], id_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Parts of documents with the places and frequencies of the known terms, sorted by term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32

        def closed() -> pa.RecordBatch:
            order = np.argsort(np.frombuffer(terms, np.int32), kind="stable") if terms else np.zeros(0, int)
            packed = [np.frombuffer(x, np.int32)[order].tobytes() if terms else b"" for x in (terms, docs, times)]
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([ids], pa.list_(id_type)), pa.array([lengths.tobytes()]),
                 pa.array([sum(n > 0 for n in lengths)]), pa.array([sum(lengths)]), *(pa.array([x]) for x in packed)],
                ["part", "ids", "lengths", "n_docs", "n_terms", "terms", "docs", "times"])

        ids, lengths, terms, docs, times = [], array("q"), array("i"), array("i"), array("i")
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(start, ROWS).columns)):
                    words = plain_words(text)
                    found = Counter(map(vocabulary.get, words))
                    found.pop(None, None)
                    terms.extend(found)
                    times.extend(found.values())
                    docs.extend([len(ids)] * len(found))
                    ids.append(doc_id)
                    lengths.append(len(words))
                    if len(ids) == PART_DOCS or len(terms) > PART_POSTINGS:
                        yield closed()
                        part += 1
                        ids, lengths, terms, docs, times = [], array("q"), array("i"), array("i"), array("i")
        if ids:
            yield closed()

    return run


def _units(row: dict, n_docs: int, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms, documents and unweighted contributions of a part's postings."""
    terms, docs, times = (np.frombuffer(row[c], np.int32) for c in ("terms", "docs", "times"))
    length = 25 + 75 * np.frombuffer(row["lengths"], np.int64) * n_docs // max(n_terms, 1)
    times = times.astype(np.int64)
    return terms, docs, 1_000_000_000 * times // (1000 * times + 8 * length[docs])


def _term_totals(n_docs: int, n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                terms, _, units = _units(row, n_docs, n_terms)
                if len(terms):
                    known, first, count = np.unique(terms, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(known), pa.array(count), pa.array(np.maximum.reduceat(units, first))], ["term", "df", "most"])

    return run


def _owned(owners: np.ndarray, owner: int, n_docs: int, n_terms: int):
    """Postings of one owner's terms in each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                postings = _units(row, n_docs, n_terms)
                mine = owners[postings[0]] == owner
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]]), pa.array([len(row["lengths"]) // 8], pa.int32()),
                     *(pa.array([x[mine].tobytes()]) for x in postings)],
                    ["part", "size", "terms", "docs", "units"])

    return run


@dataclass(frozen=True)
class Stage:
    """What an owner adds: for each item its (term, factor) pairs and the most that can still come before and after."""

    factors: list[list[tuple[int, int]]]
    before: list[int]
    after: list[int]
    least: list[int]

    def add(self, key, carried: pa.Table, owned: pa.Table) -> pa.Table:
        held = carried.to_pylist()[0] if len(carried) else {"items": b"", "docs": b"", "scores": b""}
        items, docs, scores = (np.frombuffer(held[c], t) for c, t in (("items", np.int32), ("docs", np.int32), ("scores", np.int64)))
        post = owned.to_pylist()[0]
        terms, places, units = (np.frombuffer(post[c], t) for c, t in (("terms", np.int32), ("docs", np.int32), ("units", np.int64)))
        part, bundle = (k.as_py() for k in key)
        out, best = [], []
        for item in range(bundle * BUNDLE, min((bundle + 1) * BUNDLE, len(self.factors))):
            a, b = np.searchsorted(items, [item, item + 1])
            late = self.before[item] < self.least[item]
            if a == b and (late or not self.factors[item]):
                continue
            total = np.zeros(post["size"], np.int64)
            total[docs[a:b]] = scores[a:b]
            for term, factor in self.factors[item]:
                x, y = np.searchsorted(terms, [term, term + 1])
                total[places[x:y]] += factor * units[x:y]
            at = docs[a:b] if late else np.flatnonzero(total).astype(np.int32)
            at = at[total[at] + self.after[item] >= self.least[item]]
            out.append((np.full(len(at), item, np.int32), at, total[at]))
            best += [{"item": item, "score": s} for s in np.sort(total[at])[-TOP:].tolist()]
        packed = [b"".join(x.tobytes() for x in column) for column in zip(*out)] or [b""] * 3
        return pa.table([pa.array([part]), pa.array([bundle], pa.int32()), *(pa.array([x]) for x in packed),
                         pa.array([best], pa.list_(pa.struct([("item", pa.int32()), ("score", pa.int64())])))],
                        ["part", "bundle", "items", "docs", "scores", "best"])


def _adding(stage: Stage):
    return lambda key, carried, owned: stage.add(key, carried, owned)


def _best_of_part(items: bytes, docs: bytes, scores: bytes, ids: list) -> tuple[list[dict]]:
    """Each item's best documents of one part, equal scores by ascending id."""
    by_item: dict[int, list] = {}
    for item, doc, score in zip(*(np.frombuffer(x, t).tolist() for x, t in ((items, np.int32), (docs, np.int32), (scores, np.int64)))):
        by_item.setdefault(item, []).append((-score, ids[doc] is not None, ids[doc]))
    return ([{"item": item, "doc_id": i, "score": -minus} for item, found in by_item.items()
             for minus, _, i in sorted(found, key=lambda x: x if x[1] else (*x[:2], 0))[:TOP]],)


def _stages(items: list[Counter[int]], weight: dict[int, int], most: dict[int, int], df: dict[int, int],
            size: int) -> tuple[np.ndarray, list[Stage]]:
    """The owner of every term, and what each owner adds. Owners get equal shares of the possible scores."""
    shares: Counter[int] = Counter()
    for words in items:
        for term, n in words.items():
            shares[term] += n * weight.get(term, 0) * most.get(term, 0)
    total, sofar, owners = sum(shares.values()), 0, np.full(size, -1, np.int8)
    for term in sorted((t for t in shares if shares[t]), key=lambda t: (df[t], t)):
        owners[term] = sofar * OWNERS // total
        sofar += shares[term]
    stages, before = [], [sum(n * weight.get(t, 0) * most.get(t, 0) for t, n in words.items()) for words in items]
    for owner in range(OWNERS):
        factors = [[(t, n * weight[t]) for t, n in words.items() if owners[t] == owner] for words in items]
        after = [b - sum(f * most[t] for t, f in mine) for b, mine in zip(before, factors)]
        stages.append(Stage(factors, before, after, [1] * len(items)))
        before = after
    return owners, stages


def _search(docs: DataFrame, items: list[list[bytes]], id_type: T.DataType) -> DataFrame | None:
    """(item, doc_id, score): the best documents of every part for the numbered items; None without any terms."""
    vocabulary = {w: i for i, w in enumerate(sorted({w for words in items for w in words}))}
    index = docs.mapInArrow(
        _index(vocabulary, to_arrow_type(id_type)),
        f"part long, ids array<{id_type.simpleString()}>, lengths binary, n_docs long, n_terms long, terms binary, docs binary, times binary")
    with staged(index, "term-index") as index:
        n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        if not n_terms or not vocabulary:
            return None
        postings = index.select("part", "lengths", "terms", "docs", "times")
        totals = (postings.mapInArrow(_term_totals(n_docs, n_terms), "term int, df long, most long")
                  .groupBy("term").agg(F.sum("df").alias("df"), F.max("most").alias("most")).collect())
        weight = {r.term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r.df + 1))) for r in totals}
        owners, stages = _stages([Counter(vocabulary[w] for w in words) for words in items], weight,
                                 {r.term: r.most for r in totals}, {r.term: r.df for r in totals}, len(vocabulary))
        bundles = F.explode(F.sequence(F.lit(0), F.lit((len(items) - 1) // BUNDLE))).alias("bundle")
        carried = docs.sparkSession.createDataFrame([], CARRIED)
        least = [1] * len(items)
        for owner, stage in enumerate(stages):
            owned = postings.mapInArrow(_owned(owners, owner, n_docs, n_terms), POSTINGS).select("*", bundles)
            carried = cut_lineage(carried.groupBy("part", "bundle").cogroup(owned.groupBy("part", "bundle"))
                                  .applyInArrow(_adding(replace(stage, least=list(least))), CARRIED))
            scores = carried.select(F.explode("best").alias("best")).select("best.*")
            rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
            for row in scores.withColumn("rank", rank).where(F.col("rank") <= TOP).where(F.col("rank") == TOP).collect():
                least[row.item] = row.score
        best = per_row(lambda: _best_of_part, f"best array<struct<item:int,doc_id:{id_type.simpleString()},score:long>>")
        found = carried.drop("best").join(index.select("part", "ids"), "part")
        return cut_lineage(found.select(F.explode(best("items", "docs", "scores", "ids")["best"]).alias("best")).select("best.*"))


def ranked_search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ten best documents for each row of ``items``: item_id, rank (from 1), doc_id, score (above 0).

    Terms are runs of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased; a term that
    an item repeats counts each time. Equal scores are ranked by ascending id, a missing id first. A null
    text has no terms; repeated rows are documents, or items, of their own. Items that share no term with
    any document are not returned.

    Items are searched for in groups of about ``item_bytes`` of text, with one pass over the documents for
    each, so the tables in memory stay of that size.
    """
    queries = items.select(F.col(f"`{item_id}`").alias("item_id"), text_bytes(item_text).alias("text"))
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), text_bytes(text).alias("text"))
    parts = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes + 1
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    id_type, result = rows.schema["doc_id"].dataType, None
    for part in range(parts):
        some = queries.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect() if parts > 1 else queries.collect()
        found = _search(rows, [plain_words(bytes(r.text)) for r in some], id_type)
        if found is None:
            continue
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(some)],
                                                  T.StructType([T.StructField("item", T.IntegerType()), queries.schema["item_id"]]))
        ranked = (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP)
                  .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
        result = result.unionByName(ranked) if result else ranked
    if result is None:
        return queries.limit(0).join(rows.limit(0)).select("item_id", F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    return result


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return ranked_search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
