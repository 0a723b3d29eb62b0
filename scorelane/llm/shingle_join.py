"""Links documents whose sets of word shingles are nearly equal (Jaccard similarity).

Equal sets are one set, however many documents have it. For the others an inverted index is
kept over each set's rarest shingles: two sets that reach the similarity share one of them,
and the first that they share stands early enough in both.

* Skipping by position: a shingle's list is stored in blocks of similar set sizes. Where a
  shingle stands in a set bounds how large a partner may be, so a set only meets the blocks
  within that range.
* Answers of similar sets: each block has a leader, and its other sets are compared with the
  leader first. Sets linked to it are then known to belong together, and need no comparison
  among themselves. For the remaining pairs, what both share with the leader bounds what they
  share with each other, which settles many without reading either set again.

The groups found are those of all links; only links inside a group are left out. Shingles are
compared by 64-bit hashes, sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelane.llm.components import components
from scorelane.llm.texts import ROWS, per_row, spaced_words, text_bytes
from scorelane.operators.joins import bounded
from scorelane.session import cut_lineage, staged
from scorelane.sources.tables import read_table

SHINGLE_WORDS = 3
PERCENT = 90
# Shingles are counted in so many buckets, which are summed in blocks.
BUCKETS, BLOCKS = 1 << 18, 16
# Hashes of words, or of sets, that a task remembers.
REMEMBERED = 500_000
# Columns of the first pass: a document's set, or a block of a task's counts.
NAMED = ["id", "n", "high", "low", "part", "block", "counts"]

# The set that most documents have leads a block: near copies mostly stem from it. Others take turns.
LEADING = "struct(-copies, xxhash64(token, node))"

Batches = Iterator[pa.RecordBatch]


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: bytes, size: int, words: _Words) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer, none if it has none."""
    found = spaced_words(text)
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    size = min(size, len(found))
    if not size:
        return hashes
    mixed = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _name(found: np.ndarray) -> np.ndarray:
    """A set's 128-bit name, as two integers."""
    return np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64)


def _sets(size: int) -> Callable[[], Callable[[bytes], tuple]]:
    def make():
        words = _Words()

        def each(text: bytes) -> tuple:
            found = shingle_set(text, size, words)
            return (len(found), *_name(found).tolist())

        return each

    return make


def _named_and_counted(size: int) -> Callable[[Batches], Batches]:
    """The size and name of every document's set, then in how many of the task's sets a shingle of each bucket is."""

    def run(batches: Batches) -> Batches:
        words, total, ids = _Words(), np.zeros(BUCKETS, np.int64), None
        for batch in batches:
            ids = batch.schema.field(0).type
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                sets = [shingle_set(t, size, words) for t in rows.column(1).to_pylist()]
                total += np.bincount((np.concatenate(sets) % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
                high, low = np.array([_name(s) for s in sets]).T
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(np.ascontiguousarray(x)) for x in (np.array([*map(len, sets)]), high, low)),
                     *(pa.nulls(len(sets), t) for t in (pa.int64(), pa.int64(), pa.binary()))], NAMED)
        if ids is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(BLOCKS, ids), *[pa.nulls(BLOCKS, pa.int64())] * 3, pa.array([TaskContext.get().partitionId() % 64] * BLOCKS),
                 pa.array(range(BLOCKS)), pa.array([compress(x.tobytes(), 1) for x in np.split(total, BLOCKS)])], NAMED)

    return run


def _summed(key: tuple, rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(decompress(x), np.int64) for x in rows["counts"].to_pylist())
    return pa.table({"part": [0], "block": [key[-1].as_py()], "counts": [compress(total.tobytes(), 1)]})


def shingle_counts(rows: DataFrame) -> np.ndarray:
    """In how many texts a shingle of each bucket is: the sums of all tasks' ``rows``, a table of fixed size."""
    kind = "part long, block long, counts binary"
    rows = rows.groupBy("part", "block").applyInArrow(_summed, kind).groupBy("block").applyInArrow(_summed, kind)
    blocks = {r.block: np.frombuffer(decompress(r.counts), np.int64) for r in rows.collect()}
    return np.concatenate([blocks[i] for i in range(BLOCKS)]) if blocks else np.zeros(BUCKETS, np.int64)


def _rarest(size: int, percent: int, counts: np.ndarray) -> Callable[[Batches], Batches]:
    """Index entries: the shingles of every set that must hold one in common with any similar set."""

    def run(batches: Batches) -> Batches:
        words, seen = _Words(), set()
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                tokens, places, sizes, names = [], [], [], []
                for text in batch.column(0).slice(start, ROWS).to_pylist():
                    found = shingle_set(text, size, words)
                    name = _name(found)
                    if not len(found) or name.tobytes() in seen:
                        continue
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen.add(name.tobytes())
                    order = np.lexsort((found, counts[(found % np.uint64(BUCKETS)).astype(np.int64)]))
                    first = found[order[: len(found) - -(-percent * len(found) // 100) + 1]]
                    tokens.append(first.view(np.int64))
                    places.append(np.arange(len(first)))
                    sizes.append(np.full(len(first), len(found)))
                    names.append(np.tile(name, (len(first), 1)))
                if tokens:
                    high, low = np.concatenate(names).T
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.ascontiguousarray(x)) for x in (*map(np.concatenate, (tokens, places, sizes)), high, low)],
                        ["token", "place", "n", "high", "low"])

    return run


def _shared(size: int) -> Callable[[], Callable[[bytes, bytes], tuple[int]]]:
    def make():
        words = _Words()

        def each(a: bytes, b: bytes) -> tuple[int]:
            return (len(np.intersect1d(shingle_set(a, size, words), shingle_set(b, size, words), assume_unique=True)),)

        return each

    return make


def _needed(a: Column, b: Column, percent: int) -> Column:
    """The fewest shared shingles with which sets of ``a`` and ``b`` shingles are similar."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _band(n: Column, percent: int) -> Column:
    return F.floor(F.log(n) / F.log(F.lit(100 / percent))).cast("int")


def _probes(entries: DataFrame, percent: int) -> DataFrame:
    """Entries once for each size band that can hold a partner, given their size and place."""
    smallest = F.greatest(F.ceil(percent * F.col("n") / 100), F.lit(1))
    largest = F.floor((100 + percent) * (F.col("n") - F.col("place")) / percent) - F.col("n")
    bands = F.sequence(_band(smallest, percent), _band(largest, percent))
    return entries.where(largest >= smallest).withColumn("band", F.explode(bands))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Sizes and places allow the similarity."""
    na, nb, pa_, pb = (F.col(f"{t}.{c}") for c in ("n", "place") for t in (a, b))
    need = _needed(na, nb, percent)
    return (F.least(na, nb) >= need) & (na - pa_ >= need) & (nb - pb >= need)


class _Comparison:
    """Compares sets by their contents, which are read from the texts again for the pairs at hand."""

    def __init__(self, docs: DataFrame, sets: DataFrame, index: DataFrame, size: int, percent: int):
        self.docs, self.sets, self.size, self.percent = docs, sets, size, percent
        self.rarest = index.groupBy("node").agg(F.collect_set("token").alias("tokens"))

    def _texts(self, pairs: DataFrame) -> DataFrame:
        """(node, text): a text of every set in ``pairs``, found by its document's id."""
        nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
        wanted = bounded(nodes.join(self.sets, "node").select("node", "high", "low", "least"))
        rows = self.docs.join(wanted.select("least").distinct(), F.col("id").eqNullSafe(F.col("least")), "left_semi")
        name = per_row(_sets(self.size), "n long, high long, low long")
        named = rows.select("text", name("text").alias("made")).select("text", "made.high", "made.low")
        return named.join(wanted.drop("least"), ["high", "low"]).groupBy("node").agg(F.min("text").alias("text"))

    def __call__(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (a, b, na, nb) that may be similar, with the number of shingles they share.

        Similar sets have about half of their rarest shingles in common. Pairs with fewer are left out
        before any text is read.
        """
        tokens = [self.rarest.select(F.col("node").alias(x), F.col("tokens").alias(f"{x}_tokens")) for x in "ab"]
        kept = F.ceil(self.percent * F.greatest("na", "nb") / 100) - 1
        common = F.size(F.array_intersect("a_tokens", "b_tokens"))
        pairs = cut_lineage(pairs.join(tokens[0], "a").join(tokens[1], "b")
                            .where(common + kept >= _needed(F.col("na"), F.col("nb"), self.percent)).select("a", "b", "na", "nb"))
        count = per_row(_shared(self.size), "shared long")
        with staged(self._texts(pairs), "set-texts") as texts:
            return cut_lineage(
                pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
                .select("a", "b", "na", "nb", count("left", "right")["shared"].alias("shared")))


def _leader_pairs(index: DataFrame, percent: int) -> DataFrame:
    """Each set beside the leaders of the blocks that it meets."""
    leaders = (index.groupBy("token", "band").agg(F.min_by(F.struct("node", "n", "place"), F.expr(LEADING)).alias("leader"))
               .select("token", "band", "leader.*"))
    met = _probes(index.drop("band"), percent).alias("x").join(leaders.alias("y"), ["token", "band"])
    return _pairs(met.where((F.col("x.node") != F.col("y.node")) & _may_link("x", "y", percent)))


def _pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs with the smaller node first."""
    x, y = (F.struct(F.col(f"{t}.node").alias("node"), F.col(f"{t}.n").alias("n")) for t in "xy")
    return met.select(F.least(x, y).alias("p"), F.greatest(x, y).alias("q")).select(
        F.col("p.node").alias("a"), F.col("q.node").alias("b"), F.col("p.n").alias("na"), F.col("q.n").alias("nb")).distinct()


def _led(index: DataFrame, groups: DataFrame, compared: DataFrame) -> DataFrame:
    """``index`` with each set's component, its block's leader, and how many shingles it shares with that."""
    both = compared.select("a", "b", "shared").unionByName(
        compared.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
    leader = index.groupBy("token", "band").agg(F.min_by("node", F.expr(LEADING)).alias("leader"))
    return (index.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            .join(leader, ["token", "band"])
            .join(both.select(F.col("a").alias("node"), F.col("b").alias("leader"), "shared"), ["node", "leader"], "left")
            .withColumn("shared", F.when(F.col("node") == F.col("leader"), F.col("n")).otherwise(F.col("shared"))))


def _other_pairs(known: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """Pairs that the leaders left open: of different groups, and not ruled out by what both share with a leader."""
    # A pair of two groups has a side outside the group of a leader, which is the largest in a list of near copies.
    main = known.groupBy("token").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.min_by("component", F.expr(LEADING)).alias("main")).where("least != most").select("token", "main")
    others = known.join(main, "token").where("component != main").drop("main", "band")
    met = _probes(others, percent).alias("x").join(known.alias("y"), ["token", "band"])
    sx, sy, nx, ny = (F.col(c) for c in ("x.shared", "y.shared", "x.n", "y.n"))
    most = F.least(sx, sy) + F.least(nx - sx, ny - sy)
    open_ = (F.col("x.leader") != F.col("y.leader")) | most.isNull() | (most >= _needed(nx, ny, percent))
    found = _pairs(met.where((F.col("x.component") != F.col("y.component")) & _may_link("x", "y", percent) & open_))
    return found.join(compared, ["a", "b"], "left_anti")


def _similar_sets(docs: DataFrame, sets: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """(high, low, component): the ``sets`` (high, low, least, copies) of ``docs`` (id, text) that are similar to others."""
    entries = docs.select("text").mapInArrow(_rarest(size, percent, counts), "token long, place long, n long, high long, low long")
    with ExitStack() as files:
        with staged(entries, "shingles") as entries:
            # Lists of one set only; two sets with one half of their names in common are not told apart here alone.
            lists = entries.groupBy("token").agg(F.min("low").alias("least"), F.max("low").alias("most")).where("least != most")
            shared = files.enter_context(staged(
                entries.join(lists.select("token"), "token", "left_semi").dropDuplicates(["token", "high", "low"]), "shared-shingles"))
        sets = cut_lineage(shared.select("high", "low").distinct().join(sets, ["high", "low"])
                           .withColumn("node", F.monotonically_increasing_id()))
        index = files.enter_context(staged(shared.join(sets, ["high", "low"]).select(
            "token", "place", "n", "node", "copies", _band(F.col("n"), percent).alias("band")), "shingle-index"))
        compare = _Comparison(docs, sets, index, size, percent)

        similar = F.col("shared") >= _needed(F.col("na"), F.col("nb"), percent)
        first = compare(_leader_pairs(index, percent))
        links = first.where(similar).select("a", "b")
        with staged(_led(index, components(links), first), "led-index") as known:
            rest = compare(_other_pairs(known, first, percent))
        groups = components(links.unionByName(rest.where(similar).select("a", "b")))
        return groups.join(sets, "node").select("high", "low", "component")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked if 100 times the number of shingles in both is at least ``percent`` times
    the number in either. ``component_id`` is the smallest id that can be reached over links, the
    document's own included; missing ids do not count. A text of fewer words than a shingle is one
    shingle. A document without words has no shingles and no links. Repeated rows stay repeated.
    """
    docs = docs.select(F.col(f"`{doc_id}`").alias("id"), text_bytes(text).alias("text"))
    kind = T.StructType([T.StructField("id", docs.schema["id"].dataType), *T.StructType.fromDDL(
        "n long, high long, low long, part long, block long, counts binary").fields])
    found = cut_lineage(docs.mapInArrow(_named_and_counted(shingle_words), kind))
    rows = found.where("counts is null").select("id", "n", "high", "low")
    counts = shingle_counts(found.where("counts is not null").select("part", "block", "counts"))
    sets = cut_lineage(rows.where("n > 0").groupBy("high", "low").agg(F.min("id").alias("least"), F.count("*").alias("copies")))
    similar = _similar_sets(docs, sets, counts, shingle_words, percent)
    sets = cut_lineage(sets.join(similar, ["high", "low"], "left").where("copies > 1 or component is not null"))
    groups = sets.where("component is not null").groupBy("component").agg(F.min("least").alias("group_least"))
    known = bounded(sets.join(groups, "component", "left").select(
        "high", "low", F.coalesce("group_least", "least").alias("component_id")))
    return rows.join(known, ["high", "low"], "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_links(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of all documents that are linked by nearly equal shingle sets."""
    return similar_documents(read_table(spark, tables, "documents"))
