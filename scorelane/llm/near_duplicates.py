"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, or eight bytes. Two fingerprints that differ in at most ``b``
bits share at least ``8 - b`` of their bytes at the same positions. An inverted index from
byte positions and values to fingerprints finds the pairs that reach this count:

* The bytes are split into ``b + 2`` parts, of which such a pair has two in common. Postings are
  kept for each two parts, so a fingerprint stands in six of them for two bits.
* Inside a posting the bytes that each pair shares at the same positions are tallied. Pairs that
  reach the minimum are verified by counting their differing bits.
* A posting with very many fingerprints is split further, by sets of ``8 - b`` positions. Such a
  posting holds at most ``256 ** b`` fingerprints, however many documents there are.
* Each group of linked fingerprints leaves a posting as a star, not as all its pairs.

Equal fingerprints are one entry of the index, so a text copied any number of times costs
no more than once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.functions.names import qcol
from scorelane.llm.components import components
from scorelane.llm.texts import per_row, spaced_words, text_bytes
from scorelane.operators.joins import bounded
from scorelane.session import cut_lineage
from scorelane.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Fingerprints of a posting whose pairs are tallied at once.
TALLIED = 256
# Shingles whose hashes are held at once while a text is read.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 if it has no words.

    A bit is set if it is set in over half of the XXH64 hashes of all shingles, repeats
    included. A text of fewer words than a shingle is one shingle.
    """
    words = spaced_words(text)
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(size)))), repeat(SEED))
    tally = np.zeros(2048, np.int64)
    for start in range(0, total, BLOCK):
        n = min(BLOCK, total - start)
        parts = np.fromiter(hashes, np.uint64, n).view(np.uint8).reshape(n, 8)
        tally += np.bincount((parts + np.arange(0, 2048, 256)).ravel(), minlength=2048)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    ones = tally.reshape(8, 256) @ bits
    return int(np.packbits((2 * ones > total).ravel(), bitorder="little").view(np.int64)[0])


def _linked(members: np.ndarray, max_bits: int) -> np.ndarray:
    """For each distinct fingerprint of a posting, the index of the first one it is linked with, directly or not."""
    first = np.arange(len(members))
    if len(members) <= TALLIED:
        parts = members.view(np.uint8).reshape(-1, 8)
        tally = sum((parts[:, None, i] == parts[None, :, i]).astype(np.uint8) for i in range(8))
        a, b = np.nonzero(tally >= 8 - max_bits)
        near = np.zeros(tally.shape, bool)
        near[a, b] = np.bitwise_count(members[a] ^ members[b]) <= max_bits
        while True:
            least = np.where(near, first[None, :], len(members)).min(axis=1)
            if (least == first).all():
                return first
            first = least
    order = np.argsort(members)
    inside = members[order]
    free = np.bitwise_or.reduce(members ^ members[0])
    places = [np.uint64(1 << i) for i in range(64) if int(free) >> i & 1]
    changes = [np.bitwise_or.reduce(c) for n in range(1, max_bits + 1) for c in combinations(places, n)]
    links = []
    for change in changes:
        other = inside ^ change
        at = np.minimum(np.searchsorted(inside, other), len(inside) - 1)
        here = np.flatnonzero(inside[at] == other)
        links.append((here, at[here]))
    a, b = (np.concatenate(x) for x in zip(*links))
    label = np.arange(len(inside))
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        least = least[least]
        if (least == label).all():
            break
        label = least
    first[order] = order[label]
    return first


def _stars(max_bits: int) -> Callable[[], Callable[[list[int]], tuple[list[tuple[int, int]]]]]:
    def make():
        def each(members: list[int]) -> tuple[list[tuple[int, int]]]:
            root = _linked(np.array(members, np.int64).view(np.uint64), max_bits)
            return ([(members[i], members[r]) for i, r in enumerate(root.tolist()) if i != r],)

        return each

    return make


def _postings(fingerprints: DataFrame, sets: list[tuple[int, ...]]) -> DataFrame:
    """(fingerprint, positions, values): each fingerprint's bytes at each of the ``sets`` of positions."""
    postings = []
    for positions in sets:
        mask = sum(255 << 8 * p for p in positions)
        shared = F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))
        postings.append(F.struct(F.lit(sum(1 << p for p in positions)).alias("positions"), shared.alias("values")))
    return fingerprints.select("fingerprint", F.explode(F.array(*postings)).alias("posting")).select("fingerprint", "posting.*")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, tallied: int = TALLIED) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values at most ``max_bits`` (up to 6) bits apart."""
    parts = [tuple(part.tolist()) for part in np.array_split(np.arange(8), max_bits + 2)]
    # The list is short for its many postings, so all tasks share it.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = _postings(fingerprints.select("fingerprint").repartition(tasks), [a + b for a, b in combinations(parts, 2)])
    key = ["positions", "values"]
    full = bounded(index.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > tallied).select(key))
    split = _postings(index.join(full, key, "left_semi").select("fingerprint").distinct(), [*combinations(range(8), 8 - max_bits)])
    stars = per_row(_stars(max_bits), "links array<struct<a:long,b:long>>")
    members = [rows.groupBy(key).agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
               for rows in (index.join(full, key, "left_anti"), split)]
    return members[0].unionByName(members[1]).select(F.explode(stars("members")["links"]).alias("link")).select("link.*")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint``, ``component_id`` and ``component``.

    ``component_id`` is the smallest id of the documents that can be reached over links,
    the document itself included; ``component`` is the smallest fingerprint among them and
    names the group even where no document has an id. A null text is empty; empty texts
    have fingerprint zero and are linked like others. Repeated rows stay repeated.
    """
    make = per_row(lambda: lambda t: (fingerprint(t, shingle_words),), "fingerprint long")
    rows = cut_lineage(docs.select(F.col(f"`{doc_id}`").alias("id"), make(text_bytes(text)).alias("made"))
                       .select("id", "made.fingerprint"))
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(F.min("id").alias("least")))
    groups = components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    known = named.select("fingerprint", "component").join(least, "component")
    return (rows.join(known, "fingerprint")
            .select(F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id", F.lower(F.lpad(F.hex("component"), 16, "0")).alias("component")))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the document with the smallest id.

    Documents without an id stay only in groups where none has one, one of each group.
    Of the rows of a group that share its smallest id, one stays. Different documents may
    share an id: each counts in its own group.
    """
    found = near_duplicates(docs, doc_id, text, shingle_words, max_bits)
    key = F.col(f"`{doc_id}`")
    least = F.col("component_id").eqNullSafe(key)
    kept = cut_lineage(found.groupBy(doc_id).agg(F.count("*").alias("copies"), F.bool_or(least).alias("least")).where("least"))
    rows = docs.join(kept.where("copies = 1").select(doc_id), doc_id, "left_semi").select(*map(qcol, docs.columns))
    shared = kept.where(key.isNull() | (F.col("copies") > 1)).select(doc_id)
    if shared.isEmpty():
        return rows
    # An id alone does not tell these rows apart; their fingerprints do.
    make = per_row(lambda: lambda t: (fingerprint(t, shingle_words),), "fingerprint long")
    unclear = docs.join(shared, doc_id, "left_semi").select(*map(qcol, docs.columns)).unionByName(docs.where(key.isNull()))
    marked = unclear.select(F.struct("*").alias("row"), key.alias("id"), make(text_bytes(text)).alias("made")).select(
        "row", "id", F.lower(F.lpad(F.hex("made.fingerprint"), 16, "0")).alias("fingerprint"))
    chosen = found.where(least).groupBy(key.alias("kept_id"), "component").agg(F.min("fingerprint").alias("kept_fingerprint"))
    same = (F.col("fingerprint") == F.col("kept_fingerprint")) & F.col("id").eqNullSafe(F.col("kept_id"))
    return rows.unionByName(marked.join(chosen, same, "left_semi").dropDuplicates(["id", "fingerprint"]).select("row.*"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: id, fingerprint and smallest id of the group."""
    return near_duplicates(read_table(spark, tables, "documents"))
