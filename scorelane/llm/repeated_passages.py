"""Removal of passages that occur more than once, by bucket-pointer refinement.

Every place where a string of ``length`` bytes starts is a suffix of its text, and two such
strings are equal if their suffixes stay in one bucket down to that depth. Buckets are
named by identifiers that are the same on every machine: the identifier at depth ``d + e``
is made from the one at depth ``d`` here and the one at depth ``d`` that starts ``e`` bytes
later, and each new identifier serves the next refinement (8, 16, 32, ... bytes, then
``length``).

Neighbouring suffixes are compared together as long as they can be:

1. Suffixes next to each other whose strings share the same least bucket of ``q`` bytes form
   a cell. Where a string repeats, so does this initial q-gram bucket, at the same distance.
   A cell that is alone in its bucket holds nothing repeated and drops out. If two cells
   agree down to the last byte of their last string, all of their strings repeat.
2. What is left, mostly the ends of repeated passages, is refined: cells are cut into runs of
   at most 16 suffixes, sorted into buckets by the bytes that all strings of a run share, and
   treated in the same way.
3. What is left of these goes into buckets at full depth suffix by suffix.

Members of a bucket are told apart by identifiers of 64 bits within a bucket of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.llm.texts import per_row, text_bytes
from scorelane.operators.joins import bounded
from scorelane.session import cut_lineage, staged
from scorelane.sources.tables import read_table

LENGTH = 200
RUN = 16
# Bytes of text that are refined at once. Longer texts are cut; a cell that a cut divides is refined further.
BLOCK = 1 << 17
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_PLACE = np.uint64((1 << 24) - 1)
CELLS = "key1 long, key2 long, start long, size int, bucket long, piece long"


def _refine(here: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of the buckets that hold suffixes equal in both parts."""
    out = here * _ODD[0]
    out += later * _ODD[1]
    out ^= out >> np.uint64(32)
    return out


def _buckets(text: bytes, depths: tuple[int, int]) -> list[np.ndarray]:
    """Bucket identifiers of all suffixes of ``text`` at two depths, powers of two from 8."""
    grams = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    ids = (grams ^ (grams >> np.uint64(32))) * _ODD[2]
    ids ^= ids >> np.uint64(29)
    depth, found = 8, {}
    while True:
        if depth in depths:
            found[depth] = ids
        if depth >= max(depths):
            return [found[d] for d in depths]
        ids = _refine(ids[:-depth], ids[depth:])
        depth *= 2


def _depths(length: int) -> tuple[int, int]:
    """Depth of the initial buckets, about a third of ``length``, and the last power of two before a run's shared bytes."""
    if length < 32:
        raise ValueError("passages need at least 32 bytes")
    return 1 << (length // 3).bit_length() - 1, 1 << (length - RUN + 1).bit_length() - 1


def cells(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """Cells of texts of at least ``length`` bytes: index of the text, first suffix and number of suffixes in it,
    initial bucket, and identifier of all bytes of the cell."""
    q, deep = _depths(length)
    initial, full = _buckets(b"".join(texts), (q, deep))
    ends = np.cumsum([len(t) for t in texts])
    begins = np.concatenate([[0], ends[:-1]])
    n = int(ends[-1]) - length + 1
    least = (initial & ~_PLACE) | np.arange(len(initial), dtype=np.uint64)
    span, width = 1, length - q + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span : width - span + n]) & _PLACE
    new = np.ones(n + 1, bool)
    np.not_equal(least[1:], least[:-1], out=new[1:n])
    new[begins] = new[ends - length + 1] = True
    first = np.flatnonzero(new)
    size, first = np.diff(first), first[:-1]
    text = np.searchsorted(begins, first, "right") - 1
    inside = first <= ends[text] - length
    text, first, size = text[inside], first[inside], size[inside]
    at = [_refine(full[i], full[i + length - deep]) for i in (first, first + size - 1)]
    piece = _refine(_refine(at[0], at[1]), size.astype(np.uint64) * _ODD[2])
    return [text, first - begins[text], size, initial[least[first].astype(np.int64)], piece]


def _text_key(text: Column) -> list[Column]:
    """Two independent 64-bit hashes that stand for a text."""
    return [F.xxhash64(text).alias("key1"), F.xxhash64(F.lit(1), text).alias("key2")]


def _all_cells(docs: DataFrame, text: str, length: int) -> DataFrame:
    """Cells of all texts. Of a text that a task meets often it returns two copies: more change nothing."""
    names = [c.split()[0] for c in CELLS.split(", ")]

    def found(parts: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        key1, key2, offset = (np.array(x, np.int64) for x in list(zip(*parts))[:3])
        text, start, size, bucket, piece = cells([p[3] for p in parts], length)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (
            key1[text], key2[text], start + offset[text], size.astype(np.int32), bucket.view(np.int64),
            piece.view(np.int64))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[tuple[int, int], int] = {}
        parts, held = [], 0
        for batch in batches:
            for key1, key2, value in (tuple(x.as_py() for x in row) for row in zip(*batch.columns)):
                met[key1, key2] = n = met.get((key1, key2), 0) + 1
                for at in range(0, len(value) - length + 1 if n <= 2 else 0, BLOCK):
                    parts.append((key1, key2, at, value[at : at + BLOCK + length - 1]))
                    held += len(parts[-1][3])
                    if held >= BLOCK:
                        yield found(parts)
                        parts, held = [], 0
        if parts:
            yield found(parts)

    value = text_bytes(text)
    return (docs.where(F.octet_length(F.col(f"`{text}`")) >= length)
            .select(*_text_key(value), value.alias("value")).mapInArrow(run, CELLS))


def _runs(length: int):
    """Cuts cells into runs of suffixes at the same distances from the place of their least initial bucket."""

    def make():
        q, deep = _depths(length)
        shared = length - RUN + 1

        def each(text: bytes, wanted: list[dict]) -> tuple[list[tuple]]:
            out = []
            for cell in wanted:
                start, size = cell["start"], cell["size"]
                initial, full = _buckets(text[start : start + size - 1 + length], (q, deep))
                anchor = size - 1 + int(np.argmin(initial[size - 1 : length - q + 1] & ~_PLACE))
                far = np.arange((anchor - size + 1) // RUN, anchor // RUN + 1) * RUN
                first, last = np.maximum(anchor - far - RUN + 1, 0), np.minimum(anchor - far, size - 1)
                bucket = _refine(full[anchor - far], full[anchor - far + shared - deep])
                ids = [_refine(full[i], full[i + length - deep]) for i in (first, last)]
                sizes = last - first + 1
                piece = _refine(_refine(*ids), sizes.astype(np.uint64) * _ODD[2])
                out += zip((start + first).tolist(), sizes.tolist(), bucket.view(np.int64).tolist(),
                           piece.view(np.int64).tolist())
            return (out,)

        return each

    return make


def _suffixes(length: int):
    """Cuts runs into single suffixes in buckets at full depth."""

    def make():
        q, deep = _depths(length)

        def each(text: bytes, wanted: list[dict]) -> tuple[list[tuple]]:
            out = []
            for run in wanted:
                start, size = run["start"], run["size"]
                _, full = _buckets(text[start : start + size - 1 + length], (q, deep))
                ids = _refine(full[:size], full[length - deep : length - deep + size]).view(np.int64).tolist()
                out += [(start + i, 1, run["bucket"], id_) for i, id_ in enumerate(ids)]
            return (out,)

        return each

    return make


def _merge():
    """Spans that overlap or touch, as one."""

    def each(spans: list[dict]) -> tuple[list[dict]]:
        out: list[list[int]] = []
        for start, end in sorted((s["start"], s["end"]) for s in spans):
            if out and start <= out[-1][1]:
                out[-1][1] = max(out[-1][1], end)
            else:
                out.append([start, end])
        return ([{"start": s, "end": e} for s, e in out],)

    return each


def _beside(docs: DataFrame, text: str, side: DataFrame, how: str) -> DataFrame:
    """``row`` (all columns of ``docs``) and the columns of ``side`` for the same text."""
    return docs.select(F.struct("*").alias("row"), *_text_key(text_bytes(text))).join(bounded(side), ["key1", "key2"], how)


def _row_text(text: str) -> Column:
    return F.coalesce(F.col("row").getField(text).cast("binary"), F.lit(b""))


def _sorted_out(every: DataFrame) -> DataFrame:
    """Cells that share their bucket: ``copies`` equal to the cell, ``kinds`` of different ones in the bucket."""
    pieces = every.groupBy("bucket", "piece").agg(F.count("*").alias("copies"))
    buckets = (pieces.groupBy("bucket").agg(F.sum("copies").alias("members"), F.count("*").alias("kinds"))
               .where("members > 1").select("bucket", "kinds"))
    return cut_lineage(every.join(pieces.join(buckets, "bucket"), ["bucket", "piece"]))


def _refined(docs: DataFrame, text: str, found: DataFrame, make) -> DataFrame:
    """Cells of buckets with different members, cut further. Of equal cells one goes on, for the others to meet."""
    mixed, names = found.where("kinds > 1"), ["start", "size", "bucket"]
    single = mixed.where("copies = 1").select("key1", "key2", *names)
    shared = (mixed.where("copies > 1").groupBy("bucket", "piece")
              .agg(F.min(F.struct("key1", "key2", "start", "size")).alias("cell")).select("cell.*", "bucket"))
    wanted = single.unionByName(shared).groupBy("key1", "key2").agg(F.collect_list(F.struct(*names)).alias("wanted"))
    cut = per_row(make, "cells array<struct<start:long,size:int,bucket:long,piece:long>>")
    return (_beside(docs.select(text), text, wanted, "inner").select(
                "key1", "key2", cut(_row_text(text), F.col("wanted"))["cells"].alias("cells"))
            .select("key1", "key2", F.explode("cells").alias("cell")).select("key1", "key2", "cell.*").distinct())


def repeated_spans(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Repeated byte spans of every distinct text that has any: key1, key2, spans (start, end)."""
    with staged(_all_cells(docs, text, length), "cells") as every:
        found = [_sorted_out(every)]
    for make in (_runs(length), _suffixes(length)):
        found.append(_sorted_out(cut_lineage(_refined(docs, text, found[-1], make))))
    end = (F.col("start") + F.col("size") - 1 + length).alias("end")
    spans = reduce(DataFrame.unionByName, [f.where("copies > 1").select("key1", "key2", "start", end) for f in found])
    merged = per_row(_merge, "spans array<struct<start:long,end:long>>")
    return (spans.groupBy("key1", "key2").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
            .select("key1", "key2", merged("spans")["spans"].alias("spans")))


def _cut():
    def each(text: bytes, spans: list[dict] | None) -> tuple[bytes]:
        kept, at = [], 0
        for span in spans or ():
            kept.append(text[at : span["start"]])
            at = span["end"]
        return (b"".join([*kept, text[at:]]),)

    return each


def remove_repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``row`` (all columns of ``docs``), ``spans`` removed from its text, and the ``kept`` bytes.

    A byte is removed if it lies in any string of ``length`` bytes that also starts at another
    place of any text, the same one included; overlapping strings count. All strings are
    judged on the texts as given. Of a text that occurs twice nothing is kept if it has
    ``length`` bytes or more. Null texts are empty; texts that are too short stay whole.
    """
    joined = _beside(docs, text, repeated_spans(docs, text, length), "left")
    cut = per_row(_cut, "kept binary")
    return joined.select("row", F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"),
                         cut(_row_text(text), F.col("spans"))["kept"].alias("kept"))


def without_repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of the text; characters that a cut splits go as well.

    A column ``n_chars`` of the table is brought up to date. Null texts stay null.
    """
    whole = per_row(lambda: lambda kept: (kept.decode("utf-8", "ignore"),), "text string")
    cut = remove_repeated_passages(docs, text, length).select(
        "row", F.when(F.size("spans") == 0, F.col("row").getField(text)).otherwise(whole("kept")["text"]).alias("kept"))
    new = {text: F.col("kept")} | {"n_chars": F.char_length("kept").cast("long") for c in docs.columns if c == "n_chars"}
    return cut.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is removed from and kept of every document: byte counts, number of spans, hash of the rest."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_passages(docs).select(
        "row.doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
