"""A uniform random shuffle of rows into shards of exactly even size.

Where a plain random shard number gives uneven shards, here the number of rows that each
input partition sends to each part of a shard is drawn first, from the multivariate
hypergeometric distribution that a random permutation of all rows would have:

1. The rows of each partition are counted, and the slots of all shards are cut into parts of
   bounded size.
2. Each partition draws its own row of the matrix of counts. The draws follow a binary tree
   over the partitions with seeds of its nodes, so tasks agree without seeing the matrix.
3. A partition deals its rows to the parts in random order; after the exchange, the rows of
   a part are put in random order again.

Every shard then has its exact size, and every arrangement is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelane.session import cut_lineage
from scorelane.sources.tables import read_table

SHARDS = 24
SEED = 7
# Most rows in one part of a shard, which one task puts in order.
PART_ROWS = 1 << 20


def part_sizes(rows: int, shards: int, part_rows: int = PART_ROWS) -> list[tuple[int, int, int]]:
    """(shard, first slot, number of slots) of the parts; shard sizes differ by one at most."""
    parts = []
    for shard in range(shards):
        size = rows // shards + (shard < rows % shards)
        count = max(1, -(-size // part_rows))
        edges = [size * i // count for i in range(count + 1)]
        parts += [(shard, a, b - a) for a, b in zip(edges, edges[1:])]
    return parts


def _drawn(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows drawn from good + bad are good ones."""
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, taken)) if taken else 0
    # NumPy stops at a billion. Binomial draws, accepted as often as the bad ones can make up the rest.
    if not good or not taken or not bad:
        return min(good, taken)
    p = taken / (good + bad)
    if p == 1:
        return good

    def weight(k: int) -> float:
        return (lgamma(bad + 1) - lgamma(k + 1) - lgamma(bad - k + 1)) + k * log(p) + (bad - k) * log(1 - p)

    most = weight(min(bad, int((bad + 1) * p)))
    while True:
        x = int(rng.binomial(good, p))
        if 0 <= taken - x <= bad and rng.random() < exp(weight(taken - x) - most):
            return x


def counts_to_parts(partition: int, ends: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Rows that a partition sends to each part; ``ends`` are the running row counts of the partitions."""
    low, high, left = 0, len(ends), sizes.copy()
    while high - low > 1:
        middle = (low + high) // 2
        start = int(ends[low - 1]) if low else 0
        first, rest = int(ends[middle - 1]) - start, int(ends[high - 1]) - start
        rng = np.random.default_rng([seed, low, high])
        drawn, need = np.zeros_like(left), first
        for i, size in enumerate(left.tolist()):
            rest -= size
            drawn[i] = taken = _drawn(rng, size, rest, need)
            need -= taken
            if not need:
                break
        left, low, high = (drawn, low, middle) if partition < middle else (left - drawn, middle, high)
    return left


def shuffled_shards(df: DataFrame, shards: int = SHARDS, seed: int = SEED, part_rows: int = PART_ROWS) -> DataFrame:
    """``row`` (all columns of ``df``), ``shard`` from 0 and ``slot``, the gapless place in it from 0.

    Shard sizes differ by one at most. Repeated rows are shuffled like others; fewer rows than
    shards leave some shards empty. The rows are checkpointed first, so that a task that runs
    again deals the same ones.
    """
    rows = cut_lineage(df.select(F.struct("*").alias("row")))
    counts = {r.p: r.n for r in rows.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n")).collect()}
    ends = np.cumsum([counts.get(p, 0) for p in range(max(counts, default=0) + 1)])
    parts = part_sizes(int(ends[-1]), shards, part_rows)
    sizes = np.array([size for _, _, size in parts], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, part = 0, None
        for batch in batches:
            if part is None:
                partition = batch.column(1)[0].as_py()
                part = np.repeat(np.arange(len(sizes), dtype=np.int32), counts_to_parts(partition, ends, sizes, seed))
                rng = np.random.default_rng([seed, partition])
                rng.shuffle(part)
            n = batch.num_rows
            lot = np.random.default_rng([seed, partition, at]).integers(-(2**63), 2**63 - 1, n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(part[at : at + n]), pa.array(lot), batch.column(1),
                 pa.array(np.arange(at, at + n))], names=["row", "part", "lot", "partition", "at"])
            at += n

    out = T.StructType([rows.schema["row"], *T.StructType.fromDDL("part int, lot long, partition int, at long").fields])
    dealt = rows.select("row", F.spark_partition_id().alias("partition")).mapInArrow(deal, out)
    place = F.row_number().over(Window.partitionBy("part").orderBy("lot", "partition", "at")) - 1
    first = F.element_at(F.array(*[F.lit(a).cast("long") for _, a, _ in parts]), F.col("part") + 1)
    shard = F.element_at(F.array(*[F.lit(s) for s, _, _ in parts]), F.col("part") + 1)
    return dealt.select("row", shard.alias("shard"), (first + place).alias("slot"))


def write_shards(df: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Writes the shuffled rows below ``path``, one folder for each shard, with their slots."""
    shuffled_shards(df, shards, seed).select("row.*", "shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, dealt evenly by number of documents, with size and checksum of the dealt text."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return shuffled_shards(read_table(spark, tables, "documents")).select(
        "row.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
