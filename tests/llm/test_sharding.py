from collections import Counter
from zlib import crc32

import numpy as np

from scorelane.llm import sharding


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = spark.range(1003, numPartitions=7).selectExpr("id", "cast(null as string) shard", "1 slot")
    got = sharding.shuffled_shards(rows, 24, part_rows=15).collect()
    assert sorted(r.row.id for r in got) == list(range(1003))
    sizes = Counter(r.shard for r in got)
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) == 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    again = sharding.shuffled_shards(rows, 24, part_rows=15).collect()
    assert {(r.row.id, r.shard, r.slot) for r in got} == {(r.row.id, r.shard, r.slot) for r in again}


def test_few_rows_and_none(spark):
    rows = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    got = sharding.shuffled_shards(rows, 24).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (1, 0), (2, 0)]
    assert sharding.shuffled_shards(rows.limit(0), 24).count() == 0


def test_every_place_is_equally_likely():
    """Rows of four partitions over three parts: the mean counts are those of a uniform permutation."""
    ends, sizes = np.cumsum([10, 0, 30, 20]), np.array([30, 20, 10])
    total = np.zeros((4, 3))
    for seed in range(2000):
        matrix = np.array([sharding.counts_to_parts(p, ends, sizes, seed) for p in range(4)])
        assert (matrix.sum(axis=0) == sizes).all() and matrix.sum(axis=1).tolist() == [10, 0, 30, 20]
        total += matrix
    assert np.allclose(total / 2000, np.outer([10, 0, 30, 20], sizes) / 60, atol=0.15)


def test_counts_beyond_a_billion_rows():
    rng = np.random.default_rng(1)
    drawn = [sharding._drawn(rng, 1000, 3 * 10**9 - 1000, 10**9) for _ in range(3000)]
    assert abs(np.mean(drawn) - 1000 / 3) < 1.5
    assert abs(np.var(drawn) / (1000 * 2 / 9) - 1) < 0.1


def test_written_shards(spark, tmp_path):
    sharding.write_shards(spark.range(50), str(tmp_path / "shards"), 4)
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 4


def test_whole_documents_are_dealt(spark, tmp_path, monkeypatch):
    texts = {i: None if i == 3 else "é" * i for i in range(30)}
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    dealt, shuffled = [], sharding.shuffled_shards
    monkeypatch.setattr(sharding, "shuffled_shards", lambda df: dealt.append(df.columns) or shuffled(df))
    got = {r.doc_id: (r.size, r.text_crc32) for r in sharding.document_shards(spark, str(tmp_path)).collect()}
    assert dealt == [["doc_id", "text", "lang"]]
    assert got == {i: (len((t or "").encode()) + 8, crc32((t or "").encode())) for i, t in texts.items()}
