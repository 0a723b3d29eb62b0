import random
from itertools import combinations

import numpy as np
import xxhash

from scorelane.llm import near_duplicates as near


def plain_fingerprint(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, max_bits):
    """Smallest index reachable from each, over all pairs."""
    first = list(range(len(values)))
    links = [(a, b) for a, b in combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= max_bits]
    while True:
        before = list(first)
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
        if first == before:
            return first


def test_fingerprints_equal_a_plain_count(monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 7)
    rng = random.Random(5)
    for n in (0, 1, 2, 3, 4, 50):
        text = " ".join(rng.choices(["Été", "the", "A", "of\t", "x\n", "lengthy"], k=n))
        assert near.fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_links_in_a_posting():
    rng = random.Random(3)
    for n in (40, 700):
        values = list({rng.getrandbits(12) | 5 << 40 for _ in range(n)})
        got = near._linked(np.array(values, np.uint64), 1)
        expected = groups(values, 1)
        assert len({*zip(got.tolist(), expected)}) == len(set(expected)) == len(set(got.tolist()))


def test_groups_equal_all_pairs(spark, monkeypatch):
    """Fingerprints around a few centres, in chains and dense clouds, with repeats, ties and rows without ids."""
    rng = random.Random(2)
    values = [0, 0, 1 << 63, 3]
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            values.append(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
        for i in range(12):
            centre ^= 3 << 2 * i
            values.append(centre)
    rows = [(v - 2**64 if v >> 63 else v,) for v in values]
    table = spark.createDataFrame(rows, "fingerprint long").distinct()
    for bits, tallied in ((2, near.TALLIED), (2, 4), (1, 4), (3, 20)):
        links = near.fingerprint_links(table, bits, tallied)
        got = {r.node: r.component for r in near.components(links).collect()}
        named = [got.get(v, v) for (v,) in rows]
        expected = groups(values, bits)
        assert len({*zip(named, expected)}) == len(set(expected)) == len(set(named))


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(5, long), (2, long.upper()), (7, "different text here"), (7, "different text here"), (None, long),
            (None, "only without id"), (None, "only without id"), (9, None), (8, "")]
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, component_id int")
    found = {r.doc_id: r.component_id for r in near.near_duplicates(docs).where("doc_id is not null").collect()}
    assert found == {5: 2, 2: 2, 7: 7, 9: 8, 8: 8}
    docs = docs.withColumn("a.b", docs.component_id)
    kept = near.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [
        (-1, "only without id"), (2, long.upper()), (7, "different text here"), (8, "")]
    assert near.keep_one_per_group(docs.limit(0)).count() == 0


def test_different_documents_with_one_id_stay(spark):
    """Id 7 names two documents and a copy; id 5 names one document and a copy of document 2."""
    rows = [(7, "one text of its own"), (7, "quite another story here"), (7, "one text of its own"),
            (2, "the words of the second"), (5, "the words of the second"), (5, "something else again today")]
    kept = near.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in kept.collect()) == [
        (2, "the words of the second"), (5, "something else again today"), (7, "one text of its own"), (7, "quite another story here")]
