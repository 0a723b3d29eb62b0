import random
import re

from scorelane.llm import benchmark_overlap as overlap


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_brute_force(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "of", "the", "Été", "B2", "x", "y", "zz"]
    some = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, some(rng.choice([1, 2, 3, 12, 30]) if i > 2 else 12)) for i in range(12)]
    items += [(12, None), (13, ""), (14, "...")]
    docs = [some(rng.choice([0, 1, 9, 10, 200])) for _ in range(30)]
    docs += [some(20) + ", " + items[k][1].upper() + "! " + some(20) for k in range(3)] + [None, "", "the"]
    return docs, items


def test_found_words_equal_brute_force(spark):
    for seed, size in ((1, 1 << 20), (2, 60)):
        docs, items = made_up(seed)
        table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
        benchmark = spark.createDataFrame(items, "item_id long, text string")
        got = {r.row.doc_id: r.found for r in
               overlap.benchmark_overlap(table, benchmark, window=5, pattern_bytes=size).collect()}
        for i, text in enumerate(docs):
            expected = by_brute_force(text, items, 5)
            assert (got[i].n_words, sum(s.end - s.start for s in got[i].spans), got[i]["items"]) == expected, i


def test_clean_documents_stay(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "before " + passage, "a"), (2, " ".join(passage.split()[:9]), "b"), (3, None, None)],
                                 "doc_id long, text string, found string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(overlap.without_benchmark(docs, benchmark).select("doc_id", "found").collect()) == [(2, "b"), (3, None)]
    assert overlap.without_benchmark(docs, benchmark.limit(0)).count() == 3
    assert overlap.without_benchmark(docs.limit(0), benchmark).count() == 0
