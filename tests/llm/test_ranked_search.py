import math
import random
import re
from collections import Counter

import pytest

from scorelane.llm import ranked_search as search


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)


def plain_ranking(docs, items):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    df = Counter(t for _, c in counted for t in c)
    n_docs = sum(bool(c) for _, c in counted)
    length = sum(sum(c.values()) for _, c in counted)
    result = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 25 + 75 * sum(c.values()) * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score:
                scores.append((-score, doc))
        result += [(item, rank + 1, doc, -minus) for rank, (minus, doc) in enumerate(sorted(scores)[:10])]
    return sorted(result)


def made_up_texts(rng, n, longest):
    words = ["".join(rng.choices("abcdé9", k=rng.randint(1, 5))) for _ in range(400)]
    return [" ".join(words[min(int(rng.expovariate(0.02)), 399)] for _ in range(rng.randint(1, longest))) for _ in range(n)]


@pytest.mark.parametrize("item_bytes", [search.ITEM_BYTES, 1500])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(search, "PART_DOCS", 37)
    rng = random.Random(6)
    texts = made_up_texts(rng, 400, 60)
    texts += [texts[0]] * 30 + [None, "", "!?", "AB,ab;Ab"]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    items = [*enumerate(made_up_texts(rng, 90, 25)), (100, texts[0]), (101, None), (102, "notfound"), (103, "ab ab AB")]
    frame = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    got = search.ranked_search(frame, spark.createDataFrame(items, "item_id int, text string"), item_bytes=item_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain_ranking(docs, items)


def test_missing_tables_and_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), ("x", "a b"), ("y", "c")], "doc_id string, text string")
    items = spark.createDataFrame([(None, "a"), ("one", "c")], "item_id string, text string")
    got = [(r.item_id, r.rank, r.doc_id) for r in search.ranked_search(docs, items).orderBy("item_id", "rank").collect()]
    assert got == [(None, 1, None), (None, 2, None), (None, 3, "x"), ("one", 1, "y")]
    assert search.ranked_search(docs.limit(0), items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).count() == 0
