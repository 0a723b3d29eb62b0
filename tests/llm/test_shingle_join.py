import random
from itertools import combinations

import pytest

from scorelane.llm import shingle_join as join


def plain_set(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def plain_groups(docs, size, percent):
    sets = [plain_set(t, size) for _, t in docs]
    least = [i for i, _ in docs]
    links = [(a, b) for a, b in combinations(range(len(docs)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while True:
        before = list(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return sorted((i, len(s), c) for (i, _), s, c in zip(docs, sets, least)), len(links)


def made_up_texts(rng):
    """Made-up texts in clouds and chains of edits, with words and passages that many of them share."""
    words = ["".join(rng.choices("abcdéf", k=rng.randint(1, 6))) for _ in range(300)]
    passage = rng.choices(words, k=30)
    texts = []
    for _ in range(14):
        base = rng.choices(words, k=rng.choice([5, 12, 40, 90])) + (passage if rng.random() < 0.5 else [])
        chain = list(base)
        for _ in range(14):
            near = list(base)
            for _ in range(rng.randint(0, len(base) // 14)):
                near[rng.randrange(len(near))] = rng.choice(words)
            chain[rng.randrange(len(chain))] = rng.choice(words)
            texts += [near, near + rng.choices(words, k=rng.randint(0, 4)), list(chain)]
    return [rng.choice([" ", "\n", " \t"]).join(t) for t in texts]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (1, 75)])
def test_groups_equal_a_comparison_of_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = made_up_texts(rng)
    texts += [texts[0].upper(), texts[1], texts[1], None, "", " \n", "a", "A", "a b", "a b c"]
    ids = rng.sample(range(10_000), len(texts))
    docs = [*zip(ids, texts)] + [(ids[5], texts[5])]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n int").repartition(5)
    got = join.similar_documents(frame, shingle_words=size, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    expected, links = plain_groups(docs, size, percent)
    assert links > 300 and sorted(tuple(r) for r in got.collect()) == expected


def test_missing_ids_and_tables(spark):
    rows = [(None, "one two three four"), (None, "one two three four"), (None, None), (4, "one two three four"), (5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.n_shingles, r.component_id) for r in join.similar_documents(docs).where("n_shingles > 0").collect())
    assert got == [(0, 2, 4), (0, 2, 4), (4, 2, 4), (5, 1, 5)]
    assert join.similar_documents(docs.limit(0)).count() == 0
