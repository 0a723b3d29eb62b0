import hashlib
import random
from collections import Counter

import pytest

from scorelane.llm import repeated_passages as passages


def by_brute_force(texts, length):
    strings = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if strings[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), kept))
    return out


def made_up_texts(seed):
    """Random words with copies, near copies, shared passages of many lengths, loops, and texts at the length limit."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdé ", k=rng.randint(1, 7))) for _ in range(400)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    passage, line = some(120), some(20)
    texts = [some(rng.choice([3, 60, 200, 400])) for _ in range(40)]
    texts += [texts[1], texts[2], texts[1], "", "x" * 199, "x" * 200, "y" * 500, "ab" * 300, some(30)]
    for i in range(30):
        a = rng.randrange(0, 300)
        texts.append(some(rng.randint(0, 60)) + passage[a : a + rng.randint(150, 420)] + some(rng.randint(0, 60)))
        texts.append(some(30) + line + some(30))
        near = list(texts[3] or "-")
        near[rng.randrange(len(near))] = "#"
        texts.append("".join(near))
    return texts


@pytest.mark.parametrize("length,seed", [(200, 1), (200, 2), (50, 3)])
def test_removed_bytes_equal_brute_force(spark, length, seed, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 1000)
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.row.doc_id: r for r in passages.remove_repeated_passages(docs, length=length).collect()}
    for i, (removed, spans, kept) in enumerate(by_brute_force([t.encode() for t in texts], length)):
        assert sum(s.end - s.start for s in got[i].spans) == removed, i
        assert len(got[i].spans) == spans
        assert got[i].kept == kept
        assert got[i].row.spans == "kept"


def test_null_and_empty_texts(spark, tmp_path):
    docs = spark.createDataFrame([(1, None), (None, ""), (3, "a" * 300), (3, "a" * 300)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(passages.document_repeats(spark, str(tmp_path)).collect(), key=lambda r: (r.doc_id or 0))
    nothing = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in got] == [(None, 0, 0, 0, nothing), (1, 0, 0, 0, nothing),
                                       (3, 300, 300, 1, nothing), (3, 300, 300, 1, nothing)]
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_cut_texts_stay_readable(spark):
    shared = "é" * 150
    docs = spark.createDataFrame([(1, "a" + shared, 151), (2, shared + "ü b", 153), (3, None, None)],
                                 "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in passages.without_repeated_passages(docs).collect()}
    assert got == {1: ("a", 1), 2: (" b", 2), 3: (None, None)}
