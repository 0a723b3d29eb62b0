import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorelane.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer()


def made_up_texts():
    rng = random.Random(4)
    words = ["Été,", "the", "A", "don't", "x1y2", "naïve.", "İstanbul", "Aİ!", "ΑΣ.", "les&&&", "ΣΟΦΟΣ", "H̱a", "ét", "日本語", "🙂", " ", "--", "(of)", "\r\t", "Thin!!"]
    words += ["".join(rng.choices("abcdeé", k=rng.randint(1, 12))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=k)).replace("x1", "\n") for k in (0, 1, 2, 5, 30, 100, 700, 900, 3000, 9000) * 4]


def test_word_ids_equal_whole_texts(tokenizer):
    whole, words = Tokenizer.from_str(tokenizer), packing.WordIds(tokenizer)
    for text in made_up_texts():
        ids = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert words.encode(text) == ids == words.encode(text)


def test_words_are_forgotten_at_the_limit(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "WORDS", 5)
    words = packing.WordIds(tokenizer)
    assert words.encode("a b c d e f g a") == packing.WordIds(tokenizer).encode("a b c d e f g a")
    assert len(words) <= 5


def test_pieces_put_together_are_the_documents(spark, tokenizer):
    texts = [*made_up_texts(), None, ""]
    docs = spark.createDataFrame([(i // 2 * 2, t, 0) for i, t in enumerate(texts[:10])] + [
        (i, t, 0) for i, t in enumerate(texts) if i >= 10], "doc_id long, text string, step int").repartition(3)
    pieces = packing.pack_documents(docs, tokenizer, step_tokens=8192).collect()
    whole = Tokenizer.from_str(tokenizer)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        if i >= 10:
            own = sorted(by_doc[i], key=lambda p: p.start)
            ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
            assert b"".join(p.ids for p in own) == np.array(ids, "<u4").tobytes()
            assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
            assert {p.doc_tokens for p in own} == {len(ids)}
    short = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        assert len({(p.context, p.step) for p in own}) == 1
        short += sum(p.length for p in own) < own[0].context
    assert short <= 3
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0


def test_step_groups_are_balanced():
    rng = random.Random(1)
    packer = packing.Packer(packing.SIZES, 32768, 100)
    for i in range(3000):
        packer.add(i, int(rng.lognormvariate(6, 1)) + 1)
    packer.pack(last=True)
    tokens = defaultdict(int)
    for _, step, context, _ in packer.take():
        tokens[step] += context
    assert max(tokens.values()) - min(tokens.values()) <= sum(packing.SIZES)
