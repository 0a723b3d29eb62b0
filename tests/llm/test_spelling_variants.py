import random
import re
from collections import Counter

import pytest

from scorelane.llm import spelling_variants as variants


def apart(a, b):
    """Exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, min_letters, min_count, ratio):
    lower = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= min_letters)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = (n, len(near))
    result = set()
    for word, (n, near) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        result.add((word, forms[word], root, n, near, counts.get(forms[word])))
    return result


def made_up_texts():
    """Made-up words with typing errors, accents, ties and chains of ever rarer variants."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé×ÿz", k=rng.randint(3, 7))) for _ in range(40)]
    words += ["variant"] * 200 + ["varient"] * 30 + ["varien"] * 5 + ["varie"] * 1 + ["VARIÀNT"] * 30 + ["variÀnt"] * 3
    words += ["aaaaab", "aaaaac"] * 20 + ["aaaaad"] * 4
    for _ in range(1500):
        word = rng.choice(words)
        at = rng.randrange(len(word) + 1)
        words.append(rng.choice([word, word, word, word[:at] + word[at + 1:], word[:at] + rng.choice("abé") + word[at:]]))
    rng.shuffle(words)
    texts = [rng.choice([" ", "\n", "7", "–"]).join(words[i:i + 50]) for i in range(0, len(words), 50)]
    return [*texts, None, "", "§§ 12", texts[0], texts[0]]


@pytest.mark.parametrize("symbols", ["01", variants.SYMBOLS])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, symbols):
    monkeypatch.setattr(variants, "WORDS", 50)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = variants.spelling_variants(docs, min_letters=4, min_count=2, symbols=symbols)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    expected = plain_variants(texts, 4, 2, variants.RATIO)
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_no_texts_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert variants.spelling_variants(spark.createDataFrame([(None,), ("one two",)], "text string")).count() == 0
