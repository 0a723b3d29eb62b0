import re

import numpy as np

from scorelane.llm import licence_notices as notices
from scorelane.llm import line_labels as lines
from scorelane.llm.texts import plain_words


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    hit = set()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            hit.update(range(i, i + 8))
    seen = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(seen) - len(set(seen)), len(hit)


def test_counts_equal_brute_force(spark):
    passage = " ".join(f"w{i}" for i in range(11))
    texts = ["", "a b", f"{passage} x {passage} {passage}\n\n \nÉté #*|\nÉté #*|", "y " * 40, " ".join(map(str, range(50)))]
    model = lines.LineModel(np.ones(lines.BINS * lines.STATISTICS), np.zeros((2, 2)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(9, None, 1)], "doc_id long, text string, n_words int")
    got = {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in lines.labelled_lines(docs, model).collect()}
    assert got == {i: brute_counts(t) for i, t in enumerate(texts)} | {9: (0, 0, 0, 0, 0)}


def test_decoding_equals_all_label_sequences():
    rng = np.random.default_rng(1)
    model = lines.LineModel(rng.normal(size=lines.BINS * lines.STATISTICS), rng.normal(size=(2, 2)))
    bins = rng.integers(0, lines.BINS, (7, lines.STATISTICS)) + lines.BINS * np.arange(lines.STATISTICS)
    scores = model.weights[bins].sum(axis=1)

    def total(y):
        return sum(s for s, v in zip(scores, y) if v) + sum(model.follows[a, b] for a, b in zip(y, y[1:]))

    best = max(([int(c) for c in f"{n:07b}"] for n in range(128)), key=total)
    assert model.decode(bins).tolist() == best


def test_model_tells_content_from_boilerplate():
    """Made-up documents: poor ones hold ordinary lines between lines of links."""
    content, menu = b"An ordinary line of words that ends here.", b"Home | News | About | Shop | Login |"
    bins = lambda text: lines.line_bins(text)
    model = lines.fit([bins([content] * 6)] * 20 + [bins([menu] * 5 + [content] * 2 + [menu] * 3)] * 10, np.array([1] * 20 + [0] * 10))
    assert model.decode(bins([menu] * 4 + [content] * 4)).tolist() == [0] * 4 + [1] * 4
    assert lines.fit([], np.array([])).decode(bins([content])).tolist() == [1]


def test_notices_with_and_without_errors():
    find = lambda text: [(n["label"], n["first_word"], n["errors"]) for n in notices.Search().find(plain_words(text.encode()))]
    assert find("Released under the MIT License. Again: under the MIT license") == [("mit", 1, 0), ("mit", 6, 0)]
    assert find("x released undr the MIT Licence") == [("mit", 2, 2)]
    assert find("under the BIT license, under the mi license") == []
    assert find("Apache License, Version 2.0; Apache License, Version 1.1") == [("apache-2", 0, 0)]
    assert find("CC BY-NC 4.0 cc by nd") == [("cc-by-nc", 0, 0)]
    assert find("the GNU Genral Public License") == [("gpl", 1, 1)]
    assert find("") == [] == find("summit under the mit licensee")[1:]


def test_places_are_whole_words(spark, tmp_path):
    find = lambda text: [(n["label"], n["first_word"], n["errors"], n["text"]) for n in notices.Search().find(plain_words(text.encode()))]
    assert find("x under the mit licenses") == [("mit", 1, 1, "under the mit licenses")]
    assert find("thunder the mit license") == [("mit", 0, 2, "thunder the mit license")]
    assert find("apache license version 20") == [] == find("under the mit licenseholders")
    assert find("undr the mit licensa") == [("mit", 0, 2, "undr the mit licensa")]
    assert find("gnu general public licensees") == [("gpl", 0, 2, "gnu general public licensees")]
    spark.createDataFrame([(1, "under the mit licenses"), (2, "apache license version 20")],
                          "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r)[:7] for r in notices.document_licences(spark, str(tmp_path)).collect())
    assert got == [(1, 4, 0, None, None, "", "mit"), (2, 4, 0, None, None, "", "")]


def test_licence_columns(spark, tmp_path):
    spark.createDataFrame([(1, "cc by nc and under the mit license"), (2, None), (3, "gnu general public license")],
                          "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in notices.document_licences(spark, str(tmp_path)).collect())
    assert got == [(1, 8, 2, 0, 4, "cc-by-nc,mit", "cc-by-nc,mit", 1.0), (2, 0, 0, None, None, "", "", 0.0),
                   (3, 4, 0, None, None, "", "gpl", 1.0)]


def test_places_of_many_notices_in_one_text():
    words = b"x under the mit license y gnu generall public license".split() * 500
    found = notices.Search().find(words)
    assert sorted(f["first_word"] for f in found if f["label"] == "mit") == list(range(1, 5000, 10))
    assert sorted(f["first_word"] for f in found if f["label"] == "gpl") == list(range(6, 5000, 10))
