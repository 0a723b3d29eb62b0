import random

import numpy as np

from scorelane.llm import quality_model as quality
from scorelane.llm import toxicity
from scorelane.llm.labelled import fold


def made_up_documents(spark, n=600):
    """Made-up texts: poor ones carry symbols, toxic ones one of three bad words."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        good, toxic = rng.random() < 0.7, rng.random() < 0.3
        text = [rng.choice(words) + ("" if good else "##") + ("." if rng.random() < 0.1 else "") for _ in range(60)]
        if toxic:
            text[rng.randrange(60)] = rng.choice(["zork", "blargh", "fnord"])
        rows.append((i, " ".join(text), len(text), int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int, toxic int").cache()
    return table.drop("quality", "toxic"), table.select("doc_id", "quality", "toxic")


def test_linear_time_score_equals_the_sum_over_pairs():
    rng = np.random.default_rng(3)
    width = (1 << quality.WORD_BITS) + quality.BINS * 13
    model = quality.FactorisationMachine(np.array([0.2]), rng.normal(0, 0.1, width), rng.normal(0, 0.3, (width, 4)))
    index, x = quality.features(b"A few words, and a FEW more!", (12.0,))
    pairs = sum(model.factors[i] @ model.factors[j] * x[a] * x[b]
                for a, i in enumerate(index) for b, j in enumerate(index) if a < b)
    z = 0.2 + model.weights[index] @ x + pairs
    assert abs(model.score(index, x) - 1 / (1 + np.exp(-z))) < 1e-6


def test_held_out_documents(spark):
    docs, labels = made_up_documents(spark)
    scored = quality.quality_scores(docs, quality.fit_quality(docs, labels)).select("row.doc_id", "score").join(labels, "doc_id")
    held = scored.where(fold("doc_id", quality.FOLDS) == 0).toPandas()
    assert ((held.score >= quality.ACCEPTED) == held.quality).mean() > 0.97
    model = toxicity.fit_toxicity(docs, labels)
    found = toxicity.toxicity(docs, model).select("row.doc_id", "score", "sentences").join(labels, "doc_id")
    held = found.where(fold("doc_id", toxicity.FOLDS) == toxicity.HELD_OUT).toPandas()
    assert ((held.score >= toxicity.TOXIC) == held.toxic).mean() > 0.95
    told = [s.text for r in found.where("toxic = 1").collect() for s in r.sentences]
    assert told and np.mean([any(w in t for w in ("zork", "blargh", "fnord")) for t in told]) > 0.95


def test_nulls_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None, 5), (None, "", 3, 6), (3, "x", -1, 7)],
                                 "doc_id long, text string, n_chars long, score int")
    labels = spark.createDataFrame([(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    assert quality.quality_scores(docs, quality.fit_quality(docs, labels)).where("score between 0 and 1").count() == 3
    scores = toxicity.toxicity(docs, toxicity.fit_toxicity(docs, labels)).select("row.score", "score", "sentences").collect()
    assert len(scores) == 3 and all(0 <= r[1] <= 1 for r in scores)
    assert quality.accepted_documents(docs.limit(0), labels).columns == docs.columns
