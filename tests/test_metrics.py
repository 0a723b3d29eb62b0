"""Rank metrics against brute-force pairwise definitions on small data with many ties."""

import itertools
import random

import pytest

from scorelane.operators import metrics


def _data(seed=3, n=300):
    """Made-up scored rows with many tied scores, for the tests."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "a" if i % 3 else "b"
        p = round(rnd.random(), 1)  # heavy ties
        y = 1 if rnd.random() < p * 0.8 + 0.1 else 0
        rows.append((g, p, y, rnd.choice([0.0, 1.0, 2.5, rnd.random() * 10]), rnd.random() * 10))
    return rows


def _brute_auc(ps, ys):
    pos = [p for p, y in zip(ps, ys) if y == 1]
    neg = [p for p, y in zip(ps, ys) if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return s / (len(pos) * len(neg))


def _brute_aucpr(ps, ys):
    total = sum(ys)
    area, prev_r = 0.0, 0.0
    for t in sorted(set(ps), reverse=True):
        tp = sum(1 for p, y in zip(ps, ys) if p >= t and y == 1)
        k = sum(1 for p in ps if p >= t)
        r = tp / total
        area += (r - prev_r) * (tp / k)
        prev_r = r
    return area


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(_data(), "g string, p double, y int, actual double, pred double")


def test_auc_and_aucpr_match_pairwise_definitions(frame):
    rows = _data()
    got = {r["g"]: r for r in metrics.auc(frame, "y", "p", ["g"]).collect()}
    pr = {r["g"]: r["aucpr"] for r in metrics.aucpr(frame, "y", "p", ["g"]).collect()}
    for g in ("a", "b"):
        ps = [r[1] for r in rows if r[0] == g]
        ys = [r[2] for r in rows if r[0] == g]
        assert abs(got[g]["auc"] - _brute_auc(ps, ys)) < 1e-12
        assert abs(got[g]["gini"] - (2 * _brute_auc(ps, ys) - 1)) < 1e-12
        assert abs(pr[g] - _brute_aucpr(ps, ys)) < 1e-12


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([("m", 0.2, 1), ("m", 0.4, 1)], "g string, p double, y int")
    r = metrics.auc(df, "y", "p", ["g"]).first()
    assert r["auc"] is None and r["positives"] == 2 and r["negatives"] == 0


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 5.0), ("a", 3.0), ("a", 3.0), ("b", 2.0), ("b", 9.0), ("b", -4.0)],
                               "g string, v double")
    got = {r["g"]: r["median"] for r in metrics.exact_median(df, "v", ["g"]).collect()}
    assert got == {"a": 3.0, "b": 2.0}


def test_regression_gini_matches_average_rank_definition(frame):
    rows = _data()

    def avg_ranks(vals):
        order = sorted(range(len(vals)), key=lambda i: vals[i])
        ranks = [0.0] * len(vals)
        i = 0
        while i < len(order):
            j = i
            while j + 1 < len(order) and vals[order[j + 1]] == vals[order[i]]:
                j += 1
            for k in range(i, j + 1):
                ranks[order[k]] = (i + j) / 2 + 1
            i = j + 1
        return ranks

    def g(ys, ss):
        n, total = len(ys), sum(ys)
        return sum(y * (2 * r - n - 1) for y, r in zip(ys, avg_ranks(ss))) / (n * total)

    got = {r["g"]: r["gini"] for r in metrics.regression_gini(frame, "actual", "pred", ["g"]).collect()}
    for grp in ("a", "b"):
        ys = [r[3] for r in rows if r[0] == grp]
        ps = [r[4] for r in rows if r[0] == grp]
        assert abs(got[grp] - g(ys, ps) / g(ys, ys)) < 1e-9


def test_confusion_zero_denominators_are_null(spark):
    df = spark.createDataFrame([("m", 0.1, 0), ("m", 0.2, 0)], "g string, p double, y int")
    r = metrics.confusion(df, "y", "p", ["g"]).first()
    assert (r["tp"], r["tn"]) == (0, 2) and r["accuracy"] == 1.0
    assert r["f1"] is None and r["mcc"] is None
