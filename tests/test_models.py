"""Model compilation: the expression path agrees with a pandas path and with hand arithmetic."""

import math

import pandas as pd
from pyspark.sql import functions as F

from scorelane.functions.names import qcol
from scorelane.models import Feature, LinearModel
from scorelane.operators import explain, scoring


# Models and rows below are made up for the tests.
def _model(kind, outputs, intercepts, weights):
    feats = (Feature("x.a", "Float64", 1.5, 1.0, None, tuple(weights[0])),
             Feature("Int'l Plan", "Str", None, 1.5, ("no", "yes"), tuple(weights[1])),
             Feature("n calls", "Int32", 2.0, 2.0, None, tuple(weights[2])))
    return LinearModel("m-1", "test", 1, "active", 0, kind, "t", feats, tuple(outputs), tuple(intercepts)).check()


ROWS = [(1, 2.0, "yes", 3), (2, None, "no", None), (3, -1.0, " yes", 1), (4, 0.5, None, 0), (5, 4.0, "NULL", 7)]


def _frame(spark):
    return spark.createDataFrame(ROWS, "id long, `x.a` double, `Int'l Plan` string, `n calls` int")


def _x(row):
    a = 1.5 if row[1] is None else row[1]
    plan = {"no": 1, "yes": 2}.get(row[2], 0)
    calls = 2.0 if row[3] is None else float(row[3])
    return [a, plan, calls]


def test_logistic_by_hand(spark):
    model = _model("logistic", ["t.0", "t.1"], [0.5], [[0.3], [-0.7], [0.1]])
    got = {r["id"]: (r["t.0"], r["t.1"]) for r in model.score(_frame(spark)).collect()}
    for row in ROWS:
        x = _x(row)
        z = 0.5 + 0.3 * x[0] - 0.7 * x[1] + 0.1 * x[2]
        p1 = 1 / (1 + math.exp(-z))
        assert abs(got[row[0]][1] - p1) < 1e-12 and abs(got[row[0]][0] - (1 - p1)) < 1e-12


def test_softmax_sums_to_one_and_matches_pandas(spark):
    model = _model("softmax", ["c.3", "c.20", "c.100"], [0.1, -0.2, 0.3],
                   [[0.3, -0.1, 0.2], [0.5, 0.4, -0.6], [-0.2, 0.1, 0.05]])
    df = _frame(spark)
    expr = model.score(df).orderBy("id").toPandas()
    assert ((expr[["c.3", "c.20", "c.100"]].sum(axis=1) - 1).abs() < 1e-12).all()
    batches = scoring.score_batches(df, scoring.pandas_predictor(model), model.outputs,
                                    features=model.feature_names).orderBy("id").toPandas()
    for c in model.outputs:
        assert (expr[c] - batches[c]).abs().max() < 1e-12


def test_linear_and_contributions_add_up(spark):
    model = _model("logistic", ["t.0", "t.1"], [-0.4], [[0.3], [-0.7], [0.1]])
    df = _frame(spark)
    contrib = explain.contributions(df, model, key="id")
    scored = model.score(df).select("id", F.col("`t.1`").alias("p"))
    total = sum((qcol(c) for c in contrib.columns if c.startswith("contrib_")), F.lit(0.0))
    j = contrib.select("id", total.alias("s")).join(scored, "id").collect()
    for r in j:
        assert abs(r["s"] - math.log(r["p"] / (1 - r["p"]))) < 1e-9


def test_argmax_ties_go_to_first_output(spark):
    model = _model("softmax", ["c.3", "c.20", "c.100"], [0.0, 0.0, 0.0], [[0.0] * 3, [0.0] * 3, [0.0] * 3])
    out = scoring.predicted_class(_frame(spark), model, "id").collect()
    assert {r["predicted_label"] for r in out} == {"c.3"}
    assert {r["predicted_class"] for r in out} == {3}


def test_sql_names_and_relabel(spark):
    from scorelane.functions.names import relabel, sql_names
    import pytest

    assert sql_names(["Churn?.True.", "bad-loan.1"]) == ["Churn?_True_", "bad_loan_1"]
    with pytest.raises(ValueError):
        sql_names(["a.b", "a-b"])
    assert relabel(["x", "y"], " p , q ") == ["p", "q"]
    with pytest.raises(ValueError):
        relabel(["x", "y"], "p")


def test_pandas_predictor_handles_text_levels():
    model = _model("logistic", ["t.0", "t.1"], [0.0], [[0.0], [1.0], [0.0]])
    out = scoring.pandas_predictor(model)(pd.DataFrame({"x.a": [1.0, 1.0], "Int'l Plan": ["yes", "maybe"],
                                                         "n calls": [1, 1]}))
    assert abs(out["t.1"][0] - 1 / (1 + math.exp(-2))) < 1e-12 and abs(out["t.1"][1] - 0.5) < 1e-12
