"""Keyed lines as a database worker receives them: arity, missing markers, unconvertible values."""

from pyspark.sql import functions as F

from scorelane.models import Feature, LinearModel
from scorelane.plans.loans import parse_keyed_lines

# A made-up iris-style model and made-up keyed lines, for this test only.
IRIS = LinearModel("iris", "iris", 1, "active", 0, "softmax", "species",
                   tuple(Feature(n, "Float64", 5.0, 5.0, None, (0.1, 0.2, -0.3))
                         for n in ("sepal_len", "sepal_wid", "petal_len", "petal_wid")),
                   ("species.Iris-setosa", "species.Iris-versicolor", "species.Iris-virginica"),
                   (0.0, 0.1, -0.1)).check()


def test_keyed_line_cases(spark):
    lines = spark.createDataFrame([("0,4.1,3.3,2.2,0.7",), ("5,NULL,3.3,2.2,0.7",), ("6,4.1,3.3,2.2",),
                                   ("7,x,y,2.2,0.7",), ("8,4.1,3.3,2.2,",), ("null,1,2,3,4",)], "line string")
    got = {r["id"]: r for r in parse_keyed_lines(lines, IRIS).collect()}
    assert got[0]["status"] == "ok" and got[0]["errors"] == 0
    assert got[5]["status"] == "ok" and got[5]["sepal_len"] is None
    assert got[6]["status"] == "bad_arity" and got[6]["errors"] == 1
    assert got[7]["status"] == "bad_value" and got[7]["errors"] == 2
    assert got[8]["status"] == "ok" and got[8]["petal_wid"] is None
    assert got[None]["status"] == "ok"
    scored = IRIS.score(parse_keyed_lines(lines, IRIS).where(F.col("status") == "ok"))
    total = sum((F.col(f"`{o}`") for o in IRIS.outputs), F.lit(0.0))
    assert scored.where(F.abs(total - 1) > 1e-12).count() == 0 and scored.count() == 4
    names = [c for c in IRIS.score(lines.limit(0).select(F.lit(1.0).alias("sepal_len"))).columns if "." in c]
    assert names == list(IRIS.outputs)
