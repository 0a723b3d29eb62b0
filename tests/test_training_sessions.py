"""Training in a session that has observed a write before."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from scorelane.operators import metrics, profiling, training


def test_models_score_after_an_observed_write(spark, tmp_path):
    seen = Observation()
    spark.range(10).observe(seen, F.count("*").alias("n")).write.parquet(str(tmp_path / "written"))
    assert seen.get == {"n": 10}
    rows = spark.range(400).selectExpr("id", "cast(id % 7 as double) AS x", "cast(id % 7 > 3 as double) AS label")
    grid = [{"kind": "logistic", "regParam": 0.01, "maxIter": 20}]
    model = training.train_model(rows.where("id % 2 = 0"), rows.where("id % 2 = 1"), "label", ["x"], [], grid)
    assert model.grid[0]["valid_auc"] == 1.0
    assert model.probabilities(rows, ["id"]).count() == 400


def test_rows_without_a_score(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.2), ("a", 1, None), ("b", 1, None), ("b", 0, None)]
    df = spark.createDataFrame(rows, "m string, y int, p double")
    got = {r.m: r for r in metrics.auc(df, "y", "p", ["m"]).collect()}
    assert (got["a"].positives, got["a"].negatives, got["a"].auc) == (1, 1, 1.0)
    assert (got["b"].positives, got["b"].negatives, got["b"].auc) == (0, 0, None)
    assert {r.m: r.aucpr for r in metrics.aucpr(df, "y", "p", ["m"]).collect()} == {"a": 1.0, "b": None}
    assert {r.m: (r.n, r.accuracy) for r in metrics.confusion(df, "y", "p", ["m"]).collect()} == {"a": (2, 1.0), "b": (0, None)}
    assert {r.m: r.n for r in metrics.logloss(df, "p", ["m"]).collect()} == {"a": 2, "b": 0}
    many = df.select("m", F.when(F.col("p").isNotNull(), F.array(1 - F.col("p"), "p")).alias("probs"), "y")
    assert {r.m: (r.classes, r.macro_auc) for r in metrics.macro_auc(many, "y", "probs", ["m"]).collect()} == {"a": (2, 1.0), "b": (0, None)}


def test_histograms_of_an_empty_table(spark):
    assert profiling.histograms(spark.createDataFrame([], "x double"), ["x"]).count() == 0
