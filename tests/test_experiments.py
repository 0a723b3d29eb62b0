"""Training jobs: quality on rows that took no part in the fitting, and what is saved."""

import numpy as np
from pyspark.sql import functions as F

from helpers import assert_same
from scorelane.plans import hydraulic, training


def auc(score: np.ndarray, label: np.ndarray) -> float:
    good, bad = score[label == 1], score[label == 0]
    order = np.sort(bad)
    return float((np.searchsorted(order, good, "left") + np.searchsorted(order, good, "right")).mean() / 2 / len(bad))


def test_cooler_and_efficiency_of_unseen_readings(spark, sf):
    stored = spark.read.parquet(f"{sf}/sensor_readings.parquet").where("reading_id % 4 = 0").dropDuplicates(["reading_id"])
    got = training.cooler_and_efficiency_experiments(spark, sf)
    both = got.join(stored.select("reading_id", "cool_cond", F.col("eff_fact_pct").cast("double").alias("eff")), "reading_id").toPandas()
    assert len(both) == stored.count() and np.isfinite(both.eff_pred).all()
    probabilities = both[["p_3", "p_20", "p_100"]].to_numpy()
    assert np.allclose(probabilities.sum(axis=1), 1)
    known = both.cool_cond.notna()
    assert (np.array([3, 20, 100])[probabilities.argmax(axis=1)] == both.cool_cond)[known].mean() >= 0.9
    known = both[both.eff.notna()]
    assert 1 - ((known.eff - known.eff_pred) ** 2).sum() / ((known.eff - known.eff.mean()) ** 2).sum() >= 0.75


def test_credit_holdout_keeps_stored_values(spark, data_root):
    # The larger tables: a hundred held-out records would leave the area under the curve to chance.
    tables = f"{data_root}/sf0.1"
    stored = spark.read.parquet(f"{tables}/credit_records.parquet")
    got = training.credit_default_workflow(spark, tables).cache()
    assert got.columns == [*stored.columns, "p_0", "p_1"]
    assert got.select(stored.columns).exceptAll(stored).isEmpty()
    rows = got.select(F.trim("default_payment_next_month").alias("label"), "p_0", "p_1").toPandas()
    assert np.allclose(rows.p_0 + rows.p_1, 1)
    rows = rows[rows.label.isin(["0", "1"])]
    assert len(rows) >= 1000
    assert auc(rows.p_1.to_numpy(), rows.label.astype(int).to_numpy()) >= 0.65
    got.unpersist()


def test_whole_files_are_scored_or_set_aside(spark, sf, duck, tmp_path):
    folder = str(tmp_path / "out")
    assert_same(hydraulic.routed_file_scores(spark, sf, folder), duck.sql(hydraulic.ROUTED_FILE_SCORES_SQL).df(), tol=1e-6)
    scores, files, lines = (spark.read.parquet(f"{folder}/{name}") for name in ("success", "files", "lines"))
    assert scores.count() == files.agg(F.sum("record_count")).first()[0]
    assert scores.join(lines.where("route = 'failure'"), "file_path", "left_semi").isEmpty()
