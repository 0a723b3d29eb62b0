"""Plan shapes, independence from partition counts, and stream restarts."""

import datetime as dt

from pyspark.sql import functions as F
from scorelane.operators import metrics
from scorelane.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_expression_scoring_has_no_exchange_and_no_python(spark, sf):
    t = Tables(spark, sf)
    model = t.model("hydraulic_cooler")
    plan = _plan(model.score(t.sensor_readings))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_rank_metrics_use_no_window_over_a_whole_group(spark, sf):
    log = Tables(spark, sf).prediction_log.where("task = 'binary' AND actual IS NOT NULL") \
        .select("model_id", F.col("probs")[1].alias("p"), F.col("actual").cast("int").alias("y"))
    plan = _plan(metrics.auc(log, "y", "p", ["model_id"]))
    for line in plan.splitlines():
        if "Window [" in line and "__in_" in line:
            assert "__b" in line  # running sums are partitioned by (group, bucket)


def test_results_do_not_depend_on_partition_count(spark, sf):
    log = Tables(spark, sf).prediction_log.where("task = 'binary' AND actual IS NOT NULL") \
        .select("model_id", F.col("probs")[1].alias("p"), F.col("actual").cast("int").alias("y")).where("p IS NOT NULL")
    before = sorted(metrics.auc(log, "y", "p", ["model_id"]).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = sorted(metrics.auc(log.repartition(9), "y", "p", ["model_id"]).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for a, b in zip(before, after):
        assert a["model_id"] == b["model_id"] and abs(a["auc"] - b["auc"]) < 1e-12
