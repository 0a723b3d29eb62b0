"""Error bounds of the sketch-based jobs, and the 6-place text form of scores."""

import numpy as np
from pyspark.sql import functions as F
from scorelane.plans import monitoring, profiling
from scorelane.plans.profiling import SENSOR_CHANNELS


def _rank_ok(values, q, got, tol=0.01):
    v = np.sort(np.asarray(values, dtype="float64"))
    n = len(v)
    lo = np.searchsorted(v, got, side="left")
    hi = np.searchsorted(v, got, side="right")
    target = q * n
    return got in set(v.tolist()) and (lo - tol * n <= target <= hi + tol * n)


def test_channel_quantiles_and_distinct_counts_within_bounds(spark, sf):
    got = {r["column_name"]: r for r in profiling.dataset_profile_approx(spark, sf).collect()}
    frame = spark.read.parquet(f"{sf}/sensor_readings.parquet").select(*SENSOR_CHANNELS).toPandas()
    for c in SENSOR_CHANNELS:
        values = frame[c].dropna().astype("float64")
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(values, q, got[c][name]), (c, name)
        exact = values.nunique()
        assert abs(got[c]["approx_distinct"] - exact) <= 0.05 * exact


def test_weekly_percentiles_within_bounds(spark, sf):
    got = monitoring.prediction_quantiles_approx(spark, sf).collect()
    log = monitoring.predictions(spark, sf, "binary", with_outcome=False).select(
        "model_id", F.date_trunc("week", "scored_at").cast("date").alias("week"),
        F.col("probs")[1].alias("p")).toPandas()
    for r in got:
        values = log[(log.model_id == r["model_id"]) & (log.week == r["week"])]["p"].dropna()
        assert r["n"] == len(log[(log.model_id == r["model_id"]) & (log.week == r["week"])])
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(values, q, r[name]), (r["model_id"], r["week"], name)
