"""Model quality from the prediction log: metrics per model, daily monitoring, score drift.

The log holds one row per prediction (re-deliveries repeat a ``log_id`` as an
exact copy, so each job keeps one row per id) with class probabilities or a
regression value, and the true outcome once it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.operators.keys import one_row_per_key
from scorelane.functions.dates import utc_date, utc_week
from scorelane.operators import metrics
from scorelane.sources.tables import Tables

BY = ["model_id"]


def predictions(spark: SparkSession, base: str, task: str | list[str] | None = None,
                with_outcome: bool = True) -> DataFrame:
    """One row per log_id, optionally of one or more tasks and with a known outcome."""
    log = Tables(spark, base).prediction_log
    if task is not None:
        log = log.where(F.col("task").isin(*([task] if isinstance(task, str) else task)))
    if with_outcome:
        log = log.where(F.col("actual").isNotNull())
    cols = ["log_id", "model_id", "scored_at", "task", "probs", "predicted", "actual"]
    return one_row_per_key(log.select(*cols), "log_id")


def _binary(spark: SparkSession, base: str) -> DataFrame:
    """Binary predictions with an outcome; ``p`` is null where no score was logged."""
    rows = predictions(spark, base, "binary")
    return rows.select("model_id", "scored_at", F.try_element_at("probs", F.lit(2)).alias("p"),
                       F.col("actual").cast("int").alias("y"))


def metric_confusion(spark: SparkSession, base: str) -> DataFrame:
    return metrics.confusion(_binary(spark, base), "y", "p", BY)


def metric_logloss(spark: SparkSession, base: str) -> DataFrame:
    rows = predictions(spark, base, ["binary", "multiclass"])
    q = F.try_element_at("probs", (F.col("actual").cast("int") + 1))
    return metrics.logloss(rows.select("model_id", q.alias("q")), "q", BY) \
        .select("model_id", F.col("n").cast("bigint").alias("n"), "logloss")


def metric_auc_gini(spark: SparkSession, base: str) -> DataFrame:
    return metrics.auc(_binary(spark, base), "y", "p", BY)


def metric_aucpr(spark: SparkSession, base: str) -> DataFrame:
    return metrics.aucpr(_binary(spark, base), "y", "p", BY)


def metric_macro_auc(spark: SparkSession, base: str) -> DataFrame:
    rows = predictions(spark, base, "multiclass").select("model_id", "probs", F.col("actual").cast("int").alias("y"))
    return metrics.macro_auc(rows, "y", "probs", BY)


def _regression(spark: SparkSession, base: str) -> DataFrame:
    return predictions(spark, base, "regression").where(F.col("predicted").isNotNull()) \
        .select("model_id", "predicted", "actual")


def metric_regression(spark: SparkSession, base: str) -> DataFrame:
    return metrics.regression(_regression(spark, base), "actual", "predicted", BY)


def metric_relative_error(spark: SparkSession, base: str) -> DataFrame:
    return metrics.relative_error(_regression(spark, base), "actual", "predicted", BY)


def metric_regression_gini(spark: SparkSession, base: str) -> DataFrame:
    return metrics.regression_gini(_regression(spark, base), "actual", "predicted", BY)


def model_monitoring_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per model and scoring day: counts, outcome coverage, AUC (binary) and RMSE (regression)."""
    t = Tables(spark, base)
    rows = predictions(spark, base, with_outcome=False).withColumn("day", utc_date("scored_at"))
    counts = rows.groupBy("model_id", "day").agg(
        F.first("task").alias("task"), F.count(F.lit(1)).alias("scored"), F.count("actual").alias("with_outcome"),
        F.sqrt(F.avg(F.when(F.col("task") == "regression", F.pow(F.col("predicted") - F.col("actual"), 2))))
        .alias("rmse"))
    binary = rows.where((F.col("task") == "binary") & F.col("actual").isNotNull()).select(
        "model_id", "day", F.try_element_at("probs", F.lit(2)).alias("p"), F.col("actual").cast("int").alias("y")) \
        .where(F.col("p").isNotNull())
    aucs = metrics.auc(binary, "y", "p", ["model_id", "day"]).select("model_id", "day", "auc")
    specs = t.model_specs.select("model_id", F.col("name").alias("model_name"), F.col("version").alias("model_version"))
    return (counts.join(aucs, ["model_id", "day"], "left").join(specs, "model_id", "left")
            .select("model_id", "day", "model_name", "model_version",
                    F.col("scored").cast("bigint").alias("scored"),
                    F.col("with_outcome").cast("bigint").alias("with_outcome"),
                    F.when(F.col("task") == "binary", F.col("auc")).alias("auc"),
                    F.when(F.col("task") == "regression", F.col("rmse")).alias("rmse")))


def prediction_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of P(positive) per binary model and ISO week.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of n), so large groups never buffer their values.
    """
    rows = predictions(spark, base, "binary", with_outcome=False).select(
        "model_id", utc_week("scored_at").alias("week"),
        F.try_element_at("probs", F.lit(2)).alias("p"))
    q = F.percentile_approx("p", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("model_id", "week").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "model_id", "week", F.col("n").cast("bigint").alias("n"), F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_LOG_ONCE = """
log AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY scored_at) AS rn
                       FROM prediction_log) WHERE rn = 1)
"""

METRIC_CONFUSION_SQL = f"""
WITH {_LOG_ONCE},
b AS (SELECT model_id, probs[2] AS p, CAST(actual AS INT) AS y FROM log WHERE task = 'binary' AND actual IS NOT NULL AND probs[2] IS NOT NULL),
c AS (SELECT model_id, count(*) AS n,
        count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND y <> 1) AS fp,
        count(*) FILTER (WHERE p < 0.5 AND y <> 1) AS tn, count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn
      FROM b GROUP BY model_id),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN NULL ELSE tp::DOUBLE / (tp + fp) END AS pr,
                CASE WHEN tp + fn = 0 THEN NULL ELSE tp::DOUBLE / (tp + fn) END AS re FROM c)
SELECT model_id, CAST(n AS BIGINT) AS n, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn, (tp + tn)::DOUBLE / n AS accuracy,
       CASE WHEN 0.25 * pr + re = 0 THEN NULL ELSE 1.25 * pr * re / (0.25 * pr + re) END AS f05,
       CASE WHEN pr + re = 0 THEN NULL ELSE 2 * pr * re / (pr + re) END AS f1,
       CASE WHEN 4 * pr + re = 0 THEN NULL ELSE 5 * pr * re / (4 * pr + re) END AS f2,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN NULL
            ELSE (tp::DOUBLE * tn - fp::DOUBLE * fn) / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
FROM r
"""

METRIC_LOGLOSS_SQL = f"""
WITH {_LOG_ONCE}
SELECT model_id, CAST(count(*) AS BIGINT) AS n, avg(-ln(greatest(probs[CAST(actual AS INT) + 1], 1e-15))) AS logloss
FROM log WHERE task IN ('binary', 'multiclass') AND actual IS NOT NULL
  AND probs[CAST(actual AS INT) + 1] IS NOT NULL GROUP BY model_id
"""

# ROC area by average ranks: (sum of positive ranks - P(P+1)/2) / (P N); ties share their mean rank.
METRIC_AUC_GINI_SQL = f"""
WITH {_LOG_ONCE},
b AS (SELECT model_id, probs[2] AS p, CAST(actual AS INT) AS y FROM log WHERE task = 'binary' AND actual IS NOT NULL AND probs[2] IS NOT NULL),
r AS (SELECT model_id, y, (rank() OVER (PARTITION BY model_id ORDER BY p)
                          + (count(*) OVER (PARTITION BY model_id, p) - 1) / 2.0) AS rk FROM b),
s AS (SELECT model_id, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg,
             sum(rk) FILTER (WHERE y = 1) AS rsum FROM r GROUP BY model_id)
SELECT model_id, CAST(pos AS BIGINT) AS positives, CAST(neg AS BIGINT) AS negatives,
       CASE WHEN pos > 0 AND neg > 0 THEN (rsum - pos * (pos + 1) / 2.0) / (pos::DOUBLE * neg) END AS auc,
       CASE WHEN pos > 0 AND neg > 0 THEN 2 * (rsum - pos * (pos + 1) / 2.0) / (pos::DOUBLE * neg) - 1 END AS gini
FROM s
"""

METRIC_AUCPR_SQL = f"""
WITH {_LOG_ONCE},
b AS (SELECT model_id, probs[2] AS p, CAST(actual AS INT) AS y FROM log WHERE task = 'binary' AND actual IS NOT NULL AND probs[2] IS NOT NULL),
t AS (SELECT model_id, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) AS cnt FROM b GROUP BY model_id, p),
c AS (SELECT model_id, p, pos, sum(pos) OVER w AS tp, sum(cnt) OVER w AS k,
             sum(pos) OVER (PARTITION BY model_id) AS tot
      FROM t WINDOW w AS (PARTITION BY model_id ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_id, CASE WHEN max(tot) > 0 THEN sum(pos::DOUBLE / tot * tp / k) END AS aucpr FROM c GROUP BY model_id
"""

METRIC_REGRESSION_SQL = f"""
WITH {_LOG_ONCE},
r AS (SELECT model_id, predicted, actual FROM log
      WHERE task = 'regression' AND actual IS NOT NULL AND predicted IS NOT NULL)
SELECT model_id, CAST(count(*) AS BIGINT) AS n, avg((predicted - actual) ^ 2) AS mse,
       sqrt(avg((predicted - actual) ^ 2)) AS rmse, avg(abs(predicted - actual)) AS mae,
       CASE WHEN var_pop(actual) * count(*) = 0 THEN NULL
            ELSE 1 - sum((predicted - actual) ^ 2) / (var_pop(actual) * count(*)) END AS r2,
       sqrt(avg((ln(1 + predicted) - ln(1 + actual)) ^ 2) FILTER (WHERE predicted >= 0 AND actual >= 0)) AS rmsle
FROM r GROUP BY model_id
"""

METRIC_RELATIVE_ERROR_SQL = f"""
WITH {_LOG_ONCE},
r AS (SELECT model_id, predicted, actual FROM log
      WHERE task = 'regression' AND actual IS NOT NULL AND predicted IS NOT NULL)
SELECT model_id, CAST(count(*) FILTER (WHERE actual <> 0) AS BIGINT) AS n_nonzero,
       100 * sqrt(avg(((predicted - actual) / actual) ^ 2) FILTER (WHERE actual <> 0)) AS rmspe,
       100 * avg(abs((predicted - actual) / actual)) FILTER (WHERE actual <> 0) AS mape,
       100 * median(abs((predicted - actual) / actual)) FILTER (WHERE actual <> 0) AS mer,
       100 * avg(2 * abs(predicted - actual) / (abs(predicted) + abs(actual)))
             FILTER (WHERE abs(predicted) + abs(actual) <> 0) AS smape
FROM r GROUP BY model_id
"""

METRIC_REGRESSION_GINI_SQL = f"""
WITH {_LOG_ONCE},
r AS (SELECT model_id, predicted, actual FROM log
      WHERE task = 'regression' AND actual IS NOT NULL AND predicted IS NOT NULL),
k AS (SELECT model_id, actual AS y,
        rank() OVER (PARTITION BY model_id ORDER BY predicted) + (count(*) OVER (PARTITION BY model_id, predicted) - 1) / 2.0 AS rp,
        rank() OVER (PARTITION BY model_id ORDER BY actual) + (count(*) OVER (PARTITION BY model_id, actual) - 1) / 2.0 AS ra,
        count(*) OVER (PARTITION BY model_id) AS n, sum(actual) OVER (PARTITION BY model_id) AS ys FROM r),
g AS (SELECT model_id, sum(y * (2 * rp - n - 1)) / (max(n) * max(ys)) AS gp,
             sum(y * (2 * ra - n - 1)) / (max(n) * max(ys)) AS ga, max(ys) AS ys FROM k GROUP BY model_id)
SELECT model_id, CASE WHEN ys = 0 OR ga = 0 THEN NULL ELSE gp / ga END AS gini FROM g
"""

METRIC_MACRO_AUC_SQL = f"""
WITH {_LOG_ONCE},
m AS (SELECT model_id, CAST(actual AS INT) AS y, unnest(probs) AS p, generate_subscripts(probs, 1) - 1 AS c
      FROM log WHERE task = 'multiclass' AND actual IS NOT NULL),
r AS (SELECT model_id, c, y = c AS pos, rank() OVER (PARTITION BY model_id, c ORDER BY p)
             + (count(*) OVER (PARTITION BY model_id, c, p) - 1) / 2.0 AS rk FROM m),
s AS (SELECT model_id, c, count(*) FILTER (WHERE pos) AS np, count(*) FILTER (WHERE NOT pos) AS nn,
             sum(rk) FILTER (WHERE pos) AS rs FROM r GROUP BY model_id, c),
a AS (SELECT model_id, (rs - np * (np + 1) / 2.0) / (nullif(np, 0)::DOUBLE * nullif(nn, 0)) AS auc FROM s)
SELECT model_id, CAST(count(auc) AS INT) AS classes, avg(auc) AS macro_auc FROM a GROUP BY model_id
"""

MODEL_MONITORING_DAILY_SQL = f"""
WITH {_LOG_ONCE},
d AS (SELECT *, CAST(timezone('UTC', scored_at) AS DATE) AS day FROM log),
c AS (SELECT model_id, day, any_value(task) AS task, count(*) AS scored, count(actual) AS with_outcome,
             sqrt(avg((predicted - actual) ^ 2) FILTER (WHERE task = 'regression')) AS rmse FROM d GROUP BY ALL),
b AS (SELECT model_id, day, probs[2] AS p, CAST(actual AS INT) AS y FROM d
      WHERE task = 'binary' AND actual IS NOT NULL AND probs[2] IS NOT NULL),
r AS (SELECT model_id, day, y, rank() OVER (PARTITION BY model_id, day ORDER BY p)
             + (count(*) OVER (PARTITION BY model_id, day, p) - 1) / 2.0 AS rk FROM b),
a AS (SELECT model_id, day, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg,
             sum(rk) FILTER (WHERE y = 1) AS rs FROM r GROUP BY ALL)
SELECT c.model_id, c.day, s.name AS model_name, s.version AS model_version, CAST(c.scored AS BIGINT) AS scored,
       CAST(c.with_outcome AS BIGINT) AS with_outcome,
       CASE WHEN c.task = 'binary' AND a.pos > 0 AND a.neg > 0 THEN (a.rs - a.pos * (a.pos + 1) / 2.0) / (a.pos::DOUBLE * a.neg)
       END AS auc,
       CASE WHEN c.task = 'regression' THEN c.rmse END AS rmse
FROM c LEFT JOIN a USING (model_id, day) LEFT JOIN model_specs s ON s.model_id = c.model_id
"""
