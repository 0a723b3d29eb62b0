"""Scorers by name, for choosing among candidate models on the same rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelane.operators import metrics

# Scorers of a two-class and of a numeric target. The second list holds those where less is better.
BINARY = ["GINI", "MCC", "F05", "F1", "F2", "ACCURACY", "LOGLOSS", "AUC", "AUCPR"]
REGRESSION = ["GINI", "R2", "MSE", "RMSE", "RMSLE", "RMSPE", "MAE", "MER", "MAPE", "SMAPE"]
LOWER_IS_BETTER = ["LOGLOSS", "MSE", "RMSE", "RMSLE", "RMSPE", "MAE", "MER", "MAPE", "SMAPE"]


def _long(parts: dict[tuple[str, ...], Callable[[], DataFrame]], by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """The wanted scorers as rows; only the metrics that they come from are computed."""
    wide = None
    for given, compute in parts.items():
        wanted = [n for n in given if n in names]
        if wanted:
            part = compute().select(*by, *[F.col(n.lower()).cast("double").alias(n) for n in wanted])
            wide = part if wide is None else wide.join(part, list(by), "left")
    return wide.unpivot(list(by), list(names), "scorer", "score")


def binary_scores(df: DataFrame, label: str, score: str, by: Sequence[str], names: Sequence[str] = BINARY) -> DataFrame:
    """``by``, scorer, score: each of ``names`` for each group; ``score`` is the probability of label 1."""
    truth = F.when(F.col(label) == 1, F.col(score)).otherwise(1 - F.col(score))
    return _long({
        ("MCC", "F05", "F1", "F2", "ACCURACY"): lambda: metrics.confusion(df, label, score, by),
        ("LOGLOSS",): lambda: metrics.logloss(df.withColumn("__q", truth), "__q", by),
        ("AUC", "GINI"): lambda: metrics.auc(df, label, score, by),
        ("AUCPR",): lambda: metrics.aucpr(df, label, score, by),
    }, by, names)


def regression_scores(df: DataFrame, label: str, prediction: str, by: Sequence[str], names: Sequence[str] = REGRESSION) -> DataFrame:
    """``by``, scorer, score: each of ``names`` for each group."""
    return _long({
        ("R2", "MSE", "RMSE", "RMSLE", "MAE"): lambda: metrics.regression(df, label, prediction, by),
        ("RMSPE", "MER", "MAPE", "SMAPE"): lambda: metrics.relative_error(df, label, prediction, by),
        ("GINI",): lambda: metrics.regression_gini(df, label, prediction, by),
    }, by, names)


def best_first(scorer: str, score: str) -> Column:
    """Sort order that puts the best score first and missing ones last."""
    worth = F.when(F.col(scorer).isin(LOWER_IS_BETTER), -F.col(score)).otherwise(F.col(score))
    return worth.desc_nulls_last()
