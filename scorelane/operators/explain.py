"""Explanations of linear models: contributions, importance, reasons, partial dependence.

For a linear margin z = b + sum(w_j x_j) the exact Shapley value of feature j
against the stored means is w_j (x_j - mean_j), and the bias is
b + sum(w_j mean_j); they add up to z (the log-odds for a logistic model).
All operators are expressions and one-pass aggregates: no join, no window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelane.functions.names import qcol
from scorelane.models import LinearModel


def contributions(df: DataFrame, model: LinearModel, key: str | None = None, margin: int = 0,
                  prefix: str = "contrib_") -> DataFrame:
    """key, ``contrib_<feature>`` per feature in model order, and ``contrib_bias``."""
    xs = model.values(df)
    contribs, bias = model.contribution_exprs(xs, margin)
    keep = [qcol(key)] if key else []
    return df.select(*keep, *[c.alias(prefix + f.name) for c, f in zip(contribs, model.features)],
                     bias.alias(prefix + "bias"))


def importance(contribs: DataFrame, features: Sequence[str], prefix: str = "contrib_") -> DataFrame:
    """feature, importance = mean |contribution|, share of the total, rank (ties by position)."""
    means = contribs.agg(*[F.avg(F.abs(qcol(prefix + f))).alias(f"m{i}") for i, f in enumerate(features)])
    items = F.array(*[F.struct(F.col(f"m{i}").alias("importance"), F.lit(-i).alias("neg_pos"),
                               F.lit(f).alias("feature")) for i, f in enumerate(features)])
    total = sum((F.coalesce(F.col(f"m{i}"), F.lit(0.0)) for i in range(len(features))), F.lit(0.0))
    ranked = means.select(F.posexplode(F.sort_array(items, asc=False)).alias("pos", "item"), total.alias("total"))
    return ranked.select(F.col("item.feature").alias("feature"), F.col("item.importance").alias("importance"),
                         F.try_divide(F.col("item.importance"), F.col("total")).alias("share"),
                         (F.col("pos") + 1).cast("int").alias("rank"))


def top_reasons(contribs: DataFrame, key: str, features: Sequence[str], k: int = 3,
                prefix: str = "contrib_") -> DataFrame:
    """key, rank 1..k, feature, contribution: largest |contribution| first, ties by position."""
    items = F.array(*[F.struct(F.abs(qcol(prefix + f)).alias("size"), F.lit(-i).alias("neg_pos"),
                               F.lit(f).alias("feature"), qcol(prefix + f).alias("contribution"))
                      for i, f in enumerate(features)])
    top = F.slice(F.sort_array(items, asc=False), 1, k)
    return (contribs.select(qcol(key), F.posexplode(top).alias("pos", "item"))
            .select(qcol(key), (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("item.feature").alias("feature"), F.col("item.contribution").alias("contribution")))


def partial_dependence(df: DataFrame, model: LinearModel, feature: str, grid: Sequence[float],
                       output: int | None = None) -> DataFrame:
    """For each grid value g: rows, mean, min and max of one output with ``feature`` set to g.

    Each row is scored once per grid point inside one projection and the
    results are folded by a single global aggregate, so the data is read once
    and never joined or exploded.
    """
    output = (len(model.outputs) - 1) if output is None else output
    cols = []
    for i, g in enumerate(grid):
        xs = model.values(df, overrides={feature: F.lit(float(g))})
        outs = model.output_exprs(model.margin_exprs(xs))
        cols.append(outs[output].alias(f"p{i}"))
    scored = df.select(*cols)
    aggs = []
    for i in range(len(grid)):
        aggs += [F.avg(f"p{i}").alias(f"mean{i}"), F.min(f"p{i}").alias(f"min{i}"), F.max(f"p{i}").alias(f"max{i}")]
    folded = scored.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    rows = F.array(*[F.struct(F.lit(float(g)).alias("value"), F.col(f"mean{i}").alias("mean"),
                              F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
                     for i, g in enumerate(grid)])
    return folded.select(F.col("rows"), F.explode(rows).alias("r")).select(
        F.col("r.value").alias(feature), F.col("rows").cast("bigint").alias("rows"),
        F.col("r.mean").alias("mean_p1"), F.col("r.min").alias("min_p1"), F.col("r.max").alias("max_p1"))
