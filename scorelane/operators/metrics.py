"""Evaluation metrics as grouped aggregates: metric(df, label, score, by) -> DataFrame.

Count metrics are one aggregate. Rank metrics (ROC and PR areas, Gini, exact
medians) need running sums over sorted values; these use a two-level running
sum instead of a window over a whole group:

1. rows are aggregated per (group, distinct value), combined map-side;
2. distinct values are sorted into parts of even size that follow each other, with
   edges sampled from the data; a window inside each (group, part) gives the running
   sum within the part;
3. the totals of the parts (a small table) give each part's offset;
4. offsets are joined back on (group, part).

No group is ever sorted by a single task, whatever its size and its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelane.operators.positions import ordered_parts

def ordered_cumulative(df: DataFrame, by: Sequence[str], value: str, measures: dict[str, Column]) -> DataFrame:
    """Per group and distinct ``value``: the measures summed at that value, their sums
    over all smaller values (``below_<m>``) and over the whole group (``total_<m>``).
    """
    by = list(by)
    names = list(measures)
    per_value = ordered_parts(df.groupBy(*by, value).agg(*[F.sum(c).alias(n) for n, c in measures.items()]), [*by, value])
    in_part = Window.partitionBy(*by, "__part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    within = per_value.select("*", *[F.coalesce(F.sum(n).over(in_part), F.lit(0)).alias(f"__in_{n}")
                                     for n in names])
    totals = per_value.groupBy(*by, "__part").agg(*[F.sum(n).alias(f"__t_{n}") for n in names])
    before = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(*by, "__part",
                            *[F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in names],
                            *[F.sum(f"__t_{n}").over(whole).alias(f"total_{n}") for n in names])
    joined = within.join(offsets, [*by, "__part"])
    return joined.select(*by, value, *names,
                         *[(F.col(f"__o_{n}") + F.col(f"__in_{n}")).alias(f"below_{n}") for n in names],
                         *[F.col(f"total_{n}") for n in names])


def confusion(df: DataFrame, label: str, score: str, by: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """n, tp, fp, tn, fn, accuracy, f05, f1, f2, mcc per group; NULL on zero denominators.

    Rows without a score are not counted; a group of such rows alone keeps its row, with n = 0.
    """
    pred = F.col(score) >= threshold
    pos = F.col(label) == 1
    counts = df.groupBy(*by).agg(
        F.count(score).alias("n"),
        F.count(F.when(pred & pos, 1)).alias("tp"), F.count(F.when(pred & ~pos, 1)).alias("fp"),
        F.count(F.when(~pred & ~pos, 1)).alias("tn"), F.count(F.when(~pred & pos, 1)).alias("fn"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)

    def fbeta(b: float) -> Column:
        b2 = b * b
        return F.try_divide((1 + b2) * precision * recall, b2 * precision + recall)

    mcc = F.try_divide(tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)))
    return counts.select(*by, F.col("n").cast("bigint").alias("n"), *[F.col(c).cast("bigint").alias(c)
                                                                       for c in ("tp", "fp", "tn", "fn")],
                         F.try_divide(tp + tn, F.col("n").cast("double")).alias("accuracy"),
                         fbeta(0.5).alias("f05"), fbeta(1.0).alias("f1"), fbeta(2.0).alias("f2"),
                         F.when(F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) != 0, mcc).alias("mcc"))


def logloss(df: DataFrame, prob_of_truth: str, by: Sequence[str], eps: float = 1e-15) -> DataFrame:
    """n and mean -ln(max(q, eps)) per group, q the probability given to the true class; rows without one do not count."""
    q = F.col(prob_of_truth)
    return df.groupBy(*by).agg(F.count(q).alias("n"),
                               F.avg(F.when(q.isNotNull(), -F.ln(F.greatest(q, F.lit(eps))))).alias("logloss"))


def _score_counts(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """Positives and negatives per distinct score. Rows without a score count as neither, but keep their group."""
    scored, positive = F.col(score).isNotNull(), F.col(label) == 1
    return ordered_cumulative(df, by, score, {"pos": (scored & positive).cast("long"), "neg": (scored & ~positive).cast("long")})


def auc(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """positives, negatives, auc (ties count one half) and gini = 2 auc - 1 per group."""
    c = _score_counts(df, label, score, by)
    above = F.col("total_pos") - F.col("below_pos") - F.col("pos")
    parts = c.groupBy(*by).agg(F.sum(F.col("neg") * (above + 0.5 * F.col("pos"))).alias("num"),
                               F.first("total_pos").alias("positives"), F.first("total_neg").alias("negatives"))
    value = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                   F.col("num") / (F.col("positives").cast("double") * F.col("negatives")))
    return parts.select(*by, F.col("positives").cast("bigint").alias("positives"),
                        F.col("negatives").cast("bigint").alias("negatives"),
                        value.alias("auc"), (2 * value - 1).alias("gini"))


def aucpr(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """Step-wise area under the precision-recall curve; tied scores form one threshold."""
    c = _score_counts(df, label, score, by)
    tp = F.col("total_pos") - F.col("below_pos")
    fp = F.col("total_neg") - F.col("below_neg")
    step = F.col("pos") / F.col("total_pos") * (tp / (tp + fp))
    parts = c.groupBy(*by).agg(F.sum(F.when(F.col("total_pos") > 0, step)).alias("area"),
                               F.first("total_pos").alias("positives"))
    return parts.select(*by, F.when(F.col("positives") > 0, F.col("area")).alias("aucpr"))


def macro_auc(df: DataFrame, label: str, probs: str, by: Sequence[str]) -> DataFrame:
    """classes (defined one-against-rest AUCs) and their mean, per group; 0 and NULL where none is defined."""
    per_class = df.select(*by, F.posexplode_outer(probs).alias("__class", "__p"), label) \
        .withColumn("__class", F.coalesce("__class", F.lit(0))).select(*by, "__class", "__p", (F.col(label) == F.col("__class")).cast("int").alias("__y"))
    aucs = auc(per_class, "__y", "__p", [*by, "__class"])
    return aucs.groupBy(*by).agg(F.count("auc").cast("int").alias("classes"), F.avg("auc").alias("macro_auc"))


def regression(df: DataFrame, label: str, pred: str, by: Sequence[str]) -> DataFrame:
    """n, mse, rmse, mae, r2 (NULL when the target is constant) and rmsle per group."""
    e = F.col(pred) - F.col(label)
    both_ok = (F.col(pred) >= 0) & (F.col(label) >= 0)
    le = F.log1p(F.col(pred)) - F.log1p(F.col(label))
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                              F.sum(e * e).alias("sse"), F.var_pop(label).alias("vp"),
                              F.avg(F.when(both_ok, le * le)).alias("msle"))
    sst = F.col("vp") * F.col("n")
    return agg.select(*by, F.col("n").cast("bigint").alias("n"), "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(sst != 0, 1 - F.col("sse") / sst).alias("r2"), F.sqrt("msle").alias("rmsle"))


def exact_median(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    Ranks come from the two-level running sum, so no group is buffered whole.
    """
    c = ordered_cumulative(df.where(F.col(value).isNotNull()), by, value, {"cnt": F.lit(1)})
    n = F.col("total_cnt")
    lo_rank = F.floor((n + 1) / 2)
    hi_rank = F.floor(n / 2) + 1

    def covers(rank: Column) -> Column:
        return (F.col("below_cnt") < rank) & (F.col("below_cnt") + F.col("cnt") >= rank)

    return c.groupBy(*by).agg(((F.max(F.when(covers(lo_rank), F.col(value))) +
                                F.max(F.when(covers(hi_rank), F.col(value)))) / 2).alias("median"))


def relative_error(df: DataFrame, label: str, pred: str, by: Sequence[str]) -> DataFrame:
    """n_nonzero, rmspe, mape, mer (median) and smape per group, in percent."""
    a, p = F.col(label), F.col(pred)
    r = F.when(a != 0, (p - a) / a)
    den = F.abs(p) + F.abs(a)
    rows = df.select(*by, r.alias("__r"), F.abs(r).alias("__ar"), F.when(den != 0, 2 * F.abs(p - a) / den).alias("__s"))
    agg = rows.groupBy(*by).agg(F.count("__r").alias("n_nonzero"), F.avg(F.col("__r") * F.col("__r")).alias("msr"),
                                F.avg("__ar").alias("mar"), F.avg("__s").alias("ms"))
    med = exact_median(rows, "__ar", by)
    return agg.join(med, list(by), "left").select(
        *by, F.col("n_nonzero").cast("bigint").alias("n_nonzero"), (100 * F.sqrt("msr")).alias("rmspe"),
        (100 * F.col("mar")).alias("mape"), (100 * F.col("median")).alias("mer"), (100 * F.col("ms")).alias("smape"))


def _gini_part(df: DataFrame, label: str, order_by: str, by: Sequence[str], tag: str) -> DataFrame:
    c = ordered_cumulative(df, by, order_by, {"cnt": F.lit(1), "ysum": F.col(label)})
    avg_rank = F.col("below_cnt") + (F.col("cnt") + 1) / 2
    return c.groupBy(*by).agg(F.sum(F.col("ysum") * avg_rank).alias(f"yr_{tag}"),
                              F.first("total_cnt").alias(f"n_{tag}"), F.first("total_ysum").alias(f"y_{tag}"))


def regression_gini(df: DataFrame, label: str, pred: str, by: Sequence[str]) -> DataFrame:
    """Gini of the target ordered by prediction over that of the perfect order (average ranks for ties)."""
    g_pred = _gini_part(df, label, pred, by, "p")
    g_true = _gini_part(df, label, label, by, "t")
    j = g_pred.join(g_true, list(by))

    def g(tag: str) -> Column:
        n, y = F.col(f"n_{tag}").cast("double"), F.col(f"y_{tag}")
        return (2 * F.col(f"yr_{tag}") - (n + 1) * y) / (n * y)

    ok = (F.col("y_t") != 0) & (g("t") != 0)
    return j.select(*by, F.when(ok, g("p") / g("t")).alias("gini"))
