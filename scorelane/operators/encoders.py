"""Feature encoders fitted as aggregates and applied by joins on small fitted tables.

Out-of-fold encoders fit per (category, fold) counts once; the training rows
of fold f take the category's totals minus fold f, so no training row ever
sees its own label. Fitted tables hold one row per category and fold and are
joined back with a null-safe key (NULL is a category of its own); adaptive
execution broadcasts them when measured small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelane.functions.names import qcol
from scorelane.operators.joins import bounded
from scorelane.session import cut_lineage


def _fold_stats(train: DataFrame, category: str, measures: dict[str, Column]) -> tuple[DataFrame, ...]:
    """Per (category, fold), per category, per fold and overall sums of the measures."""
    names = list(measures)
    cf = train.groupBy(category, "fold").agg(*[F.sum(c).alias(n) for n, c in measures.items()])
    per_cat = cf.groupBy(category).agg(*[F.sum(n).alias(f"c_{n}") for n in names])
    per_fold = cf.groupBy("fold").agg(*[F.sum(n).alias(f"f_{n}") for n in names])
    overall = cf.agg(*[F.sum(n).alias(f"a_{n}") for n in names])
    return cf, per_cat, per_fold, overall


def out_of_fold(rows: DataFrame, category: str, is_train: Column, fold: Column,
                measures: dict[str, Column], keep: Sequence[str]) -> DataFrame:
    """Rows with, for each measure m: ``cat_m`` (same category, other folds or all training
    rows) and ``all_m`` (all other folds or all training rows), plus ``fold``.

    Training rows get out-of-fold sums; other rows get full-fit sums.
    """
    names = list(measures)
    tagged = rows.select(*[qcol(c) for c in keep if c != category], qcol(category),
                         F.when(is_train, fold).alias("fold"),
                         *[F.when(is_train, c).alias(f"__m_{n}") for n, c in measures.items()])
    train = tagged.where(F.col("fold").isNotNull())
    cf, per_cat, per_fold, overall = _fold_stats(train, category, {n: F.col(f"__m_{n}") for n in names})
    ov = overall.first()
    cat = F.col(category)
    per_cat = bounded(per_cat.withColumnRenamed(category, "__pc_cat"))
    cf = bounded(cf.withColumnRenamed(category, "__cf_cat").withColumnRenamed("fold", "__cf_fold"))
    per_fold = bounded(per_fold.withColumnRenamed("fold", "__pf_fold"))
    j = (tagged.join(per_cat, cat.eqNullSafe(F.col("__pc_cat")), "left")
         .join(cf, cat.eqNullSafe(F.col("__cf_cat")) & (F.col("fold") == F.col("__cf_fold")), "left")
         .join(per_fold, F.col("fold") == F.col("__pf_fold"), "left"))
    train_row = F.col("fold").isNotNull()
    out = []
    for n in names:
        total = F.lit(ov[f"a_{n}"] or 0)
        cat_oof = F.coalesce(F.col(f"c_{n}"), F.lit(0)) - F.coalesce(F.col(n), F.lit(0))
        all_oof = total - F.coalesce(F.col(f"f_{n}"), F.lit(0))
        out += [F.when(train_row, cat_oof).otherwise(F.coalesce(F.col(f"c_{n}"), F.lit(0))).alias(f"cat_{n}"),
                F.when(train_row, all_oof).otherwise(total).alias(f"all_{n}")]
    return j.select(*[qcol(c) for c in keep], "fold", *out)


def target_encode(rows: DataFrame, category: str, label: str, is_train: Column, fold: Column,
                  keep: Sequence[str]) -> DataFrame:
    """``te``: mean label of the row's category (out of fold for training rows), else the
    mean over the same rows ignoring category."""
    s = out_of_fold(rows, category, is_train, fold,
                    {"cnt": F.lit(1).cast("bigint"), "ysum": qcol(label).cast("double")}, keep)
    te = F.when(F.col("cat_cnt") > 0, F.col("cat_ysum") / F.col("cat_cnt")) \
        .otherwise(F.try_divide(F.col("all_ysum"), F.col("all_cnt").cast("double")))
    return s.select(*[qcol(c) for c in keep], "fold", te.alias("te"))


def weight_of_evidence(rows: DataFrame, category: str, label: str, is_train: Column, fold: Column,
                       keep: Sequence[str]) -> DataFrame:
    """``woe`` = ln((negatives + 0.5) / (positives + 0.5)) of the row's bin (out of fold for
    training rows); a bin without counts falls back to the counts of all rows used."""
    y = qcol(label)
    s = out_of_fold(rows, category, is_train, fold,
                    {"neg": (y == 0).cast("bigint"), "pos": (y == 1).cast("bigint")}, keep)
    seen = (F.col("cat_neg") + F.col("cat_pos")) > 0
    neg = F.when(seen, F.col("cat_neg")).otherwise(F.col("all_neg"))
    pos = F.when(seen, F.col("cat_pos")).otherwise(F.col("all_pos"))
    return s.select(*[qcol(c) for c in keep], "fold", F.ln((neg + 0.5) / (pos + 0.5)).alias("woe"))


def monotonic_fit(table: DataFrame, order: str, value: str, weight: str) -> DataFrame:
    """Weighted least-squares monotone fit of ``value`` along ``order`` (MLlib isotonic regression).

    Both directions are fitted; the one with the smaller weighted squared error
    wins, non-increasing on a tie. Adds ``monotonic`` and ``direction``.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import IsotonicRegression

    data = VectorAssembler(inputCols=[order], outputCol="__f").transform(
        table.withColumn("__x", qcol(order).cast("double")).withColumn("__y", qcol(value).cast("double"))
        .withColumn("__w", qcol(weight).cast("double")).drop(order).withColumnRenamed("__x", order))
    fits = {}
    for up in (True, False):
        model = IsotonicRegression(featuresCol="__f", labelCol="__y", weightCol="__w", isotonic=up,
                                   predictionCol="__p").fit(data)
        scored = model.transform(data)
        sse = scored.agg(F.sum(F.col("__w") * F.pow(F.col("__p") - F.col("__y"), 2)).alias("sse")).first()["sse"]
        fits[up] = (sse or 0.0, scored)
    up = fits[True][0] < fits[False][0]
    return fits[up][1].drop("__f", "__y", "__w").withColumnRenamed("__p", "monotonic") \
        .withColumn("direction", F.lit("non_decreasing" if up else "non_increasing"))


def frequency_index_onehot(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """freq, freq_share, lexi_index (0-based among levels in code-point order) and onehot.

    A null has no frequency or index, and a one-hot array of zeros. The table of levels is joined
    back to the rows. One task numbers the levels: every row's one-hot array has a place for each
    of them, so they are few enough for one row.
    """
    counts = cut_lineage(df.groupBy(qcol(column).alias("__level")).agg(F.count(F.lit(1)).alias("__freq")))
    size = counts.agg(F.sum("__freq").alias("rows"), F.count("__level").alias("levels")).first()
    levels = counts.where(F.col("__level").isNotNull()).withColumn(
        "__index", F.row_number().over(Window.orderBy("__level")) - 1)
    joined = df.join(bounded(levels), qcol(column) == F.col("__level"), "left")
    places = F.sequence(F.lit(0), F.lit(size["levels"] - 1)) if size["levels"] else F.array().cast("array<int>")
    return joined.select(*[qcol(c) for c in keep], F.col("__freq").alias("freq"),
                         (F.col("__freq") / F.lit(float(size["rows"] or 1))).alias("freq_share"),
                         F.col("__index").alias("lexi_index"),
                         F.transform(places, lambda i: F.when(i == F.col("__index"), 1).otherwise(0)).alias("onehot"))


def calendar_parts(d: Column) -> list[Column]:
    """year, month, day, ISO day_of_week (Monday 1), day_of_year and epoch_days of a date."""
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
            (F.weekday(d) + 1).cast("int").alias("day_of_week"), F.dayofyear(d).alias("day_of_year"),
            F.datediff(d, F.lit("1970-01-01").cast("date")).cast("int").alias("epoch_days")]


def word_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), lambda t: F.lower(t))


def term_counts(tokens: Column) -> Column:
    """token and tf (its occurrences) of each distinct token of an array, in order."""

    def bind(value: Column, body) -> Column:
        return F.transform(F.array(value), body)[0]  # computes the value once for all its uses

    def starts(found: Column) -> Column:
        return F.filter(F.transform(found, lambda t, i: F.when((i == 0) | (F.get(found, i - 1) != t), i)), F.isnotnull)

    return bind(F.array_sort(tokens), lambda found: bind(starts(found), lambda at: F.transform(at, lambda i, j: F.struct(
        F.get(found, i).alias("token"), (F.coalesce(F.get(at, j + 1), F.size(found)) - i).alias("tf")))))


def tfidf(docs: DataFrame, key: str, tokens: str, min_df: int = 5, fit_docs: DataFrame | None = None) -> DataFrame:
    """key, token, tf, idf = ln((N + 1) / (df + 1)), tfidf for vocabulary tokens (df >= min_df).

    Each row is a document. Document frequencies come from ``fit_docs`` (default: the same documents).
    Terms are counted inside each row; the vocabulary is broadcast if it is small, so the
    terms of the documents are not shuffled.
    """
    fit = fit_docs if fit_docs is not None else docs
    n_docs = fit.count()
    vocab = bounded(fit.select(F.explode(F.array_distinct(tokens)).alias("token")).groupBy("token")
                    .agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
                    .select("token", F.ln(F.lit(float(n_docs + 1)) / (F.col("df") + 1)).alias("idf")))
    return docs.select(key, F.inline(term_counts(F.col(tokens)))).join(vocab, "token").select(
        key, "token", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


INTERACTIONS = ("add", "subtract", "multiply", "divide")


def interaction_features(df: DataFrame, pairs: Sequence[tuple[str, str]], kinds: Sequence[str] = INTERACTIONS,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Arithmetic on pairs of numeric columns, named ``Interaction<Kind>:<a>:<b>``.

    Division by zero gives NULL (``try_divide``); a NULL input gives NULL.
    """
    ops = {"add": lambda a, b: a + b, "subtract": lambda a, b: a - b, "multiply": lambda a, b: a * b,
           "divide": lambda a, b: F.try_divide(a, b)}
    cols = []
    for a, b in pairs:
        x, y = qcol(a).cast("double"), qcol(b).cast("double")
        for kind in kinds:
            cols.append(ops[kind](x, y).alias(f"Interaction{kind.capitalize()}:{a}:{b}"))
    return df.select(*[qcol(c) for c in keep], *cols)
