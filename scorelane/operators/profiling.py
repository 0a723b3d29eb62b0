"""Dataset profiling: column statistics, top values, histograms, correlations, sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelane.functions.names import qcol


def _rows(items: list[Column]) -> Column:
    return F.explode(F.array(*items))


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, n, nulls, distinct, min, max, mean, stddev (sample) per column, exact."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(columns):
        x = qcol(c).cast("double")
        aggs += [F.count(qcol(c)).alias(f"nn{i}"), F.count_distinct(qcol(c)).alias(f"d{i}"),
                 F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"), F.avg(x).alias(f"av{i}"),
                 F.stddev_samp(x).alias(f"sd{i}")]
    one = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), (F.col("n") - F.col(f"nn{i}")).alias("nulls"),
                      F.col(f"d{i}").alias("distinct"), F.col(f"mn{i}").alias("min"), F.col(f"mx{i}").alias("max"),
                      F.col(f"av{i}").alias("mean"),
                      F.when(F.col(f"nn{i}") >= 2, F.col(f"sd{i}")).alias("stddev"))
             for i, c in enumerate(columns)]
    return one.select(F.col("n"), _rows(items).alias("r")).select(
        "r.column_name", F.col("n").cast("bigint").alias("n"), F.col("r.nulls").cast("bigint").alias("nulls"),
        F.col("r.distinct").cast("bigint").alias("distinct"), "r.min", "r.max", "r.mean", "r.stddev")


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows: each row's columns side by side become one row per column.

    A grouped aggregate over this long form keeps one small buffer per column
    group, where a wide aggregate would carry every column's buffer at once
    (too many fields for generated code with sketches such as HyperLogLog).
    """
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(items))


def approx_stats(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float] = (0.05, 0.5, 0.95),
                 accuracy: int = 10_000, rsd: float = 0.01) -> DataFrame:
    """column_name, approximate quantiles and distinct count per column, in one pass.

    Quantile rank error is about n/accuracy; distinct counts have relative
    standard deviation ``rsd``. Both are bounded sketches per column, combined
    map-side before the shuffle.
    """
    qnames = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    agg = _long(df, columns).groupBy("column_name").agg(
        F.percentile_approx("value", list(quantiles), accuracy).alias("q"),
        F.approx_count_distinct("value", rsd).alias("d"))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return agg.orderBy(order).select("column_name", *[F.col("q")[j].alias(n) for j, n in enumerate(qnames)],
                                     F.col("d").cast("bigint").alias("approx_distinct"))


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, shards: int = 64,
          shard_by: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with ``rank`` 1..k.

    Exact without sorting a whole group in one task: each group is split into
    ``shards`` by a hash, the top k of every shard is kept, and the final
    ranking runs over at most ``shards * k`` candidates per group.
    """
    shard = F.pmod(F.xxhash64(shard_by if shard_by is not None else F.struct(*df.columns)), F.lit(shards))
    staged = df.withColumn("__shard", shard)
    w_shard = Window.partitionBy(*group, "__shard").orderBy(*order)
    candidates = staged.withColumn("__r", F.row_number().over(w_shard)).where(F.col("__r") <= k)
    w = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .drop("__shard", "__r"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, value (as text, NULL kept as its own value), count."""
    items = [F.struct(F.lit(c).alias("column_name"), qcol(c).cast("string").alias("value")) for c in columns]
    cells = df.select(_rows(items).alias("r")).select("r.column_name", "r.value")
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def top_values(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """The k most frequent values per column: count descending, value ascending, NULL last."""
    counts = value_counts(df, columns)
    ranked = top_k(counts, ["column_name"], [F.col("count").desc(), F.col("value").asc_nulls_last()], k,
                   shard_by=F.col("value"))
    return ranked.select("column_name", F.col("rank").cast("int").alias("rank"), "value",
                         F.col("count").cast("bigint").alias("count"))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins between each column's min and max: column_name, bin, lower, upper, count.

    The min and max come from one aggregate (two numbers per column); every
    bin is reported, empty ones with count 0.
    """
    ranges = df.agg(*[F.min(qcol(c).cast("double")).alias(f"mn{i}") for i, c in enumerate(columns)],
                    *[F.max(qcol(c).cast("double")).alias(f"mx{i}") for i, c in enumerate(columns)]).first()
    parts = []
    for i, c in enumerate(columns):
        lo, hi = ranges[f"mn{i}"], ranges[f"mx{i}"]
        if lo is None:
            continue
        x = qcol(c).cast("double")
        b = F.lit(0) if hi == lo else F.least(F.floor(F.lit(float(bins)) * (x - lo) / (hi - lo)), F.lit(bins - 1))
        counts = (df.where(qcol(c).isNotNull()).select(b.cast("int").alias("bin")).groupBy("bin")
                  .agg(F.count(F.lit(1)).alias("count")))
        edges = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
        width = (hi - lo) / bins
        parts.append(edges.join(counts, "bin", "left").select(
            F.lit(c).alias("column_name"), "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
    if not parts:
        return df.sparkSession.createDataFrame([], "column_name string, bin int, lower double, upper double, count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_a, column_b, n (both present) and Pearson correlation for every pair, in one pass.

    Each row contributes one (pair, a, b) row per pair where both values are
    present; a grouped aggregate per pair keeps four small buffers, combined
    map-side. NULL when either column is constant over the pair's rows.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    items = F.array(*[F.struct(F.lit(j).alias("pair"), qcol(a).cast("double").alias("a"),
                               qcol(b).cast("double").alias("b")) for j, (a, b) in enumerate(pairs)])
    long = df.select(F.inline(items)).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    agg = long.groupBy("pair").agg(F.count(F.lit(1)).alias("n"), F.corr("a", "b").alias("r"),
                                   F.var_pop("a").alias("va"), F.var_pop("b").alias("vb"))
    names = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b")) for a, b in pairs])
    every = df.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("pair"))
    out = every.join(agg, "pair", "left").select(
        "pair", F.element_at(names, F.col("pair") + 1).alias("names"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when((F.col("va") > 0) & (F.col("vb") > 0) & ~F.isnan(F.col("r")), F.col("r")).alias("corr"))
    return out.orderBy("pair").select("names.column_a", "names.column_b", "n", "corr")
