"""Previous values (lags, trailing windows) and episodes of series, without one task per series.

A plain ``Window.partitionBy(series)`` sends every row of a series to one
task; a series holding a third of all rows would then be sorted by a single
task. Instead, previous values come from rows sorted in parts of even size, where each part
gets the last rows before it, and episodes from time buckets sized from the data.

The result is exact: for each row, the values of the ``k`` rows immediately
before it in (order, tie-break key) order within its series.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelane.functions.dates import utc_date
from scorelane.operators.keys import one_row_per_key
from scorelane.operators.positions import ordered_parts
from scorelane.session import cut_lineage


def time_bucket(df: DataFrame, series: str, order: str, max_rows: int = 2_000_000) -> Column:
    """An ordered time bucket sized so no (series, bucket) group exceeds about ``max_rows``.

    Starts from calendar days; when the fullest (series, day) holds more rows,
    buckets shrink in proportion (down to one second). One small aggregate.
    """
    fullest = (df.groupBy(series, utc_date(order).alias("__d")).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.max("n").alias("m")).first()["m"]) or 0
    seconds = 86_400 if fullest <= max_rows else max(1, int(86_400 * max_rows / fullest))
    return F.floor(F.unix_micros(F.col(order).cast("timestamp")) / F.lit(seconds * 1_000_000)).cast("bigint")


def _with_previous(codes: np.ndarray, values: pa.Array, skip: int, k: int) -> pa.Array:
    """For each row after the first ``skip``, the up to ``k`` values before it that have the same code."""
    n = len(codes)
    turned = np.r_[True, codes[1:] != codes[:-1]]
    begin = np.maximum.accumulate(np.where(turned, np.arange(n), 0))[skip:]
    rows = np.arange(skip, n)
    first = np.maximum(rows - k, begin)
    sizes = rows - first
    ends = sizes.cumsum()
    taken = np.arange(ends[-1]) - np.repeat(ends - sizes - first, sizes)
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()),
                                    pa.StructArray.from_arrays([values.take(pa.array(taken))], ["v"]))


def previous_values(df: DataFrame, series: str, order: str, key: str, value: str, k: int,
                    keep: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """key, ``keep`` columns, and ``prev``: up to ``k`` earlier values (oldest first) as struct(v).

    Null values keep their place (a struct with a null field). The rows are sorted once, in parts of
    even size, and one pass over each part attaches the values. What a part needs from the parts
    before it are ``k`` rows, which the driver passes on.
    """
    rows = ordered_parts(df.select(*dict.fromkeys([series, order, key, value, *keep])), [series, order, key], parts)
    ends = F.broadcast(rows.groupBy("__part").agg(F.max("__row").alias("__end")))  # one row for each part
    tails: dict[int, list] = {}
    for r in rows.select("__part", "__row", F.struct(series, F.col(value).alias("__v")).alias("at")).join(ends, "__part") \
            .where(F.col("__row") > F.col("__end") - k).orderBy("__part", "__row").collect():
        tails.setdefault(r["__part"], []).append(r["at"])
    before, last = {}, []
    for part in sorted(tails):
        before[part] = last
        last = [*last, *tails[part]][-k:]
    columns = list(dict.fromkeys([key, *keep]))

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [batch.column("__s"), batch.column("__v")]
            if seen is None:
                carried = before[batch.column("__part")[0].as_py()]
                seen = [pa.array([r[i] for r in carried], c.type) for i, c in enumerate(now)]
            names, values = (pa.concat_arrays(pair) for pair in zip(seen, now))
            codes = names.dictionary_encode(null_encoding="encode").indices.to_numpy()
            prev = _with_previous(codes, values, len(seen[0]), k)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], prev], [*columns, "prev"])
            seen = [names[-k:], values[-k:]]

    prev = T.ArrayType(T.StructType([T.StructField("v", rows.schema[value].dataType)]))
    out = T.StructType([*[rows.schema[c] for c in columns], T.StructField("prev", prev)])
    return rows.select(*columns, F.col(series).alias("__s"), F.col(value).alias("__v"), "__part").mapInArrow(attach, out)


def episodes(df: DataFrame, series: str, order: str, key: str, flag: str, measure: str,
             bucket: Column | None = None) -> DataFrame:
    """Longest runs of consecutive rows of a series in which ``flag`` is true.

    series, first_key, started and ended (``order`` of the first and last row), n, peak (largest
    ``measure``) and ongoing (the series has no later row). Rows are ordered by ``order``, then ``key``.

    Runs are found within time buckets, so no task sorts a whole series. Only the first and last run
    of a bucket can go on in another one; these few are put together by series.
    """
    bucket = bucket if bucket is not None else time_bucket(df, series, order)
    rows = df.select(F.col(series).alias("s"), F.struct(F.col(order).alias("o"), F.col(key).alias("k")).alias("at"),
                     F.coalesce(flag, F.lit(False)).alias("flag"), F.col(measure).alias("m"), bucket.alias("b"))
    in_bucket = Window.partitionBy("s", "b").orderBy("at")
    turned = (F.col("flag") != F.lag("flag").over(in_bucket)).cast("int")
    runs = (rows.withColumn("turned", F.coalesce(turned, F.lit(0))).withColumn("run", F.sum("turned").over(in_bucket))
            .groupBy("s", "b", "run", "flag").agg(F.min("at").alias("first"), F.max("at").alias("last"),
                                                  F.count("*").alias("n"), F.max("m").alias("peak")))
    runs = cut_lineage(runs)
    ends = runs.groupBy("s", "b").agg(F.max("run").alias("last_run"), F.max("last").alias("end"))
    latest = ends.groupBy("s").agg(F.max("end").alias("latest"))
    marked = runs.join(ends.drop("end"), ["s", "b"])
    edge = (F.col("run") == 0) | (F.col("run") == F.col("last_run"))
    in_series = Window.partitionBy("s").orderBy("first")
    goes_on = F.lag("flag").over(in_series) & (F.lag("b").over(in_series) != F.col("b"))
    joined = (marked.where(edge).withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("episode", F.sum("new").over(in_series)).where("flag").groupBy("s", "episode")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.max("peak").alias("peak")))
    found = joined.drop("episode").unionByName(marked.where(~edge & F.col("flag")).select("s", "first", "last", "n", "peak"))
    return found.join(latest, "s").select(
        F.col("s").alias(series), F.col("first.k").alias("first_key"), F.col("first.o").alias("started"),
        F.col("last.o").alias("ended"), "n", "peak", (F.col("last") == F.col("latest")).alias("ongoing"))


def nearest_first(prev: Column) -> Column:
    return F.reverse(prev)


def lag(prev: Column, n: int) -> Column:
    """Value ``n`` rows back (1 = previous); NULL when there is no such row."""
    return F.try_element_at(nearest_first(prev), F.lit(n))["v"]


def trailing_stats(prev: Column) -> list[Column]:
    """n_prev, mean, max and exponentially weighted mean (weight 0.5^(k-1), k = 1 nearest)."""
    near = nearest_first(prev)
    weighted = F.transform(near, lambda e, i: F.struct(e["v"].alias("v"), F.pow(F.lit(0.5), i).alias("w")))
    present = F.filter(weighted, lambda e: e["v"].isNotNull())
    n = F.size(present)
    total = F.aggregate(present, F.lit(0.0), lambda acc, e: acc + e["v"].cast("double"))
    wsum = F.aggregate(present, F.lit(0.0), lambda acc, e: acc + e["w"] * e["v"].cast("double"))
    wtot = F.aggregate(present, F.lit(0.0), lambda acc, e: acc + e["w"])
    has = n > 0
    return [n.cast("int").alias("n_prev"),
            F.when(has, total / n).alias("mean_prev"),
            F.when(has, F.array_max(F.transform(present, lambda e: e["v"].cast("double")))).alias("max_prev"),
            F.when(has, wsum / wtot).alias("ewma_prev")]


def distinct_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key over the given columns (rows equal in key are copies)."""
    return one_row_per_key(df.select(key, *[c for c in columns if c != key]), key)
