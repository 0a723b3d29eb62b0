"""How far distributions have moved from a reference: the largest gap between cumulative shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelane.operators.joins import bounded
from scorelane.session import cut_lineage


def largest_gaps(values: DataFrame) -> DataFrame:
    """``name``, ``period`` and ``ks``, the two-sample Kolmogorov-Smirnov distance from the reference.

    ``values`` has the columns ``name``, ``period`` (null: the reference) and ``value`` (never
    null). Equal values are counted first. The counts are then dealt to ranges of values, so running
    totals are summed within a range and start from the totals of the ranges before it: no task
    sorts all values of a name. The gap can only be largest at a value of the period or just
    before one. It is null without a reference.
    """
    counts = values.groupBy("name", "period", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()))
    reference = F.when(F.col("period").isNull(), F.col("n")).otherwise(0)

    def ranges(keys: list[str], amount, prefix: str) -> DataFrame:
        """Totals of ``amount`` before each range and altogether."""
        inside = Window.partitionBy(*keys)
        earlier = inside.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        return bounded(counts.groupBy(*keys, "part").agg(F.sum(amount).alias("n")).select(
            *keys, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"{prefix}_before"),
            F.sum("n").over(inside).alias(f"{prefix}_total")))

    within = Window.partitionBy("name", "part")
    rows = (counts.withColumn("there", F.sum(reference).over(within.orderBy("value")))
            .withColumn("there_at", F.sum(reference).over(Window.partitionBy("name", "part", "value")))
            .where(F.col("period").isNotNull())
            .withColumn("here", F.sum("n").over(Window.partitionBy("name", "part", "period").orderBy("value")))
            .join(ranges(["name"], reference, "there"), ["name", "part"])
            .join(ranges(["name", "period"], F.col("n"), "here"), ["name", "period", "part"]))
    there, here = F.col("there") + F.col("there_before"), F.col("here") + F.col("here_before")

    def gap(a, b):
        return F.abs(F.try_divide(a, F.col("there_total")) - b / F.col("here_total"))

    return rows.groupBy("name", "period").agg(
        F.max(F.greatest(gap(there, here), gap(there - F.col("there_at"), here - F.col("n")))).alias("ks"))
