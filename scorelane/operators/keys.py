"""Key checks before a keyed write: a key must be present and occur once.

The repeated keys are found by an aggregate over the key column alone, which
combines map-side, so a key that holds a large share of all rows collapses to
one row per task before the shuffle. The rows are then matched against that
(usually small) key set with an anti or semi join, broadcast after its size
is checked; a large key set falls back to a shuffle join whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelane.operators.joins import bounded


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null keys that occur more than once, with their row count ``n``."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def accepted_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not null and occurs exactly once.

    The repeated keys are counted before the anti join and broadcast only
    when few, so the rows are not shuffled just to drop a handful of keys.
    """
    repeats = bounded(repeated_keys(df, key).select(key))
    return df.where(F.col(key).isNotNull()).join(repeats, key, "left_anti")


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row of each key; rows without a key stay.

    Only the key column is counted, and only rows of repeated keys are shuffled.
    """
    repeats = bounded(repeated_keys(df, key).select(key))
    return df.join(repeats, key, "left_anti").unionByName(
        df.join(repeats, key, "left_semi").dropDuplicates([key]))


def rejected_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows set aside, with ``reason`` 'null_key' or 'repeated_key'."""
    nulls = df.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
    repeats = (df.where(F.col(key).isNotNull()).join(bounded(repeated_keys(df, key).select(key)), key, "left_semi")
               .withColumn("reason", F.lit("repeated_key")))
    return nulls.unionByName(repeats)


def run_counts(df: DataFrame, key: str) -> DataFrame:
    """One row of counts for a keyed run: selected, scored, rejected_rows, errors.

    Every row with a null key and every row of a repeated-key group is one
    rejected row and one error; the rest are scored. Reads only the key column.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.col(key).isNull() | (F.col("n") > 1)
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("selected"),
        F.coalesce(F.sum(F.when(~bad, F.col("n"))), F.lit(0)).cast("bigint").alias("scored"),
        F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("bigint").alias("errors"),
    )
