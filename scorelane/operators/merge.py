"""Keyed write-back for Spark tables: matched keys take new values, others keep theirs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def update_by_key(target: DataFrame, updates: DataFrame, key: str, columns: Sequence[str],
                  flag: str | None = None) -> DataFrame:
    """The target with ``columns`` replaced where ``key`` matches a row of ``updates``.

    ``updates`` must hold each key once (see ``keys.accepted_rows``). Rows of the
    target without a match, and all other columns, are unchanged. With ``flag``,
    a boolean column says which rows were updated. The join is on the key only;
    adaptive execution broadcasts ``updates`` when it is measured small.
    """
    new = updates.select(F.col(key), F.lit(True).alias("__matched"),
                         *[F.col(c).alias(f"__new_{c}") for c in columns])
    joined = target.join(new, key, "left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    out = [F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in target.columns]
    if flag:
        out.append(matched.alias(flag))
    return joined.select(*out)


def first_per_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per non-null key: ``columns`` of the row that sorts first by ``order``.

    A ``min`` over a struct combines map-side, so a hot key costs one small
    partial row per task rather than one huge group.
    """
    pick = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__v_{c}") for c in columns]))
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(pick.alias("__first"))
            .select(key, *[F.col(f"__first.__v_{c}").alias(c) for c in columns]))
