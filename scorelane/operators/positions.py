"""Row positions: dense indexes from an explicit order, pairing by position, first row per file.

A DataFrame has no row order, so positions come from an order column. The rows
are sorted in parts that follow each other; a row's position is its place in the
part plus the rows of all earlier parts. No window over the data spans the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelane.functions.names import qcol
from scorelane.session import cut_lineage


def ordered_parts(df: DataFrame, order: Sequence[str], parts: int | None = None) -> DataFrame:
    """The rows in parts of even size that follow each other in ``order``, each part sorted.

    Adds ``__part`` and ``__row``, the 0-based place in the part. The edges come from a sample of the
    rows, so values of any type and distribution are spread evenly. The result is checkpointed: a
    second sample could draw other edges. Without ``parts``, Spark chooses their number by size.
    """
    columns = [qcol(c) for c in order]
    ranged = df.repartitionByRange(parts, *columns) if parts else df.repartitionByRange(*columns)
    return cut_lineage(ranged.sortWithinPartitions(*columns).withColumn("__part", F.spark_partition_id())
                       .withColumn("__row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))


def dense_index(df: DataFrame, order: Sequence[str], name: str = "pos", parts: int | None = None) -> DataFrame:
    """Adds ``name``: 0-based position of each row in ``order`` (which must be unique)."""
    placed = ordered_parts(df, order, parts)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part.
    offsets = placed.groupBy("__part").agg(F.count("*").alias("__n")).select(
        "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (placed.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.col("__off") + F.col("__row")).drop("__part", "__row", "__off"))


def join_by_position(left: DataFrame, left_order: Sequence[str], right: DataFrame, right_order: Sequence[str]
                     ) -> DataFrame:
    """Row i of ``left`` next to row i of ``right``; fails when the row counts differ."""
    a = dense_index(left, left_order, "__pos")
    b = dense_index(right, right_order, "__pos")
    counts = a.agg(F.count(F.lit(1)).alias("n")).first()["n"], b.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if counts[0] != counts[1]:
        raise ValueError(f"cannot pair {counts[0]} rows with {counts[1]} rows by position")
    clash = set(a.columns) & set(b.columns) - {"__pos"}
    if clash:
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    return a.join(b, "__pos").drop("__pos")


def first_row_per_file(df: DataFrame, columns: Sequence[str], file_column: str = "file_path",
                       order: str = "line_no") -> DataFrame:
    """The row with the lowest ``order`` of each file (a map-side combined min, no window)."""
    pick = F.min(F.struct(F.col(order), *[F.col(c) for c in columns]))
    return df.groupBy(file_column).agg(pick.alias("__first")).select(
        file_column, F.col(f"__first.{order}").alias(order), *[F.col(f"__first.{c}").alias(c) for c in columns])
