"""File sinks for predictions. Every writer takes its destination as an argument."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelane.functions.names import qcol


def export_keyed_csv(scores: DataFrame, path: str, key: str | None, outputs: Sequence[str]) -> None:
    """CSV with a header naming exactly the written columns: the key (if any), then the outputs."""
    cols = ([key] if key else []) + list(outputs)
    scores.select(*[qcol(c) for c in cols]).write.mode("overwrite").option("header", "true").csv(path)


def write_records(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Typed predictions in a record format; an empty input still leaves a readable output with its schema."""
    df.write.mode(mode).format(fmt).option("header", "true").save(path)


def write_score_files(scores: DataFrame, path: str, file_column: str = "file_path",
                      order: str = "line_no") -> None:
    """CSV with a header for each input file, replacing that file's earlier output on a re-run.

    Output partitions are keyed by the input file, and dynamic partition
    overwrite replaces only the files present in this write. The scores of a
    large file are written by several tasks, as parts in the order of its lines.
    """
    (scores.repartitionByRange(file_column, order).sortWithinPartitions(file_column, order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", "true")
     .partitionBy(file_column).csv(path))


def write_score_lines(lines: DataFrame, path: str, prefix: str = "", column: str = "line") -> None:
    """Plain text score lines, each with a label in front."""
    lines.select(F.concat(F.lit(prefix), F.col(column)).alias("value")).write.mode("overwrite").text(path)
