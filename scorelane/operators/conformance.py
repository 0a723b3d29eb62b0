"""Check a table against a model's features, and shape a model catalogue's outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelane.functions import text
from scorelane.functions.names import qcol
from scorelane.models import LinearModel


def conformance(df: DataFrame, model: LinearModel) -> DataFrame:
    """Per feature: position, name, dtype, present, missing and unconvertible counts.

    A value is missing when NULL or empty after trimming spaces; a numeric
    feature's value is unconvertible when its trimmed text is not a decimal
    number. Absent columns get NULL counts. One aggregate over the table.
    """
    cols = set(df.columns)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(model.features):
        if f.name in cols:
            v = F.trim(qcol(f.name).cast("string"))
            bad = F.lit(False) if f.is_text else (v.isNotNull() & (v != "") & ~text.is_decimal(v))
            aggs += [F.count(F.when(v.isNull() | (v == ""), 1)).alias(f"m{i}"),
                     F.count(F.when(bad, 1)).alias(f"u{i}")]
    one = df.agg(*aggs)
    items = []
    for i, f in enumerate(model.features):
        present = f.name in cols
        items.append(F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("name"), F.lit(f.dtype).alias("dtype"),
                              F.lit(present).alias("present"),
                              (F.col(f"m{i}") if present else F.lit(None)).cast("bigint").alias("missing"),
                              (F.col(f"u{i}") if present else F.lit(None)).cast("bigint").alias("unconvertible")))
    return one.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def output_names(specs: DataFrame) -> DataFrame:
    """One row per model and output: model_id, position, output_name, sql_name, output_type.

    The job fails when two outputs of one model would share a SQL name.
    """
    rows = specs.select("model_id", F.posexplode("outputs").alias("position", "output_name"))
    shaped = rows.select("model_id", F.col("position").cast("int").alias("position"), "output_name",
                         F.regexp_replace("output_name", r"[.\-]", "_").alias("sql_name"),
                         F.lit("double").alias("output_type"))
    clashes = shaped.groupBy("model_id", "sql_name").agg(F.count(F.lit(1)).alias("__n"))
    checked = shaped.join(clashes, ["model_id", "sql_name"])
    guard = F.when(F.col("__n") > 1, F.raise_error(F.concat(F.lit("output names collide as "), F.col("sql_name"))))
    return checked.select("model_id", "position", "output_name", F.coalesce(guard.cast("string"), F.col("sql_name"))
                          .alias("sql_name"), "output_type")


def seeded_split(df: DataFrame, seed: int, shares: dict[str, float], columns: list[str] | None = None) -> DataFrame:
    """Adds ``split``: a named share chosen by a hash of the seed and the row's content.

    Identical rows always share a split; the assignment does not depend on
    partitioning or on the run. Shares are taken in order; the last name gets
    the rest.
    """
    cols = columns or df.columns
    u = F.pmod(F.xxhash64(F.lit(seed), *[qcol(c) for c in cols]), F.lit(1_000_000)) / F.lit(1_000_000.0)
    names = list(shares)
    expr = None
    edge = 0.0
    for name in names[:-1]:
        edge += shares[name]
        expr = (F.when(u < edge, F.lit(name)) if expr is None else expr.when(u < edge, F.lit(name)))
    expr = expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])
    return df.withColumn("split", expr)
