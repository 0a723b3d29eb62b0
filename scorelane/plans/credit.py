"""Credit export jobs: conformance to the credit model, seeded splits, staged imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.functions.names import qcol, sql_names
from scorelane.functions.text import to_double
from scorelane.operators.conformance import conformance, output_names, seeded_split
from scorelane.sources.tables import Tables

MODEL = "credit_default"


def feature_conformance_report(spark: SparkSession, base: str) -> DataFrame:
    """The active credit model's features checked against every credit record."""
    t = Tables(spark, base)
    return conformance(t.credit_records, t.model(MODEL))


def split_dataset_seeded(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """Every credit row assigned to estimation (80 %), validation (1 %) or holdout (the rest)."""
    rows = Tables(spark, base).credit_records
    split = seeded_split(rows, seed, {"estimation": 0.80, "validation": 0.01, "holdout": 0.19})
    return split.select("id", "split")


def shape_output_names(spark: SparkSession, base: str) -> DataFrame:
    """Every model's outputs with their SQL sink names; fails on a collision."""
    return output_names(Tables(spark, base).model_specs)


def credit_scores_appended(spark: SparkSession, base: str) -> DataFrame:
    """Every credit record, its text unchanged, followed by the active credit model's outputs.

    Values that are no decimal number once spaces are trimmed are missing and take the feature's fill.
    """
    t = Tables(spark, base)
    model, rows = t.model(MODEL), t.credit_records
    numbers = {f.name: to_double(F.trim(qcol(f.name))) for f in model.features if f.name in rows.columns}
    return model.score(rows, names=sql_names(model.outputs), overrides=numbers)


# --- reference SQL (DuckDB) ---------------------------------------------------

SHAPE_OUTPUT_NAMES_SQL = """
SELECT model_id, CAST(generate_subscripts(outputs, 1) - 1 AS INT) AS position, unnest(outputs) AS output_name,
       regexp_replace(unnest(outputs), '[.\\-]', '_', 'g') AS sql_name, 'double' AS output_type
FROM model_specs
"""

FEATURE_CONFORMANCE_SQL = """
WITH f AS (SELECT CAST(generate_subscripts(features, 1) - 1 AS INT) AS position, unnest(features) AS f
           FROM model_specs WHERE name = 'credit_default' AND status = 'active'),
u AS (SELECT * FROM credit_records UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(*)))),
c AS (SELECT name, count(*) FILTER (WHERE v IS NULL OR trim(v) = '') AS missing,
             count(*) FILTER (WHERE trim(v) <> '' AND NOT regexp_full_match(trim(v), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
               AS unconvertible FROM u GROUP BY name)
SELECT f.position, f.f.name AS name, f.f.dtype AS dtype, c.name IS NOT NULL AS present,
       CAST(c.missing AS BIGINT) AS missing, CAST(c.unconvertible AS BIGINT) AS unconvertible
FROM f LEFT JOIN c ON c.name = f.f.name
"""
