"""Profiles of the loan table and the sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelane.operators import profiling
from scorelane.sources.tables import Tables

LOAN_NUMERIC = ["loan_amnt", "int_rate", "installment", "emp_length", "annual_inc", "dti", "delinq_2yrs",
                "inq_last_6mths", "pub_rec", "revol_bal", "revol_util", "total_acc"]
LOAN_TEXT = ["term", "home_ownership", "verification_status", "addr_state"]
SENSOR_CHANNELS = ["psa_bar", "psb_bar", "psc_bar", "psd_bar", "pse_bar", "psf_bar", "fsa_vol_flow",
                   "fsb_vol_flow", "tsa_temp", "tsb_temp", "tsc_temp", "tsd_temp", "pump_eff", "vs_vib",
                   "cool_pwr_pct", "eff_fact_pct"]


def dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    """Exact statistics of every int and double loan column except the key."""
    loans = Tables(spark, base).loan_applications
    numeric = [f.name for f in loans.schema.fields
               if f.dataType.simpleString() in ("int", "bigint", "double", "float", "smallint") and f.name != "id"]
    return profiling.column_stats(loans, numeric)


def dataset_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles and distinct counts of every sensor channel."""
    return profiling.approx_stats(Tables(spark, base).sensor_readings, SENSOR_CHANNELS)


def column_top_values(spark: SparkSession, base: str) -> DataFrame:
    """The five most frequent values of each loan text column."""
    return profiling.top_values(Tables(spark, base).loan_applications, LOAN_TEXT, 5)


def feature_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every pair of numeric loan columns."""
    return profiling.correlations(Tables(spark, base).loan_applications, LOAN_NUMERIC)


def column_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Ten equal-width bins of interest rate and debt-to-income."""
    return profiling.histograms(Tables(spark, base).loan_applications, ["int_rate", "dti"], 10)


# --- reference SQL (DuckDB) ---------------------------------------------------

_STATS_COLUMNS = ["loan_amnt", "int_rate", "installment", "emp_length", "annual_inc", "dti", "delinq_2yrs",
                  "inq_last_6mths", "pub_rec", "revol_bal", "revol_util", "total_acc", "bad_loan", "bad_loan_0",
                  "bad_loan_1"]

DATASET_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n, CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev FROM loan_applications"
    for c in _STATS_COLUMNS)

COLUMN_TOP_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, CAST(row_number() OVER (ORDER BY count(*) DESC, {c} ASC NULLS LAST) AS INT) AS rank, "
    f"{c} AS value, CAST(count(*) AS BIGINT) AS count FROM loan_applications GROUP BY {c}) WHERE rank <= 5"
    for c in LOAN_TEXT)

FEATURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS n, "
    f"CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}, {b}) END AS corr FROM loan_applications"
    for i, a in enumerate(LOAN_NUMERIC) for b in LOAN_NUMERIC[i + 1:])

COLUMN_HISTOGRAMS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(b.bin AS INT) AS bin, r.m + b.bin * (r.mx - r.m) / 10 AS lower,
       r.m + (b.bin + 1) * (r.mx - r.m) / 10 AS upper,
       CAST((SELECT count(*) FROM loan_applications l WHERE l.{c} IS NOT NULL AND
             CASE WHEN r.mx = r.m THEN 0 ELSE least(floor(10 * (l.{c} - r.m) / (r.mx - r.m)), 9) END = b.bin) AS BIGINT) AS count
    FROM (SELECT min({c}) AS m, max({c}) AS mx FROM loan_applications) r, range(10) b(bin)"""
    for c in ["int_rate", "dti"])
