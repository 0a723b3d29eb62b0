"""Loan jobs: select loans, score them with the active loan model, write back by key.

The database scorer's shape: a SELECT of the key and the features, a key check
(null or repeated keys are rejected), scoring, and a keyed update, insert or
merge of the probabilities, plus run counts. Every step is a narrow
projection except the key check (an aggregate over the key column) and the
merge (one join on the key). Updates, inserts and merges write their table, and
return what they wrote as read from it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scorelane.functions.dates import utc_time
from scorelane.functions import text
from scorelane.functions.formatting import value_text
from scorelane.functions.names import qcol, sql_names
from scorelane.models import LinearModel
from scorelane.operators import explain, keys, scoring
from scorelane.operators.merge import first_per_key, update_by_key
from scorelane.session import scratch_path
from scorelane.sinks.files import export_keyed_csv
from scorelane.sources.tables import Tables

log = logging.getLogger(__name__)

KEY = "id"
MODEL = "loan_default"
# The scorer's SELECT: key first, then the sixteen features in model order.
SELECT_COLUMNS = ["id", "loan_amnt", "term", "int_rate", "installment", "emp_length", "home_ownership",
                  "annual_inc", "verification_status", "addr_state", "dti", "delinq_2yrs", "inq_last_6mths",
                  "pub_rec", "revol_bal", "revol_util", "total_acc"]
TEXT_FEATURES = ["term", "home_ownership", "verification_status", "addr_state"]


def _setup(spark: SparkSession, base: str):
    t = Tables(spark, base)
    model = t.model(MODEL)
    return t, model


def loan_select(spark: SparkSession, base: str) -> DataFrame:
    """The scorer's SELECT, values unchanged: key, then the sixteen loan features."""
    return Tables(spark, base).loan_applications.select(*SELECT_COLUMNS)


def loan_update_scores(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Update bad_loan_0 and bad_loan_1 of the loans by key, and return the updated ids with both.

    The updated table is written to ``target``, by default a new folder below the shared one.
    """
    t, model = _setup(spark, base)
    return _updated(t.loan_applications, model, {name: i for i, name in enumerate(sql_names(model.outputs))}, target)


def _updated(loans: DataFrame, model: LinearModel, columns: dict[str, int], target: str | None) -> DataFrame:
    target = target or scratch_path(loans.sparkSession, "loans-scored")
    scoring.update_scores(loans, model, KEY, columns, target)
    return keys.accepted_rows(loans.sparkSession.read.parquet(target).select(KEY, *columns), KEY)


def loan_update_one_column(spark: SparkSession, base: str, index: int = 1,
                           column: str = "prediction", target: str | None = None) -> DataFrame:
    """Update ``column`` of the loans with output number ``index`` by key; returns the updated ids with it.

    The updated table is written to ``target``, by default a new folder below the shared one.
    """
    t, model = _setup(spark, base)
    return _updated(t.loan_applications, model, {column: index}, target)


def loan_insert_scores(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Append the scores of every loan with an id, repeated ids included, and return the appended rows.

    ``target`` is a table of predictions with a partition for each run, by default a new one below
    the shared folder. Earlier runs' rows stay.
    """
    t, model = _setup(spark, base)
    rows = t.loan_applications.select(KEY, *model.feature_names).where(F.col(KEY).isNotNull())
    target, run, counts = target or scratch_path(spark, "loan-predictions"), str(uuid.uuid4()), Observation()
    (scoring.score_for_sql_sink(rows, model, key=KEY).observe(counts, F.count(F.lit(1)).alias("inserted"))
     .withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(target))
    log.info("%d rows inserted into %s", counts.get["inserted"], target)
    return spark.read.parquet(target).where(F.col("run") == run).drop("run")


def loan_merge_scores(spark: SparkSession, base: str, since: str = "2025-01-01", target: str | None = None) -> DataFrame:
    """Upsert fresh scores for loans issued on or after ``since`` into the scores table.

    Target: one row per distinct non-null id with its stored scores (for a
    repeated id, those of its row with the lowest loan amount). Selected and
    accepted ids take the new scores with ``updated`` true; the rest keep theirs.
    Re-running gives the same table, since the result depends only on inputs.
    It is written to ``target``, by default a new folder below the shared one.
    """
    t, model = _setup(spark, base)
    loans = t.loan_applications
    outs = sql_names(model.outputs)
    stored = first_per_key(loans, KEY, ["loan_amnt"], outs)
    selected = loans.where(F.col("issue_d") >= utc_time(since))
    fresh = scoring.score_for_sql_sink(keys.accepted_rows(selected.select(KEY, *model.feature_names), KEY),
                                       model, key=KEY)
    path = target or scratch_path(spark, "loan-scores")
    update_by_key(stored, fresh, KEY, outs, flag="updated").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def loan_scores_csv_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Export the id and all outputs of every loan as CSV, and return the export as read back.

    Its header has the model's own output names. ``target``, by default a new folder below the
    shared one, is replaced. Columns: ``header``, ``id``, ``output_0`` and so on.
    """
    t, model = _setup(spark, base)
    path = target or scratch_path(spark, "loan-scores-csv")
    export_keyed_csv(scoring.score_rows(t.loan_applications, model, key=KEY), path, KEY, model.outputs)
    found = spark.read.option("header", "true").csv(path)
    return found.select(F.lit(",".join(found.columns)).alias("header"), qcol(KEY).cast("bigint").alias(KEY),
                        *[qcol(name).cast("double").alias(f"output_{i}") for i, name in enumerate(model.outputs)])


def scoring_run_stats(spark: SparkSession, base: str) -> DataFrame:
    """One row of counts for a keyed scoring run of the loans, with the model id."""
    t, model = _setup(spark, base)
    counts = keys.run_counts(t.loan_applications.select(KEY), KEY)
    return counts.select(F.lit(model.model_id).alias("model_id"), "selected", "scored", "rejected_rows", "errors")


def keyed_lines(df: DataFrame, columns: list[str], sep: str = ",", key: str = KEY) -> DataFrame:
    """key and ``line``: the columns' text forms joined by ``sep``, NULL written as null."""
    types = dict(df.dtypes)
    parts = [value_text(qcol(c), types[c]) for c in columns]
    return df.select(qcol(key), F.concat_ws(sep, *parts).alias("line"))


def format_keyed_line(spark: SparkSession, base: str, sep: str = ",") -> DataFrame:
    """Each loan's key and sixteen features as one separator-joined line."""
    return keyed_lines(loan_select(spark, base), SELECT_COLUMNS, sep)


def check_arity(lines: DataFrame, n_features: int, sep: str = ",") -> DataFrame:
    """id (first field, 'null' -> NULL), n_fields, accepted (key + n_features fields), errors."""
    fields = text.split_literal(F.col("line"), sep)
    first = fields.getItem(0)
    n = F.size(fields)
    ok = n == n_features + 1
    return lines.select(F.when(F.lower(first) == "null", None).otherwise(first.try_cast("bigint")).alias("id"),
                        n.cast("int").alias("n_fields"), ok.alias("accepted"),
                        F.when(ok, 0).otherwise(1).cast("int").alias("errors"))


def parse_keyed_lines(lines: DataFrame, model, sep: str = ",") -> DataFrame:
    """Keyed text lines bound by position: id, the typed features, status and errors.

    A line needs the key plus one field per feature (split on the literal
    separator, empty fields kept); otherwise it is 'bad_arity' with one error.
    NULL, empty and 'null' (any case) fields are missing and still scored; a
    numeric field that does not convert makes the line 'bad_value', one error
    per failing field.
    """
    fields = text.split_literal(F.col("line"), sep)
    n = len(model.features)
    ok_arity = F.size(fields) == n + 1
    values = [text.normalize_missing(F.try_element_at(fields, F.lit(i + 2))) for i in range(n)]
    bad = [F.lit(0) if f.is_text else F.when(v.isNotNull() & f.typed(v).isNull(), 1).otherwise(0)
           for f, v in zip(model.features, values)]
    n_bad = sum(bad[1:], bad[0]) if bad else F.lit(0)
    first = F.try_element_at(fields, F.lit(1))
    status = F.when(~ok_arity, "bad_arity").when(n_bad > 0, "bad_value").otherwise("ok")
    errors = F.when(~ok_arity, 1).otherwise(n_bad).cast("int")
    return lines.select(F.when(F.lower(first) == "null", None).otherwise(first.try_cast("bigint")).alias("id"),
                        *[f.typed(v).alias(f.name) for f, v in zip(model.features, values)],
                        status.alias("status"), errors.alias("errors"))


def reject_wrong_arity(spark: SparkSession, base: str, sep: str = ",") -> DataFrame:
    """Keyed loan lines checked for one key plus the model's feature count."""
    _, model = _setup(spark, base)
    lines = format_keyed_line(spark, base, sep)
    return check_arity(lines, len(model.features), sep)


def normalize_missing_markers(spark: SparkSession, base: str) -> DataFrame:
    """id and the text features with NULL, '' and 'null' (any case) turned into NULL."""
    loans = Tables(spark, base).loan_applications
    return loans.select(KEY, *[text.normalize_missing(F.col(c)).alias(c) for c in TEXT_FEATURES])


def _accepted_loans(spark: SparkSession, base: str):
    t, model = _setup(spark, base)
    return keys.accepted_rows(t.loan_applications.select(KEY, *model.feature_names), KEY), model


def linear_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Per-feature contributions and bias for each accepted loan; they sum to the log-odds."""
    accepted, model = _accepted_loans(spark, base)
    return explain.contributions(accepted, model, key=KEY)


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Loan features ranked by mean absolute contribution over accepted loans."""
    accepted, model = _accepted_loans(spark, base)
    return explain.importance(explain.contributions(accepted, model, key=KEY), model.feature_names)


def top_reasons(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Per accepted loan, the k features with the largest signed contributions."""
    accepted, model = _accepted_loans(spark, base)
    return explain.top_reasons(explain.contributions(accepted, model, key=KEY), KEY, model.feature_names, k)


# Interest rates at which the loan model's partial dependence is read.
RATE_GRID = [5.0 + 2.5 * i for i in range(11)]


def rate_partial_dependence(spark: SparkSession, base: str) -> DataFrame:
    """Mean, min and max default probability with int_rate set to each grid point."""
    accepted, model = _accepted_loans(spark, base)
    return explain.partial_dependence(accepted, model, "int_rate", RATE_GRID)


# --- reference SQL (DuckDB) for the exact loan jobs --------------------------

# Accepted loans scored by the active loan model: features unpivoted to
# (id, name, value) and joined to the model's weights by name.
LOAN_UPDATE_SCORES_SQL = """
WITH m AS (SELECT * FROM model_specs WHERE name = 'loan_default' AND status = 'active'),
fv AS (SELECT f.name AS name, f.dtype AS dtype, f.fill AS fill, f.levels AS levels, f.weights[1] AS w
       FROM (SELECT unnest(features) AS f FROM m)),
once AS (SELECT id FROM loan_applications WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1),
acc AS (SELECT l.* FROM loan_applications l JOIN once USING (id)),
long AS (SELECT * FROM (
           SELECT id, CAST(loan_amnt AS VARCHAR) AS loan_amnt, term, CAST(int_rate AS VARCHAR) AS int_rate,
                  CAST(installment AS VARCHAR) AS installment, CAST(emp_length AS VARCHAR) AS emp_length,
                  home_ownership, CAST(annual_inc AS VARCHAR) AS annual_inc, verification_status, addr_state,
                  CAST(dti AS VARCHAR) AS dti, CAST(delinq_2yrs AS VARCHAR) AS delinq_2yrs,
                  CAST(inq_last_6mths AS VARCHAR) AS inq_last_6mths, CAST(pub_rec AS VARCHAR) AS pub_rec,
                  CAST(revol_bal AS VARCHAR) AS revol_bal, CAST(revol_util AS VARCHAR) AS revol_util,
                  CAST(total_acc AS VARCHAR) AS total_acc FROM acc)
         UNPIVOT INCLUDE NULLS (v FOR name IN (loan_amnt, term, int_rate, installment, emp_length,
           home_ownership, annual_inc, verification_status, addr_state, dti, delinq_2yrs, inq_last_6mths,
           pub_rec, revol_bal, revol_util, total_acc))),
z AS (SELECT long.id, (SELECT intercepts[1] FROM m) + sum(fv.w * CASE WHEN fv.dtype = 'Str'
                 THEN coalesce(list_position(fv.levels, long.v), 0)
                 ELSE coalesce(CAST(long.v AS DOUBLE), fv.fill) END) AS z
      FROM long JOIN fv USING (name) GROUP BY long.id)
SELECT id, 1 - 1 / (1 + exp(-z)) AS bad_loan_0, 1 / (1 + exp(-z)) AS bad_loan_1 FROM z
"""

LOAN_UPDATE_ONE_COLUMN_SQL = f"""
SELECT id, bad_loan_1 AS prediction FROM ({LOAN_UPDATE_SCORES_SQL})
"""

SCORING_RUN_STATS_SQL = """
WITH k AS (SELECT id, count(*) AS n FROM loan_applications GROUP BY id)
SELECT (SELECT model_id FROM model_specs WHERE name = 'loan_default' AND status = 'active') AS model_id,
       CAST(sum(n) AS BIGINT) AS selected,
       CAST(sum(CASE WHEN id IS NOT NULL AND n = 1 THEN n ELSE 0 END) AS BIGINT) AS scored,
       CAST(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END) AS BIGINT) AS rejected_rows,
       CAST(sum(CASE WHEN id IS NULL OR n > 1 THEN n ELSE 0 END) AS BIGINT) AS errors
FROM k
"""

LOAN_SELECT_SQL = """
SELECT id, loan_amnt, term, int_rate, installment, emp_length, home_ownership, annual_inc,
       verification_status, addr_state, dti, delinq_2yrs, inq_last_6mths, pub_rec, revol_bal,
       revol_util, total_acc FROM loan_applications
"""

NORMALIZE_MISSING_SQL = """
SELECT id,
  CASE WHEN term IS NULL OR term = '' OR lower(term) = 'null' THEN NULL ELSE term END AS term,
  CASE WHEN home_ownership IS NULL OR home_ownership = '' OR lower(home_ownership) = 'null' THEN NULL
       ELSE home_ownership END AS home_ownership,
  CASE WHEN verification_status IS NULL OR verification_status = '' OR lower(verification_status) = 'null'
       THEN NULL ELSE verification_status END AS verification_status,
  CASE WHEN addr_state IS NULL OR addr_state = '' OR lower(addr_state) = 'null' THEN NULL
       ELSE addr_state END AS addr_state
FROM loan_applications
"""


def _loan_features_sql(rows: str) -> str:
    """CTEs ending in ``x``: (rk, id, name, pos, w, mean, x) for the active loan model over ``rows``.

    ``rows`` is a query returning loan rows with a unique row key ``rk``.
    """
    casts = ", ".join(c if c in TEXT_FEATURES else f"CAST({c} AS VARCHAR) AS {c}" for c in SELECT_COLUMNS[1:])
    return f"""
m AS (SELECT * FROM model_specs WHERE name = 'loan_default' AND status = 'active'),
fv AS (SELECT f.name AS name, f.dtype AS dtype, f.fill AS fill, f.mean AS mean, f.levels AS levels, f.weights[1] AS w, pos
       FROM (SELECT unnest(features) AS f, generate_subscripts(features, 1) AS pos FROM m)),
src AS ({rows}),
long AS (SELECT * FROM (SELECT rk, id, {casts} FROM src)
         UNPIVOT INCLUDE NULLS (v FOR name IN ({", ".join(SELECT_COLUMNS[1:])}))),
x AS (SELECT long.rk, long.id, fv.name, fv.pos, fv.w, fv.mean,
             CASE WHEN fv.dtype = 'Str' THEN CAST(coalesce(list_position(fv.levels, long.v), 0) AS DOUBLE)
                  ELSE coalesce(CAST(long.v AS DOUBLE), fv.fill) END AS x
      FROM long JOIN fv USING (name))"""


_ACCEPTED_ROWS = """SELECT row_number() OVER () AS rk, l.* FROM loan_applications l
  JOIN (SELECT id FROM loan_applications WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1) once USING (id)"""
_SELECTED_ROWS = """SELECT row_number() OVER () AS rk, s.* FROM sel s
  JOIN (SELECT id FROM sel WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1) once USING (id)"""
_CONTRIB_COLUMNS = ", ".join(f"max(w * (x - mean)) FILTER (WHERE name = '{c}') AS contrib_{c}"
                             for c in SELECT_COLUMNS[1:])

LOAN_INSERT_SCORES_SQL = f"""
WITH {_loan_features_sql("SELECT row_number() OVER () AS rk, * FROM loan_applications WHERE id IS NOT NULL")},
z AS (SELECT rk, any_value(id) AS id, (SELECT intercepts[1] FROM m) + sum(w * x) AS z FROM x GROUP BY rk)
SELECT id, 1 - 1 / (1 + exp(-z)) AS bad_loan_0, 1 / (1 + exp(-z)) AS bad_loan_1 FROM z
"""

LINEAR_CONTRIBUTIONS_SQL = f"""
WITH {_loan_features_sql(_ACCEPTED_ROWS)}
SELECT id, {_CONTRIB_COLUMNS}, (SELECT intercepts[1] FROM m) + sum(w * mean) AS contrib_bias
FROM x GROUP BY id
"""

FEATURE_IMPORTANCE_SQL = f"""
WITH {_loan_features_sql(_ACCEPTED_ROWS)},
i AS (SELECT name, pos, avg(abs(w * (x - mean))) AS importance FROM x GROUP BY name, pos)
SELECT name AS feature, importance, importance / sum(importance) OVER () AS share,
       CAST(row_number() OVER (ORDER BY importance DESC, pos) AS INT) AS rank FROM i
"""

TOP_REASONS_SQL = f"""
WITH {_loan_features_sql(_ACCEPTED_ROWS)},
c AS (SELECT id, name, pos, w * (x - mean) AS contribution FROM x),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, pos) AS rank FROM c)
SELECT id, CAST(rank AS INT) AS rank, name AS feature, contribution FROM r WHERE rank <= 3
"""

PARTIAL_DEPENDENCE_SQL = f"""
WITH {_loan_features_sql(_ACCEPTED_ROWS)},
g AS (SELECT 5.0 + 2.5 * i AS int_rate FROM range(11) t(i)),
z AS (SELECT g.int_rate, x.rk, (SELECT intercepts[1] FROM m)
             + sum(x.w * CASE WHEN x.name = 'int_rate' THEN g.int_rate ELSE x.x END) AS z
      FROM x CROSS JOIN g GROUP BY g.int_rate, x.rk),
p AS (SELECT int_rate, 1 / (1 + exp(-z)) AS p1 FROM z)
SELECT CAST(int_rate AS DOUBLE) AS int_rate, CAST(count(*) AS BIGINT) AS rows, avg(p1) AS mean_p1, min(p1) AS min_p1,
       max(p1) AS max_p1
FROM p GROUP BY int_rate
"""

LOAN_MERGE_SCORES_SQL = f"""
WITH sel AS (SELECT * FROM loan_applications WHERE issue_d >= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
{_loan_features_sql(_SELECTED_ROWS)},
z AS (SELECT id, (SELECT intercepts[1] FROM m) + sum(w * x) AS z FROM x GROUP BY id),
fresh AS (SELECT id, 1 - 1 / (1 + exp(-z)) AS b0, 1 / (1 + exp(-z)) AS b1 FROM z),
old AS (SELECT * FROM (SELECT id, bad_loan_0, bad_loan_1, row_number() OVER (PARTITION BY id
          ORDER BY loan_amnt, bad_loan_0 NULLS FIRST, bad_loan_1 NULLS FIRST) AS rn
        FROM loan_applications WHERE id IS NOT NULL) WHERE rn = 1)
SELECT old.id, CASE WHEN fresh.id IS NOT NULL THEN fresh.b0 ELSE old.bad_loan_0 END AS bad_loan_0,
       CASE WHEN fresh.id IS NOT NULL THEN fresh.b1 ELSE old.bad_loan_1 END AS bad_loan_1,
       fresh.id IS NOT NULL AS updated
FROM old LEFT JOIN fresh USING (id)
"""

FORMAT_KEYED_LINE_SQL = f"""
SELECT id, concat_ws(',', {", ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in SELECT_COLUMNS)}) AS line
FROM loan_applications
"""

REJECT_WRONG_ARITY_SQL = f"""
WITH l AS ({FORMAT_KEYED_LINE_SQL}), s AS (SELECT string_split(line, ',') AS f FROM l)
SELECT CASE WHEN lower(f[1]) = 'null' THEN NULL ELSE TRY_CAST(f[1] AS BIGINT) END AS id,
       CAST(len(f) AS INT) AS n_fields, len(f) = 17 AS accepted, CASE WHEN len(f) = 17 THEN 0 ELSE 1 END AS errors
FROM s
"""


def loan_scores_in_sql(spark: SparkSession, base: str, view: str = "loan_rows") -> DataFrame:
    """The keyed-update rows computed by a SQL query calling the model as SQL functions.

    The model's outputs are registered as temporary SQL functions whose bodies
    are plain expressions, so the query is planned and code-generated like
    any other SQL.
    """
    t, model = _setup(spark, base)
    names = scoring.register_sql_functions(spark, model, "loan_model")
    t.loan_applications.createOrReplaceTempView(view)
    args = ", ".join(f"`{f}`" for f in model.feature_names)
    return spark.sql(f"""
        SELECT id, {names[0]}({args}) AS bad_loan_0, {names[1]}({args}) AS bad_loan_1
        FROM {view}
        WHERE id IN (SELECT id FROM {view} WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1)""")


def write_back_scores(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Write the loan table with bad_loan_0 and bad_loan_1 replaced for accepted ids to ``target``.

    Every other row and column is unchanged. Returns the run counts
    (selected, scored, rejected_rows, errors). ``target`` must not be the
    folder being read; the written table replaces the source once the job
    has succeeded.
    """
    loan_update_scores(spark, base, target)
    return scoring_run_stats(spark, base)
