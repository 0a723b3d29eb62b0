"""Jobs over stored hydraulic sensor readings: scoring, score lines, summaries, series features.

Readings may be delivered twice as exact copies (same ``reading_id``), so each
job first keeps one row per reading over only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.functions.dates import utc_date, utc_time, utc_week
from scorelane.functions.formatting import plain6
from scorelane.functions.names import qcol
from scorelane.operators import scoring, series
from scorelane.operators.drift import largest_gaps
from scorelane.session import cut_lineage
from scorelane.sources.tables import Tables

MODEL = "hydraulic_cooler"
KEY = "reading_id"
CHANNELS = ["psa_bar", "psb_bar", "psc_bar", "psd_bar", "pse_bar", "psf_bar", "fsa_vol_flow", "fsb_vol_flow",
            "tsa_temp", "tsb_temp", "tsc_temp", "tsd_temp", "pump_eff", "vs_vib", "cool_pwr_pct", "eff_fact_pct"]


def readings(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """One row per reading_id over ``columns``."""
    return series.distinct_rows(Tables(spark, base).sensor_readings, KEY, columns)


def _scored(spark: SparkSession, base: str, extra: list[str] | None = None):
    t = Tables(spark, base)
    model = t.model(MODEL)
    rows = readings(spark, base, [*model.feature_names, *(extra or [])])
    return model.score(rows), model


def sensor_channel_drift(spark: SparkSession, base: str, since: str = "2026-02-01") -> DataFrame:
    """How far each channel's values in each month from ``since`` on are from those before it.

    One row for each channel and month with readings: values on both sides, the share of readings
    without one, and the largest gap between the cumulative shares. NaN is no value.
    """
    month = F.when(F.col("read_at") >= utc_time(since), F.trunc(utc_date("read_at"), "month"))
    rows = readings(spark, base, ["read_at", *CHANNELS]).select(
        month.alias("period"), *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in CHANNELS])
    totals = rows.groupBy("period").agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in CHANNELS])
    totals = cut_lineage(totals.unpivot(["period", "rows"], CHANNELS, "name", "n"))
    before = totals.where(F.col("period").isNull()).select("name", F.col("n").alias("n_reference"))
    values = rows.unpivot("period", CHANNELS, "name", "value").where(F.col("value").isNotNull())
    return (totals.where(F.col("period").isNotNull()).join(before, "name", "left")
            .join(largest_gaps(values), ["name", "period"], "left")
            .select(F.col("name").alias("channel"), F.col("period").alias("month"),
                    F.coalesce("n_reference", F.lit(0)).cast("bigint").alias("n_reference"), "n",
                    (1 - F.col("n") / F.col("rows")).alias("missing_share"), "ks"))


SENSOR_CHANNEL_DRIFT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (reading_id) read_at, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CHANNELS)} FROM sensor_readings),
l AS (SELECT channel, CASE WHEN read_at >= '2026-02-01' THEN CAST(date_trunc('month', read_at) AS DATE) END AS month,
             CASE WHEN NOT isnan(v) THEN v END AS v
      FROM r UNPIVOT INCLUDE NULLS (v FOR channel IN ({", ".join(CHANNELS)}))),
m AS (SELECT channel, month, count(*) AS rows, count(v) AS n FROM l WHERE month IS NOT NULL GROUP BY ALL),
p AS (SELECT m.channel, m.month, l.v, CAST(l.month IS NULL AS INT) AS there
      FROM m JOIN l ON l.channel = m.channel AND (l.month IS NULL OR l.month = m.month) WHERE l.v IS NOT NULL),
c AS (SELECT channel, month, sum(there) OVER (PARTITION BY channel, month ORDER BY v) AS a,
             sum(1 - there) OVER (PARTITION BY channel, month ORDER BY v) AS b,
             sum(there) OVER (PARTITION BY channel, month) AS ta, sum(1 - there) OVER (PARTITION BY channel, month) AS tb FROM p),
k AS (SELECT channel, month, CASE WHEN min(ta) > 0 AND min(tb) > 0 THEN max(abs(a / ta - b / tb)) END AS ks FROM c GROUP BY ALL)
SELECT m.channel, m.month, (SELECT count(v) FROM l WHERE l.month IS NULL AND l.channel = m.channel) AS n_reference,
       m.n, 1 - m.n / m.rows AS missing_share, k.ks
FROM m LEFT JOIN k ON k.channel = m.channel AND k.month = m.month
"""


def relabel_outputs(spark: SparkSession, base: str, labels: str = "cool_3,cool_20,cool_100") -> DataFrame:
    """reading_id and the cooler probabilities renamed by position from ``labels``."""
    t = Tables(spark, base)
    model = t.model(MODEL)
    return scoring.score_relabelled(readings(spark, base, model.feature_names), model, labels, key=KEY)


def predicted_class_argmax(spark: SparkSession, base: str) -> DataFrame:
    """The most probable cooler class per reading; a tie goes to the earlier output."""
    t = Tables(spark, base)
    model = t.model(MODEL)
    return scoring.predicted_class(readings(spark, base, model.feature_names), model, KEY)


def cooler_failure_episodes(spark: SparkSession, base: str) -> DataFrame:
    """When each rig's cooler was near failure: runs of readings whose most probable class is 3."""
    scored, model = _scored(spark, base, ["rig_id", "read_at"])
    best = scoring.argmax_output([qcol(o) for o in model.outputs], model.outputs)["label"]
    near = next(o for o in model.outputs if o.endswith(".3"))
    marked = scored.select("rig_id", "read_at", KEY, (best == near).alias("near_failure"), qcol(near).alias("p3"))
    return series.episodes(marked, "rig_id", "read_at", KEY, "near_failure", "p3").select(
        F.col("first_key").alias("first_reading_id"), "rig_id", F.col("started").alias("started_at"),
        F.col("ended").alias("ended_at"), F.col("n").alias("readings"), F.col("peak").alias("max_p3"), "ongoing")


def format_score_line(spark: SparkSession, base: str) -> DataFrame:
    """reading_id and its outputs as one comma-joined line of 6-place numbers."""
    scored, model = _scored(spark, base)
    return scored.select(KEY, F.concat_ws(",", *[plain6(qcol(o)) for o in model.outputs]).alias("line"))


def key_score_line(spark: SparkSession, base: str) -> DataFrame:
    """reading_id and '<output names>:<score line>'."""
    scored, model = _scored(spark, base)
    return scored.select(KEY, F.concat(F.lit(",".join(model.outputs) + ":"),
                                       F.concat_ws(",", *[plain6(qcol(o)) for o in model.outputs])).alias("line"))


def rig_daily_condition_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per rig and day: readings per predicted class, mean P(class 3), labelled and agreeing counts."""
    scored, model = _scored(spark, base, ["rig_id", "read_at", "cool_cond"])
    best = scoring.argmax_output([qcol(o) for o in model.outputs], model.outputs)
    cls = scoring.class_of(best["label"])
    p3 = qcol(next(o for o in model.outputs if o.endswith(".3")))
    rows = scored.select("rig_id", utc_date("read_at").alias("day"), cls.alias("cls"), p3.alias("p3"), "cool_cond")
    return rows.groupBy("rig_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("cls") == 3, 1)).alias("pred_3"),
        F.count(F.when(F.col("cls") == 20, 1)).alias("pred_20"),
        F.count(F.when(F.col("cls") == 100, 1)).alias("pred_100"),
        F.avg("p3").alias("mean_p3"),
        F.count("cool_cond").alias("labelled"),
        F.count(F.when(F.col("cool_cond") == F.col("cls"), 1)).alias("agree"))


def model_version_agreement(spark: SparkSession, base: str, old: int = 1, new: int = 2) -> DataFrame:
    """Per rig: how often two cooler model versions predict the same class.

    Outputs are matched by name, since versions may list them in another order.
    """
    t = Tables(spark, base)
    m_old = t.model(MODEL, status=None, version=old)
    m_new = t.model(MODEL, status=None, version=new)
    rows = readings(spark, base, sorted({*m_old.feature_names, *m_new.feature_names, "rig_id"}))
    a_names = [f"a{i}" for i in range(len(m_old.outputs))]
    b_names = [f"b{i}" for i in range(len(m_new.outputs))]
    scored = m_new.score(m_old.score(rows, names=a_names), names=b_names)
    best_a = scoring.argmax_output([F.col(n) for n in a_names], m_old.outputs)
    best_b = scoring.argmax_output([F.col(n) for n in b_names], m_new.outputs)
    p3_a = F.col(a_names[[o.endswith(".3") for o in m_old.outputs].index(True)])
    p3_b = F.col(b_names[[o.endswith(".3") for o in m_new.outputs].index(True)])
    per = scored.select("rig_id", (scoring.class_of(best_a["label"]) == scoring.class_of(best_b["label"])).alias("same"),
                        F.abs(p3_a - p3_b).alias("d3"))
    return (per.groupBy("rig_id").agg(F.count(F.lit(1)).alias("readings"),
                                      F.count(F.when(F.col("same"), 1)).alias("agree"),
                                      F.avg("d3").alias("mean_abs_diff_p3"))
            .select("rig_id", "readings", "agree", (F.col("agree") / F.col("readings")).alias("agree_share"),
                    "mean_abs_diff_p3"))


def time_series_error_by_rig_week(spark: SparkSession, base: str) -> DataFrame:
    """Pump efficiency model error and its most influential feature, per rig and ISO week."""
    t = Tables(spark, base)
    model = t.model("pump_efficiency")
    target = "eff_fact_pct"
    rows = readings(spark, base, sorted({*model.feature_names, "rig_id", "read_at", target})) \
        .where(F.col(target).isNotNull())
    xs = model.values(rows)
    contribs, _ = model.contribution_exprs(xs)
    pred = model.margin_exprs(xs)[0]
    per = rows.select("rig_id", utc_week("read_at").alias("week"),
                      (pred - F.col(target).cast("double")).alias("err"),
                      *[F.abs(c).alias(f"c{i}") for i, c in enumerate(contribs)])
    agg = per.groupBy("rig_id", "week").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("err")).alias("mae"), F.avg("err").alias("bias"),
        *[F.avg(f"c{i}").alias(f"m{i}") for i in range(len(contribs))])
    best = F.array_max(F.array(*[F.struct(F.col(f"m{i}").alias("m"), F.lit(-i).alias("neg_pos"),
                                          F.lit(f.name).alias("feature")) for i, f in enumerate(model.features)]))
    return agg.select("rig_id", "week", "n", "mae", "bias", best["feature"].alias("top_feature"))


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Previous one and two efficiency readings per rig and the first difference."""
    rows = readings(spark, base, ["rig_id", "read_at", "eff_fact_pct"])
    prev = series.previous_values(rows, "rig_id", "read_at", KEY, "eff_fact_pct", 2,
                                  keep=["rig_id", "read_at", "eff_fact_pct"])
    lag1, lag2 = series.lag(F.col("prev"), 1), series.lag(F.col("prev"), 2)
    return prev.select(
        KEY, "rig_id", "read_at", lag1.alias("lag_1"), lag2.alias("lag_2"),
        (F.col("eff_fact_pct").cast("double") - lag1.cast("double")).alias("diff_1"))


def rolling_features(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Mean, max and exponentially weighted mean of the previous five efficiency readings."""
    rows = readings(spark, base, ["rig_id", "read_at", "eff_fact_pct"])
    prev = series.previous_values(rows, "rig_id", "read_at", KEY, "eff_fact_pct", k)
    n, mean, mx, ewma = series.trailing_stats(F.col("prev"))
    return prev.select(KEY, n, mean.alias("mean_prev5"), mx.alias("max_prev5"), ewma.alias("ewma_prev5"))


# --- reference SQL (DuckDB) ---------------------------------------------------

_CHANNEL_LIST = ", ".join(CHANNELS)


def _cooler_probabilities_sql(model_filter: str) -> str:
    """CTEs ending in ``p``: (reading_id, version, k, output, p) for the selected cooler models."""
    return f"""
ms AS (SELECT * FROM model_specs WHERE name = 'hydraulic_cooler' AND {model_filter}),
fw AS (SELECT version, f.name AS name, f.fill AS fill, f.weights AS w FROM (SELECT version, unnest(features) AS f FROM ms)),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) AS rn FROM sensor_readings)
      WHERE rn = 1),
long AS (SELECT * FROM (SELECT reading_id, {_CHANNEL_LIST} FROM r) UNPIVOT INCLUDE NULLS (v FOR name IN ({_CHANNEL_LIST}))),
zk AS (SELECT l.reading_id, fw.version, k.k, sum(fw.w[k.k] * coalesce(CAST(l.v AS DOUBLE), fw.fill)) AS s
       FROM long l JOIN fw USING (name) CROSS JOIN range(1, 4) k(k) GROUP BY l.reading_id, fw.version, k.k),
z AS (SELECT zk.reading_id, zk.version, zk.k, zk.s + ms.intercepts[zk.k] AS z, ms.outputs[zk.k] AS output
      FROM zk JOIN ms USING (version)),
e AS (SELECT *, exp(z - max(z) OVER (PARTITION BY reading_id, version)) AS e FROM z),
p AS (SELECT reading_id, version, k, output, e / sum(e) OVER (PARTITION BY reading_id, version) AS p FROM e),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id, version ORDER BY p DESC, k) AS b FROM p)
         WHERE b = 1)"""


_ACTIVE = _cooler_probabilities_sql("status = 'active'")

RELABEL_OUTPUTS_SQL = f"""
WITH {_ACTIVE}
SELECT reading_id, max(p) FILTER (WHERE k = 1) AS cool_3, max(p) FILTER (WHERE k = 2) AS cool_20,
       max(p) FILTER (WHERE k = 3) AS cool_100 FROM p GROUP BY reading_id
"""

PREDICTED_CLASS_SQL = f"""
WITH {_ACTIVE}
SELECT reading_id, output AS predicted_label, CAST(split_part(output, '.', -1) AS INT) AS predicted_class,
       p AS probability FROM best
"""

RIG_DAILY_SUMMARY_SQL = f"""
WITH {_ACTIVE},
j AS (SELECT b.reading_id, CAST(split_part(b.output, '.', -1) AS INT) AS cls, p3.p AS p3, r.rig_id,
             CAST(timezone('UTC', r.read_at) AS DATE) AS day, r.cool_cond
      FROM best b JOIN p p3 ON p3.reading_id = b.reading_id AND p3.output = 'cool_cond_y.3'
      JOIN r ON r.reading_id = b.reading_id)
SELECT rig_id, day, CAST(count(*) AS BIGINT) AS readings, CAST(count(*) FILTER (WHERE cls = 3) AS BIGINT) AS pred_3,
       CAST(count(*) FILTER (WHERE cls = 20) AS BIGINT) AS pred_20,
       CAST(count(*) FILTER (WHERE cls = 100) AS BIGINT) AS pred_100, avg(p3) AS mean_p3,
       CAST(count(cool_cond) AS BIGINT) AS labelled, CAST(count(*) FILTER (WHERE cool_cond = cls) AS BIGINT) AS agree
FROM j GROUP BY rig_id, day
"""

MODEL_VERSION_AGREEMENT_SQL = f"""
WITH {_cooler_probabilities_sql("version IN (1, 2)")},
c AS (SELECT reading_id, max(CAST(split_part(output, '.', -1) AS INT)) FILTER (WHERE version = 1) AS c1,
             max(CAST(split_part(output, '.', -1) AS INT)) FILTER (WHERE version = 2) AS c2 FROM best GROUP BY reading_id),
d AS (SELECT reading_id, abs(max(p) FILTER (WHERE version = 1) - max(p) FILTER (WHERE version = 2)) AS d3
      FROM p WHERE output = 'cool_cond_y.3' GROUP BY reading_id)
SELECT r.rig_id, CAST(count(*) AS BIGINT) AS readings, CAST(count(*) FILTER (WHERE c1 = c2) AS BIGINT) AS agree,
       count(*) FILTER (WHERE c1 = c2) / count(*)::DOUBLE AS agree_share, avg(d3) AS mean_abs_diff_p3
FROM c JOIN d USING (reading_id) JOIN r USING (reading_id) GROUP BY r.rig_id
"""

_ONCE = """r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) AS rn
                  FROM sensor_readings) WHERE rn = 1)"""

LAG_FEATURES_SQL = f"""
WITH {_ONCE}
SELECT reading_id, rig_id, timezone('UTC', read_at) AS read_at, lag(eff_fact_pct, 1) OVER w AS lag_1,
       lag(eff_fact_pct, 2) OVER w AS lag_2,
       CAST(eff_fact_pct AS DOUBLE) - CAST(lag(eff_fact_pct, 1) OVER w AS DOUBLE) AS diff_1
FROM r WINDOW w AS (PARTITION BY rig_id ORDER BY read_at, reading_id)
"""

_LAGS = ", ".join(f"CAST(lag(eff_fact_pct, {k}) OVER w AS DOUBLE) AS l{k}" for k in range(1, 6))
_WSUM = " + ".join(f"coalesce({0.5 ** (k - 1)!r} * l{k}, 0)" for k in range(1, 6))
_WTOT = " + ".join(f"CASE WHEN l{k} IS NOT NULL THEN {0.5 ** (k - 1)!r} ELSE 0 END" for k in range(1, 6))

ROLLING_FEATURES_SQL = f"""
WITH {_ONCE},
l AS (SELECT reading_id, {_LAGS} FROM r WINDOW w AS (PARTITION BY rig_id ORDER BY read_at, reading_id)),
s AS (SELECT reading_id, l1, l2, l3, l4, l5,
             (l1 IS NOT NULL)::INT + (l2 IS NOT NULL)::INT + (l3 IS NOT NULL)::INT + (l4 IS NOT NULL)::INT
             + (l5 IS NOT NULL)::INT AS n FROM l)
SELECT reading_id, CAST(n AS INT) AS n_prev,
       CASE WHEN n > 0 THEN (coalesce(l1, 0) + coalesce(l2, 0) + coalesce(l3, 0) + coalesce(l4, 0) + coalesce(l5, 0)) / n END
         AS mean_prev5,
       CASE WHEN n > 0 THEN greatest(l1, l2, l3, l4, l5) END AS max_prev5,
       CASE WHEN n > 0 THEN ({_WSUM}) / ({_WTOT}) END AS ewma_prev5
FROM s
"""

TIME_SERIES_ERROR_SQL = f"""
WITH m AS (SELECT * FROM model_specs WHERE name = 'pump_efficiency' AND status = 'active'),
fw AS (SELECT f.name AS name, f.fill AS fill, f.mean AS mean, f.weights[1] AS w, pos
       FROM (SELECT unnest(features) AS f, generate_subscripts(features, 1) AS pos FROM m)),
{_ONCE},
t AS (SELECT * FROM r WHERE eff_fact_pct IS NOT NULL),
long AS (SELECT * FROM (SELECT reading_id, {_CHANNEL_LIST} FROM t) UNPIVOT INCLUDE NULLS (v FOR name IN ({_CHANNEL_LIST}))),
x AS (SELECT l.reading_id, fw.name, fw.pos, fw.w * coalesce(CAST(l.v AS DOUBLE), fw.fill) AS wx,
             abs(fw.w * (coalesce(CAST(l.v AS DOUBLE), fw.fill) - fw.mean)) AS c FROM long l JOIN fw USING (name)),
pred AS (SELECT reading_id, (SELECT intercepts[1] FROM m) + sum(wx) AS pred FROM x GROUP BY reading_id),
g AS (SELECT t.reading_id, t.rig_id, CAST(date_trunc('week', timezone('UTC', t.read_at)) AS DATE) AS week,
             pred.pred - CAST(t.eff_fact_pct AS DOUBLE) AS err FROM t JOIN pred USING (reading_id)),
agg AS (SELECT rig_id, week, CAST(count(*) AS BIGINT) AS n, avg(abs(err)) AS mae, avg(err) AS bias FROM g GROUP BY ALL),
fc AS (SELECT g.rig_id, g.week, x.name, x.pos, avg(x.c) AS mc FROM x JOIN g USING (reading_id) GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rig_id, week ORDER BY mc DESC, pos) AS rk FROM fc)
        WHERE rk = 1)
SELECT agg.rig_id, agg.week, agg.n, agg.mae, agg.bias, top.name AS top_feature
FROM agg JOIN top USING (rig_id, week)
"""


def score_rows_expression(spark: SparkSession, base: str) -> DataFrame:
    """reading_id and the active cooler model's outputs, computed as Spark expressions."""
    t = Tables(spark, base)
    model = t.model(MODEL)
    return scoring.score_rows(readings(spark, base, model.feature_names), model, key=KEY)


def score_rows_python(spark: SparkSession, base: str) -> DataFrame:
    """The same outputs from the model as a pandas function on Arrow batches (the Python path)."""
    t = Tables(spark, base)
    model = t.model(MODEL)
    rows = readings(spark, base, model.feature_names)
    scored = scoring.score_batches(rows, scoring.pandas_predictor(model), model.outputs,
                                   features=model.feature_names)
    return scored.select(KEY, *[qcol(o) for o in model.outputs])

SCORE_ROWS_SQL = f"""
WITH {_ACTIVE}
SELECT reading_id, max(p) FILTER (WHERE k = 1) AS "cool_cond_y.3", max(p) FILTER (WHERE k = 2) AS "cool_cond_y.20",
       max(p) FILTER (WHERE k = 3) AS "cool_cond_y.100" FROM p GROUP BY reading_id
"""


def _plain6_sql(v: str) -> str:
    return (f"regexp_replace(regexp_replace(CAST(CAST(round({v}, 6) AS DECIMAL(38, 6)) AS VARCHAR), '0+$', ''), "
            f"'\\.$', '')")


FORMAT_SCORE_LINE_SQL = f"""
WITH {_ACTIVE}
SELECT reading_id, string_agg({_plain6_sql('p')}, ',' ORDER BY k) AS line FROM p GROUP BY reading_id
"""

KEY_SCORE_LINE_SQL = f"""
WITH {_ACTIVE}
SELECT reading_id, (SELECT array_to_string(outputs, ',') FROM ms) || ':' || string_agg({_plain6_sql('p')}, ',' ORDER BY k)
       AS line FROM p GROUP BY reading_id
"""


def join_scores_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Readings paired with a separately computed score frame by position (both in reading order).

    Equals appending the scores to the readings; pairing fails if the two
    frames differ in length.
    """
    from scorelane.operators.positions import join_by_position

    t = Tables(spark, base)
    model = t.model(MODEL)
    rows = readings(spark, base, model.feature_names)
    scores = scoring.score_rows(rows, model, key=KEY).withColumnRenamed(KEY, "__score_key")
    paired = join_by_position(rows.select(KEY), [KEY], scores, ["__score_key"])
    return paired.select(KEY, *[qcol(o) for o in model.outputs])
