"""Training jobs: loan default grid, holdout scoring, time-aware cooler classifier, text score,
clusters, principal directions and a model interpretation report.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelane.functions.dates import utc_date, utc_time
from scorelane.functions.text import normalize_missing, to_double
from scorelane.operators import clusters, explain, keys, metrics, scorers, series, training, trees
from scorelane.operators.conformance import seeded_split
from scorelane.plans import features as feature_jobs
from scorelane.plans.readings import CHANNELS, readings
from scorelane.session import cut_lineage, scratch_path
from scorelane.sources.tables import Tables

LOAN_NUMERIC = ["loan_amnt", "int_rate", "installment", "emp_length", "annual_inc", "dti", "delinq_2yrs",
                "inq_last_6mths", "pub_rec", "revol_bal", "revol_util", "total_acc"]
LOAN_TEXT = ["term", "home_ownership", "verification_status", "addr_state"]


def _model_folder(spark: SparkSession, name: str) -> str:
    """Where trained models are kept: below the shared checkpoint folder."""
    return scratch_path(spark, name)


def labelled_loans(spark: SparkSession, base: str) -> DataFrame:
    """Loans with a label and a key that occurs once, with ``frame`` from the key (mod 10)."""
    loans = Tables(spark, base).loan_applications
    rows = keys.accepted_rows(loans, "id").where(F.col("bad_loan").isNotNull())
    d = F.pmod(F.col("id"), F.lit(10))
    frame = F.when(d == 0, "test").when(d == 1, "validation").otherwise("train")
    text_cols = [normalize_missing(F.col(c)).alias(c) for c in LOAN_TEXT]
    return rows.select("id", *LOAN_NUMERIC, *text_cols, F.col("bad_loan").cast("double").alias("label"),
                       frame.alias("frame"))


def fit_loan_model(spark: SparkSession, base: str, accuracy: int = 3, time_dial: int = 2,
                   interpretability: int = 5) -> tuple[training.TrainedModel, DataFrame]:
    """Grid search on the training frame, selected by validation AUC, saved when possible."""
    rows = labelled_loans(spark, base)
    model = training.train_model(rows.where(F.col("frame") == "train"), rows.where(F.col("frame") == "validation"),
                                 "label", LOAN_NUMERIC, LOAN_TEXT,
                                 training.grid_from_dials(accuracy, time_dial, interpretability))
    folder = _model_folder(spark, "loan-models")
    if folder:
        model.save(folder)
    return model, rows


def train_model_grid(spark: SparkSession, base: str) -> DataFrame:
    """Test-frame loans scored by the best grid model: id, p_bad."""
    model, rows = fit_loan_model(spark, base)
    scored = model.probabilities(rows.where(F.col("frame") == "test"), ["id"])
    return scored.select("id", F.col("probs")[1].alias("p_bad"))


def holdout_predictions(model: training.TrainedModel, frames: dict[str, DataFrame]) -> DataFrame:
    """Score the validation frame if given, else the test frame, else the training frame."""
    for name in ("validation", "test", "train"):
        if frames.get(name) is not None:
            scored = model.probabilities(frames[name], ["id"])
            return scored.select("id", F.lit(name).alias("frame"), F.col("probs")[0].alias("p_0"),
                                 F.col("probs")[1].alias("p_1"))
    raise ValueError("no frame to score")


def holdout_predictions_after_training(spark: SparkSession, base: str) -> DataFrame:
    model, rows = fit_loan_model(spark, base)
    frames = {n: rows.where(F.col("frame") == n) for n in ("train", "validation", "test")}
    return holdout_predictions(model, frames)


# Cooler classes in output order, and the day the time-ordered test period starts.
COOLER_CLASSES = [3, 20, 100]
SERIES_CUTOFF = "2026-03-11"


def sensor_time_series_experiment(spark: SparkSession, base: str, cutoff: str = SERIES_CUTOFF) -> DataFrame:
    """Cooler class probabilities for readings from ``cutoff`` on, from a model fitted before it.

    Features: the sixteen channels plus, per rig, the previous efficiency
    reading and the mean of the previous five -- computed from earlier
    readings only. No test reading is used for fitting.
    """
    rows = readings(spark, base, [*CHANNELS, "rig_id", "read_at", "cool_cond"])
    prev = series.previous_values(rows, "rig_id", "read_at", "reading_id", "eff_fact_pct", 5,
                                  keep=[*CHANNELS, "read_at", "cool_cond"])
    n, mean, _, _ = series.trailing_stats(F.col("prev"))
    data = prev.select("reading_id", "read_at", "cool_cond", *CHANNELS,
                       series.lag(F.col("prev"), 1).cast("double").alias("lag_eff"), mean.alias("mean_eff5"))
    data = data.where(F.col("cool_cond").isNotNull()).withColumn(
        "label", F.array_position(F.array(*[F.lit(c) for c in COOLER_CLASSES]), F.col("cool_cond")).cast("double") - 1)
    feats = [*CHANNELS, "lag_eff", "mean_eff5"]
    before = F.col("read_at") < utc_time(cutoff)
    model = training.fit_multiclass(data.where(before).where(F.col("label") >= 0), "label", feats)
    folder = _model_folder(spark, "cooler-series-models")
    if folder:
        identity = training.TrainedModel(model=model, model_id=str(uuid.uuid4()), created_at=time.time(),
                                          point={"kind": "multinomial_logistic", "cutoff": cutoff,
                                                 "features": feats})
        identity.save(folder)
    scored = model.transform(data.where(~before)).select("reading_id", vector_to_array("probability").alias("p"))
    return scored.select("reading_id", *[F.col("p")[i].alias(f"p_{c}") for i, c in enumerate(COOLER_CLASSES)])


# Grid points of the regressor of the rigs' efficiency.
EFFICIENCY_GRID = [{"kind": "linear", "regParam": 0.0}, {"kind": "gbt_regression", "maxDepth": 5, "maxIter": 30}]


def cooler_and_efficiency_experiments(spark: SparkSession, base: str) -> DataFrame:
    """Every fourth reading scored by a classifier of the cooler's condition and a regressor of the efficiency.

    Both are chosen on validation readings, by log loss and by root mean squared error, and saved.
    The efficiency is predicted from the other channels.
    """
    rows = readings(spark, base, [*CHANNELS, "cool_cond"]).withColumns({
        "cooler": F.array_position(F.array(*[F.lit(c) for c in COOLER_CLASSES]), F.col("cool_cond")).cast("double") - 1,
        "efficiency": F.nanvl(F.col("eff_fact_pct").cast("double"), F.lit(None))})
    lot = F.pmod(F.col("reading_id"), F.lit(8))

    def experiment(label: str, features: list[str], grid: list[dict], scorer: str) -> training.TrainedModel:
        known = rows.where(F.col(label) >= 0)
        model = training.train_model(known.where(~lot.isin(0, 1, 4)), known.where(lot == 1), label, features, [], grid, scorer)
        model.save(_model_folder(spark, f"{label}-models"))
        return model

    cooler = experiment("cooler", CHANNELS, training.grid_from_dials(4, 5, 8), "LOGLOSS")
    others = [c for c in CHANNELS if c != "eff_fact_pct"]
    efficiency = experiment("efficiency", others, EFFICIENCY_GRID, "RMSE")
    scored = cooler.probabilities(rows.where(lot.isin(0, 4)), ["reading_id", *others])
    return efficiency.model.transform(scored).select(
        "reading_id", *[F.col("probs")[i].alias(f"p_{c}") for i, c in enumerate(COOLER_CLASSES)],
        F.col("prediction").alias("eff_pred"))


CREDIT_LABEL = "default_payment_next_month"


def credit_default_workflow(spark: SparkSession, base: str, seed: int = 1) -> DataFrame:
    """Holdout credit records, as stored, with the default probabilities of a model trained on the others.

    The model and a report are saved. The report holds, for each feature, the mean size of its
    contribution to the log-odds over the estimation records.
    """
    stored = Tables(spark, base).credit_records
    features = [c for c in stored.columns if c not in ("id", CREDIT_LABEL)]
    label = F.trim(CREDIT_LABEL)
    rows = seeded_split(stored, seed, {"estimation": 0.80, "validation": 0.01, "holdout": 0.19}).withColumns(
        {f"x_{c}": to_double(F.trim(c)) for c in features} | {"label": F.when(label.isin("0", "1"), label.cast("double"))})
    known = rows.where(F.col("label").isNotNull())
    estimation = known.where("split = 'estimation'")
    numbers = [f"x_{c}" for c in features]
    model = training.train_model(estimation, known.where("split = 'validation'"), "label", numbers, [],
                                 training.grid_from_dials(interpretability=8))
    folder = model.save(_model_folder(spark, "credit-models"))
    means, weights = model.model.stages[0].surrogateDF.first(), model.model.stages[-1].coefficients
    sizes = [F.avg(F.abs((F.coalesce(x, F.lit(means[x])) - means[x]) * float(w))).alias(c)
             for c, x, w in zip(features, numbers, weights)]
    estimation.agg(*sizes).unpivot([], features, "feature", "importance").write.parquet(f"{folder}/report")
    return model.probabilities(rows.where("split = 'holdout'"), stored.columns).select(
        *stored.columns, F.col("probs")[0].alias("p_0"), F.col("probs")[1].alias("p_1"))


def text_linear_score(spark: SparkSession, base: str, min_df: int = 5) -> DataFrame:
    """A logistic model's default probability from title TF-IDF, fitted on training titles.

    Vocabulary (words in at least ``min_df`` training titles) and inverse
    document frequencies, ln((N + 1) / (df + 1)), are fitted on the training
    documents only (labelled, id mod 5 != 0); every document is scored.
    """
    docs = feature_jobs.title_documents(spark, base)
    train = docs.where(F.col("bad_loan").isNotNull() & (F.pmod(F.col("id"), F.lit(5)) != 0)) \
        .withColumn("label", F.col("bad_loan").cast("double"))
    pipe = Pipeline(stages=[CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=(1 << 31) - 1, minDF=float(min_df)),
                            IDF(inputCol="tf", outputCol="features"),
                            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, maxIter=100)])
    model = training.fit(pipe, train)
    return model.transform(docs).select("id", vector_to_array("probability")[1].alias("text_score"))


def standardized_channels(spark: SparkSession, base: str, extra: list[str]) -> tuple[DataFrame, list[str]]:
    """One row per reading with each channel standardised by its mean and population deviation.

    The sixteen means and deviations come from one aggregate; a NULL becomes 0
    after standardising (the mean).
    """
    rows = readings(spark, base, [*CHANNELS, *extra])
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in CHANNELS],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in CHANNELS]).first()
    z = []
    for c in CHANNELS:
        s = stats[f"s_{c}"] or 0.0
        expr = (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(s) if s > 0 else F.lit(0.0)
        z.append(F.coalesce(expr, F.lit(0.0)).alias(f"z_{c}"))
    return rows.select("reading_id", *extra, *z), [f"z_{c}" for c in CHANNELS]


def cluster_distance_features(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """Cluster id, distance to each of k centres and the cluster's share of class-3 readings.

    Every centre is the mean of its readings and every reading sits at its nearest centre.
    """
    data, zcols = standardized_channels(spark, base, ["cool_cond"])
    data = data.persist()
    out = clusters.with_distances(data, zcols, clusters.kmeans(data, zcols, k))
    te = out.groupBy("cluster_id").agg(
        F.try_divide(F.count(F.when(F.col("cool_cond") == 3, 1)).cast("double"),
                     F.count("cool_cond").cast("double")).alias("cluster_te"))
    # One row for each of the k clusters.
    return out.join(F.broadcast(te), "cluster_id").select("reading_id", "cluster_id", *[f"dist_{j}" for j in range(k)],
                                             "cluster_te")


def svd_projection_features(spark: SparkSession, base: str, components: int = 3) -> DataFrame:
    """Projections of the standardised channels on their top principal directions.

    The 16 x 16 population covariance comes from one aggregate; its
    eigenvectors are taken on the driver (a fixed-size matrix) and signed so
    the entry of largest magnitude is positive; projections are expressions.
    """
    data, zcols = standardized_channels(spark, base, [])
    n = len(zcols)
    aggs = [F.covar_pop(zcols[i], zcols[j]).alias(f"c{i}_{j}") for i in range(n) for j in range(i, n)]
    row = data.agg(*aggs).first()
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:components]
    cols = []
    for rank, idx in enumerate(order, start=1):
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        cols.append(sum(F.col(z) * F.lit(float(w)) for z, w in zip(zcols, v)).alias(f"pc_{rank}"))
    return data.select("reading_id", *cols)


def model_interpretation_report(spark: SparkSession, base: str, handle: str | None = None) -> DataFrame:
    """One report explaining the active loan model over the accepted loans.

    Sections (column ``section``): ``importance`` (mean |contribution| per
    feature, ranked), ``top_reason`` (how often each feature is a loan's
    strongest reason), ``loan_reason`` (each loan's three strongest reasons,
    with its ``id``), ``partial_dependence`` (mean P(default) at each
    interest-rate grid point) and ``surrogate`` (a depth-3 regression tree
    fitted to the model's probability: its R squared and feature
    importances). Saved under an interpretation handle when a shared folder is
    set. Columns: section, item, rank, value, id (null outside ``loan_reason``).
    """
    from scorelane.plans import loans

    accepted, model = loans._accepted_loans(spark, base)
    contribs = explain.contributions(accepted, model, key="id")
    names = model.feature_names
    imp = explain.importance(contribs, names).select(
        F.lit("importance").alias("section"), F.col("feature").alias("item"), "rank", F.col("importance").alias("value"))
    each = explain.top_reasons(contribs, "id", names).select(
        F.lit("loan_reason").alias("section"), F.col("feature").alias("item"), "rank", F.col("contribution").alias("value"), "id")
    reasons = each.where(F.col("rank") == 1).groupBy(F.col("item").alias("feature")).agg(F.count(F.lit(1)).alias("n"))
    reasons = reasons.select(F.lit("top_reason").alias("section"), F.col("feature").alias("item"),
                             F.lit(None).cast("int").alias("rank"), F.col("n").cast("double").alias("value"))
    pd_rows = explain.partial_dependence(accepted, model, "int_rate", loans.RATE_GRID).select(
        F.lit("partial_dependence").alias("section"), F.col("int_rate").cast("string").alias("item"),
        F.lit(None).cast("int").alias("rank"), F.col("mean_p1").alias("value"))
    xs = model.values(accepted)
    p1 = model.output_exprs(model.margin_exprs(xs))[-1]
    frame = accepted.select(*[x.alias(f"x{i}") for i, x in enumerate(xs)], p1.alias("p1"))
    vec = VectorAssembler(inputCols=[f"x{i}" for i in range(len(xs))], outputCol="v").transform(frame)
    tree = DecisionTreeRegressor(featuresCol="v", labelCol="p1", maxDepth=3, seed=5).fit(vec)
    fit = tree.transform(vec).agg(F.sum((F.col("p1") - F.col("prediction")) ** 2).alias("sse"),
                                  (F.var_pop("p1") * F.count(F.lit(1))).alias("sst")).first()
    r2 = 1 - fit["sse"] / fit["sst"] if fit["sst"] else None
    importances = tree.featureImportances.toArray().tolist()
    sur = spark.createDataFrame(
        [("surrogate", "r2", None, r2)] + [("surrogate", f, None, float(w)) for f, w in zip(names, importances)],
        "section string, item string, rank int, value double")
    report = imp.unionByName(reasons).unionByName(pd_rows).unionByName(sur).unionByName(each, allowMissingColumns=True)
    target = handle or _model_folder(spark, "interpretations")
    if target:
        report.write.mode("overwrite").parquet(target)
    return report


# The loan model's features in the order of its contributions.
LOAN_FEATURES = ["loan_amnt", "term", "int_rate", "installment", "emp_length", "home_ownership", "annual_inc",
                 "verification_status", "addr_state", "dti", "delinq_2yrs", "inq_last_6mths", "pub_rec", "revol_bal",
                 "revol_util", "total_acc"]


def tree_model_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Test loans scored by boosted trees, with a Shapley contribution of each feature to the log-odds of a default.

    The background is the training rows: a feature that is taken as unknown follows them at every
    split. ``contrib_bias`` is the log-odds when nothing is known of a loan. The model is saved.
    """
    rows = labelled_loans(spark, base)
    model = training.fit_boosted_trees(rows.where("frame = 'train'"), "label", LOAN_NUMERIC, LOAN_TEXT)
    point = {"kind": "gbt", "features": [*LOAN_NUMERIC, *LOAN_TEXT]}
    training.TrainedModel(model, str(uuid.uuid4()), time.time(), point).save(_model_folder(spark, "loan-tree-models"))
    ensemble = model.stages[-1]
    # The log-odds are twice the weighted sum of the trees.
    found = [leaf for tree, w in zip(ensemble.trees, ensemble.treeWeights) for leaf in trees.leaves(tree, 2 * w)]
    order = [*LOAN_NUMERIC, *LOAN_TEXT]
    scored = model.transform(rows.where("frame = 'test'")).select(
        "id", vector_to_array("probability")[1].alias("p_bad"), trees.contributions(found, len(order)).alias("parts"))
    return scored.select("id", "p_bad", *[F.col("parts")[order.index(f)].alias(f"contrib_{f}") for f in LOAN_FEATURES],
                         F.lit(trees.base_value(found)).alias("contrib_bias"))


def _candidates(data: DataFrame, label: str, numeric: list[str], text: list[str], grid: list[dict],
                key: str) -> tuple[dict[str, training.TrainedModel], DataFrame]:
    """Every grid point fitted on the training rows, and its scores of the validation rows as one table."""
    train = data.where("frame = 'train'").persist()
    models, scored = {}, []
    for point in grid:
        name = " ".join(str(v) for v in point.values())
        stages = [*training.feature_stages(numeric, text), training.estimator(point, label)]
        model = training.TrainedModel(training.fit(Pipeline(stages=stages), train), str(uuid.uuid4()), time.time(), point)
        result = model.model.transform(data.where("frame = 'validation'"))
        value = vector_to_array("probability")[1] if "probability" in result.columns else F.col("prediction")
        scored.append(result.select(F.lit(name).alias("candidate"), key, label, value.alias("predicted")))
        models[name] = model
    train.unpersist()
    return models, cut_lineage(reduce(DataFrame.unionByName, scored))


def experiment_scorer_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Candidates of two experiments by every scorer, each scorer choosing its best one.

    The candidates score the validation rows once; all scorers read these scores. Chosen models are saved.
    """
    loans = labelled_loans(spark, base)
    rows = readings(spark, base, CHANNELS).withColumn("efficiency", F.nanvl(F.col("eff_fact_pct").cast("double"), F.lit(None)))
    rows = rows.where("efficiency is not null").withColumn("frame", F.expr("if(reading_id % 4 = 0, 'validation', 'train')"))
    others = [c for c in CHANNELS if c != "eff_fact_pct"]
    boards, models = [], {}
    for experiment, data, label, numeric, text, grid, key, scores in (
            ("loan_default", loans, "label", LOAN_NUMERIC, LOAN_TEXT, training.grid_from_dials(4, 2, 5), "id", scorers.binary_scores),
            ("pump_efficiency", rows, "efficiency", others, [], [*EFFICIENCY_GRID, {"kind": "linear", "regParam": 1.0}],
             "reading_id", scorers.regression_scores)):
        fitted, scored = _candidates(data, label, numeric, text, grid, key)
        models |= {(experiment, name): model for name, model in fitted.items()}
        boards.append(scores(scored, label, "predicted", ["candidate"]).withColumn("experiment", F.lit(experiment)))
    order = Window.partitionBy("experiment", "scorer").orderBy(scorers.best_first("scorer", "score"), "candidate")
    board = cut_lineage(boards[0].unionByName(boards[1]).withColumn(
        "chosen", (F.row_number().over(order) == 1) & F.col("score").isNotNull()))
    folder = _model_folder(spark, "leaderboard-models")
    for r in board.where("chosen").select("experiment", "candidate").distinct().collect():
        models[r.experiment, r.candidate].save(folder)
    return board.select("experiment", "scorer", "candidate", "score", "chosen")


def loan_default_backtest(spark: SparkSession, base: str, since: str = "2024-01-01") -> DataFrame:
    """Loans of each quarter from ``since`` on, scored by a model that was trained on earlier loans only.

    The time column is chosen from the table. Each quarter's AUC is written beside its model.
    """
    loans = Tables(spark, base).loan_applications
    when = training.time_column(loans)
    times = loans.select("id", F.trunc(utc_date(when), "quarter").alias("quarter"))
    rows = cut_lineage(labelled_loans(spark, base).join(times, "id").where("quarter is not null"))
    counts = {r.quarter: (r.n, r.labels) for r in rows.groupBy("quarter").agg(
        F.count("*").alias("n"), F.collect_set("label").alias("labels")).collect()}
    folder, parts = _model_folder(spark, "backtest-models"), []
    for quarter in sorted(q for q in counts if str(q) >= since):
        earlier = [counts[q] for q in counts if q < quarter]
        now = rows.where(F.col("quarter") == F.lit(quarter))
        if len({x for _, labels in earlier for x in labels}) == 2:
            stages = [*training.feature_stages(LOAN_NUMERIC, LOAN_TEXT),
                      training.estimator({"kind": "logistic", "regParam": 0.01, "maxIter": 50}, "label")]
            fitted = training.fit(Pipeline(stages=stages), rows.where(F.col("quarter") < F.lit(quarter)))
            training.TrainedModel(fitted, str(quarter), time.time(), {"kind": "logistic", "time_column": when}).save(folder)
            now = fitted.transform(now).withColumn("p_bad", vector_to_array("probability")[1])
        else:
            now = now.withColumn("p_bad", F.lit(None).cast("double"))
        parts.append(now.select("id", "quarter", F.lit(sum(n for n, _ in earlier)).cast("bigint").alias("train_rows"), "p_bad", "label"))
    if not parts:
        return spark.createDataFrame([], "id bigint, quarter date, train_rows bigint, p_bad double")
    scored = cut_lineage(reduce(DataFrame.unionByName, parts))
    metrics.auc(scored, "label", "p_bad", ["quarter"]).write.parquet(f"{folder}/report")
    return scored.drop("label")
