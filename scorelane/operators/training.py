"""Model training on MLlib: feature pipelines, a small grid, selection by a metric, saving.

Estimators are MLlib's (distributed fits over partitions); this module only
assembles pipelines from column lists, turns the accuracy / time /
interpretability dials (1 to 10) into a grid, and keeps a record of every
grid point. Probabilities leave MLlib vectors through ``vector_to_array``.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.functions.names import qcol
from scorelane.operators import scorers
from scorelane.session import scratch_folder

def feature_stages(numeric: Sequence[str], text: Sequence[str], out: str = "features") -> list:
    """Impute numbers with the training mean, index and one-hot encode text, assemble."""
    stages: list = []
    num_out = [f"__n_{c}" for c in numeric]
    if numeric:
        stages.append(Imputer(inputCols=list(numeric), outputCols=num_out, strategy="mean"))
    idx = [f"__i_{c}" for c in text]
    hot = [f"__h_{c}" for c in text]
    if text:
        stages.append(StringIndexer(inputCols=list(text), outputCols=idx, handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=hot, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=num_out + hot, outputCol=out, handleInvalid="keep"))
    return stages


def grid_from_dials(accuracy: int = 5, time_dial: int = 5, interpretability: int = 5) -> list[dict]:
    """Grid points: logistic regressions always; boosted trees unless interpretability is high.

    More accuracy adds grid points, more time adds iterations, more
    interpretability keeps trees shallow (or drops them).
    """
    iters = 20 + 10 * time_dial
    regs = [0.0, 0.01, 0.1][: 1 + min(2, accuracy // 4)]
    grid = [{"kind": "logistic", "regParam": r, "maxIter": iters} for r in regs]
    if interpretability < 8:
        depths = [2, 3, 4][: 1 + min(2, accuracy // 4)]
        depths = [d for d in depths if d <= 6 - interpretability // 2] or [2]
        grid += [{"kind": "gbt", "maxDepth": d, "maxIter": 10 + 4 * time_dial} for d in depths]
    return grid


def evaluate(scored: DataFrame, label: str, scorer: str) -> float | None:
    """A fitted model's ``scorer`` on the rows it scored; None if it is not defined for them.

    LOGLOSS is for classes numbered from 0, the other scorers of ``scorers.BINARY`` for labels 0 and 1,
    and those of ``scorers.REGRESSION`` for numbers. GINI follows the model's kind.
    """
    if scorer == "LOGLOSS":
        return MulticlassClassificationEvaluator(labelCol=label, metricName="logLoss").evaluate(scored)
    one = scored.withColumn("all", F.lit(0))
    if scorer in scorers.BINARY and "probability" in scored.columns:
        found = scorers.binary_scores(one.withColumn("p", vector_to_array("probability")[1]), label, "p", ["all"], [scorer])
    elif scorer in scorers.REGRESSION:
        found = scorers.regression_scores(one, label, "prediction", ["all"], [scorer])
    else:
        raise ValueError(f"unknown scorer {scorer}")
    row = found.first()
    return row and row["score"]


def estimator(point: dict, label: str):
    """The MLlib estimator of a grid point."""
    if point["kind"] == "linear":
        return LinearRegression(labelCol=label, featuresCol="features", regParam=point["regParam"])
    if point["kind"] == "gbt_regression":
        return GBTRegressor(labelCol=label, featuresCol="features", maxDepth=point["maxDepth"],
                            maxIter=point["maxIter"], seed=17)
    if point["kind"] == "logistic":
        return LogisticRegression(labelCol=label, featuresCol="features", regParam=point["regParam"],
                                  maxIter=point["maxIter"], standardization=True)
    return GBTClassifier(labelCol=label, featuresCol="features", maxDepth=point["maxDepth"],
                         maxIter=point["maxIter"], seed=17)


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """The fitted pipeline without training summaries.

    A summary holds the session that it was made in. A model that carries one cannot be sent to
    executors once the session observes metrics of a write, so such a stage is saved and loaded again.
    """
    stages = []
    with scratch_folder(train.sparkSession, "fitted-stages") as folder:
        for i, stage in enumerate(pipeline.fit(train).stages):
            if getattr(stage, "hasSummary", False):
                stage.write().save(f"{folder}/{i}")
                stage = type(stage).load(f"{folder}/{i}")
            stages.append(stage)
    return PipelineModel(stages)


@dataclass
class TrainedModel:
    """A fitted pipeline with its identity and the record of the grid search."""

    model: PipelineModel
    model_id: str
    created_at: float
    point: dict
    grid: list[dict] = field(default_factory=list)

    def probabilities(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns and ``probs`` (array of class probabilities)."""
        scored = self.model.transform(df)
        return scored.select(*keep, vector_to_array("probability").alias("probs"))

    def save(self, path: str) -> str:
        """Save the pipeline and its identity below ``path``; returns the model folder."""
        target = f"{path.rstrip('/')}/{self.model_id}"
        self.model.write().overwrite().save(f"{target}/pipeline")
        meta = {"model_id": self.model_id, "created_at": self.created_at, "point": self.point, "grid": self.grid}
        session = SparkSession.getActiveSession()
        session.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite") \
            .text(f"{target}/identity")
        return target


def train_model(train: DataFrame, valid: DataFrame, label: str, numeric: Sequence[str], text: Sequence[str],
                grid: list[dict], scorer: str = "AUC") -> TrainedModel:
    """Fit every grid point on ``train``; keep the one with the best ``scorer`` on ``valid`` (ties: the first).

    ``scorer`` is any that ``evaluate`` knows; a model without a score is chosen only if none has one.
    """
    sign = -1 if scorer in scorers.LOWER_IS_BETTER else 1
    train = train.persist()
    valid = valid.persist()
    best = None
    record = []
    for point in grid:
        pipe = Pipeline(stages=[*feature_stages(numeric, text), estimator(point, label)])
        model = fit(pipe, train)
        value = evaluate(model.transform(valid), label, scorer) if valid.take(1) else None
        record.append({**point, f"valid_{scorer.lower()}": value})
        worth = float("-inf") if value is None else sign * value
        if best is None or worth > best[0]:
            best = (worth, point, model)
    train.unpersist()
    valid.unpersist()
    return TrainedModel(model=best[2], model_id=str(uuid.uuid4()), created_at=time.time(), point=best[1],
                        grid=record)


def fit_multiclass(train: DataFrame, label: str, numeric: Sequence[str], max_iter: int = 200,
                   reg: float = 0.0) -> PipelineModel:
    """Multinomial logistic regression over imputed numeric features; label is a 0-based index."""
    stages = [*feature_stages(numeric, []),
              LogisticRegression(labelCol=label, featuresCol="features", family="multinomial",
                                 maxIter=max_iter, regParam=reg)]
    return fit(Pipeline(stages=stages), train)


def class_probability(probs_col: str, index: int) -> F.Column:
    return F.col(probs_col)[index]


def tree_stages(numeric: Sequence[str], text: Sequence[str], out: str = "features") -> list:
    """Impute numbers and index text, so that each column stays one feature of a tree."""
    stages: list = [Imputer(inputCols=list(numeric), outputCols=[f"__n_{c}" for c in numeric], strategy="mean")]
    if text:
        stages.append(StringIndexer(inputCols=list(text), outputCols=[f"__i_{c}" for c in text], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"__n_{c}" for c in numeric] + [f"__i_{c}" for c in text], outputCol=out))
    return stages


def fit_boosted_trees(train: DataFrame, label: str, numeric: Sequence[str], text: Sequence[str], depth: int = 4,
                      trees: int = 20) -> PipelineModel:
    """Gradient-boosted trees over one feature for each column, ``numeric`` first."""
    prepared = Pipeline(stages=tree_stages(numeric, text)).fit(train)
    levels = max((len(x) for s in prepared.stages if hasattr(s, "labelsArray") for x in s.labelsArray), default=0)
    boosted = GBTClassifier(labelCol=label, featuresCol="features", maxDepth=depth, maxIter=trees, seed=17,
                            maxBins=max(32, levels + 2))
    return PipelineModel([*prepared.stages, boosted.fit(prepared.transform(train))])


def time_column(df: DataFrame, exclude: Sequence[str] = ()) -> str | None:
    """The column that tells when a row's event happened, or None if no date or timestamp can.

    Such a column has a value in every row and at least two different ones. Of several, the one
    with the earliest values counts: an event comes before what is recorded about it later.
    """
    names = [f.name for f in df.schema if f.dataType.typeName() in ("date", "timestamp", "timestamp_ntz") and f.name not in exclude]
    if not names:
        return None
    found = df.agg(F.count("*").alias("n"), *[
        F.struct(F.count(qcol(c)).alias("n"), (F.min(qcol(c)) < F.max(qcol(c))).alias("varies"),
                 F.avg(qcol(c).cast("timestamp").cast("double")).alias("mean")).alias(f"c{i}") for i, c in enumerate(names)]).first()
    usable = [(found[f"c{i}"].mean, i) for i in range(len(names)) if found[f"c{i}"].varies and found[f"c{i}"].n == found.n]
    return names[min(usable)[1]] if usable else None
