"""Scoring operators over any DataFrame, batch or streaming.

All of them are narrow (no shuffle): a model adds columns row by row.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from scorelane.functions.names import qcol, relabel, sql_names
from scorelane.models import LinearModel
from scorelane.operators.joins import bounded
from scorelane.operators.keys import repeated_keys

log = logging.getLogger(__name__)


def score_rows(df: DataFrame, model: LinearModel, key: str | None = None,
               names: Sequence[str] | None = None) -> DataFrame:
    """The key (when given) and the model's outputs, one row per input row."""
    names = list(names or model.outputs)
    scored = model.score(df, names=names)
    keep = ([qcol(key)] if key else []) + [qcol(n) for n in names]
    return scored.select(*keep)


def score_append(df: DataFrame, model: LinearModel, names: Sequence[str] | None = None) -> DataFrame:
    """Every input column followed by the outputs; no join is needed."""
    return model.score(df, names=list(names) if names else None)


def score_for_sql_sink(df: DataFrame, model: LinearModel, key: str | None = None) -> DataFrame:
    """Outputs named for SQL sinks ('.' and '-' become '_'), failing on collisions."""
    return score_rows(df, model, key=key, names=sql_names(model.outputs))


def score_relabelled(df: DataFrame, model: LinearModel, labels: str, key: str | None = None) -> DataFrame:
    """Outputs renamed by position from a comma-separated label list."""
    return score_rows(df, model, key=key, names=relabel(model.outputs, labels))


def update_scores(rows: DataFrame, model: LinearModel, key: str, columns: Mapping[str, int], target: str) -> dict[str, int]:
    """Write ``rows`` to ``target`` with model outputs in ``columns`` where the key is accepted.

    ``columns`` maps a column to the number of its output; columns that ``rows`` lacks are added.
    Rows whose key is null or repeated, and all other columns, are unchanged. The rows pass once,
    without a shuffle while the repeated keys are few. Returns the counts ``selected``, ``scored``
    and ``rejected``. ``target`` must not be the folder that ``rows`` are read from.
    """
    repeats = bounded(repeated_keys(rows, key).select(key, F.lit(True).alias("__repeated")))
    marked = rows.join(repeats, key, "left")
    accepted = qcol(key).isNotNull() & F.col("__repeated").isNull()
    outputs, counts = model.output_exprs(model.margin_exprs(model.values(marked))), Observation()
    new = {c: F.when(accepted, outputs[i]).otherwise(qcol(c) if c in rows.columns else F.lit(None)).alias(c)
           for c, i in columns.items()}
    (marked.observe(counts, F.count(F.lit(1)).alias("selected"), F.count(F.when(accepted, 1)).alias("scored"))
     .select(*[new.pop(c) if c in new else qcol(c) for c in rows.columns], *new.values())
     .write.mode("overwrite").parquet(target))
    found = dict(counts.get)
    found["rejected"] = found["selected"] - found["scored"]
    log.info("scores written to %s: %s", target, found)
    return found


def select_prediction(df: DataFrame, model: LinearModel, index: int = 0, name: str = "prediction",
                      key: str | None = None) -> DataFrame:
    """One output picked by 0-based index (0 is the first class), under ``name``."""
    if not 0 <= index < len(model.outputs):
        raise IndexError(f"output index {index} outside 0..{len(model.outputs) - 1}")
    scored = score_rows(df, model, key=key)
    keep = ([qcol(key)] if key else []) + [qcol(model.outputs[index]).alias(name)]
    return scored.select(*keep)


def argmax_output(probabilities: Sequence[Column], labels: Sequence[str]) -> Column:
    """struct(label, position, probability) of the largest value; a tie goes to the first."""
    candidates = [F.struct(p.alias("p"), F.lit(-i).alias("neg_pos"), F.lit(lab).alias("label"))
                  for i, (p, lab) in enumerate(zip(probabilities, labels))]
    best = F.array_max(F.array(*candidates))
    return F.struct(best["label"].alias("label"), (-best["neg_pos"]).alias("position"),
                    best["p"].alias("probability"))


def class_of(label: Column) -> Column:
    """The class value after the last '.' of an output name, as an integer."""
    return F.substring_index(label, ".", -1).try_cast("int")


def predicted_class(df: DataFrame, model: LinearModel, key: str) -> DataFrame:
    """key, predicted_label, predicted_class, probability; ties go to the earlier output."""
    scored = score_rows(df, model, key=key)
    best = argmax_output([qcol(o) for o in model.outputs], model.outputs)
    return scored.select(qcol(key), best.alias("b")).select(
        qcol(key), F.col("b.label").alias("predicted_label"),
        class_of(F.col("b.label")).alias("predicted_class"), F.col("b.probability").alias("probability"))


def score_batches(df: DataFrame, predict: Callable[[pd.DataFrame], pd.DataFrame], outputs: Sequence[str],
                  features: Sequence[str] | None = None, dtype: str = "double") -> DataFrame:
    """Apply a Python model (pandas frame -> pandas frame of ``outputs``) on Arrow batches.

    Every input column is kept and the outputs are appended. Only the feature
    columns reach the model; filters and projections should come before this
    step since the plan cannot push them through it. The model function is
    shipped once per task and called once per Arrow batch.
    """
    names = list(df.columns)
    feats = list(features or names)
    safe = [f"__c{i}" for i in range(len(names))]
    outs = [f"__o{j}" for j in range(len(outputs))]
    renamed = df.select(*[qcol(c).alias(s) for c, s in zip(names, safe)])
    by_name = dict(zip(names, safe))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frame = batch[[by_name[f] for f in feats]]
            frame.columns = feats
            result = predict(frame)
            if len(result) != len(batch):
                raise ValueError("a model must return one row per input row")
            result = result[list(outputs)].reset_index(drop=True)
            result.columns = outs
            yield pd.concat([batch.reset_index(drop=True), result], axis=1)

    schema = ", ".join([f"{s} {f.dataType.simpleString()}" for s, f in zip(safe, df.schema.fields)] +
                       [f"{o} {dtype}" for o in outs])
    mapped = renamed.mapInPandas(run, schema)
    return mapped.select(*[F.col(s).alias(c) for c, s in zip(names, safe)],
                         *[F.col(o).alias(n) for o, n in zip(outs, outputs)])


def pandas_predictor(model: LinearModel) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The same model as a pandas function, for Python-side scoring paths and checks.

    The returned function closes over plain values only (names, levels, fills
    and NumPy weights), so Python workers need nothing but pandas and NumPy.
    """
    import numpy as np

    specs = [(f.name, f.is_text, {v: i + 1 for i, v in enumerate(f.levels or ())}, f.fill) for f in model.features]
    weights = np.array([f.weights for f in model.features], dtype="float64").reshape(len(model.features),
                                                                                     model.margins)
    intercepts = np.array(model.intercepts, dtype="float64")
    kind = model.kind
    outputs = list(model.outputs)

    def predict(frame: pd.DataFrame) -> pd.DataFrame:
        xs = []
        for name, is_text, positions, fill in specs:
            raw = frame[name] if name in frame.columns else pd.Series([None] * len(frame))
            if is_text:
                xs.append(raw.map(lambda v: positions.get(v, 0) if isinstance(v, str) else 0)
                          .astype("float64").to_numpy())
            else:
                values = pd.to_numeric(raw, errors="coerce").astype("float64")
                if fill is not None:
                    values = values.fillna(float(fill))
                xs.append(values.to_numpy())
        x = np.vstack(xs).T if xs else np.zeros((len(frame), 0))
        z = x @ weights + intercepts
        if kind == "linear":
            out = z[:, :1]
        elif kind == "logistic":
            p1 = 1.0 / (1.0 + np.exp(-z[:, 0]))
            out = np.column_stack([1.0 - p1, p1])
        else:
            e = np.exp(z - z.max(axis=1, keepdims=True))
            out = e / e.sum(axis=1, keepdims=True)
        return pd.DataFrame(out, columns=outputs)

    return predict


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_expressions(model: LinearModel) -> tuple[list[str], list[str]]:
    """Parameter declarations and one SQL expression per output, for SQL functions."""
    params = [f"p{i} {'STRING' if f.is_text else 'DOUBLE'}" for i, f in enumerate(model.features)]
    xs = []
    for i, f in enumerate(model.features):
        if f.is_text:
            levels = ", ".join(_sql_text(v) for v in (f.levels or ()))
            xs.append(f"CAST(coalesce(array_position(array({levels}), p{i}), 0) AS DOUBLE)" if levels else "0.0D")
        else:
            xs.append(f"coalesce(CAST(p{i} AS DOUBLE), {float(f.fill)!r}D)" if f.fill is not None
                      else f"CAST(p{i} AS DOUBLE)")
    zs = [" + ".join([f"{float(model.intercepts[k])!r}D"] +
                     [f"({float(f.weights[k])!r}D * {x})" for f, x in zip(model.features, xs)])
          for k in range(model.margins)]
    if model.kind == "linear":
        outs = [zs[0]]
    elif model.kind == "logistic":
        p1 = f"(1.0D / (1.0D + exp(-({zs[0]}))))"
        outs = [f"(1.0D - {p1})", p1]
    else:
        top = "greatest(" + ", ".join(f"({z})" for z in zs) + ")"
        exps = [f"exp(({z}) - {top})" for z in zs]
        outs = [f"({e}) / ({' + '.join(exps)})" for e in exps]
    return params, outs


def register_sql_functions(spark, model: LinearModel, prefix: str) -> list[str]:
    """Temporary SQL functions ``<prefix>_<output>`` taking the features in model order.

    The bodies are plain SQL expressions, so calls from SQL queries are
    compiled like any other expression.
    """
    params, outs = sql_expressions(model)
    names = []
    for out, body in zip(sql_names(model.outputs), outs):
        name = f"{prefix}_{out}".replace("?", "")
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({', '.join(params)}) RETURNS DOUBLE RETURN {body}")
        names.append(name)
    return names
