"""Models held as rows of coefficients, compiled into Spark Column expressions.

A model row carries an id, a name, a version, a status, a kind (``logistic``,
``softmax`` or ``linear``), a target, its features (name, type, fill value,
mean, text levels and one weight per margin), its output names and its
intercepts. List position is feature and output position.

* A numeric feature value is the column cast to the feature's type, or the
  stored fill when missing.
* A text (``Str``) feature value is the 1-based position of the text among the
  feature's levels (exact match), 0 when missing or unlisted.
* Each margin is ``intercept + sum(weight * value)``. ``logistic`` has one
  margin; output 1 is ``1 / (1 + exp(-z))`` and output 0 its complement.
  ``softmax`` has one margin per output and normalises them. ``linear`` has one
  output, the margin itself.

Compiling to expressions keeps scoring inside whole-stage code generation: no
Python worker, no shuffle, and a model is shipped as literals in the plan. A
model is small and its size is checked (``MAX_TERMS``) before it is compiled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelane.functions.names import qcol

# Upper bound on features x margins plus text levels compiled into one plan.
MAX_TERMS = 20_000

NUMERIC_TYPES = {"Float32": "float", "Float64": "double", "Int32": "int", "Int64": "bigint",
                 "Bool": "boolean"}


@dataclass(frozen=True)
class Feature:
    name: str
    dtype: str
    fill: float | None
    mean: float | None
    levels: tuple[str, ...] | None
    weights: tuple[float, ...]

    @property
    def is_text(self) -> bool:
        return self.dtype == "Str"

    @property
    def spark_type(self) -> str:
        return "string" if self.is_text else NUMERIC_TYPES.get(self.dtype, "double")

    def typed(self, col: Column) -> Column:
        """The raw input in the feature's type: text, float for Float32, else double.

        Integer features are read as doubles so that text such as '2.0' keeps
        its value; anything that does not convert is NULL.
        """
        if self.is_text:
            return col.cast("string")
        return col.try_cast("float") if self.dtype == "Float32" else col.try_cast("double")

    def value(self, col: Column) -> Column:
        """Numeric value the model uses for this feature, as a double."""
        if self.is_text:
            if not self.levels:
                return F.lit(0.0)
            position = F.array_position(F.array(*[F.lit(v) for v in self.levels]), col.cast("string"))
            return F.coalesce(position, F.lit(0)).cast("double")
        value = self.typed(col).cast("double")
        return value if self.fill is None else F.coalesce(value, F.lit(float(self.fill)))


@dataclass(frozen=True)
class LinearModel:
    model_id: str
    name: str
    version: int
    status: str
    created_at_us: int | None
    kind: str
    target: str
    features: tuple[Feature, ...]
    outputs: tuple[str, ...]
    intercepts: tuple[float, ...]

    @property
    def feature_names(self) -> list[str]:
        return [f.name for f in self.features]

    @property
    def margins(self) -> int:
        return len(self.intercepts)

    def check(self) -> "LinearModel":
        if self.kind not in ("logistic", "softmax", "linear"):
            raise ValueError(f"model {self.name}: unknown kind {self.kind!r}")
        expected = {"logistic": (1, 2), "linear": (1, 1)}.get(self.kind, (len(self.outputs),) * 2)
        if (self.margins, len(self.outputs)) != expected:
            raise ValueError(f"model {self.name}: {self.margins} intercepts for {len(self.outputs)} outputs")
        terms = sum(len(f.weights) + len(f.levels or ()) for f in self.features)
        if terms > MAX_TERMS:
            raise ValueError(f"model {self.name} has {terms} terms; too large to compile")
        for f in self.features:
            if len(f.weights) != self.margins:
                raise ValueError(f"model {self.name}: feature {f.name} has {len(f.weights)} weights")
        return self

    # -- expressions -------------------------------------------------------
    def values(self, df: DataFrame, overrides: dict[str, Column] | None = None) -> list[Column]:
        """Feature values bound by name from ``df``; an absent column counts as missing."""
        overrides = overrides or {}
        cols = set(df.columns)
        out = []
        for f in self.features:
            if f.name in overrides:
                raw = overrides[f.name]
            elif f.name in cols:
                raw = qcol(f.name)
            else:
                raw = F.lit(None)
            out.append(f.value(raw))
        return out

    def margin_exprs(self, xs: list[Column]) -> list[Column]:
        return [reduce(add, [F.lit(float(f.weights[k])) * x for f, x in zip(self.features, xs)],
                       F.lit(float(self.intercepts[k])))
                for k in range(self.margins)]

    def output_exprs(self, zs: list[Column]) -> list[Column]:
        """Outputs in the model's output order, from margin columns."""
        if self.kind == "linear":
            return [zs[0]]
        if self.kind == "logistic":
            p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-zs[0]))
            return [F.lit(1.0) - p1, p1]
        top = F.greatest(*zs) if len(zs) > 1 else zs[0]
        exps = [F.exp(z - top) for z in zs]
        total = reduce(add, exps)
        return [e / total for e in exps]

    def contribution_exprs(self, xs: list[Column], margin: int = 0) -> tuple[list[Column], Column]:
        """Per-feature ``weight * (x - mean)`` and the bias ``intercept + sum(weight * mean)``."""
        contribs = [F.lit(float(f.weights[margin])) * (x - F.lit(float(f.mean or 0.0)))
                    for f, x in zip(self.features, xs)]
        bias = float(self.intercepts[margin]) + sum(float(f.weights[margin]) * float(f.mean or 0.0)
                                                    for f in self.features)
        return contribs, F.lit(bias)

    # -- DataFrame operators -------------------------------------------------
    def score(self, df: DataFrame, names: list[str] | None = None,
              overrides: dict[str, Column] | None = None) -> DataFrame:
        """Every input column followed by one column per output (or per ``names``).

        Feature values and margins are projected once as hidden columns so the
        outputs reuse them instead of repeating the arithmetic.
        """
        names = list(names or self.outputs)
        if len(names) != len(self.outputs):
            raise ValueError(f"{len(names)} names for {len(self.outputs)} outputs")
        base = list(df.columns)
        xs = self.values(df, overrides)
        x_names = [f"__x{i}" for i in range(len(xs))]
        step1 = df.select("*", *[x.alias(n) for x, n in zip(xs, x_names)])
        z_names = [f"__z{k}" for k in range(self.margins)]
        zs = self.margin_exprs([F.col(n) for n in x_names])
        step2 = step1.select(*[qcol(c) for c in base], *[z.alias(n) for z, n in zip(zs, z_names)])
        outs = self.output_exprs([F.col(n) for n in z_names])
        return step2.select(*[qcol(c) for c in base], *[o.alias(n) for o, n in zip(outs, names)])

    def identity(self) -> list[Column]:
        """Model id and creation time as literal columns."""
        return [F.lit(self.model_id).alias("model_id"),
                F.timestamp_micros(F.lit(self.created_at_us).cast("bigint")).alias("model_created_at")]


def _feature(row) -> Feature:
    return Feature(name=row["name"], dtype=row["dtype"], fill=row["fill"], mean=row["mean"],
                   levels=tuple(row["levels"]) if row["levels"] is not None else None,
                   weights=tuple(float(w) for w in row["weights"] or ()))


def _model(row) -> LinearModel:
    return LinearModel(model_id=row["model_id"], name=row["name"], version=int(row["version"]),
                       status=row["status"], created_at_us=row["__created_us"], kind=row["kind"],
                       target=row["target"], features=tuple(_feature(f) for f in row["features"]),
                       outputs=tuple(row["outputs"]), intercepts=tuple(float(v) for v in row["intercepts"])
                       ).check()


def _with_micros(specs: DataFrame) -> DataFrame:
    # creation time travels as epoch microseconds, free of driver time zones
    return specs.withColumn("__created_us", F.unix_micros("created_at"))


def load_model(specs: DataFrame, name: str, status: str | None = "active",
               version: int | None = None) -> LinearModel:
    """The one model row with this name (and status or version), compiled-ready.

    Only the matching row reaches the driver; more than one match is an error.
    """
    cond = F.col("name") == name
    if status is not None:
        cond = cond & (F.col("status") == status)
    if version is not None:
        cond = cond & (F.col("version") == version)
    rows = _with_micros(specs).where(cond).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one model {name!r} (status={status}, version={version}), found {len(rows)}")
    return _model(rows[0])
