"""JSON score requests: parse, bind by name, score, answer; and churn feature frames.

A request body looks like ``{"id": 7, "method": "score", "params": {"row":
{...}, "pred_contribs": false}}`` where the row maps feature names to text.
Bodies are parsed with ``from_json`` in the JVM: truncated or malformed JSON
gives NULL fields, never a failed job.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelane.functions.names import qcol
from scorelane.functions.text import to_double
from scorelane.models import LinearModel
from scorelane.operators import encoders
from scorelane.operators.conformance import seeded_split
from scorelane.session import scratch_path
from scorelane.sources.tables import Tables

MODEL = "churn"
REQUEST_SCHEMA = "id variant, method string, params struct<row: map<string,string>, pred_contribs: boolean>"


def parse_requests(requests: DataFrame) -> DataFrame:
    """request_id, received_at, client, id, method, row (map), pred_contribs, valid."""
    r = F.from_json("body", REQUEST_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = requests.select("request_id", "received_at", "client", r.alias("r"), *(
        [F.col("outcome")] if "outcome" in requests.columns else []))
    return parsed.select("request_id", "received_at", "client", F.col("r.id").alias("id_value"), F.col("r.id").cast("string").alias("id"),
                         F.col("r.method").alias("method"), F.col("r.params.row").alias("row"),
                         F.coalesce(F.col("r.params.pred_contribs"), F.lit(False)).alias("pred_contribs"),
                         ((F.col("r.method") == "score") & F.col("r.params.row").isNotNull()).alias("valid"),
                         *([F.col("outcome")] if "outcome" in requests.columns else []))


def _row_inputs(model: LinearModel) -> dict[str, Column]:
    return {f.name: F.element_at(F.col("row"), F.lit(f.name)) for f in model.features}


def answer_requests(parsed: DataFrame, model: LinearModel) -> DataFrame:
    """Scores and a JSON-RPC style response per request.

    Valid requests get the outputs (and contributions when asked); others get
    an error response. The request id is echoed.
    """
    names = [f"__o{i}" for i in range(len(model.outputs))]
    scored = model.score(parsed, names=names, overrides=_row_inputs(model))
    xs = model.values(scored, overrides=_row_inputs(model))
    contribs, bias = model.contribution_exprs(xs, margin=model.margins - 1)
    outs = [F.when(F.col("valid"), F.col(n)) for n in names]
    result = F.when(F.col("pred_contribs"), F.array(*contribs, bias)).otherwise(F.array(*[F.col(n) for n in names]))
    ok = F.to_json(F.struct(F.lit("2.0").alias("jsonrpc"), F.col("id_value").alias("id"), result.alias("result")))
    err = F.to_json(F.struct(F.lit("2.0").alias("jsonrpc"), F.col("id_value").alias("id"),
                             F.struct(F.lit(-32600).alias("code"), F.lit("invalid request").alias("message"))
                             .alias("error")))
    return scored.select("request_id", "id", "method", F.when(F.col("valid"), "ok").otherwise("error").alias("status"),
                         *[o.alias(n) for o, n in zip(outs, model.outputs)],
                         F.when(F.col("valid"), ok).otherwise(err).alias("response"))


def score_json_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every request answered: scores of the active churn model, or an error."""
    t = Tables(spark, base)
    return answer_requests(parse_requests(t.score_requests), t.model(MODEL))


# Engineered churn features: output name -> raw inputs it is built from.
ENGINEERED = {
    "charge of Intl Charge": ["Intl Charge"],
    "charge of Night Charge": ["Night Charge"],
    "target mean of Int'l Plan": ["Int'l Plan"],
    "sum of Day Charge and Eve Charge": ["Day Charge", "Eve Charge"],
    "weight of evidence of CustServ Calls": ["CustServ Calls"],
}
# Service calls from this number on share a bin; a missing number has its own.
MOST_CALLS = 9
NO_CALLS = -1
TARGET = "Churn?"


def churn_frames(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """Train, valid and test frames of engineered churn features plus the target.

    Rows: score requests with a known outcome, retries removed (one row per
    body). Frames: a seeded hash of the body (60 / 20 / 20). The encoders are
    fitted on the train frame: train rows take out-of-fold encodings (fold = a
    hash of the body), valid and test rows the full fit; the weight of
    evidence of the binned service calls is made monotonic for them.
    """
    t = Tables(spark, base)
    reqs = t.score_requests.where(F.col("outcome").isNotNull())
    once = reqs.groupBy("body").agg(F.min(F.struct("request_id", "outcome")).alias("m")).select(
        "body", F.col("m.request_id").alias("request_id"), F.col("m.outcome").alias("outcome"))
    parsed = parse_requests(once.select("request_id", F.lit(None).cast("timestamp").alias("received_at"),
                                        F.lit(None).cast("string").alias("client"), "body", "outcome")) \
        .where(F.col("valid")).join(once.select("request_id", "body"), "request_id")
    row = F.col("row")

    def num(key: str) -> Column:
        return F.element_at(row, F.lit(key)).try_cast("double")

    base_rows = parsed.select(
        "request_id", "body", F.lower(F.trim(F.element_at(row, F.lit("Int'l Plan")))).alias("plan"),
        num("Intl Charge").alias("intl"), num("Night Charge").alias("night"),
        (num("Day Charge") + num("Eve Charge")).alias("day_eve"),
        F.when(num("CustServ Calls").isNull(), NO_CALLS)
        .otherwise(F.greatest(F.lit(0), F.least(F.floor(num("CustServ Calls")), F.lit(MOST_CALLS)))).cast("int").alias("calls_bin"),
        (F.col("outcome") == "True.").cast("int").alias("y"), F.col("outcome").alias(TARGET))
    framed = seeded_split(base_rows, seed, {"train": 0.6, "valid": 0.2, "test": 0.2}, ["body"]) \
        .withColumnRenamed("split", "frame")
    is_train = F.col("frame") == "train"
    fold = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("body")), F.lit(5)).cast("int")
    keep = ["request_id", "frame", "plan", "intl", "night", "day_eve", "calls_bin", TARGET]
    te = encoders.target_encode(framed, "plan", "y", is_train, fold, keep).drop("fold")
    woe = encoders.weight_of_evidence(framed, "calls_bin", "y", is_train, fold, ["request_id", "calls_bin"]) \
        .drop("fold")
    full = (framed.where(is_train).groupBy("calls_bin").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("y") == 0, 1)).alias("neg"),
        F.count(F.when(F.col("y") == 1, 1)).alias("pos"))
        .select("calls_bin", "rows", F.ln((F.col("neg") + 0.5) / (F.col("pos") + 0.5)).alias("raw")))
    fitted = {r.calls_bin: r.monotonic for r in encoders.monotonic_fit(
        full.where(F.col("calls_bin") != NO_CALLS), "calls_bin", "raw", "rows").select("calls_bin", "monotonic").collect()}
    # Bins are few by construction; one that the train frame lacks takes the nearest fitted one.
    nearest = [fitted[min(fitted, key=lambda f: (abs(f - b), f))] for b in range(MOST_CALLS + 1)] if fitted else [None]
    mono = F.get(F.array(*[F.lit(v).cast("double") for v in nearest]), F.greatest("calls_bin", F.lit(0)))
    j = te.join(woe, ["request_id", "calls_bin"])
    woe_col = F.when((F.col("frame") == "train") | (F.col("calls_bin") == NO_CALLS), F.col("woe")).otherwise(mono)
    names = list(ENGINEERED)
    return j.select("frame", "request_id", F.col("intl").alias(names[0]), F.col("night").alias(names[1]),
                    F.col("te").alias(names[2]), F.col("day_eve").alias(names[3]), woe_col.alias(names[4]),
                    qcol(TARGET))


CHARGES = ("Day Charge", "Eve Charge", "Night Charge", "Intl Charge", "CustServ Calls")


def interaction_feature_search(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Correlation with churn of sums, differences, products and ratios of the churn model's numbers.

    The features of every request are written to ``target``, by default a new folder below the
    shared one. One row for each pair and operation: requests with a known outcome and a result,
    and the Pearson correlation, null if either side does not vary.
    """
    path, pairs = target or scratch_path(spark, "interactions"), list(combinations(CHARGES, 2))
    row = F.from_json("body", REQUEST_SCHEMA)["params"]["row"]
    numbers = Tables(spark, base).score_requests.select("request_id", "outcome", row.alias("row")).select(
        "request_id", "outcome", *[to_double(F.trim(F.element_at("row", F.lit(c)))).alias(c) for c in CHARGES])
    encoders.interaction_features(numbers, pairs, keep=["request_id", "outcome"]).write.mode("overwrite").parquet(path)
    churn = F.when(F.col("outcome") == "True.", 1.0).when(F.col("outcome") == "False.", 0.0)
    found = []
    for a, b in pairs:
        for kind in encoders.INTERACTIONS:
            x = F.when(churn.isNotNull(), qcol(f"Interaction{kind.capitalize()}:{a}:{b}"))
            y = F.when(x.isNotNull(), churn)
            varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
            found.append(F.struct(
                F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.lit(kind).alias("operation"), F.count(x).alias("n"),
                F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))).alias("correlation")))
    return spark.read.parquet(path).agg(F.array(*found).alias("found")).select(F.inline("found"))
