"""Exports, appended scores, interactions and drift, compared with plain Python."""

import json
import math
import re

import numpy as np
from pyspark.sql import functions as F

from scorelane.operators.drift import largest_gaps
from scorelane.plans import credit, loans, requests
from scorelane.sources.tables import Tables

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def number(value):
    value = "" if value is None else str(value).strip(" ")
    return float(value) if NUMBER.fullmatch(value) else None


def test_export_has_a_header_and_every_loan(spark, sf, tmp_path):
    for _ in range(2):
        found = loans.loan_scores_csv_export(spark, sf, str(tmp_path / "export"))
        assert found.count() == spark.read.parquet(f"{sf}/loan_applications.parquet").count()
    assert found.select("header").distinct().collect() == [("id,bad_loan.0,bad_loan.1",)]
    assert found.where(F.abs(F.col("output_0") + F.col("output_1") - 1) > 1e-12).isEmpty()
    both = found.join(loans.loan_update_scores(spark, sf), "id")
    assert both.count() > 0 and both.where("output_1 != bad_loan_1").isEmpty()


def test_credit_records_keep_their_text_and_get_scores(spark, sf):
    source = spark.read.parquet(f"{sf}/credit_records.parquet")
    model, found = Tables(spark, sf).model("credit_default"), credit.credit_scores_appended(spark, sf)
    outputs = found.columns[len(source.columns):]
    assert outputs == ["default_payment_next_month_0", "default_payment_next_month_1"]
    rows = found.collect()
    assert sorted(map(str, source.collect())) == sorted(str(r) for r in found.drop(*outputs).collect())
    for r in rows:
        z = model.intercepts[0]
        for f in model.features:
            x = number(r[f.name])
            z += f.weights[0] * (f.fill if x is None else x)
        assert abs(r[outputs[1]] - 1 / (1 + math.exp(-z))) < 1e-6


def test_interactions_correlate_as_in_numpy(spark, sf, tmp_path):
    found = {(r[0], r[1], r[2]): r for r in requests.interaction_feature_search(spark, sf, str(tmp_path / "i")).collect()}
    assert len(found) == 40
    pairs = []
    for r in spark.read.parquet(f"{sf}/score_requests.parquet").select("body", "outcome").collect():
        try:
            row = json.loads(r["body"])["params"]["row"]
            a, b = number(row.get("Day Charge")), number(row.get("CustServ Calls"))
        except (ValueError, KeyError, TypeError, AttributeError):
            continue
        if r["outcome"] in ("True.", "False.") and a is not None and b:
            pairs.append((a / b, r["outcome"] == "True."))
    got = found["Day Charge", "CustServ Calls", "divide"]
    assert got["n"] == len(pairs)
    assert abs(got["correlation"] - np.corrcoef(np.array(pairs, float).T)[0, 1]) < 1e-9


def test_gaps_equal_the_definition(spark):
    random = np.random.default_rng(3)
    rows = [(n, p, float(v)) for n in "ab" for p in (None, 1, 2) for v in random.integers(0, 40 + 20 * (p or 0), 300)]
    rows.append(("c", 1, 0.0))
    found = {(r["name"], r["period"]): r["ks"] for r in largest_gaps(
        spark.createDataFrame(rows, "name string, period int, value double")).collect()}
    assert found.pop(("c", 1)) is None and len(found) == 4
    for (name, period), ks in found.items():
        there, here = (np.array([v for n, p, v in rows if n == name and p == q]) for q in (None, period))
        assert abs(ks - max(abs((there <= x).mean() - (here <= x).mean()) for x in {*there, *here})) < 1e-12
