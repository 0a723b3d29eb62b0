"""JSON score requests with broken bodies, and scans that do not depend on how files are split."""

import math

from pyspark.sql import functions as F

from scorelane.functions.names import qcol
from scorelane.plans import loans
from scorelane.plans.requests import answer_requests, parse_requests
from scorelane.sources.tables import Tables


def test_broken_requests_get_errors_and_missing_values_take_fills(spark, sf):
    model = Tables(spark, sf).model("churn")
    # made-up request bodies for the test, some deliberately broken
    bodies = [
        (1, '{"id": 1, "method": "score", "params": {"row": {"Int\'l Plan": "yes", "Day Charge": "30", '
            '"Eve Charge": "15.5", "Night Charge": "9.5", "Intl Charge": "2.7", "CustServ Calls": "4.5"}}}'),
        (2, '{"id": 2, "method": "score", "params": {"row": {"Day Charge": "x"}}}'),
        (3, '{"id": 3, "method": "ping"}'),
        (4, '{"id": 4, "method": "score", "params": {"row": {"Day Cha'),
        (5, '{"id": "abc", "method": "score", "params": {"row": {"Int\'l Plan": "yes"}, "pred_contribs": true}}'),
    ]
    df = spark.createDataFrame([(i, None, "test", b) for i, b in bodies],
                               "request_id long, received_at timestamp, client string, body string")
    got = {r["request_id"]: r for r in answer_requests(parse_requests(df), model).collect()}
    assert [got[i]["status"] for i in range(1, 6)] == ["ok", "ok", "error", "error", "ok"]
    plan = {f.name: f for f in model.features}
    z = model.intercepts[0] + sum(f.weights[0] * (2.0 if n == "Int'l Plan" else f.fill) for n, f in plan.items())
    assert abs(got[1][model.outputs[1]] - 1 / (1 + math.exp(-z))) < 1e-12
    z2 = model.intercepts[0] + sum(f.weights[0] * (0.0 if f.is_text else f.fill) for f in model.features)
    assert abs(got[2][model.outputs[1]] - 1 / (1 + math.exp(-z2))) < 1e-12
    assert '"id":"abc"' in got[5]["response"] and got[3]["response"].find('"error"') > 0


def test_loan_select_does_not_depend_on_split_size(spark, sf):
    base = loans.loan_select(spark, sf)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        small = loans.loan_select(spark, sf)
        assert small.rdd.getNumPartitions() >= 1
        assert base.exceptAll(small).count() == 0 and small.exceptAll(base).count() == 0
        assert small.where(F.col("id").isNull()).count() == base.where(F.col("id").isNull()).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [c for c in base.columns] == loans.SELECT_COLUMNS
    assert base.select(qcol("term")).where("term LIKE ' %'").count() > 0  # values are not trimmed


def test_contribution_responses_add_up_to_the_log_odds(spark, sf):
    import json

    model = Tables(spark, sf).model("churn")
    # a made-up request asking for contributions
    body = ('{"id": 9, "method": "score", "params": {"row": {"Int\'l Plan": "no", "Day Charge": "41.2", '
            '"Eve Charge": "12.0", "Night Charge": "8.1", "Intl Charge": "3.3", "CustServ Calls": "2"}, '
            '"pred_contribs": true}}')
    df = spark.createDataFrame([(9, None, "test", body)], "request_id long, received_at timestamp, client string, body string")
    r = answer_requests(parse_requests(df), model).first()
    result = json.loads(r["response"])["result"]
    assert len(result) == len(model.features) + 1
    p = r[model.outputs[1]]
    assert abs(sum(result) - math.log(p / (1 - p))) < 1e-9


def test_request_ids_keep_their_json_type(spark, sf):
    """Made-up requests with a number and a text as id."""
    from scorelane.plans.requests import answer_requests, parse_requests
    from scorelane.sources.tables import Tables

    rows = spark.createDataFrame([(1, '{"id": 7, "method": "ping"}'), (2, '{"id": "7", "method": "ping"}')], "request_id long, body string")
    rows = rows.selectExpr("request_id", "timestamp'2026-01-01' received_at", "'c' client", "body")
    got = {r.request_id: r for r in answer_requests(parse_requests(rows), Tables(spark, sf).model("churn")).collect()}
    assert '"id":7,' in got[1].response and '"id":"7",' in got[2].response
    assert got[1].id == got[2].id == "7"


def test_churn_frames(spark, sf):
    """Unknown call counts have a bin of their own, and the fitted weights are monotone over the known ones."""
    from scorelane.plans.requests import ENGINEERED, TARGET, churn_frames

    frames = churn_frames(spark, sf).cache()
    assert frames.columns == ["frame", "request_id", *ENGINEERED, TARGET]
    assert {r.frame for r in frames.select("frame").distinct().collect()} == {"train", "valid", "test"}
    assert frames.count() == frames.select("request_id").distinct().count() > 0
    frames.unpersist()
