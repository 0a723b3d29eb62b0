"""Invariants of the jobs that have no single reference SQL, on the sf0.01 tables."""

import math

from pyspark.sql import functions as F

from scorelane.functions.names import qcol
from scorelane.operators.conformance import seeded_split
from scorelane.operators.scoring import update_scores
from scorelane.plans import credit, hydraulic, loans, readings, requests, training
from scorelane.sources.tables import Tables


def test_cooler_scores_lines_and_classes_agree(spark, sf):
    rel = readings.relabel_outputs(spark, sf)
    total = F.col("cool_3") + F.col("cool_20") + F.col("cool_100")
    assert rel.where(F.abs(total - 1) > 1e-12).count() == 0
    n = spark.read.parquet(f"{sf}/sensor_readings.parquet").select("reading_id").distinct().count()
    assert rel.count() == n
    lines = readings.format_score_line(spark, sf).join(rel, "reading_id").collect()
    for r in lines:
        parts = [float(v) for v in r["line"].split(",")]
        assert all(abs(a - b) <= 5e-7 for a, b in zip(parts, (r["cool_3"], r["cool_20"], r["cool_100"])))
        assert " " not in r["line"] and "E" not in r["line"]
    keyed = readings.key_score_line(spark, sf)
    assert keyed.select(F.substring_index("line", ":", 1).alias("h")).distinct().count() == 1
    best = readings.predicted_class_argmax(spark, sf).join(rel, "reading_id")
    top = F.greatest("cool_3", "cool_20", "cool_100")
    assert best.where(F.abs(F.col("probability") - top) > 0).count() == 0
    assert best.where((F.col("predicted_class") == 3) & (F.col("cool_3") != top)).count() == 0


def test_contributions_add_up_to_log_odds(spark, sf):
    contrib = loans.linear_contributions(spark, sf)
    scores = loans.loan_update_scores(spark, sf)
    total = sum((qcol(c) for c in contrib.columns if c.startswith("contrib_")), F.lit(0.0))
    j = contrib.select("id", total.alias("s")).join(scores, "id").collect()
    assert len(j) == scores.count() > 0
    for r in j:
        assert abs(r["s"] - math.log(r["bad_loan_1"] / r["bad_loan_0"])) < 1e-6


def test_reasons_importance_and_dependence(spark, sf):
    reasons = loans.top_reasons(spark, sf)
    assert reasons.groupBy("id").count().where(F.col("count") != 3).count() == 0
    imp = loans.feature_importance(spark, sf).collect()
    assert sorted(r["rank"] for r in imp) == list(range(1, 17))
    assert abs(sum(r["share"] for r in imp) - 1) < 1e-9
    pd_rows = loans.rate_partial_dependence(spark, sf).orderBy("int_rate").collect()
    assert [r["int_rate"] for r in pd_rows] == [5.0 + 2.5 * i for i in range(11)]
    assert all(r["min_p1"] <= r["mean_p1"] <= r["max_p1"] for r in pd_rows)


def test_merge_is_idempotent_and_complete(spark, sf):
    merged = loans.loan_merge_scores(spark, sf)
    ids = spark.read.parquet(f"{sf}/loan_applications.parquet").where("id IS NOT NULL").select("id").distinct()
    assert merged.count() == ids.count() == merged.select("id").distinct().count()
    assert sorted(merged.collect()) == sorted(loans.loan_merge_scores(spark, sf).collect())


def test_keyed_lines_round_trip_arity(spark, sf):
    checked = loans.reject_wrong_arity(spark, sf)
    lines = loans.format_keyed_line(spark, sf)
    assert checked.count() == lines.count()
    bad = checked.where(~F.col("accepted")).count()
    commas = lines.where(F.size(F.split("line", ",", -1)) != 17).count()
    assert bad == commas


def test_split_depends_on_content_only(spark, sf):
    a = credit.split_dataset_seeded(spark, sf)
    b = credit.split_dataset_seeded(spark, sf).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rows = spark.read.parquet(f"{sf}/credit_records.parquet")
    full = seeded_split(rows, 1, {"estimation": 0.8, "validation": 0.01, "holdout": 0.19})
    assert full.groupBy(*rows.columns).agg(F.countDistinct("split").alias("k")).where("k > 1").count() == 0
    other = seeded_split(rows, 2, {"estimation": 0.8, "validation": 0.01, "holdout": 0.19})
    assert full.exceptAll(other).count() > 0


def test_requests_answered_once_each(spark, sf):
    answered = requests.score_json_requests(spark, sf)
    n = spark.read.parquet(f"{sf}/score_requests.parquet").count()
    assert answered.count() == n
    ok = answered.where(F.col("status") == "ok")
    total = qcol("Churn?.False.") + qcol("Churn?.True.")
    assert ok.where(F.abs(total - 1) > 1e-12).count() == 0
    assert answered.where(F.col("response").isNull()).count() == 0


def test_write_back_changes_only_accepted_scores(spark, sf, tmp_path):
    target = str(tmp_path / "loans_scored")
    counts = loans.write_back_scores(spark, sf, target).first()
    before = spark.read.parquet(f"{sf}/loan_applications.parquet")
    after = spark.read.parquet(target)
    assert after.count() == before.count() == counts["selected"]
    scores = loans.loan_update_scores(spark, sf)
    assert after.join(scores.select("id"), "id", "left_semi").count() == counts["scored"]
    unchanged_cols = [c for c in before.columns if c not in ("bad_loan_0", "bad_loan_1")]
    assert before.select(*unchanged_cols).exceptAll(after.select(*unchanged_cols)).count() == 0
    kept = after.join(scores.select("id"), "id", "left_anti")
    orig = before.join(scores.select("id"), "id", "left_anti")
    assert kept.exceptAll(orig).count() == 0 and orig.exceptAll(kept).count() == 0
    j = after.join(scores.withColumnRenamed("bad_loan_1", "new1").select("id", "new1"), "id")
    assert j.where(F.col("bad_loan_1") != F.col("new1")).count() == 0


def test_update_adds_a_missing_column_and_counts_rows(spark, sf, tmp_path):
    loans_df = spark.read.parquet(f"{sf}/loan_applications.parquet")
    target = str(tmp_path / "loans")
    counts = update_scores(loans_df, Tables(spark, sf).model("loan_default"), "id", {"risk": 1}, target)
    stats = loans.scoring_run_stats(spark, sf).first()
    assert counts == {"selected": stats["selected"], "scored": stats["scored"], "rejected": stats["rejected_rows"]}
    after = spark.read.parquet(target)
    assert after.columns == [*loans_df.columns, "risk"]
    assert after.where("risk IS NOT NULL").count() == counts["scored"]
    assert after.drop("risk").exceptAll(loans_df).isEmpty() and after.count() == counts["selected"]


def test_inserts_append_and_return_the_rows_of_their_run(spark, sf, tmp_path):
    target = str(tmp_path / "predictions")
    first = loans.loan_insert_scores(spark, sf, target)
    n = first.count()
    second = loans.loan_insert_scores(spark, sf, target)
    assert n == second.count() == spark.read.parquet(f"{sf}/loan_applications.parquet").where("id IS NOT NULL").count()
    assert spark.read.parquet(target).count() == 2 * n


def test_merged_scores_and_rejected_lines_are_written(spark, sf, tmp_path):
    merged, rejected = str(tmp_path / "merged"), str(tmp_path / "rejected")
    for job, path in ((loans.loan_merge_scores, merged), (hydraulic.reject_unconvertible_values, rejected)):
        returned = job(spark, sf, **{"target" if path == merged else "quarantine": path})
        assert returned.count() > 0
        assert returned.exceptAll(spark.read.parquet(path)).isEmpty()


def test_interpretation_gives_reasons_for_each_loan(spark, sf):
    report = training.model_interpretation_report(spark, sf)
    each = report.where("section = 'loan_reason'").groupBy("id").agg(F.count("*").alias("n"), F.max("rank").alias("last"))
    assert each.count() == loans.scoring_run_stats(spark, sf).first()["scored"]
    assert each.where("n != 3 OR last != 3").isEmpty()
