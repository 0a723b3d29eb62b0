import datetime as dt
import random

from pyspark.sql import functions as F

from scorelane.operators import metrics, scorers, series, training
from scorelane.plans import readings
from scorelane.plans import training as jobs


def plain_episodes(rows):
    found = []
    for rig in sorted({r[0] for r in rows}):
        mine, run = sorted((r[1:] for r in rows if r[0] == rig), key=lambda r: r[:2]), []
        for i, (at, key, flag, p) in enumerate(mine):
            if flag:
                run.append((at, key, p))
            if run and (not flag or i == len(mine) - 1):
                found.append((rig, run[0][1], run[0][0], run[-1][0], len(run), max(x[2] for x in run), bool(flag)))
                run = []
    return sorted(found)


def test_episodes_equal_a_walk_through_each_series(spark):
    rng = random.Random(8)
    start = dt.datetime(2026, 1, 1)
    rows = [(rng.choice(["a", "b", "b", "b"]), start + dt.timedelta(hours=rng.choice([0, 1, 5]) * i), i, rng.random() < 0.7, rng.random())
            for i in range(600)] + [("c", start, 1000, True, 0.5), ("d", start, 1001, None, 0.5)]
    df = spark.createDataFrame(rows, "rig string, at timestamp, key long, near boolean, p double")
    for bucket in (None, F.dayofyear("at"), F.floor(F.unix_timestamp("at") / 3600)):
        got = series.episodes(df, "rig", "at", "key", "near", "p", bucket)
        assert sorted(tuple(r) for r in got.collect()) == plain_episodes(rows)


def test_failure_episodes_hold_every_reading_of_class_3(spark, sf):
    got = readings.cooler_failure_episodes(spark, sf)
    near = readings.predicted_class_argmax(spark, sf).where("predicted_class = 3").count()
    assert got.agg(F.sum("readings")).first()[0] == near and got.count() == got.select("first_reading_id").distinct().count()


def test_time_column_is_chosen_from_the_table(spark):
    day = "timestamp'2025-01-01' + make_dt_interval(cast(id as int))"
    table = spark.range(50)
    assert training.time_column(table) is None
    assert training.time_column(table.selectExpr("id", "timestamp'2025-01-01' AS fixed")) is None
    assert training.time_column(table.selectExpr("id", f"to_date({day}) AS `the day`")) == "the day"
    two = table.selectExpr("id", f"{day} + interval 1 hour AS stored", f"{day} AS happened", f"if(id = 3, null, timestamp'1990-01-01') AS early")
    assert training.time_column(two) == "happened"
    assert training.time_column(table.limit(0).selectExpr(f"{day} AS happened")) is None


def test_every_scorer_chooses_a_candidate(spark, sf):
    board = jobs.experiment_scorer_leaderboard(spark, sf).toPandas()
    assert set(board[board.experiment == "loan_default"].scorer) == set(scorers.BINARY)
    assert set(board[board.experiment == "pump_efficiency"].scorer) == set(scorers.REGRESSION)
    for (_, scorer), group in board.groupby(["experiment", "scorer"]):
        best = group.score.min() if scorer in scorers.LOWER_IS_BETTER else group.score.max()
        assert len(group) >= 3 and group[group.chosen].score.tolist() == ([best] if group.score.notna().any() else [])
    chosen = board[board.chosen].set_index(["experiment", "scorer"]).score
    assert chosen["pump_efficiency", "R2"] >= 0.75


def test_backtest_uses_earlier_loans_only(spark, sf):
    got = jobs.loan_default_backtest(spark, sf)
    table = spark.read.parquet(f"{sf}/loan_applications.parquet")
    scored = got.join(table.select("id", F.col("bad_loan").alias("y"), F.trunc("issue_d", "quarter").alias("q")), "id")
    assert scored.where("quarter != q").count() == 0 and got.count() == got.select("id").distinct().count()
    assert got.groupBy("quarter").agg(F.count_distinct("train_rows").alias("n")).where("n > 1").count() == 0
    auc = metrics.auc(scored.withColumn("all", F.lit(0)), "y", "p_bad", ["all"]).first().auc
    assert auc > 0.6, auc
