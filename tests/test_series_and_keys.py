"""Series windows against brute force (one series spanning many days); key checks and merges."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from scorelane.operators import keys, series
from scorelane.operators.merge import update_by_key


@pytest.mark.parametrize("parts", [None, 7, 300])
def test_previous_values_match_brute_force_across_parts(spark, parts):
    # made-up readings: one hot series and a few small ones over twenty days
    rnd = random.Random(5)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(600):
        rig = "hot" if i % 4 else f"r{i % 7}"
        ts = start + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        x = None if rnd.random() < 0.1 else float(rnd.randint(0, 50))
        rows.append((i, rig, ts, x))
    df = spark.createDataFrame(rows, "id long, rig string, ts timestamp, x double")
    prev = series.previous_values(df, "rig", "ts", "id", "x", 5, parts=parts)
    stats = prev.select("id", series.lag(F.col("prev"), 1).alias("lag1"), series.lag(F.col("prev"), 2).alias("lag2"),
                        *series.trailing_stats(F.col("prev")))
    got = {r["id"]: r for r in stats.collect()}
    by_rig = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_rig.setdefault(r[1], []).append(r)
    for seq in by_rig.values():
        for pos, r in enumerate(seq):
            window = [s[3] for s in seq[max(0, pos - 5):pos]][::-1]
            g = got[r[0]]
            assert g["lag1"] == (window[0] if window else None)
            assert g["lag2"] == (window[1] if len(window) > 1 else None)
            present = [(0.5 ** k, v) for k, v in enumerate(window) if v is not None]
            assert g["n_prev"] == len(present)
            if present:
                assert abs(g["mean_prev"] - sum(v for _, v in present) / len(present)) < 1e-9
                assert g["max_prev"] == max(v for _, v in present)
                assert abs(g["ewma_prev"] - sum(w * v for w, v in present) / sum(w for w, _ in present)) < 1e-9
            else:
                assert g["mean_prev"] is None and g["ewma_prev"] is None


def test_key_checks_and_run_counts(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e"), (3, "f")],
                               "id long, v string")
    assert sorted(r["id"] for r in keys.accepted_rows(df, "id").collect()) == [1, 3]
    reasons = sorted((r["id"] is None, r["reason"]) for r in keys.rejected_rows(df, "id").collect())
    assert reasons == [(False, "repeated_key"), (False, "repeated_key"), (True, "null_key"), (True, "null_key")]
    c = keys.run_counts(df, "id").first()
    assert (c["selected"], c["scored"], c["rejected_rows"], c["errors"]) == (6, 2, 4, 4)


def test_update_by_key_keeps_unmatched_rows(spark):
    target = spark.createDataFrame([(1, 0.1, "x"), (2, 0.2, "y"), (3, None, "z")], "id long, s double, other string")
    updates = spark.createDataFrame([(2, 0.9), (3, 0.5), (4, 0.7)], "id long, s double")
    got = {r["id"]: (r["s"], r["other"], r["updated"])
           for r in update_by_key(target, updates, "id", ["s"], flag="updated").collect()}
    assert got == {1: (0.1, "x", False), 2: (0.9, "y", True), 3: (0.5, "z", True)}
    again = update_by_key(update_by_key(target, updates, "id", ["s"]), updates, "id", ["s"])
    assert sorted(again.collect()) == sorted(update_by_key(target, updates, "id", ["s"]).collect())


def test_repeated_keys_follow_changes_of_the_table(spark, tmp_path):
    from scorelane.operators.keys import accepted_rows

    path = str(tmp_path / "rows")
    spark.createDataFrame([(1,), (2,), (4,), (4,)], "id long").write.parquet(path)
    read = lambda: sorted(r.id for r in accepted_rows(spark.read.parquet(path), "id").collect())
    assert read() == [1, 2]
    spark.createDataFrame([(2,), (3,)], "id long").write.mode("append").parquet(path)
    assert read() == [1, 3]


def test_dates_are_utc_in_any_session(spark):
    from datetime import date

    from pyspark.sql import functions as F

    from scorelane.functions.dates import utc_date, utc_time, utc_week

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.range(1).select(F.lit("2026-01-05T03:00:00Z").cast("timestamp").alias("t")).select(
            utc_date("t").alias("d"), utc_week("t").alias("w"), (F.col("t") == utc_time("2026-01-05 03:00:00")).alias("same")).first()
        assert (row.d, row.w, row.same) == (date(2026, 1, 5), date(2026, 1, 5), True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_macro_auc_of_a_model_without_both_classes(spark):
    from scorelane.operators.metrics import macro_auc

    rows = spark.createDataFrame([("m", 0, [0.9, 0.1]), ("m", 0, [0.8, 0.2])], "model_id string, y int, probs array<double>")
    assert [tuple(r) for r in macro_auc(rows, "y", "probs", ["model_id"]).collect()] == [("m", 0, None)]
