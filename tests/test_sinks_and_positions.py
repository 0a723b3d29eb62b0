"""Sinks, SQL functions, key-range readers and positional pairing."""

from pyspark.sql import functions as F

from scorelane.functions.names import qcol
from scorelane.operators import positions, scoring
from scorelane.plans import loans
from scorelane.sinks import files, jdbc
from scorelane.sources import jdbc as jdbc_source
from scorelane.sources.tables import Tables


def test_sql_functions_equal_expression_scores(spark, sf):
    t = Tables(spark, sf)
    model = t.model("loan_default")
    names = scoring.register_sql_functions(spark, model, "loan")
    t.loan_applications.createOrReplaceTempView("loans_view")
    args = ", ".join(f"`{f}`" for f in model.feature_names)
    via_sql = spark.sql(f"SELECT id, {names[1]}({args}) AS p FROM loans_view WHERE id IS NOT NULL")
    via_expr = loans.loan_update_scores(spark, sf).select("id", F.col("bad_loan_1").alias("q"))
    j = via_sql.join(via_expr, "id").where(F.abs(F.col("p") - F.col("q")) > 1e-12)
    assert j.count() == 0


def test_key_range_predicates_cover_every_row_once(spark, sf):
    loans_df = Tables(spark, sf).loan_applications
    preds = jdbc_source.key_range_predicates("id", 1000000, 1006000, 5)
    parts = [loans_df.where(p.replace('"', "`")) for p in preds]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert union.count() == loans_df.count()
    assert union.exceptAll(loans_df).count() == 0 and loans_df.exceptAll(union).count() == 0
    assert "MERGE INTO t" in jdbc.merge_statement("t", "s", "id", ["bad_loan_0"])


def test_pairing_by_position_equals_appending(spark, sf):
    t = Tables(spark, sf)
    model = t.model("hydraulic_cooler")
    rows = t.sensor_readings.dropDuplicates(["reading_id"]).select("reading_id", *model.feature_names)
    scores = scoring.score_rows(rows, model, key="reading_id").withColumnRenamed("reading_id", "rid")
    paired = positions.join_by_position(rows, ["reading_id"], scores, ["rid"])
    assert paired.where(F.col("reading_id") != F.col("rid")).count() == 0
    appended = scoring.score_append(rows, model).select("reading_id", *[qcol(o).alias(f"a{i}")
                                                                       for i, o in enumerate(model.outputs)])
    j = paired.join(appended, "reading_id")
    assert j.count() == rows.count()
    off = F.greatest(*[F.abs(qcol(o) - F.col(f"a{i}")) for i, o in enumerate(model.outputs)])
    assert j.where(off > 1e-12).count() == 0


def test_file_sinks_round_trip(spark, tmp_path):
    scores = spark.createDataFrame([("f1", 1, 0.25, 0.75), ("f1", 2, 0.5, 0.5), ("f2", 1, 1.0, 0.0)],
                                   "file_path string, line_no int, `y.0` double, `y.1` double")
    files.export_keyed_csv(scores, str(tmp_path / "keyed"), "line_no", ["y.1"])
    back = spark.read.option("header", "true").csv(str(tmp_path / "keyed"))
    assert back.columns == ["line_no", "y.1"] and back.count() == 3
    files.write_score_files(scores, str(tmp_path / "per_file"))
    files.write_score_files(scores.where("file_path = 'f2'"), str(tmp_path / "per_file"))
    again = spark.read.option("header", "true").csv(str(tmp_path / "per_file"))
    assert again.count() == 3
    empty = scores.where("false")
    files.write_records(empty, str(tmp_path / "empty"))
    assert spark.read.parquet(str(tmp_path / "empty")).columns == scores.columns


def test_score_lines_carry_their_label(spark, tmp_path):
    lines = spark.createDataFrame([("0.25,0.75",), ("1,0",)], "line string")
    files.write_score_lines(lines, str(tmp_path / "lines"), prefix="cooler> ")
    back = sorted(r["value"] for r in spark.read.text(str(tmp_path / "lines")).collect())
    assert back == ["cooler> 0.25,0.75", "cooler> 1,0"]


def test_parts_are_even_whatever_the_values(spark):
    # made-up scores close to zero, and the same as text
    rows = spark.range(40_000).select(F.pow(F.lit(0.5), F.col("id") / 1000).alias("score"), "id")
    for order in (rows, rows.select(F.concat(F.lit("row "), F.lpad("id", 8, "0")).alias("score"), "id")):
        sizes = [r["count"] for r in positions.ordered_parts(order, ["score"], 8).groupBy("__part").count().collect()]
        assert len(sizes) == 8 and max(sizes) < 2 * 40_000 / 8


def test_positions_follow_a_text_column(spark):
    names = [f"name {i * 7919 % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "name string")
    got = {r["name"]: r["pos"] for r in positions.dense_index(df, ["name"], parts=6).collect()}
    assert got == {n: i for i, n in enumerate([None, *sorted(names)])}
