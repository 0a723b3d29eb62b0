"""Raw line rules, binding, rejection and routing on small hand-made files, odd rows included."""

from scorelane.models import Feature, LinearModel
from scorelane.operators import lines as L

# A made-up four-feature model and made-up (partly corrupted) CSV lines, for these tests only.
NAMES = ["a", "b", "c", "d"]
MODEL = LinearModel("m", "t", 1, "active", 0, "softmax", "y",
                    tuple(Feature(n, "Float32", 0.0, 0.0, None, (0.1, -0.1)) for n in NAMES),
                    ("y.1", "y.2"), (0.0, 0.0)).check()


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_quoted_commas_padding_and_missing_markers(spark):
    rt = _lines(spark, [
        ("f1", 1, '1.5,"2,5",NULL, 4\r'),        # quoted comma -> one bad field
        ("f2", 1, ' "7" ,null,,8'),              # padded quoted number, null marker, empty
        ("f3", 1, "1,2,3,4,"),                   # trailing comma: an empty fifth field
        ("f4", 1, "1,2,3,4,5"),                  # a non-empty field past the width
        ("f5", 1, "   "),                        # blank line: skipped
        ("f6", 1, "1,2"),                        # short line: the rest is missing
        ("f7", 1, "1.2.3,x,n/a,-.5"),
    ])
    got = {r["file_path"]: r for r in L.bind_by_position(rt, MODEL).collect()}
    assert set(got) == {"f1", "f2", "f3", "f4", "f6", "f7"}
    assert got["f1"]["status"] == "bad_value" and got["f1"]["b"] is None and got["f1"]["d"] == 4.0
    assert got["f2"]["status"] == "ok" and got["f2"]["a"] == 7.0 and got["f2"]["b"] is None
    assert got["f3"]["status"] == "ok" and got["f3"]["n_fields"] == 5
    assert got["f4"]["status"] == "too_long"
    assert got["f6"]["status"] == "ok" and got["f6"]["c"] is None
    assert got["f7"]["status"] == "bad_value" and got["f7"]["d"] == -0.5


def test_unconvertible_lists_every_bad_field(spark):
    rt = _lines(spark, [("f", 1, "x,2,y,4"), ("f", 2, "1,2,3,4"), ("f", 3, "1,2,3,4,zzz")])
    got = {r["line_no"]: r for r in L.unconvertible(rt, MODEL).collect()}
    assert set(got) == {1}
    assert got[1]["bad_fields"] == ["a", "c"] and got[1]["errors"] == 2


def test_bind_by_name_in_any_order_and_auto_modes(spark):
    rows = [("p", 1, "d,c,b,a"), ("p", 2, "4,3,2,1"), ("p", 3, "4,3,2"),
            ("q", 1, "a,b,c,dd"), ("q", 2, "1,2,3,4"),
            ("r", 1, "a,b"), ("r", 2, "1,2")]
    lines = _lines(spark, rows)
    by_name = {(r["file_path"], r["line_no"]): r for r in L.bind_by_name(lines, MODEL).collect()}
    assert by_name[("p", 2)]["a"] == 1.0 and by_name[("p", 2)]["d"] == 4.0 and by_name[("p", 2)]["status"] == "ok"
    assert by_name[("p", 3)]["status"] == "bad_arity"
    assert by_name[("q", 2)]["d"] is None
    modes = {r["file_path"]: (r["mode"], r["mismatched"], r["warning"]) for r in L.binding_mode(lines, MODEL).collect()}
    assert modes == {"p": ("by_name", 0, False), "q": ("by_position", 1, True), "r": ("failed", 0, False)}
    auto = {(r["file_path"], r["line_no"]): r for r in L.bind_auto(lines, MODEL).collect()}
    assert auto[("q", 2)]["d"] == 4.0 and ("r", 2) not in auto


def test_routing_is_all_or_nothing_per_file(spark):
    lines = _lines(spark, [("good", 1, "a,b"), ("good", 2, "1,2"), ("good", 3, ""), ("good", 4, "3,null"),
                           ("bad", 1, "a,b"), ("bad", 2, "1,2"), ("bad", 3, "1,2,3"), ("bad", 4, "1,oops")])
    paths = lines.sparkSession.createDataFrame([("good",), ("bad",), ("empty",)], "file_path string")
    got = {r["file_path"]: (r["route"], r["data_lines"], r["bad_lines"]) for r in L.route_files(lines, paths).collect()}
    assert got == {"good": ("success", 2, 0), "bad": ("failure", 3, 2), "empty": ("success", 0, 0)}


def test_inferred_types(spark):
    lines = _lines(spark, [("f", 1, "a,b,c"), ("f", 2, "1,x,"), ("f", 3, "2.5,,"), ("f", 4, "3,4,5,6")])
    got = {r["column_name"]: (r["inferred_type"], r["n_missing"]) for r in L.infer_types(lines).collect()}
    assert got == {"a": ("double", 0), "b": ("string", 1), "c": ("string", 2)}


def test_drop_headers_one_per_batch_file(spark):
    lines = _lines(spark, [("b", 1, "h"), ("b", 2, "h"), ("b", 3, "1"), ("r", 1, "1")])
    files = lines.sparkSession.createDataFrame([("b", "batch"), ("b", "batch"), ("r", "realtime")],
                                               "file_path string, layout string")
    got = sorted((r["file_path"], r["line_no"]) for r in L.drop_headers(lines, files).collect())
    assert got == [("b", 2), ("b", 3)]
