"""Category encodings with case variants and non-ASCII levels (made-up values for the test)."""

from scorelane.operators.encoders import frequency_index_onehot


def test_levels_sort_by_code_point_and_case_matters(spark):
    values = ["RENT", "rent", "Ówn", "OWN", "MORTGAGE", "RENT", "zz", "Ąb", "RENT "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, home_ownership string")
    got = {r["id"]: r for r in frequency_index_onehot(df, "home_ownership", ["id", "home_ownership"]).collect()}
    levels = sorted(set(values))
    for i, v in enumerate(values):
        r = got[i]
        assert r["lexi_index"] == levels.index(v)
        assert r["freq"] == values.count(v) and abs(r["freq_share"] - values.count(v) / len(values)) < 1e-12
        assert r["onehot"] == [1 if j == levels.index(v) else 0 for j in range(len(levels))]


def test_missing_level_has_no_index(spark):
    schema = "id long, home_ownership string"
    df = spark.createDataFrame([(1, "OWN"), (2, None), (3, "RENT"), (4, None)], schema)
    got = {r["id"]: r[1:] for r in frequency_index_onehot(df, "home_ownership", ["id"]).collect()}
    assert got == {1: (1, 0.25, 0, [1, 0]), 2: (None, None, None, [0, 0]), 3: (1, 0.25, 1, [0, 1]), 4: (None, None, None, [0, 0])}
    assert frequency_index_onehot(df.limit(0), "home_ownership", ["id"]).collect() == []


def test_interactions(spark):
    from scorelane.operators.encoders import interaction_features

    # made-up charges for the test
    df = spark.createDataFrame([(1, 2.0, 4.0), (2, 3.0, 0.0), (3, None, 1.0)], "id long, `Day Charge` double, `Eve Charge` double")
    got = {r["id"]: r for r in interaction_features(df, [("Day Charge", "Eve Charge")], keep=["id"]).collect()}
    assert got[1]["InteractionAdd:Day Charge:Eve Charge"] == 6.0
    assert got[1]["InteractionDivide:Day Charge:Eve Charge"] == 0.5
    assert got[2]["InteractionDivide:Day Charge:Eve Charge"] is None
    assert got[2]["InteractionMultiply:Day Charge:Eve Charge"] == 0.0
    assert got[3]["InteractionSubtract:Day Charge:Eve Charge"] is None
