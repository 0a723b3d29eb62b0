"""K-means ends at a fixed point near the best cost; terms are counted inside rows."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from scorelane.operators import clusters, encoders


def test_centres_are_a_fixed_point_near_the_best_cost(spark):
    # made-up groups of points, one of them with a third of all rows
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 3, (6, 3))
    points = middles[np.r_[np.zeros(2000, int), rng.integers(0, 6, 4000)]] + rng.normal(0, 0.3, (6000, 3))
    points = (points - points.mean(0)) / points.std(0)
    df = spark.createDataFrame(points.tolist(), "a double, b double, c double").repartition(5).persist()
    for rows in (500, 20_000):
        centres = clusters.kmeans(df, ["a", "b", "c"], 6, rows)
        found, squares = clusters.nearest(points, centres)
        assert np.allclose(centres, [points[found == j].mean(0) for j in range(6)], atol=1e-9)
        others = [clusters.nearest(points, clusters.starting_centres(points, np.ones(len(points)), 6, 20))[1].sum()]
        assert squares.sum() <= 1.05 * min(others)


def test_few_passes_settle_an_even_cloud(spark):
    # Without gaps between clusters, centres creep: moving them once in a pass takes over a hundred passes.
    cloud = spark.range(0, 200_000, 1, 4).select(F.rand(1).alias("a"), F.rand(2).alias("b"))
    df = cloud.select(*[((F.col(c) - 0.5) * 12**0.5).alias(c) for c in ("a", "b")]).persist()
    context = spark.sparkContext
    context.setJobGroup("passes", "k-means")
    try:
        centres = clusters.kmeans(df, ["a", "b"], 8)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("passes")) <= 20
    points = df.toPandas().to_numpy()
    found = clusters.nearest(points, centres)[0]
    assert np.allclose(centres, [points[found == j].mean(0) for j in range(8)], atol=1e-9)
    df.unpersist()


def test_distances_to_each_centre(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 3.0, 4.0)], "id int, a double, b double")
    got = clusters.with_distances(df, ["a", "b"], np.array([[3.0, 4.0], [0.0, 1.0]]))
    assert got.columns == ["id", "cluster_id", "dist_0", "dist_1"]
    assert sorted(map(tuple, got.collect())) == [(1, 1, 5.0, 1.0), (2, 0, 0.0, 18**0.5)]


def test_clusters_of_few_or_no_rows(spark):
    same = spark.createDataFrame([(1.0, 2.0)] * 4 + [(-4.0, -8.0)], "a double, b double")
    centres = clusters.kmeans(same, ["a", "b"], 4)
    assert clusters.nearest(np.array([[1.0, 2.0], [-4.0, -8.0]]), centres)[1].max() < 1e-18
    assert (clusters.kmeans(same.where("false"), ["a", "b"], 4) == 0).all()


def test_terms_are_counted_inside_rows(spark):
    texts = [["b", "a", "b"], [], ["c"], ["a"] * 50 + ["é", "b"] * 20, None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, tokens array<string>")
    got = {r["id"]: r["n"] for r in df.select("id", encoders.term_counts(F.col("tokens")).alias("n")).collect()}
    assert [{t["token"]: t["tf"] for t in got[i] or []} for i in range(5)] == [dict(Counter(t or [])) for t in texts]
