import math
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from scorelane.operators import training, trees
from scorelane.plans import training as jobs


def plain_contributions(found, row, width):
    """Shapley values as a sum over all subsets of features."""

    def met(c, x):
        return ((x in c.categories) if c.categories is not None else x <= c.limit) != c.negated

    def value(known):
        return sum(leaf.value * math.prod((all(met(c, row[f]) for c in cs) if f in known else share)
                                          for f, cs, share in zip(leaf.features, leaf.conditions, leaf.shares)) for leaf in found)

    result = []
    for j in range(width):
        others = [i for i in range(width) if i != j]
        result.append(sum(math.factorial(k) * math.factorial(width - k - 1) / math.factorial(width) * (value({*s, j}) - value({*s}))
                          for k in range(width) for s in combinations(others, k)))
    return result


def test_contributions_equal_a_sum_over_all_subsets(spark):
    rows = spark.range(600).selectExpr(
        "cast(id % 13 as double) AS a", "cast(id % 7 as double) AS b", "if(id % 50 = 0, null, cast(id % 5 as double)) AS c",
        "cast(id % 4 as string) AS t").withColumn("label", ((F.col("a") * F.col("b") > 20) != (F.col("t") == "2")).cast("double"))
    model = training.fit_boosted_trees(rows, "label", ["a", "b", "c"], ["t"], depth=4, trees=4)
    found = [leaf for tree, w in zip(model.stages[-1].trees, model.stages[-1].treeWeights) for leaf in trees.leaves(tree, 2 * w)]
    scored = model.transform(rows.limit(40)).select("features", "probability", trees.contributions(found, 4).alias("parts")).collect()
    assert len(scored) == 40
    for r in scored:
        np.testing.assert_allclose(r.parts, plain_contributions(found, r.features.toArray(), 4), atol=1e-9)
        p = r.probability[1]
        assert abs(sum(r.parts) + trees.base_value(found) - math.log(p / (1 - p))) < 1e-6


def test_loan_contributions_add_up_to_the_log_odds(spark, sf):
    got = jobs.tree_model_contributions(spark, sf).toPandas()
    parts = got.filter(like="contrib_")
    assert parts.shape[1] == 17 and got.contrib_bias.nunique() == 1 and got.id.is_unique
    assert (parts.sum(axis=1) - np.log(got.p_bad / (1 - got.p_bad))).abs().max() < 1e-6
