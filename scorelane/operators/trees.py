"""Shapley contributions of tree ensembles, one per original feature.

A leaf of a tree is reached if a row meets the conditions on its path. For features that are
taken as unknown, the share of training rows that went the same way stands in. Both factor by
feature, so a leaf's Shapley values need only the features on its own path: the sum over all
subsets of them is a polynomial in the subset size, which is built up feature by feature. The
cost for a row grows with the leaves and the square of the depth, not with 2 to the features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """Rows go this way if the feature is at most ``limit`` (or above it, if ``negated``), or is one of ``categories``."""

    limit: float | None
    categories: tuple[float, ...] | None
    negated: bool


@dataclass(frozen=True)
class Leaf:
    """A leaf's value, and for each feature on its path the conditions and the share of rows that met them."""

    value: float
    features: tuple[int, ...]
    conditions: tuple[tuple[Condition, ...], ...]
    shares: tuple[float, ...]


def leaves(tree, weight: float) -> list[Leaf]:
    """The leaves of a fitted MLlib tree, with their values times ``weight``."""
    found = []

    def visit(node, path: dict[int, tuple[tuple[Condition, ...], float]]) -> None:
        if node.numDescendants() == 0:
            found.append(Leaf(weight * node.prediction(), tuple(path), tuple(c for c, _ in path.values()),
                              tuple(s for _, s in path.values())))
            return
        split, rows = node.split(), node.impurityStats().count()
        feature = split.featureIndex()
        categorical = split.getClass().getSimpleName() == "CategoricalSplit"
        limit = None if categorical else split.threshold()
        categories = tuple(split.leftCategories()) if categorical else None
        for child, negated in ((node.leftChild(), False), (node.rightChild(), True)):
            met, share = path.get(feature, ((), 1.0))
            step = Condition(limit, categories, negated)
            visit(child, {**path, feature: ((*met, step), share * child.impurityStats().count() / rows)})

    visit(tree._java_obj.rootNode(), {})
    return found


def base_value(found: Sequence[Leaf]) -> float:
    """The ensemble's value when no feature is known."""
    return float(sum(leaf.value * np.prod(leaf.shares) for leaf in found))


def contributions(found: Sequence[Leaf], width: int, features: str = "features") -> Column:
    """Array of ``width`` Shapley values for the vector column ``features``.

    They add up to the ensemble's value for the row minus ``base_value``. Rows pass in Arrow
    batches; the leaves travel with the function as plain tuples.
    """
    plain = [(leaf.value, leaf.features, [[(c.limit, c.categories, c.negated) for c in cs] for cs in leaf.conditions], leaf.shares)
             for leaf in found]
    # The weight of a subset of k out of m - 1 other features.
    deepest = max((len(leaf.features) for leaf in found), default=0)
    weights = {m: [factorial(k) * factorial(m - k - 1) / factorial(m) for k in range(m)] for m in range(1, deepest + 1)}

    def values(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, width))
            total = np.zeros((len(rows), width))
            for value, on_path, conditions, shares in plain:
                met = []
                for feature, steps in zip(on_path, conditions):
                    x, ok = rows[:, feature], np.ones(len(rows), bool)
                    for limit, categories, negated in steps:
                        ok &= (np.isin(x, categories) if categories is not None else x <= limit) != negated
                    met.append(ok.astype(float))
                for j, feature in enumerate(on_path):
                    # sizes[k]: sum over subsets of k other features of the known ones met times the unknown ones' shares.
                    sizes = [np.ones(len(rows))]
                    for i, share in enumerate(shares):
                        if i != j:
                            sizes = [(sizes[k] * share if k < len(sizes) else 0) + (sizes[k - 1] * met[i] if k else 0)
                                     for k in range(len(sizes) + 1)]
                    total[:, feature] += value * (met[j] - shares[j]) * sum(w * s for w, s in zip(weights[len(on_path)], sizes))
            yield pd.Series(list(total))

    return F.pandas_udf(values, "array<double>")(vector_to_array(features))
