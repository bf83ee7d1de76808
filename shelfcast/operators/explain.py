"""What each feature adds to a forecast by boosted trees, as exact Shapley values.

A leaf counts in a forecast if the row lies within the leaf's bounds for every feature on its path.
A feature that is not known counts by the share of training rows that its splits sent towards the
leaf. So the value of a leaf for a set of known features is a product with one factor for each feature, and
its Shapley values are integrals of polynomials, which few points of Gauss and Legendre give exactly.
They depend only on which bounds the row keeps, and are worked out once for every such pattern.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: Rows that pass through all leaves together, few enough to stay in a processor's cache.
ROWS_AT_ONCE = 2048


class Leaves(NamedTuple):
    """Leaves with equally many features on their paths: one row per leaf, one column per feature."""

    feature: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    share: np.ndarray
    value: np.ndarray


def saved_trees(spark: SparkSession, model_path: str) -> dict[int, dict[int, Row]]:
    """Nodes of a saved tree ensemble by tree and number. Their count depends on the model's settings, not on the data."""
    trees = defaultdict(dict)
    for tree, node in spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData").collect():
        trees[tree][node.id] = node
    return trees


def leaf_bounds(trees: dict[int, dict[int, Row]], weights: Sequence[float]) -> list[Leaves]:
    """All leaves of the weighted trees, grouped by the number of features on their paths."""
    groups = defaultdict(list)
    for tree, nodes in trees.items():
        waiting = [(nodes[0], {})]
        while waiting:
            node, path = waiting.pop()
            if node.leftChild < 0:
                groups[len(path)].append((path, weights[tree] * node.prediction))
                continue
            feature, (threshold,) = node.split.featureIndex, node.split.leftCategoriesOrThreshold
            above, up_to, share = path.get(feature, (-np.inf, np.inf, 1.0))
            left, right = nodes[node.leftChild], nodes[node.rightChild]
            waiting.append((left, path | {feature: (above, min(up_to, threshold), share * left.rawCount / node.rawCount)}))
            waiting.append((right, path | {feature: (max(above, threshold), up_to, share * right.rawCount / node.rawCount)}))
    out = []
    for n, leaves in groups.items():
        bounds = np.array([list(path.values()) for path, _ in leaves]).reshape(len(leaves), n, 3)
        out.append(Leaves(np.array([list(path) for path, _ in leaves], np.int64).reshape(len(leaves), n),
                          *np.moveaxis(bounds, 2, 0), np.array([value for _, value in leaves])))
    return out


def base_value(groups: list[Leaves]) -> float:
    """The forecast when no feature is known."""
    return float(sum((leaves.value * leaves.share.prod(axis=1)).sum() for leaves in groups))


def pattern_values(leaves: Leaves) -> np.ndarray:
    """Shapley values by leaf, feature on its path and pattern; bit k of a pattern says that a row
    keeps the bounds of the k-th feature."""
    n = leaves.feature.shape[1]
    kept = (np.arange(2 ** n) >> np.arange(n)[:, None] & 1).astype(float)
    share = leaves.share[:, :, None]
    points, weights = np.polynomial.legendre.leggauss(n // 2 + 1)
    out = np.zeros((len(share), n, 2 ** n))
    for t, weight in zip((points + 1) / 2, weights / 2):
        factors = t * kept + (1 - t) * share
        for k in range(n):
            out[:, k] += weight * np.delete(factors, k, axis=1).prod(axis=1)
    return out * (kept - share) * leaves.value[:, None, None]


def shapley_values(rows: np.ndarray, groups: list[Leaves], tables: list[np.ndarray]) -> np.ndarray:
    """Contribution of every feature (column) to the forecast of every row."""
    out = np.zeros(rows.shape[::-1])
    for at in range(0, len(rows), ROWS_AT_ONCE):
        columns = np.ascontiguousarray(rows[at:at + ROWS_AT_ONCE].T)
        part = np.zeros(columns.shape)
        for leaves, table in zip(groups, tables):
            bits = 1 << np.arange(leaves.feature.shape[1])
            for feature, above, up_to, values in zip(leaves.feature, leaves.above, leaves.up_to, table):
                x = columns[feature]
                part[feature] += values[:, bits @ ((x > above[:, None]) & (x <= up_to[:, None]))]
        out[:, at:at + ROWS_AT_ONCE] = part
    return out.T


def add_contributions(df: DataFrame, columns: Sequence[str], groups: list[Leaves], output: str = "contributions") -> DataFrame:
    """Add an array with the contribution of each of ``columns``, in their order. A missing value
    counts as 0, as it does when the model is fitted. The tables have two to the power of a tree's
    depth entries per leaf and feature, so trees should not be much deeper than ten levels."""

    @F.pandas_udf("array<double>")
    def contributions(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = [pattern_values(leaves) for leaves in groups]
        for batch in batches:
            rows = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, len(columns)))
            yield pd.Series(list(shapley_values(rows, groups, tables)))

    values = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns])
    return df.withColumn(output, contributions(values))
