"""Contributions of features to forecasts: compared with the definition of Shapley values."""

import os
import tempfile
from dataclasses import replace
from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.config import ForecastSettings
from shelfcast.operators import explain, modeling
from shelfcast.plans import modeling as jobs
from shelfcast.session import shared_dir

SMALL = replace(ForecastSettings(), gbt_trees=4, gbt_depth=3)


def expected(nodes, node, row, known):
    """Forecast of one tree when only the features ``known`` are: others are averaged by rows."""
    if node.leftChild < 0:
        return node.prediction
    left, right = nodes[node.leftChild], nodes[node.rightChild]
    if node.split.featureIndex in known:
        goes_left = row[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        return expected(nodes, left if goes_left else right, row, known)
    return sum(child.rawCount * expected(nodes, child, row, known) for child in (left, right)) / node.rawCount


def by_definition(trees, weights, row):
    """Each feature's mean gain over all orders in which features become known."""
    n = len(row)
    worth = {s: sum(weights[t] * expected(nodes, nodes[0], row, s) for t, nodes in trees.items())
             for size in range(n + 1) for s in combinations(range(n), size)}
    return [sum(factorial(len(s)) * factorial(n - 1 - len(s)) / factorial(n) * (worth[tuple(sorted((*s, k)))] - worth[s])
                for s in worth if k not in s) for k in range(n)]


def test_contributions_follow_the_definition(spark):
    names = ["a", "b", "c", "d", "same"]
    shared_dir(spark)
    df = spark.range(300).select(*[F.round(F.rand(k) * 9, 1).alias(c) for k, c in enumerate(names[:4])], F.lit(7.0).alias("same")) \
        .withColumn("sales", F.col("a") * F.col("b") + 3 * F.col("c") - F.when(F.col("d") > 5, 20).otherwise(0)) \
        .withColumn("a", F.when(F.col("a") > 0.5, F.col("a"))).checkpoint()
    model = modeling.fit_gbt(df, "sales", names, replace(SMALL, gbt_depth=5))
    path = os.path.join(tempfile.mkdtemp(prefix="explain-"), "model")
    model.save(path)
    trees = explain.saved_trees(spark, path)
    groups = explain.leaf_bounds(trees, model.treeWeights)
    scored = model.transform(modeling.assemble_features(df, names))
    rows = explain.add_contributions(scored, names, groups).collect()
    for row in rows:
        assert explain.base_value(groups) + sum(row.contributions) == pytest.approx(row.prediction, abs=1e-9)
        assert row.contributions[4] == 0
    for row in rows[:12]:
        assert row.contributions == pytest.approx(by_definition(trees, model.treeWeights, list(row.features)), abs=1e-9)
    assert explain.add_contributions(df.limit(0), names, groups).collect() == []


def test_tree_without_splits_explains_nothing(spark):
    df = spark.createDataFrame([(float(k), 5.0) for k in range(9)], "a double, sales double")
    model = modeling.fit_gbt(df, "sales", ["a"], SMALL)
    path = os.path.join(tempfile.mkdtemp(prefix="explain-"), "model")
    model.save(path)
    groups = explain.leaf_bounds(explain.saved_trees(spark, path), model.treeWeights)
    assert explain.base_value(groups) == pytest.approx(5.0)
    assert {tuple(r.contributions) for r in explain.add_contributions(df, ["a"], groups).collect()} == {(0.0,)}


def test_forecasts_of_test_rows_are_explained(spark, data_root):
    data_dir, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="explain-")
    rows = jobs.explain_forecasts(spark, data_dir, out, SMALL).toPandas()
    trained = jobs.train_gbt_forecaster(spark, data_dir, settings=SMALL).toPandas().set_index(["date", "store_id"])
    assert not rows.duplicated(["date", "store_id", "feature"]).any() and rows.base_value.nunique() == 1
    each = rows.groupby(["date", "store_id"]).agg({"contribution": "sum", "base_value": "first", "prediction": "first"})
    assert len(each) == len(trained)
    assert np.allclose(each.contribution + each.base_value, each.prediction)
    assert np.allclose(each.prediction, trained.prediction.reindex(each.index))
    assert {"store_id", "sales_lag_1"} <= set(rows.feature) and not {"sales", "date", "split"} & set(rows.feature)
    assert os.path.isdir(os.path.join(out, "model"))
