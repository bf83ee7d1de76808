"""Profiles from value counts against NumPy, for any size of the ranges that ranks are summed in."""

import numpy as np
import pytest

from shelfcast.operators import value_counts

SCHEMA = "a double, b bigint, c decimal(10,2), d array<string>, e date"


@pytest.mark.parametrize("range_rows", [1, 5, 1000])
def test_numbers_equal_numpy(spark, range_rows):
    rng = np.random.default_rng(range_rows)
    a, b = rng.normal(0, 5, 80).round(1), rng.zipf(1.6, 80) % 10**6
    rows = [(None if i % 9 == 0 else float(x), int(y)) for i, (x, y) in enumerate(zip(a, b))]
    counts = value_counts.value_counts(spark.createDataFrame(rows, "a double, b bigint"))
    got = {r.column_name: r for r in value_counts.number_profile(counts, ["a", "b"], range_rows=range_rows).collect()}
    for k, name in enumerate("ab"):
        x = np.array([r[k] for r in rows if r[k] is not None], dtype="float64")
        q1, q3 = np.quantile(x, [0.25, 0.75])
        outliers = ((x < q1 - 1.5 * (q3 - q1)) | (x > q3 + 1.5 * (q3 - q1))).sum()
        assert tuple(got[name][1:7]) == pytest.approx((x.mean(), x.std(ddof=1), x.min(), x.max(), q1, q3))
        assert got[name].outliers == outliers


def test_distinct_values_of_every_kind(spark):
    big = 2**60
    rows = [(0.0, big, None, ["x, y"], None), (-0.0, big + 1, None, ["x", "y"], None), (float("nan"), None, None, None, None), (float("nan"), big, None, [], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.column_name: (r.row_count, r.null_count, r.unique_values) for r in value_counts.distinct_profile(value_counts.value_counts(df), df.columns).collect()}
    assert got == {"a": (4, 0, 2), "b": (4, 1, 2), "c": (4, 4, 0), "d": (4, 1, 3), "e": (4, 4, 0)}


def test_empty_table_has_a_row_for_each_column(spark):
    df = spark.createDataFrame([], SCHEMA)
    counts = value_counts.value_counts(df)
    assert {tuple(r[1:]) for r in value_counts.distinct_profile(counts, df.columns).collect()} == {(0, 0, None, 0)}
    assert [tuple(r) for r in value_counts.number_profile(counts, ["a"]).collect()] == [("a", None, None, None, None, None, None, 0)]
