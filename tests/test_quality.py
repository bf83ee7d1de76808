"""Quality operators against brute-force computations on small built tables."""

import datetime as dt

import numpy as np
import pytest

from shelfcast.operators import quality


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    # Odd rows: repeated values, nulls and a constant column.
    x = np.concatenate([rng.normal(size=500), np.full(50, 0.5)])
    rows = [(float(v), None if i % 17 == 0 else float(v * 2), 1.0) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "x double, y double, c double")
    got = {(r["column_name"], r["probability"]): r["value"]
           for r in quality.exact_quantiles(df, ["x", "y", "c"], (0.0, 0.25, 0.5, 0.75, 1.0), accuracy=100).collect()}
    for col, values in (("x", [r[0] for r in rows]), ("y", [r[1] for r in rows if r[1] is not None]),
                        ("c", [1.0] * len(rows))):
        for p in (0.0, 0.25, 0.5, 0.75, 1.0):
            assert got[(col, p)] == pytest.approx(float(np.quantile(values, p)), abs=1e-12)


def test_iqr_and_zscore_golden(spark):
    df = spark.createDataFrame([(v,) for v in (10.0, 20.0, 30.0, 40.0, 100.0, 5.0, 15.0)], "sales double")
    iqr = quality.iqr_outliers(df, ["sales"]).first()
    assert (iqr["q1"], iqr["q3"], iqr["outliers"]) == (12.5, 35.0, 1)
    z = quality.zscore_outliers(df, ["sales"]).first()
    assert z["outliers"] == 0 and z["mean"] == pytest.approx(31.428571, rel=1e-6)


@pytest.mark.parametrize("blocks", [3, 1024])
def test_ks_statistic_matches_brute_force(spark, blocks):
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 20, 200).astype(float), rng.integers(3, 25, 150).astype(float)
    ref = spark.createDataFrame([(float(v),) for v in a], "v double")
    new = spark.createDataFrame([(float(v),) for v in b], "v double")
    got = quality.ks_statistic(ref, new, ["v"], blocks=blocks).first()["statistic"]
    grid = np.union1d(a, b)
    expect = max(abs((a <= g).mean() - (b <= g).mean()) for g in grid)
    assert got == pytest.approx(expect)


def test_duplicate_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3)], "a int, b int")
    assert tuple(quality.duplicate_rows(df).first()) == (3, 1)


def test_duplicate_rows_deals_rows_out_before_counting(spark):
    df = spark.createDataFrame([(1, None, [None, "a"]), (None, 1, ["a", None]), (1, None, ["a"]), (1, None, ["a"])], "a int, b int, c array<string>")
    counted = quality.duplicate_rows(df)
    assert tuple(counted.first()) == (4, 1)
    assert "RebalancePartitions" in counted._jdf.queryExecution().optimizedPlan().toString()


def test_validate_schema_flags_text_ids_and_missing_columns(spark):
    # Made-up store-day rows with text ids that break an integer contract.
    df = spark.createDataFrame([(dt.date(2022, 1, 1), "store_001", 5.0), (dt.date(2022, 1, 2), None, 1.0)],
                               "date date, store_id string, sales double")
    rows = {r["column_name"]: r for r in quality.validate_schema(df).collect()}
    assert rows["store_id"]["bad_values"] == 2 and not rows["store_id"]["passed"]
    assert rows["product_id"]["present"] is False and rows["product_id"]["bad_values"] is None
    assert rows["sales"]["passed"] and rows["date"]["passed"]


def test_mean_shift_threshold(spark):
    train = spark.createDataFrame([(8.0,), (12.0,), (10.0,), (10.0,)], "x double")
    std = float(np.std([8, 12, 10, 10], ddof=1))
    for shift, flagged in ((3 * std - 1e-9, False), (3 * std + 1e-9, True)):
        new = spark.createDataFrame([(10.0 + shift,)], "x double")
        assert quality.mean_shift(quality.moment_table(train, ["x"]), quality.moment_table(new, ["x"])).first()["flagged"] is flagged
