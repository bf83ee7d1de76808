"""Golden cases and properties of the series features and whole-table ordering."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import ordering, series
from shelfcast.operators.features import STORE_SERIES, all_features, fill_forward_backward
from shelfcast.operators.modeling import chronological_split, label_codes

D = dt.date


def store_days(spark, rows):
    return spark.createDataFrame(rows, "store_id string, date date, sales double")


def by_key(df, *cols):
    return {(r["store_id"], r["date"]): tuple(r[c] for c in cols) for r in df.collect()}


def test_ewm_examples():
    assert np.allclose(series.ewm_values(np.array([10.0, 20.0, 30.0]), 0.25), [10, 12.5, 16.875])
    out = series.ewm_values(np.array([10.0, np.nan, 30.0]), 0.25)
    assert np.allclose(out, [10, 10, 16.153846153846153])
    assert np.isnan(series.ewm_values(np.array([np.nan, 5.0]), 0.25)[0])


def test_ewm_restarts_per_store(spark):
    df = store_days(spark, [("A", D(2021, 1, 1), 10.0), ("A", D(2021, 1, 2), 20.0), ("A", D(2021, 1, 3), 30.0),
                            ("B", D(2021, 1, 1), 5.0), ("B", D(2021, 1, 2), 15.0)])
    got = by_key(series.add_ewm(df, STORE_SERIES, (7,)), "sales_ewm_7")
    assert got[("A", D(2021, 1, 3))][0] == pytest.approx(16.875)
    assert got[("B", D(2021, 1, 1))][0] == 5.0
    assert got[("B", D(2021, 1, 2))][0] == pytest.approx(7.5)


def golden(spark):
    # Two series with a gap, as in the documented worked example.
    rows = [("A", D(2021, 1, 1), 10.0), ("A", D(2021, 1, 2), 20.0), ("A", D(2021, 1, 3), 30.0),
            ("A", D(2021, 1, 6), 40.0), ("A", D(2021, 1, 7), 100.0),
            ("B", D(2021, 1, 1), 5.0), ("B", D(2021, 1, 2), 15.0)]
    return store_days(spark, rows)


def test_whole_table_differences_leak_between_stores(spark):
    out = by_key(series.add_differences(golden(spark), STORE_SERIES), "sales_velocity", "sales_acceleration")
    assert out[("A", D(2021, 1, 1))] == (None, None)
    assert out[("B", D(2021, 1, 1))] == (-95.0, -155.0)
    assert out[("B", D(2021, 1, 2))] == (10.0, 105.0)
    per = by_key(series.add_differences(golden(spark), STORE_SERIES, per_series=True), "sales_velocity")
    assert per[("B", D(2021, 1, 1))] == (None,)


def test_ratio_and_fill_golden(spark):
    ratios = by_key(series.add_ratios(golden(spark), STORE_SERIES, (7,)), "sales_ratio_to_7d")
    assert ratios[("A", D(2021, 1, 1))][0] == pytest.approx(10 / 11)
    assert ratios[("B", D(2021, 1, 1))][0] == pytest.approx(0.1422, abs=1e-4)
    lagged = series.add_lags(golden(spark), STORE_SERIES, (1, 7))
    filled = by_key(fill_forward_backward(lagged, STORE_SERIES.order), "sales_lag_1", "sales_lag_7")
    assert filled[("A", D(2021, 1, 1))] == (10.0, None)
    assert filled[("B", D(2021, 1, 1))] == (40.0, None)


def test_rolling_golden(spark):
    out = by_key(series.add_rolling(golden(spark), STORE_SERIES, (3,), ("mean", "std", "median")),
                 "sales_rolling_3_mean", "sales_rolling_3_std", "sales_rolling_3_median")
    assert out[("A", D(2021, 1, 7))] == pytest.approx((56.666666, 37.859388, 40.0), rel=1e-6)
    assert out[("A", D(2021, 1, 1))][1] is None


@pytest.mark.parametrize("bucket_rows", [3, 5, 64])
def test_trailing_window_does_not_depend_on_buckets(spark, bucket_rows):
    rng = np.random.default_rng(7)
    rows = [(f"s{s}", D(2021, 1, 1) + dt.timedelta(days=int(d)), float(rng.integers(0, 50)))
            for s in range(4) for d in sorted(rng.choice(40, size=9, replace=False))]
    df = store_days(spark, rows)
    build = lambda w: {"m": F.avg("sales").over(w.rowsBetween(-2, 0)), "p": F.lag("sales", 2).over(w)}
    got = ordering.trailing_window(df, ["store_id", "date"], 2, build, bucket_rows=bucket_rows)
    ordered = sorted(rows)
    values = [r[2] for r in ordered]
    expect = {(r[0], r[1]): (np.mean(values[max(0, i - 2):i + 1]), values[i - 2] if i >= 2 else None)
              for i, r in enumerate(ordered)}
    for key, (m, p) in by_key(got, "m", "p").items():
        assert m == pytest.approx(expect[key][0])
        assert p == expect[key][1]


def test_positions_are_exact(spark):
    rows = [(f"s{s}", D(2021, 1, 1) + dt.timedelta(days=d), 1.0) for s in (3, 1, 2) for d in range(s + 2)]
    got = ordering.with_positions(store_days(spark, rows), ["date", "store_id"]).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    assert sorted((r["_pos"], r["date"], r["store_id"]) for r in got) == \
        [(i, r[1], r[0]) for i, r in enumerate(ordered)]
    assert {r["_total_rows"] for r in got} == {len(rows)}


@pytest.mark.parametrize("range_rows", [7, 50, 1000])
def test_rows_of_one_day_are_numbered_in_many_ranges(spark, range_rows):
    rng = np.random.default_rng(3)
    stores = [None, *map(int, rng.permutation(199))]
    df = spark.createDataFrame([(D(2023, 5, 1), s, 1.0) for s in stores], "date date, store_id int, sales double")
    got = ordering.with_positions(df, ["date", "store_id"], range_rows=range_rows)
    assert {r.store_id: r._pos for r in got.collect()} == {s: s for s in range(199)} | {None: 199}
    assert sorted(r._pos for r in ordering.with_positions(df, ["date"], range_rows=range_rows).collect()) == list(range(200))
    ranges = ordering.in_ranges(df, ["date"], range_rows).groupBy(F.shiftright("_place", 33)).count()
    assert ranges.agg(F.max("count")).first()[0] <= 3 * range_rows


@pytest.mark.parametrize("bucket_rows", [1, 4, 25, 1000])
def test_fill_does_not_depend_on_buckets(spark, bucket_rows):
    rng = np.random.default_rng(11)
    values = [None if rng.random() < 0.6 else float(k) for k in range(60)]
    values[:3] = [None] * 3
    rows = [("only", D(2023, 1, 1) + dt.timedelta(days=k), v, None) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "store_id string, date date, a double, b double")
    got = ordering.fill_in_order(df, ["store_id", "date"], ["a", "b"], bucket_rows=bucket_rows).orderBy("date").collect()
    expect = pd.Series(values, dtype=float).ffill().bfill().tolist()
    assert [r.a for r in got] == expect and {r.b for r in got} == {None}


@pytest.mark.parametrize("n", [1, 2, 5])
def test_rolling_median_skips_nulls(spark, n):
    values = [None, 4.0, 1.0, None, 9.0, 2.0, None, None, None, 7.0]
    df = store_days(spark, [("A", D(2023, 1, 1) + dt.timedelta(days=k), v) for k, v in enumerate(values)])
    got = series.add_rolling(df, STORE_SERIES, (n,), ("median",)).orderBy("date").collect()
    expect = pd.Series(values, dtype=float).rolling(n, min_periods=1).median()
    assert [r[f"sales_rolling_{n}_median"] for r in got] == [None if np.isnan(x) else x for x in expect]


def test_label_codes_follow_code_points(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "é", None, "a", "Z", "b", ""]], "c string")
    assert {r._text: r._code for r in label_codes(df, "c").collect()} == {x: k for k, x in enumerate(["", "Z", "a", "b", "nan", "é"])}


def test_leak_free_features_ignore_current_and_later_targets(spark):
    base = [("A", D(2021, 1, d), float(d * 3 % 7)) for d in range(1, 12)]
    changed = [(s, d, v + 100.0 if d >= D(2021, 1, 6) else v) for s, d, v in base]
    cols = ["sales_prev_mean_3", "sales_prev_ewm_7"]
    a = by_key(series.add_leak_free(store_days(spark, base), STORE_SERIES), *cols)
    b = by_key(series.add_leak_free(store_days(spark, changed), STORE_SERIES), *cols)
    for key in a:
        if key[1] <= D(2021, 1, 6):
            assert a[key] == b[key]
    assert a[("A", D(2021, 1, 1))] == (None, None)


@pytest.mark.parametrize("bucket_rows", [1, 3, 7, 1000])
def test_ewm_of_one_long_series_equals_pandas_for_any_bucket_size(spark, bucket_rows):
    rng = np.random.default_rng(bucket_rows)
    values = [None if missing else float(v) for v, missing in zip(rng.normal(100, 30, 60), rng.random(60) < 0.4)]
    values[:4], values[20:31], values[40] = [None] * 4, [None] * 11, float("nan")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "date int, sales double").repartition(5)
    got = series.whole_table_ewm(df, series.SeriesSpec(), (1, 7, 14), bucket_rows).orderBy("date").toPandas()
    for span in (1, 7, 14):
        expect = series.ewm_values(np.array(values, dtype="float64"), 2 / (span + 1))
        assert np.allclose(got[f"sales_ewm_{span}"], expect, equal_nan=True)


def test_ewm_of_an_empty_table_and_of_missing_values(spark):
    none = spark.createDataFrame([], "date int, sales double")
    assert series.add_ewm(none, series.SeriesSpec()).collect() == []
    missing = spark.createDataFrame([(1, None), (2, None)], "date int, sales double")
    assert [r.sales_ewm_7 for r in series.add_ewm(missing, series.SeriesSpec()).collect()] == [None, None]


def test_split_sorts_only_order_columns_and_cuts_ties_exactly(spark, monkeypatch):
    sorted_tables, store = [], ordering.staged
    monkeypatch.setattr(ordering, "staged", lambda df, name: sorted_tables.append(df.columns) or store(df, name))
    df = store_days(spark, [(None if k % 3 else "A", D(2023, 1, 1 + k // 95), float(k)) for k in range(100)])
    split = chronological_split(df, ["date"])
    assert {r.split: r["count"] for r in split.groupBy("split").count().collect()} == {"train": 70, "validation": 10, "test": 20}
    assert {r.split for r in split.where(F.col("date") > D(2023, 1, 1)).collect()} == {"test"}
    assert sorted_tables and not any("sales" in columns for columns in sorted_tables)


def test_gaps_are_filled_where_the_rows_lie(spark, monkeypatch):
    rows = [(f"s{s:02d}", D(2023, 1, 1) + dt.timedelta(days=d), float(s * 10 + d)) for s in range(12) for d in range(4)]
    monkeypatch.setattr(ordering, "FILL_BUCKET_ROWS", 8)
    monkeypatch.setattr(ordering, "with_positions", None)  # would sort the wide table once more
    monkeypatch.setattr(ordering, "in_ranges", None)
    got = all_features(store_days(spark, rows)).orderBy("store_id", "date").toPandas()
    lag = pd.DataFrame(rows, columns=["store_id", "date", "sales"]).groupby("store_id")["sales"].shift(3)
    assert got["sales_lag_3"].tolist() == lag.ffill().bfill().tolist()
    assert got["sales_lag_30"].isna().all()
