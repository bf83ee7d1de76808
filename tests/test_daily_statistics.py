"""Mergeable statistics against one pass over all lines, and the taking in of single files."""

import os
import tempfile

import duckdb
import pytest

from shelfcast.plans import incremental
from shelfcast.sources.tables import read_table

MEASURES = incremental.SALES_MEASURES


def one_pass(path):
    return {(r[0], r[1]): r[2:] for c in MEASURES for r in duckdb.sql(
        f"""SELECT date_trunc('month', date)::DATE, '{c}', count(*), count(*) - count({c}), avg({c}), stddev_samp({c}), min({c}), max({c}),
                   count(DISTINCT {c}), list({c}::DOUBLE) FILTER (WHERE {c} IS NOT NULL) FROM '{path}' GROUP BY 1""").fetchall()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_equals_one_pass_after_any_files(spark, data_root, folder):
    data_dir, state, early = os.path.join(data_root, folder), tempfile.mkdtemp(prefix="profile-"), tempfile.mkdtemp(prefix="early-")
    sales = read_table(spark, data_dir, "store_sales")
    sales.where("file_id % 3 = 0").write.parquet(f"{early}/store_sales.parquet")
    incremental.incremental_column_profile(spark, early, state)
    first = incremental.incremental_column_profile(spark, data_dir, state).collect()
    assert sorted(incremental.incremental_column_profile(spark, data_dir, state).drop("approx_median").collect()) == sorted(r[:-1] for r in map(tuple, first))
    expect = one_pass(f"{data_dir}/store_sales.parquet")
    assert {(r.month, r.column_name) for r in first} == set(expect)
    for r in first:
        rows, nulls, mean, std, low, high, distinct, values = expect[r.month, r.column_name]
        assert (r.row_count, r.null_count, r.min, r.max) == (rows, nulls, low, high)
        assert (r.mean, r.std) == (pytest.approx(mean, rel=1e-9), pytest.approx(std, rel=1e-6, abs=1e-9))
        assert r.approx_unique == pytest.approx(distinct, rel=0.1)
        if values:
            assert sum(v < r.approx_median for v in values) <= 0.52 * len(values) >= sum(v > r.approx_median for v in values)
        else:
            assert r.approx_median is None


def test_known_files_are_not_read_again(spark, data_root):
    sales = read_table(spark, os.path.join(data_root, "sf0.001"), "store_sales")
    state, data_dir = tempfile.mkdtemp(prefix="profile-"), tempfile.mkdtemp(prefix="changed-")
    file_id = sales.agg({"file_id": "max"}).first()[0]
    sales.where(sales.file_id < file_id).write.parquet(f"{data_dir}/store_sales.parquet")
    before = {tuple(r[:4]) for r in incremental.incremental_column_profile(spark, data_dir, state).collect()}
    # The earlier files come back empty, but their statistics stay.
    later = tempfile.mkdtemp(prefix="changed-")
    sales.where(sales.file_id < 0).write.parquet(f"{later}/store_sales.parquet")
    assert {tuple(r[:4]) for r in incremental.incremental_column_profile(spark, later, state).collect()} == before


def test_store_day_statistics_build_only_days_with_new_files(spark, data_root):
    data_dir, state = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="days-")
    early, tables = tempfile.mkdtemp(prefix="early-"), ("store_sales", "customer_traffic", "promotions")
    sales, traffic, promotions = (read_table(spark, data_dir, t) for t in tables)
    late_days = ("2022-03-05", "2023-07-01")
    late = {name: t.where(t.date.isin(*late_days)).select("file_id").distinct() for name, t in (("store_sales", sales), ("customer_traffic", traffic))}
    for name, t in (("store_sales", sales), ("customer_traffic", traffic)):
        t.join(late[name], "file_id", "left_anti").write.parquet(f"{early}/{name}.parquet")
    promotions.write.parquet(f"{early}/promotions.parquet")
    incremental.mean_shift(spark, early, state)
    merged = sorted(incremental.mean_shift(spark, data_dir, state).collect())
    whole = sorted(incremental.mean_shift(spark, data_dir).collect())
    assert len(whole) == 5
    for got, expect in zip(merged, whole):
        assert (got.column_name, got.flagged) == (expect.column_name, expect.flagged)
        assert tuple(got[1:4]) == pytest.approx(tuple(expect[1:4]), rel=1e-9)
    built = spark.read.parquet(f"{state}/statistics/*").groupBy("run").agg({"date": "count"}).collect()
    touched = sales.join(late["store_sales"], "file_id", "left_semi").select("date").union(
        traffic.join(late["customer_traffic"], "file_id", "left_semi").select("date")).distinct().count()
    assert {r.run: r[1] for r in built}[2] <= 5 * touched < {r.run: r[1] for r in built}[1]
