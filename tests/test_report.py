"""The validation report, approximate profiles, manifest and stream restarts against plain computations."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import landing, quality, store_day
from shelfcast.sources.tables import read_table
from shelfcast.streaming import sales_stream


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_validation_report_matches_pandas(spark, data_dir):
    table = store_day.training_table(spark, data_dir).toPandas()
    got = {(r.section, r.column_name, r.metric): r.value for r in quality.validation_report(spark, data_dir).collect()}
    days = table.date.drop_duplicates().sort_values()
    steps = [(b - a).days for a, b in zip(days, days[1:])]
    expected = {("shape", "", "rows"): len(table), ("shape", "", "columns"): 8, ("quality", "", "duplicate_rows"): table.duplicated().sum(),
                ("time", "", "days"): (days.iloc[-1] - days.iloc[0]).days, ("time", "", "gap_count"): sum(s > 1 for s in steps),
                ("time", "", "max_gap_days"): max([s for s in steps if s > 1], default=0), ("valid", "", "is_valid"): 0,
                ("schema", "product_id", "bad_values"): -1, ("schema", "date", "passed"): 1}
    for name in table.columns:
        expected["quality", name, "null_count"] = table[name].isna().sum()
        expected["quality", name, "unique_values"] = table[name].nunique()
    for name in ("sales", "has_promotion", "quantity_sold", "profit", "customer_traffic"):
        x = table[name].astype(float)
        q1, q3 = x.quantile(0.25), x.quantile(0.75)
        expected |= {("quality", name, m): getattr(x, m)() for m in ("mean", "std", "min", "max")}
        expected["quality", name, "outliers"] = ((x < q1 - 1.5 * (q3 - q1)) | (x > q3 + 1.5 * (q3 - q1))).sum()
    assert {k: got[k] for k in expected} == pytest.approx({k: float(v) for k, v in expected.items()})


def test_approximate_profiles_are_close(spark, data_dir):
    exact = {r.column_name: r for r in quality.column_profile(spark, data_dir).collect()}
    for r in quality.approx_column_profile(spark, data_dir).collect():
        assert r.null_count == exact[r.column_name].null_count
        assert r.approx_unique == pytest.approx(exact[r.column_name].unique_values, rel=0.05)
    exact = {r.column_name: r for r in quality.outliers_iqr(spark, data_dir).collect()}
    for r in quality.approx_outliers_iqr(spark, data_dir).collect():
        assert (r.q1, r.q3) == pytest.approx((exact[r.column_name].q1, exact[r.column_name].q3), rel=0.02)


def test_manifest_counts_stores_and_products(spark, data_dir):
    sales = read_table(spark, data_dir, "store_sales").toPandas()
    row = landing.dataset_manifest(spark, data_dir).first()
    assert (row.n_stores, row.n_products) == (sales.store_id.nunique(), sales.product_id.nunique())


def test_stream_goes_on_where_it_stopped(spark, data_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    sales = read_table(spark, data_dir, "store_sales")
    early = F.col("loaded_at") < F.lit("2022-07-01").cast("timestamp_ntz")
    paths = [f"{work}/{name}" for name in ("source", "checkpoint", "log")]
    for part in (sales.where(early), sales.where(~early)):
        part.coalesce(1).write.mode("append").parquet(paths[0])
        got = sales_stream.store_day_totals_stream(spark, *paths)
    again = sales_stream.store_day_totals_stream(spark, *paths)
    expected = sales.groupBy("date", "store_id").count()
    for result in (got, again):
        assert sorted(map(tuple, result.select("date", "store_id", "lines").collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_stream_reads_a_backlog_of_small_files_together(spark, data_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    read_table(spark, data_dir, "store_sales").repartition(5).write.parquet(f"{work}/source")
    for name, limit, batches in (("together", {}, 1), ("apart", {"files_per_batch": 2}, 3)):
        sales_stream.sales_file_checks_stream(spark, f"{work}/source", f"{work}/{name}-checkpoint", f"{work}/{name}", **limit)
        assert spark.read.parquet(f"{work}/{name}").select("batch_id").distinct().count() == batches
