"""Forecast horizon, exact quantiles, stored columns and fail-early preparation."""

import glob
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import quality
from shelfcast.plans import landing, modeling
from shelfcast.plans import quality as quality_jobs
from shelfcast.sources.tables import read_day_partitioned, read_sales_range, read_table


def test_horizon_starts_together_and_uses_old_rows(spark, data_root, monkeypatch):
    days = [("a", f"2023-01-{d:02d}", 10.0) for d in range(1, 31)] + [("a", "2020-01-07", 500.0), ("b", "2022-12-27", 7.0)]
    table = spark.createDataFrame(days, "store_id string, date string, sales double").withColumn("date", F.col("date").cast("date"))
    monkeypatch.setattr(modeling, "training_table", lambda *_: table)
    got = {(r.store_id, str(r.date)): r.forecast for r in modeling.batch_forecast_horizon(spark, "").collect()}
    assert min(d for _, d in got) == "2023-01-31" and {s for s, d in got if d == "2023-01-31"} == {"a", "b"}
    assert got["a", "2023-01-31"] > 10 and got["a", "2023-02-01"] == 10  # both Tuesdays and the old row are Tuesdays


@pytest.mark.parametrize("n", [1, 2, 3, 50, 399, 401, 5000])
def test_quantiles_match_numpy_at_any_size(spark, n):
    values = np.random.default_rng(n).normal(size=n).round(2)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = {r.probability: r.value for r in quality.exact_quantiles(df, ["x"], (0.0, 0.25, 0.5, 0.75, 1.0), accuracy=200).collect()}
    assert got == pytest.approx({p: np.quantile(values, p) for p in got}) and len(got) == 5


@pytest.mark.parametrize("most", [3, 100])
def test_wide_brackets_are_narrowed(spark, most):
    rng = np.random.default_rng(most)
    columns = {"spread": rng.normal(size=8000), "ties": rng.integers(0, 5, 8000).astype(float), "mixed": np.where(rng.random(8000) < 0.3, 1.0, rng.random(8000) * 2)}
    df = spark.createDataFrame(pd.DataFrame(columns))
    got = quality.exact_quantiles(df, list(columns), (0.0, 0.25, 0.5, 0.99, 1.0), most=most).collect()
    assert len(got) == 15 and all(r.value == pytest.approx(np.quantile(columns[r.column_name], r.probability)) for r in got)


def test_landed_folders_outside_the_range_are_not_read(spark, data_root):
    data_dir, path = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="landed-") + "/sales"
    landing.land_sales_partitions(spark, data_dir, path)
    got = read_day_partitioned(spark, path, "store_sales", "2022-12-30", "2023-01-02")
    expect = read_sales_range(spark, data_dir, "2022-12-30", "2023-01-02")
    assert got.count() == expect.count() > 0 and got.exceptAll(expect).isEmpty()
    # Folders of other days are replaced by files that can't be read.
    for folder in glob.glob(f"{path}/year=2023/month=0[5-9]/day=*"):
        for file in glob.glob(f"{folder}/*.parquet"):
            with open(file, "w") as broken:
                broken.write("no table")
    assert read_day_partitioned(spark, path, "store_sales", "2022-12-30", "2023-01-02").count() == expect.count()


def test_stored_columns_count(spark, data_root):
    folder = tempfile.mkdtemp(prefix="stored-")
    for name in ("promotions", "store_events", "customer_traffic"):
        read_table(spark, os.path.join(data_root, "sf0.001"), name).withColumn("added", F.lit(1)).write.parquet(f"{folder}/{name}.parquet")
    assert all(r.columns[-1] == "added" for r in quality_jobs.table_shapes(spark, folder).collect())
    read_table(spark, os.path.join(data_root, "sf0.001"), "store_sales").drop("date").write.parquet(f"{folder}/store_sales.parquet")
    with pytest.raises(ValueError, match="date"):
        modeling.prepare_data(spark, folder)
