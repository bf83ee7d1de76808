"""Re-runs, replays and resumes of the jobs that maintain a stored table."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import assemble, feeds
from shelfcast.plans import incremental, store_day
from shelfcast.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def write_tables(spark, data_dir, changed):
    """A data folder that holds the given tables and those of ``data_dir`` for the rest."""
    folder = tempfile.mkdtemp(prefix="changed-")
    for name in ("store_sales", "customer_traffic", "promotions", "landed_files"):
        changed.get(name, read_table(spark, data_dir, name)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_upsert_keeps_the_table_after_every_file(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    state = tempfile.mkdtemp(prefix="upsert-")
    landed = read_table(spark, data_dir, "landed_files")
    early = write_tables(spark, data_dir, {"landed_files": landed.where("landed_at < '2023-01-01'")})
    incremental.upsert_late_files(spark, early, state)
    first = rows(incremental.upsert_late_files(spark, data_dir, state))
    assert first == rows(store_day.training_table(spark, data_dir))
    applied = spark.read.parquet(f"{state}/applied")
    n = applied.count()
    assert rows(incremental.upsert_late_files(spark, data_dir, state)) == first
    assert spark.read.parquet(f"{state}/applied").count() == n
    for position in (n // 3, n - 5):
        files = applied.where(F.col("position") <= position).select("file_id")
        sales, traffic = (read_table(spark, data_dir, t).join(files, "file_id", "left_semi") for t in ("store_sales", "customer_traffic"))
        expected = assemble.store_daily_sales(sales, read_table(spark, data_dir, "promotions"), traffic)
        assert rows(incremental.store_days_as_of(spark, state, position)) == rows(expected)


def test_weekly_rerun_leaves_only_what_it_computed(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="weekly-")
    first = rows(incremental.weekly_training_run(spark, data_dir, 2022, out))
    assert first == rows(store_day.training_table(spark, data_dir).where(F.year("date") == 2022))
    less = write_tables(spark, data_dir, {"store_sales": read_table(spark, data_dir, "store_sales").where("date <> '2022-03-01'")})
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "RUN_SCHEMA", "broken")  # stops the run before it publishes
        with pytest.raises(Exception):
            incremental.weekly_training_run(spark, less, 2022, out)
    assert rows(incremental.read_store_days(spark, out, 2022)) == first
    second = rows(incremental.weekly_training_run(spark, less, 2022, out))
    assert second == [r for r in first if str(r[0]) != "2022-03-01"] and len(second) < len(first)


def test_files_are_compared_once_however_often_lines_are_read(spark, data_root):
    kept = feeds.without_redeliveries(read_table(spark, os.path.join(data_root, "sf0.001"), "store_sales"))
    assert "Aggregate" not in kept._jdf.queryExecution().optimizedPlan().toString()


def test_no_task_rolls_up_many_lines_of_late_files(spark, data_root, monkeypatch):
    data_dir, seen, build = os.path.join(data_root, "sf0.001"), [], incremental.store_day_versions
    monkeypatch.setattr(incremental, "LINES_PER_TASK", 500, raising=False)
    monkeypatch.setattr(incremental, "store_day_versions", lambda sales, *others: seen.append(sales) or build(sales, *others))
    assert rows(incremental.upsert_late_files(spark, data_dir)) == rows(store_day.training_table(spark, data_dir))
    assert seen[0].groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1500
