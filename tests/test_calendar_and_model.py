"""Calendar rules, landing round trips, splits and the feature ranking."""

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from shelfcast.functions import calendar
from shelfcast.operators import modeling
from shelfcast.sources import landing
from shelfcast.sources.schemas import SCHEMAS

HOLIDAYS_2021 = ["01-01", "01-18", "02-15", "05-31", "06-18", "06-19", "07-04", "07-05", "09-06", "10-11",
                 "11-11", "11-25", "12-24", "12-25", "12-31"]


def test_federal_holidays_of_2021(spark):
    days = spark.range(365).select(F.date_add(F.lit(dt.date(2021, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = sorted(r[0].strftime("%m-%d") for r in
                 days.where(calendar.is_federal_holiday("d") == 1).collect())
    assert got == HOLIDAYS_2021


def test_weekday_and_seasonality_examples(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2021, 6, 20),), (dt.date(2021, 11, 26),)], "d date")
    rows = df.select("d", calendar.day_of_week("d").alias("dow"), calendar.weekday_factor("d").alias("w"),
                     *[calendar.seasonality_factor("d", F.lit(p)).alias(p) for p in
                       ("holiday", "summer", "winter", "spring", "back_to_school", "fitness", "clearance")]).collect()
    first = rows[0]
    assert (first["dow"], first["w"], first["holiday"], first["fitness"], first["clearance"]) == (4, 1.1, 1.3, 1.5, 1.0)
    assert abs(rows[1]["summer"] - 1.4) < 1e-3 and rows[2]["holiday"] > 1.2


def test_day_partitions_round_trip_and_rerun(spark):
    rows = [(dt.date(2024, 2, 29), "s1", 3, 1.0, True, 1, dt.datetime(2024, 3, 1, 2, 0)),
            (dt.date(2024, 2, 29), "s1", 3, 1.0, True, 1, dt.datetime(2024, 3, 1, 2, 0)),
            (dt.date(2023, 12, 31), None, None, None, None, 2, dt.datetime(2024, 1, 9, 2, 0))]
    df = spark.createDataFrame(rows, SCHEMAS["customer_traffic"])
    out = os.path.join(tempfile.mkdtemp(prefix="land-"), "traffic")
    landing.write_day_partitions(df, out)
    landing.write_day_partitions(df, out)
    back = landing.read_day_partitions(spark, out, "customer_traffic")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert sorted(os.listdir(os.path.join(out, "year=2024"))) == ["month=02"]


def test_weekly_snapshot_shares_folder_across_year_end(spark):
    rows = [(dt.date(2023, 1, 1), "s", "p", 5, 2, 1, dt.datetime(2023, 1, 2)),
            (dt.date(2023, 12, 31), "s", "p", 6, 2, 2, dt.datetime(2024, 1, 1)),
            (dt.date(2023, 12, 30), "s", "p", 7, 2, 2, dt.datetime(2024, 1, 1))]
    out = os.path.join(tempfile.mkdtemp(prefix="snap-"), "inventory")
    landing.write_weekly_snapshot(spark.createDataFrame(rows, SCHEMAS["inventory"]), out)
    back = landing.read_weekly_snapshot(spark, out).collect()
    assert sorted((r["date"], r["year"], r["week"]) for r in back) == [
        (dt.date(2023, 1, 1), 2023, 52), (dt.date(2023, 12, 31), 2023, 52)]
    assert os.listdir(out) and os.listdir(os.path.join(out, "year=2023")) == ["week=52"]


def test_split_is_disjoint_complete_and_ordered(spark):
    rows = [(dt.date(2021, 1, 1) + dt.timedelta(days=d), f"s{s}", float(d)) for d in range(7) for s in range(3)]
    df = spark.createDataFrame(rows, "date date, store_id string, sales double")
    out = sorted(modeling.chronological_split(df).collect(), key=lambda r: (r["date"], r["store_id"]))
    splits = [r["split"] for r in out]
    n = len(rows)
    n_train, n_val = int(n * (1 - 0.2 - 0.1)), int(n * 0.1)
    assert splits == ["train"] * n_train + ["validation"] * n_val + ["test"] * (n - n_train - n_val)


def test_planted_signal_ranks_first(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        sales = float(rng.normal(100, 20))
        rows.append((dt.date(2021, 1, 1), sales, sales + float(rng.normal(0, 0.01)),
                     float(rng.normal()), float(rng.normal())))
    df = spark.createDataFrame(rows, "date date, sales double, signal double, noise_a double, noise_b double")
    ranked = modeling.rank_features(df, "sales").orderBy("rank").collect()
    assert ranked[0]["feature"] == "signal" and ranked[0]["rank"] == 1
    assert {r["feature"] for r in ranked} <= {"signal", "noise_a", "noise_b"}


def test_learning_rows_of_one_file_are_spread_evenly(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="spread-"), "rows")
    spark.range(5000).select("id", (F.col("id") % 7).alias("a")).coalesce(1).write.parquet(path)
    stored = spark.read.parquet(path)
    sizes = [r["count"] for r in modeling.spread(stored, 1000).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 5 and max(sizes) < 1100 and sum(sizes) == 5000
    assert modeling.spread(stored, 1000, most_tasks=2).rdd.getNumPartitions() == 2
    assert modeling.spread(stored, 5000) is stored


def test_boosted_trees_take_a_task_per_core(spark, monkeypatch):
    from shelfcast.config import ForecastSettings
    spread, tasks = modeling.spread, []

    def spread_thinly(df, most_tasks=None):
        dealt = spread(df, 10, most_tasks)
        tasks.append(dealt.rdd.getNumPartitions())
        return dealt

    monkeypatch.setattr(modeling, "spread", spread_thinly)
    rows = spark.range(400).select("id", (F.col("id") % 7).cast("double").alias("sales"))
    for most in (modeling.MOST_ROWS_PER_TASK, 40):
        monkeypatch.setattr(modeling, "MOST_ROWS_PER_TASK", most)
        modeling.fit_gbt(rows, "sales", ["id"], ForecastSettings(gbt_trees=1, gbt_depth=1))
    assert tasks == [spark.sparkContext.defaultParallelism, 10]
