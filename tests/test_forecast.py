"""Demand forecasts: sums that agree, no use of later days, and accuracy on held-back days."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.config import ForecastSettings, Settings
from shelfcast.operators.forecast import coherent_forecast
from shelfcast.plans import demand, modeling, quality, store_day

DAY = dt.date(2023, 12, 1)


def test_forecasts_add_up_and_beat_last_week(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = demand.coherent_demand_forecast(spark, data_dir, str(DAY)).toPandas()
    products, stores, total = (got[got.level == level] for level in ("product", "store", "total"))
    assert len(total) == 30 and not got[["level", "date", "store_id", "product_id"]].duplicated().any()
    by_store = products.groupby(["store_id", "date"]).forecast.sum()
    assert np.allclose(by_store, stores.set_index(["store_id", "date"]).forecast[by_store.index], rtol=1e-6)
    assert np.allclose(stores.groupby("date").forecast.sum().sort_index(), total.set_index("date").forecast.sort_index(), rtol=1e-6)
    assert (got.lower_95 <= got.lower_80).all() and (got.lower_80 <= got.upper_80).all() and (got.upper_80 <= got.upper_95).all() and (got.forecast >= 0).all()
    units = {(r.store_id, r.date): float(r.units) for r in store_day.product_daily_sales(spark, data_dir)
             .groupBy("store_id", "date").agg(F.sum("quantity_sold").alias("units")).collect()}
    true = np.array([units.get((r.store_id, r.date), 0) for r in stores.itertuples()])
    week = np.array([units.get((r.store_id, DAY - dt.timedelta(days=6 - ((r.date - DAY).days - 1) % 7)), 0) for r in stores.itertuples()])
    assert np.mean((true - stores.forecast) ** 2) < np.mean((true - week) ** 2)
    assert ((true >= stores.lower_80) & (true <= stores.upper_80)).mean() >= 0.7 and ((true >= stores.lower_95) & (true <= stores.upper_95)).mean() >= 0.85


def test_later_days_change_nothing(spark):
    known = [(s, p, DAY - dt.timedelta(days=k), u) for s, p, u in (("a", "x", 4), ("a", "y", 2), ("b", "x", 0), ("c", "z", -3)) for k in range(70)]
    later = [("a", "x", DAY + dt.timedelta(days=3), 10_000), ("new", "x", DAY + dt.timedelta(days=1), 5)]
    schema = "store_id string, product_id string, date date, units long"
    one, two = ({tuple(r) for r in coherent_forecast(spark.createDataFrame(rows, schema), str(DAY), horizon=2).collect()} for rows in (known, known + later))
    assert one == two and len(one) == 2 * (4 + 3 + 1)
    level = {(r[2], r[3]): r[4] for r in one if r[0] == "product"}
    assert level["a", "x"] == pytest.approx(4, abs=0.1) and level["a", "y"] == pytest.approx(2, abs=0.1) and level["c", "z"] == 0


def test_forecaster_is_watched_by_month(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    few = Settings(forecast=ForecastSettings(gbt_trees=8, gbt_depth=4, gbt_learning_rate=0.4))
    got = modeling.monitor_forecaster(spark, data_dir, out_dir=str(tmp_path), settings=few).orderBy("month").collect()
    table = store_day.training_table(spark, data_dir).toPandas()
    new = table[[d.year == 2023 for d in table.date]]
    months = [d.replace(day=1) for d in new.date]
    assert (tmp_path / "model").exists() and [r.month for r in got] == sorted(set(months)) and sum(r.rows for r in got) == len(new)
    previous = table.sort_values("date").groupby("store_id").sales.shift()[new.index]
    assert sum(r.rows * r.rmse ** 2 for r in got) / len(new) <= np.mean((new.sales - previous) ** 2)
    assert all(r.accuracy_alert == (r.rmse > 1000 or r.mae > 500 or (r.mape or 0) > 0.2 or r.r2 < 0.8) for r in got)

    def gap(old, month):  # largest distance of the two distribution functions
        values = np.unique(np.concatenate([old, month]))
        return np.abs(np.searchsorted(np.sort(old), values, side="right") / len(old) - np.searchsorted(np.sort(month), values, side="right") / len(month)).max()

    columns, old = quality.STORE_DAY_NUMERIC, table[[d.year == 2022 for d in table.date]]
    for r in got:
        rows = new[[m == r.month for m in months]]
        assert r.drifted_columns == [c for c in columns if gap(old[c].dropna().astype(float), rows[c].dropna().astype(float)) > 0.1]


def test_own_sales_are_no_feature(spark):
    rows = [("a", dt.date(2022, 1, 1) + dt.timedelta(days=k), float(k), 0.5, k, 1.0, k, 0) for k in range(20)]
    schema = "store_id string, date date, sales double, has_promotion double, quantity_sold long, profit double, customer_traffic long, is_holiday int"
    changed = [(*r[:2], r[2] + 99 * (r[1] == dt.date(2022, 1, 9)), *r[3:]) for r in rows]
    one, two = ({r.date: r.asDict() | {"sales": 0} for r in modeling.known_before(spark.createDataFrame(x, schema)).collect()} for x in (rows, changed))
    assert {d for d in one if one[d] != two[d]} == {d for d in one if d > dt.date(2022, 1, 9)}


def test_backtest_and_comparison(spark, data_root, tmp_path):
    data_dir, few = os.path.join(data_root, "sf0.001"), ForecastSettings(gbt_trees=8, gbt_depth=4, gbt_learning_rate=0.4)
    folds = modeling.forecast_backtest(spark, data_dir, few).orderBy("fold").collect()
    n = store_day.training_table(spark, data_dir).count()
    size = n // 6
    assert [(r.fold, r.train_rows, r.validation_rows) for r in folds] == [(k, n - (6 - k) * size, size) for k in range(1, 6)]
    assert sum(r.rmse for r in folds) <= sum(r.naive_rmse for r in folds)
    got = modeling.compare_forecasters(spark, data_dir, str(tmp_path), few).collect()
    rmse = {(r.candidate, r.split): r.rmse for r in got}
    assert len(got) == len(rmse) == 6 and len({r.n for r in got if r.split == "test"}) == 1
    best = min(("depth_6", "leaves_31", "previous"), key=lambda c: rmse[c, "validation"])
    assert {r.candidate for r in got if r.chosen} == {best} and (tmp_path / "metrics").exists()
    assert max(rmse["depth_6", "validation"], rmse["leaves_31", "validation"]) <= 1.3 * rmse["previous", "validation"]
