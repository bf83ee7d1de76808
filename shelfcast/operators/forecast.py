"""Demand forecasts that add up: products to their store, stores to the whole chain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar
from ..session import staged
from .modeling import z_value

KEYS = ["store_id", "product_id"]


def demand_levels(daily: DataFrame, day: str, history_days: int) -> tuple[DataFrame, DataFrame]:
    """Weekday factors of the whole chain, and each store's units on a usual day (``level``) over
    the last ``history_days``, days without sales included."""
    today = F.lit(day).cast("date")
    stores = daily.groupBy("store_id", "date").agg(F.sum("units").alias("units"))
    days = (stores.groupBy("store_id").agg(F.min("date").alias("first"))
            .select("store_id", F.explode(F.sequence(F.greatest("first", F.date_sub(today, history_days - 1)), today)).alias("date"))
            .join(stores, ["store_id", "date"], "left").fillna(0, ["units"]).withColumn("weekday", calendar.day_of_week("date")))
    days = staged(days, "store-days")
    usual = days.groupBy("weekday").agg(F.avg("units").alias("mean"))
    factors = staged(usual.select("weekday", F.coalesce(F.try_divide("mean", F.avg("mean").over(Window.partitionBy())), F.lit(1.0)).alias("factor")), "factors")
    known = days.join(F.broadcast(factors), "weekday")
    levels = known.groupBy("store_id").agg(F.greatest(F.coalesce(F.try_divide(F.sum("units"), F.sum("factor")), F.lit(0.0)), F.lit(0.0)).alias("level"))
    return known, levels


def season_change(daily: DataFrame, day: str, horizon: int, history_days: int) -> Column:
    """How the chain's daily units changed a year ago from the history's days to the forecast
    ones; 1 where the table doesn't reach back that far."""
    then = F.date_sub(F.lit(day).cast("date"), 364)  # the same weekday
    start = F.date_sub(then, history_days)
    before = F.sum(F.when((F.col("date") > start) & (F.col("date") <= then), F.col("units"))) / history_days
    after = F.sum(F.when((F.col("date") > then) & (F.col("date") <= F.date_add(then, horizon)), F.col("units"))) / horizon
    change = F.when((F.min("date") <= start) & (before > 0) & (after > 0), after / before)
    return daily.agg(F.coalesce(change, F.lit(1.0))).scalar()


def coherent_forecast(daily: DataFrame, day: str, horizon: int = 30, history_days: int = 56, levels: Sequence[float] = (0.8, 0.95)) -> DataFrame:
    """Forecast ``units`` of every store and product for ``horizon`` days after ``day``.

    ``daily`` has one row per ``store_id``, ``product_id`` and ``date`` up to ``day``. A store sells
    its recent level times the chain's weekday factor and last year's change of season, and its
    products take their shares of that.
    Store and total forecasts are the sums of their parts; intervals come from how far recent days
    of the same level lay from their fit, and never go below zero.
    """
    today = F.lit(day).cast("date")
    daily = staged(daily.where(F.col("date") <= today), "daily-units")
    known, base = demand_levels(daily, day, history_days)
    fitted = known.join(base, "store_id").withColumn("fit", F.col("level") * F.col("factor"))
    error = F.sqrt(F.avg((F.col("units") - F.col("fit")) * (F.col("units") - F.col("fit"))))
    store_spread = fitted.groupBy("store_id").agg(error.alias("spread"), F.count("*").alias("days"))
    total_spread = fitted.groupBy("date").agg(F.sum("units").alias("units"), F.sum("fit").alias("fit")).agg(error.alias("spread"))

    recent = F.when(F.col("date") > F.date_sub(today, history_days), F.col("units"))
    sold = daily.groupBy(*KEYS).agg(F.greatest(F.sum("units"), F.lit(0)).alias("ever"), F.greatest(F.coalesce(F.sum(recent), F.lit(0)), F.lit(0)).alias("now"),
                                    F.coalesce(F.sum(recent * recent), F.lit(0)).alias("squares"))
    # Recent sales decide a product's share; ten units spread by all of its history keep it above zero.
    totals = sold.groupBy("store_id").agg(F.sum("now").alias("all_now"), F.sum(F.col("ever") + 1).alias("all_ever"))
    share = (F.col("now") + 10 * (F.col("ever") + 1) / F.col("all_ever")) / (F.col("all_now") + 10)
    variance = F.greatest(F.col("squares") / F.col("days") - F.pow(F.col("now") / F.col("days"), 2), F.col("level") * F.col("share"))
    products = (sold.join(totals, "store_id").withColumn("share", share).join(base, "store_id").join(store_spread.drop("spread"), "store_id")
                .withColumn("spread", F.sqrt(variance)))
    factors, season = known.select("weekday", "factor").distinct(), season_change(daily, day, horizon, history_days)
    ahead = (products.select(*KEYS, F.explode(F.sequence(F.date_add(today, 1), F.date_add(today, horizon))).alias("date"),
                             (F.col("level") * F.col("share")).alias("usual"), "spread")
             .withColumn("weekday", calendar.day_of_week("date")).join(F.broadcast(factors), "weekday", "left")
             .select(*KEYS, "date", (F.col("usual") * F.coalesce("factor", F.lit(1.0)) * season).alias("forecast"), "spread"))
    ahead = staged(ahead, "product-forecasts")
    stores = ahead.groupBy("store_id", "date").agg(F.sum("forecast").alias("forecast"))
    total = stores.groupBy("date").agg(F.sum("forecast").alias("forecast")).withColumn("spread", total_spread.scalar())
    none = F.lit(None).cast("string")
    every = (ahead.withColumn("level", F.lit("product"))
             .unionByName(stores.join(store_spread.drop("days"), "store_id").withColumn("product_id", none).withColumn("level", F.lit("store")))
             .unionByName(total.withColumns({"store_id": none, "product_id": none, "level": F.lit("total")})))
    bounds = [bound for share_inside in levels for bound in (
        F.greatest(F.col("forecast") - z_value(share_inside) * F.col("spread"), F.lit(0.0)).alias(f"lower_{round(100 * share_inside)}"),
        (F.col("forecast") + z_value(share_inside) * F.col("spread")).alias(f"upper_{round(100 * share_inside)}"))]
    return every.select("level", "date", *KEYS, "forecast", *bounds)
