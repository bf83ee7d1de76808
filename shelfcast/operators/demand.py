"""Rule-based demand drivers re-aimed at the user's own tables: line economics, promotion
uplift, store-event impact, seasonality, traffic and a noise-free baseline forecast,
plus the expansion of campaign plans and renovation intervals into daily rows.

Dimension tables (stores, products, per-day promotion and event summaries) are joined
by key; AQE broadcasts them when their measured size is under the broadcast threshold
and keeps a sort-merge join otherwise, so a catalog that outgrows memory still runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import calendar
from ..session import staged
from .assemble import MONEY

CALENDAR_START = "2022-01-01"
CALENDAR_END = "2023-12-31"

# Demand multiplier of the store size.
SIZE_FACTORS = (("large", 1.0), ("medium", 0.7), ("small", 0.5))
# Default impact of each store-event type, and the order in which a day's events win.
EVENT_PRIORITY = ("closure", "renovation")


def _date(value) -> Column:
    return F.lit(dt.date.fromisoformat(str(value)))


def line_economics(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Recompute revenue, cost and profit of each line from the catalog price and margin.

    revenue = qty * price * (1 - discount); cost = qty * price * (1 - margin);
    profit = revenue - cost. Lines whose product is not in the catalog are dropped.
    """
    catalog = products.select("product_id", "price", "margin")
    gross = F.col("quantity_sold") * F.col("price")
    return (sales.join(catalog, "product_id", "inner")
            .select("date", "store_id", "product_id", "file_id", "quantity_sold",
                    "discount_percent", "price", "margin",
                    (gross * (1 - F.col("discount_percent"))).alias("revenue"),
                    (gross * (1 - F.col("margin"))).alias("cost"))
            .withColumn("profit", F.col("revenue") - F.col("cost")))


def positive_sales(sales: DataFrame) -> DataFrame:
    """Lines with a quantity above zero (null, zero and negative quantities dropped)."""
    return sales.where(F.col("quantity_sold") > 0)


def days_of_supply(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Stock count divided by that day's units sold (at least 1), per inventory row."""
    sold = (sales.where(F.col("quantity_sold").isNotNull())
            .groupBy("date", "store_id", "product_id")
            .agg(F.sum("quantity_sold").alias("units_sold")))
    return (inventory.join(sold, ["date", "store_id", "product_id"], "left")
            .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("bigint"))
            .withColumn("days_of_supply",
                        F.col("inventory_level") / F.greatest(F.lit(1), F.col("units_sold")))
            .select(*inventory.columns, "units_sold", "days_of_supply"))


def first_promotion(promotions: DataFrame) -> DataFrame:
    """The first listed promotion (smallest ``promo_id``) of each product and day."""
    return (promotions
            .groupBy(calendar.day_of("date").alias("date"), "product_id")
            .agg(F.min_by("discount_percent", "promo_id").alias("promo_discount")))


def promotion_uplift(keys: DataFrame, promotions: DataFrame) -> DataFrame:
    """Uplift 1 + 3 * discount of the first promotion of each (date, product_id) in
    ``keys``; without a promotion the discount is 0 and the uplift 1."""
    first = first_promotion(promotions).withColumn("_has", F.lit(True))
    joined = keys.join(first, ["date", "product_id"], "left")
    discount = F.when(F.col("_has"), F.col("promo_discount")).otherwise(F.lit(0.0))
    return (joined.withColumn("promo_discount", discount)
            .withColumn("uplift", 1 + 3 * F.col("promo_discount"))
            .drop("_has"))


def store_event_impact(keys: DataFrame, events: DataFrame) -> DataFrame:
    """Demand factor 1 + impact of each (date, store_id) in ``keys``.

    A day's events are ranked closure, renovation, then any other type; the winning
    type's smallest non-null impact is used. No event: impact 0 and factor 1.
    """
    rank = F.coalesce(*[F.when(F.col("event_type") == t, F.lit(i)) for i, t in enumerate(EVENT_PRIORITY)],
                      F.lit(len(EVENT_PRIORITY)))
    per_type = (events
                .groupBy("store_id", calendar.day_of("date").alias("date"), "event_type")
                .agg(F.min("impact").alias("impact"))
                .withColumn("_rank", rank))
    # Ties in rank (several "other" types) break by type name so the pick is deterministic.
    winner = (per_type.groupBy("store_id", "date")
              .agg(F.min_by(F.struct("event_type", "impact"),
                            F.struct("_rank", "event_type")).alias("_w"))
              .select("store_id", "date", F.col("_w.event_type").alias("event_type"),
                      F.col("_w.impact").alias("impact"), F.lit(True).alias("_has")))
    joined = keys.join(winner, ["date", "store_id"], "left")
    impact = F.when(F.col("_has"), F.col("impact")).otherwise(F.lit(0.0))
    return (joined.withColumn("impact", impact)
            .withColumn("event_factor", 1 + F.col("impact"))
            .drop("_has"))


def calendar_days(start=CALENDAR_START, end=CALENDAR_END) -> Column:
    """Array of every date in ``[start, end]``."""
    return F.sequence(_date(start), _date(end))


def calendar_grid(store_days: DataFrame, stores: DataFrame, value: str = "sales",
                  start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Every store of ``stores`` on every day of the range, with ``value`` from the
    store-day table or 0 and ``observed`` telling which.

    The spine is made by exploding each store's date sequence (no cross join); it is
    joined to the store-day table by (date, store_id).
    """
    spine = stores.select("store_id").distinct().withColumn("date", F.explode(calendar_days(start, end)))
    observed = store_days.select("date", "store_id", value).withColumn("observed", F.lit(True))
    return (spine.join(observed, ["date", "store_id"], "left")
            .select("date", "store_id",
                    F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias(value),
                    F.coalesce("observed", F.lit(False)).alias("observed")))


def seasonality_table(products: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Seasonal multiplier of every catalog product on every day of the range."""
    return (products.select("product_id", "seasonality")
            .withColumn("date", F.explode(calendar_days(start, end)))
            .select("product_id", "date", "seasonality",
                    calendar.seasonality_factor("date", "seasonality").alias("factor")))


def weekday_factors(dates: DataFrame) -> DataFrame:
    """Day-of-week multiplier of each distinct date."""
    return (dates.select("date").where(F.col("date").isNotNull()).distinct()
            .select("date", calendar.day_of_week("date").alias("dayofweek"),
                    calendar.weekday_factor("date").alias("weekday_factor")))


def size_factor(size: Column) -> Column:
    out = None
    for name, value in SIZE_FACTORS:
        out = (F.when(size == name, F.lit(value)) if out is None
               else out.when(size == name, F.lit(value)))
    return out


def weather_by_store_day(traffic: DataFrame) -> DataFrame:
    """Mean reported weather factor per (date, store_id), over non-null reports."""
    return (traffic.where(F.col("weather_impact").isNotNull())
            .groupBy("date", "store_id")
            .agg(F.avg("weather_impact").alias("weather_impact")))


def baseline_traffic(stores: DataFrame, weather: DataFrame, events: DataFrame,
                     start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Expected visitors (date, store_id, expected_traffic) of every store on every day of the
    range from its opening on: base traffic x weekday factor x 1.3 on federal holidays x
    weather factor clamped to [0.5, 1.2] x store-event factor, cut to whole visitors.

    ``weather`` holds one ``weather_impact`` per (date, store_id); days without a report count
    as 1. An event of unknown impact leaves the day's traffic null.
    """
    first = F.greatest(F.col("opened_on"), _date(start))
    days = (stores.where(first <= _date(end)).select("store_id", "base_traffic", F.explode(F.sequence(first, _date(end))).alias("date"))
            .join(weather.select("date", "store_id", "weather_impact"), ["date", "store_id"], "left"))
    holiday = F.when(calendar.is_federal_holiday("date") == 1, 1.3).otherwise(1.0)
    reported = F.least(F.greatest(F.coalesce("weather_impact", F.lit(1.0)), F.lit(0.5)), F.lit(1.2))
    traffic = F.col("base_traffic") * calendar.weekday_factor("date") * holiday * reported * F.col("event_factor")
    return store_event_impact(days, events).select("date", "store_id", traffic.cast("bigint").alias("expected_traffic"))


def baseline_demand(keys: DataFrame, stores: DataFrame, products: DataFrame,
                    promotions: DataFrame, traffic: DataFrame) -> DataFrame:
    """Noise-free expected units per (date, store_id, product_id) of ``keys``.

    expected_quantity = expected traffic x 0.001 x size factor / (1 + price / 100)
    x seasonality factor x promotion uplift; expected_units is its floor. ``traffic`` comes
    from ``baseline_traffic``. Rows whose store or product is unknown, or whose store-day has
    no row there, are dropped; unknown traffic or size and a first promotion without a
    discount leave the forecast null.
    """
    uplift = promotion_uplift(keys.select("date", "product_id").distinct(), promotions)
    out = (keys.select("date", "store_id", "product_id")
           .join(traffic, ["date", "store_id"], "inner")
           .join(stores.select("store_id", "size"), "store_id", "inner")
           .join(products.select("product_id", "price", "seasonality"), "product_id", "inner")
           .join(uplift, ["date", "product_id"], "left"))
    quantity = (F.col("expected_traffic") * 0.001 * size_factor(F.col("size"))
                * (1 / (1 + F.col("price") / 100))
                * calendar.seasonality_factor("date", "seasonality")
                * F.col("uplift"))
    return (out.withColumn("expected_quantity", quantity)
            .select("date", "store_id", "product_id", "expected_quantity",
                    F.floor("expected_quantity").cast("bigint").alias("expected_units")))


def expand_intervals(df: DataFrame, start_col: str, days_col: str,
                     start=CALENDAR_START, end=CALENDAR_END, date_col: str = "date") -> DataFrame:
    """One row per covered day of each (start, duration) interval, cut to the range.

    Empty and negative durations give nothing (``sequence`` would count down).
    """
    first = F.greatest(F.col(start_col), _date(start))
    last = F.least(F.date_add(F.col(start_col), F.col(days_col) - 1), _date(end))
    valid = (F.col(days_col) >= 1) & (first <= last)
    return (df.where(valid)
            .withColumn(date_col, F.explode(F.sequence(first, last))))


def promotion_calendar(campaigns: DataFrame, products: DataFrame,
                       start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Promoted product days of a campaign plan.

    A campaign counts if it starts inside the range and lasts at least one day; its
    days are cut at the range end. Each distinct listed product that exists in the
    catalog gets one row per day.
    """
    counted = campaigns.where(F.col("start_date").between(_date(start), _date(end))
                              & (F.col("duration_days") >= 1))
    listed = (counted.select("campaign_id", "campaign_name", "start_date", "duration_days",
                             "discount_percent", F.explode(F.array_distinct("product_ids")).alias("product_id"))
              .join(products.select("product_id"), "product_id", "left_semi"))
    days = expand_intervals(listed, "start_date", "duration_days", start, end)
    return days.select("date", "product_id", "campaign_id", "campaign_name", "discount_percent")


def renovation_days(renovations: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Daily store events of planned renovation intervals, cut to the range."""
    return (expand_intervals(renovations, "start_date", "duration_days", start, end)
            .select("plan_id", "store_id", "date", "impact"))


def reorder_alerts(inventory: DataFrame) -> DataFrame:
    """Distinct stock counts at or below their reorder point."""
    return (inventory
            .where(F.col("inventory_level").isNotNull() & F.col("reorder_point").isNotNull()
                   & (F.col("inventory_level") <= F.col("reorder_point")))
            .select("date", "store_id", "product_id", "inventory_level", "reorder_point")
            .distinct())


def holiday_flags(dates: DataFrame) -> DataFrame:
    """``is_holiday`` (1/0) for every distinct date."""
    return (dates.select("date").where(F.col("date").isNotNull()).distinct()
            .withColumn("is_holiday", calendar.is_federal_holiday("date")))




def replenishment_plan(inventory: DataFrame, sales: DataFrame, day: str, demand_days: int = 28, cover_days: int = 30) -> DataFrame:
    """An order for every stocked store and product, as of ``day``.

    The last count that has both measures holds, less the units sold since. Where stock has come
    down to the reorder point, the order brings it back there with ``cover_days`` of the mean
    demand of the last ``demand_days`` on top. ``sales`` are lines that count once.
    """
    keys, today = ["store_id", "product_id"], F.lit(day).cast("date")
    newest = F.struct("date", "loaded_at", "file_id", -F.col("inventory_level"), -F.col("reorder_point"))
    counts = (inventory.where((F.col("date") <= today) & F.col("inventory_level").isNotNull() & F.col("reorder_point").isNotNull())
              .groupBy(*keys).agg(F.max_by(F.struct(F.col("date").alias("counted_on"), "inventory_level", "reorder_point"), newest).alias("c"))
              .select(*keys, "c.*"))
    # One row per store, product and day before the join, however many lines a day has.
    units = sales.where(F.col("date") <= today).groupBy(*keys, "date").agg(F.sum("quantity_sold").alias("units"))
    sold = (counts.join(units, keys, "left").groupBy(*keys, "counted_on", "inventory_level", "reorder_point").agg(
        F.coalesce(F.sum(F.when(F.col("date") > F.col("counted_on"), F.col("units"))), F.lit(0)).alias("since"),
        F.coalesce(F.sum(F.when(F.col("date") > F.date_sub(today, demand_days), F.col("units"))), F.lit(0)).alias("recent")))
    stock, demand = F.col("stock"), F.col("daily_demand")
    order = F.when(stock <= F.col("reorder_point"), F.ceil(F.col("reorder_point") + cover_days * demand - stock)).otherwise(0)
    return (sold.withColumn("stock", F.col("inventory_level") - F.col("since"))
            .withColumn("daily_demand", F.greatest("recent", F.lit(0)) / float(demand_days))
            .select(*keys, "counted_on", "stock", "reorder_point", "daily_demand",
                    F.when(demand > 0, F.greatest(stock, F.lit(0)) / demand).alias("days_left"), order.cast("bigint").alias("order_units")))


def campaign_results(campaigns: DataFrame, promotions: DataFrame, sales: DataFrame, usual_days: int = 28) -> DataFrame:
    """Units, revenue and profit of each campaign's products on their promoted days, and the
    uplift over their usual demand beside the one that the demand rule assumes.

    Usual demand is the mean of the ``usual_days`` before the campaign without any promotion of
    the product, days without sales included. ``sales`` are clean lines.
    """
    keys = ["campaign_id", "product_id"]
    daily = staged(sales.groupBy("product_id", "date").agg(
        F.sum("quantity_sold").alias("units"), *[F.sum(F.col(c).cast(MONEY)).alias(c) for c in ("revenue", "profit")]), "product-days")
    promoted = promotions.select("product_id", F.to_date("date").alias("date"), "promotion_type").distinct()
    plan = campaigns.select("campaign_id", "campaign_name", "start_date", "duration_days", "discount_percent")
    days = (promoted.join(plan, F.col("promotion_type") == F.col("campaign_name"))
            .where((F.col("date") >= F.col("start_date")) & (F.col("date") < F.date_add("start_date", F.col("duration_days"))))
            .drop("promotion_type", "duration_days"))
    brought = days.join(daily, ["product_id", "date"], "left").groupBy(*keys, "campaign_name", "start_date", "discount_percent").agg(
        F.count("*").alias("promoted_days"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("units", "revenue", "profit")])
    before = (brought.select(*keys, F.explode(F.sequence(F.date_sub("start_date", usual_days), F.date_sub("start_date", 1))).alias("date"))
              .where(F.col("date") >= daily.agg(F.min("date")).scalar())
              .join(promoted.select("product_id", "date"), ["product_id", "date"], "left_anti")
              .join(daily.select("product_id", "date", "units"), ["product_id", "date"], "left")
              .groupBy(*keys).agg(F.avg(F.coalesce("units", F.lit(0))).alias("usual_units")))
    uplift = F.when(F.col("usual_units") != 0, F.col("units") / (F.col("promoted_days") * F.col("usual_units")))
    return brought.join(before, keys, "left").select(
        "campaign_id", "campaign_name", "product_id", "promoted_days", "units", F.col("revenue").cast("double").alias("revenue"),
        F.col("profit").cast("double").alias("profit"), "usual_units", uplift.alias("uplift"), (1 + 3 * F.col("discount_percent")).alias("rule_uplift"))
