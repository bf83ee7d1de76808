"""Jobs over demand drivers: economics, uplift, events, calendars and the baseline forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import assemble, demand, feeds, forecast
from ..sources.tables import read_table
from .store_day import product_daily_sales, training_table


def line_economics(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and profit of each sales line recomputed from the catalog."""
    return demand.line_economics(read_table(spark, root, "store_sales"), read_table(spark, root, "products"))


def positive_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with a positive quantity."""
    return demand.positive_sales(read_table(spark, root, "store_sales"))


def days_of_supply(spark: SparkSession, root: str) -> DataFrame:
    """Days of supply of each stock count from that day's units sold."""
    return demand.days_of_supply(read_table(spark, root, "inventory"), read_table(spark, root, "store_sales"))


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Uplift of the first listed promotion of each sold product and day."""
    keys = (read_table(spark, root, "store_sales").select("date", "product_id")
            .where(F.col("date").isNotNull() & F.col("product_id").isNotNull()).distinct())
    return demand.promotion_uplift(keys, read_table(spark, root, "promotions")) \
        .select("date", "product_id", "promo_discount", "uplift")


def store_event_impact(spark: SparkSession, root: str) -> DataFrame:
    """Demand factor of the winning store event of each store-day of the training table."""
    keys = training_table(spark, root).select("date", "store_id")
    return demand.store_event_impact(keys, read_table(spark, root, "store_events")) \
        .select("date", "store_id", "event_type", "impact", "event_factor")


def calendar_grid(spark: SparkSession, root: str, start: str = demand.CALENDAR_START,
                  end: str = demand.CALENDAR_END) -> DataFrame:
    """Every store on every calendar day with its sales, or 0 when the day has no row."""
    return demand.calendar_grid(training_table(spark, root), read_table(spark, root, "stores"),
                                start=start, end=end)


def seasonality_factor(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal multiplier of every catalog product on every calendar day."""
    return demand.seasonality_table(read_table(spark, root, "products"))


def weekday_factor(spark: SparkSession, root: str) -> DataFrame:
    """Day-of-week multiplier of each footfall day."""
    return demand.weekday_factors(read_table(spark, root, "customer_traffic"))


def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Federal holiday flag of each sale day."""
    return demand.holiday_flags(read_table(spark, root, "store_sales"))


def baseline_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Noise-free expected visitors of every store on every calendar day since it opened."""
    weather = demand.weather_by_store_day(read_table(spark, root, "customer_traffic"))
    return demand.baseline_traffic(read_table(spark, root, "stores"), weather, read_table(spark, root, "store_events"))


def baseline_demand(spark: SparkSession, root: str) -> DataFrame:
    """Noise-free expected units per store, product and day of the product-day roll-up."""
    keys = assemble.keyed_lines(read_table(spark, root, "store_sales")).select("date", "store_id", "product_id").distinct()
    return demand.baseline_demand(keys, read_table(spark, root, "stores"), read_table(spark, root, "products"),
                                  read_table(spark, root, "promotions"), baseline_traffic(spark, root))


def promotion_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Promoted product days expanded from the campaign plan."""
    return demand.promotion_calendar(read_table(spark, root, "campaigns"), read_table(spark, root, "products"))


def expand_event_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Daily store events of the planned renovation intervals."""
    return demand.renovation_days(read_table(spark, root, "renovations"))


def reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stock counts at or below their reorder point."""
    return demand.reorder_alerts(read_table(spark, root, "inventory"))


def replenishment_plan(spark: SparkSession, root: str, day: str = "2023-12-29") -> DataFrame:
    """Orders for every stocked store and product, as of ``day``; files delivered again count once."""
    sales = feeds.without_redeliveries(read_table(spark, root, "store_sales"))
    return demand.replenishment_plan(read_table(spark, root, "inventory"), sales, day)


def campaign_results(spark: SparkSession, root: str) -> DataFrame:
    """What each campaign brought per product, from clean sales lines of all stores."""
    lines = feeds.judged_lines(*(read_table(spark, root, t) for t in ("store_sales", "stores", "products")))
    return demand.campaign_results(read_table(spark, root, "campaigns"), read_table(spark, root, "promotions"), lines.where(F.size("reasons") == 0))


def coherent_demand_forecast(spark: SparkSession, root: str, day: str = "2023-12-01") -> DataFrame:
    """Daily units of every store and product for the 30 days after ``day``, with intervals, and
    the store and chain totals that they add up to."""
    daily = (product_daily_sales(spark, root).where(F.col("date") <= F.lit(day).cast("date"))
             .groupBy("store_id", "product_id", "date").agg(F.coalesce(F.sum("quantity_sold"), F.lit(0)).alias("units")))
    return forecast.coherent_forecast(daily, day)
