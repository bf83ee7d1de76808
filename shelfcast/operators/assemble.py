"""Roll sales lines up to product-days and store-days and attach promotions and footfall.

Shape of the plan: the sales lines are pre-aggregated map-side (partial aggregation)
before the only large shuffle, by product-day key; the promotion-day keys and the
footfall roll-up are small per-day tables that AQE broadcasts when their measured size
allows and sort-merge joins otherwise; the final store-day roll-up shuffles only
product-day partial sums. A hot store or product therefore never lands whole in one
task: its lines are combined inside every input task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_of

# Money columns hold cents, or more places where revenue was worked out; summing them as
# decimals keeps totals independent of the order in which partial sums are combined.
MONEY = "decimal(38,10)"

LINE_KEYS = ("date", "store_id", "product_id", "category")


def money_sum(column: str) -> Column:
    """Exact sum of a money column: nulls skipped, 0 when every value is null."""
    return F.coalesce(F.sum(F.col(column).cast(MONEY)), F.lit(0).cast(MONEY))


def count_sum(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


def keyed_lines(sales: DataFrame) -> DataFrame:
    """Sales lines whose grouping keys are all present; repeats are kept."""
    condition = F.lit(True)
    for key in LINE_KEYS:
        condition = condition & F.col(key).isNotNull()
    return sales.where(condition)


def promotion_days(promotions: DataFrame) -> DataFrame:
    """Distinct (date, product_id) pairs with at least one promotion, with a flag of 1.

    A promotion timestamp counts for its calendar day, so intraday flash sales match.
    """
    return (promotions
            .select(day_of("date").alias("date"), "product_id")
            .where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
            .distinct()
            .withColumn("promo_flag", F.lit(1)))


def promotion_summary(promotions: DataFrame) -> DataFrame:
    """Largest discount per promoted product and day (values taken as stored)."""
    return (promotions
            .groupBy(day_of("date").alias("date"), "product_id")
            .agg(F.max("discount_percent").alias("discount_percent")))


def traffic_summary(traffic: DataFrame) -> DataFrame:
    """Footfall per store and day: total visitors and whether any report flags a holiday."""
    return (traffic
            .groupBy("date", "store_id")
            .agg(count_sum("customer_traffic").alias("customer_traffic"),
                 F.bool_or("is_holiday").alias("is_holiday")))


def product_daily_sales(sales: DataFrame, promotions: DataFrame, traffic: DataFrame) -> DataFrame:
    """One row per (date, store, product, category) with summed measures, mean price and
    discount, a promotion flag and the store's footfall that day."""
    product_days = (keyed_lines(sales)
                    .groupBy(*LINE_KEYS)
                    .agg(count_sum("quantity_sold").alias("quantity_sold"),
                         money_sum("revenue").alias("sales"),
                         money_sum("cost").alias("cost"),
                         money_sum("profit").alias("profit"),
                         F.avg("discount_percent").alias("discount_percent"),
                         F.avg("unit_price").alias("unit_price")))
    return (product_days
            .join(promotion_days(promotions), ["date", "product_id"], "left")
            .join(traffic_summary(traffic), ["date", "store_id"], "left")
            .select(*LINE_KEYS, "quantity_sold",
                    F.col("sales").cast("double").alias("sales"),
                    F.col("cost").cast("double").alias("cost"),
                    F.col("profit").cast("double").alias("profit"),
                    "discount_percent", "unit_price",
                    F.coalesce("promo_flag", F.lit(0)).cast("int").alias("has_promotion"),
                    "customer_traffic", "is_holiday"))


def store_daily_sales(sales: DataFrame, promotions: DataFrame, traffic: DataFrame) -> DataFrame:
    """The store-day training table.

    One row per (date, store_id) with at least one keyed sales line: summed sales
    (revenue), quantity and profit; ``has_promotion`` is the share of the store's
    product-days that had a promotion; footfall and the holiday flag come from the
    footfall reports of that store and day (null when none arrived).
    """
    product_days = (keyed_lines(sales)
                    .groupBy(*LINE_KEYS)
                    .agg(F.sum(F.col("revenue").cast(MONEY)).alias("sales"),
                         F.sum("quantity_sold").alias("quantity_sold"),
                         F.sum(F.col("profit").cast(MONEY)).alias("profit")))
    flagged = product_days.join(promotion_days(promotions), ["date", "product_id"], "left")
    store_days = (flagged
                  .groupBy("date", "store_id")
                  .agg(F.coalesce(F.sum("sales"), F.lit(0).cast(MONEY)).alias("sales"),
                       F.avg(F.coalesce("promo_flag", F.lit(0)).cast("double")).alias("has_promotion"),
                       count_sum("quantity_sold").alias("quantity_sold"),
                       F.coalesce(F.sum("profit"), F.lit(0).cast(MONEY)).alias("profit")))
    return (store_days
            .join(traffic_summary(traffic), ["date", "store_id"], "left")
            .select("date", "store_id",
                    F.col("sales").cast("double").alias("sales"),
                    "has_promotion", "quantity_sold",
                    F.col("profit").cast("double").alias("profit"),
                    "customer_traffic", "is_holiday"))
