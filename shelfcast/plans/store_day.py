"""Jobs over the store-day training table: the roll-ups and the feature sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FeatureSettings
from ..operators import assemble, features, series
from ..operators.features import STORE_SERIES
from ..sources.schemas import STORE_DAY_COLUMNS, STORE_DAY_NUMERIC
from ..sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "store_sales"), read_table(spark, root, "promotions"),
            read_table(spark, root, "customer_traffic"))


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """Store-day table: sales, promotion share, quantity, profit and footfall per store and day."""
    return assemble.store_daily_sales(*_inputs(spark, root))


def product_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Product-day roll-up of sales lines with promotion flag and footfall."""
    return assemble.product_daily_sales(*_inputs(spark, root))


def promotion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Largest promotion discount per product and day."""
    return assemble.promotion_summary(read_table(spark, root, "promotions"))


def traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total footfall and holiday flag per store and day."""
    return assemble.traffic_summary(read_table(spark, root, "customer_traffic"))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Store-day table plus sales 1, 2, 3, 7, 14, 21 and 30 rows back in each store's series."""
    return series.add_lags(training_table(spark, root), STORE_SERIES, FeatureSettings().lags)


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean, sample deviation, minimum and maximum over 3 to 30 rows per store."""
    return series.add_rolling(training_table(spark, root), STORE_SERIES,
                              FeatureSettings().rolling_windows, ("mean", "std", "min", "max"))


def rolling_median(spark: SparkSession, root: str) -> DataFrame:
    """Trailing exact medians over 3 to 30 rows per store."""
    return series.add_rolling(training_table(spark, root), STORE_SERIES,
                              FeatureSettings().rolling_windows, ("median",))


def ewm_features(spark: SparkSession, root: str) -> DataFrame:
    """Exponentially weighted sales averages (spans 7 and 14) per store."""
    return series.add_ewm(training_table(spark, root), STORE_SERIES, FeatureSettings().ewm_spans)


def trend_features(spark: SparkSession, root: str) -> DataFrame:
    """Position of each row in its store's series, and its square."""
    return series.add_trend(training_table(spark, root), STORE_SERIES)


def velocity_acceleration(spark: SparkSession, root: str) -> DataFrame:
    """First and second sales differences over the whole table in store-then-date order."""
    return series.add_differences(training_table(spark, root), STORE_SERIES)


def ratio_to_average(spark: SparkSession, root: str) -> DataFrame:
    """Sales over (trailing 7- and 30-row mean + 1) over the whole table."""
    out = series.add_ratios(training_table(spark, root), STORE_SERIES, FeatureSettings().ratio_windows)
    return out.select(*STORE_DAY_COLUMNS, "sales_ratio_to_7d_avg", "sales_ratio_to_7d",
                      "sales_ratio_to_30d_avg", "sales_ratio_to_30d")


def fill_forward_backward(spark: SparkSession, root: str) -> DataFrame:
    """Lag features with gaps filled forward, then backward, over the whole table."""
    return features.fill_forward_backward(lag_features(spark, root), STORE_SERIES.order)


def mean_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Store-day table with numeric gaps replaced by column means."""
    table = training_table(spark, root)
    return features.impute_means(table, STORE_DAY_NUMERIC).select(*STORE_DAY_COLUMNS)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Date parts, weekend flag and cyclical encodings of the store-day table."""
    return features.add_calendar_features(training_table(spark, root))


def month_quarter_position(spark: SparkSession, root: str) -> DataFrame:
    """Position in month and quarter, weekend flag and promotion-on-weekend product."""
    from ..functions import calendar
    table = training_table(spark, root)
    out = table.withColumns(calendar.month_position("date")).withColumn("is_weekend", calendar.is_weekend("date"))
    return out.withColumn("promotion_weekend", F.col("has_promotion") * F.col("is_weekend"))


def all_features(spark: SparkSession, root: str) -> DataFrame:
    """The configured 44 features of the store-day table with gaps filled."""
    return features.all_features(training_table(spark, root))


ADVANCED_COLUMNS = (
    "sales_ewm_7", "sales_ewm_14", "trend", "trend_squared", "sales_velocity", "sales_acceleration",
    "sales_ratio_to_7d_avg", "sales_ratio_to_30d_avg", "day_of_month", "is_month_start", "is_month_end",
    "week_of_month", "days_since_month_start", "quarter_progress", "is_quarter_end", "sales_ratio_to_7d", "sales_ratio_to_30d")


def advanced_features(spark: SparkSession, root: str) -> DataFrame:
    """Exponential averages, trend, differences, ratios and month/quarter position."""
    return features.advanced_features(training_table(spark, root)).select(*STORE_DAY_COLUMNS, *ADVANCED_COLUMNS)


def per_series_advanced_features(spark: SparkSession, root: str) -> DataFrame:
    """The advanced features with differences and ratios that never look into another store's series."""
    return features.advanced_features(training_table(spark, root), per_series=True).select(*STORE_DAY_COLUMNS, *ADVANCED_COLUMNS)


def leak_free_features(spark: SparkSession, root: str) -> DataFrame:
    """Trailing means and exponential average that use only earlier rows of each store."""
    out = series.add_leak_free(training_table(spark, root), STORE_SERIES)
    return out.select(*STORE_DAY_COLUMNS, *[f"sales_prev_mean_{n}" for n in (3, 6, 14, 21, 30)],
                      "sales_prev_ewm_7")


def store_product_features(spark: SparkSession, root: str) -> DataFrame:
    """Lags 1 and 7 and the 7-row trailing mean per store-product series of product-days."""
    daily = product_daily_sales(spark, root)
    spec = series.SeriesSpec("sales", "date", ("store_id", "product_id", "category"))
    window = spec.window()
    return daily.select(
        "date", "store_id", "product_id", "category", "sales",
        F.lag("sales", 1).over(window).alias("sales_lag_1"),
        F.lag("sales", 7).over(window).alias("sales_lag_7"),
        F.avg("sales").over(window.rowsBetween(-6, 0)).alias("sales_rolling_7_mean"))


def calendar_spine_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-day lags and trailing mean on the complete store-by-day spine."""
    from .demand import calendar_grid
    from pyspark.sql import Window
    grid = calendar_grid(spark, root)
    day_number = F.unix_date("date")
    window = Window.partitionBy("store_id").orderBy(day_number)
    return grid.select(
        "date", "store_id", "sales", "observed",
        F.first("sales").over(window.rangeBetween(-1, -1)).alias("sales_lag_1d"),
        F.first("sales").over(window.rangeBetween(-7, -7)).alias("sales_lag_7d"),
        F.avg("sales").over(window.rangeBetween(-6, 0)).alias("sales_rolling_7d_mean"))
