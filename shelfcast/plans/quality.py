"""Validation and profiling jobs over sales lines and the store-day table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ValidationSettings
from ..operators import feeds, quality
from ..operators.validation_report import validation_report as build_report
from ..session import scratch_path, staged
from ..sources.schemas import STORE_DAY_NUMERIC
from ..sources.tables import read_table, stored_columns
from .store_day import training_table


def _stored_table(spark: SparkSession, root: str) -> DataFrame:
    """The store-day table, written once for jobs that read it several times."""
    return staged(training_table(spark, root), "store-days")


def validate_schema(spark: SparkSession, root: str) -> DataFrame:
    """Store-day table against the data contract of required, typed columns."""
    return quality.validate_schema(training_table(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row repeats of the sales lines."""
    return quality.duplicate_rows(read_table(spark, root, "store_sales"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row, null and exact distinct counts of every sales-line column."""
    return quality.column_profile(read_table(spark, root, "store_sales"))


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile with HyperLogLog++ distinct counts, for very large inputs."""
    return quality.approx_column_profile(read_table(spark, root, "store_sales"))


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean, deviation, extremes and IQR outliers of every numeric sales-line column."""
    sales = read_table(spark, root, "store_sales")
    return quality.numeric_profile(sales, quality.numeric_columns(sales))


def range_checks(spark: SparkSession, root: str) -> DataFrame:
    """Broken value bounds of the store-day contract."""
    return quality.range_checks(training_table(spark, root))


def outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    """Exact interquartile-range outlier counts of the store-day numeric columns."""
    return quality.iqr_outliers(_stored_table(spark, root), STORE_DAY_NUMERIC)


def approx_outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    """IQR outlier counts with sketch quartiles (rank error within 0.01% of the count)."""
    table = _stored_table(spark, root)
    quartiles = quality.approx_quartiles(table, STORE_DAY_NUMERIC)
    return quality.iqr_outliers(table, STORE_DAY_NUMERIC, quartiles=quartiles) \
        .select("column_name", "q1", "q3", "outliers")


def outliers_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Z-score outlier counts of the store-day numeric columns."""
    return quality.zscore_outliers(_stored_table(spark, root), STORE_DAY_NUMERIC)


def contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines breaking row-level value rules, one row per line and rule."""
    return quality.contract_violations(read_table(spark, root, "store_sales"))


def date_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last day of the store-day table and the days between."""
    return quality.date_range(training_table(spark, root))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per store: number of gaps longer than a day and the longest step."""
    return quality.series_gaps(training_table(spark, root), ["store_id"])


def global_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every gap between consecutive sale days of the whole store-day table."""
    return quality.global_gaps(training_table(spark, root))


def _by_year(table: DataFrame, year: int) -> DataFrame:
    return table.where(F.col("date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))


def ks_drift(spark: SparkSession, root: str, train_year: int = 2022, new_year: int = 2023) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov drift between the training and the new year."""
    table = _stored_table(spark, root)
    stat = quality.ks_statistic(_by_year(table, train_year), _by_year(table, new_year), STORE_DAY_NUMERIC)
    return stat.withColumn("drift", F.col("statistic") > ValidationSettings().ks_threshold)


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """One tidy report (section, column_name, metric, value) of the store-day table."""
    return build_report(_stored_table(spark, root))


def sales_file_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per landed sales file: empty, missing columns, negative quantity or revenue."""
    return feeds.sales_file_checks(read_table(spark, root, "landed_files"), read_table(spark, root, "store_sales"))


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and column names of the promotions, store-events and footfall tables."""
    frames = []
    for name in ("promotions", "store_events", "customer_traffic"):
        table = read_table(spark, root, name)
        frames.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array(*[F.lit(c) for c in stored_columns(spark, root, name)]).alias("columns")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, late rows and largest delay per feed and day."""
    return (feeds.arrival_delays(read_table(spark, root, "store_sales"), "sales")
            .unionByName(feeds.arrival_delays(read_table(spark, root, "customer_traffic"), "customer_traffic")))


def dedupe_resent_files(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Sales lines of the latest delivery of each day folder, written as a table."""
    sales = read_table(spark, root, "store_sales")
    kept = feeds.dedupe_resent_files(sales, read_table(spark, root, "landed_files"))
    out_path = out_path or scratch_path(spark, "sales-deduplicated")
    kept.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(sales.schema).parquet(out_path)


def quarantine_bad_sales(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every sales line with the rules it breaks; clean and quarantined lines are written
    to two tables under ``out_dir``."""
    tagged = feeds.quarantine_reasons(read_table(spark, root, "store_sales"),
                                      read_table(spark, root, "stores"), read_table(spark, root, "products"))
    out_dir = (out_dir or scratch_path(spark, "sales-quarantine")).rstrip("/")
    # Each line is routed by one predicate on its reasons, written in two jobs over the
    # same lineage; both read back from storage so the result is what was written.
    tagged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out_dir}/clean")
    tagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out_dir}/quarantined")
    clean = spark.read.parquet(f"{out_dir}/clean").withColumn(
        "reasons", F.array().cast("array<string>"))
    return clean.unionByName(spark.read.parquet(f"{out_dir}/quarantined"))
