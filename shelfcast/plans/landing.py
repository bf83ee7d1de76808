"""Landing jobs: partitioned sales and footfall folders, weekly stock snapshots, whole
promotion and event tables, the data-set manifest and first-days loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources import landing
from ..sources.tables import first_days, read_sales_range as read_range, read_table


def read_sales_range(spark: SparkSession, root: str, start: str = "2022-01-01",
                     end: str = "2022-12-31") -> DataFrame:
    """Sales lines dated in [start, end] with the declared schema."""
    return read_range(spark, root, start, end)


def first_partitions(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Sales lines of the earliest ``n`` sale days."""
    return first_days(read_table(spark, root, "store_sales"), n)


def land_sales_partitions(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Sales lines written to day folders and read back."""
    out_path = out_path or scratch_path(spark, "landed-sales")
    landing.write_day_partitions(read_table(spark, root, "store_sales"), out_path)
    return landing.read_day_partitions(spark, out_path, "store_sales")


def land_traffic_partitions(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Footfall reports written to day folders and read back."""
    out_path = out_path or scratch_path(spark, "landed-traffic")
    landing.write_day_partitions(read_table(spark, root, "customer_traffic"), out_path)
    return landing.read_day_partitions(spark, out_path, "customer_traffic")


def inventory_weekly_snapshot(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Sunday stock counts written to year/ISO-week folders and read back."""
    out_path = out_path or scratch_path(spark, "inventory-snapshots")
    landing.write_weekly_snapshot(read_table(spark, root, "inventory"), out_path)
    return landing.read_weekly_snapshot(spark, out_path)


def write_promotions_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Promotions and store events written whole; row counts read back from the copies."""
    out_dir = (out_dir or scratch_path(spark, "feeds")).rstrip("/")
    counts = []
    for name in ("promotions", "store_events"):
        path = f"{out_dir}/{name}"
        landing.write_whole_table(read_table(spark, root, name), path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    return counts[0].unionByName(counts[1])


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Date range, store and product counts and files per feed of the landed data."""
    return landing.dataset_manifest(read_table(spark, root, "store_sales"), read_table(spark, root, "landed_files"))
