"""Writers of landed data: day folders, weekly snapshot folders and whole tables.

Partitioned writes use dynamic partition overwrite: a job replaces exactly the folders
present in its input and leaves every other folder alone, and new folder contents become
visible only when the job commits, so a stopped job leaves no partial folder and a re-run
writes the same rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from .schemas import SCHEMAS

DAY_KEYS = ("year", "month", "day")
WEEK_KEYS = ("year", "week")


def day_folder_columns(date_col: str = "date") -> dict:
    """Zero-padded ``year``, ``month`` and ``day`` folder values of a date."""
    d = F.col(date_col)
    return {"year": F.date_format(d, "yyyy"), "month": F.date_format(d, "MM"),
            "day": F.date_format(d, "dd")}


def write_day_partitions(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Write rows under ``year=YYYY/month=MM/day=DD`` folders, keeping ``date`` in the rows.

    Rows are gathered by folder first, so small days are one file each. The gathering is
    a hint that lets Spark split a large day among several tasks.
    """
    foldered = df.withColumns(day_folder_columns(date_col))
    (foldered.hint("rebalance", *DAY_KEYS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*DAY_KEYS).parquet(path))


def read_day_partitions(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a day-folder dataset back with the table's declared schema, no folder columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(path).select(*SCHEMAS[name].fieldNames())


def weekly_snapshot(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Sunday rows with their folder keys: calendar ``year`` and ISO ``week``."""
    return (df.where(F.weekday(date_col) == 6)
            .withColumn("year", F.year(date_col))
            .withColumn("week", F.weekofyear(date_col)))


def write_weekly_snapshot(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Write Sunday rows under ``year=Y/week=WW`` folders, whole folders per job."""
    snap = weekly_snapshot(df, date_col).withColumn("week", F.lpad(F.col("week").cast("string"), 2, "0"))
    (snap.hint("rebalance", *WEEK_KEYS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*WEEK_KEYS).parquet(path))


def read_weekly_snapshot(spark: SparkSession, path: str, name: str = "inventory") -> DataFrame:
    schema = StructType(SCHEMAS[name].fields + [StructField("year", IntegerType()),
                                                StructField("week", IntegerType())])
    return spark.read.schema(schema).parquet(path)


def write_whole_table(df: DataFrame, path: str) -> None:
    """Write a table unpartitioned, replacing any earlier copy."""
    df.write.mode("overwrite").parquet(path)


def dataset_manifest(sales: DataFrame, landed: DataFrame) -> DataFrame:
    """One row describing the landed data: run time, sale date range, distinct stores
    and products, files per feed (empty files included) and their total."""
    per_feed = landed.groupBy("feed").agg(F.count(F.lit(1)).alias("files"))
    files = per_feed.agg(F.map_from_entries(F.collect_list(F.struct("feed", "files"))).alias("file_counts"),
                         F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("total_files"))
    # The feed map has one entry per feed, so binding it as a scalar subquery is cheap.
    bound = files.select(F.struct("file_counts", "total_files")).scalar()
    return (sales.agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                      F.count_distinct("store_id").alias("n_stores"),
                      F.count_distinct("product_id").alias("n_products"))
            .withColumn("_files", bound)
            .select(F.localtimestamp().alias("generated_at"), "start_date", "end_date", "n_stores",
                    "n_products", F.col("_files.file_counts").alias("file_counts"),
                    F.col("_files.total_files").alias("total_files")))
