"""Readers of the stored tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``; a dataset
is either one file or a folder of files (Hive-style ``year=/month=/day=`` sub-folders
included). Readers pass the declared schema, so no inference job runs and the partition
columns discovered from folder names are dropped unless asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stored_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """Column names of a stored table as its files have them, declared or not."""
    return spark.read.parquet(table_path(root, name)).columns


def read_day_partitioned(spark: SparkSession, path: str, name: str,
                         start: dt.date | str | None = None,
                         end: dt.date | str | None = None) -> DataFrame:
    """Read a ``year=/month=/day=`` landed dataset, pruning folders to a date range.

    The date bounds become predicates on the partition columns, so Spark lists and
    opens only the day folders inside the range; the bounds are applied to ``date``
    again so the result is exact whatever the folders hold. The folder columns are
    dropped from the result.
    """
    schema = SCHEMAS[name]
    folders = StructType(schema.fields + [StructField(k, IntegerType()) for k in ("year", "month", "day")])
    frame = spark.read.schema(folders).parquet(path)
    frame = frame.filter(_folder_range(start, end) & _date_range(F.col("date"), start, end))
    return frame.select(*schema.fieldNames())


def read_sales_range(spark: SparkSession, root: str, start: str = "2022-01-01",
                     end: str = "2022-12-31") -> DataFrame:
    """Sales lines dated in ``[start, end]`` with the declared types, repeats kept.

    The date predicate reaches the Parquet scan as a pushed filter, so row groups whose
    statistics lie outside the range are skipped; for a landed day-folder layout use
    ``read_day_partitioned``, which also prunes whole folders.
    """
    return read_table(spark, root, "store_sales").filter(_date_range(F.col("date"), start, end))


def _date_range(column: Column, start, end) -> Column:
    condition = F.lit(True)
    if start is not None:
        condition = condition & (column >= F.lit(start).cast("date"))
    if end is not None:
        condition = condition & (column <= F.lit(end).cast("date"))
    return condition


def _folder_range(start, end) -> Column:
    folder_day = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    condition = F.lit(True)
    if start is not None:
        start = dt.date.fromisoformat(str(start))
        condition = condition & (F.col("year") >= start.year) & (folder_day >= F.lit(start))
    if end is not None:
        end = dt.date.fromisoformat(str(end))
        condition = condition & (F.col("year") <= end.year) & (folder_day <= F.lit(end))
    return condition


def first_days(sales: DataFrame, n: int = 50) -> DataFrame:
    """Lines of the earliest ``n`` distinct sale days, as a job that loads only its
    first daily files would see them.

    The distinct dates are a small table (one row per calendar day); its ``n`` smallest
    are found with a top-k, and the lines are kept with a left-semi join that AQE turns
    into a broadcast, so fact rows are never sorted.
    """
    days = sales.select("date").where(F.col("date").isNotNull()).distinct() \
        .orderBy("date").limit(n)
    return sales.join(days, "date", "left_semi").select(*sales.columns)
