"""Profiles from one shared table of value counts.

One scan of a table counts how often each column holds each value. Distinct counts, moments,
exact quartiles and outliers all follow from these counts, which are far fewer than the cells:
prices, quantities and ids repeat. Ranks are running sums of counts over ranges of bounded size,
so no task puts a whole column in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DateType, DoubleType, FloatType, IntegralType, MapType, StructType

from ..session import staged
from . import ordering


def _typed(column: str, kind: DataType) -> Column:
    """The value in the slot of its kind, so that values are grouped without being formatted."""
    value = F.col(f"`{column}`")
    whole = F.unix_date(value) if isinstance(kind, DateType) else value if isinstance(kind, (IntegralType, BooleanType)) else F.lit(None)
    real = isinstance(kind, (DoubleType, FloatType))
    text = F.lit(None) if real or isinstance(kind, (DateType, IntegralType, BooleanType)) else value
    text = F.to_json(value) if isinstance(kind, (ArrayType, MapType, StructType)) else text
    return F.struct(F.lit(column).alias("column_name"), whole.cast("bigint").alias("whole"),
                    (value if real else F.lit(None)).cast("double").alias("real"), text.cast("string").alias("text"))


def value_counts(df: DataFrame) -> DataFrame:
    """``(column_name, whole, real, text, n)``: the rows of each distinct value of each column, with
    the value in one of three slots. Nulls have a row with all slots empty. Written once."""
    cells = F.explode(F.array(*[_typed(f.name, f.dataType) for f in df.schema.fields]))
    return staged(df.select(cells.alias("_c")).select("_c.*").groupBy("column_name", "whole", "real", "text").agg(F.count("*").alias("n")), "value-counts")


def distinct_profile(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``row_count``, ``null_count``, ``null_percentage`` (0-100) and ``unique_values`` per column."""
    missing = F.col("whole").isNull() & F.col("real").isNull() & F.col("text").isNull()
    found = counts.groupBy("column_name").agg(F.sum("n").alias("row_count"), F.sum(F.when(missing, F.col("n"))).alias("null_count"),
                                              F.count_if(~missing).alias("unique_values"))
    listed = counts.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (listed.join(found, "column_name", "left").fillna(0)
            .select("column_name", "row_count", "null_count", F.try_divide(100.0 * F.col("null_count"), F.col("row_count")).alias("null_percentage"), "unique_values"))


def ranked_numbers(counts: DataFrame, columns: Sequence[str], range_rows: int = ordering.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """``(column_name, value, n, end)``: distinct numbers with the rows up to and including each, in
    the order of column and value."""
    value = F.coalesce(F.col("whole").cast("double"), "real", F.col("text").try_cast("double"))
    numbers = counts.where(F.col("column_name").isin(*columns)).select("column_name", value.alias("value"), "n").where("value is not null")
    placed = ordering.in_ranges(numbers, ["column_name", "value"], range_rows).withColumn("_range", F.shiftright("_place", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.sum("n").alias("_rows"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    running = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    # One row for every ``range_rows`` values: small enough to broadcast.
    return placed.join(F.broadcast(offsets), "_range").select("column_name", "value", "n", (F.col("_offset") + F.sum("n").over(running)).alias("end"))


def number_profile(counts: DataFrame, columns: Sequence[str], factor: float = 1.5, range_rows: int = ordering.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """``mean``, sample ``std``, ``min``, ``max``, quartiles ``q1`` and ``q3`` (interpolated between
    neighbours) and ``outliers`` beyond ``factor`` interquartile ranges, per numeric column."""
    ranked = staged(ranked_numbers(counts, columns, range_rows), "ranked-values")
    value, n = F.col("value"), F.col("n")
    moments = ranked.groupBy("column_name").agg(F.min(F.col("end") - n).alias("start"), F.sum("n").alias("rows"), F.min("value").alias("min"),
                                                F.max("value").alias("max"), (F.sum(value * n) / F.sum("n")).alias("mean"))
    place = {q: (F.col("rows") - 1) * share for q, share in (("q1", 0.25), ("q3", 0.75))}
    reached = lambda rank: F.min(F.when(F.col("end") - F.col("start") > F.least(rank, F.col("rows") - 1), value))
    spread = ranked.join(F.broadcast(moments), "column_name").groupBy("column_name", *[c for c in moments.columns if c != "column_name"]).agg(
        F.sum(n * (value - F.col("mean")) * (value - F.col("mean"))).alias("squares"),
        *[reached(F.floor(at) + k).alias(f"{q}_{k}") for q, at in place.items() for k in (0, 1)])
    profile = spread.select("column_name", "mean", F.when(F.col("rows") > 1, F.sqrt(F.col("squares") / (F.col("rows") - 1))).alias("std"), "min", "max", *[
        (F.col(f"{q}_0") + (at - F.floor(at)) * (F.col(f"{q}_1") - F.col(f"{q}_0"))).alias(q) for q, at in place.items()])
    reach = factor * (F.col("q3") - F.col("q1"))
    outside = (value < F.col("q1") - reach) | (value > F.col("q3") + reach)
    outliers = (ranked.join(F.broadcast(profile.select("column_name", "q1", "q3")), "column_name")
                .groupBy("column_name").agg(F.sum(F.when(outside, n).otherwise(0)).alias("outliers")))
    listed = counts.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return listed.join(profile, "column_name", "left").join(outliers, "column_name", "left").fillna(0, ["outliers"])
