"""Statistics of numeric columns that merge: kept per file and day, and put together for any period.

Counts, means and sums of squared deviations add up exactly; distinct values and quantiles are
kept as HyperLogLog and KLL sketches, which merge without losing accuracy. A new file therefore
costs only its own lines, and one taken back leaves no trace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURED = ("date date, column_name string, row_count bigint, n bigint, mean double, squares double, "
            "min double, max double, values binary, ranks binary")
STATISTICS_SCHEMA = f"file_id bigint, {MEASURED}"


def file_day_statistics(lines: DataFrame, columns: Sequence[str], batch: str = "file_id") -> DataFrame:
    """One row per ``batch`` (a file by default, as in ``STATISTICS_SCHEMA``), day and column, from
    one pass over ``lines``. ``squares`` is the sum of squared deviations from the mean."""
    def measured(column: str) -> Column:
        x = F.col(column).cast("double")
        return F.struct(F.count(x).alias("n"), F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("squares"), F.min(x).alias("min"),
                        F.max(x).alias("max"), F.hll_sketch_agg(F.when(x.isNotNull(), F.xxhash64(x))).alias("values"),
                        F.kll_sketch_agg_double(x).alias("ranks"))

    wide = lines.groupBy(batch, "date").agg(F.count("*").alias("row_count"), *[measured(c).alias(c) for c in columns])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), "row_count", F.col(c).alias("m")) for c in columns]))
    return wide.select(batch, "date", cells.alias("c")).select(batch, "date", "c.column_name", "c.row_count", "c.m.*")


def merged_profile(statistics: DataFrame, period: Column) -> DataFrame:
    """Profile of each ``period`` (an expression over ``date``) and column: ``row_count``,
    ``null_count``, ``mean``, sample ``std``, ``min``, ``max``, ``approx_unique`` and
    ``approx_median``. All but the counts are null where a column has no value."""
    keys = ["period", "column_name"]
    every = Window.partitionBy(*keys)
    placed = (statistics.withColumn("period", period)
              .withColumn("middle", F.try_divide(F.sum(F.col("n") * F.col("mean")).over(every), F.sum("n").over(every))))
    spread = F.col("squares") + F.col("n") * (F.col("mean") - F.col("middle")) * (F.col("mean") - F.col("middle"))
    merged = placed.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.sum("n").alias("n"), F.max("middle").alias("mean"), F.sum(spread).alias("squares"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.hll_union_agg("values").alias("values"), F.kll_merge_agg_double("ranks").alias("ranks"))
    return merged.select(
        *keys, "row_count", (F.col("row_count") - F.col("n")).alias("null_count"), "mean",
        F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("std"), "min", "max",
        F.hll_sketch_estimate("values").cast("double").alias("approx_unique"),
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5))).alias("approx_median"))
