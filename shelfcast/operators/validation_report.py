"""One combined, tidy validation report of a table with a ``date`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ValidationSettings
from . import quality
from .value_counts import value_counts


def _rows(frame: DataFrame, section: str, column: str, metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` of each row of ``frame`` (keyed by ``column``) to tidy rows."""
    name = F.col(column) if column else F.lit("")
    return frame.select(F.explode(F.array(*[
        quality.tidy(section, name, m, F.col(m)) for m in metrics])).alias("_r")).select("_r.*")


def validation_report(df: DataFrame, settings: ValidationSettings = ValidationSettings(),
                      date_col: str = "date") -> DataFrame:
    """Shape, contract, quality profile and date gaps as (section, column_name, metric, value).

    ``valid/is_valid`` is 1 only when every contract column passed. The quality
    profile comes from one table of value counts, each other part from an aggregate of its own;
    only summary rows are combined.
    """
    numeric, counts = quality.numeric_columns(df), value_counts(df)
    shape = df.agg(F.count(F.lit(1)).cast("double").alias("rows")).withColumn(
        "columns", F.lit(float(len(df.columns))))
    schema = quality.validate_schema(df, settings).withColumn(
        "bad_values", F.coalesce("bad_values", F.lit(-1))).withColumn("passed", F.col("passed").cast("int"))
    parts = [
        _rows(shape, "shape", "", ["rows", "columns"]),
        _rows(schema, "schema", "column_name", ["bad_values", "passed"]),
        _rows(quality.duplicate_rows(df), "quality", "", ["duplicate_rows"]),
        _rows(quality.column_profile(df, counts), "quality", "column_name",
              ["null_count", "null_percentage", "unique_values"]),
        _rows(quality.numeric_profile(df, numeric, counts=counts), "quality", "column_name",
              ["mean", "std", "min", "max", "outliers"]),
    ]
    if date_col in df.columns:
        gaps = quality.global_gaps(df, date_col).agg(
            F.count(F.lit(1)).alias("gap_count"),
            F.coalesce(F.max("gap_days"), F.lit(0)).alias("max_gap_days"))
        parts += [_rows(quality.date_range(df, date_col), "time", "", ["days"]),
                  _rows(gaps, "time", "", ["gap_count", "max_gap_days"])]
    valid = schema.agg(F.min("passed").alias("is_valid"))
    parts.append(_rows(valid, "valid", "", ["is_valid"]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
