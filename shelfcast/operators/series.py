"""Time-series features over panel data: lags, trailing windows, exponential averages,
trend, differences and ratios.

A panel is a table plus a ``SeriesSpec``: the target column, the date column and the
columns that identify one series. Frames count rows, not days. Per-series features use
one window partitioned by the series key; a series of the store-day table is bounded by
the number of days in the calendar, so no task ever holds more than one calendar of one
store. Features defined over the whole table in store-then-date order (the default for
differences, ratios and fills, where one store's tail feeds the next store's head) go
through ``ordering``, which never forms a single-partition window.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..session import staged
from . import ordering

# The grouped pandas function below is shipped to executors by value, so the executors
# need pandas and NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class SeriesSpec:
    target: str = "sales"
    date: str = "date"
    group_cols: tuple[str, ...] = ()
    # Extra order keys that break ties between rows sharing a date.
    tiebreak: tuple[str, ...] = field(default_factory=tuple)

    @property
    def order(self) -> list[str]:
        return [*self.group_cols, self.date, *self.tiebreak]

    def window(self) -> Window:
        keys = [F.col(c).asc_nulls_last() for c in (self.date, *self.tiebreak)]
        if self.group_cols:
            return Window.partitionBy(*self.group_cols).orderBy(*keys)
        # A single series: callers must route through ``ordering`` instead.
        raise ValueError("ungrouped series need the whole-table helpers in `ordering`")


def frame_median(value: Column, frame: Window) -> Column:
    """Exact median of a frame's non-null values, read from them in sorted order. Sorting a short
    array of doubles for each row costs far less than a percentile aggregate."""
    ordered = F.sort_array(F.collect_list(value).over(frame))
    # One element's transform names the array, so that the frame is collected once.
    middle = F.transform(F.array(ordered), lambda v: (
        F.get(v, F.floor((F.size(v) - 1) / 2).cast("int")) + F.get(v, F.floor(F.size(v) / 2).cast("int"))) / 2)
    return F.get(middle, F.lit(0))


ROLLING_FUNCTIONS = {
    "mean": lambda c, frame: F.avg(c).over(frame),
    "std": lambda c, frame: F.stddev_samp(c).over(frame),
    "var": lambda c, frame: F.var_samp(c).over(frame),
    "min": lambda c, frame: F.min(c).over(frame),
    "max": lambda c, frame: F.max(c).over(frame),
    "median": frame_median,
    "sum": lambda c, frame: F.sum(c).over(frame),
    "count": lambda c, frame: F.count(c).over(frame),
}


def lag_columns(spec: SeriesSpec, window: Window, lags: Sequence[int]) -> dict[str, Column]:
    t = spec.target
    return {f"{t}_lag_{k}": F.lag(F.col(t).cast("double"), k).over(window) for k in lags}


def rolling_columns(spec: SeriesSpec, window: Window, sizes: Sequence[int],
                    functions: Sequence[str]) -> dict[str, Column]:
    unknown = set(functions) - set(ROLLING_FUNCTIONS)
    if unknown:
        raise ValueError(f"unsupported rolling functions {sorted(unknown)}")
    t = spec.target
    value = F.col(t).cast("double")
    out = {}
    for n in sizes:
        frame = window.rowsBetween(-(n - 1), 0)
        for name in functions:
            out[f"{t}_rolling_{n}_{name}"] = ROLLING_FUNCTIONS[name](value, frame).cast("double")
    return out


def _whole_table(df: DataFrame, spec: SeriesSpec, lookback: int, build) -> DataFrame:
    return ordering.trailing_window(df, spec.order or [spec.date], lookback, build)


def add_lags(df: DataFrame, spec: SeriesSpec, lags: Sequence[int]) -> DataFrame:
    """``{target}_lag_{k}``: the target ``k`` rows back in the series (null if none)."""
    if spec.group_cols:
        return df.withColumns(lag_columns(spec, spec.window(), lags))
    return _whole_table(df, spec, max(lags), lambda w: lag_columns(spec, w, lags))


def add_rolling(df: DataFrame, spec: SeriesSpec, sizes: Sequence[int],
                functions: Sequence[str]) -> DataFrame:
    """``{target}_rolling_{n}_{f}`` over the current row and up to ``n - 1`` rows back."""
    if spec.group_cols:
        return df.withColumns(rolling_columns(spec, spec.window(), sizes, functions))
    return _whole_table(df, spec, max(sizes) - 1,
                        lambda w: rolling_columns(spec, w, sizes, functions))


def add_trend(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """``trend``: 0-based position of the row in its series; ``trend_squared``."""
    if spec.group_cols:
        trend = (F.row_number().over(spec.window()) - 1).cast("bigint")
        return df.withColumn("trend", trend).withColumn("trend_squared", F.col("trend") * F.col("trend"))
    numbered = ordering.with_positions(df, spec.order)
    return (numbered.withColumn("trend", F.col(ordering.POSITION))
            .withColumn("trend_squared", F.col("trend") * F.col("trend"))
            .select(*df.columns, "trend", "trend_squared"))


def difference_columns(target: str, window: Window) -> dict[str, Column]:
    x = F.col(target).cast("double")
    previous, before = F.lag(x, 1).over(window), F.lag(x, 2).over(window)
    return {f"{target}_velocity": x - previous,
            f"{target}_acceleration": x - 2 * previous + before}


def add_differences(df: DataFrame, spec: SeriesSpec, per_series: bool = False) -> DataFrame:
    """First and second differences of the target.

    By default over the whole table in series-then-date order, so a series' first row
    is differenced against the previous series' last rows; ``per_series=True`` keeps
    series apart.
    """
    if per_series and spec.group_cols:
        return df.withColumns(difference_columns(spec.target, spec.window()))
    return _whole_table(df, spec, 2, lambda w: difference_columns(spec.target, w))


def ratio_columns(target: str, window: Window, sizes: Sequence[int],
                  suffixes: Sequence[str] = ("_avg", "")) -> dict[str, Column]:
    x = F.col(target).cast("double")
    out = {}
    for n in sizes:
        trailing = F.avg(x).over(window.rowsBetween(-(n - 1), 0))
        ratio = F.try_divide(x, trailing + 1)
        for suffix in suffixes:
            out[f"{target}_ratio_to_{n}d{suffix}"] = ratio
    return out


def add_ratios(df: DataFrame, spec: SeriesSpec, sizes: Sequence[int] = (7, 30),
               per_series: bool = False) -> DataFrame:
    """Target over (trailing mean + 1), emitted as ``_ratio_to_{n}d_avg`` and
    ``_ratio_to_{n}d``; null when the divisor is 0."""
    if per_series and spec.group_cols:
        return df.withColumns(ratio_columns(spec.target, spec.window(), sizes))
    return _whole_table(df, spec, max(sizes) - 1,
                        lambda w: ratio_columns(spec.target, w, sizes))


def ewm_values(values: np.ndarray, alpha: float) -> np.ndarray:
    """Exponentially weighted average with ``y0 = x0`` and ``y = (1-a)*y + a*x``.

    A missing value repeats the last average; after ``k`` missing values the next one
    weighs the old average by ``(1-a)**(k+1)``, as positions, not observations, set the
    decay.
    """
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def retained_share(steps: np.ndarray | float, alpha: float) -> np.ndarray | float:
    """What an average keeps of itself when the next value comes ``steps`` positions later."""
    old = (1.0 - alpha) ** steps
    return old / (old + alpha)


def first_value_share(values: np.ndarray, alpha: float) -> np.ndarray:
    """What the first present value still contributes to each average of ``ewm_values``."""
    seen = np.flatnonzero(~np.isnan(values))
    shares = np.full(len(values), np.nan)
    shares[seen[:1]] = 1.0
    shares[seen[1:]] = np.cumprod(retained_share(np.diff(seen), alpha))
    return pd.Series(shares).ffill().to_numpy()


def add_ewm(df: DataFrame, spec: SeriesSpec, spans: Sequence[int] = (7, 14)) -> DataFrame:
    """``{target}_ewm_{span}`` with ``alpha = 2 / (span + 1)``, restarting per series.

    The recursion has no fixed-size frame, so each series is folded by a grouped pandas
    function (Arrow batches; one series of the store-day table is at most one calendar
    of rows). A table without groups is one series of any length: see ``whole_table_ewm``.
    """
    if not spec.group_cols:
        return whole_table_ewm(df, spec, spans)
    target = spec.target
    names = [f"{target}_ewm_{s}" for s in spans]
    schema = StructType(df.schema.fields + [StructField(n, DoubleType()) for n in names])
    order = [spec.date, *spec.tiebreak]

    def fold(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(order, kind="mergesort", na_position="last")
        x = pd.to_numeric(batch[target], errors="coerce").to_numpy(dtype="float64", na_value=np.nan)
        for span, name in zip(spans, names):
            batch[name] = ewm_values(x, 2.0 / (span + 1.0))
        return batch

    return df.groupBy(*spec.group_cols).applyInPandas(fold, schema)


def whole_table_ewm(df: DataFrame, spec: SeriesSpec, spans: Sequence[int] = (7, 14),
                    bucket_rows: int = ordering.FILL_BUCKET_ROWS) -> DataFrame:
    """``add_ewm`` over the whole table as one series, cut into buckets of ``bucket_rows`` rows.

    Each bucket is averaged as if the series began in it. An average depends linearly on the first
    value of its bucket, so replacing that value by what it becomes with the earlier rows corrects
    the bucket. Only one row per bucket is carried on from bucket to bucket.
    """
    alphas = {f"{spec.target}_ewm_{s}": 2.0 / (s + 1.0) for s in spans}
    position, bucket = ordering.POSITION, ordering.BUCKET
    numbered = (ordering.with_positions(df, spec.order).withColumn(bucket, F.floor(F.col(position) / bucket_rows))
                .withColumn("_x", F.nanvl(F.col(spec.target).cast("double"), F.lit(None))))
    local = StructType(numbered.schema.fields + [StructField(n, DoubleType()) for name in alphas for n in (name, f"_share_{name}")])

    def average(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(position)
        x = batch["_x"].to_numpy(dtype="float64", na_value=np.nan)
        for name, alpha in alphas.items():
            batch[name], batch[f"_share_{name}"] = ewm_values(x, alpha), first_value_share(x, alpha)
        return batch

    averaged = staged(numbered.groupBy(bucket).applyInPandas(average, local), "bucket-averages")
    seen = F.when(F.col("_x").isNotNull(), F.col(position))
    ends = averaged.groupBy(bucket).agg(
        F.min(seen).alias("first"), F.max(seen).alias("last"), F.min_by("_x", seen).alias("x"),
        *[F.max_by(c, position).alias(c) for name in alphas for c in (name, f"_share_{name}")])

    def carry(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(bucket)
        out = {bucket: rows[bucket]}
        for name, alpha in alphas.items():
            before, changes, now, at = [], [], np.nan, np.nan
            for first, last, x, end, share in zip(*(rows[c] for c in ("first", "last", "x", name, f"_share_{name}"))):
                before.append(now)
                changes.append(0.0 if np.isnan(now) or np.isnan(first) else retained_share(first - at, alpha) * (now - x))
                if not np.isnan(first):
                    now, at = end + share * changes[-1], last
            out[f"_before_{name}"], out[f"_change_{name}"] = before, changes
        return pd.DataFrame(out)

    carried = StructType([numbered.schema[bucket]] + [StructField(f"_{kind}_{name}", DoubleType()) for name in alphas for kind in ("before", "change")])
    # One row for every ``bucket_rows`` rows: small enough to broadcast.
    joined = averaged.join(F.broadcast(ends.groupBy().applyInPandas(carry, carried)), bucket)
    return joined.select(*df.columns, *[
        F.coalesce(F.col(name) + F.col(f"_share_{name}") * F.col(f"_change_{name}"), F.col(f"_before_{name}")).alias(name) for name in alphas])


def add_leak_free(df: DataFrame, spec: SeriesSpec, sizes: Sequence[int] = (3, 6, 14, 21, 30),
                  ewm_span: int = 7) -> DataFrame:
    """Trailing features that see only strictly earlier rows of the same series.

    ``{target}_prev_mean_{n}`` averages up to ``n`` earlier rows;
    ``{target}_prev_ewm_{span}`` is the exponential average up to the previous row.
    Changing a row's target changes no feature of that row or of earlier rows.
    """
    window = spec.window()
    t = spec.target
    x = F.col(t).cast("double")
    out = df.withColumns({f"{t}_prev_mean_{n}": F.avg(x).over(window.rowsBetween(-n, -1))
                          for n in sizes})
    ewm_name = f"{t}_ewm_{ewm_span}"
    out = add_ewm(out, spec, (ewm_span,))
    return (out.withColumn(f"{t}_prev_ewm_{ewm_span}", F.lag(ewm_name, 1).over(window))
            .drop(ewm_name))
