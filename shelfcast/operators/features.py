"""Feature sets of the store-day table: calendar, lag, rolling, cyclical, advanced,
interaction and encoding features, and the gap filling that follows them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..config import FeatureSettings
from ..functions import calendar
from ..session import staged
from . import ordering
from .series import (SeriesSpec, add_differences, add_ewm, add_ratios, add_trend,
                     difference_columns, lag_columns, ratio_columns, rolling_columns)

STORE_SERIES = SeriesSpec(target="sales", date="date", group_cols=("store_id",))


def add_date_features(df: DataFrame, date_col: str = "date",
                      names: Sequence[str] = FeatureSettings().date_features) -> DataFrame:
    """Calendar parts of ``date_col``: year, month, day, dayofweek (Monday 0), quarter,
    is_weekend, and on request weekofyear/week, dayofyear or is_holiday."""
    return df.withColumns({name: calendar.date_part(date_col, name) for name in names})


def add_cyclical_features(df: DataFrame, date_col: str = "date",
                          periods=FeatureSettings().cyclical_periods) -> DataFrame:
    """``{part}_sin`` and ``{part}_cos`` of 2*pi*part/period for month, day and dayofweek."""
    out = {}
    for part, period in periods:
        sin, cos = calendar.cyclical(calendar.date_part(date_col, part), period)
        out[f"{part}_sin"], out[f"{part}_cos"] = sin, cos
    return df.withColumns(out)


def add_calendar_features(df: DataFrame, date_col: str = "date",
                          settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    names = list(settings.date_features) + (["is_holiday"] if settings.include_holiday else [])
    return add_cyclical_features(add_date_features(df, date_col, names), date_col,
                                 settings.cyclical_periods)


def is_fill_column(name: str) -> bool:
    """Columns filled forward/backward: the lag and rolling features (name rule)."""
    return "lag" in name or "rolling" in name


def fill_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and is_fill_column(f.name)]


def fill_forward_backward(df: DataFrame, order: Sequence[str],
                          columns: Sequence[str] | None = None) -> DataFrame:
    """Forward, then backward, fill of lag and rolling columns in whole-table ``order``.

    ``columns`` overrides the name rule. Nulls take the last earlier non-null value in
    the order across series boundaries, else the first later one.
    """
    return ordering.fill_in_order(df, order, fill_columns(df) if columns is None else columns)


def impute_means(df: DataFrame, columns: Sequence[str] | None = None,
                 exclude: Sequence[str] = (), only_nullable: bool = False,
                 stats_source: DataFrame | None = None) -> DataFrame:
    """Replace nulls of numeric columns by the column's mean over the whole table.

    The means come from one global aggregate bound as a single scalar subquery, so the
    table is scanned once for all columns and no join or cross product is formed.
    Imputed columns become doubles; a column with no value stays null. With
    ``only_nullable``, columns the schema marks as never null keep their type.
    ``stats_source`` is a cheaper plan with the same rows and columns to take the means
    from (for example the table before features were added to it).
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if isinstance(f.dataType, NumericType) and f.name not in exclude]
    if only_nullable:
        columns = [c for c in columns if df.schema[c].nullable]
    if not columns:
        return df
    source = df if stats_source is None else stats_source
    means = source.select(F.struct(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns])).scalar()
    bound = df.withColumn("_means", means)
    return bound.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.col("_means").getField(c)) for c in columns
    }).drop("_means")


def all_features(store_days: DataFrame, spec: SeriesSpec = STORE_SERIES,
                 settings: FeatureSettings = FeatureSettings(),
                 categorical_cols: Sequence[str] | None = None,
                 include_advanced: bool = False) -> DataFrame:
    """Calendar, lag, rolling and cyclical features, then gap filling.

    All lag and rolling columns share one window (one shuffle and one sort by series). That
    shuffle deals the series out in ranges of their order, so gaps are filled where the rows lie.
    Lag and rolling gaps are filled forward then backward in whole-table series-then-date
    order; every other numeric gap (the target included) takes the column mean.
    """
    store_days = staged(store_days, "store-days")  # read for the features and again for the means
    window = spec.window()
    ranges = max(1, -(-store_days.count() // ordering.FILL_BUCKET_ROWS))
    by_series = store_days.repartitionByRange(ranges, *[F.col(c).asc_nulls_last() for c in spec.group_cols])
    features = add_date_features(by_series, spec.date,
                                 list(settings.date_features) + (["is_holiday"] if settings.include_holiday else []))
    features = features.withColumns({
        **lag_columns(spec, window, settings.lags),
        **rolling_columns(spec, window, settings.rolling_windows, settings.rolling_functions)})
    features = add_cyclical_features(features, spec.date, settings.cyclical_periods)
    if categorical_cols:
        features = add_interactions(features, categorical_cols)
    if include_advanced:
        features = fill_forward_backward(advanced_features(features, spec, settings), spec.order)
    else:
        in_order = features.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in spec.order])
        features = ordering.fill_ranges(in_order, fill_columns(features))
    own = [f.name for f in store_days.schema.fields
           if isinstance(f.dataType, NumericType) and f.name not in (spec.date, *spec.group_cols)]
    return impute_means(features, own, only_nullable=True, stats_source=store_days)


def advanced_features(store_days: DataFrame, spec: SeriesSpec = STORE_SERIES,
                      settings: FeatureSettings = FeatureSettings(),
                      per_series: bool = False) -> DataFrame:
    """Exponential averages and trend per series; differences and ratios over the whole
    table (or per series); month and quarter position; promotion on weekends when the
    table has both inputs."""
    out = add_trend(store_days, spec)
    if per_series:
        out = add_differences(out, spec, per_series=True)
        out = add_ratios(out, spec, settings.ratio_windows, per_series=True)
    else:
        # Differences and ratios share one numbering and one bucketed window pass.
        lookback = max(2, max(settings.ratio_windows) - 1)
        out = ordering.trailing_window(out, spec.order, lookback, lambda w: {
            **difference_columns(spec.target, w), **ratio_columns(spec.target, w, settings.ratio_windows)})
    out = out.withColumns(calendar.month_position(spec.date))
    if "has_promotion" in out.columns and "is_weekend" in out.columns:
        out = out.withColumn("promotion_weekend", F.col("has_promotion") * F.col("is_weekend"))
    # Last, since the numbering above reads its input twice.
    added = [c for c in out.columns if c not in store_days.columns]
    out = add_ewm(out, spec, settings.ewm_spans)
    averages = [c for c in out.columns if c not in store_days.columns and c not in added]
    return out.select(*store_days.columns, *averages, *added)


def add_interactions(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """``{a}_{b}_interaction`` = a + '_' + b for each pair in list order; null is 'nan'."""
    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("nan"))
    out = {}
    cols = list(categorical_cols)
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            out[f"{a}_{b}_interaction"] = F.concat(text(a), F.lit("_"), text(b))
    return df.withColumns(out)


def target_encode_fit(df: DataFrame, column: str, target: str, smoothing: float = 1.0) -> DataFrame:
    """Smoothed mean target per category: (n*m + s*g) / (n + s).

    ``n`` counts all rows of the category (null targets included), ``m`` is the mean of
    its non-null targets and ``g`` the global mean. The result has one row per category
    (null included) and ``_global``; fit on training rows, apply anywhere.
    """
    per = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"),
                                 F.sum(F.col(target).cast("double")).alias("_sum"),
                                 F.count(target).alias("_k"))
    everything = Window.partitionBy()
    with_global = per.withColumn("_global", F.try_divide(F.sum("_sum").over(everything),
                                                         F.sum("_k").over(everything)))
    mean = F.try_divide(F.col("_sum"), F.col("_k"))
    encoded = F.when(F.col(column).isNull() | mean.isNull(), F.col("_global")).otherwise(
        (F.col("_n") * mean + smoothing * F.col("_global")) / (F.col("_n") + smoothing))
    return with_global.select(column, encoded.alias(f"{column}_target_encoded"), "_global")


def target_encode_apply(df: DataFrame, encoding: DataFrame, column: str) -> DataFrame:
    """Attach the encoding; unseen or null categories get the global mean."""
    name = f"{column}_target_encoded"
    enc = encoding.withColumnRenamed(column, "_key")
    glob = encoding.select(F.max("_global")).scalar()
    joined = df.join(enc.select("_key", name), df[column] == enc["_key"], "left")
    return joined.withColumn(name, F.coalesce(F.col(name), glob)).drop("_key")
