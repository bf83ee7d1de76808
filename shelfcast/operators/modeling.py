"""Model preparation: chronological splits, folds, encodings, feature ranking, the
gradient-boosted forecaster and forecast metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from ..config import ForecastSettings, SplitSettings
from ..session import staged
from . import ordering

SPLIT_ORDER = ("date", "store_id")
# Rows that one task passes over for every level of every tree.
ROWS_PER_TASK = 1 << 16
# Rows of one task where there are more rows than the cores can take at once.
MOST_ROWS_PER_TASK = 1 << 19
# Rows that one task forecasts, and explains leaf by leaf.
SCORED_PER_TASK = 1 << 13


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail early, naming every required column the table lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def chronological_split(df: DataFrame, order: Sequence[str] = SPLIT_ORDER,
                        settings: SplitSettings = SplitSettings()) -> DataFrame:
    """Add ``split``: the first floor(N*(1-test-val)) rows in ``order`` are 'train', the
    next floor(N*val) 'validation', the rest 'test'. Only the order columns are sorted, in
    ranges, to find the rows at which the parts begin; whole rows stay where they are."""
    train_share = 1 - settings.test_size - settings.validation_size
    rows = staged(df.withColumn("_stored_at", F.monotonically_increasing_id()), "rows")
    n = rows.count()
    n_train = math.floor(n * train_share)
    n_val = math.floor(n * settings.validation_size)
    # Rows that tie in every order column are told apart by where they are stored.
    by = [*dict.fromkeys(order), "_stored_at"]
    numbered = staged(ordering.with_positions(rows.select(*by), by).where(F.col(ordering.POSITION).isin(n_train, n_train + n_val)), "starts")
    place = ordering.order_column(by)

    def before(position: int) -> Column:
        start = numbered.where(F.col(ordering.POSITION) == position).select(place).scalar()
        return F.coalesce(place < start, F.lit(True))  # no row lies at the end of the table

    split = F.when(before(n_train), "train").when(before(n_train + n_val), "validation").otherwise("test")
    return rows.withColumn("split", split).select(*df.columns, "split")


def time_series_folds(df: DataFrame, order: Sequence[str] = SPLIT_ORDER, folds: int = 5) -> DataFrame:
    """Expanding-window folds: with t = floor(N/(folds+1)), fold i validates positions
    from N - (folds+1-i)*t for t rows and trains on every earlier position."""
    numbered = ordering.with_positions(df.select(*order), order)
    n = F.col(ordering.TOTAL_ROWS)
    t = F.floor(n / (folds + 1))
    pos = F.col(ordering.POSITION)
    entries = []
    for i in range(1, folds + 1):
        start = n - (folds + 1 - i) * t
        role = F.when(pos < start, "train").when(pos < start + t, "validation")
        entries.append(F.struct(F.lit(i).alias("fold"), role.alias("role")))
    return (numbered.select(*order, F.explode(F.array(*entries)).alias("_f"))
            .select(*order, "_f.fold", "_f.role").where(F.col("role").isNotNull()))


def label_codes(df: DataFrame, column: str) -> DataFrame:
    """Codes of one string column: its distinct texts (null written 'nan') sorted by
    code point get 0, 1, 2 ... They are numbered in ranges of their order, so a column of ids
    with as many texts as rows is coded as well as one with a few categories."""
    text = F.coalesce(F.col(column).cast("string"), F.lit("nan"))
    numbered = ordering.with_positions(df.select(text.alias("_text")).distinct(), ["_text"])
    return numbered.select("_text", F.col(ordering.POSITION).cast("int").alias("_code"))


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` by its 0-based sorted code."""
    out = df
    for column in columns:
        codes = label_codes(df, column)
        text = F.coalesce(F.col(column).cast("string"), F.lit("nan"))
        out = (out.withColumn("_text", text).join(codes, "_text", "left")
               .withColumn(column, F.col("_code")).drop("_text", "_code"))
    return out.select(*df.columns)


def feature_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in exclude
            and isinstance(f.dataType, (NumericType, BooleanType))]


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Numeric and boolean feature columns as one vector; a missing value (an unknown
    holiday flag, an all-null lag) is encoded as 0, since tree learners reject NaN."""
    from pyspark.ml.feature import VectorAssembler
    cast = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns})
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="keep").transform(cast)


def spread(df: DataFrame, rows_per_task: int = ROWS_PER_TASK, most_tasks: int | None = None) -> DataFrame:
    """Deal the rows of a stored table out to tasks of about ``rows_per_task`` each, but to no more
    than ``most_tasks``, unless these would get over ``MOST_ROWS_PER_TASK`` each. A compressed file
    holds far more rows than one task should go through again and again."""
    rows = df.count()
    tasks = -(-rows // rows_per_task)
    if most_tasks:
        tasks = min(tasks, max(most_tasks, -(-rows // MOST_ROWS_PER_TASK)))
    return df.repartition(tasks) if tasks > 1 else df


def learning_rows(df: DataFrame, target: str, columns: Sequence[str], most_tasks: int | None = None) -> DataFrame:
    """Feature vector and target of the rows of a stored table, spread over tasks for a learner."""
    return assemble_features(spread(df.select(target, *columns), most_tasks=most_tasks), columns).select("features", F.col(target).cast("double"))


def rank_features(df: DataFrame, target: str, exclude: Sequence[str] = ("date",),
                  settings: ForecastSettings = ForecastSettings(), max_depth: int = 10) -> DataFrame:
    """Random-forest importances of every numeric feature for ``target``.

    Returns (feature, importance, rank) for importances >= the threshold; importances
    are non-negative and sum to 1. Trees are grown by MLlib across the cluster. It reads ``df``
    several times, so this should be a stored table.
    """
    from pyspark.ml.regression import RandomForestRegressor
    columns = feature_columns(df, [target, *exclude])
    # Every task sends statistics of all open nodes of all trees, so more tasks than cores cost shuffle.
    cores = df.sparkSession.sparkContext.defaultParallelism
    data = learning_rows(df.where(F.col(target).isNotNull()), target, columns, 2 * cores)
    forest = RandomForestRegressor(featuresCol="features", labelCol=target, numTrees=settings.forest_trees,
                                   seed=settings.seed, featureSubsetStrategy="all", maxDepth=max_depth,
                                   subsamplingRate=1.0, bootstrap=True)
    model = forest.fit(data)
    importances = model.featureImportances.toArray().tolist()
    spark = df.sparkSession
    ranked = spark.createDataFrame(list(zip(columns, [float(v) for v in importances])),
                                   "feature string, importance double")
    ranked = ranked.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), F.col("feature"))).cast("int"))
    return ranked.where(F.col("importance") >= settings.importance_threshold)


def fit_gbt(train: DataFrame, target: str, columns: Sequence[str],
            settings: ForecastSettings = ForecastSettings()):
    from pyspark.ml.regression import GBTRegressor
    gbt = GBTRegressor(featuresCol="features", labelCol=target, maxIter=settings.gbt_trees,
                       maxDepth=settings.gbt_depth, stepSize=settings.gbt_learning_rate,
                       lossType="squared", seed=settings.seed)
    # Each level of each tree is a job of its own, in which a task does little but start and send
    # statistics of all open nodes; more tasks than cores only add to that.
    return gbt.fit(learning_rows(train, target, columns, train.sparkSession.sparkContext.defaultParallelism))


def forecast_metrics(df: DataFrame, actual: str, forecast: str, by: Sequence[str] = ()) -> DataFrame:
    """n, rmse, mse, mae, mape (over non-zero actuals) and r2 of a forecast column, for each group
    of the columns ``by``."""
    e = F.col(actual) - F.col(forecast)
    scored = df.where(F.col(actual).isNotNull() & F.col(forecast).isNotNull())
    stats = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(F.col(actual) != 0, F.abs(e) / F.abs(F.col(actual)))).alias("mape"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(F.col(actual)).alias("_var"))
    return stats.select(
        *by, F.col("n").cast("bigint"), F.sqrt("mse").alias("rmse"), "mse", "mae", "mape",
        (1 - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n"))).alias("r2"))


def metric_alerts(metrics: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """One row per configured metric: value, threshold and alert (r2 alerts when below)."""
    rows = []
    for name, threshold in settings.alert_thresholds:
        value = F.col(name).cast("double")
        alert = (value < threshold) if name == "r2" else (value > threshold)
        rows.append(F.struct(F.lit(name).alias("metric"), value.alias("value"),
                             F.lit(float(threshold)).alias("threshold"), alert.alias("alert")))
    return metrics.select(F.explode(F.array(*rows)).alias("_a")).select("_a.*")


def z_value(level: float) -> float:
    """Two-sided normal quantile of a central interval level (0.8 -> 1.2816)."""
    # Inverse error function by bisection; exact to double precision for any level.
    lo, hi = 0.0, 10.0
    target = level
    for _ in range(200):
        mid = (lo + hi) / 2
        if math.erf(mid / math.sqrt(2)) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
