"""Model-preparation and forecasting jobs over the store-day table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import ForecastSettings, Settings, load_settings
from ..functions import calendar
from ..operators import explain, features, modeling, quality
from ..operators.features import STORE_SERIES
from ..operators.series import SeriesSpec
from ..session import scratch_path, shared_dir, staged
from ..sources.schemas import STORE_DAY_COLUMNS, STORE_DAY_NUMERIC
from ..sources.tables import read_table, stored_columns
from .store_day import all_features, product_daily_sales, training_table


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Store-day table cut into train, validation and test rows by date, then store."""
    return modeling.chronological_split(training_table(spark, root))


def prepare_data(spark: SparkSession, root: str) -> DataFrame:
    """All features of the store-day table, then the chronological split; rows without a target
    dropped. Fails at once when the stored sales lines lack what the table is built from."""
    stored = stored_columns(spark, root, "store_sales")
    parts = {"date": "date", "sales": "revenue", "store_id": "store_id"}
    missing = [column for column, part in parts.items() if part not in stored]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return prepare_table(training_table(spark, root))


def prepare_table(table: DataFrame, spec: SeriesSpec = STORE_SERIES, settings: Settings = Settings(),
                  categorical_cols: Sequence[str] | None = None) -> DataFrame:
    """Features and chronological split of a user's own table, whose date, target and group
    columns ``spec`` names. Fails at once, naming them, when the table lacks any of these."""
    modeling.require_columns(table, [spec.date, spec.target, *spec.group_cols, *(categorical_cols or ())])
    made = features.all_features(table, spec, settings.features, categorical_cols)
    split = modeling.chronological_split(made, (spec.date, *spec.group_cols), settings.split)
    return split.where(F.col(spec.target).isNotNull())


def prepare_product_data(spark: SparkSession, root: str, settings_path: str | None = None) -> DataFrame:
    """Product demand prepared for training: features of each store-product series, then the
    chronological split. Lags, windows and split sizes come from the settings file, if given."""
    series = SeriesSpec("quantity_sold", "date", ("store_id", "product_id", "category"))
    return prepare_table(product_daily_sales(spark, root), series, load_settings(settings_path), ["store_id", "category"])


def time_series_cv_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding-window folds over the store-day table."""
    return modeling.time_series_folds(training_table(spark, root))


def label_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with store, product and category replaced by sorted 0-based codes."""
    return modeling.label_encode(read_table(spark, root, "store_sales"), ["store_id", "product_id", "category"])


def target_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Store-day table plus each store's smoothed mean sales."""
    table = training_table(spark, root)
    encoding = features.target_encode_fit(table, "store_id", "sales", smoothing=1.0)
    return features.target_encode_apply(table, encoding, "store_id") \
        .select(*STORE_DAY_COLUMNS, "store_id_target_encoded")


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines plus pairwise interactions of store, category and product."""
    return features.add_interactions(read_table(spark, root, "store_sales"), ["store_id", "category", "product_id"])


def training_stats(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Mean and deviation of the numeric columns over training rows, written as a table."""
    train = chronological_split(spark, root).where(F.col("split") == "train")
    stats = quality.moment_table(train, STORE_DAY_NUMERIC).select("column_name", "mean", "std")
    out_path = out_path or scratch_path(spark, "training-stats")
    stats.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def check_prediction_data(spark: SparkSession, root: str, stats_path: str | None = None) -> DataFrame:
    """Check the rows after the training split before prediction: their schema, and whether a
    column's mean moved more than three deviations from the statistics that ``training_stats``
    stored at ``stats_path``. Without a path these are made first."""
    stats = spark.read.parquet(stats_path) if stats_path else training_stats(spark, root)
    new = chronological_split(spark, root).where(F.col("split") != "train").drop("split")
    return quality.prediction_checks(new, stats)


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest ranking of the feature columns for store sales."""
    table = staged(modeling.label_encode(all_features(spark, root), ["store_id"]), "features")
    return modeling.rank_features(table, "sales", exclude=("date",))


def naive_forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the previous-observation forecast on the test split."""
    split = chronological_split(spark, root)
    scored = split.withColumn("forecast", F.lag("sales", 1).over(STORE_SERIES.window()))
    return modeling.forecast_metrics(scored.where(F.col("split") == "test"), "sales", "forecast")


def forecast_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Forecast metrics compared with the configured alert thresholds."""
    return modeling.metric_alerts(naive_forecast_metrics(spark, root))


def fitted_forecaster(spark: SparkSession, root: str, out_dir: str, settings: ForecastSettings) -> tuple[DataFrame, list[str], Sequence[float]]:
    """Fit gradient-boosted trees on the training rows and save the model, its parameters and the
    test metrics under ``out_dir``. Returns the test rows with their features and predictions (the
    store's own name is in ``store``), the names of the features, and the weight of each tree."""
    shared_dir(spark)
    prepared = prepare_data(spark, root).withColumn("store", F.col("store_id"))
    prepared = modeling.label_encode(prepared, ["store_id"]).checkpoint()
    columns = modeling.feature_columns(prepared, ["date", "split", "sales"])
    model = modeling.fit_gbt(prepared.where(F.col("split") == "train"), "sales", columns, settings)
    model.write().overwrite().save(f"{out_dir}/model")
    predicted = model.transform(modeling.assemble_features(modeling.spread(prepared.where(F.col("split") == "test"), modeling.SCORED_PER_TASK), columns))
    params = json.dumps({"trees": settings.gbt_trees, "depth": settings.gbt_depth,
                         "learning_rate": settings.gbt_learning_rate, "seed": settings.seed,
                         "features": columns})
    metrics = modeling.forecast_metrics(predicted, "sales", "prediction")
    metrics.withColumn("params", F.lit(params)).write.mode("overwrite").json(f"{out_dir}/metrics")
    return predicted, columns, model.treeWeights


def train_gbt_forecaster(spark: SparkSession, root: str, out_dir: str | None = None,
                         settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Gradient-boosted trees fitted on training rows; predictions for the test rows.

    The fitted model, its parameters and the test metrics are saved under ``out_dir``.
    """
    out_dir = (out_dir or scratch_path(spark, "gbt-forecaster")).rstrip("/")
    predicted, _, _ = fitted_forecaster(spark, root, out_dir, settings)
    return predicted.select("date", F.col("store").alias("store_id"), "sales", "prediction")


def explain_forecasts(spark: SparkSession, root: str, out_dir: str | None = None,
                      settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """What each feature adds to every forecast of ``train_gbt_forecaster``, or takes from it, in
    units of sales. A row's contributions and the base value add up to its prediction."""
    out_dir = (out_dir or scratch_path(spark, "explained-forecaster")).rstrip("/")
    predicted, columns, weights = fitted_forecaster(spark, root, out_dir, settings)
    leaves = explain.leaf_bounds(explain.saved_trees(spark, f"{out_dir}/model"), weights)
    named = F.arrays_zip(F.array(*map(F.lit, columns)).alias("feature"), F.col("contributions").alias("contribution"))
    return (explain.add_contributions(predicted, columns, leaves)
            .select("date", F.col("store").alias("store_id"), "prediction", F.inline(named).alias("feature", "contribution"))
            .select("date", "store_id", "feature", "contribution", F.lit(explain.base_value(leaves)).alias("base_value"), "prediction"))


def known_before(table: DataFrame) -> DataFrame:
    """Store-days with features that are known before the day: its date, promotions and holiday,
    and earlier sales of the store. A row's own sales change none of them."""
    window, sales = STORE_SERIES.window(), F.col("sales")
    return features.add_calendar_features(table.drop("quantity_sold", "profit", "customer_traffic")).withColumns({
        **{f"sales_before_{k}": F.lag(sales, k).over(window) for k in (1, 2, 7, 14)},
        **{f"mean_before_{n}": F.avg(sales).over(window.rowsBetween(-n, -1)) for n in (7, 30, 90)}})


def monitor_forecaster(spark: SparkSession, root: str, train_year: int = 2022, out_dir: str | None = None,
                       settings: Settings = Settings()) -> DataFrame:
    """Accuracy and drift of every month after ``train_year``, against the alert limits.

    The forecaster is fitted once, on that year, and saved under ``out_dir``; the saved model then
    scores all later months. A column has drifted in a month when the Kolmogorov-Smirnov statistic
    between its values and those of the training year exceeds the limit.
    """
    from pyspark.ml.regression import GBTRegressionModel
    table = staged(training_table(spark, root), "store-days")
    made = staged(modeling.label_encode(known_before(table), ["store_id"]), "features")
    columns, trained = modeling.feature_columns(made, ["date", "sales"]), F.year("date") == train_year
    path = f"{(out_dir or scratch_path(spark, 'monitored-forecaster')).rstrip('/')}/model"
    modeling.fit_gbt(made.where(trained), "sales", columns, settings.forecast).write().overwrite().save(path)
    month = F.trunc("date", "month")
    scored = GBTRegressionModel.load(path).transform(modeling.assemble_features(made.where(F.year("date") > train_year), columns)).withColumn("month", month)
    metrics = modeling.forecast_metrics(scored, "sales", "prediction", by=["month"])
    broken = [F.coalesce(F.col(name) < limit if name == "r2" else F.col(name) > limit, F.lit(False)) for name, limit in settings.forecast.alert_thresholds]

    later = table.where(F.year("date") > train_year).withColumn("month", month)
    counts = later.groupBy("month").agg(F.count("*").alias("rows"))
    # One sample per month and column, each named after both, so that all are compared in one pass.
    samples = [(str(r.month), c) for r in counts.select("month").collect() for c in STORE_DAY_NUMERIC]
    new = later.select(*[F.when(F.col("month") == F.lit(m).cast("date"), F.col(c)).alias(f"{m} {c}") for m, c in samples])
    old = table.where(trained).select(*[F.col(c).alias(f"{m} {c}") for m, c in samples])
    found = quality.ks_statistic(old, new, new.columns).where(F.col("statistic") > settings.validation.ks_threshold)
    drifted = found.select(F.split("column_name", " ").alias("s")).groupBy(F.get("s", 0).cast("date").alias("month")).agg(F.collect_set(F.get("s", 1)).alias("names"))
    in_order = F.filter(F.array(*map(F.lit, STORE_DAY_NUMERIC)), lambda c: F.array_contains("names", c))
    return counts.join(metrics, "month", "left").join(drifted, "month", "left").select(
        "month", "rows", "rmse", "mae", "mape", "r2", reduce(or_, broken).alias("accuracy_alert"),
        F.coalesce(in_order, F.array().cast("array<string>")).alias("drifted_columns"))


def fit_together(jobs: dict[object, tuple[DataFrame, ForecastSettings]], columns: Sequence[str]) -> dict:
    """Fit a model for each key of ``jobs``. A boosted model is a long row of small Spark jobs, so
    several are fitted side by side."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        models = pool.map(lambda job: modeling.fit_gbt(job[0], "sales", columns, job[1]), jobs.values())
        return dict(zip(jobs, models))


def _forecast_table(table: DataFrame) -> tuple[DataFrame, list[str]]:
    """Store-days with features known before the day, and the names of these features."""
    made = modeling.label_encode(known_before(table).withColumn("store", F.col("store_id")), ["store"])
    return made, modeling.feature_columns(made, ["date", "sales"])


def forecast_backtest(spark: SparkSession, root: str, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Walk-forward accuracy of the boosted forecaster: for each of the five time-series folds it
    is fitted anew on the earlier rows and scored on the next ones, beside the forecast by the
    store's previous row."""
    table = staged(training_table(spark, root).select("date", "store_id", "sales", "has_promotion", "is_holiday"), "store-days")
    made, columns = _forecast_table(table)
    rows = staged(made.join(modeling.time_series_folds(table), ["date", "store_id"]), "folds")
    train, validation = F.col("role") == "train", F.col("role") == "validation"
    models = fit_together({fold: (rows.where(train & (F.col("fold") == fold)), settings) for fold in range(1, 6)}, columns)
    scored = reduce(DataFrame.unionByName, [
        model.transform(modeling.assemble_features(rows.where(validation & (F.col("fold") == fold)), columns)) for fold, model in models.items()])
    scored = staged(scored.select("fold", "sales", "sales_before_1", "prediction"), "predictions")
    counts = rows.groupBy("fold").agg(F.count_if(train).alias("train_rows"), F.count_if(validation).alias("validation_rows"))
    naive = modeling.forecast_metrics(scored, "sales", "sales_before_1", by=["fold"]).select("fold", F.col("rmse").alias("naive_rmse"))
    return counts.join(modeling.forecast_metrics(scored, "sales", "prediction", by=["fold"]).drop("n"), "fold", "left").join(naive, "fold", "left")


def compare_forecasters(spark: SparkSession, root: str, out_dir: str | None = None, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Compare two boosted-tree models with the forecast by the store's previous row, and choose
    the one with the lowest error on validation rows.

    One model has deep trees, the other slower ones of up to 32 leaves. The chosen model, if it is
    one, is saved under ``out_dir`` with the parameters and metrics of all candidates.
    """
    candidates = {"depth_6": settings, "leaves_31": replace(settings, gbt_depth=5, gbt_learning_rate=settings.gbt_learning_rate / 2)}
    made, columns = _forecast_table(staged(chronological_split(spark, root), "store-days"))
    made = staged(made, "features")
    models = fit_together({name: (made.where(F.col("split") == "train"), own) for name, own in candidates.items()}, columns)
    known = made.where((F.col("split") != "train") & F.col("sales_before_1").isNotNull())
    vectors = modeling.assemble_features(known, columns)
    scored = staged(reduce(DataFrame.unionByName, [
        frame.select(F.lit(name).alias("candidate"), "split", "sales", F.col(forecast).alias("forecast")) for name, frame, forecast in (
            ("previous", known, "sales_before_1"), *((name, model.transform(vectors), "prediction") for name, model in models.items()))]), "predictions")
    metrics = staged(modeling.forecast_metrics(scored, "sales", "forecast", by=["candidate", "split"]), "metrics")
    best = metrics.where("split = 'validation'").orderBy("rmse", "candidate").first()
    chosen = best.candidate if best else None
    out_dir = (out_dir or scratch_path(spark, "compared-forecasters")).rstrip("/")
    if chosen in models:
        models[chosen].write().overwrite().save(f"{out_dir}/model")
    used = {name: json.dumps({"trees": s.gbt_trees, "depth": s.gbt_depth, "learning_rate": s.gbt_learning_rate, "seed": s.seed, "features": columns})
            for name, s in candidates.items()}
    params = reduce(lambda otherwise, item: F.when(F.col("candidate") == item[0], item[1]).otherwise(otherwise), used.items(), F.lit("{}"))
    result = metrics.withColumn("chosen", F.col("candidate") == F.lit(chosen))
    result.withColumn("params", params).coalesce(1).write.mode("overwrite").json(f"{out_dir}/metrics")
    return result


def batch_forecast_horizon(spark: SparkSession, root: str,
                           settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """Next ``horizon_days`` of sales per store with 80% and 95% intervals.

    All stores start on the day after the table's last one. The point forecast of a future
    day is the store's mean sales on the same weekday over its whole history; the interval
    half-width is the normal quantile times the sample deviation of those sales. Stores are
    numbered into batches of ``batch_size`` so a downstream writer can publish them
    batch by batch.
    """
    table = training_table(spark, root).select("store_id", "date", "sales")
    last = table.groupBy("store_id").agg(F.max("date").alias("_own_last")).select(
        "store_id", table.agg(F.max("date")).scalar().alias("_last"))
    recent = table.withColumn("_dow", calendar.day_of_week("date"))
    profile = recent.groupBy("store_id", "_dow").agg(F.avg("sales").alias("forecast"),
                                                     F.stddev_samp("sales").alias("_sd"))
    fallback = recent.groupBy("store_id").agg(F.avg("sales").alias("_mean"), F.stddev_samp("sales").alias("_sd_all"))
    days = (last.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(settings.horizon_days))))
            .withColumn("date", F.date_add("_last", F.col("horizon")))
            .withColumn("_dow", calendar.day_of_week("date")))
    out = (days.join(profile, ["store_id", "_dow"], "left").join(fallback, "store_id", "left")
           .withColumn("forecast", F.coalesce("forecast", "_mean"))
           .withColumn("_sd", F.coalesce("_sd", "_sd_all", F.lit(0.0))))
    for level in settings.interval_levels:
        pct = int(round(level * 100))
        half = F.lit(modeling.z_value(level)) * F.col("_sd")
        out = out.withColumn(f"lower_{pct}", F.greatest(F.col("forecast") - half, F.lit(0.0))) \
                 .withColumn(f"upper_{pct}", F.col("forecast") + half)
    batches = last.select("store_id").withColumn(
        "batch", (F.floor((F.row_number().over(Window.orderBy("store_id")) - 1) / settings.batch_size)).cast("int"))
    return out.join(batches, "store_id").select(
        "store_id", "date", "horizon", "forecast",
        *[f"{b}_{int(round(lv * 100))}" for lv in settings.interval_levels for b in ("lower", "upper")], "batch")
