"""Settings of the feature, split, validation and forecasting steps.

Defaults are the shipped configuration of the forecasting job. Every setting is a frozen
dataclass so a job can be re-run with the exact same parameters; ``load_settings`` reads
overrides from a YAML file with the same section names.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields, replace


@dataclass(frozen=True)
class FeatureSettings:
    # Calendar parts added by the date features; `week` and `dayofyear` are accepted too.
    date_features: tuple[str, ...] = ("year", "month", "day", "dayofweek", "quarter", "is_weekend")
    include_holiday: bool = False
    # Previous observations, counted in rows of the series.
    lags: tuple[int, ...] = (1, 2, 3, 7, 14, 21, 30)
    # Trailing row windows and the statistics computed over each.
    rolling_windows: tuple[int, ...] = (3, 6, 14, 21, 30)
    rolling_functions: tuple[str, ...] = ("mean", "std", "min", "max", "median")
    # Spans of the exponentially weighted averages.
    ewm_spans: tuple[int, ...] = (7, 14)
    # Trailing windows of the ratio-to-average features.
    ratio_windows: tuple[int, ...] = (7, 30)
    # Periods of the sine/cosine encodings.
    cyclical_periods: tuple[tuple[str, int], ...] = (("month", 12), ("day", 31), ("dayofweek", 7))


@dataclass(frozen=True)
class SplitSettings:
    test_size: float = 0.2
    validation_size: float = 0.1
    cv_folds: int = 5


@dataclass(frozen=True)
class ContractColumn:
    name: str
    expected_type: str          # "date", "double" or "long"
    minimum: float | None = None
    maximum: float | None = None


@dataclass(frozen=True)
class ValidationSettings:
    contract: tuple[ContractColumn, ...] = (
        ContractColumn("date", "date"),
        ContractColumn("sales", "double", 0.0, 1_000_000.0),
        ContractColumn("store_id", "long"),
        ContractColumn("product_id", "long"),
    )
    iqr_factor: float = 1.5
    zscore_threshold: float = 3.0
    drift_sigmas: float = 3.0
    ks_threshold: float = 0.1


@dataclass(frozen=True)
class ForecastSettings:
    gbt_trees: int = 100
    gbt_depth: int = 6
    gbt_learning_rate: float = 0.1
    seed: int = 42
    forest_trees: int = 100
    importance_threshold: float = 0.001
    horizon_days: int = 30
    batch_size: int = 1000
    interval_levels: tuple[float, ...] = (0.8, 0.95)
    # Alert thresholds; r2 alerts when below its threshold, the others when above.
    alert_thresholds: tuple[tuple[str, float], ...] = (
        ("rmse", 1000.0), ("mae", 500.0), ("mape", 0.2), ("r2", 0.8))


@dataclass(frozen=True)
class Settings:
    features: FeatureSettings = field(default_factory=FeatureSettings)
    split: SplitSettings = field(default_factory=SplitSettings)
    validation: ValidationSettings = field(default_factory=ValidationSettings)
    forecast: ForecastSettings = field(default_factory=ForecastSettings)


def _coerce(section, values: dict):
    allowed = {f.name for f in fields(section)}
    unknown = set(values) - allowed
    if unknown:
        raise ValueError(f"unknown settings {sorted(unknown)} for {type(section).__name__}")
    cleaned = {k: tuple(v) if isinstance(v, list) else v for k, v in values.items()}
    return replace(section, **cleaned)


def load_settings(path: str | None = None) -> Settings:
    """Default settings, overridden by the sections of a YAML file when given."""
    settings = Settings()
    if path is None:
        return settings
    import yaml

    with open(path, encoding="utf-8") as handle:
        raw = yaml.safe_load(handle) or {}
    return Settings(**{
        name: _coerce(getattr(settings, name), raw.get(name, {}))
        for name in ("features", "split", "validation", "forecast")
    })
