"""Data-quality checks and profiles as tidy DataFrames.

Every profile is one wide aggregate (shared scan, partial aggregation) whose single row
is unpivoted; only summary rows leave the executors. Exact quantiles never gather a
column into one task: ``exact_quantiles`` brackets each quantile with an approximate
sketch and resolves it from the few values inside the bracket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructType

from ..config import ContractColumn, ValidationSettings
from . import value_counts

# Rank accuracy of the sketch that brackets exact quantiles: the bracket holds about
# 2 * SAFETY / ACCURACY of the values.
QUANTILE_ACCURACY = 10_000
QUANTILE_SAFETY = 4
# Values strictly inside a bracket that one task may put in order, and the parts that a larger
# bracket is divided into to find a narrower one.
BRACKET_VALUES = 1 << 20
BRACKET_PARTS = 200


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to (column_name, value DOUBLE), non-null values only."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns]))
    return df.select(cells.alias("_cell")).select("_cell.*").where(F.col("value").isNotNull())


def narrow_brackets(values: DataFrame, targets: DataFrame, most: int, accuracy: int) -> DataFrame:
    """Narrow the brackets ``[lo, hi]`` around the ranks ``_r0`` and ``_r1`` until at most ``most``
    values lie strictly inside each. A pass leaves a fiftieth of them, and the two ends can be as
    frequent as they like, so the last bracket has the same size for any table."""
    value, inside = F.col("value"), F.col("value").between(F.col("lo"), F.col("hi"))
    shares = [k / BRACKET_PARTS for k in range(BRACKET_PARTS + 1)]
    rows = [r.asDict() for r in targets.collect()]  # one for each column and probability
    wide = {(r["column_name"], r["probability"]) for r in rows if r["n"] * 2 * QUANTILE_SAFETY / accuracy > most}
    while wide:
        now = values.sparkSession.createDataFrame([r for r in rows if (r["column_name"], r["probability"]) in wide], targets.schema)
        found = values.join(F.broadcast(now), "column_name").groupBy("column_name", "probability").agg(
            F.count_if(value < F.col("lo")).alias("below"), F.count_if(inside).alias("held"),
            F.count_if((value > F.col("lo")) & (value < F.col("hi"))).alias("between"),
            F.percentile_approx(F.when(inside, value), shares, 50 * BRACKET_PARTS).alias("cuts"))
        for f in found.collect():
            row = next(r for r in rows if (r["column_name"], r["probability"]) == (f.column_name, f.probability))
            if f.between <= most:
                wide.discard((f.column_name, f.probability))
                continue
            first, last = (BRACKET_PARTS * (rank - f.below) // f.held for rank in (row["_r0"], row["_r1"]))
            row["lo"], row["hi"] = f.cuts[max(0, first - 1)], f.cuts[min(BRACKET_PARTS, last + 2)]
    return values.sparkSession.createDataFrame(rows, targets.schema)


def exact_quantiles(df: DataFrame, columns: Sequence[str],
                    probabilities: Sequence[float] = (0.25, 0.75),
                    accuracy: int = QUANTILE_ACCURACY, most: int = BRACKET_VALUES) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Returns (column_name, probability, value). For n values the quantile p sits at rank
    h = (n - 1) * p. A first aggregate gives n and a sketch bracket [lo, hi] around
    ranks floor(h) and floor(h) + 1; a second pass counts values below ``lo`` and
    groups the values inside the bracket by value, whose running counts locate both order
    statistics exactly. Brackets of large tables are narrowed first, to ``most`` values.
    """
    values = _long_values(df, columns)
    margin = QUANTILE_SAFETY / accuracy
    bounds = []
    for p in probabilities:
        bounds += [max(p - margin, 0.0), min(p + margin, 1.0)]
    sketch = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", bounds, accuracy).alias("_b"),
        F.min("value").alias("_min"), F.max("value").alias("_max"))
    targets = sketch.select("column_name", "n", "_min", "_max", F.explode(F.array(*[
        F.struct(F.lit(p).alias("probability"),
                 (F.element_at("_b", 2 * i + 1) if p - margin > 0 else F.col("_min")).alias("lo"),
                 (F.element_at("_b", 2 * i + 2) if p + margin < 1 else F.col("_max")).alias("hi"))
        for i, p in enumerate(probabilities)])).alias("_t")).select("column_name", "n", "_min", "_max", "_t.*")
    targets = (targets
               .withColumn("_h", (F.col("n") - 1) * F.col("probability"))
               .withColumn("_r0", F.floor("_h").cast("bigint"))
               .withColumn("_r1", F.least(F.col("_r0") + 1, F.col("n") - 1)))
    targets = narrow_brackets(values, targets, most, accuracy)
    # A row per column and probability, however large the data: safe to broadcast.
    candidates = values.join(F.broadcast(targets), "column_name")
    keys = ["column_name", "probability", "n", "_h", "_r0", "_r1", "lo"]
    # Of few values the bracket can miss one of the two ranks; that is then the next value outside.
    value = F.col("value")
    outside = candidates.groupBy("column_name", "probability").agg(
        F.count_if(value < F.col("lo")).alias("_below"), F.max(F.when(value < F.col("lo"), value)).alias("_prev"),
        F.min(F.when(value > F.col("hi"), value)).alias("_next"))
    inside = (candidates.where(value.between(F.col("lo"), F.col("hi")))
              .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_k")))
    inside = inside.join(F.broadcast(outside), ["column_name", "probability"])
    running = Window.partitionBy("column_name", "probability").orderBy("value") \
        .rowsBetween(Window.unboundedPreceding, 0)
    # Ranks covered by each distinct value: [_end - _k, _end).
    ranked = inside.withColumn("_end", F.col("_below") + F.sum("_k").over(running))
    picks = ranked.groupBy("column_name", "probability").agg(
        F.first("_h").alias("_h"), F.first("_r0").alias("_r0"),
        *[F.when(F.first("_below") > F.first(rank), F.first("_prev")).otherwise(F.coalesce(
            F.min_by("value", F.when(F.col("_end") > F.col(rank), F.col("_end"))), F.first("_next"))).alias(name)
          for rank, name in (("_r0", "_v0"), ("_r1", "_v1"))])
    value = F.col("_v0") + (F.col("_h") - F.col("_r0")) * (F.col("_v1") - F.col("_v0"))
    return picks.select("column_name", "probability", value.alias("value"))


def quartile_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: q1 and q3, exact."""
    q = exact_quantiles(df, columns, (0.25, 0.75))
    return q.groupBy("column_name").agg(
        F.max(F.when(F.col("probability") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("probability") == 0.75, F.col("value"))).alias("q3"))


def iqr_outliers(df: DataFrame, columns: Sequence[str], factor: float = 1.5,
                 quartiles: DataFrame | None = None) -> DataFrame:
    """(column_name, q1, q3, lower, upper, outliers): values strictly outside
    [q1 - factor*IQR, q3 + factor*IQR]. ``quartiles`` may come from a sketch."""
    quartiles = quartiles if quartiles is not None else quartile_table(df, columns)
    fences = (quartiles
              .withColumn("lower", F.col("q1") - factor * (F.col("q3") - F.col("q1")))
              .withColumn("upper", F.col("q3") + factor * (F.col("q3") - F.col("q1"))))
    counts = (_long_values(df, columns).join(F.broadcast(fences), "column_name")
              .groupBy("column_name")
              .agg(F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
                   .alias("outliers")))
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (listed.join(fences, "column_name", "left").join(counts, "column_name", "left")
            .select("column_name", "q1", "q3", "lower", "upper",
                    F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")))


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """q1 and q3 from the approximate percentile sketch (rank error <= n / accuracy)."""
    return (_long_values(df, columns).groupBy("column_name")
            .agg(F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q"))
            .select("column_name", F.element_at("_q", 1).alias("q1"),
                    F.element_at("_q", 2).alias("q3")))


def moment_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, mean, std, min, max, count) over non-null values, one scan."""
    stats = df.agg(*[F.struct(F.avg(F.col(c).cast("double")).alias("mean"),
                              F.stddev_samp(F.col(c).cast("double")).alias("std"),
                              F.min(F.col(c).cast("double")).alias("min"),
                              F.max(F.col(c).cast("double")).alias("max"),
                              F.count(c).alias("count")).alias(c) for c in columns])
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.*")) for c in columns])).alias("_m")) \
        .select("_m.*")


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None,
                    factor: float = 1.5, counts: DataFrame | None = None) -> DataFrame:
    """Mean, sample std, min, max and IQR outlier count per numeric column. ``counts`` may be the
    table's ``value_counts``, if something else has made them."""
    columns = list(columns or numeric_columns(df))
    counts = counts if counts is not None else value_counts.value_counts(df.select(*columns))
    return value_counts.number_profile(counts, columns, factor).select(
        "column_name", "mean", "std", "min", "max", "outliers")


def zscore_outliers(df: DataFrame, columns: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """(column_name, mean, std, outliers) with |value - mean| / std > threshold;
    0 outliers when std is 0 or null."""
    moments = moment_table(df, columns).select("column_name", "mean", "std")
    z = F.abs(F.col("value") - F.col("mean")) / F.col("std")
    hit = F.when((F.col("std") > 0) & (z > threshold), 1).otherwise(0)
    counts = (_long_values(df, columns).join(F.broadcast(moments), "column_name")
              .groupBy("column_name").agg(F.sum(hit).alias("outliers")))
    return (moments.join(counts, "column_name", "left")
            .select("column_name", "mean", "std",
                    F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")))


def column_profile(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per column: row_count, null_count, null_percentage (0-100) and unique_values, the number of
    distinct non-null values. ``counts`` may be the table's ``value_counts``."""
    return value_counts.distinct_profile(counts if counts is not None else value_counts.value_counts(df), df.columns)


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``column_profile`` with ``approx_unique`` from HyperLogLog++ in one aggregate."""
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.struct(F.count_if(F.col(c).isNull()).alias("null_count"),
                 F.approx_count_distinct(c, rsd).cast("double").alias("approx_unique")).alias(c) for c in cols])
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.null_count").alias("null_count"),
                 F.col(f"`{c}`.approx_unique").alias("approx_unique")) for c in cols]))
    return stats.select("_rows", cells.alias("_c")).select(
        "_c.column_name", F.col("_rows").alias("row_count"), "_c.null_count",
        F.try_divide(100.0 * F.col("_c.null_count"), F.col("_rows")).alias("null_percentage"), "_c.approx_unique")


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes that tell the rows of ``df`` apart, as ``_h0`` and ``_h1``; null equals null."""
    # A hash passes over nulls, so each column also says whether it is null. Nested values are written out.
    nested = {f.name for f in df.schema.fields if isinstance(f.dataType, (ArrayType, StructType))}
    cells = [cell for c in df.columns for cell in (
        F.col(c).isNull(), F.to_json(F.struct(c), {"ignoreNullFields": "false"}) if c in nested else F.col(c))]
    return [F.xxhash64(F.lit(seed), *cells).alias(f"_h{seed}") for seed in (0, 1)]


def duplicate_rows(df: DataFrame) -> DataFrame:
    """table_rows and duplicate_rows (rows beyond the first copy; null equals null).

    Rows are counted by 128 bits of hashes, and dealt out evenly first: a task that reads a compressed
    file would otherwise hold all of its rows, unpacked, while it counts them.
    """
    prints = df.select(*row_fingerprint(df), F.monotonically_increasing_id().alias("_row")).hint("rebalance", "_row")
    groups = prints.groupBy("_h0", "_h1").agg(F.count(F.lit(1)).alias("_k"))
    return groups.agg(F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("table_rows"),
                      F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def _bad_value_count(df: DataFrame, column: ContractColumn) -> Column:
    field = df.schema[column.name]
    value = F.col(column.name)
    numeric = isinstance(field.dataType, NumericType)
    if column.expected_type == "long":
        whole = (value == F.floor(value)) if numeric else value.cast("string").try_cast("bigint").isNotNull()
        bad = value.isNull() | ~F.coalesce(whole, F.lit(False))
    elif column.expected_type == "double":
        bad = value.isNotNull() & (value.cast("string").try_cast("double").isNull() if not numeric else F.lit(False))
    else:
        is_date = field.dataType.typeName() in ("date", "timestamp", "timestamp_ntz")
        bad = value.isNotNull() & (F.lit(False) if is_date else F.try_to_timestamp(value.cast("string")).isNull())
    return F.count_if(bad)


def validate_schema(df: DataFrame, settings: ValidationSettings = ValidationSettings()) -> DataFrame:
    """One row per contract column: present, bad_values (values that do not convert to
    the expected type; null when absent) and passed."""
    present = [c for c in settings.contract if c.name in df.columns]
    counts = df.agg(F.lit(0).alias("_"), *[_bad_value_count(df, c).alias(c.name) for c in present]) \
        if present else None
    rows = []
    for c in settings.contract:
        bad = F.col(f"`{c.name}`").cast("bigint") if c.name in df.columns else F.lit(None).cast("bigint")
        rows.append(F.struct(F.lit(c.name).alias("column_name"), F.lit(c.expected_type).alias("expected_type"),
                             F.lit(c.name in df.columns).alias("present"), bad.alias("bad_values")))
    base = counts if counts is not None else df.sparkSession.range(1)
    return (base.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
            .withColumn("passed", F.col("present") & F.coalesce(F.col("bad_values") == 0, F.lit(False))))


def range_checks(df: DataFrame, settings: ValidationSettings = ValidationSettings()) -> DataFrame:
    """One row per broken bound: (column_name, bound, limit, observed extreme)."""
    bounded = [c for c in settings.contract if c.name in df.columns
               and (c.minimum is not None or c.maximum is not None)]
    spark = df.sparkSession
    if not bounded:
        return spark.createDataFrame([], "column_name string, bound string, limit double, observed double")
    stats = df.agg(*[agg for c in bounded for agg in (
        F.min(F.col(c.name).cast("double")).alias(f"{c.name}__min"),
        F.max(F.col(c.name).cast("double")).alias(f"{c.name}__max"))])
    rows = []
    for c in bounded:
        if c.minimum is not None:
            rows.append(F.struct(F.lit(c.name).alias("column_name"), F.lit("min").alias("bound"),
                                 F.lit(float(c.minimum)).alias("limit"),
                                 F.col(f"{c.name}__min").alias("observed")))
        if c.maximum is not None:
            rows.append(F.struct(F.lit(c.name).alias("column_name"), F.lit("max").alias("bound"),
                                 F.lit(float(c.maximum)).alias("limit"),
                                 F.col(f"{c.name}__max").alias("observed")))
    broken = ((F.col("bound") == "min") & (F.col("observed") < F.col("limit"))) | \
             ((F.col("bound") == "max") & (F.col("observed") > F.col("limit")))
    return stats.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*").where(broken)


# Row-level value rules of sales lines, as (rule name, column, lower bound, upper bound);
# nulls always pass and bounds are inclusive.
LINE_RULES = (
    ("quantity_nonnegative", "quantity_sold", 0.0, None),
    ("price_nonnegative", "unit_price", 0.0, None),
    ("discount_fraction", "discount_percent", 0.0, 1.0),
    ("revenue_range", "revenue", 0.0, 1_000_000.0),
)


def contract_violations(df: DataFrame, rules=LINE_RULES) -> DataFrame:
    """One row per line and broken rule, repeats kept: the line plus ``rule``."""
    broken = []
    for name, column, low, high in rules:
        value = F.col(column)
        fails = F.lit(False)
        if low is not None:
            fails = fails | (value < low)
        if high is not None:
            fails = fails | (value > high)
        broken.append(F.when(F.coalesce(fails, F.lit(False)), F.lit(name)))
    rules_col = F.filter(F.array(*broken), lambda r: r.isNotNull())
    return df.withColumn("rule", F.explode(rules_col))


def date_range(df: DataFrame, date_col: str = "date") -> DataFrame:
    """start and end as YYYY-MM-DD and the days between them."""
    return df.agg(F.min(date_col).alias("_s"), F.max(date_col).alias("_e")).select(
        F.date_format("_s", "yyyy-MM-dd").alias("start"),
        F.date_format("_e", "yyyy-MM-dd").alias("end"),
        F.datediff("_e", "_s").alias("days"))


def series_gaps(df: DataFrame, group_cols: Sequence[str], date_col: str = "date") -> DataFrame:
    """Per group with a gap: gap_count (steps over one day between distinct dates) and
    max_gap_days. One series is bounded by the calendar length."""
    dates = df.select(*group_cols, date_col).where(F.col(date_col).isNotNull()).distinct()
    window = Window.partitionBy(*group_cols).orderBy(date_col)
    steps = dates.withColumn("_step", F.datediff(F.col(date_col), F.lag(date_col).over(window)))
    return (steps.groupBy(*group_cols)
            .agg(F.count_if(F.col("_step") > 1).alias("gap_count"),
                 F.max("_step").alias("max_gap_days"))
            .where(F.col("gap_count") > 0))


def global_gaps(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Every step longer than one day between consecutive distinct dates of the table.

    The distinct dates are one row per calendar day, so ordering them is cheap.
    """
    dates = df.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    steps = dates.withColumn("gap_days", F.datediff(F.col(date_col), F.lag(date_col).over(Window.orderBy(date_col))))
    return steps.where(F.col("gap_days") > 1).select(F.col(date_col).alias("gap_end"), "gap_days")


def mean_shift(train: DataFrame, new: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Columns whose new mean moved more than ``sigmas`` training deviations. Both tables hold one
    row of statistics per column: ``column_name``, ``mean`` and, for ``train``, ``std``."""
    base = train.select("column_name", F.col("mean").alias("train_mean"), F.col("std").alias("train_std"))
    return (base.join(new.select("column_name", F.col("mean").alias("new_mean")), "column_name")
            .where(F.col("train_mean").isNotNull() & F.col("train_std").isNotNull()
                   & F.col("new_mean").isNotNull())
            .withColumn("flagged", F.abs(F.col("new_mean") - F.col("train_mean")) > sigmas * F.col("train_std")))


def prediction_checks(new: DataFrame, stats: DataFrame, settings: ValidationSettings = ValidationSettings()) -> DataFrame:
    """Rows (check, column_name, bad_values, train_mean, train_std, new_mean, passed) on new data.

    'schema' has a row per contract column. 'shift' has one per column of ``stats``
    (column_name, mean, std) whose statistics and new mean are known.
    """
    schema = validate_schema(new, settings).select(F.lit("schema").alias("check"), "column_name", "bad_values", "passed")
    fresh = moment_table(new, numeric_columns(new)).select("column_name", F.col("mean").alias("new_mean"))
    shift = (stats.select("column_name", F.col("mean").alias("train_mean"), F.col("std").alias("train_std")).join(fresh, "column_name")
             .withColumn("passed", F.abs(F.col("new_mean") - F.col("train_mean")) <= settings.drift_sigmas * F.col("train_std"))
             .where(F.col("passed").isNotNull()).withColumn("check", F.lit("shift")))
    return schema.unionByName(shift, allowMissingColumns=True).select(
        "check", "column_name", "bad_values", "train_mean", "train_std", "new_mean", "passed")


def ks_statistic(reference: DataFrame, new: DataFrame, columns: Sequence[str],
                 blocks: int = 1024, group: int = 32) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic per column over non-null values.

    Values are counted per (column, value, sample). The distinct values of a column are
    cut into about ``blocks`` value ranges at sketch quantiles, so no task holds a whole
    column: running counts are taken inside each range, and each range's offset comes
    from a one-row-per-range summary. The two empirical distribution functions at every
    distinct value then give the largest gap. Columns with an empty sample are left out.
    """
    cells = (_long_values(reference, columns).withColumn("_ref", F.lit(1))
             .unionByName(_long_values(new, columns).withColumn("_ref", F.lit(0))))
    counts = cells.groupBy("column_name", "value").agg(
        F.sum("_ref").alias("_a"), F.sum(1 - F.col("_ref")).alias("_b"))
    cuts = counts.groupBy("column_name").agg(
        F.percentile_approx("value", [i / blocks for i in range(1, blocks)], 10 * blocks).alias("_cuts"))
    # Every ``group``-th cut finds the stretch of cuts that a value lies in, then only that is searched.
    coarse = F.filter("_cuts", lambda c, k: (k + 1) % group == 0)
    below = lambda found: F.size(F.filter(found, lambda c: c < F.col("value")))
    blocked = (counts.join(F.broadcast(cuts.withColumn("_coarse", coarse)), "column_name")
               .withColumn("_start", below(F.col("_coarse")) * group)
               .withColumn("_block", F.col("_start") + below(F.slice("_cuts", F.col("_start") + 1, F.lit(group))))
               .drop("_cuts", "_coarse", "_start"))
    inside = Window.partitionBy("column_name", "_block").orderBy("value") \
        .rowsBetween(Window.unboundedPreceding, 0)
    running = blocked.select("column_name", "_block", "value",
                             F.sum("_a").over(inside).alias("_ra"), F.sum("_b").over(inside).alias("_rb"))
    sizes = blocked.groupBy("column_name", "_block").agg(F.sum("_a").alias("_sa"), F.sum("_b").alias("_sb"))
    before = Window.partitionBy("column_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column_name")
    offsets = sizes.select("column_name", "_block",
                           F.coalesce(F.sum("_sa").over(before), F.lit(0)).alias("_oa"),
                           F.coalesce(F.sum("_sb").over(before), F.lit(0)).alias("_ob"),
                           F.sum("_sa").over(whole).alias("_na"), F.sum("_sb").over(whole).alias("_nb"))
    cdf = running.join(offsets, ["column_name", "_block"])
    gap = F.abs((F.col("_oa") + F.col("_ra")) / F.col("_na") - (F.col("_ob") + F.col("_rb")) / F.col("_nb"))
    return (cdf.where((F.col("_na") > 0) & (F.col("_nb") > 0))
            .groupBy("column_name").agg(F.max(gap).alias("statistic")))


def tidy(section: str, column_name: Column | str, metric: str, value: Column) -> Column:
    name = F.lit(column_name) if isinstance(column_name, str) else column_name
    return F.struct(F.lit(section).alias("section"), name.alias("column_name"),
                    F.lit(metric).alias("metric"), value.cast("double").alias("value"))
