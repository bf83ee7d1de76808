"""Checks and clean-up of landed feed files: per-file checks, re-delivered files,
quarantine of bad lines and arrival delays.

Per-file statistics are aggregated from the lines by ``file_id`` (partial aggregation,
so a large file never sits whole in one task) and joined to the landing manifest, which
also lists files that hold no line at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import day_of
from ..session import staged

# Columns a sales file must carry, in the order they are reported.
REQUIRED_SALES_COLUMNS = ("date", "store_id", "product_id", "quantity_sold", "revenue")

# Rules that quarantine a sales line, in reporting order.
QUARANTINE_RULES = ("missing_quantity", "negative_quantity", "missing_price", "bad_discount",
                    "missing_revenue", "negative_revenue", "unknown_store", "unknown_product")


def sales_file_checks(landed: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per landed sales file: line count, empty flag, missing required columns,
    negative quantity or revenue, and the number of issues."""
    per_file = sales.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(F.col("quantity_sold") < 0).alias("_neg_q"),
        F.bool_or(F.col("revenue") < 0).alias("_neg_r"))
    required = F.array(*[F.lit(c) for c in REQUIRED_SALES_COLUMNS])
    files = landed.where(F.col("feed") == "sales").select("file_id", "file_path", "column_names")
    out = (files.join(per_file, "file_id", "left")
           .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
           .withColumn("is_empty", F.col("rows") == 0)
           .withColumn("missing_columns",
                       F.filter(required, lambda c: ~F.array_contains(F.coalesce(
                           F.col("column_names"), F.array().cast("array<string>")), c)))
           .withColumn("negative_quantity", F.coalesce("_neg_q", F.lit(False)))
           .withColumn("negative_revenue", F.coalesce("_neg_r", F.lit(False))))
    issues = (F.col("is_empty").cast("int") + (F.size("missing_columns") > 0).cast("int")
              + F.col("negative_quantity").cast("int") + F.col("negative_revenue").cast("int"))
    return out.select("file_id", "file_path", "rows", "is_empty", "missing_columns",
                      "negative_quantity", "negative_revenue", issues.cast("int").alias("issue_count"))


def day_folder(path_col: str = "file_path"):
    """The ``year=Y/month=MM/day=DD`` part of a landed file path."""
    return F.regexp_extract(F.col(path_col), r"(year=\d+/month=\d+/day=\d+)", 1)


def latest_delivery(landed: DataFrame, sales: DataFrame) -> DataFrame:
    """file_id of the kept delivery of each day folder: the non-empty sales file with the
    latest landed_at, then the largest file_id."""
    non_empty = sales.select("file_id").distinct()
    files = (landed.where(F.col("feed") == "sales")
             .join(non_empty, "file_id", "left_semi")
             .withColumn("_folder", day_folder()))
    return (files.groupBy("_folder")
            .agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
            .select("file_id"))


def dedupe_resent_files(sales: DataFrame, landed: DataFrame) -> DataFrame:
    """Sales lines of the kept delivery of every day folder, repeats inside it kept."""
    return sales.join(latest_delivery(landed, sales), "file_id", "left_semi").select(*sales.columns)


def without_redeliveries(sales: DataFrame) -> DataFrame:
    """Sales lines of one file for each set of distinct lines: of files that hold the same ones,
    ``file_id`` and ``loaded_at`` aside, the latest counts. Repeats inside it are kept.

    Files are compared by the number and sums of two independent 64-bit hashes of their
    distinct lines, so only hashes are shuffled and no file is gathered in a task. The list of files
    is stored, so that whatever reads the lines again doesn't compare the files again.
    """
    content = [c for c in sales.columns if c not in ("file_id", "loaded_at")]
    # Hashes skip nulls, so their places are hashed as well.
    cells = [*content, *[F.col(c).isNull() for c in content]]
    lines = sales.groupBy("file_id", F.xxhash64(*cells).alias("_a"), F.xxhash64(F.lit("second"), *cells).alias("_b")) \
        .agg(F.max("loaded_at").alias("loaded_at"))
    files = lines.groupBy("file_id").agg(
        F.count("*").alias("_n"), *[F.sum(F.col(h).cast("decimal(38,0)")).alias(h) for h in ("_a", "_b")],
        F.max("loaded_at").alias("loaded_at"))
    kept = files.groupBy("_n", "_a", "_b").agg(F.max_by("file_id", F.struct("loaded_at", "file_id")).alias("file_id"))
    return sales.join(staged(kept.select("file_id"), "kept-files"), "file_id", "left_semi").select(*sales.columns)


def restore_missing(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fill a missing category from the catalog, a missing revenue from quantity, price and
    discount, and then a missing profit from revenue and cost; null where an input is missing."""
    catalog = products.select("product_id", F.col("category").alias("_category"))
    revenue = F.col("quantity_sold") * F.col("unit_price") * (1 - F.col("discount_percent"))
    return (sales.join(catalog, "product_id", "left")
            .withColumn("category", F.coalesce("category", "_category"))
            .withColumn("revenue", F.coalesce(F.col("revenue"), revenue))
            .withColumn("profit", F.coalesce(F.col("profit"), F.col("revenue") - F.col("cost")))
            .select(*sales.columns))


def quarantine_reasons(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Every line plus ``reasons``: the broken rules in reporting order (empty = clean).

    Store and product existence are left-semi lookups against the dimension keys,
    expressed as flag joins so each line is kept exactly once.
    """
    store_keys = stores.select(F.col("store_id").alias("_sk")).distinct().withColumn("_known_store", F.lit(True))
    product_keys = products.select(F.col("product_id").alias("_pk")).distinct() \
        .withColumn("_known_product", F.lit(True))
    joined = (sales.join(store_keys, sales["store_id"] == store_keys["_sk"], "left")
              .join(product_keys, F.col("product_id") == product_keys["_pk"], "left"))
    q, price, disc, rev = (F.col(c) for c in ("quantity_sold", "unit_price", "discount_percent", "revenue"))
    checks = [
        q.isNull(), q < 0, price.isNull(), disc.isNull() | (disc < 0) | (disc > 1),
        rev.isNull(), rev < 0, F.col("_known_store").isNull(), F.col("_known_product").isNull()]
    tagged = F.array(*[F.when(F.coalesce(check, F.lit(False)), F.lit(name))
                       for name, check in zip(QUARANTINE_RULES, checks)])
    return joined.select(*sales.columns, F.filter(tagged, lambda r: r.isNotNull()).alias("reasons"))


def judged_lines(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of files that count once, with missing values restored, and the ``reasons`` for which
    a line doesn't count (none for a clean one)."""
    return quarantine_reasons(restore_missing(without_redeliveries(sales), products), stores, products)


def arrival_delays(df: DataFrame, feed: str) -> DataFrame:
    """Per day of a feed: rows, rows landing more than one day late, and the largest delay."""
    delay = F.datediff(day_of("loaded_at"), F.col("date"))
    return (df.groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > 1).alias("late_rows"),
                 F.max(delay).alias("max_delay_days"))
            .select(F.lit(feed).alias("feed"), "date", "rows", "late_rows",
                    F.col("max_delay_days").cast("int")))
