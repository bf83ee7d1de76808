"""Jobs that keep a stored store-day table current: the weekly rebuild of one year and
the merge of newly landed (possibly late) sales and footfall files.

Both write to a folder of their own in every run and then publish it by adding one row to
a small log, which readers follow. A run that stops before that leaves the earlier table
as it was, and a repeated one never mixes with it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..config import ValidationSettings
from ..operators import assemble, daily_statistics, feeds, quality
from ..session import scratch_path, staged
from ..sources.schemas import STORE_DAY_NUMERIC, STORE_DAY_SCHEMA
from ..sources.tables import read_table

RUN_SCHEMA = "run bigint, year int, folder string"
FILE_SCHEMA = "file_id bigint, feed string, landed_at timestamp_ntz, position bigint, folder string"
TAKEN_SCHEMA = "file_id bigint, folder string"
FEED_FILE_SCHEMA = "feed string, file_id bigint, run bigint, folder string"
SALES_MEASURES = ("quantity_sold", "unit_price", "discount_percent", "revenue", "cost", "profit")
# Sales lines that one task rolls up to versions of store-days.
LINES_PER_TASK = 1 << 18
VERSION_SCHEMA = StructType(STORE_DAY_SCHEMA.fields + [StructField("position", LongType())])


def _read_or_empty(spark: SparkSession, schema: StructType | str, *paths: str) -> DataFrame:
    """The stored rows, or none when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_store_days(spark: SparkSession, out_dir: str, year: int) -> DataFrame:
    """The store-day table of a year as its last published run left it."""
    last = (_read_or_empty(spark, RUN_SCHEMA, f"{out_dir}/runs").where(F.col("year") == year)
            .orderBy(F.desc("run"), F.desc("folder")).first())
    folders = [f"{out_dir}/{last.folder}"] if last else []
    return _read_or_empty(spark, STORE_DAY_SCHEMA, *folders).select(*STORE_DAY_SCHEMA.fieldNames())


def weekly_training_run(spark: SparkSession, root: str, year: int = 2022,
                        out_dir: str | None = None) -> DataFrame:
    """Check the run year's landed sales files, build its store-day table and write it.

    Lines and footfall reports dated in the year are read with their declared schemas
    (the date predicate reaches the scan); promotions are read whole. File checks are
    written next to the table and never stop the run. The table goes to a new folder by
    day and is published when complete, so a re-run, also after a stop, leaves exactly
    what it computed.
    """
    out_dir = (out_dir or scratch_path(spark, "weekly-training")).rstrip("/")
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    in_year = F.col("date").between(F.lit(first), F.lit(last))
    sales = read_table(spark, root, "store_sales")
    landed = read_table(spark, root, "landed_files")
    folder_day = F.regexp_replace(feeds.day_folder(), r"year=(\d+)/month=(\d+)/day=(\d+)", "$1-$2-$3") \
        .try_cast("date")
    year_files = landed.where(folder_day.between(F.lit(first), F.lit(last)))
    checks = feeds.sales_file_checks(year_files, sales)
    folder = f"year={year}-{uuid.uuid4().hex}"
    checks.write.parquet(f"{out_dir}/file_checks/{folder}")
    table = assemble.store_daily_sales(sales.where(in_year), read_table(spark, root, "promotions"),
                                       read_table(spark, root, "customer_traffic").where(in_year))
    table.hint("rebalance", "date").write.partitionBy("date").parquet(f"{out_dir}/store_days/{folder}")
    runs = _read_or_empty(spark, RUN_SCHEMA, f"{out_dir}/runs")
    number = (runs.agg(F.max("run")).first()[0] or 0) + 1
    spark.createDataFrame([(number, year, f"store_days/{folder}")], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_dir}/runs")
    return read_store_days(spark, out_dir, year)


def clean_training_run(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the store-day table from cleaned feeds.

    Re-delivered sales files and repeated footfall reports count once, missing categories,
    revenues and profits are restored, and lines that still break a quality rule go to
    ``quarantined`` under ``out_dir`` with their reasons. The rest makes ``store_days``.
    """
    out_dir = (out_dir or scratch_path(spark, "clean-training")).rstrip("/")
    tagged = feeds.judged_lines(*(read_table(spark, root, t) for t in ("store_sales", "stores", "products")))
    tagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out_dir}/quarantined")
    reports = read_table(spark, root, "customer_traffic").drop("file_id", "loaded_at").distinct()
    table = assemble.store_daily_sales(tagged.where(F.size("reasons") == 0), read_table(spark, root, "promotions"), reports)
    table.write.mode("overwrite").parquet(f"{out_dir}/store_days")
    return spark.read.schema(STORE_DAY_SCHEMA).parquet(f"{out_dir}/store_days")


def store_day_versions(sales: DataFrame, promotions: DataFrame, traffic: DataFrame, files: DataFrame) -> DataFrame:
    """Each store-day as it stood after every file that touched it.

    ``files`` numbers the files (``file_id``, ``position``) in the order they apply. The
    row of a position equals ``store_daily_sales`` over the files up to it: totals run on
    from file to file, and a product-day counts from the first file that has it.
    """
    keys = ["date", "store_id"]
    # One row per landed file; lines and reports stay in the tasks that hold them.
    files = F.broadcast(files)
    lines = assemble.keyed_lines(sales).join(files, "file_id")
    totals = lines.groupBy(*keys, "position").agg(
        F.sum(F.col("revenue").cast(assemble.MONEY)).alias("sales"), F.sum("quantity_sold").alias("quantity_sold"),
        F.sum(F.col("profit").cast(assemble.MONEY)).alias("profit"), F.count("*").alias("lines"))
    first = lines.groupBy(*assemble.LINE_KEYS).agg(F.min("position").alias("position"))
    shares = (first.join(assemble.promotion_days(promotions), ["date", "product_id"], "left")
              .groupBy(*keys, "position").agg(F.count("*").alias("products"), F.count("promo_flag").alias("promoted")))
    visits = traffic.join(files, "file_id").groupBy(*keys, "position").agg(
        F.sum("customer_traffic").alias("customer_traffic"), F.max("is_holiday").alias("is_holiday"), F.count("*").alias("reports"))
    changes = (totals.unionByName(shares, allowMissingColumns=True).unionByName(visits, allowMissingColumns=True)
               .groupBy(*keys, "position").agg(*[F.max(c).alias(c) for c in (
                   "sales", "quantity_sold", "profit", "lines", "products", "promoted", "customer_traffic", "is_holiday", "reports")]))
    so_far = Window.partitionBy(*keys).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0))

    return changes.select(
        *keys, total("sales").cast("double").alias("sales"), (total("promoted") / F.sum("products").over(so_far)).alias("has_promotion"),
        total("quantity_sold").cast("bigint").alias("quantity_sold"), total("profit").cast("double").alias("profit"),
        F.when(total("reports") > 0, total("customer_traffic")).cast("bigint").alias("customer_traffic"),
        F.max("is_holiday").over(so_far).alias("is_holiday"), "position", total("lines").alias("lines")).where("lines > 0").drop("lines")


def store_days_as_of(spark: SparkSession, state_dir: str, position: int | None = None) -> DataFrame:
    """The merged table after the file at ``position`` in the order applied; after the last by default."""
    applied = _read_or_empty(spark, FILE_SCHEMA, f"{state_dir}/applied")
    folders = [f"{state_dir}/{r.folder}" for r in applied.select("folder").distinct().collect()]  # one for each run
    versions = _read_or_empty(spark, VERSION_SCHEMA, *folders)
    if position is not None:
        versions = versions.where(F.col("position") <= position)
    values = [c for c in STORE_DAY_SCHEMA.fieldNames() if c not in ("date", "store_id")]
    newest = versions.groupBy("date", "store_id").agg(F.max_by(F.struct(*values), "position").alias("v"))
    return newest.select("date", "store_id", "v.*").select(*STORE_DAY_SCHEMA.fieldNames())


def upsert_late_files(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Merge newly landed sales and footfall files into the stored store-day table.

    Files apply one by one in order of landed_at, then file_id. One pass over the lines
    writes, for every file, the store-days it touches as they stand after it, so the table
    after any file can be read back (``store_days_as_of``). The files are then added to the
    log of applied ones, which publishes them: a replay is a no-op, and a run that stopped
    starts again at the first unapplied file. A re-delivered file has a new file_id and
    counts as new rows.
    """
    state_dir = (state_dir or scratch_path(spark, "store-days-upsert")).rstrip("/")
    sales, traffic, promotions, landed = (read_table(spark, root, t) for t in ("store_sales", "customer_traffic", "promotions", "landed_files"))
    applied = _read_or_empty(spark, FILE_SCHEMA, f"{state_dir}/applied")
    done = applied.agg(F.max("position")).first()[0] or 0
    # One row per landed file: numbering the manifest is cheap.
    number = F.row_number().over(Window.orderBy("landed_at", "file_id")).cast("bigint") + done
    folder = f"versions/{uuid.uuid4().hex}"
    pending = (landed.where(F.col("feed").isin("sales", "customer_traffic")).join(applied, "file_id", "left_anti")
               .select("file_id", "feed", "landed_at", number.alias("position"), F.lit(folder).alias("folder")))
    if not pending.isEmpty():
        new = pending.select("file_id", "position")
        keys = ["date", "store_id"]
        touched = (sales.join(new, "file_id", "left_semi").select(*keys)
                   .unionByName(traffic.join(new, "file_id", "left_semi").select(*keys)).distinct())
        lines = staged(sales.join(touched, keys, "left_semi").select("file_id", *assemble.LINE_KEYS, "quantity_sold", "revenue", "profit"), "touched-lines")
        # Store-days stay whole, and a task's memory doesn't grow with the table.
        lines = lines.repartition(max(1, -(-lines.count() // LINES_PER_TASK)), *keys)
        versions = store_day_versions(lines, promotions, traffic.join(touched, keys, "left_semi"),
                                      applied.select("file_id", "position").unionByName(new))
        versions.where(F.col("position") > done).write.parquet(f"{state_dir}/{folder}")
        pending.coalesce(1).write.mode("append").parquet(f"{state_dir}/applied")
    return store_days_as_of(spark, state_dir)


def incremental_column_profile(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Monthly profile of the sales measures, from statistics that only new files add to.

    Files that ``state_dir`` doesn't know yet are read once and stored as one row of mergeable
    statistics per file, day and measure; their order makes no difference, and a known file is
    not read again. The profile itself never touches sales lines.
    """
    state_dir = (state_dir or scratch_path(spark, "column-profile")).rstrip("/")
    sales = read_table(spark, root, "store_sales")
    taken = _read_or_empty(spark, TAKEN_SCHEMA, f"{state_dir}/taken")
    folder = f"statistics/{uuid.uuid4().hex}"
    new = sales.select("file_id").distinct().join(taken, "file_id", "left_anti")
    first, last = new.agg(F.min("file_id"), F.max("file_id")).first()
    if first is not None:
        # File ids rise as files land, so their range keeps earlier row groups unread.
        lines = sales.where(F.col("file_id").between(first, last)).join(taken, "file_id", "left_anti")
        daily_statistics.file_day_statistics(lines, SALES_MEASURES).write.parquet(f"{state_dir}/{folder}")
        # Adding the files to this list publishes their statistics.
        (_read_or_empty(spark, daily_statistics.STATISTICS_SCHEMA, f"{state_dir}/{folder}").select("file_id").distinct()
         .withColumn("folder", F.lit(folder)).coalesce(1).write.mode("append").parquet(f"{state_dir}/taken"))
    folders = [f"{state_dir}/{r.folder}" for r in _read_or_empty(spark, TAKEN_SCHEMA, f"{state_dir}/taken").select("folder").distinct().collect()]
    stored = _read_or_empty(spark, daily_statistics.STATISTICS_SCHEMA, *folders)
    return daily_statistics.merged_profile(stored, F.trunc("date", "month")).withColumnRenamed("period", "month")


def store_day_statistics(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Mergeable statistics of the store-day table, one row per day and numeric column.

    Only days that a sales or footfall file new to ``state_dir`` adds to are built again, with the
    promotions as they stand then; of the others not even the lines are read. A day's last
    published run holds.
    """
    feeds_read = {name: read_table(spark, root, name) for name in ("store_sales", "customer_traffic")}
    taken = _read_or_empty(spark, FEED_FILE_SCHEMA, f"{state_dir}/taken")
    files = reduce(DataFrame.unionByName, [t.select(F.lit(name).alias("feed"), "file_id").distinct() for name, t in feeds_read.items()])
    new = staged(files.join(taken, ["feed", "file_id"], "left_anti"), "new-files")
    days = staged(reduce(DataFrame.unionByName, [
        t.join(new.where(F.col("feed") == name), "file_id", "left_semi").select("date") for name, t in feeds_read.items()]).distinct(), "new-days")
    first, last = days.agg(F.min("date"), F.max("date")).first()
    if first is not None:
        run, folder = (taken.agg(F.max("run")).first()[0] or 0) + 1, f"statistics/{uuid.uuid4().hex}"
        # A row per calendar day is small enough to broadcast; the range keeps other row groups unread.
        sales, traffic = (t.where(F.col("date").between(first, last)).join(F.broadcast(days), "date", "left_semi") for t in feeds_read.values())
        table = assemble.store_daily_sales(sales, read_table(spark, root, "promotions"), traffic).withColumn("run", F.lit(run).cast("bigint"))
        daily_statistics.file_day_statistics(table, STORE_DAY_NUMERIC, "run").write.parquet(f"{state_dir}/{folder}")
        # Adding the files to this list publishes their days.
        new.select("feed", "file_id", F.lit(run).cast("bigint").alias("run"), F.lit(folder).alias("folder")).coalesce(1).write.mode("append").parquet(f"{state_dir}/taken")
    folders = [f"{state_dir}/{r.folder}" for r in _read_or_empty(spark, FEED_FILE_SCHEMA, f"{state_dir}/taken").select("folder").distinct().collect()]
    stored = _read_or_empty(spark, f"run bigint, {daily_statistics.MEASURED}", *folders)
    values = [c for c in stored.columns if c not in ("run", "date", "column_name")]
    return stored.groupBy("date", "column_name").agg(F.max_by(F.struct(*values), "run").alias("s")).select("date", "column_name", "s.*")


def mean_shift(spark: SparkSession, root: str, state_dir: str | None = None, train_year: int = 2022, new_year: int = 2023) -> DataFrame:
    """Numeric columns whose mean moved more than three training deviations between years, from
    the stored statistics of each day: a further day costs only its own lines."""
    state_dir = (state_dir or scratch_path(spark, "store-day-statistics")).rstrip("/")
    days = store_day_statistics(spark, root, state_dir).where(F.year("date").isin(train_year, new_year))
    years = staged(daily_statistics.merged_profile(days, F.year("date")), "years")
    return quality.mean_shift(years.where(F.col("period") == train_year), years.where(F.col("period") == new_year), ValidationSettings().drift_sigmas)
