"""Streaming roll-ups of sales lines as landed files arrive.

A file source reads new Parquet files of sales lines in arrival order, small ones together; a stateful
aggregation keeps running totals per key with no watermark, so late lines, however old
their date, update their key. Each micro-batch's changed rows are written to a change
log partitioned by batch id; a replayed batch overwrites its own folder, so with the
checkpoint the log is exactly-once, and the current totals are the latest row per key.
State grows with the number of keys (store-days or files), which is bounded by the
calendar and the landing manifest; on a cluster use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.assemble import MONEY
from ..sources.schemas import SCHEMAS

# Each batch saves every partition of the state, however few lines it has, so a backlog of small files
# is read together up to this size.
BATCH_BYTES = 1 << 29
# Partitions of a new stream's state at most; it keeps them for life. Each is saved in files of its own in
# every batch, which costs more than the few keys in it, and still leaves work for many cores.
STATE_PARTITIONS = 24


def _write_changes(changes: DataFrame, batch_id: int, log_path: str) -> None:
    (changes.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_path))


def latest_rows(spark: SparkSession, log_path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of every key in a change log: its row of the latest batch."""
    log = spark.read.parquet(log_path)
    return (log.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def _run(aggregated: DataFrame, checkpoint_dir: str, log_path: str) -> None:
    conf, setting = aggregated.sparkSession.conf, "spark.sql.shuffle.partitions"
    partitions = conf.get(setting)
    conf.set(setting, min(int(partitions), STATE_PARTITIONS))
    try:
        # A stream takes over the session's settings as it starts.
        query = (aggregated.writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(lambda changes, batch_id: _write_changes(changes, batch_id, log_path))
                 .trigger(availableNow=True)
                 .start())
    finally:
        conf.set(setting, partitions)
    query.awaitTermination()


def read_sales_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Sales lines of the Parquet files landing in ``source_dir``, oldest file first. A batch takes
    ``files_per_batch`` files, or by default files of about ``BATCH_BYTES`` in all."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(SCHEMAS["store_sales"]).option(*limit).parquet(source_dir)


def store_day_totals_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                            log_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Run (or resume) the store-day totals stream until the landed files are consumed;
    return the current totals: sales, quantity_sold and lines per (date, store_id)."""
    lines = read_sales_stream(spark, source_dir, files_per_batch)
    totals = lines.groupBy("date", "store_id").agg(
        F.coalesce(F.sum(F.col("revenue").cast(MONEY)), F.lit(0).cast(MONEY)).alias("sales"),
        F.coalesce(F.sum("quantity_sold"), F.lit(0)).cast("bigint").alias("quantity_sold"),
        F.count(F.lit(1)).alias("lines"))
    _run(totals, checkpoint_dir, log_path)
    out = latest_rows(spark, log_path, ["date", "store_id"], ["sales", "quantity_sold", "lines"])
    return out.withColumn("sales", F.col("sales").cast("double"))


def sales_file_checks_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                             log_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Run (or resume) the per-file check stream; return per file_id the line count and
    the counts of negative quantities, negative revenues and missing revenues."""
    lines = read_sales_stream(spark, source_dir, files_per_batch)
    checks = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("quantity_sold") < 0).alias("negative_quantity_rows"),
        F.count_if(F.col("revenue") < 0).alias("negative_revenue_rows"),
        F.count_if(F.col("revenue").isNull()).alias("null_revenue_rows"))
    _run(checks, checkpoint_dir, log_path)
    return latest_rows(spark, log_path, ["file_id"],
                       ["rows", "negative_quantity_rows", "negative_revenue_rows", "null_revenue_rows"])
