"""Whole-table order without a single-partition window.

Several features are defined over the order of the *whole* table (store, then date)
rather than one series at a time, and the chronological split counts rows over the whole
table. A window without ``partitionBy`` would move every row into one task. Instead:

* ``with_positions`` cuts the table into ranges of its order, numbers the rows of each
  range where they lie and adds the number of rows in earlier ranges. Rows that tie in
  every order column can fall into different ranges, so a day or a store that holds most
  of the table is cut like any other.
* ``fill_in_order`` fills nulls forward inside ranges of the order and carries
  the last value of earlier ranges in from a one-row-per-range summary.
* ``trailing_window`` copies the last ``lookback`` rows of each bucket into the next one,
  so a frame of up to ``lookback`` earlier rows is exact inside every bucket.

Only the summaries, one row per range or bucket, are ever ordered globally.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import staged

POSITION = "_pos"
TOTAL_ROWS = "_total_rows"
BUCKET = "_bucket"
DEFAULT_BUCKET_ROWS = 1 << 20
FILL_BUCKET_ROWS = 1 << 17


def _sort_keys(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def sorted_ranges(df: DataFrame, order: Sequence[str], range_rows: int) -> DataFrame:
    """Sort ``df`` into ranges of about ``range_rows`` rows, one to a partition, however many rows
    share their order columns. ``df`` is first written to the shared checkpoint folder, so that it is
    computed once and a repeated task sees the same rows."""
    rows = staged(df.withColumn("_row", F.monotonically_increasing_id()), "rows")
    keys = [*_sort_keys(order), F.col("_row")]
    ranges = max(1, -(-rows.count() // range_rows))
    return rows.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys).drop("_row")


def in_ranges(df: DataFrame, order: Sequence[str], range_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Store ``df`` in sorted ranges and add ``_place``: the number of the range above 33 bits, and
    the row's place in it below."""
    return staged(sorted_ranges(df, order, range_rows).withColumn("_place", F.monotonically_increasing_id()), "ordered")


def with_positions(df: DataFrame, order: Sequence[str], range_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``_pos`` (0-based row position in ``order``) and ``_total_rows``. ``order`` must
    identify rows uniquely for positions to be the same in every run."""
    placed, number = in_ranges(df, order, range_rows), F.shiftright("_place", 33)
    sizes = placed.groupBy(number.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
                           F.sum("_rows").over(Window.partitionBy()).alias(TOTAL_ROWS))
    # One row for every ``range_rows`` rows: small enough to broadcast.
    return (placed.join(F.broadcast(offsets), number == F.col("_range"))
            .withColumn(POSITION, F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)))
            .select(*df.columns, POSITION, TOTAL_ROWS))


def order_column(order: Sequence[str]) -> Column:
    """One value for each row that compares as the columns ``order`` do, nulls last."""
    return F.struct(*[part for i, c in enumerate(order) for part in (F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}"))])


def fill_in_order(df: DataFrame, order: Sequence[str], columns: Sequence[str],
                  bucket_rows: int = FILL_BUCKET_ROWS) -> DataFrame:
    """Fill nulls of ``columns`` with the last earlier non-null value in ``order``,
    else with the first later one; an all-null column stays null."""
    return fill_ranges(sorted_ranges(df, order, bucket_rows), columns) if columns else df


def fill_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``fill_in_order`` for a table whose partitions are already sorted ranges of the order.

    Each partition is filled forward as it streams by and is stored once; no row moves to another
    task. Its first and last non-null values form a one-row-per-range summary whose own
    running window gives the value carried into the range from earlier ones, and
    the first value of the whole table, which is the only one a backward fill can need.
    """
    if not columns:
        return df
    names = list(columns)

    def forward(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        latest = {}
        for batch in batches:
            arrays = dict(zip(batch.schema.names, batch.columns))
            for name in names if batch.num_rows else ():
                values = pc.fill_null_forward(arrays[name])
                if name in latest and values.null_count:
                    values = pc.fill_null(values, latest[name])
                if values[-1].is_valid:
                    latest[name] = values[-1]
                arrays[name] = values
            yield pa.RecordBatch.from_arrays(list(arrays.values()), schema=batch.schema)

    placed = staged(df.mapInArrow(forward, df.schema).withColumn("_place", F.monotonically_increasing_id()), "filled")
    number = F.shiftright("_place", 33)
    summary = placed.groupBy(number.alias("_range")).agg(*[
        pick(c, F.when(F.col(c).isNotNull(), F.col("_place"))).alias(f"{name}_{c}")
        for c in names for pick, name in ((F.min_by, "_first"), (F.max_by, "_last"))])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carries = summary.select("_range", *[
        F.coalesce(F.last(f"_last_{c}", ignorenulls=True).over(before),
                   F.first(f"_first_{c}", ignorenulls=True).over(whole)).alias(f"_carry_{c}") for c in names])
    return (placed.join(F.broadcast(carries), number == F.col("_range"))
            .withColumns({c: F.coalesce(c, f"_carry_{c}") for c in names}).select(*df.columns))


def trailing_window(df: DataFrame, order: Sequence[str], lookback: int,
                    build: Callable[[Window], dict[str, Column]],
                    bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Evaluate window columns over the whole table in ``order``, where each frame
    reaches at most ``lookback`` rows back.

    ``build`` receives a window ordered by whole-table position and returns the new
    columns. Rows are cut into buckets of ``bucket_rows`` positions; the last
    ``lookback`` rows of every bucket are also placed in the next bucket so frames
    crossing a bucket edge see their earlier rows; those copies are dropped afterwards.
    """
    if lookback >= bucket_rows:
        raise ValueError("lookback must be smaller than bucket_rows")
    numbered = with_positions(df, order)
    home = F.floor(F.col(POSITION) / bucket_rows)
    spills = (F.col(POSITION) % bucket_rows) >= (bucket_rows - lookback)
    placed = numbered.withColumn(
        BUCKET, F.explode(F.when(spills, F.array(home, home + 1)).otherwise(F.array(home))))
    window = Window.partitionBy(BUCKET).orderBy(POSITION)
    columns = build(window)
    return (placed.withColumns(columns)
            .where(F.col(BUCKET) == home)
            .select(*df.columns, *columns.keys()))
