"""Advanced features as a whole: within each store's series, or across the table's order."""

from pyspark.sql import functions as F

from shelfcast.operators.features import advanced_features

ROWS = [("a", "2023-01-01", 10.0), ("a", "2023-01-02", 20.0), ("a", "2023-01-03", 50.0), ("b", "2023-01-01", 7.0), ("b", "2023-01-02", -1.0)]


def features(spark, rows, per_series):
    table = spark.createDataFrame(rows, "store_id string, date string, sales double").withColumn("date", F.col("date").cast("date"))
    return sorted(advanced_features(table, per_series=per_series).collect(), key=lambda r: (r.store_id, r.date))


def test_series_keep_to_themselves(spark):
    got = features(spark, ROWS, True)
    assert [r.sales_velocity for r in got] == [None, 10, 30, None, -8]
    assert [r.sales_acceleration for r in got] == [None, None, 20, None, None]
    assert [round(r.sales_ratio_to_7d, 6) for r in got] == [round(x, 6) for x in (10 / 11, 20 / 16, 50 / (80 / 3 + 1), 7 / 8, -1 / 4)]
    assert [r.sales_ewm_7 for r in got[:2]] == [10, 12.5]
    assert features(spark, ROWS[:3], True) == got[:3]


def test_whole_table_order_runs_across_stores(spark):
    got = features(spark, ROWS, False)
    assert [r.sales_velocity for r in got] == [None, 10, 30, -43, -8]
    assert [r.trend for r in got] == [r.trend for r in features(spark, ROWS, True)]
