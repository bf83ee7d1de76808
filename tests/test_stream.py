"""Streaming roll-ups: how a stream keeps its state."""

import datetime as dt

from shelfcast.sources.schemas import SCHEMAS
from shelfcast.streaming import sales_stream


def test_state_has_few_partitions_whatever_the_session_sets(spark, tmp_path):
    source, checkpoint, setting = str(tmp_path / "source"), tmp_path / "checkpoint", "spark.sql.shuffle.partitions"
    lines = [{"date": dt.date(2022, 1, day), "store_id": "a", "quantity_sold": 2, "revenue": 1.5} for day in (1, 1, 2)]
    fields = [f for f in SCHEMAS["store_sales"].fields if f.name in lines[0]]
    spark.createDataFrame([tuple(line[f.name] for f in fields) for line in lines], type(SCHEMAS["store_sales"])(fields)).write.parquet(source)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        totals = sales_stream.store_day_totals_stream(spark, source, str(checkpoint), str(tmp_path / "log")).orderBy("date").collect()
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)
    assert [(r.date.day, r.sales, r.quantity_sold, r.lines) for r in totals] == [(1, 3.0, 4, 2), (2, 1.5, 2, 1)]
    assert len([p for p in (checkpoint / "state" / "0").iterdir() if p.name.isdigit()]) == sales_stream.STATE_PARTITIONS
