"""Run reference SQL with DuckDB over the Parquet tables of a data folder and compare
rows with a Spark result as multisets, floats within a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("store_sales", "customer_traffic", "inventory", "promotions", "store_events", "renovations",
          "campaigns", "stores", "products", "landed_files")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "__fields__") or hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if type(value).__name__ == "Decimal":
        return _norm(float(value), digits)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def compare(spark_rows, spark_columns, sql_columns, sql_rows, digits: int = 9) -> list[str]:
    """Differences between two row multisets (empty list = equal)."""
    problems = []
    if [c.lower() for c in spark_columns] != [c.lower() for c in sql_columns]:
        problems.append(f"columns differ: {spark_columns} vs {sql_columns}")
        return problems
    left = Counter(tuple(_norm(v, digits) for v in row) for row in spark_rows)
    right = Counter(tuple(_norm(v, digits) for v in row) for row in sql_rows)
    if left != right:
        only_left = list((left - right).elements())[:3]
        only_right = list((right - left).elements())[:3]
        problems.append(f"rows differ: spark {sum(left.values())} vs sql {sum(right.values())};"
                        f" spark-only {only_left}; sql-only {only_right}")
    return problems
