"""Running reference SQL in DuckDB and comparing result sets with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["sales_data", "sales_feed", "sales_csv_lines"]


def run_duckdb(data_dir: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    result = con.execute(sql)
    return [d[0] for d in result.description], result.fetchall()


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, bool):
        return int(value)
    return value


def differences(spark_columns, spark_rows, duck_columns, duck_rows) -> list[str]:
    problems = []
    if [c.lower() for c in spark_columns] != [c.lower() for c in duck_columns]:
        problems.append(f"columns {spark_columns} != {duck_columns}")
    ours = Counter(tuple(normalise(v) for v in r) for r in spark_rows)
    theirs = Counter(tuple(normalise(v) for v in r) for r in duck_rows)
    if ours != theirs:
        problems.append(
            f"rows: spark {sum(ours.values())}, duckdb {sum(theirs.values())}; "
            f"spark only {list((ours - theirs).elements())[:3]}; duckdb only {list((theirs - ours).elements())[:3]}"
        )
    return problems
