"""The CSV loader and feed parser against plain-Python versions over the test tables."""

import csv
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq

from tillpoint.schema import RAW_SCHEMA
from tillpoint.sources.csv_lines import load_sales_csv
from tillpoint.sources.feed import parse_feed
from tillpoint.sources.tables import read_table

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(\.[0-9]{0,6})?")
LIMITS = {"bigint": 2**63, "int": 2**31}


def parse_value(text, dtype):
    """(ok, value) for one field, by the documented rules."""
    if text is None:
        return True, None
    kind = dtype.simpleString()
    if kind == "string":
        return True, (text if text != "" else None)
    value = text.strip(" ")
    if value == "":
        return True, None
    if kind in LIMITS:
        if not INT.fullmatch(value) or not -LIMITS[kind] <= int(value) < LIMITS[kind]:
            return False, None
        return True, int(value)
    if kind.startswith("decimal") or kind == "double":
        if not DEC.fullmatch(value):
            return False, None
        number = Decimal(value)
        if kind.startswith("decimal") and abs(number) >= Decimal(10) ** 12:
            return False, None
        return True, (float(value) if kind == "double" else number)
    if kind == "boolean":
        if value not in ("True", "False", "1", "0"):
            return False, None
        return True, value in ("True", "1")
    raise AssertionError(kind)


def normalise(value):
    return round(float(value), 6) if isinstance(value, (Decimal, float)) else value


def test_csv_loader_matches_python_csv(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "sales_csv_lines.parquet")).to_pylist()
    expected = {}
    for row in table:
        if row["line_no"] == 1 or row["line"] == "":
            continue
        fields = next(csv.reader([row["line"]]))
        if len(fields) != 19:
            continue
        parsed = [parse_value(f, field.dataType) for f, field in zip(fields, RAW_SCHEMA.fields)]
        if all(ok for ok, _ in parsed):
            expected[(row["file_name"], row["line_no"])] = tuple(normalise(v) for _, v in parsed)
    result = load_sales_csv(read_table(spark, sf001, "sales_csv_lines"))
    got = {(r[0], r[1]): tuple(normalise(v) for v in r[2:]) for r in result.rows.collect()}
    assert got == expected
    non_empty_data = sum(1 for r in table if r["line_no"] != 1 and r["line"] != "")
    assert result.rows.count() + result.quarantine.count() == non_empty_data


def test_feed_parser_matches_python(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "sales_feed.parquet")).to_pylist()
    expected = {}
    for row in table:
        parsed = [parse_value(row[f.name], f.dataType) for f in RAW_SCHEMA.fields]
        if all(ok for ok, _ in parsed) and parsed[0][1] is not None:
            expected[(row["file_name"], row["line_no"])] = tuple(normalise(v) for _, v in parsed)
    result = parse_feed(read_table(spark, sf001, "sales_feed"))
    got = {(r[0], r[1]): tuple(normalise(v) for v in r[3:]) for r in result.rows.collect()}
    assert got == expected
    quarantined = {(r.file_name, r.line_no) for r in result.quarantine.collect()}
    assert quarantined == {(r["file_name"], r["line_no"]) for r in table} - set(expected)
