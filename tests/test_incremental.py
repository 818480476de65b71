"""Versioned tables, and the cleaned table kept current delivery by delivery."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import raw_rows
from tillpoint.operators import ledger
from tillpoint.operators.merge import upsert_feed
from tillpoint.operators.quantiles import exact_percentiles
from tillpoint.plans import incremental, pipeline
from tillpoint.schema import RAW_COLUMNS
from tillpoint.sources.feed import parse_feed
from tillpoint.sources.tables import read_table
from tillpoint.sources.versions import Versions


def test_readers_keep_their_version(spark, tmp_path):
    store = Versions(spark, f"{tmp_path}/store")
    assert store.current() == {} and store.superseded() == []
    first = store.commit({"a": spark.range(3), "b": spark.range(2)})
    second = store.commit({"a": first["a"].where("id > 0")}, {"b": spark.range(5, 6)})
    assert (first["a"].count(), first["b"].count(), second["a"].count(), second["b"].count()) == (3, 2, 2, 3)
    broken = spark.range(5).select(F.raise_error(F.lit("lost")).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        store.commit({"b": spark.range(9), "a": broken})
    assert {name: t.count() for name, t in store.current().items()} == {"a": 2, "b": 3}
    assert store.history().count() == 2 and len(store.superseded()) == 1


def feed_lines(spark, rows):
    """Drop-file lines from ``(day, TransactionID, amount, other values)``."""
    full = []
    for i, (day, key, amount, others) in enumerate(rows):
        values = {"TransactionID": key, "TransactionAmount": amount, "CustomerID": "1", "TransactionDate": "2023-01-01", "Region": "East", "City": "B", **others}
        full.append((f"drop-{day}", i, dt.datetime(2025, 1, day, 23, 59), *(None if values.get(c) is None else str(values[c]) for c in RAW_COLUMNS)))
    return spark.createDataFrame(full, "file_name string, line_no long, arrived_at timestamp_ntz, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))


def expected(snapshot, feed, days):
    rows = []
    for day in days:
        until = feed.where(F.col("arrived_at").cast("date") <= F.lit(day))
        run = pipeline.clean_sales(upsert_feed(snapshot, parse_feed(until).rows))
        fences = [None if v is None else float(v) for v in (run.trimmed.fences.low, run.trimmed.fences.high, run.high_value_threshold)]
        rows.append((day, *run.table.agg(F.count("*"), F.sum("TransactionAmount")).first(), *fences))
    return rows, run.table


def same(found, wanted):
    return found.columns == wanted.columns and found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


def test_deliveries_one_by_one_and_together(spark, tmp_path):
    draw = random.Random(1)
    amount = lambda: draw.choice([None, 5, 500, *(round(draw.gauss(50, 20), 2) for _ in range(9))])
    ids = [i // 2 if i % 5 == 0 else i for i in range(150)] + [None, None]
    snapshot = raw_rows(spark, [{"TransactionID": i, "TransactionAmount": amount(), "CustomerID": draw.randrange(9), "CustomerAge": draw.choice([None, 20.5, 40.0])} for i in ids], auto_ids=False)
    lines = [(day, draw.randrange(200), amount(), {"CustomerAge": draw.choice([None, "33.5"]), "CustomerID": draw.randrange(9)}) for day in (2, 3, 3, 7, 9) for _ in range(15)]
    lines += [(5, None, 1, {}), (5, "n/a", 3, {}), (9, 3, 40, {}), (9, 3, 41, {})]  # nothing valid arrives on day 5
    feed = feed_lines(spark, lines)
    days = [dt.date(2025, 1, d) for d in (2, 3, 5, 7, 9)]
    wanted, table = expected(snapshot, feed, days)
    together = Versions(spark, f"{tmp_path}/together")
    found = incremental.apply_deliveries(together, snapshot, feed)
    assert sorted(map(tuple, found["deliveries"].collect())) == wanted
    assert same(found["cleaned"], table)
    single = Versions(spark, f"{tmp_path}/single")
    for day in (1, 2, 5, 7, 9, 9):  # the first one is empty, the last one is repeated
        found = incremental.apply_deliveries(single, snapshot, feed.where(F.dayofmonth("arrived_at") <= day))
    assert sorted(map(tuple, found["deliveries"].collect())) == wanted
    assert same(found["cleaned"], table) and single.history().count() == 6


def test_ledger_gives_exact_percentiles(spark):
    draw = random.Random(2)
    amounts = [Decimal(draw.randrange(-10**6, 10**8)).scaleb(-2) for _ in range(501)] + [Decimal("99999999.99"), Decimal("-99999999.99")]
    table = spark.createDataFrame([(None, a, 1) for a in amounts], "step int, amount decimal(10,2), n long")
    (state,) = ledger.states(table, [4]).values()
    wanted, _ = exact_percentiles(table, "amount", [0.25, 0.75])
    assert (state.q1, state.q3) == (wanted[0.25], wanted[0.75]) and state.rows == 501
    assert ledger.states(table.where("false"), [4]) == {4: ledger.State(0, None, None, None, None)}


def test_given_tables(spark, data_root, tmp_path):
    snapshot, feed = (read_table(spark, f"{data_root}/odd", name) for name in ("sales_data", "sales_feed"))
    days = [r[0] for r in feed.select(F.col("arrived_at").cast("date")).distinct().orderBy("arrived_at").collect()]
    found = incremental.apply_deliveries(Versions(spark, f"{tmp_path}/given"), snapshot, feed)
    wanted, table = expected(snapshot, feed, [days[len(days) // 2], days[-1]])
    rows = {r[0]: tuple(r) for r in found["deliveries"].collect()}
    assert len(rows) == len(days) and [rows[w[0]] for w in wanted] == wanted
    assert same(found["cleaned"], table)
