"""The drop-file stream gives the batch answers, also when stopped and restarted.

The feed lines are made up for the test.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from test_ingest import feed_rows
from tillpoint.functions.dates import parse_transaction_date
from tillpoint.operators.merge import latest_versions
from tillpoint.schema import RAW_COLUMNS
from tillpoint.sources.feed import parse_feed
from tillpoint.streaming.feed_stream import (
    FeedTables,
    VersionWriter,
    read_daily_sales,
    read_ingested,
    read_latest,
    read_quarantine,
    read_suspicious_customers,
    run_feed_stream,
    start_feed_stream,
)

D1, D2, D3 = (dt.datetime(2025, 1, d, 3, 0) for d in (2, 3, 4))

LINES = [
    ("d1", 2, D1, {"TransactionID": "1", "TransactionAmount": "10", "TransactionDate": "2025-01-01"}),
    ("d1", 3, D1, {"TransactionID": "2", "TransactionAmount": "20", "TransactionDate": "2025-01-01"}),
    ("d1", 4, D1, {"TransactionID": "bad"}),
    ("d2", 2, D2, {"TransactionID": "1", "TransactionAmount": "10", "TransactionDate": "2025-01-01"}),  # exact re-send
    ("d2", 3, D2, {"TransactionID": "2", "TransactionAmount": "25", "TransactionDate": "2024-12-30"}),  # correction
    ("d2", 4, D2, {"TransactionID": "3", "TransactionAmount": "5", "TransactionDate": "2024-08-01"}),  # late line
] + [
    ("d3", 10 + i, D3, {"TransactionID": str(100 + i), "CustomerID": "9", "Returned": "Yes", "TransactionDate": "2025-01-03"})
    for i in range(6)
] + [
    ("d3", 30, D3, {"TransactionID": "2", "TransactionAmount": "abc"}),  # invalid correction is ignored
]


def stage(spark, feed, landing, names, first_stamp):
    for position, name in enumerate(names):
        target = f"{landing}/{name}"
        feed.filter(F.col("file_name") == name).coalesce(1).write.mode("overwrite").parquet(target)
        for root, _, files in os.walk(target):
            for f in files:
                os.utime(os.path.join(root, f), (first_stamp + position * 60, first_stamp + position * 60))


def test_stream_restart_matches_batch(spark):
    feed = feed_rows(spark, LINES)
    base = tempfile.mkdtemp(prefix="tillpoint-stream-")
    landing, output = f"{base}/landing", f"{base}/out"
    stage(spark, feed, landing, ["d1", "d2"], 1_700_000_000)
    run_feed_stream(spark, f"{landing}/*", output)
    stage(spark, feed, landing, ["d3"], 1_700_001_000)
    tables = run_feed_stream(spark, f"{landing}/*", output)

    valid = parse_feed(feed).rows
    expected_latest = latest_versions(valid)
    latest = read_latest(spark, tables)
    assert sorted(map(tuple, latest.collect()), key=str) == sorted(map(tuple, expected_latest.collect()), key=str)

    ingested = {(r.file_name, r.line_no) for r in read_ingested(spark, tables).collect()}
    assert ingested == {("d1", 2), ("d1", 3), ("d2", 3), ("d2", 4)} | {("d3", 10 + i) for i in range(6)}

    daily = {r.TransactionDate: (r.Daily_Sales, r.Transactions) for r in read_daily_sales(spark, tables).collect()}
    expected_daily = (
        expected_latest.groupBy(parse_transaction_date(F.col("TransactionDate")).alias("d"))
        .agg(F.sum(F.col("TransactionAmount").try_cast("decimal(10,2)")).alias("s"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert daily == {r.d: (r.s, r.n) for r in expected_daily}
    assert daily[dt.date(2024, 12, 30)][1] == 1 and dt.date(2024, 8, 1) in daily

    flagged = [(r.CustomerID, r.Total_Returns) for r in read_suspicious_customers(spark, tables).collect()]
    assert flagged == [(9, 6)]
    assert set(RAW_COLUMNS) <= set(latest.columns)

    quarantined = {(r.file_name, r.line_no): r.reason for r in read_quarantine(spark, tables).collect()}
    assert set(quarantined) == {("d1", 4), ("d3", 30)}
    assert quarantined[("d3", 30)] == "TransactionAmount"


def test_nothing_has_landed(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    tables = run_feed_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"), state_partitions=2)
    readers = (read_ingested, read_quarantine, read_latest, read_daily_sales, read_suspicious_customers)
    assert [read(spark, tables).count() for read in readers] == [0] * 5


def test_versions_need_no_state_and_seen_lines_stay_off_the_heap(spark, tmp_path):
    late = [
        ("d1", 2, D2, {"TransactionID": "1", "TransactionAmount": "10", "TransactionDate": "2025-01-01"}),
        ("d2", 2, D1, {"TransactionID": "1", "TransactionAmount": "99", "TransactionDate": "2025-01-01"}),  # older than the line before
        ("d3", 2, D3, {"TransactionID": "1", "TransactionAmount": "30", "TransactionDate": "2025-01-02"}),
    ]
    stage(spark, feed_rows(spark, late), f"{tmp_path}/landing", ["d1", "d2", "d3"], 1_700_000_000)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.unset(provider)
    try:
        queries = start_feed_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out", state_partitions=2)
        for query in queries:
            query.awaitTermination()
    finally:
        spark.conf.set(provider, before)
    _, ingest, latest = [query.recentProgress for query in queries]
    assert all(not batch["stateOperators"] for batch in latest)
    assert any("rocksdbPutCount" in state["customMetrics"] for batch in ingest for state in batch["stateOperators"])
    tables = FeedTables(f"{tmp_path}/out")
    assert [r.file_name for r in read_latest(spark, tables).collect()] == ["d3"]
    assert [(r.TransactionDate, int(r.Daily_Sales)) for r in read_daily_sales(spark, tables).collect()] == [(dt.date(2025, 1, 2), 30)]


def test_saving_a_seen_line_needs_no_lookup(spark, tmp_path):
    stage(spark, feed_rows(spark, LINES), f"{tmp_path}/landing", ["d1", "d2", "d3"], 1_700_000_000)
    queries = start_feed_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out", state_partitions=2)
    for query in queries:
        query.awaitTermination()
    found = [state["customMetrics"] for batch in queries[1].recentProgress for state in batch["stateOperators"]]
    assert (sum(m["rocksdbPutCount"] for m in found), sum(m["rocksdbGetCount"] for m in found)) == (11, 0)


def test_versions_keep_only_what_the_deltas_need_in_memory(spark, tmp_path, monkeypatch):
    kept = []
    frame = type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(set(self.columns)) or persist(self, *level))
    tables = FeedTables(str(tmp_path))
    valid = parse_feed(feed_rows(spark, LINES)).rows
    for batch_id, name in enumerate(["d1", "d2", "d2", "d3"]):  # the second batch comes again
        VersionWriter(tables)(valid.filter(F.col("file_name") == name), batch_id - (batch_id > 1))
    assert kept and not any({"City", "ProductName"} & columns for columns in kept)
    assert sorted(r.file_name for r in read_latest(spark, tables).collect()) == ["d2"] * 3 + ["d3"] * 6
    daily = {str(r.TransactionDate): r.Transactions for r in read_daily_sales(spark, tables).collect()}
    assert daily == {"2025-01-01": 1, "2024-12-30": 1, "2024-08-01": 1, "2025-01-03": 6}


def test_queries_split_methods_too_large_to_compile(spark, tmp_path, monkeypatch):
    limits = []
    monkeypatch.setattr(
        VersionWriter, "__call__", lambda self, lines, _: limits.append(int(lines.sparkSession.conf.get("spark.sql.codegen.hugeMethodLimit")))
    )
    before = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    stage(spark, feed_rows(spark, LINES), f"{tmp_path}/landing", ["d1"], 1_700_000_000)
    run_feed_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out", state_partitions=2)
    assert limits and max(limits) <= 8000  # the JVM only interprets larger ones
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == before
