"""Approximate jobs within their stated error, the report run's manifest, and round trips."""

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import raw_rows
from tillpoint import jobs
from tillpoint.operators.cleaning import amount_fences
from tillpoint.plans.report_run import REPORTS, build_reports, run_reports
from tillpoint.schema import CLEAN_COLUMNS, RAW_COLUMNS, TYPED_COLUMNS
from tillpoint.sources.sinks import export_reports, materialize
from tillpoint.sources.tables import read_sales


def as_set(df, columns):
    return {tuple(r) for r in df.select(columns).collect()}


def test_approx_fences_differ_only_between_fences(spark, sf001):
    run = jobs.cleaned_run(spark, sf001)
    exact_rows = run.trimmed.rows
    approx_rows = jobs.approx_outlier_fences(spark, sf001)
    assert approx_rows.columns == TYPED_COLUMNS
    exact = run.trimmed.fences
    approx = amount_fences(run.trimmed.deduplicated, exact=False)
    amounts = sorted(r[0] for r in run.trimmed.deduplicated.select("TransactionAmount").collect() if r[0] is not None)
    n = len(amounts)
    for q_exact, q_approx, p in [(exact.q1, approx.q1, 0.25), (exact.q3, approx.q3, 0.75)]:
        # The sketch returns a value whose rank is within 0.01 n + 1 of the wanted one.
        assert q_approx in amounts
        assert abs(sum(1 for a in amounts if a < q_approx) - p * n) <= 0.01 * n + 1
        assert q_exact is not None
    low = sorted([exact.low, Decimal(str(approx.low))])
    high = sorted([exact.high, Decimal(str(approx.high))])
    for row in as_set(exact_rows, TYPED_COLUMNS) ^ as_set(approx_rows, TYPED_COLUMNS):
        amount = row[TYPED_COLUMNS.index("TransactionAmount")]
        assert low[0] <= amount <= low[1] or high[0] <= amount <= high[1]


def test_approx_high_value_flag_within_rank_error(spark, sf001):
    exact_run = jobs.cleaned_run(spark, sf001)
    approx = jobs.approx_high_value_flag(spark, sf001)
    exact = exact_run.table
    assert approx.columns == CLEAN_COLUMNS
    others = [c for c in CLEAN_COLUMNS if c != "HighValueOrder"]
    assert as_set(exact, others) == as_set(approx, others)
    amounts = sorted(r[0] for r in exact.select("TransactionAmount").collect() if r[0] is not None)
    n = len(amounts)
    flips = exact.alias("e").join(approx.alias("a"), [exact[c].eqNullSafe(approx[c]) for c in others]).filter(
        F.col("e.HighValueOrder") != F.col("a.HighValueOrder")
    )
    threshold = exact_run.high_value_threshold
    for (amount,) in flips.select("e.TransactionAmount").collect():
        # A flipped row's amount must sit within 0.01 n + 1 ranks of the exact threshold.
        rank = sum(1 for a in amounts if a < amount)
        exact_rank = sum(1 for a in amounts if a < threshold)
        assert abs(rank - exact_rank) <= 0.01 * n + 1


def test_approx_customer_count_within_five_percent(spark, sf001):
    row = jobs.approx_customer_count(spark, sf001).first()
    cleaned = jobs.cleaned(spark, sf001)
    exact = cleaned.agg(F.count_distinct("CustomerID")).first()[0]
    assert abs(row.distinct_customers - exact) <= 0.05 * exact
    assert row.exact_rows == cleaned.count()


def test_report_run_manifest_and_rerun(spark, sf001):
    cleaned = jobs.cleaned(spark, sf001)
    out = tempfile.mkdtemp(prefix="tillpoint-reports-")
    manifest = {r.report_name: r.row_count for r in run_reports(None, out, cleaned=cleaned).collect()}
    assert list(manifest) == list(REPORTS)
    reports = build_reports(cleaned)
    for name in ("daily_sales", "top_customers", "revenue_by_region_product"):
        assert manifest[name] == reports[name].count()
        assert spark.read.parquet(f"{out}/{name}").count() == manifest[name]
    again = {r.report_name: r.row_count for r in run_reports(None, out, cleaned=cleaned).collect()}
    assert again == manifest


def test_materialize_and_export_round_trip(spark):
    df = raw_rows(spark, [{"ProductName": 'Bundle, "Deluxe"'}, {"ProductName": None, "TransactionAmount": "1.25"}])
    stored = materialize(df, "round-trip")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    out = tempfile.mkdtemp(prefix="tillpoint-export-")
    manifest = export_reports({"a": df, "b": df.limit(1)}, out, format="csv").collect()
    assert {(r.report_name, r.row_count) for r in manifest} == {("a", 2), ("b", 1)}


def test_read_sales_csv_round_trip(spark):
    df = raw_rows(spark, [{"ProductName": 'Bundle, "Deluxe"', "DiscountPercent": "12.5"}, {"CustomerAge": 29.6, "IsPromotional": True}])
    folder = tempfile.mkdtemp(prefix="tillpoint-csv-") + "/sales"
    df.write.option("header", True).option("escape", "\"").csv(folder)  # quotes doubled, as exports have them
    back = read_sales(spark, folder, format="csv")
    assert back.columns == RAW_COLUMNS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert back.filter(F.col("DiscountPercent") == Decimal("12.5")).count() == 1
