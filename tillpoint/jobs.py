"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the raw tables as ``<name>.parquet``: ``sales_data``
(the snapshot), ``sales_feed`` (drop-file lines) and ``sales_csv_lines``
(lines of exported CSV files).  The cleaning job runs once per session
and delivery; its stored result is shared by every report job until the
folder's files change.
"""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import customer_sketches
from tillpoint.operators.bundles import bundles
from tillpoint.operators.cleaning import amount_fences, remove_outliers
from tillpoint.operators.history import transaction_history as _history
from tillpoint.operators.merge import upsert_feed
from tillpoint.operators.profiling import duplicate_transaction_ids as _duplicate_ids
from tillpoint.operators.profiling import raw_quality_profile as _raw_profile
from tillpoint.operators.recommendations import recommend
from tillpoint.operators.spellings import category_spellings, standardize_categories
from tillpoint.plans import pipeline
from tillpoint.plans.incremental import apply_deliveries
from tillpoint.plans.reports import breakdowns, cannibalization, cube, customers, fraud, logistics, overview, pricing, products, returns, survival, trends
from tillpoint.schema import UNKNOWN
from tillpoint.session import checkpoint_dir
from tillpoint.sources.csv_lines import load_sales_csv as _load_csv
from tillpoint.sources.feed import parse_feed as _parse_feed
from tillpoint.sources.sinks import materialize
from tillpoint.sources.tables import read_table
from tillpoint.sources.versions import Versions

_RUNS: dict[tuple, pipeline.CleaningRun] = {}
_LOCK = threading.Lock()


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_data")


def _delivery(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """What tells one delivery of a table from the next: its files' names, sizes and times, which are listed, not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{data_dir.rstrip('/')}/{name}.parquet")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())


def cleaned_run(spark: SparkSession, data_dir: str, current: bool = False, **options) -> pipeline.CleaningRun:
    """The cleaning run for a folder's snapshot, or with ``current`` for the snapshot merged
    with its drop files; computed once per session, options and delivery."""
    key = (spark.sparkContext.applicationId, data_dir, current, tuple(sorted(options.items())))
    tables = ["sales_data"] + ["sales_feed"] * current
    delivery = [_delivery(spark, data_dir, name) for name in tables]
    with _LOCK:
        if key not in _RUNS or _RUNS[key][0] != delivery:
            source = upsert_feed_into_snapshot(spark, data_dir) if current else raw_sales(spark, data_dir)
            _RUNS[key] = delivery, pipeline.clean_sales(source, **options)
        return _RUNS[key][1]


def _job_folder(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Where a job keeps its tables for a data folder."""
    base = checkpoint_dir(spark)
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return base and f"{base}/tillpoint/{name}/{os.path.basename(data_dir.rstrip('/'))}-{digest}"


def _needed_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    folder = _job_folder(spark, data_dir, name)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set")
    return folder


def _stored(spark: SparkSession, data_dir: str, name: str, table: DataFrame) -> DataFrame:
    """Store a job's table as a new version; results of earlier runs stay readable."""
    folder = _job_folder(spark, data_dir, name)
    return Versions(spark, folder).commit({"rows": table})["rows"] if folder else materialize(table, name)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-column cleaned table of a folder's snapshot."""
    return cleaned_run(spark, data_dir).table


# ------------------------------------------------------------------ cleaning jobs

def type_sales(spark, data_dir):
    return pipeline.type_sales(raw_sales(spark, data_dir))


def trim_sales(spark, data_dir):
    return cleaned_run(spark, data_dir).trimmed.rows


def clean_sales(spark, data_dir):
    return cleaned(spark, data_dir)


def clean_sales_keep_first(spark, data_dir):
    return cleaned_run(spark, data_dir, repeat_mode="keep_first").table


def impute_age_median(spark, data_dir):
    return pipeline.type_sales(raw_sales(spark, data_dir), age_strategy="median")


def impute_region_by_city(spark, data_dir):
    return pipeline.type_sales(raw_sales(spark, data_dir), region_strategy="by_city")


def cleaning_audit(spark, data_dir):
    return pipeline.cleaning_audit(raw_sales(spark, data_dir), cleaned_run(spark, data_dir))


def approx_outlier_fences(spark, data_dir):
    deduplicated = cleaned_run(spark, data_dir).trimmed.deduplicated
    return remove_outliers(deduplicated, amount_fences(deduplicated, exact=False))


def approx_high_value_flag(spark, data_dir):
    return cleaned_run(spark, data_dir, exact_high_value=False).table


def approx_customer_count(spark, data_dir):
    return cleaned(spark, data_dir).agg(
        F.approx_count_distinct("CustomerID", 0.01).cast("bigint").alias("distinct_customers"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def raw_quality_profile(spark, data_dir):
    return _raw_profile(raw_sales(spark, data_dir))


def duplicate_transaction_ids(spark, data_dir):
    return _duplicate_ids(raw_sales(spark, data_dir))


# ------------------------------------------------------------------ ingestion jobs

def load_sales_csv(spark, data_dir):
    """Store the typed data lines of the CSV exports, and beside them the lines that don't fit."""
    csv_quarantine(spark, data_dir)
    return _stored(spark, data_dir, "csv-rows", _load_csv(read_table(spark, data_dir, "sales_csv_lines")).rows)


def parse_feed(spark, data_dir):
    """Store the typed drop-file lines, and beside them the lines that fail typing."""
    feed_quarantine(spark, data_dir)
    return _stored(spark, data_dir, "feed-rows", _parse_feed(read_table(spark, data_dir, "sales_feed")).rows)


def feed_quarantine(spark, data_dir):
    """Feed lines that failed typing, with the fields that failed."""
    return _stored(spark, data_dir, "feed-quarantine", _parse_feed(read_table(spark, data_dir, "sales_feed")).quarantine)


def csv_quarantine(spark, data_dir):
    """Non-empty CSV lines that are not valid data lines, with their text and the reason."""
    return _stored(spark, data_dir, "csv-quarantine", _load_csv(read_table(spark, data_dir, "sales_csv_lines")).quarantine)


def upsert_feed_into_snapshot(spark, data_dir):
    """Store the snapshot with the latest version of every transaction in the drop files."""
    feed = _parse_feed(read_table(spark, data_dir, "sales_feed")).rows
    return _stored(spark, data_dir, "current-sales", upsert_feed(raw_sales(spark, data_dir), feed))


def transaction_history(spark, data_dir):
    """Store every version of every transaction, from the snapshot to the latest correction."""
    feed = _parse_feed(read_table(spark, data_dir, "sales_feed")).rows
    return _stored(spark, data_dir, "transaction-history", _history(raw_sales(spark, data_dir), feed))


def clean_current_sales(spark, data_dir):
    return cleaned_run(spark, data_dir, current=True).table


def incremental_clean_sales(spark, data_dir):
    """Bring the cleaned table up to date with each day's drop files; what it was like after each of them."""
    snapshot = "-".join(map(str, _delivery(spark, data_dir, "sales_data")))
    store = Versions(spark, _needed_folder(spark, data_dir, f"current-clean-sales/{snapshot}"))
    return apply_deliveries(store, raw_sales(spark, data_dir), read_table(spark, data_dir, "sales_feed"))["deliveries"]


def clean_standardized_sales(spark, data_dir):
    """The cleaning job over categories in one spelling each; the spellings are stored, too."""
    raw = raw_sales(spark, data_dir)
    spellings = _stored(spark, data_dir, "category-spellings", category_spellings(raw))
    return pipeline.clean_sales(standardize_categories(raw, spellings)).table


def revenue_restatement(spark, data_dir):
    """Per month, how corrections and late lines change the revenue reported from the snapshot."""
    return trends.revenue_restatement(cleaned(spark, data_dir), clean_current_sales(spark, data_dir))


# ------------------------------------------------------------------ reports

def _report(function, **kwargs):
    def job(spark, data_dir):
        return function(cleaned(spark, data_dir), **kwargs)

    job.__name__ = function.__name__
    job.__doc__ = function.__doc__
    return job


sales_kpis = _report(overview.sales_kpis)
top_payment_method = _report(overview.top_payment_method)
top_store_type = _report(overview.top_store_type)
top_cities = _report(overview.top_cities)
top_products = _report(overview.top_products)
daily_sales = _report(overview.daily_sales)
return_rate = _report(overview.return_rate)
discount_impact = _report(overview.discount_impact)
sales_by_gender = _report(overview.sales_by_gender)
sales_by_age_group = _report(overview.sales_by_age_group)
sales_by_imputed_age_group = _report(overview.sales_by_imputed_age_group)
order_value_by_shipping_band = _report(overview.order_value_by_shipping_band)
revenue_by_product = _report(breakdowns.revenue_by_product)
quantity_by_product = _report(breakdowns.quantity_by_product)
discount_by_product = _report(breakdowns.discount_by_product)
customer_demographics = _report(breakdowns.customer_demographics)
loyalty_distribution = _report(breakdowns.loyalty_distribution)
purchase_behavior = _report(breakdowns.purchase_behavior)
revenue_by_region = _report(breakdowns.revenue_by_region)
revenue_by_region_product = _report(breakdowns.revenue_by_region_product)
revenue_by_store_type = _report(breakdowns.revenue_by_store_type)
revenue_by_city = _report(breakdowns.revenue_by_city)
revenue_by_payment_method = _report(breakdowns.revenue_by_payment_method)
revenue_by_region_store_product = _report(breakdowns.revenue_by_region_store_product)
avg_shipping_cost = _report(logistics.avg_shipping_cost)
avg_delivery_time = _report(logistics.avg_delivery_time)
feedback_by_delivery_time = _report(logistics.feedback_by_delivery_time)
feedback_distribution = _report(logistics.feedback_distribution)
orders_by_shipping_band = _report(logistics.orders_by_shipping_band)
slowest_regions = _report(logistics.slowest_regions)
feedback_correlations = _report(logistics.feedback_correlations)
shipping_feedback_correlation = _report(logistics.shipping_feedback_correlation)
discount_response = _report(pricing.discount_response)
discount_cannibalization = _report(pricing.discount_cannibalization)
sales_by_discount_range = _report(pricing.sales_by_discount_range)
net_revenue_by_discount_tier = _report(pricing.net_revenue_by_discount_tier)
price_elasticity_by_product = _report(pricing.price_elasticity_by_product)
price_elasticity_by_region = _report(pricing.price_elasticity_by_region)
best_discount_by_product = _report(pricing.best_discount_by_product)
discount_budget_plan = _report(pricing.discount_budget_plan)
cannibalization_effect = _report(cannibalization.cannibalization_effect)
refund_impact = _report(returns.refund_impact)
top_customers = _report(customers.top_customers)
top_customers_modal_preferences = _report(customers.top_customers_modal_preferences)
churned_customers = _report(customers.churned_customers)
churned_customers_latest_discount = _report(customers.churned_customers_latest_discount)
loyalty_impact = _report(customers.loyalty_impact)
customer_lifespan = _report(customers.customer_lifespan)
suspicious_customers = _report(customers.suspicious_customers)
customer_value_segments = _report(customers.customer_value_segments)
customer_value_segments_group_baseline = _report(customers.customer_value_segments_group_baseline)
customer_value_score = _report(customers.customer_value_score)
return_bursts = _report(fraud.return_bursts)
churn_survival = _report(survival.churn_survival)
customer_profile = _report(customers.customer_profile)
customer_rfm_scores = _report(customers.customer_rfm_scores)
product_pairs = _report(products.product_pairs)
slow_moving_products = _report(products.slow_moving_products)
slow_moving_products_group_baseline = _report(products.slow_moving_products_group_baseline)
product_profile = _report(products.product_profile)
monthly_sales = _report(trends.monthly_sales)
customer_cohort_retention = _report(trends.customer_cohort_retention)


def product_pairs_raw_baskets(spark, data_dir):
    """Ordered product pairs within multi-line transactions of the typed table, repeats included."""
    return products.product_pairs(type_sales(spark, data_dir))


def basket_association_rules(spark, data_dir):
    """Support, confidence and lift over the typed table's transactions."""
    return products.basket_association_rules(type_sales(spark, data_dir))


def product_bundles(spark, data_dir):
    """Sets of three or more products that several of the typed table's transactions hold."""
    return bundles(type_sales(spark, data_dir))


def product_recommendations(spark, data_dir):
    """Five products for each known customer, from what customers with shared purchases bought."""
    return recommend(cleaned(spark, data_dir).where(F.col("ProductName") != UNKNOWN))


def customers_by_period(spark, data_dir):
    """Store a summary of each day's customers, and answer every period of calendar months from them."""
    summaries = _stored(spark, data_dir, "daily-customers", customer_sketches.daily_summaries(cleaned(spark, data_dir)))
    return customer_sketches.customers_by_period(summaries)


def sales_cube(spark, data_dir):
    """Store sales at every level of detail as one table for dashboards."""
    return _stored(spark, data_dir, "sales-cube", cube.sales_cube(cleaned(spark, data_dir)))


def sales_report_run(spark, data_dir):
    """Write the cleaned table and all standard reports under the checkpoint folder; the manifest."""
    from tillpoint.plans.report_run import run_reports

    return run_reports(raw_sales(spark, data_dir), _needed_folder(spark, data_dir, "reports"))


def churn_propensity_model(spark, data_dir):
    """Churn probabilities for every known customer as of the first day after the snapshot."""
    from tillpoint.operators.churn_model import churn_propensity

    return churn_propensity(cleaned(spark, data_dir), customers.DEFAULT_CHURN_AS_OF)
