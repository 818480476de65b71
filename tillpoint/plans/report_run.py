"""The reporting entry point: clean once, compute every report, write each as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillpoint.plans import pipeline
from tillpoint.plans.reports import breakdowns, customers, logistics, overview, pricing, products
from tillpoint.sources.sinks import export_reports

# The standard report set, in the order it is written.
REPORTS = {
    "sales_kpis": overview.sales_kpis,
    "top_payment_method": overview.top_payment_method,
    "top_store_type": overview.top_store_type,
    "top_cities": overview.top_cities,
    "top_products": overview.top_products,
    "daily_sales": overview.daily_sales,
    "return_rate": overview.return_rate,
    "discount_impact": overview.discount_impact,
    "sales_by_gender": overview.sales_by_gender,
    "sales_by_age_group": overview.sales_by_age_group,
    "order_value_by_shipping_band": overview.order_value_by_shipping_band,
    "revenue_by_product": breakdowns.revenue_by_product,
    "quantity_by_product": breakdowns.quantity_by_product,
    "discount_by_product": breakdowns.discount_by_product,
    "customer_demographics": breakdowns.customer_demographics,
    "loyalty_distribution": breakdowns.loyalty_distribution,
    "purchase_behavior": breakdowns.purchase_behavior,
    "revenue_by_region": breakdowns.revenue_by_region,
    "revenue_by_region_product": breakdowns.revenue_by_region_product,
    "revenue_by_store_type": breakdowns.revenue_by_store_type,
    "revenue_by_city": breakdowns.revenue_by_city,
    "revenue_by_payment_method": breakdowns.revenue_by_payment_method,
    "avg_shipping_cost": logistics.avg_shipping_cost,
    "avg_delivery_time": logistics.avg_delivery_time,
    "feedback_by_delivery_time": logistics.feedback_by_delivery_time,
    "feedback_distribution": logistics.feedback_distribution,
    "top_customers": customers.top_customers,
    "churned_customers": customers.churned_customers,
    "loyalty_impact": customers.loyalty_impact,
    "customer_lifespan": customers.customer_lifespan,
    "discount_response": pricing.discount_response,
    "product_pairs": products.product_pairs,
    "slow_moving_products": products.slow_moving_products,
    "orders_by_shipping_band": logistics.orders_by_shipping_band,
    "slowest_regions": logistics.slowest_regions,
    "suspicious_customers": customers.suspicious_customers,
    "discount_cannibalization": pricing.discount_cannibalization,
    "feedback_correlations": logistics.feedback_correlations,
    "sales_by_discount_range": pricing.sales_by_discount_range,
    "customer_value_segments": customers.customer_value_segments,
    "customer_value_score": customers.customer_value_score,
    "net_revenue_by_discount_tier": pricing.net_revenue_by_discount_tier,
    "revenue_by_region_store_product": breakdowns.revenue_by_region_store_product,
    "shipping_feedback_correlation": logistics.shipping_feedback_correlation,
}


def build_reports(cleaned: DataFrame) -> dict[str, DataFrame]:
    return {name: report(cleaned) for name, report in REPORTS.items()}


def run_reports(raw: DataFrame, output_path: str, cleaned: DataFrame | None = None) -> DataFrame:
    """Clean ``raw`` (unless a cleaned table is given), write the cleaned table to
    ``<output_path>/clean_sales`` and every report to ``<output_path>/<report>``,
    replacing earlier output, and return the manifest (report_name, row_count)."""
    base = output_path.rstrip("/")
    if cleaned is None:
        cleaned = pipeline.clean_sales(raw, path=f"{base}/clean_sales").table
    return export_reports(build_reports(cleaned), base)
