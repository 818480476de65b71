"""Reference SQL for the jobs, gathered from the modules that define them.

Each report module states, next to its Spark code, a DuckDB query over a
``clean_sales`` relation; here each is prefixed with the cleaning job's
own reference SQL so it runs over the raw ``sales_data`` view.  The tests
run both sides on the same tables and compare the results.
"""

from __future__ import annotations

from tillpoint.operators import history, profiling
from tillpoint.plans import pipeline
from tillpoint.sources import feed
from tillpoint.plans.reports import breakdowns, cube, customers, fraud, logistics, overview, pricing, products, survival, trends

REPORT_MODULES = [overview, breakdowns, logistics, pricing, customers, products, trends, cube, fraud, survival]


def _constants(module) -> dict[str, str]:
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in vars(module).items()
        if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str)
    }


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named after the raw tables."""
    out = {
        "type_sales": pipeline.TYPE_SALES_SQL,
        "trim_sales": pipeline.TRIM_SALES_SQL,
        "clean_sales": pipeline.CLEAN_SALES_SQL,
        "impute_age_median": pipeline.IMPUTE_AGE_MEDIAN_SQL,
        "impute_region_by_city": pipeline.IMPUTE_REGION_BY_CITY_SQL,
        "clean_sales_keep_first": pipeline.CLEAN_SALES_KEEP_FIRST_SQL,
        "cleaning_audit": pipeline.CLEANING_AUDIT_SQL,
        "upsert_feed_into_snapshot": pipeline.UPSERT_FEED_INTO_SNAPSHOT_SQL,
        "clean_current_sales": pipeline.CLEAN_CURRENT_SALES_SQL,
        "parse_feed": feed.PARSE_FEED_SQL,
        "transaction_history": history.TRANSACTION_HISTORY_SQL,
        "raw_quality_profile": profiling.RAW_QUALITY_PROFILE_SQL,
        "duplicate_transaction_ids": profiling.DUPLICATE_TRANSACTION_IDS_SQL,
    }
    for module in REPORT_MODULES:
        for name, select_sql in _constants(module).items():
            out[name] = pipeline.with_clean_sales(select_sql)
    return out
