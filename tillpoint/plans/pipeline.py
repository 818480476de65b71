"""The cleaning job: raw snapshot -> typed table -> trimmed table -> cleaned table.

Order matters and follows the business rules:

1. Type and fill every raw row.  Fill values (mean age, region donor) come
   from the raw rows, and the region donor test reads City before
   'Unknown' is filled in.
2. Remove repeated transaction IDs.
3. Remove amount outliers, with quartiles taken after step 2.
4. Add net revenue and the high-value flag, whose 90th percentile is
   taken after step 3; add customer segments and lifetime values; flag
   high discounts; set the remaining missing numbers to 0.

The table after step 2 and the final table are written once to the
shared checkpoint folder, so every report reads stored columns rather than
re-running the job.  Quartiles and the 90th percentile come from one stored
histogram of the amounts, which is taken in a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.cleaning import (
    Fences,
    amount_fences,
    cast_types,
    city_regions,
    encode_return_flag,
    fill_categories,
    fill_numeric,
    fill_zero_columns,
    impute_age,
    impute_region,
    impute_region_by_city,
    raw_fill_values,
    remove_duplicates,
    remove_outliers,
)
from tillpoint.operators.features import (
    add_customer_features,
    add_net_revenue,
    flag_high_discount,
    flag_high_value,
    high_value_threshold,
)
from tillpoint.operators.merge import UPSERT_FEED_SQL_CTES
from tillpoint.schema import CLEAN_COLUMNS, TYPED_COLUMNS
from tillpoint.sources.feed import PARSE_FEED_SQL_CTES
from tillpoint.sources.sinks import materialize


def type_sales(raw: DataFrame, age_strategy: str = "mean", region_strategy: str = "constant") -> DataFrame:
    """Cast and fill the raw snapshot into the 20-column working table, one row per raw row.

    ``age_strategy`` is ``mean`` or ``median`` of the raw ages;
    ``region_strategy`` is ``constant`` (one donor region for every gap)
    or ``by_city`` (the city's most frequent region, else the donor).
    """
    fills = raw_fill_values(raw, age_strategy)
    df = raw.withColumns(
        {"_raw_age_missing": F.col("CustomerAge").isNull(), "_raw_city": F.col("City")}
    )
    df = cast_types(df)
    df = impute_age(df, fills.age, missing=F.col("_raw_age_missing"))
    if region_strategy == "constant":
        df = impute_region(df, fills.region)
    elif region_strategy == "by_city":
        df = impute_region_by_city(df, city_regions(raw), fills.region)
    else:
        raise ValueError(f"unknown region strategy {region_strategy!r}")
    df = fill_categories(df)
    df = encode_return_flag(df)
    df = fill_numeric(df, ("LoyaltyPoints", "FeedbackScore"))
    return df.select(TYPED_COLUMNS)


@dataclass
class Trimmed:
    """Rows left after removing repeats and outliers, with what was used to remove them."""

    rows: DataFrame
    deduplicated: DataFrame
    fences: Fences
    amounts: DataFrame | None  # how many deduplicated rows (n) have each TransactionAmount, if the fences are exact


def trim_sales(typed: DataFrame, repeat_mode: str = "drop_all", exact: bool = True) -> Trimmed:
    """Remove repeated transaction IDs, then amount outliers outside 1.5 IQR fences.

    The deduplicated rows are stored once, since the histogram behind the
    quartiles and the filter both read them.
    """
    deduplicated = materialize(remove_duplicates(typed, mode=repeat_mode), "deduplicated")
    if exact:
        amounts = materialize(deduplicated.groupBy("TransactionAmount").agg(F.count("*").alias("n")), "amounts")
        fences = amount_fences(amounts, weight="n")
    else:
        amounts, fences = None, amount_fences(deduplicated, exact=False)
    return Trimmed(remove_outliers(deduplicated, fences), deduplicated, fences, amounts)


@dataclass
class CleaningRun:
    """The stored cleaned table and the statistics that shaped it."""

    table: DataFrame
    trimmed: Trimmed
    high_value_threshold: object


def add_features(trimmed: DataFrame, threshold, zero_fill: bool = True) -> DataFrame:
    """Net revenue, high-value flag, segment, lifetime value, discount flag and, unless
    ``zero_fill`` is off, zeros for missing loyalty, rating, shipping and delivery values
    (leaving them NULL keeps them out of means and correlations)."""
    # Customer features move every row to its customer, so columns derived from a row alone come after them.
    df = add_customer_features(trimmed)
    df = add_net_revenue(df)
    df = flag_high_value(df, threshold)
    df = flag_high_discount(df)
    if zero_fill:
        df = fill_zero_columns(df)
    return df.select(CLEAN_COLUMNS)


def clean_sales(
    raw: DataFrame,
    repeat_mode: str = "drop_all",
    exact_fences: bool = True,
    exact_high_value: bool = True,
    age_strategy: str = "mean",
    region_strategy: str = "constant",
    path: str | None = None,
    zero_fill: bool = True,
) -> CleaningRun:
    """Run the whole cleaning job and store the 25-column cleaned table once.

    ``path`` names where to write it; by default a fresh folder under the
    session's checkpoint folder.
    """
    typed = type_sales(raw, age_strategy, region_strategy)
    trimmed = trim_sales(typed, repeat_mode, exact_fences)
    if exact_high_value and trimmed.amounts is not None:
        threshold = high_value_threshold(remove_outliers(trimmed.amounts, trimmed.fences), weight="n")
    else:
        threshold = high_value_threshold(trimmed.rows, exact=exact_high_value)
    table = materialize(add_features(trimmed.rows, threshold, zero_fill), "clean_sales", path)
    return CleaningRun(table, trimmed, threshold)


def cleaning_audit(raw: DataFrame, run: CleaningRun) -> DataFrame:
    """One row accounting for the job: rows in, repeats and outliers removed, rows out, fences."""
    spark = raw.sparkSession
    raw_rows = raw.count()
    deduplicated_rows = run.trimmed.deduplicated.count()
    cleaned_rows = run.table.count()
    fences = run.trimmed.fences

    def as_float(value):
        return None if value is None else float(value)

    row = (
        raw_rows,
        raw_rows - deduplicated_rows,
        deduplicated_rows - cleaned_rows,
        cleaned_rows,
        as_float(fences.q1),
        as_float(fences.q3),
        as_float(fences.low),
        as_float(fences.high),
    )
    return spark.createDataFrame(
        [row],
        "raw_rows bigint, duplicate_rows_removed bigint, outlier_rows_removed bigint, cleaned_rows bigint, "
        "q1 double, q3 double, low_fence double, high_fence double",
    )


# Reference SQL (DuckDB), over views named after the raw tables.  The typed,
# trimmed and cleaned tables are CTE chains; the variants swap one piece.
# Percentiles are taken over DECIMAL(18,6) so interpolation stays exact.

_AGE_FILL_MEAN = "CAST(floor((SELECT age_sum / age_n FROM raw_stats) + 0.5) AS INTEGER)"
_AGE_FILL_MEDIAN = "CAST(floor((SELECT quantile_cont(CustomerAge, 0.5) FROM {source}) + 0.5) AS INTEGER)"
_REGION_DONOR = "COALESCE(Region, (SELECT donor FROM raw_stats))"
_REGION_BY_CITY = (
    "COALESCE(Region, (SELECT first(cr.Region ORDER BY cr.n DESC, cr.Region) FROM city_regions cr "
    "WHERE cr.City = src.City), (SELECT donor FROM raw_stats))"
)


def _type_ctes(source: str = "sales_data", age_fill: str = _AGE_FILL_MEAN, region: str = _REGION_DONOR) -> str:
    return rf"""
raw_stats AS (
  SELECT sum(CAST(CustomerAge AS DECIMAL(38,10))) AS age_sum,
         count(CustomerAge) AS age_n,
         min(Region) FILTER (WHERE City IS NOT NULL) AS donor
  FROM {source}
),
city_regions AS (
  SELECT City, Region, count(*) AS n FROM {source}
  WHERE City IS NOT NULL AND Region IS NOT NULL GROUP BY City, Region
),
type_sales AS (
  SELECT TransactionID, CustomerID,
    CAST(CASE
      WHEN regexp_full_match(TransactionDate, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(TransactionDate, '%Y-%m-%d')
      WHEN regexp_full_match(TransactionDate, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime(TransactionDate, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(TransactionDate, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime(TransactionDate, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(TransactionDate, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}}') THEN try_strptime(TransactionDate, '%-m/%-d/%Y %-H:%M')
    END AS DATE) AS TransactionDate,
    TRY_CAST(TransactionAmount AS DECIMAL(10,2)) AS TransactionAmount,
    COALESCE(PaymentMethod, 'Unknown') AS PaymentMethod,
    Quantity,
    TRY_CAST(DiscountPercent AS DECIMAL(5,2)) AS DiscountPercent,
    COALESCE(City, 'Unknown') AS City,
    COALESCE(StoreType, 'Unknown') AS StoreType,
    TRY_CAST(trunc(CustomerAge) AS INTEGER) AS CustomerAge,
    CASE WHEN CustomerAge IS NULL THEN {age_fill.format(source=source)}
         ELSE TRY_CAST(trunc(CustomerAge) AS INTEGER) END AS ImputedCustomerAge,
    COALESCE(CustomerGender, 'Unknown') AS CustomerGender,
    COALESCE(LoyaltyPoints, 0) AS LoyaltyPoints,
    COALESCE(ProductName, 'Unknown') AS ProductName,
    {region} AS Region,
    CASE WHEN Returned = 'Yes' THEN 1 ELSE 0 END AS ReturnFlag,
    COALESCE(FeedbackScore, 0) AS FeedbackScore,
    TRY_CAST(ShippingCost AS DECIMAL(10,2)) AS ShippingCost,
    DeliveryTimeDays,
    CAST(IsPromotional AS INTEGER) AS IsPromotional
  FROM {source} src
)"""


_DEDUP_DROP_ALL = """
deduplicated AS (
  SELECT * FROM type_sales WHERE TransactionID IS NULL OR TransactionID IN (
    SELECT TransactionID FROM type_sales WHERE TransactionID IS NOT NULL GROUP BY TransactionID HAVING count(*) = 1)
)"""

_DEDUP_KEEP_FIRST = """
deduplicated AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY TransactionDate NULLS LAST, CustomerID NULLS LAST,
      TransactionAmount NULLS LAST, PaymentMethod NULLS LAST, Quantity NULLS LAST, DiscountPercent NULLS LAST,
      City NULLS LAST, StoreType NULLS LAST, CustomerAge NULLS LAST, ImputedCustomerAge NULLS LAST,
      CustomerGender NULLS LAST, LoyaltyPoints NULLS LAST, ProductName NULLS LAST, Region NULLS LAST,
      ReturnFlag NULLS LAST, FeedbackScore NULLS LAST, ShippingCost NULLS LAST, DeliveryTimeDays NULLS LAST,
      IsPromotional NULLS LAST) AS rn
    FROM type_sales)
  WHERE TransactionID IS NULL OR rn = 1
)"""

_TRIM = """
quartiles AS (
  SELECT quantile_cont(CAST(TransactionAmount AS DECIMAL(18,6)), 0.25) AS q1,
         quantile_cont(CAST(TransactionAmount AS DECIMAL(18,6)), 0.75) AS q3
  FROM deduplicated
),
trim_sales AS (
  SELECT d.* FROM deduplicated d, quartiles q
  WHERE d.TransactionAmount IS NULL OR q.q1 IS NULL
     OR d.TransactionAmount BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
)"""

_FEATURES = """
p90 AS (SELECT quantile_cont(CAST(TransactionAmount AS DECIMAL(18,6)), 0.9) AS t FROM trim_sales),
customer_totals AS (
  SELECT CustomerID, count(TransactionID) AS n, CAST(sum(TransactionAmount) AS DECIMAL(20,2)) AS clv
  FROM trim_sales WHERE CustomerID IS NOT NULL GROUP BY CustomerID
),
clean_sales AS (
  SELECT s.TransactionID, s.CustomerID, s.TransactionDate, s.TransactionAmount, s.PaymentMethod, s.Quantity,
    s.DiscountPercent, s.City, s.StoreType, s.CustomerAge, s.ImputedCustomerAge, s.CustomerGender,
    s.LoyaltyPoints, s.ProductName, s.Region, s.ReturnFlag, s.FeedbackScore,
    COALESCE(s.ShippingCost, CAST(0 AS DECIMAL(10,2))) AS ShippingCost,
    COALESCE(s.DeliveryTimeDays, 0) AS DeliveryTimeDays,
    s.IsPromotional,
    TRY_CAST(round(s.TransactionAmount * (100 - s.DiscountPercent) * 0.01, 2) AS DECIMAL(10,2)) AS NetRevenue,
    CASE WHEN s.TransactionAmount >= (SELECT t FROM p90) THEN 1 ELSE 0 END AS HighValueOrder,
    CASE WHEN c.n >= 10 THEN 'Loyal' WHEN c.n BETWEEN 3 AND 9 THEN 'Regular' ELSE 'One-Time' END AS CustomerSegment,
    c.clv AS CustomerLifetimeValue,
    CASE WHEN s.DiscountPercent >= 20 THEN 1 ELSE 0 END AS HighDiscountFlag
  FROM trim_sales s LEFT JOIN customer_totals c ON s.CustomerID = c.CustomerID
)"""

TYPE_SALES_SQL_CTES = _type_ctes()
TRIM_SALES_SQL_CTES = TYPE_SALES_SQL_CTES + "," + _DEDUP_DROP_ALL + "," + _TRIM
CLEAN_SALES_SQL_CTES = TRIM_SALES_SQL_CTES + "," + _FEATURES

TYPE_SALES_SQL = "WITH" + TYPE_SALES_SQL_CTES + "\nSELECT * FROM type_sales"
TRIM_SALES_SQL = "WITH" + TRIM_SALES_SQL_CTES + "\nSELECT * FROM trim_sales"
CLEAN_SALES_SQL = "WITH" + CLEAN_SALES_SQL_CTES + "\nSELECT * FROM clean_sales"
IMPUTE_AGE_MEDIAN_SQL = "WITH" + _type_ctes(age_fill=_AGE_FILL_MEDIAN) + "\nSELECT * FROM type_sales"
IMPUTE_REGION_BY_CITY_SQL = "WITH" + _type_ctes(region=_REGION_BY_CITY) + "\nSELECT * FROM type_sales"
CLEAN_SALES_KEEP_FIRST_SQL = (
    "WITH" + TYPE_SALES_SQL_CTES + "," + _DEDUP_KEEP_FIRST + "," + _TRIM + "," + _FEATURES + "\nSELECT * FROM clean_sales"
)

CLEANING_AUDIT_SQL = "WITH" + CLEAN_SALES_SQL_CTES + """
SELECT (SELECT count(*) FROM sales_data) AS raw_rows,
  (SELECT count(*) FROM type_sales) - (SELECT count(*) FROM deduplicated) AS duplicate_rows_removed,
  (SELECT count(*) FROM deduplicated) - (SELECT count(*) FROM trim_sales) AS outlier_rows_removed,
  (SELECT count(*) FROM clean_sales) AS cleaned_rows,
  CAST(q1 AS DOUBLE) AS q1, CAST(q3 AS DOUBLE) AS q3,
  CAST(q1 - 1.5 * (q3 - q1) AS DOUBLE) AS low_fence, CAST(q3 + 1.5 * (q3 - q1) AS DOUBLE) AS high_fence
FROM quartiles"""

UPSERT_FEED_INTO_SNAPSHOT_SQL = "WITH" + PARSE_FEED_SQL_CTES + "," + UPSERT_FEED_SQL_CTES + "\nSELECT * FROM current_sales"
CLEAN_CURRENT_SALES_SQL = (
    "WITH" + PARSE_FEED_SQL_CTES + "," + UPSERT_FEED_SQL_CTES + "," + _type_ctes(source="current_sales")
    + "," + _DEDUP_DROP_ALL + "," + _TRIM + "," + _FEATURES + "\nSELECT * FROM clean_sales"
)


def with_clean_sales(select_sql: str) -> str:
    """Reference SQL for a report: the cleaning CTEs followed by ``select_sql`` over clean_sales."""
    return "WITH" + CLEAN_SALES_SQL_CTES + "\n" + select_sql
