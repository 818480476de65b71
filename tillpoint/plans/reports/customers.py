"""Customer reports: top spenders, churn, lifespan, fraud flags and value segments.

Unless a report says otherwise the anonymous (NULL) customer is one group
like any other.  Every per-customer figure comes from one aggregation per
customer, which Spark combines map-side, so a house account holding a
large share of the rows adds no skew.  Table-wide baselines are a single
aggregate row that is broadcast to the comparison.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.quantiles import exact_percentiles, narrow_decimal
from tillpoint.operators.topk import top_k_desc
from tillpoint.plans.reports.common import (
    asc_nulls_last,
    desc_nulls_last,
    money_mean,
    orders,
    plain_mean,
    revenue,
    rows,
    sql_money_mean,
    sql_plain_mean,
    sql_revenue,
)
from tillpoint.sources.sinks import materialize

DEFAULT_CHURN_AS_OF = dt.date(2025, 1, 1)


def top_customer_count(df: DataFrame, fraction_percent: int = 5) -> int:
    """floor(fraction_percent% of the distinct non-NULL customers), in exact integers."""
    distinct = df.agg(F.count_distinct("CustomerID")).first()[0]
    return distinct * fraction_percent // 100


def _spend_profile(df: DataFrame, preferred: str) -> DataFrame:
    measures = [
        revenue().alias("Total_Spent"),
        orders().alias("Purchase_Count"),
        money_mean().alias("Avg_Order_Value"),
    ]
    if preferred == "max":
        measures += [F.max("StoreType").alias("Preferred_StoreType"), F.max("PaymentMethod").alias("Preferred_PaymentMethod")]
    elif preferred == "mode":
        measures += [
            F.mode("StoreType", True).alias("Preferred_StoreType"),
            F.mode("PaymentMethod", True).alias("Preferred_PaymentMethod"),
        ]
    else:
        raise ValueError(f"unknown preference rule {preferred!r}")
    return df.groupBy("CustomerID").agg(*measures)


def top_customers(df: DataFrame, fraction_percent: int = 5, preferred: str = "max", direct_limit: int = 100_000) -> DataFrame:
    """The top ``fraction_percent``% of customers by spend.

    The cut k counts distinct known customers, but the anonymous group
    competes for a place.  ``preferred='max'`` reports the largest channel
    and payment names; ``'mode'`` the most frequent, ties to the smallest.
    """
    k = top_customer_count(df, fraction_percent)
    return top_k_desc(_spend_profile(df, preferred), "Total_Spent", "CustomerID", k, direct_limit)


def top_customers_modal_preferences(df: DataFrame) -> DataFrame:
    return top_customers(df, preferred="mode")


def churned_customers(df: DataFrame, as_of: dt.date = DEFAULT_CHURN_AS_OF, months: int = 6, last_discount: str = "max") -> DataFrame:
    """Customers whose last dated purchase is before ``as_of`` minus ``months`` months.

    ``last_discount='max'`` reports the largest discount the customer got;
    ``'latest'`` the discount of the latest purchase (ties to the larger
    transaction ID, then the larger discount).
    """
    if last_discount == "max":
        discount = F.max("DiscountPercent")
    elif last_discount == "latest":
        discount = F.max(F.struct("TransactionDate", "TransactionID", "DiscountPercent"))["DiscountPercent"]
    else:
        raise ValueError(f"unknown discount rule {last_discount!r}")
    cutoff = F.add_months(F.lit(as_of), -months)
    profile = df.groupBy("CustomerID").agg(
        F.max("TransactionDate").alias("Last_Purchase_Date"),
        revenue().alias("Total_Spent"),
        orders().alias("Total_Orders"),
        discount.alias("Last_Discount_Used"),
    )
    return profile.filter(F.col("Last_Purchase_Date") < cutoff)


def churned_customers_latest_discount(df: DataFrame, as_of: dt.date = DEFAULT_CHURN_AS_OF) -> DataFrame:
    return churned_customers(df, as_of, last_discount="latest")


def loyalty_impact(df: DataFrame) -> DataFrame:
    """Transactions at or above the mean loyalty points against those below.

    ``points >= sum / n`` is tested as ``points * n >= sum`` so the
    comparison is exact.
    """
    stats = df.agg(
        F.sum("LoyaltyPoints").cast("decimal(38,0)").alias("_s"),
        F.count("LoyaltyPoints").cast("decimal(38,0)").alias("_n"),
    )
    label = F.when(
        F.col("LoyaltyPoints").cast("decimal(38,0)") * F.col("_n") >= F.col("_s"), "High Loyalty"
    ).otherwise("Low Loyalty")
    return (
        df.crossJoin(F.broadcast(stats))
        .groupBy(label.alias("Loyalty_Category"))
        .agg(orders().alias("Total_Transactions"), money_mean().alias("Avg_Order_Value"))
    )


def customer_lifespan(df: DataFrame) -> DataFrame:
    """Per customer: transactions, revenue, mean order value and days between first and last purchase."""
    return df.groupBy("CustomerID").agg(
        orders().alias("Total_Orders"),
        revenue().alias("Total_Revenue"),
        money_mean().alias("Avg_Order_Value"),
        F.datediff(F.max("TransactionDate"), F.min("TransactionDate")).cast("bigint").alias("Customer_Lifespan_Days"),
    )


def suspicious_customers(df: DataFrame, returns: int = 5, discount: int = 50, discount_orders: int = 3) -> DataFrame:
    """Customers with more than ``returns`` returns or more than ``discount_orders``
    orders discounted above ``discount`` percent, biggest spenders first."""
    profile = df.groupBy("CustomerID").agg(
        orders().alias("Total_Transactions"),
        revenue().alias("Total_Spent"),
        F.count_if(F.col("ReturnFlag") == 1).alias("Total_Returns"),
        F.count_if(F.col("DiscountPercent") > discount).alias("High_Discount_Orders"),
    )
    flagged = profile.filter((F.col("Total_Returns") > returns) | (F.col("High_Discount_Orders") > discount_orders))
    return flagged.orderBy(desc_nulls_last("Total_Spent"), asc_nulls_last("CustomerID"))


def customer_value_segments(df: DataFrame, baseline: str = "row") -> DataFrame:
    """Label known customers by spend and frequency against table-wide means.

    Spend is compared with the mean row amount (``baseline='row'``) or the
    mean customer total (``'group'``); frequency with the mean rows per
    customer group, the anonymous group counted.  Comparisons are done as
    cross-multiplied exact integers.
    """
    groups = df.groupBy("CustomerID").agg(
        F.sum("TransactionAmount").alias("TotalSpend"),
        F.count("TransactionAmount").alias("_amounts"),
        rows().alias("PurchaseFrequency"),
    )
    stats = groups.agg(
        F.sum("TotalSpend").alias("_spend_sum"),
        F.sum("_amounts").alias("_amount_count"),
        F.count("TotalSpend").alias("_spend_groups"),
        F.count(F.lit(1)).alias("_groups"),
        F.sum("PurchaseFrequency").alias("_rows"),
    )
    if baseline == "row":
        spend_divisor = F.col("_amount_count")
    elif baseline == "group":
        spend_divisor = F.col("_spend_groups")
    else:
        raise ValueError(f"unknown baseline {baseline!r}")
    high_spend = F.col("TotalSpend") * spend_divisor.cast("decimal(20,0)") > F.col("_spend_sum")
    frequent = F.col("PurchaseFrequency").cast("decimal(38,0)") * F.col("_groups").cast("decimal(38,0)") > F.col(
        "_rows"
    ).cast("decimal(38,0)")
    label = (
        F.when(high_spend & frequent, "High Value")
        .when(high_spend, "High Spender")
        .when(frequent, "Frequent Buyer")
        .otherwise("Low Value")
    )
    return (
        groups.filter(F.col("CustomerID").isNotNull())
        .crossJoin(F.broadcast(stats))
        .select(
            "CustomerID",
            F.col("TotalSpend").cast("decimal(20,2)").alias("TotalSpend"),
            "PurchaseFrequency",
            label.alias("CustomerSegment"),
        )
        .orderBy(desc_nulls_last("TotalSpend"), asc_nulls_last("CustomerID"))
    )


def customer_value_segments_group_baseline(df: DataFrame) -> DataFrame:
    return customer_value_segments(df, baseline="group")


def customer_value_score(df: DataFrame) -> DataFrame:
    """Spend x frequency x (1 + mean loyalty points / 1000) per known customer."""
    profile = (
        df.filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(revenue().alias("TotalSpend"), rows().alias("PurchaseFrequency"), plain_mean("LoyaltyPoints").alias("AvgLoyaltyPoints"))
    )
    score = (
        F.col("TotalSpend").cast("double")
        * F.col("PurchaseFrequency").cast("double")
        * (F.lit(1.0) + F.col("AvgLoyaltyPoints") / 1000)
    )
    return profile.withColumn("DailyCustomerValue", score).orderBy(
        desc_nulls_last("DailyCustomerValue"), asc_nulls_last("CustomerID")
    )


def customer_profile(df: DataFrame) -> DataFrame:
    """One row per known customer: orders, revenue, dates, returns, deep discounts,
    segment and lifetime value, all from one aggregation."""
    return (
        df.filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            orders().alias("Total_Orders"),
            revenue().alias("Total_Revenue"),
            money_mean().alias("Avg_Order_Value"),
            F.min("TransactionDate").alias("First_Purchase_Date"),
            F.max("TransactionDate").alias("Last_Purchase_Date"),
            F.count_if(F.col("ReturnFlag") == 1).alias("Total_Returns"),
            F.count_if(F.col("DiscountPercent") > 50).alias("High_Discount_Orders"),
            F.max("CustomerSegment").alias("CustomerSegment"),
            F.max("CustomerLifetimeValue").alias("CustomerLifetimeValue"),
        )
        .withColumn(
            "Customer_Lifespan_Days",
            F.datediff(F.col("Last_Purchase_Date"), F.col("First_Purchase_Date")).cast("bigint"),
        )
        .select(
            "CustomerID",
            "Total_Orders",
            "Total_Revenue",
            "Avg_Order_Value",
            "First_Purchase_Date",
            "Last_Purchase_Date",
            "Customer_Lifespan_Days",
            "Total_Returns",
            "High_Discount_Orders",
            "CustomerSegment",
            "CustomerLifetimeValue",
        )
    )



RFM_CUTS = [0.2, 0.4, 0.6, 0.8]


def customer_rfm_scores(df: DataFrame, as_of: dt.date = DEFAULT_CHURN_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every known customer
    with a dated purchase before ``as_of``, and the segment they imply.

    Scores come from the exact quintile cut points (interpolated 20th, 40th,
    60th and 80th percentiles) of each measure over those customers: a
    higher frequency or spend scores higher, a longer time since the last
    purchase scores lower.  The per-customer profile is stored once and the
    cut points are found by exact selection, so no step gathers the
    customers in one place.
    """
    dated = df.filter(
        F.col("CustomerID").isNotNull() & F.col("TransactionDate").isNotNull() & (F.col("TransactionDate") < F.lit(as_of))
    )
    profile = materialize(
        dated.groupBy("CustomerID").agg(
            F.datediff(F.lit(as_of), F.max("TransactionDate")).alias("Recency_Days"),
            rows().alias("Frequency"),
            revenue().alias("Monetary"),
        ),
        "rfm_profile",
    )

    def score(column: str, higher_is_better: bool):
        frame, key = narrow_decimal(profile, column)
        cuts, n = exact_percentiles(frame, key, RFM_CUTS)
        if n == 0:
            return F.lit(None).cast("int")
        above = sum(F.when(F.col(column) > F.lit(cuts[p]), 1).otherwise(0) for p in RFM_CUTS)
        value = above + 1 if higher_is_better else F.lit(5) - above
        return F.when(F.col(column).isNotNull(), value.cast("int"))

    scored = profile.select(
        "CustomerID",
        "Recency_Days",
        "Frequency",
        "Monetary",
        score("Recency_Days", False).alias("R_Score"),
        score("Frequency", True).alias("F_Score"),
        score("Monetary", True).alias("M_Score"),
    )
    r, f, m = F.col("R_Score"), F.col("F_Score"), F.col("M_Score")
    label = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when(f >= 4, "Loyal Customers")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when(r <= 2, "Hibernating")
        .when(r >= 4, "Recent Customers")
        .otherwise("Needs Attention")
    )
    return scored.withColumn("RFM_Segment", label).orderBy("CustomerID")


# ---- Reference SQL (DuckDB) over the clean_sales CTE.

_SPEND_PROFILE_SQL = f"""CustomerID, {sql_revenue()} AS Total_Spent, count(TransactionID) AS Purchase_Count,
  {sql_money_mean('TransactionAmount')} AS Avg_Order_Value"""

_TOP_CUT_SQL = "(SELECT count(DISTINCT CustomerID) * 5 // 100 FROM clean_sales)"

TOP_CUSTOMERS_SQL = f"""
SELECT CustomerID, Total_Spent, Purchase_Count, Avg_Order_Value, Preferred_StoreType, Preferred_PaymentMethod FROM (
  SELECT *, row_number() OVER (ORDER BY Total_Spent DESC NULLS LAST, CustomerID ASC NULLS LAST) AS rn FROM (
    SELECT {_SPEND_PROFILE_SQL}, max(StoreType) AS Preferred_StoreType, max(PaymentMethod) AS Preferred_PaymentMethod
    FROM clean_sales GROUP BY CustomerID))
WHERE rn <= {_TOP_CUT_SQL} ORDER BY rn"""

TOP_CUSTOMERS_MODAL_PREFERENCES_SQL = f"""
SELECT p.CustomerID, Total_Spent, Purchase_Count, Avg_Order_Value, s.v AS Preferred_StoreType, m.v AS Preferred_PaymentMethod
FROM (
  SELECT *, row_number() OVER (ORDER BY Total_Spent DESC NULLS LAST, CustomerID ASC NULLS LAST) AS rn FROM (
    SELECT {_SPEND_PROFILE_SQL} FROM clean_sales GROUP BY CustomerID)) p
LEFT JOIN (SELECT CustomerID, first(StoreType ORDER BY n DESC, StoreType ASC) AS v FROM (
    SELECT CustomerID, StoreType, count(*) AS n FROM clean_sales GROUP BY ALL) GROUP BY CustomerID) s
  ON p.CustomerID IS NOT DISTINCT FROM s.CustomerID
LEFT JOIN (SELECT CustomerID, first(PaymentMethod ORDER BY n DESC, PaymentMethod ASC) AS v FROM (
    SELECT CustomerID, PaymentMethod, count(*) AS n FROM clean_sales GROUP BY ALL) GROUP BY CustomerID) m
  ON p.CustomerID IS NOT DISTINCT FROM m.CustomerID
WHERE rn <= {_TOP_CUT_SQL} ORDER BY rn"""

CHURNED_CUSTOMERS_SQL = f"""
SELECT CustomerID, max(TransactionDate) AS Last_Purchase_Date, {sql_revenue()} AS Total_Spent,
  count(TransactionID) AS Total_Orders, max(DiscountPercent) AS Last_Discount_Used
FROM clean_sales GROUP BY CustomerID
HAVING max(TransactionDate) < CAST(DATE '2025-01-01' - INTERVAL 6 MONTH AS DATE)"""

CHURNED_CUSTOMERS_LATEST_DISCOUNT_SQL = f"""
SELECT CustomerID, max(TransactionDate) AS Last_Purchase_Date, {sql_revenue()} AS Total_Spent,
  count(TransactionID) AS Total_Orders,
  first(DiscountPercent ORDER BY TransactionDate DESC NULLS LAST, TransactionID DESC NULLS LAST,
        DiscountPercent DESC NULLS LAST) AS Last_Discount_Used
FROM clean_sales GROUP BY CustomerID
HAVING max(TransactionDate) < CAST(DATE '2025-01-01' - INTERVAL 6 MONTH AS DATE)"""

LOYALTY_IMPACT_SQL = f"""
SELECT CASE WHEN CAST(LoyaltyPoints AS HUGEINT) * (SELECT count(LoyaltyPoints) FROM clean_sales)
                 >= (SELECT sum(LoyaltyPoints) FROM clean_sales) THEN 'High Loyalty' ELSE 'Low Loyalty' END
         AS Loyalty_Category,
  count(TransactionID) AS Total_Transactions, {sql_money_mean('TransactionAmount')} AS Avg_Order_Value
FROM clean_sales GROUP BY 1"""

CUSTOMER_LIFESPAN_SQL = f"""
SELECT CustomerID, count(TransactionID) AS Total_Orders, {sql_revenue()} AS Total_Revenue,
  {sql_money_mean('TransactionAmount')} AS Avg_Order_Value,
  CAST(max(TransactionDate) - min(TransactionDate) AS BIGINT) AS Customer_Lifespan_Days
FROM clean_sales GROUP BY CustomerID"""

SUSPICIOUS_CUSTOMERS_SQL = f"""
SELECT CustomerID, count(TransactionID) AS Total_Transactions, {sql_revenue()} AS Total_Spent,
  count(*) FILTER (WHERE ReturnFlag = 1) AS Total_Returns,
  count(*) FILTER (WHERE DiscountPercent > 50) AS High_Discount_Orders
FROM clean_sales GROUP BY CustomerID
HAVING count(*) FILTER (WHERE ReturnFlag = 1) > 5 OR count(*) FILTER (WHERE DiscountPercent > 50) > 3
ORDER BY Total_Spent DESC NULLS LAST"""

_VALUE_SEGMENTS_SQL = """
SELECT g.CustomerID, g.TotalSpend, g.PurchaseFrequency,
  CASE WHEN g.TotalSpend * {spend_n} > t.s AND g.PurchaseFrequency * t.groups > t.rows_all THEN 'High Value'
       WHEN g.TotalSpend * {spend_n} > t.s THEN 'High Spender'
       WHEN g.PurchaseFrequency * t.groups > t.rows_all THEN 'Frequent Buyer'
       ELSE 'Low Value' END AS CustomerSegment
FROM (SELECT CustomerID, CAST(sum(TransactionAmount) AS DECIMAL(20,2)) AS TotalSpend, count(*) AS PurchaseFrequency,
             count(TransactionAmount) AS amounts
      FROM clean_sales GROUP BY CustomerID) g,
     (SELECT sum(TotalSpend) AS s, sum(amounts) AS n_rows, count(TotalSpend) AS n_groups, count(*) AS groups,
             sum(PurchaseFrequency) AS rows_all
      FROM (SELECT CustomerID, sum(TransactionAmount) AS TotalSpend, count(*) AS PurchaseFrequency,
                   count(TransactionAmount) AS amounts FROM clean_sales GROUP BY CustomerID)) t
WHERE g.CustomerID IS NOT NULL
ORDER BY g.TotalSpend DESC NULLS LAST"""

CUSTOMER_VALUE_SEGMENTS_SQL = _VALUE_SEGMENTS_SQL.format(spend_n="t.n_rows")
CUSTOMER_VALUE_SEGMENTS_GROUP_BASELINE_SQL = _VALUE_SEGMENTS_SQL.format(spend_n="t.n_groups")

CUSTOMER_VALUE_SCORE_SQL = f"""
SELECT CustomerID, {sql_revenue()} AS TotalSpend, count(*) AS PurchaseFrequency,
  {sql_plain_mean('LoyaltyPoints')} AS AvgLoyaltyPoints,
  CAST(sum(TransactionAmount) AS DOUBLE) * count(*) * (1 + ({sql_plain_mean('LoyaltyPoints')}) / 1000) AS DailyCustomerValue
FROM clean_sales WHERE CustomerID IS NOT NULL GROUP BY CustomerID ORDER BY DailyCustomerValue DESC NULLS LAST"""

CUSTOMER_PROFILE_SQL = f"""
SELECT CustomerID, count(TransactionID) AS Total_Orders, {sql_revenue()} AS Total_Revenue,
  {sql_money_mean('TransactionAmount')} AS Avg_Order_Value,
  min(TransactionDate) AS First_Purchase_Date, max(TransactionDate) AS Last_Purchase_Date,
  CAST(max(TransactionDate) - min(TransactionDate) AS BIGINT) AS Customer_Lifespan_Days,
  count(*) FILTER (WHERE ReturnFlag = 1) AS Total_Returns,
  count(*) FILTER (WHERE DiscountPercent > 50) AS High_Discount_Orders,
  max(CustomerSegment) AS CustomerSegment, max(CustomerLifetimeValue) AS CustomerLifetimeValue
FROM clean_sales WHERE CustomerID IS NOT NULL GROUP BY CustomerID"""

_RFM_PROFILE_SQL = """(SELECT CustomerID, CAST(DATE '2025-01-01' - max(TransactionDate) AS INTEGER) AS Recency_Days,
    count(*) AS Frequency, CAST(sum(TransactionAmount) AS DECIMAL(20,2)) AS Monetary
  FROM clean_sales WHERE CustomerID IS NOT NULL AND TransactionDate IS NOT NULL AND TransactionDate < DATE '2025-01-01'
  GROUP BY CustomerID)"""


def _rfm_above(column: str, cuts: str) -> str:
    return " + ".join(f"CASE WHEN {column} > q.{cuts}[{i}] THEN 1 ELSE 0 END" for i in range(1, 5))


CUSTOMER_RFM_SCORES_SQL = f"""
SELECT CustomerID, Recency_Days, Frequency, Monetary, R_Score, F_Score, M_Score,
  CASE WHEN R_Score >= 4 AND F_Score >= 4 AND M_Score >= 4 THEN 'Champions'
       WHEN F_Score >= 4 THEN 'Loyal Customers'
       WHEN R_Score <= 2 AND F_Score >= 3 THEN 'At Risk'
       WHEN R_Score <= 2 THEN 'Hibernating'
       WHEN R_Score >= 4 THEN 'Recent Customers'
       ELSE 'Needs Attention' END AS RFM_Segment
FROM (
  SELECT p.*,
    CAST(5 - ({_rfm_above('p.Recency_Days', 'r')}) AS INTEGER) AS R_Score,
    CAST(1 + ({_rfm_above('p.Frequency', 'f')}) AS INTEGER) AS F_Score,
    CASE WHEN p.Monetary IS NOT NULL THEN CAST(1 + ({_rfm_above('p.Monetary', 'm')}) AS INTEGER) END AS M_Score
  FROM {_RFM_PROFILE_SQL} p,
    (SELECT quantile_cont(Recency_Days, [0.2, 0.4, 0.6, 0.8]) AS r,
            quantile_cont(Frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
            quantile_cont(CAST(Monetary AS DECIMAL(18,6)), [0.2, 0.4, 0.6, 0.8]) AS m
     FROM {_RFM_PROFILE_SQL}) q)
ORDER BY CustomerID"""
