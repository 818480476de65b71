"""What returned sales cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.numeric import percent_half_up

BREAKDOWNS = ("ProductName", "Region", "StoreType", "PaymentMethod")


def refund_impact(df: DataFrame, returns: int = 5, discount: int = 50, discount_orders: int = 3) -> DataFrame:
    """Net revenue and the part lost to returns: in total, per value of each breakdown
    column, and for suspicious customers (as in ``suspicious_customers``) against the rest.
    """
    returned = F.col("ReturnFlag") == 1
    measures = {
        "Orders": F.count(F.lit(1)),
        "Returned_Orders": F.count_if(returned),
        "Net_Revenue": F.sum("NetRevenue"),
        "Refunded_Revenue": F.sum(F.when(returned, F.col("NetRevenue"))),
    }
    first = [value.alias(name) for name, value in measures.items()]
    again = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    total = df.agg(*first).select(F.lit("Total").alias("Breakdown"), F.lit("All").alias("Value"), *measures)
    # One pass counts each combination of values; the breakdowns add those up.
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("Breakdown"), F.col(c).alias("Value")) for c in BREAKDOWNS)))
    by_value = df.groupBy(*BREAKDOWNS).agg(*first).withColumn("by", values).groupBy("by.Breakdown", "by.Value").agg(*again)
    deep = F.count_if(F.col("DiscountPercent") > discount)
    customers = df.groupBy("CustomerID").agg(*first, ((F.count_if(returned) > returns) | (deep > discount_orders)).alias("suspicious"))
    suspicious = customers.groupBy(F.lit("Suspicious").alias("Breakdown"), F.when(F.col("suspicious"), "Yes").otherwise("No").alias("Value")).agg(*again)

    def money(column):
        return F.coalesce(column, F.lit(0)).cast("decimal(20,2)")

    net, refunded = money(F.col("Net_Revenue")), money(F.col("Refunded_Revenue"))
    return total.unionByName(by_value).unionByName(suspicious).select(
        "Breakdown",
        "Value",
        F.coalesce("Orders", F.lit(0)).alias("Orders"),
        F.coalesce("Returned_Orders", F.lit(0)).alias("Returned_Orders"),
        net.alias("Net_Revenue"),
        refunded.alias("Refunded_Revenue"),
        (net - refunded).cast("decimal(20,2)").alias("Revenue_After_Refunds"),
        percent_half_up(refunded * 100, net * 100).alias("Refund_Percentage"),
    )
