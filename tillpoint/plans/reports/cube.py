"""The dashboard's table: sales at every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.schema import TOTAL

CUBE_KEYS = ["Month", "Region", "StoreType", "ProductName"]


# Every combination of the keys starts one of these orders, so that six sorts serve all sixteen.
_ORDERS = [[CUBE_KEYS[i] for i in order] for order in ((0, 1, 2, 3), (1, 2, 3, 0), (2, 3, 0, 1), (3, 0, 1, 2), (0, 2, 1, 3), (1, 3, 0, 2))]


def _mark_customers(finest: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """For each level a column that is 1 on one row of every known customer in every
    group of that level, else 0; and the columns' names by level."""
    marks: dict[str, str] = {}
    for order in _ORDERS:
        for n in range(len(order) + 1):
            level = ",".join(key for key in CUBE_KEYS if key in order[:n])
            if level not in marks:
                marks[level] = f"_customers_{len(marks)}"
                rows = Window.partitionBy("CustomerID", *order[:n]).orderBy(*(order[n:] or order))
                first = F.col("CustomerID").isNotNull() & (F.row_number().over(rows) == 1)
                finest = finest.withColumn(marks[level], first.cast("int"))
    return finest, marks


def sales_cube(df: DataFrame) -> DataFrame:
    """Sales grouped by every combination of month, region, channel and product.

    ``Level`` names the grouped keys; the others are NULL.  A customer who buys
    in two groups counts once in what holds both, so ``Customers`` is
    counted anew at each level while the other measures add up.  The grand total
    has an empty ``Level`` and is there even without sales.

    Customers are marked once for each level and group while their rows are together.
    The marks add up like the other measures, so only sums per finest group are
    repeated for the levels, not the customers' rows.
    """
    finest = (
        df.withColumn("Month", F.trunc("TransactionDate", "month"))
        .groupBy(*CUBE_KEYS, "CustomerID")
        .agg(
            F.sum("TransactionAmount").alias("revenue"),
            F.sum("NetRevenue").alias("net_revenue"),
            F.sum("Quantity").alias("units"),
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.col("ReturnFlag") == 1).alias("returns"),
        )
    )
    sums = ["revenue", "net_revenue", "units", "transactions", "returns"]
    marked, marks = _mark_customers(finest.repartition("CustomerID"))
    groups = marked.groupBy(*CUBE_KEYS).agg(*[F.sum(c).alias(c) for c in [*sums, *marks.values()]])
    measures = [
        F.sum("revenue").cast(TOTAL).alias("Revenue"),
        F.sum("net_revenue").cast(TOTAL).alias("Net_Revenue"),
        F.sum("units").alias("Units"),
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("Transactions"),
        F.coalesce(F.sum("returns"), F.lit(0)).alias("Returns"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("Customers"),
    ]

    def at_level(level: str):
        keys = [F.when(F.lit(key in level.split(",")), F.col(key)).alias(key) for key in CUBE_KEYS]
        return F.struct(F.lit(level).alias("Level"), *keys, F.col(marks[level]).alias("customers"))

    levels = groups.select(*sums, F.inline(F.array(*[at_level(level) for level in marks if level])))
    missing = [F.lit(None).cast(finest.schema[key].dataType).alias(key) for key in CUBE_KEYS]
    total = groups.withColumnRenamed(marks[""], "customers").agg(*measures).select(F.lit("").alias("Level"), *missing, "*")
    return total.unionByName(levels.groupBy("Level", *CUBE_KEYS).agg(*measures))


# ---- Reference SQL (DuckDB) over the clean_sales CTE.

_LEVEL = ", ".join(f"CASE WHEN grouping({key}) = 0 THEN '{key}' END" for key in CUBE_KEYS)

SALES_CUBE_SQL = f"""
SELECT concat_ws(',', {_LEVEL}) AS Level, {", ".join(CUBE_KEYS)},
  CAST(sum(TransactionAmount) AS DECIMAL(20,2)) AS Revenue, CAST(sum(NetRevenue) AS DECIMAL(20,2)) AS Net_Revenue,
  CAST(sum(Quantity) AS BIGINT) AS Units, count(*) AS Transactions, count(*) FILTER (ReturnFlag = 1) AS Returns,
  count(DISTINCT CustomerID) AS Customers
FROM (SELECT *, CAST(date_trunc('month', TransactionDate) AS DATE) AS Month FROM clean_sales)
GROUP BY CUBE ({", ".join(CUBE_KEYS)})"""
