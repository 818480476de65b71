"""Profiling a raw delivery before it is cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.schema import RAW_COLUMNS


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: all rows, NULLs and distinct non-NULL values.

    Text compares exactly and numbers by value.  Row and NULL counts are
    one global aggregate.  For the distinct counts every row is unpivoted
    into narrow (column, value-as-text) pairs, which are deduplicated with
    a map-side combined aggregate and counted per column; this keeps the
    shuffled rows two fields wide instead of repeating all 19 columns once
    per distinct count.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(RAW_COLUMNS)],
    )
    per_column = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_i"),
                        F.lit(c).alias("column_name"),
                        F.col("_rows").alias("row_count"),
                        F.col(f"_n{i}").cast("bigint").alias("null_count"),
                    )
                    for i, c in enumerate(RAW_COLUMNS)
                ]
            )
        )
    )
    types = dict(raw.dtypes)

    def as_text(column: str):
        value = F.col(column)
        if types[column] in ("double", "float"):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)
        return value.cast("string")

    pairs = raw.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), as_text(c).alias("_v")) for i, c in enumerate(RAW_COLUMNS)])).alias("_p")
    ).select("_p._i", "_p._v")
    distinct = pairs.filter(F.col("_v").isNotNull()).distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_count"))
    return (
        per_column.join(distinct, "_i", "left")
        .orderBy("_i")
        .select("column_name", "row_count", "null_count", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))
    )


def duplicate_transaction_ids(raw: DataFrame, key: str = "TransactionID") -> DataFrame:
    """Transaction IDs on two or more raw rows: copies, distinct rows (NULL equal to NULL),
    distinct products and distinct customers among them.

    The repeated IDs are found first with a narrow count per ID; only
    their rows are then grouped on all 19 columns.
    """
    repeated = (
        raw.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select(key)
    )
    keyed = raw.join(repeated, key, "left_semi")
    per_row = keyed.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("ProductName").alias("products"),
        F.count_distinct("CustomerID").alias("customers"),
    )


# ---- Reference SQL (DuckDB) over a view named sales_data.

RAW_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM sales_data"
    for c in RAW_COLUMNS
)

DUPLICATE_TRANSACTION_IDS_SQL = """
WITH repeated AS (
  SELECT TransactionID, count(*) AS copies, count(DISTINCT ProductName) AS products,
         count(DISTINCT CustomerID) AS customers
  FROM sales_data WHERE TransactionID IS NOT NULL GROUP BY TransactionID HAVING count(*) >= 2
),
distinct_rows AS (
  SELECT TransactionID, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM sales_data WHERE TransactionID IS NOT NULL) GROUP BY TransactionID
)
SELECT r.TransactionID, r.copies, d.distinct_rows, r.products, r.customers
FROM repeated r JOIN distinct_rows d ON r.TransactionID = d.TransactionID"""
