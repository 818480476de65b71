"""The full history of every transaction, from the snapshot and the drop files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.merge import ARRIVAL_ORDER
from tillpoint.schema import RAW_COLUMNS
from tillpoint.sources.feed import PARSE_FEED_SQL_CTES


def transaction_history(snapshot: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """One row per version of a transaction, with the time span in which it was current.

    Version 0 is the snapshot, repeats included, without a start.  Every typed
    drop-file line that changes a transaction opens its next version; a line
    equal to the one before it is a re-send and opens none.  Rows without a
    TransactionID can't be corrected, so they never end.
    """
    order = Window.partitionBy("TransactionID").orderBy(*ARRIVAL_ORDER)
    values = F.struct(*RAW_COLUMNS)
    versions = (
        feed_rows.withColumn("_opens", ~F.lag(values).over(order).eqNullSafe(values))
        .where("_opens")
        .select(
            *RAW_COLUMNS,
            F.row_number().over(order).cast("bigint").alias("version"),
            F.col("arrived_at").alias("valid_from"),
            F.lead("arrived_at").over(order).alias("valid_to"),
        )
    )
    # The first correction is the earliest line, which needs no ranking.
    ends = feed_rows.groupBy("TransactionID").agg(F.min("arrived_at").alias("valid_to"))
    never = F.lit(None).cast(feed_rows.schema["arrived_at"].dataType)
    start = [F.lit(0).cast("bigint").alias("version"), never.alias("valid_from")]
    # Rows without an ID stay out of the join, where they would all meet in one task.
    known = snapshot.where(F.col("TransactionID").isNotNull()).join(ends, "TransactionID", "left")
    unknown = snapshot.where(F.col("TransactionID").isNull()).withColumn("valid_to", never)
    first = known.select(*RAW_COLUMNS, *start, "valid_to").unionByName(unknown.select(*RAW_COLUMNS, *start, "valid_to"))
    return first.unionByName(versions)


def sales_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The raw table as it stood at ``moment``, with the lines that had arrived by then."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))).select(*RAW_COLUMNS)


# ---- Reference SQL (DuckDB) over the raw tables.

_RAW_LIST = ", ".join(RAW_COLUMNS)

TRANSACTION_HISTORY_SQL = f"""WITH{PARSE_FEED_SQL_CTES},
marked AS (
  SELECT *, row({_RAW_LIST}) IS DISTINCT FROM lag(row({_RAW_LIST})) OVER w AS opens
  FROM feed_rows WINDOW w AS (PARTITION BY TransactionID ORDER BY arrived_at, file_name, line_no)
),
versions AS (
  SELECT {_RAW_LIST}, row_number() OVER w AS version, arrived_at AS valid_from, lead(arrived_at) OVER w AS valid_to
  FROM marked WHERE opens WINDOW w AS (PARTITION BY TransactionID ORDER BY arrived_at, file_name, line_no)
)
SELECT s.*, 0 AS version, NULL AS valid_from, v.valid_from AS valid_to
FROM (SELECT {_RAW_LIST} FROM sales_data) s LEFT JOIN versions v ON v.TransactionID = s.TransactionID AND v.version = 1
UNION ALL SELECT * FROM versions"""
