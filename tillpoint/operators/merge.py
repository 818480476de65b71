"""Merging corrected and new transactions from the drop files into the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.key_sets import drop_keys
from tillpoint.schema import FEED_KEY_COLUMNS, RAW_COLUMNS

ARRIVAL_ORDER = ["arrived_at", "file_name", "line_no"]


def latest_versions(feed_rows: DataFrame, key: str = "TransactionID") -> DataFrame:
    """One row per ``key``: the line latest by (arrived_at, file_name, line_no).

    Taking the maximum of an (arrival, row) struct is a map-side combinable
    aggregate, so a transaction re-sent a million times is reduced before
    the shuffle.  Columns: the feed key columns and the 19 raw columns.
    """
    columns = [c for c in FEED_KEY_COLUMNS + RAW_COLUMNS if c != key]
    latest = F.max(F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.struct(*[F.col(c) for c in columns]).alias("row")))
    return (
        feed_rows.groupBy(key)
        .agg(latest.alias("_latest"))
        .select(key, "_latest.row.*")
        .select(*FEED_KEY_COLUMNS, *RAW_COLUMNS)
    )


def upsert_feed(snapshot: DataFrame, feed_rows: DataFrame, key: str = "TransactionID") -> DataFrame:
    """The current raw table: snapshot rows whose key the feed does not carry (NULL keys
    included, repeats kept), plus the latest feed version of every key the feed carries.

    Re-running with the same feed gives the same table.
    """
    current = latest_versions(feed_rows, key).select(*RAW_COLUMNS)
    untouched = drop_keys(snapshot.select(*RAW_COLUMNS), current.select(key), key)
    return untouched.unionByName(current)


# ---- Reference SQL (DuckDB): the merged raw table as a CTE named current_sales.

_RAW_LIST = ", ".join(RAW_COLUMNS)

UPSERT_FEED_SQL_CTES = f"""
latest_feed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TransactionID ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
    FROM feed_rows) WHERE rn = 1
),
current_sales AS (
  SELECT {_RAW_LIST} FROM sales_data
  WHERE TransactionID IS NULL OR TransactionID NOT IN (SELECT TransactionID FROM latest_feed)
  UNION ALL
  SELECT {_RAW_LIST} FROM latest_feed
)"""
