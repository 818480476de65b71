"""Typing the daily drop files, whose 19 value fields arrive as text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.schema import FEED_KEY_COLUMNS, RAW_COLUMNS
from tillpoint.sources.text_fields import split_on_problems, type_text_fields


@dataclass
class FeedParse:
    rows: DataFrame
    quarantine: DataFrame


def parse_feed(feed: DataFrame) -> FeedParse:
    """Valid feed lines typed into the raw schema, and the rest with the names of the failing columns.

    A line is valid when its TransactionID parses to a value and every
    other non-empty number or boolean parses.  Re-sent and repeated lines
    are all kept; the feed's own key columns come along.
    """
    good, bad = split_on_problems(type_text_fields(feed, require_id=True))
    good = good.select(*FEED_KEY_COLUMNS, *RAW_COLUMNS)
    bad = bad.select(*FEED_KEY_COLUMNS, F.array_join("_problems", ", ").alias("reason"))
    return FeedParse(good, bad)


# ---- Reference SQL (DuckDB) over a view named sales_feed.

def _feed_sql_ctes() -> str:
    from tillpoint.schema import RAW_SCHEMA

    trimmed, parsed, checks, outputs = [], [], [], []
    for field in RAW_SCHEMA.fields:
        name, kind = field.name, field.dataType.simpleString()
        if kind == "string":
            trimmed.append(f"NULLIF({name}, '') AS {name}")
            outputs.append(name)
            continue
        trimmed.append(f"NULLIF(trim({name}, ' '), '') AS t_{name}")
        if kind in ("bigint", "int"):
            sql_type = "BIGINT" if kind == "bigint" else "INTEGER"
            value = f"CASE WHEN regexp_full_match(t_{name}, '-?[0-9]+') THEN TRY_CAST(t_{name} AS {sql_type}) END"
        elif kind.startswith("decimal") or kind == "double":
            sql_type = "DOUBLE" if kind == "double" else kind.upper()
            value = f"CASE WHEN regexp_full_match(t_{name}, '-?[0-9]+(\\.[0-9]{{0,6}})?') THEN TRY_CAST(t_{name} AS {sql_type}) END"
        else:
            value = f"CASE WHEN t_{name} IN ('True', '1') THEN true WHEN t_{name} IN ('False', '0') THEN false END"
        parsed.append(f"{value} AS v_{name}")
        checks.append(f"v_{name} IS NOT NULL" if name == "TransactionID" else f"(t_{name} IS NULL OR v_{name} IS NOT NULL)")
        outputs.append(f"v_{name} AS {name}")
    return (
        "\nfeed_text AS (SELECT file_name, line_no, arrived_at, " + ", ".join(trimmed) + " FROM sales_feed),"
        "\nfeed_parsed AS (SELECT *, " + ", ".join(parsed) + " FROM feed_text),"
        "\nfeed_rows AS (SELECT file_name, line_no, arrived_at, " + ", ".join(outputs)
        + " FROM feed_parsed WHERE " + " AND ".join(checks) + ")"
    )


PARSE_FEED_SQL_CTES = _feed_sql_ctes()
PARSE_FEED_SQL = "WITH" + PARSE_FEED_SQL_CTES + "\nSELECT * FROM feed_rows"
