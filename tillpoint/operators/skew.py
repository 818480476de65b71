"""Attaching per-key statistics to rows when a few keys hold much of the table.

A plain join of per-key statistics back onto the rows sends every row of
a key to one task; a house account holding a third of the sales would
make that task a third of the job.  Keys that hold at least a fixed share
of the rows are few by construction (at most ``1 / hot_share`` of them),
so their statistics are broadcast to wherever their rows already are,
while the remaining keys take the ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_key_stats(
    rows: DataFrame,
    stats: DataFrame,
    key: str,
    rows_per_key: str,
    hot_share: float = 0.001,
    salts: int = 1024,
) -> DataFrame:
    """Left-join ``stats`` (one row per non-NULL ``key``) onto ``rows``.

    ``rows_per_key`` names the column of ``stats`` holding the key's row
    count.  Keys with at least ``hot_share`` of all rows (at most
    ``1 / hot_share`` of them, which bounds the broadcast) are joined by
    broadcast.  The other keys take a shuffle join on (key, salt): their
    rows carry salt 0 and match, while rows of hot keys and NULL keys get
    a salt from 1 to ``salts`` that matches nothing, so they spread over
    many tasks instead of piling into the task of their key.  The rows are
    read once.
    """
    values = [c for c in stats.columns if c != key]
    total = stats.agg(F.sum(rows_per_key).alias("_total"))
    hot = (
        stats.crossJoin(F.broadcast(total))
        .filter(F.col(rows_per_key) >= F.greatest(F.lit(1.0), F.col("_total") * F.lit(hot_share)))
        .select(key, *[F.col(c).alias(f"_hot_{c}") for c in values], F.lit(True).alias("_hot"))
    )
    marked = rows.join(F.broadcast(hot), key, "left")
    spread = F.col("_hot").isNotNull() | F.col(key).isNull()
    salted = marked.withColumn(
        "_salt", F.when(spread, F.lit(1) + F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salts))).otherwise(F.lit(0))
    )
    cold = stats.select(key, *[F.col(c).alias(f"_cold_{c}") for c in values], F.lit(0).alias("_salt"))
    joined = salted.join(cold, [key, "_salt"], "left")
    return joined.select(
        *rows.columns, *[F.coalesce(F.col(f"_hot_{c}"), F.col(f"_cold_{c}")).alias(c) for c in values]
    )
