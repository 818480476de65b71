"""Continuous ingestion of the daily drop files with Structured Streaming.

Drop files land in a folder and are read as they arrive, oldest first.
Three streaming queries share that source, each with its own checkpoint:

``quarantine``  invalid lines with the reason, appended by the file sink.
``ingested``    valid lines, except exact re-sends of an earlier line.  A
                streaming aggregation keyed by the line's 19 values keeps,
                in the state store, each value tuple's earliest line and
                the batch times it was seen in, so a batch only touches its
                own keys; lines whose values are new in the batch are
                written to its ``batch_id=N`` folder.
``latest``      each batch's newest line per TransactionID, a change log.  The
                versions that these lines replace are looked up in the log of
                the earlier batches; new and replaced versions give per-day
                and per-customer deltas.  A line older by (arrived_at,
                file_name, line_no) than an earlier batch's replaces nothing.

The ingest and latest queries write each batch's output into ``batch_id=N``
folders, replaced whole when a batch is replayed.  A replayed batch starts
from the state, or the change log, of the batches before it, so a stream
stopped at any point and restarted from its checkpoints ends with exactly
the tables of an uninterrupted run.  The ``read_*`` functions give the current state as
sums and maxima over those tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillpoint.functions.dates import parse_transaction_date
from tillpoint.operators.merge import ARRIVAL_ORDER, latest_versions
from tillpoint.schema import FEED_KEY_COLUMNS, MONEY, RAW_COLUMNS, RAW_SCHEMA, TOTAL
from tillpoint.session import STATE_STORE
from tillpoint.sources.feed import parse_feed
from tillpoint.sources.tables import read_or_empty

FEED_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        *RAW_SCHEMA.fields,
    ]
)

# What the per-day and per-customer deltas need of a version.
_DELTA_COLUMNS = ["TransactionDate", "TransactionAmount", "CustomerID", "Returned", "DiscountPercent"]


# Settings of the streaming queries, whatever the session says.
_STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    # A batch saves its changes to the state, not the state's files, and doesn't look up each key again to count keys.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Typing 19 fields makes methods above 8000 bytes, which the JVM never compiles; Spark then splits them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@dataclass(frozen=True)
class FeedTables:
    """Where the stream keeps its tables and checkpoints."""

    base: str

    def path(self, table: str) -> str:
        return f"{self.base.rstrip('/')}/{table}"

    def batch_path(self, table: str, batch_id: int) -> str:
        return f"{self.path(table)}/batch_id={batch_id}"

    def checkpoint(self, query: str) -> str:
        return f"{self.base.rstrip('/')}/_checkpoints/{query}"


class IngestWriter:
    """``foreachBatch`` writer of the lines whose values first appeared in this micro-batch."""

    def __init__(self, tables: FeedTables):
        self.tables = tables

    def __call__(self, groups: DataFrame, batch_id: int) -> None:
        new = groups.filter(F.col("_since") == F.col("_last")).select(
            *[F.col(f"_first.{c}").alias(c) for c in ("file_name", "line_no", "arrived_at")], *RAW_COLUMNS
        )
        new.write.mode("overwrite").parquet(self.tables.batch_path("ingested", batch_id))


class VersionWriter:
    """``foreachBatch`` writer of the versions that a micro-batch brings and of the deltas they make."""

    def __init__(self, tables: FeedTables):
        self.tables = tables

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        path = self.tables.batch_path("latest", batch_id)
        latest_versions(lines).write.mode("overwrite").parquet(path)
        # Read back, since the deltas need few of the columns.
        newest = lines.sparkSession.read.schema(VERSION_SCHEMA).parquet(path).select("TransactionID", *ARRIVAL_ORDER, *_DELTA_COLUMNS)
        later = (
            newest.join(self._known(newest, batch_id), "TransactionID", "left")
            .filter(F.col("_old").isNull() | (F.struct(*ARRIVAL_ORDER) > F.struct(*[F.col(f"_old.{c}") for c in ARRIVAL_ORDER])))
            .persist()
        )
        try:
            new = later.select(F.lit(1).alias("sign"), *_DELTA_COLUMNS)
            old = later.filter(F.col("_old").isNotNull()).select(F.lit(-1).alias("sign"), *[F.col(f"_old.{c}") for c in _DELTA_COLUMNS])
            self._write_deltas(new.unionByName(old), batch_id)
        finally:
            later.unpersist()

    def _known(self, newest: DataFrame, batch_id: int) -> DataFrame:
        """The version (``_old``) that earlier batches left of each transaction in ``newest``."""
        log = newest.sparkSession.read.schema(f"{_LINES}, batch_id long").parquet(self.tables.path("latest"))
        known = log.filter(F.col("batch_id") < batch_id).join(newest.select("TransactionID"), "TransactionID", "left_semi")
        return known.groupBy("TransactionID").agg(F.max(F.struct(*ARRIVAL_ORDER, *_DELTA_COLUMNS)).alias("_old"))

    def _write_deltas(self, versions: DataFrame, batch_id: int) -> None:
        days = versions.select(
            "sign",
            parse_transaction_date(F.col("TransactionDate")).alias("TransactionDate"),
            F.col("TransactionAmount").try_cast(MONEY).alias("amount"),
        )
        days.groupBy("TransactionDate").agg(
            F.sum(F.col("amount") * F.col("sign")).cast(TOTAL).alias("amount_delta"),
            F.sum(F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0)).alias("amounts_delta"),
            F.sum("sign").alias("rows_delta"),
        ).write.mode("overwrite").parquet(self.tables.batch_path("daily_delta", batch_id))
        flags = versions.filter(F.col("CustomerID").isNotNull()).select(
            "CustomerID",
            (F.when(F.col("Returned") == "Yes", 1).otherwise(0) * F.col("sign")).alias("returns"),
            (F.when(F.col("DiscountPercent") > 50, 1).otherwise(0) * F.col("sign")).alias("deep_discounts"),
        )
        flags.groupBy("CustomerID").agg(
            F.sum("returns").alias("returns_delta"), F.sum("deep_discounts").alias("deep_discounts_delta")
        ).write.mode("overwrite").parquet(self.tables.batch_path("customer_delta", batch_id))


def _source(spark: SparkSession, landing_path: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(FEED_TEXT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_feed_stream(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the three queries over the drop files (Parquet, text columns) in ``landing_path``.

    ``available_now`` processes what has landed and stops; otherwise the
    queries keep watching the folder.  Checkpoints live in ``output_path``.
    ``state_partitions`` sets how many partitions hold the streaming state;
    a query fixes this at its first start, so it only applies to new
    checkpoints (by default the session's shuffle partitions).
    """
    settings = dict(_STREAM_CONF)
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _settings(spark, settings):
        return _start(spark, landing_path, output_path, files_per_batch, available_now)


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for the streaming queries started meanwhile, which keep them."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _start(spark: SparkSession, landing_path: str, output_path: str, files_per_batch: int, available_now: bool) -> list[StreamingQuery]:
    tables = FeedTables(output_path)
    parsed = parse_feed(_source(spark, landing_path, files_per_batch))

    quarantine = (
        parsed.quarantine.writeStream.format("parquet")
        .option("path", tables.path("quarantine"))
        .option("checkpointLocation", tables.checkpoint("quarantine"))
        .outputMode("append")
    )

    # Re-sends: a streaming aggregation keyed by the 19 values keeps each value
    # tuple's earliest line and the micro-batch times it was seen in (the batch
    # time is fixed per batch, also on replay).  A tuple is new when every sighting
    # is from the current batch.
    first_lines = (
        parsed.rows.withColumn("_seen_at", F.current_timestamp())
        .groupBy(*RAW_COLUMNS)
        .agg(
            F.min(F.struct(*[F.col(c) for c in ("arrived_at", "file_name", "line_no")])).alias("_first"),
            F.min("_seen_at").alias("_since"),
            F.max("_seen_at").alias("_last"),
        )
    )
    ingest = (
        first_lines.writeStream.foreachBatch(IngestWriter(tables))
        .option("checkpointLocation", tables.checkpoint("ingested"))
        .outputMode("update")
    )

    latest = parsed.rows.writeStream.foreachBatch(VersionWriter(tables)).option("checkpointLocation", tables.checkpoint("latest"))
    return [_trigger(w, available_now).start() for w in (quarantine, ingest, latest)]


def run_feed_stream(
    spark: SparkSession, landing_path: str, output_path: str, files_per_batch: int = 1, state_partitions: int | None = None
) -> FeedTables:
    """Process every drop file that has landed, then return the table locations."""
    queries = start_feed_stream(spark, landing_path, output_path, files_per_batch, True, state_partitions)
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return FeedTables(output_path)


# The tables as the stream writes them.  Before the first valid or invalid line some don't exist.
_LINES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in VERSION_SCHEMA)
_DAILY = "TransactionDate date, amount_delta decimal(20,2), amounts_delta long, rows_delta long"
_CUSTOMERS = "CustomerID long, returns_delta long, deep_discounts_delta long"


def read_ingested(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Kept lines: valid, not an exact re-send of an earlier line."""
    return read_or_empty(spark, tables.path("ingested"), _LINES).select(*FEED_KEY_COLUMNS, *RAW_COLUMNS)


def read_quarantine(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return read_or_empty(spark, tables.path("quarantine"), "file_name string, line_no long, arrived_at timestamp_ntz, reason string")


def read_latest(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The newest version of every transaction seen so far."""
    return latest_versions(read_or_empty(spark, tables.path("latest"), _LINES).drop("batch_id"))


def read_daily_sales(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Revenue and transactions per day over the newest versions."""
    totals = read_or_empty(spark, tables.path("daily_delta"), _DAILY).groupBy("TransactionDate").agg(
        F.sum("amount_delta").alias("_amount"),
        F.sum("amounts_delta").alias("_amounts"),
        F.sum("rows_delta").alias("Transactions"),
    )
    return totals.filter(F.col("Transactions") > 0).select(
        "TransactionDate",
        F.when(F.col("_amounts") > 0, F.col("_amount")).cast(TOTAL).alias("Daily_Sales"),
        F.col("Transactions").cast("bigint"),
    )


def read_suspicious_customers(spark: SparkSession, tables: FeedTables, returns: int = 5, discount_orders: int = 3) -> DataFrame:
    """Known customers whose newest versions hold more than ``returns`` returns or more
    than ``discount_orders`` orders discounted above 50 percent."""
    totals = read_or_empty(spark, tables.path("customer_delta"), _CUSTOMERS).groupBy("CustomerID").agg(
        F.sum("returns_delta").cast("bigint").alias("Total_Returns"),
        F.sum("deep_discounts_delta").cast("bigint").alias("High_Discount_Orders"),
    )
    return totals.filter((F.col("Total_Returns") > returns) | (F.col("High_Discount_Orders") > discount_orders))
