"""Keeping the cleaned table current as drop files arrive.

A delivery is what arrived on one calendar day.  The snapshot is typed once.  After that
every run types only the lines of new deliveries and enters in a ledger what they change
about the amounts, from which fences and percentiles follow exactly.  The
cleaned table is then written from typed rows, as a new version beside the old one.
Its last step, features that depend on the whole table, still passes over all
rows: a new total changes every row of a customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators import ledger
from tillpoint.operators.cleaning import (
    Fences,
    cast_types,
    encode_return_flag,
    fill_categories,
    fill_numeric,
    impute_age,
    impute_region,
    raw_fill_values,
    remove_outliers,
    repeated_keys,
)
from tillpoint.operators.key_sets import drop_keys, split_by_keys
from tillpoint.operators.merge import ARRIVAL_ORDER
from tillpoint.plans.pipeline import add_features
from tillpoint.schema import RAW_COLUMNS, TYPED_COLUMNS
from tillpoint.sources.feed import parse_feed
from tillpoint.sources.sinks import materialize
from tillpoint.sources.versions import Versions

KEY, DAY = "TransactionID", "Delivery_Date"
FIRST_DAY = dt.date(1970, 1, 1)  # deliveries are numbered by days since then
STORED = [*RAW_COLUMNS, "RawAge"]
REPORT = f"{DAY} date, Cleaned_Rows bigint, Revenue decimal(20,2), Low_Fence double, High_Fence double, High_Value_From double"


def apply_deliveries(store: Versions, snapshot: DataFrame, feed: DataFrame) -> dict[str, DataFrame]:
    """Bring ``store`` up to date with all deliveries in ``feed`` later than those it has; returns its tables.

    ``cleaned`` is the 25-column table after the last delivery, ``deliveries`` describes the table after each
    one.  Deliveries may be applied one by one or together.  Lines of a day that was applied before are
    taken as seen, so running a delivery again changes nothing.  ``snapshot`` is only read
    the first time.  Without any delivery the cleaned table is that of the snapshot.
    """
    tables = store.current()
    if not tables:
        tables = _start(store, snapshot)
    arrived = feed.withColumn(DAY, F.col("arrived_at").cast("date"))
    done = tables["deliveries"].agg(F.max(DAY)).first()[0]
    new = arrived if done is None else arrived.where(F.col(DAY) > F.lit(done))
    days = [r[0] for r in new.select(DAY).distinct().orderBy(DAY).collect()]
    if not days and "cleaned" in tables:
        return tables
    lines = cast_types(_aged(parse_feed(new.drop(DAY)).rows)).withColumn(DAY, F.col("arrived_at").cast("date"))
    # The last version of a transaction in each delivery.
    last = F.max(F.struct(*ARRIVAL_ORDER, F.struct(*STORED).alias("row")))["row"]
    rows = materialize(lines.groupBy(DAY, KEY).agg(last.alias("row")).select(DAY, "row.*"), "delivered-rows")
    entries = materialize(_changes(tables, rows), "ledger-entries")
    steps = [(day - FIRST_DAY).days for day in days] or [0]
    states = ledger.states(tables["ledger"].unionByName(entries), steps)
    report = [(FIRST_DAY + dt.timedelta(step), *_described(state)) for step, state in states.items()] if days else []
    delivered = tables["delivered"].unionByName(rows)
    cleaned = _cleaned(tables["snapshot"], delivered, states[steps[-1]])
    return store.commit({"cleaned": cleaned}, {"delivered": rows, "ledger": entries, "deliveries": snapshot.sparkSession.createDataFrame(report, REPORT)})


def _aged(raw: DataFrame) -> DataFrame:
    """The exact age is kept beside the typed one, since missing ages are filled with the mean."""
    return raw.withColumn("RawAge", F.col("CustomerAge"))


def _start(store: Versions, snapshot: DataFrame) -> dict[str, DataFrame]:
    """Store the typed snapshot, which marks repeated transactions, and its amounts as first entries of the ledger."""
    again = repeated_keys(snapshot)
    once, possible = split_by_keys(cast_types(_aged(snapshot.select(RAW_COLUMNS))), again, KEY)
    possible = possible.join(again.withColumn("repeated", F.lit(True)), KEY, "left").select(*STORED, F.coalesce("repeated", F.lit(False)).alias("repeated"))
    typed = materialize(once.select(*STORED, F.lit(False).alias("repeated")).unionByName(possible), "typed-snapshot")
    amounts = typed.where("not repeated").groupBy(F.col("TransactionAmount").alias("amount")).agg(F.count("*").alias("n"))
    nothing = typed.limit(0)
    return store.commit(
        {
            "snapshot": typed,
            "ledger": amounts.select(F.lit(None).cast("int").alias("step"), "amount", "n"),
            "delivered": nothing.select(F.lit(None).cast("date").alias(DAY), *STORED),
            "deliveries": snapshot.sparkSession.createDataFrame([], REPORT),
        }
    )


def _changes(tables: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Ledger entries for delivered ``rows``: each adds its amount and takes away that of the version it replaces."""
    amount = F.struct("TransactionAmount").alias("version")
    ids = rows.select(KEY).distinct()
    before = tables["delivered"].join(ids, KEY, "left_semi").groupBy(KEY).agg(F.max(F.struct(DAY, amount))["version"].alias("version"))
    # A transaction that was repeated in the snapshot didn't count there.
    first = tables["snapshot"].where("not repeated").join(ids, KEY, "left_semi").join(before, KEY, "left_anti").select(KEY, amount)
    older = before.unionByName(first).select(KEY, F.lit(None).cast("int").alias("step"), "version")
    newer = rows.select(KEY, F.datediff(DAY, F.lit(FIRST_DAY)).alias("step"), amount)
    replaced = F.lag("version").over(Window.partitionBy(KEY).orderBy(F.col("step").asc_nulls_first()))
    entry = lambda version, n: F.struct(version["TransactionAmount"].alias("amount"), F.lit(n).cast("long").alias("n"))
    both = newer.unionByName(older).withColumn("replaced", replaced).where("step is not null")
    entries = F.array(entry(F.col("version"), 1), F.when(F.col("replaced").isNotNull(), entry(F.col("replaced"), -1)))
    changed = both.select("step", F.explode(F.array_compact(entries)).alias("entry"))
    return changed.groupBy("step", "entry.amount").agg(F.sum("entry.n").alias("n")).where("n != 0")


def _cleaned(snapshot: DataFrame, delivered: DataFrame, state: ledger.State) -> DataFrame:
    """The 25-column table of typed rows, with fences and percentile from the ledger."""
    latest = delivered.groupBy(KEY).agg(F.max(F.struct(DAY, F.struct(*STORED).alias("row")))["row"].alias("row")).select("row.*")
    kept = drop_keys(snapshot.select(*STORED, "repeated"), latest.select(KEY), KEY)
    current = kept.unionByName(latest.withColumn("repeated", F.lit(False)))
    fills = raw_fill_values(current.select(F.col("RawAge").alias("CustomerAge"), "City", "Region"))
    typed = impute_region(impute_age(current.where("not repeated"), fills.age, F.col("RawAge").isNull()), fills.region)
    typed = fill_numeric(encode_return_flag(fill_categories(typed))).select(TYPED_COLUMNS)
    return add_features(remove_outliers(typed, Fences(state.q1, state.q3)), state.high_value)


def _described(state: ledger.State) -> tuple:
    fences = Fences(state.q1, state.q3)
    return (state.rows, state.revenue, *(None if v is None else float(v) for v in (fences.low, fences.high, state.high_value)))
