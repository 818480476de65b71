"""Cleaning steps that turn the raw snapshot into the typed working table.

Each step is a ``DataFrame -> DataFrame`` function; statistics a step
needs from the whole table (a mean, a donor value, quartiles) are
computed once as a single aggregate and folded into the plan as literals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.dates import parse_transaction_date
from tillpoint.operators.key_sets import drop_keys
from tillpoint.operators.quantiles import approx_percentiles, exact_percentiles, kth_values
from tillpoint.schema import CATEGORY_COLUMNS, MONEY, PERCENT, UNKNOWN, ZERO_FILL_COLUMNS


def half_up(value: Fraction | Decimal, places: int = 0) -> Decimal:
    """Round half away from zero, exactly."""
    frac = Fraction(value) * 10**places
    rounded = math.floor(abs(frac) + Fraction(1, 2))
    signed = -rounded if frac < 0 else rounded
    return Decimal(signed).scaleb(-places)


# ---------------------------------------------------------------- raw statistics

@dataclass(frozen=True)
class RawFillValues:
    """Fill values taken from the raw snapshot before any row is removed."""

    age: int | None
    region: str | None


def median_age(raw: DataFrame) -> int | None:
    """Median of the non-NULL raw ages (mean of the middle two), rounded half-up."""
    values, n = kth_values(raw, "CustomerAge", lambda n: {(n - 1) // 2, n // 2})
    if n == 0:
        return None
    middle = (Fraction(values[(n - 1) // 2]) + Fraction(values[n // 2])) / 2
    return int(half_up(middle))


def region_donor(raw: DataFrame) -> str | None:
    """Smallest non-NULL Region among raw rows that have a City."""
    return raw.filter(F.col("City").isNotNull()).agg(F.min("Region")).first()[0]


def raw_fill_values(raw: DataFrame, age_strategy: str = "mean") -> RawFillValues:
    """Both fill values; the mean age and the donor come from one pass."""
    if age_strategy == "mean":
        row = raw.agg(
            F.sum(F.col("CustomerAge").cast("decimal(38,10)")).alias("s"),
            F.count("CustomerAge").alias("n"),
            F.min(F.when(F.col("City").isNotNull(), F.col("Region"))).alias("region"),
        ).first()
        age = int(half_up(Fraction(row["s"]) / row["n"])) if row["n"] else None
        return RawFillValues(age, row["region"])
    if age_strategy == "median":
        return RawFillValues(median_age(raw), region_donor(raw))
    raise ValueError(f"unknown age strategy {age_strategy!r}")


# ---------------------------------------------------------------- typing

def cast_types(raw: DataFrame) -> DataFrame:
    """Date text to DATE; money to decimal(10,2) and discount to decimal(5,2), half-up,
    NULL when the value does not fit; age truncated to INT; the promotion flag to 0/1."""
    return raw.withColumns(
        {
            "TransactionDate": parse_transaction_date(F.col("TransactionDate")),
            "TransactionAmount": F.col("TransactionAmount").try_cast(MONEY),
            "DiscountPercent": F.col("DiscountPercent").try_cast(PERCENT),
            "ShippingCost": F.col("ShippingCost").try_cast(MONEY),
            "CustomerAge": F.col("CustomerAge").try_cast("int"),
            "IsPromotional": F.col("IsPromotional").cast("int"),
        }
    )


def impute_age(df: DataFrame, fill_age: int | None, missing: Column | None = None) -> DataFrame:
    """Add ImputedCustomerAge: the (truncated) age, or ``fill_age`` where the age is missing.

    ``missing`` marks rows whose raw age was NULL; by default a NULL CustomerAge.
    """
    if missing is None:
        missing = F.col("CustomerAge").isNull()
    return df.withColumn(
        "ImputedCustomerAge",
        F.when(missing, F.lit(fill_age).cast("int")).otherwise(F.col("CustomerAge")),
    )


def fill_categories(df: DataFrame, value: str = UNKNOWN, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Replace NULL in the categorical columns with a placeholder; no other change."""
    return df.fillna(value, subset=list(columns))


def impute_region(df: DataFrame, donor: str | None) -> DataFrame:
    """Fill a NULL Region with one donor value."""
    return df.withColumn("Region", F.coalesce(F.col("Region"), F.lit(donor)))


def city_regions(raw: DataFrame) -> DataFrame:
    """Per raw City, the most frequent non-NULL Region, ties to the smallest.

    Counting (City, Region) pairs first is a partial aggregation, so a
    city with most of the rows costs no more than any other.
    """
    pairs = (
        raw.filter(F.col("City").isNotNull() & F.col("Region").isNotNull())
        .groupBy("City", "Region")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("City").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("Region").alias("Region")))["Region"].alias("_city_region")
    )


def impute_region_by_city(df: DataFrame, regions: DataFrame, donor: str | None, city_col: str = "_raw_city") -> DataFrame:
    """Fill a NULL Region from the city's most frequent region, else ``donor``.

    Only rows missing a region take part in the join; the rest pass by.
    ``city_col`` holds the raw City, before 'Unknown' is filled in.
    """
    known = df.filter(F.col("Region").isNotNull())
    lookup = regions.withColumnRenamed("City", "_region_city")
    missing = (
        df.filter(F.col("Region").isNull())
        .join(lookup, F.col(city_col) == F.col("_region_city"), "left")
        .withColumn("Region", F.coalesce(F.col("_city_region"), F.lit(donor)))
        .drop("_city_region", "_region_city")
    )
    return known.unionByName(missing)


def encode_return_flag(df: DataFrame) -> DataFrame:
    """ReturnFlag is 1 when Returned is exactly 'Yes', else 0 (NULL included)."""
    return df.withColumn("ReturnFlag", F.when(F.col("Returned") == "Yes", 1).otherwise(0)).drop("Returned")


def fill_numeric(df: DataFrame, columns=("LoyaltyPoints", "FeedbackScore")) -> DataFrame:
    """Replace NULL with 0 in the given numeric columns, keeping their types."""
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in columns}
    return df.withColumns(fills)


def fill_zero_columns(df: DataFrame) -> DataFrame:
    """The cleaning job's last fill: loyalty, feedback, shipping and delivery NULLs become 0."""
    return fill_numeric(df, ZERO_FILL_COLUMNS)


# ---------------------------------------------------------------- repeats

def _row_struct(df: DataFrame, columns) -> Column:
    return F.struct(*[F.col(c) for c in columns]).alias("_row")


def _nulls_last_key(column: str) -> list[Column]:
    return [F.col(column).isNull().alias(f"_{column}_null"), F.col(column).alias(f"_{column}_value")]


def repeated_keys(df: DataFrame, key: str = "TransactionID") -> DataFrame:
    """Non-NULL keys found on two or more rows."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select(key)
    )


def remove_duplicates(df: DataFrame, key: str = "TransactionID", mode: str = "drop_all") -> DataFrame:
    """Remove rows whose non-NULL ``key`` repeats; NULL keys are never touched.

    ``drop_all`` removes every copy of a repeated key.  ``keep_first`` keeps
    one row per key: the earliest TransactionDate (NULL last), then the row
    smallest in the other columns in table order, NULLs last.

    ``drop_all`` counts rows per key (a narrow, map-side combined
    aggregate) and anti-joins the repeated keys away; only rows that may
    have one of these keys take part in the join.  ``keep_first``
    is one aggregation per key, reduced map-side before the shuffle.
    """
    columns = df.columns
    if mode == "drop_all":
        return drop_keys(df, repeated_keys(df, key), key)
    keyed = df.filter(F.col(key).isNotNull())
    unkeyed = df.filter(F.col(key).isNull())
    if mode == "keep_first":
        order = ["TransactionDate"] + [c for c in columns if c not in (key, "TransactionDate")]
        parts = [p for c in order for p in _nulls_last_key(c)]
        ranked = F.struct(*parts, _row_struct(df, columns))
        kept = keyed.groupBy(key).agg(F.min(ranked).alias("_best")).select("_best._row.*")
    else:
        raise ValueError(f"unknown repeat mode {mode!r}")
    return kept.select(columns).unionByName(unkeyed.select(columns))


# ---------------------------------------------------------------- outliers

@dataclass(frozen=True)
class Fences:
    """Quartiles and the fences ``q1 - k * IQR`` and ``q3 + k * IQR``."""

    q1: Decimal | float | None
    q3: Decimal | float | None
    k: str = "1.5"

    @property
    def spread(self):
        """k times the interquartile range, in the quartiles' own number type."""
        if self.q1 is None:
            return None
        factor = Decimal(self.k) if isinstance(self.q1, Decimal) else float(self.k)
        return factor * (self.q3 - self.q1)

    @property
    def low(self):
        return None if self.q1 is None else self.q1 - self.spread

    @property
    def high(self):
        return None if self.q3 is None else self.q3 + self.spread


def amount_fences(df: DataFrame, column: str = "TransactionAmount", exact: bool = True, k: str = "1.5", weight: str | None = None) -> Fences:
    """Quartiles of the non-NULL amounts, exact and interpolated or from Spark's sketch,
    with fences ``k`` interquartile ranges beyond them (``k`` as decimal text).
    For exact quartiles ``df`` may be a histogram whose column ``weight`` counts the rows."""
    if exact:
        q, _ = exact_percentiles(df, column, [0.25, 0.75], weight)
    else:
        q, _ = approx_percentiles(df, column, [0.25, 0.75])
    return Fences(q[0.25], q[0.75], k)


def remove_outliers(df: DataFrame, fences: Fences, column: str = "TransactionAmount") -> DataFrame:
    """Keep rows whose amount is NULL or within the fences, fences included."""
    if fences.q1 is None:
        return df
    return df.filter(F.col(column).isNull() | F.col(column).between(F.lit(fences.low), F.lit(fences.high)))


__all__ = [
    "RawFillValues",
    "raw_fill_values",
    "median_age",
    "region_donor",
    "cast_types",
    "impute_age",
    "fill_categories",
    "impute_region",
    "city_regions",
    "impute_region_by_city",
    "encode_return_flag",
    "fill_numeric",
    "fill_zero_columns",
    "remove_duplicates",
    "Fences",
    "amount_fences",
    "remove_outliers",
]
