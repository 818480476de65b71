"""One spelling for each category, whatever case, spaces or Unicode form it was typed in."""

from __future__ import annotations

import re
import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = ("PaymentMethod", "City", "StoreType", "CustomerGender", "ProductName", "Region", "Returned")
# Categories with a fixed spelling, by column and lower-case value.
FIXED = {
    "CustomerGender": {"f": "Female", "female": "Female", "m": "Male", "male": "Male"},
    "Returned": {"y": "Yes", "yes": "Yes", "n": "No", "no": "No"},
}
SPACES = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def category_spellings(raw: DataFrame) -> DataFrame:
    """``(column, raw, standard)`` for every value of the category columns.

    Values that are equal in lower case, with hyphens as spaces, are one
    category; its standard is the tidy spelling on the most rows, ties going to
    the first by code point.  Blank values have a NULL standard.
    """
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")) for c in COLUMNS)))
    counts = raw.select(values.alias("v")).select("v.*").where("raw is not null").groupBy("column", "raw").count()

    def tidy(values: pa.Array) -> pa.Array:
        found = (SPACES.sub(" ", unicodedata.normalize("NFC", v)).strip(" ") or None for v in values.to_pylist())
        return pa.array(found, pa.string())

    # Python sees each distinct spelling once, not each row.
    tidied = counts.withColumn("tidy", F.arrow_udf(tidy, "string")("raw")).withColumn("category", F.translate(F.lower("tidy"), "-", " "))
    common = tidied.groupBy("column", "category", "tidy").agg(F.sum("count").alias("rows"))
    common = common.groupBy("column", "category").agg(F.min(F.struct(-F.col("rows"), "tidy"))["tidy"].alias("standard"))
    standard = F.col("standard")
    for column, names in FIXED.items():
        for name, fixed in names.items():
            standard = F.when((F.col("column") == column) & (F.col("category") == name), fixed).otherwise(standard)
    return tidied.join(common, ["column", "category"], "left").select("column", "raw", standard.alias("standard"))


def standardize_categories(raw: DataFrame, spellings: DataFrame) -> DataFrame:
    """``raw`` with every category in its standard spelling."""
    df = raw
    for column in COLUMNS:
        names = spellings.where(F.col("column") == column).select(F.col("raw").alias(column), F.col("standard").alias("_standard"))
        df = df.join(names, column, "left").withColumn(column, F.col("_standard")).drop("_standard")
    return df.select(raw.columns)
