"""Sources: the raw snapshot as Parquet, a catalog table or CSV files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillpoint.schema import RAW_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or one without rows if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_sales(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The raw 19-column snapshot from Parquet, a catalog table or headed CSV files.

    CSV is read with the fixed raw schema, never inferred; lines that do
    not fit become NULL fields here (see ``load_sales_csv`` for a loader
    that quarantines them instead).
    """
    if format == "parquet":
        return spark.read.parquet(path)
    if format == "table":
        return spark.table(path)
    if format == "csv":
        return (
            spark.read.schema(RAW_SCHEMA)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    raise ValueError(f"unknown format {format!r}")
