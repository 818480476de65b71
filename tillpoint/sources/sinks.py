"""Sinks: materialising an intermediate table and writing report tables.

Intermediate tables are written as Parquet under the shared folder named
by ``spark.checkpoint.dir`` and read back, which cuts the lineage (a lost
executor re-reads files instead of recomputing the cleaning job) and lets
every later query prune columns and push filters into the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillpoint.session import checkpoint_dir, scratch_path


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; ``overwrite`` replaces an earlier run's output."""
    df.write.mode(mode).parquet(path)


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store ``df`` once and return a DataFrame that reads the stored copy.

    Without ``path`` the table goes to a fresh folder under the session's
    checkpoint folder.  With no checkpoint folder configured it is
    persisted in executor memory and disk instead.
    """
    spark = df.sparkSession
    if path is None:
        if not checkpoint_dir(spark):
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
            kept.count()
            return kept
        path = scratch_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def export_reports(reports: dict[str, DataFrame], path: str, format: str = "parquet", parallel: int = 4) -> DataFrame:
    """Write each report to ``<path>/<name>`` (replacing earlier output) and return a
    manifest with one row per report: its name and row count, counted from the
    written files.

    Reports are small and independent, so up to ``parallel`` of them are
    written at once; Spark runs jobs from several threads side by side.
    """
    if not reports:
        raise ValueError("no reports to export")
    spark: SparkSession = next(iter(reports.values())).sparkSession
    base = path.rstrip("/")

    def export(item):
        name, report = item
        target = f"{base}/{name}"
        writer = report.write.mode("overwrite").format(format)
        if format == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.save(target)
        reader = spark.read.format(format)
        if format == "csv":
            reader = reader.option("header", True).option("escape", '"')
        return name, reader.load(target).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(export, reports.items()))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")
