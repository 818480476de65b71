"""Tables kept in complete versions.

A version is written to folders of its own.  Only when all of its tables are
complete does one more row in the manifest make it the current one, by the atomic commit
of a single small write.  So a result that is still being read keeps its files,
and a run that fails leaves the previous version current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.sources.tables import read_or_empty

MANIFEST = "version long, written_at timestamp, tables map<string,array<string>>"


class Versions:
    """Named tables under one folder that every executor can reach.

    A table is a list of Parquet folders, so that a version can share what it
    doesn't change with earlier ones.  One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def commit(self, replaced: dict[str, DataFrame] | None = None, added: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
        """Write a new version: ``replaced`` tables anew, rows ``added`` to others, all other tables as they were."""
        number, tables = self._latest()
        for name, table in (replaced or {}).items():
            tables[name] = [self._write(name, table)]
        for name, table in (added or {}).items():
            tables[name] = [*tables.get(name, []), self._write(name, table)]
        row = self.spark.range(1).select(F.lit(number + 1).cast("long").alias("version"), F.current_timestamp().alias("written_at"), _literal(tables).alias("tables"))
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")
        return self._read(tables)

    def current(self) -> dict[str, DataFrame]:
        """The tables of the current version; none before the first commit."""
        return self._read(self._latest()[1])

    def history(self) -> DataFrame:
        """All versions with the folders of their tables, the oldest first."""
        return read_or_empty(self.spark, f"{self.path}/manifest", MANIFEST).orderBy("version")

    def superseded(self) -> list[str]:
        """Folders that only earlier versions use.  They can be deleted once nobody reads those."""
        _, tables = self._latest()
        if not tables:
            return []
        folders = self.history().select(F.explode(F.flatten(F.map_values("tables"))).alias("folder")).distinct()
        return sorted(r["folder"] for r in folders.where(~F.col("folder").isin([f for own in tables.values() for f in own])).collect())

    def _latest(self) -> tuple[int, dict[str, list[str]]]:
        row = self.history().orderBy(F.desc("version"), F.desc("written_at")).first()
        return (row["version"], dict(row["tables"])) if row else (0, {})

    def _write(self, name: str, table: DataFrame) -> str:
        folder = f"{self.path}/{name}/{uuid.uuid4().hex}"
        table.write.parquet(folder)
        return folder

    def _read(self, tables: dict[str, list[str]]) -> dict[str, DataFrame]:
        return {name: self.spark.read.parquet(*folders) for name, folders in tables.items()}


def _literal(tables: dict[str, list[str]]):
    parts = [part for name, folders in tables.items() for part in (F.lit(name), F.array(*map(F.lit, folders)))]
    return F.create_map(*parts)
