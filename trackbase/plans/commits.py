"""Tables made of Parquet folders that appear and change together.

A writer first puts new folders under the root, where no reader looks for them,
and then commits: one small file names every folder of the change.  Readers see
all of a change or none of it, and a run that stops before its commit leaves
the tables as they were.  One writer at a time may commit to a root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "version long, name string, folder string, replaces boolean"


class CommittedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder, unseen until it is committed; returns the folder's name."""
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def open(self, *folders: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders))

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def commit(self, folders: dict[str, str], replace: bool = False) -> None:
        """Add one folder to each named table, or with ``replace`` make it the whole table."""
        log = self._log()
        last = log.agg(F.max("version")).first()[0] if log else None
        version = 0 if last is None else last + 1
        rows = [(version, name, folder, replace) for name, folder in folders.items()]
        self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def folders(self, name: str) -> list[str]:
        """Folders that make up a table now, oldest first."""
        log = self._log()
        rows = log.where(F.col("name") == name).orderBy("version").collect() if log else []
        start = max((i for i, r in enumerate(rows) if r["replaces"]), default=0)
        return [r["folder"] for r in rows[start:]]

    def read(self, name: str, schema: str) -> DataFrame:
        """A table as last committed; without any commit it is empty."""
        folders = self.folders(name)
        return self.open(*folders, schema=schema) if folders else self.spark.createDataFrame([], schema)
