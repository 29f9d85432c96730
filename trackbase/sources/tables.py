"""Reading the Parquet input tables of a lake folder."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY_TYPE = ("struct<pos:int,track_uri:string,track_name:string,artist_uri:string,"
              "artist_name:string,album_uri:string,album_name:string,duration_ms:bigint>")
TRACKS_TYPE = f"array<{ENTRY_TYPE}>"

RECORD_COLUMNS = ["slice_path", "landed_at", "dataset", "pid", "name", "collaborative",
                  "modified_at", "num_followers", "description", "tracks"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def playlist_records(spark: SparkSession, root: str) -> DataFrame:
    """The crawled record table: one row per playlist object of a landed slice."""
    return read_table(spark, root, "playlist_records")


def slice_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON files, one row per file with its whole text in ``body``."""
    return read_table(spark, root, "slice_files")


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of delivered ZIP archives, already listed with their bytes."""
    return read_table(spark, root, "archive_members")


def zip_files(spark: SparkSession, root: str) -> DataFrame:
    """Delivered ZIP files, each whole in one row."""
    return read_table(spark, root, "zip_files")


def zip_manifest(spark: SparkSession, root: str) -> DataFrame:
    """What the senders list as packed into their ZIP files."""
    return read_table(spark, root, "zip_manifest")


def run_requests(spark: SparkSession, root: str) -> DataFrame:
    """Triggers of the normalisation run."""
    return read_table(spark, root, "run_requests")


def with_row_keys(rows: DataFrame, key: str = "record_key") -> DataFrame:
    """Rows read straight from Parquet files with a unique number each, taken from file and position.

    The number stays the same however and how often the files are scanned, so
    tables derived from the same rows share it without a copy of them.
    """
    keyed = rows.select("*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"))
    # The driver lists the files of every scan; as an Arrow table their size is known to the planner.
    paths = sorted(r[0] for r in keyed.select("file_path").distinct().collect())
    files = rows.sparkSession.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string()), "file_number": pa.array(
        range(len(paths)), pa.int64())}))
    # A file has fewer than 2^40 rows, a table fewer than 2^23 files.
    return (keyed.join(files, "file_path")
            .withColumn(key, F.shiftleft("file_number", 40) + F.col("row_index"))
            .select(key, *rows.columns))
