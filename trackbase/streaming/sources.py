"""Streaming readers of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.sources.slices import landed_path, refuse_hidden_files
from trackbase.sources.tables import TRACKS_TYPE

RECORD_SCHEMA = ("slice_path string, landed_at timestamp, dataset string, pid bigint, name string, "
                 f"collaborative string, modified_at bigint, num_followers bigint, description string, "
                 f"tracks {TRACKS_TYPE}")


BATCH_BYTES = 128 * 1024 * 1024


def _batch_limit(files_per_batch: int | None) -> dict[str, int]:
    """How much a micro-batch takes: a number of files or, without one, as many as ``BATCH_BYTES`` hold.

    Deliveries are many small files, and every micro-batch has a fixed cost.
    """
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def slice_file_stream(spark: SparkSession, raw_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed JSON files as they arrive: ``path, dataset, landed_at, body``.

    Files are taken oldest first (by modification time), each read whole; a
    micro-batch takes ``files_per_batch`` of them or as many as a size limit allows.  Names that Spark would pass over are
    refused when the stream starts.
    """
    refuse_hidden_files(spark, raw_root)
    files = (spark.readStream.format("text").option("wholetext", True)
             .option("recursiveFileLookup", True)
             .options(**_batch_limit(files_per_batch))
             .load(raw_root)
             .select(F.col("value").alias("body"), landed_path("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("landed_at")))
    return files.select("path", F.regexp_extract("path", r"/dataset=([^/]+)/", 1).alias("dataset"),
                        "landed_at", "body")


def record_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered record files (Parquet, one per landed slice) as they arrive, oldest first."""
    return (spark.readStream.schema(RECORD_SCHEMA).options(**_batch_limit(files_per_batch))
            .parquet(folder))
