"""Idempotent micro-batch sinks for keyed tables maintained by a stream.

An upserted table is kept as a change log: every micro-batch writes the
rows it changed into its own ``batch_id=<n>`` folder, replacing that folder
if the batch is replayed after a restart, so no row is ever written twice.
The current table is the last logged row of each key.  Every
``compact_every`` batches the log is folded into a snapshot
(``_snapshots/upto=<n>``, the last row of every key up to batch ``n``), so
reading the table costs the latest snapshot plus the batches after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _latest_snapshot(spark: SparkSession, root: str) -> tuple[int, DataFrame] | None:
    try:
        snaps = spark.read.parquet(f"{root}/_snapshots")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None
    return upto, spark.read.parquet(f"{root}/_snapshots/upto={upto}")


def current_rows(spark: SparkSession, table_root: str, keys: list[str],
                 upto: int | None = None) -> DataFrame:
    """The latest logged row of each key (the upserted table), optionally as of batch ``upto``."""
    root = table_root.rstrip("/")
    log = spark.read.parquet(root)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    snap = _latest_snapshot(spark, root)
    if snap is not None and (upto is None or snap[0] <= upto):
        log = log.where(F.col("batch_id") > snap[0]).unionByName(snap[1])
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*cols, "batch_id"), "batch_id").alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols]))


def compact(spark: SparkSession, table_root: str, keys: list[str], upto: int) -> None:
    """Fold the log up to batch ``upto`` into a new snapshot folder.

    Idempotent: a snapshot is written to its own ``upto=<n>`` folder and
    replaces only a snapshot of the same batch (a replay).  Log folders are
    left in place.
    """
    root = table_root.rstrip("/")
    rows = current_rows(spark, root, keys, upto)
    logged = spark.read.parquet(root).where(F.col("batch_id") <= upto)
    last = logged.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    snap = _latest_snapshot(spark, root)
    if snap is not None and snap[0] <= upto:
        last = last.unionByName(snap[1].select(*keys, "batch_id")) \
            .groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    rows.join(last, keys).write.mode("overwrite").parquet(f"{root}/_snapshots/upto={upto}")


def change_log_writer(table_root: str, keys: list[str] | None = None,
                      compact_every: int = 0) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending a micro-batch's changed rows to the log.

    With ``keys`` and ``compact_every > 0`` the log is compacted after every
    ``compact_every``-th batch.
    """
    root = table_root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        if keys and compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, root, keys, batch_id)

    return write
