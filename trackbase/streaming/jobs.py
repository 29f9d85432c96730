"""Streaming jobs.  Each ``start_*`` returns started queries; state and progress live in
the checkpoint folder, so a stopped job restarted with the same folders
neither skips nor repeats input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trackbase.functions.records import n_entries, playlist_id, version_rank_key
from trackbase.sources.slices import explode_playlists, is_valid_slice, parse_body
from trackbase.streaming.sinks import change_log_writer, current_rows

CLEAN_SLICE_SCHEMA = ("path string, dataset string, playlist_id int, playlist_name string, "
                      "track_id string, track_name string, artist_id string, artist_name string")


def read_clean_slices(spark: SparkSession, out_root: str) -> DataFrame:
    """Clean rows written by :func:`start_clean_slices`; ``dataset`` stays text (``00302``)."""
    return spark.read.schema(CLEAN_SLICE_SCHEMA).parquet(f"{out_root.rstrip('/')}/clean")


def _start(df: DataFrame, name: str, checkpoint: str, mode: str, once: bool,
           sink=None, path: str | None = None, partition_by: list[str] | None = None,
           partitions: int | None = None) -> StreamingQuery:
    """Start one query.  ``partitions`` sets its shuffle (and state) partitions.

    A streaming query keeps a copy of the session settings taken when it
    starts, and its checkpoint fixes the number of state partitions from the
    first run on, so the setting is applied only around ``start``.
    """
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}"))
    writer = writer.trigger(availableNow=True) if once else writer
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer = writer.format("parquet").option("path", path)
    if partitions is None:
        return writer.start()
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


# -- cleaning slices as they land -------------------------------------------------------

def start_clean_slices(files: DataFrame, out_root: str, checkpoint: str,
                       once: bool = False) -> list[StreamingQuery]:
    """Clean rows of valid slices to ``<out_root>/clean`` (partitioned by dataset) and the
    paths of invalid files to ``<out_root>/quarantine``.

    Both are file sinks, which commit each micro-batch exactly once through
    their own metadata log.
    """
    parsed = files.select("path", "dataset", "landed_at", parse_body("body").alias("parsed"))
    records = explode_playlists(parsed, ["path", "dataset"])
    clean = records.select("path", "dataset", playlist_id("pid").alias("playlist_id"),
                           F.col("name").alias("playlist_name"), F.inline("tracks")).select(
        "path", "dataset", "playlist_id", "playlist_name", F.col("track_uri").alias("track_id"),
        "track_name", F.col("artist_uri").alias("artist_id"), "artist_name")
    invalid = parsed.where(~is_valid_slice(F.col("parsed"))).select("path", "dataset", "landed_at")
    root = out_root.rstrip("/")
    return [
        _start(clean, "clean_slices", checkpoint, "append", once, path=f"{root}/clean",
               partition_by=["dataset"]),
        _start(invalid, "quarantine_slices", checkpoint, "append", once, path=f"{root}/quarantine"),
    ]


# -- keyed state over record deliveries ---------------------------------------------------

def start_latest_playlists(records: DataFrame, table_root: str, checkpoint: str,
                           once: bool = False, compact_every: int = 20,
                           partitions: int | None = None) -> StreamingQuery:
    """Upsert every playlist to its latest version, whatever order versions arrive in.

    The state keeps one row per pid (its best version so far, by the version
    order); each micro-batch logs the pids whose best version changed.
    """
    packed = F.struct("name", "modified_at", "dataset", "slice_path",
                      n_entries().alias("n_entries"))
    latest = (records.where(F.col("pid").isNotNull()).groupBy("pid")
              .agg(F.min_by(packed, version_rank_key()).alias("v")).select("pid", "v.*"))
    return _start(latest, "latest_playlists", checkpoint, "update", once,
                  sink=change_log_writer(table_root, ["pid"], compact_every), partitions=partitions)


def start_dedupe_records(records: DataFrame, table_root: str, checkpoint: str,
                         once: bool = False, compact_every: int = 20,
                         partitions: int | None = None) -> StreamingQuery:
    """First arrival of each version ``(pid, modified_at)``: smallest landing time, then path."""
    first = (records.where(F.col("pid").isNotNull()).groupBy("pid", "modified_at")
             .agg(F.min_by(F.struct("slice_path", "dataset"), F.struct("landed_at", "slice_path"))
                  .alias("v"))
             .select("pid", "modified_at", "v.*"))
    return _start(first, "dedupe_records", checkpoint, "update", once,
                  sink=change_log_writer(table_root, ["pid", "modified_at"], compact_every),
                  partitions=partitions)


def _file_delta(key: tuple, batches: Iterator[pd.DataFrame],
                state: GroupState) -> Iterator[pd.DataFrame]:
    """What one micro-batch adds to a file's tally: whether the file is new, records, entries."""
    dataset, path = key
    n_records = n_entries_ = 0
    last = None
    for batch in batches:
        n_records += len(batch)
        n_entries_ += int(batch["n_entries"].sum())
        top = batch["landed_at"].max()
        last = top if last is None or top > last else last
    before = state.get if state.exists else None
    state.update(((before[0] if before else 0) + n_records,))
    yield pd.DataFrame({"dataset": [dataset], "new_file": [0 if before else 1],
                        "n_records": [n_records], "n_entries": [n_entries_],
                        "last_landed_at": [last]})


def start_dataset_progress(records: DataFrame, table_root: str, checkpoint: str,
                           once: bool = False, partitions: int | None = None) -> StreamingQuery:
    """Running per-dataset tally of files, records, entries and last landing time.

    State is one small row per file, so a file whose records span several
    micro-batches is still counted once.  Each micro-batch emits per-file
    deltas, sums them per dataset and adds them to the previous tally
    snapshot (one row per dataset); the new snapshot is written as
    ``batch_id=<n>``, replaced if the batch is replayed.  A batch's work is
    proportional to its own size and the number of datasets, not to the
    history of the stream.
    """
    spark = records.sparkSession
    root = table_root.rstrip("/")
    deltas = (records.select("dataset", "slice_path", "landed_at", n_entries().alias("n_entries"))
              .groupBy("dataset", "slice_path")
              .applyInPandasWithState(
                  _file_delta, "dataset string, new_file long, n_records long, n_entries long, "
                               "last_landed_at timestamp",
                  "n_records long", "update", GroupStateTimeout.NoTimeout))

    def write(batch: DataFrame, batch_id: int) -> None:
        step = batch.groupBy("dataset").agg(
            F.sum("new_file").alias("d_files"), F.sum("n_records").alias("d_records"),
            F.sum("n_entries").alias("d_entries"), F.max("last_landed_at").alias("d_last"))
        previous = _previous_snapshot(spark, root, batch_id)
        if previous is None:
            tally = step.select("dataset", F.col("d_files").alias("n_files"),
                                F.col("d_records").alias("n_records"),
                                F.col("d_entries").alias("n_entries"),
                                F.col("d_last").alias("last_landed_at"))
        else:
            joined = previous.join(step, "dataset", "full")
            tally = joined.select(
                "dataset",
                *[(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(d), F.lit(0))).alias(c)
                  for c, d in (("n_files", "d_files"), ("n_records", "d_records"),
                               ("n_entries", "d_entries"))],
                F.greatest("last_landed_at", "d_last").alias("last_landed_at"))
        tally.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return _start(deltas, "dataset_progress", checkpoint, "update", once, sink=write,
                  partitions=partitions)


def _previous_snapshot(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The snapshot of the latest batch before ``batch_id``, or None before the first."""
    try:
        ids = spark.read.parquet(root).select("batch_id").where(F.col("batch_id") < batch_id)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    last = ids.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return spark.read.parquet(f"{root}/batch_id={last}")


def read_progress(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest per-dataset tally written by :func:`start_dataset_progress`."""
    root = table_root.rstrip("/")
    last = spark.read.parquet(root).agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{root}/batch_id={last}")


def start_daily_edit_counts(records: DataFrame, table_root: str, checkpoint: str,
                            delay: str = "30 days", once: bool = False,
                            compact_every: int = 20,
                            partitions: int | None = None) -> StreamingQuery:
    """Edits per UTC day of ``modified_at``, dropping records that arrive under the watermark.

    Files arrive in order of landing time, then path.  The watermark of a file is the
    greatest edit time of all earlier files minus ``delay``; a record below it is
    dropped.  It is worked out per file, so the counts don't depend on how many files
    a micro-batch takes.  A day's counter is kept in ``_open`` until the watermark
    passes the day's end, then logged as final and dropped, so only
    days still open are carried on.  Every change of a counter is logged with
    ``is_final``, so the table shows closed days (``is_final`` true, emitted
    once) and the running counts of open ones.
    """
    spark = records.sparkSession
    root = table_root.rstrip("/")
    allowed = int(pd.Timedelta(delay).total_seconds())
    log = change_log_writer(root, ["day"], compact_every)
    edits = records.where(F.col("modified_at").isNotNull()).select("landed_at", "slice_path", "modified_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = _previous_snapshot(spark, f"{root}/_open", batch_id)
        if before is None:
            before = spark.createDataFrame([], "day date, n_records long, is_changed boolean, is_final boolean, newest long")
        newest = before.agg(F.max("newest")).first()[0]
        files = batch.groupBy("landed_at", "slice_path").agg(F.max("modified_at").alias("newest"))
        earlier = Window.orderBy("landed_at", "slice_path").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
        marks = files.select("landed_at", "slice_path",
                             F.greatest(F.lit(newest).cast("long"), F.max("newest").over(earlier)).alias("seen"))
        counted = (batch.join(marks, ["landed_at", "slice_path"])
                   .where(F.col("seen").isNull() | (F.col("modified_at") >= F.col("seen") - allowed)))
        day = F.date_from_unix_date(F.floor(F.col("modified_at") / 86400).cast("int"))
        days = (counted.groupBy(day.alias("day")).agg(F.count("*").alias("n_records")).withColumn("is_changed", F.lit(True))
                .unionByName(before.where("day is not null and not is_final").select("day", "n_records", F.lit(False).alias("is_changed")))
                .groupBy("day").agg(F.sum("n_records").alias("n_records"), F.max("is_changed").alias("is_changed")))
        reached = files.agg(F.greatest(F.lit(newest).cast("long"), F.max("newest")).alias("newest"))
        closed = (F.unix_date("day").cast("long") + 1) * 86400 <= F.col("newest") - allowed
        mark = reached.select(F.lit(None).cast("date").alias("day"), F.lit(0).cast("long").alias("n_records"),
                              F.lit(False).alias("is_changed"), F.lit(False).alias("is_final"), "newest")
        (days.crossJoin(reached).select("day", "n_records", "is_changed", F.coalesce(closed, F.lit(False)).alias("is_final"), "newest")
         .unionByName(mark).write.mode("overwrite").parquet(f"{root}/_open/batch_id={batch_id}"))
        log(spark.read.parquet(f"{root}/_open/batch_id={batch_id}").where("day is not null and (is_changed or is_final)")
            .select("day", "n_records", "is_final"), batch_id)

    return _start(edits, "daily_edit_counts", checkpoint, "append", once, sink=write, partitions=partitions)


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_current(spark: SparkSession, table_root: str, keys: list[str]) -> DataFrame:
    """The current rows of an upserted stream table (latest logged row per key)."""
    return current_rows(spark, table_root, keys)
