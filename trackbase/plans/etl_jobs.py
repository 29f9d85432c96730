"""Jobs of the normalisation workload, each runnable as ``job(spark, root)``.

``root`` is the folder holding the input tables as ``<name>.parquet``.  Jobs
that write create a fresh lake under the session's shared checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.functions.records import INT_MAX, INT_MIN, clean_rows, entries, has_entries
from trackbase.operators import dedupe, reshape
from trackbase.plans import database_changes, normalize, postgres, recordings
from trackbase.plans.commits import CommittedTables
from trackbase.plans.delivery_catalog import DeliveryCatalog
from trackbase.plans.lake import Lake
from trackbase.plans.loads import append_deliveries, load_tables
from trackbase.plans.sinks import (JdbcTarget, SparkTarget, derby_memory_url, table_counts,
                                   write_partitioned)
from trackbase.session import materialize, work_dir
from trackbase.sources.tables import playlist_records, run_requests, with_row_keys

DEFAULT_DATASET = "first-10"
INCREMENT_COLUMNS = ["slice_path", "playlist_id", "playlist_name", "track_id", "track_name", "artist_id",
                     "artist_name", "dataset"]


def _lake(spark: SparkSession, name: str, root: str | None = None) -> Lake:
    return Lake(spark, root or work_dir(spark, name))


def _target(spark: SparkSession, lake: Lake, key_columns: list[str] | None = None,
            root: str | None = None) -> SparkTarget:
    return SparkTarget(spark, root or f"{lake.root}/target", key_columns=key_columns)


# -- the clean transform ---------------------------------------------------------------

def clean_dataset(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """The clean job: flatten one dataset and replace its partition of the clean table.

    Returns the partition read back from the registered table.
    """
    lake = _lake(spark, "clean_dataset")
    records = playlist_records(spark, root)
    lake.write_clean_partition(clean_rows(records.where(F.col("dataset") == F.lit(dataset))),
                               dataset)
    return lake.read_clean(dataset)


def flatten_all_datasets(spark: SparkSession, root: str) -> DataFrame:
    """The clean transform over every dataset: one typed row per playlist entry."""
    return reshape.flatten_playlists(playlist_records(spark, root))


def relationalize_root(spark: SparkSession, root: str) -> DataFrame:
    """Parent table of the split: each record's scalar fields and its ``record_key``."""
    return reshape.relationalize(with_row_keys(playlist_records(spark, root)))["root"]


def relationalize_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Child table of the split: one row per element of each record's tracks array."""
    return reshape.relationalize(with_row_keys(playlist_records(spark, root)))["root_tracks"]


def join_parent_child(spark: SparkSession, root: str) -> DataFrame:
    """Split the records, then join parent and child back on ``record_key``."""
    parts = reshape.relationalize(with_row_keys(playlist_records(spark, root)))
    parent = parts["root"].select("record_key", "pid", "name", "dataset")
    child = parts["root_tracks"].select("record_key", "idx", "track_uri", "track_name",
                                        "artist_uri", "artist_name")
    return reshape.join_parent_child(parent, child).drop("record_key")


# -- distinct target rows ----------------------------------------------------------------

def extract_artists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artists over the clean rows of every dataset, one name each."""
    return dedupe.extract_artists(clean_rows(playlist_records(spark, root)))


def extract_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tracks over every dataset; name and artist taken together from one entry."""
    return dedupe.extract_tracks(clean_rows(playlist_records(spark, root)))


def extract_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct playlists over the clean rows of every dataset, one name each."""
    return dedupe.extract_playlists(clean_rows(playlist_records(spark, root)))


def extract_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct playlist-track pairs over every dataset."""
    return dedupe.extract_edges(clean_rows(playlist_records(spark, root)))


# -- loads into the target ---------------------------------------------------------------

def _load(spark: SparkSession, root: str, dataset: str, name: str, parents: list[str],
          target_root: str | None) -> DataFrame:
    """Append one table of a dataset to the target at ``target_root``, which holds its parents.

    Without ``target_root`` the target is new, so the parents are loaded along.
    """
    clean = clean_rows(playlist_records(spark, root).where(F.col("dataset") == F.lit(dataset)))
    tables = dedupe.extract_targets(clean)
    target = SparkTarget(spark, target_root or work_dir(spark, f"load_{name}"))
    load_tables(target, {n: tables[n] for n in ([] if target_root else parents) + [name]})
    return target.read(name)


def load_artists(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET,
                 target_root: str | None = None) -> DataFrame:
    """Append the distinct artists of one dataset to the target; refuses nulls and known keys."""
    return _load(spark, root, dataset, "artists", [], target_root)


def load_playlists(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET,
                   target_root: str | None = None) -> DataFrame:
    """Append the distinct playlists of one dataset to the target; refuses nulls and known keys."""
    return _load(spark, root, dataset, "playlists", [], target_root)


def load_tracks(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET,
                target_root: str | None = None) -> DataFrame:
    """Append the distinct tracks of one dataset to the target, which must know their artists."""
    return _load(spark, root, dataset, "tracks", ["artists"], target_root)


def load_edges(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET,
               target_root: str | None = None) -> DataFrame:
    """Append the distinct playlist-track pairs to the target, which must know both ends."""
    return _load(spark, root, dataset, "edges", ["artists", "playlists", "tracks"], target_root)


def append_deliveries_to_target(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Append the curated deliveries to one lasting target, each whole or not at all.

    Returns ``dataset, status`` and the target's row counts after each turn.
    """
    playlists = spark.read.parquet(f"{root}/curated_playlists.parquet")
    entries = playlists.select(
        "dataset", "playlist_id", F.col("title").alias("playlist_name"), F.explode("tracks").alias("e")).select(
        "dataset", F.col("playlist_id").cast("int"), "playlist_name", F.col("e.track_uri").alias("track_id"),
        "e.track_name", F.col("e.artist_uri").alias("artist_id"), "e.artist_name")
    return append_deliveries(SparkTarget(spark, target_root or work_dir(spark, "deliveries")), entries, playlists)


# -- whole runs --------------------------------------------------------------------------

def normalize_dataset(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET,
                      lake_root: str | None = None, target_root: str | None = None) -> DataFrame:
    """One dataset to its clean partition and four checked targets; refuses invalid data."""
    lake = _lake(spark, "normalize", lake_root)
    return normalize.normalize_dataset(spark, playlist_records(spark, root), lake, dataset,
                                       _target(spark, lake, root=target_root))


def normalize_dataset_with_quarantine(spark: SparkSession, root: str,
                                      dataset: str = DEFAULT_DATASET, lake_root: str | None = None,
                                      target_root: str | None = None) -> DataFrame:
    """One dataset to the four targets, setting aside entries with a null value."""
    lake = _lake(spark, "normalize_q", lake_root)
    return normalize.normalize_dataset_with_quarantine(
        spark, playlist_records(spark, root), lake, dataset, _target(spark, lake, root=target_root))


def rerun_normalize_after_failure(spark: SparkSession, root: str,
                                  dataset: str = DEFAULT_DATASET,
                                  stop_after: str = "playlists") -> DataFrame:
    """A quarantining load stopped part-way, then run again into the same lake and target."""
    lake = _lake(spark, "rerun")
    target = _target(spark, lake)
    records = playlist_records(spark, root)
    try:
        normalize.normalize_dataset_with_quarantine(spark, records, lake, dataset, target,
                                                    stop_after=stop_after)
    except normalize.StoppedRun:
        pass
    return normalize.normalize_dataset_with_quarantine(spark, records, lake, dataset, target)


def normalize_all_datasets(spark: SparkSession, root: str, lake_root: str | None = None,
                           target_root: str | None = None) -> DataFrame:
    """Every dataset in one run, into targets keyed by dataset."""
    lake = _lake(spark, "normalize_all", lake_root)
    return normalize.normalize_all_datasets(spark, playlist_records(spark, root), lake,
                                            _target(spark, lake, ["dataset"], target_root))


def load_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and target column: nulls that would make the refusing load fail."""
    return normalize.load_readiness(playlist_records(spark, root))


def write_clean_static(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET) -> DataFrame:
    """The literal clean-job overwrite: a static overwrite with one dataset leaves only it."""
    lake = _lake(spark, "static")
    clean = clean_rows(playlist_records(spark, root))
    lake.write_clean(clean, "dynamic")
    lake.write_clean(clean.where(F.col("dataset") == F.lit(dataset)), "static")
    return lake.read_clean()


def register_clean_table(spark: SparkSession, root: str) -> DataFrame:
    """Write clean rows as partitioned Parquet, register the folder, recover its partitions."""
    folder = work_dir(spark, "register_clean")
    write_partitioned(clean_rows(playlist_records(spark, root)), f"{folder}/clean")
    lake = Lake(spark, folder)
    table = lake.clean_table()
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return (spark.table(table).groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("playlist_id").alias("n_playlists")))


def incremental_clean_since(spark: SparkSession, root: str,
                            since: dt.datetime = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc),
                            state_dir: str | None = None) -> DataFrame:
    """Clean only records landed strictly after the stored mark, then advance the mark.

    Clean rows and marks are tables under ``state_dir`` that change in one
    commit, so a run that stops earlier leaves neither and is simply repeated.
    ``since`` is used while no mark is stored.  The new mark is the latest
    landing time of all records read, with or without entries.  Returns the
    rows processed.
    """
    tables = CommittedTables(spark, state_dir or work_dir(spark, "incremental"))
    mark = tables.read("marks", "mark timestamp").agg(F.max("mark")).first()[0] or since
    landed = playlist_records(spark, root).where(F.col("landed_at") > F.lit(mark))
    newest = landed.agg(F.max("landed_at").alias("mark")).first()[0]
    rows = clean_rows(landed.where(F.col("landed_at") <= F.lit(newest)), extra=["slice_path"])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    if newest is None:
        return spark.createDataFrame([], schema).select(*INCREMENT_COLUMNS)
    folder = tables.write(rows.hint("rebalance", "dataset"))
    marks = tables.write(spark.createDataFrame([(newest,)], "mark timestamp"))
    tables.commit({"clean": folder, "marks": marks})
    return tables.open(folder, schema=schema).select(*INCREMENT_COLUMNS)


# -- checks and quarantine -------------------------------------------------------------

def null_report_clean(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per clean column that feeds a not-null target column, with the row count."""
    records = playlist_records(spark, root)
    clean = entries(records.withColumnRenamed("pid", "playlist_id")
                    .withColumnRenamed("name", "playlist_name"),
                    ["playlist_id", "playlist_name"],
                    ["track_uri", "track_name", "artist_uri", "artist_name"]).select(
        "playlist_id", "playlist_name", F.col("track_uri").alias("track_id"), "track_name",
        F.col("artist_uri").alias("artist_id"), "artist_name")
    cols = ["playlist_id", "playlist_name", "track_id", "track_name", "artist_id", "artist_name"]
    counts = clean.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`, `_rows`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, n_nulls, n_rows)")


def quarantine_flags(records: DataFrame) -> DataFrame:
    """Every problem flag of each raw record; see :func:`quarantine_bad_records`."""
    entry_key_null = F.exists("tracks", lambda e: e["track_uri"].isNull() | e["artist_uri"].isNull())
    entry_name_null = F.exists("tracks", lambda e: e["track_name"].isNull() | e["artist_name"].isNull())
    return records.select(
        "*",
        F.col("pid").isNull().alias("null_pid"),
        (F.col("pid").isNotNull() & ((F.col("pid") < INT_MIN) | (F.col("pid") > INT_MAX)))
        .alias("pid_out_of_range"),
        F.col("name").isNull().alias("null_name"),
        (~has_entries("tracks")).alias("no_tracks"),
        F.coalesce(entry_key_null, F.lit(False)).alias("null_entry_key"),
        F.coalesce(entry_name_null, F.lit(False)).alias("null_entry_name"),
    )


FLAG_COLUMNS = ["null_pid", "pid_out_of_range", "null_name", "no_tracks", "null_entry_key",
                "null_entry_name"]


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Flag every record that cannot be loaded cleanly and write it whole to quarantine."""
    flagged = quarantine_flags(playlist_records(spark, root))
    any_flag = F.lit(False)
    for c in FLAG_COLUMNS:
        any_flag = any_flag | F.col(c)
    folder = work_dir(spark, "quarantine")
    bad = flagged.where(any_flag)
    bad.hint("rebalance", "dataset").write.mode("errorifexists").partitionBy("dataset").parquet(f"{folder}/quarantine")
    # read back with the written schema, so dataset folders such as 00302 stay text
    written = spark.read.schema(bad.schema).parquet(f"{folder}/quarantine")
    return written.select("slice_path", "dataset", "pid", *FLAG_COLUMNS)


# -- run queue and JDBC ----------------------------------------------------------------

def process_run_requests(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Serve run triggers one at a time in trigger order and report each one.

    The request queue is control data (one row per trigger), so it is read to
    the driver; each request then runs as its own set of Spark jobs.  The clean
    rows of all requested datasets are written once, one folder for each, so
    that a request reads its own dataset only.
    """
    records = playlist_records(spark, root)
    requests = (run_requests(spark, root)
                .orderBy("requested_at", "request_id")
                .select("request_id", "dataset", "overwrite").collect())
    asked = spark.createDataFrame([(r["dataset"],) for r in requests], "dataset string")
    known = {r["dataset"]: i for i, r in enumerate(
        records.select("dataset").join(asked, "dataset", "left_semi").distinct().collect())}
    numbers = spark.createDataFrame(list(known.items()), "dataset string, number int")
    rows = clean_rows(records.join(F.broadcast(numbers), "dataset", "left_semi")).join(F.broadcast(numbers), "dataset")
    folder = work_dir(spark, "requested-rows")
    rows.hint("rebalance", "number").write.partitionBy("number").parquet(folder)
    requested = spark.read.schema(rows.schema).parquet(folder)
    lake = Lake(spark, lake_root) if lake_root else _lake(spark, "requests")
    target = _target(spark, lake)
    report = []
    for req in requests:
        name = req["dataset"]
        if name not in known:
            report.append((req["request_id"], name, "no_such_dataset", 0))
            continue
        written = normalize.load_clean_rows(requested.where(F.col("number") == known[name]), lake, name, target,
                                            req["overwrite"] or "dynamic")
        report.append((req["request_id"], name, "loaded", written.count()))
    return spark.createDataFrame(
        report, "request_id bigint, dataset string, status string, n_clean_rows bigint")


def write_targets_jdbc(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET,
                       url: str | None = None) -> DataFrame:
    """Append the checked targets of one dataset to a database enforcing the constraints.

    Without ``url`` an in-process in-memory Derby database is used, which
    only a local-mode session can share with its tasks.  The job then
    appends the artists a second time without a reset, which the database
    must reject on its primary key with the counts unchanged; the counts are
    read back.
    """
    records = playlist_records(spark, root)
    clean = clean_rows(records.where(F.col("dataset") == F.lit(dataset)))
    accepted, _ = normalize.split_quarantine(clean)
    target = JdbcTarget(spark, url or derby_memory_url(), num_partitions=4, batch_size=2000)
    folders = target.stage(dedupe.extract_targets(accepted))
    staged = target.staged(folders)
    target.replace(folders)
    loaded = table_counts(target, ["artists", "tracks", "playlists", "edges"]).collect()
    if staged["artists"].limit(1).count():
        try:
            target.append("artists", staged["artists"])
        except Exception as exc:
            if not re.search("duplicate key|unique constraint|primary key", str(exc), re.IGNORECASE):
                raise
        else:
            raise RuntimeError("the database accepted artists twice; its primary key is missing")
    after = table_counts(target, ["artists", "tracks", "playlists", "edges"])
    if sorted(map(tuple, after.collect())) != sorted(map(tuple, loaded)):
        raise RuntimeError("a rejected append changed the target")
    return after


def update_database_in_place(spark: SparkSession, root: str,
                             since: dt.datetime = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc),
                             url: str | None = None) -> DataFrame:
    """Load the tables as they stood at ``since`` into a database, then bring it up to date by row changes.

    All changes take effect in one transaction.  Without ``url`` an in-memory Derby
    database is used, which only a local-mode session can share with its tasks.
    Returns the changes.
    """
    records = playlist_records(spark, root)
    target = JdbcTarget(spark, url or derby_memory_url(), num_partitions=4, batch_size=2000)
    loaded = target.stage(database_changes.current_tables(records.where(F.col("landed_at") <= F.lit(since))))
    target.replace(loaded)
    old, new = target.staged(loaded), target.staged(target.stage(database_changes.current_tables(records)))
    changes = {name: materialize(database_changes.table_changes(name, old[name], new[name]), f"changes-{name}") for name in old}
    target.apply(changes)
    return database_changes.listed(changes)


def export_targets_for_postgres(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET,
                                out: str | None = None) -> DataFrame:
    """The four tables of one dataset as PostgreSQL load files under ``out``, with the script that loads them."""
    records = playlist_records(spark, root).where(F.col("dataset") == F.lit(dataset))
    return postgres.export_targets(spark, clean_rows(records), out or work_dir(spark, "postgres"))


def merge_dataset_into_catalog(spark: SparkSession, root: str,
                               dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Upsert one delivery into a catalog built from all the other deliveries."""
    from trackbase.plans.catalog_merge import merge_dataset_into_catalog as merge
    return merge(spark, playlist_records(spark, root), work_dir(spark, "catalog"), dataset)


def withdraw_dataset_from_catalog(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET,
                                  catalog_root: str | None = None) -> DataFrame:
    """Take one delivery back out of a catalog of all deliveries; what changes and what stays, per table.

    Without ``catalog_root`` the catalog is built first.
    """
    catalog = DeliveryCatalog(spark, catalog_root or work_dir(spark, "catalog"))
    if not catalog_root:
        catalog.add(playlist_records(spark, root))
    return catalog.withdraw(dataset)


def load_merged_recordings(spark: SparkSession, root: str) -> DataFrame:
    """All deliveries in the four target tables with one track per recording; which tracks became which."""
    lake = _lake(spark, "merged_recordings")
    return recordings.load_merged_recordings(playlist_records(spark, root), lake, _target(spark, lake))
