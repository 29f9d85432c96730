"""Profiles of deliveries and records: sizes, gaps, conflicts, duplicates and versions.

Every function takes the record table (one row per playlist object) and
returns a small report.  They are single aggregations or a pair of them;
``countDistinct`` is planned by Spark as a two-level aggregate, so a dataset
or key holding a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackbase.functions.records import (broadcast_if_small, entries, entry_fields, latest_versions, n_entries,
                                         n_rows, version_rank_key)
from trackbase.functions.text import nfc_fold, nfkc_fold
from trackbase.session import materialize

def dataset_summary(records: DataFrame) -> DataFrame:
    """Files, records, playlists, entries, tracks, artists and landing span per dataset."""
    per_record = records.groupBy("dataset").agg(
        F.countDistinct("slice_path").alias("n_files"),
        n_rows().alias("n_records"),
        F.countDistinct("pid").alias("n_playlists"),
        F.sum(n_entries()).cast("bigint").alias("n_entries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    per_entry = entries(records, ["dataset"], ["track_uri", "artist_uri"]).groupBy("dataset").agg(
        F.countDistinct("track_uri").alias("n_tracks"),
        F.countDistinct("artist_uri").alias("n_artists"))
    return (per_record.join(per_entry, "dataset", "left")
            .select("dataset", "n_files", "n_records", "n_playlists", "n_entries",
                    F.coalesce("n_tracks", F.lit(0)).alias("n_tracks"),
                    F.coalesce("n_artists", F.lit(0)).alias("n_artists"),
                    "first_landed_at", "last_landed_at"))


def entry_quality_by_dataset(records: DataFrame) -> DataFrame:
    """Records, records without entries, entries and missing entry fields per dataset."""
    per_record = records.groupBy("dataset").agg(
        n_rows().alias("n_records"),
        F.count_if(n_entries() == 0).alias("n_no_tracks"))
    fields = ["track_uri", "track_name", "artist_uri", "artist_name", "album_uri", "duration_ms"]
    per_entry = entries(records, ["dataset"], fields).groupBy("dataset").agg(
        n_rows().alias("n_entries"),
        *[F.count_if(F.col(f).isNull()).alias(f"null_{f}") for f in fields])
    out = per_record.join(per_entry, "dataset", "left")
    return out.select("dataset", "n_records", "n_no_tracks",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ["n_entries"] + [f"null_{f}" for f in fields]])


def playlist_length_histogram(records: DataFrame, width: int = 10) -> DataFrame:
    """Records per dataset and length bucket of ``width`` entries."""
    bucket = (F.floor(n_entries() / width) * width).cast("int")
    return records.groupBy("dataset", bucket.alias("bucket_start")).agg(n_rows().alias("n_records"))


def album_track_counts(records: DataFrame) -> DataFrame:
    """Distinct tracks, distinct playlists and entries per album."""
    return (entries(records, ["pid"], ["track_uri", "album_uri"]).where(F.col("album_uri").isNotNull())
            .groupBy(F.col("album_uri").alias("album_id"))
            .agg(F.countDistinct("track_uri").alias("n_tracks"),
                 F.countDistinct("pid").alias("n_playlists"),
                 n_rows().alias("n_entries")))


def track_name_conflicts(records: DataFrame) -> DataFrame:
    """Tracks with two or more exact names, with entry and null-name counts."""
    return (entries(records, [], ["track_uri", "track_name"]).where(F.col("track_uri").isNotNull())
            .groupBy(F.col("track_uri").alias("track_id"))
            .agg(F.countDistinct("track_name").alias("n_names"), n_rows().alias("n_entries"),
                 F.count_if(F.col("track_name").isNull()).alias("n_null_names"))
            .where("n_names >= 2"))


def track_artist_conflicts(records: DataFrame) -> DataFrame:
    """Tracks credited to two or more artists."""
    return (entries(records, [], ["track_uri", "artist_uri"]).where(F.col("track_uri").isNotNull())
            .groupBy(F.col("track_uri").alias("track_id"))
            .agg(F.countDistinct("artist_uri").alias("n_artists"), n_rows().alias("n_entries"))
            .where("n_artists >= 2"))


def artist_name_conflicts(records: DataFrame) -> DataFrame:
    """Artists with two or more exact names."""
    return (entries(records, [], ["artist_uri", "artist_name"]).where(F.col("artist_uri").isNotNull())
            .groupBy(F.col("artist_uri").alias("artist_id"))
            .agg(F.countDistinct("artist_name").alias("n_names"), n_rows().alias("n_entries"))
            .where("n_names >= 2"))


def track_name_variants_normalized(records: DataFrame) -> DataFrame:
    """Raw and normalised spelling counts for tracks with two or more raw names.

    Names are first reduced to distinct (track, name) pairs, so the Python
    normalisation runs once per spelling, not once per entry, in one pass.
    """
    pairs = (entries(records, [], ["track_uri", "track_name"])
             .where(F.col("track_uri").isNotNull() & F.col("track_name").isNotNull())
             .select("track_uri", "track_name").distinct())
    return (pairs.withColumn("norm", nfc_fold("track_name"))
            .groupBy(F.col("track_uri").alias("track_id"))
            .agg(n_rows().alias("n_raw_names"), F.countDistinct("norm").alias("n_normal_names"))
            .where("n_raw_names >= 2"))


def playlist_name_frequency(records: DataFrame) -> DataFrame:
    """How many playlists carry each title once case, spacing and Unicode form are folded."""
    latest = latest_versions(records, ["name"]).where(F.col("name").isNotNull())
    normal = latest.withColumn("name_norm", nfkc_fold("name")).where(F.col("name_norm") != "")
    return normal.groupBy("name_norm").agg(F.countDistinct("pid").alias("n_playlists"),
                                           F.countDistinct("name").alias("n_spellings"))


def exact_duplicate_records(records: DataFrame) -> DataFrame:
    """Groups of identical records (all columns, arrays element by element).

    Records are first fingerprinted (two independent hashes of all columns),
    so only a 12-byte key per record is shuffled to find fingerprints seen
    twice; just the records carrying those fingerprints are then grouped on
    all their columns, which keeps the result exact whatever the hashes do.
    The repeated fingerprints are counted first, so that all other records stay
    where they are read, however large the table is.
    """
    cols = records.columns
    keyed = records.select("*", F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"))
    repeated = materialize(keyed.groupBy("_h1", "_h2").agg(n_rows().alias("_n")).where("_n >= 2")
                           .select("_h1", "_h2"), "repeated-fingerprints")
    candidates = keyed.join(broadcast_if_small(repeated, repeated.count()), ["_h1", "_h2"], "left_semi").select(*cols)
    return (candidates.groupBy(*cols).agg(n_rows().alias("n_copies"))
            .where("n_copies >= 2").select("slice_path", "pid", "modified_at", "n_copies"))


def repeated_tracks_in_playlist(records: DataFrame) -> DataFrame:
    """Tracks occurring twice or more in one record; identical copies count once.

    A record can only qualify when its non-null track ids are not all
    distinct, which is checked on the record itself; only those records are
    deduplicated and exploded.
    """
    uris = F.filter("tracks.track_uri", lambda x: x.isNotNull())
    has_repeat = F.size(F.array_distinct(uris)) < F.size(uris)
    distinct = records.where(has_repeat).distinct().withColumn("_rid", F.monotonically_increasing_id())
    return (distinct.select("_rid", "slice_path", "pid", "modified_at",
                            F.explode("tracks.track_uri").alias("track_id"))
            .where(F.col("track_id").isNotNull())
            .groupBy("_rid", "slice_path", "pid", "modified_at", "track_id")
            .agg(n_rows().cast("int").alias("n_occurrences"))
            .where("n_occurrences >= 2").drop("_rid"))


def repeated_pids(records: DataFrame) -> DataFrame:
    """Playlist ids held by two or more records, with versions, datasets and names."""
    return (records.where(F.col("pid").isNotNull()).groupBy("pid")
            .agg(n_rows().alias("n_records"), F.countDistinct("modified_at").alias("n_versions"),
                 F.countDistinct("dataset").alias("n_datasets"),
                 F.countDistinct("name").alias("n_names"))
            .where("n_records >= 2"))


def late_files(records: DataFrame, hours: float = 24.0) -> DataFrame:
    """Files landing more than ``hours`` after the first file of their dataset."""
    files = records.groupBy("dataset", "slice_path").agg(F.min("landed_at").alias("landed_at"),
                                                         n_rows().alias("n_records"))
    first = files.groupBy("dataset").agg(F.min("landed_at").alias("_first"))
    delay = (F.unix_micros("landed_at") - F.unix_micros("_first")) / F.lit(3.6e9)
    return (files.join(first, "dataset").withColumn("delay_hours", delay.cast("double"))
            .where(F.col("delay_hours") > hours)
            .select("dataset", "slice_path", "landed_at", "delay_hours", "n_records"))


def stale_records(records: DataFrame, days: int = 365) -> DataFrame:
    """Records last edited more than ``days`` days before they landed, with their age."""
    age_us = F.unix_micros("landed_at") - F.col("modified_at") * F.lit(1_000_000)
    return (records.where(age_us > F.lit(days * 86400 * 1_000_000))
            .select("slice_path", "dataset", "pid", "modified_at", "landed_at",
                    F.floor(age_us / F.lit(86400 * 1_000_000)).cast("int").alias("age_days")))


def latest_playlist_versions(records: DataFrame) -> DataFrame:
    """The latest version of every pid with its number of records."""
    packed = F.struct("dataset", "slice_path", "modified_at", "name",
                      n_entries().alias("n_entries"))
    return (records.where(F.col("pid").isNotNull()).groupBy("pid")
            .agg(F.min_by(packed, version_rank_key()).alias("v"), n_rows().alias("n_versions"))
            .select("pid", "v.*", "n_versions"))


def playlist_snapshot_as_of(records: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The latest version of every pid among records landed by ``as_of``."""
    seen = records.where(F.col("landed_at") <= F.lit(as_of))
    return latest_versions(seen, ["name", "modified_at", "dataset",
                                  n_entries().alias("n_entries")])


def _distinct_non_null(path: str) -> F.Column:
    return F.size(F.array_distinct(F.filter(path, lambda x: x.isNotNull())))


def playlist_stats(records: DataFrame) -> DataFrame:
    """Counts and duration of each playlist's latest version.

    The figures are computed per record first, so only a handful of numbers
    per record reach the aggregation that picks the latest version.
    """
    durations = F.filter("tracks.duration_ms", lambda x: x.isNotNull())
    per_record = records.select(
        "pid", "modified_at", "landed_at", "slice_path", "name",
        n_entries().alias("num_tracks"),
        F.coalesce(_distinct_non_null("tracks.track_uri"), F.lit(0)).cast("int").alias("num_distinct_tracks"),
        F.coalesce(_distinct_non_null("tracks.artist_uri"), F.lit(0)).cast("int").alias("num_artists"),
        F.coalesce(_distinct_non_null("tracks.album_uri"), F.lit(0)).cast("int").alias("num_albums"),
        F.when(F.size(durations) > 0,
               F.aggregate(durations, F.lit(0).cast("bigint"), lambda a, x: a + x))
        .alias("duration_ms"),
        "num_followers")
    latest = (per_record.where(F.col("pid").isNotNull()).groupBy("pid")
              .agg(F.min_by(F.struct("num_tracks", "num_distinct_tracks", "num_artists", "num_albums",
                                     "duration_ms", "num_followers"),
                            version_rank_key(F.col("num_tracks"))).alias("v")))
    return latest.select("pid", "v.*")


def edges_with_positions(records: DataFrame) -> DataFrame:
    """Per latest version and track: first index and number of occurrences.

    Repeats are counted inside each playlist, on its entries sorted by track,
    so a task holds one playlist at a time.
    """
    placed = F.transform("uris", lambda uri, i: F.struct(uri.alias("track_id"), i.alias("idx")))
    latest = latest_versions(records, [F.col("tracks.track_uri").alias("uris")]).select(
        "pid", F.array_sort(F.filter(placed, lambda e: e["track_id"].isNotNull())).alias("placed"))
    runs = latest.select("pid", F.size("placed").alias("n"), F.filter(
        F.transform("placed", lambda e, at: F.struct(
            e["track_id"].alias("track_id"), e["idx"].alias("first_idx"), at.alias("at"),
            F.get("placed", at - 1)["track_id"].alias("before"))),
        lambda e: ~e["track_id"].eqNullSafe(e["before"])).alias("runs"))
    return runs.select("pid", F.inline(F.transform("runs", lambda e, k: F.struct(
        e["track_id"].alias("track_id"), e["first_idx"].alias("first_idx"),
        (F.coalesce(F.get("runs", k + 1)["at"], F.col("n")) - e["at"]).alias("n_occurrences")))))


def playlist_edit_diff(records: DataFrame) -> DataFrame:
    """Tracks added and removed between consecutive versions of each playlist."""
    track_set = F.array_distinct(F.coalesce(F.filter("tracks.track_uri", lambda x: x.isNotNull()),
                                            F.array().cast("array<string>")))
    per_record = records.where(F.col("pid").isNotNull()).select(
        "pid", "modified_at", version_rank_key().alias("k"), track_set.alias("tracks_set"))
    versions = (per_record.groupBy("pid", "modified_at")
                .agg(F.min_by("tracks_set", "k").alias("tracks_set")))
    w = Window.partitionBy("pid").orderBy(F.col("modified_at").asc_nulls_first())
    pairs = (versions.select("pid", F.lag("modified_at").over(w).alias("from_modified_at"),
                             F.col("modified_at").alias("to_modified_at"),
                             F.lag("tracks_set").over(w).alias("before"),
                             F.col("tracks_set").alias("after"),
                             F.row_number().over(w).alias("_n"))
             .where(F.col("_n") > 1))
    changes = F.concat(
        F.transform(F.array_except("after", "before"),
                    lambda t: F.struct(t.alias("track_id"), F.lit("added").alias("change"))),
        F.transform(F.array_except("before", "after"),
                    lambda t: F.struct(t.alias("track_id"), F.lit("removed").alias("change"))))
    return (pairs.select("pid", "from_modified_at", "to_modified_at", F.explode(changes).alias("c"))
            .select("pid", "from_modified_at", "to_modified_at", "c.track_id", "c.change"))


def new_tracks_per_dataset(records: DataFrame) -> DataFrame:
    """Distinct tracks per dataset and how many were first seen in it."""
    rows = entries(records, ["dataset", "landed_at"], ["track_uri"])
    per_dataset = rows.groupBy("dataset").agg(F.countDistinct("track_uri").alias("n_tracks"))
    first = (rows.where(F.col("track_uri").isNotNull()).groupBy("track_uri")
             .agg(F.min(F.struct("landed_at", "dataset")).alias("f"))
             .groupBy(F.col("f.dataset").alias("dataset")).agg(n_rows().alias("n_new_tracks")))
    return (per_dataset.join(first, "dataset", "left")
            .select("dataset", "n_tracks", F.coalesce("n_new_tracks", F.lit(0)).alias("n_new_tracks")))


def new_ids_in_dataset(records: DataFrame, dataset: str) -> DataFrame:
    """Ids of one dataset's clean rows that no other dataset's clean rows carry."""
    rows = records.select("dataset", "pid", F.explode(entry_fields(["track_uri", "artist_uri"])).alias("e")) \
        .select("dataset", "pid", "e.*")
    in_d = F.col("dataset") == F.lit(dataset)
    ids = rows.select(
        in_d.alias("in_d"),
        F.explode(F.array(
            F.struct(F.lit("track").alias("kind"), F.col("track_uri").alias("id")),
            F.struct(F.lit("artist").alias("kind"), F.col("artist_uri").alias("id")),
            F.struct(F.lit("playlist").alias("kind"), F.col("pid").cast("string").alias("id")),
        )).alias("k")).select("in_d", "k.kind", "k.id").where(F.col("id").isNotNull())
    return (ids.groupBy("kind", "id").agg(F.bool_and("in_d").alias("only_d"))
            .where("only_d").select("kind", "id"))


def dataset_overlap(records: DataFrame) -> DataFrame:
    """Shared distinct tracks for each pair of datasets that share any.

    One pass over the entries builds, per track, the sorted set of datasets
    holding it (at most the number of datasets); dataset sizes and pair
    counts both come from that table, so the entries are scanned once.
    """
    per_track = (entries(records, ["dataset"], ["track_uri"]).where(F.col("track_uri").isNotNull())
                 .groupBy("track_uri").agg(F.array_sort(F.collect_set("dataset")).alias("ds"))
                 .persist())
    sizes = per_track.select(F.explode("ds").alias("dataset")).groupBy("dataset").agg(n_rows().alias("n"))
    pairs = F.flatten(F.transform(
        "ds", lambda a, i: F.transform(F.slice("ds", i + 2, F.size("ds")),
                                       lambda b: F.struct(a.alias("dataset_a"), b.alias("dataset_b")))))
    shared = (per_track.select(F.explode(pairs).alias("p"))
              .groupBy("p.dataset_a", "p.dataset_b").agg(n_rows().alias("n_shared")))
    return (shared.join(sizes.select(F.col("dataset").alias("dataset_a"), F.col("n").alias("n_a")),
                        "dataset_a")
            .join(sizes.select(F.col("dataset").alias("dataset_b"), F.col("n").alias("n_b")),
                  "dataset_b")
            .select("dataset_a", "dataset_b", "n_shared", "n_a", "n_b"))


def track_name_history(records: DataFrame) -> DataFrame:
    """Every spelling of every track with its first and last landing time.

    The current spelling is picked with a window per track over its distinct
    spellings (a handful of rows per track, whatever the number of entries).
    """
    names = (entries(records, ["landed_at"], ["track_uri", "track_name"])
             .where(F.col("track_uri").isNotNull() & F.col("track_name").isNotNull())
             .groupBy(F.col("track_uri").alias("track_id"), "track_name")
             .agg(F.min("landed_at").alias("first_seen"), F.max("landed_at").alias("last_seen"),
                  n_rows().alias("n_entries")))
    w = Window.partitionBy("track_id").orderBy(F.desc("last_seen"), F.desc("n_entries"),
                                               F.asc("track_name"))
    return names.withColumn("is_current", F.row_number().over(w) == 1)
