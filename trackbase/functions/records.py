"""Column expressions over playlist records and their entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1
_LONG_MAX = 2 ** 63 - 1

# Entry fields carried by the clean table, renamed for the target model.
CLEAN_COLUMNS = ["playlist_id", "playlist_name", "track_id", "track_name", "artist_id",
                 "artist_name", "dataset"]


def playlist_id(pid: str | Column = "pid") -> Column:
    """``pid`` as an int; a value outside the int range fails the job.

    The check is explicit, so it holds whatever the session's ANSI setting.
    """
    c = F.col(pid) if isinstance(pid, str) else pid
    return (F.when(c.isNull() | c.between(INT_MIN, INT_MAX), c.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit("playlist id out of int range: "),
                                              c.cast("string"))).cast("int")))


def n_rows() -> Column:
    """Row count of a group, ``count(1)``."""
    return F.count(F.lit(1))


def n_entries(tracks: str = "tracks") -> Column:
    """Length of a tracks array, 0 when it is null or empty.

    Measured on the ``pos`` field array, so a scan needs to read only that
    nested column to count entries.
    """
    return F.coalesce(F.size(F.col(f"{tracks}.pos")), F.lit(0)).cast("int")


def has_entries(tracks: str = "tracks") -> Column:
    """True when ``tracks`` holds at least one element."""
    return F.col(tracks).isNotNull() & (F.size(tracks) > 0)


def version_rank_key(length: Column | None = None) -> Column:
    """Sort key whose *smallest* value is the latest version of a playlist.

    Latest means greatest ``modified_at`` (nulls count as oldest), then latest
    ``landed_at``, then smallest ``slice_path``.  Records still tied are told
    apart by more entries, then the smaller name, then more followers, so the
    pick never depends on partitioning.  Negating the numeric parts lets one
    ascending ``min``/``min_by`` pick the winner, which Spark pre-aggregates
    on the map side before the shuffle on ``pid``.  ``length`` defaults to the
    length of ``tracks``.
    """
    length = n_entries() if length is None else length
    return F.struct(
        F.coalesce(-F.col("modified_at"), F.lit(_LONG_MAX)).alias("m"),
        F.coalesce(-F.unix_micros("landed_at"), F.lit(_LONG_MAX)).alias("l"),
        F.col("slice_path").alias("s"),
        (-length).alias("n"),
        F.col("name").isNull().alias("nn"),
        F.col("name").alias("name"),
        F.coalesce(-F.col("num_followers"), F.lit(_LONG_MAX)).alias("f"),
    )


def latest_versions(records: DataFrame, payload: list[str | Column]) -> DataFrame:
    """One row per non-null ``pid``: the payload columns of its latest version.

    Uses ``min_by`` over :func:`version_rank_key`; a pid holding a large share
    of all records is combined map-side, so no single task sees all of it.
    Among exact ties any one record is kept.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in payload]
    packed = F.struct(*cols).alias("v")
    return (records.where(F.col("pid").isNotNull())
            .groupBy("pid")
            .agg(F.min_by(packed, version_rank_key()).alias("v"))
            .select("pid", "v.*"))


ENTRY_FIELDS = ["pos", "track_uri", "track_name", "artist_uri", "artist_name", "album_uri",
                "album_name", "duration_ms"]


def entry_fields(fields: list[str], tracks: str = "tracks") -> Column:
    """The array of entries narrowed to ``fields``.

    Zipping the field arrays (rather than exploding whole entries) lets the
    Parquet scan read only those nested columns.
    """
    return F.arrays_zip(*[F.col(f"{tracks}.{f}").alias(f) for f in fields])


def entries(records: DataFrame, keep: list[str], fields: list[str] | None = None) -> DataFrame:
    """One row per element of ``tracks`` (null or empty arrays give none).

    ``keep`` record columns are carried next to the requested entry
    ``fields`` (all eight by default) and ``idx``, the 0-based index of the
    element in its array.
    """
    fields = fields or ENTRY_FIELDS
    return records.select(*keep, F.posexplode(entry_fields(fields)).alias("idx", "e")).select(
        *keep, "idx", *[F.col("e")[f].alias(f) for f in fields])


def clean_rows(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The clean transform: one typed row per playlist entry, repeats kept.

    ``pid`` becomes an int; a value outside the int range fails the job
    instead of turning into a wrong id.  Nothing else is changed.
    Only the four entry fields the clean table keeps are read.
    """
    extra = extra or []
    flat = records.select(*extra, "pid", "name", "dataset", F.explode(
        entry_fields(["track_uri", "track_name", "artist_uri", "artist_name"])).alias("e"))
    return flat.select(
        *extra,
        playlist_id("pid").alias("playlist_id"),
        F.col("name").alias("playlist_name"),
        F.col("e.track_uri").alias("track_id"),
        F.col("e.track_name").alias("track_name"),
        F.col("e.artist_uri").alias("artist_id"),
        F.col("e.artist_name").alias("artist_name"),
        "dataset",
    )


def distinct_track_sets(records: DataFrame) -> DataFrame:
    """(pid, track) pairs of each playlist's latest version, non-null tracks only.

    Only the track-id array of each record travels through the aggregation.
    """
    latest = latest_versions(records, [F.col("tracks.track_uri").alias("uris")])
    return (latest.select("pid", F.explode(F.array_distinct("uris")).alias("track"))
            .where(F.col("track").isNotNull()))


def dense_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Consecutive int ids for the distinct values of ``col``, without a single-partition window.

    Values are hashed into buckets; each bucket is numbered locally and
    offset by the running size of the buckets before it (a few hundred rows
    of bucket sizes are all that is ranked globally).
    """
    n_buckets = 256
    bucketed = df.select(col, F.pmod(F.xxhash64(col), F.lit(n_buckets)).alias("_b"))
    local = bucketed.withColumn("_i", F.row_number().over(Window.partitionBy("_b").orderBy(col)) - 1)
    sizes = local.groupBy("_b").agg(n_rows().alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_o"))
    return (local.join(F.broadcast(offsets), "_b")
            .select(col, (F.col("_o") + F.col("_i")).cast("int").alias(out)))


BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, n_rows_bound: int) -> DataFrame:
    """Broadcast ``df`` when its row count bound is under ``BROADCAST_ROWS``, else leave it to AQE."""
    return F.broadcast(df) if n_rows_bound <= BROADCAST_ROWS else df
