"""One row per key: the artists, tracks, playlists and edges of the target model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_one_per_key(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Deterministic ``dropDuplicates(keys)`` that prefers complete rows.

    Per key it keeps the smallest whole payload among the rows whose payload
    columns are all non-null, or the smallest row overall when none is
    complete.  The payload columns always come together from one input row.
    Repeated rows go first, in a hash aggregate that combines a hot key on the
    map side, so ``min`` over a struct sorts only the few variants of each key.
    The choice does not depend on the partitioning.
    """
    incomplete = F.lit(False)
    for c in payload:
        incomplete = incomplete | F.col(c).isNull()
    packed = F.struct(incomplete.alias("_incomplete"), *[F.col(c) for c in payload])
    return (df.select(*keys, *payload).distinct().groupBy(*keys).agg(F.min(packed).alias("_v"))
            .select(*keys, *[F.col("_v")[c].alias(c) for c in payload]))


def extract_artists(clean: DataFrame) -> DataFrame:
    """One row per ``artist_id`` with one of its names, non-null if any is."""
    return pick_one_per_key(
        clean.select(F.col("artist_id").alias("id"), F.col("artist_name").alias("name")),
        ["id"], ["name"])


def extract_tracks(clean: DataFrame) -> DataFrame:
    """One row per ``track_id``; name and artist come together from one entry."""
    return pick_one_per_key(
        clean.select(F.col("track_id").alias("id"), F.col("track_name").alias("name"),
                     "artist_id"),
        ["id"], ["name", "artist_id"])


def extract_playlists(clean: DataFrame) -> DataFrame:
    """One row per ``playlist_id`` with one of its names, non-null if any is."""
    return pick_one_per_key(
        clean.select(F.col("playlist_id").alias("id"), F.col("playlist_name").alias("name")),
        ["id"], ["name"])


def extract_edges(clean: DataFrame) -> DataFrame:
    """Distinct (playlist_id, track_id) pairs; positions and repeats are dropped."""
    return clean.select("playlist_id", "track_id").distinct()


def extract_targets(clean: DataFrame) -> dict[str, DataFrame]:
    """The four target tables derived from clean rows."""
    return {
        "artists": extract_artists(clean),
        "tracks": extract_tracks(clean),
        "playlists": extract_playlists(clean),
        "edges": extract_edges(clean).select("track_id", "playlist_id"),
    }
