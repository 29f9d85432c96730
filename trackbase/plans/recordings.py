"""Loading a target with one track per recording.

Deliveries name the same recording by several track ids.  Tracks are one
recording when an artist has them under the same name, or when a chain of
such pairs links them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackbase.functions.records import clean_rows
from trackbase.functions.text import nfc_fold
from trackbase.operators.constraints import assert_valid
from trackbase.operators.dedupe import extract_artists, extract_edges, extract_playlists, extract_tracks
from trackbase.operators.graph import components
from trackbase.plans.lake import Lake
from trackbase.plans.normalize import split_quarantine
from trackbase.session import materialize


def same_recordings(tracks: DataFrame) -> DataFrame:
    """``track_id, recording_id`` for ``tracks(track_id, track_name, artist_id)`` without nulls.

    Names are compared without regard to case, spacing and how accents are
    composed.  A recording is named by its smallest track id.  All tracks of
    one artist and name are tied to the smallest of them, so a name shared by
    many gives as many links, not pairs.
    """
    named = tracks.select("track_id", "artist_id", nfc_fold("track_name").alias("name")).distinct()
    smallest = named.groupBy("artist_id", "name").agg(F.min("track_id").alias("a"))
    links = named.join(smallest, ["artist_id", "name"]).select("a", F.col("track_id").alias("b"))
    return components(links).select(F.col("node").alias("track_id"), F.col("component").alias("recording_id"))


def load_merged_recordings(records: DataFrame, lake: Lake, target) -> DataFrame:
    """Load all deliveries into ``target``, with a recording's id as the id of its tracks.

    Clean rows with a null value go to the lake's quarantine with their reason.  The
    target changes once, after all tables are written and pass the null, key and
    foreign key checks.  Returns ``track_id, recording_id, n_playlists``, the
    last being the number of playlists that hold any track of the recording.
    """
    lake.write_clean(clean_rows(records), "dynamic")
    accepted, quarantined = split_quarantine(lake.read_clean())
    lake.write_quarantine(quarantined)
    tracks = materialize(accepted.select("track_id", "track_name", "artist_id", "artist_name").distinct(), "delivered-tracks")
    recordings = materialize(same_recordings(tracks), "recordings")

    def merged(rows: DataFrame) -> DataFrame:
        return rows.join(recordings, "track_id").drop("track_id").withColumnRenamed("recording_id", "track_id")

    folders = target.stage({"artists": extract_artists(tracks), "playlists": extract_playlists(accepted),
                            "tracks": extract_tracks(merged(tracks)), "edges": extract_edges(merged(extract_edges(accepted)))})
    assert_valid(target.staged(folders))
    target.replace(folders)
    counts = target.read("edges").groupBy(F.col("track_id").alias("recording_id")).agg(F.count("*").alias("n_playlists"))
    return recordings.join(counts, "recording_id").select("track_id", "recording_id", "n_playlists")
