"""Report and analytics jobs over the record table, each runnable as ``job(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.operators import communities, graph, popularity, profiling, similarity, sketches
from trackbase.sources.tables import playlist_records

UTC = dt.timezone.utc


def _records(spark: SparkSession, root: str) -> DataFrame:
    return playlist_records(spark, root)


# -- deliveries and record quality --------------------------------------------------------

def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per delivery: files, records, playlists, entries, tracks, artists, time span."""
    return profiling.dataset_summary(_records(spark, root))


def entry_quality_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Records, entries and missing entry fields per dataset."""
    return profiling.entry_quality_by_dataset(_records(spark, root))


def playlist_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Record lengths per dataset in buckets of ten entries."""
    return profiling.playlist_length_histogram(_records(spark, root))


def album_track_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tracks, playlists and entries per album."""
    return profiling.album_track_counts(_records(spark, root))


def track_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tracks delivered under two or more exact names."""
    return profiling.track_name_conflicts(_records(spark, root))


def track_artist_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tracks credited to two or more artists."""
    return profiling.track_artist_conflicts(_records(spark, root))


def artist_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Artists delivered under two or more exact names."""
    return profiling.artist_name_conflicts(_records(spark, root))


def track_name_variants_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Raw versus normalised spellings for tracks with several names."""
    return profiling.track_name_variants_normalized(_records(spark, root))


def playlist_name_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Playlists per normalised title of their latest version."""
    return profiling.playlist_name_frequency(_records(spark, root))


def exact_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once as identical copies."""
    return profiling.exact_duplicate_records(_records(spark, root))


def repeated_tracks_in_playlist(spark: SparkSession, root: str) -> DataFrame:
    """Tracks occurring more than once inside one record."""
    return profiling.repeated_tracks_in_playlist(_records(spark, root))


def repeated_pids(spark: SparkSession, root: str) -> DataFrame:
    """Playlist ids in more than one record, with their versions, datasets and names."""
    return profiling.repeated_pids(_records(spark, root))


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """Files landing more than a day after the first file of their delivery."""
    return profiling.late_files(_records(spark, root))


def stale_records(spark: SparkSession, root: str) -> DataFrame:
    """Records last edited more than a year before they landed."""
    return profiling.stale_records(_records(spark, root))


def new_tracks_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Tracks per delivery and how many were first seen in it."""
    return profiling.new_tracks_per_dataset(_records(spark, root))


def new_ids_in_dataset(spark: SparkSession, root: str, dataset: str = "first-10") -> DataFrame:
    """Track, artist and playlist ids of one dataset that no other dataset has."""
    return profiling.new_ids_in_dataset(_records(spark, root), dataset)


def dataset_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tracks shared by each pair of deliveries."""
    return profiling.dataset_overlap(_records(spark, root))


def track_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Each spelling of each track with the landing times it was first and last seen."""
    return profiling.track_name_history(_records(spark, root))


# -- versions ---------------------------------------------------------------------------

def latest_playlist_versions(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every playlist id and how many records it has."""
    return profiling.latest_playlist_versions(_records(spark, root))


def playlist_snapshot_as_of(spark: SparkSession, root: str,
                            as_of: dt.datetime = dt.datetime(2026, 8, 1, tzinfo=UTC)) -> DataFrame:
    """The playlist table as it stood at ``as_of``, from files landed by then."""
    return profiling.playlist_snapshot_as_of(_records(spark, root), as_of)


def playlist_stats(spark: SparkSession, root: str) -> DataFrame:
    """Track, artist and album counts and total duration of each latest version."""
    return profiling.playlist_stats(_records(spark, root))


def edges_with_positions(spark: SparkSession, root: str) -> DataFrame:
    """Playlist-track pairs of latest versions with first position and repeat count."""
    return profiling.edges_with_positions(_records(spark, root))


def playlist_edit_diff(spark: SparkSession, root: str) -> DataFrame:
    """Tracks added and removed between consecutive versions of each playlist."""
    return profiling.playlist_edit_diff(_records(spark, root))


# -- popularity and similarity ----------------------------------------------------------

def track_popularity_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 100 tracks found in the most playlists."""
    return popularity.track_popularity_top_k(_records(spark, root), 100)


def artist_popularity_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The 100 artists found in the most playlists."""
    return popularity.artist_popularity_top_k(_records(spark, root), 100)


def track_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Track pairs sharing at least 20 playlists (latest versions)."""
    return popularity.track_cooccurrence(_records(spark, root), 20)


def artist_co_playlist_graph(spark: SparkSession, root: str) -> DataFrame:
    """Artist pairs sharing at least 10 playlists (all versions)."""
    return popularity.artist_co_playlist_graph(_records(spark, root), 10)


def artist_communities(spark: SparkSession, root: str) -> DataFrame:
    """Artists grouped by the playlists that they share: scenes and genres that the data doesn't name."""
    artists, links = communities.artist_links(spark.read.parquet(f"{root}/curated_playlists.parquet"))
    return communities.communities(artists, links).select(F.col("node").alias("artist_id"), "community")


def similar_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The ten most co-occurring tracks of each of the 100 most common tracks."""
    return popularity.similar_tracks(_records(spark, root), 100, 10)


def popularity_baseline_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For every playlist, the 100 most popular tracks it lacks."""
    return popularity.popularity_baseline_recommendations(_records(spark, root), 100)


def near_duplicate_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlist pairs with track-set Jaccard similarity of at least 0.8, found exactly."""
    return similarity.near_duplicate_pairs(_records(spark, root), 0.8, 5)


def approx_similar_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlist pairs with Jaccard of at least 0.9 through banded MinHash, verified exactly."""
    return similarity.minhash_similar_pairs(_records(spark, root), 0.9, 5) \
        .select("pid_a", "pid_b", "jaccard")


# -- sketches -------------------------------------------------------------------------

def approx_distinct_tracks_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct tracks per dataset."""
    return sketches.approx_distinct_tracks_per_dataset(_records(spark, root))


def approx_heavy_hitter_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks holding at least 1% of all entries, from merged Misra-Gries summaries."""
    return sketches.approx_heavy_hitter_tracks(_records(spark, root))


def approx_playlist_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of record lengths per dataset."""
    return sketches.approx_playlist_length_quantiles(_records(spark, root))


# -- graph ----------------------------------------------------------------------------

def playlist_track_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the playlist-track graph."""
    return graph.connected_components(graph.playlist_track_edges(_records(spark, root), repeats=True))


def track_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of tracks in the undirected playlist-track graph."""
    ranks = graph.pagerank(graph.playlist_track_edges(_records(spark, root)))
    return ranks.where(F.col("kind") == "t").select(F.col("node").alias("track_id"), "rank")


# -- models -----------------------------------------------------------------------------

def track_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Word2Vec vectors of tracks learned from playlist order."""
    from trackbase.operators.recommend import track_embeddings as embed
    return embed(_records(spark, root))


def playlist_continuation(spark: SparkSession, root: str) -> DataFrame:
    """50 further tracks for every playlist from an implicit-feedback ALS model."""
    from trackbase.operators.recommend import playlist_continuation as continue_
    return continue_(_records(spark, root))


def title_cold_start_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Top tracks per normalised playlist title, the lookup for title-only playlists."""
    from trackbase.operators.recommend import title_cold_start
    return title_cold_start(_records(spark, root))
