"""Small hand-written playlist slices and records used by the tests (all content invented)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession

from trackbase.sources.tables import RECORD_COLUMNS, TRACKS_TYPE

GOLDEN_SLICE = {
    "note": "ignored",
    "playlists": [
        {"pid": 0, "name": "road", "extra": True, "tracks": [
            {"track_uri": "t1", "track_name": "One", "artist_uri": "a1", "artist_name": "Ann"},
            {"track_uri": "t2", "track_name": "Two", "artist_uri": "a1", "artist_name": "Ann"},
            {"track_uri": "t1", "track_name": "One", "artist_uri": "a1", "artist_name": "Ann"}]},
        {"pid": 1, "name": "road", "tracks": [
            {"track_uri": "t2", "track_name": "Deux", "artist_uri": "a2", "artist_name": "Bo"},
            {"track_uri": "t3", "track_name": "Três", "artist_uri": "a1", "artist_name": "Anne"}]},
        {"pid": 2, "name": "empty", "tracks": []},
        {"pid": 3, "name": "missing"},
    ],
}

RECORD_SCHEMA = ("slice_path string, landed_at timestamp, dataset string, pid bigint, name string, "
                 f"collaborative string, modified_at bigint, num_followers bigint, "
                 f"description string, tracks {TRACKS_TYPE}")


def write_slice(root: str, dataset: str, name: str, doc, pretty: bool = False,
                cut: int | None = None) -> str:
    folder = os.path.join(root, f"dataset={dataset}")
    os.makedirs(folder, exist_ok=True)
    text = json.dumps(doc, indent=2 if pretty else None, ensure_ascii=False)
    if cut is not None:
        text = text[:cut]
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def entry(track, name=None, artist=None, artist_name=None, album=None, duration=None, pos=0):
    return (pos, track, name, artist, artist_name, album, None, duration)


def records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Record rows with defaults for the columns a test does not care about."""
    base = dict(slice_path="raw/dataset=a/s.json", landed_at=dt.datetime(2026, 5, 1),
                dataset="a", pid=None, name=None, collaborative="false", modified_at=0,
                num_followers=0, description=None, tracks=[])
    full = [tuple({**base, **r}[c] for c in RECORD_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RECORD_SCHEMA)
