"""Tracks merged by recording against a direct computation."""

import unicodedata

import pyarrow.parquet as pq
import pytest

from tests.fixtures import entry
from trackbase.plans.recordings import load_merged_recordings, same_recordings

FIELDS = ["track_uri", "track_name", "artist_uri", "artist_name"]


def merge(tracks):
    """Smallest track id of each recording by plain union of ``(track, name, artist)``."""
    root, first = {}, {}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for track, name, artist in tracks:
        root.setdefault(track, track)
        form = " ".join(unicodedata.normalize("NFC", name).casefold().split())
        one, two = sorted((find(track), find(first.setdefault((artist, form), track))))
        root[two] = one
    return {track: find(track) for track in root}


def test_names_are_compared_without_case_spacing_and_accent_forms(spark):
    rows = [("t3", "Café  del Mar", "a"), ("t2", "cafe\u0301 DEL mar ", "a"), ("t2", "Other", "b"), ("t1", "OTHER", "b"),
            ("t4", "Café del Mar", "c"), ("t5", "cafe del mar", "a"), ("T5", "Straße", "d"), ("t6", "STRASSE", "d")]
    got = same_recordings(spark.createDataFrame(rows, "track_id string, track_name string, artist_id string"))
    assert {r.track_id: r.recording_id for r in got.collect()} == {
        "t1": "t1", "t2": "t1", "t3": "t1", "t4": "t4", "t5": "t5", "T5": "T5", "t6": "T5"}
