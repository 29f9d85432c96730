"""Delivered ZIP files, with damaged ones made up for the test."""

import hashlib
import io
import json
import os
import struct
import warnings
import zipfile

import pyarrow.parquet as pq
import pytest

from tests.sql_check import data_root
from trackbase.plans import intake_jobs

TRACK = {"track_uri": "t1", "track_name": "One", "artist_uri": "a1", "artist_name": "Ann"}


def packed(members, damage=None, cut=None):
    """A ZIP file of (name, bytes) members; ``damage`` spoils the data of that position."""
    out = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        warnings.simplefilter("ignore")
        for name, data in members:
            z.writestr(name, data)
        infos = z.infolist()
    data = bytearray(out.getvalue())
    if damage is not None:
        at = infos[damage].header_offset
        begin = at + 30 + sum(struct.unpack("<HH", data[at + 26:at + 30]))
        data[begin + 2:begin + 6] = bytes(b ^ 0xFF for b in data[begin + 2:begin + 6])
    return bytes(data[:cut])


def a_slice(n, tracks=2):
    return json.dumps({"playlists": [{"pid": i, "name": f"p{i}", "tracks": [TRACK] * tracks} for i in range(n)]}).encode()


def delivered(spark, folder, zips, manifest=()):
    spark.createDataFrame([(f"deliveries/{n}.zip", len(c), c) for n, c in zips.items()],
                          "archive string, size_bytes long, content binary").write.parquet(f"{folder}/zip_files.parquet")
    spark.createDataFrame(list(manifest), "archive string, ordinal int, member_name string, size_bytes long, sha256 string"
                          ).write.parquet(f"{folder}/zip_manifest.parquet")
    return folder


def test_members_are_compared_with_their_list(spark, scratch):
    sha = lambda b: hashlib.sha256(b).hexdigest()
    members = [("data/", b""), ("a", b"one"), ("a", b"two" * 50), ("b", b"three" * 90), ("c", b"four"), ("d", b"five"), ("e", b"six")]
    name = "deliveries/x.zip"
    listed = [(name, 0, "data/", 0, None), (name, 1, "a", None, sha(b"one").upper()), (name, 2, "a", 150, sha(b"one")),
              (name, 3, "b", 1, None), (name, 4, "C", 4, sha(b"four")), (name, 5, "d", 5, None), (name, 9, "gone", 7, "00"),
              ("deliveries/late.zip", 0, "a", None, None), ("deliveries/cut.zip", 0, "a", 3, None)]
    root = delivered(spark, scratch, {"x": packed(members, damage=3), "cut": packed(members, cut=40)}, listed + listed[:2])
    got = {(r.archive, r.ordinal): tuple(r)[2:] for r in intake_jobs.zip_archive_members(spark, root).collect()}
    assert got == {
        (name, 0): ("data/", 0, sha(b""), "ok"), (name, 1): ("a", 3, sha(b"one"), "ok"),
        (name, 2): ("a", 150, sha(b"two" * 50), "content differs"), (name, 3): ("b", None, None, "damaged"),
        (name, 4): ("c", 4, sha(b"four"), "name differs"), (name, 5): ("d", 4, sha(b"five"), "content differs"),
        (name, 6): ("e", 3, sha(b"six"), "unlisted"), (name, 9): ("gone", None, None, "missing"),
        ("deliveries/late.zip", 0): ("a", None, None, "missing"), ("deliveries/cut.zip", None): (None, None, None, "unreadable")}


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_delivered_archives_load_as_plain_python_reads_them(spark, scratch, scale):
    want = []
    for row in pq.read_table(f"{data_root(scale)}/zip_files.parquet").to_pylist():
        dataset = row["archive"].rsplit("/")[-1][:-4]
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            found = {i.filename: archive.read(i) for i in archive.infolist() if i.filename.startswith("data/")
                     and not i.is_dir() and os.path.normpath(i.filename).startswith("data/")}
        except Exception:
            want.append((dataset, None, None, None, None))
            continue
        for name, data in found.items():
            try:
                playlists = json.loads(data)["playlists"]
                assert isinstance(playlists, list)
                counts = len(playlists), sum(len(p.get("tracks") or []) for p in playlists)
            except (ValueError, KeyError, TypeError, AssertionError):
                counts = None, None
            want.append((dataset, f"raw/dataset={dataset}/{name[5:]}", len(data), *counts))
    rows = intake_jobs.load_zip_deliveries(spark, data_root(scale), scratch).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)
