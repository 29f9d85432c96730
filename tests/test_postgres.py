"""Load files for PostgreSQL: decoding them gives the rows back, and the script loads all or nothing."""

import os
import re

import pyarrow.parquet as pq
import pytest

from tests.sql_check import data_root
from trackbase.plans import etl_jobs, postgres

CLEAN = ("playlist_id int, playlist_name string, track_id string, track_name string, artist_id string, "
         "artist_name string, dataset string")
DECODED = {"\\\\": "\\", "\\t": "\t", "\\n": "\n", "\\r": "\r"}


def decoded(line):
    """The fields of a line, read as COPY does."""
    return tuple(re.sub(r"\\.", lambda m: DECODED[m[0]], field) for field in line.split("\t"))


def loaded(folder):
    """The tables as the script's statements load them from the files it names."""
    tables, order = {}, []
    script = open(f"{folder}/load.sql", encoding="utf-8").read().splitlines()
    assert script[0] == "\\set ON_ERROR_STOP on" and script[1] == "BEGIN;" and script[-1] == "COMMIT;"
    for statement in script:
        if made := re.match(r"CREATE TABLE (\w+)", statement):
            order.append(made[1])
            tables[made[1]] = []
        elif copy := re.match(r"\\copy (\w+) \(([^)]*)\) FROM '([^']*)'", statement):
            with open(f"{folder}/{copy[3]}", encoding="utf-8", newline="\n") as lines:
                tables[copy[1]] += [decoded(line.removesuffix("\n")) for line in lines]
    assert order == ["artists", "playlists", "tracks", "edges"]
    return {name: sorted(rows) for name, rows in tables.items()}


def test_files_decode_to_the_same_rows(spark, scratch):
    odd = "tab\t back\\slash \\N \\. line\nreturn\r end  é"
    rows = [(1, odd, "t1", "One", "a1", "Ann", "d"), (1, odd, "t2\n", "\\", "a1", "Ann", "d"), (2, "", "t1", "One", "a1", "Ann", "d"),
            (3, "nul\0", "t9", "Nine", "a9", "Bo", "d"), (None, "x", "t8", "Eight", "a8", "Cy", "d")]
    lines = postgres.export_targets(spark, spark.createDataFrame(rows, CLEAN), scratch).collect()
    want = {"artists": [("a1", "Ann")], "playlists": [("1", odd), ("2", "")], "tracks": [("t1", "One", "a1"), ("t2\n", "\\", "a1")],
            "edges": [("t1", "1"), ("t1", "2"), ("t2\n", "1")]}
    assert loaded(scratch) == want
    assert sorted((r.table_name, decoded(r.line)) for r in lines) == sorted((t, r) for t, rs in want.items() for r in rs)
    aside = {r.track_id: r.reason for r in spark.read.parquet(f"{scratch}/set_aside").collect()}
    assert aside == {"t9": "nul_character_in_playlist_name", "t8": "null_playlist_id"}


def test_nothing_to_load_still_makes_the_tables(spark, scratch):
    assert postgres.export_targets(spark, spark.createDataFrame([], CLEAN), scratch).count() == 0
    assert loaded(scratch) == {"artists": [], "playlists": [], "tracks": [], "edges": []}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_a_dataset_is_exported_whole(spark, scratch, scale):
    etl_jobs.export_targets_for_postgres(spark, data_root(scale), out=scratch).count()
    accepted = [(str(r["pid"]), r["name"], t["track_uri"], t["track_name"], t["artist_uri"], t["artist_name"])
                for r in pq.read_table(f"{data_root(scale)}/playlist_records.parquet").to_pylist() if r["dataset"] == "first-10"
                for t in r["tracks"] or [] if r["pid"] is not None]
    accepted = {r for r in accepted if None not in r}
    tables = loaded(scratch)
    assert tables["edges"] == sorted({(r[2], r[0]) for r in accepted})
    for name, key, value in (("artists", 4, (5,)), ("playlists", 0, (1,)), ("tracks", 2, (3, 4))):
        assert [r[0] for r in tables[name]] == sorted({r[key] for r in accepted})
        assert set(tables[name]) <= {(r[key], *(r[i] for i in value)) for r in accepted}
    assert os.path.exists(f"{scratch}/load.sql")
