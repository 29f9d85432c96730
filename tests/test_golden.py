"""Golden slices and the edge cases of the normalisation, on rows the tests write."""

import json
import os
import zipfile

import pytest
from pyspark.errors.exceptions.captured import SparkRuntimeException

from tests.fixtures import GOLDEN_SLICE, entry, records
from trackbase.functions.records import clean_rows
from trackbase.operators import dedupe, reshape
from trackbase.plans.sinks import JdbcTarget, derby_memory_url, write_partitioned
from trackbase.sources import archive


def test_repeated_pid_does_not_multiply_rows(spark):
    recs = records(spark, [
        dict(pid=0, name="road", tracks=[entry("t1"), entry("t2"), entry("t1")]),
        dict(pid=0, name="road", slice_path="raw/dataset=a/s2.json", tracks=[entry("t9")]),
        dict(pid=1, name="x", tracks=None),
        dict(pid=2, name="y", tracks=[]),
    ])
    assert reshape.flatten_playlists(recs).count() == 4
    parts = reshape.relationalize(recs)
    assert parts["root"].count() == 4
    joined = reshape.join_parent_child(parts["root"], parts["root_tracks"])
    assert joined.count() == 4
    assert sorted(r.idx for r in joined.where("pid = 0").collect()) == [0, 0, 1, 2]


def test_identical_records_get_distinct_keys(spark):
    same = dict(pid=5, name="twin", tracks=[entry("t1")])
    parts = reshape.relationalize(records(spark, [same, same]))
    assert parts["root"].select("record_key").distinct().count() == 2
    assert parts["root_tracks"].count() == 2


def test_null_payload_loses_to_a_name(spark):
    clean = spark.createDataFrame([("a1", None), ("a1", "Ann"), ("a2", None)],
                                  "artist_id string, artist_name string")
    got = dict(dedupe.extract_artists(clean).collect())
    assert got == {"a1": "Ann", "a2": None}


def test_track_name_and_artist_come_from_one_row(spark):
    clean = spark.createDataFrame(
        [("t1", "B", None), ("t1", None, "a1"), ("t1", "C", "a2"), ("t2", None, None)],
        "track_id string, track_name string, artist_id string")
    got = {r.id: (r.name, r.artist_id) for r in dedupe.extract_tracks(clean).collect()}
    assert got == {"t1": ("C", "a2"), "t2": (None, None)}


def test_archive_member_selection_follows_archive_order(spark, scratch):
    members = spark.createDataFrame([
        ("d/x.zip", 0, "README", False, b"readme"),
        ("d/x.zip", 1, "data/", True, None),
        ("d/x.zip", 2, "data/b.json", False, b"{}"),
        ("d/x.zip", 3, "data/a.json", False, b"{}"),
        ("d/x.zip", 4, "data/../../outside.json", False, b"{}"),
        ("d/x.zip", 5, "__MACOSX/data/._a.json", False, b"\x00"),
    ], "archive string, ordinal int, member_name string, is_dir boolean, content binary")
    ranked = archive.select_archive_slices(members)
    assert [(r.member_name, r.rank) for r in ranked.orderBy("rank").collect()] == [
        ("data/b.json", 0), ("data/a.json", 1)]
    assert [r.member_name for r in archive.landing_members(members, 1).collect()] == ["data/b.json"]
    assert [r.member_name for r in archive.escaping_members(members).collect()] == ["data/../../outside.json"]


def test_repeated_member_name_lands_once_from_the_later_copy(spark, scratch):
    members = spark.createDataFrame([
        ("d/x.zip", 0, "data/a.json", False, b"old"),
        ("d/x.zip", 1, "data/a.json", False, b"new!"),
    ], "archive string, ordinal int, member_name string, is_dir boolean, content binary")
    landed = archive.land_members(archive.landing_members(members), scratch).collect()
    assert [(r.path, r.size_bytes) for r in landed] == [("raw/dataset=x/a.json", 4)]
    with open(os.path.join(scratch, "raw/dataset=x/a.json"), "rb") as fh:
        assert fh.read() == b"new!"


def test_zip_archives_are_listed_and_inflated_by_tasks(spark, scratch):
    path = os.path.join(scratch, "delivery-7.zip")
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("README.md", "hello")
        zf.writestr("data/s1.json", json.dumps(GOLDEN_SLICE))
        zf.writestr("data/s0.json", json.dumps({"playlists": []}))
    members = archive.list_archive_members(spark, [path], partitions=2)
    rows = sorted(members.collect(), key=lambda r: r.ordinal)
    assert [r.member_name for r in rows] == ["README.md", "data/s1.json", "data/s0.json"]
    assert rows[1].content == json.dumps(GOLDEN_SLICE).encode()
    recs = archive.read_archive_records(members)
    assert recs.count() == 4


def test_archive_with_a_non_slice_member_fails(spark):
    members = spark.createDataFrame([("d/x.zip", 0, "data/a.json", False, b"not json")],
                                    "archive string, ordinal int, member_name string, is_dir boolean, content binary")
    with pytest.raises(SparkRuntimeException, match="data/a.json"):
        archive.read_archive_records(members).count()


def test_dynamic_overwrite_keeps_other_datasets_static_does_not(spark, scratch):
    a = spark.createDataFrame([(1, "a"), (2, "a")], "x int, dataset string")
    b = spark.createDataFrame([(3, "b")], "x int, dataset string")
    write_partitioned(a, f"{scratch}/dyn")
    write_partitioned(b, f"{scratch}/dyn", overwrite="dynamic")
    assert sorted(r.x for r in spark.read.parquet(f"{scratch}/dyn").collect()) == [1, 2, 3]
    write_partitioned(a, f"{scratch}/st")
    write_partitioned(b, f"{scratch}/st", overwrite="static")
    assert sorted(r.x for r in spark.read.parquet(f"{scratch}/st").collect()) == [3]


def test_jdbc_target_enforces_keys_on_a_second_append(spark):
    target = JdbcTarget(spark, derby_memory_url(), num_partitions=2)
    target.reset()
    artists = spark.createDataFrame([("a1", "Ann"), ("a2", "Bo")], "id string, name string")
    target.append("artists", artists)
    with pytest.raises(Exception):
        target.append("artists", artists)
    assert target.read("artists").count() == 2
    playlists = spark.createDataFrame([(7, "road")], "id int, name string")
    tracks = spark.createDataFrame([("t1", "One", "a1")], "id string, name string, artist_id string")
    edges = spark.createDataFrame([(7, "t1")], "playlist_id int, track_id string")
    target.append("playlists", playlists)
    target.append("tracks", tracks)
    target.append("edges", edges)
    assert [tuple(r) for r in target.read("edges").select("track_id", "playlist_id").collect()] == [("t1", 7)]
    orphan = spark.createDataFrame([("t404", 7)], "track_id string, playlist_id int")
    with pytest.raises(Exception):
        target.append("edges", orphan)


def test_incremental_clean_resumes_from_its_mark(spark, scratch, small_root):
    from trackbase.plans import etl_jobs
    first = etl_jobs.incremental_clean_since(spark, small_root, state_dir=scratch)
    n_first = first.count()
    assert n_first > 0
    assert etl_jobs.incremental_clean_since(spark, small_root, state_dir=scratch).count() == 0
    from trackbase.plans.commits import CommittedTables
    assert CommittedTables(spark, scratch).read("clean", "playlist_id int").count() == n_first


def test_incremental_mark_covers_records_without_tracks(spark, scratch):
    import datetime as dt
    from trackbase.plans import etl_jobs
    late = dt.datetime(2026, 12, 1)
    records(spark, [dict(pid=1, landed_at=dt.datetime(2026, 10, 1), tracks=[entry("t1")]),
                    dict(pid=2, landed_at=late, tracks=None)]).write.parquet(f"{scratch}/playlist_records.parquet")
    assert etl_jobs.incremental_clean_since(spark, scratch, state_dir=f"{scratch}/state").count() == 1
    from trackbase.plans.commits import CommittedTables
    marks = CommittedTables(spark, f"{scratch}/state").read("marks", "mark timestamp")
    assert [r.mark for r in marks.collect()] == [late]


def test_incremental_run_stopped_before_its_commit_is_repeated_whole(spark, scratch, small_root, monkeypatch):
    from trackbase.plans import etl_jobs
    from trackbase.plans.commits import CommittedTables

    def stop(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(CommittedTables, "commit", stop)
        with pytest.raises(InterruptedError):
            etl_jobs.incremental_clean_since(spark, small_root, state_dir=scratch)
    n = etl_jobs.incremental_clean_since(spark, small_root, state_dir=scratch).count()
    assert n > 0 and CommittedTables(spark, scratch).read("clean", "playlist_id int").count() == n


def test_stopped_catalog_merge_is_repeated_whole(spark, scratch, monkeypatch):
    from trackbase.plans.catalog_merge import PlaylistCatalog
    from trackbase.plans.commits import CommittedTables
    catalog = PlaylistCatalog(spark, scratch)
    catalog.merge(records(spark, [dict(pid=1, modified_at=10, tracks=[entry("t1", artist="a1")])]))
    delivery = records(spark, [dict(pid=1, modified_at=20, dataset="b", tracks=[entry("t2", artist="a1")])])

    def stop(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(CommittedTables, "commit", stop)
        with pytest.raises(InterruptedError):
            catalog.merge(delivery)
    assert [r.track_id for r in catalog.read("edges").collect()] == ["t1"]
    got = {r.table_name: tuple(r)[1:] for r in catalog.merge(delivery).collect()}
    assert got == {"playlists": (0, 1, 1), "edges": (1, 0, 1), "tracks": (1, 0, 2), "artists": (0, 0, 1)}
    assert [r.track_id for r in catalog.read("edges").collect()] == ["t2"]


def test_curated_deliveries_load_whole_or_not_at_all(spark, scratch):
    from trackbase.plans import etl_jobs
    row = lambda track, artist, name="n": (track, name, artist, "A")
    spark.createDataFrame([
        (1, "a", "p", [row("t1", "a1")]), (2, "b", "q", [row("t2", "a2", None)]),
        (3, "c", "r", [row("t2", "a2"), row("t1", "a1")]), (4, "d", "s", [row("t2", "a2")]), (5, "e", "t", None),
    ], "playlist_id long, dataset string, title string, tracks array<struct<track_uri: string, track_name: string, "
       "artist_uri: string, artist_name: string>>").write.parquet(f"{scratch}/curated_playlists.parquet")
    assert [tuple(r) for r in etl_jobs.append_deliveries_to_target(spark, scratch).collect()] == [
        ("a", "loaded", 1, 1, 1, 1), ("b", "null value", 1, 1, 1, 1), ("c", "duplicate key", 1, 1, 1, 1),
        ("d", "loaded", 2, 2, 2, 2), ("e", "loaded", 2, 2, 2, 2)]


def test_statements_follow_the_database():
    from trackbase.plans.sinks import jdbc_ddl
    assert all("VARCHAR" not in s for s in jdbc_ddl("jdbc:postgresql://db/music").values())
    assert "TEXT" not in jdbc_ddl(derby_memory_url())["tracks"]


def test_repeated_catalog_merge_changes_nothing(spark, scratch, odd_root):
    from trackbase.plans.catalog_merge import PlaylistCatalog
    from trackbase.sources.tables import playlist_records
    recs = playlist_records(spark, odd_root)
    catalog = PlaylistCatalog(spark, scratch)
    catalog.merge(recs.where("dataset <> 'first-10'"))
    first = {r.table_name: r for r in catalog.merge(recs.where("dataset = 'first-10'")).collect()}
    again = {r.table_name: r for r in catalog.merge(recs.where("dataset = 'first-10'")).collect()}
    assert first["playlists"].n_inserted > 0
    assert all(r.n_inserted == 0 and r.n_replaced == 0 for r in again.values())
    assert {k: r.n_rows for k, r in again.items()} == {k: r.n_rows for k, r in first.items()}


def test_later_version_replaces_and_older_is_ignored(spark, scratch):
    from trackbase.plans.catalog_merge import PlaylistCatalog
    catalog = PlaylistCatalog(spark, scratch)
    catalog.merge(records(spark, [dict(pid=1, modified_at=10, tracks=[entry("t1", artist="a1")]),
                                  dict(pid=2, modified_at=10, tracks=[entry("t2", artist="a1")])]))
    got = {r.table_name: tuple(r)[1:] for r in catalog.merge(records(spark, [
        dict(pid=1, modified_at=20, dataset="b", tracks=[entry("t3", artist="a2")]),
        dict(pid=2, modified_at=5, dataset="b", tracks=[entry("t9", artist="a9")]),
        dict(pid=3, modified_at=1, dataset="b", tracks=[entry("t1", artist="a1")])])).collect()}
    assert got == {"artists": (1, 0, 2), "tracks": (1, 0, 3), "playlists": (1, 1, 3),
                   "edges": (2, 0, 3)}
    edges = sorted(tuple(r) for r in catalog.read("edges").select("pid", "track_id").collect())
    assert edges == [(1, "t3"), (2, "t2"), (3, "t1")]


def test_playlist_id_out_of_int_range_fails_even_without_ansi(spark):
    recs = records(spark, [dict(pid=2 ** 40, name="big", tracks=[entry("t1")])])
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="out of int range"):
            clean_rows(recs).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert clean_rows(records(spark, [dict(pid=7, tracks=[entry("t1")])])).first().playlist_id == 7


def test_quarantine_keeps_digit_dataset_names(spark, scratch):
    from trackbase.plans import etl_jobs
    recs = records(spark, [dict(pid=None, name="x", dataset="00302", tracks=[entry("t1")])])
    recs.write.parquet(f"{scratch}/playlist_records.parquet")
    got = etl_jobs.quarantine_bad_records(spark, scratch).collect()
    assert [(r.dataset, r.null_pid) for r in got] == [("00302", True)]


def test_late_and_stale_boundaries_are_strict(spark):
    import datetime as dt
    from trackbase.operators import profiling
    t0 = dt.datetime(2026, 5, 1)
    recs = records(spark, [
        dict(slice_path="raw/dataset=a/0.json", landed_at=t0, pid=1, modified_at=int(
            (t0 - dt.datetime(1970, 1, 1)).total_seconds()) - 365 * 86400),
        dict(slice_path="raw/dataset=a/1.json", landed_at=t0 + dt.timedelta(hours=24), pid=2,
             modified_at=int((t0 - dt.datetime(1970, 1, 1)).total_seconds()) - 365 * 86400 - 1),
        dict(slice_path="raw/dataset=a/2.json", landed_at=t0 + dt.timedelta(hours=24, seconds=1), pid=3,
             modified_at=0),
    ])
    late = [r.slice_path for r in profiling.late_files(recs).collect()]
    assert late == ["raw/dataset=a/2.json"]
    stale = {r.pid: r.age_days for r in profiling.stale_records(recs).collect()}
    assert set(stale) == {2, 3} and stale[2] == 366


def test_datasets_get_as_many_files_as_their_size_needs(spark, scratch):
    rows = spark.range(40000, numPartitions=8).selectExpr("id", "sha2(cast(id as string), 256) as text", "if(id % 100 < 5, id % 5, 9) as dataset")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    try:
        write_partitioned(rows, f"{scratch}/clean")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {d: len([f for f in os.listdir(f"{scratch}/clean/{d}") if f.endswith(".parquet")])
             for d in os.listdir(f"{scratch}/clean") if d.startswith("dataset=")}
    assert files.pop("dataset=9") > 1
    assert files == {f"dataset={i}": 1 for i in range(5)}
