"""Properties: results do not depend on partitioning, split + rejoin equals flatten, plans stay narrow."""

from collections import Counter

from pyspark.sql import functions as F

from trackbase.functions.records import clean_rows
from trackbase.operators import dedupe, profiling, reshape
from trackbase.sources.tables import playlist_records


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_dedupe_choice_does_not_depend_on_partitioning(spark, odd_root):
    records = playlist_records(spark, odd_root)
    one = dedupe.extract_targets(clean_rows(records.repartition(1)))
    many = dedupe.extract_targets(clean_rows(records.repartition(13, "slice_path")))
    for name in one:
        assert _rows(one[name]) == _rows(many[name]), name


def test_latest_version_does_not_depend_on_partitioning(spark, odd_root):
    records = playlist_records(spark, odd_root)
    a = profiling.latest_playlist_versions(records.repartition(1))
    b = profiling.latest_playlist_versions(records.repartition(11, "pid"))
    assert _rows(a) == _rows(b)


def test_split_and_rejoin_equals_flatten(spark, odd_root):
    records = playlist_records(spark, odd_root)
    parts = reshape.relationalize(records)
    joined = reshape.join_parent_child(parts["root"], parts["root_tracks"])
    rejoined = joined.select(F.col("pid").cast("int").alias("playlist_id"),
                             F.col("name").alias("playlist_name"), F.col("track_uri").alias("track_id"),
                             "track_name", F.col("artist_uri").alias("artist_id"), "artist_name", "dataset")
    assert _rows(rejoined) == _rows(reshape.flatten_playlists(records))


def test_apply_mapping_selects_renames_and_types(spark):
    df = spark.createDataFrame([(1, "x", "y")], "`tracks.val.id` bigint, name string, other string")
    out = reshape.apply_mapping(df, [("tracks.val.id", "track_id", "int"), ("name", "n", "string")])
    assert out.columns == ["track_id", "n"] and out.collect()[0] == (1, "x")
    assert dict(out.dtypes)["track_id"] == "int"


def test_flatten_is_one_stage_without_shuffle(spark, odd_root, capsys):
    capsys.readouterr()
    reshape.flatten_playlists(playlist_records(spark, odd_root)).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Generate" in plan


def test_scans_read_only_needed_columns(spark, odd_root, capsys):
    capsys.readouterr()
    profiling.track_artist_conflicts(playlist_records(spark, odd_root)).explain("formatted")
    plan = capsys.readouterr().out
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("description" not in line and "num_followers" not in line
                               for line in read_schema)


def test_dataset_filter_reaches_the_scan(spark, odd_root, capsys):
    records = playlist_records(spark, odd_root)
    capsys.readouterr()
    clean_rows(records.where(F.col("dataset") == F.lit("first-10"))).explain("formatted")
    plan = capsys.readouterr().out
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(dataset,first-10)" in pushed[0]
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "album_uri" not in read and "duration_ms" not in read


def test_command_line_runs_a_job(tmp_path, odd_root, spark):
    from trackbase.__main__ import find_job, main
    assert find_job("playlist_stats").__name__ == "playlist_stats"
    out = str(tmp_path / "stats")
    main(["playlist_length_histogram", odd_root, out])
    assert spark.read.parquet(out).count() > 0


def test_first_n_archive_members_use_a_group_limit(spark, capsys):
    from trackbase.sources import archive
    members = spark.createDataFrame(
        [("d/x.zip", i, f"data/{i}.json", False, b"{}") for i in range(50)],
        "archive string, ordinal int, member_name string, is_dir boolean, content binary")
    capsys.readouterr()
    archive.select_archive_slices(members, 3).explain("formatted")
    assert "WindowGroupLimit" in capsys.readouterr().out
