"""Streaming jobs on small landing folders the tests write, including a restart."""

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.fixtures import GOLDEN_SLICE
from trackbase.streaming import jobs, sources

DAY = 86400


def _land_records(spark, folder, name, rows, mtime):
    """One delivered record file with the given modification time (made-up rows)."""
    os.makedirs(folder, exist_ok=True)
    frame = pd.DataFrame(rows)
    for col in ["collaborative", "name", "description", "dataset"]:
        frame[col] = frame.get(col, "a")
    frame["landed_at"] = pd.Timestamp(mtime, unit="s")
    frame["slice_path"] = name
    frame["num_followers"] = 0
    frame["tracks"] = [[] for _ in range(len(frame))]
    path = os.path.join(folder, name + ".parquet")
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(spark.createDataFrame([], sources.RECORD_SCHEMA).schema)
    pq.write_table(pa.Table.from_pandas(frame[[f.name for f in schema]], schema=schema,
                                        preserve_index=False), path)
    os.utime(path, (mtime, mtime))


def test_daily_counts_drop_edits_below_the_watermark(spark, scratch):
    land = f"{scratch}/landing"
    _land_records(spark, land, "f0", [dict(pid=1, modified_at=100 * DAY + 43200)], 1_000)
    _land_records(spark, land, "f1", [dict(pid=2, modified_at=200 * DAY + 43200)], 2_000)
    # watermark for f2 is day 170 at noon: 06:00 of that day and day 150 are late
    _land_records(spark, land, "f2", [dict(pid=3, modified_at=170 * DAY + 6 * 3600),
                               dict(pid=4, modified_at=170 * DAY + 18 * 3600),
                               dict(pid=5, modified_at=150 * DAY)], 3_000)
    stream = sources.record_stream(spark, land)
    jobs.run_until_done([jobs.start_daily_edit_counts(stream, f"{scratch}/t", f"{scratch}/c", once=True)])
    got = {r.day: r.n_records for r in jobs.read_current(spark, f"{scratch}/t", ["day"]).collect()}
    epoch = dt.date(1970, 1, 1)
    assert got == {epoch + dt.timedelta(days=100): 1, epoch + dt.timedelta(days=200): 1,
                   epoch + dt.timedelta(days=170): 1}
    final = {r.day: r.is_final for r in jobs.read_current(spark, f"{scratch}/t", ["day"]).collect()}
    # the watermark (day 170 noon) has passed the end of day 100 only
    assert final[epoch + dt.timedelta(days=100)] and not final[epoch + dt.timedelta(days=200)]


def test_latest_playlists_survive_a_restart_and_late_old_versions(spark, scratch):
    land = f"{scratch}/landing"
    _land_records(spark, land, "f0", [dict(pid=1, modified_at=10, name="v10")], 1_000)
    _land_records(spark, land, "f1", [dict(pid=1, modified_at=30, name="v30")], 2_000)
    def run():
        stream = sources.record_stream(spark, land)
        jobs.run_until_done([jobs.start_latest_playlists(stream, f"{scratch}/t", f"{scratch}/c",
                                                         once=True)])

    run()
    _land_records(spark, land, "f2", [dict(pid=1, modified_at=20, name="v20"),
                               dict(pid=2, modified_at=5, name="new")], 3_000)
    run()
    got = {r.pid: r.name for r in jobs.read_current(spark, f"{scratch}/t", ["pid"]).collect()}
    assert got == {1: "v30", 2: "new"}


def test_clean_slices_stream_quarantines_and_never_repeats(spark, scratch):
    raw = f"{scratch}/raw/dataset=007"
    os.makedirs(raw)

    def land(name, text, mtime):
        with open(os.path.join(raw, name), "w", encoding="utf-8") as fh:
            fh.write(text)
        os.utime(os.path.join(raw, name), (mtime, mtime))

    def run():
        files = sources.slice_file_stream(spark, f"{scratch}/raw")
        jobs.run_until_done(jobs.start_clean_slices(files, f"{scratch}/out", f"{scratch}/ck", once=True))

    land("s0.json", json.dumps(GOLDEN_SLICE), 1_000)
    land("bad.json", json.dumps(GOLDEN_SLICE)[:50], 2_000)
    run()
    run()
    land("s1.json", json.dumps(GOLDEN_SLICE), 3_000)
    run()
    clean = jobs.read_clean_slices(spark, f"{scratch}/out")
    assert clean.count() == 10
    assert {r.dataset for r in clean.select("dataset").distinct().collect()} == {"007"}
    assert sorted(r.path for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == [
        "raw/dataset=007/bad.json"]


def test_dataset_progress_counts_a_file_once_across_batches(spark, scratch):
    land = f"{scratch}/landing"
    _land_records(spark, land, "f0", [dict(pid=1, modified_at=1), dict(pid=2, modified_at=1)], 1_000)
    _land_records(spark, land, "f1", [dict(pid=3, modified_at=1)], 2_000)
    # the same slice delivered again as a second file: its records belong to slice f0
    frame_path = os.path.join(land, "f0.parquet")
    again = os.path.join(land, "f0-again.parquet")
    with open(frame_path, "rb") as src, open(again, "wb") as dst:
        dst.write(src.read())
    os.utime(again, (3_000, 3_000))

    def run():
        stream = sources.record_stream(spark, land)
        jobs.run_until_done([jobs.start_dataset_progress(stream, f"{scratch}/t", f"{scratch}/c",
                                                         once=True)])

    run()
    run()
    got = [tuple(r) for r in jobs.read_progress(spark, f"{scratch}/t")
           .select("dataset", "n_files", "n_records", "n_entries").collect()]
    assert got == [("a", 2, 5, 0)]


def test_change_log_compaction_keeps_the_current_rows(spark, scratch):
    from trackbase.streaming.sinks import change_log_writer, current_rows
    write = change_log_writer(f"{scratch}/t", ["k"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5)]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "k string, v long"), i)
        if i == 3:
            # a restart replays the last batch with the same rows
            write(spark.createDataFrame(rows, "k string, v long"), i)
    assert sorted(os.listdir(f"{scratch}/t/_snapshots")) == ["upto=1", "upto=3"]
    got = sorted(tuple(r) for r in current_rows(spark, f"{scratch}/t", ["k"]).collect())
    assert got == [("a", 5), ("b", 4), ("c", 3)]
    snapshot = spark.read.parquet(f"{scratch}/t/_snapshots/upto=3")
    assert sorted((r.k, r.v) for r in snapshot.collect()) == [("a", 2), ("b", 4), ("c", 3)]
    assert sorted(tuple(r) for r in current_rows(spark, f"{scratch}/t", ["k"], upto=1).collect()) == [
        ("a", 2), ("b", 1)]


def _micro_batches(checkpoint):
    return len([f for f in os.listdir(f"{checkpoint}/commits") if not f.startswith(".")])


@pytest.mark.parametrize("start, name", [(jobs.start_latest_playlists, "latest_playlists"),
                                         (jobs.start_dedupe_records, "dedupe_records"),
                                         (jobs.start_dataset_progress, "dataset_progress")])
def test_small_record_files_share_a_micro_batch(spark, scratch, start, name):
    for i in range(5):
        _land_records(spark, f"{scratch}/landing", f"f{i}", [dict(pid=i % 2, modified_at=i)], 1_000 * (i + 1))
    jobs.run_until_done([start(sources.record_stream(spark, f"{scratch}/landing"), f"{scratch}/t", f"{scratch}/c", once=True)])
    assert _micro_batches(f"{scratch}/c/{name}") == 1


def test_small_slices_share_a_micro_batch_and_a_large_one_still_passes(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/raw/dataset=1")
    for i in range(4):
        with open(f"{scratch}/raw/dataset=1/s{i}.json", "w", encoding="utf-8") as fh:
            json.dump(GOLDEN_SLICE, fh)
    for limit, expected in ((sources.BATCH_BYTES, 1), (1, 4)):
        monkeypatch.setattr(sources, "BATCH_BYTES", limit)
        files = sources.slice_file_stream(spark, f"{scratch}/raw")
        jobs.run_until_done(jobs.start_clean_slices(files, f"{scratch}/out{limit}", f"{scratch}/c{limit}", once=True))
        assert _micro_batches(f"{scratch}/c{limit}/clean_slices") == expected
        assert jobs.read_clean_slices(spark, f"{scratch}/out{limit}").count() == 20


def test_daily_counts_do_not_depend_on_files_per_micro_batch(spark, scratch):
    # the third file's edits of days 100 and 150 are late, the fourth's of day 175 is not
    for i, days in enumerate([[100, 101], [200], [100, 150, 180], [175, 260], [220, 240]]):
        _land_records(spark, f"{scratch}/landing", f"f{i}", [dict(pid=d, modified_at=d * DAY) for d in days], 1_000 * (i + 1))
    found = []
    for n in (None, 2):
        stream = sources.record_stream(spark, f"{scratch}/landing", n)
        jobs.run_until_done([jobs.start_daily_edit_counts(stream, f"{scratch}/t{n}", f"{scratch}/c{n}", once=True)])
        found.append({((r.day - dt.date(1970, 1, 1)).days, r.n_records, r.is_final)
                      for r in jobs.read_current(spark, f"{scratch}/t{n}", ["day"]).collect()})
    assert _micro_batches(f"{scratch}/cNone/daily_edit_counts") == 1
    assert found[0] == found[1] == {(100, 1, True), (101, 1, True), (200, 1, True), (180, 1, True), (175, 1, True),
                                    (260, 1, False), (240, 1, False)}
