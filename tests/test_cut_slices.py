"""Files cut off at every place, made up for the test, give the playlists that end before the cut."""

import json

import pytest

from tests.sql_check import data_root
from trackbase.plans import intake_jobs
from trackbase.plans.commits import CommittedTables
from trackbase.sources.cut_slices import repaired

DOC = {"info": {"a": [1.5e3, -2, True, None], "playlists": [{"x": 1}]},
       "playlists": [{"pid": 1, "name": "é\"\\\n{[", "tracks": [{"track_uri": "t1"}, {}]}, 7, {"pid": "2", "tracks": None}, {}], "z": {"y": [{}]}}


@pytest.mark.parametrize("text", [json.dumps(DOC), json.dumps(DOC, indent=1, ensure_ascii=False), "﻿ " + json.dumps(DOC)])
def test_every_cut_keeps_the_whole_playlists(text):
    begin = text.rindex('"playlists": [') + len('"playlists": [')
    ends, decoder, at = [], json.JSONDecoder(), begin
    for _ in DOC["playlists"]:
        while text[at] in " ,\n":
            at += 1
        at = decoder.raw_decode(text, at)[1]
        ends.append(at)
    for cut in range(len(text)):
        whole = [p for p, end in zip(DOC["playlists"], ends) if end <= cut and isinstance(p, dict)]
        got = repaired(text[:cut])
        assert got is not None, text[:cut]
        assert [p for p in json.loads(got)["playlists"] if isinstance(p, dict)] == whole, text[:cut]


@pytest.mark.parametrize("text", ["[", "[{", "<html>", "{]", '{"a" 1', '{"a":1,,', '{"a":tru,', '{"a":NaN', '{"a":01', '{"a":"\n', "{} {", "5", '{"a":1}'])
def test_other_texts_are_not_cut_objects(text):
    assert repaired(text) is None


def test_cut_files_are_recovered_once(spark, scratch):
    root = data_root("sf0.1")
    rows = intake_jobs.recover_cut_slices(spark, root, scratch).collect()
    want, files = [], {}
    for path, dataset, body in spark.read.parquet(f"{root}/slice_files.parquet").select("path", "dataset", "body").collect():
        try:
            json.loads(body.removeprefix("﻿"))
        except ValueError:
            whole = repaired(body)
            if whole is None:
                continue
            playlists = json.loads(whole)["playlists"]
            files[path] = len(playlists)
            want += [(path, dataset, i, k, None if p.get("pid") is None else int(p["pid"]), p.get("name"), t.get("track_uri"),
                      t.get("track_name"), t.get("artist_uri"), t.get("artist_name"))
                     for i, p in enumerate(playlists) for k, t in enumerate(p.get("tracks") or [])]
    assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr) and want
    tables = CommittedTables(spark, scratch)
    assert {r.path: r.n_playlists for r in tables.read("recovered", "path string, n_playlists int").collect()} == files
    assert intake_jobs.recover_cut_slices(spark, root, scratch).count() == 0
    assert tables.read("clean", intake_jobs.RECOVERED).count() == len(want)
