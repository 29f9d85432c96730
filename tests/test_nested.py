"""Splitting nested documents: every element is found again under its parent."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.sql_check import data_root
from trackbase.operators import nested
from trackbase.plans import intake_jobs

DOCS = {
    "a": {"x": 1, "o": {"p.q": True, "r": None, "deep": {"n": 1.5}}, "l": [{"t": [1, 2]}, {"t": []}, {"u": "é"}], "e": {}},
    "b": {"x": "text", "o": 3, "l": [], "m": [[1], [2, 3], None], 'quo"te': "q"},
    "c": {"x": None, "l": None, "o": {"deep": [7]}, "mixed": [1, {"k": 2}, [3], "s"]},
}


def flat(docs):
    """Values per table and column, by walking each document."""
    rows, values = Counter(), Counter()

    def walk(table, column, value):
        if isinstance(value, dict):
            for name, inner in value.items():
                walk(table, f"{column}.{name}" if column else name, inner)
        elif value is not None:
            values[table, column] += 1
            if isinstance(value, list):
                for element in value:
                    rows[f"root_{column}"] += 1
                    values[f"root_{column}", "id"] += 1
                    values[f"root_{column}", "index"] += 1
                    walk(f"root_{column}", f"{column}.val", element)

    for doc in docs:
        rows["root"] += 1
        walk("root", "", doc)
    return sorted((t, c, rows[t], n) for (t, c), n in values.items())


def tables_of(spark, docs):
    rows = spark.createDataFrame([(k, json.dumps(d)) for k, d in docs.items()], "path string, body string")
    return nested.relationalize(rows.select("path", F.parse_json("body").alias("doc")), "path", "doc")


def test_every_array_becomes_a_table(spark):
    assert sorted(map(tuple, nested.value_counts(tables_of(spark, DOCS)).collect())) == flat(DOCS.values())


def test_tables_join_back_on_their_keys(spark):
    tables = tables_of(spark, DOCS)
    parent = tables["root_l"].withColumnRenamed("index", "at")
    child = tables["root_l.val.t"]
    joined = parent.join(child, parent["`l.val.t`"] == child["id"]).select(parent["id"], "at", "index", "`l.val.t.val`")
    assert sorted(map(tuple, joined.collect())) == [("a", 0, 0, 1), ("a", 0, 1, 2)]
    keys = {r[0]: r[1] for r in tables["root"].select("x", "l").collect()}
    assert keys == {"1": "a", "text": "b", None: None}


def documents(spark, scale):
    """Path and content of the valid slices, parsed in Python."""
    out = {}
    for path, body in spark.read.parquet(f"{data_root(scale)}/slice_files.parquet").select("path", "body").collect():
        try:
            doc = json.loads(body.removeprefix("\ufeff"))
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("playlists"), list):
            out[path] = doc
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_slice_files_split_completely(spark, scratch, scale):
    report = intake_jobs.relationalize_slices(spark, data_root(scale), scratch).collect()
    docs = documents(spark, scale)
    assert sorted(map(tuple, report)) == flat(docs.values())

    root, playlists, tracks = (spark.read.parquet(f"{scratch}/root{t}") for t in (
        "", "_playlists", "_playlists.val.tracks"))
    joined = (tracks.withColumnRenamed("index", "track_at").withColumnRenamed("id", "track_key")
              .join(playlists, F.col("track_key") == F.col("`playlists.val.tracks`"))
              .join(root, F.col("id") == F.col("playlists"))
              .select("playlists", "`playlists.val.name`", "index", "track_at", "`playlists.val.tracks.val.track_uri`"))
    assert Counter(map(tuple, joined.collect())) == Counter(
        (path, p.get("name"), i, k, t.get("track_uri")) for path, doc in docs.items()
        for i, p in enumerate(doc["playlists"]) for k, t in enumerate(p.get("tracks") or []))
