"""Queries without a SQL statement of their result, checked against plain Python over the same tables."""

import json
import unicodedata
from collections import Counter, defaultdict

import duckdb

from tests.sql_check import data_root
from trackbase.plans import intake_jobs, report_jobs


def _fold(text, form):
    return " ".join(unicodedata.normalize(form, text).casefold().split())


def _records(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT * FROM read_parquet('{root}/playlist_records.parquet')")
    cols = [d[0] for d in rows.description]
    return [dict(zip(cols, r)) for r in rows.fetchall()]


def _latest(records):
    def key(r):
        return (r["modified_at"] is None, -(r["modified_at"] or 0), -r["landed_at"].timestamp(),
                r["slice_path"], -len(r["tracks"] or []), r["name"] is None, r["name"] or "",
                r["num_followers"] is None, -(r["num_followers"] or 0))
    best = {}
    for r in records:
        if r["pid"] is not None and (r["pid"] not in best or key(r) < key(best[r["pid"]])):
            best[r["pid"]] = r
    return best


def test_track_name_variants(spark):
    root = data_root("odd")
    names = defaultdict(set)
    for r in _records(root):
        for e in r["tracks"] or []:
            if e["track_uri"] is not None and e["track_name"] is not None:
                names[e["track_uri"]].add(e["track_name"])
    expected = {t: (len(n), len({_fold(x, "NFC") for x in n})) for t, n in names.items() if len(n) >= 2}
    got = {r.track_id: (r.n_raw_names, r.n_normal_names)
           for r in report_jobs.track_name_variants_normalized(spark, root).collect()}
    assert got == expected


def test_playlist_name_frequency(spark):
    root = data_root("odd")
    groups = defaultdict(list)
    for pid, r in _latest(_records(root)).items():
        if r["name"] is not None and _fold(r["name"], "NFKC"):
            groups[_fold(r["name"], "NFKC")].append(r["name"])
    expected = {k: (len(v), len(set(v))) for k, v in groups.items()}
    got = {r.name_norm: (r.n_playlists, r.n_spellings)
           for r in report_jobs.playlist_name_frequency(spark, root).collect()}
    assert got == expected


def _parse_slices(bodies):
    """(key, playlist) for every playlist object of every valid body."""
    out = []
    for key, body in bodies:
        text = body[1:] if body.startswith("﻿") else body
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("playlists"), list):
            out.extend((key, i, p) for i, p in enumerate(doc["playlists"]))
    return out


def _as_int(v):
    return None if v is None else int(v)


def test_read_json_slices(spark):
    root = data_root("odd")
    rows = duckdb.connect().execute(
        f"SELECT path, body FROM read_parquet('{root}/slice_files.parquet')").fetchall()
    expected = Counter()
    for path, i, p in _parse_slices(rows):
        tracks = p.get("tracks")
        n = None if tracks is None else len(tracks)
        expected[(path, i, _as_int(p.get("pid")), p.get("name"), _as_int(p.get("modified_at")), n)] += 1
    got = Counter((r.path, r.slice_pos, r.pid, r.name, r.modified_at,
                   None if r.tracks is None else len(r.tracks))
                  for r in intake_jobs.read_json_slices(spark, root).collect())
    assert got == expected


def test_read_archive_records(spark):
    root = data_root("odd")
    rows = duckdb.connect().execute(
        f"SELECT archive, ordinal, member_name, is_dir, content FROM read_parquet('{root}/archive_members.parquet')"
    ).fetchall()
    last = {}
    for archive, ordinal, name, is_dir, content in rows:
        parts, stack, escaped = name.split("/"), [], False
        for seg in parts:
            if seg == "..":
                escaped = escaped or not stack
                stack = stack[:-1]
            elif seg not in (".", ""):
                stack.append(seg)
        if is_dir or not name.startswith("data/") or escaped or len(stack) < 2 or stack[0] != "data":
            continue
        if (archive, name) not in last or ordinal > last[(archive, name)][0]:
            last[(archive, name)] = (ordinal, content.decode("utf-8"))
    expected = Counter(
        (key[0], key[1], i, _as_int(p.get("pid")), p.get("name"), len(p.get("tracks") or []))
        for key, i, p in _parse_slices([(k, v[1]) for k, v in last.items()]))
    got = Counter((r.archive, r.member_name, r.slice_pos, r.pid, r.name, len(r.tracks or []))
                  for r in intake_jobs.read_archive_records(spark, root).collect())
    assert got == expected


def test_normalize_from_archive_counts(spark):
    root = data_root("sf0.001")
    recs = Counter()
    per = defaultdict(lambda: defaultdict(set))
    got = {(r.dataset, r.table_name): r.n_rows
           for r in intake_jobs.normalize_from_archive(spark, root).collect()}
    rows = duckdb.connect().execute(
        f"SELECT archive, member_name, content FROM read_parquet('{root}/archive_members.parquet') "
        f"WHERE NOT is_dir AND starts_with(member_name, 'data/') AND NOT contains(member_name, '..')"
    ).fetchall()
    for (archive, name), i, p in _parse_slices([((a, m), c.decode()) for a, m, c in rows]):
        ds = archive.rsplit("/", 1)[-1].removesuffix(".zip")
        for e in p.get("tracks") or []:
            vals = (_as_int(p.get("pid")), p.get("name"), e.get("track_uri"), e.get("track_name"),
                    e.get("artist_uri"), e.get("artist_name"))
            recs[(ds, "clean")] += 1
            if None in vals:
                recs[(ds, "quarantine")] += 1
                continue
            per[ds]["artists"].add(vals[4])
            per[ds]["tracks"].add(vals[2])
            per[ds]["playlists"].add(vals[0])
            per[ds]["edges"].add((vals[0], vals[2]))
    for ds, tables in per.items():
        for t, s in tables.items():
            recs[(ds, t)] = len(s)
    assert {k: v for k, v in got.items() if v} == dict(recs)
