"""A database (Derby, inside this process) that changes as a whole or not at all."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.fixtures import entry, records
from trackbase.functions.records import clean_rows
from trackbase.operators.dedupe import extract_targets
from trackbase.plans import sinks
from trackbase.plans.sinks import TARGET_COLUMNS, TARGET_ORDER, JdbcTarget, derby_memory_url

SINCE = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def content(target):
    return {n: sorted(map(tuple, target.read(n).select(*TARGET_COLUMNS[n]).collect())) for n in TARGET_ORDER}


def small(spark, n):
    recs = records(spark, [dict(pid=i, name=f"p{n}", tracks=[entry(f"t{i}", f"n{n}", "a1", "A"), entry(f"t{n}", "x", "a2", "B")])
                           for i in range(n)])
    return extract_targets(clean_rows(recs))


@pytest.mark.parametrize("stop_at", TARGET_ORDER)
def test_a_load_that_stops_leaves_the_old_content(spark, monkeypatch, stop_at):
    target = JdbcTarget(spark, derby_memory_url(), num_partitions=2)
    target.replace(target.stage(small(spark, 3)))
    before = content(target)
    assert len(before["edges"]) == 6
    write = sinks.write_jdbc

    def stopping(rows, url, table, *options):
        write(rows, url, table, *options)
        if table.startswith(stop_at):
            raise InterruptedError(table)

    monkeypatch.setattr(sinks, "write_jdbc", stopping)
    with pytest.raises(InterruptedError):
        target.replace(target.stage(small(spark, 5)))
    assert content(target) == before


def test_a_row_that_breaks_a_constraint_stops_the_whole_load(spark):
    target = JdbcTarget(spark, derby_memory_url(), num_partitions=2)
    target.replace(target.stage(small(spark, 3)))
    before = content(target)
    wrong = small(spark, 5)
    wrong["artists"] = wrong["artists"].where("id <> 'a2'")
    with pytest.raises(Exception, match="foreign key"):
        target.replace(target.stage(wrong))
    assert content(target) == before


def state(rows):
    """The four tables of plain records, as keys to values."""
    order = lambda r: (r["modified_at"] is None, -(r["modified_at"] or 0), -r["landed_at"].timestamp(), r["slice_path"])
    best = {}
    for r in rows:
        if r["pid"] is not None:
            best[r["pid"]] = min(best.get(r["pid"], order(r)), order(r))
    clean = [(r["pid"], r["name"], t["track_uri"], t["track_name"], t["artist_uri"], t["artist_name"]) for r in rows
             if r["pid"] is not None and order(r) == best[r["pid"]] for t in r["tracks"] or []]
    clean = sorted((c for c in clean if None not in c), key=lambda c: tuple(str(v).encode() for v in c), reverse=True)
    least = lambda pairs: {k: v for k, v in sorted(pairs, key=lambda p: [x.encode() for x in p[1] if x], reverse=True)}
    return {"artists": least((c[4], (c[5], None)) for c in clean), "tracks": least((c[2], (c[3], c[4])) for c in clean),
            "playlists": least((str(c[0]), (c[1], None)) for c in clean), "edges": {(c[2], c[0]): (None, None) for c in clean}}
