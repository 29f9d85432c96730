"""Communities against a direct computation of their modularity."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.sql_check import data_root
from trackbase.operators import communities
from trackbase.plans import report_jobs

PLAYLISTS = "tracks array<struct<artist_uri: string>>"


def direct_modularity(weights, group):
    total = sum(weights.values())
    inside, touching = Counter(), Counter()
    for (a, b), w in weights.items():
        touching[group[a]] += w
        touching[group[b]] += w
        if group[a] == group[b]:
            inside[group[a]] += w
    return sum(inside[g] / total - (touching[g] / (2 * total)) ** 2 for g in touching)


def reached(start, weights, group):
    """Nodes that links inside the group connect with ``start``."""
    near = defaultdict(set)
    for a, b in weights:
        if group[a] == group[b]:
            near[a].add(b)
            near[b].add(a)
    found, waiting = {start}, [start]
    while waiting:
        fresh = near[waiting.pop()] - found
        found |= fresh
        waiting += fresh
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_groups_are_connected_and_as_good_as_the_deliveries(spark, scale):
    root = data_root(scale)
    got = report_jobs.artist_communities(spark, root).collect()
    weights, held = Counter(), defaultdict(Counter)
    for row in pq.read_table(f"{root}/curated_playlists.parquet").to_pylist():
        artists = sorted({t["artist_uri"] for t in row["tracks"] or [] if t} - {None})
        weights.update(combinations(artists, 2))
        for artist in artists:
            held[artist][row["dataset"]] += 1
    group = {r.artist_id: r.community for r in got}
    assert len(got) == len(group) and set(group) == set(held)
    by_delivery = {a: min(n, key=lambda d: (-n[d], d)) for a, n in held.items()}
    assert direct_modularity(weights, group) >= 0.95 * direct_modularity(weights, by_delivery)
    members = defaultdict(set)
    for artist, name in group.items():
        members[name].add(artist)
    assert all(name == min(found) and reached(name, weights, group) == found for name, found in members.items())


def test_circles_joined_by_single_links_are_found(spark):
    """Ten circles of five artists that all know each other, in a ring."""
    rows = [([(f"{c}{i}",) for i in range(5)] + [(None,), (f"{c}0",)],) for c in "abcdefghij"] * 2
    rows += [([(f"{c}4",), (f"{d}0",)],) for c, d in zip("abcdefghij", "bcdefghija")] + [([("alone",)],), ([],), (None,)]
    artists, links = communities.artist_links(spark.createDataFrame(rows, PLAYLISTS))
    group = {r.node: r.community for r in communities.communities(artists, links).collect()}
    assert group == {"alone": "alone", **{f"{c}{i}": f"{c}0" for c in "abcdefghij" for i in range(5)}}
    weights = {(r.a, r.b): r.weight for r in links.collect()}
    assert weights["a0", "a1"] == 2 and weights["a4", "b0"] == 1 and len(weights) == 110
    pairs = spark.createDataFrame(list(group.items()), "node string, group string")
    assert communities.modularity(links, pairs) == pytest.approx(direct_modularity(weights, group))


def test_without_playlists_or_links(spark):
    none = communities.artist_links(spark.createDataFrame([], PLAYLISTS))
    assert communities.communities(*none).count() == 0
    single = communities.artist_links(spark.createDataFrame([([("a",)],), ([("b",), ("b",)],)], PLAYLISTS))
    assert sorted(map(tuple, communities.communities(*single).collect())) == [("a", "a"), ("b", "b")]


def test_artists_go_by_numbers_in_every_round(spark, monkeypatch):
    """Rounds move links as numbers, whose order is that of the artists' ids."""
    seen, move = [], communities.moved
    monkeypatch.setattr(communities, "moved", lambda links, *rest: seen.append(dict(links.dtypes)) or move(links, *rest))
    rows = [([("b",), ("c",)],), ([("a",), ("b",)],), ([("y",), ("x",)],)]
    found = communities.communities(*communities.artist_links(spark.createDataFrame(rows, PLAYLISTS)))
    assert {r.node: r.community for r in found.collect()} == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
    assert seen and all(kinds == {"a": "bigint", "b": "bigint", "weight": "bigint"} for kinds in seen)
