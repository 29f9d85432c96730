"""Graph analytics over the bipartite playlist-track graph, as iterated joins.

Both algorithms keep one row per node and one per edge; every iteration is a
join of edges with node values followed by a partial aggregate, so a track
in a third of all playlists is combined on the map side.  Lineage is cut
by writing each iteration's node values as Parquet into the session's
shared checkpoint folder, so a lost executor recomputes at most one
iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackbase.functions.records import entries
from trackbase.session import materialize


def playlist_track_edges(records: DataFrame, repeats: bool = False) -> DataFrame:
    """(pid, track) edges over all versions, distinct unless ``repeats``; null ends are dropped."""
    edges = (entries(records.where(F.col("pid").isNotNull()), ["pid"], ["track_uri"])
             .where(F.col("track_uri").isNotNull())
             .select("pid", F.col("track_uri").alias("track")))
    return edges if repeats else edges.distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected component of every node of the undirected graph ``links(a, b)``.

    Returns ``node, component`` with the smallest node of each component as its
    name.  Alternates two steps until only stars are left: every node ties
    its larger neighbours to its smallest neighbour, then its smaller ones.
    The links turn into one star per component in O(log^2 n) rounds, so long
    chains need no more passes than their length's logarithm asks for.
    Nodes are of any orderable type; self-links are allowed, null ends are not.
    """
    def tie(pairs: DataFrame, larger: bool) -> DataFrame:
        near = pairs if not larger else pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        tied = near.join(smallest, "a")
        moved = tied.where("b > a" if larger else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            moved = moved.unionAll(smallest.select("a", F.col("m").alias("b")))
        return moved.where("a <> b").distinct()

    def only_stars(pairs: DataFrame) -> bool:
        """No node is tied to two others, or to one that is itself tied."""
        ends = (pairs.select("a", F.lit(1).alias("ties"), F.lit(0).alias("centre"))
                .unionAll(pairs.select("b", F.lit(0), F.lit(1))))
        return (ends.groupBy("a").agg(F.sum("ties").alias("ties"), F.max("centre").alias("centre"))
                .where("ties > 1 or (ties = 1 and centre = 1)").isEmpty())

    # The links may be costly to compute, so they are read once.
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        "components-links")
    nodes = links.select("a").unionAll(links.select("b")).distinct()
    pairs = links.where("a <> b")
    while not only_stars(pairs):
        pairs = materialize(tie(tie(pairs, larger=True), larger=False), "components")
    return (nodes.join(pairs, "a", "left")
            .select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component")))


def track_number(track: str) -> F.Column:
    """A number that stands for a track id; two ids may share one, though hardly ever."""
    return F.xxhash64(track)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every playlist and track, named by the smallest track in it.

    Every playlist ties its tracks to one of them, so that only tracks have to be
    connected.  They go by numbers, which take less room than ids, unless two ids
    share a number.  Edges may repeat.  Returns ``node_kind, node_id, component``.
    """
    tracks = materialize(edges.select("track").distinct(), "component-tracks")
    numbered = tracks.groupBy(track_number("track").alias("number")).count().where("count > 1").isEmpty()
    node = (track_number("track") if numbered else F.col("track")).alias("node")
    ends = edges.select("pid", node)
    playlists = materialize(ends.groupBy("pid").agg(F.min("node").alias("hub")), "component-playlists")
    found = materialize(components(ends.join(playlists, "pid").select(F.col("node").alias("a"), F.col("hub").alias("b"))),
                        "component-nodes")
    members = tracks.select("track", node).join(found, "node")
    names = materialize(members.groupBy("component").agg(F.min("track").alias("name")), "component-names")
    nodes = (members.select(F.lit("track").alias("node_kind"), F.col("track").alias("node_id"), "component")
             .unionAll(playlists.withColumnRenamed("hub", "node").join(found, "node")
                       .select(F.lit("playlist"), F.col("pid").cast("string"), "component")))
    return nodes.join(names, "component").select("node_kind", "node_id", F.col("name").alias("component"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4,
             check_every: int = 2) -> DataFrame:
    """PageRank of every node of the undirected bipartite playlist-track graph.

    Solves ``r(v) = (1 - d) / N + d * sum(r(u) / deg(u))`` over neighbours ``u``.
    Each sweep updates the track side from the playlist side and then the
    playlist side from the fresh track values (Gauss-Seidel order) in one
    job that writes only the playlist values; this
    removes the oscillation plain power iteration has on bipartite graphs
    and converges about twice as fast.  Stops when the largest relative change
    of a playlist rank between sweeps is below ``tolerance``; the error shrinks
    by about ``d**2`` per sweep, so the remaining error is under
    ``d**2 / (1 - d**2) * tolerance`` (about 2.6 times it).  The start vector
    mixes the degree distribution with the uniform one.  Returns ``kind``
    (``p`` or ``t``), ``node`` (pid as text or track) and ``rank``.
    """
    deg_p = edges.groupBy("pid").agg(F.count(F.lit(1)).alias("deg_p"))
    deg_t = edges.groupBy("track").agg(F.count(F.lit(1)).alias("deg_t"))
    links = materialize(edges.join(deg_p, "pid").join(deg_t, "track"), "pagerank-links")
    n_edges = links.count()
    n_nodes = deg_p.count() + deg_t.count()
    base = (1.0 - damping) / n_nodes

    def start(deg: str) -> F.Column:
        return F.lit(base) + F.lit(damping / 2.0) * F.col(deg) / F.lit(n_edges)

    r_p = materialize(deg_p.select("pid", start("deg_p").alias("r_p")), "pagerank-p")

    def track_side(r_p: DataFrame) -> DataFrame:
        return (links.join(r_p, "pid").groupBy("track")
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("r_p") / F.col("deg_p")))
                     .alias("r_t")))

    for sweep in count(1):
        new_p = materialize(links.join(track_side(r_p), "track").groupBy("pid")
                            .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("r_t") / F.col("deg_t")))
                                 .alias("r_p")), "pagerank-p")
        if sweep % check_every:
            r_p = new_p
            continue
        delta = (new_p.join(r_p.withColumnRenamed("r_p", "old"), "pid")
                 .agg(F.max(F.abs(F.col("r_p") - F.col("old")) / F.col("r_p"))).first()[0])
        r_p = new_p
        if delta is None or delta < tolerance:
            break
    r_t = track_side(r_p)
    return (r_t.select(F.lit("t").alias("kind"), F.col("track").alias("node"), F.col("r_t").alias("rank"))
            .unionByName(r_p.select(F.lit("p").alias("kind"), F.col("pid").cast("string").alias("node"),
                                    F.col("r_p").alias("rank"))))
