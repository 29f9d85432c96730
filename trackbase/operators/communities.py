"""Communities of artists that listeners put in the same playlists.

The graph joins artists with the number of playlists that hold both.  Groups
are found by moving artists to the neighbouring group that raises modularity
most, then treating each group as one node and starting over (the Louvain
method).  Every round is a join of the links with the nodes' groups and an
aggregate; its result is written to the session's shared checkpoint folder.
Artists go by numbers in the order of their ids, and all links of one are stored
together, so that a task adds up an artist's links to each group before rows move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackbase.operators.graph import components
from trackbase.operators.popularity import frequent_pairs
from trackbase.session import materialize


def artist_links(playlists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``artist`` for every artist, and ``a, b, weight`` with ``a < b`` for those in common playlists.

    A playlist counts once for a pair, however often it repeats an artist.
    """
    artists = F.array_distinct(F.array_compact("tracks.artist_uri"))
    numbered = playlists.select(F.monotonically_increasing_id().alias("playlist"), artists.alias("artists"))
    sets = materialize(numbered.select("playlist", F.explode("artists").alias("artist")), "artist-sets")
    links = frequent_pairs(sets, "playlist", "artist", 1).select("a", "b", F.col("n").alias("weight"))
    return sets.select("artist").distinct(), links


def modularity(links: DataFrame, groups: DataFrame) -> float:
    """Modularity of ``groups(node, group)`` on the graph ``links(a, b, weight)``; 0 without links.

    Each link is listed once; a link of a node with itself is weight inside it.
    """
    ends = (links.join(groups.toDF("a", "group_a"), "a").join(groups.toDF("b", "group_b"), "b")
            .select(F.inline(F.array(*(F.struct(F.col(g).alias("group"), "weight", (F.col("group_a") == F.col("group_b")).alias("inside"))
                                       for g in ("group_a", "group_b"))))))
    sums = ends.groupBy("group").agg(F.sum("weight").alias("touching"),
                                     F.sum(F.when(F.col("inside"), F.col("weight")).otherwise(0)).alias("inside"))
    total = sums.agg(F.sum("touching").alias("total"), F.sum("inside").alias("inside"),
                     F.sum(F.col("touching").cast("double") * F.col("touching")).alias("squares")).first()
    return total["inside"] / total["total"] - total["squares"] / total["total"] ** 2 if total["total"] else 0.0


def moved(links: DataFrame, groups: DataFrame, total: int, turn: int) -> DataFrame:
    """``node, name, degree, group`` after half of the nodes went to the best group among their neighbours'.

    ``links`` lists every link from both ends.  If all nodes moved at once, two
    could swap places for ever; which half may move depends on their names and changes with ``turn``.
    """
    sizes = groups.groupBy("group").agg(F.sum("degree").alias("size"))
    near = (links.where("a <> b").join(groups.select(F.col("node").alias("b"), "group"), "b").select(F.col("a").alias("node"), "group", "weight")
            .unionAll(groups.select("node", "group", F.lit(0).cast("long"))).groupBy("node", "group").agg(F.sum("weight").alias("weight")))
    stays = F.col("group") == F.col("own")
    others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("weight") - F.col("degree").cast("double") * others / total
    best = (near.join(groups.select("node", "name", "degree", F.col("group").alias("own")), "node").join(sizes, "group")
            .groupBy("node", "name", "degree", "own").agg(F.max_by("group", F.struct(gain.alias("gain"), stays.alias("stays"), "group")).alias("best")))
    may_move = F.pmod(F.xxhash64("name", F.lit(turn)), F.lit(2)) == 0
    return best.select("node", "name", "degree", F.when(may_move, F.col("best")).otherwise(F.col("own")).alias("group"))


def communities(nodes: DataFrame, links: DataFrame, least_gain: float = 1e-3) -> DataFrame:
    """``node, community`` for every row of ``nodes``: groups of high modularity on ``links(a, b, weight)``.

    A community is named by its smallest node and connected by links inside it;
    a node without links stands alone.  A level ends when two rounds
    in a row raise modularity by less than ``least_gain``, the search when a level does.
    The result depends on the graph only, not on how its rows are stored.
    """
    names = materialize(nodes.toDF("name").orderBy("name").withColumn("node", F.monotonically_increasing_id()), "community-names")
    first, second = (names.toDF(name, end) for name, end in (("name_a", "a"), ("name_b", "b")))
    links = materialize(links.toDF("name_a", "name_b", "weight").join(first, "name_a").join(second, "name_b").select("a", "b", "weight"),
                        "community-links")
    level = links
    member = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("group", F.col("node"))
    best = reached = modularity(links, member)
    turn = 0
    while not links.isEmpty():
        both = materialize(level.unionAll(level.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")).repartition("a"), "community-level")
        degrees = both.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree"))
        groups = kept = materialize(degrees.join(names, "node").withColumn("group", F.col("node")), "community-groups")
        total = degrees.agg(F.sum("degree")).first()[0]
        idle = 0
        while idle < 2:
            turn += 1
            groups = materialize(moved(both, groups, total, turn), "community-groups")
            now = modularity(level, groups.select("node", "group"))
            idle = 0 if now >= best + least_gain else idle + 1
            if now > best:
                best, kept = now, groups
        if best < reached + least_gain:
            break
        reached = best
        named = kept.select("node", F.col("group").alias("next"))
        member = materialize(member.join(named.withColumnRenamed("node", "group"), "group").select("node", F.col("next").alias("group")),
                             "community-members")
        level = materialize(level.join(named.toDF("a", "group_a"), "a").join(named.toDF("b", "group_b"), "b")
                            .groupBy(F.least("group_a", "group_b").alias("a"), F.greatest("group_a", "group_b").alias("b"))
                            .agg(F.sum("weight").alias("weight")), "community-level")
    inside = (links.join(member.toDF("a", "group_a"), "a").join(member.toDF("b", "group_b"), "b")
              .where("group_a = group_b").select("a", "b"))
    found = names.join(components(inside), "node", "left").select("name", F.coalesce("component", "node").alias("node"))
    return found.join(names.withColumnRenamed("name", "community"), "node").select(F.col("name").alias("node"), "community")
