"""Popularity, co-occurrence and popularity-based recommendation over playlist track sets.

Pairs are only ever generated after pruning: items below the support
threshold are removed first (the a-priori property: a pair cannot be more
frequent than either of its items), so only items that can take part in an
answer are paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackbase.functions.records import broadcast_if_small, dense_index, distinct_track_sets, entries, n_rows
from trackbase.session import materialize

def ranked_top_k(df: DataFrame, order: list[F.Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so at
    most ``k`` rows per task move; the numbering then runs on those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def track_popularity_top_k(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tracks in the most distinct playlists (any version), ties by id."""
    pairs = (entries(records, ["pid"], ["track_uri"])
             .where(F.col("pid").isNotNull() & F.col("track_uri").isNotNull())
             .select("pid", F.col("track_uri").alias("track_id")).distinct())
    counts = pairs.groupBy("track_id").agg(n_rows().alias("n_playlists"))
    return ranked_top_k(counts, [F.desc("n_playlists"), F.asc("track_id")], k) \
        .select("rank", "track_id", "n_playlists")


def artist_popularity_top_k(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` artists in the most distinct playlists, then most entries, then id."""
    rows = entries(records.where(F.col("pid").isNotNull()), ["pid"], ["artist_uri"]) \
        .where(F.col("artist_uri").isNotNull())
    counts = rows.groupBy(F.col("artist_uri").alias("artist_id")).agg(
        F.countDistinct("pid").alias("n_playlists"), n_rows().alias("n_entries"))
    return ranked_top_k(counts, [F.desc("n_playlists"), F.desc("n_entries"), F.asc("artist_id")], k) \
        .select("rank", "artist_id", "n_playlists", "n_entries")


PAIRS_PER_TASK = 2_000_000


def frequent_pairs(sets: DataFrame, group: str, item: str, min_support: int) -> DataFrame:
    """Unordered item pairs occurring together in at least ``min_support`` groups.

    ``sets`` holds distinct (group, item) rows.  Items below the threshold are
    dropped, the others numbered.  Every group then sends each of its items, with the
    numbers of its more frequent ones, to the task that counts all pairs of that item, so
    a pair is moved as one number and counted where it arrives.  An item
    in very many groups has few more frequent ones beside it.  The number of tasks
    follows the number of pairs, which bounds the memory of each.
    Returns ``item_a < item_b`` (binary order) with ``n``.
    """
    sets = materialize(sets, "pair-sets")
    support = sets.groupBy(item).agg(n_rows().alias("_s")).where(F.col("_s") >= min_support)
    index = materialize(dense_index(support, item, "_i").join(support, item), "pair-items")
    by_support = F.array_sort(F.collect_list(F.struct((-F.col("_s")).alias("s"), F.col("_i").alias("i"))))
    baskets = materialize(sets.join(index, item).groupBy(group).agg(by_support.alias("v"))
                          .select(F.col("v.i").alias("items")), "pair-baskets")
    size = F.size("items").cast("long")
    n_pairs = baskets.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    beside = (baskets.select("items", F.posexplode("items").alias("at", "b")).where("at > 0")
              .select("b", F.slice("items", F.lit(1), F.col("at")).alias("others")))
    counts = (beside.repartition(int(n_pairs // PAIRS_PER_TASK) + 1, "b").select("b", F.explode("others").alias("a"))
              .groupBy("b", "a").agg(n_rows().alias("n")).where(F.col("n") >= min_support))
    first, second = (index.select(F.col("_i").alias(number), F.col(item).alias(name)) for number, name in (("a", "x"), ("b", "y")))
    return (counts.join(first, "a").join(second, "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "n"))


def track_cooccurrence(records: DataFrame, min_playlists: int = 20) -> DataFrame:
    """Track pairs in at least ``min_playlists`` latest-version track sets."""
    sets = distinct_track_sets(records)
    return frequent_pairs(sets, "pid", "track", min_playlists).select(
        F.col("a").alias("track_a"), F.col("b").alias("track_b"), F.col("n").alias("n_playlists"))


def artist_co_playlist_graph(records: DataFrame, min_playlists: int = 10) -> DataFrame:
    """Artist pairs in at least ``min_playlists`` artist sets (all versions of a pid)."""
    sets = (entries(records.where(F.col("pid").isNotNull()), ["pid"], ["artist_uri"])
            .where(F.col("artist_uri").isNotNull())
            .select("pid", F.col("artist_uri").alias("artist")).distinct())
    return frequent_pairs(sets, "pid", "artist", min_playlists).select(
        F.col("a").alias("artist_a"), F.col("b").alias("artist_b"), F.col("n").alias("n_playlists"))


def similar_tracks(records: DataFrame, n_seeds: int = 100, k: int = 10) -> DataFrame:
    """For each of the ``n_seeds`` most common tracks, the ``k`` tracks most often beside it.

    The seeds are paired with each other first.  Once every seed has ``k`` others, the
    lowest of their ``k``-th best counts is a limit: a track in fewer playlists is in no
    list, so it is never paired.
    """
    sets = distinct_track_sets(records).cache()
    popularity = sets.groupBy("track").agg(n_rows().alias("n")).cache()
    seeds = popularity.orderBy(F.desc("n"), F.asc("track")).limit(n_seeds) \
        .select(F.col("track").alias("seed"))
    seeded = sets.join(broadcast_if_small(seeds, n_seeds), sets["track"] == seeds["seed"]).select("pid", "seed")
    w = Window.partitionBy("seed").orderBy(F.desc("n_playlists"), F.asc("track"))

    def most_often_beside(others: DataFrame) -> DataFrame:
        co = (seeded.join(others, "pid").where(F.col("track") != F.col("seed"))
              .groupBy("seed", "track").agg(n_rows().alias("n_playlists")))
        return co.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k)

    n_full, limit = (most_often_beside(seeded.withColumnRenamed("seed", "track")).where(F.col("_n") == k)
                     .agg(n_rows(), F.min("n_playlists")).first())
    others = sets
    if n_full == n_seeds:
        common = popularity.where(F.col("n") >= limit).select("track")
        others = sets.join(broadcast_if_small(common, common.count()), "track", "left_semi")
    return most_often_beside(others).select(
        F.col("seed").alias("track_id"), F.col("_n").cast("int").alias("rank"),
        F.col("track").alias("other_track_id"), "n_playlists")


def popularity_baseline_recommendations(records: DataFrame, k: int = 100) -> DataFrame:
    """For every playlist, the ``k`` most popular tracks it does not contain yet.

    A playlist can hide at most its own size from the popularity list, so
    only the first ``k + max set size`` tracks can ever be recommended; that
    list is broadcast when this measured bound is small, joined by shuffle
    otherwise.  Each playlist marks which of those ranks it
    already holds (an equi-join on the track) and takes the first ``k`` free
    ranks, so exactly ``k`` rows per playlist are generated.
    """
    from trackbase.functions.records import latest_versions
    latest = latest_versions(records, ["tracks"]).select("pid")
    sets = distinct_track_sets(records).cache()
    sizes = sets.groupBy("pid").agg(n_rows().alias("n"))
    max_size = sizes.agg(F.max("n")).first()[0] or 0
    popularity = sets.groupBy("track").agg(n_rows().alias("n"))
    top = ranked_top_k(popularity, [F.desc("n"), F.asc("track")], k + max_size) \
        .select(F.col("rank").alias("pop_rank"), F.col("track").alias("track_id"))
    n_top = top.count()
    own = (sets.join(broadcast_if_small(top, n_top), sets["track"] == top["track_id"])
           .groupBy("pid").agg(F.collect_list("pop_rank").alias("own")))
    slots = latest.join(own, "pid", "left").select(
        "pid", F.coalesce("own", F.array().cast("array<int>")).alias("own"))
    free = F.filter(F.sequence(F.lit(1), F.least(F.lit(k) + F.size("own"), F.lit(n_top))),
                    lambda r: ~F.array_contains(F.col("own"), r))
    picked = slots.select("pid", F.posexplode(F.slice(free, 1, k)).alias("i", "pop_rank"))
    return (picked.join(broadcast_if_small(top, n_top), "pop_rank")
            .select("pid", (F.col("i") + 1).cast("int").alias("rank"), "track_id"))
