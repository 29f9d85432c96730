"""Near-duplicate playlists by Jaccard similarity of their track sets.

``near_duplicate_pairs`` is exact: prefix filtering (a pair with Jaccard at
least t must share one of the rarest ``|s| - ceil(t|s|) + 1`` tokens of each
set), a length filter and a positional bound on the overlap (the shared
prefix tokens plus what can follow the last of them) generate candidates,
and every candidate is verified by intersecting the two sets.  ``minhash_similar_pairs`` trades a
few misses for cheaper candidates: banded MinHash signatures computed inside
the JVM with higher-order functions.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackbase.functions.records import distinct_track_sets, n_rows

def track_sets_of_latest(records: DataFrame, min_size: int) -> DataFrame:
    """Distinct (pid, track) pairs of latest versions whose set has ``min_size`` tracks or more."""
    sets = distinct_track_sets(records)
    sizes = sets.groupBy("pid").agg(n_rows().alias("size")).where(F.col("size") >= min_size)
    return sets.join(sizes, "pid")


def verify_pairs(candidates: DataFrame, arrays: DataFrame, threshold: float) -> DataFrame:
    """Exact overlap and Jaccard for candidate ``(pid_a, pid_b)`` pairs, kept at ``>= threshold``.

    ``arrays`` holds one row per set: ``pid, size, toks`` (distinct tokens).
    Each candidate is joined with both token arrays and intersected in place,
    so no token rows are exploded or shuffled for verification.
    """
    a = arrays.select(F.col("pid").alias("pid_a"), F.col("size").alias("size_a"),
                      F.col("toks").alias("toks_a"))
    b = arrays.select(F.col("pid").alias("pid_b"), F.col("size").alias("size_b"),
                      F.col("toks").alias("toks_b"))
    pairs = candidates.join(a, "pid_a").join(b, "pid_b").select(
        "pid_a", "pid_b", "size_a", "size_b",
        F.size(F.array_intersect("toks_a", "toks_b")).cast("long").alias("n_shared"))
    jac = (F.col("n_shared") / (F.col("size_a") + F.col("size_b") - F.col("n_shared"))).cast("double")
    return (pairs.withColumn("jaccard", jac).where(F.col("jaccard") >= F.lit(threshold))
            .select("pid_a", "pid_b", "n_shared", "jaccard"))


def near_duplicate_pairs(records: DataFrame, threshold: float = 0.8, min_size: int = 5) -> DataFrame:
    """All pairs of latest-version track sets (``min_size`` or more) with Jaccard at least ``threshold``."""
    t = Fraction(threshold).limit_denominator(10_000)
    sets = track_sets_of_latest(records, min_size).persist()
    freq = sets.groupBy("track").agg(n_rows().alias("freq"))
    ordered = (sets.join(freq, "track")
               .groupBy("pid", "size")
               .agg(F.array_sort(F.collect_list(F.struct("freq", "track"))).alias("toks"))
               .persist())
    # prefix length |s| - ceil(t |s|) + 1, in integer arithmetic
    ceil_ts = F.floor((F.col("size") * F.lit(t.numerator) + F.lit(t.denominator - 1))
                      / F.lit(t.denominator))
    prefix = ordered.select("pid", "size", F.posexplode(
        F.slice("toks", 1, (F.col("size") - ceil_ts + 1).cast("int"))).alias("i", "tok"))
    prefix = prefix.select("pid", "size", (F.col("i") + 1).alias("i"), F.col("tok.track").alias("track"))
    a = prefix.select(F.col("pid").alias("pid_a"), F.col("size").alias("sa"), F.col("i").alias("ia"), "track")
    b = prefix.select(F.col("pid").alias("pid_b"), F.col("size").alias("sb"), F.col("i").alias("ib"), "track")
    # overlap needed for Jaccard >= t: ceil(t / (1 + t) * (|a| + |b|))
    needed = F.floor((F.lit(t.numerator) * (F.col("sa") + F.col("sb"))
                      + F.lit(t.numerator + t.denominator - 1)) / F.lit(t.numerator + t.denominator))
    # tokens are in one global order, so common tokens up to the last shared prefix token are
    # all counted, and at most min(|a| - ia, |b| - ib) more can follow
    bound = F.col("n_prefix") + F.least(F.col("sa") - F.col("ia"), F.col("sb") - F.col("ib"))
    cands = (a.join(b, "track")
             .where((F.col("pid_a") < F.col("pid_b"))
                    & (F.col("sb") * t.denominator >= F.col("sa") * t.numerator)
                    & (F.col("sa") * t.denominator >= F.col("sb") * t.numerator))
             .groupBy("pid_a", "pid_b", "sa", "sb")
             .agg(n_rows().alias("n_prefix"), F.max("ia").alias("ia"), F.max("ib").alias("ib"))
             .where(bound >= needed)
             .select("pid_a", "pid_b"))
    tracks_only = ordered.select("pid", "size", F.transform("toks", lambda x: x["track"]).alias("toks"))
    return verify_pairs(cands, tracks_only, threshold)


def minhash_similar_pairs(records: DataFrame, threshold: float = 0.9, min_size: int = 5,
                          bands: int = 12, rows: int = 4, seed: int = 17) -> DataFrame:
    """Pairs with Jaccard at least ``threshold`` found through banded MinHash.

    A pair with similarity s becomes a candidate with probability
    ``1 - (1 - s**rows)**bands`` (about 0.9999 at s = 0.9 with the defaults).
    Candidates are verified exactly, so no reported pair is below the
    threshold and every reported ``jaccard`` is exact.
    """
    sets = track_sets_of_latest(records, min_size)
    arrays = sets.groupBy("pid", "size").agg(F.collect_list("track").alias("toks")).persist()
    def min_hash(salt: int) -> F.Column:
        return F.array_min(F.transform("toks", lambda x: F.xxhash64(F.lit(salt), x)))

    mins = [min_hash(seed + i) for i in range(bands * rows)]
    sigs = F.array(*[F.struct(F.lit(band).alias("band"),
                              F.xxhash64(*mins[band * rows:(band + 1) * rows]).alias("sig"))
                     for band in range(bands)])
    banded = arrays.select("pid", F.explode(sigs).alias("b")).select("pid", "b.band", "b.sig")
    a = banded.select(F.col("pid").alias("pid_a"), "band", "sig")
    b = banded.select(F.col("pid").alias("pid_b"), "band", "sig")
    cands = (a.join(b, ["band", "sig"]).where(F.col("pid_a") < F.col("pid_b"))
             .select("pid_a", "pid_b").distinct())
    return verify_pairs(cands, arrays, threshold)
