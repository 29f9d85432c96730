"""Approximate answers with stated error bounds: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackbase.functions.records import entries, n_entries
from trackbase.session import materialize


def approx_distinct_tracks_per_dataset(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tracks per dataset (relative std. error ``rsd``).

    The sketch is merged on the map side, so a dataset holding most of the
    rows costs one small register array per task.
    """
    return (entries(records, ["dataset"], ["track_uri"]).where(F.col("track_uri").isNotNull())
            .groupBy("dataset")
            .agg(F.approx_count_distinct("track_uri", rsd).cast("double").alias("approx_n_tracks")))


def approx_playlist_length_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of record lengths per dataset.

    ``percentile_approx`` returns values present in the data with rank error
    at most ``n / accuracy``.
    """
    q = F.percentile_approx(n_entries(), [0.5, 0.9, 0.99], accuracy)
    return (records.groupBy("dataset").agg(q.alias("q"))
            .select("dataset", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction to at most ``k`` counters."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def heavy_hitters(items: DataFrame, column: str, support: float = 0.01,
                  error: float = 0.0025) -> DataFrame:
    """Items holding at least ``support`` of all rows, with counts off by at most ``error * N``.

    Each partition summarises its rows into at most ``k = ceil(1/error) - 1``
    Misra-Gries counters; summaries are summed per item and pruned again to
    ``k`` counters, which keeps the error below ``N / (k + 1)``.  Items with an
    estimate of at least ``(support - error) * N`` are reported, so every item
    at ``support`` is found and none below ``support - 2 * error`` is.
    Only ``k`` rows per partition are shuffled, whatever the skew; the
    summaries are written once to the shared checkpoint folder and read by
    the total and the merge.
    """
    k = math.ceil(1 / error) - 1

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[column].dropna()
            total += len(values)
            counts = counts.add(values.value_counts(), fill_value=0)
            counts = _prune(counts, k) if len(counts) > 8 * k else counts
        counts = _prune(counts, k)
        yield pd.DataFrame({"item": counts.index.astype(str), "count": counts.values.astype("int64"),
                            "total": 0})
        yield pd.DataFrame({"item": [None], "count": [0], "total": [total]})

    summaries = materialize(items.select(column).mapInPandas(
        summarise, "item string, count bigint, total bigint"), "heavy-hitters")
    n_total = summaries.agg(F.sum("total")).first()[0] or 0
    merged = (summaries.where(F.col("item").isNotNull())
              .groupBy("item").agg(F.sum("count").alias("count")))
    cut_row = merged.orderBy(F.desc("count")).limit(k + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("count").alias("m")).first()
    cut = cut_row["m"] if cut_row["n"] == k + 1 else 0
    floor = (support - error) * n_total
    return (merged.select("item", (F.col("count") - F.lit(cut)).alias("est"))
            .where((F.col("est") > 0) & (F.col("est") >= F.lit(floor))))


def approx_heavy_hitter_tracks(records: DataFrame, support: float = 0.01,
                               error: float = 0.0025) -> DataFrame:
    """Tracks holding at least ``support`` of all entries, estimated within ``error``."""
    tracks = entries(records, [], ["track_uri"]).where(F.col("track_uri").isNotNull())
    return heavy_hitters(tracks, "track_uri", support, error).select(
        F.col("item").alias("track_id"), F.col("est").cast("bigint").alias("est_count"))
