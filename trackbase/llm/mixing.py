"""Mixing sources to target weights by Poisson replication.

Each document appears a Poisson-distributed number of times in the mix, with its
source's repetition rate as the mean.  The numbers come from hashes of the
document and a seed, so a rerun or a recomputed partition gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.llm.common import table, text_key
from trackbase.session import materialize

#: A rate above this is dealt to several independent draws, whose sum has the same distribution.
RATE_PER_DRAW = 100.0


def uniform(*keys: Column) -> Column:
    """A number in (0, 1) from a hash of the keys."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") + 0.5) / float(1 << 53)


def cumulative(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... up to where the tail is below double precision."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    step = F.expr("struct(cast(array() as array<double>) as sums, cast(0 as double) as sum, cast(0 as double) as p)")
    return F.aggregate(F.sequence(F.lit(0), last), step, lambda s, k: next_sum(s, k, rate), lambda s: s["sums"])


def next_sum(s: Column, k: Column, rate: Column) -> Column:
    p = F.when(k == 0, F.exp(-rate)).otherwise(s["p"] * rate / k)
    return F.struct(F.array_append(s["sums"], s["sum"] + p).alias("sums"), (s["sum"] + p).alias("sum"), p.alias("p"))


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, epochs: float = 1.0,
                 smoothing: float = 0.5, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``source, chars, share, rate``: mean repetitions that give each source its share of the mix.

    Shares follow ``weights`` (a source missing there gets none), or else the
    source's characters to the power ``smoothing``, which lifts small sources.
    The mix holds ``epochs`` times the characters of the input.  Null is a
    source like any other; sources of empty text only get ``epochs``.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.coalesce(F.sum(F.length(text_col)), F.lit(0)).cast("double").alias("chars"))
    if weights is None:
        weight = F.pow("chars", F.lit(smoothing))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(value)).otherwise(weight)
    sizes = materialize(sizes.withColumn("weight", weight), "source-sizes")
    chars, total = sizes.agg(F.sum("chars"), F.sum(F.when(F.col("chars") > 0, F.col("weight")))).first()
    share = F.col("weight") / F.lit(total or 1.0)
    return sizes.select("source", "chars", share.alias("share"), F.when(
        F.col("chars") > 0, share * F.lit((chars or 0.0) * epochs) / F.col("chars")).otherwise(epochs).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 17, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text") -> DataFrame:
    """The documents, each repeated by its Poisson count, in a random global order.

    Columns are those of ``docs``.  Rows that repeat an id and text get the same
    count.  ``rates`` holds few numbers per source and no text; Spark sends it
    to the documents where its written size allows, and otherwise splits the
    documents of a large source over several tasks.
    """
    draws = F.greatest(F.ceil(F.col("rate") / RATE_PER_DRAW), F.lit(1)).cast("int")
    plan = materialize(rates.select(F.col("source").alias("source"), draws.alias("draws"),
                                    cumulative(F.col("rate") / draws).alias("sums")), "source-plans")
    document = (F.lit(seed), F.col("doc")[id_col], text_key(F.col("doc")[text_col]))
    count = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, draw: n + F.size(
        F.filter("sums", lambda s: s < uniform(*document, draw))))
    chosen = (docs.select(F.struct(*docs.columns).alias("doc"))
              .join(plan, F.col("doc")[source_col].eqNullSafe(F.col("source")))
              .withColumn("copies", count).where("copies > 0")
              .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    return (chosen.withColumn("place", F.xxhash64(F.lit(seed + 1), *document[1:], "copy"))
            .repartition("place").sortWithinPartitions("place").select("doc.*"))


def mix_sources(docs: DataFrame, **parameters) -> DataFrame:
    """``docs`` mixed by the rates that ``source_rates`` derives with the given parameters."""
    return mix(docs, source_rates(docs, **parameters))


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """One epoch of all documents with smoothed source shares, shuffled."""
    return mix_sources(table(spark, root, "documents"))
