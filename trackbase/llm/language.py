"""Language of web pages from several kinds of evidence, fused by Bayes' rule.

A word model gives each language's likelihood of the visible text.  Grouped sums
of those posteriors then tell how languages are spread over declared markup
languages, address suffixes and hosts; a host with few pages borrows from its
domain and that from the whole crawl.  A page's own posterior is taken out of
these sums first, so that it can't confirm itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.llm.common import WORD, table
from trackbase.llm.html_text import render
from trackbase.llm.quality import WORDS
from trackbase.session import materialize

BUCKETS = 1 << 16
#: Places that texts are dealt to by their hash; a sample takes the first ones.
PLACES = 1_000_000_000
#: Words of evidence that a text counts for at most, as neighbouring words aren't independent.
TEXT_WEIGHT = 20
#: Pages that a group's parent counts for in its smoothed distribution.
PRIOR_PAGES = 5.0


def word_model(texts: DataFrame, max_rows: int = 10_000, least_rows: int = 1_000) -> tuple[list[str], np.ndarray]:
    """Languages, and log probabilities of hashed words, from a sample of ``texts(lang, text)``.

    The sample holds about ``max_rows`` texts, and more where a language would
    have fewer than ``least_rows``: a rarer one keeps all its texts.
    """
    known = texts.where("lang is not null and text is not null").withColumn(
        "place", F.pmod(F.xxhash64("text"), F.lit(PLACES)))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"), F.min("place").alias("first")).collect()
    share = max_rows / max(sum(r.n for r in sizes), 1)
    # The first place is always taken, so many copies of one text can't all be left out.
    ends = [(r.lang, max(r.first + 1, int(min(1.0, max(share, least_rows / r.n)) * PLACES))) for r in sizes]
    ends = texts.sparkSession.createDataFrame(ends, "lang string, end long")
    chosen = known.join(F.broadcast(ends), "lang").where("place < end")
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(f"{WORD}+"), F.lit(0)))
    found = (chosen.select("lang", words.alias("word")).groupBy("lang", (F.crc32("word") % BUCKETS).alias("bucket")).count()
             .groupBy("lang").agg(F.collect_list(F.struct("bucket", "count")).alias("cells")).orderBy("lang").toArrow())
    languages = found["lang"].to_pylist() or ["und"]
    counts = np.full((len(languages), BUCKETS), 0.1)
    for row, cells in zip(counts, found["cells"]):
        row[cells.values.field("bucket").to_numpy()] += cells.values.field("count").to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(spark: SparkSession, model: np.ndarray) -> Callable[[Column], Column]:
    """Log likelihood of a page's visible text under each language, as a column function."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def evidence(pages: pa.Array) -> pa.Array:
        out = []
        for page in pages:
            words = render(page.as_py()).lower().encode("utf-8", "surrogatepass").translate(WORDS).split()
            at = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS
            out.append(shared.value[:, at].sum(axis=1) * min(1.0, TEXT_WEIGHT / max(len(words), 1)))
        return pa.array(out, pa.list_(pa.float64()))

    return evidence


def normalized(logs: Column) -> Column:
    """Probabilities from log scores."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def spread(rows: DataFrame, keys: list[str], name: str, n: int) -> DataFrame:
    """``keys`` and a struct ``name``: the sums of a group's posteriors by language, and its number of pages."""
    sums = F.array(*(F.sum(F.col("posterior")[i]) for i in range(n)))
    return rows.groupBy(*keys).agg(F.struct(sums.alias("sums"), F.count("*").alias("pages")).alias(name))


def shares_of_others(group: str, above: Column) -> Column:
    """The languages' shares among a group's other pages, smoothed by the shares ``above`` it."""
    others = F.col(f"{group}.pages") - 1 + PRIOR_PAGES
    return F.transform(F.arrays_zip(F.col(f"{group}.sums").alias("s"), F.col("posterior").alias("own"), above.alias("p")),
                       lambda x: (F.greatest(x["s"] - x["own"], F.lit(0.0)) + PRIOR_PAGES * x["p"]) / others)


def identify_languages(pages: DataFrame, texts: DataFrame, id_col: str = "page_id", url_col: str = "url",
                       html_col: str = "html") -> DataFrame:
    """``id, declared, text_language, language, probability``, one row per row of ``pages``.

    ``texts(lang, text)`` are examples for the word model.  Missing evidence is
    a group of its own: a page without text, address or declared language is
    judged by the rest.  Ties go to the first language in alphabetical order;
    without examples every page is ``und``.
    """
    languages, model = word_model(texts)
    n = len(languages)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html_col), F.lit("")), r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    rows = materialize(pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), declared.alias("declared"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"), F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        text_evidence(pages.sparkSession, model)(F.col(html_col)).alias("logs")).withColumn("posterior", normalized(F.col("logs"))),
        "language-evidence")
    everywhere = spread(rows, [], "crawl", n)
    by_host = materialize(spread(rows, ["domain", "host"], "by_host", n), "language-hosts")
    by_domain = by_host.groupBy("domain").agg(F.struct(
        F.array(*(F.sum(F.col("by_host.sums")[i]) for i in range(n))).alias("sums"), F.sum("by_host.pages").alias("pages")).alias("by_domain"))
    joined = (rows.join(by_host.join(by_domain, "domain"), ["domain", "host"]).join(spread(rows, ["suffix"], "by_suffix", n), "suffix")
              .join(spread(rows, ["declared"], "by_declared", n), "declared").join(F.broadcast(everywhere)))
    shares = (joined.withColumn("overall", shares_of_others("crawl", F.array(*[F.lit(1 / n)] * n)))
              .withColumn("host_shares", shares_of_others("by_host", shares_of_others("by_domain", F.col("overall"))))
              .withColumn("suffix_shares", shares_of_others("by_suffix", F.col("overall")))
              .withColumn("declared_shares", shares_of_others("by_declared", F.col("overall"))))
    score = F.transform(F.arrays_zip("logs", "overall", "host_shares", "suffix_shares", "declared_shares"), lambda e: (
        e["logs"] + F.log(e["host_shares"]) + F.log(e["suffix_shares"]) + F.log(e["declared_shares"]) - 2 * F.log(e["overall"])))
    names = F.array(*map(F.lit, languages))
    best = lambda p: names[(F.array_position(p, F.array_max(p)) - 1).cast("int")]
    return (shares.withColumn("fused", normalized(score))
            .select("id", F.nullif("declared", F.lit("")).alias("declared"), best(F.col("posterior")).alias("text_language"),
                    best(F.col("fused")).alias("language"), F.array_max("fused").alias("probability")))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page, over the whole table."""
    return identify_languages(table(spark, root, "pages"), table(spark, root, "documents")).withColumnRenamed("id", "page_id")
