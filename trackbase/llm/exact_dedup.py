"""Exact deduplication of documents by recipes of content-defined chunks.

Every text is cut into chunks at places that its own characters decide, and a
document becomes a recipe: the ordered list of its chunks' identifiers.  Texts
are equal when their recipes are, so grouping and joining move a few bytes per
chunk and never the text.  Identifiers are verified: all chunks are
deduplicated by identifier and SHA-256 digest, and an identifier that stands
for two different chunks makes the run start over with other hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.llm.common import SPACES, keep_documents, table, text_key
from trackbase.session import materialize

#: A chunk ends after 512 to 4,096 characters, at the first space that follows a
#: vowel and one of these consonants; a text without such a place is cut at 4,096.
CHUNK = r"(?s).{512,4096}?(?<=[bdghklmnprst][aeiouy] )|.{1,4096}"


def normalized(text: Column) -> Column:
    """Text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def hashed(chunk: Column, attempt: int) -> Column:
    """128-bit identifier of a chunk from two differently seeded hashes."""
    return F.struct(F.xxhash64(F.lit(2 * attempt), chunk).alias("a"),
                    F.xxhash64(F.lit(2 * attempt + 1), chunk).alias("b"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     identifier: Callable[[Column, int], Column] = hashed) -> DataFrame:
    """One row per row of ``docs``: ``id, text_key, text_sha256, keep_id, group_size, kept``.

    Texts are equal when identical after turning white space runs into single
    spaces.  The row with the smallest id of a group is kept; null ids come
    last, and of rows repeating that id exactly one is kept.  Null and empty
    texts form one group of their own.  An empty table gives an empty result.
    """
    text = normalized(F.col(text_col))
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    for attempt in count():
        rows = materialize(docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
            text_key(F.col(text_col)).alias("text_key"), F.sha2(text, 256).alias("text_sha256"),
            F.transform(chunks, lambda c: F.struct(identifier(c, attempt).alias("identifier"),
                                                   F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks")), "recipes")
        distinct = rows.select(F.inline("chunks")).distinct()
        if distinct.groupBy("identifier").count().filter("count > 1").isEmpty():
            break
    rows = rows.withColumn("recipe", F.col("chunks.identifier")).drop("chunks")
    groups = materialize(rows.groupBy("recipe").agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("keeper"),
        F.count("*").alias("group_size")), "recipe-groups")
    return rows.join(groups, "recipe").select(
        "id", "text_key", "text_sha256", F.col("keeper.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = duplicate_groups(docs, id_col, text_col).filter("kept").select("id", "text_key")
    return keep_documents(docs, kept, id_col, text_col)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document each document's text is kept as, over the whole table."""
    return duplicate_groups(table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
