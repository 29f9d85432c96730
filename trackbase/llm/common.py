"""Text patterns and row selection shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of ASCII white space; every other character belongs to a token.
SPACES = r"[\x20\x09-\x0D]+"
#: Words: ASCII letters and digits, and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_key(text: Column) -> Column:
    """64-bit key that tells apart rows sharing an id; null and empty text get the same one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_documents(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` named by ``keys(id, text_key)``, all their columns unchanged.

    A null id matches a null id.  Rows that repeat an id together with its text
    count as one document, so one of them is returned.  The rows are looked up
    by id and text key, which spreads a repeated id over its texts.
    """
    matched = docs.join(
        keys, docs[id_col].eqNullSafe(keys["id"]) & (text_key(docs[text_col]) == keys["text_key"]),
        "left_semi")
    if docs.groupBy(id_col).count().filter("count > 1").isEmpty():
        return matched
    return matched.dropDuplicates([id_col, text_col])
