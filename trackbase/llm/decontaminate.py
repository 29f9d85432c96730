"""Benchmark decontamination: windows of test items found inside documents.

A window is a run of consecutive item words.  They are searched with the
Wu-Manber method on words: the last two words under the search position say how
far it may jump (a pair in no window skips nearly a whole one), a pair that ends
some window selects that window's bucket, and comparing the words confirms the
occurrence.  Reading a document therefore looks at about every twelfth pair.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.llm.common import table
from trackbase.session import materialize

#: Runs of lower-case ASCII letters, digits and characters beyond ASCII, as UTF-8.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Item words searched in one pass over the documents; more items take more passes.
BLOCK_WORDS = 4_000_000


def words_of(text: str | None) -> list[bytes]:
    return WORD_BYTES.findall((text or "").encode("utf-8", "surrogatepass").lower())


class WindowSearch:
    """Tables for finding equally long word windows."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set]):
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, self.furthest), length - end)
            self.buckets[window[-self.block:]].append((window[0], list(window), items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start and items of every window occurrence, in text order."""
        length, block, shift, furthest = self.length, self.block, self.shift.get, self.furthest
        end, n = length, len(words)
        while end <= n:
            pair = tuple(words[end - block:end])
            jump = shift(pair, furthest)
            if jump:
                end += jump
                continue
            start = end - length
            first = words[start]
            for begins, window, items in self.buckets[pair]:
                if begins == first and words[start:end] == window:
                    yield start, items
            end += 1


def searches(items: list[tuple[object, str]], width: int) -> list[WindowSearch]:
    """One search per window length: ``width`` words, and the whole of each shorter item."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        n = min(width, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            by_length[n][tuple(words[at:at + n])].add(item_id)
    return [WindowSearch(n, windows) for n, windows in sorted(by_length.items())]


def find_windows(text: str | None, tables: list[WindowSearch]) -> tuple[int, list[list[int]], set]:
    """Number of words, merged (start, end) word ranges inside occurrences, and the items found."""
    words = words_of(text)
    ranges, items = [], set()
    for search in tables:
        for start, found in search.occurrences(words):
            ranges.append((start, start + search.length))
            items |= found
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return len(words), merged, items


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """The items in blocks of about BLOCK_WORDS words, one block on the driver at a time."""
    block, held = [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), text_col).where(f"`{text_col}` is not null").toLocalIterator():
        block.append((row[0] or "", row[1]))
        held += len(row[1]) // 2 + 1
        if held >= BLOCK_WORDS:
            yield block
            block, held = [], 0
    yield block


def search_function(tables: Broadcast) -> Callable[[Column], Column]:
    """The search of a block of items as a column function over texts."""
    fields = pa.struct([("n_words", pa.int64()), ("ranges", pa.list_(pa.list_(pa.int32()))),
                        ("items", pa.list_(pa.string()))])

    @F.arrow_udf("struct<n_words: long, ranges: array<array<int>>, items: array<string>>")
    def search(texts: pa.Array) -> pa.Array:
        found = (find_windows(text.as_py(), tables.value) for text in texts)
        return pa.array([{"n_words": n, "ranges": ranges, "items": sorted(items)} for n, ranges, items in found], fields)

    return search


def mark_contamination(docs: DataFrame, benchmark: DataFrame, name: str = "contamination", width: int = 13,
                       text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with one more column ``name``: ``n_words, n_hit, ranges, items, contaminated``.

    Words are runs of ASCII letters and digits and characters beyond ASCII, with
    A-Z lower-cased.  A document word is hit when it lies in an occurrence of a
    window: ``width`` consecutive words of an item, or a whole shorter item.
    ``ranges`` are the hit word ranges, end exclusive, and ``items`` the sorted
    ids found, as text.  A document is contaminated when at least one in twenty
    of its words is hit.  Null and wordless texts have no words and are clean,
    as is everything where the benchmark is empty; items without words are
    ignored, and items repeating an id count as one.
    """
    columns = docs.columns
    out = None
    for block in item_blocks(benchmark, item_id, item_text):
        search = search_function(docs.sparkSession.sparkContext.broadcast(searches(block, width)))
        if out is None:
            out = docs.select(F.struct(*columns).alias("doc"), F.array(search(F.col(text_col))).alias("hits"))
        else:
            out = materialize(out, "decontamination").select(
                "doc", F.array_append("hits", search(F.col("doc")[text_col])).alias("hits"))
    merged = F.expr("""aggregate(array_sort(flatten(hits.ranges)), cast(array() as array<array<int>>), (done, r) ->
        if(size(done) > 0 and r[0] <= element_at(done, -1)[1],
           concat(slice(done, 1, size(done) - 1), array(array(element_at(done, -1)[0], greatest(element_at(done, -1)[1], r[1])))),
           concat(done, array(r))))""")
    ranges = F.when(F.size("hits") == 1, F.col("hits")[0]["ranges"]).otherwise(merged)
    out = out.select("doc", F.col("hits")[0]["n_words"].alias("n_words"), ranges.alias("ranges"),
                     F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"))
    n_hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
    out = out.withColumn("n_hit", n_hit)
    return out.select("doc.*", F.struct(
        "n_words", "n_hit", "ranges", "items",
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")).alias(name))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    marked = mark_contamination(docs, benchmark, "__contamination", text_col=text_col)
    return marked.where("not __contamination.contaminated").select(*docs.columns)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, over the whole tables."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, table(spark, root, "benchmark"), "found")
    return marked.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), "found.contaminated")
