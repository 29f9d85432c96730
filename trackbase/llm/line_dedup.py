"""Lines that repeat across documents, exactly or within a few edits.

Equal lines are found by hash.  For near copies, each distinct line is cut into
one segment more than the edits allowed, so a copy still holds one of them
unchanged: the segments form an index by length, and every line probes it with
the few substrings where such a segment can lie.  Where a segment is common to
lines of several groups, the rest of each line is cut and probed once more.  What
meets is verified by Spark's banded edit distance, which gives up beyond the
threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.llm.common import table
from trackbase.operators.graph import components
from trackbase.session import materialize


def has_text(line: Column) -> Column:
    """Whether a line holds more than ASCII white space."""
    return line.rlike(r"[^\x20\x09-\x0D]")


def segment_start(length: Column, segment: int, edits: int) -> Column:
    """0-based start of a segment; the later ones take the remainder."""
    k = edits + 1
    short = F.floor(length / k)
    return (segment * short + F.greatest(F.lit(0), F.lit(segment - k) + length - k * short)).cast("int")


def own_segments(lines: DataFrame, edits: int) -> DataFrame:
    """``part, rest`` for each segment of ``lines(line, n)``, next to their other columns.

    ``part`` is the segment's key, ``rest`` the line without it; ``n`` is the line's length.
    """
    line, n = F.col("line"), F.col("n")
    kept = [c for c in lines.columns if c not in ("line", "n")]
    cut = [(segment_start(n, i, edits), segment_start(n, i + 1, edits)) for i in range(edits + 1)]
    parts = F.array(*(F.struct(F.xxhash64(n, F.lit(i), F.substring(line, start + 1, end - start)).alias("part"),
                               start.alias("start"), (end - start).alias("size")) for i, (start, end) in enumerate(cut)))
    return lines.select(*kept, "line", F.inline(parts)).select(*kept, "part", without(line, F.col("start"), F.col("size")).alias("rest"))


def without(line: Column, start: Column, size: Column) -> Column:
    """A line without the ``size`` characters that follow the first ``start``."""
    return F.concat(F.substring(line, F.lit(1), start), F.substring(line, start + size + 1, F.length(line)))


def probes(lines: DataFrame, edits: int) -> DataFrame:
    """``part, rest`` for each substring where an equally long or shorter line has a segment.

    ``lines`` is as in ``own_segments``.  With ``less`` characters fewer in the
    indexed line, segment ``i`` can have moved by at most ``i`` edits before it
    and what is left after it.  The places are rows, not one expression each,
    which keeps the generated code small enough for the JVM to compile.
    """
    k = edits + 1
    kept = [c for c in lines.columns if c not in ("line", "n")]
    places = [F.struct(F.lit(less).alias("less"), F.lit(i).alias("i"), F.lit(shift).alias("shift"))
              for less in range(k) for i in range(k)
              for shift in range(max(-i, less - (edits - i)), min(i, less + (edits - i)) + 1)]
    at = (lines.select(*kept, "line", "n", F.explode(F.array(*places)).alias("place"))
          .select(*kept, "line", "n", "place.i", "place.shift", (F.col("n") - F.col("place.less")).alias("length"))
          .withColumn("longer", F.col("length") % k)
          .withColumn("start", F.expr(f"int(i * (length div {k}) + greatest(0, i - {k} + longer) + shift)"))
          .withColumn("size", F.expr(f"int(length div {k}) + int(i >= {k} - longer)")))
    start, size = F.col("start"), F.col("size")
    return (at.where("length >= 0 and start >= 0 and start + size <= n")
            .select(*kept, F.xxhash64("length", "i", F.substring("line", start + 1, size)).alias("part"),
                    without(F.col("line"), start, size).alias("rest")))


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.split(text_col, "\n").alias("lines"))
    return rows.select("row", "id", F.posexplode_outer("lines").alias("at", "line"))


def line_links(docs: DataFrame, edits: int = 2, min_chars: int = 20, text_col: str = "text") -> DataFrame:
    """``a, b``: links that join all distinct lines within ``edits`` edits of each other into groups.

    Lines have at least ``min_chars`` characters and are named by their hash.
    Each is first compared with one leader per segment it meets; segments whose
    lines are all in one group by then need no more comparisons, so a large
    group of near copies isn't compared pair by pair.  Lines of different groups
    around a common segment are near copies only if what is left of them is, so
    they have to meet in a segment of that as well.
    """
    lines = (docs.select(F.explode(F.split(text_col, "\n")).alias("line")).withColumn("n", F.length("line"))
             .where((F.col("n") >= max(min_chars, edits + 1)) & has_text(F.col("line"))))
    key = F.xxhash64("line")
    owned = materialize(own_segments(lines.select(key.alias("a"), "line", "n"), edits).select("a", "part").distinct(), "line-segments")
    leaders = owned.groupBy("part").agg(F.min("a").alias("leader"), F.count("*").alias("members"))
    # Most probes meet nothing, so repeated ones are only taken out of those that do.
    met = materialize(probes(lines.select(key.alias("b"), "line", "n"), edits).select("b", "part").join(leaders, "part")
                      .where("b <> leader or members > 1").distinct(), "line-probes")
    wanted = met.select("b").unionAll(met.select("leader")).unionAll(
        owned.join(met.select("part").distinct(), "part", "left_semi").select("a")).distinct().toDF("key")
    texts = materialize(lines.select(key.alias("key"), "line").join(wanted, "key", "left_semi").distinct(), "line-texts")

    def close(pairs: DataFrame) -> DataFrame:
        return (pairs.distinct().join(texts.select(F.col("key").alias("a"), F.col("line").alias("line_a")), "a")
                .join(texts.select(F.col("key").alias("b"), F.col("line").alias("line_b")), "b")
                .where(F.levenshtein("line_a", "line_b", edits) >= 0).select("a", "b"))

    found = materialize(close(met.where("b <> leader").select(F.col("leader").alias("a"), "b")), "line-links")
    groups = materialize(components(found), "line-leader-groups")

    def grouped(rows: DataFrame, name: str) -> DataFrame:
        return (rows.select("part", name).join(groups, F.col(name) == F.col("node"), "left")
                .select("part", name, F.coalesce("component", name).alias(f"group_{name}")))

    one = grouped(owned.join(met.select("part").distinct(), "part", "left_semi"), "a")
    two = grouped(met, "b")
    several = (one.select("part", F.col("group_a").alias("g")).unionAll(two.select("part", "group_b"))
               .groupBy("part").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low < high").select("part"))
    several = materialize(several, "line-common-parts")

    def again(cut: Callable[[DataFrame, int], DataFrame], rows: DataFrame, name: str) -> DataFrame:
        """``name, group, outer, part``: lines around common segments ``outer``, by the segments of their rest."""
        rows = rows.join(several, "part", "left_semi")
        known = texts.join(rows.select(F.col(name).alias("key")).distinct(), "key", "left_semi")
        rests = cut(known.select(F.col("key").alias(name), "line", F.length("line").alias("n")), edits).join(rows, ["part", name])
        named = rests.select(name, f"group_{name}", F.col("part").alias("outer"), F.col("rest").alias("line"), F.length("rest").alias("n"))
        return cut(named, edits).select(name, f"group_{name}", "outer", "part").distinct()

    rest = again(own_segments, one, "a").join(again(probes, two, "b"), ["outer", "part"]).where("group_a <> group_b").select("a", "b")
    return found.unionAll(close(rest))


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id, n_lines, repeated``, one row per row of ``docs``.

    ``repeated`` holds the numbers (from 0) of the lines that repeat an earlier
    one, in this or another document; the first of a group, by smallest id and
    then place, stays.  Lines repeat when they are equal, or reach each other by
    steps of at most ``edits`` edits between lines of at least ``min_chars``
    characters.  Blank lines never repeat.  Null text has no lines; rows that
    repeat an id are told apart, and null ids come last.
    """
    keyed = F.when(has_text(F.col("line")), F.xxhash64("line"))
    lines = materialize(lines_of(docs, id_col, text_col).select("row", "id", "at", keyed.alias("key")), "lines")
    groups = materialize(components(line_links(docs, edits, min_chars, text_col)), "line-groups")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row", "at")
    first = (lines.where("key is not null").groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .join(groups, F.col("key") == F.col("node"), "left").withColumn("group", F.coalesce("component", "key")))
    kept = first.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    named = first.select("key", "group").join(kept, "group").select("key", "kept")
    again = (lines.join(named, "key").where(place != F.col("kept")).groupBy("row")
             .agg(F.sort_array(F.collect_list("at")).alias("repeated")))
    return (lines.groupBy("row").agg(F.first("id").alias("id"), F.count("at").alias("n_lines"))
            .join(again, "row", "left")
            .select("id", "n_lines", F.coalesce("repeated", F.expr("cast(array() as array<int>)")).alias("repeated")))


def without_lines(text: Column, repeated: Column) -> Column:
    """The text without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(repeated, i)), "\n")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The repeated lines of every document, over the whole table."""
    return repeated_lines(table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_lines", F.size("repeated").cast("long").alias("n_repeated"), "repeated")
