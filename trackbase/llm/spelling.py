"""Spelling variants: words one edit apart, and the form that most texts use.

Two words that differ by one inserted, deleted or replaced character agree in
their first or in their last half, so words are only compared with those that
share a half.  These stand in a sorted list.  The list is scanned once for many
words together: neighbours share a prefix, so the rows of the banded edit matrix
are computed once for all words that begin alike, and a range of the list is
skipped as soon as its shared prefix is more than one edit away.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackbase.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of one list that a task compares; longer lists are split.
LIST = 50_000
#: Words per task, and words that are looked up in a list together.
BUCKET, TOGETHER = 100_000, 5_000
#: Follow links this often, doubling their reach each time: a chain of forms has fewer than 2^6 links, since
#: counts are below 2^63 and at least double from word to form.
DOUBLINGS = 6

NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])
NEAR_DDL = "word string, n_near long, best_n long, best string"


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n`` of the runs of letters, A-Z lower-cased, that are long and frequent enough."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least_length},}}+"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy(F.translate("word", UPPER, LOWER).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def one_edit(asked: np.ndarray, asked_group: np.ndarray, listed: np.ndarray, group: np.ndarray, half: int):
    """Pairs of places in ``asked`` and ``listed`` whose words are one edit apart.

    Both are matrices of code points, ended by zeros; ``listed`` is sorted by group
    and word.  Words of one group share their first ``half`` characters.
    """
    lengths, asked_lengths = (listed > 0).sum(axis=1), (asked > 0).sum(axis=1)
    differs = listed[1:] != listed[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), listed.shape[1])
    shared = np.append(-1, np.where(group[1:] != group[:-1], -1, shared))
    word = np.arange(len(asked))
    begin, end = np.searchsorted(group, asked_group), np.searchsorted(group, asked_group, "right")
    band = np.tile(np.array([1, 0, 1]), (len(asked), 1))  # edits to one character less, as many, and one more
    found = []
    depth = half
    while len(word):
        word, begin, end, band = (x[begin < end] for x in (word, begin, end, band))
        more = asked_lengths[word] - depth
        done = np.flatnonzero((lengths[begin] == depth) & (np.abs(more) <= 1))
        done = done[band[done, more[done] + 1] == 1]
        found.append((word[done], begin[done]))
        if depth == listed.shape[1]:
            break
        cuts = np.flatnonzero(shared <= depth)
        first = np.searchsorted(cuts, begin)
        count = np.searchsorted(cuts, end) - first
        row = np.repeat(np.arange(len(word)), count)
        cut = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        begin, end = cuts[cut], np.append(cuts, len(listed))[cut + 1]
        letter, word, old = listed[begin, depth], word[row], band[row]
        own = [asked[word, at] if 0 <= at < asked.shape[1] else 0 for at in (depth - 1, depth, depth + 1)]
        less = np.minimum(old[:, 0] + (letter != own[0]), old[:, 1] + 1)
        same = np.minimum(np.minimum(old[:, 1] + (letter != own[1]), old[:, 2] + 1), less + 1)
        longer = np.minimum(old[:, 2] + (letter != own[2]), same + 1)
        band = np.stack([less, same, longer], axis=1)
        near = (band.min(axis=1) <= 1) & (letter > 0)
        word, begin, end, band = word[near], begin[near], end[near], band[near]
        depth += 1
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def points(words: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(words).view(np.uint32).reshape(len(words), -1).astype(np.int64)


def compare(rows: pa.Table) -> pa.Table:
    """For each word asked about, its near words in the lists at hand: how many, and the most frequent."""
    out = {name: [] for name in NEAR.names}
    halves, backward = rows.column("half").to_numpy(), rows.column("backward").to_numpy()
    asks, lists, counts = (rows.column(c).to_numpy() for c in ("asks", "lists", "n"))
    texts = rows.column("turned").to_pylist()
    for half in np.unique(halves):
        here = np.flatnonzero(halves == half)
        words = np.array([texts[i] for i in here])
        keys = np.stack([backward[here].astype(np.int64), rows.column("asker").to_numpy()[here],
                         rows.column("lister").to_numpy()[here]])
        _, start = np.unique(np.array([w[:half] for w in words]), return_inverse=True)
        _, group = np.unique(np.vstack([keys, start]), axis=1, return_inverse=True)
        group = group.ravel()
        order = np.lexsort((words, group))
        here, words, group = here[order], words[order], group[order]
        codes = points(words)
        listed = np.flatnonzero(lists[here])
        asking = np.flatnonzero(asks[here])
        for at in range(0, len(asking), TOGETHER):
            part = asking[at:at + TOGETHER]
            a, b = one_edit(codes[part], group[part], codes[listed], group[listed], int(half))
            a, b = part[a], listed[b]
            sizes = (codes > 0).sum(axis=1)
            # Each pair belongs to the half of its shorter word, and to the last halves only if the first ones differ.
            keep = np.minimum(sizes[a], sizes[b]) // 2 == half
            last = np.flatnonzero(keep & backward[here[a]])
            starts = lambda places: np.array([words[i][::-1][:half] for i in places], dtype=words.dtype)
            keep[last] = starts(a[last]) != starts(b[last])
            a, b = a[keep], b[keep]
            plain = np.array([words[i][::-1] if backward[here[i]] else words[i] for i in b], dtype=words.dtype)
            order = np.lexsort((plain, -counts[here[b]], a))
            a, b, plain = a[order], b[order], plain[order]
            first = np.flatnonzero(np.append(len(a) > 0, np.diff(a) != 0)) if len(a) else np.empty(0, np.int64)
            out["word"] += [words[i][::-1] if backward[here[i]] else words[i] for i in a[first]]
            out["n_near"] += np.diff(np.append(first, len(a))).tolist()
            out["best_n"] += counts[here[b[first]]].tolist()
            out["best"] += plain[first].tolist()
    return pa.Table.from_pydict({k: [str(x) for x in v] if k in ("word", "best") else v for k, v in out.items()}, NEAR)


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, best_n, best`` of the words in ``word, n`` that have words one edit away."""
    def entry(half: Column, backward: bool) -> Column:
        return F.struct(half.cast("int").alias("half"), F.lit(backward).alias("backward"))

    size = F.length("word")
    halves = [F.floor(size / 2), F.floor((size - 1) / 2)]
    entries = (counts.select("word", "n", F.explode(F.array_distinct(F.array(
        *(entry(h, backward) for h in halves for backward in (False, True))))).alias("e"))
        .select("word", "n", "e.*").withColumn("turned", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")))
        .withColumn("start", F.expr("left(turned, half)")))
    keys = ["half", "backward", "start"]
    long_lists = (entries.groupBy(*keys).count().where(F.col("count") > LIST)
                  .withColumn("parts", F.ceil(F.col("count") / LIST).cast("int")).drop("count"))
    # A long list is cut into parts, and each part of its words is compared with each part of the list.
    own = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    every = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    tasks = F.array_distinct(F.concat(
        F.transform(every, lambda i: F.struct(own.alias("asker"), i.alias("lister"))),
        F.transform(every, lambda i: F.struct(i.alias("asker"), own.alias("lister")))))
    dealt = (entries.join(long_lists, keys, "left").withColumn("own", own).withColumn("task", F.explode(tasks))
             .select("half", "backward", "start", "turned", "n", "task.*", (F.col("task.asker") == F.col("own")).alias("asks"),
                     (F.col("task.lister") == F.col("own")).alias("lists")))
    buckets = int(4 * counts.count() // BUCKET + 2 * counts.sparkSession.sparkContext.defaultParallelism)
    bucket = F.pmod(F.xxhash64(*keys, "asker", "lister"), F.lit(buckets))
    # Little to read but much to compare: dealt out by number, the buckets aren't merged for their size.
    found = dealt.withColumn("bucket", bucket).drop("start").repartition(buckets, "bucket").groupBy("bucket").applyInArrow(compare, NEAR_DDL)
    best = F.min(F.struct((-F.col("best_n")).alias("order"), "best")).alias("b")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("b.order")).alias("best_n"), "b.best")


def spelling_forms(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2,
                   times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of the texts.

    Words are runs of Latin letters with ``least_length`` characters that occur
    ``least_count`` times.  A word's ``form`` is its most frequent near word (one
    edit away; ties: the smallest), if that is ``times`` (at least 2) as frequent,
    else null, and ``root`` is where forms lead from the word, itself if nowhere.
    Null and empty texts have no words; repeated rows count each time.
    """
    counts = materialize(word_counts(docs, text_col, least_length, least_count), "word-counts")
    near = counts.join(near_words(counts), "word", "left")
    trusted = F.col("best_n") >= times * F.col("n")
    words = materialize(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(
        trusted, F.col("best")).alias("form"), F.when(trusted, F.col("best_n")).alias("form_n")), "word-forms")
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return words.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
