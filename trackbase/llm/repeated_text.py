"""Passages that repeat across documents, found by prefix-free parsing.

A byte is repeated when some string of ``LENGTH`` bytes over it also starts
earlier: in a document with a smaller id, or further up in the same one.

* *Phrases.* The smallest rolling hash in the window after a position is its
  trigger.  Equal strings have their trigger at the same place, and neighbouring
  positions mostly share one; a run that does is a phrase, about 30 bytes long.
* *Parse.* Only phrases cross the network, as a few bytes each: a key that every
  string of the phrase contains after its trigger, and a hash of all the bytes
  that its strings cover.  A later phrase with the same bytes repeats as a whole.
* *Order.* Phrases that share their key but not all bytes lie at the ends of
  repeated passages.  They are sorted by what precedes the trigger (the suffixes
  of the dictionary) and by what follows it (the suffixes of the parse); both
  orders combined put equal strings next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.llm.common import table
from trackbase.session import materialize

#: Bytes of a string that counts as repeated.
LENGTH = 100
#: Positions that a trigger is chosen from, and bytes that its hash covers.
WINDOW, GRAM = 64, 16
#: Bytes from the trigger on that all strings of a phrase contain.
SHARED = LENGTH - WINDOW + 1
#: Bytes of text that are parsed at once, and phrases in a bucket.
PIECE, BUCKET = 2_000_000, 400_000
#: A key with more than this share of all phrases, and this many, is too common for one bucket.
COMMON_SHARE, COMMON = 1e-5, 500

PHRASE = np.dtype([("id", "<i8"), ("version", "<i4"), ("at", "<u4"), ("low", "u1"), ("starts", "u1"), ("state", "u1"),
                   ("key", "<u8"), ("whole", "<u8")])
#: States of a phrase: not compared yet, repeated as a whole, or sharing its key with other phrases.
NEW, REPEATED, OPEN = range(3)
MULTIPLIER = 0x9E3779B97F4A7C15
POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}
BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
FRAGMENT = pa.schema([("bucket", pa.int64()), ("phrases", pa.binary()), ("texts", pa.binary())])
FRAGMENT_DDL = "bucket long, phrases binary, texts binary"


def packed(phrases: np.ndarray) -> bytes:
    """Byte by byte of all phrases, so that the many zeros lie together and compress."""
    return np.ascontiguousarray(phrases.view(np.uint8).reshape(len(phrases), -1).T).tobytes()


def unpacked(parts: list[bytes]) -> np.ndarray:
    size = PHRASE.itemsize
    rows = [np.frombuffer(p, np.uint8).reshape(size, -1).T for p in parts if p]
    return np.ascontiguousarray(np.concatenate([np.empty((0, size), np.uint8), *rows])).view(PHRASE).ravel()


def fragments(bucket: np.ndarray, phrases: np.ndarray, texts: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """One row per bucket with its phrases."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    parts = np.split(order, cuts) if len(order) else []
    yield pa.RecordBatch.from_pydict({
        "bucket": [int(b) for b in bucket[np.append(0, cuts)]] if parts else [],
        "phrases": [packed(phrases[p]) for p in parts],
        "texts": [None if texts is None else texts[p].tobytes() for p in parts]}, FRAGMENT)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers and their inverses, computed once per task."""
    if size not in POWERS:
        POWERS[size] = tuple(np.cumprod(np.full(size, m, np.uint64)) for m in (MULTIPLIER, pow(MULTIPLIER, -1, 2**64)))
    return POWERS[size]


def parsed(data: np.ndarray, ends: np.ndarray, first: int, last: int):
    """Phrases of the strings that start at ``first`` to ``last``: document, start, end, trigger; and a hash function."""
    data = data[first:last + LENGTH]
    up, down = powers(PIECE + LENGTH + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * up[:len(data)], out=total[1:])

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((total[end] - total[start]) * down[start])

    n = len(data) - LENGTH + 1
    if n <= 0:
        return *(np.empty(0, np.int64),) * 4, hashed
    grams = mixed((total[GRAM:] - total[:-GRAM]) * down[:len(data) + 1 - GRAM])
    # Of equal hashes the last one wins, so that the choice depends on the window's content alone.
    best = (grams & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - np.arange(len(grams), dtype=np.uint64))
    width = 1
    while width < WINDOW:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    trigger = (np.uint64(0xFFFFFFFF) - (best[:n] & np.uint64(0xFFFFFFFF))).astype(np.int64)
    start = np.arange(min(n, last - first))
    document = np.searchsorted(ends, start + first, "right")
    inside = start + first + LENGTH <= ends[document]
    start, document = start[inside], document[inside]
    trigger = trigger[start]
    begins = np.flatnonzero(np.append(len(start) > 0, (np.diff(trigger) != 0) | (np.diff(document) != 0)))
    stops = np.append(begins[1:], len(start)) - 1 if len(begins) else begins
    return document[begins], start[begins], start[stops], trigger[begins], hashed


def pieces(batch: pa.RecordBatch, size: int):
    """The texts of a batch as one run of bytes, and the places where each piece of it begins and stops."""
    texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    return data, ends, [(at, min(at + size, len(data))) for at in range(0, len(data), size)]


def count_common(batches: Iterator[pa.RecordBatch], piece: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Keys that stand in many different phrases of a piece; with key null, the number of phrases."""
    for batch in batches:
        data, ends, parts = pieces(batch, piece)
        for first, last in parts:
            _, start, stop, trigger, hashed = parsed(data, ends, first, last)
            key, whole = hashed(trigger, trigger + SHARED), hashed(start, stop + LENGTH)
            key = key[np.unique(whole, return_index=True)[1]]
            keys, times = np.unique(key, return_counts=True)
            often = times >= max(3, COMMON_SHARE * len(key))
            yield pa.RecordBatch.from_arrays([pa.array([*keys[often].astype(np.int64).tolist(), None], pa.int64()),
                                              pa.array([*times[often].tolist(), len(start)], pa.int64())], schema=schema)


def settled(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest phrase of each content, and the later ones.  Copies of one place are one phrase."""
    order = np.lexsort((phrases["at"], phrases["version"], phrases["id"], phrases["whole"], phrases["key"]))
    phrases = phrases[order]
    same = np.ones(len(phrases), bool)
    same[:1] = False
    for name in ("key", "whole"):
        same[1:] &= phrases[name][1:] == phrases[name][:-1]
    again = same.copy()
    for name in ("id", "version", "at"):
        again[1:] &= phrases[name][1:] == phrases[name][:-1]
    return phrases[~same], phrases[same & ~again]


def deal_phrases(batches: Iterator[pa.RecordBatch], piece: int, buckets: int, common) -> Iterator[pa.RecordBatch]:
    """Phrases to the buckets of their keys; one with a common key is cut into its single strings."""
    for batch in batches:
        data, ends, parts = pieces(batch, piece)
        begins = np.append(0, ends)
        ids, versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "version"))
        for first, last in parts:
            document, start, stop, trigger, hashed = parsed(data, ends, first, last)
            key, whole = hashed(trigger, trigger + SHARED), hashed(start, stop + LENGTH)
            cut = np.isin(key, common.value)
            count = np.where(cut, stop - start + 1, 1)
            row = np.repeat(np.arange(len(start)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            out = np.zeros(len(row), PHRASE)
            low = trigger[row] - start[row] - nth
            string = hashed(trigger[row] - low, trigger[row] - low + LENGTH)
            out["id"], out["version"] = ids[document][row], versions[document][row]
            out["at"] = trigger[row] + first - begins[document][row]
            out["low"], out["starts"] = low, np.where(cut, 1, stop - start + 1)[row]
            out["key"] = np.where(cut[row], string, key[row])
            # The place of the trigger counts too: phrases are equal when their strings are, one by one.
            out["whole"] = np.where(cut[row], string, mixed(whole[row] + low.astype(np.uint64)))
            firsts, later = settled(out)
            bucket = np.append(firsts["key"], later["key"]) >> np.uint64(40)
            for phrases in (firsts, later):
                phrases["key"] &= np.uint64(2**40 - 1)
                phrases["whole"] &= np.uint64(2**48 - 1)
            later["state"], later["key"], later["whole"] = REPEATED, 0, 0
            yield from fragments(bucket % np.uint64(buckets), np.append(firsts, later))


def by_document(phrases: np.ndarray, buckets: int) -> np.ndarray:
    h = mixed(phrases["id"].view(np.uint64) * np.uint64(MULTIPLIER) + phrases["version"].astype(np.uint64))
    return h % np.uint64(buckets)


def settle_bucket(group: pa.Table, buckets: int) -> pa.Table:
    """What repeats as a whole, and what shares its key with different phrases, by document."""
    phrases = unpacked(group.column("phrases").to_pylist())
    new = phrases["state"] == NEW
    firsts, later = settled(phrases[new])
    later["state"] = REPEATED
    _, key, times = np.unique(firsts["key"], return_inverse=True, return_counts=True)
    several = firsts[times[key] > 1] if len(firsts) else firsts
    several["state"] = OPEN
    out = np.concatenate([phrases[~new], later, several])
    out["key"], out["whole"] = 0, 0
    return pa.Table.from_batches(fragments(by_document(out, buckets), out))


def gather_documents(group: pa.Table, state: int) -> pa.Table:
    """``id, version`` of each document with its strings in that state, as runs of starts."""
    phrases = unpacked(group.column("phrases").to_pylist())
    phrases = phrases[phrases["state"] == state]
    phrases = phrases[np.lexsort((-phrases["low"].astype(np.int64), phrases["at"], phrases["version"], phrases["id"]))]
    cuts = np.flatnonzero((np.diff(phrases["id"]) != 0) | (np.diff(phrases["version"]) != 0)) + 1
    parts = np.split(phrases, cuts) if len(phrases) else []
    return pa.Table.from_pydict({
        "of_id": [int(p["id"][0]) for p in parts], "of_version": [int(p["version"][0]) for p in parts],
        "runs": [packed(p) for p in parts]}, RUNS)


RUNS = pa.schema([("of_id", pa.int64()), ("of_version", pa.int32()), ("runs", pa.binary())])
RUNS_DDL = "of_id long, of_version int, runs binary"


def deal_texts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Open phrases with the bytes around their triggers, to the buckets of their keys."""
    around = np.arange(WINDOW - 1 + LENGTH) - (WINDOW - 1)
    seen = set()
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for text, runs in zip(texts, batch.column("runs")):
            phrases = unpacked([runs.as_py()])
            document = int(phrases["id"][0]), int(phrases["version"][0])
            if document in seen:
                continue
            seen.add(document)
            data = np.frombuffer(text.as_py(), np.uint8)
            low, at = phrases["low"].astype(np.int64)[:, None], phrases["at"].astype(np.int64)[:, None]
            used = (around >= -low) & (around < LENGTH - low + phrases["starts"].astype(np.int64)[:, None] - 1)
            context = np.where(used, data[np.where(used, at + around, 0)], 0).astype(np.uint8)
            shared = context[:, WINDOW - 1:WINDOW - 1 + SHARED].astype(np.uint64)
            key = mixed((BYTES[shared] * powers(PIECE + LENGTH + 1)[0][:SHARED]).sum(axis=1, dtype=np.uint64))
            yield from fragments(key % np.uint64(buckets), phrases, context)


def places(rows: np.ndarray) -> np.ndarray:
    """Number of each row's content, and for rows in their order the bytes shared with the row before."""
    order = np.argsort(rows.view(f"V{rows.shape[1]}").ravel(), kind="stable")
    differs = rows[order[1:]] != rows[order[:-1]]
    return order, np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1]))


def order_bucket(group: pa.Table, buckets: int) -> pa.Table:
    """Strings of open phrases that start earlier elsewhere.

    A string that starts ``low`` bytes before its trigger is known by its place in
    two orders: that of what precedes triggers, read backwards, and that of what
    follows them.  Neighbours that share enough bytes in both are equal there.
    """
    phrases = unpacked(group.column("phrases").to_pylist())
    context = np.frombuffer(b"".join(group.column("texts").to_pylist()), np.uint8).reshape(len(phrases), -1)
    order = np.lexsort((phrases["at"], phrases["version"], phrases["id"]))
    phrases, context = phrases[order], context[order]
    before, before_shared = places(np.ascontiguousarray(context[:, WINDOW - 2::-1]))
    after, after_shared = places(np.ascontiguousarray(context[:, WINDOW - 1:]))
    low, starts = phrases["low"].astype(np.int64), phrases["starts"].astype(np.int64)
    found = []
    for offset in range(WINDOW):
        here = np.flatnonzero((offset <= low) & (offset > low - starts))
        left, right = np.empty(len(phrases), np.int64), np.empty(len(phrases), np.int64)
        left[before] = np.cumsum(before_shared < offset)
        right[after] = np.cumsum(after_shared < LENGTH - offset)
        _, first, string = np.unique(left[here] * (len(phrases) + 1) + right[here], return_index=True, return_inverse=True)
        lead = phrases[here[first]][string]
        own = phrases[here]
        repeated = own[(own["at"] != lead["at"]) | (own["id"] != lead["id"]) | (own["version"] != lead["version"])]
        repeated["low"], repeated["starts"], repeated["state"] = offset, 1, REPEATED
        found.append(repeated)
    out = np.concatenate(found)
    return pa.Table.from_batches(fragments(by_document(out, buckets), out))


def cut_texts(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The texts' bytes without those that repeated strings cover."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
        sizes, removed, kept = [], [], []
        for text, runs in zip(texts, batch.column("runs")):
            text = text.as_py()
            sizes.append(len(text))
            if not runs.is_valid:
                removed.append([])
                kept.append(text)
                continue
            phrases = unpacked([runs.as_py()])
            start = phrases["at"].astype(np.int64) - phrases["low"]
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + phrases["starts"] + LENGTH - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            removed.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(
            removed, schema.field("removed").type), pa.array(kept, pa.binary())], schema=schema)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", piece: int = PIECE) -> DataFrame:
    """``id, n_bytes, removed, kept``, one row per row of ``docs``.

    ``removed`` lists the ``start`` and ``end`` (exclusive) of the bytes taken out
    of the UTF-8 text, and ``kept`` holds the others.  Ids are whole numbers.  Rows
    that repeat an id are ordered by a hash of their texts, and rows without an
    id come last in the same way.  Rows that repeat an id and its text are one
    document and get the same result.  Null text counts as empty.  ``piece`` is the
    number of bytes that a task parses at once, at most ``PIECE``.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    of_id, of_version = F.coalesce("id", F.lit(2**63 - 1)), F.hash("text")
    plain = own.select(of_id.alias("id"), of_version.alias("version"), "text")
    counts = pa.schema([("key", pa.int64()), ("times", pa.int64())])
    counted = materialize(own.select("text").mapInArrow(lambda b: count_common(b, piece, counts), "key long, times long")
                          .groupBy("key").agg(F.sum("times").alias("times")), "phrase-keys")
    total = counted.where("key is null").agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    # Bounded by its definition: at most 1 / COMMON_SHARE keys have this share of all phrases.
    often = counted.where(F.col("key").isNotNull() & (F.col("times") >= max(COMMON, COMMON_SHARE * total))).toPandas()
    common = spark.sparkContext.broadcast(often["key"].to_numpy(np.int64).view(np.uint64))
    buckets = int(total // BUCKET + 2 * spark.sparkContext.defaultParallelism)

    def runs(marks: DataFrame, state: int) -> DataFrame:
        return marks.groupBy("bucket").applyInArrow(lambda g: gather_documents(g, state), RUNS_DDL)

    marks = materialize(plain.mapInArrow(lambda b: deal_phrases(b, piece, buckets, common), FRAGMENT_DDL)
                        .groupBy("bucket").applyInArrow(lambda g: settle_bucket(g, buckets), FRAGMENT_DDL), "phrases")
    more = (plain.join(runs(marks, OPEN), (F.col("id") == F.col("of_id")) & (F.col("version") == F.col("of_version")))
            .select("text", "runs").mapInArrow(lambda b: deal_texts(b, buckets), FRAGMENT_DDL)
            .groupBy("bucket").applyInArrow(lambda g: order_bucket(g, buckets), FRAGMENT_DDL))
    found = runs(marks.unionAll(more), REPEATED)
    result = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([
        ("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
    return (own.join(found, (of_id == F.col("of_id")) & (of_version == F.col("of_version")), "left")
            .select("id", "text", "runs")
            .mapInArrow(lambda b: cut_texts(b, result),
                        "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere before, over the whole table."""
    return remove_repeats(table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
