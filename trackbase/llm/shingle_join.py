"""Near-duplicate documents: exact Jaccard self-join of word shingle sets.

Equal sets are one *node*, so copies are never compared.  The join then works
in steps that each move only what the next one needs:

1. Shingles are counted over the corpus in buckets.  One that occurs in a
   single node cannot link anything, and a set with too many of those is done.
2. The other sets are ordered by rising shingle frequency, and the shingles in
   the prefix of each form index lists.  Two sets can only link when they
   meet in such a list.
3. Each set is first compared with one leader of its lists: the set with the
   smallest share of shingles of its own, which is the text that the others are
   copies of.  What is similar to the same leader is linked through it, so a group
   of thousands of near copies takes as many comparisons as it has members.
4. The lists that still hold several components are searched in full.  Their
   entries lie in blocks by position, and a set skips every block too far from
   its own size to reach the threshold.  What is known of its overlap with a leader
   bounds that with the leader's followers, which skips most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.llm.common import keep_documents, table, text_key
from trackbase.operators.graph import components
from trackbase.session import materialize

#: A shingle in this share of the sets of some chunk may be too common for one task.
COMMON_SHARE = 0.001
#: Shingles that a task holds at once, and shingles per bucket of the count.
CHUNK_SHINGLES = 1_500_000
#: Leaders each set is compared with before its lists are searched in full.
LEADER_ROUNDS = 2
MASK = np.uint64((1 << 48) - 1)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 48-bit hashes of the distinct word shingles; of a shorter text its only one."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(h))
    out = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + h[i:len(h) - width + 1 + i]
    return np.unique(mixed(out) & MASK)


def set_id(shingles: np.ndarray) -> int:
    """64-bit identity of a whole set."""
    total = np.add.reduce(mixed(shingles + np.uint64(1)), dtype=np.uint64)
    return int(mixed(np.array([total ^ np.uint64(len(shingles))]))[0].astype(np.int64))


def packed(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def chunked(batches: Iterator[pa.RecordBatch], width: int, skip_seen: bool):
    """(batch, sets) lists that hold about CHUNK_SHINGLES shingles each."""
    seen: set[int] = set()
    nodes, sets, held = [], [], 0
    for batch in batches:
        for text in batch.column("text"):
            s = shingle_set(text.as_py(), width)
            if len(s):
                node = set_id(s)
                if not skip_seen or node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(s)
                    held += len(s)
            if held >= CHUNK_SHINGLES:
                yield nodes, sets
                nodes, sets, held = [], [], 0
    if nodes:
        yield nodes, sets


SETS = "id {id}, text_key long, n_shingles long, node long, common long, times long"


def describe_sets(batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per document with its set's size and node, then rows of shingles common here."""
    def common_rows(sets):
        h, times = np.unique(np.concatenate(sets), return_counts=True)
        often = times >= max(4, COMMON_SHARE * len(sets))
        return pa.RecordBatch.from_pydict({
            **{c: pa.nulls(int(often.sum()), schema.field(c).type) for c in ("id", "text_key", "n_shingles", "node")},
            "common": h[often].astype(np.int64), "times": times[often]}, schema)

    held, count, seen = [], 0, set()
    for batch in batches:
        sizes, nodes = [], []
        for text in batch.column("text"):
            s = shingle_set(text.as_py(), width)
            sizes.append(len(s))
            nodes.append(set_id(s))
            if len(s) and nodes[-1] not in seen:
                seen.add(nodes[-1])
                held.append(s)
                count += len(s)
            if count >= CHUNK_SHINGLES:
                yield common_rows(held)
                held, count = [], 0
        none = pa.nulls(len(sizes), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
             none, none], schema=schema)
    if held:
        yield common_rows(held)


FRAGMENT = "bucket int, nodes binary, sizes binary, counts binary, hashes binary, times binary"


def fragments(bucket, node, size, hashes, times=None) -> Iterator[dict]:
    """One row per bucket: its hashes in runs of one node each."""
    order = np.lexsort((node, bucket))
    bucket, node, size, hashes = bucket[order], node[order], size[order], hashes[order]
    times = None if times is None else times[order]
    ends = np.append(np.flatnonzero(np.diff(bucket)) + 1, len(bucket))
    start = 0
    for end in ends:
        run = np.flatnonzero(np.append(True, np.diff(node[start:end]) != 0))
        yield {"bucket": int(bucket[start]), "nodes": node[start:end][run].tobytes(),
               "sizes": size[start:end][run].astype(np.uint32).tobytes(),
               "counts": np.diff(np.append(run, end - start)).astype(np.uint32).tobytes(),
               "hashes": packed(hashes[start:end]),
               "times": None if times is None else times[start:end].astype(np.uint32).tobytes()}
        start = end


def opened(group: pa.Table):
    """The runs of all fragments of a bucket, each node taken once per source fragment."""
    columns = {c: b"".join(group.column(c).to_pylist()) for c in ("nodes", "sizes", "counts", "hashes")}
    nodes = np.frombuffer(columns["nodes"], np.int64)
    counts = np.frombuffer(columns["counts"], np.uint32)
    sizes = np.frombuffer(columns["sizes"], np.uint32)
    return nodes, sizes, counts, unpacked(columns["hashes"])


def deal_out(batches, width: int, buckets: int, common) -> Iterator[pa.RecordBatch]:
    """Shingles to the buckets that count them; common ones are spread by node."""
    for nodes, sets in chunked(batches, width, skip_seen=True):
        lengths = np.array([len(s) for s in sets])
        h = np.concatenate(sets)
        node = np.repeat(np.array(nodes, np.int64), lengths)
        spread = np.where(np.isin(h, common.value[0]), node.view(np.uint64) >> np.uint64(17), np.uint64(0))
        bucket = ((h + spread) % np.uint64(buckets)).astype(np.int32)
        yield from pa.Table.from_pylist(list(fragments(bucket, node, np.repeat(lengths, lengths), h)),
                                        FRAGMENT_ARROW).to_batches()


FRAGMENT_ARROW = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in (
    "nodes", "sizes", "counts", "hashes", "times"))])


def count_bucket(group: pa.Table, buckets: int, common) -> pa.Table:
    """Shingles of several nodes, with how many, dealt back to their nodes."""
    nodes, sizes, counts, h = opened(group)
    runs = np.zeros(len(nodes), bool)
    runs[np.unique(nodes, return_index=True)[1]] = True
    keep = np.repeat(runs, counts)
    h, node, size = h[keep], np.repeat(nodes, counts)[keep], np.repeat(sizes, counts)[keep]
    _, inverse, times = np.unique(h, return_inverse=True, return_counts=True)
    times = times[inverse]
    known, known_times = common.value
    if len(known):
        at = np.minimum(np.searchsorted(known, h), len(known) - 1)
        times = np.where(known[at] == h, np.maximum(known_times[at], 2), times)
    several = times > 1
    h, node, size, times = h[several], node[several], size[several], times[several]
    bucket = ((node.view(np.uint64) >> np.uint64(9)) % np.uint64(buckets)).astype(np.int32)
    rows = list(fragments(bucket, node, size, h, times)) if len(h) else []
    return pa.Table.from_pylist(rows, FRAGMENT_ARROW)


NODES_ARROW = pa.schema([("node", pa.int64()), ("size", pa.int64()), ("alone", pa.int64()),
                         ("prefix", pa.int64()), ("shingles", pa.list_(pa.int64()))])


def assemble(group: pa.Table, percent: int) -> pa.Table:
    """Sets that can still link: shared shingles, rarest first, and how many of them to index."""
    nodes, sizes, counts, h = opened(group)
    node, size = np.repeat(nodes, counts), np.repeat(sizes, counts)
    times = np.frombuffer(b"".join(group.column("times").to_pylist()), np.uint32)
    order = np.lexsort((h, times, node))
    node, size, h = node[order], size[order].astype(np.int64), h[order].astype(np.int64)
    starts = np.flatnonzero(np.append(True, np.diff(node) != 0)) if len(node) else np.empty(0, np.int64)
    ends = np.append(starts[1:], len(node)).astype(np.int64)
    rows = []
    for start, end in zip(starts, ends):
        n = int(size[start])
        alone = n - int(end - start)
        prefix = n - -(-percent * n // 100) + 1 - alone
        if prefix > 0:
            rows.append({"node": int(node[start]), "size": n, "alone": alone, "prefix": prefix,
                         "shingles": h[start:end]})
    return pa.Table.from_pylist(rows, NODES_ARROW)


def overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, common, linked`` of the pairs ``a, b``, compared shingle by shingle."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"),
                           F.col("shingles").alias(f"shingles_{name}"))

    common = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .select("a", "b", "size_a", "size_b", common.alias("common"))
            .withColumn("linked", F.expr(f"100 * common >= {percent} * (size_a + size_b - common)")))


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of every node that links to another one."""
    step = float(np.log(100 / percent))

    def block(n: Column) -> Column:
        return F.floor(F.log(n.cast("double")) / F.lit(step))

    entries = materialize(sets.select(
        "node", "size", F.posexplode(F.slice("shingles", F.lit(1), F.col("prefix"))).alias("at", "shingle"),
        "alone").select("node", "size", "shingle", (F.col("size") - F.col("alone") - F.col("at")).alias("rest"),
                        (F.col("alone") / F.col("size")).alias("own")),
        "index-lists")
    close = F.expr(f"100 * least(size, other) >= {percent} * greatest(size, other)")
    found, grouped, compared = None, None, None
    for turn in range(LEADER_ROUNDS + 1):
        named = (entries.withColumn("component", F.col("node")) if grouped is None else
                 entries.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node")))
        lists = named.groupBy("shingle").agg(
            F.min("component").alias("first"), F.max("component").alias("last"),
            F.min(F.struct("own", F.xxhash64("node", F.lit(turn)).alias("order"), "node", "component", "size")).alias("lead"))
        open_lists = named.join(lists.where("first < last"), "shingle")
        if turn == LEADER_ROUNDS:
            break
        pairs = (open_lists.where("component <> lead.component").withColumn("other", F.col("lead.size")).where(close)
                 .groupBy(F.col("node").alias("a")).agg(F.min("lead").alias("lead"))
                 .select("a", F.col("lead.node").alias("b")))
        new = materialize(overlaps(pairs, sets, percent), "leader-overlaps")
        compared = new if compared is None else compared.unionAll(new)
        found = new.where("linked").select("a", "b") if found is None else found.unionAll(
            new.where("linked").select("a", "b"))
        grouped = materialize(components(found), "leader-components")
    rest = materialize(open_lists.select("shingle", "node", "size", "rest", "component"), "open-lists")

    def side(name: str, blocks: Column) -> DataFrame:
        return rest.select("shingle", blocks.alias("block"), F.col("node").alias(name), *(
            F.col(c).alias(f"{c}_{name}") for c in ("size", "rest", "component")))

    pairs = (side("a", block(F.col("rest")))
             .join(side("b", F.explode(F.sequence(block(F.ceil(F.col("size") * percent / 100)), block(F.col("size"))))),
                   ["shingle", "block"])
             .where("component_a <> component_b and (size_a < size_b or (size_a = size_b and a < b))")
             .where(f"(100 + {percent}) * least(rest_a, rest_b) >= {percent} * (size_a + size_b)")
             .select("a", "b").distinct())
    pairs = without_bounded(pairs, compared, percent)
    more = overlaps(pairs, sets, percent).where("linked").select("a", "b")
    return components(found.unionAll(more))


def without_bounded(pairs: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """Pairs that the answers for a common leader don't rule out.

    What two sets share beyond their leader's shingles must lie in the few shingles
    in which either differs from it.  So their overlap is at most that of one set
    with the leader, plus the number of shingles that the other one has added.
    """
    known = compared.groupBy("a").agg(F.map_from_entries(F.collect_set(F.struct("b", "common"))).alias("shared"),
                                      F.first("size_a").alias("size"))
    left = known.select("a", F.col("shared").alias("shared_a"), F.col("size").alias("n_a"))
    right = known.select(F.col("a").alias("b"), F.col("shared").alias("shared_b"), F.col("size").alias("n_b"))

    def too_few(leader: Column) -> Column:
        own, other = F.col("shared_a")[leader], F.try_element_at("shared_b", leader)
        most = F.least(own + F.col("n_b") - other, other + F.col("n_a") - own)
        return (100 + percent) * most < percent * (F.col("n_a") + F.col("n_b"))

    return (pairs.join(left, "a", "left").join(right, "b", "left")
            .where(~F.coalesce(F.exists(F.map_keys("shared_a"), lambda k: F.coalesce(too_few(k), F.lit(False))), F.lit(False)))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 75) -> DataFrame:
    """``id, text_key, n_shingles, node, component, component_id``, one row per row of ``docs``.

    A document's set holds its distinct shingles of ``width`` words (tokens
    between ASCII white space, A-Z lower-cased); a shorter text is one shingle,
    and null, empty and blank texts have none and link with nothing.  Documents
    link when their sets' Jaccard similarity is at least ``percent`` / 100, and
    ``component_id`` is the smallest id that links reach (null only where no
    member has an id).  Ids may be missing or repeated, so only ``component`` tells
    components apart; it is null without shingles.  Repeated rows are members like
    any other.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                      F.col(text_col).alias("text"))
    schema = SETS.format(id=own.schema["id"].dataType.simpleString())
    arrow = pa.schema([("id", spark_arrow(own)), *((c, pa.int64()) for c in (
        "text_key", "n_shingles", "node", "common", "times"))])
    described = materialize(own.mapInArrow(lambda batches: describe_sets(batches, width, arrow), schema), "shingle-sets")
    rows = described.where("common is null").drop("common", "times")
    total, n_rows = rows.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)), F.count("*")).first()
    # Bounded: a set of n shingles holds n, so at most a thousand times the average size can be this common.
    often = (described.where("common is not null").groupBy("common").agg(F.sum("times").alias("times"))
             .where(F.col("times") >= max(4, COMMON_SHARE * n_rows)).orderBy("common").toPandas())
    common = spark.sparkContext.broadcast((often["common"].to_numpy(np.int64).astype(np.uint64),
                                           often["times"].to_numpy(np.int64)))
    buckets = int(total // CHUNK_SHINGLES + 2 * spark.sparkContext.defaultParallelism)
    sets = (own.select("text").mapInArrow(lambda batches: deal_out(batches, width, buckets, common), FRAGMENT)
            .groupBy("bucket").applyInArrow(lambda g: count_bucket(g, buckets, common), FRAGMENT)
            .groupBy("bucket").applyInArrow(lambda g: assemble(g, percent),
                                            "node long, size long, alone long, prefix long, shingles array<long>"))
    linked = materialize(link_sets(materialize(sets, "linkable-sets"), percent), "set-components")
    members = rows.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = members.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return (members.where("n_shingles > 0").join(names, "component")
            .select("id", "text_key", "n_shingles", "node", "component", "component_id")
            .unionAll(members.where("n_shingles = 0").select(
                "id", "text_key", "n_shingles", "node", F.lit(None).cast("long").alias("component"),
                F.col("id").alias("component_id"))))


def spark_arrow(own: DataFrame) -> pa.DataType:
    return own.select("id").limit(0).toArrow().schema.field("id").type


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates (the smallest id), and all without shingles."""
    found = near_duplicates(docs, id_col, text_col)
    first = found.where("n_shingles > 0").groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "text_key")).alias("k")).select("k.id", "k.text_key")
    keys = first.unionAll(found.where("n_shingles = 0").select("id", "text_key"))
    return keep_documents(docs, keys, id_col, text_col)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates each document belongs to, over the whole table."""
    return near_duplicates(table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id")
