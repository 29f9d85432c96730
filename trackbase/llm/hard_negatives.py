"""Hard negatives for contrastive training: other-label vectors that score nearly as high as a positive.

Vectors are kept in buckets of similar length.  A bucket holds, for each
coordinate, its vectors sorted by that coordinate of their direction.  A score
that is worth keeping bounds the angle to the anchor, and the angle bounds every
coordinate: the ranges of the anchor's largest coordinates are cut out of the
sorted lists, and only vectors in all of them are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackbase.session import materialize

#: Vectors per length bucket, anchors that are looked up in a bucket at once, and coordinates whose ranges are cut.
BUCKET, ANCHORS, FOCUS = 8192, 256, 4
#: Rows scored first, to know what a positive has to reach.
FIRST = 64

BUCKET_DDL = "size int, longest double, ids binary, labels binary, vectors binary, lists binary"
PACK_DDL = "anchor_ids binary, anchor_labels binary, anchor_vectors binary, positives binary, scores binary"
HIT = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                 ("id", pa.int64()), ("score", pa.int64())])
HIT_DDL = "anchor_id long, positive_id long, positive_score long, id long, score long"


def schema_of(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    sizes = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None]


def build_buckets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Length buckets out of rows that come sorted by length."""
    for batch in batches:
        for at in range(0, batch.num_rows, BUCKET):
            part = batch.slice(at, BUCKET)
            vectors = matrix(part.column("vector"), width)
            yield pa.RecordBatch.from_pydict({
                "size": [len(vectors)], "longest": [float(np.linalg.norm(vectors, axis=1).max())],
                "ids": [part.column("id").to_numpy().tobytes()],
                "labels": [part.column("label").to_numpy().astype(np.int64).tobytes()], "vectors": [vectors.tobytes()],
                "lists": [np.argsort(unit(vectors).T, axis=1).astype(np.uint16).tobytes()]}, schema_of(BUCKET_DDL))


def feasible(anchor: np.ndarray, least: float, longest: float, lists: np.ndarray, values: np.ndarray) -> np.ndarray | None:
    """Places in a bucket that can reach a score of ``least``; None for all.

    ``lists[f]`` has the places sorted by coordinate ``f``, ``values[f]`` those coordinates.
    """
    length = np.linalg.norm(anchor)
    if least <= 0:
        return None
    if least > length * longest * (1 + 1e-9):
        return np.empty(0, np.int64)
    cosine = min(1.0, least / (length * longest))
    focus = np.argsort(-np.abs(anchor))[:FOCUS]
    own = anchor[focus] / length
    middle, spread = own * cosine, np.sqrt((1 - own**2).clip(0) * (1 - cosine**2))
    low = np.where(-own >= cosine, -1, middle - spread) - 1e-9
    high = np.where(own >= cosine, 1, middle + spread) + 1e-9
    inside = np.zeros(lists.shape[1], np.uint8)
    for f, a, b in zip(focus, low, high):
        begin, end = np.searchsorted(values[f], a), np.searchsorted(values[f], b, "right")
        inside[lists[f, begin:end]] += 1
    return np.flatnonzero(inside == len(focus))


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` by falling score, then rising id."""
    if len(scores) > 4 * count:
        edge = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = np.flatnonzero(scores >= edge)
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def look_up(batches: Iterator[pa.RecordBatch], count: int, floor: int) -> Iterator[pa.RecordBatch]:
    """The best ``count`` rows of a bucket for each anchor, or for each of its positives where they are known."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            lists = np.frombuffer(row["lists"], np.uint16).reshape(-1, len(ids))
            values = np.take_along_axis(unit(vectors).T, lists.astype(np.int64), axis=1)
            anchors = np.frombuffer(row["anchor_ids"], np.int64)
            own = np.frombuffer(row["anchor_vectors"]).reshape(len(anchors), -1)
            own_labels = np.frombuffer(row["anchor_labels"], np.int64)
            hits = []
            if row["positives"] is None:
                for anchor, label, vector in zip(anchors, own_labels, own):
                    same = (labels == label) & (ids != anchor)
                    first = np.flatnonzero(same)[:FIRST]
                    known = np.sort(vectors[first] @ vector)
                    places = None if len(known) < count else feasible(vector, known[-count], row["longest"], lists, values)
                    places = np.flatnonzero(same) if places is None else places[same[places]]
                    scores = vectors[places] @ vector
                    for k in best(scores, ids[places], count):
                        hits.append((anchor, None, None, ids[places[k]], scores[k]))
            else:
                positives = np.frombuffer(row["positives"], np.int64).reshape(len(anchors), -1)
                wanted = np.frombuffer(row["scores"], np.int64).reshape(len(anchors), -1)
                for anchor, label, vector, found, tops in zip(anchors, own_labels, own, positives, wanted):
                    tops, found = tops[tops >= 0], found[tops >= 0]
                    if not len(tops):
                        continue
                    places = feasible(vector, floor * int(tops.min()) / 100, row["longest"], lists, values)
                    places = np.flatnonzero(labels != label) if places is None else places[labels[places] != label]
                    scores = (vectors[places] @ vector).astype(np.int64)
                    for positive, top in zip(found, tops):
                        near = np.flatnonzero((100 * scores >= floor * top) & (scores <= top))
                        for k in near[best(scores[near], ids[places[near]], count)]:
                            hits.append((anchor, positive, top, ids[places[k]], scores[k]))
            columns = list(zip(*hits)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array([None if v is None else int(v) for v in c], pa.int64())
                                              for c in columns], schema=HIT)


def pack_anchors(batches: Iterator[pa.RecordBatch], width: int, count: int) -> Iterator[pa.RecordBatch]:
    """Anchors in packs; a missing positive has the score -1."""
    for batch in batches:
        for at in range(0, batch.num_rows, ANCHORS):
            part = batch.slice(at, ANCHORS)
            packs = {"positives": None, "scores": None}
            if "positives" in part.schema.names:
                lists = part.column("positives").to_pylist()
                padded = np.array([[(p["id"], p["score"]) for p in ps] + [(0, -1)] * (count - len(ps)) for ps in lists])
                packs = {name: padded[:, :, k].astype(np.int64).tobytes() for k, name in enumerate(packs)}
            yield pa.RecordBatch.from_pydict({
                "anchor_ids": [part.column("id").to_numpy().tobytes()],
                "anchor_labels": [part.column("label").to_numpy().astype(np.int64).tobytes()],
                "anchor_vectors": [matrix(part.column("vector"), width).tobytes()],
                **{name: [pack] for name, pack in packs.items()}}, schema_of(PACK_DDL))


def ranked(hits: DataFrame, *keys: str, count: int) -> DataFrame:
    """The first ``count`` of each key over all buckets, which hold at most as many each."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256, count: int = 5, floor: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become whole numbers, ``floor(scale * x)``, and a score is their
    inner product (exact up to 2^53).  For each row that ``is_anchor`` marks, its
    positives are the ``count`` best others of its label; for each of them, its
    negatives are the ``count`` best rows of other labels that score at most as high
    and at least ``floor`` percent of it.  Ties go to the smaller id.

    Rows without an id, a label or a vector, or with a component that is null or
    not finite, take no part.  A shorter vector ends in zeros, an empty one scores
    0.  Of rows that repeat an id, the one with the smallest label and vector counts.
    """
    number = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    usable = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = materialize(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
        .select(F.col(id_col).cast("long").alias("id"), is_anchor.alias("anchor"), F.struct(
            F.col(label_col).cast("long").alias("label"), number.alias("vector")).alias("row"))
        .groupBy("id").agg(F.min(F.struct("row", "anchor")).alias("kept"))
        .select("id", "kept.anchor", "kept.row.label", "kept.row.vector"), "vectors")
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    ordered = rows.withColumn("length", length).repartitionByRange(max(1, -(-total // BUCKET)), "length", "id")
    buckets = materialize(ordered.sortWithinPartitions("length", "id").select("id", "label", "vector").mapInArrow(
        lambda b: build_buckets(b, width), BUCKET_DDL).withColumn("bucket", F.spark_partition_id()), "length-buckets")
    last = buckets.agg(F.coalesce(F.max("bucket"), F.lit(0))).first()[0]
    anchors = rows.where("anchor").drop("anchor")

    def search(anchors: DataFrame) -> DataFrame:
        packs = anchors.mapInArrow(lambda b: pack_anchors(b, width, count), PACK_DDL)
        return (packs.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(buckets, "bucket")
                .mapInArrow(lambda b: look_up(b, count, floor), HIT_DDL))

    positives = materialize(ranked(search(anchors), "anchor_id", count=count).groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives")), "positives")
    negatives = search(anchors.join(positives, F.col("id") == F.col("anchor_id")).drop("anchor_id"))
    return ranked(negatives, "anchor_id", "positive_id", count=count).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
