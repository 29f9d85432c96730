import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackbase.llm import hard_negatives

SCHEMA = "embedding array<float>, vec_id long, label int, id string, score int"


def expected(rows, count=5):
    kept = {}
    for vector, i, label in rows:
        if None not in (vector, i, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = label, [math.floor(256 * float(np.float32(x))) for x in vector]
            kept[i] = min(kept.get(i, row), row)
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, (label, vector) in kept.items():
        if anchor % 10:
            continue
        scored = sorted((-dot(vector, v), i, own) for i, (own, v) in kept.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:count]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:count]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows):
    vectors = spark.createDataFrame([(v, i, label, None, 1) for v, i, label in rows], SCHEMA)
    return sorted(map(tuple, hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))


def clustered(seed, n, width=8, spread=0.2):
    """Made-up vectors around a few centres, of very different lengths and with exact copies."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(n):
        size = rng.choice([0.1, 1, 1, 3])
        rows.append(([size * (x + rng.gauss(0, spread)) for x in rng.choice(centres)], i, rng.randrange(3)))
    return rows + [(rows[3][0], n + k, k % 3) for k in range(40)]


@pytest.mark.parametrize("bucket", [8192, 30])
def test_equals_comparing_all_vectors(spark, monkeypatch, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    rows = clustered(bucket, 400)
    got = mined(spark, rows)
    assert got == expected(rows) and len(got) > 100


def test_odd_rows(spark):
    rows = [([1.0, 0.0], 0, 1), ([1.0, 0.0], 0, 2), ([0.9, 0.1], 1, 1), ([0.8, 0.1], 2, 2), ([0.85], 3, 2), ([], 4, 2), ([], 10, 1),
            (None, 5, 1), ([None, 1.0], 6, 2), ([float("nan"), 1.0], 7, 2), ([float("inf"), 1.0], 8, 2),
            ([0.9, 0.0], 9, None), ([0.9, 0.0], None, 2), ([0.0, 0.0], 20, 2), ([-1.0, 0.0], 30, 7), ([-1.0, 0.0], 31, 7)]
    got = mined(spark, rows)
    assert got == expected(rows) and got
    assert mined(spark, []) == []


def test_ranges_of_coordinates_keep_every_vector_that_reaches_the_score():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(500, 6)) * rng.uniform(0.5, 1, (500, 1))
    vectors[:200] = vectors[0] + rng.normal(size=(200, 6)) / 50
    unit = hard_negatives.unit(vectors).T
    lists = np.argsort(unit, axis=1)
    values = np.take_along_axis(unit, lists, axis=1)
    longest = np.linalg.norm(vectors, axis=1).max()
    skipped = 0
    for anchor in vectors[:250]:
        scores = vectors @ anchor
        for least in np.quantile(scores, [0.5, 0.9, 0.99]):
            places = hard_negatives.feasible(anchor, least, longest, lists, values)
            if places is not None:
                assert set(np.flatnonzero(scores >= least)) <= set(places)
                skipped += len(vectors) - len(places)
    assert skipped > 50_000
