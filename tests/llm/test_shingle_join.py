import random
from collections import defaultdict

import pytest

from trackbase.llm import shingle_join

SCHEMA = "doc_id long, text string, node string, size int"


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = [shingles(r[1]) for r in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                parent[find(i)] = find(j)
    ids = defaultdict(list)
    for i, r in enumerate(rows):
        ids[find(i)].append(r[0])
    return sorted(((r[0], len(sets[i]), min((x for x in ids[find(i)] if x is not None), default=None))
                   for i, r in enumerate(rows)), key=repr)


def made_up_corpus(seed, n=260):
    """Texts that are random words, copies with a few to many edits, and shared passages."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(25)]
    base = [[word() for _ in range(rng.choice([3, 8, 30, 80, 120]))] for _ in range(12)]
    rows = []
    for i in range(n):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5, 8])):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.randrange(2)] = [word()]
        if rng.random() < .2:
            words += passage
        if rng.random() < .2:
            words = passage + [word() for _ in range(rng.randrange(30))]
        rows.append((i * 7 % n, (" " if i % 3 else "\n").join(words), None, i))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_a_brute_force_comparison(spark, seed):
    rows = made_up_corpus(seed) + [
        (1000, None, None, 1), (1001, "", "x", 1), (1002, " \n", None, 1), (1003, "One two", None, 1),
        (1004, "one TWO", None, None), (None, "one two", None, 1), (1003, "One two", None, 1),
        (None, "all alone here", None, 1), (1005, "x " * 30000, None, 1), (1006, "É a b c d", None, 1),
        (1007, "é a b c d", None, 1)]
    got = shingle_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.id, r.n_shingles, r.component_id) for r in got), key=repr) == brute_force(rows)


def test_one_document_of_a_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(3, long, None, 1), (2, long + " end", None, 2), (2, long + " end", None, 2),
                                  (4, None, None, 3), (None, "other text", None, 4)], SCHEMA)
    kept = shingle_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 4]


def test_missing_and_repeated_ids_group_nothing(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    docs = spark.createDataFrame([(None, texts[0], None, 1), (None, texts[1], None, 2), (7, texts[2], None, 3),
                                  (7, texts[3], None, 4), (7, texts[3] + " end", None, 5)], SCHEMA)
    kept = [r.text.removesuffix(" end") for r in shingle_join.drop_near_duplicates(docs).collect()]
    assert sorted(kept) == texts


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert shingle_join.near_duplicates(docs).count() == 0
    assert shingle_join.drop_near_duplicates(docs).count() == 0
