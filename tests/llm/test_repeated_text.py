import random

import pytest

from trackbase.llm import repeated_text

SCHEMA = "text string, doc_id long, id string, runs int"


def expected(rows):
    """Removed byte spans per row, from a table of all strings and their earliest places."""
    last = 2**63
    order = sorted({(last if i is None else i, t or "") for t, i in rows}, key=lambda r: r[0])
    first = {}
    for i, text in order:
        data = text.encode()
        for s in range(len(data) - 99):
            first.setdefault(data[s:s + 100], (i, s))
    out = []
    for text, i in rows:
        data, gone = (text or "").encode(), set()
        for s in range(len(data) - 99):
            if first[data[s:s + 100]] != (last if i is None else i, s):
                gone.update(range(s, s + 100))
        out.append((i, len(data), bytes(b for k, b in enumerate(data) if k not in gone)))
    return sorted(out, key=repr)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(t, i, None, 1) for t, i in rows], SCHEMA)
    result = repeated_text.remove_repeats(docs, **options).collect()
    for r in result:
        assert r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.removed)
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))
    return sorted(((r.id, r.n_bytes, bytes(r.kept)) for r in result), key=repr)


def passages(seed, n_docs):
    """Made-up texts out of shared passages, runs of one letter, short cycles and fresh letters."""
    rng = random.Random(seed)
    fresh = lambda n: "".join(rng.choices("abcdeé ", k=n))
    shared = [fresh(rng.randint(60, 400)) for _ in range(6)] + ["a" * 150, "ab" * 120, "xyz " * 90, "q" * 99]
    return [("".join(rng.choice([rng.choice(shared), fresh(rng.randint(1, 130)), rng.choice(shared)[17:]])
                     for _ in range(rng.randint(0, 9))), i) for i in range(n_docs)]


@pytest.mark.parametrize("seed, piece, common", [(1, 2_000_000, 500), (2, 700, 500), (3, 2_000_000, 3)])
def test_removes_what_stands_earlier(spark, monkeypatch, seed, piece, common):
    monkeypatch.setattr(repeated_text, "COMMON", common)
    rows = passages(seed, 120)
    random.Random(seed).shuffle(rows)
    assert found(spark, rows, piece=piece) == expected(rows)


def test_odd_rows(spark):
    passage = passages(5, 1)[0][0] + "z" * 40 + "".join(map(str, range(80)))
    rows = [(None, 1), ("", 2), ("é", 3), (passage, 7), (passage, 7), ("y" + passage, None), ("x" * 100, 9), ("x" * 101, 10)]
    assert found(spark, rows) == expected(rows)
    assert found(spark, [(passage, 4)] * 3) == expected([(passage, 4)] * 3)
    assert repeated_text.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_registered_columns(spark, scratch):
    spark.createDataFrame([("k" * 120, 5), ("k" * 99 + "l", 6)], "text string, doc_id long").write.parquet(
        f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in repeated_text.repeated_passages(spark, scratch).collect()}
    assert (rows[5].n_bytes, rows[5].n_removed, rows[5].n_spans) == (120, 119, 1)
    assert (rows[6].n_removed, rows[6].n_spans) == (0, 0)
    assert len(rows[5].kept_sha256) == 64
