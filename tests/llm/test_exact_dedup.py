import hashlib
import re

import pytest
from pyspark.sql import functions as F

from trackbase.llm import exact_dedup

SCHEMA = "text string, doc_id long, row string, recipe int"
LONG = "ab ta no, the rest. " * 900


def expected(rows):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t, *_ in rows]
    out = []
    for (text, doc_id, *_), n in zip(rows, norm):
        ids = [r[1] for r, m in zip(rows, norm) if m == n]
        known = [i for i in ids if i is not None]
        out.append((doc_id, min(known) if known else None, len(ids), hashlib.sha256(n.encode()).hexdigest()))
    return sorted(out, key=repr)


ROWS = [("a  b", 5, None, 1), ("a\tb", 3, "x", None), ("a b ", 2, None, 2), (None, 9, None, 3),
        ("", 8, None, 4), (LONG, 7, None, 5), (LONG.replace(" ", "\n"), 6, None, 6),
        (LONG + "x", 4, None, 7), ("a b", None, None, 8), ("a b", 3, None, 9), ("null ids", None, "y", 1),
        (" é", 11, None, 1), ("é", 12, None, 1), ("x" * 9000, 13, None, 1), ("x" * 9001, 14, None, 1)]


def test_groups_equal_a_direct_comparison(spark):
    got = exact_dedup.duplicate_groups(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert sorted(((r.id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == expected(ROWS)
    assert sum(r.kept for r in got) == len({e[3] for e in expected(ROWS)})


def test_kept_rows_keep_their_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({e[3] for e in expected(ROWS)})


def test_an_identifier_of_two_chunks_is_found(spark):
    def weak_at_first(chunk, attempt):
        return F.length(chunk).cast("long") if attempt == 0 else F.xxhash64(chunk)

    docs = spark.createDataFrame([("ab", 1), ("cd", 2), ("ab", 3)], "text string, doc_id long")
    got = {r.id: r.keep_id for r in exact_dedup.duplicate_groups(docs, identifier=weak_at_first).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_empty_table_and_null_row(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert exact_dedup.duplicate_groups(docs).count() == len(rows)
    assert exact_dedup.drop_duplicates(docs).count() == len(rows)
