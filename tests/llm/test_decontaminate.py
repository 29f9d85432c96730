import random

import pytest

from trackbase.llm import decontaminate

SCHEMA = "found string, text string, doc_id long, items int"


def brute_force(text, items, width):
    words = decontaminate.words_of(text)
    hit, found = set(), set()
    for item_id, item in items:
        w = decontaminate.words_of(item)
        n = min(width, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == w[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block_words", [4_000_000, 20])
def test_hits_equal_a_brute_force_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "b", "C", "d-e", "é"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([5, 6, 9, 3, 1, 0, 12, 5])]
    items += [(10, "Deux mots"), (10, "deux mots"), (11, None), (12, items[0][1])]
    texts = [" ".join(word() for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += [None, "", "...", "DEUX, mots! " + "x " * 30, "deux mots " + "x " * 60, "y " * 40000]
    docs = spark.createDataFrame([(None, t, i, 1) for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.mark_contamination(docs, bench, "hits", width=5).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.hits.n_words, r.hits.n_hit, r.hits["items"], r.hits.contaminated) == brute_force(r.text, items, 5)


def test_clean_documents_stay_with_their_columns(spark):
    item = " ".join(f"q{i}" for i in range(20))
    docs = spark.createDataFrame([(None, item, 1, 1), (None, item + " z" * 400, 2, 1), (None, None, None, 1),
                                  (None, "q1 q2 q3", 3, 1), (None, "q1 q2 q3", 3, 1)], SCHEMA)
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 3]
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == 5
    assert decontaminate.drop_contaminated(docs.limit(0), bench).count() == 0
