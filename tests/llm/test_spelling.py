import random
import re
from collections import Counter

import pytest

from trackbase.llm import spelling

SCHEMA = "text string, word string, n int"


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def counted(texts):
    lower = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    return {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}


def expected(texts):
    n = counted(texts)
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n), near


def variants(seed, size):
    """Made-up words with one to three random edits each, some very frequent."""
    rng = random.Random(seed)
    words = []
    for _ in range(size):
        word = "".join(rng.choices("abÀé", k=rng.randint(6, 13)))
        for k in range(rng.randint(1, 5)):
            words += [word] * rng.choice([1, 2, 3, 40, 500][:5 - k])
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abÀéZ") + word[at:],
                               word[:at] + rng.choice("abÀé") + word[at + 1:]])
    rng.shuffle(words)
    return [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]


@pytest.mark.parametrize("seed, limit", [(1, 50_000), (2, 7)])
def test_equals_comparing_all_words(spark, monkeypatch, seed, limit):
    monkeypatch.setattr(spelling, "LIST", limit)
    texts = variants(seed, 300)
    rows, near = expected(texts)
    got = spelling.spelling_forms(spark.createDataFrame([(t, "x", 1) for t in texts], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == rows
    assert sum(map(len, near.values())) > 300 and any(r[1] and r[1] != r[2] for r in rows)


def test_odd_texts(spark):
    long = "b" * 3000
    texts = [None, "", "1234567 89", f"{long} {long}", f"{long}b, {long}b", "abcdefg-abcdefg ABCDEFG", "ÀÉabcde ÀÉABCDE àéabcde"]
    got = spelling.spelling_forms(spark.createDataFrame([(t, None, None) for t in texts], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == expected(texts)[0]
    assert spelling.spelling_forms(spark.createDataFrame([], SCHEMA)).count() == 0
