import random

from pyspark.sql import functions as F

from trackbase.llm import line_dedup

SCHEMA = "line string, text string, doc_id long, row int"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(rows, edits, min_chars):
    places = [((d is None, d or 0, n, at), line) for n, (_, t, d, _) in enumerate(rows)
              for at, line in enumerate((t or "").split("\n")) if t is not None and line.strip(" \t\r\x0b\x0c")]
    distinct = sorted({line for _, line in places})
    group = {line: line for line in distinct}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if min(len(a), len(b)) >= min_chars and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits:
                group[find(a)] = find(b)
    first = {}
    for place, line in sorted(places):
        first.setdefault(find(line), place)
    return {n: sorted(p[3] for p, line in places if p[2] == n and first[find(line)] != p) for n in range(len(rows))}


def test_repeated_lines_equal_a_brute_force_comparison(spark):
    rng = random.Random(4)
    base = ["".join(rng.choices("ab c", k=rng.randrange(3, 14))) for _ in range(25)] + ["é" * 9, "", "  "]

    def changed(line):
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(line) + 1)
            line = line[:at] + rng.choice(["", "a", "x"]) + line[at + rng.randrange(2):]
        return line

    rows = [(None, "\n".join(changed(rng.choice(base)) for _ in range(rng.randrange(1, 6))), i, 1) for i in range(70)]
    rows += [(None, "one\r\n\r\n\t\n\r\n\t\ntwo\r\n" + " " * 9 + "\n" + " " * 9, 190 + i, 1) for i in range(3)]
    rows += [(None, None, 200, None), (None, "", 201, 1), (None, "long one " * 9000, 202, 1), (None, "long one " * 9000, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    got = line_dedup.repeated_lines(docs, edits=2, min_chars=6).collect()
    expected = brute_force(rows, 2, 6)
    assert {r.id: r.repeated for r in got} == {rows[n][2]: v for n, v in expected.items()}
    assert {r.id: r.n_lines for r in got}[200] == 0


def test_lines_around_a_common_segment_meet_in_their_rest(spark):
    """Near copies are found among many lines that share a third of their text and are no copies."""
    rng = random.Random(7)
    rows = []
    for i in range(120):
        own = "".join(rng.choices("abcdefgh", k=12))
        rows.append((None, "common" + own, 2 * i, 1))
        at = rng.randrange(17)
        line = "common" + own
        rows.append((None, line[:at] + rng.choice(["", "x", "yz"]) + line[at + rng.randrange(3):], 2 * i + 1, 1))
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, SCHEMA), edits=2, min_chars=6).collect()
    assert {r.id: r.repeated for r in got} == {rows[n][2]: v for n, v in brute_force(rows, 2, 6).items()}


def test_lines_are_removed_and_empty_tables_work(spark):
    text = spark.range(1).select(line_dedup.without_lines(F.lit("a\nb\nc"), F.array(F.lit(1)))).first()[0]
    assert text == "a\nc"
    assert line_dedup.repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
