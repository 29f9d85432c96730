import hashlib
import re

from pyspark.sql import functions as F

from trackbase.llm import personal_data

SCHEMA = "kind string, text string, doc_id long, start int"
# Addresses and numbers below are made up for the test.
TEXTS = [
    "é mail a.b@c.de_x@y.zz, 1.2.3.4.5.6.7.8 and 256.1.1.1 or 010.0.0.255", "4111 1111 1111 1111, 4111-1111-1111-1112",
    "+1 (456) 555-2186 +49 30 1234 +1234567890123456", None, "", "1" * 60000 + " " + "a" * 60000, "a@b.c@d.e a@b @b.c x@y..z",
    "4111 1111  1111 1111 12 4111111111111111 5", "😀 +44 (20) 7946-0958. 10.0.0.1", "1 2 " * 30000, "+1+2345678901 +(1)23456789012"]


def luhn(number):
    total = 0
    for i, d in enumerate(reversed(number)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def expected(text):
    if text is None or len(text) > 50000:
        return []
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_fixed_kinds_equal_plain_patterns(spark):
    docs = spark.createDataFrame([(None, t, i, 1) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None, 1)], SCHEMA)
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert [tuple(s) for s in r.spans] == expected(TEXTS[r.id or 0]), r.id


def test_contexts_of_seeds_reveal_other_identifiers(spark):
    rows = [(None, f"please write to user{i}@mail.example or not", i, 1) for i in range(8)]
    rows += [(None, "please write to user_77(at)mail.example soon", 50, 1), (None, "it weighs about 1234567 grams", 51, 1)]
    found = {r.id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(s.start, s.kind, s.end) for s in found[50]] == [(16, 4, 39)]
    assert found[51] == [] and len(found[3]) == 1


def test_found_identifiers_reveal_further_contexts(spark):
    # Made-up addresses and account names: only the first context holds addresses, the second shares accounts
    # with it, and the third shares accounts with the second alone.
    texts = [f"please write to user{i}@mail.example or not" for i in range(12)]
    texts += [f"please write to account_{i} soon" for i in range(6)]
    texts += [f"signed in as account_{i} today" for i in range(12)]
    texts += [f"profile page of account_{i} here" for i in range(6, 13)] + ["it weighs about 1234567 grams"]
    docs = spark.createDataFrame([(None, text, i, 1) for i, text in enumerate(texts)], SCHEMA)
    found = {r.id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [[0]] * 12 + [[4]] * 25 + [[]]


def test_list_and_empty_table(spark):
    spans = F.expr("array(struct(1 as start, 3 as kind, 9 as end), struct(4 as start, 0 as kind, 5 as end))")
    assert spark.range(1).select(personal_data.listed(spans)).first()[0] == "phone:1:9,email:4:5"
    assert personal_data.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_registered_columns_equal_plain_patterns(spark, scratch):
    docs = spark.createDataFrame([("", t, i, 1) for i, t in enumerate(TEXTS)], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    for row in personal_data.document_personal_data(spark, scratch).collect():
        spans = expected(TEXTS[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == n for _, k, _ in spans) for n in range(4)]
        listed = ",".join(f"{personal_data.KINDS[k]}:{start}:{end}" for start, k, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_hidden_seeds_come_back_by_their_context(spark):
    # Made-up handles: a third of the addresses lose their @ and can only be known by the words before them.
    texts = [f"{('reach me under', 'my login is', 'send it to')[i % 3]} person{i}{'@' if i % 9 < 6 else '-at-'}mail.example thanks"
             for i in range(90)] + [f"item number {i}00{i}77 costs little" for i in range(40)]
    docs = spark.createDataFrame([("", t, i, 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    hidden = [i for i in range(90) if i % 9 >= 6]
    assert sum(found[i] == [4] for i in hidden) / len(hidden) >= 0.9
    assert not any(found[i] for i in range(90, 130))
