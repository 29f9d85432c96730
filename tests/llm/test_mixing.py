from collections import Counter
from math import exp, factorial

from trackbase.llm import mixing

SCHEMA = "doc_id long, text string, source string, copies int, place string"


def documents(spark, n=3000):
    rows = [(i, "abcd" * (1 + i % 3), "big" if i % 3 else f"small{i % 4}", None, "x") for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_cumulative_sums_are_poisson(spark):
    for rate in (0.0, 0.3, 7.5, 99.0):
        sums = spark.range(1).select(mixing.cumulative(mixing.F.lit(rate))).first()[0]
        exact, p = 0.0, 0.0
        for k in range(40):
            if k < len(sums):
                exact += exp(-rate) * rate ** k / factorial(k)
                assert abs(sums[k] - exact) < 1e-9
        assert abs(sums[-1] - 1) < 1e-12


def test_shares_and_counts_follow_the_rates(spark):
    docs = documents(spark)
    out = mixing.mix_sources(docs, weights={"big": 1.0, "small0": 3.0}, epochs=2.0)
    assert out.columns == docs.columns
    rows = out.collect()
    chars = Counter()
    for r in rows:
        chars[r.source] += len(r.text)
    total = sum(len(r.text) for r in docs.collect())
    assert set(chars) == {"big", "small0"}
    assert abs(chars["big"] / (0.5 * total) - 1) < 0.1 and abs(chars["small0"] / (1.5 * total) - 1) < 0.1
    per_doc = Counter(r.doc_id for r in rows if r.source == "big")
    mean = sum(per_doc.values()) / 2000
    share_once = sum(v == 1 for v in per_doc.values()) / 2000
    assert abs(share_once - mean * exp(-mean)) < 0.05
    ids = [r.doc_id for r in rows]
    assert ids != sorted(ids)


def test_a_rerun_over_other_partitions_gives_the_same_mix(spark):
    docs = documents(spark, 500)
    first, second = mixing.mix_sources(docs), mixing.mix_sources(docs.repartition(7))
    assert Counter(first.collect()) == Counter(second.collect())


def test_rates_above_one_draw(spark):
    docs = documents(spark, 30).where("source = 'big'")
    n = mixing.mix_sources(docs, epochs=250.0).count()
    assert abs(n / (250 * 20) - 1) < 0.1


def test_nulls_empty_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "", "a", 1, "p"), (1, "", "a", 1, "p"),
                                  (2, "long text " * 20000, None, 1, "p")], SCHEMA)
    rows = mixing.mix_sources(docs, epochs=20.0).collect()
    assert {r.doc_id for r in rows} == {None, 1, 2}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
