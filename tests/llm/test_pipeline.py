import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect_and_keeps_the_columns(spark, tmp_path):
    words = [f"w{i}" for i in range(4000)]
    clean = [(i, " ".join(words[i * 60:i * 60 + 60])) for i in range(30)]
    item = " ".join(words[2400:2440])
    rows = clean + [(100, clean[3][1]), (101, clean[4][1] + " more"), (102, item), (103, "NO!! WAY!! " * 30),
                    (None, None), (None, None), (104, "")]
    trained = [(1000 + i, "NO!! WAY!! " * 20) for i in range(60)] + [
        (2000 + i, " ".join(words[2500 + i * 20:2520 + i * 20])) for i in range(60)]
    docs = spark.createDataFrame([(i, t, None, "a", None) for i, t in rows + trained], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 2000), 0) for i, _ in trained], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        docs = out
        kept.append({r.doc_id for r in docs.collect()})
    assert 103 not in kept[0] and {100, 101, 102} <= kept[0]
    assert 100 not in kept[1] and {3, 101, 102} <= kept[1]
    assert 101 not in kept[2] and {4, 102} <= kept[2]
    assert 102 not in kept[3] and {i for i, _ in clean} <= kept[3]
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= kept[3]
