import random

import numpy as np

from trackbase.llm import quality


def made_up(n, seed=5):
    """Random words; rows labelled 0 shout, repeat themselves or are full of signs."""
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("abcdefg", k=4)) for _ in range(rng.randrange(5, 60))]
        label = int(rng.random() < .7)
        if not label:
            kind = rng.randrange(3)
            words = ([w.upper() + "!!" for w in words], [w for w in words for _ in range(6)], [w + "***" for w in words])[kind]
        docs.append((i, " ".join(words), "s", None))
        labels.append((i, label, 0))
    return docs, labels


SCHEMA = "doc_id long, text string, source string, score int"


def test_held_out_labels_are_predicted(spark, tmp_path):
    docs, labels = made_up(900)
    docs += [(None, None, None, None), (5000, "", None, 1), (5001, "word " * 100000, None, 1), (0, docs[0][1], "s", None)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels + [(None, 1, 0), (7, None, 0), (8, 0, 0), (8, 1, 0)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    rows = quality.document_quality(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    truth = {d: label for d, label, _ in labels}
    tested = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    assert len(tested) > 200 and np.mean([a == b for a, b in tested]) > 0.95


def test_filter_keeps_columns_and_survives_missing_labels(spark):
    docs = spark.createDataFrame(made_up(30)[0], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 30
    assert quality.drop_low_quality(docs.limit(0), labels).count() == 0


def test_training_rows_are_bounded(spark):
    docs, labels = made_up(2000)
    rows = quality.training_rows(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"), 200)
    assert 100 < rows.count() < 300
