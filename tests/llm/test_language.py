import zlib

import numpy as np
import pytest

from trackbase.llm import language

PAGES = "page_id long, url string, html string, declared string"


def test_evidence_is_fused(spark):
    texts = spark.createDataFrame([("en", "the cat and the dog of the house")] * 20 + [("de", "der hund und die katze im haus")] * 20
                                  + [(None, "x"), ("en", None)], "lang string, text string")
    german = "<html lang='de'><p>der hund und die katze"
    rows = [(i, f"http://a.example.de/{i}", german, None) for i in range(20)]
    rows += [(100 + i, f"http://b.example.com/{i}", "<html lang=en><p>the dog and the cat", None) for i in range(20)]
    rows += [(50, "http://a.example.de/x", "<p>zzz", None), (51, "http://b.example.com/y", "<html lang='de'><p>the dog of the house", None),
             (52, None, None, None), (None, "", "", None), (0, "http://a.example.de/0", german, None), (53, "bad url", german * 3000, None)]
    got = language.identify_languages(spark.createDataFrame(rows, PAGES), texts).collect()
    assert len(got) == len(rows)
    found = {r.id: r.language for r in got}
    assert all(found[i] == "de" and found[100 + i] == "en" for i in range(20))
    assert found[50] == "de" and found[51] == "en" and found[53] == "de"
    assert all(0 < r.probability <= 1 for r in got)


def test_a_page_does_not_confirm_itself(spark):
    """Scores equal a direct computation from all other pages."""
    texts = spark.createDataFrame([("en", "the cat"), ("de", "der hund")] * 3, "lang string, text string")
    rows = [(1, "http://a.x.de/", "<html lang=de>der hund", None), (2, "http://a.x.de/2", "<html lang=en>the hund", None),
            (3, "http://b.x.de/", "<html lang=de>the cat", None), (4, "http://c.y.com/", "<html lang=en>the cat the cat", None)]
    groups = {1: ("x.de", "a.x.de", "de", "de"), 2: ("x.de", "a.x.de", "de", "en"), 3: ("x.de", "b.x.de", "de", "de"),
              4: ("y.com", "c.y.com", "com", "en")}
    languages, model = language.word_model(texts)
    logs = {i: sum(model[:, zlib.crc32(w.encode()) % language.BUCKETS] for w in html.split(">")[1].split()) for i, _, html, _ in rows}
    own = {i: np.exp(v) / np.exp(v).sum() for i, v in logs.items()}

    def share(page, part, above):
        others = [own[i] for i in groups if i != page and (part is None or groups[i][part] == groups[page][part])]
        return (sum(others, np.zeros(2)) + language.PRIOR_PAGES * above) / (len(others) + language.PRIOR_PAGES)

    for r in language.identify_languages(spark.createDataFrame(rows, PAGES), texts).collect():
        crawl = share(r.id, None, np.full(2, 0.5))
        odds = (np.exp(logs[r.id]) * share(r.id, 1, share(r.id, 0, crawl)) * share(r.id, 2, crawl) * share(r.id, 3, crawl) / crawl ** 2)
        assert r.language == languages[odds.argmax()]
        assert r.probability == pytest.approx(odds.max() / odds.sum())


def test_rare_languages_keep_all_their_texts(spark):
    rows = [("en", f"the cat number {i}") for i in range(3000)] + [("is", f"kötturinn{i} og") for i in range(5)]
    rows += [("fo", "ketta og hundur")] * 40
    texts = spark.createDataFrame(rows, "lang string, text string")
    languages, model = language.word_model(texts, max_rows=10)
    assert languages == ["en", "fo", "is"]
    at = [zlib.crc32(f"kötturinn{i}".encode()) % language.BUCKETS for i in range(5)]
    assert (model[2, at] > model[2].min()).all()
    assert language.word_model(texts, max_rows=10, least_rows=1)[0] == languages


def test_without_examples_or_pages(spark):
    none = spark.createDataFrame([], "lang string, text string")
    pages = spark.createDataFrame([(1, "http://a.b/", "<p>x", None)], PAGES)
    assert [r.language for r in language.identify_languages(pages, none).collect()] == ["und"]
    assert language.identify_languages(pages.limit(0), none).count() == 0
