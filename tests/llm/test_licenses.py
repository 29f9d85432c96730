import re

from trackbase.llm import licenses

SCHEMA = "word string, text string, doc_id long, block int"
TEXTS = ["The MIT license. Mit\n--License and the apache LICENSE, general public license", "summit license mit licenses",
         None, "", "x " * 50000 + "mit license", "\n" * 50000 + "licensed under\ncc by 4.0", "Licensed under CC BY-NC 4.0.\nother", "É mit license é",
         "licensed under cc by", "Released today under the  MIT-license!", "general  public license general public license",
         "Redistribution and use, in source and binary forms: with modification are permitted or without"]


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, p in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(p.split())] == p.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), sorted({x for _, x in places})


def contained(text):
    found = set()
    for number, block in enumerate(re.split(licenses.BLOCK_END, text or "")):
        held = set(re.findall(r"[^\W_]+", block.lower()))
        for label, template in licenses.TEMPLATES:
            need = set(re.findall(r"[^\W_]+", template.lower()))
            if 100 * len(held & need) >= 80 * len(need):
                found.add((number, label))
    return sorted(found)


def test_phrases_and_notices_equal_a_direct_search(spark):
    docs = spark.createDataFrame([("w", t, i, None) for i, t in enumerate(TEXTS)] + [(None,) * 4, ("w", TEXTS[0], 0, None)], SCHEMA)
    rows = licenses.find_notices(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = TEXTS[r.id] if r.id is not None else None
        assert (r.n_words, r.n_base, r.first_word, r.last_word, sorted(r.base_labels)) == base(text), r.id
        assert [(n.block, n.label) for n in r.notices] == contained(text), r.id


def test_wrapped_notices_are_found(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without{}modification, are permitted provided that the"
           "{}following conditions are met:")
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public{}License, v. 2.0. If a copy of the MPL was not"
           "{}distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")
    breaks = ["\n", "\r\n", "\n * ", "\n# "]
    texts = [notice.format(b, b) for notice in (bsd, mpl) for b in breaks]
    texts += [bsd.format(b, b) for b in ("\n\n", "\r\n\r\n", "\n *\n * ")]
    texts += ['"Fahren Sie mit."\nLicensed under the Apache License, Version 2.0']
    docs = spark.createDataFrame([("w", text, i, None) for i, text in enumerate(texts)], SCHEMA)
    found = {r.id: [n.label for n in r.notices] for r in licenses.find_notices(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [["bsd"]] * 4 + [["mpl"]] * 4 + [[]] * 3 + [["apache"]]


def test_empty_table(spark):
    assert licenses.find_notices(spark.createDataFrame([], SCHEMA)).count() == 0
