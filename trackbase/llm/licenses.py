"""License notices in documents, found by an exact set-similarity join.

Every block of text (a sentence or paragraph, however its lines are wrapped) is
compared with notice templates as sets of words.  The words of the templates are
ordered by how many documents hold them, rarest first; a block can only contain
enough of a template when the rarest few words of both meet, early enough to
leave room for the rest.  Nearly all documents hold no such word and are done
after one regular expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.llm.common import WORD, table
from trackbase.session import materialize

#: Phrases that name a license wherever their words follow each other.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Common license notices: label and wording.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "dedicated to the public domain under CC0 1.0 Universal"),
]
SIGN = r"[\x00-\x09\x0B\x0C\x0E-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BREAK = r"(?:\r\n?+|\n)"
#: Blocks end after sentences (quotes and brackets may close them) and at lines without words, such as
#: the empty lines of a comment.
BLOCK_END = rf"[.!?;](?:{SIGN}{{0,9}}+{BREAK}|[ \t]+)|{BREAK}(?:{SIGN}*+{BREAK})++"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"{WORD}+"), F.lit(0))


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}+")).cast("long")


def phrase_pattern(phrase: str) -> str:
    gap = "[" + WORD[2:] + "+"
    return f"(?i)(?<!{WORD}){gap.join(phrase.split())}(?!{WORD})"


def ranked_vocabulary(texts: DataFrame, templates: list[tuple[str, str]]) -> list[str]:
    """The templates' words, those in the fewest documents first."""
    spark = texts.sparkSession
    known = sorted({w for r in spark.createDataFrame(templates, "label string, text string")
                    .select(words(F.col("text")).alias("w")).collect() for w in r.w})
    literal = F.array(*map(F.lit, known))
    counts = dict(texts.select(F.explode(F.array_intersect(words(F.col("text")), literal)).alias("word"))
                  .groupBy("word").count().collect())
    return sorted(known, key=lambda w: (counts.get(w, 0), w))


def find_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, percent: int = 80,
                 phrases: dict[str, str] = PHRASES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id, n_words, n_base, first_word, last_word, base_labels, notices``.

    ``n_base`` counts the places where a phrase's words follow each other, and
    ``first_word`` and ``last_word`` say where the first and last of them start,
    null without any.  ``notices`` lists every block that holds at least
    ``percent`` of a template's distinct words, with ``block`` (its number in
    the text), ``label`` and ``containment``.  Null text counts as empty and has
    nothing; repeated rows each get their own result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    vocabulary = ranked_vocabulary(texts, templates)
    rank = {w: i for i, w in enumerate(vocabulary)}
    spark = docs.sparkSession
    notices, rare = [], set()
    parsed = spark.createDataFrame(templates, "label string, text string").select("label", words(F.col("text")).alias("w"))
    for number, (label, found) in enumerate(parsed.collect()):
        ordered = sorted(set(found), key=rank.get)
        need = math.ceil(percent * len(ordered) / 100)
        for at, word in enumerate(ordered[:len(ordered) - need + 1]):
            notices.append((number, label, ordered, need, word, len(ordered) - at))
            rare.add(word)
    index = spark.createDataFrame(notices, "template int, label string, words array<string>, need int, word string, room int")
    least = min(n[3] for n in notices)

    any_phrase = "|".join(f"(?:{phrase_pattern(p)})" for p in phrases.values())
    text, n_base = F.col("text"), F.regexp_count("text", F.lit(any_phrase)).cast("long")
    ranked = F.array(*map(F.lit, vocabulary))
    blocks = F.filter(F.transform(F.split(text, BLOCK_END), lambda b, i: F.struct(
        i.alias("block"), F.array_intersect(ranked, words(b)).alias("held"))), lambda b: F.size(b["held"]) >= least)
    may_hold = text.rlike(f"(?i)(?<!{WORD})(?:{'|'.join(sorted(rare))})(?!{WORD})")
    rows = materialize(texts.select(
        F.monotonically_increasing_id().alias("row"), "id", count_words(text).alias("n_words"), n_base.alias("n_base"),
        F.when(n_base > 0, count_words(F.split(text, any_phrase, 2)[0])).alias("first_word"),
        F.when(n_base > 0, count_words(F.regexp_extract(text, f"(?s)^(.*)(?:{any_phrase})", 1))).alias("last_word"),
        F.array_compact(F.array(*(F.when(text.rlike(phrase_pattern(p)), F.lit(label)) for label, p in phrases.items())))
        .alias("base_labels"), F.when(may_hold, blocks).alias("blocks")), "license-blocks")
    common = F.size(F.array_intersect("held", "words"))
    matches = (rows.select("row", F.inline("blocks"))
               .select("row", "block", "held", F.posexplode("held").alias("at", "word"))
               .join(F.broadcast(index), "word")
               .where("size(held) >= need and least(room, size(held) - at) >= need")
               .where(common >= F.col("need"))
               .groupBy("row", "block", "label").agg(F.max(common / F.size("words")).alias("containment"))
               .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("block", "label", "containment"))).alias("notices")))
    return rows.drop("blocks").join(matches, "row", "left").drop("row").withColumn(
        "notices", F.coalesce("notices", F.expr("cast(array() as array<struct<block: int, label: string, containment: double>>)")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, over the whole table; the score is the best containment."""
    found = find_notices(table(spark, root, "documents"))
    labels = F.array_union("base_labels", "notices.label")
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0)))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_base", "first_word", "last_word",
        F.concat_ws(",", F.array_sort("base_labels")).alias("base_labels"),
        F.concat_ws(",", F.array_sort(labels)).alias("labels"), score.alias("score"))
