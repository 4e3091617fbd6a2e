"""License notices in texts, by an exact set-similarity join with templates.

A text's words, read across line breaks, are cut into overlapping blocks. A
block matches a template when a passage in it, hardly longer than the template,
holds at least a given share of the template's words. Words are ordered by their
frequency in the corpus, rarest first. A matching block must hold one of the
first words of the template (its prefix), must be long enough, and must have
enough words left after the first common one; only blocks that pass these
filters are compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessatlas.llm.common import documents
from accessatlas.sources.store import materialize

# Sentences by which licenses are granted or named, with the label of each.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "cc-by": ["licensed under a creative commons attribution 4 0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4 0"],
    "cc-by-sa": ["licensed under cc by sa 4 0"],
    "cc0": ["to the extent possible under law the author has waived all copyright and related rights to this work"],
    "gpl": ["this work is licensed under the gnu general public license version 3",
            "this program is free software you can redistribute it and or modify it under the terms of the"
            " gnu general public license"],
    "mit": ["released under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}
# Phrases whose words must stand consecutively, with the label of each.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
CONTAINMENT = 0.9

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaced_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case, with one space around each."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), NOT_WORD, " ")


def _word_count(spaced: Column) -> Column:
    return (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1).cast("long")


def template_order(docs: DataFrame, templates: dict[str, list[str]]) -> list[str]:
    """All words of the templates, from the one in the fewest documents on."""
    words = sorted({w for texts in templates.values() for t in texts for w in t.split()})
    held = F.array_intersect(F.split(_spaced_words(F.col("text")), " "), F.array(*map(F.lit, words)))
    counts = dict(map(tuple, docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()))
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def license_blocks(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
                   containment: float = CONTAINMENT) -> DataFrame:
    """Every (doc_id, block, label, share) where a passage in block number
    ``block`` (from 0) holds at least ``containment`` of the words of a template
    of the label. The passage has at most 1 / ``containment`` times as many words
    as the template; blocks overlap by the longest passage."""
    order = template_order(docs, templates)
    rank = {w: i for i, w in enumerate(order)}
    rows, prefixes, longest = [], set(), 1
    for label, texts in templates.items():
        for text in texts:
            words = sorted(set(text.split()), key=rank.get)
            least = math.ceil(containment * len(words) - 1e-9)
            spread = math.ceil(len(text.split()) / containment - 1e-9)
            longest = max(longest, spread)
            for place, word in enumerate(words[: len(words) - least + 1]):
                prefixes.add(word)
                rows.append((word, place, label, words, least, spread))
    index = docs.sparkSession.createDataFrame(
        rows, "word string, place int, label string, template array<string>, least int, spread int")

    any_prefix = " (?:" + "|".join(sorted(prefixes)) + ") "
    cut = F.expr(f"transform(sequence(0, size(words) - 1, {longest}), i -> slice(words, i + 1, {2 * longest}))")
    passages = (docs.select("doc_id", _spaced_words(F.col("text")).alias("spaced")).where(F.col("spaced").rlike(any_prefix))
                .select("doc_id", F.split(F.trim("spaced"), " ").alias("words"))
                .select("doc_id", F.posexplode(cut).alias("block", "content"))
                .where(F.arrays_overlap("content", F.array(*map(F.lit, sorted(prefixes))))))
    ordered = F.array(*map(F.lit, order))
    blocks = (passages.select("doc_id", "block", "content", F.array_intersect(ordered, "content").alias("words"))
              .select("doc_id", "block", "content", "words", F.posexplode("words").alias("at", "word")))
    common = F.expr("""if(size(array_intersect(words, template)) < least, 0, array_max(transform(
        sequence(1, greatest(1, size(content) - spread + 1)),
        i -> size(array_intersect(slice(content, i, spread), template)))))""")
    return (blocks.join(F.broadcast(index), "word")
            .where((F.size("words") >= F.col("least"))
                   & (F.least(F.size("words") - F.col("at"), F.size("template") - F.col("place")) >= F.col("least")))
            .withColumn("common", common).where("common >= least")
            .groupBy("doc_id", "block", "label").agg(F.max(F.col("common") / F.size("template")).alias("share")))


def scan_licenses(docs: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document: its number of words, the places of the phrases in
    ``PHRASES``, and the labels of phrases and of templates found in it.

    A null or empty text has no word and no label. ``score`` is the largest
    share of a template that one passage holds, and 1 where a phrase stands.
    """
    phrases = "|".join(PHRASES)
    spaced = docs.select("doc_id", _spaced_words(F.col("text")).alias("words"))
    # Cutting the text at the phrases gives the words before the first and after the last.
    parts = F.when(F.col("words").rlike(f" (?:{phrases}) "), F.split("words", f"(?<= )(?:{phrases})(?= )", -1))
    base = spaced.select(
        "doc_id", _word_count(F.col("words")).alias("n_words"), parts.alias("parts"),
        F.when(F.col("words").rlike(f" (?:{phrases}) "),
               F.regexp_extract_all("words", F.lit(f"(?<= )({phrases})(?= )"), 1)).alias("found"))
    last = F.element_at("found", -1)
    base = base.select(
        "doc_id", "n_words", F.coalesce(F.size("found"), F.lit(0)).cast("long").alias("n_base"),
        _word_count(F.col("parts")[0]).alias("first_word"),
        (F.col("n_words") - _word_count(F.element_at("parts", -1)) - F.size(F.split(last, " "))).alias("last_word"),
        F.coalesce(F.transform(F.array_distinct("found"), lambda p: F.element_at(
            F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair]), p)), F.array().cast("array<string>")).alias("base"))
    matched = materialize(license_blocks(docs, containment=containment)).groupBy(F.col("doc_id").alias("_doc_id")).agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))
    joined = base.join(matched, F.col("doc_id") == F.col("_doc_id"), "left")
    labels = F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.sort_array("base"), ",").alias("base_labels"), F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(documents(spark, data_dir))
