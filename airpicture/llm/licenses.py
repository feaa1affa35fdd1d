"""License notices in texts: fixed phrases and an exact set-similarity join with templates.

The blocks of a text are overlapping windows of words. They run across line
breaks, as notices are often wrapped, and are at most half as long again as the template
they are compared with, so scattered words make no notice. A block matches a template when it holds at
least the threshold share of the template's different words. Words are ranked
by how many blocks hold them, rarest first: a match must share one of the
template's few rarest words, be long enough, and have enough words left after
the shared one, so almost all blocks are ruled out before they are compared.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpicture.llm.batches import column, read_table, stored

# Phrases whose words stand consecutively, and the label of each.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Public license notices and the label of each.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it": "gpl",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
}

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.translate(str.maketrans(UPPER, LOWER))) if w]


def _strings(values) -> F.Column:
    return F.array(*[F.lit(v) for v in values])


def read_blocks(docs: DataFrame, phrases: dict[str, str], templates: list[list[str]], threshold: float, key: str, text: str) -> DataFrame:
    """One row per document: word count, phrase places and, per window, the template words it holds.

    A text without enough words of any template has no blocks. ``length`` is
    that of the templates to compare a window with.
    """
    lowered = F.translate(F.coalesce(column(text), F.lit("")), UPPER, LOWER)
    likely = "|".join(SEPARATORS.join(p.split()) for p in phrases)
    known = _strings(sorted(set().union(*templates)))
    split = docs.select(
        column(key).alias("key"), F.xxhash64(column(key), column(text)).alias("row_key"), lowered.alias("lowered"),
    ).select("*", F.array_remove(F.split("lowered", SEPARATORS), "").alias("words"), F.col("lowered").rlike(likely).alias("likely")
    ).select("*", F.array_intersect("words", known).alias("held"))
    enough = [F.size(F.array_intersect("held", _strings(sorted(set(t))))) >= _needed(t, threshold) for t in templates]
    split = split.select("*", reduce(or_, enough).alias("near"))

    def places(phrase: str):
        stands = lambda i: [F.get("words", i + n) == w for n, w in enumerate(phrase.split())]
        every = lambda i: F.coalesce(_all(stands(i)), F.lit(False))
        return F.filter(F.sequence(F.lit(0), F.size("words") - 1), every)

    none = F.array().cast("array<int>")
    found = [F.when(F.col("likely"), places(p)).otherwise(none).alias(f"at_{i}") for i, p in enumerate(phrases)]

    def block(words, length: int):
        return F.struct(F.lit(length).alias("length"), F.array_intersect(words, known).alias("words"))

    def windows(length: int):
        step = max(1, length // 2)  # every run of ``length`` words lies whole in one window
        return F.transform(F.sequence(F.lit(0), F.size("words") - 1, F.lit(step)),
                           lambda at: block(F.slice("words", at + 1, F.lit(length + step)), length))

    blocks = F.when(F.col("near"), F.concat(*[windows(n) for n in sorted({len(t) for t in templates})]))
    return split.select("key", "row_key", F.size("words").cast("long").alias("n_words"), *found,
                        F.filter(blocks, lambda b: F.size(b["words"]) > 0).alias("blocks"))


def _needed(words: list[str], threshold: float) -> int:
    """How many of a template's different words a match holds."""
    return math.ceil(threshold * len(set(words)) - 1e-9)


def _all(tests):
    result = tests[0]
    for t in tests[1:]:
        result = result & t
    return result


def match_templates(blocks: DataFrame, templates: dict[str, str], threshold: float) -> DataFrame:
    """(``row_key``, ``label``, ``share``): every block that holds enough of a template's words."""
    spark = blocks.sparkSession
    lines = blocks.select("row_key", F.explode("blocks").alias("found")).select(
        "row_key", "found.length", F.col("found.words").alias("block"))
    count = {r.word: r["count"] for r in lines.select(F.explode("block").alias("word")).groupBy("word").count().collect()}
    sets = [(_words(t), label) for t, label in templates.items()]
    order = sorted(set().union(*(words for words, _ in sets)), key=lambda w: (count.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    index = []
    for number, (words, label) in enumerate(sets):
        ranks = sorted(rank[w] for w in set(words))
        needed = _needed(words, threshold)
        index += [(r, number, label, len(words), at, needed, ranks) for at, r in enumerate(ranks[: len(ranks) - needed + 1])]
    prefixes = spark.createDataFrame(
        index, "first int, template int, label string, n_words int, at int, needed int, ranks array<int>")
    numbers = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    rare = F.array(*[F.lit(r) for r in sorted({row[0] for row in index})])
    held = (lines.where(F.arrays_overlap("block", _strings(order[r] for r in sorted({row[0] for row in index}))))
            .select("row_key", "length", F.array_sort(F.transform("block", lambda w: numbers[w])).alias("held")))
    shared = held.select("row_key", "length", "held", F.explode(F.array_intersect("held", rare)).alias("first"))
    # The templates' prefixes are a short fixed list, so they are sent to every task.
    pairs = shared.join(F.broadcast(prefixes), "first").where(
        (F.col("length") == F.col("n_words")) & (F.size("held") >= F.col("needed")))
    left = F.least(F.size("ranks") - F.col("at"), F.size("held") - F.array_position("held", F.col("first")) + 1)
    # Words before the shared one may match too: at most ``at`` of them.
    pairs = pairs.where(left + F.least("at", F.array_position("held", F.col("first")) - 1) >= F.col("needed"))
    overlap = F.size(F.array_intersect("held", "ranks"))
    return pairs.where(overlap >= F.col("needed")).groupBy("row_key", "label").agg(
        F.max(overlap / F.size("ranks")).alias("share"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  threshold: float = 0.9, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Phrase places and license labels of every document.

    ``n_base`` counts all phrase places; ``first_word`` and ``last_word`` are
    the smallest and largest word number at which one starts (null without
    any). ``labels`` adds the templates' labels to those of the phrases.
    ``score`` is 1 with a phrase, else the largest share of a template found
    in one window, 0 without a match. Null and empty texts have no words.
    """
    read = stored(read_blocks(docs, phrases, [_words(t) for t in templates], threshold, key, text), "license-blocks")
    matched = match_templates(read, templates, threshold).groupBy("row_key").agg(
        F.collect_set("label").alias("matched"), F.max("share").alias("share"))
    places = [F.col(f"at_{i}") for i in range(len(phrases))]
    starts = F.concat(*places)
    labels = F.array_compact(F.array(*[F.when(F.size(p) > 0, F.lit(label))
                                       for p, label in zip(places, phrases.values(), strict=True)]))
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    none = F.array().cast("array<string>")
    return read.drop("blocks").join(matched, "row_key", "left").select(
        F.col("key").alias(key), "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(labels).alias("base_labels"), joined(F.concat(labels, F.coalesce("matched", none))).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
