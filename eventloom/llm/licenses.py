"""License statements in texts, by an exact set-similarity join against notice templates.

A text block matches a template when it holds at least ``containment`` of the template's
distinct words.  Blocks are runs of consecutive words, wherever lines and sentences break, and
only slightly longer than the template (length filter), so scattered words are no notice.
Words are ordered by how many texts of the corpus hold them, rarest first.  A block with a
match must hold one of the template's few rarest words (prefix filter), so only texts with
such a word and with enough of the others are read word by word, and there only the
surroundings of these words (positional filter).  Everything runs as built-in column
functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.staging import staged

#: Phrases whose places are counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Sentences that state or belong to a license, with the license's label.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may not use this file except in compliance with the License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)

#: Everything between words: ASCII other than digits and lower-case letters.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaced(text: Column) -> Column:
    """The words of a text with one space before, between and after them.

    Lower-casing also changes letters beyond A-Z, but never what separates words, nor
    another letter into one that the phrases use.
    """
    low = F.lower(F.coalesce(text, F.lit("")))
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(low, _GAPS, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with word and phrase counts: ``n_words``, ``n_base``, ``first_word``,
    ``last_word`` and the sorted ``base_labels``; words count from 0.
    """
    out = docs.withColumn("spaced", _spaced(F.col(text)))
    out = out.withColumn("n_words", F.when(F.col("spaced") == "  ", 0)
                         .otherwise(_spaces(F.col("spaced")) - 1).cast("bigint"))
    places = []
    for phrase, label in PHRASES.items():
        around = F.split("spaced", f"(?<= ){phrase}(?= )")
        length = phrase.count(" ") + 1
        places.append(F.when(F.col("spaced").contains(f" {phrase} "), F.struct(
            (F.size(around) - 1).alias("n"), (_spaces(around[0]) - 1).alias("first"),
            (F.col("n_words") - length - _spaces(F.element_at(around, -1)) + 1).alias("last"),
            F.lit(label).alias("label"))))
    out = out.withColumn("places", F.array_compact(F.array(*places)))
    return (out.withColumn("n_base", F.aggregate("places", F.lit(0).cast("bigint"),
                                                 lambda total, p: total + p["n"]))
            .withColumn("first_word", F.array_min("places.first").cast("bigint"))
            .withColumn("last_word", F.array_max("places.last").cast("bigint"))
            .withColumn("base_labels", F.array_sort("places.label")).drop("spaced", "places"))


def license_matches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    templates: tuple[tuple[str, str], ...] = TEMPLATES,
                    containment: float = 0.9) -> DataFrame:
    """(``doc_id``, ``label``, ``score``) for texts with a block that meets a template's threshold.

    A block has at most as many words as the template, divided by ``containment``: it may
    have as many words put in as it may lack.  ``score`` is the best block's containment.
    """
    spark = docs.sparkSession
    notices = [(label, re.findall(r"[a-z0-9]+", notice.lower())) for label, notice in templates]
    vocabulary = sorted(set().union(*(words for _, words in notices)))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.array_intersect(
        F.split(_spaced(F.col(text)), " "), F.array(*map(F.lit, vocabulary))).alias("held"))
    spread = {r["word"]: r["n"] for r in texts.select(F.explode("held").alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")).collect()}
    rows = []
    for label, words in notices:
        ordered = sorted(set(words), key=lambda w: (spread.get(w, 0), w))
        needed = -int(-containment * len(ordered) // 1)
        prefix = ordered[:len(ordered) - needed + 1]
        reach = int(len(words) / containment)
        rows += [(word, prefix, ordered, needed, reach, label) for word in prefix]
    index = spark.createDataFrame(rows, "word string, prefix array<string>, template array<string>, "
                                        "needed int, reach int, label string")
    rare = F.array(*map(F.lit, sorted({r[0] for r in rows})))
    likely = (texts.withColumn("word", F.explode(F.array_intersect("held", rare)))
              .join(F.broadcast(index), "word")
              # Later shared words of the prefix would only find the same match again.
              .where(F.array_intersect("prefix", "held")[0] == F.col("word"))
              .where(F.size(F.array_intersect("held", "template")) >= F.col("needed")))
    words = likely.withColumn("words", F.split(F.trim(_spaced(F.col("text"))), " "))
    places = F.filter(F.sequence(F.lit(1), F.size("words")),
                      lambda i: F.array_contains("prefix", F.element_at("words", i)))
    # All blocks with the rare word at a place lie within ``reach`` words of it.
    around = F.transform(places, lambda i: F.slice(
        "words", F.greatest(i - F.col("reach") + 1, F.lit(1)), F.least(i, F.col("reach")) + F.col("reach") - 1))
    near = (words.select("doc_id", "label", "template", "needed", "reach",
                         F.explode(F.array_distinct(around)).alias("near"))
            .where(F.size(F.array_intersect("template", "near")) >= F.col("needed")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("reach") + 1, F.lit(1)))
    held = F.array_max(F.transform(starts, lambda i: F.size(
        F.array_intersect("template", F.slice("near", i, F.col("reach"))))))
    return (near.withColumn("held", held).where(F.col("held") >= F.col("needed"))
            .groupBy("doc_id", "label").agg(F.max(F.col("held") / F.size("template")).alias("score")))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  **options) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the figures of ``phrase_places``, ``labels`` and ``score``.

    ``labels`` joins the phrase labels with those of matching templates (see
    ``license_matches``, which takes the ``options``); ``score`` is 1 with a phrase, else the
    best containment of a matching template, else 0.  Null and empty texts have no words
    and no labels.  Rows that repeat an id share the labels of all of them.
    """
    by_doc = staged(license_matches(docs, doc_id, text, **options).groupBy("doc_id")
                    .agg(F.array_sort(F.collect_set("label")).alias("found"),
                         F.max("score").alias("best")).withColumnRenamed("doc_id", "found_id"))
    base = phrase_places(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    found = F.coalesce("found", F.array().cast("array<string>"))
    return (base.drop("text").join(by_doc, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels",
                    F.array_sort(F.array_union("base_labels", found)).alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
                    .alias("score")))
