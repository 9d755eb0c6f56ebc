"""Licence notices in documents, by an exact set-similarity join with notice templates.

Blocks are lines, and runs of words somewhat longer than the template, wherever
the notice is wrapped. A block matches a template when it holds at least the
given share of the template's distinct words. Template words are ordered by how
many documents hold them, rarest first. A document with a matching block must
hold one of a template's first few words in that order (prefix filter), and
enough of its words in all (length filter). The blocks of what passes are
compared in full.

Short licence names are found as phrases as well. Everything is made of
DataFrame expressions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_corpus_table
from bazaar.session import materialize

#: Licence names and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Customary notices and their labels.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "This text is available under CC BY 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
CONTAINMENT = 0.8
#: Length of a run of words, as a multiple of the template's own.
RUN_LENGTH = 1.25

_NOT_A_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spaced(text: Column) -> Column:
    """The words of a text between single spaces, with one in front and behind."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _NOT_A_WORD, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(docs: DataFrame) -> DataFrame:
    """Per document: n_words, n_base, first_word, last_word and base_labels (array) of the phrases."""
    words = F.when(F.col("spaced") == "  ", F.lit(0).cast("long")).otherwise(_spaces(F.col("spaced")) - 1)
    found = docs.select("doc_id", _spaced(F.col("text")).alias("spaced")).select("doc_id", "spaced", words.alias("n_words"))
    any_phrase = "(?i) (" + "|".join(PHRASES) + ") "
    found = found.select("doc_id", "n_words", F.when(F.col("spaced").rlike(any_phrase), F.col("spaced")).alias("spaced"))
    # text between the places of a phrase: the first piece ends where the first place begins
    cuts = [F.split("spaced", f"(?i)(?<= ){p}(?= )").alias(f"cut{i}") for i, p in enumerate(PHRASES)]
    found = found.select("doc_id", "n_words", *cuts)
    count, first, last, labels = [], [], [], []
    for i, (phrase, label) in enumerate(PHRASES.items()):
        cut = F.col(f"cut{i}")
        n = F.coalesce(F.array_size(cut) - 1, F.lit(0)).cast("long")
        count.append(n)
        first.append(F.when(n > 0, _spaces(F.get(cut, F.lit(0))) - 1))
        last.append(F.when(n > 0, F.col("n_words") - len(phrase.split()) - (_spaces(F.get(cut, n.cast("int"))) - 1)))
        labels.append(F.when(n > 0, F.lit(label)))
    return found.select(
        "doc_id",
        "n_words",
        sum(count[1:], count[0]).alias("n_base"),
        F.least(*first).alias("first_word"),
        F.greatest(*last).alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base_labels"),
    )


def _words(text: Column) -> Column:
    return F.split(F.translate(F.trim(F.regexp_replace(text, _NOT_A_WORD, " ")), _UPPER, _LOWER), " ")


def template_matches(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Templates of which a block holds at least ``containment`` of the words: doc_id, label, share in the best block."""
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(templates)], "template int, label string, text string")
    known = [(r.template, r.label, list(r.words)) for r in known.select("template", "label", _words(F.col("text")).alias("words")).collect()]
    vocabulary = sorted({w for _, _, words in known for w in words})
    # the global order: in how many documents each template word stands; a bounded list
    wanted = F.array(*[F.lit(w) for w in vocabulary])
    held = docs.select(F.explode(F.array_intersect(wanted, _words(F.col("text")))).alias("word"))
    frequency = {r.word: r.n for r in held.groupBy("word").agg(F.count("*").alias("n")).collect()}
    prefixes: set[str] = set()
    rows = []
    for template, label, words in known:
        ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
        least = ceil(containment * len(ordered) - 1e-9)
        prefixes.update(ordered[: len(ordered) - least + 1])
        rows.append((template, label, ordered, least, ceil(RUN_LENGTH * len(words))))
    table = spark.createDataFrame(rows, "template int, label string, ordered array<string>, least int, run int")
    # most documents hold none of these words as a substring; those that do are split into words
    near = docs.where(F.col("text").rlike("(?i)" + "|".join(sorted(prefixes)))).select("doc_id", "text", _words(F.col("text")).alias("words"))
    near = near.withColumn("held", F.array_intersect(wanted, "words"))
    # as many rows as there are templates; a document with too few of the words in all has no matching block
    passed = near.join(F.broadcast(table), (F.size("held") >= F.col("least")) & (F.size(F.array_intersect("ordered", "held")) >= F.col("least")))
    shared = lambda words: F.size(F.array_intersect("ordered", words))
    # the best run of words begins with a word of the template
    starts = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains("ordered", w), i + 1)), lambda i: i.isNotNull())
    runs = F.array_max(F.transform(starts, lambda i: shared(F.slice("words", i, F.col("run")))))
    lines = F.array_max(F.transform(F.split("text", "\n"), lambda line: shared(_words(line))))
    return (
        passed.select("doc_id", "label", "least", F.size("ordered").alias("n"), F.greatest(runs, lines).alias("shared"))
        .where("shared >= least")
        .select("doc_id", "label", (F.col("shared") / F.col("n")).alias("share"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    ``docs`` needs doc_id and text; other columns are not read. Words are runs
    of digits, letters a-z (A-Z lower-cased) and all characters beyond ASCII.
    A null text has no words. Repeated doc_ids share the labels found for them.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (smallest and largest start of a phrase, else null), base_labels,
    labels (with those of templates) and score: 1 with a phrase, else the
    largest share of a template's words in one block, 0 where none matches.
    """
    matches = template_matches(docs).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    found = phrase_places(docs).join(materialize(matches, "license-matches"), "doc_id", "left")
    none = F.array().cast("array<string>")
    return found.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
