"""Licence notices in every document, in DataFrame expressions only.

Known notices are templates.  One pass over the texts keeps the positions of
all template words, from which the words' frequencies in the corpus follow.
Every template is looked up by the rarest word of its key phrase: a place
where a document holds that word fixes where the template would begin, and
the words around it are compared with the template position by position.
The key phrase must match word for word; the rest adds to the score.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from .storage import stored

# ASCII letters and digits, and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Share of a notice, weighted by rarity, that must stand at its place.
MIN_SCORE = 0.5


class Template(NamedTuple):
    """A notice in lower case, words divided by spaces, and the phrase in it that must match whole."""

    label: str
    text: str
    phrase: str


PHRASES = [
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
]

# Opening or naming sentences of common licences.
NOTICES = [
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files", "hereby granted free of charge"),
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("gpl", "licensed under the gnu general public license version 3", "general public license"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as "
                    "published by the free software foundation", "general public license"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc", "this work is licensed under a creative commons attribution license", "creative commons attribution"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted", "with or without fee is hereby granted"),
    Template("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
]


def template_words(docs: DataFrame, vocabulary: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """row_id, doc_id, n_words and hits: position and lower-case form of each word of ``vocabulary``, in order."""
    words = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD), F.lit(0))
    # lower() is quick but also changes letters beyond A-Z, so the few words found are read again.
    hit = F.transform("words", lambda w, i: F.when(F.lower(w).isin(vocabulary), F.struct(
        i.alias("position"), F.translate(w, string.ascii_uppercase, string.ascii_lowercase).alias("word"))))
    return (
        docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"), words.alias("words"))
        .select("row_id", "doc_id", F.size("words").cast("long").alias("n_words"), F.array_compact(hit).alias("hits")))


def weighted_templates(found: DataFrame, templates: list[Template]) -> DataFrame:
    """One row per template: its words with their rarity in the corpus, key phrase, and rarest phrase word.

    The table has as many rows as ``templates``.
    """
    spark = found.sparkSession
    rows = [(number, t.label, t.text.split(" "), len(t.text[:f" {t.text} ".index(f" {t.phrase} ")].split()),
             len(t.phrase.split(" "))) for number, t in enumerate(templates)]
    listed = spark.createDataFrame(
        rows, "template int, label string, words array<string>, phrase_start int, phrase_size int")
    n_docs = (
        found.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("n_docs")))
    rarity = F.log((F.col("corpus") + 1) / (F.coalesce("n_docs", F.lit(0)) + 1))
    in_phrase = F.col("place").between(F.col("phrase_start"), F.col("phrase_start") + F.col("phrase_size") - 1)
    return (
        listed.select("*", F.posexplode("words").alias("place", "word")).join(n_docs, "word", "left")
        .withColumn("corpus", found.agg(F.count(F.lit(1))).scalar())
        .groupBy("template", "label", "words", "phrase_start", "phrase_size")
        .agg(F.sort_array(F.collect_list(F.struct("place", rarity.alias("weight")))).alias("weights"),
             F.min(F.when(in_phrase, F.struct(-rarity, "place", "word"))).alias("anchor"))
        .select("template", "label", "words", "phrase_start", "phrase_size",
                F.transform("weights", lambda w: w["weight"]).alias("weights"),
                F.col("anchor.word").alias("word"), F.col("anchor.place").alias("anchor_place")))


def template_places(found: DataFrame, templates: list[Template]) -> DataFrame:
    """row_id, template, label, start and score of every place where a template's key phrase stands.

    ``start`` is the position of the template's first word (from 0; below 0
    when the text begins within the template).  ``score`` is the share of the
    template that stands at its place, weighted by how rare its words are.
    """
    reach = max(len(t.text.split(" ")) for t in templates)
    anchored = stored(weighted_templates(found, templates), "license-templates")
    anchors = anchored.agg(F.collect_set("word")).scalar()
    near = F.transform("hits", lambda h, i: F.when(F.array_contains("anchors", h["word"]), F.struct(
        h["position"].alias("position"), h["word"].alias("word"),
        F.slice("hits", F.greatest(i + 1 - reach, F.lit(1)), F.lit(2 * reach)).alias("near"))))
    start = F.col("position") - F.col("anchor_place")

    def standing(h):
        """Whether a word near the anchor is the template's word of that place."""
        return (h["position"] >= F.col("start")) & (F.get("words", h["position"] - F.col("start")) == h["word"])

    phrase_words = F.size(F.filter("matched", lambda h: (h["position"] - F.col("start")).between(
        F.col("phrase_start"), F.col("phrase_start") + F.col("phrase_size") - 1)))
    total = F.aggregate("weights", F.lit(0.0), lambda s, w: s + w)
    weight = F.aggregate("matched", F.lit(0.0), lambda s, h: s + F.get("weights", h["position"] - F.col("start")))
    return (
        found.where(F.size("hits") > 0).withColumn("anchors", anchors)
        .select("row_id", F.explode(F.array_compact(near)).alias("place")).select("row_id", "place.*")
        .join(F.broadcast(anchored), "word")
        .withColumn("start", start).withColumn("matched", F.filter("near", standing))
        .where(phrase_words == F.col("phrase_size"))
        # Words that every document holds weigh nothing; a template of such words counts as found.
        .select("row_id", "template", "label", "start",
                F.when(total > 0, F.least(weight / total, F.lit(1.0))).otherwise(1.0).alias("score")))


def scanned_licenses(docs: DataFrame, phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES,
                     min_score: float = MIN_SCORE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the licences that it names and where.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe all
    places of ``phrases``.  ``labels`` adds those of ``notices`` that reach
    ``min_score``, and ``score`` is the best such notice (0 without one).  A
    missing or empty text has no words and no labels (empty strings); rows
    that repeat are scanned one by one; other columns are ignored; an empty
    table gives an empty result.
    """
    templates = phrases + notices
    vocabulary = sorted({word for t in templates for word in t.text.split(" ")})
    found = stored(template_words(docs, vocabulary, id_col, text_col), "license-words")
    places = template_places(found, templates)
    is_base = F.col("template") < len(phrases)
    good = places.where(is_base | (F.col("score") >= min_score)).groupBy("row_id").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).alias("first_word"), F.max(F.when(is_base, F.col("start"))).alias("last_word"),
        F.collect_set(F.when(is_base, F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"),
        F.max(F.when(~is_base, F.col("score"))).alias("score"))

    def listed(name: str):
        return F.coalesce(F.array_join(F.sort_array(name), ","), F.lit("")).alias(name)

    return found.select("row_id", "doc_id", "n_words").join(good, "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"), listed("base_labels"), listed("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document."""
    return scanned_licenses(read_table(spark, data_dir, "documents"))
