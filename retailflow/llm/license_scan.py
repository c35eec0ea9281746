"""License statements in texts, found by diagonal voting.

Texts and license templates are cut into rolling pairs of words.  The hashes of a text's
pairs are joined to their places in the templates.  Matches of one copy lie on one diagonal
(place in the text less place in the template), so they are counted by diagonal; neighbouring
diagonals, as words are added or left out, are merged; and a span counts if it covers enough
of the template.  Fixed phrases must match whole, on one diagonal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.rows import text_key, whole_text
from retailflow.llm.storage import stored

#: Phrases whose places are counted.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Statements that may differ in some words.
STATEMENTS = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
COVERAGE = 0.8
#: Diagonals up to this far apart belong to one copy.
GAP = 2

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters outside ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, CAPITALS, SMALL), BETWEEN), "")


def pair_hash(words: str, place: Column) -> Column:
    """Hash of the two words from ``place`` (counted from 0)."""
    return F.xxhash64(F.get(words, place), F.get(words, place + 1))


def template_pairs(spark: SparkSession) -> DataFrame:
    """Every word pair of the templates: template, label, whether it must match whole, pairs in all, place and hash.

    The templates are constants of this module, so the table is of fixed size.
    """
    templates = [(k, label, exact, text) for k, (label, text, exact) in enumerate(
        [(a, b, True) for a, b in PHRASES.items()] + [(a, b, False) for a, b in STATEMENTS])]
    cut = spark.createDataFrame(templates, "template int, label string, exact boolean, text string").withColumn("words", words_of(F.col("text")))
    pairs = F.size("words") - 1
    return (cut.select("template", "label", "exact", pairs.alias("pairs"), "words", F.explode(F.sequence(F.lit(0), pairs - 1)).alias("at"))
            .select("template", "label", "exact", "pairs", "at", pair_hash("words", F.col("at")).alias("pair")))


def license_spans(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Spans of templates in texts: ``(text_key, label, exact, start, score)``, one row per copy.

    texts: ``text_key`` and ``pairs``, an array of ``(place, pair)``, each text once.
    """
    votes = (texts.select("text_key", F.explode("pairs").alias("own")).select("text_key", "own.place", "own.pair")
             .join(F.broadcast(templates), "pair")
             .groupBy("text_key", "template", "label", "exact", "pairs", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("at").alias("matched")))
    whole = votes.filter(F.col("exact") & (F.size("matched") == F.col("pairs")))
    near = Window.partitionBy("text_key", "template").orderBy("diagonal")
    merged = (votes.filter("not exact").withColumn("apart", (F.col("diagonal") - F.lag("diagonal").over(near) > GAP).cast("int"))
              .withColumn("copy", F.coalesce(F.sum("apart").over(near), F.lit(0)))
              .groupBy("text_key", "template", "label", "exact", "pairs", "copy")
              .agg(F.min("diagonal").alias("diagonal"), F.array_distinct(F.flatten(F.collect_list("matched"))).alias("matched"))
              .filter(F.size("matched") >= COVERAGE * F.col("pairs")))
    columns = ["text_key", "label", "exact", F.col("diagonal").alias("start"), (F.size("matched") / F.col("pairs")).alias("score")]
    return whole.select(*columns).union(merged.select(*columns))


def scan_licenses(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per document with its license phrases and statements.

    ``n_base`` counts the places of fixed phrases, ``first_word`` and ``last_word`` are the first and
    last of them (null without any), ``labels`` also has those of statements, and ``score`` is the
    best coverage of a template, 0 without any.  Null texts are empty.
    """
    templates = stored(template_pairs(docs.sparkSession), "license-templates")
    known = [x.pair for x in templates.select("pair").distinct().collect()]
    cut = docs.select(F.col(id).alias("id"), text_key(text).alias("text_key"), words_of(whole_text(text)).alias("words"))
    found = F.filter(F.sequence(F.lit(0), F.size("words") - 2), lambda k: pair_hash("words", k).isin(known))
    pairs = F.transform(found, lambda k: F.struct(k.alias("place"), pair_hash("words", k).alias("pair")))
    rows = stored(cut.select("id", "text_key", F.size("words").cast("long").alias("n_words"),
                             F.when(F.size("words") > 1, pairs).alias("pairs")), "license-pairs")
    spans = license_spans(rows.filter("size(pairs) > 0").dropDuplicates(["text_key"]), templates)
    base = F.when(F.col("exact"), F.col("start").cast("long"))
    listed = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    by_text = stored(spans.groupBy("text_key").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        listed(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), listed("label").alias("labels"),
        F.max("score").alias("score")), "license-spans")
    zero = {"n_base": F.lit(0).cast("long"), "base_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0)}
    return rows.join(by_text, "text_key", "left").select(
        F.col("id").alias(id), "n_words", *[F.coalesce(name, zero[name]).alias(name) if name in zero else name for name in (
            "n_base", "first_word", "last_word", "base_labels", "labels", "score")])
