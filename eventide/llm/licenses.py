"""Find licence notices by voting on diagonals, in DataFrame functions only.

All runs of ``GRAM`` words of all texts are joined with those of the templates.
A match says where the template would start in the text: its diagonal.  A notice
gathers many votes on one diagonal, or on neighbouring ones if words were added
or left out.  What neighbouring diagonals have found is verified together: each
part of the template counts once, and only in the template's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.columns import text_key

GRAM = 3

#: Short phrases that count only where their words stand consecutively, with their labels.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]

#: Opening words of common licence texts; a notice may differ from them in some words.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files the software to deal in the software without restriction", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in "
     "compliance with the license", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms of the "
     "gnu general public license as published by the free software foundation", "gpl"),
    ("this work is licensed under a creative commons attribution noncommercial", "cc-by-nc"),
    ("this work is licensed under a creative commons attribution sharealike", "cc-by-sa"),
    ("permission to use copy modify and or distribute this software for any purpose with or without "
     "fee is hereby granted", "isc"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
]


def words_of(text: str) -> Column:
    """The words of a text: 0-9, a-z and non-ASCII characters, with A-Z in lower case.

    The Kelvin sign is set apart first, as it is the one foreign character whose
    lower case is a plain letter.
    """
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _grams(words: str) -> Column:
    """The hashes of all runs of ``GRAM`` words of an array column."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - GRAM), lambda i: F.xxhash64(
        *[F.get(F.col(words), i + k) for k in range(GRAM)]))
    return F.when(F.size(words) >= GRAM, runs)


def templates(spark: SparkSession, phrases: list[tuple[str, str]],
              notices: list[tuple[str, str]]) -> DataFrame:
    """``hash, at, label, template, exact, grams``: where each template has each run of words."""
    rows = [(i, words, label, i < len(phrases)) for i, (words, label) in enumerate([*phrases, *notices])]
    table = spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
    table = table.withColumn("w", words_of("text")).withColumn("grams", F.size("w") - (GRAM - 1))
    return table.select("template", "label", "exact", "grams", F.posexplode(_grams("w")).alias("at", "hash"))


def votes(docs: DataFrame, table: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_words, template, label, exact, grams, start, ats`` per diagonal.

    Texts without a match have one row with a null template.  ``ats`` are the
    places in the template that vote for the diagonal, so repeated rows do not
    vote twice.
    """
    words = docs.select("doc_id", text_key().alias("text_key"), words_of("text").alias("w"))
    runs = words.select("doc_id", "text_key", F.size("w").cast("bigint").alias("n_words"),
                        F.posexplode_outer(_grams("w")).alias("place", "hash"))
    hits = runs.join(F.broadcast(table), "hash", "left")
    keys = ["doc_id", "text_key", "n_words", "template", "label", "exact", "grams"]
    return hits.groupBy(*keys, (F.col("place") - F.col("at")).alias("start")).agg(F.collect_set("at").alias("ats"))


def in_order(hits: Column) -> Column:
    """How many of the hits ``at, place``, sorted, follow each other in the template and in the text."""
    none = F.struct(F.lit(-1).alias("at"), F.lit(-1).alias("place"), F.lit(0).alias("n"))
    return F.aggregate(hits, none, lambda last, hit: F.when(
        (hit["at"] > last["at"]) & (hit["place"] > last["place"]),
        F.struct(hit["at"].alias("at"), hit["place"].alias("place"), (last["n"] + 1).alias("n"))).otherwise(last))["n"]


def find(docs: DataFrame, phrases: list[tuple[str, str]] | None = None,
         notices: list[tuple[str, str]] | None = None, doc_id: str = "doc_id", text: str = "text",
         slack: int = 4, coverage: float = 0.7) -> DataFrame:
    """``doc_id, n_words, places, labels, score`` for every row of ``docs``.

    ``places`` lists ``start, end, label, exact, share`` in words from 0, end
    exclusive.  A phrase stands where all its runs vote for one diagonal.  For a
    notice, diagonals at most ``slack`` words apart are joined, and the span is
    confirmed if at least ``coverage`` of the notice's runs stand in it in order.
    ``labels`` are the distinct labels in order.  ``score`` is the largest share of
    a template that was found, confirmed or not.  Texts are judged whole; null
    and short ones have no places.  Repeated rows come back each.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    table = templates(docs.sparkSession, PHRASES if phrases is None else phrases,
                      NOTICES if notices is None else notices)
    key = ["doc_id", "text_key", "n_words", "template"]
    near = Window.partitionBy(*key).orderBy("start")
    opens = (F.col("exact") | F.lag("start").over(near).isNull()
             | (F.col("start") - F.lag("start").over(near) > slack))
    groups = (votes(named, table).withColumn("opens", opens.cast("int"))
              .withColumn("group", F.sum("opens").over(near)))
    hits = F.transform("ats", lambda at: F.struct(at.alias("at"), (F.col("start") + at).alias("place")))
    spans = groups.withColumn("hits", hits).groupBy(*key, "group", "label", "exact", "grams").agg(
        F.min("start").alias("start"), F.max("start").alias("last"),
        F.when(F.col("template").isNotNull(), in_order(F.array_sort(F.flatten(F.collect_list("hits")))) / F.col("grams"))
        .alias("share"))
    sure = F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(coverage)
    first = F.greatest(F.lit(0), F.col("start"))
    place = F.when(sure, F.struct(first.alias("start"), (F.col("last") + F.col("grams") + GRAM - 1).alias("end"),
                                  "label", "exact", "share"))
    found = spans.groupBy("doc_id", "text_key", "n_words").agg(
        F.sort_array(F.collect_list(place)).alias("places"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "n_words",
                         "places", F.array_sort(F.array_distinct("places.label")).alias("labels"), "score")
    rows = named.select("doc_id", text_key().alias("text_key"))
    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id"))
                      & (F.col("text_key") == F.col("found_key")))
            .select("doc_id", "n_words", "places", "labels", "score"))
