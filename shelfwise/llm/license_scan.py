"""Licence notices in documents, by diagonal voting against licence templates.

Every run of three words of a text is hashed and joined to the positions where
it stands in a template. A notice shows as many hits on one diagonal (text
position minus template position). Diagonals next to each other are merged, so
an inserted or missing word does not split a notice, and a merged span counts if
it covers enough of the template.

Licences often differ in one word only. Each span is therefore verified word by
word: template words in their place count for it, missing and inserted ones
against it. Of spans that overlap, only the best stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import count_words, read_table, shingle_hashes, spaced_words

RUN = 3
#: Diagonals this close belong to one copy of a template.
DRIFT = 2
#: Least share of a template's word runs that a span must hold.
COVERAGE = 0.6

#: Phrases that count wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wording of common licence notices.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "This project is licensed under the terms of the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]


def template_runs(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """``hash`` of every word run of every template, with its ``place``, the template's number, label and number of runs."""
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, label string, text string")
    hashed = rows.select("template", "label", F.split(spaced_words(F.col("text")), " ").alias("words"))
    hashed = hashed.select("template", "label", shingle_hashes(F.col("words"), RUN).alias("runs"))
    return hashed.select("template", "label", F.size("runs").alias("n_runs"), F.posexplode("runs").alias("place", "hash"))


def notice_spans(texts: DataFrame, runs: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Spans of ``texts`` (``row_key``, ``spaced``) that hold a template: ``label``, ``first`` and ``last`` word and ``share`` covered."""
    words = texts.select("row_key", F.split("spaced", " ").alias("words"))
    hits = (
        words.select("row_key", F.posexplode_outer(shingle_hashes(F.col("words"), RUN)).alias("at", "hash"))
        .join(F.broadcast(runs), "hash")
        .groupBy("row_key", "template", "label", "n_runs", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"))
    )
    in_order = Window.partitionBy("row_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT, F.lit(True))
    # The places of a span are at most those of its template.
    merged = (
        hits.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(in_order))
        .groupBy("row_key", "template", "label", "n_runs", "span")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
            (F.max("diagonal") - F.min("diagonal")).alias("inserted"),
            F.min("first").alias("first"),
            (F.max("last") + RUN - 1).alias("last"),
        )
    )
    in_place = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + RUN - 1)))))
    missing = F.col("n_runs") + RUN - 1 - in_place
    found = merged.select(
        "row_key",
        "label",
        "first",
        "last",
        (F.size("places") / F.col("n_runs")).alias("share"),
        F.struct((in_place - missing - F.col("inserted")).alias("fit"), -F.col("template")).alias("fit"),
    ).where(F.col("share") >= coverage)
    earlier = Window.partitionBy("row_key").orderBy("first", "last", "fit").rowsBetween(Window.unboundedPreceding, -1)
    clear = F.coalesce(F.col("first") > F.max("last").over(earlier), F.lit(True))
    up_to = Window.partitionBy("row_key").orderBy("first", "last", "fit").rowsBetween(Window.unboundedPreceding, 0)
    overlapping = found.withColumn("clear", clear.cast("int")).withColumn("place", F.sum("clear").over(up_to))
    best = overlapping.groupBy("row_key", "place").agg(F.max_by(F.struct("label", "first", "last", "share"), "fit").alias("best"))
    return best.select("row_key", "best.*")


def scan_licenses(spark: SparkSession, docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence phrases and notices of every row of ``docs``.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and
    ``last_word`` are the smallest and largest of them. ``labels`` joins the
    phrases' labels and those of the notices found. ``score`` is 1 with a phrase
    and else the best covered share of a notice, 0 without any. Null and empty
    texts have no words and no labels; repeated rows get equal results.
    """
    key = F.xxhash64("doc_id", "text")
    spaced = docs.select("doc_id", key.alias("row_key"), spaced_words(F.col("text")).alias("spaced"))
    spans = notice_spans(spaced, template_runs(spark, templates or TEMPLATES))
    notices = spans.groupBy("row_key").agg(F.collect_set("label").alias("found"), F.max("share").alias("best"))
    padded = F.concat(F.lit(" "), F.col("spaced"), F.lit(" "))
    holds = [F.when(F.contains(padded, F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items()]
    marked = spaced.select("doc_id", "row_key", "spaced", F.array_compact(F.array(*holds)).alias("base"))
    # Cut before each phrase: every piece but the first starts with one.
    cuts = F.split(padded, f"(?<= )(?=(?:{'|'.join(PHRASES)}) )")
    pieces = F.when(F.size("base") > 0, cuts).otherwise(F.array())
    counted = marked.select(
        "doc_id", "row_key", "base", count_words(F.col("spaced")).alias("n_words"), pieces.alias("pieces")
    )
    n_words = lambda piece: count_words(F.trim(piece))
    based = counted.select(
        "doc_id",
        "row_key",
        "n_words",
        F.greatest(F.size("pieces") - 1, F.lit(0)).cast("long").alias("n_base"),
        n_words(F.get("pieces", F.lit(0))).alias("first_word"),
        (F.col("n_words") - n_words(F.try_element_at("pieces", F.lit(-1)))).alias("last_word"),
        "base",
    )
    labels = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return based.join(notices, "row_key", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        F.when(F.col("n_base") > 0, F.col("first_word")).alias("first_word"),
        F.when(F.col("n_base") > 0, F.col("last_word")).alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of all documents."""
    return scan_licenses(spark, read_table(spark, data_dir, "documents"))
