"""Find license notices in documents by voting on diagonals.

Every run of ``GRAM`` words of a document is looked up among the runs of the license
templates.  A hit at document word ``p`` and template word ``t`` votes for the diagonal
``p - t``: the place where the template would begin.  A place where the template stands
word for word collects one vote from each of its runs.  Words that were added or left
out shift the rest of a notice to a nearby diagonal, so neighbouring diagonals of one
template are merged before a span is judged.

Licenses that differ in a word or two match each other's templates.  Where notices or
names overlap, only the one with the most word runs found counts.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import words_of

GRAM = 3
#: Phrases that count wherever their words stand consecutively.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Openings of well-known notices, found even where some words differ.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files to deal in the software without restriction",
    "apache-2": "licensed under the apache license version 2 0 you may not use this file except in compliance with the "
                "license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}
#: Short forms in which licenses are named, found where their words stand consecutively.
NAMES = {
    "mit": ("the mit license", "under mit license", "under an mit license", "mit license mit"),
    "apache-2": ("apache license 2 0", "apache 2 0 license", "the apache 2 0"),
    "bsd": ("the bsd license", "under bsd license", "under a bsd license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd"),
    "gpl": ("gnu general public license", "the gnu gpl", "under the gpl", "gnu gpl version", "gpl version 2", "gpl version 3",
            "gpl 2 0", "gpl 3 0", "under the gplv2", "under the gplv3"),
    "lgpl": ("gnu lesser general public license", "gnu library general public license", "the gnu lgpl", "under the lgpl",
             "lgpl 2 1", "lgpl 3 0"),
    "agpl": ("gnu affero general public license", "the gnu agpl", "under the agpl", "agpl 3 0"),
    "mpl-2": ("mozilla public license 2 0", "mozilla public license version 2 0", "mozilla public license v 2 0", "mpl 2 0"),
}
#: How the terms that Creative Commons licenses add to attribution are written.
_TERMS = {
    "nc": ("noncommercial", "non commercial"), "sa": ("sharealike", "share alike"),
    "nd": ("noderivatives", "noderivs", "no derivatives", "no derivs"),
}
#: Creative Commons licenses by their full names, and by short ones that aren't phrases already.
COMMONS = {
    "-".join(["cc-by", *terms]): tuple(" ".join(["creative commons attribution", *written]) for written in product(*(_TERMS[t] for t in terms)))
    for terms in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd"))
}
NAMES |= {label: (*texts, *([label.replace("-", " ")] if label not in ("cc-by", "cc-by-nc") else [])) for label, texts in COMMONS.items()}
NOTICES |= {label: tuple(f"this work is licensed under a {text} 4 0 international license" for text in texts) for label, texts in COMMONS.items()}
NAMES["cc-by"] += ("cc by 4 0", "cc by 3 0", "cc by 2 0")
#: Diagonals of one notice that lie this close belong to one span.
NEAR_DIAGONALS = 4
#: Share of a notice's word runs that a span needs.
NOTICE_SHARE = 0.6


def _two_hashes(words: list[Column]) -> Column:
    """Two hashes of a run of words: the second one verifies what the first one finds."""
    return F.struct(F.xxhash64(*words).alias("h"), F.hash(*words).alias("check"))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str | tuple[str, ...]], names: dict[str, tuple[str, ...]]) -> DataFrame:
    """The word runs of all templates, a table no longer than the templates' words.

    One more row, whose hashes are 0, matches the marker that every document carries.
    """
    templates = [(label, True, 0, 1.0, text) for label, text in phrases.items()]
    templates += [(label, False, NEAR_DIAGONALS, NOTICE_SHARE, text) for label, texts in notices.items()
                  for text in ([texts] if isinstance(texts, str) else texts)]
    templates += [(label, False, 0, 1.0, text) for label, texts in names.items() for text in texts]
    rows = []
    for number, (label, exact, near, needed, text) in enumerate(templates):
        words = text.split()
        if len(words) < GRAM:
            raise ValueError(f"{text!r} has fewer than {GRAM} words")
        runs = len(words) - GRAM + 1
        rows += [(number, label, exact, near, needed, t, runs, words[t:t + GRAM]) for t in range(runs)]
    table = spark.createDataFrame(
        rows, "template int, label string, exact boolean, near int, needed double, t int, runs int, run array<string>")
    marker = spark.range(1).selectExpr("-1 template", "cast(null as string) label", "true exact", "0 near", "1D needed", "0 t",
                                       "1 runs", "0L h", "0 check")
    return table.withColumn("k", _two_hashes([F.col("run")[i] for i in range(GRAM)])).select("*", "k.h", "k.check") \
        .drop("run", "k").unionByName(marker)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str | tuple[str, ...]] = NOTICES,
                  names: dict[str, tuple[str, ...]] = NAMES) -> DataFrame:
    """License findings for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_words`` and ``spans``: an array of ``start`` (word, from 0),
    ``label``, ``exact`` (a phrase, word for word) and ``share`` of the template's word
    runs found there, ordered by start.  Phrases always count; of notices and names that
    overlap, only the best match does.  Rows are judged one by one, also those with a
    repeated or null id.  A null or empty text has no words and no spans.

    The templates are broadcast, as their size is fixed.  Only hits and one marker per
    document are shuffled, by document, so a license line that many documents carry makes
    no large group.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    marker = F.array(F.struct(F.lit(0).cast("long").alias("h"), F.lit(0).alias("check")))
    runs = F.when(F.size("words") >= GRAM, F.transform(
        F.sequence(F.lit(0), F.size("words") - GRAM),
        lambda i: _two_hashes([F.get("words", i + j) for j in range(GRAM)])))
    places = words.select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                          F.posexplode(F.concat(marker, F.coalesce(runs, F.array()))).alias("place", "k"))
    hits = places.select("row", "doc_id", "n_words", (F.col("place") - 1).alias("p"), "k.h", "k.check") \
        .join(F.broadcast(_templates(docs.sparkSession, phrases, notices, names)), ["h", "check"])

    template = ["row", "doc_id", "n_words", "template", "label", "exact", "near", "needed", "runs"]
    diagonals = hits.groupBy(*template, (F.col("p") - F.col("t")).alias("diagonal")).agg(F.collect_set("t").alias("found"))
    along = Window.partitionBy(*template).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("near")
    spans = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")) \
        .withColumn("span", F.sum("apart").over(along)) \
        .groupBy(*template, "span") \
        .agg(F.min("diagonal").alias("start"),
             F.min(F.col("diagonal") + F.array_min("found")).alias("first"),
             F.max(F.col("diagonal") + F.array_max("found") + GRAM).alias("end"),
             F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n_found"))
    doc = ["row", "doc_id", "n_words"]
    spans = spans.withColumn("share", F.col("n_found") / F.col("runs")).where("share >= needed")
    before = Window.partitionBy(*doc).orderBy("first", "end", "template")
    reach = F.max(F.when(~F.col("exact"), F.col("end"))).over(before.rowsBetween(Window.unboundedPreceding, -1))
    place = F.struct(F.greatest("start", F.lit(0)).cast("long").alias("start"), "label", "exact", "share")
    clusters = spans.withColumn("clear", F.coalesce(F.col("first") >= reach, F.lit(True)).cast("int")) \
        .withColumn("cluster", F.sum("clear").over(before)).groupBy(*doc, "cluster") \
        .agg(F.collect_list(F.when(F.col("exact") & F.col("label").isNotNull(), place)).alias("phrases"),
             F.collect_list(F.when(~F.col("exact"), F.struct("n_found", "share", "first", "end", place.alias("place")))).alias("rivals"))
    best = F.aggregate(
        F.sort_array("rivals", asc=False), F.filter("rivals", lambda s: F.lit(False)),
        lambda kept, s: F.when(F.exists(kept, lambda k: (k["first"] < s["end"]) & (s["first"] < k["end"])), kept)
        .otherwise(F.concat(kept, F.array(s))))
    found = F.concat("phrases", F.transform(best, lambda s: s["place"]))
    return clusters.groupBy(*doc).agg(F.sort_array(F.flatten(F.collect_list(found))).alias("spans")).drop("row")
