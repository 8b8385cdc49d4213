"""Licence notices in texts, found through a positional index of their rarest words."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hivewatch.llm.columns import let, letter_words, once

# Phrases that count as a licence statement wherever their words stand in a row.
BASE_PHRASES = {
    "cc-by": "[cc by]",
    "gpl": "[general public license]",
    "reserved": "[all rights reserved]",
}

# Common notices by label, in lower-cased words, with a bar between different wordings.  The words
# in brackets are the key phrases without which a similar text is no such notice.  A wording of
# nothing else finds the licence's name in any sentence.
NOTICES = {
    "agpl-3.0": "licensed under the [gnu affero general public license] version [3] | "
                "[affero general public license version 3] | [affero general public license v3] | [agpl 3 0]",
    "apache-2.0": "licensed under the [apache license version 2 0] | [apache license version 2 0] | "
                  "[apache license 2 0] | [apache license v2 0] | [apache 2 0]",
    "apache-2.0-terms": "you may not use this file except in compliance with the license you may "
                        "obtain a copy of the license at http www [apache org licenses license 2 0]",
    "artistic-2.0": "released under the [artistic license 2 0] | [artistic license 2 0]",
    "bsd": "released under the [bsd license] | [bsd license] | [bsd 2 clause] | [bsd 3 clause]",
    "bsd-terms": "[redistribution and use in source and binary forms] with or without modification "
                 "are permitted provided that the following conditions are met",
    "bsl-1.0": "distributed under the [boost software license] version 1 0 | [boost software license]",
    "cc-by-4.0": "licensed under [cc by 4 0] | [cc by 4 0] | [creative commons attribution 4 0]",
    "cc-by-nc": "licensed under [cc by nc] | [cc by nc] | [creative commons attribution noncommercial]",
    "cc-by-nc-nd": "licensed under [cc by nc nd] | [cc by nc nd] | "
                   "[creative commons attribution noncommercial noderivatives]",
    "cc-by-nc-sa": "licensed under [cc by nc sa] | [cc by nc sa] | "
                   "[creative commons attribution noncommercial sharealike]",
    "cc-by-nd": "licensed under [cc by nd] | [cc by nd] | [creative commons attribution noderivatives]",
    "cc-by-sa": "licensed under [cc by sa] | [cc by sa] | [creative commons attribution sharealike]",
    "cc0-1.0": "released under [cc0 1 0] universal public domain dedication | [cc0 1 0]",
    "creative-commons": "this work is licensed under a [creative commons attribution] license | "
                        "[creative commons attribution]",
    "epl": "[eclipse public license]",
    "epl-2.0": "made available under the terms of the [eclipse public license] 2 0 | "
               "[eclipse public license 2 0] | [eclipse public license version 2 0] | "
               "[eclipse public license v 2 0] | [eclipse public license v2 0] | [epl 2 0]",
    "gpl-2.0": "licensed under the [gnu general public license version 2] | "
               "[gnu general public license version 2] | [gnu general public license v2] | [gpl 2 0]",
    "gpl-3.0": "licensed under the [gnu general public license version 3] | "
               "[gnu general public license version 3] | [gnu general public license v3] | [gpl 3 0]",
    "isc-terms": "[permission to use copy modify and or distribute this software] for any purpose "
                 "with or without fee is hereby granted",
    "lgpl": "licensed under the [gnu lesser general public license] | [lesser general public license]",
    "mit": "released under the [mit license] | [mit license]",
    "mit-terms": "[permission is hereby granted free of charge] to any person obtaining a copy of "
                 "this software and associated documentation files",
    "mpl": "[mozilla public license]",
    "mpl-2.0": "subject to the terms of the [mozilla public license] v 2 0 | "
               "[mozilla public license 2 0] | [mozilla public license version 2 0] | "
               "[mozilla public license v 2 0] | [mozilla public license v2 0] | [mpl 2 0]",
    "unlicense": "this is free and unencumbered software [released into the public domain]",
}
LEAST_SHARE = 0.6   # of a notice's weight that has to stand in place
_STRIDE = 1 << 40   # more than any text has words
_MARGIN = 1 << 10   # more than any notice has words


def _templates(notices: Mapping[str, str]) -> tuple[list[dict], list[dict[str, list[int]]]]:
    """The notices with a weight per word, and the postings of their two rarest key words.

    A posting is the notice's number times the stride, less the word's place in the notice.
    """
    parsed = []
    for label, notice in ((label, wording) for label, wordings in notices.items() for wording in wordings.split("|")):
        inside, found, key = False, [], []
        for word in notice.replace("[", " [ ").replace("]", " ] ").split():
            if word in "[]":
                inside = word == "["
            else:
                found.append(word)
                key.append(inside)
        parsed.append({"label": label, "words": found, "key": key})
    # Counted by label, so that a further wording does not make a licence's own words common.
    spread = Counter(w for _, w in {(t["label"], w) for t in parsed for w in t["words"]})
    rarity = {w: math.log((1 + len(notices)) / n) for w, n in spread.items()}
    indexes: list[dict[str, list[int]]] = [{}, {}]
    for number, t in enumerate(parsed):
        total = sum(rarity[w] for w in t["words"])
        t["weights"] = [rarity[w] / total for w in t["words"]]
        keyed = {w: i for i, w in reversed(list(enumerate(t["words"]))) if t["key"][i]}
        rarest = sorted(keyed, key=lambda w: (-rarity[w], w))
        for index, word in zip(indexes, (rarest[0], rarest[min(1, len(rarest) - 1)])):
            index.setdefault(word, []).append(number * _STRIDE - keyed[word])
    return parsed, indexes


def _literal(templates: list[dict]) -> Column:
    return F.array(*[F.struct(
        F.lit(t["label"]).alias("label"),
        F.array(*[F.struct(F.lit(w).alias("word"), F.lit(float(x)).alias("weight"), F.lit(k).alias("key"))
                  for w, x, k in zip(t["words"], t["weights"], t["key"])]).alias("words"))
        for t in templates])


def notice_places(tokens: Column, notices: Mapping[str, str], least_share: float = LEAST_SHARE) -> Column:
    """Every place of a notice among a text's words: its label, start, length and share found.

    A notice may start where both of its rarest key words say so.  It is there if all words of
    its key phrases stand at their places and enough of the others do, by weight.  Each wording
    that fits a statement has a place of its own.
    """
    templates, indexes = _templates(notices)

    def starts(index: dict[str, list[int]], hits: Column) -> Column:
        postings = F.create_map(*[x for word, places in sorted(index.items())
                                  for x in (F.lit(word), F.array(*map(F.lit, places)))])
        return F.flatten(F.transform(
            F.filter(hits, lambda i: F.get(tokens, i).isin(sorted(index))),
            lambda i: F.transform(F.element_at(postings, F.get(tokens, i)), lambda p: p + i + _MARGIN)))

    def judged(code: Column) -> Column:
        start = F.pmod(code, F.lit(_STRIDE)) - _MARGIN
        template = F.get(_literal(templates), F.shiftright(code, 40).cast("int"))
        aligned = let(template, lambda t: F.struct(
            t["label"].alias("label"), start.alias("start"), F.transform(
                t["words"], lambda w, j: F.struct(
                    F.coalesce(F.get(tokens, (start + j).cast("int")) == w["word"], F.lit(False)).alias("same"),
                    w["weight"].alias("weight"), w["key"].alias("key"))).alias("words")))
        return let(aligned, lambda a: F.when(
            F.forall(a["words"], lambda w: w["same"] | ~w["key"]),
            # A notice whose beginning is missing may reach back before the text; weights add up to 1 but for rounding.
            F.struct(a["label"].alias("label"), F.greatest(a["start"], F.lit(0)).alias("start"),
                     (F.size(a["words"]) + F.least(a["start"], F.lit(0))).cast("int").alias("length"), F.least(F.aggregate(
                a["words"], F.lit(0.0), lambda total, w: total + F.when(w["same"], w["weight"]).otherwise(0.0)
            ), F.lit(1.0)).alias("share"))))

    rare = sorted({w for index in indexes for w in index})
    hits = F.filter(F.transform(tokens, lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    agreed = let(hits, lambda h: F.array_intersect(*[starts(index, h) for index in indexes]))
    return F.filter(F.transform(agreed, judged), lambda m: m["share"] >= least_share)


def scan_licenses(docs: DataFrame, text: str = "text", phrases: Mapping[str, str] = BASE_PHRASES,
                  notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``docs`` with ``n_words``, ``phrase_places`` and ``notice_places``, replacing such columns.

    The places are arrays of (label, start, length, share), starts counted in words from 0.
    A text that is null or has no notice gets empty arrays.
    """
    found = let(letter_words(F.coalesce(F.col(f"`{text}`"), F.lit(""))), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), notice_places(w, phrases, 1.0 - 1e-9).alias("phrases"),
        notice_places(w, notices).alias("notices")))
    return (once(docs, _found=found).withColumn("n_words", F.col("_found.n"))
            .withColumn("phrase_places", F.col("_found.phrases"))
            .withColumn("notice_places", F.col("_found.notices")).drop("_found"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's licence statements: how many, where, their labels and a score."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = lambda c: F.array_distinct(F.col(f"{c}.label"))
    joined = lambda a: F.array_join(F.array_sort(a), ",")
    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min("phrase_places.start").cast("long").alias("first_word"),
        F.array_max("phrase_places.start").cast("long").alias("last_word"),
        joined(labels("phrase_places")).alias("base_labels"),
        joined(F.array_union(labels("phrase_places"), labels("notice_places"))).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrase_places.share", "notice_places.share")), F.lit(0.0))
        .alias("score"))
