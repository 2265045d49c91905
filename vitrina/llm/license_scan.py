"""Licence notices in texts, found through a positional index of their rarest words.

Every known notice is indexed by those of its words that the fewest texts hold. A text looks up which of these it
has; each hit says where the notice would start, and hits that agree on that place it. A placed
notice counts if most of its words stand where they should and its key phrases are there. Short phrases that name a licence are found
in the same way, by their rarest word, and count only as wholes. All of it is DataFrame functions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.plain_words import plain_words


class Notice(NamedTuple):
    """Known wording of a licence; ``keys`` are phrases that a text must have there."""

    label: str
    text: str
    keys: tuple[str, ...]


# Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual first sentences of licence notices.
NOTICES = (
    Notice("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation", ("affero general public license",)),
    Notice("apache-2.0", "licensed under the Apache License, Version 2.0", ("apache license", "version 2 0")),
    Notice("bsd", "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
           ("redistribution and use", "source and binary forms")),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution",)),
    Notice("cc0", "to the extent possible under law, the author has waived all copyright and related or neighboring rights", ("waived all copyright",)),
    Notice("gpl", "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", ("redistribute it", "general public license")),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", ("general public license", "version 3")),
    Notice("isc", "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", ("lesser general public license",)),
    Notice("mit", "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
           ("permission is hereby granted", "free of charge")),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered software",)),
)


def _split(text: str) -> list[str]:
    return re.findall(r"[^\x00-/:-@\[-`{-\x7F]+", text.lower())


def _known(phrases: dict[str, str], notices: tuple[Notice, ...], percent: int) -> list[tuple]:
    """Label, words, key phrases, words that must be in place and indexed words that must agree; phrases first."""
    exact = [(label, _split(text), [], len(_split(text)), 1) for text, label in phrases.items()]
    return exact + [(n.label, words, [f" {k} " for k in n.keys], -(-len(words) * percent // 100), 2) for n in notices for words in [_split(n.text)]]


def _index(known: list[tuple], often: dict[str, int], indexed: int) -> dict[str, list[tuple[int, int]]]:
    """Each indexed word with the notices and places where it stands."""
    index: dict[str, list[tuple[int, int]]] = {}
    for number, (_, words, _, _, agreeing) in enumerate(known):
        for word in sorted(set(words), key=lambda w: (often.get(w, 0), w))[:indexed if agreeing > 1 else 1]:
            index.setdefault(word, []).extend((number, at) for at, w in enumerate(words) if w == word)
    return index


def _placed(index: dict[str, list[tuple[int, int]]], notices: Column) -> Column:
    """Distinct ``(notice, start)`` on which enough indexed words of ``words`` agree."""
    entries = F.map_from_arrays(F.lit(list(index)), F.array(*(
        F.array(*(F.struct(F.lit(n).alias("notice"), F.lit(at).alias("at")) for n, at in places)) for places in index.values())))
    found = F.flatten(F.transform(F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).isin(list(index))), lambda i: F.transform(
        F.try_element_at(entries, F.get("words", i)), lambda p: F.struct(p.notice.alias("notice"), (i - p.at).alias("start")))))
    return F.when(F.arrays_overlap("words", F.lit(list(index))), F.array_sort(found))


def license_scan(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES, indexed: int = 4, percent: int = 80) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Words are runs of letters, digits and characters beyond ASCII; case is ignored in A-Z. A notice
    is found where two of its ``indexed`` rarest words agree on its start, ``percent`` of its words are in place, and
    its key phrases are there. Returns, per input row: ``doc_id``, ``n_words``, ``phrases`` and ``notices``, both arrays of
    (``label``, ``start`` in words from 0, ``share`` of words in place) by start. NULL and empty texts have none of
    them. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), plain_words("text").alias("words"))
    known = _known(phrases, notices, percent)
    vocabulary = sorted({word for _, words, *_ in known for word in words})
    often = docs.select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word")).groupBy("word").count()
    index = _index(known, {r["word"]: r["count"] for r in often.collect()}, indexed)
    table = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(words).alias("words"), F.lit(keys).cast("array<string>").alias("keys"), F.lit(least).alias("least"), F.lit(agreeing).alias("agreeing"))
                      for label, words, keys, least, agreeing in known))

    def agree(c: Column, k: Column) -> Column:
        """Sorted, equal starts stand together; the first of enough equal ones counts."""
        return (c.start >= 0) & (F.get("found", k + F.get(table, c.notice).agreeing - 1) == c) & ~F.coalesce(F.get("found", k - 1) == c, F.lit(False))

    def compare(c: Column) -> Column:
        notice = F.get(table, c.notice)
        here = F.slice("words", c.start + 1, F.size(notice.words))
        same = F.size(F.filter(F.zip_with(here, notice.words, lambda a, b: a == b), lambda x: x))
        kept = (same >= notice.least) & F.forall(notice["keys"], lambda key: F.contains(F.concat(F.lit(" "), F.array_join(here, " "), F.lit(" ")), key))
        return F.struct(c.start.cast("long").alias("start"), notice.label.alias("label"), c.notice.alias("notice"), (same / F.size(notice.words)).alias("share"), kept.alias("kept"))

    found = (docs.withColumn("found", _placed(index, table)).withColumn("found", F.filter("found", agree))
             .withColumn("found", F.array_sort(F.filter(F.transform("found", compare), lambda c: c.kept))))

    def of(condition) -> Column:
        return F.coalesce(F.transform(F.filter("found", condition), lambda c: F.struct(c.label.alias("label"), c.start.alias("start"), c.share.alias("share"))),
                          F.array().cast("array<struct<label: string, start: bigint, share: double>>"))

    return found.select("doc_id", F.size("words").cast("long").alias("n_words"),
                        of(lambda c: c.notice < len(phrases)).alias("phrases"), of(lambda c: c.notice >= len(phrases)).alias("notices"))


def license_labels(found: DataFrame) -> DataFrame:
    """One line per row of ``license_scan``: places of phrases, labels, and a score.

    ``score`` is 0 without any find, 0.5 for a phrase alone, and 0.5 to 1 for a notice, by its share of words in place.
    """
    def labels(finds: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda c: c.label))), ",")

    starts = F.transform("phrases", lambda c: c.start)
    best = F.array_max(F.transform("notices", lambda c: 0.5 + c.share / 2))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(F.col("phrases")).alias("base_labels"), labels(F.concat("phrases", "notices")).alias("labels"),
                        F.coalesce(best, F.when(F.size("phrases") > 0, 0.5), F.lit(0.0)).alias("score"))


def run_license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that the texts of ``documents`` name."""
    return license_labels(license_scan(spark.read.parquet(f"{tables_dir}/documents.parquet")))
