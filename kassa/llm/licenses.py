"""Finding license notices in documents.

Notices are found by an exact set-similarity join between license templates
and text blocks.  A template's distinct words are ordered by their frequency
in the whole corpus, rarest first.  A block that holds the share ``threshold``
of them must hold one of the first few (prefix filter), enough of them (length
filter) and enough from its first shared word on (positional filter); what
passes is counted exactly.  Words that tell one license from another, such as
its name, must be in the block whatever else is.  A block is any stretch of
consecutive words ``BLOCK`` times as long as the template, so notices are found
wherever they stand and however their lines are broken.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.texts import letter_words, per_text, with_fields

THRESHOLD = 0.8
BLOCK = 1.5

#: Fixed phrases and the label each one stands for.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Terms that the licenses of one family add, by the ending of their label.
CC_TERMS = {"nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives"}
CC_BARS = "NonCommercial Non Commercial ShareAlike Share Alike NoDerivatives NoDerivs Derivatives"


def _cc_template(endings: str) -> tuple[str, str, str, str]:
    terms = [CC_TERMS[e] for e in endings.split("-") if e]
    name = "-".join(["Creative Commons Attribution", *terms])
    bars = " ".join(t for t in CC_TERMS.values() if t not in terms) if terms else CC_BARS
    return ("-".join(filter(None, ["cc-by", endings])),
            f"This work is licensed under a {name} 4.0 International License", name, bars)


#: Common license notices: label, text and, if others are worded alike, the
#: words of the text that no block may lack and words that none may hold.
TEMPLATES = [
    ("mit", "Released under the MIT License", "MIT"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License", "General", "Lesser Library Affero"),
    ("lgpl", "This library is free software: you can redistribute it and/or modify it under the "
             "terms of the GNU Lesser General Public License", "Lesser General"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the "
             "terms of the GNU Affero General Public License", "Affero General"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    *map(_cc_template, ["", "nc", "sa", "nd", "nc-sa", "nc-nd"]),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or "
            "neighboring rights to this work"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     "Mozilla 2"),
    ("epl-2.0", "This program and the accompanying materials are made available under the terms of the "
                "Eclipse Public License 2.0", "Eclipse 2"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

FOUND = ("n_words long, phrases array<struct<label: string, word: long>>, "
         "notices array<struct<label: string, start: long, end: long, containment: double>>")


class Templates:
    """License templates with their words in one global order."""

    def __init__(self, templates: list[tuple[str, ...]], frequency: dict[bytes, int],
                 threshold: float):
        self.rows = []
        for label, text, *other in templates:
            names, barred = (set(letter_words(w)) for w in (*other, "", "")[:2])
            words = set(letter_words(text))
            order = sorted(words, key=lambda w: (frequency.get(w, 0), w))
            if order:
                need = max(1, math.ceil(threshold * len(order) - 1e-9))
                reach = math.ceil(BLOCK * len(letter_words(text)))
                self.rows.append((label, order, need, reach, names, barred))
        self.rare = {w for _, order, need, *_ in self.rows for w in order[:len(order) - need + 1]}

    def notices(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """The best non-overlapping blocks of each template, as label, first
        word, end and containment."""
        if self.rare.isdisjoint(words):
            return []
        present, found = set(words), []
        for label, order, need, reach, names, barred in self.rows:
            first = next((i for i, w in enumerate(order) if w in present), len(order))
            if len(order) - first < need or sum(w in present for w in order) < need or not names <= present:
                continue
            known = set(order)
            found += [(label, a, z, n / len(order)) for a, z, n in
                      _blocks([(i, w) for i, w in enumerate(words) if w in known], need, reach, names)
                      if barred.isdisjoint(words[a:z])]
        return sorted(found)


def _blocks(places: list[tuple[int, bytes]], need: int, reach: int,
            names: set[bytes] = frozenset()) -> list[tuple[int, int, int]]:
    """Stretches of at most ``reach`` words with ``need`` or more distinct ones
    among ``places``, all ``names`` included: of overlapping stretches the
    fullest, then the first."""
    inside, low, best = Counter(), 0, []
    for at, word in places:
        inside[word] += 1
        while places[low][0] <= at - reach or inside[places[low][1]] > 1:
            gone = places[low][1]
            inside[gone] -= 1
            if not inside[gone]:
                del inside[gone]
            low += 1
        if len(inside) >= need and names <= inside.keys():
            block = (places[low][0], at + 1, len(inside))
            if best and block[0] < best[-1][1]:
                if block[2] > best[-1][2]:
                    best[-1] = block
            else:
                best.append(block)
    return best


def _phrases(words: list[bytes], phrases: dict[bytes, list]) -> list[tuple[str, int]]:
    """Where each phrase's words stand one after the other."""
    if phrases.keys().isdisjoint(words):
        return []
    return [(label, i) for i, w in enumerate(words) if w in phrases
            for phrase, label in phrases[w] if words[i:i + len(phrase)] == phrase]


def _scanner(templates: Templates, phrases: dict[str, str]) -> Callable:
    starts: dict[bytes, list] = {}
    for text, label in phrases.items():
        if phrase := letter_words(text):
            starts.setdefault(phrase[0], []).append((phrase, label))

    def one(text: str | None) -> tuple:
        words = letter_words(text)
        return len(words), _phrases(words, starts), templates.notices(words)
    return one


def word_frequencies(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs in all documents.  The result is as
    small as ``wanted``, whatever the size of the corpus."""
    def count(batches):
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(wanted.__contains__, letter_words(text.as_py())))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(list(total), pa.binary()), "n": pa.array(list(total.values()), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_licenses(docs: DataFrame, templates: list[tuple[str, ...]] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` plus the license phrases and notices in each text.

    Adds ``n_words``; ``phrases``, each place of a fixed phrase with its label
    and first word; and ``notices``, each block that holds at least the share
    ``threshold`` of a template's distinct words, all words that the template
    requires and none that it bars, with that share.  Words count from 0.  Of
    equally full blocks that overlap, the first counts.  A null or empty text has
    none of these; repeated rows are read each by itself; input columns with
    these names are replaced.
    """
    wanted = {w for _, text, *_ in templates for w in letter_words(text)}
    ordered = Templates(templates, word_frequencies(docs, wanted), threshold)
    found = per_text(FOUND, partial(_scanner, ordered, phrases))
    return with_fields(docs, found(F.col("text")), ["n_words", "phrases", "notices"])
