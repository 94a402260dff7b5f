"""License notices in documents, also where their wording was changed a little.

Known phrases are found word for word. Beside them an exact set-similarity join
finds every block of text that contains most of the words of a notice:

* all tokens are ordered by the number of documents that hold them, rarest first;
* a block that contains enough of a notice must share one of the notice's first
  (rarest) tokens, so only blocks around such tokens are looked at at all;
* a block with too few tokens, or with too few left after the first one that
  both have, is given up; what remains is compared in full.

The blocks of a notice are the runs of twice its length that start at every
multiple of its length, so every copy of the notice lies whole in one block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.sources.tables import read_table

#: Phrases that name a license, and their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Notices of common licenses, as their publishers word them.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
               "the License. You may obtain a copy of the License at"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc", "Licensed under CC BY-NC 4.0"),
    ("cc", "Licensed under CC BY-SA 4.0"),
]
CONTAINMENT = 80  # percent of a notice's distinct words

#: ASCII bytes other than letters and digits become spaces, capitals become small; other bytes stay.
WORD_BYTES = bytes(x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x > 127 else 32 for x in range(256))
FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
         "score double")


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and all characters beyond ASCII, A-Z in lower case."""
    return text.translate(WORD_BYTES).split() if text else []


def phrase_places(words: list[bytes], phrase: bytes) -> list[int]:
    """The word numbers (from 0) at which a phrase stands; ``phrase`` is its words joined by spaces."""
    text, wanted, places = b" %b " % b" ".join(words), b" %b " % phrase, []
    at, number, before = text.find(wanted), 0, 0
    while at >= 0:
        number += text.count(b" ", before, at)
        places.append(number)
        before, at = at, text.find(wanted, at + 1)
    return places


class NoticeIndex:
    """Finds the text blocks that contain at least ``least`` percent of a notice's distinct words.

    ``documents`` gives the number of documents with each token of the notices.
    """

    def __init__(self, notices: Iterable[tuple[str, str]], documents: dict[bytes, int], least: int = CONTAINMENT):
        self.notices = []
        tokens = {x for _, text in notices for x in words_of(text.encode())}
        self.order = {x: i for i, x in enumerate(sorted(tokens, key=lambda x: (documents.get(x, 0), x)))}
        self.starts: dict[bytes, list[int]] = defaultdict(list)
        for label, text in notices:
            words = words_of(text.encode())
            own = sorted(set(words), key=self.order.__getitem__)
            needed = -(-least * len(own) // 100)
            for token in own[:len(own) - needed + 1]:
                self.starts[token].append(len(self.notices))
            self.notices.append((label, len(words), [self.order[x] for x in own], needed))

    def _contained(self, words: list[bytes], notice: int) -> float:
        """The part of a notice that a block contains, or 0 below the threshold."""
        _, _, own, needed = self.notices[notice]
        block = sorted({self.order[x] for x in words if x in self.order})
        if len(block) < needed:
            return 0.0
        places = {x: i for i, x in enumerate(own)}
        first = next(((i, places[x]) for i, x in enumerate(block) if x in places), None)
        if first is None or min(len(block) - first[0], len(own) - first[1]) < needed:
            return 0.0
        shared = sum(x in places for x in block)
        return shared / len(own) if shared >= needed else 0.0

    def find(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the notices found in a text, with the greatest part of a notice that a block contains."""
        there = self.starts.keys() & set(words)
        if not there:
            return {}
        blocks = set()
        for at, word in enumerate(words):
            if word in there:
                for notice in self.starts[word]:
                    number = at // self.notices[notice][1]
                    blocks |= {(notice, number), (notice, max(number - 1, 0))}
        found: dict[str, float] = {}
        for notice, number in blocks:
            label, size, _, _ = self.notices[notice]
            part = self._contained(words[number * size:(number + 2) * size], notice)
            if part:
                found[label] = max(part, found.get(label, 0.0))
        return found


def token_documents(documents: DataFrame, tokens: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of the (few) ``tokens`` stands, over all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(tokens.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                         ["token", "docs"])

    rows = documents.select(F.col("text").cast("binary")).mapInArrow(counted, "token binary, docs long")
    return {bytes(x.token): x.docs for x in rows.groupBy("token").agg(F.sum("docs").alias("docs")).collect()}


def scan_licenses(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES,
                  least: int = CONTAINMENT) -> DataFrame:
    """Add the struct ``license`` to every row, from its whole ``text``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how many phrases
    stand in the text, and the first and last place (words from 0; null without
    any); ``base_labels``: their labels; ``labels``: these and the labels of all
    ``notices`` of which a block of the text contains ``least`` percent; both
    sorted, each label once; ``score``: 1 with a phrase, else the greatest part
    of a notice that a block contains, 0 without any.

    Null is read as the empty text. A column ``license`` is replaced. Notices and
    phrases travel to the executors, so they should be thousands at most.
    """
    tokens = {x for _, text in notices for x in words_of(text.encode())}
    index = NoticeIndex(notices, token_documents(documents, tokens), least)
    wanted = [(b" ".join(words_of(x.encode())), label) for x, label in phrases.items()]

    def scanned(text: bytes | None) -> tuple:
        words = words_of(text)
        joined = b" ".join(words)
        hits = [(label, place) for phrase, label in wanted if phrase in joined for place in phrase_places(words, phrase)]
        base, places = {x for x, _ in hits}, [x for _, x in hits]
        found = index.find(words)
        score = 1.0 if hits else max(found.values(), default=0.0)
        return (len(words), len(hits), min(places, default=None), max(places, default=None),
                sorted(base), sorted(base | found.keys()), score)

    names = [x.split()[0] for x in FOUND.split(", ")]

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = pd.DataFrame([scanned(x) for x in texts], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.withColumn("license", scan(F.col("text").cast("binary")))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document of the corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(documents).select("doc_id", "license.*").withColumns(
        {x: F.array_join(x, ",") for x in ("base_labels", "labels")})
