"""Licence notices in documents: an exact containment join with templates.

A template is found where a block of a document holds at least the given share
of its distinct words.  Blocks are twice as long as the template and overlap by
half, so every passage of the template's length lies within one.  The words of
a template are ordered by their count in all documents, rarest first.  A block
that reaches the share must hold some of the first few, so only blocks around
those rare words are looked at.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.words import PUNCTUATION, HashTable, Words, batch_words

#: Phrases that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices as licences ask to have them written, and opening passages of licence texts.
TEMPLATES = {
    "mit-notice": "Released under the MIT License.",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
                "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
                "the Software, and to permit persons to whom the Software is furnished to do so",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                  "option) any later version.",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                "the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
}
MIN_SHARE = 0.9
#: So many of a template's rare words must stand in a block before all are counted.
RARE_WORDS = 3
RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def _words_of(text: str) -> np.ndarray:
    return next(batch_words(pa.array([text]), PUNCTUATION)).hashes


def _count_words(batches: Iterator[pa.RecordBatch], table: HashTable) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(table.known), np.int64)
    for batch in batches:
        for words in batch_words(batch.column("text"), PUNCTUATION):
            counts += np.bincount(table.hits(words.hashes)[1], minlength=len(counts))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])


class Templates:
    """Templates with their words in global order, rarest first, and an index of the first ones."""

    def __init__(self, texts: dict[str, str], counts: dict[int, int], min_share: float):
        self.labels, self.lengths, self.sets, self.needs = list(texts), [], [], []
        rare, self.rare = [], defaultdict(list)
        for k, text in enumerate(texts.values()):
            words = _words_of(text)
            order = sorted(set(words.tolist()), key=lambda w: (counts.get(w, 0), w))
            need = max(1, int(np.ceil(min_share * len(order) - 1e-9)))
            least = min(need, RARE_WORDS)
            for w in order[:len(order) - need + least]:
                rare.append(w)
                self.rare[w].append(k)
            self.lengths.append(len(words))
            self.sets.append((np.sort(np.array(order, np.uint64)), least))
            self.needs.append(need)
        self.table = HashTable(np.array(rare, np.uint64))


def _best_shares(words: np.ndarray, rare: list[tuple[int, int]], templates: Templates) -> dict[int, float]:
    """Share of each template's words in its best block; ``rare`` has (place, rare word) within the text."""
    blocks = defaultdict(set)
    for place, w in rare:
        for k in templates.rare[w]:
            block = place // templates.lengths[k]
            blocks[k, block].add(w)
            if block:
                blocks[k, block - 1].add(w)
    best: dict[int, float] = {}
    for (k, block), found in blocks.items():
        known, least = templates.sets[k]
        n = templates.lengths[k]
        inside = words[block * n:(block + 2) * n]
        if len(found) < least or len(inside) < templates.needs[k]:
            continue
        shared = len(np.intersect1d(inside, known))
        if shared >= templates.needs[k]:
            best[k] = max(best.get(k, 0.0), shared / len(known))
    return best


def _scan(batches: Iterator[pa.RecordBatch], templates: Templates, phrases: dict[str, str]) -> Iterator[pa.RecordBatch]:
    needles = [(_words_of(p), label) for p, label in phrases.items()]
    for batch in batches:
        ids, out = batch.column("doc_id"), []
        for words in batch_words(batch.column("text"), PUNCTUATION):
            places, labels = defaultdict(list), defaultdict(set)
            for needle, label in needles:
                at = np.flatnonzero(words.hashes[:len(words.hashes) - len(needle) + 1] == needle[0])
                for i in at.tolist():
                    t = int(np.searchsorted(words.bounds, i, "right")) - 1
                    if i + len(needle) <= words.bounds[t + 1] and (words.hashes[i:i + len(needle)] == needle).all():
                        places[t].append(i - int(words.bounds[t]))
                        labels[t].add(label)
            rare = defaultdict(list)
            at, which = templates.table.hits(words.hashes)
            for i, w in zip(at.tolist(), templates.table.known[which].tolist()):
                t = int(np.searchsorted(words.bounds, i, "right")) - 1
                rare[t].append((i - int(words.bounds[t]), w))
            for t, n in enumerate(words.counts.tolist()):
                shares = _best_shares(words.hashes[words.bounds[t]:words.bounds[t + 1]], rare[t], templates) if t in rare else {}
                starts, base = places.get(t), labels.get(t, set())
                out.append((ids[words.first + t].as_py(), n, len(starts or ()), min(starts) if starts else None,
                            max(starts) if starts else None, ",".join(sorted(base)),
                            ",".join(sorted(base | {templates.labels[k] for k in shares})), max(shares.values(), default=0.0)))
        if out:
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                             [c.split()[0] for c in RESULT.split(", ")])


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  min_share: float = MIN_SHARE) -> DataFrame:
    """One row per document with the licence phrases and templates found in its whole text.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and
    ``last_word`` are the first and last of them in words from 0.  ``labels``
    adds the templates found; ``score`` is the largest share of a template's
    words found in a block, 0 if none reaches ``min_share``.  Label lists are
    empty strings where nothing is found.  Words are runs of letters, digits
    and non-ASCII characters, A-Z in lower case.  A null text has none.
    """
    docs = docs.select("doc_id", "text")
    table = HashTable(np.concatenate([_words_of(t) for t in templates.values()]))
    counts = (docs.mapInArrow(lambda batches: _count_words(batches, table), "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect())  # one row per template word
    known = Templates(templates, {int(table.known[r.word]): r.n for r in counts}, min_share)
    return docs.mapInArrow(lambda batches: _scan(batches, known, phrases), RESULT)
