"""Finding licence notices in texts by an exact set-similarity join.

Texts are cut into overlapping blocks of words, and each block is joined with the
notices of known licences: a pair qualifies if the block contains at least
``threshold`` of the notice's distinct words. The join looks at few pairs and
misses none:

- words are ranked by their frequency in the whole corpus, rarest first;
- if enough of a notice is in a block, one of the notice's rarest words is, so
  only those (its prefix) lead from a block to the notice;
- blocks with too few words are passed over (length filter), and so are pairs
  whose remaining words could not reach the threshold (positional filter).

Many texts use a notice's words for something else, so a pair is confirmed by their
order: within little more than the notice's length, at least ``threshold`` of all its
words must stand in the same order as in the notice.

Licence names count as notices that must be contained whole, and are then looked
up word by word in the blocks found.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import per_text, plain_words

#: Names that mark a licence wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by which licences are given, and the licence's label.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "Licensed under CC BY 4.0": "cc",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
THRESHOLD = 0.8

FOUND = "struct<n_words:bigint,labels:array<string>,places:array<struct<label:string,start:bigint>>,score:double>"


@dataclass(frozen=True)
class Template:
    """A notice or name: its distinct words from rare to frequent, and how many a block needs."""

    label: str
    words: tuple[bytes, ...]
    ranked: tuple[int, ...]
    needed: int
    whole: bool
    #: Words in the notice's order that confirm it, and the number of words that they may spread over.
    in_order: int
    spread: int

    def confirmed(self, block: list[bytes], starts: int) -> bool:
        """Whether the notice's words stand in order, beginning in the block's first ``starts`` words."""
        places: dict[bytes, int] = defaultdict(int)
        for at, word in enumerate(self.words):
            places[word] |= 1 << at
        full = (1 << len(self.words)) - 1
        known = [places.get(word, 0) for word in block]
        for start in range(min(starts, len(block))):
            window = [bits for bits in known[start : start + self.spread] if bits] if known[start] else ()
            if len(window) < self.in_order:
                continue
            # the longest common subsequence: one bit per word of the notice, cleared where it grows
            row = full
            for bits in window:
                row = ((row + (row & bits)) | (row & ~bits)) & full
            if len(self.words) - row.bit_count() >= self.in_order:
                return True
        return False


def _templates(frequency: dict[bytes, int], threshold: float, notices: dict[str, str]) -> tuple[dict[bytes, int], list[Template]]:
    sources = [(text, label, 1.0, True) for text, label in PHRASES.items()]
    sources += [(text, label, threshold, False) for text, label in notices.items() if plain_words(text.encode())]
    vocabulary = {word for text, *_ in sources for word in plain_words(text.encode())}
    rank = {word: i for i, word in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
    made = []
    for text, label, share, whole in sources:
        words = tuple(plain_words(text.encode()))
        ranked = tuple(sorted({rank[w] for w in words}))
        needed, in_order = (math.ceil(share * n - 1e-9) for n in (len(ranked), len(words)))
        made.append(Template(label, words, ranked, needed, whole, in_order, math.ceil(len(words) / share - 1e-9)))
    return rank, made


def _word_counts(vocabulary: frozenset[bytes], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0).cast(pa.binary()).to_pylist():
            counts.update(filter(vocabulary.__contains__, plain_words(text or b"")))
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def word_frequencies(docs: DataFrame, text: str | Column = "text", notices: dict[str, str] = NOTICES) -> dict[bytes, int]:
    """How often each word of the templates occurs in all texts; at most one entry per word."""
    vocabulary = frozenset(_templates({}, THRESHOLD, notices)[0])
    counted = docs.select(text).mapInArrow(partial(_word_counts, vocabulary), "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class Join:
    """Joins the blocks of one text at a time with the templates."""

    def __init__(self, frequency: dict[bytes, int], threshold: float, notices: dict[str, str] = NOTICES):
        self.rank, self.templates = _templates(frequency, threshold, notices)
        #: Words that a block shares with the next, so that each notice is whole in one, and words that it adds.
        self.overlap = max(t.spread for t in self.templates)
        self.block = 2 * self.overlap
        self.prefix: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, template in enumerate(self.templates):
            for place, word in enumerate(template.ranked[: len(template.ranked) - template.needed + 1]):
                self.prefix[word].append((t, place))
        self.leading = frozenset(word for word, rank in self.rank.items() if rank in self.prefix)

    def _candidates(self, block: list[int]) -> set[int]:
        """Templates that pass the prefix, length and positional filters."""
        passed: set[int] = set()
        for at, word in enumerate(block):
            for t, place in self.prefix.get(word, ()):
                template = self.templates[t]
                # at the first common word, what follows it on both sides bounds the number of common ones
                if min(len(template.ranked) - place, len(block) - at) >= template.needed:
                    passed.add(t)
        return passed

    def match(self, text: bytes) -> tuple[int, list[str], list[tuple[str, int]], float]:
        words, size = plain_words(text), self.block
        leads = [i for i, word in enumerate(words) if word in self.leading]
        reach = [i // size - 1 for i in leads if i % size < self.overlap]
        labels, places, score = set(), [], 0.0
        for b in sorted({*(i // size for i in leads), *reach} - {-1}):
            start = b * size
            inside = words[start : start + size + self.overlap]
            block = sorted({self.rank[w] for w in inside if w in self.rank})
            held = set(block)
            for t in self._candidates(block):
                template = self.templates[t]
                common = len(held.intersection(template.ranked))
                if common < template.needed:
                    continue
                if template.whole:
                    first, length = template.words[0], len(template.words)
                    own = [i for i, w in enumerate(inside[:size]) if w == first and tuple(inside[i : i + length]) == template.words]
                    places += [(template.label, start + i) for i in own]
                    if not own:
                        continue
                elif not template.confirmed(inside, size):
                    continue
                labels.add(template.label)
                score = max(score, common / len(template.ranked))
        return len(words), sorted(labels), sorted(places, key=lambda p: (p[1], p[0])), score


def find_licenses(
    docs: DataFrame, text: str | Column = "text", *, threshold: float = THRESHOLD, notices: dict[str, str] = NOTICES,
    frequency: dict[bytes, int] | None = None,
) -> Column:
    """A struct column with the licence notices of each text of ``docs``.

    Fields: ``n_words``; ``labels`` of all licences found, sorted; ``places``, the
    label and first word of each licence name; ``score``, the largest share of a
    notice's words found in a block, 0 where nothing was found. Null and empty
    texts have no words and no licences. ``notices`` maps texts by which licences are
    given, of any length, to labels. ``frequency`` ranks the words; by default
    they are counted over all of ``docs``. It changes the speed, not the result.
    """
    counted = word_frequencies(docs, text, notices) if frequency is None else frequency
    return per_text(lambda: Join(counted, threshold, notices).match, FOUND)(F.col(text) if isinstance(text, str) else text)
