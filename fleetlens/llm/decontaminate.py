"""Finding and removing benchmark passages in training texts.

All test items go into one suffix automaton over words: it accepts every run of
words that occurs in some item. Each training text streams through it once; the
automaton's state gives the longest run of item words that ends at the current
word. Wherever that run reaches ``window`` words, the words belong to a copied
passage. Items shorter than ``window`` count as one window of their own length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import per_text, plain_word_bounds, plain_words

WINDOW = 13
BLOCK_WORDS = 100_000

MATCHES = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"


class ItemAutomaton:
    """Generalised suffix automaton of the items' words.

    ``steps[state]`` maps a word to the next state, ``link[state]`` is the state
    of the longest shorter suffix, ``longest[state]`` its length.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, set[tuple[int, str]]] = {}
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for name, words in items:
            self._own(name, words)
        self._inherit()

    def _state(self, steps: dict[bytes, int], link: int, longest: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.link) - 1

    def _split(self, p: int, word: bytes) -> int:
        """The state of ``p``'s longest run plus ``word``, split off when it also stands for longer runs."""
        q = self.steps[p][word]
        if self.longest[q] == self.longest[p] + 1:
            return q
        part = self._state(dict(self.steps[q]), self.link[q], self.longest[p] + 1)
        self.link[q] = part
        while p >= 0 and self.steps[p].get(word) == q:
            self.steps[p][word] = part
            p = self.link[p]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new, p = self._state({}, 0, self.longest[last] + 1), last
        while p >= 0 and word not in self.steps[p]:
            self.steps[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new

    def holder(self, state: int, length: int) -> int:
        """The state that stands for the last ``length`` words of ``state``'s run."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _own(self, name: str, words: list[bytes]) -> None:
        """Note which windows the item has, at the states that stand for them."""
        state = 0
        for at, word in enumerate(words, 1):
            state = self.steps[state][word]
            if at >= self.window:
                self.windows.setdefault(self.holder(state, self.window), set()).add(name)
        if len(words) < self.window:
            self.short.setdefault(self.holder(state, len(words)), set()).add((len(words), name))

    def _inherit(self) -> None:
        """A state's run ends with all short items of its suffixes; ``alarm`` is the length that needs a look."""
        self.alarm = [self.window] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            if above := self.short.get(self.link[state]):
                self.short[state] = self.short.get(state, set()) | above
            if own := self.short.get(state):
                self.alarm[state] = min(length for length, _ in own)

    def match(self, words: list[bytes]) -> tuple[set[str], list[tuple[int, int]]]:
        """Items with windows in ``words``, and the merged spans of words inside such windows."""
        steps, link, longest, alarm = self.steps, self.link, self.longest, self.alarm
        items: set[str] = set()
        spans: list[tuple[int, int]] = []
        state = length = 0
        for at, word in enumerate(words):
            to = steps[state].get(word)
            while to is None and state:
                state = link[state]
                length = longest[state]
                to = steps[state].get(word)
            if to is None:
                continue
            state = to
            length += 1
            if length >= alarm[state]:
                found = 0
                if length >= self.window:
                    found = self.window
                    items |= self.windows[self.holder(state, found)]
                for size, name in self.short.get(state, ()):
                    if size <= length:
                        found = max(found, size)
                        items.add(name)
                if found:
                    start = at + 1 - found
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at + 1))
        return items, spans


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    output: str = "passages",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add a struct column with the item passages of each text.

    Fields: ``n_words``; ``n_hit``, the words inside any copied window; ``items``,
    the ids of items with such windows, as sorted strings; ``spans`` of hit words,
    end exclusive. Texts without words get zeros and empty arrays; an item without
    words never matches; a null item id is reported as an empty string.

    The items are dealt into blocks of about ``block_words`` words, as many as
    they need. One automaton per block is broadcast, so its size is bounded
    however many items there are, and the texts pass the automata one by one.
    """
    spark = docs.sparkSession
    items = items.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
        F.coalesce(F.col(item_text), F.lit("")).alias("words"),
    )
    total = items.agg(F.sum(F.length("words") / 2)).first()[0] or 0
    blocks = max(1, math.ceil(total / 2 / block_words))
    result = docs.withColumn(output, F.lit(None).cast(MATCHES))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "words"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(
            ItemAutomaton(((r["id"], plain_words(r["words"].encode())) for r in rows), window)
        )

        def start(shared=shared):
            automaton = shared.value

            def match(document: bytes, before: dict | None):
                words = plain_words(document)
                found, spans = automaton.match(words)
                if before:
                    found |= set(before["items"])
                    spans = _merged([*spans, *((s["start"], s["end"]) for s in before["spans"])])
                return len(words), sum(end - begin for begin, end in spans), sorted(found), spans

            return match

        result = result.withColumn(output, per_text(start, MATCHES)(F.col(text), F.col(output)))
    return result


def is_contaminated(passages: str, *, words_per_hit: int = 20) -> Column:
    """True where at least one word in ``words_per_hit`` belongs to a copied passage."""
    found = F.col(passages)
    return (found["n_hit"] > 0) & (found["n_hit"] * words_per_hit >= found["n_words"])


def cut_passages(text: str | Column, passages: Column) -> Column:
    """The text without the words of the given spans and what stands between them."""

    def start():
        def cut(document: bytes, spans: list[dict] | None):
            if not spans:
                return document.decode("utf-8", "replace")
            bounds, kept, at = plain_word_bounds(document), [], 0
            for span in spans:
                kept.append(document[at : bounds[span["start"]][0]])
                at = bounds[span["end"] - 1][1]
            return b"".join([*kept, document[at:]]).decode("utf-8", "replace")

        return cut

    return per_text(start, "string")(F.col(text) if isinstance(text, str) else text, passages["spans"])
