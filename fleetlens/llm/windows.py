"""Removing passages that texts repeat word for word.

A window is a run of ``WINDOW_WORDS`` words. Each window has a Rabin-Karp hash, taken
from running sums over the text's bytes. Windows are counted over all texts,
and those whose words also start earlier are removed; what overlaps becomes one span.

Nearly all windows of a corpus are unique, and moving their hashes would cost more
than moving the texts. So each window first selects the run of ``RUN_WORDS`` words
in it that hashes lowest. Equal windows select equal runs; a window whose run stands
nowhere else is unique, and only the others are counted.

Windows are compared by 64-bit hashes, as is usual for Rabin-Karp on large corpora.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.ordering import with_running_total
from fleetlens.llm.stored import stored
from fleetlens.llm.text import per_text

WINDOW_WORDS = 20
RUN_WORDS = 10
BASE = 0x9E3779B97F4A7C15


class _Hasher:
    """Rolling hashes of the spelling of word runs, modulo 2**64."""

    def __init__(self):
        #: A number for each byte; small ones would make the hashes' low bits alike.
        self.numbers = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)
        self._reach(1 << 16)

    def _reach(self, size: int) -> None:
        """Powers of the base and of its inverse, for texts of up to ``size`` bytes."""
        bases = np.array([BASE, pow(BASE, -1, 1 << 64)], np.uint64)
        factors = np.repeat(bases[:, None], size, axis=1)
        factors[:, 0] = 1
        self.up, self.down = np.cumprod(factors, axis=1, dtype=np.uint64)

    def of(self, words: list[bytes]) -> Callable[[int], np.ndarray]:
        """A function from a number of words to the hash of each run of so many words.

        The sums over two ends of a run differ by its bytes times powers that depend on
        where it starts; a factor for the start takes them away.
        """
        spelled = np.frombuffer(b" ".join(words), np.uint8)
        if len(spelled) >= len(self.up):
            self._reach(2 * len(spelled))
        sums = np.r_[np.uint64(0), np.cumsum(self.numbers[spelled] * self.down[: len(spelled)], dtype=np.uint64)]
        blanks = np.flatnonzero(spelled == 32)
        starts, ends = np.r_[0, blanks + 1], np.r_[blanks, len(spelled)]

        def runs(size: int) -> np.ndarray:
            first = starts[: max(0, len(words) - size + 1)]
            return (sums[ends[size - 1 :]] - sums[first]) * self.up[first]

        return runs


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of each ``width`` neighbours, from those of 1, 2, 4, ... neighbours."""
    have = 1
    while have < width and len(values):
        step = min(have, width - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


def _select_runs(window: int, run: int) -> Callable:
    """The number of words, and the runs that hash lowest in some window."""
    width = window - run + 1

    def start():
        hasher = _Hasher()

        def select(text: bytes):
            words = text.split()
            if len(words) < window:
                return len(words), [], []
            hashes = hasher.of(words)(run)
            lowest = np.pad(_sliding(np.minimum, hashes, width), width - 1)
            at = np.flatnonzero(_sliding(np.maximum, lowest, width) == hashes)
            return len(words), hashes[at].view(np.int64), at.astype(np.int32)

        return select

    return per_text(start, "struct<n_words:int,runs:array<bigint>,places:array<int>>")


def _hash_windows(window: int, run: int) -> Callable:
    """Hashes of the windows in which one of the given runs hashes lowest."""

    def start():
        hasher = _Hasher()

        def near(text: bytes, repeated: list[int]):
            runs = hasher.of(text.split())
            hashes = runs(run)
            at = np.flatnonzero(np.isin(_sliding(np.minimum, hashes, window - run + 1), hashes[repeated]))
            return runs(window)[at].view(np.int64), at.astype(np.int32)

        return near

    return per_text(start, "struct<windows:array<bigint>,places:array<int>>")


def _cut(window: int) -> Callable:
    """What stays of a text, and the spans of words that go, end exclusive."""

    def start():
        def cut(text: bytes, starts: list[int] | None, copied: bool):
            words = text.split()
            if copied and len(words) >= window:
                return len(words), "", [(0, len(words))]
            at = np.unique(starts or [])
            first = np.flatnonzero(np.diff(at, prepend=-window - 1) > window)
            last = np.r_[first[1:], len(at)][: len(first)] - 1
            spans = list(zip(at[first].tolist(), (at[last] + window).tolist()))
            kept, end = [], 0
            for low, high in spans:
                kept += words[end:low]
                end = high
            return len(words), b" ".join(kept + words[end:]).decode(), spans

        return cut

    return per_text(start, "struct<n_words:int,text:string,removed:array<struct<start:int,end:int>>>")


def remove_repeats(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS, run: int = RUN_WORDS
) -> DataFrame:
    """Cut every word out that lies in a window whose words also start earlier.

    Earlier means in a document with a smaller id, or before it in the same document.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``text`` (the words
    that stay, with a blank between them) and ``removed`` (spans of words). Windows are
    compared as the texts stand, not after other removals.

    Words are parted by ASCII white space and compared as they are. A null text has no
    words. Documents without an id come last, and of different texts under one id, that
    with the lower digest comes first. Rows that repeat both id and text are one document:
    each of them gets the same result.
    """
    if not 0 < run <= window:
        raise ValueError("run must be from 1 to window")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("key", F.md5("text"))
    measured = stored(rows.select("doc_id", "key", _select_runs(window, run)("text").alias("found")).select("doc_id", "key", "found.*"), "runs")

    # copies of a whole text take part once, as the earliest
    texts = measured.groupBy("key").agg(F.min("doc_id").alias("first"), F.first("n_words").alias("n_words")).where("n_words > 0")
    texts = texts.withColumn("unnamed", F.col("first").isNull())
    texts = with_running_total(texts, order=["unnamed", "first", "key"], weight=F.col("n_words"))
    # a word's place in the corpus: words of earlier texts, and those before it in its own
    texts = stored(texts.select("key", "first", F.col("before").alias("begin")), "texts")

    def listed(hashes: str, places: str) -> Column:
        return F.inline(F.arrays_zip(F.col(hashes).alias("hash"), F.col(places).alias("at")))

    found = measured.join(texts, "key").where("doc_id <=> first").select("key", listed("runs", "places"))
    repeated = stored(found.groupBy("hash").count().where("count > 1").select("hash"), "repeated-runs")
    places = found.join(repeated, "hash", "left_semi").groupBy("key").agg(F.collect_set("at").alias("repeated"))
    places = stored(places.join(texts, "key"), "repeated-run-places")

    windows = rows.join(places, "key").where("doc_id <=> first").select("key", "begin", _hash_windows(window, run)("text", "repeated").alias("near"))
    windows = stored(windows.select("key", "begin", listed("near.windows", "near.places")), "windows")
    place = F.col("begin") + F.col("at")
    earliest = stored(windows.groupBy("hash").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest"), "repeated-windows")
    later = windows.join(earliest, "hash").where(place > F.col("earliest"))
    starts = later.groupBy("key").agg(F.collect_list("at").alias("starts"))
    starts = stored(texts.join(starts, "key", "left").select("key", "first", "starts"), "removed-windows")

    copied = ~F.col("doc_id").eqNullSafe(F.col("first"))
    cut = rows.join(starts, "key", "left").select("doc_id", _cut(window)("text", "starts", copied).alias("cut"))
    return cut.select("doc_id", "cut.*")
