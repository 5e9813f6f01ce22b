"""Long passages that several documents share, found from sampled word positions.

Of all word positions, only minimisers are kept: positions whose next ``SEED``
words hash lower than those of their neighbours. Which ones they are depends on
the words alone, so two documents with a common passage of ``min_words`` keep the
same position in it. That is one suffix in about 13 words.

1. Kept suffixes are brought together by their first ``SEED`` words. Those that
   begin like a suffix of another document are matches.
2. Each match is extended to the left and right: the passages of ``min_words``
   that contain it are brought together in turn, and those that also stand in
   another document are joined into spans.

Suffixes and passages are compared by 64-bit hashes of their words. Copies of a
whole text take part once and share what is found.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.stored import stored
from fleetlens.llm.text import per_text, plain_words

SEED = 25
MIN_WORDS = 50
REMEMBERED = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hashes of the words seen by a task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def of(self, text: bytes) -> np.ndarray:
        words = plain_words(text)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, joined from runs of 1, 2, 4, ... words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, at, part, length, factor = np.zeros(count, np.uint64), 0, words, 1, np.array([BASE])
    while size:
        if size & 1:
            total = total * factor + part[at : at + count]
            at += length
        size >>= 1
        if size:
            part = part[:-length] * factor + part[length:]
            length, factor = 2 * length, factor * factor
    total = (total ^ (total >> np.uint64(31))) * BASE
    return total ^ (total >> np.uint64(29))


def _signed(hashes: np.ndarray) -> list[int]:
    return hashes.view(np.int64).tolist()


def _suffixes(min_words: int):
    """The number of words of a text, and its kept suffixes."""

    def start():
        known = _WordHashes()

        def keep(text: bytes):
            words = known.of(text)
            hashes = run_hashes(words, SEED)
            width = min_words - SEED + 1
            if len(hashes) < width:
                return len(words), []
            windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
            at = np.unique(windows.argmin(1) + np.arange(len(windows)))
            return len(words), list(zip(_signed(hashes[at]), at.tolist()))

        return keep

    return per_text(start, "struct<n_words:int,suffixes:array<struct<seed:bigint,at:int>>>")


def _passages(min_words: int):
    """The passages of a text that contain a match."""

    def start():
        known = _WordHashes()

        def around(text: bytes, matches: list[int]):
            hashes = run_hashes(known.of(text), min_words)
            starts = np.unique(np.array(matches)[:, None] - np.arange(min_words - SEED + 1))
            starts = starts[(starts >= 0) & (starts < len(hashes))]
            return list(zip(_signed(hashes[starts]), starts.tolist()))

        return around

    return per_text(start, "array<struct<passage:bigint,start:int>>")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in more than one text."""
    # stored, so that the join can split keys that very many texts share
    repeated = rows.groupBy(key).agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a != b").select(key)
    return rows.join(stored(repeated, f"repeated-{key}s"), key, "left_semi")


def repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that also stand in another document.

    One row per document with such passages: ``doc_id``, ``n_words`` inside them, and
    ``passages``, their spans of words, end exclusive. Words are lower-cased runs of
    letters and digits, so that punctuation makes no difference. Documents without
    repeated passages are not returned, nor are those with a null id. Rows that
    repeat an id and its text count as one document. A text that several documents
    have is a repeated passage as a whole.
    """
    if min_words < SEED:
        raise ValueError(f"min_words must be at least {SEED}")
    rows = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key")
    )
    kept = stored(rows.select("doc_id", "text_key", _suffixes(min_words)("text").alias("kept")).select("doc_id", "text_key", "kept.*"), "suffixes")
    texts = stored(kept.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "suffix-texts")
    copied = kept.join(texts.where("first != last"), "text_key").where(F.col("n_words") >= min_words)
    alone = kept.join(texts, "text_key").where("doc_id = first")

    matches = _shared(alone.select("doc_id", "text_key", F.inline("suffixes")), "seed")
    matches = stored(matches.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("matches")), "suffix-matches")
    around = rows.join(matches, ["doc_id", "text_key"]).select("doc_id", "text_key", _passages(min_words)("text", "matches").alias("around"))
    around = stored(around.select("doc_id", "text_key", F.inline("around")), "suffix-passages")
    found = _shared(around, "passage").join(texts.where("first = last").select("text_key"), "text_key", "left_semi")

    in_text = Window.partitionBy("doc_id", "text_key").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(in_text) > min_words, F.lit(True))
    spans = (
        found.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(in_text))
        .groupBy("doc_id", "text_key", "span").agg(F.min("start").alias("start"), (F.max("start") + min_words).alias("end"))
        .select("doc_id", "start", "end")
        .unionAll(copied.select("doc_id", F.lit(0).alias("start"), F.col("n_words").alias("end")).distinct())
    )
    passages = F.array_sort(F.collect_set(F.struct("start", "end")))
    return spans.groupBy("doc_id").agg(F.sum(F.col("end") - F.col("start")).alias("n_words"), passages.alias("passages"))
