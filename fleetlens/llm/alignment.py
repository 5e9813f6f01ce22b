"""Where two tokenizers cut the same texts, and which of their tokens end together.

Each text is encoded twice: by a byte-level BPE vocabulary (A) and by a
SentencePiece model (B). Both spell the same bytes, so the ends of their tokens
are two sorted sequences of byte offsets. Merging them gives the offsets that both
have; these cut the text into the smallest groups of tokens that spell the same.

The merge is divided by its merge path. Diagonal d holds the ways to split the
first d merged ends between A and B, and a binary search on it finds the right
one. Neighbouring diagonals bound pieces of equal work that need nothing from each
other. An end that both have may fall on both sides of a diagonal; such ends are
found when the pieces are stitched together.

Tokens that end together are linked. One of the two then spells the end of the
other, so the links that can occur are known from the vocabularies, however much
text there is: a few hundred thousand. They are numbered, and counts of them over
a whole corpus fit into one small array.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bpe import _byte_letters
from fleetlens.llm.text import per_text

#: How texts are split before byte-level merges, with a blank kept at the start of a word.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts go to the slower of two equal encoders, which has no limit on runs of blanks.
LONG_TEXT = 500_000
PIECE_ENDS = 1 << 16
ALIGNMENT = "struct<n_a:int,n_b:int,groups:string,links:array<int>>"


def merge_path(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of ``a`` and of ``b`` are among the first 0, size, 2 * size, ... merged values.

    Both are sorted; of equal values, that of ``a`` comes first. Each diagonal is
    searched for the first value of ``a`` that belongs behind it.
    """
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, size), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_.copy()
        before[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that both strictly rising sequences have stand in each of them."""
    at_a, at_b = merge_path(a, b, size)
    found = []
    for a0, a1, b0, b1 in zip(at_a, at_a[1:], at_b, at_b[1:]):
        if a0 < a1 and b0 < b1:
            place = np.searchsorted(b[b0:b1], a[a0:a1])
            same = np.flatnonzero(b[np.minimum(b0 + place, b1 - 1)] == a[a0:a1])
            found.append((a0 + same, b0 + place[same]))
        # the two sides of one end, cut apart by the diagonal
        if 0 < a1 and b1 < len(b) and a[a1 - 1] == b[b1]:
            found.append((np.array([a1 - 1]), np.array([b1])))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    in_a, in_b = map(np.concatenate, zip(*found))
    return in_a, in_b


class TokenPair:
    """Two vocabularies: what their tokens spell, and which of them can end together."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        import sentencepiece

        with open(byte_vocabulary, encoding="utf-8") as file:
            spec = json.load(file)
        self.byte_vocabulary = byte_vocabulary
        letters, special = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
        self.ranks = {bytes(map(letters.__getitem__, s)): i for s, i in spec["model"]["vocab"].items() if s not in special}
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        n_a, n_b = 1 + max(self.ranks.values()), self.pieces.get_piece_size()
        self.spelled_a = [b""] * n_a
        for spelled, i in self.ranks.items():
            self.spelled_a[i] = spelled
        self.spelled_b = [self._piece(i) for i in range(n_b)]
        self.length_a, self.length_b = (np.array([len(s) for s in x]) for x in (self.spelled_a, self.spelled_b))
        #: Each possible link as one number, in order; a link is its place here.
        self.links = np.array(sorted(self._possible_links()), np.min_scalar_type(-n_a * n_b))

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _possible_links(self) -> set[int]:
        n_b, same = len(self.spelled_b), defaultdict(list)
        for b, spelled in enumerate(self.spelled_b):
            same[spelled].append(b)
        found = {a * n_b + b for spelled, a in self.ranks.items() for at in range(len(spelled)) for b in same.get(spelled[at:], ())}
        for b, spelled in enumerate(self.spelled_b):
            found.update(self.ranks[spelled[at:]] * n_b + b for at in range(len(spelled)) if spelled[at:] in self.ranks)
        return found

    def b_tokens(self) -> np.ndarray:
        """The B token of each possible link."""
        return self.links.astype(np.int64) % len(self.spelled_b)


class _Aligner(TokenPair):
    """Encodes and aligns one text after another."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        import tiktoken

        super().__init__(byte_vocabulary, piece_model)
        self.encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        size = 1 + max(len(self.spelled_a), len(self.spelled_b))
        digits = np.array([str(i) for i in range(size)], "S")
        #: The digits of each id, and room for the sign that follows it.
        self.digits = np.c_[digits.view(np.uint8).reshape(size, -1), np.full(size, ord(","), np.uint8)]

    def _encode_bytes(self, text: str) -> list[int]:
        if len(text) < LONG_TEXT:
            return self.encoder.encode_ordinary(text)
        from tokenizers import Tokenizer

        plain = Tokenizer.from_file(self.byte_vocabulary)
        plain.encode_special_tokens = True
        return plain.encode(text, add_special_tokens=False).ids

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The groups as text: ids of A, a bar, ids of B; groups are parted by semicolons."""
        ends_a, ends_b = last_a + 1, last_b + 1
        place_a = np.arange(len(a)) + np.repeat(np.r_[0, ends_b[:-1]], np.diff(ends_a, prepend=0))
        place_b = np.arange(len(b)) + np.repeat(ends_a, np.diff(ends_b, prepend=0))
        ids = np.empty(len(a) + len(b), np.int64)
        ids[place_a], ids[place_b] = a, b
        signs = self.digits[ids]
        signs[place_a[last_a], -1], signs[place_b[last_b], -1] = ord("|"), ord(";")
        return signs[signs != 0].tobytes()[:-1].decode()

    def align(self, raw: bytes):
        nothing = 0, 0, "", []
        if not raw:
            return nothing
        text = raw.decode()
        a, b = self._encode_bytes(" " + text), self.pieces.encode(text)
        # A spells any text byte by byte; B may change characters first
        if b"".join(map(self.spelled_b.__getitem__, b)) != b" " + raw:
            return nothing
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        last_a, last_b = common_ends(self.length_a[a].cumsum(), self.length_b[b].cumsum())
        links = np.searchsorted(self.links, (a[last_a] * len(self.spelled_b) + b[last_b]).astype(self.links.dtype))
        return len(a), len(b), self._written(a, b, last_a, last_b), links.astype(np.int32)


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_model: str) -> _Aligner:
    """The last one built: a worker process serves many tasks."""
    return _Aligner(byte_vocabulary, piece_model)


def align(spark: SparkSession, text: str | Column, byte_vocabulary: str, piece_model: str) -> Column:
    """The alignment of each text: ``n_a``, ``n_b``, ``groups`` and ``links``.

    A encodes a blank and the text; B adds that blank by itself. Special tokens
    written out in a text are plain text. ``groups`` reads ``a1,a2|b1;a3|b2,b3``;
    ``links`` holds, for each group, the number of the link between its last tokens.
    Null and empty texts have no tokens, nor have texts that one of the two does not
    spell byte by byte. The two paths name files that the driver can read.
    """
    for path in (byte_vocabulary, piece_model):
        spark.sparkContext.addFile(path)
    names = [os.path.basename(path) for path in (byte_vocabulary, piece_model)]

    def start():
        return _aligner(*map(SparkFiles.get, names)).align

    return per_text(start, ALIGNMENT)(F.col(text) if isinstance(text, str) else text)


def link_counts(aligned: DataFrame, links: str = "links") -> DataFrame:
    """How often each link occurs in all rows, as (link, count)."""
    return aligned.select(F.explode(links).alias("link")).groupBy("link").count()


def link_strength(links: str | Column, counts: DataFrame, byte_vocabulary: str, piece_model: str) -> Column:
    """How well the links of a text agree with those of the corpus: ``n_best``, ``count_sum``.

    ``count_sum`` adds up the corpus counts of the text's links. ``n_best`` tells how
    many of them are the most frequent link of their B token, ties included.
    """
    pair = TokenPair(byte_vocabulary, piece_model)
    total = np.zeros(len(pair.links), np.int64)
    known = counts.toArrow()  # one row per possible link at most, whatever the corpus
    total[known["link"].to_numpy()] = known["count"].to_numpy()
    most = np.zeros(len(pair.spelled_b), np.int64)
    np.maximum.at(most, pair.b_tokens(), total)
    best = total == most[pair.b_tokens()]

    @F.arrow_udf("struct<n_best:bigint,count_sum:bigint>")
    def strength(part: pa.Array) -> pa.Array:
        flat = part.flatten().to_numpy()
        ends = np.cumsum(part.value_lengths().fill_null(0).to_numpy())
        sums = [np.r_[0, np.cumsum(of_link[flat])] for of_link in (best, total)]
        return pa.StructArray.from_arrays([pa.array(np.diff(s[ends], prepend=0)) for s in sums], ["n_best", "count_sum"])

    return strength(F.col(links) if isinstance(links, str) else links)
