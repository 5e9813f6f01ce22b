"""Byte-pair encoding and decoding with a tokenization automaton.

The merges of a trained vocabulary are compiled, first to last, into a
deterministic automaton whose arcs are tokens and which accepts exactly the
encodings that the merges give. It starts with one arc per byte. A merge of u
and v takes the arc v away after u and adds an arc uv wherever u followed by v
could be taken. A word is then encoded by walking the arcs that spell it: there
is one way through. Decoding returns the labels of the arcs.

Vocabularies are read, never trained here. The format is that of a word-level
BPE ``tokenizer.json``: texts are put into NFC and lower case, white space only
separates words, and the last token of a word carries a word-end mark.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import per_text

#: Pieces of a text that are encoded on their own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACES = regex.compile(r"\p{White_Space}+")
#: Control characters at which ``str.split`` splits although they are not white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Encoded words remembered by a task before it starts to remember anew.
REMEMBERED = 500_000
NEVER = 1 << 62
HEAD = 5


def _byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: printable Latin-1 stands for itself."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TokenAutomaton:
    """Arcs of the automaton, addressed by the token that leads to a state.

    After a token, the automaton is in that token's state. The state starts as a
    copy of its right part's state as of the merge that made the token, and loses
    an arc with each later merge that begins with the token. So an arc b is missing
    after a if some merge took a left part of b away from a right part of a, early
    enough for both to have inherited it.
    """

    def __init__(self, model: dict, added: list[dict]):
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.labels = [""] * (1 + max([*vocab.values(), *(t["id"] for t in added)]))
        for label, token in [*vocab.items(), *((t["content"], t["id"]) for t in added)]:
            self.labels[token] = label
        self.removed: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.known: dict[tuple[int, int], bool] = {}
        letters = _byte_letters()
        arcs = {letter + mark: vocab[letter + mark] for letter in letters for mark in ("", end) if letter + mark in vocab}
        for rank, (u, v) in enumerate(merges):
            if u in arcs and v in arcs and self._open(arcs[u], arcs[v]):
                self._merge(rank, arcs[u], arcs[v], vocab[u + v])
                arcs[u + v] = vocab[u + v]
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for label, token in arcs.items():
            last = label.endswith(end)
            spelled = bytes(map(letters.__getitem__, label.removesuffix(end) if last else label))
            (self.final if last else self.inner)[spelled] = token
        #: Lengths of arc labels, longest first, by the label's first five bytes.
        self.long: dict[bytes, list[int]] = {}
        for size, head in sorted({(len(s), s[:HEAD]) for s in [*self.inner, *self.final] if len(s) > HEAD}, reverse=True):
            self.long.setdefault(head, []).append(size)
        self.lengths: dict[bytes, list[int]] = {}

    def _merge(self, rank: int, u: int, v: int, token: int) -> None:
        self.removed[u, v] = rank
        self.parts[token] = (rank, u, v)

    def _open(self, a: int, b: int) -> bool:
        """Whether arc ``b`` can be taken in the state after ``a``."""
        before_a = NEVER
        while True:
            part, before_b = b, NEVER
            while True:
                rank = self.removed.get((a, part), NEVER)
                if rank < before_a and rank <= before_b and rank != NEVER:
                    return False
                if part not in self.parts:
                    break
                before_b, part, _ = self.parts[part]
            if a not in self.parts:
                return True
            before_a, _, a = self.parts[a]

    def _lengths(self, head: bytes) -> list[int]:
        """Lengths that arcs may have where the rest of a word begins with ``head``."""
        short = [n for n in range(len(head), 0, -1) if head[:n] in self.inner or head[:n] in self.final]
        found = self.lengths[head] = self.long.get(head, []) + short
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens on the one way through the automaton that spells the word.

        Long arcs are tried first. A state from which the rest of the word cannot
        be spelled is left again and never entered twice.
        """
        size, inner, final, known, lengths = len(word), self.inner, self.final, self.known, self.lengths
        tokens: list[int] = []
        back = []
        dead: set[tuple[int, int]] = set()
        at, state, choices = 0, -1, None
        while at < size:
            if choices is None:
                head = word[at : at + HEAD]
                choices = iter(lengths.get(head) or self._lengths(head))
            for length in choices:
                end = at + length
                token = (inner if end < size else final).get(word[at:end]) if end <= size else None
                if token is None or (dead and (end, token) in dead):
                    continue
                free = state < 0 or known.get((state, token))
                if free is None:
                    free = known[state, token] = self._open(state, token)
                if free:
                    back.append((at, state, choices))
                    tokens.append(token)
                    at, state, choices = end, token, None
                    break
            else:
                dead.add((at, state))
                at, state, choices = back.pop()
                tokens.pop()
        return tokens


class Tokenizer:
    """Splits a text as the vocabulary asks and encodes each piece."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.automaton = TokenAutomaton(spec["model"], spec["added_tokens"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("|".join(f"({regex.escape(s)})" for s in self.special) or r"(?!)")
        self.words: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        tokens: list[int] = []
        at = 0
        for found in self.specials.finditer(text):
            self._encode_plain(text[at : found.start()], tokens)
            tokens.append(self.special[found[0]])
            at = found.end()
        self._encode_plain(text[at:] if at else text, tokens)
        return tokens

    def _encode_plain(self, text: str, tokens: list[int]) -> None:
        # a capital sigma is lower-cased by itself, not by its place in the word
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = self.words
        for word in SPACES.split(text) if SEPARATORS.search(text) else text.split():
            known = words.get(word)
            tokens += self._encode_word(word) if known is None else known

    def _encode_word(self, word: str) -> tuple[int, ...]:
        """Encode what stands between two spaces, piece by piece, and remember it."""
        if len(self.words) >= REMEMBERED:
            self.words.clear()
            self.automaton.known.clear()
            self.automaton.lengths.clear()
        pieces = PIECES.findall(word)
        if pieces == [word]:
            tokens = tuple(self.automaton.encode_word(word.encode()))
        else:
            tokens = tuple(t for piece in pieces for t in self.words.get(piece) or self._encode_word(piece))
        self.words[word] = tokens
        return tokens


def _shared_file(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _local(name: str) -> str:
    from pyspark import SparkFiles

    return SparkFiles.get(name)


def encode(spark: SparkSession, text: str | Column, vocabulary: str) -> Column:
    """The token ids of each text, as array<int>; null and empty texts have none.

    ``vocabulary`` is the path of a ``tokenizer.json`` that the driver can read.
    Special tokens written out in a text are encoded as such; none are added.
    """
    name = _shared_file(spark, vocabulary)

    def start():
        tokenizer = Tokenizer(_local(name))
        return lambda document: tokenizer.encode(document.decode("utf-8", "replace"))

    return per_text(start, "array<int>")(F.col(text) if isinstance(text, str) else text)


def decode(spark: SparkSession, tokens: str | Column, vocabulary: str) -> Column:
    """The labels of each row's tokens, separated by blanks; word-end marks stay."""
    name = _shared_file(spark, vocabulary)

    @F.arrow_udf("string")
    def labels(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with open(_local(name), encoding="utf-8") as file:
            spec = json.load(file)
        names = {i: label for label, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        table = pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())
        for part in parts:
            taken = table.take(part.flatten())
            ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(part), 0))
            offsets = pa.concat_arrays([pa.array([0], pa.int64()), ends.cast(pa.int64())])
            yield pc.binary_join(pa.LargeListArray.from_arrays(offsets, taken), pa.scalar(" ", pa.large_string())).cast(pa.string())

    return labels(F.col(tokens) if isinstance(tokens, str) else tokens)
