"""Quality rules: statistics of each text, and outliers among texts of one kind.

A few fixed rules reject very short and very repetitive texts. Beyond them, texts
are compared with others of the same language and source: a minimum-covariance-
determinant (MCD) estimate finds the centre and spread of the tightest half of a
group's statistic vectors, so that junk cannot widen the spread that judges it,
and texts too many Mahalanobis distances away are rejected. Each estimate is drawn
towards that of the language, and this one towards that of all texts, the more so
the fewer texts it rests on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.stored import stored
from fleetlens.llm.text import per_text

STATISTICS = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_lines:bigint,n_dup_lines:bigint,n_repeat_words:bigint>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in _SYMBOLS)
#: White space, and the bytes of a UTF-8 character after its first.
_NOT_COUNTED = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])

#: The transformed statistics, each with the least standard deviation that a
#: group is taken to have. Most texts of a group have no symbols or repeats at
#: all; without a floor, a single one would count as far away.
FEATURES = {
    "log_words": 1.0,
    "log_word_length": 0.1,
    "symbol_share": 0.015,
    "dup_line_share": 0.15,
    "repeat_share": 0.15,
}
PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))
#: Squared distance that one text in ten thousand exceeds, were a group's vectors
#: normally distributed (chi-squared with five degrees of freedom).
MAX_DISTANCE2 = 25.7
#: The covariance of the nearest half of such texts, as a share of that of all.
HALF_COVARIANCE = 0.45
#: The wider group's estimate counts as much as this many texts of a group's own.
PRIOR_TEXTS = 5


def _repeated_words(words: list[bytes]) -> int:
    """Words inside any run of three words that occurs more than once."""
    if len(words) < 4:
        return 0
    word = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    runs = ((word[:-2] * mix + word[1:-1]) ^ (word[1:-1] >> np.uint64(29))) * mix + word[2:]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(len(words), bool)
    for side in (order[1:][same], order[:-1][same]):
        for shift in range(3):
            again[side + shift] = True
    return int(again.sum())


def _measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text.translate(None, _NOT_COUNTED)),
        len(text.translate(None, _NOT_SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def statistics(text: str | Column) -> Column:
    """Counts for a text's words, characters in words, symbols, lines and repeats.

    Words are separated by ASCII white space. Symbols are ``#*$%&|<>``. A line
    counts if it holds a word, and is a duplicate if an earlier line equals it.
    Repeated words lie in runs of three words found twice or more.
    """
    return per_text(lambda: _measure, STATISTICS)(F.col(text) if isinstance(text, str) else text)


def fails_rules(stats: str, *, min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> Column:
    """True for texts with too few words or too many repeated ones."""
    found = F.col(stats)
    return (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > max_repeat_percent * found["n_words"])


def _features(stats: Column) -> list[Column]:
    words = F.greatest(stats["n_words"], F.lit(1))
    return [
        F.log(words),
        F.log(F.greatest(stats["word_chars"], F.lit(1)) / words),
        stats["n_symbols"] / F.greatest(stats["word_chars"], F.lit(1)),
        stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1)),
        stats["n_repeat_words"] / words,
    ]


def _precisions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn each group's covariance into its inverse."""
    size = len(FEATURES)
    floor = np.diag(np.square(list(FEATURES.values())))
    for frame in frames:
        cov = np.zeros((len(frame), size, size))
        for i, j in PAIRS:
            cov[:, i, j] = cov[:, j, i] = frame[f"c{i}{j}"]
        inverse = np.linalg.inv(cov / HALF_COVARIANCE + floor) if len(frame) else cov
        out = frame[["level", "group", *(f"m{i}" for i in range(size))]]
        yield out.assign(**{f"p{i}{j}": inverse[:, i, j] * (1 if i == j else 2) for i, j in PAIRS})


def _distance2(vector: list[Column], estimate: Callable[[str], Column] = F.col) -> Column:
    """Squared Mahalanobis distance of a vector from a group's estimate."""
    away = [x - estimate(f"m{i}") for i, x in enumerate(vector)]
    return sum((estimate(f"p{i}{j}") * away[i] * away[j] for i, j in PAIRS), F.lit(0.0))


def _shrunk(own: DataFrame, levels: int, prior_texts: float) -> DataFrame:
    """Draw the values of each group towards those of the group above it.

    ``own`` has a group's ``level``, its name, that of the group ``above``, the number
    of ``texts`` and the values. Groups above are drawn first.
    """
    keys = ("level", "above", "group", "texts")
    values = [c for c in own.columns if c not in keys]
    share = F.col("texts") / (F.col("texts") + prior_texts)
    drawn = every = own.where("level = 0").select("level", "group", *values)
    for level in range(1, levels):
        prior = drawn.select(F.col("group").alias("above"), F.struct(*values).alias("prior"))
        drawn = own.where(F.col("level") == level).join(prior, "above").select(
            "level", "group", *((share * F.col(v) + (1 - share) * F.col("prior")[v]).alias(v) for v in values)
        )
        every = every.unionAll(drawn)
    return every


def _estimate(vectors: DataFrame, levels: int, prior_texts: float) -> DataFrame:
    """One row per group with its centre and inverse covariance."""
    size = len(FEATURES)
    moments = [F.avg(f"x{i}").alias(f"m{i}") for i in range(size)]
    moments += [F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in PAIRS]
    own = stored(
        vectors.groupBy("level", "above", "group").agg(F.count("*").alias("texts"), *moments).select(
            "level", "above", "group", "texts", *(f"m{i}" for i in range(size)),
            *((F.col(f"s{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")).alias(f"c{i}{j}") for i, j in PAIRS),
        ),
        "quality-moments",
    )
    schema = ", ".join(["level int, group string", *(f"m{i} double" for i in range(size)), *(f"p{i}{j} double" for i, j in PAIRS)])
    return stored(_shrunk(own, levels, prior_texts).mapInPandas(_precisions, schema), "quality-estimates")


def judge(
    measured: DataFrame,
    *,
    stats: str = "statistics",
    kind: tuple[str, ...] = ("lang", "source"),
    output: str = "verdict",
    steps: int = 4,
    prior_texts: float = PRIOR_TEXTS,
    max_distance2: float = MAX_DISTANCE2,
) -> DataFrame:
    """Add a struct column with the verdict on each text, given its ``statistics``.

    Fields: ``failed``, whether a fixed rule rejects the text; ``distance2``, its
    squared distance from texts of its kind; ``kept``, false if either rejects it.

    The estimate starts from the half of each group nearest to its medians and then
    repeats ``steps`` times: estimate centre and covariance from the nearest half,
    and measure all distances anew. Texts that fail a rule have no part in it.
    Every kind has an estimate of its own, whatever its size. It is averaged with
    that of the texts sharing all but the last column of ``kind``, which counts as
    ``prior_texts`` texts, and so on up to all texts. Null languages and sources are
    kinds like others. Where no text of a kind passes the fixed rules, there is
    nothing to compare with and ``distance2`` is null.
    """
    size, levels = len(FEATURES), len(kind) + 1
    values = [F.col(k).cast("string").alias(str(i)) for i, k in enumerate(kind)]
    groups = [F.lit(""), *(F.to_json(F.struct(*values[:n]), {"ignoreNullFields": "false"}) for n in range(1, levels))]
    vectors = stored(
        measured.where(~fails_rules(stats)).select(
            F.array(*groups).alias("groups"), *(x.alias(f"x{i}") for i, x in enumerate(_features(F.col(stats))))
        ),
        "quality-vectors",
    )
    vectors = vectors.select("*", F.posexplode("groups").alias("level", "group")).withColumn(
        "above", F.get("groups", F.col("level") - 1)
    ).drop("groups")
    medians = stored(
        vectors.groupBy("level", "above", "group").agg(
            F.count("*").alias("texts"), *(F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(size))
        ),
        "quality-medians",
    )
    floors = list(FEATURES.values())
    estimate = stored(
        _shrunk(medians, levels, prior_texts).select(
            "*", *(F.lit(floors[i] ** -2 if i == j else 0.0).alias(f"p{i}{j}") for i, j in PAIRS)
        ),
        "quality-estimates",
    )
    for _ in range(steps):
        away = vectors.join(estimate.drop("level"), "group").withColumn("distance2", _distance2([F.col(f"x{i}") for i in range(size)]))
        half = stored(away.groupBy("group").agg(F.percentile_approx("distance2", 0.5).alias("half")), "quality-halves")
        estimate = _estimate(away.join(half, "group").where("distance2 <= half").select(vectors.columns), levels, prior_texts)
    # stored, so that its real size decides whether the texts must be shuffled to join it
    known = stored(
        estimate.where(F.col("level") == len(kind)).select(F.col("group").alias("_kind"), F.struct(*estimate.columns[2:]).alias("_estimate")),
        "quality-kind-estimates",
    )
    distance2 = _distance2(_features(F.col(stats)), F.col("_estimate").getField)
    failed = fails_rules(stats)
    verdict = F.struct(
        failed.alias("failed"),
        distance2.alias("distance2"),
        (~failed & (F.coalesce(distance2, F.lit(0.0)) <= max_distance2)).alias("kept"),
    )
    return measured.join(known, groups[-1] == F.col("_kind"), "left").withColumn(output, verdict).drop("_kind", "_estimate")
