"""Running a function over every text of a column, and splitting texts into words.

Texts stay UTF-8 bytes: ``bytes.lower`` and ``bytes.split`` touch ASCII letters
and ASCII white space only, which is what the word definitions ask for.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

_KEPT = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_PLAIN = bytes(b if b in _KEPT else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))

BATCH_ROWS = 1024
#: Rows of a batch that exist as Python objects at a time.
SLICE = 256


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case runs of digits, ASCII letters and non-ASCII characters."""
    return text.translate(_PLAIN).split()


def plain_word_bounds(text: bytes) -> list[tuple[int, int]]:
    """Byte offsets (start, end) of the words that ``plain_words`` returns."""
    bounds, at, spaced = [], 0, text.translate(_PLAIN)
    for word in spaced.split():
        at = spaced.index(word, at)
        bounds.append((at, at + len(word)))
        at += len(word)
    return bounds


def per_text(start: Callable[[], Callable[..., Any]], returns: str | DataType):
    """A column function that applies ``start()`` to each row's UTF-8 bytes.

    ``start`` runs once per task, so that it can build tables to share between
    rows. The function it returns takes one argument per column (the first is
    the text as bytes, never null; further ones are Python values) and returns
    a value of type ``returns``, a tuple for a struct.

    Texts are longer than most rows, so the session's Arrow batches are set to
    ``BATCH_ROWS`` rows when the function is applied.
    """
    kind = _parse_datatype_string(returns) if isinstance(returns, str) else returns
    arrow = to_arrow_type(kind)

    def run(parts: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        work = start()
        for columns in parts:
            yield pa.concat_arrays([applied(work, [c.slice(at, SLICE) for c in columns]) for at in range(0, max(1, len(columns[0])), SLICE)])
        del work
        pa.default_memory_pool().release_unused()  # the worker process stays, for later tasks

    def applied(work: Callable[..., Any], columns: list[pa.Array]) -> pa.Array:
        texts, *others = columns
        rows = zip(texts.cast(pa.binary()).to_pylist(), *(o.to_pylist() for o in others))
        return pa.array([work(text or b"", *rest) for text, *rest in rows], type=arrow)

    def run_one(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run((part,) for part in parts)

    def apply(*columns: Column) -> Column:
        SparkSession.active().conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return F.arrow_udf(run_one if len(columns) == 1 else run, kind)(*columns)

    return apply
