"""Near-duplicate texts by SimHash fingerprints, for any number of documents.

Fingerprints within ``distance`` bits are linked, exactly:

1. The 64 bits fall into ``distance + 2`` blocks. Two fingerprints that differ
   in at most ``distance`` bits agree in at least two whole blocks, so each pair
   meets in the bucket of some pair of blocks.
2. In a bucket, fingerprints are sorted by Gray rank, which puts similar ones
   side by side. Runs of them form the leaves of an index whose nodes hold the
   bits that all of their members share. A search goes down from the root, adds
   up the differing shared bits, and leaves a node as soon as they exceed
   ``distance``.
3. A bucket passes on one link per member at most, enough to keep its connected
   members connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.stored import stored
from fleetlens.llm.text import per_text

SHINGLE_WORDS = 4
DISTANCE = 4
#: A bucket with more fingerprints than this is searched in several parts.
BUCKET_SHARE = 20_000
FAN_OUT = 16
#: Pairs of fingerprint and node looked at in one numpy step.
STEP = 1 << 20


def _fingerprint(shingle: int, text: bytes) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    hashes = np.fromiter((digest(joined[a:b]) for a, b in zip(starts, ends)), "<u8", len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: str | Column, *, shingle: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    Words are separated by ASCII white space, A-Z count as a-z, and repeated
    shingles count each time. A text of fewer words is one shingle; one without
    words has fingerprint zero.
    """
    return per_text(lambda: partial(_fingerprint, shingle), "bigint")(F.col(text) if isinstance(text, str) else text)


def _gray_rank(bits: Column) -> Column:
    """The place of a bit pattern in Gray-code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _block_masks(distance: int) -> list[int]:
    """One mask per pair of blocks, as signed longs."""
    edges = np.linspace(0, 64, distance + 3).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


class _GrayIndex:
    """Hierarchical index over fingerprints sorted by bucket and Gray rank.

    ``levels[0]`` are the fingerprints. A node of each further level covers up to
    ``FAN_OUT`` neighbouring nodes of one bucket and holds the bits they share;
    the last level has one node per bucket. Bits that a node's parent holds
    already are not compared again.
    """

    def __init__(self, bits: np.ndarray, bucket: np.ndarray):
        full = np.full(len(bits), ~np.uint64(0))
        self.levels, self.first = [(bits, full)], []
        while True:
            new = np.r_[True, bucket[1:] != bucket[:-1]]
            if new.all() and self.first:
                break
            start = np.flatnonzero(new)
            within = np.arange(len(bucket)) - np.repeat(start, np.diff(np.r_[start, len(bucket)]))
            first = np.flatnonzero(within % FAN_OUT == 0)
            low, high = np.bitwise_and.reduceat(bits & full, first), np.bitwise_or.reduceat(bits, first)
            shared = np.bitwise_and.reduceat(full, first) & ~(low ^ high)
            self.first.append(np.r_[first, len(bucket)])
            bits, full, bucket = low & shared, shared, bucket[first]
            self.levels.append((bits, full))

    def near(self, bucket: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of members of one bucket within the distance, as indexes."""
        queries, count = self.levels[0][0], len(bucket)
        waiting = [(len(self.first), np.arange(count), bucket, np.zeros(count, np.uint8), np.zeros(count, np.uint64))]
        while waiting:
            level, query, node, before, known = waiting.pop()
            if len(query) > STEP:
                half = len(query) // 2
                waiting += [(level, *(x[part] for x in (query, node, before, known))) for part in (slice(half), slice(half, None))]
                continue
            bits, shared = self.levels[level]
            differing = before + np.bitwise_count((queries[query] ^ bits[node]) & shared[node] & ~known)
            keep = differing <= distance
            query, node, differing = query[keep], node[keep], differing[keep]
            if level == 0:
                yield query, node
                continue
            first = self.first[level - 1]
            count = first[node + 1] - first[node]
            child = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[node], count)
            waiting.append((level - 1, np.repeat(query, count), child, np.repeat(differing, count), np.repeat(shared[node], count)))


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked members one label, the smallest index of their component."""
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (label[label] != label).any():
            label = label[label]


def _bucket_links(rows: pa.Table, distance: int) -> pa.RecordBatch:
    """Links that connect the near members of whole buckets."""
    bits = rows["fingerprint"].to_numpy().view(np.uint64)
    parts = [rows[c].to_numpy() for c in ("blocks", "bucket", "share")]
    new = np.r_[True, np.logical_or.reduce([p[1:] != p[:-1] for p in parts])]
    bucket = np.cumsum(new) - 1
    label = np.arange(len(bits))
    for a, b in _GrayIndex(bits, bucket).near(bucket, distance):
        label = _join_labels(label, a, b)
    moved = np.flatnonzero(label != np.arange(len(bits)))
    return pa.RecordBatch.from_arrays([pa.array(bits[x].view(np.int64)) for x in (moved, label[moved])], ["a", "b"])


def _search(distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hand complete buckets of the sorted rows to ``_bucket_links``."""
    held: list[pa.RecordBatch] = []
    key = ("blocks", "bucket", "share")
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = [batch.column(c).to_numpy() for c in key]
        last = np.flatnonzero(np.logical_or.reduce([p != p[-1] for p in parts]))
        cut = int(last[-1]) + 1 if len(last) else 0
        if cut or (held and any(held[-1].column(c)[-1] != batch.column(c)[0] for c in key)):
            before = batch.slice(0, cut)
            yield _bucket_links(pa.Table.from_batches([*held, before] if held else [before]), distance)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _bucket_links(pa.Table.from_batches(held), distance)


def fingerprint_links(prints: DataFrame, *, distance: int = DISTANCE, bucket_share: int = BUCKET_SHARE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` holds distinct, non-null fingerprints in one column. Not every near
    pair is returned, but two fingerprints are connected by links if and only if
    they are connected by near pairs. Buckets of one member are dropped before any
    row is dealt out. A bucket of more than ``bucket_share`` is cut into shares, and
    each two shares are searched together, so that no search holds many more rows.
    """
    bits = F.col("fingerprint")
    keys = F.array(
        *(
            F.struct(F.lit(i).cast("int").alias("blocks"), bits.bitwiseAND(F.lit(mask)).alias("bucket"))
            for i, mask in enumerate(_block_masks(distance))
        )
    )
    members = prints.toDF("fingerprint").select("fingerprint", F.inline(keys))
    sizes = members.groupBy("blocks", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    shares = F.ceil(F.col("size") / bucket_share)
    own = F.pmod(F.xxhash64("fingerprint"), "shares")
    dealt = (
        members.join(sizes, ["blocks", "bucket"])
        .withColumn("shares", shares)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .withColumn("share", F.least(own, "other") * F.col("shares") + F.greatest(own, "other"))
        .select("blocks", "bucket", "share", "fingerprint")
    )
    return (
        dealt.repartition("blocks", "bucket", "share")
        .sortWithinPartitions("blocks", "bucket", "share", _gray_rank(bits))
        .mapInArrow(partial(_search, distance), "a bigint, b bigint")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """Each document's fingerprint and group, as (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest document id that can be reached over links
    between fingerprints at most ``distance`` bits apart. Texts without words share
    fingerprint zero and are linked like any others. Repeated rows and ids are each
    kept; a group whose ids are all null has a null ``component_id``.
    """
    found = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle=shingle).alias("fingerprint")), "fingerprints")
    first = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-firsts")
    roots = connected_components(fingerprint_links(first.select("fingerprint"), distance=distance))
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
