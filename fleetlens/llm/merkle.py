"""A Merkle manifest of a table: one root digest, and a proof for every row.

Rows are the leaves of one tree per part (a language, say). Up to ``FAN_OUT``
neighbouring nodes become their parent, and the parts' subroots are the leaves of a
last tree whose root stands for the whole table. Who knows the root can check a
single row with its proof: the digests beside its way up.

Proofs of many rows are found together, as an octopus multiproof. A block of leaves
works out which nodes it lacks: those beside its ways up that its own leaves don't
give. It fetches each of them once, derives the nodes that its ways share, and
writes out the proof of each leaf.

Digests are SHA-256 in lower-case hexadecimal, of texts put one behind the other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.ordering import with_running_total
from fleetlens.llm.stored import stored

FAN_OUT = 8
#: Leaves whose proofs are worked out together.
BLOCK = FAN_OUT**4
PROOF = "array<struct<left:string,right:string>>"


def row_digest(*columns: str | Column) -> Column:
    """A digest of the columns' values, each written with its length; null is a dash."""

    def written(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def fold(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf digest and a proof give."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """A digest of all digests in a proof, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _grow(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees, as (tree, level, place, width, digest).

    ``width`` is the number of nodes on that level of the tree. Each level is written
    before the next, which has an eighth of its nodes.
    """
    level = leaves.select("tree", F.lit(0).alias("level"), "place", "width", F.col("leaf").alias("digest"))
    nodes = level
    widest = leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        joined = F.array_join(F.transform(run, lambda node: node["digest"]), "")
        level = stored(
            level.where("width > 1")
            .groupBy("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("place") / FAN_OUT).alias("place"))
            .agg(F.ceil(F.first("width") / FAN_OUT).alias("width"), F.sha2(joined, 256).alias("digest")),
            "merkle-level",
        )
        nodes = nodes.unionByName(level)
        widest = -(-widest // FAN_OUT)
    return nodes


def _runs(places: set[int], width: int) -> Iterator[tuple[int, range]]:
    """The parents of the places, each with the places of all its children."""
    for parent in sorted({place // FAN_OUT for place in places}):
        yield parent, range(parent * FAN_OUT, min(width, (parent + 1) * FAN_OUT))


def _missing(block: pa.Table) -> pa.Table:
    """Coordinates of the nodes that the proofs of a block need and its leaves don't give."""
    own, width, level, found = set(block["place"].to_pylist()), block["width"][0].as_py(), 0, []
    while width > 1:
        runs = list(_runs(own, width))
        found += [(level, child) for _, run in runs for child in run if child not in own]
        own, width, level = {parent for parent, _ in runs}, -(-width // FAN_OUT), level + 1
    levels, places = zip(*found) if found else ((), ())
    keys = [pa.array([block[c][0].as_py()] * len(found), block[c].type) for c in ("tree", "block")]
    return pa.Table.from_arrays([*keys, pa.array(levels, pa.int32()), pa.array(places, pa.int64())], ["tree", "block", "level", "place"])


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The leaves of a block, each with its proof."""
    if not leaves.num_rows:
        return leaves.append_column("proof", pa.array([], pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))))
    places = leaves["place"].to_pylist()
    digests = dict(zip(((0, place) for place in places), leaves["leaf"].to_pylist()))
    digests |= {(n["level"], n["place"]): n["digest"] for n in fetched.select(["level", "place", "digest"]).to_pylist()}
    own, width, level, beside = set(places), leaves["width"][0].as_py(), 0, []
    while width > 1:
        steps = {}
        for parent, run in _runs(own, width):
            parts = [digests[level, child] for child in run]
            digests[level + 1, parent] = sha256("".join(parts).encode()).hexdigest()
            steps |= {child: {"left": "".join(parts[:i]), "right": "".join(parts[i + 1 :])} for i, child in enumerate(run) if child in own}
        beside.append(steps)
        own, width, level = {place // FAN_OUT for place in own}, -(-width // FAN_OUT), level + 1
    proofs = [[steps[place // FAN_OUT**i] for i, steps in enumerate(beside)] for place in places]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return leaves.append_column("proof", pa.array(proofs, kind))


def prove(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add to each leaf its ``proof`` within its tree, from the leaf upwards.

    ``leaves`` has ``tree``, ``place``, ``width`` and ``leaf`` and may hold any part of
    the trees' leaves; other columns pass through.
    """
    blocks = leaves.withColumn("block", F.floor(F.col("place") / BLOCK))
    wanted = blocks.select("tree", "block", "place", "width").groupBy("tree", "block")
    missing = wanted.applyInArrow(_missing, "tree string, block bigint, level int, place bigint")
    fetched = missing.join(nodes.drop("width"), ["tree", "level", "place"])
    schema = blocks.withColumn("proof", F.lit(None).cast(PROOF)).schema
    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_expand, schema).drop("block")


def _plant(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Give each leaf its ``place`` in its tree, and the tree's ``width``."""
    placed = with_running_total(rows, order=order, weight=F.lit(1), within=["tree"])
    return stored(placed.withColumnsRenamed({"before": "place", "total": "width"}), "merkle-leaves")


def manifest(table: DataFrame, *, part: str, order: str, leaf: Column, keep: Sequence[str | Column]) -> DataFrame:
    """Every row's leaf digest and proof, with the digests that they lead to.

    Returns ``row`` (a struct of the columns ``keep``), ``leaf``, ``subroot`` (of the
    row's part), ``root`` (of the table) and ``proof``, for which ``fold(leaf, proof)``
    is the root. Leaves stand in the order of column ``order``, nulls first; rows that
    agree in it are ordered by digest, so a table has one root however it is stored.
    Rows without a part form a part of their own, which comes first. Repeated rows are
    leaves each; an empty table has no rows here and no root.
    """
    # null and any text, the empty one too, as texts in the same order
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    rows = table.select(tree.alias("tree"), F.col(order).alias("order"), leaf.alias("leaf"), F.struct(*keep).alias("row"))
    leaves = _plant(rows, ["order", "leaf"])
    nodes = _grow(leaves)

    subroots = nodes.where("width = 1").select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("digest").alias("leaf"))
    parts = _plant(subroots, ["order"])
    forest = _grow(parts)
    root = forest.where("width = 1").select("tree", F.col("digest").alias("root"))
    upper = prove(parts, forest).join(root, "tree")
    upper = stored(upper.select(F.col("order").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("upper")), "merkle-parts")

    proven = prove(leaves, nodes).join(upper, "tree")
    return proven.select("row", "leaf", "subroot", "root", F.concat("proof", "upper").alias("proof"))
