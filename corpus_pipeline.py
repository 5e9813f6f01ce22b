"""Turns raw documents into tokens for training, in stages.

Each stage is a function of (spark, docs, tables_dir) that returns the documents it
keeps; between stages they are written to the shared folder and read again, so a
lost executor costs one stage's work at most. Run it with ``run``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, decontaminate, pii, quality, simhash
from fleetlens.llm.queries import vocabulary_path
from fleetlens.llm.stored import stored
from fleetlens.sources.tables import read_table


def _with_text(docs: DataFrame, text, like: DataFrame) -> DataFrame:
    """The columns of ``like`` with another text, and its length kept right."""
    changed = docs.withColumn("text", text)
    if "n_chars" in like.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return changed.select(like.columns)


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or are outliers among their kind."""
    measured = docs.withColumn("_statistics", quality.statistics("text"))
    judged = quality.judge(measured, stats="_statistics", output="_verdict")
    return judged.where("_verdict.kept").select(docs.columns)


def _with_places(docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, and the file and row that it stands in as ``place``."""
    try:
        found = docs.metadataColumn("_metadata")
        # long paths would compress so well that large tables looked small enough to broadcast
        place = F.struct(F.xxhash64(found["file_path"]).alias("file"), found["row_index"].alias("row"))
        return docs.select(F.struct(*docs.columns).alias("doc"), place.alias("place"))
    except AnalysisException:  # a table that isn't read from files has no places
        return _with_places(stored(docs, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id.

    Rows are told apart by their places in the table, so ids may be missing or repeated:
    different texts under one id all stay, and copies without an id are dropped.
    """
    rows = _with_places(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "place")
    groups = simhash.near_duplicates(rows.select(order.alias("doc_id"), "doc.text"))
    chosen = stored(groups.where("doc_id = component_id").select("doc_id.place"), "chosen-documents")
    return rows.join(chosen.hint("merge"), "place", "left_semi").select("doc.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of contaminated documents; drop those with no word left."""
    items = read_table(spark, tables_dir, "benchmark")
    found = decontaminate.find_passages(docs, items, output="_passages")
    unfit = decontaminate.is_contaminated("_passages")
    text = F.when(unfit, decontaminate.cut_passages("text", F.col("_passages"))).otherwise(F.col("text"))
    return _with_text(found.where(~unfit | (F.col("_passages.n_hit") < F.col("_passages.n_words"))), text, docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by the name of their kind."""
    return _with_text(docs, pii.mask("text", pii.find_personal_data("text")), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokens of each document, in place of its text."""
    return docs.withColumn("tokens", bpe.encode(spark, "text", vocabulary_path())).drop("text", "n_chars")


STAGES = [
    ("quality rules", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
