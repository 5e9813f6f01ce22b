"""The text operators applied to whole tables of a folder.

Each function takes a session and the folder, and returns one row per document or
page unless it says otherwise: counts, verdicts, and digests of texts and spans,
so that results of two runs can be compared without moving the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import alignment, bpe, decontaminate, licenses, pii, quality, repeats, simhash, toxicity, warc, windows
from fleetlens.llm.stored import stored
from fleetlens.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: A byte-level vocabulary and a SentencePiece model, to be held against each other.
ALIGNED = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: Kinds of personal data that are found by their form alone.
PLAIN_KINDS = ("email", "ip", "card", "phone")
TOXIC_SCORE = 0.3


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _digest(text: str | Column) -> Column:
    return F.sha2(text, 256)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of the ids is held out from training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    weights = toxicity.train(docs, labels.where(~held_out), label="toxic")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def list_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal data in each document, and where it stands."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", pii.find_personal_data("text").alias("found"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    plain = F.filter("found", lambda s: s["kind"].isin(*PLAIN_KINDS))
    return found.select("doc_id", *map(count, PLAIN_KINDS), _digest(places(plain)).alias("base_sha256"), places(F.col("found")).alias("spans"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report what reading them back gives."""
    index = warc.write_archives(read_table(spark, tables_dir, "pages"))

    def number(name: str) -> Column:
        return F.when(F.col(name) != "", F.col(name).cast("bigint"))

    return warc.read_records(index, with_payload=False).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in each document."""
    docs = read_table(spark, tables_dir, "documents")
    places = F.col("found")["places"]
    return docs.select("doc_id", licenses.find_licenses(docs).alias("found")).select(
        "doc_id",
        F.col("found")["n_words"].alias("n_words"),
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places["start"]).alias("first_word"),
        F.array_max(places["start"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(places["label"])), ",").alias("base_labels"),
        F.array_join(F.col("found")["labels"], ",").alias("labels"),
        F.col("found")["score"].alias("score"),
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each document, with digests of its tokens and of their decoding."""
    vocabulary = vocabulary_path()
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode(spark, "text", vocabulary).alias("tokens"))
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("bigint").alias("n_tokens"),
        _digest(F.array_join(F.col("tokens").cast("array<string>"), " ")).alias("ids_sha256"),
        _digest(bpe.decode(spark, "tokens", vocabulary)).alias("decoded_sha256"),
    )


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in each document, and whether they make it unfit for training."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = decontaminate.find_passages(docs.select("doc_id", "text"), items)
    return found.select(
        "doc_id",
        "passages.n_words",
        "passages.n_hit",
        F.size("passages.items").cast("bigint").alias("n_items"),
        _digest(F.array_join("passages.items", ",")).alias("items_sha256"),
        decontaminate.is_contaminated("passages").alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates it is in."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def list_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages of 50 words or more that other documents have too."""
    return repeats.repeated_passages(read_table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    measured = stored(docs.select("doc_id", "lang", "source", quality.statistics("text").alias("statistics")), "quality-statistics")
    return quality.judge(measured).select(
        "doc_id",
        *(F.col("statistics")[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        F.col("verdict")["failed"].alias("base_failed"),
        F.col("verdict")["kept"].alias("kept"),
    )


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut each document, and how usual the links between their tokens are."""
    docs, files = read_table(spark, tables_dir, "documents"), [vocabulary_path(name=name) for name in ALIGNED]
    groups = F.when(F.col("found")["n_a"] > 0, _digest(F.col("found")["groups"])).otherwise("")
    found = docs.select(F.col("doc_id").cast("bigint"), alignment.align(spark, "text", *files).alias("found"))
    aligned = stored(found.select("doc_id", "found.n_a", "found.n_b", "found.links", groups.alias("groups_sha256")), "aligned-tokens")
    strength = alignment.link_strength("links", alignment.link_counts(aligned), *files)
    size = F.size("links").cast("bigint")
    return aligned.withColumn("strength", strength).select(
        "doc_id",
        F.col("n_a").cast("bigint").alias("n_a"),
        F.col("n_b").cast("bigint").alias("n_b"),
        size.alias("n_groups"),
        size.alias("n_links"),
        "strength.n_best",
        "strength.count_sum",
        "groups_sha256",
    )


def remove_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what stays."""
    cut = windows.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", F.col("n_words").cast("bigint").alias("n_words"), removed.alias("n_removed"), _digest("text").alias("kept_sha256"))
