"""Corpus jobs over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from softcluster.llm.chat import rotate_perspectives
from softcluster.llm.decontamination import find_benchmark_passages
from softcluster.llm.divergence import audit_sources
from softcluster.llm.embedding_dedup import USUAL_REACH, group_near_vectors
from softcluster.llm.language import identify_language, train_language_model
from softcluster.llm.licenses import find_license_notices
from softcluster.llm.line_dedup import drop_shared_lines
from softcluster.llm.manifest import build_manifest, prove
from softcluster.llm.mixing import fair_queue
from softcluster.llm.near_dedup import group_near_documents
from softcluster.llm.passage_dedup import find_repeated_passages
from softcluster.llm.quality import score_quality, train_quality_model
from softcluster.llm.toxicity import score_toxicity, train_toxicity_model


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def near_embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near-equal vectors, its group and whether it represents it."""
    return group_near_vectors(read(spark, folder, "embeddings"), reach=USUAL_REACH)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the license phrases and notices that it holds."""
    found = find_license_notices(read(spark, folder, "documents"))
    joined = {c: F.array_join(c, ",") for c in ("base_labels", "labels")}
    return found.withColumns(joined)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the labels of one fold in five."""
    documents, held_out = read(spark, folder, "documents"), fold(5) == 0
    model = train_toxicity_model(documents.where(~held_out), read(spark, folder, "labels").where(~held_out))
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at their target weights takes."""
    queue = fair_queue(read(spark, folder, "documents"))
    taken = (F.col("size") * F.col("repeats")).alias("taken")
    return queue.select("doc_id", "size", "source_size", "target", taken, "repeats", "first_finish")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a model that has not seen one fold in four."""
    documents, held_out = read(spark, folder, "documents"), fold(4) == 2
    found = identify_language(documents, train_language_model(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-equal documents and whether it represents it."""
    return group_near_documents(read(spark, folder, "documents"))


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many of them go as shared, and the digest of the rest."""
    kept = drop_shared_lines(read(spark, folder, "documents"))
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def participant_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its participants."""
    return rotate_perspectives(read(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every place of a passage that repeats across the documents."""
    return find_repeated_passages(read(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark items."""
    found = find_benchmark_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    items = F.array_sort("items")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, by a ranking that has not seen the labels of one fold in four."""
    documents, held_out = read(spark, folder, "documents"), fold(4) == 2
    model = train_quality_model(documents.where(~held_out), read(spark, folder, "labels").where(~held_out))
    scores = score_quality(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each source apart."""
    return audit_sources(read(spark, folder, "documents"))


def tamper_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the manifest of all, with ``n_chars`` raised by one in about every seventh as received."""
    altered = F.when(fold(7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    proofs = prove(build_manifest(read(spark, folder, "documents"), {"n_chars": altered}))
    siblings = F.translate("path", "<>-", "")
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", verified)
