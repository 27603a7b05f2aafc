"""From raw documents to a training mix: five stages, each over all that the one before has kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softcluster.llm.decontamination import find_benchmark_passages
from softcluster.llm.jobs import read
from softcluster.llm.language import identify_language, train_language_model
from softcluster.llm.line_dedup import drop_shared_lines
from softcluster.llm.linking import join_small
from softcluster.llm.mixing import mix_sources
from softcluster.llm.near_dedup import drop_near_documents
from softcluster.storage import scratch_path


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is in ``gone``; rows without one stay."""
    kept = join_small(docs, gone.select("doc_id").distinct(), ["doc_id"], "left_anti")
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or of no language that the model is sure of."""
    found = identify_language(docs, train_language_model(docs))
    return _without(docs, found.where("not accepted"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that many documents share; ``n_chars`` follows the text."""
    kept = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        size = F.length(F.coalesce(F.col("text"), F.lit(""))).cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", size)
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-equal ones."""
    return drop_near_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = find_benchmark_passages(docs, read(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents up to its target, some of them repeatedly."""
    return mix_sources(docs)


STAGES = [
    ("language", identify_languages),
    ("lines", drop_common_lines),
    ("near copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read by the next stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
