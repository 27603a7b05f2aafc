"""Mixing text sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights by rank of the source name, repeating.
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Names the order of documents within their source.
SEED = 17


def text_size(text: Column) -> Column:
    """Number of runs of characters other than ASCII blanks."""
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that the mix takes of each source: ``source_no``, ``source``, ``source_size``, ``target``.

    Sources rank by code point, null last, and take ``weights`` in turn.  They
    share the total size by weight.  A target stops at ``max_repeats`` times its
    source's size, and what is over is shared by weight among the rest.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("source", "source_size", rank.alias("source_no"), weight.alias("weight"))
        .checkpoint()
    )
    limit = (max_repeats * F.col("source_size")).cast("double")
    share = 0.0
    while True:
        full = limit <= share * F.col("weight")
        total, taken, free = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not free:
            break
        grown = ((total or 0) - (taken or 0.0)) / free
        if grown <= share:
            break
        share = grown
    return sources.select("source_no", "source", "source_size", F.least(limit, share * F.col("weight")).alias("target"))


def fair_queue(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """How often each of ``documents`` (doc_id, text, source) enters a mix as large as all of them.

    Every source's documents are shuffled by a hash and served in that order,
    again and again up to ``max_repeats`` times.  A serving's virtual finish
    time is its source's words so far, half of its own included, divided by the
    source's target (:func:`source_targets`).  All servings are sorted by that
    time across the cluster and cut where their words reach the budget, so each
    source comes within about half a document of its target.

    Returns one row per document: ``doc_id``, ``text_key`` (hash of the text),
    ``size``, ``source_size``, ``target``, ``first_finish`` (time of the first
    serving) and ``repeats``.  Null and empty texts have size 0 and are not
    taken.  Equal rows are separate documents.  Reruns give the same mix.
    """
    sizes = documents.select(
        F.col("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_key"),
        F.col("source").cast("string").alias("source"),
        text_size(F.col("text")).alias("size"),
    ).checkpoint()
    targets = source_targets(sizes, weights, max_repeats)
    # Running totals in two steps, first over lots of a source and then within
    # each lot, so that a source with most documents is spread over all tasks.
    lots = max(1, math.isqrt(sizes.count()))
    key = F.xxhash64("doc_id", "text_key", F.lit(seed))
    dealt = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "text_key", "source_no", "source_size", "target", "size", key.alias("key"), F.pmod(key, F.lit(lots)).alias("lot")
    )
    by_lot = Window.partitionBy("source_no").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy("source_no", "lot")
        .agg(F.sum("size").alias("lot_size"))
        .select("source_no", "lot", F.coalesce(F.sum("lot_size").over(by_lot), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("source_no", "lot").orderBy("key", "doc_id", "size")
    served = F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    queue = dealt.join(before, ["source_no", "lot"]).withColumn("served", served).drop("before", "lot").checkpoint()

    # Half of a serving counts as the one before it, so that the cut takes or
    # leaves the document that brings its source nearer to the target.
    def finish(repeat: Column | int) -> Column:
        # A source without words has a target of 0 and is never served.
        return F.try_divide(F.col("served") - F.col("size") / 2 + repeat * F.col("source_size"), "target")

    place = ["finish", "source_no", "key", "doc_id"]
    servings = (
        queue.where("size > 0")
        .select("source_no", "key", "doc_id", "size", "served", "source_size", "target", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("repeat"))
        .select(finish(F.col("repeat")).alias("finish"), "source_no", "key", "doc_id", "size")
        .repartitionByRange(*place)
        .select("*", F.spark_partition_id().alias("part"))
        .checkpoint()
    )
    budget = queue.agg(F.sum("size")).first()[0] or 0
    end = 0.0
    for part, words, latest in sorted(servings.groupBy("part").agg(F.sum("size"), F.max("finish")).collect()):
        if words > budget:
            running = F.sum("size").over(Window.partitionBy("part").orderBy(*place).rowsBetween(Window.unboundedPreceding, 0))
            inside = servings.where(F.col("part") == part).withColumn("running", running).where(F.col("running") <= budget)
            end = inside.agg(F.max("finish")).first()[0] or end
            break
        budget, end = budget - words, latest
    taken = [(finish(r) <= end).cast("int") for r in range(max_repeats)]
    repeats = F.when(F.col("size") > 0, sum(taken, F.lit(0))).otherwise(0)
    return queue.select("doc_id", "text_key", "size", "source_size", "target", finish(0).alias("first_finish"), repeats.alias("repeats"))


def mix_sources(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: each of ``documents`` as often as :func:`fair_queue` takes it.

    ``repeat`` counts a document's copies from 0.  Documents not taken are gone.
    """
    taken = (
        fair_queue(documents, **settings)
        .where("repeats > 0")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
        .agg(F.max("repeats").alias("_repeats"))
    )
    same = documents["doc_id"].eqNullSafe(taken["_doc"]) & (F.xxhash64(documents["text"].cast("string")) == taken["_key"])
    own = [c for c in documents.columns if c != "repeat"]
    return documents.join(taken, same).select(
        *[documents[f"`{c}`"] for c in own], F.explode(F.sequence(F.lit(0), F.col("_repeats") - 1)).alias("repeat")
    )
