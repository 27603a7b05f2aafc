"""Near-duplicate documents by Order MinHash, verified by banded alignment."""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softcluster.llm.linking import join_small, link_buckets, shared_buckets
from softcluster.llm.narrow import keep
from softcluster.llm.scan import scan_texts
from softcluster.llm.words import MULTIPLIER, STEP, Block, find_words, mix, shingles

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Sketches per document, and shingles in each.  Long documents of similarity 0.8 share a
#: sketch with probability 0.998, those of about 30 shingles with 0.995; those that share a
#: third of their text, as a common passage makes them, with 0.03.
SKETCHES = 20
SKETCH_SHINGLES = 6
#: Documents of up to so many shingles are matched by single shingles, which misses no similar pair.
SHORT_SHINGLES = 30
#: Smallest hashes of a document that the sketches are drawn from.
POOL = 96
#: Bitmap of a document's shingles that rules out unlike documents before they are aligned.
MARK_BITS = 8192


def labelled_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of each text, the k-th repeat of one told apart from the others; offsets; words per text."""
    words = find_words(block)
    hashes, offsets = shingles(words, width)
    if len(hashes):
        order = np.argsort(hashes, kind="stable")
        text = np.repeat(np.arange(len(block)), np.diff(offsets))[order]
        same = hashes[order]
        new = np.concatenate([[True], (same[1:] != same[:-1]) | (text[1:] != text[:-1])])
        at = np.arange(len(new))
        repeat = np.empty(len(new), dtype=np.uint64)
        repeat[order] = at - np.maximum.accumulate(np.where(new, at, 0))
        hashes = np.where(repeat > 0, mix(hashes + repeat * STEP), hashes)
    return hashes, offsets, words.counts()


def order_minhash(hashes: np.ndarray, turns: np.ndarray, size: int, pool: int) -> np.ndarray:
    """One hash per sketch: the ``size`` smallest shingles under its permutation, taken in text order."""
    if len(hashes) > pool:
        at = np.sort(np.argpartition(mix(hashes), pool)[:pool])
        hashes = hashes[at]
    ranked = mix(hashes[None] ^ turns[:, None])
    size = min(size, len(hashes))
    chosen = np.sort(np.argpartition(ranked, size - 1, axis=1)[:, :size], axis=1)
    out = np.zeros(len(turns), dtype=np.uint64)
    for k in range(size):
        out = out * MULTIPLIER + hashes[chosen[:, k]]
    return mix(out ^ turns)


def lowest_shingles(hashes: np.ndarray, min_similarity: float) -> np.ndarray:
    """So many of the lowest shingles, in an order common to all texts, that similar texts have one in common.

    A similar text lacks at most ``1 - min_similarity`` of the shingles, so one more than that cannot all be missing.
    """
    count = len(hashes) - math.ceil(min_similarity * len(hashes) - 1e-9) + 1
    return np.sort(mix(hashes))[:count]


def _sketch(width: int, min_similarity: float, sketches: int, size: int, pool: int):
    turns = mix(np.arange(1, sketches + 1, dtype=np.uint64) * MULTIPLIER)

    def keys(hashes: np.ndarray) -> np.ndarray:
        made = [np.zeros(0, np.uint64)]
        if 0 < len(hashes) <= SHORT_SHINGLES:
            made.append(lowest_shingles(hashes, min_similarity))
        # Shorter ones are similar to short documents only.
        if len(hashes) >= max(1, min_similarity * (SHORT_SHINGLES + 1) - 1e-9):
            made.append(order_minhash(hashes, turns, size, pool))
        return np.concatenate(made).view(np.int64)

    def rows(block: Block) -> tuple[None, list]:
        hashes, offsets, n_words = labelled_shingles(block, width)
        place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + place * MULTIPLIER))])
        content = total[offsets[1:]] - total[offsets[:-1]]
        return None, [content.view(np.int64), n_words, [keys(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]]

    return rows


def aligned(a: np.ndarray, b: np.ndarray, min_similarity: float) -> int:
    """Length of the longest common subsequence of two rows of distinct values, or 0 if they are not similar.

    Rows of that similarity leave so few values unmatched that a match lies
    within a narrow band around the diagonal; only the band is aligned.
    """
    needed = min_similarity * (len(a) + len(b)) / (1 + min_similarity)
    if min(len(a), len(b)) < needed - 1e-9:
        return 0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= max(len(a), len(b)) - needed + 1e-9
    j = j[near][np.argsort(i[near])]
    if len(j) < needed - 1e-9 or (np.diff(j) > 0).all():
        return len(j)
    ends: list[int] = []
    for value in j.tolist():
        at = bisect_left(ends, value)
        ends[at : at + 1] = [value]
    return len(ends)


def group_near_documents(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    sketches: int = SKETCHES,
    sketch_shingles: int = SKETCH_SHINGLES,
    pool: int = POOL,
) -> DataFrame:
    """Groups of near-equal ``documents`` (doc_id, text): ``doc_id``, ``group_id``, ``n_words`` and ``kept``.

    Two documents are similar if the five-word shingles that they share in the
    same order are at least ``min_similarity`` of all shingles of both.
    ``group_id`` is the smallest ``doc_id`` reachable over similar documents,
    and ``kept`` marks that document.  A document of fewer words is one
    shingle; one without words, or without ``doc_id``, is alone and kept.  Rows
    of one ``doc_id`` are one document.

    Documents of equal words are one item from the start.  Each sketch is a
    hash of the smallest shingles under one permutation, in text order, so
    equal sketches show edit similarity.  Short documents have too few shingles
    for that and are matched by single ones (:func:`lowest_shingles`).  Items
    that share a sketch or such a shingle are verified by alignment
    (:func:`softcluster.llm.linking.link_buckets`).
    """
    made = scan_texts(
        documents.where(F.col("doc_id").isNotNull()),
        _sketch(width, min_similarity, sketches, sketch_shingles, pool),
        "content long, n_words long, sketches array<long>",
    ).checkpoint()
    items = (
        made.where("n_words > 0")
        .groupBy("content", "n_words")
        .agg(F.min(F.struct("doc_id", "sketches")).alias("first"))
        .select("content", "n_words", F.col("first.doc_id").cast("long").alias("id"), F.col("first.sketches").alias("sketches"))
        .checkpoint()
    )
    buckets, _ = keep(shared_buckets(items.select(F.explode("sketches").alias("bucket"), "id").distinct()))

    def sequence(block: Block) -> tuple[None, list]:
        hashes, offsets, _ = labelled_shingles(block, width)
        short = hashes.astype(np.uint32)
        return None, [[short[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]]

    wanted = buckets.select(F.col("id").alias("doc_id")).distinct()
    texts = join_small(documents.select("doc_id", "text"), wanted, ["doc_id"], "left_semi")
    sequences = scan_texts(texts, sequence, "shingles binary").checkpoint()
    contents = sequences.select(F.col("doc_id").cast("long").alias("id"), F.col("shingles").alias("content"))

    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        common = aligned(a, b, min_similarity)
        return 0 < common >= min_similarity * (len(a) + len(b) - common) - 1e-9

    groups = items.join(link_buckets(buckets, contents, similar, min_similarity, MARK_BITS), "id", "left").select("content", "n_words", F.coalesce("component", "id").alias("group"))
    grouped = made.join(groups, ["content", "n_words"], "left")
    named = grouped.select("doc_id", F.coalesce("group", F.col("doc_id").cast("long")).alias("group_id"), "n_words")
    alone = documents.where(F.col("doc_id").isNull()).select("doc_id", F.lit(None).cast("long").alias("group_id"), F.lit(None).cast("long").alias("n_words"))
    return named.unionByName(alone).withColumn("kept", F.coalesce(F.col("group_id") == F.col("doc_id"), F.lit(True)))


def drop_near_documents(documents: DataFrame, **settings) -> DataFrame:
    """``documents`` with one document of each group of :func:`group_near_documents`."""
    gone = group_near_documents(documents, **settings).where("not kept").select("doc_id").distinct()
    return join_small(documents, gone, ["doc_id"], "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
