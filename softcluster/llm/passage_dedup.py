"""Passages that repeat across documents, by MinHash banding of short paragraphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from softcluster.llm.linking import join_small, link_buckets, shared_buckets
from softcluster.llm.narrow import keep
from softcluster.llm.scan import scan_texts
from softcluster.llm.words import MULTIPLIER, STEP, Block, chain, find_words, mix

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: A paragraph begins at a word whose hash is the lowest among so many on either side.
REACH = 5
MIN_PASSAGE_WORDS = 12
#: Two paragraphs of ten shingles or more, of similarity s, share a band with probability 1 - (1 - s ** BAND_ROWS) ** BANDS:
#: 0.998 at 0.8, but 0.07 at 0.2, where variants of one sentence lie.
BANDS = 9
BAND_ROWS = 3
#: Bitmap of a paragraph's shingles that rules out unlike paragraphs before they are compared.
MARK_BITS = 256


def find_paragraphs(block: Block, reach: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and end word of each paragraph; the text's first word; and the hashes of all words.

    Borders depend on nearby words alone, never on punctuation or line breaks.
    So a passage has the same paragraphs inside wherever it stands.
    """
    words = find_words(block)
    n = len(words.hashes)
    text = np.repeat(np.arange(len(block)), words.counts())
    value = mix(words.hashes * MULTIPLIER + np.append(words.hashes[1:], np.zeros(min(n, 1), np.uint64)))
    new = np.ones(n, dtype=bool)
    for step in range(1, min(reach, n - 1) + 1):
        apart = text[step:] != text[:-step]
        new[:-step] &= apart | (value[:-step] < value[step:])
        new[step:] &= apart | (value[step:] < value[:-step])
    new[words.offsets[:-1][words.counts() > 0]] = True
    first = np.flatnonzero(new)
    end = np.append(first[1:], n) if n else first
    keep = end - first >= min_words
    text = text[first[keep]]
    return text, first[keep], end[keep], words.offsets[text], words.hashes


def _ranges(values: np.ndarray, reduce: np.ufunc, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``reduce`` over ``values[first:end]`` of each range; ranges are apart and not empty."""
    padded = np.append(values, values[:1])
    return reduce.reduceat(padded, np.stack([first, end], axis=1).ravel())[::2]


def _short_bands(runs: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bands of paragraphs of few shingles, and the number in ``first`` of each band's paragraph.

    Each pair of a paragraph's three lowest shingles is a band.  If a paragraph
    has one shingle more than another, the other's lowest two are still such a
    pair, wherever the additional one falls.
    """
    none = np.uint64(np.iinfo(np.uint64).max)
    at = np.arange(max(3, sizes.max(initial=0)))
    low = np.where(at < sizes[:, None], runs[np.minimum(first[:, None] + at, len(runs) - 1)], none)
    low.sort(axis=1)
    low[:, 1:][low[:, 1:] == low[:, :-1]] = none
    low.sort(axis=1)
    pairs = mix(low[:, [0, 0, 1]] * MULTIPLIER + low[:, [1, 2, 2]])
    wanted = np.ones(pairs.shape, dtype=bool)
    wanted[:, 1:] = (low[:, 2] != none)[:, None]
    return pairs[wanted], np.nonzero(wanted)[0]


def _bands(width: int, min_similarity: float, bands: int, band_rows: int, reach: int):
    """Bands of every paragraph, fewer for short ones.

    Similar paragraphs that have fewer than ``edge`` shingles together differ by
    one at most, so three bands are enough to find them.
    """
    edge = 2 / max(1 - min_similarity, 0.05) - 1e-9
    turns = mix(np.arange(1, bands * band_rows + 1, dtype=np.uint64) * MULTIPLIER) | np.uint64(1)

    def rows(block: Block) -> tuple[np.ndarray, list]:
        _, first, end, _, hashes = find_paragraphs(block, reach, width)
        if not len(first):
            return first, [first, first]
        runs, sizes, content = chain(hashes, width), end - first - width + 1, _contents(first, end, hashes)
        short, long = sizes <= (edge - 1) / min_similarity, sizes >= edge
        lows, owner = _short_bands(runs, first[short], sizes[short])
        lows, owners = [lows], [content[short][owner]]
        for band in turns.reshape(bands, band_rows) if long.any() else ():
            low = np.full(long.sum(), band[0])
            for turn in band:
                low = low * MULTIPLIER + _ranges(runs * turn, np.minimum, first[long], end[long] - width + 1)
            lows.append(mix(low))
            owners.append(content[long])
        pairs = np.unique(np.stack([np.concatenate(lows), np.concatenate(owners)]), axis=1)
        return pairs[0], [pairs[0].view(np.int64), pairs[1].view(np.int64)]

    return rows


def _contents(first: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A hash of all words of each paragraph in their order."""
    start = np.zeros(len(hashes), dtype=np.uint64)
    start[first] = first.astype(np.uint64)
    place = np.arange(len(hashes), dtype=np.uint64) - np.maximum.accumulate(start)
    return mix(_ranges(mix(hashes + place * STEP), np.add, first, end) + (end - first).astype(np.uint64))


def _places(width: int, reach: int):
    def rows(block: Block) -> tuple[np.ndarray, list]:
        text, first, end, offset, hashes = find_paragraphs(block, reach, width)
        content = _contents(first, end, hashes) if len(first) else np.zeros(0, np.uint64)
        return text, [first - offset, end - offset, content.view(np.int64)]

    return rows


def _shingle_sets(width: int, reach: int):
    def rows(block: Block) -> tuple[np.ndarray, list]:
        text, first, end, offset, hashes = find_paragraphs(block, reach, width)
        runs = chain(hashes, width).astype(np.uint32)
        return text, [first - offset, [np.unique(runs[a : b - width + 1]).tobytes() for a, b in zip(first, end)]]

    return rows


def find_repeated_passages(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    reach: int = REACH,
    min_passage_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Passages of at least ``min_passage_words`` that several of ``documents`` (doc_id, text) hold.

    Returns one row per place: ``doc_id``, ``first_word`` and ``end_word``
    (counted in words from 0), ``first_doc_id`` (smallest document with a
    paragraph of the passage) and ``kept`` (true where the passage stays: it is
    the first of its copies).  Documents without such passages have no row.  Null and
    empty texts, and rows without ``doc_id``, hold no passages.

    Texts are cut into short paragraphs (:func:`find_paragraphs`), each with
    MinHash bands over its five-word shingles.  Paragraphs of equal words are
    one item; items that share a band are verified by the exact Jaccard
    similarity of their shingles.  Components of similar items are the classes
    in which all places but the first are removed.  Neighbouring paragraphs
    that are removed, or kept, make one passage.
    """
    known = documents.where(F.col("doc_id").isNotNull())
    buckets, _ = keep(shared_buckets(scan_texts(known, _bands(width, min_similarity, bands, band_rows, reach), "bucket long, id long", keys=())).distinct())
    places = scan_texts(known, _places(width, reach), "first long, end long, content long").checkpoint()

    near = buckets.select(F.col("id").alias("content")).distinct().checkpoint()
    examples = (
        join_small(places, near, ["content"], "left_semi")
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "first")).alias("at"))
        .select("content", "at.*")
        .checkpoint()
    )
    texts = join_small(known.select("doc_id", "text"), examples.select("doc_id").distinct(), ["doc_id"], "left_semi")
    sets = scan_texts(texts, _shingle_sets(width, reach), "first long, shingles binary")
    items = (
        join_small(sets, examples, ["doc_id", "first"])
        .select(F.col("content").alias("id"), F.col("shingles").alias("content"))
        .checkpoint()
    )

    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        common = len(np.intersect1d(a, b, assume_unique=True))
        return common >= min_similarity * (len(a) + len(b) - common)

    linked = link_buckets(buckets, items, similar, min_similarity, MARK_BITS)
    place = F.struct("doc_id", "first")
    contents = places.groupBy("content").agg(F.count("*").alias("n"), F.min(place).alias("lead"), F.max("doc_id").alias("last"))
    classes = (
        contents.join(linked.withColumnRenamed("id", "content"), "content", "left")
        .where("n > 1 or component is not null")
        .withColumn("component", F.coalesce("component", "content"))
        .checkpoint()
    )
    leads = (
        classes.groupBy("component")
        .agg(F.min("lead").alias("lead"), F.max("last").alias("last"))
        .where(F.col("lead.doc_id") < F.col("last"))
        .drop("last")
    )
    repeated = classes.select("content", "component").join(leads, "component").select("content", "lead").checkpoint()
    found = join_small(places, repeated, ["content"]).withColumn("kept", place == F.col("lead"))
    in_order = Window.partitionBy("doc_id").orderBy("first")
    gap = F.col("first") - F.lag("end").over(in_order)
    new = F.coalesce((gap > 0) | (F.col("kept") != F.lag("kept").over(in_order)), F.lit(True))
    return (
        found.withColumn("new", new.cast("int"))
        .withColumn("passage", F.sum("new").over(in_order))
        .groupBy("doc_id", "passage")
        .agg(F.min("first").alias("first_word"), F.max("end").alias("end_word"), F.min("lead.doc_id").alias("first_doc_id"), F.first("kept").alias("kept"))
        .where(F.col("end_word") - F.col("first_word") >= min_passage_words)
        .select("doc_id", "first_word", "end_word", "first_doc_id", "kept")
    )
