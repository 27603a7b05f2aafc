"""Finding benchmark passages in a corpus with one FM-index per shard of training text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softcluster.llm.fm_index import FMIndex
from softcluster.llm.scan import scan_texts
from softcluster.llm.words import Block, find_words, text_blocks

WINDOW = 10
#: Benchmark items that are searched for in one pass over the corpus.
ITEMS_PER_PASS = 100_000
#: Words of one index; a longer run of benchmark words continues in the next one, overlapping.
SHARD_WORDS = 1 << 19


class Phrases:
    """Distinct windows of benchmark items, as word codes, and the items that hold each."""

    def __init__(self, items: pa.Table, window: int):
        names, hashes = items.column(0).to_pylist(), []
        for chunk in items.column(1).chunks:
            for block in text_blocks(chunk):
                found = find_words(block)
                hashes += [found.hashes[a:b] for a, b in zip(found.offsets[:-1], found.offsets[1:])]
        self.vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
        self.names = sorted({name for name in names if name is not None})
        number = {name: i for i, name in enumerate(self.names)}
        by_length: dict[int, tuple[list, list]] = {}
        for name, words in zip(names, hashes):
            if len(words):
                codes = np.searchsorted(self.vocabulary, words) + 1
                width = min(window, len(codes))
                windows, owners = by_length.setdefault(width, ([], []))
                windows.append(np.lib.stride_tricks.sliding_window_view(codes, width))
                owners.append(np.full(len(codes) - width + 1, number.get(name, -1)))
        #: Per phrase length: distinct phrases, and the items of phrase p at owners[bounds[p]:bounds[p + 1]].
        self.groups = []
        for windows, owners in by_length.values():
            distinct, which = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)]), axis=1)
            self.groups.append((distinct, pairs[1], np.searchsorted(pairs[0], np.arange(len(distinct) + 1))))
        self.shortest = min((len(g[0][0]) for g in self.groups), default=0)


def _runs(codes: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of benchmark words begin and end, if a phrase can lie inside."""
    known = codes > 0
    before = np.concatenate([[False], known[:-1]])
    before[offsets[:-1][offsets[:-1] < len(codes)]] = False
    after = np.concatenate([known[1:], [False]])
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(known & ~before), np.flatnonzero(known & ~after) + 1
    long_enough = ends - starts >= shortest
    return starts[long_enough], ends[long_enough]


def _shards(starts: np.ndarray, ends: np.ndarray, words: int, overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs dealt to indexes of about ``words`` words each."""
    step = words - overlap
    pieces = np.maximum(1, -(-(ends - starts - overlap) // step))
    starts = np.repeat(starts, pieces) + step * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    ends = np.minimum(np.repeat(ends, pieces), starts + words)
    shard = np.cumsum(ends - starts) // words
    for s in np.unique(shard):
        yield starts[shard == s], ends[shard == s]


def _search(codes: np.ndarray, offsets: np.ndarray, phrases: Phrases, shard_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in a phrase, and the distinct (text, item) pairs found."""
    cover = np.zeros(len(codes) + 1, dtype=np.int64)
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    longest = max(len(g[0][0]) for g in phrases.groups)
    starts, ends = _runs(codes, offsets, phrases.shortest)
    for a, b in _shards(starts, ends, max(shard_words, 2 * longest), longest - 1) if len(starts) else ():
        run_starts = np.cumsum(b - a) - (b - a)
        at = np.arange((b - a).sum()) + np.repeat(a - run_starts, b - a)
        index = FMIndex(codes[at], run_starts, len(phrases.vocabulary))
        for windows, owners, bounds in phrases.groups:
            low, high = index.search(windows)
            hits = high - low
            phrase = np.repeat(np.arange(len(windows)), hits)
            rows = np.arange(hits.sum()) + np.repeat(low - (np.cumsum(hits) - hits), hits)
            places = at[index.locate(rows)]
            np.add.at(cover, places, 1)
            np.add.at(cover, places + windows.shape[1], -1)
            text = np.searchsorted(offsets, places, side="right") - 1
            found = np.unique(np.stack([text, phrase]), axis=1)
            count = bounds[found[1] + 1] - bounds[found[1]]
            owner = np.arange(count.sum()) + np.repeat(bounds[found[1]] - (np.cumsum(count) - count), count)
            pairs.append(np.stack([np.repeat(found[0], count), owners[owner]]))
    # A phrase in the overlap of two shards is found twice; coverage and distinct pairs are the same.
    return np.cumsum(cover[:-1]) > 0, np.unique(np.concatenate(pairs, axis=1), axis=1)


FIELDS = "n_words long, n_hit long, items array<string>, spans array<struct<first_word:long,end_word:long>>"


def _scan(phrases: Phrases, shard_words: int):
    def rows(block: Block) -> tuple[None, list]:
        words = find_words(block)
        n = len(block)
        items, spans, n_hit = [[] for _ in range(n)], [[] for _ in range(n)], np.zeros(n, np.int64)
        if phrases.groups and len(words.hashes):
            codes = np.searchsorted(phrases.vocabulary, words.hashes)
            codes[codes == len(phrases.vocabulary)] = 0
            codes = np.where(phrases.vocabulary[codes] == words.hashes, codes + 1, 0)
            hit, pairs = _search(codes, words.offsets, phrases, shard_words)
            total = np.concatenate([[0], np.cumsum(hit)])
            n_hit = total[words.offsets[1:]] - total[words.offsets[:-1]]
            for text, item in pairs.T.tolist():
                if item >= 0:
                    items[text].append(phrases.names[item])
            for text in np.flatnonzero(n_hit):
                own = hit[words.offsets[text] : words.offsets[text + 1]].astype(np.int8)
                turns = np.diff(np.concatenate([[0], own, [0]]))
                borders = zip(np.flatnonzero(turns == 1).tolist(), np.flatnonzero(turns == -1).tolist())
                spans[text] = [{"first_word": a, "end_word": b} for a, b in borders]
        return None, [words.counts(), n_hit, items, spans]

    return rows


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    items_per_pass: int = ITEMS_PER_PASS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Where each of ``documents`` (doc_id, text) repeats ``window`` consecutive words of a benchmark item.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any found window), ``items`` (ids of the items found, as sorted
    strings) and ``spans`` (merged word ranges to remove).  An item of fewer
    words is one window; null or wordless items match nothing, and the windows
    of an item without an id still count as hits.  Null and empty texts have no
    words.  Further columns of either table are ignored.

    Each task turns its texts into benchmark word codes.  Only runs of such
    words can hold a phrase, so only they enter the task's FM-indexes.  The
    benchmark is sent to the tasks ``items_per_pass`` items at a time; when it
    has more, the corpus is read once per part and the findings are merged.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    parts = max(1, -(-items.count() // items_per_pass))
    if parts == 1:
        return scan_texts(documents, _scan(Phrases(items.toArrow(), window), shard_words), FIELDS)
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        rows = scan_texts(keyed, _scan(Phrases(own, window), shard_words), FIELDS, keys=("doc_id", "text_key"))
        found = rows if found is None else found.unionByName(rows)
    return _merge_parts(found, parts)


def _merge_parts(found: DataFrame, parts: int) -> DataFrame:
    """One row per document row from the findings of ``parts`` parts of the benchmark.

    Rows of equal id and text have equal findings; they are merged and then repeated.
    """
    ordered = F.array_sort(F.flatten(F.collect_list("spans")))
    pair = "struct(bigint(s.first_word) first_word, bigint(s.end_word) end_word)"
    merged = F.expr(
        f"""aggregate(spans, cast(array() as array<struct<first_word:bigint,end_word:bigint>>), (done, s) ->
            if(size(done) = 0 or element_at(done, -1).end_word < s.first_word, array_append(done, {pair}),
               array_append(slice(done, 1, size(done) - 1),
                            struct(element_at(done, -1).first_word as first_word,
                                   greatest(element_at(done, -1).end_word, s.end_word) as end_word))))"""
    )
    return (
        found.groupBy("doc_id", "text_key")
        .agg(
            (F.count("*") / parts).cast("int").alias("rows"),
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            ordered.alias("spans"),
        )
        .withColumn("spans", merged)
        .withColumn("n_hit", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end_word - s.first_word)"))
        .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .select("doc_id", "n_words", "n_hit", "items", "spans")
    )
