"""Text quality by pairwise ranking: a score learned from pairs of a better and a worse document."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softcluster.llm.linking import join_small
from softcluster.llm.scan import scan_texts
from softcluster.llm.words import Block, find_words

#: Few labelled texts are paired again and again until there are so many pairs.
PAIRS = 40_000
#: Texts of the rarer kind that are paired in one group.
GROUP = 200
#: Score of a text at the quantile that parts the good texts from the poor ones.
CUT = 0.7

MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Kind of each byte: small letter, capital, digit, beyond ASCII, blank, line end, other control, then each mark.
KIND = np.full(256, 6, dtype=np.uint8)
KIND[97:123], KIND[65:91], KIND[48:58], KIND[128:] = 0, 1, 2, 3
KIND[[9, 32]], KIND[[10, 13]] = 4, 5
KIND[list(MARKS)] = 7 + np.arange(len(MARKS))
N_KINDS = 7 + len(MARKS)
#: Distances, in words, at which a word that comes again is looked for.
ECHOES = (1, 2, 3)
N_TRAITS = N_KINDS + len(ECHOES) + 3
PIECE = 1 << 20


def text_traits(block: Block) -> np.ndarray:
    """How each text is written, whatever its language: one row of ``N_TRAITS`` numbers per text.

    Square roots of the share of each kind of byte, of words that come again
    at once, and of words opening with a capital; the mean word length and the
    number of words, as logarithms.  A text without words has zeros there.
    """
    kinds = np.zeros((len(block), N_KINDS))
    for i in range(len(block)):
        for at in range(block.offsets[i], block.offsets[i + 1], PIECE):
            kinds[i] += np.bincount(KIND[block.data[at : min(at + PIECE, block.offsets[i + 1])]], minlength=N_KINDS)
    words = find_words(block)
    counts = words.counts()
    text = np.repeat(np.arange(len(block)), counts)
    some = np.maximum(counts, 1)

    def share(hits: np.ndarray) -> np.ndarray:
        return np.bincount(text[hits], minlength=len(block)) / some

    again = [
        share(np.flatnonzero((words.hashes[d:] == words.hashes[:-d]) & (text[d:] == text[:-d])) + d) for d in ECHOES
    ]
    capital = share(np.flatnonzero(KIND[block.data[words.starts]] == 1))
    length = np.bincount(text, words.ends - words.starts, minlength=len(block)) / some
    shares = np.column_stack([kinds / np.maximum(np.diff(block.offsets), 1)[:, None], *again, capital])
    return np.column_stack([np.sqrt(shares), np.log1p(length), np.log1p(counts)])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _bend(gap: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature at ``weights`` of the summed loss of pairs that differ by ``gap``."""
    wins = _logistic(gap @ weights)
    return gap.T @ (wins - 1), (gap * (wins * (1 - wins))[:, None]).T @ gap


def _descend(bend: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], pairs: int, traits: int, decay: float, steps: int) -> np.ndarray:
    weights = np.zeros(traits)
    for _ in range(steps):
        slope, curve = bend(weights)
        step = np.linalg.solve(curve / pairs + decay * np.eye(traits), slope / pairs + decay * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_ranking(better: np.ndarray, worse: np.ndarray, decay: float = 1e-3, steps: int = 25) -> np.ndarray:
    """Weights under which each row of ``better`` should outscore the same row of ``worse``.

    Bradley-Terry model: the chance of that is the logistic of the difference
    of both scores.  Its loss is minimised by Newton's method; ``decay`` keeps
    the weights small.
    """
    gap = better - worse
    return _descend(lambda weights: _bend(gap, weights), len(gap), gap.shape[1], decay, steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pair_up(traits: DataFrame, groups: int, repeats: int, seed: int) -> DataFrame:
    """``gap``, the traits of a good text less those of a poor one, for pairs that leave no text out."""

    def pair(table: pa.Table) -> pa.Table:
        x = _matrix(table["traits"].combine_chunks())
        good = table["good"].to_numpy() == 1
        # Rows arrive in any order; the pairs must not depend on it.
        order = np.lexsort([*x.T, good])
        x, good = x[order], good[order]
        rng = np.random.default_rng(seed)
        kinds = np.flatnonzero(good), np.flatnonzero(~good)
        size = max(map(len, kinds)) if all(map(len, kinds)) else 0
        chosen = [np.concatenate([np.resize(rng.permutation(kind), size) for _ in range(repeats)]) for kind in kinds]
        gap = x[chosen[0]] - x[chosen[1]]
        borders = pa.array(np.arange(len(gap) + 1, dtype=np.int32) * x.shape[1])
        return pa.table({"gap": pa.ListArray.from_arrays(borders, pa.array(gap.ravel()))})

    group = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups))
    return traits.select(group.alias("group"), "good", "traits").groupBy("group").applyInArrow(pair, "gap array<double>")


def _summed_bend(gaps: DataFrame, scale: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_bend` over all ``gaps``, each task giving one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, curve = np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
        for batch in batches:
            if batch.num_rows:
                more = _bend(_matrix(batch.column(0)) / scale, weights)
                slope, curve = slope + more[0], curve + more[1]
        yield pa.RecordBatch.from_pydict({"slope": [slope.tolist()], "curve": [curve.ravel().tolist()]})

    rows = gaps.mapInArrow(run, "slope array<double>, curve array<double>").collect()
    return np.sum([r.slope for r in rows], axis=0), np.sum([r.curve for r in rows], axis=0).reshape(len(weights), -1)


@dataclass
class QualityModel:
    """``weights`` of the traits; the score is the logistic of their sum and ``bias``."""

    weights: np.ndarray
    bias: float


def train_quality_model(
    documents: DataFrame, labels: DataFrame, pairs: int = PAIRS, cut: float = CUT, seed: int = 11
) -> QualityModel:
    """A ranking learned from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality; 1 good, 0 poor).

    Every labelled text is paired with one of the other kind, and few texts
    repeatedly, until there are about ``pairs`` pairs.  A text whose score stands
    at the quantile given by the share of poor texts among all labelled ones
    gets ``cut``; better ones get more.  If one kind has no text, every text
    scores the share of good labels, or 0.5 without labels.  Labels that are null or have
    no document teach nothing; a document labelled twice is good if one label says so.
    """
    marks = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.max("quality") > 0).cast("int").alias("good")).checkpoint()
    labelled = join_small(documents.select("doc_id", "text"), marks, ["doc_id"])
    traits = scan_texts(labelled, lambda block: (None, [list(text_traits(block))]), "traits array<double>", keys=("doc_id", "good")).checkpoint()
    spreads = [F.stddev_pop(F.get("traits", F.lit(i))) for i in range(N_TRAITS)]
    good, poor, *spread = traits.agg(F.count_if(F.col("good") == 1), F.count_if(F.col("good") == 0), *spreads).first()
    if not good or not poor:
        return QualityModel(np.zeros(N_TRAITS), float(np.log((good + 1e-9) / (poor + 1e-9))))
    scale = np.maximum(np.array(spread), 1e-3)
    gaps = _pair_up(traits, max(1, min(good, poor) // GROUP), -(-pairs // max(good, poor)), seed).checkpoint()
    weights = _descend(lambda w: _summed_bend(gaps, scale, w), gaps.count(), N_TRAITS, 1e-3, 25) / scale

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"score": _matrix(batch.column(0)) @ weights})

    ranked = traits.select("traits").mapInArrow(score, "score double").rdd.map(lambda r: r[0]).sortBy(lambda s: s).zipWithIndex()
    border = np.mean(ranked.filter(lambda placed: poor - 1 <= placed[1] <= poor).keys().collect())
    return QualityModel(weights, float(np.log(cut / (1 - cut)) - border))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier good) of each of ``documents`` (doc_id, text).

    Null texts score as empty ones, whose traits are all zero.  Repeated rows
    are scored each; further columns are ignored.
    """

    def rows(block: Block) -> tuple[None, list]:
        return None, [_logistic(text_traits(block) @ model.weights + model.bias)]

    return scan_texts(documents, rows, "score double")
