"""Toxicity scores from weak supervision: many word voters, a label model, a linear classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softcluster.llm.linking import join_small
from softcluster.llm.scan import scan_texts
from softcluster.llm.words import LOWER, Block, find_words, hash_spans

#: Insults that vote for toxic wherever they stand; further voters are found in the labelled texts.
INSULTS = (
    "idiot idiots stupid moron morons loser losers scum trash garbage pathetic worthless disgusting clown dumb "
    "imbecile jerk creep coward liar filth vermin pig fool foolish ugly hate kill die shut hell damn crap bastard"
).split()
#: Bytes of a word's opening that make a pattern voter of their own.
STEM_BYTES = 6
#: Texts of each kind (toxic, clean, unlabelled) that the label model and the classifier are fitted on.
MAX_ROWS = 10_000
MAX_VOTERS = 500
MAX_FEATURES = 4_000
#: Evidence in nats that a word prefers toxic texts: for a voter, and for a feature of the classifier.
VOTER_EVIDENCE = 8.0
FEATURE_EVIDENCE = 4.0
#: Correlation within a class from which two voters count as one.
SAME_VOICE = 0.3


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the stems of longer ones, with the text of each."""
    words = find_words(block)
    text = np.repeat(np.arange(len(block)), words.counts())
    long = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    # A stem must not equal a whole word, so its hash is turned.
    stems = ~hash_spans(LOWER[block.data], words.starts[long], words.starts[long] + STEM_BYTES)
    return np.concatenate([words.hashes, stems]), np.concatenate([text, text[long]])


def _present(block: Block, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, index in the sorted ``wanted``) pairs of a block."""
    hashes, text = _features(block)
    if not len(wanted) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
    hit = wanted[at] == hashes
    pair = np.unique(text[hit] * len(wanted) + at[hit])
    return pair // len(wanted), pair % len(wanted)


@dataclass
class ToxicityModel:
    """Weight of each known word or stem; the score is the logistic of their sum and ``bias``."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _count_texts(block: Block) -> tuple[np.ndarray, list]:
    """Each distinct word or stem of a block with the number of texts that hold it."""
    hashes, text = _features(block)
    order = np.lexsort([text, hashes])
    hashes, text = hashes[order], text[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    word, count = np.unique(hashes[first], return_counts=True)
    return word, [word.view(np.int64), count]


def _find_words_of_toxic_texts(rows: DataFrame, toxic: int, clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and stems that prefer toxic texts, by likelihood ratio against no preference, strongest first."""
    counted = [
        scan_texts(rows.where(F.col("toxic") == label), _count_texts, "word long, n long", keys=()).withColumn("toxic", F.lit(label))
        for label in (0, 1)
    ]
    with_, without = F.col("a") / (F.col("a") + F.col("b")), F.col("b") / (F.col("a") + F.col("b"))
    rate = toxic / (toxic + clean)
    evidence = F.col("a") * F.log(with_ / rate) + F.when(F.col("b") > 0, F.col("b") * F.log(without / (1 - rate))).otherwise(0)
    found = (
        counted[0]
        .unionByName(counted[1])
        .groupBy("word")
        .agg(F.sum(F.col("n") * F.col("toxic")).alias("a"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("b"))
        .where((F.col("a") > 1) & (with_ > rate))
        .select("word", evidence.alias("evidence"))
        .where(F.col("evidence") >= FEATURE_EVIDENCE)
        .orderBy(F.desc("evidence"), "word")
        .limit(MAX_FEATURES)
        .collect()
    )
    return np.array([r["word"] for r in found], dtype=np.int64).view(np.uint64), np.array([r["evidence"] for r in found])


def label_posteriors(votes: np.ndarray, known: np.ndarray, weight: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability of being toxic for each text, by a generative model of correlated voters.

    ``votes`` is texts x voters, 1 where a voter fires; ``known`` is 1 or 0 for
    labelled texts and NaN for others; ``weight`` is the number of texts that
    each stands for.  Each voter fires at one rate in toxic
    and at another in clean texts, and abstains otherwise.  Expectation
    maximisation estimates both rates.  Voters that fire together beyond what the class explains share one
    voice: each counts by one over its summed correlations.
    """
    labelled = ~np.isnan(known)
    prior = (np.nansum(known * weight) + 1) / (weight[labelled].sum() + 2)
    # Until the first estimate, any vote makes an unlabelled text toxic.
    p = np.where(labelled, np.nan_to_num(known), np.where(votes.any(axis=1), 0.9, prior / 10)).astype(np.float64)
    for _ in range(rounds):
        toxic, clean = weight * p, weight * (1 - p)
        fires = (toxic @ votes + 0.5 * prior) / (toxic.sum() + 1)
        slips = (clean @ votes + 0.05) / (clean.sum() + 1)
        rest = votes - (p[:, None] * fires + (1 - p)[:, None] * slips).astype(np.float32)
        together = (rest * weight[:, None].astype(np.float32)).T @ rest
        spread = np.sqrt(np.maximum(np.diag(together), 1e-9))
        tied = together / np.outer(spread, spread)
        voice = 1 / np.maximum(1, np.where(tied > SAME_VOICE, tied, 0).sum(axis=1))
        odds = np.log(prior / (1 - prior)) + votes @ (np.log(fires / slips) * voice)
        posterior = _logistic(odds)
        p = np.where(labelled, np.nan_to_num(known), posterior)
    return posterior


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_classifier(
    text: np.ndarray, word: np.ndarray, target: np.ndarray, weight: np.ndarray, n_words: int, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Logistic regression of ``target`` on the words present, each text by its ``weight``, by accelerated gradient descent."""
    mean = np.average(target, weights=weight)
    weights, bias = np.zeros(n_words), float(np.log(mean / (1 - mean)))
    speed, bias_speed = np.zeros(n_words), 0.0
    size = np.bincount(word, weight[text], minlength=n_words) + 1.0
    for _ in range(steps):
        odds = bias + np.bincount(text, weights[word], minlength=len(target))
        error = weight * (_logistic(odds) - target)
        slope = (np.bincount(word, error[text], minlength=n_words) + 0.05 * weights) / size
        speed = 0.9 * speed - 0.2 * slope
        bias_speed = 0.9 * bias_speed - 0.2 * error.sum() / weight.sum()
        weights, bias = weights + speed, bias + bias_speed
    return weights, bias


def train_toxicity_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, seed: int = 3) -> ToxicityModel:
    """A model fitted on ``documents`` (doc_id, text) and the ``labels`` (doc_id, toxic) of some of them.

    All labelled texts show which words and word stems prefer toxic ones.  The
    strongest of these and a list of insults vote on a sample: about
    ``max_rows`` toxic, as many clean and as many unlabelled texts, drawn by a
    hash of their id.  A labelled text of the sample weighs as many as it stands
    for, an unlabelled one only itself.  The classifier learns from the label
    model's posteriors (:func:`label_posteriors`).  Without labelled toxic texts
    only the insults vote.
    """
    marks = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic")).checkpoint()
    texts = documents.select("doc_id", "text")
    labelled = join_small(texts, marks, ["doc_id"])
    total, toxic, clean = (
        join_small(documents.select("doc_id"), marks, ["doc_id"], "left")
        .agg(F.count("*"), F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0))
        .first()
    )
    found, evidence = np.zeros(0, np.uint64), np.zeros(0)
    if toxic and clean:
        found, evidence = _find_words_of_toxic_texts(labelled, toxic, clean)
    share = {kind: min(1.0, max_rows / max(1, n)) for kind, n in ((1, toxic), (0, clean), (None, total - toxic - clean))}
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    most = max(share.values())
    limit = F.when(F.col("toxic") == 1, share[1]).when(F.col("toxic") == 0, share[0]).otherwise(share[None])
    rows = join_small(texts.where(place < most), marks, ["doc_id"], "left").where(place < limit).select("text", "toxic").checkpoint()
    insults = " ".join(INSULTS).encode()
    data = np.frombuffer(insults, dtype=np.uint8)
    listed = find_words(Block(0, data, np.array([0, len(data)]))).hashes
    words = np.union1d(found, listed)
    voters = np.union1d(found[evidence >= VOTER_EVIDENCE][:MAX_VOTERS], listed)

    def presence(block: Block) -> tuple[None, list]:
        text, word = _present(block, words)
        return None, [np.split(word, np.searchsorted(text, np.arange(1, len(block))))]

    table = scan_texts(rows, presence, "words array<int>", keys=("toxic",)).toArrow()
    if not table.num_rows:
        return ToxicityModel(words, np.zeros(len(words)), -3.0)
    own = table["words"].to_pylist()
    text = np.repeat(np.arange(len(own)), [len(w) for w in own])
    word = np.array([w for ws in own for w in ws], dtype=np.int64)
    votes = np.zeros((len(own), len(voters)), dtype=np.float32)
    heard = np.isin(words, voters)[word]
    votes[text[heard], np.searchsorted(voters, words[word[heard]])] = 1
    known = np.array([np.nan if y is None else float(y) for y in table["toxic"].to_pylist()])
    weight = np.where(known == 1, 1 / share[1], np.where(known == 0, 1 / share[0], 1.0))
    weights, bias = _fit_classifier(text, word, label_posteriors(votes, known, weight), weight, len(words))
    return ToxicityModel(words, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of each of ``documents`` (doc_id, text).

    Null and empty texts get the score of a text without any known word.
    """

    def rows(block: Block) -> tuple[None, list]:
        text, word = _present(block, model.words)
        return None, [_logistic(model.bias + np.bincount(text, model.weights[word], minlength=len(block)))]

    return scan_texts(documents, rows, "score double")
