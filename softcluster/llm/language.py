"""Language identification with averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softcluster.llm.scan import scan_texts
from softcluster.llm.words import IS_WORD, LOWER, MULTIPLIER, Block, find_words

UNKNOWN = "und"
#: log2 of the number of hash buckets, half for words and half for subwords.
BUCKET_BITS = 17
DIMENSION = 16
#: Texts per language that the model is trained on.
ROWS_PER_LANGUAGE = 500
#: Share of correctly identified training texts that rejection may lose.
LOST_SHARE = 0.001
#: The rejection threshold is never above this, so that short but clear texts stay.
MOST_DOUBT = 0.35

SPACED = LOWER.copy()
SPACED[~IS_WORD] = 32
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True


def subword_buckets(block: Block, bits: int = BUCKET_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of every word and of every four bytes (words joined by blanks), each with offsets by text."""
    words = find_words(block)
    shift = np.uint64(64 - (bits - 1))
    whole = (words.hashes * MULTIPLIER) >> shift
    padded = np.concatenate([SPACED[block.data], np.full(3, 32, np.uint8)])
    fours = np.ndarray((len(padded) - 3,), dtype="<u4", buffer=padded, strides=(1,)).astype(np.uint64)
    parts = ((fours * MULTIPLIER) >> shift) + np.uint64(1 << (bits - 1))
    # The last three bytes of a text start no part, as it would reach into the next text.
    size = np.maximum(np.diff(block.offsets) - 3, 0)
    keep = np.ones(len(parts), dtype=bool)
    for back in (1, 2, 3):
        at = block.offsets[1:] - back
        keep[at[at >= block.offsets[:-1]]] = False
    return whole, words.offsets, parts[keep], np.concatenate([[0], np.cumsum(size)])


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows of ``values`` between ``offsets``; 0 where there are none."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], axis=0, dtype=np.float64)
    return out


def has_letter(block: Block) -> np.ndarray:
    """Whether each text has any letter, ASCII or not."""
    flags = np.concatenate([[0], np.cumsum(LETTER[block.data])])
    found = flags[block.offsets[1:]] > flags[block.offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(block.offsets) > 0)):
        text = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(map(str.isalpha, text))
    return found


@dataclass
class LanguageModel:
    """``logits`` of each bucket and language, from the embedding times the softmax weights."""

    languages: list[str]
    logits: np.ndarray
    sharpness: float
    threshold: float
    bits: int

    def probabilities(self, block: Block) -> np.ndarray:
        whole, by_word, parts, by_part = subword_buckets(block, self.bits)
        total = sum_by_text(self.logits[whole], by_word) + sum_by_text(self.logits[parts], by_part)
        return softmax(self.sharpness * total / np.maximum(np.diff(by_word) + np.diff(by_part), 1)[:, None])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _bags(bits: int):
    """Each text's distinct buckets with their share of all its buckets; also for a short piece of it."""

    def rows(block: Block) -> tuple[np.ndarray, list]:
        whole, by_word, parts, by_part = subword_buckets(block, bits)
        text, buckets, shares = [], [], []
        for i in range(len(block)):
            w, p = whole[by_word[i] : by_word[i + 1]], parts[by_part[i] : by_part[i + 1]]
            if not len(w):
                continue
            piece = 5 + i % 20
            at = int(w[0]) % max(1, len(w) - piece)
            start = len(p) * at // len(w)
            short = np.concatenate([w[at : at + piece], p[start : start + len(p) * piece // len(w) + 1]])
            for own in (np.concatenate([w, p]), short):
                bucket, count = np.unique(own, return_counts=True)
                text.append(i)
                buckets.append(bucket.astype(np.int32))
                shares.append((count / len(own)).astype(np.float32))
        return np.array(text, dtype=np.int64), [buckets, shares]

    return rows


def _fit(bags: list, labels: np.ndarray, n_languages: int, bits: int, epochs: int, seed: int) -> np.ndarray:
    """Stochastic gradient descent on embeddings and softmax weights; returns each bucket's logits."""
    rng = np.random.default_rng(seed)
    embedding = rng.uniform(-1, 1, (1 << bits, DIMENSION)) / DIMENSION
    weights = np.zeros((n_languages, DIMENSION))
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            bucket, share = bags[i]
            rate = 2.0 * (1 - done / steps)
            hidden = share @ embedding[bucket]
            error = softmax(weights @ hidden)
            error[labels[i]] -= 1
            back = weights.T @ error
            weights -= rate * np.outer(error, hidden)
            # Each bucket moves by its share of the text, scaled so that long texts teach as much as short ones.
            embedding[bucket] -= rate * np.outer(share / np.sqrt(share @ share), back)
            done += 1
    return (embedding @ weights.T).astype(np.float32)


def train_language_model(
    documents: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    lost_share: float = LOST_SHARE,
    bits: int = BUCKET_BITS,
    epochs: int = 8,
    seed: int = 5,
) -> LanguageModel:
    """A model of the ``lang`` values of ``documents`` (doc_id, text, lang).

    It is trained on about ``rows_per_language`` whole texts of each language,
    drawn by a hash of their id, and a piece of 5 to 24 words of each.  Every
    tenth text is set aside to calibrate: the softmax is sharpened until its
    probabilities fit, and the rejection threshold keeps all but ``lost_share``
    of the correctly identified texts.  Rows without text or ``lang`` teach nothing.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((1 << bits, 0), np.float32), 1.0, 0.0, bits)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40))
    share = F.lit(None)
    for name, n in counts.items():
        share = F.when(F.col("lang") == name, F.lit(int(min(1.0, rows_per_language / n) * (1 << 40)))).otherwise(share)
    drawn = scan_texts(labelled.where(draw < share), _bags(bits), "buckets array<int>, shares array<float>", keys=("doc_id", "lang"))
    table = drawn.toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    labels = np.array([languages.index(name) for name in table["lang"].to_pylist()], dtype=np.int64)
    bags = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(table["buckets"], table["shares"])]
    # Both rows of a text are neighbours and fall on the same side.
    aside = np.arange(len(bags)) // 2 % 10 == 9
    own = np.flatnonzero(~aside)
    logits = _fit([bags[i] for i in own], labels[own], len(languages), bits, epochs, seed)
    if not aside.any():
        return LanguageModel(languages, logits, 1.0, 0.0, bits)
    held = np.stack([share @ logits[bucket] for bucket, share in (bags[i] for i in np.flatnonzero(aside))])
    truth = labels[aside]
    sharpness = min(
        np.geomspace(0.25, 64, 41), key=lambda s: -np.log(softmax(s * held)[np.arange(len(truth)), truth] + 1e-12).mean()
    )
    best = softmax(sharpness * held)
    right = best.max(axis=1)[best.argmax(axis=1) == truth]
    threshold = min(MOST_DOUBT, float(np.quantile(right, lost_share))) if len(right) else 0.0
    return LanguageModel(languages, logits, float(sharpness), threshold, bits)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each of ``documents`` (doc_id, text): ``doc_id``, ``lang_pred``, ``score``, ``accepted``.

    ``score`` is the calibrated probability of ``lang_pred``.  A text that is
    null or has no letter is ``und`` with score 0.  ``accepted`` is false for
    those and for scores below the model's threshold.
    """

    def rows(block: Block) -> tuple[None, list]:
        known = has_letter(block) & bool(model.languages)
        if not known.any():
            return None, [[UNKNOWN] * len(block), np.zeros(len(block)), np.zeros(len(block), dtype=bool)]
        p = model.probabilities(block)
        names = np.where(known, np.array(model.languages, dtype=object)[p.argmax(axis=1)], UNKNOWN)
        score = np.where(known, p.max(axis=1), 0.0)
        return None, [names.tolist(), score, known & (score >= model.threshold)]

    return scan_texts(documents, rows, "lang_pred string, score double, accepted boolean")
