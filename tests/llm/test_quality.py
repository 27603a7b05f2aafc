"""Quality scores learned from pairs of documents, on documents not learned from."""

import random

import numpy as np
import pyarrow as pa

from softcluster.llm.quality import _pair_up, learn_ranking, score_quality, text_traits, train_quality_model
from softcluster.llm.words import text_blocks

SCHEMA = "doc_id long, text string, quality string, good int"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


def documents(n):
    """Made-up texts: one in four is shouted, full of marks or says one word again and again."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        text = " ".join(sentence(rng, rng.randint(3, 12)) for _ in range(rng.randint(1, 20)))
        if i % 4 == 0:
            text = [text.upper(), text.replace(" ", " ### "), "again " * 50 + text][i // 4 % 3]
        rows.append((i, text, "clash", 1))
    return rows


def test_poor_texts_score_below_the_cut(spark):
    rows = documents(900)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(5000, 1), (3, None)], "doc_id long, quality int")
    frame = spark.createDataFrame(rows, SCHEMA)
    model = train_quality_model(frame, labels, pairs=4000)
    found = {r.doc_id: r.score for r in score_quality(frame.where("doc_id >= 600"), model).collect()}
    assert sum((found[i] >= 0.7) == (i % 4 > 0) for i in range(600, 900)) >= 295
    again = train_quality_model(frame.repartition(5), labels.repartition(3), pairs=4000)
    assert np.allclose(again.weights, model.weights) and np.isclose(again.bias, model.bias)


def test_odd_texts_get_a_score(spark):
    odd = spark.createDataFrame([(1, None, "", 0), (2, "", "", 0), (2, "", "", 0), (None, " \n", "", 0), (4, "word " * 400_000, "", 0)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)], "doc_id long, quality int")
    model = train_quality_model(spark.createDataFrame(documents(100), SCHEMA), labels, pairs=500)
    found = score_quality(odd, model).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id in (1, 2)}) == 1


def test_labels_of_one_kind_or_none(spark):
    frame = spark.createDataFrame(documents(20), SCHEMA)
    for label, score in ((1, 1.0), (0, 0.0), (None, 0.5)):
        labels = spark.createDataFrame([(i, label) for i in range(9)], "doc_id long, quality int")
        found = score_quality(frame, train_quality_model(frame, labels)).collect()
        assert all(abs(r.score - score) < 1e-6 for r in found)
    assert score_quality(frame.limit(0), train_quality_model(frame.limit(0), labels.limit(0))).count() == 0


def test_traits_do_not_mix_neighbouring_texts():
    texts = ["Same same", "same", "", None, "ÄÖ 12!", "x"]
    (block,) = text_blocks(pa.array(texts))
    alone = [text_traits(next(text_blocks(pa.array([t], pa.string()))))[0] for t in texts]
    assert np.allclose(text_traits(block), alone)


def test_ranking_recovers_the_order_of_scores():
    rng = np.random.default_rng(2)
    truth = np.array([2.0, -1.0, 0.0])
    a, b = rng.normal(size=(2, 5000, 3))
    wins = rng.random(5000) < 1 / (1 + np.exp(-(a - b) @ truth))
    found = learn_ranking(np.where(wins[:, None], a, b), np.where(wins[:, None], b, a))
    assert np.allclose(found, truth, atol=0.15)


def test_every_labelled_text_is_in_a_pair(spark):
    # Made-up traits: good texts have their number in the first one, poor texts in the second.
    rows = [(i, int(i % 3 > 0), [float(i), 0.0] if i % 3 else [0.0, float(i)]) for i in range(1500)]
    gaps = [r.gap for r in _pair_up(spark.createDataFrame(rows, "doc_id long, good int, traits array<double>"), 2, 1, 11).collect()]
    assert sorted(good for good, _ in gaps) == [i for i in range(1500) if i % 3]
    assert {-poor for _, poor in gaps} == {i for i in range(1500) if i % 3 == 0}


def test_the_cut_is_found_among_all_labelled_texts(spark):
    rows = documents(400)
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    scores = [r.score for r in score_quality(frame, train_quality_model(frame, labels, pairs=500)).collect()]
    assert sum(s < 0.7 for s in scores) == 100
