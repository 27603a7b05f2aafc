"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from softcluster.llm.components import connected_components
from softcluster.llm.decontamination import find_benchmark_passages
from softcluster.llm.embedding_dedup import USUAL_REACH, group_near_vectors
from softcluster.llm.language import identify_language, train_language_model
from softcluster.llm.licenses import find_license_notices
from softcluster.llm.line_dedup import drop_shared_lines
from softcluster.llm.mixing import fair_queue, mix_sources
from softcluster.llm.near_dedup import drop_near_documents, group_near_documents
from softcluster.llm.passage_dedup import BAND_ROWS, BANDS, MIN_SIMILARITY, _bands, find_paragraphs, find_repeated_passages
from softcluster.llm.toxicity import score_toxicity, train_toxicity_model
from softcluster.llm.words import text_blocks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain ones, exact and near copies, shared lines, odd rows."""
    rng = random.Random(4)
    rows = [prose(rng, rng.randint(20, 200)) for _ in range(40)]
    base = prose(rng, 150).split()
    for k in range(8):
        base_copy = list(base)
        base_copy[10 + k] = "changed"
        rows.append(" ".join(base_copy))
    rows += [rows[0], rows[0].upper(), None, "", "  ", "one", "12 34", "é ß", "\n\n", prose(rng, 30_000)]
    line = "This line of more than forty characters is on many pages."
    rows += [f"{prose(rng, 9)}\n  {line}\n{line.upper()}\n{prose(rng, 5)}" for _ in range(6)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "xx", None if i % 7 == 0 else f"s{i % 5}", "clash") for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_windows_match_brute_force(spark, documents, texts):
    items = [(0, " ".join(texts[3].split()[4:18])), (1, "changed"), (2, None), (3, ""), (0, texts[5][:80]), (None, "no id")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    phrases = defaultdict(set)
    for item, text in items:
        w = words(text)
        for j in range(max(1, len(w) - 9) if w else 0):
            phrases[tuple(w[j : j + 10])] |= {str(item)} if item is not None else set()
    for settings in ({}, {"items_per_pass": 2, "shard_words": 32}):
        found = {r.doc_id: r for r in find_benchmark_passages(documents, benchmark, **settings).collect()}
        for i, text in texts.items():
            w, hit, ids = words(text), set(), set()
            for phrase, owners in phrases.items():
                for j in range(len(w) - len(phrase) + 1):
                    if tuple(w[j : j + len(phrase)]) == phrase:
                        hit |= set(range(j, j + len(phrase)))
                        ids |= owners
            assert (found[i].n_words, found[i].n_hit, sorted(found[i]["items"])) == (len(w), len(hit), sorted(ids))
            assert {k for s in found[i].spans for k in range(s.first_word, s.end_word)} == hit


def test_shared_lines_match_brute_force(documents, texts):
    blanks = " \t\n\x0b\x0c\r"
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(blanks))
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = {r.doc_id: r for r in drop_shared_lines(documents).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (found[i].n_lines, found[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert (found[i].text or "") == "\n".join(kept)
    assert len(found) == len(texts) + 1


def test_near_documents_group_with_their_copies(documents, texts):
    found = {r.doc_id: r.group_id for r in group_near_documents(documents).collect() if r.doc_id is not None}
    assert {found[i] for i in range(40, 48)} == {40}
    assert found[48] == found[49] == 0
    assert all(found[i] == i for i in range(1, 40))
    assert drop_near_documents(documents).count() == documents.count() - 9


def test_short_near_documents_match_brute_force(spark):
    rng = random.Random(12)
    rows = []
    for n in [*range(8, 21), 33, 34, 35, 36, 40]:
        for _ in range(12):
            text = prose(rng, n).split()
            rows += [text, text[: n - 1 - n // 12], text[1:], [*text[: n // 2], "changed", *text[n // 2 + 1 :]]]
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in rows]
    group = list(range(len(rows)))
    for first in range(0, len(rows), 4):
        for _ in range(4):
            for i in range(first, first + 4):
                near = [j for j in range(first, first + 4) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
                group[i] = min(group[j] for j in near)
    frame = spark.createDataFrame([(i, " ".join(t), "", "", "") for i, t in enumerate(rows)], SCHEMA)
    found = {r.doc_id: r.group_id for r in group_near_documents(frame).collect()}
    assert [found[i] for i in range(len(rows))] == group


def test_repeated_passage_is_found_wherever_it_stands(spark):
    rng = random.Random(9)
    shared = prose(rng, 55)
    rows = [(i, f"{prose(rng, 60)} {shared if i % 4 == 0 else prose(rng, 55)}, {prose(rng, 40)}", "", "", "") for i in range(40)]
    rows += [(90, None, "", "", ""), (91, "", "", "", ""), (92, "a b", "", "", "")]
    found = find_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in found} == set(range(0, 40, 4))
    assert {r.doc_id for r in found if r.kept} == {0}
    assert all(60 <= r.first_word and r.end_word <= 115 for r in found)


def test_similar_paragraphs_share_a_band():
    rng = random.Random(3)
    many = prose(rng, 20_000)
    border = find_paragraphs(next(text_blocks(pa.array([many]))), 20_000, 5)[1][-1]
    opening = " ".join(many.split()[border : border + 2])  # nearly always the only border of a text
    met = []
    for _ in range(400):
        shared = f"{opening} {prose(rng, 42)}"
        pair = next(text_blocks(pa.array([f"{shared} {prose(rng, 5)}" for _ in range(2)])))  # 40 of 50 shingles in common
        if len(find_paragraphs(pair, 1000, 5)[0]) == 2:
            buckets, _ = _bands(5, MIN_SIMILARITY, BANDS, BAND_ROWS, 1000)(pair)
            met.append(len(np.unique(buckets)) < len(buckets))
    assert len(met) > 350 and np.mean(met) > 0.98


def test_license_phrases_and_misspelt_notices(spark):
    rows = [
        (0, "MIT License. The mit\nlicense; Apache-License"),
        (1, "Permission is hereby granted, free of charge, to any persom obtaining a copy"),
        (2, "summit license mit licenses"),
        (3, None),
        (4, ""),
    ]
    found = {r.doc_id: r for r in find_license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (3, 0, 5, ["apache", "mit"])
    assert found[1].n_base == 0 and found[1].labels == ["mit"] and 0.9 < found[1].score < 1
    assert all(found[i].labels == [] and found[i].score == 0 and found[i].first_word is None for i in (2, 3, 4))


def test_short_license_names_may_be_misspelt(spark):
    asked = {  # misspelt on purpose for this test
        "MIT Licence": ["mit"], "the Apache Licence": ["apache"], "General Publik License": ["gpl"], "Eclipse Public Licence": ["epl"],
        "Boost Sofware License": ["boost"], "All right reserved": ["proprietary"], "a bit license": [], "MIT licenses": [], "it license": [],
    }
    frame = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r.doc_id: r for r in find_license_notices(frame).collect()}
    assert [found[i].labels for i in range(len(asked))] == list(asked.values())
    assert all(r.n_base == 0 and r.base_labels == [] and r.score < 1 for r in found.values())


def test_mix_comes_near_its_targets_and_repeats(spark, documents):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(1, 60)), "", "a" if i % 3 else "bcd"[i % 9 // 3], "") for i in range(900)]
    frame = spark.createDataFrame(rows, SCHEMA)
    queue = fair_queue(frame).collect()
    taken = defaultdict(int)
    target = {}
    for r in queue:
        taken[r.source_size] += r.size * r.repeats
        target[r.source_size] = r.target
        assert 0 <= r.repeats <= 3
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert abs(sum(target.values()) - sum(r.size for r in queue)) < 1e-6 * len(queue) * 60
    assert sorted(map(tuple, queue)) == sorted(map(tuple, fair_queue(frame).collect()))
    assert mix_sources(frame).count() == sum(r.repeats for r in queue)
    assert fair_queue(documents).count() == documents.count()


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(30, 16))
    x = np.concatenate([centers[rng.integers(0, 30, 400)] + rng.normal(size=(400, 16)) * 0.18, np.repeat(centers[:1], 50, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0] * 3]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in group_near_vectors(frame, block_rows=40).collect()}
    assert [found[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
    label = np.arange(len(x))
    for _ in range(len(x)):
        low = np.where(linked, label[None], len(x)).min(axis=1)
        label = np.minimum(label, low)
    assert [found[i].component_id for i in range(len(x))] == label.tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_links_across_cell_borders_are_all_found(spark):
    x = np.random.default_rng(7).normal(size=(1500, 3))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    found = {r.vec_id: r.n_links for r in group_near_vectors(frame, min_cosine=0.995).collect()}
    assert [found[i] for i in range(len(x))] == ((unit @ unit.T >= 0.995).sum(axis=1) - 1).tolist()


def test_usual_reach_loses_few_links(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(3000, 32))
    x = np.concatenate([x, x[:1000] + rng.normal(size=(1000, 32)) * 0.3])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in group_near_vectors(frame, reach=USUAL_REACH, block_rows=300).collect()}
    assert true.sum() > 500 and all(found[i] <= true[i] for i in range(len(x)))
    assert sum(found.values()) >= 0.99 * true.sum()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 1)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 160)}


def test_language_on_texts_not_learned_from(spark):
    rng = random.Random(6)
    letters = {"xa": "abcdefg", "xb": "hijklmn", "xc": "opqrstuv"}
    rows = [(i, prose(rng, rng.randint(3, 80), letters[name]), name, "", "") for i in range(300) for name in [list(letters)[i % 3]]]
    model = train_language_model(spark.createDataFrame(rows[:200], SCHEMA))
    asked = [*rows[200:], (900, None, None, "", ""), (901, "12 !", None, "", ""), (902, "", None, "", "")]
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(asked, SCHEMA), model).collect()}
    assert sum(found[i].lang_pred == name for i, _, name, _, _ in rows[200:]) >= 98
    assert all(found[i].lang_pred == "und" and not found[i].accepted for i in (900, 901, 902))


def test_toxicity_learns_words_from_labels(spark):
    rng = random.Random(8)
    bad = ["zorgle", "frumpit", "blexno"]  # insults made up for this test
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        rows.append((i, prose(rng, 60) + (" " + " ".join(rng.sample(bad, 2)) if toxic else ""), "", "", ""))
        labels.append((i, int(toxic)))
    frame = spark.createDataFrame(rows, SCHEMA)
    model = train_toxicity_model(frame.where("doc_id < 400"), spark.createDataFrame(labels[:400], "doc_id long, toxic int"))
    found = {r.doc_id: r.score for r in score_toxicity(frame, model).collect()}
    assert all((found[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600))


def test_toxicity_learns_from_few_labels_among_many_documents(spark):
    rng = random.Random(5)
    bad = ["zorgle", "frumpit", "blexno"]  # insults made up for this test
    rows = [(i, prose(rng, 30) + (" " + " ".join(rng.sample(bad, 2)) if i % 4 == 0 else ""), "", "", "") for i in range(6000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = train_toxicity_model(frame, labels, max_rows=150)
    found = {r.doc_id: r.score for r in score_toxicity(frame.where("doc_id >= 5600"), model).collect()}
    assert sum((score >= 0.5) == (i % 4 == 0) for i, score in found.items()) >= 396


def test_sources_without_words_are_not_served(spark):
    rows = [(1, None, "", "a", ""), (2, "", "", "a", ""), (3, "one two", "", "b", ""), (4, "three", "", None, "")]
    found = {r.doc_id: r for r in fair_queue(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i].size * found[i].repeats for i in (1, 2)] == [0, 0]
    assert found[1].target == 0 and found[3].repeats > 0


def test_benchmark_in_parts_gives_the_same_rows(spark, texts):
    passage = " ".join(texts[0].split()[3:20])
    rows = [(None, texts[0], "", "", ""), (None, texts[1], "", "", ""), (5, texts[0], "", "", ""), (5, texts[0], "", "", ""), (5, passage, "", "", ""), (6, None, "", "", "")]
    items = spark.createDataFrame([(i, t) for i, t in enumerate([passage, texts[1], "one", texts[2], passage.upper()])], "item_id long, text string")
    frame = spark.createDataFrame(rows, SCHEMA)
    whole, parts = (sorted(map(str, find_benchmark_passages(frame, items, items_per_pass=n).collect())) for n in (100, 2))
    assert whole == parts and len(parts) == len(rows)


def test_empty_tables_give_empty_results(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for made in (
        find_benchmark_passages(nothing, benchmark), drop_shared_lines(nothing), group_near_documents(nothing), find_repeated_passages(nothing),
        find_license_notices(nothing), fair_queue(nothing), mix_sources(nothing), identify_language(nothing, train_language_model(nothing)),
        score_toxicity(nothing, train_toxicity_model(nothing, labels)), group_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert made.count() == 0
