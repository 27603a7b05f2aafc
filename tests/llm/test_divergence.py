"""Differences between sources, against a brute-force version with whole numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from softcluster.llm.divergence import audit_sources, skyband, smoothed_share

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n long, term string"


def brute_force(rows, min_documents, top):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= min_documents]
        own = {s: c for (x, s), c in groups.items() if x == lang}
        whole = sum(own.values(), Counter())

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        share, of_all = {s: shares(c) for s, c in own.items()}, shares(whole)
        for s in own:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in own if o != s]
            terms = [(of_all[t] - share[s][t], t.encode()) for t in kept if own[s][t] and share[s][t] > of_all[t]]
            for part, found_here in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found_here)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, so that counts tie; sources of very different size, odd rows among them."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 3))) for _ in range(60)] + ["Zoë", "ÄB", "\U0001f600x", "￮y"]
    rows = []
    for i in range(500):
        source = "hot" if i % 2 else f"s{i % 7}"
        text = " ".join(rng.choices(words[(i % 5) :], k=rng.randint(0, 25))).replace("a ", rng.choice(["A ", "a1", "a\n"]))
        rows.append((i, text, "xa" if i % 3 else None, source, i, "clash"))
    rows += [(900, None, None, None, 1, ""), (901, "", "quiet", "a", 1, ""), (902, "rare", "quiet", "b", 1, ""), (903, "a b", "", "", 1, "")]
    return [*rows, (904, "a " * 100_000, "xa", "long", 1, ""), rows[3], rows[3]]


@pytest.mark.parametrize("top", [3, 50])
def test_audit_matches_brute_force(spark, rows, top):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = audit_sources(frame, min_documents=10, top=top).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == brute_force(rows, 10, top)


def test_empty_table_gives_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_skyband_keeps_rows_with_few_dominators():
    rng = np.random.default_rng(1)
    count, total, place = rng.integers(1, 9, 900), rng.integers(1, 30, 900), rng.permutation(900)
    order = np.lexsort([place, total, -count])
    count, total, place = count[order], total[order], place[order]
    above = ((count >= count[:, None]) & (total <= total[:, None]) & (place < place[:, None])).sum(axis=1)
    assert skyband(total, place, 4).tolist() == np.flatnonzero(above < 4).tolist()


def test_shares_are_exact_for_large_counts():
    count, total = np.array([0, 7, 10**16, 3 * 10**17]), np.array([9, 10, 10**17, 4 * 10**17 + 1])
    expected = [1 + 10**9 * (int(c) + 5) // (int(t) + 5 * 3) for c, t in zip(count, total)]
    assert smoothed_share(count, total, 3).tolist() == expected
