import numpy as np

from softcluster.llm.passage_dedup import _short_bands


def test_short_paragraphs_that_differ_by_one_shingle_share_a_band():
    rng = np.random.default_rng(5)
    for _ in range(500):
        longer = rng.integers(0, 2**63, rng.integers(5, 12), dtype=np.uint64)
        shorter = np.delete(longer, rng.integers(len(longer)))
        sizes = np.array([len(longer), len(shorter)])
        bands, owner = _short_bands(np.concatenate([longer, shorter]), np.array([0, len(longer)]), sizes)
        assert set(bands[owner == 0]) & set(bands[owner == 1])


def test_tiny_and_repeating_paragraphs_have_bands():
    runs = np.array([7, 3, 9, 3, 9, 3, 9], dtype=np.uint64)
    bands, owner = _short_bands(runs, np.array([0, 1, 3]), np.array([1, 2, 4]))
    assert owner.tolist() == [0, 1, 2]
    assert bands[1] == bands[2] != bands[0]
    assert len(_short_bands(runs, np.array([], dtype=int), np.array([], dtype=int))[0]) == 0
