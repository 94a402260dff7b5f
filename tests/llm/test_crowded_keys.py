"""Table keys that very many fingerprints share."""

import time

import numpy as np
import pytest

from gridseries.llm import simhash


def crowded(count, shared_upper, seed=7):
    """Fingerprints equal in one half, many of them near another one."""
    rng = np.random.default_rng(seed)
    free = rng.integers(0, 1 << 32, count, dtype=np.uint64)
    for i in range(1, count, 3):  # near copies at 1 to 5 bits
        free[i] = free[i - 1] ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(32, i % 5 + 1, replace=False).astype(np.uint64))
    free = np.unique(free)
    half = np.uint64(0x1234ABCD)
    prints = (half << np.uint64(32) | free) if shared_upper else (free << np.uint64(32) | half)
    key = int(half) if shared_upper else (int(half) & ~1) + (1 << 32)
    return np.full(len(prints), key, np.int64), prints.view(np.int64)


def groups(a, b, prints):
    at = {int(x): i for i, x in enumerate(np.sort(prints))}
    label = np.arange(len(prints))
    ends = [np.array([at[int(x)] for x in side], int) for side in (a, b)]
    linked, root = simhash.forest(*ends, len(prints))
    label[linked] = root
    return label


@pytest.mark.parametrize("shared_upper", [True, False])
def test_no_link_is_lost_when_keys_are_dealt_again(monkeypatch, shared_upper):
    keys, prints = crowded(1500, shared_upper)
    dealt = groups(*simhash.verified_links(keys, prints, 4), prints)
    monkeypatch.setattr(simhash, "LARGE", 10**9)
    assert (dealt == groups(*simhash.verified_links(keys, prints, 4), prints)).all() and len(set(dealt)) < len(prints)


def test_a_crowded_key_takes_a_fraction_of_all_pairs(monkeypatch):
    keys, prints = crowded(12_000, True)
    spent = []
    for large in (simhash.LARGE, 10**9):
        monkeypatch.setattr(simhash, "LARGE", large)
        start = time.process_time()
        simhash.verified_links(keys, prints, 4)
        spent.append(time.process_time() - start)
    assert spent[0] < spent[1] / 3
