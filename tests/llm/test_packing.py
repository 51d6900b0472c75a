"""Placement of token runs, against the sum of squares counted in full."""

import numpy as np
import pytest

from slopewise.llm.packing import Packer


def pack(sizes, window, most):
    packer, found = Packer(window, most), []
    for doc, size in enumerate(sizes):
        found += packer.add(doc, np.arange(size))
        assert packer.levels.sum() <= most
    return found, [*found, *packer.finish()]


@pytest.mark.parametrize("most", [3, 1000])
@pytest.mark.parametrize("sizes", [[], [1], [16], [10] * 50, [*range(1, 60)], [5, 11, 16, 3, 40, 8, 8] * 9])
def test_every_id_lies_in_one_full_sequence(sizes, most):
    _, sequences = pack(sizes, 16, most)
    lengths = [sum(len(ids) for _, _, ids, _ in held) for held in sequences]
    assert sum(lengths) == sum(sizes)
    short = [n for n in lengths if n != 16]
    assert len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)
    ids = sorted((doc, start + i, int(v)) for held in sequences for doc, start, run, _ in held for i, v in enumerate(run))
    assert ids == [(doc, i, i) for doc, size in enumerate(sizes) for i in range(size)]


def test_pieces_go_where_squares_grow_least():
    rng, packer = np.random.default_rng(5), Packer(32)
    for doc in range(400):
        size = int(rng.integers(1, 32))
        costs = []
        for level in range(33 - size):
            if level and not packer.levels[level]:
                continue
            after = packer.levels.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 32
            costs.append((int((after**2).sum()), level))
        assert packer.best_level(size) == min(costs)[1]
        list(packer.add(doc, np.arange(size)))


def test_only_pieces_that_fit_nowhere_are_cut():
    # Two of these leave room for a third part of 4, so nothing needs a cut.
    _, sequences = pack([6, 6, 4] * 40, 16, 5)
    assert all(len(ids) == total for held in sequences for _, _, ids, total in held)
    # None of these fits beside another one: every second one is cut.
    _, sequences = pack([12] * 40, 16, 1000)
    whole = {doc for held in sequences for doc, _, ids, total in held if len(ids) == total}
    assert len(whole) >= 26
