"""Sampled segmentations against a list of all of them."""

import math
import os

import numpy as np
import pytest

from slopewise.llm import sampled_pieces
from slopewise.llm.sampled_pieces import PIECE_FILE, SPACE, PieceModel


@pytest.fixture(scope="module")
def model():
    return PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))


def segmentations(model, text):
    """All ways to write ``text`` in pieces, each with its weight."""
    if not text:
        return {(): 1.0}
    found = {}
    for end in range(1, len(text) + 1):
        if text[:end] in model.ids:
            for rest, weight in segmentations(model, text[end:]).items():
                found[model.ids[text[:end]], *rest] = model.weights[text[:end]] * weight
    return found


@pytest.mark.parametrize("short", [0, sampled_pieces.SHORT])
@pytest.mark.parametrize("text", ["a", "thon", "of it", "x  y"])
def test_all_segmentations_of_a_short_text(model, monkeypatch, short, text):
    monkeypatch.setattr(sampled_pieces, "SHORT", short)
    model.forget()
    every = segmentations(model, SPACE + text.replace(" ", SPACE))
    total = sum(every.values())
    found = {tuple(ids.tolist()): log_p for ids, log_p, _ in model.sample([text], len(every) + 1, [[1, 3]])[0]}
    model.forget()
    assert found.keys() <= every.keys()
    assert {ids for ids, weight in every.items() if weight > 1e-9 * total} <= found.keys()
    for ids, log_p in found.items():
        assert log_p == pytest.approx(math.log(every[ids] / total), abs=1e-6)


@pytest.mark.parametrize("text", ["banana" * 60, "=" * 3000, "/".join(["https:", "example.org", "some-long-path"] * 9)])
def test_long_words_are_sampled_whole(model, text):
    # The logarithm of the weight of all segmentations, from right to left.
    word, totals = SPACE + text, [0.0]
    for start in range(len(word) - 1, -1, -1):
        ways = [
            math.log(model.weights[word[start:end]]) + totals[len(word) - end]
            for end in range(start + 1, min(len(word), start + model.longest) + 1)
            if word[start:end] in model.weights
        ]
        totals.append(np.logaddexp.reduce(ways))
    found = model.sample([text], 3, [[1, 5]])[0]
    assert len({tuple(ids.tolist()) for ids, *_ in found}) == 3
    for ids, log_p, inclusion in found:
        assert model.decode(ids.tolist()) == text and 0 <= inclusion <= 1
        weight = sum(math.log(model.weights[model.pieces[i]]) for i in ids.tolist())
        assert log_p == pytest.approx(weight - totals[-1], rel=1e-9)


def test_characters_without_a_piece_are_spelled_in_long_words_too(model):
    text = "banana" * 20 + chr(0x1F9FF) + "banana" * 20
    found = model.sample([text], 2, [[1, 5]])[0]
    assert all(model.decode(ids.tolist()) == text for ids, *_ in found)
