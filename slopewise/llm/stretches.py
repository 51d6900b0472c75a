"""Texts as numbered stretches that tokenizers encode independently of each other."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain, islice

import numpy as np

# A space after other white space; such a run stays with the word that follows it.
_RUN = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")


def cut(text: str) -> list[str]:
    """``text`` cut at every space that follows another character than white space.

    Those spaces are left out: all stretches but the first start with one.
    """
    return (_CUT.split if _RUN.search(text) or text[:1] == " " else _split)(text)


def _split(text: str) -> list[str]:
    return text.split(" ")


class Numbers(dict):
    """Numbers keys from 0 on, in the order in which they are first looked up."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number

    def look_up(self, lists: Sequence[Sequence]) -> tuple[np.ndarray, np.ndarray, list]:
        """Numbers of the keys of all lists end to end, the length of each list, and the new keys."""
        before = len(self)
        lengths = np.array([len(keys) for keys in lists], np.int64)
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(lists)), np.int64, lengths.sum())
        return numbers, lengths, list(islice(self, before, None))
