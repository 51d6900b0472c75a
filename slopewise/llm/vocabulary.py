"""Token ids of whole texts, as the tokenizers library gives them for a byte-level BPE file."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Beyond Latin, Greek and Cyrillic, the two libraries may know different letters.
_OTHER_SCRIPT = re.compile(f"[^\0-{chr(0x557)}]")

# Byte-level files write printable bytes as themselves, the others from U+0100 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _SHOWN]
_BYTE = {chr(b): b for b in _SHOWN} | {chr(256 + i): b for i, b in enumerate(_HIDDEN)}


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer file in ``folder``, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Vocabulary:
    """A tokenizer file.  ``tokenizer`` is the library's own object for it.

    Most texts are merged by tiktoken from the same vocabulary, which gives the
    same ids ten times as fast.  Texts with special strings or in other scripts
    go through the library itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.fast = _merger(path, self.special)

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text, without special tokens around it."""
        plain = text.isascii() or not _OTHER_SCRIPT.search(text)
        if self.fast and plain and not any(s in text for s in self.special):
            return np.array(self.fast.encode_ordinary(text), np.uint32)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_plain(self, text: str) -> list[int]:
        """Ids of the whole text, in which special strings are ordinary text.

        The tokenizer's ``encode_special_tokens`` must be on.
        """
        if self.fast and (text.isascii() or not _OTHER_SCRIPT.search(text)):
            return self.fast.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each id of a byte-level file stands for; special tokens stand for their text."""
    special = tokenizer.get_added_tokens_decoder()
    tokens = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        tokens[i] = token.encode() if i in special else bytes(_BYTE[c] for c in token)
    return tokens


def _merger(path: str, special: list[str]) -> tiktoken.Encoding | None:
    """The file's vocabulary for tiktoken, which needs ids in the order of the merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocab, pairs = model["vocab"], model["merges"]
    pairs = [p.split(" ") if isinstance(p, str) else p for p in pairs]
    merged = [vocab[a + b] for a, b in pairs]
    if merged != sorted(merged):
        return None
    ranks = {bytes(_BYTE[c] for c in t): i for t, i in vocab.items() if t not in special}
    return tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
