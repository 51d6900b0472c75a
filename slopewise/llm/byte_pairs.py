"""Byte-level BPE: texts to token ids and back, merged as padded matrices of many words at once."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.batches import in_small_batches, slices_by_size
from slopewise.llm.ragged import spread, starts_of
from slopewise.llm.stretches import Numbers, cut

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Cuts a text into the words that are merged separately.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Words with more bytes than this are merged one at a time, all equal pairs in one round.
LONG_WORD = 256

# Matrices hold words whose lengths differ by less than this, and at most so many cells.
BUCKET = 4
CELLS = 4_000_000

# Ids kept for stretches of text seen before; beyond that, they are learnt anew.
KEPT_IDS = 4_000_000

NO_PAIR = np.iinfo(np.int32).max


class PairRanks:
    """Rank of the token that two neighbouring tokens merge into, in a hash table of arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.bits = max(4, (2 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int32)
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        ranks_of = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        while len(keys):  # each round, one key takes each free slot and the others move on
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks_of[placed]
            keys, ranks_of = keys[~placed], ranks_of[~placed]
            slots = (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, ``NO_PAIR`` where they don't merge or one side is padding (-1)."""
        found = np.full(left.shape, NO_PAIR, np.int32)
        open_ = np.nonzero((left >= 0) & (right >= 0))
        keys = left[open_].astype(np.int64) << 32 | right[open_]
        slots = self._slots(keys)
        while len(keys):
            there = self.keys[slots]
            hit = there == keys
            found[tuple(axis[hit] for axis in open_)] = self.ranks[slots[hit]]
            on = ~hit & (there >= 0)
            open_, keys = tuple(axis[on] for axis in open_), keys[on]
            slots = (slots[on] + 1) & (len(self.keys) - 1)
        return found


class BytePairs:
    """The tokens of a rank file: one line for each, its bytes in base64 and its rank, which is its id."""

    def __init__(self, path: str, split: str = SPLIT):
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        self.ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.split = regex.compile(split)
        self.pairs = PairRanks(self.ids)
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        tokens = dict(sorted((rank, token) for token, rank in self.ids.items()))
        lengths = np.zeros(max(tokens) + 1, np.int64)
        lengths[list(tokens)] = [len(token) for token in tokens.values()]
        self.lengths, self.starts = lengths, starts_of(lengths)[:-1]
        self.bytes = np.frombuffer(b"".join(tokens.values()), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.known = Numbers()
        self.known_starts, self.known_sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each text."""
        if len(self.known_ids) > KEPT_IDS:
            self.forget()
        # A text's first stretch has no space before it, so it is known by another key than later ones.
        keys = [[(first,), *rest] for first, *rest in map(cut, texts)]
        which, counts, new = self.known.look_up(keys)
        self.learn([key[0] if isinstance(key, tuple) else " " + key for key in new])
        sizes = self.known_sizes[which]
        per_text = np.diff(starts_of(sizes)[starts_of(counts)])
        return self.known_ids[spread(self.known_starts[which], sizes)], per_text

    def learn(self, stretches: list[str]) -> None:
        """Keeps the ids of new stretches of text for later texts."""
        words = [self.split.findall(s) for s in stretches]
        ids, lengths = self.encode_words([w.encode() for stretch in words for w in stretch])
        ends = starts_of(lengths)[starts_of(np.array([len(w) for w in words], np.int64))]
        self.known_starts = np.concatenate([self.known_starts, len(self.known_ids) + ends[:-1]])
        self.known_sizes = np.concatenate([self.known_sizes, np.diff(ends)])
        self.known_ids = np.concatenate([self.known_ids, ids])

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of ids of each word."""
        known = np.array([self.ids.get(w, -1) for w in words], np.int32)
        sizes = np.array([len(w) for w in words], np.int64)
        starts, data = starts_of(sizes), np.frombuffer(b"".join(words), np.uint8)
        # A word that is a token is taken whole.  The others get room for one id a byte.
        ids = self.of_byte[data]
        ids[starts[:-1][known >= 0]] = known[known >= 0]
        lengths = np.where(known >= 0, 1, sizes)
        for word in np.nonzero((known < 0) & (sizes > LONG_WORD))[0]:
            merged = self.merge_long(ids[starts[word] : starts[word + 1]])
            ids[starts[word] : starts[word] + len(merged)] = merged
            lengths[word] = len(merged)
        rest = np.nonzero((known < 0) & (sizes <= LONG_WORD))[0]
        for bucket in np.unique(sizes[rest] // BUCKET):
            width = int(bucket + 1) * BUCKET - 1
            alike = rest[sizes[rest] // BUCKET == bucket]
            for first in range(0, len(alike), CELLS // width):
                some = alike[first : first + CELLS // width]
                cells = np.arange(width) < sizes[some, None]
                matrix = np.full((len(some), width), -1, np.int32)
                matrix[cells] = ids[spread(starts[some], sizes[some])]
                for rows, merged in self.merge(matrix):
                    size = (merged >= 0).sum(axis=1)
                    lengths[some[rows]] = size
                    ids[spread(starts[some[rows]], size)] = merged[merged >= 0]
        return ids[spread(starts[:-1], lengths)], lengths

    def merge(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merges words given as rows padded with -1; yields row numbers and rows as they are done.

        In each round, every row merges its leftmost pair of minimum rank.  So every
        row gets one cell shorter, and the matrix is closed up.
        """
        rows = np.arange(len(ids))
        ranks = self.pairs(ids[:, :-1], ids[:, 1:])
        while ids.shape[1] > 1:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ids)), at]
            done = best == NO_PAIR
            if done.any():
                yield rows[done], ids[done]
                rows, ids, ranks, at, best = (a[~done] for a in (rows, ids, ranks, at, best))
            if not len(ids):
                return
            every, width = np.arange(len(ids)), ids.shape[1]
            ids[every, at] = best
            keep = np.ones(ids.shape, bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(len(ids), width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[every, at] = False
            ranks = ranks[keep].reshape(len(ids), width - 2)
            left, right = at > 0, at < width - 2
            ranks[every[left], at[left] - 1] = self.pairs(ids[every[left], at[left] - 1], best[left])
            ranks[every[right], at[right]] = self.pairs(best[right], ids[every[right], at[right] + 1])
        yield rows, ids

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merges one long word.

        A round merges all pairs of minimum rank, from the left.  Where that would make
        or pass over a pair of lower rank, which has to go first, it merges the leftmost only.
        """
        while len(ids) > 1:
            ranks = self.pairs(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_PAIR:
                break
            at = np.nonzero(ranks == best)[0]
            # Of overlapping pairs, as in a run of one letter, every second one is merged.
            run = np.cumsum(np.diff(at, prepend=-2) > 1)
            first = np.nonzero(np.diff(run, prepend=0))[0]
            at = at[(np.arange(len(at)) - first[run - 1]) % 2 == 0]
            token = np.full(len(at), best, np.int32)
            before, after = ids[np.maximum(at - 1, 0)], ids[np.minimum(at + 2, len(ids) - 1)]
            made = [self.pairs(before, token), self.pairs(token, after), self.pairs(token, token)]
            if min(m.min() for m in made) < best:
                at = at[:1]
            ids = ids.copy()
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The bytes of each text, from all ids end to end and the number of ids of each text."""
        lengths = self.lengths[ids]
        data = self.bytes[spread(self.starts[ids], lengths)]
        ends = starts_of(lengths)[starts_of(counts)]
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(data)]
        ).cast(pa.binary())


@lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The tokens at ``path``, kept for the next tasks of a Python worker."""
    return BytePairs(path)


def rank_path(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and ids, the token ids of the whole text, for every row of ``docs`` (doc_id, text).

    Ids are those of the rank file at ``path``, without special tokens.  Null and empty
    texts have an empty list.  Repeated rows are encoded alike, other columns are ignored,
    and an empty table gives an empty result.  Executors must be able to read ``path``.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_pairs(path)
        for batch in slices_by_size(batches):
            ids, counts = tokens.encode([t or "" for t in batch.column("text").to_pylist()])
            lists = pa.ListArray.from_arrays(starts_of(counts).astype(np.int32), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with decoded, the bytes that the ids stand for.

    Null and empty lists have no bytes.  An id that the rank file lacks is an error.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_pairs(path)
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            if len(ids) and not (ids.min() >= 0 and ids.max() < len(tokens.lengths) and tokens.lengths[ids].all()):
                raise ValueError(f"ids that {path} does not have")
            columns = [batch.column("doc_id"), lists, tokens.decode(ids, counts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids array<int>, decoded binary"
    return in_small_batches(encoded).select("doc_id", "ids").mapInArrow(decoded, schema)


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to.

    A digest equal to that of the text shows that encoding loses nothing.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_ids(encode_texts(docs, rank_path()), rank_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
