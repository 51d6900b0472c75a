"""Training sequences by sum-of-squares packing of token runs."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from slopewise.llm.batches import in_small_batches
from slopewise.llm.vocabulary import Vocabulary, tokenizer_path

WINDOW = 1024

# Ends every document in the packed stream.
SEPARATOR = 0

# Partly filled windows that a task holds; beyond it, the emptiest are dealt to the others.
OPEN_WINDOWS = 4096

Piece = tuple  # (doc_id, start, ids, doc_tokens)


class Packer:
    """Packs runs of ids into windows of ``window`` tokens, one document after the other.

    ``levels[h]`` counts the open windows filled to h.  A piece of s ids goes to
    the fill level where it raises the sum of squared counts least: from h to
    h + s, or off the books when it fills a window.  At most ``most`` windows
    stay open: beyond it, the pieces of the emptiest one are placed anew.
    """

    def __init__(self, window: int = WINDOW, most: int = OPEN_WINDOWS):
        self.window, self.most = window, most
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, doc_id, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Places a document; yields the windows that it fills."""
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield [(doc_id, start, ids[start : start + self.window], len(ids))]
        if whole < len(ids):
            piece = (doc_id, whole, ids[whole:], len(ids))
            yield from self._place(piece, self.best_level(len(ids) - whole))
        yield from self._close(self.most)

    def finish(self) -> Iterator[list[Piece]]:
        """Places the pieces of all open windows anew; yields the windows that they fill.

        What is left in the end, less than a window, is cut into sequences of a
        power of two, which need no padding.
        """
        yield from self._close(1)
        pieces = [p for h in np.flatnonzero(self.levels) for p in self._take(int(h))]
        left = sum(len(ids) for _, _, ids, _ in pieces)
        while left:
            room, held = 1 << left.bit_length() - 1, []
            left -= room
            while room:
                first, rest = _cut(pieces.pop(0), room)
                held.append(first)
                room -= len(first[2])
                if rest:
                    pieces.insert(0, rest)
            yield held

    def best_level(self, size: int, fresh: bool = True) -> int | None:
        """Fill level (0: a new window, if ``fresh``) where a piece of ``size`` ids costs least.

        Moving a window from h to h + size changes the sum of squares by
        2 * (levels[h + size] - levels[h]) + 2; a new one adds
        2 * levels[size] + 1, and a filled one leaves the books.
        """
        room, never = self.window - size, np.iinfo(np.int64).max
        cost = 2 * (self.levels[size:] - self.levels[: room + 1]) + 2
        cost[room] = 1 - 2 * self.levels[room]
        cost[self.levels[: room + 1] == 0] = never
        cost[0] = 2 * self.levels[size] + 1 if fresh else never
        best = int(cost.argmin())
        return None if cost[best] == never else best

    def _take(self, level: int) -> list[Piece]:
        """Takes a window filled to ``level`` off the books; level 0 is a new one."""
        if not level:
            return []
        self.levels[level] -= 1
        return self.open[level].pop()

    def _place(self, piece: Piece, level: int) -> Iterator[list[Piece]]:
        held = [*self._take(level), piece]
        level += len(piece[2])
        if level == self.window:
            yield held
        else:
            self.open[level].append(held)
            self.levels[level] += 1

    def _close(self, most: int) -> Iterator[list[Piece]]:
        """Deals the pieces of the emptiest windows to the others until ``most`` are open.

        Only a piece that fits none of them is cut, to fill the emptiest.
        """
        while self.levels.sum() > most:
            pieces = self._take(int(np.flatnonzero(self.levels)[0]))
            for piece in sorted(pieces, key=lambda p: -len(p[2])):
                while piece:
                    level, rest = self.best_level(len(piece[2]), fresh=not self.levels.any()), None
                    if level is None:
                        level = int(np.flatnonzero(self.levels)[0])
                        piece, rest = _cut(piece, self.window - level)
                    yield from self._place(piece, level)
                    piece = rest


def _cut(piece: Piece, size: int) -> tuple[Piece, Piece | None]:
    """The first ``size`` ids of a piece, and the rest, if any."""
    doc_id, start, ids, total = piece
    rest = (doc_id, start + size, ids[size:], total) if len(ids) > size else None
    return (doc_id, start, ids[:size], total), rest


COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]


def pack_documents(docs: DataFrame, path: str, with_ids: bool = True) -> DataFrame:
    """Packs every row of ``docs`` (doc_id, text) into sequences of at most ``WINDOW`` ids.

    A document is the ids of its whole text by the tokenizer file at ``path``,
    then ``SEPARATOR``; a null text is empty and gives the separator alone.  Every
    task packs the documents of its input partition as they come, so nothing is
    shuffled, no row is held beyond its task, and a repeated task gives the same
    sequences.  All sequences are full or a power of two long.  Repeated rows are
    packed each; other columns are ignored; an empty table gives an empty result.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens,
    sequence_id, offset in the sequence and, if ``with_ids``, the ids.
    """

    def rows(windows: Iterator[list[Piece]], number: Iterator[int]) -> Iterator[tuple]:
        for held in windows:
            offset, sequence = 0, next(number)
            for doc_id, start, ids, total in held:
                crc = zlib.crc32(ids.astype("<u4").tobytes())
                yield doc_id, start, len(ids), crc, total, sequence, offset, ids
                offset += len(ids)

    def batch_of(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*found))
        arrays = [pa.array(columns[0], kind), *[pa.array(c, pa.int64()) for c in columns[1:7]]]
        if with_ids:
            arrays.append(pa.array([i.astype(np.int32) for i in columns[7]], pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(arrays, COLUMNS[: len(arrays)])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, packer, kind = Vocabulary(path), Packer(), None
        first = TaskContext.get().partitionId() << 40
        number = iter(range(first, first + (1 << 40)))
        for batch in batches:
            ids, texts = batch.columns
            kind, found = ids.type, []
            for doc_id, text in zip(ids.to_pylist(), texts.to_pylist()):
                tokens = np.append(vocabulary.encode(text or ""), np.uint32(SEPARATOR))
                found += rows(packer.add(doc_id, tokens), number)
                if len(found) > 5000:
                    yield batch_of(found, kind)
                    found = []
            if found:
                yield batch_of(found, kind)
        if found := list(rows(packer.finish(), number)):
            yield batch_of(found, kind)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(
        f"{name} long" for name in COLUMNS[1:7]
    )
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(
        packed, schema + ", ids array<int>" * with_ids
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in the packed training sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, tokenizer_path(), with_ids=False)
