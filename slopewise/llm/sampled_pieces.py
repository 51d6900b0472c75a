"""SentencePiece segmentations sampled without replacement, and their decoding."""

from __future__ import annotations

import gc
import heapq
import itertools
import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from slopewise.llm.batches import in_small_batches

PIECE_FILE = "piece_bpe_32k.model"
SPACE = chr(0x2581)

# How strongly frequent pieces are preferred: a piece weighs its frequency rank to
# the power of -SHARPNESS.  Higher values stay closer to the likeliest segmentation.
SHARPNESS = 1.5

# Distinct segmentations of each document.
SAMPLES = 2

# Pieces never cross a line or the start of a word.
_WORD = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

# Longer words are cut where no piece can lie across; what is still longer goes one by one.
SHORT = 48

# A smaller share of a word's segmentations can't be told from rounding.
ROUNDING = 1e-12

# Words whose segmentations a task remembers; beyond it, it starts anew.
REMEMBERED = 300_000
WORDS_AT_ONCE = 20_000
TEXTS_AT_ONCE = 500


Barred = list[tuple[bytes, float]]  # segmentations of a word that may not be drawn again

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _next_code(code: np.ndarray, char: np.ndarray) -> np.ndarray:
    """Hash of a string from that of all but its last character."""
    code = (code + char + np.uint64(1)) * _MIX
    return code ^ code >> np.uint64(29)


def _uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """The ``step``-th random number, from 0 to 1, of each seed."""
    code = _next_code(_next_code(seeds, np.uint64(step)), np.uint64(0))
    return (code >> np.uint64(11)) * 2.0**-53


def _characters(words: list[str]) -> np.ndarray:
    """The characters of words of equal length, one row each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
    return codes.reshape(len(words), -1).astype(np.uint64)


class PieceTable:
    """Finds pieces by the hash of their characters, for whole arrays of strings.

    Piece 0 stands for none and weighs nothing.
    """

    def __init__(self, ids: dict[str, int], weights: dict[str, float]):
        self.ids = np.array([-1, *ids.values()], np.int32)
        self.values = np.array([0.0, *weights.values()])
        codes = np.zeros(len(ids) + 1, np.uint64)
        # By the hashes' first bits: whether a piece may start so, and which piece it is.
        # Pieces that share these bits (-1) are told apart by their sorted hashes.
        self.starts = np.zeros(1 << 21, bool)
        self.piece = np.zeros(1 << 21, np.int32)
        width = max(map(len, ids))
        chars, sizes = _characters([p.ljust(width, "\0") for p in ids]), np.array([len(p) for p in ids])
        for i in range(width):
            rows = np.flatnonzero(sizes > i)
            codes[rows + 1] = _next_code(codes[rows + 1], chars[rows, i])
            self.starts[codes[rows + 1] >> np.uint64(43)] = True
        slots, first, sharing = np.unique(codes[1:] >> np.uint64(43), return_index=True, return_counts=True)
        self.piece[slots] = np.where(sharing == 1, first + 1, -1)
        self.codes, self.order = codes, np.argsort(codes)
        self.sorted = codes[self.order]

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``codes`` where a piece stands, and which."""
        piece = self.piece[codes >> np.uint64(43)]
        likely = np.flatnonzero(piece)
        piece, codes = piece[likely], codes[likely]
        shared = np.flatnonzero(piece < 0)
        at = np.minimum(np.searchsorted(self.sorted, codes[shared]), len(self.sorted) - 1)
        piece[shared] = self.order[at]
        real = self.codes[piece] == codes
        return likely[real], piece[real]


class Search:
    """What is left of a text's segmentations, and those already drawn."""

    def __init__(self, seed: list[int], shares: np.ndarray, likeliest: list[bytes]):
        self.rng = np.random.default_rng(seed)
        self.shares, self.likeliest = shares, likeliest
        self.logs = np.log(shares)
        # A set: minus its maximum, a tie-breaker, the member whose first words it
        # shares, the word where it differs, and the segmentations barred there.
        self.queue: list[tuple] = [(-self.rng.gumbel(), 0, None, 0, [])]
        self.found: list[tuple[bytes, float]] = []
        self.number = itertools.count(1)

    def pop(self) -> tuple[list[tuple[int, Barred]], np.ndarray]:
        """Takes the set on top; returns the words to draw anew for its best member, with seeds."""
        top, _, origin, at, barred = heapq.heappop(self.queue)
        pieces, logs = self.likeliest.copy(), self.logs.copy()
        if origin:
            pieces[:at], logs[:at] = origin[0][:at], origin[1][:at]
        other = np.flatnonzero(self.rng.random(len(pieces)) >= self.shares)
        drawn = [
            (i, [(pieces[i], float(self.shares[i]))])
            for i in (other[other > at] if origin else other).tolist()
        ]
        if origin:
            drawn.append((at, barred))
        self.member = -top, at, barred, pieces, logs
        return drawn, self.rng.integers(1 << 62, size=len(drawn))

    def push(self, drawn: list[tuple[int, Barred]], ways: list[tuple[bytes, float]], count: int) -> None:
        """Notes the best member, and deals the rest of its set by the first word that differs."""
        top, at, barred, pieces, logs = self.member
        for (i, _), (ids, log_p) in zip(drawn, ways):
            pieces[i], logs[i] = ids, log_p
        self.found.append((b"".join(pieces), float(logs.sum())))
        before = np.cumsum(logs) - logs
        rest = -np.expm1(logs)
        if barred:
            rest[at] -= sum(p for _, p in barred)
        rest[:at] = 0.0
        places = np.flatnonzero(rest >= ROUNDING)
        mass = before[places] + np.log(rest[places])
        # Gumbel maxima of the parts, cut off at the maximum of the set.
        maxima = mass - np.log(np.exp(mass - top) - np.log(self.rng.random(len(places))))
        for j in np.argsort(-maxima)[:count].tolist():
            i = int(places[j])
            gone = [*(barred if i == at else []), (pieces[i], math.exp(logs[i]))]
            heapq.heappush(self.queue, (-float(maxima[j]), next(self.number), (pieces, logs), i, gone))

    def results(self) -> list[tuple[np.ndarray, float, float]]:
        """Ids, log-probability and inclusion score of each segmentation drawn."""
        left_out = -self.queue[0][0] if self.queue else -math.inf
        return [
            (np.frombuffer(ids, np.int32), log_p, -math.expm1(-math.exp(min(50.0, log_p - left_out))))
            for ids, log_p in self.found
        ]


class PieceModel:
    """The pieces of a SentencePiece file, as a lattice over words and for decoding."""

    def __init__(self, path: str):
        file = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes_at: dict[int, int] = {}
        self.text = np.full(file.get_piece_size(), b"", object)
        self.pieces = [file.id_to_piece(i) for i in range(file.get_piece_size())]
        self.ids: dict[str, int] = {}
        self.weights: dict[str, float] = {}
        for i, piece in enumerate(self.pieces):
            if file.is_byte(i):
                self.bytes_at[int(piece[3:-1], 16)] = i
                self.text[i] = bytes([int(piece[3:-1], 16)])
            elif not file.is_control(i) and not file.is_unknown(i):
                self.text[i] = piece.replace(SPACE, " ").encode()
                self.ids[piece] = i
                self.weights[piece] = (2.0 + i) ** -SHARPNESS
        self.longest = max(map(len, self.weights))
        # Two characters that stand side by side in no piece are always cut apart.
        self.joined = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.table = PieceTable(self.ids, self.weights)
        self.forget()

    def forget(self) -> None:
        # Of each word: its likeliest ids, where its characters start in ``chars``, the
        # weight of all ways to go on from each of them and from its end (``after``;
        # logarithms for a word over SHORT), the likeliest ids' share of all its
        # segmentations, and whether it can be drawn with others.
        self.known: dict[str, int] = defaultdict(itertools.count().__next__)
        self.likeliest: list[bytes] = []
        self.first = np.zeros(0, np.int64)
        self.chars = np.zeros(self.longest, np.uint32)
        self.after = np.zeros(self.longest)
        self.shares = np.zeros(0)
        self.whole = np.zeros(0, bool)

    def _remember(self, words: list[str], after: np.ndarray, shares: np.ndarray, whole: np.ndarray) -> None:
        sizes = np.array([len(w) + 1 for w in words])
        # The last places stay free, so that reading on from any character is safe.
        end = len(self.chars) - self.longest
        self.first = np.concatenate([self.first, end + np.cumsum(sizes) - sizes])
        free = np.zeros(self.longest)
        chars = _characters(["\0".join([*words, ""])])[0].astype(np.uint32)
        self.chars = np.concatenate([self.chars[:end], chars, free.astype(np.uint32)])
        self.after = np.concatenate([self.after[:end], after, free])
        self.shares = np.concatenate([self.shares, shares])
        self.whole = np.concatenate([self.whole, whole])

    def bytes_of(self, char: str) -> tuple:
        return tuple(self.bytes_at[b] for b in char.encode())

    def learn(self, texts: list[list[str]]) -> list[list[int]]:
        """Finds and remembers the lattices of all words; returns the words' numbers."""
        if len(self.known) > REMEMBERED:
            self.forget()
        old = len(self.known)
        numbers = [list(map(self.known.__getitem__, words)) for words in texts]
        new = list(itertools.islice(self.known, old, None))
        sizes = np.array(list(map(len, new)), np.int64)
        order = np.argsort(sizes, kind="stable")
        new = list(map(new.__getitem__, order.tolist()))
        long = int(np.count_nonzero(sizes <= SHORT))
        for start in range(0, long, WORDS_AT_ONCE):
            self._learn(new[start : min(long, start + WORDS_AT_ONCE)])
        if long < len(new):
            self._learn_long(new[long:])
        # Words were learned by length; their numbers go by first appearance.
        place = old + np.argsort(order)
        for known in (self.first, self.shares, self.whole):
            known[old:] = known[place]
        self.likeliest[old:] = list(map(self.likeliest.__getitem__, place.tolist()))
        return numbers

    def _learn_long(self, words: list[str]) -> None:
        after, shares = [], []
        for word in words:
            size = len(word)
            total, best, ends = [0.0] * (size + 1), [0.0] * (size + 1), [0] * size
            for i in range(size - 1, -1, -1):
                ways = [
                    (j, weight)
                    for j in range(i + 1, min(size, i + self.longest) + 1)
                    if (weight := self.weights.get(word[i:j]))
                ]
                if ways:
                    every = sum(weight * math.exp(total[j] - total[i + 1]) for j, weight in ways)
                    total[i] = total[i + 1] + math.log(every)
                    best[i], ends[i] = max((math.log(weight) + best[j], j) for j, weight in ways)
                else:
                    total[i], best[i] = total[i + 1], best[i + 1]
            found, i = [], 0
            while i < size:
                found += (self.ids[word[i : ends[i]]],) if ends[i] else self.bytes_of(word[i])
                i = ends[i] or i + 1
            self.likeliest.append(np.array(found, np.int32).tobytes())
            after += total
            shares.append(min(1.0, max(1e-300, math.exp(best[0] - total[0]))))
        self._remember(words, np.array(after), np.array(shares), np.zeros(len(words), bool))

    def _learn(self, words: list[str]) -> None:
        """The words, by length, stand in one array, flush right, so one step from right
        to left serves a position of all of them."""
        table, count = self.table, len(words)
        width, sizes = len(words[-1]), np.array([len(w) for w in words])
        chars = np.ascontiguousarray(_characters([w.rjust(width, "\0") for w in words]).T)
        total, best = np.ones((2, width + 1, count))
        ends = np.zeros((width, count), np.int64)
        ids = np.full((width, count), -1, np.int32)
        whole = np.ones(count, bool)
        for i in range(width - 1, -1, -1):
            live = np.arange(np.searchsorted(sizes, width - i), count)
            rows, code = slice(live[0], None), np.zeros(len(live), np.uint64)
            every, top = np.zeros((2, count))
            for j in range(i + 1, min(width, i + self.longest) + 1):
                code = _next_code(code, chars[j - 1, live])
                going = table.starts[code >> np.uint64(43)]
                live, code = live[going], code[going]
                if not len(live):
                    break
                at, piece = table.find(code)
                at, weight = live[at], table.values[piece]
                every[at] += weight * total[j, at]
                weight = weight * best[j, at]
                better = weight > top[at]
                at = at[better]
                top[at], ends[i, at], ids[i, at] = weight[better], j, table.ids[piece[better]]
            # A character without a piece is spelled in bytes, in one way.
            spelled = every[rows] == 0
            whole[rows] &= ~spelled
            total[i, rows] = np.where(spelled, total[i + 1, rows], every[rows])
            best[i, rows] = np.where(spelled, best[i + 1, rows], top[rows])
            ends[i, rows][spelled] = i + 1
        each, first = np.arange(count), width - sizes
        shares = np.minimum(1.0, best[first, each] / total[first, each])
        path, live, at = np.full((count, width), -2, np.int32), each, first
        for step in range(width):
            path[live, step] = ids[at, live]
            at = ends[at, live]
            live, at = live[at < width], at[at < width]
        used = path != -2
        stops = (4 * np.cumsum(used.sum(axis=1))).tolist()
        spelled, path = (path == -1).any(axis=1), path[used].tobytes()
        likeliest = [path[a:b] for a, b in zip([0, *stops], stops)]
        for w in np.flatnonzero(spelled).tolist():
            word, i, found = words[w], int(first[w]), []
            while i < width:
                piece = int(ids[i, w])
                found += self.bytes_of(word[i - first[w]]) if piece < 0 else (piece,)
                i = int(ends[i, w])
            likeliest[w] = np.array(found, np.int32).tobytes()
        self.likeliest += likeliest
        self._remember(words, total.T[np.arange(width + 1) >= first[:, None]], shares, whole)

    def draw(
        self, words: list[str], numbers: list[int], barred: list[Barred], seeds: np.ndarray
    ) -> list[tuple[bytes, float]]:
        """For each word, given with its number, a random segmentation that isn't barred, with its log-probability.

        From left to right, each way to go on is drawn by the weight of the
        segmentations through it, less that of the barred ones among them.  Words
        with one barred segmentation and without spelled characters go together.
        """
        at = np.array(numbers, np.int64)
        together = np.flatnonzero(self.whole[at] & (np.array(list(map(len, barred)), np.int64) == 1)).tolist()
        found: list = [None] * len(words)
        for start in range(0, len(together), WORDS_AT_ONCE):
            part = together[start : start + WORDS_AT_ONCE]
            drawn = self._draw_together(
                self.first[at[part]],
                np.array([len(words[n]) for n in part]),
                [barred[n][0] for n in part],
                seeds[part].astype(np.uint64),
            )
            for n, way in zip(part, drawn):
                found[n] = way
        for n, way in enumerate(found):
            if way is None:
                found[n] = self._draw_one(words[n], barred[n], Random(int(seeds[n])))
        return found

    def _draw_together(self, first, sizes, barred, seeds) -> list[tuple[bytes, float]]:
        table, chars, after, count = self.table, self.chars, self.after, len(first)
        width = int(sizes.max())
        barred, mass = zip(*barred)
        mass = np.array(mass)  # of the barred one, among those still possible
        gone = np.frombuffer(b"".join(barred), np.int32)
        lengths = np.array(list(map(len, barred))) // 4
        begins = np.cumsum(lengths) - lengths
        path = np.full((count, width), -1, np.int32)
        at, end, logs, live = first.copy(), first + sizes, np.zeros(count), np.arange(count)
        for step in range(width):
            pieces = np.zeros((len(live), self.longest), np.int64)
            shares = np.zeros(pieces.shape)
            here = at[live]
            row, code = np.arange(len(live)), np.zeros(len(live), np.uint64)
            for j in range(self.longest):
                code = _next_code(code, chars[here[row] + j])
                going = table.starts[code >> np.uint64(43)]
                row, code = row[going], code[going]
                if not len(row):
                    break
                hit, piece = table.find(code)
                hit = row[hit]
                pieces[hit, j] = piece
                shares[hit, j] = table.values[piece] * after[here[hit] + j + 1]
            shares /= after[here][:, None]
            ids = table.ids[pieces]
            # While the barred one is possible, it goes on.
            other = gone[np.minimum(begins[live] + step, len(gone) - 1)]
            same = (ids == other[:, None]) & (mass[live] > 0)[:, None]
            free = np.where(same, shares - mass[live][:, None], shares)
            # What rounding leaves of a way whose segmentations are all barred isn't one.
            free[same & (free < ROUNDING)] = 0.0
            sums = free.cumsum(axis=1)
            way = (sums > (_uniform(seeds[live], step) * sums[:, -1])[:, None]).argmax(axis=1)
            none = sums[:, -1] <= 0
            way[none] = shares[none].argmax(axis=1)
            row = np.arange(len(live))
            path[live, step] = ids[row, way]
            logs[live] += np.log(shares[row, way])
            mass[live] = np.where(same[row, way], mass[live] / shares[row, way], 0.0)
            at[live] += way + 1
            live = live[at[live] < end[live]]
            if not len(live):
                break
        used = path >= 0
        stops = (4 * np.cumsum(used.sum(axis=1))).tolist()
        path = path[used].tobytes()
        return [(path[a:b], log_p) for a, b, log_p in zip([0, *stops], stops, logs.tolist())]

    def _draw_one(self, word: str, barred: Barred, rng: Random) -> tuple[bytes, float]:
        first = self.first[self.known[word]]
        after = self.after[first : first + len(word) + 1]
        after = (after if len(word) > SHORT else np.log(after)).tolist()
        # Those that begin like the word so far, each with its share of what can follow.
        same = [(np.frombuffer(b, np.int32).tolist(), p) for b, p in barred]
        i, ids, log_p, n, get = 0, [], 0.0, len(word), self.weights.get
        while i < n:
            ways = [
                (j, weight * math.exp(after[j] - after[i]))
                for j in range(i + 1, min(n, i + self.longest) + 1)
                if (weight := get(word[i:j]))
            ]
            if not ways:
                ids += self.bytes_of(word[i])
                i += 1
                continue
            gone = dict.fromkeys([j for j, _ in ways], 0.0)
            for other, p in same:
                gone[i + len(self.pieces[other[len(ids)]])] += p
            free = [share - gone[j] for j, share in ways]
            free = [f if f > ROUNDING or not gone[j] else 0.0 for f, (j, _) in zip(free, ways)]
            draw = rng.random() * sum(free)
            for (end, share), part in zip(ways, free):
                draw -= part
                if part and draw <= 0:
                    break
            piece = self.ids[word[i:end]]
            same = [(other, p / share) for other, p in same if other[len(ids)] == piece]
            ids.append(piece)
            i, log_p = end, log_p + math.log(share)
        return np.array(ids, np.int32).tobytes(), log_p

    def words(self, text: str) -> list[str]:
        """The text's words, each with the space before it; the text gets one in front.

        Long words, as in scripts without spaces, are cut where no piece can lie across.
        """
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        if 2 * SPACE in text or "\0" in text:
            words = _WORD.findall(text)
        else:  # the same words, found faster
            marked = text.replace(SPACE, "\0" + SPACE).replace("\n", "\0\n\0")
            words = list(filter(None, marked.split("\0")))
        if max(map(len, words)) <= SHORT:
            return words
        return [part for word in words for part in (self._parts(word) if len(word) > SHORT else (word,))]

    def _parts(self, word: str) -> Iterator[str]:
        start = 0
        for i in range(1, len(word)):
            if word[i - 1 : i + 1] not in self.joined:
                yield word[start:i]
                start = i
        yield word[start:]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of a segmentation."""
        return b"".join(self.text[np.asarray(ids, np.int32)].tolist())[1:].decode("utf-8", "replace")

    def sample(
        self, texts: list[str], count: int, seeds: list[list[int]]
    ) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text up to ``count`` distinct segmentations with log-probability and inclusion score.

        This is a best-first search over sets of segmentations, each with the
        largest perturbed (Gumbel) log-probability in it.  The set on top gives up
        its best member; the others in it are dealt by the first word where they
        differ from that member, each part with its own, smaller maximum.  So
        members come out by falling perturbed value, which is sampling without
        replacement.  The inclusion score is the probability that a segmentation's
        perturbed value exceeds the first one that was left out.

        The searches of all texts take each step together, but a text's draws
        depend on its seed alone.
        """
        # Millions of small objects and no cycles: looking for those would take a fifth of the time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            return self._sample(texts, count, seeds)
        finally:
            if collecting:
                gc.enable()

    def _sample(self, texts, count, seeds) -> list[list[tuple[np.ndarray, float, float]]]:
        words = [self.words(t) for t in texts]
        numbers = self.learn(words)
        searches = []
        for seed, at in zip(seeds, numbers):
            likeliest = list(map(self.likeliest.__getitem__, at))
            searches.append(Search(seed, self.shares[np.array(at, np.int64)], likeliest))
        for _ in range(count):
            open_ones = [(s, own, at, *s.pop()) for s, own, at in zip(searches, words, numbers) if s.queue]
            if not open_ones:
                break
            ways = iter(
                self.draw(
                    [own[i] for _, own, _, drawn, _ in open_ones for i, _ in drawn],
                    [at[i] for _, _, at, drawn, _ in open_ones for i, _ in drawn],
                    [barred for *_, drawn, _ in open_ones for _, barred in drawn],
                    np.concatenate([seeds for *_, seeds in open_ones]),
                )
            )
            for search, _, _, drawn, _ in open_ones:
                search.push(drawn, list(itertools.islice(ways, len(drawn))), count)
        return [search.results() for search in searches]


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """The model of a file, read once per process."""
    return PieceModel(path)


def sample_segmentations(docs: DataFrame, path: str, samples: int = SAMPLES) -> DataFrame:
    """``samples`` distinct random segmentations of every text of ``docs`` (doc_id, text).

    Pieces are those of the SentencePiece file at ``path``; characters without a
    piece become bytes.  Draws are seeded by doc_id, so a row always gets the
    same ones.  A null or empty text has one segmentation, without pieces; a text
    with fewer than ``samples`` has them all, but for those too unlikely to be told
    from rounding (``ROUNDING``).  Repeated rows get equal samples,
    other columns are ignored, and an empty table gives an empty result.

    Returns doc_id, sample (from 0), ids, log_prob, inclusion and decodes (whether
    the ids give back the text).
    """
    names = ["doc_id", "sample", "ids", "log_prob", "inclusion", "decodes"]
    kinds = [
        pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.float64(), pa.float64(), pa.bool_()
    ]

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids, texts = part.column(0).to_pylist(), [t or "" for t in part.column(1).to_pylist()]
                seeds = [[0, 0] if i is None else [1, i & (1 << 64) - 1] for i in ids]
                rows = [
                    (doc_id, n, pieces, log_p, inclusion, model.decode(pieces) == text.replace(SPACE, " "))
                    for doc_id, text, found in zip(ids, texts, model.sample(texts, samples, seeds))
                    for n, (pieces, log_p, inclusion) in enumerate(found)
                ]
                yield _batch(rows, kinds, names)

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(
        sampled,
        "doc_id long, sample int, ids array<int>, log_prob double, inclusion double, decodes boolean",
    )


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct random segmentations of every document, with inclusion scores."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
