"""Which tokens of two tokenizers cover the same bytes of a text, and how usual each such link is."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from slopewise.llm.batches import in_small_batches, slices_by_size
from slopewise.llm.ragged import spread, starts_of
from slopewise.llm.stretches import Numbers, cut
from slopewise.llm.vocabulary import Vocabulary, token_bytes, tokenizer_path
from slopewise.session import run_dir, write_table

PIECE_FILE = "piece_bpe_32k.model"

# Bytes of text that are aligned at once, how many such slices share a block in which links
# are counted, and distinct stretches of text remembered.
BYTES_AT_ONCE = 1_000_000
SLICES = 8
KEPT_STRETCHES = 300_000

LINKS = "array<struct<a: int, b: int, times: int>>"


class Tokens:
    """Ids and byte lengths of one tokenizer's tokens for stretches of text seen so far."""

    def __init__(self):
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: list[list[int]], length_of: np.ndarray) -> None:
        counts = np.array([len(i) for i in ids], np.int64)
        new = np.fromiter(chain.from_iterable(ids), np.int32, counts.sum())
        self.starts = np.concatenate([self.starts, len(self.ids) + starts_of(counts)[:-1]])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, new])
        self.lengths = np.concatenate([self.lengths, length_of[new]])

    def frame(self, stretches: np.ndarray, documents: np.ndarray) -> pd.DataFrame:
        """One row per token of the stretches, in order: document, id, start and end among all bytes."""
        counts = self.counts[stretches]
        at = spread(self.starts[stretches], counts)
        ends = np.cumsum(self.lengths[at], dtype=np.int64)
        return pd.DataFrame(
            {
                "document": np.repeat(documents, counts),
                "id": self.ids[at],
                "start": ends - self.lengths[at],
                "end": ends,
                "token": np.arange(len(at)),
            }
        )


class Aligner:
    """Two tokenizers: a byte-level BPE file of the tokenizers library and a SentencePiece model."""

    def __init__(self, byte_path: str, piece_path: str):
        self.vocabulary = Vocabulary(byte_path)
        self.vocabulary.tokenizer.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = token_bytes(self.vocabulary.tokenizer)
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_lengths = np.array([len(t) for t in self.a_bytes], np.int32)
        self.b_lengths = np.array([len(t) for t in self.b_bytes], np.int32)
        # Text of an id with what follows it: "," within a side, "|" between the sides, ";" between groups.
        self.a_words = [f"{i}{mark}" for mark in ",|" for i in range(len(self.a_bytes))]
        self.b_words = [f"{i}{mark}" for mark in ",;" for i in range(len(self.b_bytes))]
        self.space = [self.pieces.piece_to_id("▁")]
        self.forget()

    def _piece_bytes(self, piece: int) -> bytes:
        text = self.pieces.id_to_piece(piece)
        return bytes([int(text[3:5], 16)]) if self.pieces.is_byte(piece) else text.replace("▁", " ").encode()

    def forget(self) -> None:
        self.known, self.same, self.a, self.b = Numbers(), np.zeros(0, bool), Tokens(), Tokens()

    def learn(self, stretches: list[str]) -> None:
        """Encodes new stretches, each after a space, which SentencePiece adds itself."""
        a = [self.vocabulary.encode_plain(" " + s) for s in stretches]
        b = [ids or self.space for ids in self.pieces.encode(stretches, num_threads=1)]
        a_bytes, b_bytes = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        same = [
            b"".join(map(a_bytes, x)) == b" " + s.encode() == b"".join(map(b_bytes, y))
            for s, x, y in zip(stretches, a, b)
        ]
        self.a.add(a, self.a_lengths)
        self.b.add(b, self.b_lengths)
        self.same = np.concatenate([self.same, np.array(same, bool)])

    def tokens(self, texts: list[str | None]) -> tuple[pd.DataFrame, pd.DataFrame]:
        """The tokens of both sides; none for texts that are empty or that a side doesn't give back."""
        if len(self.known) > KEPT_STRETCHES:
            self.forget()
        which, counts, new = self.known.look_up([cut(text) if text else [] for text in texts])
        self.learn(new)
        documents = np.repeat(np.arange(len(texts)), counts)
        whole = np.bincount(documents, ~self.same[which], len(texts)) == 0
        which, documents = which[whole[documents]], documents[whole[documents]]
        return self.a.frame(which, documents), self.b.frame(which, documents)

    def groups(self, a: pd.DataFrame, b: pd.DataFrame, documents: int) -> tuple[np.ndarray, list[str]]:
        """Number of groups of each document, and the groups as text: ``a1,a2|b1;a3|b2,b3``."""
        ends = [np.zeros(1 + max(a.end.max(), b.end.max()) if len(a) else 1, bool) for _ in "ab"]
        ends[0][a.end], ends[1][b.end] = True, True
        both = ends[0] & ends[1]
        parts = []
        for side, (tokens, words) in enumerate(((a, self.a_words), (b, self.b_words))):
            last = both[tokens.end]
            group = np.cumsum(last) - last
            parts.append((2 * group + side, last * (len(words) // 2) + tokens.id.to_numpy() + side * len(self.a_words)))
        order = np.argsort(np.concatenate([parts[0][0], parts[1][0]]), kind="stable")
        table = self.a_words + self.b_words
        words = list(map(table.__getitem__, np.concatenate([parts[0][1], parts[1][1]])[order].tolist()))
        ends = starts_of(np.bincount(a.document, minlength=documents) + np.bincount(b.document, minlength=documents))
        texts = ["".join(words[i:j])[:-1] for i, j in zip(ends.tolist(), ends[1:].tolist())]
        return np.bincount(a.document[both[a.end]], minlength=documents), texts


@lru_cache(maxsize=1)
def aligner_of(byte_path: str, piece_path: str) -> Aligner:
    """The two tokenizers, kept for the next tasks of a Python worker."""
    return Aligner(byte_path, piece_path)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of all pairs of tokens that share a byte of a document.

    Of two tokens that overlap, the one that starts later, or with the other, starts
    within the other.  So the token that covers each start is looked up both ways.
    """
    keys = {"on": "start", "by": "document"}
    covered = pd.merge_asof(a[["document", "start"]], b[["document", "start", "token"]], **keys)
    covering = pd.merge_asof(
        b[["document", "start"]], a[["document", "start", "token"]].assign(begin=a.start), **keys
    )
    inside = (covering.begin < covering.start).to_numpy()
    left = np.concatenate([a.token, covering.token[inside]]).astype(np.int64)
    return left, np.concatenate([covered.token, b.token[inside]]).astype(np.int64)


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each text of ``docs`` (doc_id, text).

    Side A is the byte-level BPE file at ``byte_path`` for a space and the text, side B
    the SentencePiece model at ``piece_path``, which puts that space there itself.  Per row:

    - doc_id, n_a, n_b: the row's document and number of tokens;
    - n_groups, groups: the text cut where tokens of both sides end, as ``a1,a2|b1;a3|b2,b3``;
    - links: the id pairs whose tokens overlap, with how many times they do;
    - block: a number shared by some millions of bytes of text, for :func:`count_links`.

    Null and empty texts, and texts that either side doesn't give back byte for byte, have
    no tokens.  Repeated rows are aligned alike, other columns are ignored, and an empty
    table gives an empty result.  Executors must be able to read both files.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, first = aligner_of(byte_path, piece_path), TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices_by_size(batches, most=BYTES_AT_ONCE)):
            size = batch.num_rows
            a, b = aligner.tokens(batch.column("text").to_pylist())
            n_groups, groups = aligner.groups(a, b, size)
            left, right = overlaps(a, b)
            links = pd.DataFrame({"document": a.document.to_numpy()[left]})
            pairs = a.id.to_numpy()[left].astype(np.int64) << 32 | b.id.to_numpy()[right]
            pair_codes, distinct = pd.factorize(pairs)
            found, times = np.unique(links.document.to_numpy() * len(distinct) + pair_codes, return_counts=True)
            documents, codes = np.divmod(found, max(1, len(distinct)))
            fields = [distinct[codes] >> 32, distinct[codes] & 0xFFFFFFFF, times]
            structs = pa.StructArray.from_arrays(
                [pa.array(f.astype(np.int32)) for f in fields], ["a", "b", "times"]
            )
            ends = starts_of(np.bincount(documents, minlength=size)).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_a": np.bincount(a.document, minlength=size),
                    "n_b": np.bincount(b.document, minlength=size),
                    "n_groups": n_groups,
                    "groups": groups,
                    "links": pa.ListArray.from_arrays(ends, structs),
                    "block": np.full(size, first + number // SLICES),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links {LINKS}, block long"
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(aligned, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (doc_id, links, block and others) with how usual each document's links are.

    A pair's count is the number of rows that have it linked.  ``n_links`` is the number of
    the document's links, ``n_best`` that of links whose pair is the most frequent one of
    its A id, ties included, and ``count_sum`` the sum of all its links' counts.

    Pairs are counted within each block first, so that even a pair found in every document
    is one row a block from there on.  ``aligned`` is read twice and should be a written table.
    """
    linked = aligned.select("block", F.inline("links")).groupBy("block", "a", "b").agg(F.count("*").alias("rows"))
    counts = linked.groupBy("a", "b").agg(F.sum("rows").alias("count"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    rated = counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    rated = linked.join(rated, ["a", "b"]).select(F.col("block").alias("in_block"), "a", "b", "count", "best")

    def summed(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        def keys(a, b) -> np.ndarray:
            return a.to_numpy().astype(np.int64) << 32 | b.to_numpy()

        known = keys(pairs["a"], pairs["b"])
        order = np.argsort(known)
        lists = documents["links"].combine_chunks()
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        a, b, times = lists.flatten().flatten()
        at = order[np.searchsorted(known, keys(a, b), sorter=order)]
        times = times.to_numpy().astype(np.int64)
        totals = {
            "n_links": times,
            "n_best": times * pairs["best"].to_numpy()[at],
            "count_sum": times * pairs["count"].to_numpy()[at],
        }
        out = documents.drop_columns(["links", "block"])
        for name, values in totals.items():
            sums = np.zeros(len(lists), np.int64)
            np.add.at(sums, rows, values)
            out = out.append_column(name, pa.array(sums))
        return out

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name not in ("links", "block"))
    schema = f"{kept}, n_links long, n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(rated.groupBy("in_block")).applyInArrow(summed, schema)


def piece_path(folder: str | None = None) -> str:
    """Path of the SentencePiece model in ``folder``, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how two tokenizers' tokens overlap and how usual the linked pairs are in all documents.

    Shows which texts a model would see very differently after a change of tokenizer.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(docs, tokenizer_path(), piece_path()).withColumn("groups_sha256", digest).drop("groups")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return count_links(write_table(aligned, run_dir(spark, "alignments"))).select(columns)
