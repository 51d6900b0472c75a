"""Exact token counts; huge texts are encoded in overlapping chunks and spliced."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.batches import in_small_batches
from slopewise.llm.vocabulary import Vocabulary, tokenizer_path

# Texts with more characters than this are encoded in chunks of this size.
CHUNK = 32_768
OVERLAP = 256

# Tokens above which a document doesn't fit one training sequence.
CONTEXT = 1024


def word_starts(vocabulary: Vocabulary, text: str, begin: int, end: int) -> tuple[list, list, int]:
    """Positions in ``text`` where a word starts in chunk [begin, end), the tokens before each,
    and the chunk's number of tokens."""
    encoding = vocabulary.tokenizer.encode(text[begin:end], add_special_tokens=False)
    starts, before, last = [], [], -1
    for token, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word != last or word is None:
            starts.append(begin + start)
            before.append(token)
            last = word
    return starts, before, token + 1 if starts else 0


def count_spliced(vocabulary: Vocabulary, text: str, chunk: int, overlap: int) -> int:
    """Number of tokens of ``text``, encoded ``chunk`` characters at a time.

    Each chunk runs ``overlap`` characters into the next.  A position in the
    overlap where a word starts in both encodings is a stable boundary: how a
    text is cut into words from there on doesn't depend on what came before, and
    the earlier chunk saw enough of what follows.  Counts are joined there.
    Where the two encodings share no such position, as within one endless word,
    chunks and overlap are widened fourfold and the text is encoded again.
    """
    # The tokenizer looks ahead for special strings and short endings such as 're.
    margin = 4 + max(map(len, vocabulary.special), default=0)
    total, joined, previous = 0, 0, None
    for begin in range(0, len(text), chunk):
        end = min(len(text), begin + chunk + overlap)
        starts, before, tokens = word_starts(vocabulary, text, begin, end)
        if previous:
            old_starts, old_before, old_end = previous
            sure = old_starts[: bisect_left(old_starts, old_end - margin)]
            shared = sorted(set(sure[bisect_left(sure, begin + 1) :]) & set(starts))
            if not shared:
                return count_spliced(vocabulary, text, 4 * chunk, 4 * overlap)
            total += old_before[bisect_left(old_starts, shared[0])] - joined
            joined = before[bisect_left(starts, shared[0])]
        if end == len(text):
            return total + tokens - joined
        previous = starts, before, end
    return total


def count_tokens(vocabulary: Vocabulary, text: str, chunk: int = CHUNK) -> int:
    """Number of tokens of the whole text."""
    if len(text) > chunk:
        return count_spliced(vocabulary, text, chunk, min(OVERLAP, chunk // 2))
    return len(vocabulary.encode(text))


def add_token_counts(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row of ``docs`` (doc_id, text).

    Tokens are those of the tokenizer file at ``path`` for the whole text, without
    special tokens around it.  A null text counts as empty and has none.  Repeated
    rows are counted alike, other columns are ignored, and an empty table gives an
    empty result.  The file must be readable at ``path`` on every executor.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(path)
        for batch in batches:
            ids, sizes, texts = batch.columns
            tokens = [count_tokens(vocabulary, t or "") for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [ids, sizes, pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        in_small_batches(docs)
        .select("doc_id", size.alias("n_bytes"), "text")
        .mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT)
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    return add_token_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path())
