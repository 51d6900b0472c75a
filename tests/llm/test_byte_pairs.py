"""Byte-level BPE against the tiktoken library, and back to the texts."""

import random

import pytest
import tiktoken

from slopewise.llm.byte_pairs import LONG_WORD, SPLIT, BytePairs, decode_ids, encode_texts, rank_path

ALPHABETS = ["ab", "aA", "=-", "etaoin shr", " \n\t'sl a", "的一是不了", "éèa ü", "\x00\x1c\x85\xa0​ 1½²x", "😀‍👩"]


@pytest.fixture(scope="module")
def tokens():
    return BytePairs(rank_path())


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens.ids, special_tokens={})


@pytest.mark.parametrize(("longest", "number"), [(30, 200), (5 * LONG_WORD, 8)])
def test_same_ids_as_the_library(tokens, library, longest, number):
    draw = random.Random(5)
    texts = ["".join(draw.choices(a, k=draw.randint(0, longest))) for a in ALPHABETS for _ in range(number)]
    texts += ["a" * (2 * LONG_WORD + 1), "", "<|endoftext|>"]
    ids, counts = tokens.encode(texts)
    ends = counts.cumsum()
    for text, start, end in zip(texts, ends - counts, ends):
        assert ids[start:end].tolist() == library.encode_ordinary(text), text[:50]
    assert tokens.decode(ids, counts).to_pylist() == [t.encode() for t in texts]


def test_documents_come_back(spark, library):
    # Made-up rows: nulls, a repeated row, a long text, a column with the name of a result.
    texts = {1: "the cat", 2: None, 3: "", 4: "word " * 30_000, None: "Zürich ▁ x"}
    docs = spark.createDataFrame([*texts.items(), (1, "the cat")], "doc_id long, text string").selectExpr("*", "7 AS ids")
    encoded = encode_texts(docs, rank_path())
    rows = decode_ids(encoded, rank_path()).collect()
    assert len(rows) == 6
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.ids, bytes(row.decoded)) == (library.encode_ordinary(text), text.encode())
    assert encode_texts(docs.limit(0), rank_path()).collect() == []


def test_unknown_ids_are_an_error(spark):
    with pytest.raises(Exception, match="does not have"):
        decode_ids(spark.sql("SELECT 1 AS doc_id, array(99999999) AS ids"), rank_path()).collect()
