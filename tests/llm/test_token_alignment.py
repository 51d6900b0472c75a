"""Alignment of two tokenizers against a plain comparison of all byte ranges."""

from collections import Counter

import pytest

from slopewise.llm.token_alignment import Aligner, align_tokens, count_links, piece_path
from slopewise.llm.vocabulary import tokenizer_path

# Made-up texts: white space of all kinds, special strings, other scripts, characters cut into bytes.
TEXTS = [
    "the cat sat on the mat",
    "the cat sat on the mat",
    "  two  leading\n  and \t inner ",
    "<|endoftext|> <s> <0x41> 的一是 😀 é",
    "a▁b is not given back",
    "",
    None,
    "word " * 3000,
    "x\r\n\x00y  z",
]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(tokenizer_path(), piece_path())


def ranges(ids, lengths):
    end = 0
    for i in ids:
        yield i, end, end + lengths[i]
        end += lengths[i]


def expected(aligner, text):
    """Tokens of both sides, links with their times, and groups."""
    if not text or "▁" in text:
        return [], [], Counter(), ""
    a = aligner.vocabulary.tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = aligner.pieces.encode(text)
    left, right = list(ranges(a, aligner.a_lengths)), list(ranges(b, aligner.b_lengths))
    links, near = Counter(), 0
    for i, start, end in left:
        while right[near][2] <= start:
            near += 1
        for j, begin, finish in right[near : near + end - start]:
            links[i, j] += begin < end and start < finish
    shared = sorted({e for *_, e in left} & {e for *_, e in right})
    groups, since = [], 0
    for end in shared if len(text) < 1000 else []:
        sides = [",".join(str(i) for i, s, e in side if since <= s and e <= end) for side in (left, right)]
        groups.append("|".join(sides))
        since = end
    return a, b, +links, ";".join(groups)


def test_against_all_byte_ranges(spark, aligner):
    docs = spark.createDataFrame(enumerate(TEXTS), "doc_id long, text string").selectExpr("*", "'x' AS block")
    aligned = align_tokens(docs.repartition(3), tokenizer_path(), piece_path()).cache()
    want = [expected(aligner, text) for text in TEXTS]
    for row in aligned.collect():
        a, b, links, groups = want[row.doc_id]
        assert (row.n_a, row.n_b) == (len(a), len(b)), row.doc_id
        assert {(x.a, x.b): x.times for x in row.links} == links, row.doc_id
        if len(TEXTS[row.doc_id] or "") < 1000:
            assert (row.groups, row.n_groups) == (groups, groups.count("|")), row.doc_id
    counts = Counter(pair for _, _, links, _ in want for pair in links)
    most = {}
    for (i, _), count in counts.items():
        most[i] = max(count, most.get(i, 0))
    rows = count_links(aligned).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        links = want[row.doc_id][2]
        assert row.n_links == sum(links.values())
        assert row.n_best == sum(n for (i, j), n in links.items() if counts[i, j] == most[i])
        assert row.count_sum == sum(n * counts[pair] for pair, n in links.items())


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_links(align_tokens(docs, tokenizer_path(), piece_path())).collect() == []
