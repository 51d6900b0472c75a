"""Boilerplate lines of sites, and near copies of pages, against plain Python."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from slopewise.llm.line_dedup import NEAR_PERCENT, SKETCH, drop_boilerplate_lines, near_copies, page_key, shingle_set

SCHEMA = "doc_id long, source string, text string, _good string, listed string, _boilerplate int"


def words(draw, n):
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


def test_odd_rows_keep_all_columns(spark):
    draw = random.Random(2)
    # Made-up pages: a line that recurs, one page crawled often, nulls, empty texts, clashing names.
    often = f"{words(draw, 40)}\n{words(draw, 30)}"
    texts = [f"{words(draw, 30)}\n All rights reserved. \n{words(draw, 9)}" for _ in range(5)]
    texts += [often] * 4 + [often + " more"] * 2 + [None, "", " \n\t"]
    rows = [(i, "site", t, "good", "listed", 7) for i, t in enumerate(texts)]
    rows += [(100, None, "All rights reserved.", None, None, None), (101, "other", "All rights reserved.", None, None, None)]
    found = {r.doc_id: r for r in drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(found) == len(rows)
    for row in rows:
        got = found[row[0]]
        first = row[0] < 5
        text = re.sub("\n All rights reserved. \n", "\n", row[2]) if first else row[2]
        assert got[:] == (row[0], row[1], text, *row[3:], int(first))
    assert drop_boilerplate_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def shingles(text):
    found = text.lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))}


def test_near_copies_are_found(spark):
    draw = random.Random(4)
    # Made-up texts, each with up to three copies that have some words changed.
    texts = []
    for _ in range(150):
        text = words(draw, draw.choice([8, 40, 200])).split()
        for changed in draw.choice([[0.0], [0.0, 0.01], [0.0, 0.02, 0.04, 0.08]]):
            texts.append(" ".join(w if draw.random() >= changed else "new" for w in text))
    texts = sorted(set(texts))
    docs = spark.createDataFrame([("site", t) for t in texts], "source string, text string")
    sketch = F.slice(F.sort_array(shingle_set(F.col("text"))), 1, SKETCH)
    pages = docs.select("source", "text", page_key().alias("page"), sketch.alias("sketch")).cache()
    first = {r.page: r.first for r in near_copies(pages.drop("text"), docs).collect()}
    page = {r.text: r.page for r in pages.collect()}
    sets, holders = [shingles(t) for t in texts], defaultdict(list)
    for i, found in enumerate(sets):
        for shingle in found:
            holders[shingle].append(i)
    pairs = {(i, j) for held in holders.values() for i in held for j in held if i < j}
    near = [(i, j) for i, j in pairs if 100 * len(sets[i] & sets[j]) >= NEAR_PERCENT * len(sets[i] | sets[j])]
    linked = [(i, j) for i, j in near if page[texts[i]] in first and first.get(page[texts[i]]) == first.get(page[texts[j]])]
    assert len(near) > 60 and len(linked) >= 0.95 * len(near)
    apart = {first[page[texts[i]]] for i, j in near if page[texts[i]] in first}
    assert len(apart) > 20
