"""Operators over documents, against plain Python on small and odd tables."""

import collections
import hashlib
import math
import os
import re
import struct
import zlib

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from slopewise.llm import exact_dedup, line_dedup, sharding
from slopewise.llm.html_text import extract_main_text, main_text
from slopewise.llm.jaccard_join import Similarity, jaccard_components
from slopewise.llm.language_id import document_languages, fit_language_model, predict_languages
from slopewise.llm.packing import WINDOW, pack_documents
from slopewise.llm.quality import document_quality, log_ratios, rate_quality, text_counts
from slopewise.llm.sampled_pieces import PIECE_FILE, PieceModel, sample_segmentations
from slopewise.llm.token_counts import add_token_counts, count_spliced
from slopewise.llm.vocabulary import Vocabulary, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, size int"

# Made-up rows: nulls in every column, repeats, empty and white-space texts, a long text.
ODD_ROWS = [
    (1, "the cat sat on the mat", "en", "a", 22, "x", 1),
    (1, "the cat sat on the mat", "en", "a", 22, "x", 1),
    (2, "the  cat sat on the mat", "en", "a", 23, None, 1),
    (3, None, "en", None, None, "x", None),
    (4, "", None, "a", 0, "x", 2),
    (5, " \n\t ", None, "b", 4, "x", 2),
    (None, "le chat est sur la table", "fr", "b", 24, "x", 3),
    (7, "word " * 30_000, "en", "b", 150_000, "x", 3),
    (8, "\U0001f600 <|endoftext|> café▁x", "fr", "c", 20, "x", 3),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(tokenizer_path())


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def duck(folder, sql, **tables):
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    return sorted(con.sql(sql).fetchall(), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_dedup_and_boilerplate_match_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert rows(exact_dedup.exact_duplicates(spark, folder)) == duck(folder, exact_dedup.EXACT_DUPLICATES_SQL)
    cleaned = line_dedup.documents_without_boilerplate(spark, folder).drop("n_dropped_lines")
    # Near copies by comparing all pairs of a site's pages.
    pages = collections.defaultdict(set)
    for source, text in duck(folder, "SELECT source, text FROM documents WHERE source IS NOT NULL AND text IS NOT NULL"):
        pages[source].add(text)
    copies = []
    for source, texts in pages.items():
        texts = sorted(texts)
        found = linked(enumerate(texts), 5, line_dedup.NEAR_PERCENT)
        copies += [(source, texts[i], component) for i, _, component in found]
    copies = pd.DataFrame(copies, columns=["source", "text", "page"])
    assert rows(cleaned) == duck(folder, line_dedup.BOILERPLATE_SQL, near_copies=copies)


def site_pages(count):
    """Made-up pages of one site, each with lines of its own."""
    return [[f"Page {i} says " + " ".join(f"w{i}x{k}y{j}" for j in range(12)) for k in range(6)] for i in range(count)]


def test_lines_on_few_pages_of_a_site(spark):
    pages = site_pages(200)
    for count, line in (2, "Two pages quote this line"), (4, "Licensed to all readers"), (10, "Read our terms"):
        for page in pages[:count]:
            page.append(line)
    docs = spark.createDataFrame([("a", "\n".join(p)) for p in pages], "source string, text string")
    texts = [r["text"] for r in line_dedup.drop_boilerplate_lines(docs).collect()]
    assert sum("Two pages" in t for t in texts) == 2
    assert not any("Licensed" in t or "terms" in t for t in texts)
    assert all(len(t.split("\n")) >= 6 for t in texts)


@pytest.mark.parametrize("copies", [3, 40])
def test_near_copies_keep_their_lines(spark, copies):
    pages = site_pages(22)
    for i in range(copies):  # of the first page, each with one word changed
        page = list(pages[0])
        page[i % 6] = page[i % 6].replace("says", f"says{i}")
        pages.append(page)
    pages = [["All rights reserved by the site", *page] for page in pages]
    docs = spark.createDataFrame([(i, "a", "\n".join(p)) for i, p in enumerate(pages)], "doc_id long, source string, text string")
    cleaned = line_dedup.drop_boilerplate_lines(docs).collect()
    assert {r["doc_id"]: r["text"] for r in cleaned} == {i: "\n".join(p[1:]) for i, p in enumerate(pages)}


def test_exact_dedup_of_odd_rows(odd, empty):
    got = {(r["doc_id"], r["kept"]): r for r in exact_dedup.mark_exact_duplicates(odd).collect()}
    assert got[2, True]["group_size"] == 3 and got[1, False]["keep_id"] == 2
    assert got[5, True]["group_size"] == 3  # null, empty and white space; the longest stays
    assert got[5, True]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    assert exact_dedup.mark_exact_duplicates(empty).count() == 0


def test_shards(spark, odd, empty):
    placed = sharding.assign_shards(odd, 4).collect()
    assert len(placed) == len(ODD_ROWS) and sharding.assign_shards(empty, 4).count() == 0
    # One text fills a third of all bytes: only that group is cut, and all shards are near equal.
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, repeat('x', 99), repeat(CAST(id AS STRING), 25)) AS text"
    )
    placed = sharding.assign_shards(docs, 16).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    single = placed[placed["doc_id"] % 3 != 0]
    assert single.groupby("text_crc32")["shard"].nunique().max() == 1


def test_best_fit_decreasing():
    def plain(sizes, capacity):
        left = []
        for size in sorted(sizes, reverse=True):
            fits = [i for i, room in enumerate(left) if room >= size]
            if fits:
                left[min(fits, key=lambda i: left[i])] -= size
            else:
                left.append(capacity - size)
        return sorted(left)

    sizes = [(i * 37) % 91 + 1 for i in range(400)]
    used = collections.Counter()
    for size, shard, groups in sharding.pack(list(collections.Counter(sizes).items()), 100):
        used[shard] += size * groups
    assert sorted(100 - u for u in used.values()) == plain(sizes, 100)


def test_languages_on_held_out_documents(spark, data_dir, odd, empty):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id")
    held_out = found.filter("held_out").toPandas()
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.98
    judged = {r["doc_id"]: r for r in predict_languages(odd, fit_language_model(docs)).collect()}
    assert judged[3]["lang_pred"] == judged[5]["lang_pred"] == "und" and judged[4]["rejected"]
    assert judged[None]["lang_pred"] == "fr" and 0 < judged[1]["score"] <= 1
    with pytest.raises(ValueError, match="no labelled text"):
        fit_language_model(empty)


@pytest.mark.parametrize("label", [None, "en"])
def test_texts_without_letters_go_without_a_language_model(spark, label):
    # Made-up rows: the only labelled text has no letter.
    texts = [(1, "12 + 34", label), (2, None, label), (3, "", None), (4, "été", None), (5, "a cat", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()) == [4, 5]


def test_quality_counts():
    text = "a b c x\na b c\na b c\n \n# <café>"
    words = text.split()
    spots = collections.defaultdict(set)
    for i in range(len(words) - 2):
        spots[tuple(words[i : i + 3])].add(i)
    repeated = {i + k for at in spots.values() if len(at) > 1 for i in at for k in range(3)}
    assert text_counts(text.encode()) == (12, sum(map(len, words)), 3, 1, len(repeated))


def test_quality_verdicts(spark, data_dir, odd, empty):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = document_quality(spark, folder).join(labels, "doc_id").filter("NOT base_failed").toPandas()
    assert (judged["kept"] == (judged["quality"] == 1)).mean() > 0.98
    kept = {r["doc_id"]: r["kept"] for r in rate_quality(odd, labels.limit(0)).collect()}
    assert not any(kept.values()) and rate_quality(empty, labels).count() == 0


def test_all_trusted_documents_count(spark):
    docs = spark.range(50_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    assert not log_ratios(docs, labels).any()  # all are trusted, so both sides count the same


def test_token_counts(odd, empty, vocabulary):
    library = Tokenizer.from_file(tokenizer_path())
    got = {r["doc_id"]: r for r in add_token_counts(odd, tokenizer_path()).collect()}
    for doc_id, text, *_ in ODD_ROWS:
        assert got[doc_id]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[doc_id]["n_bytes"] == len((text or "").encode())
    assert add_token_counts(empty, tokenizer_path()).count() == 0
    for text in ("it's  a 're <|endoftext|>\n\n x" * 40, "a" * 3000, " " * 999 + "b", "café 漢字 " * 99):
        expected = library.encode(text, add_special_tokens=False).ids
        assert vocabulary.encode(text).tolist() == expected
        assert count_spliced(vocabulary, text, 48, 24) == len(expected)


def test_packing(odd, empty, vocabulary):
    packed = pack_documents(odd.dropDuplicates(["doc_id"]), tokenizer_path()).toPandas()
    texts = {doc_id: text or "" for doc_id, text, *_ in ODD_ROWS if doc_id is not None}
    for doc_id, text in texts.items():
        pieces = packed[packed["doc_id"] == doc_id].sort_values("start")
        ids = [i for part in pieces["ids"] for i in part]
        assert ids == [*vocabulary.encode(text).tolist(), 0]
        assert set(pieces["doc_tokens"]) == {len(ids)}
    first = packed.iloc[0]
    assert first["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(first['ids'])}I", *first["ids"]))
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        size = int(sequence["length"].sum())
        assert size <= WINDOW and size & (size - 1) == 0  # full or a power of two: no padding
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
    assert pack_documents(empty, tokenizer_path()).count() == 0


def linked(texts, words, percent):
    """Components by comparing all pairs."""
    sets = {}
    for doc_id, text in texts:
        found = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        n = min(words, len(found))
        sets[doc_id] = {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if n else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if c == old else c for i, c in label.items()}
    return {(i, len(sets[i]), c) for i, c in label.items()}


@pytest.mark.parametrize("how", [Similarity(3, 90), Similarity(5, 80)])
def test_jaccard_components(spark, odd, empty, how):
    base = [f"w{i}" for i in range(120)]
    texts = [(100 + i, " ".join(base[: 60 + i])) for i in range(0, 60, 3)]
    for i in range(60):  # near copies with a few words changed, some beyond the threshold
        words = list(base)
        for k in range(i % 7):
            words[(i * 17 + k * 29) % 120] = f"v{i}x{k}"
        texts.append((200 + i, " ".join(words)))
    texts += [(i, t) for i, t, *_ in dict((r[0], r) for r in ODD_ROWS).values() if i is not None]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert set(map(tuple, jaccard_components(df, how).collect())) == linked(texts, how.words, how.percent)
    if how.words == 5:
        assert jaccard_components(odd, how).count() == len(ODD_ROWS)
        assert jaccard_components(empty, how).count() == 0


def test_sampled_segmentations(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    got = sample_segmentations(odd.dropDuplicates(["doc_id"]), path).toPandas()
    assert got["decodes"].all() and got["inclusion"].between(0, 1).all()
    assert got[got["doc_id"] == 1]["ids"].map(tuple).nunique() == 2
    assert len(got[got["doc_id"] == 4]) == 1  # an empty text has one segmentation
    assert sample_segmentations(empty, path).count() == 0
    model = PieceModel(path)
    # A piece weighs its rank to the power of -1.5.
    assert model.weights[model.pieces[1000]] == pytest.approx(1002**-1.5)
    # All segmentations of a short text come out once, and their probabilities add up.
    everything = model.sample(["thon"], 1000, [[1, 2]])[0]
    ways = {tuple(ids): log_p for ids, log_p, _ in everything}
    assert len(ways) == len(everything)
    many = model.sample(["ndst"] * 3000, 2, [[1, i] for i in range(3000)])
    assert all(tuple(a[0]) != tuple(b[0]) for a, b in many)
    assert many[7][0][1:] == model.sample(["ndst"], 2, [[1, 7]])[0][0][1:]  # whatever goes with it
    firsts = collections.Counter(tuple(first[0].tolist()) for first, _ in many)
    best, seen = firsts.most_common(1)[0]
    share = float(model.shares[model.known[chr(0x2581) + "ndst"]])
    assert seen / 3000 == pytest.approx(share, abs=0.04) and model.decode(best) == "ndst"
    # The others come first as often as their probability says, too.
    likely = model.sample(["ndst"], 1000, [[1, 2]])[0]
    for ids, log_p, _ in likely:
        assert firsts[tuple(ids.tolist())] / 3000 == pytest.approx(math.exp(log_p), abs=0.04)
    assert sum(math.exp(log_p) for _, log_p, _ in likely) == pytest.approx(1)


def test_main_text(spark):
    # Made-up pages.
    page = (
        "<html><body><div id='top-menu'><a href=/>Home</a></div><header><h1>Site</h1></header>"
        "<article><h1>A title</h1><p>First &amp; <b>bo</b>ld\n text.<p>Short.</article>"
        "<aside>Other news of the day</aside><div class='comments'><p>Great read!</div>"
        "<form><input>Sign up</form><script>var x = '</p>';</script><footer>(c)</footer>"
    )
    assert main_text(page) == "A title First & bold text. Short."
    soup = "<div><h2>T</h2><div>A long paragraph with many words in it.</div><div>Short.</div></div>"
    assert main_text(f"<body>{soup}<div><a>1</a><a>2</a></div>") == "T A long paragraph with many words in it. Short."
    df = spark.createDataFrame([(1, None, page), (1, "u", ""), (None, "u", None)], "page_id long, url string, html string")
    assert sorted(r["n_chars"] for r in extract_main_text(df).collect()) == [0, 0, 33]
    assert extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post tag-ads'>{}</article>",
        "<article class='hentry category-social'>{}</article>",
        "<div class='content has-sidebar'><article>{}</article><div class='sidebar'>Other news</div></div>",
        "<div class='content has-sidebar'>{}<div class='sidebar'><a>Other</a> <a>news</a></div></div>",
    ],
)
def test_articles_named_like_page_furniture(page):
    # Made-up pages.
    text = "<h1>A title</h1><p>A first paragraph with many words in it.</p><p>And a second one, as long as the first.</p>"
    html = "<body><div class='menu'><a>Home</a></div>" + page.format(text) + "<div class='ads'>Buy now</div>"
    assert main_text(html) == "A title A first paragraph with many words in it. And a second one, as long as the first."


@pytest.mark.parametrize("tag", ["section", "div"])
def test_article_in_sibling_regions(tag):
    # A made-up page.
    parts = [[f"Paragraph {i} of part {k} has quite a few words to read." for i in range(n)] for k, n in enumerate((13, 7))]
    body = "".join(f"<{tag}>" + "".join(f"<p>{p}</p>" for p in part) + f"</{tag}>" for part in parts)
    menu = "<ul>" + "<li><a href=/>Go</a></li>" * 9 + "</ul>"
    assert main_text(f"<body><div>{menu}</div><div>{body}</div></body>") == " ".join(parts[0] + parts[1])


ARTICLE = "<article><p>A long first paragraph with many words in it.</p><p>A second one, nearly as long as it is.</p></article>"
ARTICLE_TEXT = "A long first paragraph with many words in it. A second one, nearly as long as it is."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<html><head><title>T</title><meta charset=u>{}", ARTICLE_TEXT),
        ("<html><head><title>T</title><body>{}</body></html>", ARTICLE_TEXT),
        ("<body><form action=/><input name=q><div class=menu><a>Home</a></div>{}</form></body>", ARTICLE_TEXT),
        ("<body>{}<form><label>Your name and address</label><input></form></body>", ARTICLE_TEXT),
        ("<body>{}</body>".replace("{}", ARTICLE.replace("first", "<span class='share-price'>first</span>")), ARTICLE_TEXT),
        ("<body><article><div class='entry-header'><h1>Title</h1></div>{}</article></body>", f"Title {ARTICLE_TEXT}"),
        ("<body><main>{}<p class='hidden-xs'>The end.</p></main></body>", f"{ARTICLE_TEXT} The end."),
        ("<body><article><div class='related-posts'>More</div><div class='hidden'>Gone</div>{}</article></body>", ARTICLE_TEXT),
    ],
)
def test_ordinary_markup_keeps_the_article(html, text):
    article = ARTICLE.replace("article>", "section>") if "<article>" in html or "<main>" in html else ARTICLE
    assert main_text(html.replace("{}", article)) == text


def test_languages_without_any_labelled_text(spark, tmp_path):
    # Made-up tables: no rows at all, and a row without a language.
    for number, held in enumerate([[], [(1, "some words", None)]]):
        spark.createDataFrame(held, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/{number}/documents.parquet")
        found = document_languages(spark, f"{tmp_path}/{number}").collect()
        assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * len(held)
