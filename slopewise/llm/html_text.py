"""Main text of web pages from parser events and smoothed text-to-tag ratios."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewise.llm.batches import in_small_batches, slices_by_size

# Elements whose text never belongs to the article.
SKIPPED = set(
    "head script style noscript template nav footer aside button select textarea "
    "menu dialog iframe object svg math canvas audio video".split()
)
# Words in the class, id or role of an element that mark page furniture, unless it is within
# a sentence, is or holds an article, or holds much text for few tags.
FURNITURE = set(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "consent contentinfo cookie cookies copyright disclaimer disqus footer header hidden login "
    "masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "related search share sharing sidebar signup skip social sponsor sponsored subscribe tags "
    "toolbar widget".split()
)
# Words that name parts of an article too, as in entry-header or hidden-xs.  Within an
# article they mark page furniture only as a whole class name.
ARTICLE_PARTS = {"header", "hidden"}
# What may stand in a page's head.  Any other element ends it, also without an end tag.
HEAD_PARTS = set("head title base link meta style script noscript template".split())
REGIONS = {"html", "body", "main", "article", "section", "div", "td", "header"}
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# Width of the Gaussian over neighbouring blocks, in blocks.
SIGMA = 1.0
# An element named like page furniture is large when it holds this share of the page's text.
LARGE_SHARE = 0.5
# Share of the dense text that shows which of a page's article elements to take.
REGION_SHARE = 0.6


class BlockParser(HTMLParser):
    """Collects a page's blocks outside of page furniture: text, tags in it, enclosing regions."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, tuple[int, ...]]] = []
        self.stack: list[tuple[str, bool, bool]] = []
        # Open elements named like page furniture, those around each block, and those
        # that hold an article.
        self.named: list[tuple[int, str]] = []
        self.named_around: list[tuple[int, ...]] = []
        self.with_article: set[int] = set()
        self.n_named = 0
        self.regions: list[tuple[int, str]] = []
        self.names: dict[int, str] = {}
        self.skipped = self.tags = 0
        self.parts: list[str] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((text, self.tags, tuple(n for n, _ in self.regions)))
            self.named_around.append(tuple(n for n, _ in self.named))
            self.tags = 0
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD_PARTS and any(open_tag == "head" for open_tag, *_ in self.stack):
            self.handle_endtag("head")
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        skip = tag in SKIPPED or tag == "header" and not self._inside("article", "main")
        # Some sites put a form around the whole page, so a form is judged like a named element.
        named = tag == "form"
        for name, value in attrs:
            if name in ("class", "id", "role") and value and tag not in INLINE | {"html", "body", "article", "main"}:
                words = set(re.split(r"[^a-z]+", value.lower()))
                if self._inside("article", "main"):
                    words -= ARTICLE_PARTS.difference(value.lower().split())
                named |= not FURNITURE.isdisjoint(words)
            skip |= name == "hidden"
        if tag in ("article", "main") and not skip and not self.skipped:
            self.with_article.update(n for n, _ in self.named)
        if skip or named or tag in REGIONS or self.skipped or any(tag == t for _, t in self.named):
            self.end_block()
            self.stack.append((tag, skip, named))
            self.skipped += skip
            if named:
                self.named.append((self.n_named, tag))
                self.n_named += 1
            if tag in REGIONS:
                self.names[len(self.names)] = tag
                self.regions.append((len(self.names) - 1, tag))

    def _inside(self, *tags: str) -> bool:
        return any(tag in tags for _, tag in self.regions)

    def article_blocks(self) -> list[tuple[str, int, tuple[int, ...]]]:
        """The blocks outside of forms and of elements that are page furniture by name.

        Of large elements with such a name, only those are furniture that have less
        text for their tags than the rest of the page.
        """
        held: dict[int, list[int]] = defaultdict(lambda: [0, 0])
        for (text, tags, _), around in zip(self.blocks, self.named_around):
            for n in around:
                held[n][0] += len(text)
                held[n][1] += tags
        size, tags = sum(len(b[0]) for b in self.blocks), sum(b[1] for b in self.blocks)
        furniture = {
            n
            for n, (own, own_tags) in held.items()
            if n not in self.with_article
            and (own < LARGE_SHARE * size or own * (tags - own_tags) < (size - own) * own_tags)
        }
        return [b for b, around in zip(self.blocks, self.named_around) if furniture.isdisjoint(around)]

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        if any(open_tag == tag for open_tag, *_ in self.stack):
            closed = None
            while closed != tag:
                self.end_block()
                closed, skip, named = self.stack.pop()
                self.skipped -= skip
                if named:
                    self.named.pop()
                if closed in REGIONS:
                    self.regions.pop()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)


def dense_blocks(ratios: np.ndarray) -> np.ndarray:
    """Which blocks lie in dense text: smoothed ratios split in two clusters by a threshold."""
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]
    smooth = np.log1p(np.convolve(ratios, kernel)[reach:-reach] / weight)
    threshold = smooth.mean()
    for _ in range(20):
        high = smooth >= threshold
        if high.all():
            break
        moved = (smooth[high].mean() + smooth[~high].mean()) / 2
        if moved == threshold:
            break
        threshold = moved
    return smooth >= threshold


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space.

    Blocks with much text for few tags, after smoothing over their neighbours,
    show where the article is.  The article element that holds most of that text
    or, without one, the smallest region around all of it is then taken whole, so
    short paragraphs and headings stay.
    """
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.article_blocks()
    if not blocks:
        return ""
    texts, tags, regions = zip(*blocks)
    sizes = np.array([len(t) for t in texts], float)
    dense = dense_blocks(sizes / np.maximum(1, tags)) * sizes
    held: dict[int, float] = defaultdict(float)
    for size, inside in zip(dense.tolist(), regions):
        for region in inside:
            held[region] += size
    chosen = max((r for r in held if held[r] >= REGION_SHARE * dense.sum()), default=None)
    around = next((inside for inside in regions if chosen in inside), ())
    around = around[: around.index(chosen) + 1] if around else ()
    article = next((r for r in around if parser.names[r] in ("article", "main")), None)
    if article is None:
        around = os.path.commonprefix([inside for size, inside in zip(dense.tolist(), regions) if size])
        if not around:
            return " ".join(texts)
        # A lone paragraph in an element of its own belongs with its neighbours.
        inner = [r for r in around if parser.names[r] not in ("html", "body")]
        several = [r for r in inner if sum(r in inside for inside in regions) > 1]
        article = (several or inner or around)[-1]
    return " ".join(t for t, inside in zip(texts, regions) if article in inside)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    A null or empty page, and one without an article, gives an empty text.  The
    whole page is read, however long or broken its markup.  Repeated rows are
    read alike, other columns are ignored, an empty table gives an empty result.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_size(batches, "html"):
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                ["page_id", "url", "text"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return (
        in_small_batches(pages)
        .select("page_id", "url", "html")
        .mapInArrow(extracted, f"page_id {kind}, url string, text string")
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
