"""The main text of a web page, found by composite text density.

Every block element of the page gets a density: its characters per tag, raised
where few of them are links and lowered where many are. The element whose
children have the largest sum of densities holds the article. If it lies in an
article or main element, that element is the article. Otherwise the lowest density
along the path from there up to the body is the threshold at which a neighbouring
element, or text that stands beside it, belongs to the article too.

Page furniture (menus, forms, adverts, comments and the like, known by tag or by a
class, id or role that says nothing else) is measured like the rest, so that it
lowers the threshold as it should, but never returned.

Defined cases: a null or empty page gives an empty text; markup that breaks off
or never closes is read as far as it goes; a page without any element is one
block. Time and memory grow with the length of the page, whatever its markup.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run along in a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose content is not shown as text.
UNSEEN = frozenset("audio button canvas dialog head iframe noscript object script select style svg template textarea title video".split())
# Elements that are never part of an article.
FURNITURE = frozenset("aside footer form menu nav".split())
# Words that name page furniture in a class, id or role, and words that may stand beside them there.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus footer masthead menu modal nav navbar navigation"
    " newsletter notice popup promo related respond share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons col column container content desktop form global group header icons inner item items layer left link links list main mobile outer overlay page panel post"
    " posts primary right row secondary section site slot small sticky stories text thread top unit widget widgets wide wrap wrapper".split()
)
# What a start tag closes when it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
UNFINISHED = re.compile(r"<(?:/?[a-zA-Z]|!--)")  # a tag or comment that the page breaks off in
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class LinkText(str):
    """Text inside a link."""


class Block:
    """A block element: texts and blocks in page order, and what its subtree holds."""

    __slots__ = ("tag", "parent", "furniture", "items", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: "Block | None", furniture: bool = False):
        self.tag, self.parent, self.items = tag, parent, []
        self.furniture = furniture or parent is not None and parent.furniture
        self.chars = self.link_chars = self.link_tags = 0
        self.tags, self.density = 1, 0.0


class PageReader(HTMLParser):
    """Builds the tree of blocks. Elements within a line count as tags of their block and are not kept open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Block("body", None)
        self.blocks = [self.root]
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}  # of the open blocks, by tag
        self.unseen: Counter[str] | None = None  # tags opened in an element that is not shown
        self.link: int | None = None  # how many blocks were open when the current link began

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen is not None:
            self.unseen[tag] += tag not in VOID
            return
        if tag in ("html", "body"):
            return
        if tag in UNSEEN:
            self.unseen = Counter([tag])
            return
        if tag in INLINE or tag in VOID:
            self.at.tags += 1
            if tag in VOID:
                self.at.items.append(" ")
            elif tag == "a":
                self.link = len(self.open)
                self.at.link_tags += 1
            return
        for closed in CLOSES.get(tag, ()):
            self._close(closed, within=("ul", "ol", "dl", "table"))
        self._close("p", within=("table", "td"))
        block = Block(tag, self.at, self._is_furniture(tag, attrs))
        self.at.items.append(block)
        self.blocks.append(block)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(block)
        self.at = block

    def _is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        inside = self.places.get("article") or self.places.get("main")
        if tag in FURNITURE or tag == "header" and not inside:
            return True
        if tag in ("article", "main") and not inside:
            return False
        for name, value in attrs:
            if name == "hidden":
                return True
            if name in ("class", "id", "role") and value:
                for part in value.split():
                    words = {w.lower() for w in WORDS.findall(part) if len(w) > 1}
                    if not FURNITURE_WORDS.isdisjoint(words) and words <= FURNITURE_WORDS | LAYOUT_WORDS:
                        return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if self.unseen is not None:
            if self.unseen[tag]:
                self.unseen[tag] -= 1
                if not self.unseen.total() or tag in UNSEEN and not any(self.unseen[t] for t in UNSEEN):
                    self.unseen = None
                return
            if not self.places.get(tag):
                return
            self.unseen = None  # an element around it ends
        if tag == "br":
            self.at.items.append(" ")
        elif tag == "a":
            self.link = None
        self._close(tag)

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost open block of that name, and all in it, unless one of within lies between."""
        places = self.places.get(tag)
        if not places or any(self.places[t][-1] > places[-1] for t in within if self.places.get(t)):
            return
        for _ in range(len(self.open) - places[-1]):
            self.places[self.open.pop().tag].pop()
        self.at = self.open[-1]
        if self.link is not None and self.link > len(self.open):
            self.link = None

    def handle_data(self, data: str) -> None:
        if self.unseen is None:
            self.at.items.append(data if self.link is None else LinkText(data))
            n = len(data.strip())
            self.at.chars += n
            if self.link is not None:
                self.at.link_chars += n


def composite_density(block: Block, link_share: float) -> float:
    """Characters per tag, adjusted for links; link_share is that of the whole body."""
    if not block.chars:
        return 0.0
    plain, linked = max(block.chars - block.link_chars, 1), max(block.link_chars, 1)
    base = math.log(block.chars / plain * linked + link_share * block.chars + math.e)
    return block.chars / block.tags * math.log(max(block.chars / linked * block.tags / max(block.link_tags, 1), 1.0)) / math.log(base)


def loose_text(items: list[str]) -> Block:
    """Text that stands beside blocks, as a block of its own."""
    block = Block("", None)
    block.items, block.chars = items, sum(len(t.strip()) for t in items)
    block.link_chars = sum(len(t.strip()) for t in items if isinstance(t, LinkText))
    return block


def neighbours(parent: Block) -> Iterator[Block]:
    """The parent's blocks, and the texts between them as blocks, in page order."""
    for is_text, items in groupby(parent.items, lambda item: isinstance(item, str)):
        if is_text:
            yield loose_text(list(items))
        else:
            yield from items


def article_blocks(root: Block, blocks: list[Block]) -> list[Block]:
    """The elements that make up the article, in page order."""
    for block in reversed(blocks[1:]):
        for total in ("chars", "tags", "link_chars", "link_tags"):
            setattr(block.parent, total, getattr(block.parent, total) + getattr(block, total))
    link_share = root.link_chars / max(root.chars, 1)
    sums = dict.fromkeys(map(id, blocks), 0.0)
    for block in blocks:
        block.density = composite_density(block, link_share)
        if block.parent is not None and not block.furniture:
            sums[id(block.parent)] += block.density
    best = max(blocks, key=lambda b: sums[id(b)])
    path, at = [best], best
    while at.parent is not None:
        at = at.parent
        path.append(at)
    for tag in ("article", "main"):
        around = [b for b in path if b.tag == tag]
        if around:
            return around[-1:]
    threshold = min(b.density for b in path)
    chosen = [best]
    for child, parent in zip(path, path[1:]):
        before, after = [], []
        side = before
        for b in neighbours(parent):
            if b is child:
                side = after
            elif b.chars and not b.furniture:
                density = b.density if b.tag else composite_density(b, link_share)
                if density >= threshold or b.tag in ("h1", "h2", "h3"):
                    side.append(b)
        chosen = before + chosen + after
    return chosen


def block_texts(block: Block) -> Iterator[str]:
    """The texts of an element without furniture, a new one wherever a block element begins or ends."""
    parts: list[str] = []
    stack = [iter(block.items)]
    while stack:
        item = next(stack[-1], None)
        if isinstance(item, str):
            parts.append(item)
            continue
        yield "".join(parts)
        parts = []
        if item is None:
            stack.pop()
        elif not item.furniture:
            stack.append(iter(item.items))


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, one to a line."""
    reader = PageReader()
    reader.feed(html or "")
    if UNFINISHED.match(reader.rawdata):
        reader.rawdata = ""
    reader.close()
    lines = (" ".join(text.split()) for block in article_blocks(reader.root, reader.blocks) for text in block_texts(block))
    return "\n".join(filter(None, lines))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each page."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [main_text(html.as_py()) for html in rows["html"]]
                yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(extracted, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
