"""Main text of web pages, with the template of each site removed.

A page is parsed into its blocks of text. A site's template shows in its repetition: element subtrees
of the whole page are hashed, the hashes are counted per host, and subtrees that recur on many pages of
the host are deleted. Pages with the same main text count as one, since sites do print the same article
twice. Neither a marked article nor an element around it is ever deleted as a whole, and headings, list
items and table cells inside it only go with the larger part that they belong to. What a site prints on
one page alone, or differently on each, goes by other signs: parts that are never article text (menus,
headers, footers, sidebars, forms, scripts, styles, adverts, notices, comments) by their tag or by the names
in their class, id or role, and, if a page marks its article, all that lies outside.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homesift.llm.common import read_table, saved
from homesift.operators.relational import broadcast_if_small

MIN_TEMPLATE_PAGES = 5
MIN_TEMPLATE_SHARE = 0.3

RAW_TAGS = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "object", "canvas"}
DROPPED_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", *RAW_TAGS}
ARTICLE_TAGS = {"article", "main"}
# Inside an article these say nothing on their own: many articles have a heading "Summary" or a cell "0".
PART_TAGS = {
    "caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "summary", "tbody", "td", "tfoot", "th",
    "thead", "tr",
}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK_TAGS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li",
    "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Names in class, id or role that mark parts which are not article text. A name must consist of these
# words, alone or with words for a place or shape: "sidebar-left" is a sidebar, "with-sidebar" is not.
DROPPED_WORD = (
    r"(?:ads?|adverts?|advertisements?|advertising|banners?|sponsor(?:ed)?|promos?|nav(?:bar|igation)?|menus?"
    r"|breadcrumbs?|side[_-]?bars?|footers?|(?:site|page)[_-]?headers?|cookies?|consent|notices?|gdpr|popups?|modals?"
    r"|newsletters?|subscribe|signup|login|search|share|sharing|social|related|recommended|comments?|disqus|respond"
    r"|repl(?:y|ies)|complementary|contentinfo|dialog|alert)")
PLACE_WORD = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|container|content|form|global|icons?|inner|items?|left|links?|list"
    r"|main|media|mobile|outer|page|panel|posts?|primary|right|secondary|section|site|slot|stories|top|unit|widget"
    r"|wrap(?:per)?|[0-9]+)")
DROPPED_NAME = re.compile(
    rf"(?<!\S)(?:{PLACE_WORD}[_-]+)*{DROPPED_WORD}(?:[_-]+(?:{DROPPED_WORD}|{PLACE_WORD}))*(?!\S)", re.IGNORECASE)
# The id of these is a link target made from their text.
LINK_TARGET_TAGS = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)|<[!?][^>]*(?:>|$)", re.DOTALL)
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
SPACES = re.compile(r"\s+")

BLOCKS = "array<struct<text:string,extra:boolean>>"
SUBTREES = "array<struct<hash:long,first:int,end:int>>"
# (text, whether inside the article, whether dropped by a tag or name)
Block = tuple[str, bool, bool]
# (hash, first block, end)
Subtree = tuple[int, int, int]


class _Element:
    __slots__ = ("tag", "dropped", "article", "holds_article", "first_block", "dropped_at", "has_text", "shape")

    def __init__(self, tag: str, dropped: bool, article: bool, first_block: int, dropped_at: int | None = None):
        self.tag, self.dropped, self.article, self.first_block = tag, dropped, article, first_block
        self.dropped_at = dropped_at
        self.holds_article = tag in ARTICLE_TAGS
        self.has_text = dropped
        self.shape = [tag]


def _stable_hash(value: str) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(value) - (1 << 63)


def page_blocks(source: str) -> tuple[list[Block], list[Subtree]]:
    """The text blocks of a page and the element subtrees that hold them.

    An element that holds the marked article is kept whatever its tag or name. That shows only
    after it was opened, so such a page is parsed again with these elements kept.
    """
    blocks, subtrees, around = _parse_page(source, frozenset())
    if around and not any(inside and not dropped for _, inside, dropped in blocks):
        blocks, subtrees, _ = _parse_page(source, around)
    return blocks, subtrees


def _parse_page(source: str, kept: frozenset[int]) -> tuple[list[Block], list[Subtree], frozenset[int]]:
    """Blocks, subtrees, and the places of the dropped elements around the article: <main>, or else the first <article>.

    Elements at the places in ``kept`` are not dropped.
    """
    blocks: list[Block] = []
    subtrees: list[Subtree] = []
    around: dict[str, frozenset[int]] = {}
    stack = [_Element("", False, False, 0)]
    open_tags: Counter[str] = Counter()
    words: list[str] = []
    dropped_words: list[str] = []

    def end_block() -> None:
        for part in (words, dropped_words):
            text = SPACES.sub(" ", "".join(part)).strip()
            part.clear()
            if text:
                blocks.append((text, stack[-1].article, part is dropped_words))
                stack[-1].has_text |= part is words
                stack[-1].shape.append(text)

    def close() -> None:
        element = stack.pop()
        outermost = element.dropped and not stack[-1].dropped
        text = SPACES.sub(" ", "".join(dropped_words)).strip() if outermost else ""
        if text:
            blocks.append((text, element.article, True))
            element.shape.append(text)
            dropped_words.clear()
        open_tags[element.tag] -= 1
        shape = " ".join(element.shape)
        value = _stable_hash(shape)
        # Long shapes are passed on as a hash, so that deep nesting costs no more than its length. What a
        # dropped part says does not tell the elements around it apart.
        around_it = element.tag if outermost else shape if len(shape) < 40 else str(value)
        stack[-1].shape.append(f"({around_it})")
        stack[-1].holds_article |= element.holds_article
        stack[-1].has_text |= element.has_text and not outermost
        whole = outermost or (element.tag in BLOCK_TAGS and element.has_text and not (element.article and element.tag in PART_TAGS))
        if whole and not element.holds_article and len(blocks) > element.first_block:
            subtrees.append((value, element.first_block, len(blocks)))

    place, n = 0, len(source)
    while place < n:
        match = MARKUP.search(source, place)
        start = match.start() if match else n
        if start > place:
            (dropped_words if stack[-1].dropped else words).append(html.unescape(source[place:start]))
        if not match:
            break
        place = match.end() if match.end() > start else start + 1
        tag = match[2] and match[2].lower()
        if not tag:
            continue
        if match[1]:
            if open_tags[tag]:
                if tag in BLOCK_TAGS:
                    end_block()
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag in VOID_TAGS:
            if tag == "hr":
                end_block()
            elif tag == "br":
                (dropped_words if stack[-1].dropped else words).append(" ")
            continue
        if tag in BLOCK_TAGS:
            end_block()
            while stack[-1].tag == "p" or (tag == "li" and stack[-1].tag == "li") or (
                    len(stack) > 1 and stack[-1].tag not in BLOCK_TAGS | DROPPED_TAGS and open_tags["p"]):
                close()
        if tag in RAW_TAGS:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(source, place)
            place = end.end() if end else n
            continue
        names = " ".join(a or b or c for kind, a, b, c in NAMES.findall(match[3]) if not (
            kind.lower() == "id" and tag in LINK_TARGET_TAGS)) if match[3] else ""
        drops = start not in kept and ((tag in DROPPED_TAGS and not (tag == "header" and stack[-1].article)) or (
            tag not in ("html", "body", "article", "main") and bool(names and DROPPED_NAME.search(names))))
        dropped = stack[-1].dropped or drops
        if tag in ARTICLE_TAGS and dropped and tag not in around:
            around[tag] = frozenset(e.dropped_at for e in stack if e.dropped_at is not None)
        if match[3].rstrip().endswith("/") and tag not in BLOCK_TAGS:
            continue
        open_tags[tag] += 1
        stack.append(_Element(tag, dropped, stack[-1].article or tag in ARTICLE_TAGS, len(blocks), start if drops else None))
    end_block()
    while len(stack) > 1:
        close()
    return blocks, subtrees, around.get("main") or around.get("article") or frozenset()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_type = pa.list_(pa.struct([("text", pa.string()), ("extra", pa.bool_())]))
    subtree_type = pa.list_(pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        pages = [page_blocks(source.as_py() or "") for source in batch["html"]]
        texts = []
        for blocks, _ in pages:
            # A marked article makes everything outside it superfluous.
            marked = any(inside and not dropped for _, inside, dropped in blocks)
            texts.append([{"text": text, "extra": dropped or (marked and not inside)} for text, inside, dropped in blocks])
        subtrees = [[dict(zip(("hash", "first", "end"), subtree, strict=True)) for subtree in found] for _, found in pages]
        yield pa.record_batch([batch["page"], batch["url"], pa.array(texts, block_type), pa.array(subtrees, subtree_type)],
                              names=["page", "url", "blocks", "subtrees"])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, even where ``use`` reads it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def main_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", source: str = "html",
               templates_only: bool = False) -> DataFrame:
    """``page``, ``url`` and ``text``: the blocks of the main text of each page, one per line.

    A null or empty page has an empty text. A null URL is a host of its own. Repeated rows are
    kept; columns other than the three named ones are left out. White space inside a block becomes one
    space and character references are decoded. With ``templates_only``, tags, names and article marks
    drop nothing, so that the texts hold all that does not recur on the site.
    """
    page_type = pages.schema[page_id].dataType.simpleString()
    parsed = saved(pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"), F.col(source).alias("html"))
                   .mapInArrow(_parse, f"page {page_type}, url string, blocks {BLOCKS}, subtrees {SUBTREES}"), "page-blocks")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]*:?//([^/?#]*)", 1))
    parsed = parsed.withColumn("host", host)
    content = F.xxhash64(F.transform(F.filter("blocks", lambda b: ~b["extra"]), lambda b: b["text"])).alias("content")
    subtrees = parsed.select("host", content, F.explode(F.array_distinct("subtrees.hash")).alias("subtree"))
    texts_of_host = parsed.select("host", content).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    template = broadcast_if_small(saved(
        subtrees.distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= MIN_TEMPLATE_PAGES).join(texts_of_host, "host")
        .where(F.col("n") >= MIN_TEMPLATE_SHARE * F.col("texts"))
        .groupBy("host").agg(F.collect_list("subtree").alias("template")), "page-templates"))
    recurring = F.array_intersect("subtrees.hash", F.coalesce("template", F.array().cast("array<long>")))
    deleted = _once(recurring, lambda hashes: F.filter("subtrees", lambda s: F.array_contains(hashes, s["hash"])))
    kept = _once(deleted, lambda parts: F.filter("blocks", lambda b, i: ~(b["extra"] & F.lit(not templates_only)) & ~F.exists(
        parts, lambda s: (s["first"] <= i) & (i < s["end"]))))
    return parsed.join(template, "host", "left").select(
        "page", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = main_texts(read_table(spark, tables_dir, "pages"))
    return texts.select(F.col("page").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
