"""Main text of web pages, with templates learnt per host.

Pages of one host share a template. Their element trees are laid over each
other: a slot is a text at a path of tags from the root, and a slot that
most articles of the host have is template, while text that varies is content.
All pages of a host count, with all their elements. Versions of one article
share its text without that text being template, so pages whose article has
the same title, its first heading, count once; without a title, those with the
same longest block of text do. Template text is dropped, inside what a page
marks as its article too, but for the title and unless nothing of the article
would be left. On pages without an article, so are the parts that their tags
or names mark as menus, headers, footers, notices, adverts, forms or reader
comments.
"""

from __future__ import annotations

import hashlib
import heapq
import html as markup
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from derivscreen.sources.tables import read_table

# Text is template when it stands in at least this many different articles of the host, and in most of them.
MIN_TEMPLATE_ARTICLES = 3

# Templates up to this size are sent to every task, so that pages stay where they are.
BROADCAST_BYTES = 32 << 20
# Stands in the slots of every page, so that its count is the number of articles.
PAGE_SLOT = 0

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
DROPPED = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)
# An opening tag of the key ends an open element of the values.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
# Words in an element's class, id or role that mark it as no part of the text.
MARKED = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "form header masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo "
    "related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Beside such words a marked one tells what a page has or how it is laid out, as in "has-sidebar" or "comment-open".
STATES = frozenset(
    "allowed closed count disabled enabled free has hidden hide is layout no not off on open show with without".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The header of these holds the title of the text.
TEXTS = frozenset("article content entry post story".split())
# Quotes count only around a whole value, so that a stray one does not hide the end of its tag.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>""", re.DOTALL
)
# For the rest of a page on which a quoted value has swallowed the last tag end.
_PLAIN_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)>|<[!?][^>]*>", re.DOTALL)
_TAG_START = re.compile(r"<[a-zA-Z/!?]")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_marked(names: str, tag: str, in_article: bool) -> bool:
    """Whether an element's class, id or role names it as no part of the text; each name is judged as a whole."""
    for name in names.split():
        words = {word.lower() for word in _WORDS.findall(name)}
        marks = words & MARKED
        if marks == {"header"} and (in_article or words & TEXTS):
            continue
        if marks and not words & STATES and (tag not in ("article", "main") or len(words) == 1):
            return True
    return False


@dataclass
class Element:
    """An element with its own text blocks and child elements, in page order."""

    tag: str
    dropped: bool = False
    article: bool = False
    children: list[Element | str] = field(default_factory=list)


def parse(page: str) -> Element:
    """Element tree of a page; omitted end tags are put in, unmatched ones ignored. Inline markup joins its block."""
    root = Element("")
    stack, text = [root], []
    open_tags: Counter[str] = Counter()

    def close_block() -> None:
        if text:
            joined = " ".join(markup.unescape("".join(text)).split())
            if joined:
                stack[-1].children.append(joined)
            text.clear()

    def leave() -> str:
        tag = stack.pop().tag
        open_tags[tag] -= 1
        return tag

    at, end, tags = 0, len(page), _TAG
    last_tag_end = page.rfind(">")
    while at < end:
        start = _TAG_START.search(page, at)
        found = None
        if start and (start.start() < last_tag_end or page.startswith("<!--", start.start())):
            found = tags.match(page, start.start())
            if found is None and tags is _TAG:
                tags = _PLAIN_TAG
                found = tags.match(page, start.start())
            if found is None:  # such as "</3": text
                text.append(page[at : start.end()])
                at = start.end()
                continue
        if found is None:
            text.append(page[at:])
            break
        text.append(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCK and tag not in DROPPED:
            continue
        close_block()
        if closing:
            while open_tags[tag] and leave() != tag:
                pass
            continue
        if tag in RAW:
            stop = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = stop.end() if stop else end
            continue
        if tag in BLOCK and stack[-1].tag == "p":
            leave()
        while stack[-1].tag in CLOSES.get(tag, ()):
            leave()
        names = " ".join(next(filter(None, group), "") for group in _NAMES.findall(attributes))
        article = tag in ("article", "main") or "main" in names.split()
        # An article may have a header of its own, with its title.
        parent = stack[-1]
        marked = tag not in ("html", "body") and is_marked(names, tag, parent.article)
        dropped = parent.dropped or marked or (tag in DROPPED and not (tag == "header" and parent.article))
        element = Element(tag, dropped, (parent.article or article) and not dropped)
        parent.children.append(element)
        if tag not in VOID:
            stack.append(element)
            open_tags[tag] += 1
    close_block()
    return root


def blocks(page: str) -> Iterator[tuple[str, Element, int]]:
    """Text blocks in page order, each with its element and its slot, a hash of the element's path and the text.

    Every element comes before its blocks, with an empty text.
    """
    root = parse(page)
    stack: list[tuple[Element | str, Element, bytes]] = [(child, root, b"") for child in reversed(root.children)]
    while stack:
        node, parent, path = stack.pop()
        if isinstance(node, Element):
            path = _digest(path, f"<{node.tag}")
            yield "", node, PAGE_SLOT
            stack += [(child, node, path) for child in reversed(node.children)]
        else:
            yield node, parent, int.from_bytes(_digest(path, f"\n{node}"), "big", signed=True)


def _digest(path: bytes, step: str) -> bytes:
    return hashlib.blake2b(path + step.encode(errors="replace"), digest_size=8).digest()


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """Text blocks of a page's articles, or of the whole page if none is marked, without the template's slots."""
    if not page:
        return ""
    articles: list[tuple[str, bool]] = []
    others: list[str] = []
    has_article = has_title = False
    for text, element, slot in blocks(page):
        has_article |= element.article
        if not text:
            continue
        if element.article:
            is_title = element.tag in HEADINGS and not has_title
            has_title |= is_title
            articles.append((text, slot in template and not is_title))
        elif not element.dropped and slot not in template:
            others.append(text)
    if has_article:
        return "\n".join([text for text, constant in articles if not constant] or [text for text, _ in articles])
    return "\n".join(others)


def page_slots(page: str) -> tuple[list[int], int, int, int]:
    """Slots of a page, then hash and slot of the text that its article is known by, and the hash of another.

    These are the article's title, or else its two longest texts; those of the
    whole page without dropped parts if no article is marked.
    """
    slots, articles, others, title = {PAGE_SLOT}, {}, {}, ""
    for text, element, slot in blocks(page):
        if text:
            slots.add(slot)
            if element.article:
                articles[text] = slot
                if element.tag in HEADINGS:
                    title = title or text
            elif not element.dropped:
                others[text] = slot
    texts = articles or others
    known_by = [title, title] if title else heapq.nlargest(2, texts, key=lambda text: (len(text), text)) + ["", ""]
    first, second = (int.from_bytes(_digest(b"", text), "big", signed=True) for text in known_by[:2])
    return list(slots), first, texts.get(known_by[0], PAGE_SLOT), second


def _slot_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        columns = zip(*map(page_slots, batch.column(1).to_pylist()), strict=True) if batch.num_rows else [[]] * 4
        arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["host", "slots", "first", "first_slot", "second"])


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)`` of the hosts that have one, from ``pages(host, html)``.

    A slot is counted once for each article it stands in. Without a title, an
    article is known by its longest text, or by the second longest where the
    slot is that text.
    """
    slots = pages.where("html is not null").select("host", "html").mapInArrow(
        _slot_rows, "host string, slots array<long>, first long, first_slot long, second long"
    )
    article = F.when((F.col("slot") == F.col("first_slot")) & (F.col("slot") != PAGE_SLOT), F.col("second"))
    counts = (
        slots.select("host", "first", "first_slot", "second", F.explode("slots").alias("slot"))
        .select("host", "slot", article.otherwise(F.col("first")).alias("article"))
        .distinct()
        .groupBy("host", "slot")
        .agg(F.count("*").alias("n"))
        .where((F.col("n") >= MIN_TEMPLATE_ARTICLES) | (F.col("slot") == PAGE_SLOT))
        .checkpoint()
    )
    n_articles = counts.where(F.col("slot") == PAGE_SLOT).select("host", F.col("n").alias("n_articles"))
    return (
        counts.where(F.col("slot") != PAGE_SLOT)
        .join(n_articles, "host")
        .where("2 * n > n_articles")
        .groupBy("host")
        .agg(F.collect_list("slot").alias("template"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages(page_id, url, html)``.

    Null and empty pages give an empty text. Pages without a url share a template of their own.
    """
    rows = pages.select("page_id", "url", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)", 1)).alias("host"), "html")
    templates = host_templates(rows.select("host", "html")).checkpoint()
    size = templates.agg(F.sum(F.octet_length("host") + 8 * F.size("template"))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        templates = F.broadcast(templates)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages_, templates_ = batch.column("html").to_pylist(), batch.column("template").to_pylist()
            texts = [main_text(page, frozenset(template or ())) for page, template in zip(pages_, templates_, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    return rows.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        extract, "page_id long, url string, text string"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
