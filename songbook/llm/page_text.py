"""Extract the main text of web pages.

A page is cut into blocks, the stretches of text between block-level tags, and the blocks
are labelled in two passes:

1. Blocks in menus, adverts, forms and the like, and blocks that are mostly links, are
   boilerplate.  Long blocks with many stop words are prose and are kept; long blocks
   with few are boilerplate unless they stand in the article element.
2. What is left, mostly short blocks, takes the label of the nearest decided neighbours.
   The edges of an article element count as kept, those of the page as boilerplate.
   Boilerplate elements inside an article don't count as neighbours.

Pages are independent of each other, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songbook.llm.tables import pages
from songbook.session import ship_package

#: Blocks of fewer characters are too short to judge by their words.
SHORT_CHARS = 70
#: Prose has at least this share of stop words.
MIN_STOP_WORDS = 0.3
#: Blocks with a larger share of their characters in links are boilerplate.
MAX_LINK_SHARE = 0.2

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """
    a about after all an and any are as at be been but by can for from had has have he her his i if in is it its
    more not of on one or our out she so that the their them there they this to was we were what when which who will
    with would you your
    à au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus
    pour qu que qui sa se ses son sont sur tout un une vous
    aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es für hat
    ich im in ist mit nach nicht noch oder sich sie sind so über um und von vor war wie wird zu zum zur
    al como con de del el ella en era es esta este la las lo los más me mi muy no o para pero por que se ser si sin
    su sus también un una y ya
    """.split()
)

#: Elements whose content is markup, code or input, not text.
UNREAD = "script|style|template|textarea|title|noscript|iframe|object|svg|math|select|button"
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't interrupt a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Blocks of text; other block-level elements hold blocks.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr caption figcaption pre blockquote hr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(["article", "main"])

BOILERPLATE_ELEMENTS = frozenset("nav aside footer form menu dialog".split())
BOILERPLATE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
#: Words in class names and ids that mark boilerplate.
BOILERPLATE_NAMES = frozenset(
    """
    ad ads adsbygoogle advert advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments
    consent cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    pager pagination paywall popup promo promoted promotion recommended related replies reply respond share sharing
    sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget
    """.split()
)
#: A name such as "has-sidebar" describes what is inside, not the element.
DESCRIBES_CONTENT = frozenset("has hide no show with without".split())

MARKUP = re.compile(
    rf"""
    <!--.*?(?:-->|\Z)
    | <(?P<unread>{UNREAD})\b[^>]*> .*? (?:</(?P=unread)\b[^>]*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/<>]*) (?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+) >
    | <[a-z/!?][^<>]*>
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Element:
    """An open element: whether its text is boilerplate, its article and the element that holds its blocks."""

    tag: str
    boilerplate: bool = False
    article: int = 0
    holder: int = 0


@dataclass
class Block:
    place: Element
    heading: bool = False
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""
    kept: bool | None = None


def marks_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's tag, role, class, id or visibility says that it isn't main text."""
    if tag in BOILERPLATE_ELEMENTS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body"):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "role" and value.lower() in BOILERPLATE_ROLES:
            return True
        if name == "style" and HIDDEN_STYLE.search(value):
            return True
        if name in ("class", "id"):
            for label in value.split():
                parts = [part.lower() for part in NAME_PART.findall(label)]
                if parts and parts[0] not in DESCRIBES_CONTENT and not BOILERPLATE_NAMES.isdisjoint(parts):
                    return True
                if "header" in parts and not in_article:
                    return True
    return False


def cut_blocks(html: str) -> list[Block]:
    """The page's blocks with text, in order."""
    stack = [Element("")]
    still_open: Counter[str] = Counter()
    blocks = [Block(stack[0])]
    n_elements = at = links = 0

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            blocks[-1].pieces.append(text)
            blocks[-1].link_chars += len("".join(text.split())) if links else 0

    def close(tag: str) -> None:
        nonlocal links
        while still_open[tag]:
            gone = stack.pop().tag
            still_open[gone] -= 1
            links -= gone == "a"
            if gone == tag:
                break

    for markup in MARKUP.finditer(html):
        add(html[at : markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag:
            continue
        inline = tag in INLINE
        if markup["end"]:
            close(tag)
        else:
            if not inline:
                close("p")
            if tag == "a":
                close("a")
            if tag not in VOID:
                n_elements += 1
                outer = stack[-1]
                article = outer.article or (n_elements if tag in ARTICLE else 0)
                boilerplate = outer.boilerplate or marks_boilerplate(tag, markup["attributes"], bool(outer.article))
                holder = outer.holder if inline or tag in TEXT_BLOCKS else n_elements
                stack.append(Element(tag, boilerplate, article, holder))
                still_open[tag] += 1
                links += tag == "a"
        if tag == "br":
            add(" ")
        elif not inline or stack[-1].boilerplate != blocks[-1].place.boilerplate:
            blocks.append(Block(stack[-1], tag in HEADINGS and not markup["end"]))
    add(html[at:])
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return [block for block in blocks if block.text]


def first_label(block: Block) -> bool | None:
    """True for prose, False for boilerplate, None where the block alone doesn't tell."""
    n_chars = len(block.text.replace(" ", ""))
    if block.place.boilerplate or block.link_chars > MAX_LINK_SHARE * n_chars:
        return False
    if len(block.text) < SHORT_CHARS:
        return None
    words = [w for w in re.split(r"[\W\d_]+", block.text.lower()) if w]
    if words and sum(w in STOP_WORDS for w in words) >= MIN_STOP_WORDS * len(words):
        return True
    return None if block.place.article else False


def inherited_label(block: Block, before: tuple[int, Block | None], after: tuple[int, Block | None]) -> bool:
    """The label of the nearest decided neighbours, each given with its distance; None is an edge."""
    edge = block.place.article > 0
    (far_before, previous), (far_after, following) = before, after
    labels = [neighbour.kept if neighbour else edge for neighbour in (previous, following)]
    if labels[0] == labels[1]:
        return labels[0]
    beside = [bool(neighbour) and neighbour.place.holder == block.place.holder for neighbour in (previous, following)]
    if beside[0] != beside[1]:
        return labels[beside.index(True)]
    if far_before != far_after:
        return labels[far_before > far_after]
    return edge or block.heading


def main_text(html: str) -> str:
    """The blocks of a page that belong to its main text, one a line."""
    blocks = cut_blocks(html)
    for block in blocks:
        block.kept = first_label(block)
    neighbours: list[list[tuple[int, Block | None]]] = []
    for ordered in (blocks, blocks[::-1]):
        found, last, distance = [], None, 1
        for i, block in enumerate(ordered):
            if i and ordered[i - 1].place.article != block.place.article and (block.place.article or last is None):
                last, distance = None, 1
            found.append((distance, last))
            if block.place.article and block.place.boilerplate:
                continue  # An advert inside an article says nothing about the text around it.
            last, distance = (block, 1) if block.kept is not None else (last, distance + 1)
        neighbours.append(found)
    decided = [
        inherited_label(block, before, after) if block.kept is None else block.kept
        for block, before, after in zip(blocks, neighbours[0], reversed(neighbours[1]), strict=True)
    ]
    return "\n".join(block.text for block, kept in zip(blocks, decided, strict=True) if kept)


def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: pages with ``text`` in place of ``html``."""
    for batch in batches:
        texts = pa.array((main_text(html.as_py() or "") for html in batch.column("html")), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id").cast(pa.int64()), batch.column("url"), texts], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and ``text``, the main text of ``html``.

    Character references are decoded.  White space within a block becomes one space, and
    blocks are joined by line breaks in page order.  Comments, scripts and hidden elements
    are never text.  An unclosed comment or script reaches to the end of the page.

    A NULL or empty page, or one without main text, has an empty text.  Repeated rows give
    repeated results, and other columns are left out.
    """
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInArrow(extract_batches, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_text(pages(spark, data_dir)).withColumn("n_chars", F.char_length("text").cast("long"))
